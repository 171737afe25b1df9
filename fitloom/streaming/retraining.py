"""Periodic retraining of the sentiment random forest, with walk-forward evaluation on later messages."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fitloom.operators import metrics
from fitloom.operators.forest import (
    DEFAULT_SETTING,
    MAX_TRAINING_ROWS,
    ForestSetting,
    TextForest,
    train_forest,
)
from fitloom.operators.validation import clean
from fitloom.plans.inputs import with_tokens
from fitloom.runtime import cached, new_shared_path
from fitloom.sources.datasets import TWEETS
from fitloom.sources.tables import read_stream
from fitloom.sources.versions import VersionedTable, VersionStore
from fitloom.streaming.job import StreamJob

PERIOD_DAYS = 30
WINDOW_PERIODS = 12

# Periods are anchored to this date so that their boundaries do not depend on the input data.
_EPOCH_DATE = date(1970, 1, 1)

_MESSAGES_SCHEMA = "tweet_id bigint, label double, tweet string"
_PREDICTIONS_SCHEMA = "label double, prediction double, score double"
_METRICS_SCHEMA = "period_start date, n_train bigint, n_test bigint, accuracy double, majority_share double, auc double"


class ForestRetraining(StreamJob):
    """Trains a forest per ``posted_at`` period on the preceding ``window`` periods and evaluates it on that period.

    A period's model is trained once, the first time its messages arrive while the training window has data.
    Evaluation data therefore never leaks into training, whether it arrives as one backlog or in many batches.
    A late message updates its own period's metrics and is used to train future models. Messages with a null
    or pre-1970 timestamp belong to no period and are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        setting: ForestSetting = DEFAULT_SETTING,
        period_days: int = PERIOD_DAYS,
        window: int = WINDOW_PERIODS,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ):
        if period_days < 1 or window < 1:
            raise ValueError("period_days and window must be at least 1.")
        super().__init__(spark, folder)
        self._setting = setting
        self._max_training_rows = max_training_rows
        self._period_days = period_days
        self._window = window
        self._models = VersionStore(spark, f"{folder}/models")
        self._results = VersionedTable(spark, f"{folder}/results", _METRICS_SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        period = F.floor(
            F.datediff(F.col("posted_at").cast("date"), F.lit(_EPOCH_DATE))
            / self._period_days
        )
        messages_df = (
            clean(stream_df, TWEETS, keep=["posted_at"])
            .withColumn("period", period)
            .where("period >= 0")
        )
        return messages_df.drop("posted_at").writeStream.foreachBatch(self._take_in)

    def current_model(self) -> TextForest | None:
        latest_version = self._models.latest()
        return TextForest.load(latest_version.path) if latest_version else None

    def result(self) -> DataFrame:
        """Return the training set size and evaluation metrics for each period that has a model."""
        return self._results.read_newest(n_versions=None)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for (period,) in sorted(batch_df.select("period").distinct().collect()):
                period_df = self._messages(period).store(
                    batch_id, batch_df.where(F.col("period") == period)
                )
                if model := self._model_for(period):
                    self._judge(period, batch_id, model, period_df)

    def _messages(self, period: int) -> VersionedTable:
        """Return a period's message table, versioned by batch so that a retry replaces its earlier output."""
        return VersionedTable(
            self.spark, f"{self.folder}/messages/{period}", _MESSAGES_SCHEMA
        )

    def _model_for(self, period: int) -> TextForest | None:
        latest_version = self._models.latest(before=period + 1)
        if latest_version and latest_version.number == period:
            return TextForest.load(latest_version.path)
        window_tables = [
            table
            for table in map(self._messages, range(period - self._window, period))
            if table.latest()
        ]
        if not window_tables:
            return None
        train_df = with_tokens(
            reduce(
                DataFrame.union,
                [table.read_newest(n_versions=None) for table in window_tables],
            )
        )
        model = train_forest(
            train_df, self._setting, max_training_rows=self._max_training_rows
        )
        self._models.publish(period, model.save)
        return model

    def _judge(
        self, period: int, batch_id: int, model: TextForest, messages_df: DataFrame
    ) -> None:
        predictions_table = VersionedTable(
            self.spark, f"{self.folder}/outcomes/{period}", _PREDICTIONS_SCHEMA
        )
        scored_df = model.predict(with_tokens(messages_df))
        predictions_table.store(
            batch_id,
            scored_df.select(
                "label", "prediction", F.col("probability").alias("score")
            ),
        )
        predictions_df = predictions_table.read_newest(n_versions=None)
        stats = metrics.accuracy(predictions_df).first()
        auc = metrics.roc_area(predictions_df).first().auc
        period_start = _EPOCH_DATE + timedelta(days=period * self._period_days)
        self._results.store(
            period,
            [
                (
                    period_start,
                    model.idf.numDocs,
                    stats.n_rows,
                    stats.accuracy,
                    stats.majority_share,
                    auc,
                )
            ],
        )


def stream_forest_retrain(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    period_days: int = PERIOD_DAYS,
    window: int = WINDOW_PERIODS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train each period's sentiment forest on the preceding periods and return its metrics on that period."""
    folder = job_dir or new_shared_path(spark, "forest-retraining")
    job = ForestRetraining(
        spark, folder, DEFAULT_SETTING, period_days, window, max_training_rows
    )
    return job.catch_up(read_stream(spark, data_dir, TWEETS))
