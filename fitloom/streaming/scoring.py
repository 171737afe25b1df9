"""Streaming inference on the message feed with a trained sentiment model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fitloom.functions.text import tokenize
from fitloom.operators.forest import (
    DEFAULT_SETTING,
    MAX_TRAINING_ROWS,
    ForestSetting,
    TextForest,
    train_forest,
)
from fitloom.plans.inputs import load_labelled_documents
from fitloom.runtime import new_shared_path
from fitloom.sources.datasets import TWEET_FEED
from fitloom.sources.tables import read_stream
from fitloom.sources.versions import VersionStore
from fitloom.streaming.job import StreamJob
from fitloom.streaming.merged_table import MergeOnReadTable, merge_by_max

_SCHEMA = "tweet_id bigint, received_at timestamp_ntz, tweet string, probability double, prediction double"
_merge_latest = merge_by_max(["tweet_id"])


class FeedScoring(StreamJob):
    """Keeps the prediction for each message's latest record by ``received_at``, breaking ties by descending text.

    The model is trained on the ``training`` documents and saved when the job is first created. A
    restarted job loads the saved model without reading the training data again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        training: DataFrame,
        setting: ForestSetting = DEFAULT_SETTING,
        batches_between_snapshots: int = 100,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ):
        super().__init__(spark, folder)
        path = VersionStore(spark, f"{folder}/model").once(
            lambda path: train_forest(
                training, setting, max_training_rows=max_training_rows
            ).save(path)
        )
        self.model = TextForest.load(path)
        self._predictions = MergeOnReadTable(
            spark,
            f"{folder}/predictions",
            _SCHEMA,
            _merge_latest,
            batches_between_snapshots,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        messages_df = stream_df.where(F.isnotnull("tweet")).select(
            "tweet_id", "received_at", "tweet"
        )
        return messages_df.writeStream.foreachBatch(self._score)

    def _score(self, batch_df: DataFrame, batch_id: int) -> None:
        documents_df = _merge_latest(batch_df).withColumn("words", tokenize("tweet"))
        self._predictions.upsert(self.model.predict(documents_df), batch_id)

    def result(self) -> DataFrame:
        return self._predictions.read()


def stream_feed_score(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score all available feed messages and return the latest prediction for each one."""
    folder = job_dir or new_shared_path(spark, "feed-scoring")
    job = FeedScoring(
        spark,
        folder,
        load_labelled_documents(spark, data_dir),
        max_training_rows=max_training_rows,
    )
    return job.catch_up(read_stream(spark, data_dir, TWEET_FEED))
