"""Running counts over the score log and the message feed.

Each batch is aggregated and added to a stored table. There is no watermark, so a late row updates its
daily or hourly window no matter how late it arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fitloom.functions.text import (
    inverse_document_frequency,
    remove_empty_tokens,
    tokenize,
)
from fitloom.operators import hashing, metrics
from fitloom.operators.forest import DEFAULT_SETTING
from fitloom.operators.joins import lookup_join
from fitloom.operators.terms import explode_tokens
from fitloom.plans.inputs import load_labelled_documents, with_label_and_prediction
from fitloom.runtime import cached, new_shared_path
from fitloom.sources.datasets import SCORE_LOG, TWEET_FEED
from fitloom.sources.tables import read_stream
from fitloom.sources.versions import VersionStore
from fitloom.streaming.job import StreamJob, deduplicate_stream
from fitloom.streaming.merged_table import MergeOnReadTable, merge_by_sum


class DailyAccuracy(StreamJob):
    """Tracks daily confusion counts and accuracy per classifier, deduplicating on ``score_id``."""

    _KEYS = ("model_name", "score_date")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(f"{cell} bigint" for cell in metrics.CONFUSION_CELLS)
        schema = f"model_name string, score_date date, {counts_ddl}"
        self._days = MergeOnReadTable(
            spark, f"{folder}/days", schema, merge_by_sum(self._KEYS)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        scores_df = with_label_and_prediction(stream_df).select(
            "score_id",
            "model_name",
            F.col("scored_at").cast("date").alias("score_date"),
            "label",
            "prediction",
        )
        return deduplicate_stream(scores_df, ["score_id"]).writeStream.foreachBatch(
            self._count
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(metrics.confusion_counts(batch_df, self._KEYS), batch_id)

    def result(self) -> DataFrame:
        return self._days.read().withColumn("accuracy", metrics.accuracy_of_counts())


class HashedIdf(StreamJob):
    """Tracks document frequency and IDF of hashed terms. Duplicates count once; edits count as new documents."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int = DEFAULT_SETTING.num_features,
    ):
        super().__init__(spark, folder)
        self._width = width
        self._buckets = MergeOnReadTable(
            spark,
            f"{folder}/buckets",
            "bucket int, doc_freq bigint",
            merge_by_sum(["bucket"]),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Deduplicate on a digest of the text so that state size does not depend on text length.
        digest = F.unhex(F.sha2("tweet", 256)).alias("digest")
        messages_df = stream_df.where(F.isnotnull("tweet")).select(
            "tweet_id", "tweet", digest
        )
        return deduplicate_stream(
            messages_df, ["tweet_id", "digest"]
        ).writeStream.foreachBatch(self._count)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        hashed_df = hashing.hashed_counts(
            batch_df.select(tokenize("tweet").alias("words")), self._width
        )
        self._buckets.upsert(hashing.bucket_frequencies(hashed_df), batch_id)

    def result(self) -> DataFrame:
        buckets_df = self._buckets.read()
        is_total = F.col("bucket") == hashing.ALL_DOCUMENTS
        return (
            buckets_df.where(~is_total)
            .withColumn(
                "n_docs", buckets_df.where(is_total).select("doc_freq").scalar()
            )
            .withColumn(
                "idf", inverse_document_frequency(F.col("n_docs"), F.col("doc_freq"))
            )
        )


class UnseenTerms(StreamJob):
    """Counts out-of-vocabulary tokens per hour of ``posted_at``.

    The vocabulary of the ``training`` documents is stored when the job is first created and reused on restart.
    """

    def __init__(self, spark: SparkSession, folder: str, training: DataFrame):
        super().__init__(spark, folder)
        vocabulary_df = explode_tokens(training).distinct()
        path = VersionStore(spark, f"{folder}/vocabulary").once(
            vocabulary_df.write.parquet
        )
        self._vocabulary = spark.read.schema(vocabulary_df.schema).parquet(path)
        schema = (
            "hour_start timestamp_ntz, n_rows bigint, n_tokens bigint, n_unseen bigint"
        )
        self._hours = MergeOnReadTable(
            spark, f"{folder}/hours", schema, merge_by_sum(["hour_start"])
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Avoid date_trunc: it uses the session time zone and would shift hours that fall in the spring DST gap.
        hour_start = F.timestamp_add(
            "HOUR",
            F.hour("posted_at"),
            F.col("posted_at").cast("date").cast("timestamp_ntz"),
        )
        terms = F.posexplode_outer(remove_empty_tokens(tokenize("tweet"))).alias(
            "index", "term"
        )
        tokens = (
            stream_df.where(F.isnotnull("tweet"))
            .withColumn("hour_start", hour_start)
            .select("hour_start", terms)
        )
        return tokens.writeStream.foreachBatch(self._count)

    def _count(self, tokens: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per hour and term so that frequent terms do not skew the join.
        counts_df = tokens.groupBy("hour_start", "term").agg(
            F.count_if(F.ifnull("index", F.lit(0)) == 0).alias("n_rows"),
            F.count("term").alias("n_tokens"),
        )
        with cached(counts_df):
            # Use the batch's terms as the lookup side so the much larger vocabulary is scanned, not shuffled.
            batch_terms_df = counts_df.select(
                "term", F.lit(1).alias("matches")
            ).distinct()
            known_terms_df = lookup_join(
                self._vocabulary, batch_terms_df, "term", uses="matches"
            )
            joined_df = counts_df.join(known_terms_df, "term", "left").withColumn(
                "n_unseen", F.expr("nvl2(matches, 0, n_tokens)")
            )
            self._hours.upsert(
                joined_df.select("hour_start", "n_rows", "n_tokens", "n_unseen"),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._hours.read().withColumn(
            "unseen_share", F.try_divide("n_unseen", "n_tokens")
        )


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Process all available score log records and return daily confusion counts and accuracy."""
    job = DailyAccuracy(spark, job_dir or new_shared_path(spark, "daily-accuracy"))
    return job.catch_up(read_stream(spark, data_dir, SCORE_LOG))


def stream_hashed_idf(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Process all available feed messages and return each hash bucket's document frequency and IDF."""
    job = HashedIdf(spark, job_dir or new_shared_path(spark, "hashed-idf"))
    return job.catch_up(read_stream(spark, data_dir, TWEET_FEED))


def stream_unseen_terms(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Return the hourly share of feed tokens absent from the labelled messages. A rise signals a need to retrain."""
    job = UnseenTerms(
        spark,
        job_dir or new_shared_path(spark, "unseen-terms"),
        load_labelled_documents(spark, data_dir),
    )
    return job.catch_up(read_stream(spark, data_dir, TWEET_FEED))
