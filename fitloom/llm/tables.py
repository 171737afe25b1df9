"""Corpus table readers and DataFrame helpers shared by several operators."""

from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.vectors import array_literal
from fitloom.llm.sieve import bloom_filter_join
from fitloom.operators.joins import (
    broadcast_join,
    estimate_broadcast_bytes,
    lookup_join,
    salted_join,
)
from fitloom.sources.tables import repartition_small_scan

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality int, toxic int",
}
# One plan can hold several broadcast lookup tables at once, so each gets a small memory budget.
_MAX_BROADCAST_BYTES = 16 * 2**20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table from ``data_dir``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, with enough partitions to parallelise CPU-heavy text processing."""
    return repartition_small_scan(read(spark, data_dir, "documents"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` label rows by a hash of ``doc_id`` and join them to their documents.

    Only the sampled labels are broadcast, so no text is shuffled.
    """
    sampled = (
        labels.where(F.isnotnull("doc_id"))
        .orderBy(F.xxhash64("doc_id"), *labels.columns)
        .limit(max_rows)
    )
    return docs.join(F.broadcast(sampled), "doc_id")


def adaptive_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with one row per ``key``, where ``uses`` is the key's row count in ``df``.

    The lookup table is broadcast if its estimated size is small enough. Otherwise, hot keys are salted.
    """
    return lookup_join(df, lookup_df, key, "uses", how, _MAX_BROADCAST_BYTES).drop(
        "uses"
    )


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like `adaptive_lookup_join`, for inner or left joins where most rows are unmatched and can skip the shuffle."""
    (n_bytes,) = lookup_df.agg(estimate_broadcast_bytes(lookup_df)).first()
    if not n_bytes or n_bytes <= _MAX_BROADCAST_BYTES:
        return broadcast_join(df, lookup_df, key, how).drop("uses")
    return bloom_filter_join(df, lookup_df, key, how)


def shuffle_lookup_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Like `adaptive_lookup_join`, for a lookup table that scales with the corpus and so is never broadcast."""
    (n_uses,) = lookup_df.agg(F.sum("uses")).first()
    return salted_join(df, lookup_df, key, "uses", n_uses or 0).drop("uses")


def compute_partition_offset(df: DataFrame, part: str, amount: Column) -> Column:
    """Return each row's sum of ``amount`` over all lower-numbered partitions. Collects one row per partition."""
    totals = dict(df.groupBy(part).agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return F.get(array_literal(list(offsets), "bigint"), F.col(part).cast("int"))


def nest_input_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()],
    )


def unnest_input_columns(
    df: DataFrame, output_columns: Mapping[str, Column]
) -> DataFrame:
    """Restore the nested input columns and add ``output_columns``, replacing columns with the same name."""
    row = F.col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def with_udf_fields(
    df: DataFrame, udf: Callable[[str], Column], column: str
) -> DataFrame:
    """Apply a struct-returning ``udf`` to ``column`` and add its fields, replacing columns with the same name."""
    # Catalyst inlines a deterministic UDF into every downstream filter, which would evaluate it twice.
    nested = nest_input_columns(df, result=udf.asNondeterministic()(column))
    return unnest_input_columns(
        nested, {name: F.col("result")[name] for name in udf.returnType.names}
    )
