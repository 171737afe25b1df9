"""Row IDs, cumulative sums and top-N queries that avoid shuffling a whole table or large group into one task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.vectors import array_literal, array_sql
from fitloom.operators.summaries import Summary, quantile_summary, summarize
from fitloom.runtime import create_local_df, materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33
_SLICES_PER_PARTITION = 4
# The bucket count is limited by the resolution of the largest quantile sketch.
_MAX_SLICES = 20_000


def with_row_ids(
    df: DataFrame, order_by: Sequence[str] = (), id_col: str = "row_id"
) -> DataFrame:
    """Add row IDs from 1 to n, sorted by ``order_by`` if given and otherwise in partition order without a shuffle.

    Rows are numbered within each partition, then offset by the sizes of the preceding partitions. They are
    materialised between the two steps so that a task retry cannot produce duplicate IDs.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
    partition_id = F.shiftright(id_col, _ROW_INDEX_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    row_index = F.col(id_col).bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return indexed_df.withColumn(
        id_col, F.get(array_literal(offsets, "bigint"), partition_id) + row_index
    )


def with_parquet_row_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add row IDs from 1 to n to a scan of whole Parquet files, in file order; collects only per-file row counts."""
    indexed_df = df.withColumns(
        {"_file": F.col("_metadata.file_name"), id_col: F.col("_metadata.row_index")}
    )
    row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=1))
    joined_df = indexed_df.join(
        F.broadcast(
            create_local_df(df.sparkSession, offsets, "_file string, _first bigint")
        ),
        "_file",
    )
    return joined_df.withColumn(id_col, F.col(id_col) + F.col("_first")).drop(
        "_file", "_first"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every partition before the shuffle, so even a very large group shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def cumulative_sums_desc(
    df: DataFrame, keys: Sequence[str], value_col: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per group and distinct ``value_col``, with running totals in descending value order.

    For a measure ``a``, the result holds ``a`` (the sum at this value), ``running_a`` (at this and all
    greater values) and ``total_a`` (in the whole group). ``value_col`` must hold finite doubles.

    Values are split into quantile buckets of roughly equal size. Windows are partitioned by bucket, and each
    bucket gets the sum of all higher buckets from an extra offset row that sorts first.
    """
    sums = [F.sum(measure).alias(measure) for measure in measures]
    bucketed_df = _build_range_bucketizer(df, value_col).transform(
        df.groupBy(*keys, value_col).agg(*sums)
    )

    offset_window = Window.partitionBy(*keys).orderBy(F.desc("_slice"))
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "_slice")
        .agg(*sums)
        .select(
            *keys,
            "_slice",
            *[
                (F.sum(measure).over(offset_window) - F.col(measure)).alias(measure)
                for measure in measures
            ],
            *[
                F.sum(measure).over(total_window).alias(f"total_{measure}")
                for measure in measures
            ],
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.desc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = bucketed_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).select(
        *keys,
        value_col,
        *measures,
        *[
            F.sum(measure).over(running_window).alias(f"running_{measure}")
            for measure in measures
        ],
        *[
            F.first(f"total_{measure}").over(running_window).alias(f"total_{measure}")
            for measure in measures
        ],
    )
    return cumulative_df.where(F.isnotnull(value_col))


def _build_range_bucketizer(df: DataFrame, column: str) -> Bucketizer:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(_SLICES_PER_PARTITION * n_partitions, _MAX_SLICES)
    summaries = {
        "n_values": Summary(F.count(column), F.sum),
        "sketch": quantile_summary(column, max(3 * n_buckets, 200)),
    }
    ranks = F.expr(array_sql([i / n_buckets for i in range(1, n_buckets)]))
    quantiles = F.when(
        F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)
    )
    (splits,) = summarize(df, [], summaries).select(quantiles).first()
    return Bucketizer(
        splits=[-math.inf, *sorted(set(splits or [0.0])), math.inf],
        inputCol=column,
        outputCol="_slice",
    )
