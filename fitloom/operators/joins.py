"""Joins between a large DataFrame with skewed join keys and a lookup table of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

MAX_BROADCAST_BYTES = 64 * 2**20

# A hot key accounts for more than 1 / _HOT_KEY_PARTS of all rows, which also bounds the number of hot keys.
_HOT_KEY_PARTS = 50_000
_MIN_ROWS_PER_SALT = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    uses: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    min_rows_per_salt: int = _MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key`` using null-safe equality.

    ``lookup_df`` has one row per key, and its ``uses`` column holds that key's approximate row count in ``df``.
    It is read more than once, so pass a materialised or stored table.

    The lookup table is broadcast only if its estimated size is small enough. Otherwise both sides are shuffled,
    and each hot key is salted in proportion to its row count to spread it across tasks.
    """
    n_bytes, total_rows = lookup_df.agg(
        estimate_broadcast_bytes(lookup_df), F.sum(uses)
    ).first()
    if not n_bytes or n_bytes <= max_broadcast_bytes:
        return broadcast_join(df, lookup_df, key, how)
    return salted_join(df, lookup_df, key, uses, total_rows, how, min_rows_per_salt)


def estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the broadcast size of ``df`` in bytes; null if ``df`` is empty."""
    return F.sum(
        sum(
            _estimate_value_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        )
    )


def broadcast_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, for a lookup table already known to be small enough to broadcast."""
    broadcast_df = F.broadcast(lookup_df.withColumnRenamed(key, "_key"))
    return df.join(broadcast_df, F.col(key).eqNullSafe(F.col("_key")), how).drop("_key")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    uses: str,
    total_rows: int,
    how: str = "inner",
    min_rows_per_salt: int = _MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Like `lookup_join`, for a lookup table of any size; ``total_rows`` is the sum of its ``uses`` column."""
    lookup_df = lookup_df.withColumnRenamed(key, "_key")
    keys_match = F.col(key).eqNullSafe(F.col("_key"))
    rows_per_salt = max(total_rows / _HOT_KEY_PARTS, min_rows_per_salt)
    hot_keys = (
        lookup_df.where(F.col(uses) > rows_per_salt)
        .groupBy(F.xxhash64("_key").alias("_hash"))
        .agg(F.ceil(F.max(uses) / rows_per_salt).alias("_n_salts"))
    )
    # Salt by partition ID: unlike a random number it is stable across task retries, and unlike a row hash
    # it also spreads out duplicate rows.
    salted_df = _with_n_salts(df, key, hot_keys).withColumn(
        "_salt", F.spark_partition_id() % F.col("_n_salts")
    )
    salted_lookup_df = _with_n_salts(lookup_df, "_key", hot_keys).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
    )
    joined_df = salted_df.join(
        salted_lookup_df.hint("merge"),
        keys_match & (F.col("_salt") == F.col("_copy")),
        how,
    )
    return joined_df.drop("_key", "_n_salts", "_salt", "_copy")


def _with_n_salts(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add each key's salt count. Joining on hashes bounds the broadcast size regardless of key length."""
    joined_df = df.join(
        F.broadcast(hot_keys), F.xxhash64(key) == F.col("_hash"), "left"
    )
    return joined_df.drop("_hash").fillna({"_n_salts": 1})


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-row size in bytes of a string, a fixed-width value or an array of those."""
    base_bytes = F.lit(16).cast("bigint")
    if isinstance(data_type, StringType):
        return F.coalesce(base_bytes + F.octet_length(value), base_bytes)
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, base_bytes)
    return base_bytes
