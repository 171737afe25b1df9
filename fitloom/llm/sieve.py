"""A Bloom filter over a table's join keys, which identifies most unmatched rows without a shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.joins import salted_join
from fitloom.runtime import materialize

# Spark's bitmap aggregate builds 4 KB pages, so the largest filter takes 32 MB.
_BITS_PER_PAGE = 2**15
MAX_PAGES = 2**13
# The false positive rate is about 1 / _BITS_PER_KEY.
_BITS_PER_KEY = 32


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a materialized lookup table of any size, with one row per ``key`` and its ``uses`` count.

    Only rows that pass the Bloom filter are shuffled, with hot keys salted. A left join scans ``df`` twice.
    """
    n_keys, n_uses = lookup_df.agg(F.count("*"), F.sum("uses")).first()
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key, n_keys)
    joined = salted_join(candidates_df, lookup_df, key, "uses", n_uses or 0, how).drop(
        "uses"
    )
    return (
        joined.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def split_by_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    n_keys: int,
    max_pages: int = MAX_PAGES,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` might match one of the ``n_keys`` in ``lookup_df`` and rows that cannot.

    Each row appears in exactly one output, and null counts as a key. At most ``max_pages`` pages are broadcast, so more
    keys raise the false positive rate. With more keys than bits, no filter is built and all rows pass.
    """
    if n_keys > max_pages * _BITS_PER_PAGE:
        return df, df.limit(0)
    n_pages = min(max(math.ceil(n_keys * _BITS_PER_KEY / _BITS_PER_PAGE), 1), max_pages)
    bit_index = F.pmod(
        F.xxhash64(F.col(key).cast(lookup_df.schema[key].dataType)),
        n_pages * _BITS_PER_PAGE,
    )
    page = F.floor(bit_index / _BITS_PER_PAGE)
    bit = bit_index % _BITS_PER_PAGE
    pages = materialize(
        lookup_df.groupBy(page.alias("_page")).agg(
            F.bitmap_construct_agg(bit).alias("_bits")
        )
    )

    byte = F.conv(
        F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10
    ).cast("int")
    might_match = F.getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)
    joined = df.join(F.broadcast(pages), page == F.col("_page"), "left")
    return joined.where(might_match).drop(*pages.columns), joined.where(
        ~might_match
    ).drop(*pages.columns)
