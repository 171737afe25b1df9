import pytest
from pyspark.sql import functions as F

from fitloom.llm.sieve import split_by_bloom_filter
from fitloom.llm.tables import sparse_lookup_join
from fitloom.runtime import create_local_df
from tests.support import assert_rows, physical_plan


def collect_keys(df) -> list:
    return [row.key for row in df.collect()]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(F.col("id").cast("int").alias("key"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, spark.range(0, 20_000, 10).toDF("key"), "key", 2000
    )
    candidate_keys = collect_keys(candidates_df)
    assert set(range(0, 20_000, 10)) <= set(candidate_keys)
    assert len(candidate_keys) < 2000 + 0.05 * 18_000
    assert sorted(candidate_keys + collect_keys(unmatched_df)) == list(range(20_000))
    assert "hashpartitioning" not in physical_plan(unmatched_df)


@pytest.mark.parametrize("n_keys", [0, 30_000, 40_000])
def test_bloom_filter_preserves_rows_when_empty_saturated_or_over_capacity(
    spark, n_keys
):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(50_000).toDF("key"),
        spark.range(n_keys).toDF("key"),
        "key",
        n_keys,
        max_pages=1,
    )
    assert candidates_df.where(F.col("key") < n_keys).count() == n_keys
    assert candidates_df.count() + unmatched_df.count() == 50_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_lookup_join_matches_regular_join(spark, without_broadcasts, how):
    keys = [None, None, "", "ü", "ü", *map(str, range(500))]
    lookup = {None: 1, "ü": 2, "7": 3, "absent": 4}
    df = create_local_df(spark, [(key,) for key in keys], "key string")
    lookup_df = create_local_df(
        spark,
        [(*entry, 2) for entry in lookup.items()],
        "key string, value int, uses int",
    )
    expected = [
        (key, lookup.get(key)) for key in keys if how == "left" or key in lookup
    ]
    assert_rows(sparse_lookup_join(df, lookup_df, "key", how), expected)
