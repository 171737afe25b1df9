"""Approximate aggregations using fixed-size, mergeable sketches: one scan, and only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.vectors import array_sql
from fitloom.operators.summaries import Summary, quantile_summary, summarize
from fitloom.operators.terms import explode_tokens

# 2**14 registers give a standard error of 0.8% on distinct counts.
_HLL_PRECISION = 14
# These sizes keep rank errors below 0.0002 and 0.0007 respectively, with 99% confidence.
_KLL_SIZE_QUANTILES = 16_384
_KLL_SIZE_SCORES = 4_096


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each column's percentiles with a KLL sketch. Each estimate is an input value near the target rank."""
    summaries = {
        column: quantile_summary(column, _KLL_SIZE_QUANTILES) for column in columns
    }
    sketches = summarize(
        df, [], {"n_rows": Summary(F.count("*"), F.sum), **summaries}
    ).where("n_rows > 0")
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.expr(array_sql([pct / 100 for pct in percentiles]))
    )
    return (
        sketches.unpivot("n_rows", list(columns), "feature", "sketch")
        .select("feature", "n_rows", F.posexplode(estimates).alias("index", "estimate"))
        .select(
            "feature",
            F.get(F.lit(list(percentiles)), F.col("index")).alias("pct"),
            "n_rows",
            "estimate",
        )
    )


def roc_area(df: DataFrame, keys: Sequence[str] = (), n_bins: int = 1000) -> DataFrame:
    """Estimate the ROC AUC of ``score`` against ``label``, using ``n_bins`` bins per group.

    Each class is split into equal-frequency bins at its own quantiles, so the bins adapt to skewed or
    tied scores. The error in the resulting ``auc`` is at most ``2 / n_bins`` plus the rank errors of the
    two sketches.
    """
    bins_per_class = n_bins // 2
    summaries = {}
    for name, in_class in (
        ("positive", F.col("label") == 1),
        ("negative", F.col("label") == 0),
    ):
        summaries[f"n_{name}"] = Summary(F.count_if(in_class), F.sum)
        summaries[name] = quantile_summary(
            F.when(in_class, F.col("score")), _KLL_SIZE_SCORES
        )

    midpoints = F.expr(
        array_sql([(i + 0.5) / bins_per_class for i in range(bins_per_class)])
    )
    has_both_classes = (F.col("n_positive") > 0) & (F.col("n_negative") > 0)
    bins = {
        name: F.when(
            has_both_classes, F.kll_sketch_get_quantile_double(name, midpoints)
        )
        for name in ("positive", "negative")
    }
    u_statistic = (
        _bins_above("positive", "negative")
        + bins_per_class**2
        - _bins_above("negative", "positive")
    ) / 2
    binned_df = summarize(df, keys, summaries).withColumns(bins)
    return binned_df.select(
        *keys,
        "n_positive",
        "n_negative",
        (u_statistic / bins_per_class**2).alias("auc"),
    )


def _bins_above(upper: str, lower: str) -> Column:
    """Count pairs where the ``upper`` array's value strictly exceeds the ``lower`` array's, using a rank sum."""
    ranked = f"sort_array(transform({upper}, x -> (x, 0 AS low)) || transform({lower}, x -> (x, 1 AS low)))"
    upper_ranks = f"transform({ranked}, (entry, rank) -> if(entry.low = 0, rank, 0))"
    return F.expr(
        f"aggregate({upper_ranks}, 0, (a, b) -> a + b) - size({upper}) * (size({upper}) - 1) / 2"
    )


def find_frequent_terms(
    documents: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return all terms with at least ``min_share`` of their group's ``n_tokens``, and none below half that share.

    The sketch tracks enough terms to keep the error in each ``term_count`` within ``n_tokens * min_share / 4``.
    """
    n_candidates = math.ceil(2 / min_share)
    n_tracked = math.ceil(12 / min_share)
    summaries = {
        "n_tokens": Summary(F.count("*"), F.sum),
        "sketch": Summary(
            F.expr(f"approx_top_k_accumulate(term, {n_tracked})"),
            lambda sketch: F.expr(f"approx_top_k_combine({sketch}, {n_tracked})"),
        ),
    }
    return (
        summarize(explode_tokens(documents, keys), keys, summaries)
        .selectExpr(
            *keys, f"inline(approx_top_k_estimate(sketch, {n_candidates}))", "n_tokens"
        )
        .toDF(*keys, "term", "term_count", "n_tokens")
        .where(F.col("term_count") >= F.col("n_tokens") * (0.75 * min_share))
    )


def estimate_vocabulary_growth(documents: DataFrame, date_col: str) -> DataFrame:
    """Return each date's row count and estimated daily and cumulative distinct terms. Null dates accumulate first."""
    tokens = documents.select(
        date_col, F.posexplode_outer("words").alias("index", "term")
    )
    # The HLL sketch ignores empty strings, so hash the terms to include the empty token.
    term_hash = F.when(F.isnotnull("term"), F.xxhash64("term"))
    summaries = {
        "n_rows": Summary(F.count_if(F.ifnull("index", F.lit(0)) == 0), F.sum),
        "sketch": Summary(F.hll_sketch_agg(term_hash, _HLL_PRECISION), F.hll_union_agg),
    }
    # An unpartitioned window is safe here: there is one sketch per day, regardless of the document count.
    window = Window.orderBy(F.asc_nulls_first(date_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return summarize(tokens, [date_col], summaries).select(
        date_col,
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("day_terms"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "terms_so_far"
        ),
    )
