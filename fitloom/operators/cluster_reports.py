"""Cluster evaluation and profiling: cost, silhouette score, outliers and category distribution.

See `fitloom.operators.kmeans` for the definitions of *points* and centres.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.vectors import array_literal
from fitloom.operators.kmeans import (
    Centres,
    assign,
    assign_per_model,
    centre_distances,
    mean_vector,
)
from fitloom.operators.ordering import top_n_per_group
from fitloom.runtime import with_columns_no_inline, create_local_df, materialize


def compute_cluster_costs(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each ``cluster`` with its ``centre``, ``n_rows`` and sum of squared distances (``wssse``)."""
    return compute_costs_per_model(points, [centres]).drop("model")


def compute_costs_per_model(points: DataFrame, models: Sequence[Centres]) -> DataFrame:
    """Like `compute_cluster_costs`, for several sets of centres in one pass; ``model`` is the index of the set."""
    assignments = assign_per_model(points, models, max(1, *map(len, models)))
    costs = assignments.selectExpr(
        "model", "cluster", "bigint(n_rows) AS n_rows", "n_rows * sq_distance AS wssse"
    )
    zero_rows = [
        (model, cluster, 0, 0.0)
        for model, centres in enumerate(models)
        for cluster in range(len(centres))
    ]
    centre = array_literal(models, "array<array<double>>")[F.col("model")][
        F.col("cluster")
    ]
    return (
        costs.union(
            create_local_df(points.sparkSession, zero_rows, costs.schema).coalesce(1)
        )
        .groupBy("model", "cluster")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("wssse").alias("wssse"))
        .select("model", "cluster", centre.alias("centre"), "n_rows", "wssse")
    )


def find_farthest_members(
    df: DataFrame, points: DataFrame, centres: Centres, key: str, n: int
) -> DataFrame:
    """Return each cluster's ``n`` rows farthest from its centre, ranked by ``place``; the lower ``key`` wins ties.

    These rows are at least as distant as the cluster's ``n``-th farthest point, so closer rows are filtered
    out before sorting.
    """
    farthest = top_n_per_group(
        assign(points, centres), ["cluster"], [F.desc("sq_distance")], n
    ).collect()
    thresholds = [
        min((p.sq_distance for p in farthest if p.cluster == i), default=0)
        for i in range(len(centres))
    ]
    assignments = assign(df, centres).select(key, "cluster", "sq_distance")
    meets_threshold = F.col("sq_distance") >= F.get(
        array_literal(thresholds), F.col("cluster")
    )
    candidates = (
        with_columns_no_inline(assignments, {"is_far": meets_threshold})
        .where("is_far")
        .drop("is_far")
    )
    return top_n_per_group(
        candidates, ["cluster"], [F.desc("sq_distance"), F.asc(key)], n
    )


def silhouette(points: DataFrame, centres: Centres) -> float | None:
    """Return the mean silhouette score (-1 to 1), or None if there are fewer than two non-empty clusters.

    Avoids pairwise distances: a row's mean squared distance to a cluster's rows equals its squared distance to
    their mean, plus their variance.
    """
    if len(centres) < 2:
        return None
    n_dims = len(centres[0])
    assignments = assign(points, centres)
    aggregates = [
        F.sum("n_rows").alias("n_rows"),
        mean_vector(n_dims),
        F.expr("sum(n_rows * sq_distance) AS cost"),
    ]
    clusters = assignments.groupBy("cluster").agg(*aggregates).collect()
    if len(clusters) < 2:
        return None

    means = array_literal([row.mean for row in clusters], "array<double>")
    variances = [
        row.cost / row.n_rows - math.dist(row.mean, centres[row.cluster]) ** 2
        for row in clusters
    ]
    cluster_index = (
        F.array_position(
            F.lit([row.cluster for row in clusters]), F.col("cluster")
        ).cast("int")
        - 1
    )
    cluster_size = F.get(
        array_literal([row.n_rows for row in clusters], "bigint"), cluster_index
    )
    mean_distances = F.zip_with(
        centre_distances(len(clusters), n_dims),
        array_literal(variances),
        lambda a, b: a + b,
    )
    distances = (
        assignments.withColumn("centres", means)
        .withColumn("to_clusters", mean_distances)
        .select(
            "n_rows",
            # Exclude the row itself from the intra-cluster mean; a singleton gets a null distance and scores 0.
            F.try_divide(
                F.get("to_clusters", cluster_index) * cluster_size, cluster_size - 1
            ).alias("own"),
            F.array_min(F.filter("to_clusters", lambda _, i: i != cluster_index)).alias(
                "next"
            ),
        )
    )
    score = "ifnull(try_divide(next - own, greatest(own, next)), 0)"
    return distances.selectExpr(f"sum(n_rows * {score}) / sum(n_rows)").first()[0]


def compute_category_distribution(
    assignments: DataFrame, sizes: Sequence[int], group_cols: Sequence[str]
) -> DataFrame:
    """Count rows per ``cluster`` and value of each column in ``group_cols``, given the cluster ``sizes``.

    ``segment_share`` is the value's share of the cluster, and ``lift`` is that divided by its share of all rows.
    """
    counts = (
        assignments.unpivot("cluster", list(group_cols), "grouped_by", "group_value")
        .groupBy("cluster", "grouped_by", "group_value")
        .agg(F.count("*").alias("n_rows"))
    )
    segment_share = F.col("n_rows") / F.get(
        array_literal(sizes, "bigint"), F.col("cluster")
    )
    overall_share = F.sum("n_rows").over(
        Window.partitionBy("grouped_by", "group_value")
    ) / sum(sizes)
    return counts.withColumns(
        {"segment_share": segment_share, "lift": segment_share / overall_share}
    )


def compute_grouping_costs(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the clustering cost of predefined groups, with one row per value of each column in ``group_cols``.

    A group's standardised cost is the sum, over features, of its squared deviations divided by the overall
    variance. The overall statistics are aggregated as an extra group, so one scan covers them and all groupings.
    """
    null_label = F.lit(None).cast("string")
    labels = [(F.lit(column), F.col(column)) for column in group_cols] + [
        (null_label, null_label)
    ]
    groups = F.array(
        *[
            F.struct(name.alias("grouped_by"), value.alias("group_value"))
            for name, value in labels
        ]
    )
    sums_of_squares = [
        F.when(F.min(x) < F.max(x), F.regr_sxx(x, x)).otherwise(0.0).alias(x)
        for x in features
    ]
    group_stats = materialize(
        df.select(F.inline(groups), *features)
        .groupBy("grouped_by", "group_value")
        .agg(F.count("*").alias("n_rows"), *sums_of_squares)
    )
    overall_stats = group_stats.where(F.isnull("grouped_by")).first()
    non_constant_features = [
        x for x in features if overall_stats and overall_stats[x] > 0
    ]
    cost = sum(
        (
            F.col(x) * ((overall_stats.n_rows - 1) / overall_stats[x])
            for x in non_constant_features
        ),
        F.lit(0.0),
    )
    return group_stats.where(F.isnotnull("grouped_by")).select(
        "grouped_by", "group_value", "n_rows", cost.alias("wssse")
    )
