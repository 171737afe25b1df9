"""Per-group k-means for a large number of groups with highly skewed sizes.

All groups are initialised and iterated together, using grouped aggregations over all points. Map-side aggregation
prevents either one very large group or many small groups from overloading a task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.vectors import squared_distance
from fitloom.operators import joins
from fitloom.operators.kmeans import (
    DEFAULT_K,
    DEFAULT_SEED,
    MAX_ITERATIONS,
    MIN_GAIN,
    sample_weighted_point,
    assign_nearest_centre,
)
from fitloom.runtime import cached, materialize


class GroupedKMeans:
    """A k-means model for each value of ``key`` (including null), over ``points`` with ``n_dims`` dimensions.

    ``groups`` has one row per key, with its ``group_rows`` and ``centres``. Its final size is estimated once: a small
    table is broadcast in every pass, while a large one is materialised and joined with its hot keys salted.
    """

    def __init__(
        self,
        points: DataFrame,
        key: str,
        n_dims: int,
        k: int = DEFAULT_K,
        max_broadcast_bytes: int = joins.MAX_BROADCAST_BYTES,
    ):
        self._points = points
        self._key = key
        self._width = n_dims
        self._k = k
        group_sizes = points.groupBy(key).agg(F.sum("n_rows").alias("group_rows"))
        padded_df = group_sizes.withColumn(
            "centres", F.array_repeat(F.array_repeat(F.lit(0.0), n_dims), k)
        )
        n_bytes, self._n_rows = padded_df.agg(
            joins.estimate_broadcast_bytes(padded_df), F.sum("group_rows")
        ).first()
        self._is_small = not n_bytes or n_bytes <= max_broadcast_bytes
        self.groups = self._held(
            group_sizes.withColumn("centres", F.array().cast("array<array<double>>"))
        )

    def fit(
        self, seed: int = DEFAULT_SEED, max_iterations: int = MAX_ITERATIONS
    ) -> "GroupedKMeans":
        with cached(self._points):
            return self.start(seed).refine(max_iterations)

    def start(self, seed: int = DEFAULT_SEED) -> "GroupedKMeans":
        """Initialise ``k`` centres per group with k-means++; a group with fewer distinct points uses all of them."""
        centres = F.array_compact(
            F.array_append(
                F.first("earlier"), sample_weighted_point(f"{seed:d}, size(earlier)")
            )
        )
        for _ in range(self._k):
            assignments = self._placed(
                self._points, self.groups.withColumn("earlier", F.col("centres"))
            )
            updated = (
                assignments.fillna({"sq_distance": 1.0})
                .groupBy(self._key, "group_rows")
                .agg(centres.alias("centres"))
            )
            self.groups = self._held(updated)
        return self

    def refine(
        self, max_iterations: int = MAX_ITERATIONS, min_gain: float = MIN_GAIN
    ) -> "GroupedKMeans":
        """Run Lloyd's algorithm, with one aggregation per iteration over all groups that have not converged."""
        aggregates = _build_cluster_aggregates(self._k, self._width)
        updates = _update(self._k, self._width, min_gain)
        active, converged = self.groups, []
        for _ in range(max_iterations):
            if active.isEmpty():
                break
            group_stats = (
                self._placed(self._points, active).groupBy(self._key).agg(*aggregates)
            )
            updated = self._held(
                self._joined(group_stats, active).select(
                    self._key, "group_rows", *updates
                )
            )
            converged.append(updated.where("has_settled").drop("has_settled"))
            active = updated.where("NOT has_settled").drop("has_settled")
        self.groups = self._held(reduce(DataFrame.union, converged, active))
        return self

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's nearest ``cluster`` and ``sq_distance`` among the centres of its own group."""
        return self._placed(df, self.groups).drop("group_rows")

    def _placed(self, df: DataFrame, groups: DataFrame) -> DataFrame:
        return assign_nearest_centre(self._joined(df, groups), self._k, self._width)

    def _joined(self, df: DataFrame, groups: DataFrame) -> DataFrame:
        if self._is_small:
            return joins.broadcast_join(df, groups, self._key)
        return joins.salted_join(df, groups, self._key, "group_rows", self._n_rows)

    def _held(self, groups: DataFrame) -> DataFrame:
        return (
            groups.sparkSession.createDataFrame(groups.toArrow())
            if self._is_small
            else materialize(groups)
        )


def _build_cluster_aggregates(k: int, n_dims: int) -> list[Column]:
    """Build a group's ``masses``, ``means`` and ``cost`` aggregates, pivoted by cluster to need only one shuffle."""
    weights = [f"if(cluster = {cluster}, n_rows, 0)" for cluster in range(k)]
    means = [
        ", ".join(
            f"try_divide(sum({w} * get(scaled, {i})), sum({w}))" for i in range(n_dims)
        )
        for w in weights
    ]
    return [
        F.array(*[F.expr(f"sum({weight})") for weight in weights]).alias("masses"),
        F.array(*[F.expr(f"array({mean})") for mean in means]).alias("means"),
        F.expr("sum(n_rows * sq_distance) AS cost"),
    ]


def _update(k: int, n_dims: int, min_gain: float) -> list[Column]:
    """Build the updated ``centres`` and the ``has_settled`` convergence flag; empty clusters keep their centre."""
    sq_shifts = [
        squared_distance(f"get(means, {i})", f"get(centres, {i})", n_dims)
        for i in range(k)
    ]
    gain = sum(
        F.col("masses")[i] * F.ifnull(sq_shift, F.lit(0.0))
        for i, sq_shift in enumerate(sq_shifts)
    )
    return [
        F.expr(
            "transform(centres, (centre, i) -> if(masses[i] > 0, means[i], centre)) AS centres"
        ),
        (gain <= min_gain * F.col("cost")).alias("has_settled"),
    ]
