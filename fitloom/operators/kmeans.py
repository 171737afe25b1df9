"""k-means on standardised vectors.

*Points* are rows with a ``scaled`` vector and the number of input rows, ``n_rows``, that they stand for.
Centres are plain lists of coordinates, and a cluster is the position of its centre.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.vectors import array_literal, squared_distance
from fitloom.operators.scaling import Scaler, fit_scaler
from fitloom.runtime import cached, with_columns_no_inline, materialize
from fitloom.sources.tables import repartition_small_scan

DEFAULT_K = 4
DEFAULT_SEED = 1
MAX_ITERATIONS = 20
TOLERANCE = 1e-4
# A fit has also settled once moving its centres saves less than this share of its cost.
MIN_GAIN = 1e-3

_CANDIDATES_PER_CENTRE = 4

Centres = list[list[float]]


def count_distinct_vectors(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Each distinct ``features`` vector once per group, with its ``n_rows``.

    Catalogue data repeats a limited set of vectors very often. Counting them, mostly before the shuffle,
    leaves every iteration far fewer rows to visit and changes no mean or cost.
    """
    counted = rows.groupBy(*keys, *features).agg(F.count("*").alias("n_rows"))
    return counted.select(*keys, F.array(*features).alias("features"), "n_rows")


def build_standardized_points(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> tuple[DataFrame, Scaler]:
    """The points of ``rows`` and the scaler learned from all of them, at the cost of one scan."""
    vectors = materialize(count_distinct_vectors(rows, features, keys))
    scaler = fit_scaler(
        vectors, F.col("features"), len(features), copies=F.col("n_rows")
    )
    return (
        repartition_small_scan(vectors).select(
            *keys, scaler.scale(F.col("features")).alias("scaled"), "n_rows"
        ),
        scaler,
    )


def fit_centres(
    points: DataFrame,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> Centres:
    """``k`` centres of all points; fewer only if there are fewer distinct points."""
    return fit_centres_per_k(points, [k], seed, max_iterations)[0]


def fit_centres_per_k(
    points: DataFrame,
    ks: Sequence[int],
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Centres]:
    """The centres for each number of clusters in ``ks``. All of these models share every pass over the points."""
    with cached(points):
        start = init_centres(points, max(ks), seed)
        return (
            refine_models(points, [start[:k] for k in ks], max_iterations, MIN_GAIN)
            if start
            else [[] for _ in ks]
        )


def init_centres(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> Centres:
    """Greedy k-means++: each centre is the best of a few points drawn by ``n_rows`` times squared distance.

    One aggregation over all points draws them, and a second measures what each would leave of the cost.
    """
    centres: Centres = []
    while len(centres) < k:
        placed = (
            assign_per_model(points, [centres], k)
            if centres
            else points.withColumn("sq_distance", F.lit(1.0))
        )
        seeds = [[seed, len(centres), draw] for draw in range(_CANDIDATES_PER_CENTRE)]
        seeded = with_columns_no_inline(
            placed, {"seeds": array_literal(seeds, "array<bigint>")}
        )
        drawn = list(
            seeded.agg(
                *[sample_weighted_point(f"seeds[{i}]") for i in range(len(seeds))]
            ).first()
        )
        if drawn[0] is None:
            break
        centres.append(_select_best_candidate(placed, drawn) if centres else drawn[0])
    return centres


def sample_weighted_point(seed: str) -> Column:
    """The aggregate that draws a ``scaled`` vector by ``n_rows`` times ``sq_distance``; null if these are all 0.

    Each point waits an exponential time at that rate, and the first one wins. The chance comes from a hash of
    the point and the SQL expression ``seed``, so the draw is the same on every cluster.
    """
    chance = f"(pmod(xxhash64(CAST(scaled AS array<float>), {seed}), {2**48}) + 0.5D) / {2**48}"
    return F.expr(f"min_by(scaled, try_divide(-ln({chance}), n_rows * sq_distance))")


def _select_best_candidate(placed: DataFrame, drawn: Centres) -> list[float]:
    to_drawn = with_columns_no_inline(
        placed, {"centres": array_literal(drawn, "array<double>")}
    ).select(
        "n_rows",
        "sq_distance",
        centre_distances(len(drawn), len(drawn[0])).alias("distances"),
    )
    costs = to_drawn.selectExpr(
        *[
            f"sum(n_rows * least(sq_distance, distances[{i}]))"
            for i in range(len(drawn))
        ]
    )
    return min(zip(costs.first(), drawn))[1]


def refine_centres(
    points: DataFrame, centres: Centres, max_iterations: int = MAX_ITERATIONS
) -> Centres:
    """Lloyd's iterations from given centres, which MLlib's DataFrame API cannot start from."""
    return refine_models(points, [centres], max_iterations)[0]


def refine_models(
    points: DataFrame,
    models: Sequence[Centres],
    max_iterations: int,
    min_gain: float = 0.0,
) -> list[Centres]:
    """Lloyd's iterations for several sets of centres at once.

    Each iteration is one aggregation over all points that returns a mean per cluster; a centre without points
    stays. A model drops out once none of its centres moves by more than `TOLERANCE`, or the moves save less than
    ``min_gain`` of its cost.
    """
    models, moving = [list(centres) for centres in models], range(len(models))
    k = max(map(len, models))
    mean = mean_vector(len(models[0][0]))
    summary = [mean, F.expr("sum(n_rows)"), F.expr("sum(n_rows * sq_distance)")]
    with cached(points):
        for _ in range(max_iterations):
            members = assign_per_model(points, [models[index] for index in moving], k)
            longest_steps, gains, costs = np.zeros((3, len(models)))
            for model, cluster, centre, n_rows, cost in (
                members.groupBy("model", "cluster").agg(*summary).collect()
            ):
                index = moving[model]
                step, models[index][cluster] = (
                    math.dist(models[index][cluster], centre),
                    centre,
                )
                longest_steps[index] = max(longest_steps[index], step)
                gains[index] += n_rows * step * step
                costs[index] += cost
            moving = np.flatnonzero(
                (longest_steps > TOLERANCE) & (gains > min_gain * costs)
            ).tolist()
            if not moving:
                break
    return models


def cluster_wide_vectors(
    rows: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit MLlib's k-means on all rows and `assign` them. Wide vectors seldom repeat, and gain from its BLAS."""
    if rows.isEmpty():
        return assign(rows, [])
    # The block solver, MLlib's default for dense vectors, fails when the start has fewer than k centres.
    learner = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    vectors = rows.withColumn("features", array_to_vector("scaled"))
    model = learner.setPredictionCol("cluster").fit(vectors)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    members = model.transform(vectors).withColumn(
        "centre", get_centre(F.col("cluster"), centres)
    )
    distance = squared_distance("scaled", "centre", len(centres[0]))
    return members.select(*rows.columns, "cluster", distance.alias("sq_distance"))


def assign_per_model(rows: DataFrame, models: Sequence[Centres], k: int) -> DataFrame:
    """Like `assign`, with a row for each of the ``models`` of at most ``k`` centres; ``model`` is its position."""
    width = len(models[0][0]) if models[0] else 1
    # With the centres as data instead of constants, all iterations share one piece of compiled code.
    each = F.posexplode(array_literal(models, "array<array<double>>")).alias(
        "model", "centres"
    )
    return assign_nearest_centre(rows.select("*", each), k, width)


def assign(rows: DataFrame, centres: Centres) -> DataFrame:
    """Add the ``cluster`` nearest to each ``scaled`` vector, and the ``sq_distance`` to its centre."""
    k, width = (len(centres), len(centres[0])) if centres else (1, 1)
    return assign_nearest_centre(
        rows.withColumn("centres", array_literal(centres, "array<double>")), k, width
    )


def assign_nearest_centre(rows: DataFrame, k: int, width: int) -> DataFrame:
    """Like `assign`, for rows that carry their own ``centres``, at most ``k``. Ties go to the lower cluster."""
    nearest = {
        "cluster": F.expr("int(array_position(distances, array_min(distances)) - 1)"),
        "sq_distance": F.array_min("distances"),
    }
    return (
        rows.withColumn("distances", centre_distances(k, width))
        .withColumns(nearest)
        .drop("centres", "distances")
    )


def centre_distances(k: int, width: int) -> Column:
    """The squared distances from a row's ``scaled`` vector to its ``centres``; null beyond the last of them."""
    return F.array(
        *[squared_distance("scaled", f"get(centres, {i})", width) for i in range(k)]
    )


def mean_vector(width: int) -> Column:
    """The aggregate mean of points, each counted ``n_rows`` times."""
    means = ", ".join(f"sum(scaled[{i}] * n_rows) / sum(n_rows)" for i in range(width))
    return F.expr(f"array({means})").alias("mean")


def get_centre(cluster: Column, centres: Centres) -> Column:
    return F.get(array_literal(centres, "array<double>"), cluster)
