from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from fitloom.operators import cluster_reports, kmeans
from fitloom.operators.grouped_kmeans import GroupedKMeans
from fitloom.plans import inputs_sql, preparation_sql, segments
from fitloom.runtime import create_local_df
from tests import awkward_tables, brute_force
from tests.support import assert_rows, run_sql

POINTS_SCHEMA = "scaled array<double>, n_rows bigint"

# Maximum acceptable WSSSE for each k, as a fraction of the total sum of squares.
MAX_COST_SHARES = {2: 0.85, 3: 0.72, 4: 0.6, 5: 0.52, 6: 0.46, 7: 0.42, 8: 0.38}


def fit_quality(points: np.ndarray, clusters: np.ndarray) -> tuple[float, float]:
    """Return the fraction of points nearest to their own cluster's mean and the fraction of variance unexplained."""
    means = brute_force.cluster_means(points, clusters)
    cluster_indices = np.searchsorted(np.unique(clusters), clusters)
    unexplained_ratio = ((points - means[cluster_indices]) ** 2).sum() / (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    return (
        brute_force.find_nearest_centroids(points, means)[0] == cluster_indices
    ).mean(), unexplained_ratio


def test_fixed_start_matches_reference_lloyd_iterations(spark, filled_dir):
    _, _, points = brute_force.listings(filled_dir)
    expected = brute_force.cluster_costs(
        points, brute_force.run_lloyd(points, segments.DIAGONAL_INITIAL_CENTROIDS)
    )
    assert_rows(segments.kmeans_fixed_start(spark, filled_dir), expected)


def test_empty_input_preserves_fixed_centroids_and_fits_no_clusters(spark, empty_dir):
    expected = [
        (i, centroid, 0, 0.0)
        for i, centroid in enumerate(segments.DIAGONAL_INITIAL_CENTROIDS)
    ]
    assert_rows(segments.kmeans_fixed_start(spark, empty_dir), expected)
    for query in (
        segments.kmeans_cluster_summary,
        segments.kmeans_choose_k,
        segments.kmeans_silhouette,
        segments.kmeans_category_mix,
        segments.kmeans_outliers,
        segments.kmeans_per_make,
        segments.wide_vectors_kmeans,
    ):
        assert query(spark, empty_dir).collect() == []


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    assigned_df = kmeans.assign(
        create_local_df(spark, [([0.0], 1)], POINTS_SCHEMA), [[5.0], [1.0], [-1.0]]
    )
    assert_rows(assigned_df.select("cluster", "sq_distance"), [(1, 1.0)])


@pytest.mark.parametrize("values", [[3.0], [0.0, 1.0, 9.0], [0.0, 1e-3, 1e3, 1e9]])
def test_each_point_is_a_centroid_with_at_most_k_distinct_points(spark, values):
    points_df = create_local_df(
        spark, [([value], 10**i) for i, value in enumerate(values)], POINTS_SCHEMA
    )
    for seed in range(3):
        assert_rows(
            kmeans.fit_centres(points_df, k=4, seed=seed), [[value] for value in values]
        )


@pytest.mark.parametrize("copies", [4000, 10**9])
def test_low_weight_outliers_do_not_form_separate_clusters(spark, copies):
    inliers = [
        ([10.0 * group + i / 100], copies) for group in range(4) for i in range(10)
    ]
    outliers = [([50 + i / 100], 1) for i in range(400)]
    centroids = kmeans.fit_centres(
        create_local_df(spark, inliers + outliers, POINTS_SCHEMA), k=4
    )
    values, weights = map(np.array, zip(*inliers, *outliers))
    groups = np.minimum(values[:, 0] // 10, 3)
    assert_rows(
        centroids,
        [
            [np.average(values[groups == i, 0], weights=weights[groups == i])]
            for i in range(4)
        ],
    )


def test_iterations_use_all_rows_regardless_of_row_count_and_partitioning(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 2))
    weights = rng.integers(1, 2000, 300)
    rows = np.repeat(vectors, weights, axis=0)
    assert len(rows) > 250_000

    def create_points_df(factor: int):
        return create_local_df(
            spark, zip(vectors.tolist(), (weights * factor).tolist()), POINTS_SCHEMA
        )

    initial_centroids = kmeans.init_centres(create_points_df(1), k=4)
    for n_iterations, points_df in (
        (1, create_points_df(1)),
        (3, create_points_df(10**6).repartition(3)),
    ):
        expected = brute_force.run_lloyd(rows, initial_centroids, n_iterations)
        assert np.array(
            kmeans.fit_centres(points_df, max_iterations=n_iterations)
        ) == pytest.approx(expected)


def test_cluster_summary_is_consistent_with_reported_centroids(spark, filled_dir):
    _, unscaled, points = brute_force.listings(filled_dir)
    rows = sorted(segments.kmeans_cluster_summary(spark, filled_dir).collect())
    centroids = brute_force.standardize(np.array([row[3:] for row in rows]), unscaled)
    assert_rows(
        [row[:3] for row in rows],
        [(i, *cost) for i, _, *cost in brute_force.cluster_costs(points, centroids)],
    )
    assert len(rows) == 4
    assert sum(row.wssse for row in rows) <= MAX_COST_SHARES[4] * (points**2).sum()


def test_cost_is_within_threshold_for_each_k(spark, sample_dir):
    _, _, points = brute_force.listings(sample_dir)
    rows = sorted(segments.kmeans_choose_k(spark, sample_dir).collect())
    for k, max_share in MAX_COST_SHARES.items():
        clusters = [row for row in rows if row.k == k]
        assert len(clusters) == k
        assert_rows(
            [row[1:] for row in clusters],
            brute_force.cluster_costs(points, [row.centre for row in clusters]),
        )
        assert sum(row.wssse for row in clusters) <= max_share * (points**2).sum()


def test_all_edge_case_listings_are_assigned_for_each_k(spark, awkward_dir):
    _, _, points = brute_force.listings(awkward_dir)
    rows = sorted(segments.kmeans_choose_k(spark, awkward_dir).collect())
    assert Counter(row.k for row in rows) == {k: k for k in MAX_COST_SHARES}
    centroids = {k: [row.centre for row in rows if row.k == k] for k in MAX_COST_SHARES}
    assert_rows(
        rows,
        [
            (k, *cluster)
            for k in centroids
            for cluster in brute_force.cluster_costs(points, centroids[k])
        ],
    )


def test_weighted_silhouette_matches_mllib_on_expanded_rows(spark):
    weighted = [
        ([0.0, 1.0], 40),
        ([1.0, 1.5], 2),
        ([2.5, 0.0], 1),
        ([4.0, 0.5], 7),
        ([5.0, 1.0], 3),
        ([40.0, 9.0], 1),
    ]
    centroids = [[0.0, 0.0], [4.0, 0.0], [-50.0, 0.0], [30.0, 0.0]]
    rows_df = create_local_df(
        spark,
        [(vector, 1) for vector, n_rows in weighted for _ in range(n_rows)],
        POINTS_SCHEMA,
    )
    assigned_df = kmeans.assign(rows_df, centroids).withColumn(
        "features", array_to_vector("scaled")
    )
    expected = ClusteringEvaluator(predictionCol="cluster").evaluate(assigned_df)
    points_df = create_local_df(spark, weighted, POINTS_SCHEMA)
    assert cluster_reports.silhouette(points_df, centroids) == pytest.approx(expected)
    assert cluster_reports.silhouette(points_df, [[0.0, 0.0], [-50.0, 0.0]]) is None


def test_silhouette_selects_true_k_for_well_separated_clusters(spark, tmp_path):
    engine_specs = [
        (hp + i % 5, rpm + i % 7)
        for hp, rpm in ((60, 4000), (130, 6000), (200, 4000))
        for i in range(35)
    ]
    cars = [
        (
            key,
            "make",
            "gas",
            "std",
            "two",
            "sedan",
            "fwd",
            "four",
            str(hp),
            str(rpm),
            "20",
            None,
            None,
        )
        for key, (hp, rpm) in enumerate(engine_specs)
    ]
    rows = segments.kmeans_silhouette(
        spark, awkward_tables.write(tmp_path, {"auto_specs": cars})
    ).collect()
    assert_rows(
        [(row.k, row.is_best) for row in rows], [(k, k == 3) for k in range(2, 9)]
    )


def test_category_mix_counts_each_listing_once_per_category(spark, filled_dir):
    rows = segments.kmeans_category_mix(spark, filled_dir).collect()
    centroids = [
        centroid
        for _, centroid in sorted({row.cluster: row.centre for row in rows}.items())
    ]
    clusters = brute_force.find_nearest_centroids(
        brute_force.listings(filled_dir)[2], centroids
    )[0].tolist()
    expected = []
    for category in segments.CATEGORICAL_COLUMNS:
        sql = f"WITH {inputs_sql.LISTINGS_CTE} SELECT {category} FROM listings ORDER BY spec_id"
        values = [value for (value,) in run_sql(filled_dir, sql).fetchall()]
        for (cluster, value), n_rows in Counter(zip(clusters, values)).items():
            share = n_rows / clusters.count(cluster)
            lift = share * len(values) / values.count(value)
            expected.append(
                (cluster, category, value, n_rows, share, lift, centroids[cluster])
            )
    assert_rows(rows, expected)


def test_outliers_are_farthest_points_from_their_centroid(spark, filled_dir):
    keys, _, points = brute_force.listings(filled_dir)
    rows = segments.kmeans_outliers(spark, filled_dir).collect()
    centroids = [
        centroid
        for _, centroid in sorted({row.cluster: row.centre for row in rows}.items())
    ]
    clusters, distances = brute_force.find_nearest_centroids(points, centroids)
    expected = []
    for cluster, centroid in enumerate(centroids):
        farthest = sorted(
            zip(-distances[clusters == cluster], keys[clusters == cluster])
        )[:10]
        expected += [
            (cluster, rank, key, -neg_dist, centroid)
            for rank, (neg_dist, key) in enumerate(farthest, start=1)
        ]
    assert_rows(rows, expected)


def test_each_make_is_clustered_independently(spark, filled_dir):
    keys, _, points = brute_force.listings(filled_dir)
    rows = sorted(segments.kmeans_per_make(spark, filled_dir).collect())
    assert [row.spec_id for row in rows] == list(keys)
    for make in {row.make for row in rows}:
        make_mask = np.array([row.make == make for row in rows])
        clusters = np.array([row.cluster for row in rows])[make_mask]
        n_distinct = len(np.unique(points[make_mask], axis=0))
        assert (
            len(np.unique(np.column_stack([points[make_mask], clusters]), axis=0))
            == n_distinct
        )
        assert set(clusters) == set(range(min(4, n_distinct)))
        if make_mask.sum() >= 100 and n_distinct > 1:
            assignment_agreement, unexplained_ratio = fit_quality(
                points[make_mask], clusters
            )
            assert assignment_agreement >= 0.9
            assert unexplained_ratio <= 0.7


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_grouped_kmeans_matches_reference_lloyd_for_skewed_groups(
    spark, max_broadcast_bytes
):
    rng = np.random.default_rng(2)
    sizes = {"nine tenths": 900, None: 90, "one": 1, "two": 2, "three": 3, "four": 4}
    vectors = {make: rng.normal(size=(size, 2)) for make, size in sizes.items()}
    rows = [
        (make, vector, 1 + i % 3)
        for make in sizes
        for i, vector in enumerate(vectors[make].tolist())
    ]
    model = GroupedKMeans(
        create_local_df(spark, rows, f"make string, {POINTS_SCHEMA}"),
        "make",
        2,
        4,
        max_broadcast_bytes,
    )
    initial_centroids = {
        group.make: group.centres for group in model.start().groups.collect()
    }
    refined = model.refine(max_iterations=3, min_gain=0).groups.collect()
    assert Counter(group.make for group in refined) == Counter(sizes.keys())
    for group in refined:
        points = np.repeat(
            vectors[group.make], 1 + np.arange(sizes[group.make]) % 3, axis=0
        )
        assert (
            len(np.unique(group.centres, axis=0))
            == len(group.centres)
            == min(4, sizes[group.make])
        )
        assert np.array(group.centres) == pytest.approx(
            brute_force.run_lloyd(points, initial_centroids[group.make], iterations=3)
        )


def test_wide_vectors_are_clustered(spark, filled_dir):
    keys, points = zip(
        *sorted(run_sql(filled_dir, preparation_sql.SCALED_EMBEDDINGS).fetchall())
    )
    actual_keys, clusters, distances = zip(
        *sorted(segments.wide_vectors_kmeans(spark, filled_dir).collect())
    )
    assert actual_keys == keys
    assert set(clusters) == {0, 1, 2, 3}
    assignment_agreement, unexplained_ratio = fit_quality(
        np.array(points), np.array(clusters)
    )
    assert assignment_agreement >= 0.95
    assert unexplained_ratio <= 0.99
    assert sum(distances) == pytest.approx(
        unexplained_ratio * (np.array(points) ** 2).sum(), rel=0.01
    )
