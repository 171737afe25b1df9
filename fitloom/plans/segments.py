"""Car market segmentation using k-means on standardised listings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators import cluster_reports, kmeans
from fitloom.operators.grouped_kmeans import GroupedKMeans
from fitloom.plans.inputs import LISTING_FEATURES, load_listings
from fitloom.plans.preparation import wide_vectors_standardize
from fitloom.runtime import cached, run_concurrently, create_local_df

CATEGORICAL_COLUMNS = ("make", "fueltype", "aspire", "drive")
CANDIDATE_KS = range(2, 9)
OUTLIERS_PER_CLUSTER = 10

# Initial centroids, evenly spaced along the diagonal of the standardised feature space.
DIAGONAL_INITIAL_CENTROIDS = [
    [coordinate] * len(LISTING_FEATURES) for coordinate in (-1.5, -0.5, 0.5, 1.5)
]


def grouping_wssse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost (WSSSE) of the existing categories as a baseline for k-means."""
    return cluster_reports.compute_grouping_costs(
        load_listings(spark, data_dir, keep=CATEGORICAL_COLUMNS),
        LISTING_FEATURES,
        CATEGORICAL_COLUMNS,
    )


def kmeans_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters and return each one's size, WSSSE, and centroid in the original feature units."""
    points, scaler = kmeans.build_standardized_points(
        load_listings(spark, data_dir), LISTING_FEATURES
    )
    centroids = kmeans.fit_centres(points)
    unscaled_centroid = kmeans.get_centre(
        F.col("cluster"), [scaler.restore(centroid) for centroid in centroids]
    )
    coordinates = [
        unscaled_centroid[i].alias(name) for i, name in enumerate(LISTING_FEATURES)
    ]
    return cluster_reports.compute_cluster_costs(points, centroids).select(
        "cluster", "n_rows", "wssse", *coordinates
    )


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters from fixed initial centroids, so the result does not depend on partitioning."""
    points, _ = kmeans.build_standardized_points(
        load_listings(spark, data_dir), LISTING_FEATURES
    )
    return cluster_reports.compute_cluster_costs(
        points, kmeans.refine_centres(points, DIAGONAL_INITIAL_CENTROIDS)
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters and their WSSSE for each k from 2 to 8, to help choose k."""
    points, _ = kmeans.build_standardized_points(
        load_listings(spark, data_dir), LISTING_FEATURES
    )
    costs_df = cluster_reports.compute_costs_per_model(
        points, kmeans.fit_centres_per_k(points, CANDIDATE_KS)
    )
    return costs_df.select(
        F.lit(list(CANDIDATE_KS))[F.col("model")].alias("k"),
        "cluster",
        "centre",
        "n_rows",
        "wssse",
    )


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for each k from 2 to 8. Unlike WSSSE, it does not always favour a larger k."""
    points, _ = kmeans.build_standardized_points(
        load_listings(spark, data_dir), LISTING_FEATURES
    )
    with cached(points):
        models = kmeans.fit_centres_per_k(points, CANDIDATE_KS)
        scores = run_concurrently(
            spark, partial(cluster_reports.silhouette, points), models
        )
    scores_by_k = {
        k: score for k, score in zip(CANDIDATE_KS, scores) if score is not None
    }
    best_k = max(scores_by_k, key=scores_by_k.get, default=None)
    rows = [(k, score, k == best_k) for k, score in scores_by_k.items()]
    return create_local_df(spark, rows, "k int, silhouette double, is_best boolean")


def kmeans_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's distribution of make, fuel type, aspiration and drive, to help label the clusters."""
    cars_df = load_listings(spark, data_dir, keep=CATEGORICAL_COLUMNS)
    points, scaler = kmeans.build_standardized_points(cars_df, LISTING_FEATURES)
    centroids = kmeans.fit_centres(points)
    sizes = [
        cluster.n_rows
        for cluster in sorted(
            cluster_reports.compute_cluster_costs(points, centroids).collect()
        )
    ]
    clustered_df = kmeans.assign(
        cars_df.withColumn("scaled", scaler.scale(F.array(*LISTING_FEATURES))),
        centroids,
    )
    distribution_df = cluster_reports.compute_category_distribution(
        clustered_df, sizes, CATEGORICAL_COLUMNS
    )
    return distribution_df.withColumn(
        "centre", kmeans.get_centre(F.col("cluster"), centroids)
    )


def kmeans_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten cars in each cluster farthest from its centroid, to surface data entry errors and outliers."""
    cars_df = load_listings(spark, data_dir)
    points, scaler = kmeans.build_standardized_points(cars_df, LISTING_FEATURES)
    centroids = kmeans.fit_centres(points)
    scaled_df = cars_df.select(
        "spec_id", scaler.scale(F.array(*LISTING_FEATURES)).alias("scaled")
    )
    outliers_df = cluster_reports.find_farthest_members(
        scaled_df, points, centroids, "spec_id", OUTLIERS_PER_CLUSTER
    )
    centroid = kmeans.get_centre(F.col("cluster"), centroids)
    return outliers_df.select(
        "cluster", "place", "spec_id", "sq_distance", centroid.alias("centre")
    )


def kmeans_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means separately for each make and return each car's cluster assignment."""
    cars_df = load_listings(spark, data_dir, keep=["make"])
    points, scaler = kmeans.build_standardized_points(
        cars_df, LISTING_FEATURES, keys=["make"]
    )
    grouped_model = GroupedKMeans(points, "make", len(LISTING_FEATURES)).fit()
    scaled_df = cars_df.select(
        "spec_id", "make", scaler.scale(F.array(*LISTING_FEATURES)).alias("scaled")
    )
    return grouped_model.assign(scaled_df).select("spec_id", "make", "cluster")


def wide_vectors_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise precomputed embeddings and group them into four clusters."""
    vectors_df = wide_vectors_standardize(spark, data_dir).withColumnRenamed(
        "scaled_features", "scaled"
    )
    return kmeans.cluster_wide_vectors(vectors_df).select(
        "vec_id", "cluster", "sq_distance"
    )
