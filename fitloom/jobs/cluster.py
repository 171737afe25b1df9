"""Clustering jobs that fit market segments on raw car listings and assign new listings to them."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.jobs.run import JobRun
from fitloom.operators import cluster_reports, kmeans
from fitloom.operators.scaling import SCALER_SCHEMA, Scaler
from fitloom.plans.inputs import LISTING_FEATURES
from fitloom.plans.intake import delivered_lines
from fitloom.runtime import cached, new_shared_path, releasing_scratch
from fitloom.sources.datasets import AUTO_SPECS
from fitloom.sources.tables import read_raw_table

_MODEL_SCHEMA = f"scaler struct<{SCALER_SCHEMA}>, centres array<array<double>>"


def cluster_listings(
    run: JobRun,
    raw_df: DataFrame,
    k: int = kmeans.DEFAULT_K,
    seed: int = kmeans.DEFAULT_SEED,
) -> DataFrame:
    """Add row ids to valid listings, standardise them, fit ``k`` clusters, and return the cluster assignments."""
    listings = run.admit(raw_df, AUTO_SPECS, numbered=True)
    clustered_df = assign_listing_clusters(
        listings, *_fit_and_save(run, listings, k, seed)
    )
    predictions = run.store_predictions(
        clustered_df.select(
            "spec_id", "row_id", *LISTING_FEATURES, "cluster", "sq_distance"
        )
    )
    run.finish()
    return predictions


def load_cluster_model(spark: SparkSession, path: str) -> tuple[Scaler, kmeans.Centres]:
    """Load the scaler and cluster centres saved by a job."""
    (model_row,) = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
    return Scaler(*model_row.scaler), model_row.centres


def assign_listing_clusters(
    listings: DataFrame, scaler: Scaler, centres: kmeans.Centres
) -> DataFrame:
    """Add each valid listing's nearest ``cluster``, ``centre`` and ``sq_distance``; empty if there are no centres."""
    clustered_df = kmeans.assign(
        _with_scaled_features(listings, scaler), centres
    ).where(F.lit(bool(centres)))
    return clustered_df.withColumn(
        "centre", kmeans.get_centre(F.col("cluster"), centres)
    )


@releasing_scratch()
def auto_cluster_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster raw car listings into four market segments and return each listing with its segment."""
    run = JobRun(spark, output_dir or new_shared_path(spark, "cluster"))
    return cluster_listings(run, read_raw_table(spark, data_dir, AUTO_SPECS))


@releasing_scratch()
def segments_assign_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Fit and save a four-segment model, then use it to assign each incoming listing to a segment."""
    run = JobRun(spark, output_dir or new_shared_path(spark, "segment-assignment"))
    train_df = run.admit(read_raw_table(spark, data_dir, AUTO_SPECS), AUTO_SPECS)
    _fit_and_save(run, train_df, kmeans.DEFAULT_K, kmeans.DEFAULT_SEED)

    incoming_df = run.admit_lines(
        delivered_lines(spark, data_dir, AUTO_SPECS, csv_path), AUTO_SPECS
    )
    clustered_df = assign_listing_clusters(
        incoming_df, *load_cluster_model(spark, run.model_path)
    )
    assignments = run.store_predictions(
        clustered_df.select("file_id", "line_no", "cluster", "centre", "sq_distance")
    )
    run.finish()
    return assignments


def _fit_and_save(
    run: JobRun, listings: DataFrame, k: int, seed: int
) -> tuple[Scaler, kmeans.Centres]:
    points, scaler = kmeans.build_standardized_points(listings, LISTING_FEATURES)
    run.report("vectors", [{"n_vectors": scaler.n_rows}])
    run.report("scaling", scaler.describe(LISTING_FEATURES))
    run.preview("scaled_preview", _with_scaled_features(listings, scaler))

    with cached(points):
        centres = kmeans.fit_centres(points, k, seed)
        clusters = [
            row.asDict()
            for row in sorted(
                cluster_reports.compute_cluster_costs(points, centres).collect()
            )
        ]
    run.report("clusters", clusters)
    run.report("cost", [{"wssse": sum(cluster["wssse"] for cluster in clusters)}])
    run.store_model((astuple(scaler), centres), _MODEL_SCHEMA)
    return scaler, centres


def _with_scaled_features(listings: DataFrame, scaler: Scaler) -> DataFrame:
    return listings.withColumn("scaled", scaler.scale(F.array(*LISTING_FEATURES)))
