"""Incremental training of the fuel model and the car segments on streaming data.

Each batch loads the state stored by earlier batches and writes its own version. Retrying a batch after
a failure therefore does not double-count any rows.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fitloom.operators import cluster_reports, kmeans
from fitloom.operators.moments import MOMENTS_SCHEMA, Moments, compute_total_moments
from fitloom.operators.scaling import SCALER_SCHEMA, Scaler, fit_scaler
from fitloom.operators.validation import clean
from fitloom.plans.fuel import MODEL_COLUMNS, fit_fuel_model
from fitloom.plans.inputs import LISTING_FEATURES, load_listings
from fitloom.runtime import cached, new_shared_path, create_local_df
from fitloom.sources.datasets import AUTO_MPG, AUTO_SPECS
from fitloom.sources.tables import read_stream
from fitloom.sources.versions import VersionedTable
from fitloom.streaming.job import StreamJob

# Number of model versions to retain, which bounds storage for long-running jobs.
MAX_RETAINED_MODELS = 100

_CENTROIDS_SCHEMA = "cluster int, centre array<double>, n_rows bigint"


class StreamingRidge(StreamJob):
    """Refits the fuel model on all fuel tests so far. Moments are stored with the model, so no row is read twice."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        terms_ddl = "terms array<struct<term string, coefficient double, mean_value double, std_value double>>"
        self._models = VersionedTable(
            spark,
            f"{folder}/models",
            f"{MOMENTS_SCHEMA}, {terms_ddl}",
            MAX_RETAINED_MODELS,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            clean(stream_df, AUTO_MPG)
            .select(*MODEL_COLUMNS)
            .writeStream.foreachBatch(self._refit)
        )

    def _refit(self, batch_df: DataFrame, batch_id: int) -> None:
        moments = compute_total_moments(batch_df, MODEL_COLUMNS)
        if moments is None:
            return
        if previous_row := self._models.read_newest(before=batch_id).first():
            moments = Moments.from_row(previous_row, MODEL_COLUMNS).merge(moments)
        model = fit_fuel_model(moments)
        features = zip(model.features, model.coefficients, moments.means, moments.stds)
        self._models.store(
            batch_id,
            [
                (
                    *moments.to_row(),
                    [("intercept", model.intercept, None, None), *features],
                )
            ],
        )

    def result(self) -> DataFrame:
        terms_df = self._models.read_newest().select("n_rows", F.inline("terms"))
        return terms_df.select(
            "term", "coefficient", "n_rows", "mean_value", "std_value"
        )


class StreamingKMeans(StreamJob):
    """Fits segment centroids to all listings so far in a single pass.

    Each batch is clustered together with the previous centroids, weighted by the number of rows they
    represent. The scaler is fitted on the cleaned listings in ``baseline`` or, if there are none, on the
    first non-empty batch. It is then frozen so that centroids stay comparable across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        k: int = kmeans.DEFAULT_K,
    ):
        super().__init__(spark, folder)
        self._k = k
        self._centres = VersionedTable(
            spark, f"{folder}/centres", _CENTROIDS_SCHEMA, MAX_RETAINED_MODELS
        )
        self._scaling = VersionedTable(spark, f"{folder}/scaling", SCALER_SCHEMA)
        self._scaler = self._load_or_learn_scaler(baseline)

    def _load_or_learn_scaler(self, listings_df: DataFrame) -> Scaler:
        if scaler_row := self._scaling.read_newest().first():
            return Scaler(*scaler_row)
        scaler = fit_scaler(
            listings_df, F.array(*LISTING_FEATURES), len(LISTING_FEATURES)
        )
        if scaler.n_rows:
            self._scaling.store(0, [astuple(scaler)])
        return scaler

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            clean(stream_df, AUTO_SPECS)
            .select(*LISTING_FEATURES)
            .writeStream.foreachBatch(self._update)
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._scaler.n_rows:
            self._scaler = self._load_or_learn_scaler(batch_df)
        previous_rows = sorted(self._centres.read_newest(before=batch_id).collect())
        weighted_centroids = [
            (row.centre, row.n_rows) for row in previous_rows if row.n_rows
        ]
        scaled_df = self._points(batch_df)
        with cached(
            scaled_df.union(
                create_local_df(self.spark, weighted_centroids, scaled_df.schema)
            )
        ) as points_df:
            if len(weighted_centroids) == self._k:
                centroids = kmeans.refine_centres(
                    points_df, [row.centre for row in previous_rows]
                )
            else:
                centroids = kmeans.fit_centres(points_df, self._k)
            self._centres.store(
                batch_id,
                cluster_reports.compute_cluster_costs(points_df, centroids).drop(
                    "wssse"
                ),
            )

    def _points(self, listings_df: DataFrame) -> DataFrame:
        vectors_df = kmeans.count_distinct_vectors(listings_df, LISTING_FEATURES)
        return vectors_df.select(
            self._scaler.scale(F.col("features")).alias("scaled"), "n_rows"
        )

    def result(self) -> DataFrame:
        """Return the current centroids with their cumulative row counts in ``n_rows``."""
        return self._centres.read_newest()

    def costs(self, listings_df: DataFrame) -> DataFrame:
        """Return each current centroid with the count and cost of the cleaned listings nearest to it."""
        centroids = [row.centre for row in sorted(self.result().collect())]
        return cluster_reports.compute_cluster_costs(
            self._points(listings_df), centroids
        )


def stream_ridge_refit(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Train on all available fuel tests and return the model's coefficients and scaling statistics."""
    job = StreamingRidge(spark, job_dir or new_shared_path(spark, "ridge-refit"))
    return job.catch_up(read_stream(spark, data_dir, AUTO_MPG))


def stream_kmeans(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Fit four centroids to all available listings and evaluate them on the full table."""
    listings_df = load_listings(spark, data_dir)
    job = StreamingKMeans(
        spark,
        job_dir or new_shared_path(spark, "segment-updates"),
        baseline=listings_df,
    )
    job.catch_up(read_stream(spark, data_dir, AUTO_SPECS))
    return job.costs(listings_df)
