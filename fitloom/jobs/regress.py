"""Regression jobs that fit a ridge model of miles per gallon on raw fuel tests and evaluate it on incoming files."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.splits import TRAIN, Split
from fitloom.jobs.run import JobRun
from fitloom.operators.moments import (
    Moments,
    merge_moments,
    collect_moments_by_key,
    compute_total_moments,
)
from fitloom.operators.ridge import DEFAULT_REG_PARAM, RIDGE_SCHEMA, RidgeModel
from fitloom.operators.scaling import SCALER_SCHEMA, Scaler
from fitloom.plans import fuel
from fitloom.plans.inputs import (
    FUEL_FEATURES,
    FUEL_LABEL,
    FUEL_NUMERIC_COLUMNS,
    FUEL_SPLIT,
    filter_split,
    with_split,
)
from fitloom.plans.intake import delivered_lines
from fitloom.runtime import new_shared_path, releasing_scratch, write_table
from fitloom.sources.datasets import AUTO_MPG, DEFAULT_HORSEPOWER
from fitloom.sources.tables import read_raw_table

_MODEL_SCHEMA = f"scaler struct<{SCALER_SCHEMA}>, ridge struct<{RIDGE_SCHEMA}>"


def regress_fuel_tests(
    run: JobRun,
    raw_df: DataFrame,
    reg_param: float = DEFAULT_REG_PARAM,
    unknown_horsepower: float = DEFAULT_HORSEPOWER,
    split: Split = FUEL_SPLIT,
) -> DataFrame:
    """Fit the fuel model on the training set and return predictions for the test set.

    Moments for both splits are computed in one pass. Correlations, scaling, the fit and R2 are derived from them.
    """
    dataset = AUTO_MPG.with_field("horsepower", fill=unknown_horsepower)
    fuel_df = with_split(run.admit(raw_df, dataset), AUTO_MPG.key, split)
    moments_by_split = collect_moments_by_key(
        fuel_df, "split_name", FUEL_NUMERIC_COLUMNS
    )
    total_moments = merge_moments(moments_by_split.values())
    correlations = [
        {
            "feature": column,
            "correlation": (
                total_moments.correlation(FUEL_LABEL, column) if total_moments else None
            ),
        }
        for column in FUEL_NUMERIC_COLUMNS
    ]
    run.report("correlations", correlations)

    model = _fit_and_save(
        run, filter_split(fuel_df, TRAIN), moments_by_split.get(TRAIN), reg_param
    )
    run.report(
        "fit_quality", fuel.build_fit_metrics_table(run.spark, model, moments_by_split)
    )

    scored_df = fuel.predict_test_rows(fuel_df, model)
    predictions = run.store_predictions(
        scored_df.select("car_id", "label", *FUEL_FEATURES, "prediction")
    )
    run.finish()
    return predictions


def load_fuel_model(spark: SparkSession, path: str) -> tuple[Scaler, RidgeModel | None]:
    """Load the scaler and model saved by a job. The model is None if the training set was empty."""
    (model_row,) = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
    return Scaler(*model_row.scaler), model_row.ridge and RidgeModel(*model_row.ridge)


def compute_file_diagnostics(
    fuel_df: DataFrame, scaler: Scaler, model: RidgeModel | None
) -> DataFrame:
    """Compute each feature's drift (mean z-score against the training set) and the model's errors per ``file_id``."""
    scaled = scaler.scale(F.array(*FUEL_FEATURES))
    error = F.col(FUEL_LABEL) - F.col("prediction")
    drift_metrics = [
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(scaler.means[i]).cast("double").alias("train_mean"),
            F.lit(scaler.stds[i]).cast("double").alias("train_std"),
            F.count("*").alias("n_rows"),
            F.avg(scaled[i]).alias("mean_z"),
            F.avg(error).alias("mean_error"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
        for i, name in enumerate(FUEL_FEATURES)
    ]
    scored_df = fuel.with_prediction(fuel_df, model).where(F.lit(model is not None))
    return (
        scored_df.groupBy("file_id")
        .agg(F.array(*drift_metrics).alias("shifts"))
        .select("file_id", F.inline("shifts"))
    )


@releasing_scratch()
def mpg_regression_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge model of miles per gallon on raw fuel tests and return predictions for the test set."""
    run = JobRun(spark, output_dir or new_shared_path(spark, "regress"))
    return regress_fuel_tests(run, read_raw_table(spark, data_dir, AUTO_MPG))


@releasing_scratch()
def mpg_delivery_check_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Fit and save the fuel model, then report feature drift and prediction error for each incoming file."""
    run = JobRun(spark, output_dir or new_shared_path(spark, "delivery-check"))
    train_df = run.admit(read_raw_table(spark, data_dir, AUTO_MPG), AUTO_MPG)
    _fit_and_save(
        run,
        train_df,
        compute_total_moments(train_df, fuel.MODEL_COLUMNS),
        DEFAULT_REG_PARAM,
    )

    incoming_df = run.admit_lines(
        delivered_lines(spark, data_dir, AUTO_MPG, csv_path), AUTO_MPG
    )
    diagnostics = compute_file_diagnostics(
        incoming_df, *load_fuel_model(spark, run.model_path)
    )
    saved_df = write_table(diagnostics, f"{run.folder}/file_checks")
    run.finish()
    return saved_df


def _fit_and_save(
    run: JobRun, train_df: DataFrame, moments: Moments | None, reg_param: float
) -> RidgeModel | None:
    """Fit the model from the ``moments`` of ``train_df``, then report and save it with its scaler."""
    null_stats = [None] * len(FUEL_FEATURES)
    scaler = Scaler(0, null_stats, null_stats)
    if moments:
        feature_moments = moments.select(FUEL_FEATURES)
        scaler = Scaler(
            moments.n_rows,
            feature_moments.means.tolist(),
            feature_moments.stds.tolist(),
        )
    vectors = train_df.select(
        "car_id",
        F.col(FUEL_LABEL).alias("label"),
        F.array(*FUEL_FEATURES).alias("features"),
    )
    run.preview("vector_preview", vectors)
    run.report("scaling", scaler.describe(FUEL_FEATURES))
    run.preview(
        "scaled_preview",
        vectors.withColumn("scaled_features", scaler.scale(F.col("features"))),
    )

    model = fuel.fit_fuel_model(moments, reg_param)
    run.report("coefficients", fuel.build_coefficient_table(run.spark, model))
    run.store_model((astuple(scaler), model and astuple(model)), _MODEL_SCHEMA)
    return model
