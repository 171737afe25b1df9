"""Exploratory data analysis of the model inputs: previews, class balance, correlations and quantiles."""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numbers import to_number
from fitloom.operators import sketches
from fitloom.operators.profiling import column_profile, correlations, preview
from fitloom.operators.validation import clean, build_encoding_report
from fitloom.plans import inputs
from fitloom.plans.inputs import FUEL_LABEL, FUEL_NUMERIC_COLUMNS
from fitloom.runtime import materialize
from fitloom.sources.datasets import AUTO_MPG, AUTO_SPECS, TRAINING_INPUTS, TWEETS
from fitloom.sources.tables import read_table

LISTING_MEASURES = ("hp", "rpm", "mpg_city", "mpg_hwy", "price")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def mpg_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five raw fuel tests with the lowest IDs, along with the table's row count."""
    return preview(read_table(spark, data_dir, AUTO_MPG), AUTO_MPG.key)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each training input's columns: data type, counts of null, empty and numeric values, and max length."""
    profiles = [
        column_profile(read_table(spark, data_dir, dataset)).select(
            F.lit(dataset.name).alias("source_table"), "*"
        )
        for dataset in TRAINING_INPUTS
    ]
    return reduce(DataFrame.union, profiles)


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values mapped to each binary code, to expose misspellings that are silently encoded."""
    sentiment_report = build_encoding_report(
        read_table(spark, data_dir, TWEETS), TWEETS
    )
    return sentiment_report.union(
        build_encoding_report(read_table(spark, data_dir, AUTO_SPECS), AUTO_SPECS)
    )


def author_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled messages per author to show class balance and which authors dominate the training data.

    The distinct count makes Spark aggregate by author and tweet ID first, which mitigates skew from prolific authors.
    """
    messages = clean(read_table(spark, data_dir, TWEETS), TWEETS, keep=["author_id"])
    counts = materialize(
        messages.groupBy("author_id").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
            F.count_distinct("tweet_id").alias("n_messages"),
        )
    )
    return counts.withColumn(
        "row_share", F.col("n_rows") / counts.agg(F.sum("n_rows")).scalar()
    )


def mpg_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of MPG with each numeric column, for feature selection."""
    pairs = [(FUEL_LABEL, column) for column in FUEL_NUMERIC_COLUMNS]
    corr_df = correlations(inputs.load_fuel_tests(spark, data_dir), pairs)
    return corr_df.drop("feature_a").withColumnRenamed("feature_b", "feature")


def mpg_correlations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations with MPG per model year, to check whether they are stable over time."""
    pairs = [
        (FUEL_LABEL, column)
        for column in FUEL_NUMERIC_COLUMNS
        if column not in (FUEL_LABEL, "modelyear")
    ]
    corr_df = correlations(
        inputs.load_fuel_tests(spark, data_dir), pairs, keys=["modelyear"]
    )
    return corr_df.drop("feature_a").withColumnRenamed("feature_b", "feature")


def specs_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of listing features over rows where both are non-null, to find redundant features."""
    features = {
        field.name: field.value() for field in AUTO_SPECS.fields if field.encode
    }
    features |= {column: to_number(column) for column in LISTING_MEASURES}
    typed_df = read_table(spark, data_dir, AUTO_SPECS).withColumns(features)
    return correlations(typed_df, list(combinations(features, 2)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each numeric fuel column, to reveal outliers that would distort feature scaling."""
    return sketches.estimate_quantiles(
        inputs.load_fuel_tests(spark, data_dir), FUEL_NUMERIC_COLUMNS, PERCENTILES
    )
