"""Preprocessing of raw tables into model inputs: typed rows, row ids, splits and standardised features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.splits import TRAIN
from fitloom.operators.ordering import with_row_ids
from fitloom.operators.profiling import impute_mean
from fitloom.operators.scaling import fit_scaler, standardize_wide
from fitloom.operators.validation import clean
from fitloom.plans import inputs
from fitloom.plans.inputs import (
    FUEL_FEATURES,
    FUEL_LABEL,
    LISTING_FEATURES,
    MESSAGE_SPLIT,
)
from fitloom.runtime import create_local_df
from fitloom.sources.datasets import AUTO_MPG, AUTO_SPECS, TWEETS, UNKNOWN_MARKER
from fitloom.sources.tables import read_table


def tweets_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with non-null sentiment and text; the label is 1 if the sentiment contains ``'1'``."""
    return clean(read_table(spark, data_dir, TWEETS), TWEETS)


def specs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid car listings with their five numeric clustering features."""
    return clean(read_table(spark, data_dir, AUTO_SPECS), AUTO_SPECS)


def mpg_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid fuel tests with typed columns, filling unknown horsepower with 80."""
    return clean(read_table(spark, data_dir, AUTO_MPG), AUTO_MPG)


def horsepower_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's horsepower, imputing unknown values with the observed mean instead of a constant."""
    imputed_df = impute_mean(
        read_table(spark, data_dir, AUTO_MPG), "horsepower", UNKNOWN_MARKER, "hp"
    )
    return imputed_df.select("car_id", "hp", "origin")


def specs_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive row ids to valid listings, starting at 1 and ordered by ``spec_id``."""
    return with_row_ids(
        inputs.load_listings(spark, data_dir).select("spec_id"), order_by=["spec_id"]
    )


def tweets_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages 70/30 into training and test sets, and assign each training row a validation fold."""
    split_df = inputs.with_split(
        read_table(spark, data_dir, TWEETS), "tweet_id", MESSAGE_SPLIT
    )
    fold = F.when(F.col("split_name") == TRAIN, F.col("fold"))
    return split_df.select("tweet_id", "split_name", fold.alias("fold"))


def specs_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each clustering feature."""
    scaler = fit_scaler(
        inputs.load_listings(spark, data_dir),
        F.array(*LISTING_FEATURES),
        len(LISTING_FEATURES),
    )
    statistics = zip(LISTING_FEATURES, scaler.means, scaler.stds)
    return create_local_df(
        spark,
        [(feature, scaler.n_rows, mean, std) for feature, mean, std in statistics],
        "feature string, n_rows bigint, mean_value double, std_value double",
    )


def specs_scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's raw and standardised feature vectors, fitting the scaler on the full table."""
    vectors_df = inputs.load_listings(spark, data_dir).select(
        "spec_id", F.array(*LISTING_FEATURES).alias("features")
    )
    scaler = fit_scaler(vectors_df, F.col("features"), len(LISTING_FEATURES))
    return vectors_df.withColumn("scaled_features", scaler.scale(F.col("features")))


def mpg_scale_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split fuel tests 80/20 and scale both sets, fitting only on the training set to avoid data leakage."""
    fuel_tests_df = inputs.load_fuel_tests(spark, data_dir)
    features = F.array(*FUEL_FEATURES)
    scaler = fit_scaler(
        inputs.filter_split(fuel_tests_df, TRAIN), features, len(FUEL_FEATURES)
    )
    return fuel_tests_df.withColumn("scaled", scaler.scale(features)).select(
        "car_id",
        "split_name",
        F.col(FUEL_LABEL).alias("label"),
        *[
            F.col("scaled")[i].alias(f"z_{name}")
            for i, name in enumerate(FUEL_FEATURES)
        ],
    )


def wide_vectors_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise precomputed embeddings per dimension, dropping incomplete vectors."""
    return standardize_wide(
        inputs.load_embeddings(spark, data_dir), "features", "scaled_features"
    ).drop("features")
