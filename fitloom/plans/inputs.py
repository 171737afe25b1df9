"""Input loaders for the three models, shared by all queries, jobs and streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.encoding import predicted_label
from fitloom.functions.splits import Split, fold_number, split_name
from fitloom.functions.text import tokenize
from fitloom.functions.vectors import is_valid_vector
from fitloom.operators.validation import clean
from fitloom.sources.datasets import (
    AUTO_MPG,
    AUTO_SPECS,
    EMBEDDING_DIM,
    EMBEDDINGS,
    SCORE_LOG,
    TWEETS,
)
from fitloom.sources.tables import read_table, repartition_small_scan

MESSAGE_SPLIT = Split(train_percent=70)
FUEL_SPLIT = Split(train_percent=80)

# Columns used by the car segmentation and fuel models, in feature vector order.
LISTING_FEATURES = ("doors", "body", "hp", "rpm", "mpg")
FUEL_NUMERIC_COLUMNS = (
    "mpg",
    "cylinders",
    "displacement",
    "hp",
    "weight",
    "acceleration",
    "modelyear",
)
FUEL_FEATURES = ("displacement", "weight", "acceleration")
FUEL_LABEL = "mpg"


def with_tokens(messages: DataFrame) -> DataFrame:
    """Tokenise ``tweet`` into a ``words`` column, repartitioning small scans first."""
    return repartition_small_scan(messages).withColumn("words", tokenize("tweet"))


def with_split(df: DataFrame, key: str, split: Split) -> DataFrame:
    """Add ``split_name`` and the cross-validation ``fold``, which applies only to training rows."""
    split_col = split_name(key, split.train_percent, split.seed)
    fold_col = fold_number(key, split.n_folds, split.seed)
    return df.withColumns({"split_name": split_col, "fold": fold_col})


def filter_split(df: DataFrame, name: str) -> DataFrame:
    """Filter the output of `with_split` to the training or test set."""
    return df.where(F.col("split_name") == name)


def load_labelled_documents(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load valid messages with their ``label``, ``words``, ``split_name`` and ``fold``."""
    messages = clean(read_table(spark, data_dir, TWEETS), TWEETS, keep)
    return with_split(with_tokens(messages), TWEETS.key, MESSAGE_SPLIT)


def load_listings(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load valid car listings with their `LISTING_FEATURES`."""
    return clean(read_table(spark, data_dir, AUTO_SPECS), AUTO_SPECS, keep)


def load_fuel_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid fuel tests with their `FUEL_NUMERIC_COLUMNS`, ``split_name`` and ``fold``."""
    fuel_df = clean(read_table(spark, data_dir, AUTO_MPG), AUTO_MPG)
    return with_split(fuel_df, AUTO_MPG.key, FUEL_SPLIT)


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid embeddings as ``features``, cast to ``array<double>``."""
    return (
        read_table(spark, data_dir, EMBEDDINGS)
        .where(is_valid_vector("embedding", EMBEDDING_DIM))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("features"))
    )


def with_label_and_prediction(score_log: DataFrame) -> DataFrame:
    """Keep rows with a binary ground-truth label and a score in [0, 1], and add ``label`` and ``prediction``."""
    valid_df = score_log.where("true_label IN (0, 1) AND score >= 0 AND score <= 1")
    label_cols = {"label": F.abs("true_label"), "prediction": predicted_label("score")}
    return valid_df.withColumns(label_cols).drop("true_label")


def load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the score log and apply `with_label_and_prediction`."""
    return with_label_and_prediction(read_table(spark, data_dir, SCORE_LOG))
