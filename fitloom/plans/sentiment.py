"""Tuning, training, interpretation and inference for the sentiment classifier.

Each random forest trains on at most ``max_training_rows`` labelled messages. All test and feed rows are scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.splits import TEST, TRAIN
from fitloom.operators import hashing, metrics, terms
from fitloom.operators.forest import (
    DEFAULT_SETTING,
    MAX_TRAINING_ROWS,
    ForestSetting,
    TextForest,
    train_forest,
)
from fitloom.operators.forest_nodes import node_table
from fitloom.operators.ridge import score_sparse_ridge
from fitloom.operators.tuning import (
    grid_search,
    score_within_forest,
    setting_grid,
    tuned_forest,
)
from fitloom.plans.inputs import (
    MESSAGE_SPLIT,
    load_labelled_documents,
    filter_split,
    with_tokens,
)
from fitloom.runtime import new_shared_path, create_local_df, materialize, write_table
from fitloom.sources.datasets import TWEET_FEED
from fitloom.sources.tables import read_table

FOREST_SIZE_GRID = setting_grid(
    [DEFAULT_SETTING.num_features], (5, 10, 20, 30, 50), (2, 4, 6, 8, 10)
)


def sentiment_forest_untuned(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train a forest with default hyperparameters and return its test set confusion matrix and accuracy."""
    docs_df = load_labelled_documents(spark, data_dir)
    model = train_forest(
        filter_split(docs_df, TRAIN), max_training_rows=max_training_rows
    )
    predictions_df = model.predict(filter_split(docs_df, TEST))
    confusion = (
        metrics.confusion_counts(predictions_df)
        .withColumn("accuracy", metrics.accuracy_of_counts())
        .first()
    )
    counts_by_label = {
        0.0: (confusion.true_negatives, confusion.false_positives),
        1.0: (confusion.false_negatives, confusion.true_positives),
    }
    return create_local_df(
        spark,
        [
            (label, sum(counts), *counts, confusion.accuracy)
            for label, counts in counts_by_label.items()
            if any(counts)
        ],
        "label double, n_rows bigint, n_predicted_0 bigint, n_predicted_1 bigint, accuracy double",
    )


def sentiment_grid_search(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Report ROC AUC on both training folds for all twelve hyperparameter combinations, and identify the best."""
    train_df = filter_split(load_labelled_documents(spark, data_dir), TRAIN)
    return grid_search(
        train_df, MESSAGE_SPLIT.n_folds, max_training_rows=max_training_rows
    ).to_table(spark)


def sentiment_forest_size_curve(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Compute test ROC AUC for 25 forest sizes from a single fit, to find the smallest model worth serving."""
    docs_df = load_labelled_documents(spark, data_dir)
    model = train_forest(
        filter_split(docs_df, TRAIN),
        max(FOREST_SIZE_GRID),
        max_training_rows=max_training_rows,
    )
    scores_df = score_within_forest(
        model, filter_split(docs_df, TEST).select("label", "words"), FOREST_SIZE_GRID
    )
    return metrics.roc_area(materialize(scores_df), ForestSetting._fields)


def sentiment_best_model_trees(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Export the tuned forest as a node table with enough detail for auditing or external scoring."""
    train_df = filter_split(load_labelled_documents(spark, data_dir), TRAIN)
    model, search_result = tuned_forest(
        train_df, MESSAGE_SPLIT.n_folds, max_training_rows=max_training_rows
    )
    return node_table(spark, model).select(*search_result.best.to_columns(), "*")


def sentiment_forest_importance(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Return each hashed feature's Gini importance and the most frequent term in its hash bucket."""
    docs_df = load_labelled_documents(spark, data_dir)
    scores = (
        train_forest(docs_df, max_training_rows=max_training_rows)
        .forest.featureImportances.toArray()
        .tolist()
    )
    importances_df = create_local_df(
        spark, enumerate(scores), "bucket int, importance double"
    )
    top_terms_df = hashing.bucket_top_terms(
        terms.count_terms(docs_df), DEFAULT_SETTING.num_features
    )
    return importances_df.join(top_terms_df, "bucket", "left").select(
        "bucket", "top_term", "importance"
    )


def feed_batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train on all labelled messages, save the model, and reload it to batch score the feed backlog."""
    base_dir = output_dir or new_shared_path(spark, "feed-backlog")
    train_forest(
        load_labelled_documents(spark, data_dir), max_training_rows=max_training_rows
    ).save(f"{base_dir}/model")
    predictions_df = score_feed(
        TextForest.load(f"{base_dir}/model"), read_table(spark, data_dir, TWEET_FEED)
    )
    return write_table(predictions_df, f"{base_dir}/predictions")


def score_feed(model: TextForest, feed_df: DataFrame) -> DataFrame:
    """Return the ``probability`` and ``prediction`` for each feed message with non-null text."""
    messages_df = feed_df.where(F.isnotnull("tweet")).select(
        "tweet_id", "received_at", "tweet"
    )
    return model.predict(with_tokens(messages_df))


def sentiment_ridge_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a ridge model on hashed term counts, a cheap, reproducible baseline for the forest."""
    hashed_df = hashing.hasher(DEFAULT_SETTING.num_features).transform(
        load_labelled_documents(spark, data_dir)
    )
    scored_df = score_sparse_ridge(
        filter_split(hashed_df, TRAIN),
        filter_split(hashed_df, TEST),
        "term_counts",
        "label",
    )
    return scored_df.select("tweet_id", "label", "score")
