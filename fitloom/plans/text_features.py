"""Text features for the sentiment classifier: tokens, vocabulary, and hashed or exact TF-IDF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.splits import TRAIN
from fitloom.functions.text import remove_empty_tokens
from fitloom.operators import hashing, sketches, terms
from fitloom.operators.forest import DEFAULT_SETTING
from fitloom.operators.tuning import CANDIDATES
from fitloom.plans.inputs import load_labelled_documents, filter_split

CANDIDATE_NUM_FEATURES = (*CANDIDATES["num_features"], hashing.DEFAULT_WIDTH)
TERMS_PER_AUTHOR = 3
FREQUENT_TERM_SHARE = 0.001


def tweets_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled message's lowercase tokens in their original order."""
    return load_labelled_documents(spark, data_dir).select(
        "tweet_id", "words", F.size("words").alias("n_tokens")
    )


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full vocabulary with term counts, document frequencies and IDF weights."""
    return terms.vocabulary(load_labelled_documents(spark, data_dir))


def tweets_hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message as a sparse vector of hashed term counts, without building a vocabulary."""
    return hashing.hashed_counts(load_labelled_documents(spark, data_dir)).select(
        "tweet_id", "buckets", "counts"
    )


def tweets_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's hashed TF-IDF features for both splits, fitting IDF on the training set only."""
    num_features = DEFAULT_SETTING.num_features
    hashed_df = hashing.hashed_counts(
        load_labelled_documents(spark, data_dir), num_features
    )
    tfidf_df = hashing.with_tfidf_weights(
        hashed_df, filter_split(hashed_df, TRAIN), num_features
    )
    return tfidf_df.select("tweet_id", "split_name", "buckets", "weights")


def tweets_exact_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's TF-IDF over the exact vocabulary, keeping terms readable and avoiding hash collisions."""
    return terms.compute_tfidf(load_labelled_documents(spark, data_dir), ["tweet_id"])


def hash_width_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vocabulary hash collisions for each candidate ``num_features``, ahead of any tuning."""
    return hashing.collisions(
        terms.count_terms(load_labelled_documents(spark, data_dir)),
        CANDIDATE_NUM_FEATURES,
    )


def term_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's correlation with the label to show which terms predict sentiment."""
    return terms.compute_label_correlations(load_labelled_documents(spark, data_dir))


def author_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top three terms by total TF-IDF."""
    docs_df = load_labelled_documents(spark, data_dir, keep=["author_id"])
    docs_df = docs_df.withColumn("words", remove_empty_tokens("words"))
    return terms.find_top_terms(docs_df, "author_id", TERMS_PER_AUTHOR)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative vocabulary size, to help choose the number of hashed features."""
    docs_df = load_labelled_documents(spark, data_dir, keep=["posted_at"])
    dated_docs_df = docs_df.withColumn("post_date", F.col("posted_at").cast("date"))
    return sketches.estimate_vocabulary_growth(dated_docs_df, "post_date")


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that make up at least 0.1% of each label's tokens, without counting every term."""
    return sketches.find_frequent_terms(
        load_labelled_documents(spark, data_dir), ["label"], FREQUENT_TERM_SHARE
    )
