"""Term statistics and TF-IDF over the exact vocabulary, without feature hashing.

*Documents* are rows with a ``words`` array. The vocabulary grows with the corpus and term frequencies are
heavily skewed, so terms are counted with map-side aggregation and joined back through `lookup_join`.

A sentinel *null term* is appended to every document. Its document frequency gives the total number of
documents, which avoids a second scan of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.text import inverse_document_frequency
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import top_n_per_group
from fitloom.runtime import materialize

_DISTINCT_TERMS_SQL = "array_append(array_distinct(words), NULL)"
_TOKENS_PER_TASK = 1_500_000


def explode_tokens(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per token, as ``term``, with its document's ``keys``."""
    # With a plain explode, Spark infers a filter on the array and tokenises every text again to evaluate it.
    return documents.select(*keys, F.explode_outer("words").alias("term")).where(
        F.isnotnull("term")
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each ``term`` as ``term_count``."""
    return (
        explode_tokens(documents).groupBy("term").agg(F.count("*").alias("term_count"))
    )


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return each ``term`` with its ``term_count``, document frequency (``doc_freq``) and ``idf``."""
    term_stats = materialize(_compute_term_statistics(documents))
    (n_docs,) = _collect_null_term_totals(term_stats, "doc_freq")
    idf = inverse_document_frequency(F.lit(n_docs), F.col("doc_freq"))
    return term_stats.where(F.isnotnull("term")).withColumn("idf", idf)


def compute_term_frequencies(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per document and distinct ``term``, with its term frequency ``tf``.

    Counts come from run-length encoding each document's sorted tokens. This avoids a shuffle and keeps
    documents with duplicate ``keys`` separate.
    """
    run_ends = "array_remove(transform(terms, (term, i) -> if(term <=> get(terms, i + 1), 0, i + 1)), 0)"
    runs = "transform(ends, (e, i) -> struct(terms[e - 1] AS term, e - ifnull(get(ends, i - 1), 0) AS tf))"
    return (
        documents.withColumn("terms", F.sort_array("words"))
        .withColumn("ends", F.expr(run_ends))
        .select(*keys, F.inline(F.expr(runs)))
    )


def compute_tfidf(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the output of `compute_term_frequencies` with an unnormalised ``tfidf`` weight."""
    idf_weights = vocabulary(documents).drop("term_count")
    weighted_df = lookup_join(
        compute_term_frequencies(documents, keys), idf_weights, "term", uses="doc_freq"
    )
    return weighted_df.select(
        *keys, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def find_top_terms(documents: DataFrame, key: str, n: int) -> DataFrame:
    """Return the top ``n`` terms per group by summed TF-IDF, breaking ties by term in code point order.

    There are nearly as many (group, term) pairs as tokens, and they use far more memory than the stored text.
    The partition count for aggregation and ranking is therefore based on the token count, not the input files.
    """
    (n_tokens,) = documents.agg(F.sum(F.array_size("words"))).first()
    n_tasks = max(
        (n_tokens or 0) // _TOKENS_PER_TASK + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    # Salt with the input partition ID so large groups stay split until each partition is reduced to distinct terms.
    salted_df = documents.withColumn("_part", F.spark_partition_id()).repartition(
        n_tasks, key, "_part"
    )
    term_stats = materialize(
        _compute_term_statistics(salted_df, [key, "_part"]).drop("_part")
    )
    (n_docs,) = _collect_null_term_totals(term_stats, "doc_freq")
    partial_counts = term_stats.where(F.isnotnull("term"))
    idf = inverse_document_frequency(F.lit(n_docs), F.sum("doc_freq"))
    idf_weights = materialize(
        partial_counts.groupBy("term").agg(
            idf.alias("idf"), F.count("*").alias("n_parts")
        )
    )
    group_counts = (
        partial_counts.repartition(n_tasks, key, "term")
        .groupBy(key, "term")
        .agg(F.sum("term_count").alias("term_count"))
    )
    weighted_df = lookup_join(group_counts, idf_weights, "term", uses="n_parts").select(
        key, "term", "term_count", (F.col("term_count") * F.col("idf")).alias("tfidf")
    )
    top_terms = top_n_per_group(weighted_df, [key], [F.desc("tfidf"), F.asc("term")], n)
    return top_terms.select(key, "place", "term", "term_count", "tfidf")


def compute_label_correlations(documents: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each term's presence with the binary ``label``; null if either is constant.

    For two binary variables the coefficient needs only four counts, so no rows are generated for absent terms.
    """
    term_stats = materialize(
        documents.selectExpr("label", f"explode_outer({_DISTINCT_TERMS_SQL}) AS term")
        .groupBy("term")
        .agg(
            F.count("*").alias("doc_freq"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
        )
    )
    n_docs, n_positive = map(
        float, _collect_null_term_totals(term_stats, "doc_freq", "n_positive")
    )
    doc_freq = F.col("doc_freq")
    scaled_cov = F.col("n_positive") * n_docs - doc_freq * n_positive
    scaled_var_product = (
        doc_freq * (n_docs - doc_freq) * (n_positive * (n_docs - n_positive))
    )
    return term_stats.where(F.isnotnull("term")).withColumn(
        "correlation", F.try_divide(scaled_cov, F.sqrt(scaled_var_product))
    )


def _compute_term_statistics(
    documents: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``term_count`` and ``doc_freq`` per group and ``term``, including the null term.

    Each document's tokens are concatenated with its distinct terms, so one aggregation yields both counts
    without shuffling (document, term) pairs.
    """
    exploded_df = documents.withColumn("n_tokens", F.size("words")).selectExpr(
        *keys,
        "n_tokens",
        f"posexplode(words || {_DISTINCT_TERMS_SQL}) AS (index, term)",
    )
    is_token = F.col("index") < F.col("n_tokens")
    return exploded_df.groupBy(*keys, "term").agg(
        F.count_if(is_token).alias("term_count"),
        F.count_if(~is_token).alias("doc_freq"),
    )


def _collect_null_term_totals(term_stats: DataFrame, *columns: str) -> list[int]:
    return [
        total or 0
        for total in term_stats.where(F.isnull("term"))
        .agg(*map(F.sum, columns))
        .first()
    ]
