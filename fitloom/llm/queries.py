"""Queries that run each corpus operator on a data directory with production settings.

The operators return texts, spans and ids. These queries report them per document, with checksums in place of
large values, so that a run can be audited or compared with another.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm import (
    domains,
    fertility,
    line_quality,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    repeated_spans,
    sanitising,
    sharding,
    tables,
    token_files,
    top_k,
)
from fitloom.runtime import new_shared_path

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product of each embedding whose id is a multiple of ``query_stride``.

    Embeddings are quantised in steps of 1/256, and self-matches are excluded.
    """
    embeddings = tables.read(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantise_vector(F.col("embedding"), 256).alias("vector")
    )
    return top_k.find_top_k(
        vectors.where(F.col("vec_id") % query_stride == 0), vectors, k
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report how much was removed."""
    return repeated_spans.remove_repeated_spans(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give the target language mix while preserving corpus size."""
    docs = tables.read_documents(spark, data_dir)
    classifier = fit_language_classifier(docs)
    profiles = classifier.with_membership(docs).select(
        "doc_id", "lang", "source", "n_tokens", "membership"
    )
    sampling_rates = mixing.with_sampling_rates(
        profiles, list(LANGUAGE_WEIGHTS.values())
    )
    membership_by_language = F.map_from_arrays(
        F.array(*map(F.lit, classifier.domains)), "membership"
    )
    return sampling_rates.withColumns(
        {"membership": membership_by_language, "n_copies": mixing.n_copies()}
    )


def fit_language_classifier(docs: DataFrame) -> domains.DomainClassifier:
    """Fit a classifier on documents with a language label. It also classifies unlabelled and mixed-language ones."""
    return domains.fit_domain_classifier(
        docs.select("text", F.col("lang").alias("domain")), list(LANGUAGE_WEIGHTS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fraction of high-quality text, using a line classifier trained with a 20% holdout."""
    docs = tables.read_documents(spark, data_dir)
    model = line_quality.fit_line_quality(
        docs, tables.read(spark, data_dir, "labels").where(~_is_held_out())
    )
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII (emails, IPs, card and phone numbers), revealing terms and sanitised text."""
    kinds = [detector.kind for detector in personal_data.DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitising.sanitise(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose five-word shingles have Jaccard similarity >= 0.75."""
    return near_duplicates.find_duplicate_groups(tables.read_documents(spark, data_dir))


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts and token metrics, and whether they are typical for its language."""
    results = fertility.apply_quality_rules(tables.read_documents(spark, data_dir))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_columns,
        *[name for name in results.columns if name not in leading_columns],
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, read them back, and report each one's offset and checksum."""
    output_dir = output_dir or new_shared_path(spark, "tokens")
    token_files.write_token_files(tables.read_documents(spark, data_dir), output_dir)
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2048 tokens, and report the position of each piece."""
    return piece_report(packing.pack(tables.read_documents(spark, data_dir)))


def piece_report(sequences: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per piece of the packed sequences, with a checksum of the piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size. Identical texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    digests = tables.read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("text_md5"),
    )
    assignments = sharding.assign_shards(
        digests, n_shards, F.col("text_md5"), F.col("size"), F.col("doc_id")
    )
    balancing_strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balancing_strategy, "shard", "slot", grown_shard
    )
