"""Quality filtering based on tokeniser fertility.

Public vocabularies are trained on natural text, so low-quality text tokenises abnormally: into very short tokens,
byte-fallback tokens, or highly repetitive tokens. Typical values vary by language, so each has its own tolerance band.
"""

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    to_struct_array,
    iter_text_slices,
)
from fitloom.llm.tables import adaptive_lookup_join
from fitloom.llm.tokens import (
    CachedWordEncoder,
    broadcast_loader,
    resolve_vocabulary_path,
)
from fitloom.llm.words import Words, flag_repeated_ngrams, split_lines
from fitloom.runtime import materialize

# Minimum tolerance (below, above) around the median for each metric that has a band. The tolerance is wider on
# the side where an outlier only means that the text fits the vocabulary better than comparable documents do.
MIN_TOLERANCES = {
    "chars_per_piece": (0.35, 3.0),
    "chars_per_byte_token": (0.3, 3.0),
    "fallback_share": (1.0, 0.05),
    "entropy_ratio": (0.04, 1.0),
}

# UTF-8 leading bytes of each script's letters.
_SCRIPT_BYTES = {
    "none": [],
    "Latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "Greek": [0xCE, 0xCF],
    "Cyrillic": [*range(0xD0, 0xD4)],
    "Hebrew": [0xD7],
    "Arabic": [*range(0xD8, 0xDC)],
    "Brahmic": [0xE0],
    "Han and kana": [*range(0xE3, 0xEA)],
    "Hangul": [*range(0xEA, 0xEE)],
}
_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
# Pre-tokenisation pattern expected by the byte-level BPE vocabulary.
_BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEATED_NGRAM_SIZE = 8
_TOKENS_PER_ENTROPY_WINDOW = 128
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, script string, "
    "chars_per_piece double, chars_per_byte_token double, fallback_share double, token_entropy double, "
    "entropy_ratio double"
)


def apply_quality_rules(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    n_deviations: float = 4.0,
    min_band_documents: int = 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, text metrics, ``base_failed``, ``band``, ``out_of_band`` and ``kept``.

    Metrics come from `compute_text_metrics`. A text fails the base rules if it has fewer than ``min_words`` words
    or too many words in repeated n-grams. The remaining documents define the tolerance bands: a metric's median
    plus or minus ``n_deviations`` standard deviations, estimated from the interquartile range. Each document is
    checked against the band for its ``lang``, falling back to the band for its script if the language is null or
    has fewer than ``min_band_documents`` documents. If the script also has too few, only the base rules apply.
    ``out_of_band`` lists the metrics that fall outside the band.

    A null text has no words and fails. Duplicate rows are each counted and get the same result, a null ``doc_id``
    is passed through, and empty input gives an empty result. Other columns are ignored. No text is shuffled.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics_df = docs.select(
        "doc_id", "lang", compute_text_metrics("text", tokenizer_dir).alias("measures")
    )
    metrics_df = materialize(
        metrics_df.select("doc_id", "lang", "measures.*").withColumn(
            "base_failed", base_failed
        )
    )

    band_keys = {
        "lang": F.concat(F.lit("lang "), "lang"),
        "script": F.concat(F.lit("script "), "script"),
    }
    passed_df = metrics_df.where(~F.col("base_failed")).withColumn(
        "band", F.explode(F.array(*band_keys.values()))
    )
    bands_df = materialize(
        _compute_band_stats(passed_df.where(F.isnotnull("band")), n_deviations).where(
            F.col("uses") >= min_band_documents
        )
    )
    joined_df = metrics_df
    for band_type, band_key in band_keys.items():
        lookup_df = bands_df.select(
            "band", "uses", F.struct("*").alias(f"{band_type}_band")
        )
        joined_df = adaptive_lookup_join(
            joined_df.withColumn("band", band_key), lookup_df, "band", "left"
        )

    band = F.coalesce("lang_band", "script_band")
    out_of_band = F.array_compact(
        F.array(
            *[
                F.when(~_is_within_band(band, metric), metric)
                for metric in MIN_TOLERANCES
            ]
        )
    )
    is_kept = ~F.col("base_failed") & (F.size(out_of_band) == 0)
    result_columns = {"band": band["band"], "out_of_band": out_of_band, "kept": is_kept}
    return joined_df.withColumns(result_columns).select(
        *metrics_df.columns, *result_columns
    )


def compute_text_metrics(
    text: Column | str, tokenizer_dir: str | None = None
) -> Column:
    """Return a struct of counts and token metrics for the full text. Whitespace is neither counted nor tokenised.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words``
    (words in a repeated 8-gram) are exact counts, and ``script`` is the dominant script.
    ``chars_per_piece`` and ``fallback_share`` (the fraction of byte-fallback tokens) use a SentencePiece vocabulary,
    and ``chars_per_byte_token`` a multilingual byte-level one. ``token_entropy`` is the entropy in bits per piece
    within windows of about a hundred pieces. ``entropy_ratio`` normalises it by the maximum possible entropy of
    those windows, so it does not depend on text length.
    """
    get_calculator = broadcast_loader(
        _TextMetricsCalculator,
        *[resolve_vocabulary_path(name, tokenizer_dir) for name in _VOCABULARIES],
    )

    @F.arrow_udf(_METRICS_SCHEMA)
    def text_metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_calculator().measure(text_slice)
                for text_slice in iter_text_slices(texts)
            ]
        )

    return text_metrics_udf(text)


def _compute_band_stats(df: DataFrame, n_deviations: float) -> DataFrame:
    """Compute each band's median and tolerances per metric. Rounding keeps the exact-percentile histogram small."""
    metric_stats = []
    for metric, min_tolerances in MIN_TOLERANCES.items():
        quartiles = F.percentile(F.round(metric, 3), [0.25, 0.5, 0.75])
        spread = (quartiles[2] - quartiles[0]) * (n_deviations / _IQR_PER_STDDEV)
        below, above = (
            F.greatest(spread, F.lit(min_tolerance)) for min_tolerance in min_tolerances
        )
        metric_stats.append(
            F.struct(
                quartiles[1].alias("median"), below.alias("below"), above.alias("above")
            ).alias(metric)
        )
    median_chars = F.pow(2, F.median(F.round(F.log2(F.col("word_chars") + 1), 1)))
    return df.groupBy("band").agg(
        F.count("*").alias("uses"), median_chars.alias("usual_chars"), *metric_stats
    )


def _is_within_band(band: Column, metric: str) -> Column:
    """Check a metric against its band. Short texts vary more, so their band widens by sqrt(median length / length)."""
    scale_factor = F.sqrt(
        F.greatest(band["usual_chars"] / (F.col("word_chars") + 1), F.lit(1))
    )
    return ((F.col(metric) - band[metric]["median"]) / scale_factor).between(
        -band[metric]["below"], band[metric]["above"]
    )


class _TextMetricsCalculator:
    """Holds both tokenisers and computes all text metrics within a task."""

    def __init__(self, piece_model: bytes, byte_ranks: bytes):
        piece_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._to_pieces = CachedWordEncoder(
            lambda words: piece_tokenizer.encode(words, num_threads=1)
        )
        self._is_fallback = np.zeros(piece_tokenizer.vocab_size(), bool)
        self._is_fallback[
            [piece_tokenizer.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ] = True

        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, byte_ranks.splitlines())
        }
        byte_tokenizer = tiktoken.Encoding(
            "bytes", pat_str=_BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._to_byte_tokens = CachedWordEncoder(
            lambda words: [byte_tokenizer.encode_ordinary(f" {word}") for word in words]
        )

    def measure(self, texts: pa.Array) -> pa.Array:
        lines, line_words, bounds = split_lines(texts)
        words = Words(
            line_words.vocabulary,
            Ragged(line_words.codes.values, line_words.codes.bounds[bounds]),
        )
        line_codes = Ragged(lines.dictionary_encode().indices.to_numpy(), bounds)
        is_dup_line = (
            pd.Series(line_codes.owners * len(lines) + line_codes.values)
            .duplicated()
            .to_numpy()
        )
        word_chars = words.totals(pc.utf8_length(words.vocabulary))

        chunks = _split_long_words(words)
        pieces = self._to_pieces(chunks)
        n_pieces = np.maximum(pieces.lengths, 1)
        entropy_bits, max_entropy_bits = _compute_windowed_entropy(pieces)
        return to_struct_array(
            n_words=words.codes.lengths,
            word_chars=word_chars,
            n_symbols=words.totals(
                pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
            ),
            n_dup_lines=line_codes.sums(is_dup_line),
            n_repeat_words=words.codes.sums(
                flag_repeated_ngrams(words.codes, _REPEATED_NGRAM_SIZE)
            ),
            script=_detect_dominant_scripts(texts),
            chars_per_piece=word_chars / n_pieces,
            chars_per_byte_token=word_chars
            / np.maximum(self._to_byte_tokens(chunks).lengths, 1),
            fallback_share=pieces.sums(self._is_fallback[pieces.values]) / n_pieces,
            token_entropy=entropy_bits / n_pieces,
            entropy_ratio=np.divide(
                entropy_bits,
                max_entropy_bits,
                out=np.ones(len(texts)),
                where=max_entropy_bits > 0,
            ),
        )


def _split_long_words(words: Words, max_chars: int = 1000) -> Words:
    """Split words longer than ``max_chars`` into chunks, because BPE merging is quadratic in word length."""
    n_chunks = -(-pc.utf8_length(words.vocabulary).to_numpy() // max_chars)
    if n_chunks.max(initial=1) == 1:
        return words
    distinct_words = words.vocabulary.to_pylist()
    chunks = [
        word[start : start + max_chars]
        for word in distinct_words
        for start in range(0, len(word), max_chars)
    ]
    return Words(
        pa.array(chunks),
        words.codes.expand(Ragged(np.arange(len(chunks)), lengths_to_bounds(n_chunks))),
    )


def _compute_windowed_entropy(tokens: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total entropy in bits from per-window frequencies, and the maximum (no repeated tokens)."""
    windows, window_sizes = tokens.windows(_TOKENS_PER_ENTROPY_WINDOW)
    window_token_keys, counts = np.unique(
        windows.owners << 32 | windows.values, return_counts=True
    )
    max_entropy_bits = window_sizes.values * np.log2(window_sizes.values)
    redundant_bits = np.bincount(
        window_token_keys >> 32, counts * np.log2(counts), minlength=windows.n_rows
    )
    return window_sizes.sums(max_entropy_bits - redundant_bits), window_sizes.sums(
        max_entropy_bits
    )


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    byte_to_script = np.zeros(256, np.uint8)
    for script_index, leading_bytes in enumerate(_SCRIPT_BYTES.values()):
        byte_to_script[leading_bytes] = script_index
    text_bytes = Ragged.from_binary(texts)
    n_scripts = len(_SCRIPT_BYTES)
    counts = np.bincount(
        text_bytes.owners * n_scripts + byte_to_script[text_bytes.values],
        minlength=len(texts) * n_scripts,
    )
    counts[::n_scripts] = 0
    return pa.array(list(_SCRIPT_BYTES)).take(
        counts.reshape(-1, n_scripts).argmax(axis=1)
    )
