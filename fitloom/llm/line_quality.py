"""A quality classifier that labels each line good or bad, using adjacent lines as context.

A document's score is the length-weighted mean of its lines' probabilities of being good: the expected fraction of
its text that is worth keeping.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.chain_crf import ChainCrf, fit_crf
from fitloom.llm.ragged import Ragged, to_struct_array, iter_text_slices
from fitloom.llm.tables import sample_labelled_documents, with_udf_fields
from fitloom.llm.words import flag_repeated_ngrams, mix64, split_lines

# Each word shape gives one feature: the fraction of a line's words that match it.
_WORD_SHAPE_PATTERNS = {
    "plain": r"^\p{Ll}+[.,;:]?$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "shouted": r"\p{Lu}\p{Lu}",
    "short": r"^\pL{1,3}$",
    "with a digit": r"\pN",
    "without letters": r"^\PL+$",
    "with a symbol": r"""[^\pL\pM\pN.,;:?'"()-]""",
    "ending a sentence": r"[\pL\pN][.!?]$",
}
_N_FEATURES = len(_WORD_SHAPE_PATTERNS) + 5
_REPEATED_NGRAM_SIZE = 4
_LINES_PER_TRAINING_CHAIN = 64


@dataclass(frozen=True)
class LineQualityModel:
    field: ChainCrf

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if score >= ``threshold``) and ``line_scores``, using only the full ``text``.

        ``line_scores`` holds each non-blank line's probability of being good. A null or blank text has no line
        scores and scores 0. Rows are scored independently, without a shuffle, so duplicates get the same score and
        other columns have no effect. Existing columns with these names are replaced. Empty input gives an empty result.
        """
        crf = self.field

        def score_slice(texts: pa.Array) -> pa.Array:
            features, line_lengths = extract_line_features(texts)
            line_probs = crf.marginals(
                _add_context_features(features, line_lengths.bounds),
                line_lengths.bounds,
            )
            score = line_lengths.sums(line_probs * line_lengths.values) / np.maximum(
                line_lengths.sums(line_lengths.values), 1
            )
            return to_struct_array(
                score=np.clip(score, 0, 1),
                line_scores=Ragged(line_probs, line_lengths.bounds).to_lists(),
            )

        @F.arrow_udf("score double, line_scores array<double>")
        def score_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_slice(text_slice) for text_slice in iter_text_slices(texts)]
            )

        return with_udf_fields(docs, score_udf, "text").withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    l2: float = 1.0,
) -> LineQualityModel:
    """Train on the documents whose ``quality`` in ``labels`` is 0 or 1. Each line inherits its document's label.

    The sample is selected by a hash of ``doc_id`` and limited to ``max_documents`` labels and ``max_lines`` lines.
    Only those lines' features are collected to the driver. Documents are concatenated and split into chains, so
    the CRF also sees label transitions. Rows with a null id, label or text are ignored. With no training data,
    every line has a probability of 0.5.
    """

    @F.arrow_udf("array<binary>")
    def line_features_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_list_array(*extract_line_features(text_slice))
                for text_slice in iter_text_slices(texts)
            ]
        )

    valid_labels_df = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    sample_df = sample_labelled_documents(
        docs.select("doc_id", "text"), valid_labels_df, max_documents
    )
    lines_df = sample_df.select(
        "doc_id",
        "quality",
        F.posexplode(line_features_udf("text")).alias("line_no", "features"),
    )
    training_table = (
        lines_df.orderBy(F.xxhash64("doc_id"), "quality", "line_no", "features")
        .limit(max_lines)
        .toArrow()
    )

    features = np.frombuffer(b"".join(training_table["features"].to_pylist())).reshape(
        -1, _N_FEATURES
    )
    bounds = np.append(
        np.arange(0, len(features), _LINES_PER_TRAINING_CHAIN), len(features)
    )
    return LineQualityModel(
        fit_crf(
            _add_context_features(features, bounds),
            bounds,
            training_table["quality"].to_numpy(),
            l2,
        )
    )


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return a row of features, roughly in [0, 1], per non-blank line, and those lines' lengths grouped by text."""
    lines, words, bounds = split_lines(texts)
    codes_by_line = words.codes
    n_words = words.codes.lengths
    codes_by_text = Ragged(codes_by_line.values, codes_by_line.bounds[bounds])
    line_word_keys = mix64(codes_by_line.owners) + codes_by_line.values.astype(
        np.uint64
    )
    counts = [
        *[
            words.totals(pc.match_substring_regex(words.vocabulary, pattern))
            for pattern in _WORD_SHAPE_PATTERNS.values()
        ],
        codes_by_line.sums(pd.Series(line_word_keys).duplicated().to_numpy()),
        codes_by_line.sums(np.append(False, line_word_keys[1:] == line_word_keys[:-1])),
        codes_by_line.sums(flag_repeated_ngrams(codes_by_text, _REPEATED_NGRAM_SIZE)),
    ]
    mean_word_length = words.totals(pc.utf8_length(words.vocabulary)) / n_words
    features = np.column_stack(
        [
            *[count / n_words for count in counts],
            np.log(mean_word_length) / 3,
            n_words**-0.5,
        ]
    )
    return features, Ragged(pc.utf8_length(lines).to_numpy(), bounds)


def _add_context_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term. Boundary lines are padded with their own."""
    chains = Ragged(np.arange(len(features)), bounds)
    prev_indices = np.maximum(chains.values - 1, bounds[chains.owners])
    next_indices = np.minimum(chains.values + 1, bounds[chains.owners + 1] - 1)
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(features)),
        ]
    )


def _to_list_array(features: np.ndarray, line_lengths: Ragged) -> pa.Array:
    binary_rows = Ragged(
        features.ravel(), _N_FEATURES * np.arange(len(features) + 1)
    ).to_binary()
    return pa.ListArray.from_arrays(
        pa.array(line_lengths.bounds, pa.int32()), binary_rows
    )
