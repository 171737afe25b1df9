"""Word splitting and n-gram hashing for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitloom.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

# The fractional part of the golden ratio: an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Each text's words, dictionary-encoded as indices into a per-batch vocabulary."""

    vocabulary: pa.Array
    codes: Ragged

    def totals(self, word_metric: pa.Array) -> np.ndarray:
        """Sum a metric over the words of each text, given one value per vocabulary entry."""
        return self.codes.sums(
            word_metric.to_numpy(zero_copy_only=False)[self.codes.values]
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest,
            self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        return Ragged(
            np.fromiter(vocab_hashes, np.uint64)[self.codes.values], self.codes.bounds
        )


def split_words(texts: pa.Array) -> Words:
    parts = pc.ascii_split_whitespace(texts)
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_word).dictionary_encode()
    return Words(
        encoded.dictionary,
        Ragged(
            encoded.indices.to_numpy(),
            lengths_to_bounds(is_word)[parts.offsets.to_numpy()],
        ),
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, Words, np.ndarray]:
    """Return the non-blank lines, their words, and the offsets that delimit each text's lines."""
    lines = pc.split_pattern(texts, "\n")
    vocabulary, codes = split_words(lines.values)
    has_word = codes.lengths > 0
    words = Words(
        vocabulary, Ragged(codes.values, lengths_to_bounds(codes.lengths[has_word]))
    )
    return (
        lines.values.filter(has_word),
        words,
        lengths_to_bounds(has_word)[lines.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = (values.astype(np.uint64, copy=False) + np.uint64(1)) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_ngrams(rows: Ragged, ngram_size: int) -> Ragged:
    """Hash every n-gram in each row. A row shorter than ``ngram_size`` yields one n-gram, and an empty row none."""
    counts = np.maximum(rows.lengths - ngram_size + 1, np.minimum(rows.lengths, 1))
    # Zero-pad each row so its last n-gram cannot extend into the next row.
    starts = rows.bounds[:-1] + np.arange(rows.n_rows) * ngram_size
    padded = np.zeros(len(rows.values) + (rows.n_rows + 1) * ngram_size, np.uint64)
    padded[concat_ranges(starts, rows.lengths)] = mix64(rows.values)
    hashes = padded[:-ngram_size].copy()
    for offset in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset - ngram_size]
    return Ragged(
        mix64(hashes[concat_ranges(starts, counts)]), lengths_to_bounds(counts)
    )


def flag_repeated_ngrams(rows: Ragged, ngram_size: int) -> np.ndarray:
    """Return a mask of the values covered by an n-gram that occurs more than once in the same row."""
    ngrams = hash_ngrams(rows, ngram_size)
    is_repeated = (
        pd.Series(ngrams.values ^ mix64(ngrams.owners))
        .duplicated(keep=False)
        .to_numpy()
    )
    starts = concat_ranges(rows.bounds[:-1], ngrams.lengths)[is_repeated]
    is_covered = np.zeros(len(rows.values), bool)
    for offset in range(ngram_size):
        is_covered[starts + offset] = True
    return is_covered
