"""Word shingle sets, their MinHash signatures, and pairwise comparison of a bounded group within one task."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    to_struct_array,
    iter_text_slices,
)
from fitloom.llm.words import hash_ngrams, mix64, split_words

N_MINHASHES = 128
# Wide enough to keep token collisions between unrelated documents rare, even with ten billion documents.
TOKEN_BYTES = 5

# Small slices keep the shingles in the CPU cache across all permutations.
_SLICE_BYTES = 2**19


def build_shingle_sets(texts: pa.Array, n_words: int) -> Ragged:
    """Return each text's distinct shingles of ``n_words`` words, ASCII-lowercased, as sorted 64-bit hashes."""
    shingles = hash_ngrams(split_words(pc.ascii_lower(texts)).hashes(), n_words)
    for row in range(shingles.n_rows):
        shingles.row(row).sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    return Ragged(
        shingles.values[is_first[:-1]], lengths_to_bounds(is_first)[shingles.bounds]
    )


def compute_minhash_signature(text: Column | str, n_words: int, seed: int) -> Column:
    """Compute the MinHash signature of a text's shingle set.

    Returns a struct of ``n_shingles``, a 128-bit ``fingerprint`` of the set, the MinHash ``tokens``, and a
    ``sketch`` holding one byte of each token.
    """
    multipliers = np.random.default_rng(seed).integers(
        2**64, size=N_MINHASHES, dtype=np.uint64
    ) | np.uint64(1)

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, n_words)
        non_empty = np.flatnonzero(sets.lengths)
        minhashes = np.zeros((sets.n_rows, N_MINHASHES), np.uint64)
        for index, multiplier in enumerate(multipliers):
            minhashes[non_empty, index] = np.minimum.reduceat(
                sets.values * multiplier, sets.bounds[non_empty]
            )
        hash_bytes = (
            mix64(minhashes)
            .astype("<u8")
            .view(np.uint8)
            .reshape(sets.n_rows, N_MINHASHES, 8)
        )
        return to_struct_array(
            n_shingles=sets.lengths,
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(sets.row(row)) for row in range(sets.n_rows)],
                pa.binary(),
            ),
            tokens=pa.array(
                [row.tobytes() for row in hash_bytes[:, :, :TOKEN_BYTES]], pa.binary()
            ),
            sketch=pa.array(
                [row.tobytes() for row in hash_bytes[:, :, 0]], pa.binary()
            ),
        )

    @F.arrow_udf("n_shingles bigint, fingerprint binary, tokens binary, sketch binary")
    def signature_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_signatures(chunk)
                for chunk in iter_text_slices(texts, _SLICE_BYTES)
            ]
        )

    return signature_udf(text)


def merge_by_sketch(
    sketches: np.ndarray, labels: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the cluster labels of rows whose sketches match in at least ``min_matches`` positions.

    Also returns a mask of the rows that match a row with a different input label.
    """
    merged = labels.copy()
    has_match = np.zeros(len(labels), bool)
    for row in range(1, len(labels)):
        candidates = np.flatnonzero(labels[:row] != labels[row])
        similar_rows = candidates[
            (sketches[candidates] == sketches[row]).sum(axis=1, dtype=np.uint8)
            >= min_matches
        ]
        if len(similar_rows):
            has_match[similar_rows] = has_match[row] = True
            _merge_labels(merged, row, similar_rows)
    return merged, has_match


def merge_by_jaccard(
    sets: Ragged, labels: np.ndarray, is_similar: Callable[..., np.ndarray]
) -> np.ndarray:
    """Merge the cluster labels of rows whose full shingle sets satisfy ``is_similar(intersection, union)``.

    Rows that already share a label are not compared, so a cluster of near-duplicates takes about one pass.
    """
    codes, unique_shingles = pd.factorize(sets.values)
    encoded_sets = Ragged(codes, sets.bounds)
    sizes = sets.lengths
    merged = labels.copy()
    in_current_set = np.zeros(len(unique_shingles), bool)
    for row in range(len(labels) - 1):
        others = row + np.flatnonzero(merged[row:] != merged[row])
        others = others[
            is_similar(
                np.minimum(sizes[others], sizes[row]),
                np.maximum(sizes[others], sizes[row]),
            )
        ]
        if not sizes[row] or not len(others):
            continue
        in_current_set[encoded_sets.row(row)] = True
        candidates = encoded_sets.take(others)
        intersection = candidates.sums(in_current_set[candidates.values])
        in_current_set[encoded_sets.row(row)] = False
        _merge_labels(
            merged,
            row,
            others[is_similar(intersection, sizes[others] + sizes[row] - intersection)],
        )
    return merged


def _merge_labels(labels: np.ndarray, row: int, others: np.ndarray) -> None:
    min_label, *other_labels = sorted({labels[row].item(), *labels[others].tolist()})
    for label in other_labels:
        labels[labels == label] = min_label
