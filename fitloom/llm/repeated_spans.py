"""Deduplicate passages by hashing spans of consecutive sentences and keeping only the first occurrence of each."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.ragged import Ragged, concat_ranges, iter_slices, to_struct_array
from fitloom.llm.sieve import bloom_filter_join
from fitloom.llm.tables import nest_input_columns, unnest_input_columns
from fitloom.llm.words import hash_ngrams, mix64, split_words
from fitloom.runtime import materialize

# A sentence ends at a newline, at . ! or ? (plus closing quotes) before whitespace, or at a full-width terminator.
_SENTENCE_END_PATTERN = re.compile(r"""\n|[.!?]["')\]]*\s|。|！|？""".encode())


@dataclass(frozen=True)
class SpanRule:
    """Span length thresholds. Sizes are in UTF-8 bytes excluding whitespace, roughly five per word.

    A span normally has ``n_sentences``. It is extended until it reaches ``min_bytes``, because very short sentences
    repeat by chance. It ends early once it reaches ``enough_bytes``, so that passages of long sentences are also
    detected. A repeated passage of ``passage_words`` words counts as a duplicate even if its complete sentences are
    too few or too short to form a span.
    """

    n_sentences: int = 3
    min_bytes: int = 120
    enough_bytes: int = 150
    passage_words: int = 51


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentence spans that occur earlier in the same ``text`` or in a document with a smaller ``doc_id``.

    Every sentence starts one span and ends another, so a duplicate passage is covered from end to end. Spans are
    compared by a 64-bit hash that ignores whitespace. Only hashes are joined across the corpus, and hot keys are
    salted to avoid skew. Texts with no cross-document duplicates are cleaned without a shuffle.

    A duplicate passage of ``passage_words`` words that overlaps no removed span is removed at word level, regardless
    of sentence boundaries. Candidates are found by their anchor hashes, then compared by a hash of all their words.
    A sentence counts as removed only if it is removed entirely.

    Adds or overwrites ``n_sentences``, ``n_removed_sentences`` and ``n_removed_chars``; all other columns pass
    through. Every row is kept, even if its text becomes empty. Null texts stay null, texts shorter than a span are
    unchanged, and very long texts are scanned in full. Rows with the same ``doc_id`` are not deduplicated against
    each other, and a row with a null id is compared only with itself. Empty input produces an empty result.
    """

    def compute_hashes(
        texts: DataFrame, extract_ngrams: Callable[..., list[_Runs]]
    ) -> DataFrame:
        def iter_distinct_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"]):
                    doc_ids, text_slice, *hash_lists = batch[row_slice].columns
                    for ngrams in extract_ngrams(_Spans(text_slice, rule), *hash_lists):
                        hashes, text_indices = ngrams.where(~ngrams.is_repeat_in_text())
                        yield pa.record_batch(
                            {"doc_id": doc_ids.take(text_indices), "run": hashes}
                        )

        return materialize(
            texts.mapInArrow(iter_distinct_hashes, "doc_id bigint, run bigint")
        )

    @F.arrow_udf(
        "text string, n_sentences bigint, n_removed_sentences bigint, n_removed_chars bigint"
    )
    def deduplicate_texts(texts: pa.Array, seen_hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _Spans(texts[row_slice], rule).without(seen_hashes[row_slice])
                for row_slice in iter_slices(texts)
            ]
        )

    nested_docs = nest_input_columns(docs, doc_id=F.col("doc_id").cast("bigint"))
    docs_with_id = nested_docs.where(F.isnotnull("doc_id")).select("doc_id", "row.text")

    def join_texts(matches: DataFrame) -> DataFrame:
        return bloom_filter_join(
            docs_with_id, _group_by_document(matches), "doc_id"
        ).select("doc_id", "text", "runs")

    ngrams = compute_hashes(docs_with_id, _Spans.spans_and_anchors)
    shared_ngrams = _find_shared_ngrams(ngrams)
    duplicates = materialize(_find_later_occurrences(ngrams, shared_ngrams))
    # A passage starts at every word, so materialize only those whose anchor repeats outside the removed spans.
    candidate_anchors = materialize(
        shared_ngrams.join(
            compute_hashes(join_texts(duplicates), _Spans.unsettled_anchors)
            .select("run")
            .distinct(),
            "run",
        )
    )
    passages = compute_hashes(
        join_texts(bloom_filter_join(ngrams, candidate_anchors, "run")),
        _Spans.passages_at,
    )
    duplicates_by_doc = _group_by_document(
        duplicates.union(
            _find_later_occurrences(passages, _find_shared_ngrams(passages))
        )
    )
    cleaned_docs = bloom_filter_join(
        nested_docs, duplicates_by_doc, "doc_id", "left"
    ).withColumn("cleaned", deduplicate_texts("row.text", "runs"))
    return unnest_input_columns(
        cleaned_docs,
        {name: F.col("cleaned")[name] for name in deduplicate_texts.returnType.names},
    )


def _find_shared_ngrams(ngrams: DataFrame) -> DataFrame:
    ngram_stats = ngrams.groupBy("run").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("uses")
    )
    return materialize(ngram_stats.where("uses > 1"))


def _find_later_occurrences(ngrams: DataFrame, shared_ngrams: DataFrame) -> DataFrame:
    return (
        bloom_filter_join(ngrams, shared_ngrams, "run")
        .where("doc_id > first_id")
        .select("doc_id", "run")
    )


def _group_by_document(ngrams: DataFrame) -> DataFrame:
    return materialize(
        ngrams.groupBy("doc_id").agg(
            F.collect_set("run").alias("runs"), F.lit(1).alias("uses")
        )
    )


class _Runs(NamedTuple):
    """Hashes of sentence or word n-grams in order of occurrence, each with the index of its source text."""

    hashes: np.ndarray
    owners: np.ndarray

    def where(self, selection: np.ndarray) -> "_Runs":
        return _Runs(self.hashes[selection], self.owners[selection])

    def is_repeat_in_text(self) -> np.ndarray:
        return pd.Series(_make_per_text_keys(*self)).duplicated().to_numpy()

    def is_among(self, hash_lists: pa.ListArray) -> np.ndarray:
        """Return a mask of the hashes that appear in their own text's entry of ``hash_lists``."""
        text_indices = np.repeat(
            np.arange(len(hash_lists)),
            hash_lists.value_lengths().fill_null(0).to_numpy(),
        )
        return (
            pd.Series(_make_per_text_keys(*self))
            .isin(_make_per_text_keys(hash_lists.flatten().to_numpy(), text_indices))
            .to_numpy()
        )


class _Passages:
    """All ``width``-word passages in a batch of texts, and their anchors.

    An anchor (minimizer) is the minimum hash of the shorter n-grams within a passage. Identical passages share an
    anchor, as do most adjacent passages, so each text has few distinct anchors.
    """

    def __init__(self, texts: pa.Array, width: int):
        self._bytes = Ragged.from_binary(texts)
        self._width = width
        word_hashes = split_words(texts).hashes()
        eligible_indices = np.flatnonzero(word_hashes.lengths >= width)
        anchor_width = max(width // 3, 1)
        passage_hashes, shingle_hashes = (
            hash_ngrams(word_hashes.take(eligible_indices), n_words)
            for n_words in (width, anchor_width)
        )
        anchors = _rolling_min(shingle_hashes.values, width - anchor_width + 1)[
            concat_ranges(shingle_hashes.bounds[:-1], passage_hashes.lengths)
        ]
        text_indices = eligible_indices[passage_hashes.owners]
        self.runs, self.anchors = (
            _Runs(hashes.view(np.int64), text_indices)
            for hashes in (passage_hashes.values, anchors)
        )
        self._firsts = concat_ranges(
            word_hashes.bounds[eligible_indices], passage_hashes.lengths
        )
        self._word_bounds = word_hashes.bounds

    def untouched(
        self, is_selected: np.ndarray, removed_positions: np.ndarray
    ) -> np.ndarray:
        """Return the indices of selected passages with no bytes in ``removed_positions``, which must be sorted."""
        (starts, ends), indices = self._word_limits, np.flatnonzero(is_selected)
        first_words = self._firsts[indices]
        return indices[
            _count_in_ranges(
                removed_positions,
                starts[first_words],
                ends[first_words + self._width - 1],
            )
            == 0
        ]

    def bytes_of(self, indices: np.ndarray) -> np.ndarray:
        return _get_covered_byte_positions(
            *self._word_limits,
            self._firsts[indices],
            self._firsts[indices] + self._width
        )

    @cached_property
    def _word_limits(self) -> tuple[np.ndarray, np.ndarray]:
        is_word_byte = _is_non_whitespace(self._bytes.values)
        follows_word_byte = np.append(False, is_word_byte)
        follows_word_byte[self._bytes.bounds] = False
        word_starts = Ragged(
            np.flatnonzero(is_word_byte & ~follows_word_byte[:-1]), self._word_bounds
        )
        return word_starts.values, _get_end_offsets(word_starts, self._bytes)


class _Spans:
    """The sentences and spans in a batch of texts. Span ``i`` covers sentences ``_firsts[i]:_stops[i]``."""

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self._texts = texts
        self._bytes = Ragged.from_binary(texts.fill_null(""))
        data = self._bytes.values
        bounds = self._bytes.bounds.tolist()
        ends = [
            match.end()
            for text_range in zip(bounds, bounds[1:])
            for match in _SENTENCE_END_PATTERN.finditer(data, *text_range)
        ]
        non_space_positions = np.flatnonzero(_is_non_whitespace(data))
        # Sentence start offsets, counting only non-whitespace bytes; the last entry is the total number of such bytes.
        starts = np.unique(np.searchsorted(non_space_positions, bounds + ends))
        self._sentences = Ragged(
            non_space_positions[starts[:-1]],
            np.searchsorted(non_space_positions[starts[:-1]], bounds),
        )

        self._firsts, self._stops = _compute_span_bounds(starts, self._sentences, rule)
        non_space_bytes = data[non_space_positions].tobytes()
        span_bytes = map(
            non_space_bytes.__getitem__,
            map(slice, starts[self._firsts].tolist(), starts[self._stops].tolist()),
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, span_bytes), np.uint64).view(
            np.int64
        )
        self._runs = _Runs(hashes, self._sentences.owners[self._firsts])
        self._sentence_limits = self._sentences.values, _get_end_offsets(
            self._sentences, self._bytes
        )
        self._passages = _Passages(texts.fill_null(""), rule.passage_words)

    def spans_and_anchors(self) -> list[_Runs]:
        return [self._runs, self._passages.anchors]

    def unsettled_anchors(self, seen_hashes: pa.ListArray) -> list[_Runs]:
        """Return the anchors in ``seen_hashes`` whose passages do not overlap a duplicate span."""
        anchors = self._passages.anchors
        return [
            anchors.where(
                self._passages.untouched(
                    anchors.is_among(seen_hashes), self._repeated_bytes(seen_hashes)
                )
            )
        ]

    def passages_at(self, anchors: pa.ListArray) -> list[_Runs]:
        return [self._passages.runs.where(self._passages.anchors.is_among(anchors))]

    def without(self, seen_hashes: pa.ListArray) -> pa.Array:
        """Remove within-text duplicates and the spans and passages in ``seen_hashes``; return the texts and counts."""
        passages = self._passages
        removed_positions = self._repeated_bytes(seen_hashes)
        remaining_duplicates = passages.untouched(
            passages.runs.is_repeat_in_text() | passages.runs.is_among(seen_hashes),
            removed_positions,
        )
        removed_positions = np.sort(
            np.append(removed_positions, passages.bytes_of(remaining_duplicates))
        )

        (starts, ends), bounds = self._sentence_limits, self._bytes.bounds
        is_removed = _count_in_ranges(removed_positions, starts, ends) == ends - starts
        retained_bytes = np.delete(self._bytes.values, removed_positions)
        texts = (
            Ragged(retained_bytes, bounds - np.searchsorted(removed_positions, bounds))
            .to_binary()
            .view(pa.string())
        )
        n_removed_chars = pc.subtract(
            pc.utf8_length(self._texts), pc.utf8_length(texts)
        )
        return to_struct_array(
            text=pc.if_else(self._texts.is_valid(), texts, None),
            n_sentences=self._sentences.lengths,
            n_removed_sentences=self._sentences.sums(is_removed),
            n_removed_chars=n_removed_chars.fill_null(0).cast(pa.int64()),
        )

    def _repeated_bytes(self, seen_hashes: pa.ListArray) -> np.ndarray:
        is_duplicate = self._runs.is_repeat_in_text() | self._runs.is_among(seen_hashes)
        return _get_covered_byte_positions(
            *self._sentence_limits,
            self._firsts[is_duplicate],
            self._stops[is_duplicate]
        )


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _get_end_offsets(starts: Ragged, texts: Ragged) -> np.ndarray:
    """Return the end offsets of the sentences or words at ``starts``, including trailing whitespace."""
    return np.minimum(
        np.append(starts.values[1:], texts.bounds[-1]), texts.bounds[starts.owners + 1]
    )


def _get_covered_byte_positions(
    starts: np.ndarray,
    ends: np.ndarray,
    start_indices: np.ndarray,
    stop_indices: np.ndarray,
) -> np.ndarray:
    """Return the sorted byte positions of the sentences or words in any range ``start_indices[i]:stop_indices[i]``."""
    start_counts, stop_counts = (
        np.bincount(indices, minlength=len(starts) + 1)
        for indices in (start_indices, stop_indices)
    )
    is_covered = np.cumsum(start_counts - stop_counts)[:-1] > 0
    return concat_ranges(starts[is_covered], (ends - starts)[is_covered])


def _count_in_ranges(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compute_span_bounds(
    starts: np.ndarray, sentences: Ragged, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted bounds of the shortest span starting at, and the shortest span ending at, each sentence.

    Spans that would cross a text boundary are dropped.
    """
    start_indices = np.arange(len(starts) - 1)
    stop_indices = start_indices + 1

    def search_forward(n_bytes: int) -> np.ndarray:
        return np.searchsorted(starts, starts[start_indices] + max(n_bytes, 1))

    def search_backward(n_bytes: int) -> np.ndarray:
        return (
            np.searchsorted(
                starts, starts[stop_indices] - max(n_bytes, 1), side="right"
            )
            - 1
        )

    forward_stops = np.minimum(
        np.maximum(start_indices + rule.n_sentences, search_forward(rule.min_bytes)),
        search_forward(rule.enough_bytes),
    )
    backward_starts = np.maximum(
        np.minimum(stop_indices - rule.n_sentences, search_backward(rule.min_bytes)),
        search_backward(rule.enough_bytes),
    )
    forward_in_bounds = forward_stops <= sentences.bounds[sentences.owners + 1]
    backward_in_bounds = backward_starts >= sentences.bounds[sentences.owners]
    encoded_bounds = np.union1d(
        (start_indices * len(starts) + forward_stops)[forward_in_bounds],
        (backward_starts * len(starts) + stop_indices)[backward_in_bounds],
    )
    return np.divmod(encoded_bounds, len(starts))


def _make_per_text_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each hash with its text index, so that keys match only for the same n-gram in the same text."""
    return hashes ^ mix64(text_indices).view(np.int64)
