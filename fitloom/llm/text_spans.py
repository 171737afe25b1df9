"""Find, extract and replace text spans within a row, using only built-in functions.

Positions are 0-based code point offsets, and span ends are exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches, filtered by ``predicate``."""

    def build_spans(matches: Column, indices: Column) -> Column:
        def build_span(index: Column, end: Column) -> Column:
            value = matches[index]
            return F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        segment_lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        ends = _aggregate_prefixes(
            segment_lengths, F.transform(indices, lambda index: index + 1), operator.add
        )
        return F.zip_with(
            indices, F.when(F.size(indices) > 0, ends).otherwise(indices), build_span
        )

    def select_indices(matches: Column) -> Column:
        return F.array_compact(
            F.transform(matches, lambda match, index: F.when(predicate(match), index))
        )

    all_matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        all_matches,
        lambda matches: let(
            select_indices(matches), lambda indices: build_spans(matches, indices)
        ),
    )


def preceding_max_ends(spans: Column) -> Column:
    """Return, for each of the sorted spans, the maximum ``end`` of the spans before it."""
    return _aggregate_prefixes(
        spans["end"], F.transform(spans, lambda _, index: index), F.greatest
    )


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that maps ``(start, end)`` to that substring of ``text``.

    ``substring`` scans a UTF-8 string from the start on every call, whereas UTF-32 allows constant-time indexing.
    """

    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text itself.
        span_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        utf32_text, lambda utf32: body(lambda start, end: slice_text(utf32, start, end))
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with its ``replacement``. Spans fully covered by earlier ones are skipped."""

    def rewrite(slice_text: Callable[[Column, Column], Column]) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            gap = slice_text(prev_end, F.greatest(span["start"], prev_end))
            return F.when(span["end"] > prev_end, F.concat(gap, span["replacement"]))

        suffix = slice_text(F.array_max(spans["end"]), F.length(text))
        return F.concat(
            F.array_join(
                F.zip_with(spans, preceding_max_ends(spans), build_segment), ""
            ),
            suffix,
        )

    return F.when(F.size(spans) > 0, with_text_slicer(text, rewrite)).otherwise(text)


def _aggregate_prefixes(
    numbers: Column, lengths: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """For each of ``lengths``, fold that prefix of ``numbers`` with ``combine``, starting from 0.

    Uses square root decomposition: full blocks are pre-aggregated, so each prefix costs O(sqrt(n)) instead of O(n).
    """

    def fold(values: Column, start: Column, count: Column) -> Column:
        # Index elements individually, because slice() would copy the whole array first.
        subarray = F.transform(
            F.array_repeat(F.lit(0), count), lambda _, index: values[start + index]
        )
        return F.aggregate(subarray, F.lit(0), lambda acc, x: combine(acc, x))

    def fold_prefixes(values: Column) -> Column:
        width = F.sqrt(F.size(values)).cast("int") + 1

        def fold_prefix(blocks: Column, length: Column) -> Column:
            n_tail = length % width
            return combine(
                fold(blocks, F.lit(0), (length / width).cast("int")),
                fold(values, length - n_tail, n_tail),
            )

        full_blocks = F.array_repeat(F.lit(0), (F.size(values) / width).cast("int"))
        block_aggregates = F.transform(
            full_blocks, lambda _, block: fold(values, block * width, width)
        )
        return let(
            block_aggregates,
            lambda blocks: F.transform(
                lengths, lambda length: fold_prefix(blocks, length)
            ),
        )

    return let(numbers, fold_prefixes)
