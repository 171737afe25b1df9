"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm.tables import compute_partition_offset
from fitloom.llm.tokens import (
    EOS_TOKEN_ID,
    TOKEN_ID_DTYPE,
    broadcast_encoder,
    token_count,
    tokenise_batches,
)
from fitloom.runtime import materialize

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_WINDOW_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "place": pa.int64(),
        "is_open": pa.bool_(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_WINDOWS_PER_BATCH = 1024
# Target number of leftover windows per merge group, which bounds the memory used by each task.
_WINDOWS_PER_MERGE = 256


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class Window:
    """A bin that accumulates the pieces of one training sequence."""

    def __init__(self, capacity: int):
        self.free = capacity
        self.pieces: list[Piece] = []


def pack(
    docs: DataFrame,
    max_tokens: int = 2048,
    open_windows: int = 128,
    tokenizer_file: str | None = None,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each ``text``, append an EOS token, and pack the ids into sequences of at most ``max_tokens``.

    Every token appears exactly once, and a document is split only if it exceeds ``max_tokens``. Each partition
    streams its documents through ``open_windows`` windows (see `pack_best_fit`) without a shuffle. Windows still
    open at the end are unpacked and repacked, longest piece first, with the leftovers of other partitions.

    Returns ``sequence_id`` (contiguous from 0), ``n_tokens``, ``ids`` (little-endian uint32, unpadded) and
    ``pieces``. Each piece has its ``doc_id``, ``start`` in the document, ``length``, the document's ``doc_tokens``,
    and ``offset`` in the sequence. Windows are materialized before sequence ids are assigned, so task retries do
    not change the result.

    A null or empty text produces only the EOS token. Duplicate rows are each packed, a null ``doc_id`` is
    preserved, and empty input produces no sequences. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if max_tokens < 1 or open_windows < 1:
        raise ValueError("max_tokens and open_windows must be at least 1.")
    get_encoder = broadcast_encoder(tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            _split_into_pieces(
                tokenise_batches(batches, get_encoder(), eos_token_id), max_tokens
            ),
            max_tokens,
            open_windows,
        )
        return _to_record_batches(windows, part=2 * TaskContext.get().partitionId())

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        rows = leftovers.sort_by(
            [("part", "ascending"), ("place", "ascending")]
        ).to_pylist()
        sorted_pieces = sorted(
            _unpack_windows(rows), key=attrgetter("length"), reverse=True
        )
        # Input partitions use even part numbers and merge groups use odd ones, so they never collide.
        batches = _to_record_batches(
            pack_best_fit(sorted_pieces, max_tokens), part=2 * rows[0]["merge"] + 1
        )
        return pa.Table.from_batches(batches, _WINDOW_SCHEMA)

    schema = from_arrow_schema(_WINDOW_SCHEMA)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    windows = materialize(texts.mapInArrow(pack_partition, schema), "zstd")
    leftovers = windows.where("is_open")
    bucketed_leftovers = leftovers.withColumn(
        "merge",
        F.pmod(F.hash("part", "place"), leftovers.count() // _WINDOWS_PER_MERGE + 1),
    )
    merged_windows = materialize(
        bucketed_leftovers.groupBy("merge").applyInArrow(merge_leftovers, schema),
        "zstd",
    )
    sequences = windows.where(~F.col("is_open")).unionByName(merged_windows)
    sequence_id = compute_partition_offset(sequences, "part", F.lit(1)) + F.col("place")
    return sequences.select(
        sequence_id.alias("sequence_id"),
        token_count("ids").alias("n_tokens"),
        "ids",
        "pieces",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of the sequence's ``ids``."""
    bytes_per_token = TOKEN_ID_DTYPE.itemsize
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    start_byte = (F.col("offset") * bytes_per_token + 1).cast("int")
    n_bytes = (F.col("length") * bytes_per_token).cast("int")
    return pieces.withColumn("ids", F.substring("ids", start_byte, n_bytes))


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: float = math.inf
) -> Iterator[tuple[Window, bool]]:
    """Assign each piece to the fullest open window that has room for it, and yield ``(window, is_open)`` pairs.

    If a piece fits nowhere and ``max_open`` windows are open, the fullest one is evicted to make room for a new one.
    """
    get_free_space = attrgetter("free")
    sorted_windows: list[Window] = []
    for piece in pieces:
        best_fit_index = bisect_left(sorted_windows, piece.length, key=get_free_space)
        window = (
            sorted_windows.pop(best_fit_index)
            if best_fit_index < len(sorted_windows)
            else Window(capacity)
        )
        window.pieces.append(piece)
        window.free -= piece.length
        if window.free == 0:
            yield window, False
            continue
        if len(sorted_windows) >= max_open:
            yield sorted_windows.pop(0), False
        insort(sorted_windows, window, key=get_free_space)
    for window in sorted_windows:
        yield window, True


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], max_tokens: int
) -> Iterator[Piece]:
    for batch in batches:
        for doc_id, ids_scalar in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            ids = ids_scalar.as_py()
            doc_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
            for start in range(0, doc_tokens, max_tokens):
                length = min(max_tokens, doc_tokens - start)
                yield Piece(
                    doc_id,
                    start,
                    length,
                    doc_tokens,
                    _slice_token_ids(ids, start, length),
                )


def _unpack_windows(windows: Iterable[dict]) -> Iterator[Piece]:
    for window in windows:
        for piece in window["pieces"]:
            ids = _slice_token_ids(window["ids"], piece["offset"], piece["length"])
            yield Piece(
                piece["doc_id"],
                piece["start"],
                piece["length"],
                piece["doc_tokens"],
                ids,
            )


def _slice_token_ids(ids: bytes, start: int, length: int) -> bytes:
    return ids[
        start * TOKEN_ID_DTYPE.itemsize : (start + length) * TOKEN_ID_DTYPE.itemsize
    ]


def _to_record_batches(
    windows: Iterable[tuple[Window, bool]], part: int
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"part": part, "place": index, "is_open": is_open, **_serialize_window(window)}
        for index, (window, is_open) in enumerate(windows)
    )
    while batch_rows := list(islice(rows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _WINDOW_SCHEMA)


def _serialize_window(window: Window) -> dict:
    pieces, offset = [], 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    return {"ids": b"".join(piece.ids for piece in window.pieces), "pieces": pieces}
