import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from fitloom.llm import packing, queries
from fitloom.llm.packing import Piece, pack_best_fit, pack, explode_pieces
from tests.llm import corpus


def packed_lengths(lengths: list[int], max_open: int) -> list[tuple[list[int], bool]]:
    windows = pack_best_fit(
        (Piece(0, 0, length, length, b"") for length in lengths), 10, max_open
    )
    return [
        ([piece.length for piece in window.pieces], is_open)
        for window, is_open in windows
    ]


def assert_valid_packing(pieces: list, texts: list[tuple], max_tokens: int) -> float:
    """Assert that every token is in exactly one piece and sequences have no gaps. Return the padding ratio."""
    expected = Counter()
    for doc_id, text in texts:
        token_bytes = corpus.id_bytes(text)
        for start in range(0, len(token_bytes), 4 * max_tokens):
            chunk = token_bytes[start : start + 4 * max_tokens]
            expected[
                doc_id,
                start // 4,
                len(chunk) // 4,
                zlib.crc32(chunk),
                len(token_bytes) // 4,
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected

    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= max_tokens
    return 1 - sum(piece.length for piece in pieces) / (len(sequences) * max_tokens)


def test_best_fit_minimizes_remaining_capacity():
    assert packed_lengths([5, 7, 2], max_open=2) == [([7, 2], True), ([5], True)]


def test_fullest_window_is_evicted_when_piece_does_not_fit():
    assert packed_lengths([6, 8, 7], max_open=2) == [
        ([8], False),
        ([7], True),
        ([6], True),
    ]


def test_full_window_is_emitted_immediately_without_eviction():
    assert packed_lengths([6, 10, 4], max_open=1) == [([10], False), ([6, 4], False)]


@pytest.mark.parametrize(("max_tokens", "open_windows"), [(100, 1), (2048, 128)])
def test_edge_case_documents_are_packed_without_token_loss(
    odd_docs, max_tokens, open_windows
):
    pieces = queries.piece_report(pack(odd_docs, max_tokens, open_windows)).collect()
    assert_valid_packing(pieces, [row[:2] for row in corpus.EDGE_CASE_ROWS], max_tokens)


@pytest.mark.parametrize(("windows_per_merge", "n_sequences"), [(256, 1), (7, 2)])
def test_partial_windows_are_merged_across_partitions(
    spark, monkeypatch, windows_per_merge, n_sequences
):
    monkeypatch.setattr(packing, "_WINDOWS_PER_MERGE", windows_per_merge)
    docs_df = spark.range(12, numPartitions=12).selectExpr(
        "id AS doc_id", "'a few words' AS text"
    )
    pieces = explode_pieces(pack(docs_df)).collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(12))
    assert {piece.sequence_id for piece in pieces} == set(range(n_sequences))
    assert {bytes(piece.ids) for piece in pieces} == {corpus.id_bytes("a few words")}


def test_empty_input_produces_no_sequences(no_docs):
    assert pack(no_docs).collect() == []


def test_padding_ratio_is_low_on_sample_corpus(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert (
        assert_valid_packing(pieces, list(corpus.read_texts(sample_dir).items()), 2048)
        < 0.01
    )
