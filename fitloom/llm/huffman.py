"""Length-limited canonical Huffman coding, vectorised over blocks of token ids."""

import numpy as np

from fitloom.llm.ragged import Ragged, lengths_to_bounds, concat_ranges
from fitloom.llm.tokens import TOKEN_ID_DTYPE

# Number of ids between checkpoints in a block. Each checkpoint stores a bit offset where decoding can start.
CHECKPOINT_INTERVAL = 256
# The decoder reads a byte-aligned 32-bit window, of which up to 7 bits belong to earlier ids.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990)."""
    n = len(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or n > 2**max_bits:
        raise ValueError(
            f"max_bits must lie between 1 and {MAX_CODE_BITS} and leave room for {n} codes."
        )
    if n < 2:
        return np.ones(n, np.int64)
    frequency_order = np.argsort(counts, kind="stable")
    leaves = counts[frequency_order]
    items, levels = leaves[:0], []
    for _ in range(max_bits):
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        levels.append(order < n)

    lengths = np.zeros(n, np.int64)
    n_selected = 2 * n - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[frequency_order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code. Codewords are assigned in (length, id) order, so the lengths alone define it."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids = ids[order]
        lengths = lengths[order].astype(np.int64)
        self.max_bits = int(lengths.max(initial=1))
        n_slots = 1 << (self.max_bits - lengths)

        self.lengths = np.zeros(ids.max(initial=0) + 1, np.int64)
        self.lengths[ids] = lengths
        self.words = np.zeros(len(self.lengths), np.uint64)
        self.words[ids] = lengths_to_bounds(n_slots)[:-1] >> (self.max_bits - lengths)
        # Decoding tables: map the next max_bits bits to the id and length of the codeword they start with.
        self._id_table = np.repeat(ids.astype(TOKEN_ID_DTYPE), n_slots)
        self._length_table = np.repeat(lengths.astype(np.uint8), n_slots)

    def encode(self, blocks: Ragged) -> tuple[Ragged, Ragged]:
        """Return each block's encoded bytes (most significant bit first, zero-padded) and its checkpoints."""
        lengths = self.lengths[blocks.values]
        bit_bounds = lengths_to_bounds(lengths)
        byte_bounds = lengths_to_bounds((np.diff(bit_bounds[blocks.bounds]) + 7) // 8)
        bit_offsets = bit_bounds[:-1] + np.repeat(
            8 * byte_bounds[:-1] - bit_bounds[blocks.bounds[:-1]], blocks.lengths
        )

        # A codeword spans at most two consecutive 32-bit cells.
        cell_indices = bit_offsets >> 5
        cell_starts = np.flatnonzero(np.diff(cell_indices, prepend=-1))
        aligned_codewords = self.words[blocks.values] << (
            64 - (bit_offsets & 31) - lengths
        ).view(np.uint64)
        cell_pairs = np.bitwise_or.reduceat(aligned_codewords, cell_starts)
        stream = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        stream[cell_indices[cell_starts]] = cell_pairs >> np.uint64(32)
        stream[cell_indices[cell_starts] + 1] |= cell_pairs.astype(np.uint32)

        checkpoint_positions = _get_checkpoint_positions(blocks.bounds)
        checkpoint_offsets = (
            bit_offsets[checkpoint_positions.values]
            - 8 * byte_bounds[checkpoint_positions.owners]
        )
        return Ragged(stream.astype(">u4").view(np.uint8), byte_bounds), Ragged(
            checkpoint_offsets, checkpoint_positions.bounds
        )

    def decode(
        self, payloads: Ragged, checkpoints: Ragged, n_ids: np.ndarray
    ) -> Ragged:
        """Decode each block's ids, vectorised across all checkpoints, with one table lookup per id."""
        bounds = lengths_to_bounds(n_ids)
        checkpoint_positions = _get_checkpoint_positions(bounds)
        segment_lengths = np.minimum(
            bounds[checkpoint_positions.owners + 1] - checkpoint_positions.values,
            CHECKPOINT_INTERVAL,
        )
        longest_first = np.argsort(-segment_lengths, kind="stable")
        bit_offsets = (
            checkpoints.values + 8 * payloads.bounds[checkpoint_positions.owners]
        )[longest_first]
        output_offsets = checkpoint_positions.values[longest_first]
        n_active = np.searchsorted(
            -segment_lengths[longest_first], -np.arange(segment_lengths.max(initial=0))
        )

        padded = np.concatenate([payloads.values, np.zeros(4, np.uint8)])
        lookahead = np.ndarray(len(payloads.values), ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids = np.empty(bounds[-1], TOKEN_ID_DTYPE)
        for step, n in enumerate(n_active):
            bit_offsets = bit_offsets[:n]
            slots = (
                lookahead[bit_offsets >> 3] >> (32 - self.max_bits - (bit_offsets & 7))
            ) & (2**self.max_bits - 1)
            ids[output_offsets[:n] + step] = self._id_table[slots]
            bit_offsets += self._length_table[slots]
        return Ragged(ids, bounds)


def _get_checkpoint_positions(bounds: np.ndarray) -> Ragged:
    """Return the positions of the ids that have a checkpoint, grouped by block."""
    counts = -(-np.diff(bounds) // CHECKPOINT_INTERVAL)
    return Ragged(
        np.repeat(bounds[:-1], counts) + CHECKPOINT_INTERVAL * concat_ranges(0, counts),
        lengths_to_bounds(counts),
    )
