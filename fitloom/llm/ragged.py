"""Ragged arrays backed by flat NumPy buffers, for vectorised processing of Arrow batches without Python loops."""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices of about this size.
SLICE_BYTES = 3 * 2**20


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]], dtype: np.dtype) -> "Ragged":
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_bounds(list(map(len, rows))),
        )

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Create a zero-copy ``dtype`` view of a string or binary array. The array must not contain nulls."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[row_indices], lengths)],
            lengths_to_bounds(lengths),
        )

    def expand(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup_table`` that it indexes, flattening within each row."""
        expanded = lookup_table.take(self.values)
        return Ragged(expanded.values, expanded.bounds[self.bounds])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, by row. Empty rows sum to 0."""
        dtype = np.int64 if weights.dtype.kind in "bi" else weights.dtype
        is_non_empty = self.lengths > 0
        totals = np.zeros((self.n_rows, *weights.shape[1:]), dtype)
        totals[is_non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][is_non_empty], dtype=dtype
        )
        return totals

    def windows(self, max_length: int) -> tuple["Ragged", "Ragged"]:
        """Split each row evenly into the fewest windows of at most ``max_length`` values.

        Returns the windows as rows, and the window lengths grouped by original row.
        """
        window_counts = -(-self.lengths // max_length)
        row_indices = np.repeat(np.arange(self.n_rows), window_counts)
        starts = (
            self.bounds[row_indices]
            + concat_ranges(0, window_counts)
            * self.lengths[row_indices]
            // window_counts[row_indices]
        )
        windows = Ragged(self.values, np.append(starts, self.bounds[-1]))
        return windows, Ragged(windows.lengths, lengths_to_bounds(window_counts))


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` over a string or binary array, never splitting a value."""
    starts = lengths_to_bounds(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    slice_bounds = [
        0,
        *(np.flatnonzero(np.diff(starts // max_bytes)) + 1).tolist(),
        len(values),
    ]
    return (slice(start, end) for start, end in zip(slice_bounds, slice_bounds[1:]))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in slices of about ``max_bytes``, replacing nulls with empty strings."""
    return (
        texts[row_slice].fill_null("") for row_slice in iter_slices(texts, max_bytes)
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
