"""Ragged arrays stored as flat values and offsets, for vectorized NumPy operations on batches."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True, eq=False)
class Ragged:
    """Array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split `values` into consecutive rows of the given `lengths`."""
        return cls(values, _lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: np.dtype | type | str) -> Self:
        """View an Arrow string or binary array without nulls as rows of `dtype` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with new `values` and the same row lengths."""
        return Ragged(values, self.offsets)

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean `mask`, preserving the number of rows."""
        return Ragged.of_lengths(self.values[mask], self.with_values(mask).sums())

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index. Indices may repeat."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = _lengths_to_offsets(lengths)
        source_indices = np.repeat(self.offsets[row_indices] - offsets[:-1], lengths)
        source_indices += np.arange(offsets[-1])
        return Ragged(self.values[source_indices], offsets)

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first_occurrence = np.ones(len(self.values), bool)
        is_first_occurrence[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first_occurrence[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first_occurrence)
