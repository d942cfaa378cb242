"""Ragged arrays backed by NumPy value and offset arrays, for vectorised processing in a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def concatenate(cls, arrays: list[RaggedArray]) -> RaggedArray:
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls.from_lengths(np.concatenate(values), np.concatenate(lengths))

    @classmethod
    def from_arrow(cls, strings: pa.Array, dtype: str = "u1") -> RaggedArray:
        """Return a zero-copy ``dtype`` view of a string or binary array, which must have no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offset_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self, arrow_type: pa.DataType | None = None) -> pa.Array:
        """Convert each row's bytes to one Arrow value, typed as binary or the given string type."""
        byte_offsets = self.offsets * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            arrow_type or "binary"
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def join_rows(self, bounds: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive ``bounds`` into a single row."""
        return RaggedArray(self.values, self.offsets[bounds])

    def append(self, value: int) -> RaggedArray:
        """Append ``value`` to every row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def reduce(self, ufunc: np.ufunc, dtype: type) -> np.ndarray:
        """Reduce each row along the first axis. Empty rows reduce to 0."""
        result = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, stop in zip(bounds, bounds[1:]):
            values[start:stop].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(keys)]])
        if len(keys)
        else np.zeros(1, np.int64)
    )
