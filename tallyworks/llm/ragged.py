"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy operations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


class Ragged(NamedTuple):
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """View a string or binary array as rows of `dtype` values. It must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        byte_bounds = np.frombuffer(
            offsets, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[
            byte_bounds[0] : byte_bounds[-1]
        ].view(dtype)
        return cls(values, (byte_bounds - byte_bounds[0]) // values.itemsize)

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.bounds)

    def firsts(self) -> np.ndarray:
        """Return the start offset in `values` of each non-empty row."""
        return self.bounds[:-1][self.lengths() > 0]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with `operation` (sum by default), returning 0 for empty rows."""
        result_dtype = np.result_type(self.values, np.int64)
        result = np.zeros(len(self.bounds) - 1, result_dtype)
        result[self.lengths() > 0] = operation.reduceat(
            self.values, self.firsts(), dtype=result_dtype
        )
        return result

    def split(self, is_start: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split rows before each `is_start` position; return the segments and each row's bounds."""
        is_start = np.append(is_start, True)
        is_start[self.bounds] = True
        segment_bounds = np.flatnonzero(is_start)
        return Ragged(self.values, segment_bounds).to_binary(), np.searchsorted(
            segment_bounds, self.bounds
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, [None, offsets, data]
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array of 32-bit integers."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.astype(np.int32)
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def is_whitespace(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))
