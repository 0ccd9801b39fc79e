"""Ragged array utilities for vectorized processing of text batches."""

from typing import Self

import numpy as np
import pyarrow as pa


class RaggedArray:
    """Variable-length sequences: sequence ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split ``values`` into sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: type = np.uint8) -> Self:
        """View a non-null Arrow string or binary column as sequences of ``dtype`` values."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its sequence."""
        return concat_ranges(0, self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence, or 0 for an empty one."""
        non_empty = self.lengths > 0
        sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        totals = np.zeros(len(self), sums.dtype)
        totals[non_empty] = sums
        return totals

    def take(self, indices: np.ndarray) -> Self:
        """Return the sequences at ``indices``, in the order given."""
        lengths = self.lengths[indices]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values of every sequence with a flat boolean ``mask``."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and new ``values``."""
        return type(self)(values, self.offsets)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a ``run_start_mask`` result, return a mask of the elements in runs of two or more."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return ~is_singleton


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    merged_starts = np.concatenate([starts[:1], starts[1:][has_gap]])
    merged_ends = np.concatenate([ends[:-1][has_gap], ends[-1:]])
    return list(zip(merged_starts.tolist(), merged_ends.tolist()))


def between(intervals: list[tuple[int, int]]) -> list[slice]:
    """Return the slices before, between and after merged intervals."""
    bounds = [0, *(bound for interval in intervals for bound in interval), None]
    return [slice(start, end) for start, end in zip(bounds[::2], bounds[1::2])]
