"""Ragged arrays: variable-length rows in a flat NumPy array, laid out like an Arrow list column."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets

    @staticmethod
    def of_lengths(values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return Ragged(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @staticmethod
    def of_lists(lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow list column, which must not contain nulls."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return Ragged.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @staticmethod
    def of_bytes(strings: pa.Array) -> "Ragged":
        """Build from the UTF-8 bytes of a string column, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return Ragged(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Sum each row independently of the other rows."""
        sums = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        starts = np.ones(len(self.values) + 1, bool)
        starts[1:-1] = self.values[1:] != self.values[:-1]
        starts[self.offsets] = True
        return starts[:-1]

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        result = self.with_values(self.values.copy())
        for row in result:
            row.sort()
        return result

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        sorted_rows = self.sorted()
        starts = sorted_rows.run_starts()
        return sorted_rows.where(starts), np.diff(
            np.flatnonzero(starts), append=len(starts)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )
