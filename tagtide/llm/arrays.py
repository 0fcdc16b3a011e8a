"""Vectorized helpers for processing packed text buffers and their byte ranges within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"


class Ranges(NamedTuple):
    """Sorted half-open ranges of a buffer. The slice ``bounds[i]:bounds[i + 1]`` selects the ranges of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of ranges in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each range."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts packed into one contiguous buffer. Text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create an instance from a string or binary column that contains no nulls."""
        column = to_contiguous_array(column).cast(pa.large_binary())
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.raw, np.uint8)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def classes(self, lookup_table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.raw.translate(lookup_table), np.uint8)

    def is_among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that occur in ``byte_values``."""
        return self.classes(bytes(byte in byte_values for byte in range(256))).view(
            bool
        )

    def begins_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return (self.data & 0xC0) != 0x80

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self, mask: np.ndarray) -> Ranges:
        """Return the maximal runs of bytes selected by ``mask``. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Ranges(starts, ends, np.searchsorted(starts, self.bounds))

    def cut(self, ranges: Ranges) -> pa.Array:
        """Extract the bytes of each range. Ranges must not overlap."""
        offsets = np.append(0, np.column_stack([ranges.starts, ranges.ends]))
        return (
            Texts(self.raw, offsets).to_arrow().take(np.arange(1, len(offsets) - 1, 2))
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def eight_byte_grams(raw: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return the eight bytes starting at each position as one integer, zero-padded past the end."""
    return np.ndarray(len(raw), dtype, raw + bytes(8), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer whose high and low output bits depend on the whole input."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> np.uint64(32))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def sizes_to_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert segment sizes to each element's segment index and its position within that segment."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and every value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def segmented_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive bounds."""
    return np.diff(sizes_to_offsets(values)[bounds])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values``, using ``bounds`` as the list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
