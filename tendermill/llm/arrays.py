"""Vectorised helpers for batches of text: byte buffers, word tokenization and range hashing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their start offsets. The final offset is the total length."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RangeHashes:
    """64-bit polynomial hashes of arbitrary ranges of a sequence. Equal content has the same hash at any offset."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * values, out=self._sums[1:])
        self._unshift = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        aligned = (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unshift
        )
        return mix64(aligned + (ends - starts).astype(np.uint64))


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened hashes of the lower-cased words in a batch of texts. Words are delimited by ASCII whitespace."""

    hashes: np.ndarray
    text_bounds: np.ndarray
    line_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts, which must not be null. Bounds are word offsets, and blank lines are omitted."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        data = np.insert(data, offsets, ord("\n"))
        offsets = offsets + np.arange(len(offsets))
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2]
        line_bounds = np.unique(
            np.searchsorted(starts, np.flatnonzero(data == ord("\n")))
        )
        return cls(
            RangeHashes(data).of(starts, ends),
            np.searchsorted(starts, offsets),
            line_bounds,
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words that fits within a single text."""
        return ranges(
            self.text_bounds[:-1], np.maximum(np.diff(self.text_bounds) - width + 1, 0)
        )
