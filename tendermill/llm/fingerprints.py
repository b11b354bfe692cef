"""Shift-resistant document fingerprints using content-defined chunking.

A rolling gear hash determines chunk boundaries, so an edit affects only the chunks that it touches. The hash threshold
is stricter below the target chunk size and looser above it, which keeps sizes close to the target (the normalised
chunking of FastCDC: Xia et al., 2016). A fingerprint is the set of a document's chunk digests, each with its length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermill.llm.arrays import (
    RangeHashes,
    to_list_array,
    mix64,
    get_bytes_and_offsets,
)
from tendermill.llm.columns import map_texts, sanitize_text

GEAR_WINDOW = 16
GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Each chunk is packed into a 64-bit integer: a 48-bit digest followed by a 16-bit length in bytes.
_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker, with sizes in bytes. Only a text's last chunk may be shorter than ``least``."""

    least: int = 16
    normal: int = 48
    most: int = 192

    def __post_init__(self) -> None:
        if not GEAR_WINDOW <= self.least <= self.normal <= self.most <= _LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must ascend and lie between {GEAR_WINDOW} and {_LENGTH_MASK}"
            )

    @property
    def limits(self) -> tuple[int, int]:
        """The hash thresholds below which a chunk ends: strict before the ``normal`` size, and loose from then on."""
        return (1 << GEAR_WINDOW) // (2 * self.normal), (
            2 << GEAR_WINDOW
        ) // self.normal

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk start offsets in the concatenated texts, followed by the total length."""
        hashes, shift = GEAR[data], 1
        while shift < GEAR_WINDOW:
            hashes[shift:] += hashes[:-shift] << shift
            shift *= 2
        sentinel = len(data) + self.most
        strict, loose = (
            iter([*(np.flatnonzero(hashes < limit) + 1).tolist(), sentinel])
            for limit in self.limits
        )

        cut_points = [0]
        position = 0
        next_strict = 0
        next_loose = 0
        for text_end in offsets.tolist():
            while position < text_end:
                while next_strict < position + self.least:
                    next_strict = next(strict)
                while next_loose < position + self.normal:
                    next_loose = next(loose)
                position = min(next_strict, next_loose, position + self.most, text_end)
                cut_points.append(position)
        return np.array(cut_points)

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Return a list of chunks per text, each packed as a digest and length."""
        data, offsets = get_bytes_and_offsets(texts)
        cut_points = self.cuts(data, offsets)
        digests = RangeHashes(data).of(cut_points[:-1], cut_points[1:]).view(np.int64)
        return to_list_array(
            digests & ~_LENGTH_MASK | np.diff(cut_points),
            np.searchsorted(cut_points, offsets),
        )


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Add a fingerprint of each row's full text: the sorted array of its distinct chunks.

    Fingerprints are deterministic across runs and rows. A null or empty text produces an empty array.
    Any existing column named ``output`` is replaced. No shuffle is required.
    """
    chunks = map_texts(lambda: chunker.chunks, "array<long>", sanitize_text(text))
    return docs.withColumn(output, F.sort_array(F.array_distinct(chunks)))


def weight(fingerprint: Column) -> Column:
    """Return the total length of a fingerprint's chunks, in bytes."""
    return F.aggregate(
        fingerprint,
        F.lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of ``fingerprint`` contained in ``other``, weighted by chunk length, from 0 to 1.

    An empty fingerprint scores 1 if ``other`` is also empty, and 0 otherwise.
    """
    ratio = F.try_divide(
        weight(F.array_intersect(fingerprint, other)), weight(fingerprint)
    )
    return F.coalesce(ratio, (F.size(other) == 0).cast("double"))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as a comma-separated string of hexadecimal chunks."""
    return F.array_join(F.transform(fingerprint, lambda chunk: F.hex(chunk)), ",")
