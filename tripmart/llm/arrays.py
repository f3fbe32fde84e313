"""Flat NumPy representations of texts and words, for vectorized processing of thousands of documents per call."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes in an Arrow binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array, with each row's values in little-endian byte order."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), self.n_rows, buffers)

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, which has one entry per value, by row. Empty rows sum to 0."""
        dtype = terms.dtype if terms.dtype.kind == "f" else np.int64
        totals = np.zeros((self.n_rows, *terms.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that begin at ``starts[i]`` and increase by ``step``."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``2 ** bits`` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values, or the rows of a byte matrix, as zero-based integer codes."""
    if isinstance(values, np.ndarray) and values.ndim == 2:
        buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
        values = pa.Array.from_buffers(
            pa.binary(values.shape[1]), len(values), [None, buffer]
        )
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the occurrence count for each value, or for each row of a byte matrix."""
    codes = factorize(values)
    return np.bincount(codes)[codes]


class Runs(NamedTuple):
    """Contiguous byte spans within texts, such as words. ``starts`` has one row per text."""

    data: np.ndarray
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def where(cls, texts: Ragged, mask: np.ndarray) -> "Runs":
        """Find the maximal runs of bytes within each text where ``mask`` is true."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        stops = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(
            texts.values,
            Ragged(starts, np.searchsorted(starts, texts.offsets)),
            stops - starts,
        )

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the runs, so two runs share a code if and only if their bytes are equal."""
        bounds = np.column_stack(
            [self.starts.values, self.starts.values + self.lengths]
        ).reshape(-1)
        runs_and_gaps = Ragged(self.data, np.append(bounds, len(self.data))).to_binary()
        return factorize(runs_and_gaps.take(np.arange(0, len(bounds), 2)))

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each run that is deterministic across processes."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (self.lengths + 7) >> 3
        bounds = lengths_to_offsets(n_chunks)
        chunk_offsets = concat_ranges(0, n_chunks, 8)
        chunks = uint64_view[np.repeat(self.starts.values, n_chunks) + chunk_offsets]
        chunks[bounds[1:] - 1] <<= (64 * n_chunks - 8 * self.lengths).view(np.uint64)
        totals = np.add.reduceat(
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64), bounds[:-1]
        )
        return Ragged(mix64(totals + self.lengths.view(np.uint64)), self.starts.offsets)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def split_words(texts: Ragged) -> Runs:
    """Split each text into words on ASCII whitespace."""
    return Runs.where(texts, is_word_byte(texts.values))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values + is_upper.view(np.uint8) * np.uint8(32), texts.offsets)


def ngram_hashes(word_hashes: Ragged, n: int) -> Ragged:
    """Hash the word n-grams in each row. Rows with fewer than ``n`` words produce no hashes."""
    hashes = word_hashes.values
    for shift in range(1, n):
        hashes = mix64(hashes[:-1] * GOLDEN_RATIO_64 + word_hashes.values[shift:])
    counts = np.maximum(word_hashes.lengths - (n - 1), 0)
    return Ragged(
        hashes[concat_ranges(word_hashes.offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )
