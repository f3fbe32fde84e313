"""Word shingle sets, bitmap signatures and pairwise Jaccard comparison within a tile.

A signature has one bit per hash bucket, set if the bucket holds an odd number of shingles. The Hamming
distance between two signatures is at most the size of their sets' symmetric difference, so a popcount gives
an upper bound on the overlap (Sandes, Teodoro and Melo, Information Systems 2020).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tripmart.llm.arrays import (
    Ragged,
    hash_buckets,
    lower_ascii,
    ngram_hashes,
    concat_ranges,
    split_words,
)

WORD_SLOT_BITS = 21

_LEVEL_BITS = 6


def word_hashes(texts: Ragged) -> Ragged:
    """Hash the words of each text after lowercasing ASCII letters."""
    return split_words(lower_ascii(texts)).hashes()


def frequency_levels(word_counts: np.ndarray) -> np.ndarray:
    """Quantize word counts into 64 logarithmic levels."""
    return np.minimum(1.5 * np.log2(word_counts + 1), (1 << _LEVEL_BITS) - 1).astype(
        np.uint8
    )


def shingle_sets(texts: Ragged, n: int, levels: np.ndarray) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``n``-word shingles. Texts with 1 to ``n - 1`` words yield one shingle.

    A shingle is a hash whose top bits are the frequency level of its rarest word, so rare shingles sort first.
    """
    words = word_hashes(texts)
    word_levels = levels[hash_buckets(words.values, WORD_SLOT_BITS)]
    pad_counts = np.where(words.lengths > 0, np.maximum(n - words.lengths, 0), 0)
    pad_positions = np.repeat(words.offsets[1:], pad_counts)
    words = Ragged(
        np.insert(words.values, pad_positions, 0),
        words.offsets + np.append(0, np.cumsum(pad_counts)),
    )
    word_levels = np.insert(word_levels, pad_positions, 0)

    shingles = ngram_hashes(words, n)
    starts = concat_ranges(words.offsets[:-1], shingles.lengths)
    min_levels = np.minimum.reduce(
        [word_levels[offset:][starts] for offset in range(n)]
    ).astype(np.uint64)
    shingle_keys = shingles._replace(
        values=min_levels << (64 - _LEVEL_BITS) | shingles.values >> _LEVEL_BITS
    )
    return [_sorted_distinct(row) for row in shingle_keys.rows()]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return int(
        np.count_nonzero(left.take(np.searchsorted(left, right), mode="clip") == right)
    )


def signature(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature with two to four bits per shingle. Its size is a power of two, at least 64 bits."""
    n_bits = max(64, 2 << len(shingles).bit_length())
    counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


class Tile:
    """A block of similarly sized sets to compare. Sets with equal ``labels`` are in the same connected component."""

    def __init__(
        self,
        sizes: np.ndarray,
        signatures: list[bytes],
        labels: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes, self._threshold = sizes, threshold
        self.labels = labels.copy()
        # XOR-folding a signature is equivalent to building it with fewer buckets.
        n_words = min(map(len, signatures)) // 8
        folded = [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))
            for bitmap in signatures
        ]
        self._signatures = np.array(folded)

    def _enough(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )

    def _plausible_before(self, idx: int) -> np.ndarray:
        """Return indices of earlier sets in other components that pass the bitmap filter, by ascending Hamming distance."""
        candidates = np.flatnonzero(self.labels[:idx] != self.labels[idx])
        distances = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[idx]
        ).sum(axis=1, dtype=np.int64)
        sizes = self._sizes[candidates]
        total_size = sizes + self._sizes[idx]
        passes_filter = self._enough(
            np.minimum(
                (total_size - distances) // 2, np.minimum(sizes, self._sizes[idx])
            ),
            total_size,
        )
        return candidates[passes_filter][
            np.argsort(distances[passes_filter], kind="stable")
        ]

    def candidates(self) -> np.ndarray:
        """Return a mask of the sets in at least one candidate pair that passes the bitmap filter."""
        is_candidate = np.zeros(len(self.labels), bool)
        for idx in range(1, len(is_candidate)):
            if len(candidates := self._plausible_before(idx)):
                is_candidate[idx] = is_candidate[candidates] = True
        return is_candidate

    def pairs(self, sets: list[np.ndarray]) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and Jaccard similarity of each candidate pair that meets the threshold."""
        for idx, shingles in enumerate(sets[1:], 1):
            for candidate in self._plausible_before(idx).tolist():
                overlap = _intersection_size(shingles, sets[candidate])
                total_size = len(shingles) + len(sets[candidate])
                if self._enough(overlap, total_size):
                    yield candidate, idx, overlap / (total_size - overlap)

    def link(self, sets: list[np.ndarray]) -> None:
        """Merge the labels of sets that meet the threshold, skipping the intersection for already connected pairs."""
        for idx, shingles in enumerate(sets[1:], 1):
            candidates = self._plausible_before(idx)
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                candidate_shingles = sets[candidate]
                if self._enough(
                    _intersection_size(shingles, candidate_shingles),
                    len(shingles) + len(candidate_shingles),
                ):
                    self.labels[self.labels == self.labels[idx]] = self.labels[
                        candidate
                    ]
                    candidates = candidates[self.labels[candidates] != self.labels[idx]]
