"""Content-defined anchors for co-locating identical text windows.

A window's anchor is its minimizer: the substring of a given length with the lowest hash. Adjacent
windows usually share an anchor and are shuffled together as a single excerpt.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from tripmart.llm.arrays import GOLDEN_RATIO_64, Ragged

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_BITS = 24


class Excerpts(NamedTuple):
    """Runs of ``n_windows`` windows beginning at ``starts``, with their anchors' relative offsets and hashes."""

    starts: np.ndarray
    n_windows: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def extract_excerpts(texts: Ragged, length: int, anchor_length: int) -> Excerpts:
    """Group the ``length``-byte windows within each text into excerpts by anchor."""
    empty = [np.zeros(0, np.int64)] * len(Excerpts._fields)
    return Excerpts(
        *map(
            np.concatenate,
            zip(empty, *_iter_excerpt_batches(texts, length, anchor_length)),
        )
    )


def _iter_excerpt_batches(
    texts: Ragged, length: int, anchor_length: int
) -> Iterator[Excerpts]:
    for batch_start in range(0, len(texts.values) - length + 1, _WINDOWS_PER_BATCH):
        data = texts.values[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1]
        hashes = _rolling_hashes(data, anchor_length, _WINDOWS_PER_BATCH + length)
        sort_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(len(hashes))
        minimizers = _sliding_minimum(sort_keys, length - anchor_length + 1)

        bounds = texts.offsets - batch_start
        edges = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                bounds,
                bounds - length + 1,
            ]
        )
        starts = np.unique(edges[(edges >= 0) & (edges < len(minimizers))])
        anchor_pos = minimizers[starts] & ((1 << _POSITION_BITS) - 1)
        excerpts = Excerpts(
            starts,
            np.diff(starts, append=len(minimizers)),
            anchor_pos - starts,
            hashes[anchor_pos],
        )
        within_text = (
            starts + length <= bounds[np.searchsorted(bounds, starts, "right")]
        )
        excerpts = Excerpts(*(column[within_text] for column in excerpts))
        keep_mask = ~_find_redundant_excerpts(excerpts, data, length)
        yield Excerpts(
            excerpts.starts[keep_mask] + batch_start,
            *(column[keep_mask] for column in excerpts[1:])
        )


def _find_redundant_excerpts(
    excerpts: Excerpts, data: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of redundant excerpts in periodic text, which repeats the same excerpt every period.

    An overlapping subset is enough: the retained excerpts match each other and cover the dropped ones' bytes.
    """
    starts = excerpts.starts
    periods = excerpts.n_windows
    may_equal_next = np.diff(starts) == periods[:-1]
    for column in excerpts[1:]:
        may_equal_next &= column[1:] == column[:-1]
    redundant = np.zeros(len(starts), bool)
    for first, last in (
        np.flatnonzero(np.diff(may_equal_next, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    ):
        period = periods[first]
        size = period + length - 1
        segment = data[starts[first] : starts[last] + size]
        mismatch_counts = np.concatenate(
            [[0], np.cumsum(segment[period:] != segment[:-period])]
        )
        offsets = starts[first:last] - starts[first]
        equals_next = mismatch_counts[offsets + size] == mismatch_counts[offsets]
        skippable = np.arange(1, last - first) % max(1, length // period) > 0
        redundant[first + 1 : last] = equals_next[1:] & equals_next[:-1] & skippable
    return redundant


@cache
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_RATIO_64)) * GOLDEN_RATIO_64, np.cumprod(
        np.full(count, inverse)
    )


def _rolling_hashes(data: np.ndarray, length: int, max_bytes: int) -> np.ndarray:
    """Compute a polynomial hash of each ``length``-byte window. Collisions only send more excerpts to one task."""
    powers, inverse_powers = _compute_hash_powers(max_bytes)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    return (
        (prefix_sums[length:] - prefix_sums[:-length])
        * inverse_powers[: len(prefix_sums) - length]
    ).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values
