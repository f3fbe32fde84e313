"""Find duplicate windows by merging Burrows-Wheeler transforms (Holt and McMillan 2014; Egidi and Manzini 2017).

Each task splits its excerpts into shards and sorts each shard's suffixes independently. The resulting
BWTs are then interleaved without further suffix comparisons. Each symbol is a multi-byte chunk aligned
to the excerpt's anchor. Identical windows share an anchor and therefore the same chunk boundaries, so
a dozen passes refine the interleave as much as hundreds of single-byte passes would.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripmart.llm.arrays import (
    Ragged,
    factorize,
    count_occurrences,
    lengths_to_offsets,
    concat_ranges,
)

_CELLS_PER_WINDOW = 12
_SHARDS = 8


class BurrowsWheelerTransform(NamedTuple):
    """A BWT and its suffix array: the preceding symbol and start position of each suffix, in sorted order."""

    preceding: np.ndarray
    positions: np.ndarray


def compute_bwt(strings: Ragged) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard by prefix doubling. Each string must end with a unique sentinel symbol."""
    size = len(strings.values)
    ranks, span = strings.values, 1
    while True:
        distinct, ranks = np.unique(
            ranks << 32 | np.roll(ranks, -span), return_inverse=True
        )
        if len(distinct) == size:
            break
        span *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    preceding = np.roll(strings.values, 1)
    preceding[strings.offsets[:-1]] = strings.values[strings.offsets[1:] - 1]
    return BurrowsWheelerTransform(preceding[suffix_array], suffix_array)


def merge_shards(
    shards: list[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array and longest common prefix (LCP) array, using the first ``depth`` symbols.

    The interleave vector records the source shard of each row. If it is correct for the first h symbols,
    a stable sort by the preceding symbols makes it correct for h + 1. Adjacent suffixes that first fall
    into different blocks in pass h have an LCP of exactly h.
    """
    preceding, positions = (np.concatenate(parts) for parts in zip(*shards))
    indices = np.arange(len(preceding))
    interleave = np.repeat(
        np.arange(len(shards), dtype=np.uint8),
        [len(shard.positions) for shard in shards],
    )
    block_ids = np.zeros(len(indices), np.int64)
    lcp = np.zeros(len(indices), np.int64)

    def apply_interleave(values: np.ndarray) -> np.ndarray:
        merged = np.empty_like(values)
        merged[np.argsort(interleave, kind="stable")] = values
        return merged

    for _ in range(depth):
        sorted_keys = np.sort(apply_interleave(preceding) << 32 | indices)
        source_rows = sorted_keys & 0xFFFFFFFF
        interleave, prefixes = (
            interleave[source_rows],
            sorted_keys - source_rows + block_ids[source_rows],
        )
        same_prefix = prefixes[1:] == prefixes[:-1]
        lcp[1:] += same_prefix
        block_ids[1:] = np.cumsum(~same_prefix)
    return apply_interleave(positions), lcp


def find_repeated_windows(
    excerpts: Ragged, anchor_offsets: np.ndarray, length: int
) -> np.ndarray:
    """Flag each byte that starts a ``length``-byte window repeated at the same offset from an excerpt's anchor.

    ``anchor_offsets`` is relative to each excerpt. Other repeats may also be flagged, but there are no false positives.
    """
    width = max(1, length // _CELLS_PER_WINDOW)
    depth = (length - width + 1) // width
    aligned_starts = excerpts.offsets[:-1] + anchor_offsets % width
    n_symbols = (excerpts.offsets[1:] - aligned_starts) // width + 1
    chunk_starts = concat_ranges(aligned_starts, n_symbols, width)
    padded = np.pad(excerpts.values, (width, 2 * width))

    def gather_bytes(starts: np.ndarray, count: int) -> np.ndarray:
        return sliding_window_view(padded, count)[starts + width]

    strings = Ragged(
        excerpts.n_rows + factorize(gather_bytes(chunk_starts, width)),
        lengths_to_offsets(n_symbols),
    )
    strings.values[strings.offsets[1:] - 1] = np.arange(excerpts.n_rows)
    suffix_array, lcp = merge_shards(_compute_shard_bwts(strings), depth)

    # A window is ``depth`` full chunks plus a few flanking bytes on either side. Suffixes in the same LCP
    # interval already match on the chunks, so only the flanking bytes need to be compared.
    intervals = np.cumsum(lcp < depth)
    has_match = np.bincount(intervals)[intervals] > 1
    match_starts = chunk_starts[suffix_array[has_match]]
    excerpt_ids = strings.owners()[suffix_array[has_match]]
    interval_bytes = intervals[has_match].astype("<u4")[:, None].view(np.uint8)
    flank_size = length - depth * width
    flanks = np.hstack(
        [
            gather_bytes(match_starts - width, width),
            gather_bytes(match_starts + depth * width, flank_size),
        ]
    )
    max_shift = match_starts - excerpts.offsets[excerpt_ids]
    min_shift = match_starts + length - excerpts.offsets[excerpt_ids + 1]

    is_repeated = np.zeros(len(excerpts.values), bool)
    for shift in range(width):
        rows = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        keys = np.hstack(
            [
                interval_bytes[rows],
                flanks[rows, width - shift : width - shift + flank_size],
            ]
        )
        is_repeated[match_starts[rows[count_occurrences(keys) > 1]] - shift] = True
    return is_repeated


def _compute_shard_bwts(strings: Ragged) -> list[BurrowsWheelerTransform]:
    shards = []
    for rows in np.array_split(np.arange(strings.n_rows), min(_SHARDS, strings.n_rows)):
        bounds = strings.offsets[rows[0] : rows[-1] + 2]
        shard = compute_bwt(
            Ragged(strings.values[bounds[0] : bounds[-1]], bounds - bounds[0])
        )
        shards.append(shard._replace(positions=shard.positions + bounds[0]))
    return shards
