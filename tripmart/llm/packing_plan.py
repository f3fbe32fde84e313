"""Histogram-based sequence packing: plan which piece lengths share a window (based on Krell et al., 2021).

Runtime and plan size depend on the window size, not on the size of the corpus.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many buckets for the least-squares problem, which has one row per bucket.
_LENGTH_CLASSES = 256


class Layout(NamedTuple):
    """A packing pattern shared by ``count`` windows. ``runs`` lists its pieces as ``(length, repeats)`` pairs."""

    runs: tuple[tuple[int, int], ...]
    count: int

    @property
    def filled(self) -> int:
        return sum(length * repeats for length, repeats in self.runs)


class Slot(NamedTuple):
    """The placement of ``n_pieces`` pieces of equal length, starting at rank ``first_rank`` within that length.

    ``position`` is a global token offset across all windows. From there, ``per_window`` pieces are placed
    contiguously, and each subsequent group starts one window later.
    """

    length: int
    first_rank: int
    n_pieces: int
    position: int
    per_window: int


def plan_slots(histogram: np.ndarray, min_fill: float) -> list[Slot]:
    """Assign every piece to a slot, given the piece count for each length from 0 to the window size.

    Pieces from windows with a fill ratio below ``min_fill`` are instead concatenated after all
    other pieces, and may cross window boundaries.
    """
    window_size = len(histogram) - 1
    remaining = histogram.tolist()
    layouts = _pack_greedily(_pack_by_least_squares(remaining), remaining)

    slots = []
    next_rank = Counter()
    leftover_counts = Counter()
    first_window = 0
    for layout in layouts:
        if layout.filled < min_fill * window_size:
            for length, repeats in layout.runs:
                leftover_counts[length] += repeats * layout.count
            continue
        position = first_window * window_size
        for length, repeats in layout.runs:
            slots.append(
                Slot(
                    length, next_rank[length], repeats * layout.count, position, repeats
                )
            )
            next_rank[length] += repeats * layout.count
            position += length * repeats
        first_window += layout.count

    position = first_window * window_size
    for length, count in sorted(leftover_counts.items(), reverse=True):
        slots.append(Slot(length, next_rank[length], count, position, count))
        position += length * count
    return slots


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``||matrix @ x - target||`` subject to ``x >= 0`` with the Lawson-Hanson active-set method.

    The solution has at most one positive entry per matrix row, so rounding it introduces little error.
    """
    active, values = np.zeros(0, np.intp), np.zeros(0)
    tolerance = 1e-8 * max(1.0, np.abs(target).max())
    for _ in range(8 * len(target)):
        neg_gradient = (target - matrix[:, active] @ values) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        values = np.append(values, 0.0)
        while True:
            columns = matrix[:, active]
            unconstrained = np.linalg.solve(
                columns.T @ columns + 1e-10 * np.eye(len(active)), target @ columns
            )
            infeasible = np.flatnonzero(unconstrained < 0)
            if not len(infeasible):
                values = unconstrained
                break
            steps = values[infeasible] / (
                values[infeasible] - unconstrained[infeasible]
            )
            values = np.maximum(values + steps.min() * (unconstrained - values), 0)
            active = np.delete(active, infeasible[steps.argmin()])
            values = np.delete(values, infeasible[steps.argmin()])
    solution = np.zeros(matrix.shape[1])
    solution[active] = values
    return solution


def _pack_by_least_squares(remaining: list[int]) -> list[Layout]:
    """Fit layouts of up to three pieces to the histogram with NNLS, decrementing ``remaining`` in place."""
    window_size = len(remaining) - 1
    bucket_width = -(-window_size // _LENGTH_CLASSES)
    n_buckets = window_size // bucket_width
    bucket_lengths = {
        size: range(size * bucket_width, (size - 1) * bucket_width, -1)
        for size in range(1, n_buckets + 1)
    }
    patterns = [
        [size for size in (n_buckets - small - middle, middle, small) if size]
        for small in range(n_buckets // 3 + 1)
        for middle in range(small, (n_buckets - small) // 2 + 1)
    ]
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=n_buckets + 1)[1:] for sizes in patterns], float
    ).T
    bucket_counts = np.array(
        [
            sum(remaining[length] for length in lengths)
            for lengths in bucket_lengths.values()
        ],
        float,
    )
    pattern_counts = np.rint(
        nonnegative_least_squares(packing_matrix, bucket_counts)
    ).astype(np.int64)

    layouts = []
    for idx in np.flatnonzero(pattern_counts):
        n_windows = int(pattern_counts[idx])
        while n_windows and (
            selected := _pick_available_lengths(
                [bucket_lengths[size] for size in patterns[idx]], remaining
            )
        ):
            count = min(
                n_windows,
                *(remaining[length] // repeats for length, repeats in selected.items()),
            )
            for length, repeats in selected.items():
                remaining[length] -= count * repeats
            layouts.append(Layout(tuple(selected.items()), count))
            n_windows -= count
    return layouts


def _pick_available_lengths(
    buckets: list[range], remaining: list[int]
) -> Counter | None:
    """Select the first available length in each bucket, or return None if any bucket is exhausted."""
    selected: Counter = Counter()
    for lengths in buckets:
        length = next(
            (length for length in lengths if remaining[length] > selected[length]), None
        )
        if length is None:
            return None
        selected[length] += 1
    return selected


def _pack_greedily(layouts: list[Layout], remaining: list[int]) -> list[Layout]:
    """Pack the remaining pieces with best-fit decreasing, opening new windows when no gap is large enough."""
    window_size = len(remaining) - 1
    layouts_by_gap: defaultdict[int, list[Layout]] = defaultdict(list)
    for layout in layouts:
        layouts_by_gap[window_size - layout.filled].append(layout)
    for length in range(window_size, 0, -1):
        n_pieces = remaining[length]
        while n_pieces:
            gap = min(
                (
                    gap
                    for gap, candidates in layouts_by_gap.items()
                    if gap >= length and candidates
                ),
                default=window_size,
            )
            best_fit = (
                layouts_by_gap[gap].pop() if gap < window_size else Layout((), n_pieces)
            )
            repeats = min(gap // length, n_pieces)
            count = min(best_fit.count, n_pieces // repeats)
            if best_fit.runs and count < best_fit.count:
                layouts_by_gap[gap].append(
                    best_fit._replace(count=best_fit.count - count)
                )
            layouts_by_gap[gap - length * repeats].append(
                Layout((*best_fit.runs, (length, repeats)), count)
            )
            n_pieces -= count * repeats
    return [layout for gap in sorted(layouts_by_gap) for layout in layouts_by_gap[gap]]
