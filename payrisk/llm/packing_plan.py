"""Bin packing by linear grouping, computed from a histogram of piece lengths.

The plan stores runs of identical sequences, so its size and cost depend on the capacity, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 20
_TOLERANCE = 1e-9


class Run(NamedTuple):
    """``count`` identical sequences, each with ``free`` capacity left and ``contents`` of (length, quantity) pairs."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, count: int, length: int, times: int) -> Run:
        """Return a run of ``count`` of these sequences, each extended by ``times`` pieces of ``length``."""
        return Run(
            self.free - length * times,
            count,
            (*self.contents, (length, times)) if times else self.contents,
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, large_share: float, groups: int
) -> list[Run]:
    """Build a packing plan from piece counts by length. Pieces longer than ``large_share * capacity`` are large.

    Large lengths are rounded up within ``groups`` groups of equal cardinality, and a linear program finds the best
    configurations of these few sizes. Actual lengths then replace the rounded ones. Small pieces, and the few large
    ones left after rounding the solution down, are packed with best-fit decreasing.
    """
    remaining = Counter(histogram)
    large_lengths = sorted(
        length for length in remaining if length > large_share * capacity
    )
    sizes, demands = _linear_groups(large_lengths, remaining, groups)
    runs = []
    for count, configuration in _solve_configuration_lp(sizes, demands, capacity):
        slots, filled = np.repeat(sizes, configuration).tolist(), [Run(capacity, count)]
        while slots:
            slots.pop()
            filled = [
                sub_run
                for run in filled
                for sub_run in _fill_slot(run, sum(slots), large_lengths, remaining)
            ]
        runs += filled
    runs.sort()
    for length in sorted(remaining, reverse=True):
        _best_fit(runs, length, remaining[length], capacity)
    return [run for run in runs if run.contents]


def _linear_groups(
    lengths: list[int], counts: Mapping[int, int], groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split pieces, longest first, into equal groups. Return the rounded-up sizes (ascending) and their counts."""
    descending = np.array(lengths[::-1], np.int64)
    ends = np.cumsum([0, *(counts[length] for length in lengths[::-1])])
    starts = np.arange(0, ends[-1], max(-(-ends[-1] // groups), 1))
    sizes, size_indices = np.unique(
        descending[np.searchsorted(ends, starts, side="right") - 1], return_inverse=True
    )
    return sizes, np.bincount(size_indices, np.diff(starts, append=ends[-1]))


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[int, np.ndarray]]:
    """Solve the configuration LP by column generation and round down. Return the fullest configurations first."""
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin((inverse @ demands)[candidates] / direction[candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    counts = np.floor(inverse @ demands + 1e-6).astype(np.int64)
    return [
        (int(counts[i]), basis[i])
        for i in np.argsort(-basis @ sizes, kind="stable")
        if counts[i] > 0
    ]


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack: return the piece count per size that maximises the value of one sequence."""
    best = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item, (size, value) in enumerate(zip(sizes.tolist(), values.tolist())):
        if value <= best[size] + _TOLERANCE:
            continue
        while size <= capacity:
            candidates = best[:-size] + value
            is_better = candidates > best[size:] + _TOLERANCE
            np.copyto(best[size:], candidates, where=is_better)
            np.copyto(last_added[size:], item, where=is_better)
            size, value = 2 * size, 2 * value
    configuration = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while (item := last_added[remaining_capacity]) >= 0:
        configuration[item] += 1
        remaining_capacity -= sizes[item]
    return configuration


def _fill_slot(
    run: Run, reserved: int, lengths: list[int], remaining: Counter
) -> Iterator[Run]:
    """Fill one slot in each sequence of a run with the longest piece that leaves ``reserved`` tokens for later slots.

    Capacity over-allocated by rounding up carries over to the next slot instead of being wasted.
    """
    num_unfilled = run.count
    while num_unfilled and (num_fitting := bisect_right(lengths, run.free - reserved)):
        length = lengths[num_fitting - 1]
        num_assigned = min(remaining[length], num_unfilled)
        yield run.adding(num_assigned, length, 1)
        num_unfilled -= num_assigned
        remaining[length] -= num_assigned
        if not remaining[length]:
            del lengths[num_fitting - 1]
    if num_unfilled:
        yield run._replace(count=num_unfilled)


def _best_fit(runs: list[Run], length: int, count: int, capacity: int) -> None:
    """Assign each piece to the fullest sequence it fits in, or a new one. ``runs`` stays sorted by free capacity."""
    while count:
        index = bisect_left(runs, (length,))
        run = runs.pop(index) if index < len(runs) else Run(capacity, count)
        per_sequence = run.free // length
        num_filled = min(run.count, count // per_sequence)
        count -= num_filled * per_sequence
        sub_runs = [run.adding(num_filled, length, per_sequence)]
        if num_filled < run.count:
            sub_runs += [
                run.adding(1, length, count),
                run._replace(count=run.count - num_filled - 1),
            ]
            count = 0
        for sub_run in sub_runs:
            if sub_run.count:
                insort(runs, sub_run)
