"""Bounded subset-sum solver that selects documents by length to match a budget."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from math import gcd, sumprod
from random import Random

import numpy as np

_UNREACHABLE = np.iinfo(np.int64).max


def solve_subset_sum(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int | str = 0
) -> list[int]:
    """Return how many documents of each length to select so the total is closest to `budget`.

    `lengths` must be distinct and positive, with `counts` documents available for each. Ties
    resolve to the smaller total. The budget is first allocated proportionally across lengths, to
    avoid bias towards short or long documents. A bounded knapsack then adds and removes documents,
    trying the lengths in a seeded random order.
    """
    if not lengths:
        return []
    budget = min(budget, sumprod(lengths, counts))
    selected = _allocate_proportionally(lengths, counts, budget)
    # All totals are multiples of the GCD of the lengths, so the DP table uses that as its unit.
    unit = gcd(*lengths)
    shortfall = budget - sumprod(lengths, selected)
    gap = (shortfall + (unit - 1) // 2) // unit
    order = sorted(range(len(lengths)), key=lengths.__getitem__)
    Random(seed).shuffle(order)
    index_by_size = {lengths[i] // unit: i for i in order}

    solver = _BalancedSubsetSum(
        max(index_by_size),
        gap,
        {size: selected[i] for size, i in index_by_size.items()},
    )
    for size, i in index_by_size.items():
        solver.offer(size, counts[i] - selected[i])
    deltas = solver.changes()
    for step in solver.steps_to(deltas[np.abs(deltas * unit - shortfall).argmin()]):
        selected[index_by_size[abs(step)]] += 1 if step > 0 else -1
    return selected


def _allocate_proportionally(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Allocate the budget proportionally, carrying each remainder to the next shorter length."""
    total = sumprod(lengths, counts)
    selected, carry = [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        carry += lengths[i] * counts[i] * budget
        selected[i] = min(counts[i], carry // (lengths[i] * total))
        carry -= selected[i] * lengths[i] * total
    return selected


class _BalancedSubsetSum:
    """Balanced subset-sum solver (Pisinger, J. Algorithms 1999), starting `gap` below the target.

    Any optimal selection is reachable by adding a document while below the target and removing one
    while above it. The DP table therefore only needs totals within `max_size` of the target,
    regardless of the budget. The `removable` documents have a fixed order, and `_passed` stores how
    far along it each total's best path has advanced; only later documents can still be removed.
    """

    def __init__(self, max_size: int, gap: int, removable: dict[int, int]) -> None:
        self._goal, self._start = max_size, max_size - gap
        self._removable = {size: count for size, count in removable.items() if count}
        self._passed = np.full(2 * max_size + 1, _UNREACHABLE)
        self._passed[self._start] = 0
        # Path ids start at 1. A move extends paths by one step: (first new id, step, parent ids).
        self._paths = np.zeros(len(self._passed), np.int64)
        self._moves: list[tuple[int, int, np.ndarray]] = []
        self._next_path = 1

    def offer(self, size: int, count: int) -> None:
        """Update the table to allow adding up to `count` documents of the given size."""
        if self._is_solved:
            return
        frontier = np.flatnonzero(self._passed[: self._goal] != _UNREACHABLE)
        while count and len(frontier) and not self._is_solved:
            frontier = self._remove_from(
                self._move(frontier, size, self._passed[frontier])
            )
            count -= 1

    def changes(self) -> np.ndarray:
        """Return the reachable deltas from the initial total, in ascending order."""
        return np.flatnonzero(self._passed != _UNREACHABLE) - self._start

    def steps_to(self, delta: int) -> Iterator[int]:
        """Backtrack from `delta`, yielding the sizes to add (positive) and remove (negative)."""
        path_id = self._paths[self._start + delta]
        while path_id:
            move_idx = bisect_right(self._moves, path_id, key=lambda move: move[0]) - 1
            first_id, step, parent_ids = self._moves[move_idx]
            path_id = parent_ids[path_id - first_id]
            yield step

    @property
    def _is_solved(self) -> bool:
        return self._passed[self._goal] != _UNREACHABLE

    def _remove_from(self, totals: np.ndarray) -> np.ndarray:
        """Try all removals from totals above the target, and return the new totals below it."""
        offset = 0
        for size, count in self._removable.items():
            frontier = totals[totals > self._goal]
            if self._is_solved or not len(frontier):
                break
            while len(frontier):
                positions = np.maximum(self._passed[frontier], offset) + 1
                can_remove = positions <= offset + count
                new_totals = self._move(
                    frontier[can_remove], -size, positions[can_remove]
                )
                totals = np.append(totals, new_totals)
                frontier = new_totals[new_totals > self._goal]
            offset += count
        return np.unique(totals[totals < self._goal])

    def _move(self, totals: np.ndarray, step: int, positions: np.ndarray) -> np.ndarray:
        """Apply `step` to each total, and return the resulting totals whose best path improved."""
        is_better = positions < self._passed[totals + step]
        sources = totals[is_better]
        if len(sources):
            self._moves.append((self._next_path, step, self._paths[sources]))
            self._passed[sources + step] = positions[is_better]
            self._paths[sources + step] = self._next_path + np.arange(len(sources))
            self._next_path += len(sources)
        return sources + step
