"""Bin packing over a histogram of item sizes. Runtime depends on the sizes, not on the item counts.

Uses column generation from Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961).
A pattern is a vector giving the number of items of each size in one bin.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

EPSILON = 1e-9

# Maximum number of candidate patterns passed to the linear program per knapsack pricing round.
COLUMNS_PER_PRICING = 48


class PackingLayout(NamedTuple):
    """The ``parts`` each item length is split into, the ``sizes`` they round up to, and the packing ``plan``."""

    parts: dict[int, list[int]]
    sizes: np.ndarray
    plan: list[tuple[np.ndarray, int]]


def _price_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Solve the unbounded knapsack for every capacity and return patterns with dual value above 1, best first.

    There is one candidate per size: an item of that size plus the optimal packing of the remaining capacity.
    """
    best_value, (last_item, last_copies) = np.zeros(capacity + 1), np.zeros(
        (2, capacity + 1), np.int64
    )
    for item, (size, value) in enumerate(zip(sizes.tolist(), duals.tolist())):
        if value <= best_value[size]:
            continue
        # Binary decomposition: trying 1, 2, 4, ... copies in turn covers every possible count.
        for copies in (1 << bit for bit in range((capacity // size).bit_length())):
            candidates = best_value[: -copies * size] + copies * value
            improved = np.flatnonzero(candidates > best_value[copies * size :])
            capacities = improved + copies * size
            best_value[capacities], last_item[capacities], last_copies[capacities] = (
                candidates[improved],
                item,
                copies,
            )

    def reconstruct_pattern(first_item: int) -> np.ndarray:
        pattern = np.bincount([first_item], minlength=len(sizes))
        free_space = capacity - sizes[first_item]
        while last_copies[free_space]:
            pattern[last_item[free_space]] += last_copies[free_space]
            free_space -= last_copies[free_space] * sizes[last_item[free_space]]
        return pattern

    totals = duals + best_value[capacity - sizes]
    return [
        reconstruct_pattern(i)
        for i in np.argsort(-totals)[:COLUMNS_PER_PRICING]
        if totals[i] > 1 + EPSILON
    ]


def first_fit_decreasing(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Run first-fit decreasing on a histogram, yielding ``(pattern, num_bins)`` pairs."""
    remaining = counts.copy()
    while remaining.any():
        pattern = np.zeros(len(sizes), np.int64)
        free_space = capacity
        while len(
            candidates := np.flatnonzero((remaining > pattern) & (sizes <= free_space))
        ):
            item = candidates[-1]
            pattern[item] = min(remaining[item], free_space // sizes[item])
            free_space -= pattern[item] * sizes[item]
        num_bins = _max_pattern_repeats(remaining, pattern)
        remaining -= num_bins * pattern
        yield pattern, num_bins


def _max_pattern_repeats(remaining: np.ndarray, pattern: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())


def solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the bin count in the LP relaxation, returning the basis patterns and their fractional bin counts.

    Uses the revised simplex method with knapsack pricing. Stops once a lower bound proves the
    solution is within the relative optimality ``gap``, or within half a bin of the optimum.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / basis.diagonal())
    solution = counts / basis.diagonal()
    duals = basis_inv.diagonal().copy()
    lower_bound = sizes @ counts / capacity
    columns = [pattern for pattern, _ in first_fit_decreasing(sizes, counts, capacity)]
    while columns and solution.sum() - lower_bound > max(gap * lower_bound, 0.5):
        for pattern in columns:
            items = np.flatnonzero(pattern)
            gain = duals[items] @ pattern[items] - 1
            if gain <= EPSILON / 2:
                continue
            direction = basis_inv[:, items] @ pattern[items]
            positive_rows = np.flatnonzero(direction > EPSILON)
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-13)
            leaving = positive_rows[
                (solution[positive_rows] / direction[positive_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            # Keep basic variables positive so every pivot improves the objective, which prevents cycling.
            solution = np.maximum(solution - step * direction, EPSILON)
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                pattern,
                pivot_row,
                step,
            )
            duals -= gain * pivot_row
        columns = _price_patterns(sizes, duals, capacity)
        if columns:
            lower_bound = max(lower_bound, solution.sum() / (duals @ columns[0]))
    return basis, solution


def plan_bins(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 5e-4
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, num_bins)`` pairs that pack exactly ``counts`` items of the given ascending ``sizes``.

    The LP solution is rounded down, and the few remaining items are packed with first-fit decreasing.
    """
    remaining, plan = counts.copy(), []
    for pattern, fractional_bins in zip(
        *solve_lp_relaxation(sizes, counts, capacity, gap)
    ):
        if num_bins := min(
            int(fractional_bins + 1e-6), _max_pattern_repeats(remaining, pattern)
        ):
            plan.append((pattern, num_bins))
            remaining -= num_bins * pattern
    return [*plan, *first_fit_decreasing(sizes, remaining, capacity)]


def build_size_classes(
    histogram: Mapping[int, int], max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up into at most ``max_classes`` size classes, returning ascending sizes and their counts.

    Each step merges the class that needs the least padding into the next one, so frequent lengths stay exact.
    """
    sizes, counts = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    while len(sizes) > max_classes:
        merge_index = (counts[:-1] * np.diff(sizes)).argmin()
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return sizes, counts


def plan_layout(
    histogram: Mapping[int, int], capacity: int, max_classes: int, max_waste: float
) -> PackingLayout:
    """Pack a length histogram into bins, splitting items while the unused fraction exceeds ``max_waste``.

    One bin is excluded from the waste check because the last is rarely full. Only lengths in underfilled
    bins are split. Each split removes the largest power-of-two fraction of the capacity (1/2, 1/4, ...)
    that the item contains, since such parts always pack together.
    """
    parts = {length: [length] for length in histogram}
    split_sizes = [capacity >> shift for shift in range(capacity.bit_length())]
    while True:
        part_counts = Counter()
        for length, count in histogram.items():
            for part in parts[length]:
                part_counts[part] += count
        sizes, counts = build_size_classes(part_counts, max_classes)
        plan = plan_bins(sizes, counts, capacity)
        if (1 - max_waste) * capacity * (
            sum(num_bins for _, num_bins in plan) - 1
        ) <= sizes @ counts:
            return PackingLayout(parts, sizes, plan)
        capacity_per_unit = (
            sum(
                pattern * (num_bins * capacity / (pattern @ sizes))
                for pattern, num_bins in plan
            )
            / counts
        )
        is_underfilled = (1 - max_waste) * capacity_per_unit > 1
        to_split = [
            item_parts
            for item_parts in parts.values()
            if is_underfilled[sizes.searchsorted(item_parts[-1])]
            and item_parts[-1] not in split_sizes
        ]
        if not to_split:
            return PackingLayout(parts, sizes, plan)
        for item_parts in to_split:
            split_size = next(size for size in split_sizes if size < item_parts[-1])
            item_parts[-1:] = split_size, item_parts[-1] - split_size
