"""Convert source weights into word quotas, and fill them from overlapping sources using min-cost flow."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

# A source's name, or None for documents without one.
Source = str | None

# The sources that a document belongs to.
MembershipPattern = tuple[Source, ...]


def allocate_by_weight(
    total: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at its limit and redistributing the excess by weight."""
    targets = dict.fromkeys(limits, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: limits[source] / positive_weights[source]
    ):
        targets[source] = min(
            total * positive_weights[source] / remaining_weight,
            Fraction(limits[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def _find_augmenting_path(
    start: MembershipPattern,
    flow: Mapping[Source, Mapping[MembershipPattern, int]],
    remaining_quotas: Mapping[Source, int],
    saturated: set[Source],
) -> list[tuple[MembershipPattern, Source]]:
    """Return the shortest augmenting path from ``start`` to an unmet quota in reverse order, or an empty list.

    Each step after the first cancels flow from its pattern to the previous step's source. Sources
    visited by a failed search can never reach an unmet quota again, so they are added to ``saturated``.
    """
    parent_source: dict[MembershipPattern, Source] = {start: None}
    parent_pattern: dict[Source, MembershipPattern] = {}
    queue = deque([start])
    while queue:
        pattern = queue.popleft()
        for source in (
            source
            for source in pattern
            if source not in parent_pattern and source not in saturated
        ):
            parent_pattern[source] = pattern
            if remaining_quotas[source]:
                path = [(pattern, source)]
                while path[-1][0] != start:
                    source = parent_source[path[-1][0]]
                    path.append((parent_pattern[source], source))
                return path
            for next_pattern, num_words in flow[source].items():
                if num_words and next_pattern not in parent_source:
                    parent_source[next_pattern] = source
                    queue.append(next_pattern)
    saturated.update(parent_pattern)
    return []


def solve_min_cost_flow(
    supply: Mapping[MembershipPattern, int], quotas: Mapping[Source, int], epochs: int
) -> dict[tuple[MembershipPattern, Source], int]:
    """Return the number of words each pattern supplies to each of its sources, as a min-cost maximum flow.

    Each pattern has one arc per epoch with its ``supply`` as capacity. A word costs ``2 e - 1`` in epoch
    ``e``, so ``e`` uses cost ``e ** 2`` in total. All other arcs have zero cost. Successive shortest paths
    therefore exhaust one epoch's arcs before the next, rerouting earlier flow where that frees capacity.
    """
    flow: dict[Source, dict[MembershipPattern, int]] = defaultdict(
        lambda: defaultdict(int)
    )
    remaining_quotas, saturated = dict(quotas), set()
    arcs = [
        (2 * epoch - 1, pattern) for epoch in range(1, epochs + 1) for pattern in supply
    ]
    for _, start in sorted(arcs, key=lambda arc: arc[0]):
        capacity = supply[start]
        while capacity and (
            path := _find_augmenting_path(start, flow, remaining_quotas, saturated)
        ):
            reverse_arcs = [
                (step[0], prev_step[1]) for step, prev_step in zip(path, path[1:])
            ]
            bottleneck = min(
                capacity,
                remaining_quotas[path[0][1]],
                *(flow[source][pattern] for pattern, source in reverse_arcs),
            )
            for pattern, source in path:
                flow[source][pattern] += bottleneck
            for pattern, source in reverse_arcs:
                flow[source][pattern] -= bottleneck
            capacity -= bottleneck
            remaining_quotas[path[0][1]] -= bottleneck
    return {
        (pattern, source): num_words
        for source, inflows in flow.items()
        for pattern, num_words in inflows.items()
        if num_words
    }
