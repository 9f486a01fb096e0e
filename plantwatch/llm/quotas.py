"""Compute per-source quotas for a data mix and allocate tokens to meet them.

Everything operates on totals per source and per membership pattern, never on individual documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import pairwise
from math import ceil

type Source = str | None
type Pattern = tuple[Source, ...]

STEPS_PER_EPOCH = 8


def allocate_capped_quotas(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Split `total` by weight, redistributing any excess over a source's cap to the others."""
    quotas = dict.fromkeys(weights, 0.0)
    active_sources = [source for source, weight in weights.items() if weight > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: caps.get(source, 0) / weights[source]
    ):
        quotas[source] = float(
            min(caps.get(source, 0), total * weights[source] / remaining_weight)
        )
        total = total - quotas[source]
        remaining_weight = remaining_weight - weights[source]
    return quotas


def allocate_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: float
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's tokens to its sources by solving a min-cost max-flow problem.

    A pattern supplies its tokens up to `max_repeats` times, in fractional-epoch steps of increasing
    cost. All other edges have zero cost. The successive shortest paths are therefore the augmenting
    paths from all first steps, then from all second steps, and so on, and the flow is optimal for
    any convex repetition cost. Infeasible quotas are left underfilled.
    """
    network = _ResidualNetwork(quotas)
    allocated = dict.fromkeys(sizes, 0)
    for step in range(1, ceil(max_repeats * STEPS_PER_EPOCH) + 1):
        epochs = min(step / STEPS_PER_EPOCH, max_repeats)
        for pattern, size in sizes.items():
            while flow := network.augment(
                pattern, int(size * epochs) - allocated[pattern]
            ):
                allocated[pattern] += flow
    return {
        pattern: {
            source: network.received[source].get(pattern, 0) for source in pattern
        }
        for pattern in sizes
    }


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.received: dict[Source, dict[Pattern, int]] = defaultdict(
            lambda: defaultdict(int)
        )
        self._lacking = defaultdict(int, quotas)
        self._dead_ends: set[Source] = set()

    def augment(self, start: Pattern, supply: int) -> int:
        """Push up to `supply` tokens along one path to an unmet quota; return the amount pushed."""
        path = self._path(start) if supply else []
        if not path:
            return 0
        reverse_edges = [
            (pattern, source) for (_, source), (pattern, _) in pairwise(path)
        ]
        capacities = [
            self.received[source][pattern] for pattern, source in reverse_edges
        ]
        bottleneck = min(supply, self._lacking[path[-1][1]], *capacities)
        for pattern, source in path:
            self.received[source][pattern] += bottleneck
        for pattern, source in reverse_edges:
            self.received[source][pattern] -= bottleneck
        self._lacking[path[-1][1]] -= bottleneck
        return bottleneck

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to an unmet quota by BFS; return its forward edges, if any."""
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, prefix = queue.popleft()
            for source in pattern:
                if source in visited or source in self._dead_ends:
                    continue
                visited.add(source)
                path = [*prefix, (pattern, source)]
                if self._lacking[source] > 0:
                    return path
                queue.extend(
                    (supplier, path)
                    for supplier, flow in self.received[source].items()
                    if flow
                )
        self._dead_ends |= visited
        return []
