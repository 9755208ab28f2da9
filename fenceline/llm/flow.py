"""Plan a data mix from aggregate counts: per-source targets and the minimum-cost flow of words that meets them."""

from collections import deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]


def allocate_budget(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate `budget` by weight, redistributing any excess over a source's cap until no cap is exceeded."""
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(caps, 0.0)
    remaining = Fraction(budget)
    total_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(remaining * active_weights[source] / total_weight, caps[source])
        targets[source], remaining, total_weight = (
            float(target),
            remaining - target,
            total_weight - active_weights[source],
        )
    return targets


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[Pattern, int]]:
    """Return how many words each source draws from each pattern (the documents in exactly that set of sources).

    A pattern supplies its size once per epoch, at a higher cost per word each epoch, and may route it to any of its
    sources. The result is a min-cost max-flow, computed by successive shortest paths. Only the first edge of a path
    has a cost, so the shortest paths start at the earliest epoch that still has one. The result is therefore optimal
    for any convex cost: no data is repeated while rerouting could still bring in unused words.
    """
    flow: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
    demand = dict(quotas)
    for _ in range(max_epochs):
        for pattern, supply in sizes.items():
            while supply and (path := _find_augmenting_path(pattern, flow, demand)):
                # Each pattern on the path replaces the next pattern's flow to a source, and that flow is rerouted.
                reverse_edges = [
                    (source, rerouted)
                    for (_, source), (rerouted, _) in zip(path, path[1:])
                ]
                amount = min(
                    supply,
                    demand[path[-1][1]],
                    *(flow[source][rerouted] for source, rerouted in reverse_edges),
                )
                for supplier, source in path:
                    flow[source][supplier] = flow[source].get(supplier, 0) + amount
                for source, rerouted in reverse_edges:
                    flow[source][rerouted] -= amount
                supply -= amount
                demand[path[-1][1]] -= amount
    return flow


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Mapping[Pattern, int]],
    demand: Mapping[Source, int],
) -> list[tuple[Pattern, Source]]:
    """Return the shortest path of (pattern, source) edges from `start` to a source below its quota, or `[]` if none."""
    queue, visited = deque([(start, [])]), set()
    while queue:
        pattern, edges = queue.popleft()
        for source in pattern:
            if source in visited:
                continue
            visited.add(source)
            path = [*edges, (pattern, source)]
            if demand[source]:
                return path
            queue.extend(
                (supplier, path)
                for supplier, n_words in flow[source].items()
                if n_words
            )
    return []
