"""Plan byte transfers between shards as a minimum-cost flow problem.

The problem size depends only on the number of shards, not on their contents.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

MoveCost = Callable[[int, int], int]


class Transfer(NamedTuple):
    """Assignment of the byte range [`start`, `end`) of old shard `source` to shard `target`."""

    source: int
    target: int
    start: int
    end: int


def bytes_moved(source: int, target: int) -> int:
    """Return a per-byte cost of 1 for moving to a different shard, and 0 otherwise."""
    return int(source != target)


def plan_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int], cost: MoveCost = bytes_moved
) -> list[Transfer]:
    """Split each old shard into byte ranges for the new shards, minimizing the total cost.

    `cost` returns the non-negative integer cost per byte, which may be higher across regions, for
    example. The range that stays in place, if any, is at the start of its shard.
    """
    if min(capacities, default=0) < 0 or sum(capacities) < sum(sizes.values()):
        raise ValueError(f"The capacities do not hold {sum(sizes.values())} bytes")
    sources = sorted(sizes)
    costs = np.array(
        [[cost(src, dst) for dst in range(len(capacities))] for src in sources]
    )
    flows = _solve_min_cost_flow(
        np.int64([sizes[src] for src in sources]), np.int64(capacities), costs
    )

    transfers = []
    for source, amounts in zip(sources, flows.tolist(), strict=True):
        start = 0
        for _, target in sorted(
            (dst != source, dst) for dst, amount in enumerate(amounts) if amount
        ):
            transfers.append(Transfer(source, target, start, start + amounts[target]))
            start += amounts[target]
    return transfers


def _solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the transportation problem by successive shortest paths, zero-cost edges first."""
    flows = np.zeros(costs.shape, np.int64)

    def augment(
        forward_edges: list[tuple[int, int]], reverse_edges: list[tuple[int, int]]
    ) -> None:
        path_start = forward_edges[-1][0]
        path_end = forward_edges[0][1]
        amount = min(
            supply[path_start],
            capacity[path_end],
            *(flows[edge] for edge in reverse_edges),
        )
        supply[path_start] -= amount
        capacity[path_end] -= amount
        for edges, delta in ((forward_edges, amount), (reverse_edges, -amount)):
            for edge in edges:
                flows[edge] += delta

    for source, target in np.argwhere(costs == 0):
        augment([(source, target)], [])
    while supply.any():
        augment(*_find_augmenting_path(supply > 0, capacity > 0, costs, flows))
    return flows


def _find_augmenting_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    costs: np.ndarray,
    flows: np.ndarray,
) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Find the cheapest augmenting path with Bellman-Ford. The path may cancel existing flow.

    Returns the forward edges and the reverse edges, ordered from the path's end to its start.
    """
    reverse_costs = np.where(flows > 0, -costs, np.inf)
    source_dist = np.where(has_supply, 0, np.inf)
    target_dist = np.full(len(has_capacity), np.inf)
    source_pred = np.full(len(source_dist), -1)
    target_pred = np.full(len(target_dist), -1)

    def relax(
        candidates: np.ndarray, distances: np.ndarray, predecessors: np.ndarray
    ) -> bool:
        is_shorter = candidates.min(axis=0) < distances
        distances[is_shorter] = candidates.min(axis=0)[is_shorter]
        predecessors[is_shorter] = candidates.argmin(axis=0)[is_shorter]
        return is_shorter.any()

    while relax(source_dist[:, None] + costs, target_dist, target_pred):
        relax(target_dist[:, None] + reverse_costs.T, source_dist, source_pred)

    forward_edges, reverse_edges = [], []
    target = np.where(has_capacity, target_dist, np.inf).argmin()
    while target >= 0:
        source = target_pred[target]
        forward_edges.append((source, target))
        target = source_pred[source]
        reverse_edges.append((source, target))
    return forward_edges, reverse_edges[:-1]
