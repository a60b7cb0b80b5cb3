"""Plan the reassignment of blocks from old shards to new shards, minimizing the bytes moved."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Mapping, Sequence

import numpy as np

Arc = tuple[Hashable, Hashable, int, int]


def min_cost_flow(
    arcs: Iterable[Arc], source: Hashable, sink: Hashable
) -> dict[tuple[Hashable, Hashable], int]:
    """Compute the min-cost max flow over ``tail, head, capacity, cost`` arcs, given at most one arc per node pair.

    Uses successive shortest paths, saturating all shortest paths before recomputing distances.
    """
    arcs = list(arcs)
    residual: dict[tuple, int] = {}
    costs: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
    for tail, head, capacity, cost in arcs:
        residual[tail, head], residual[head, tail] = capacity, 0
        costs[tail][head], costs[head][tail] = cost, -cost

    def compute_distances() -> dict[Hashable, tuple[int, int]]:
        """Return the cost and hop count of the shortest path to each reachable node."""
        distances = {source: (0, 0)}
        queue = deque([source])
        queued = {source}
        while queue:
            queued.remove(node := queue.popleft())
            for head, cost in costs[node].items():
                new_distance = (distances[node][0] + cost, distances[node][1] + 1)
                if residual[node, head] and new_distance < distances.get(
                    head, (math.inf, 0)
                ):
                    distances[head] = new_distance
                    if head not in queued:
                        queued.add(head)
                        queue.append(head)
        return distances

    while sink in (distances := compute_distances()):
        level_graph = {
            node: [
                head
                for head, cost in reversed(costs[node].items())
                if distances.get(head) == (path_cost + cost, hops + 1)
            ]
            for node, (path_cost, hops) in distances.items()
        }
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                bottleneck = min(residual[arc] for arc in zip(path, path[1:]))
                for tail, head in zip(path, path[1:]):
                    residual[tail, head] -= bottleneck
                    residual[head, tail] += bottleneck
                path = [source]
            elif not level_graph[node]:
                path.pop()
            elif residual[node, head := level_graph[node][-1]] and (
                head == sink or level_graph[head]
            ):
                path.append(head)
            else:
                level_graph[node].pop()
    return {(tail, head): residual[head, tail] for tail, head, _, _ in arcs}


def compute_byte_flows(
    old_sizes: Mapping[int, int], capacities: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the bytes each new shard retains from the old shard with the same ID, and the bytes it receives.

    Retained bytes cost nothing. All other bytes are routed through a single hub at a cost of 1, which keeps the
    network linear in the number of shards. Raises ``ValueError`` if the total capacity is insufficient.
    """
    total = sum(old_sizes.values())
    if sum(capacities) < total:
        raise ValueError(f"Capacities of {sum(capacities)} bytes cannot hold {total}.")
    arcs: list[Arc] = []
    for shard, size in old_sizes.items():
        arcs += [("source", ("old", shard), size, 0), (("old", shard), "hub", size, 1)]
    for shard, capacity in enumerate(capacities):
        new_node = ("new", shard)
        arcs += [
            (("old", shard), new_node, capacity, 0),
            ("hub", new_node, capacity, 0),
            (new_node, "sink", capacity, 0),
        ]
    flow = min_cost_flow(arcs, "source", "sink")
    shards = range(len(capacities))
    return [flow[("old", n), ("new", n)] for n in shards], [
        flow["hub", ("new", n)] for n in shards
    ]


def assign_blocks_to_shards(
    old_shards: Sequence[int],
    sizes: Sequence[int],
    capacities: Sequence[int],
    size_threshold: int,
) -> list[int]:
    """Return each block's new shard, given its old shard and size, by rounding the byte flows to whole blocks.

    Blocks are assigned largest first, and stay in their shard if they fit. A block above ``size_threshold`` that must
    move goes to the shard where it fits and displaces the least data. The rest then fill the receiving shards in order,
    so each old shard sends data to few new ones and each shard deviates from its flow by about one block at most.
    """
    old_sizes: dict[int, int] = defaultdict(int)
    for old_shard, size in zip(old_shards, sizes):
        old_sizes[old_shard] += size
    free_bytes = [
        retained + incoming
        for retained, incoming in zip(*compute_byte_flows(old_sizes, capacities))
    ]
    assignments, blocks_to_move, free_bytes = list(old_shards), [], np.array(free_bytes)
    unassigned_bytes = np.array(
        [old_sizes.get(shard, 0) for shard in range(len(free_bytes))]
    )
    for block in sorted(range(len(sizes)), key=lambda block: -sizes[block]):
        old_shard, size = old_shards[block], sizes[block]
        if old_shard < len(free_bytes):
            unassigned_bytes[old_shard] -= size
        if old_shard < len(free_bytes) and size <= free_bytes[old_shard]:
            free_bytes[old_shard] -= size
        elif size > size_threshold:
            candidates = np.flatnonzero(free_bytes >= min(size, free_bytes.max()))
            assignments[block] = (
                old_shard
                if old_shard in candidates
                else int(
                    candidates[(free_bytes - unassigned_bytes)[candidates].argmax()]
                )
            )
            free_bytes[assignments[block]] -= size
        else:
            blocks_to_move.append(block)
    small_blocks, free_bytes = (
        sorted(blocks_to_move, key=lambda block: old_shards[block]),
        free_bytes.tolist(),
    )
    # A large block may have overfilled a shard, in which case every receiver gets proportionally less.
    fill_ratio = sum(sizes[block] for block in small_blocks) / max(
        1, sum(free for free in free_bytes if free > 0)
    )
    receivers, shard, remaining_quota = (
        iter([shard for shard, free in enumerate(free_bytes) if free > 0]),
        0,
        0.0,
    )
    for block in small_blocks:
        while (
            remaining_quota < sizes[block] / 2
            and (next_shard := next(receivers, None)) is not None
        ):
            shard, remaining_quota = (
                next_shard,
                remaining_quota + fill_ratio * free_bytes[next_shard],
            )
        assignments[block] = shard
        remaining_quota -= sizes[block]
    return assignments
