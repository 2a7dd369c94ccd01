"""Plan data transfers between shards as a minimum-cost flow problem.

Bytes flow from old shards to new ones. The cost per byte is 0 to stay in place, 1 within a zone and
2 across zones, so the optimal flow minimizes total bytes moved first and cross-zone bytes second.
Transfers are routed through one hub node per zone, which keeps the network linear in size.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping
from typing import NamedTuple


class Transfer(NamedTuple):
    """A number of bytes assigned from shard ``source`` to ``target``, possibly the same shard."""

    source: int
    target: int
    bytes: int


def plan_transfers(
    shard_sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Return the minimum-cost transfers that fit all old shards into the new capacities.

    Shards missing from ``zones`` share a default zone.
    """
    total_bytes = sum(shard_sizes.values())
    get_zone = (zones or {}).get
    if (
        min(capacities.values(), default=0) < 0
        or sum(capacities.values()) < total_bytes
    ):
        raise ValueError(f"the new shards cannot hold {total_bytes} bytes")
    network = _MinCostFlowNetwork()
    for shard, size in sorted(shard_sizes.items()):
        network.connect("source", ("old", shard), size, 0)
        network.connect(("old", shard), ("new", shard), size, 0)
        network.connect(("old", shard), ("zone", get_zone(shard)), size, 1)
        network.connect(("old", shard), ("far", None), size, 2)
    for shard, capacity in sorted(capacities.items()):
        network.connect(("zone", get_zone(shard)), ("new", shard), capacity, 0)
        network.connect(("far", None), ("new", shard), capacity, 0)
        network.connect(("new", shard), "sink", capacity, 0)
    network.saturate("source", "sink")

    plan = [Transfer(s, s, network.flow(("old", s), ("new", s))) for s in shard_sizes]
    for hub in [
        *dict.fromkeys(("zone", get_zone(shard)) for shard in shard_sizes),
        ("far", None),
    ]:
        neighbors = sorted(network.room[hub])
        senders = [
            (node[1], network.flow(node, hub)) for node in neighbors if node[0] == "old"
        ]
        receivers = [
            (node[1], network.flow(hub, node)) for node in neighbors if node[0] == "new"
        ]
        plan += _match_transfers(senders, deque(receivers))
    return sorted(transfer for transfer in plan if transfer.bytes)


def _match_transfers(
    senders: list[tuple[int, int]], receivers: deque[tuple[int, int]]
) -> Iterator[Transfer]:
    for source, supply in senders:
        while supply:
            target, demand = receivers.popleft()
            n_bytes = min(supply, demand)
            yield Transfer(source, target, n_bytes)
            supply -= n_bytes
            if demand > n_bytes:
                receivers.appendleft((target, demand - n_bytes))


class _MinCostFlowNetwork:
    """A residual network, solved by successive shortest paths."""

    def __init__(self) -> None:
        self.room: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
        self.cost: dict[tuple[Hashable, Hashable], int] = {}

    def connect(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        self.room[tail][head], self.room[head][tail] = capacity, 0
        self.cost[tail, head], self.cost[head, tail] = cost, -cost

    def flow(self, tail: Hashable, head: Hashable) -> int:
        return self.room[head][tail]

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Push the maximum flow, reusing each search for all paths of equal cost and hop count."""
        while sink in (distances := self._distances(source)):
            level_graph = {
                tail: [
                    head
                    for head in reversed(self.room[tail])
                    if distances.get(head) == (cost + self.cost[tail, head], hops + 1)
                ]
                for tail, (cost, hops) in distances.items()
            }
            path = [source]
            while path:
                tail = path[-1]
                if tail == sink:
                    self._augment(path)
                    path = [source]
                elif not level_graph[tail]:
                    path.pop()
                elif self.room[tail][head := level_graph[tail][-1]] and (
                    head == sink or level_graph[head]
                ):
                    path.append(head)
                else:
                    level_graph[tail].pop()

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum ``(cost, hops)`` to each reachable node, using Bellman-Ford."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            tail = queue.popleft()
            cost, hops = distances[tail]
            for head, residual_capacity in self.room[tail].items():
                distance = (cost + self.cost[tail, head], hops + 1)
                if residual_capacity and (
                    head not in distances or distance < distances[head]
                ):
                    distances[head] = distance
                    queue.append(head)
        return distances

    def _augment(self, path: list[Hashable]) -> None:
        arcs = list(zip(path, path[1:]))
        bottleneck = min(self.room[tail][head] for tail, head in arcs)
        for tail, head in arcs:
            self.room[tail][head] -= bottleneck
            self.room[head][tail] += bottleneck
