"""Minimum-cost binary labelling of a graph via minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximise total gain minus the weight of the cut edges.

    A positive gain is the capacity of an edge from the source, a negative one that of an edge to the
    sink. Dinic's algorithm finds the maximum flow; the selected nodes are those reachable from the
    source in the residual graph. If several cuts are optimal, this gives the smallest source side.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        levels = _bfs_levels(excess, residual)
        if all(excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(gains))]
        level_graph = {
            node: [v for v in residual[node] if levels.get(v) == levels[node] + 1]
            for node in levels
        }
        for node in levels:
            _push_flow(node, excess, residual, level_graph)


def _bfs_levels(excess: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    levels = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_flow(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push the excess at `start` along augmenting paths in the level graph, pruning dead-end edges."""
    path = [start]
    while path and excess[start] > 0:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[start], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[start] -= flow
            excess[node] += flow
            path = [start]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
