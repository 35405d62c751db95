"""Minimum-cost binary labelling of a small graph's nodes via max-flow/min-cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def label_by_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize total gain minus the weight of the cut edges. Ties go to the smallest set.

    A positive gain is a node's capacity from the source, and a negative gain is its capacity to the sink. An edge
    `(u, v, weight)` has that capacity in both directions. The selected nodes are those still reachable from the
    source in the residual graph after Dinic's algorithm has found the maximum flow.
    """
    terminal_capacity = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        levels, successors = _build_level_graph(terminal_capacity, residual)
        if all(terminal_capacity[node] >= 0 for node in levels):
            return [node in levels for node in range(len(gains))]
        for start in [node for node, level in levels.items() if not level]:
            _push_flow(start, terminal_capacity, residual, successors)


def _build_level_graph(
    terminal_capacity: list[int], residual: list[dict[int, int]]
) -> tuple[dict[int, int], dict[int, list[int]]]:
    """Return the BFS level of each node reachable from the source, and its successors in the next level."""
    levels = {
        node: 0 for node, capacity in enumerate(terminal_capacity) if capacity > 0
    }
    queue, successors = list(levels), {}
    for node in queue:
        successors[node] = []
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in levels:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
            if capacity and levels[neighbor] > levels[node]:
                successors[node].append(neighbor)
    return levels, successors


def _push_flow(
    start: int,
    terminal_capacity: list[int],
    residual: list[dict[int, int]],
    successors: dict[int, list[int]],
) -> None:
    """Push flow from `start` to the sink along the level graph until its source edge saturates or no path remains."""
    path = [start]
    while path and terminal_capacity[start]:
        node = path[-1]
        if terminal_capacity[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                terminal_capacity[start],
                -terminal_capacity[node],
                *(residual[u][v] for u, v in path_edges)
            )
            terminal_capacity[start] -= flow
            terminal_capacity[node] += flow
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [start]
        elif not successors[node]:
            path.pop()
            if path:
                successors[path[-1]].pop()
        elif residual[node][successors[node][-1]]:
            path.append(successors[node][-1])
        else:
            successors[node].pop()
