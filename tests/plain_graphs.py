"""Reference implementations of graph algorithms over lists of (source, target) edges."""

import heapq
from collections import Counter, defaultdict

import numpy as np


def get_vertices(edges):
    return sorted({vertex for edge in edges for vertex in edge[:2]})


def top_vertices_by_degree(edges, n):
    out_degrees = Counter(
        src for src, dst in {edge[:2] for edge in edges} if src != dst
    )
    return sorted(
        get_vertices(edges), key=lambda vertex: (-out_degrees[vertex], vertex)
    )[:n]


def shortest_paths(edges, source):
    paths, frontier = {source: [source]}, {source}
    while frontier:
        extended_paths = sorted(
            paths[src] + [dst]
            for src, dst in edges
            if src in frontier and dst not in paths
        )
        frontier = {path[-1] for path in extended_paths}
        paths |= {path[-1]: path for path in reversed(extended_paths)}
    return paths


def paths_to_nearest(edges, source, targets):
    paths, visited = [[source]], {source}
    while paths and not any(path[-1] in targets for path in paths):
        candidate_edges = [(src, dst) for src, dst in edges if dst not in visited]
        paths = [
            [*path, dst]
            for path in paths
            for src, dst in candidate_edges
            if src == path[-1]
        ]
        visited |= {path[-1] for path in paths}
    return sorted(path for path in paths if path[-1] in targets)


def shortest_path_costs(weighted_edges, source):
    costs, heap = {}, [(0, source)]
    while heap:
        cost, vertex = heapq.heappop(heap)
        if vertex not in costs:
            costs[vertex] = cost
            for src, dst, weight in weighted_edges:
                if src == vertex:
                    heapq.heappush(heap, (cost + weight, dst))
    return costs


def with_group_sizes(labels):
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def strong_components(edges):
    reachable = {
        vertex: shortest_paths(edges, vertex) for vertex in get_vertices(edges)
    }
    return with_group_sizes(
        {v: min(w for w in reachable[v] if v in reachable[w]) for v in reachable}
    )


def connected_components(edges):
    return strong_components([*edges, *((dst, src) for src, dst in edges)])


def label_propagation(edges, steps):
    labels = {vertex: vertex for vertex in get_vertices(edges)}
    for _ in range(steps):
        votes = defaultdict(Counter)
        for src, dst in edges:
            if src != dst:
                votes[src][labels[dst]] += 1
                votes[dst][labels[src]] += 1
        labels |= {
            v: min((-n, label) for label, n in counts.items())[1]
            for v, counts in votes.items()
        }
    return with_group_sizes(labels)


def pagerank(edges, steps=None):
    """Return PageRank scores after `steps` iterations, or the exact fixed point if it is None."""
    index = {vertex: n for n, vertex in enumerate(get_vertices(edges))}
    out_degrees = Counter(src for src, _ in edges)
    transition_matrix = np.zeros((len(index), len(index)))
    for src, dst in edges:
        transition_matrix[index[dst], index[src]] += 0.85 / out_degrees[src]
    ranks = np.ones(len(index))
    if steps is None:
        ranks = np.linalg.solve(np.eye(len(index)) - transition_matrix, 0.15 * ranks)
    for _ in range(steps or 0):
        ranks = 0.15 + transition_matrix @ ranks
    return list(zip(index, ranks.tolist()))
