"""Reference graph algorithms over undirected edges (a, b, cost)."""

import heapq
from collections import defaultdict, deque
from itertools import pairwise

from tests.support.rows import connected_components, group_by


def shortest_distances(edges, sources):
    adjacency = defaultdict(list)
    for a, b, cost in edges:
        adjacency[a].append((b, cost))
        adjacency[b].append((a, cost))
    distances = {}
    queue = sorted((0.0, source) for source in sources)
    while queue:
        distance, vertex = heapq.heappop(queue)
        if vertex not in distances:
            distances[vertex] = distance
            for neighbour, cost in adjacency[vertex]:
                heapq.heappush(queue, (distance + cost, neighbour))
    return distances


def find_bridges(edges):
    """Return the index of each edge whose removal disconnects its endpoints."""
    adjacency = defaultdict(list)
    for index, (a, b, *_) in enumerate(edges):
        adjacency[a].append((b, index))
        adjacency[b].append((a, index))
    bridges = []
    for index, (a, b, *_) in enumerate(edges):
        visited, queue = {a}, deque([a])
        while queue and b not in visited:
            neighbours = {
                vertex
                for vertex, edge_index in adjacency[queue.popleft()]
                if edge_index != index
            } - visited
            visited |= neighbours
            queue += neighbours
        bridges += [index] * (b not in visited)
    return bridges


def undirected_edges(*paths):
    return sorted(sorted(edge) for path in paths for edge in pairwise(path))


def chained_edges(paths):
    """Merge paths where exactly two endpoints coincide and return the edges of each resulting chain."""
    endpoints = group_by(
        ((path[end], path) for path in paths for end in (0, -1)), lambda pair: pair[0]
    )
    chains = connected_components(
        paths,
        ((group[0][1], group[1][1]) for group in endpoints.values() if len(group) == 2),
    )
    return sorted(
        undirected_edges(*chain)
        for chain in {id(chain): chain for chain in chains.values()}.values()
    )
