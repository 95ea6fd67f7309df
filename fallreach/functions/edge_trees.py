"""Branch-and-bound search for nearby edges of two large geometries, avoiding an all-pairs comparison.

Consecutive edges are spatially close, so progressively longer runs of them form a bounding volume hierarchy.
The trees of a row's two geometries are traversed together, and a node pair is pruned as soon as its bounding boxes
are farther apart than the best known distance. The traversal is vectorized across all rows of a batch.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fallreach.functions.batches import PAIRS_PER_CHUNK, Edges, counting

# Up to this many edge pairs, comparing two geometries by brute force is faster than building trees.
PAIRS_WORTH_A_TREE = 1024

_FAN_OUT = 4

# Relative tolerance on distance bounds, so that rounding error never prunes the nearest pair.
_DISTANCE_TOLERANCE = 1e-6


class _Runs(NamedTuple):
    """One tree level: each node's batch row, bounding box, first vertex and child range on the level below."""

    row: np.ndarray
    low: np.ndarray
    high: np.ndarray
    vertex: np.ndarray
    first_child: np.ndarray | None = None
    children: np.ndarray | None = None

    @classmethod
    def of(cls, edges: Edges) -> "_Runs":
        boxes = np.array(edges.boxes())
        return cls(edges.row, boxes[:2], boxes[2:], edges.x1 + 1j * edges.y1)

    def parents(self) -> "_Runs":
        starts = np.flatnonzero(counting(np.bincount(self.row))[1] % _FAN_OUT == 0)
        low = np.minimum.reduceat(self.low, starts, axis=1)
        high = np.maximum.reduceat(self.high, starts, axis=1)
        return _Runs(
            self.row[starts],
            low,
            high,
            self.vertex[starts],
            starts,
            np.diff(starts, append=len(self.row)),
        )


def should_use_tree_index(a: Edges, b: Edges, rows: int) -> np.ndarray:
    """Return a mask of the batch rows with enough edge pairs to justify a tree index."""
    return (
        np.bincount(a.row, minlength=rows) * np.bincount(b.row, minlength=rows)
        > PAIRS_WORTH_A_TREE
    )


def iter_edge_pairs_within(
    a: Edges, b: Edges, max_distance: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of edge pairs (i, j) whose boxes are within their row's `max_distance`, nearest first.

    `a` and `b` must cover the same rows. `max_distance` is tightened in place whenever a closer pair of
    vertices is found, and the caller may tighten it further between chunks.
    """
    if not len(a.row):
        return
    levels = [(_Runs.of(a), _Runs.of(b))]
    roots = np.arange(len(np.unique(a.row)))
    while any(len(nodes.row) > len(roots) for nodes in levels[-1]):
        levels.append(tuple(nodes.parents() for nodes in levels[-1]))
    stack = [(len(levels) - 1, roots, roots)]
    chunk_size = PAIRS_PER_CHUNK // _FAN_OUT**2
    while stack:
        level, i, j = stack.pop()
        a_nodes, b_nodes = levels[level]
        np.minimum.at(
            max_distance, a_nodes.row[i], np.abs(a_nodes.vertex[i] - b_nodes.vertex[j])
        )
        box_distance = np.hypot(
            *np.maximum(
                a_nodes.low[:, i] - b_nodes.high[:, j],
                b_nodes.low[:, j] - a_nodes.high[:, i],
            ).clip(0)
        )
        candidates = np.flatnonzero(
            box_distance <= max_distance[a_nodes.row[i]] * (1 + _DISTANCE_TOLERANCE)
        )
        if not level:
            yield i[candidates], j[candidates]
            continue
        candidates = candidates[np.argsort(box_distance[candidates])]
        for start in reversed(range(0, len(candidates), chunk_size)):
            left = i[candidates[start : start + chunk_size]]
            right = j[candidates[start : start + chunk_size]]
            pair, offset = counting(a_nodes.children[left] * b_nodes.children[right])
            a_offset, b_offset = np.divmod(offset, b_nodes.children[right[pair]])
            stack.append(
                (
                    level - 1,
                    a_nodes.first_child[left[pair]] + a_offset,
                    b_nodes.first_child[right[pair]] + b_offset,
                )
            )
