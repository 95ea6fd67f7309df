"""A cover tree (Beygelzimer, Kakade and Langford, 2006) that finds the best inner products inside a window.

One more component brings every vector to the length of the longest (Bachrach et al., 2014) and changes
no inner product. All points then lie on one sphere, where a node's covering radius spans a known angle,
and that bounds the scores below the node from both sides. This is the part that runs inside a task.
"""

import heapq
import math
from collections import deque
from typing import NamedTuple

import numpy as np

from fallreach.llm.arrays import offsets

# A node of level i covers its points within BASE ** i, and its children lie over BASE ** (i - 1) apart.
BASE = 1.3
LEAF_SIZE = 128

# In many dimensions one level can tell nearly all points apart. A node then stays on it for several splits.
_MAX_CHILDREN = 32

# Bounds are widened by this angle, which is far more than rounding can move them.
_ANGLE_TOLERANCE = 1e-5

_SENTINEL_SCORE = np.iinfo(np.int64).min + 1


class Probes(NamedTuple):
    """Searches, one for each row: who asks, and the scores from `low` to `high` that count."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Hits(NamedTuple):
    """For each point found, the `probe` that found it, its id and its score; and how many pairs were scored."""

    probe: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    verified: int


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """The vectors over the greatest of their lengths, with the extra component that makes each a unit vector."""
    lengths = _l2_norms(vectors)
    longest = lengths.max(initial=1.0)
    return np.column_stack([vectors / longest, np.sqrt(1 - (lengths / longest) ** 2)])


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ centre), 0))


def _build_greedy_net(
    points: np.ndarray, gaps: np.ndarray, spacing: float, most: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Add centres, farthest first, to the one that points have `gaps` to, until all lie within `spacing` of one.

    Returns the new centres, and each point's nearest centre (0 is the old one) and its distance to it.
    """
    centres, nearest = [], np.zeros(len(points), int)
    while len(centres) < most - 1 and gaps.max() > spacing:
        centres.append(gaps.argmax())
        fresh = _distances(points, points[centres[-1]])
        nearest[fresh < gaps] = len(centres)
        gaps = np.minimum(gaps, fresh)
    return centres, nearest, gaps


class _TopK:
    """The best `count` points so far for each probe: by falling score, then by rising id."""

    def __init__(self, probes: int, count: int):
        self.scores = np.full((probes, count), _SENTINEL_SCORE)
        self.ids = np.zeros((probes, count), np.int64)

    def offer(self, probe: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in points that score at least as high as their probe's last."""
        better = (scores > self.scores[probe, -1]) | (ids < self.ids[probe, -1])
        (rows, offered), count = (
            np.unique(probe[better], return_counts=True),
            self.ids.shape[1],
        )
        probe = np.append(np.repeat(rows, count), probe[better])
        ids = np.append(self.ids[rows], ids[better])
        scores = np.append(self.scores[rows], scores[better])
        best = np.lexsort((ids, -scores, probe))[
            offsets(offered + count)[:-1, None] + np.arange(count)
        ]
        self.ids[rows], self.scores[rows] = ids[best], scores[best]


class CoverTree(NamedTuple):
    """Points with integer vectors, and nodes that each cover the points from `start` up to `end`.

    A node has one of its points as `centre`, the `radius` around it that holds them all on the unit sphere,
    and so many `children`, numbered from `first_child`. Its first child has the same centre. The root is node 0.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int = LEAF_SIZE,
    ) -> "CoverTree":
        """Divide one or more points level by level, down to leaves of `leaf_size` or of points that coincide."""
        sphere = project_to_unit_sphere(vectors)
        order = np.argsort(ids)
        nodes = []
        waiting = deque([(order[0], 0, _distances(sphere[order], sphere[order[0]]))])
        while waiting:
            centre, start, gaps = waiting.popleft()
            end, radius, first_child, centres = (
                start + len(gaps),
                gaps.max(),
                len(nodes) + len(waiting) + 1,
                [],
            )
            if len(gaps) > leaf_size and radius > _ANGLE_TOLERANCE:
                members = order[start:end].copy()
                level = math.ceil(math.log(radius, BASE) - 1e-9)
                most = min(_MAX_CHILDREN, 2 * len(gaps) // leaf_size)
                added, nearest, gaps = _build_greedy_net(
                    sphere[members], gaps, BASE ** (level - 1), most
                )
                centres, order[start:end] = [centre, *members[added]], members[
                    np.argsort(nearest, kind="stable")
                ]
                starts = start + offsets(np.bincount(nearest))
                waiting.extend(
                    (own, starts[child], gaps[nearest == child])
                    for child, own in enumerate(centres)
                )
            nodes.append((centre, radius, start, end, first_child, len(centres)))
        centre, *rest = map(np.array, zip(*nodes))
        return cls(
            ids[order], labels[order], vectors[order], np.argsort(order)[centre], *rest
        )

    def search(self, probes: Probes, count: int, same_label: bool) -> Hits:
        """Each probe's best `count` points in its window, among the other points of its label or those of others."""
        return _BatchTraversal(self, probes, count, same_label).run()


class _BatchTraversal:
    """Many probes going down a tree together, each only into the nodes that may still hold something for it."""

    def __init__(self, tree: CoverTree, probes: Probes, count: int, same_label: bool):
        self._tree = tree
        self._probes = probes
        self._same_label = same_label
        self._leaders = _TopK(len(probes.ids), count)
        self._verified = 0
        self._greatest = np.maximum(_l2_norms(probes.vectors), 1e-9) * _l2_norms(
            tree.vectors
        ).max(initial=1.0)
        # Doubles hold every partial sum exactly while scores stay below 2 ** 53, and multiply much faster.
        exact = np.float64 if self._greatest.max(initial=0) < 2.0**52 else np.int64
        self._points = tree.vectors.astype(exact)
        self._asking = probes.vectors.astype(exact)

    def _least_wanted(self, active: np.ndarray) -> np.ndarray:
        return np.maximum(self._probes.low[active], self._leaders.scores[active, -1])

    def _bounds(
        self, nodes: np.ndarray, active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that can occur below each of `nodes` (rows) for each probe (columns)."""
        greatest = self._greatest[active]
        cosine = (
            self._points[self._tree.centre[nodes]] @ self._asking[active].T / greatest
        )
        angle = np.arccos(np.clip(cosine, -1, 1))
        spread = (
            2 * np.arcsin(np.minimum(self._tree.radius[nodes, None] / 2, 1))
            + _ANGLE_TOLERANCE
        )
        lowest = np.cos(np.minimum(angle + spread, np.pi))
        highest = np.cos(np.maximum(angle - spread, 0))
        return greatest * (lowest - _ANGLE_TOLERANCE), greatest * (
            highest + _ANGLE_TOLERANCE
        )

    def _verify(self, points: slice, active: np.ndarray) -> None:
        scores = (self._asking[active] @ self._points[points].T).astype(np.int64)
        low = self._least_wanted(active)[:, None]
        high = self._probes.high[active, None]
        row, column = np.nonzero((low <= scores) & (scores <= high))
        probe = active[row]
        ids = self._tree.ids[points][column]
        alike = self._tree.labels[points][column] == self._probes.labels[probe]
        wanted = (alike == self._same_label) & (ids != self._probes.ids[probe])
        self._leaders.offer(probe[wanted], ids[wanted], scores[row, column][wanted])
        self._verified += scores.size

    def run(self) -> Hits:
        """Open the nodes best first: by the highest cosine that any of their probes can hope for."""
        tree, high = self._tree, self._probes.high
        queue = [(0.0, 0, np.arange(len(high)), np.full(len(high), np.inf))]
        while queue:
            _, node, active, hoped = heapq.heappop(queue)
            active = active[hoped >= self._least_wanted(active)]
            if not len(active):
                continue
            if not tree.children[node]:
                for start in range(tree.start[node], tree.end[node], LEAF_SIZE):
                    self._verify(
                        slice(start, min(start + LEAF_SIZE, tree.end[node])), active
                    )
                continue
            children = tree.first_child[node] + np.arange(tree.children[node])
            lowest, highest = self._bounds(children, active)
            in_window = (highest >= self._least_wanted(active)) & (
                lowest <= high[active]
            )
            cosines = np.minimum(highest, high[active]) / self._greatest[active]
            promise = cosines.max(axis=1, where=in_window, initial=-np.inf)
            for child, priority, inside, hope in zip(
                children, -promise, in_window, highest
            ):
                if inside.any():
                    heapq.heappush(
                        queue, (priority, child, active[inside], hope[inside])
                    )
        found = self._leaders.scores > _SENTINEL_SCORE
        return Hits(
            np.nonzero(found)[0],
            self._leaders.ids[found],
            self._leaders.scores[found],
            self._verified,
        )
