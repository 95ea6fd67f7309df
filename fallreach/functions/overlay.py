"""Compute polygon differences on Arrow batches and rebuild the results as valid rings.

Vertices must lie on the snap grid, which makes every crossing test exact. Each edge carries the XOR
of the tags of the polygons it bounds, so the tags crossed by any ray from a point identify the
polygons that contain the point.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import BooleanType

from fallreach.functions.batches import (
    Edges,
    Shapes,
    counting,
    nest,
    numbers,
    iter_range_pairs,
    record,
    mark_run_starts,
)
from fallreach.functions.geometry import COORDS
from fallreach.functions.relations import sweep_edge_pairs, classify_self_intersections

# Grid steps per map unit.
SNAP_SCALE = 1024


def _random_tags(count: int) -> np.ndarray:
    return np.random.default_rng(0).integers(1, 2**63, count)


def _iter_ray_crossings(edges: Edges, row: np.ndarray, x: np.ndarray, y: np.ndarray):
    """Cast a ray north from just west of each point and yield the (point, edge) indices of its crossings.

    Edges must point east. Each point is tested only against the edges of its own row.
    """
    order = np.lexsort((x, row))
    sort_keys = (row + 1j * x)[order]
    first, last = (
        np.searchsorted(sort_keys, edges.row + 1j * end, "right")
        for end in (edges.x1, edges.x2)
    )
    for edge, point in iter_range_pairs(first, last - first):
        below = edges.take(edge).side(x[order[point]], y[order[point]]) < 0
        yield order[point[below]], edge[below]


def _merge_duplicate_edges(edges: Edges) -> Edges:
    """Deduplicate eastward edges, XORing their tags (stored in `ring`). Drop edges with a zero tag or length."""
    edges = edges.take(np.lexsort((*edges[:1:-1], edges.row)))
    first = np.flatnonzero(
        np.any([mark_run_starts(values) for values in (edges.row, *edges[2:])], axis=0)
    )
    edges = edges.take(first)._replace(ring=np.bitwise_xor.reduceat(edges.ring, first))
    return edges.take((edges.ring != 0) & (edges.lengths() > 0))


def _compute_intersections(e: Edges, f: Edges) -> list[np.ndarray]:
    """Return the intersection points of crossing edges.

    Arbitrary-precision integers ensure that all lines through one point produce identical coordinates.
    """
    e, f = (
        Edges(*edges[:2], *np.array(edges[2:], np.int64).astype(object))
        for edges in (e, f)
    )
    start = f.side(e.x1, e.y1)
    end = f.side(e.x2, e.y2)
    return [
        ((q * start - p * end) / (start - end)).astype(float)
        for p, q in ((e.x1, e.x2), (e.y1, e.y2))
    ]


def _node_edges(edges: Edges) -> Edges:
    """Split eastward edges at every intersection."""
    edge_ids = np.arange(len(edges.row))
    nodes = [(edge_ids, edges.x1, edges.y1), (edge_ids, edges.x2, edges.y2)]
    for i, j in sweep_edge_pairs(edges, edges.row):
        e, f = edges.take(i), edges.take(j)
        crosses = (e.side(f.x1, f.y1) * e.side(f.x2, f.y2) < 0) & (
            f.side(e.x1, e.y1) * f.side(e.x2, e.y2) < 0
        )
        intersections = _compute_intersections(e.take(crosses), f.take(crosses))
        for index, edge, other in ((i, e, f), (j, f, e)):
            nodes.append((index[crosses], *intersections))
            for x, y in (other[2:4], other[4:]):
                on_edge = (edge.side(x, y) == 0) & (
                    (x - edge.x1) * (x - edge.x2) + (y - edge.y1) * (y - edge.y2) < 0
                )
                nodes.append((index[on_edge], x[on_edge], y[on_edge]))
    parent, x, y = map(np.concatenate, zip(*nodes))
    order = np.lexsort((y, x, parent))
    a, b = (
        ends[parent[order[:-1]] == parent[order[1:]]]
        for ends in (order[:-1], order[1:])
    )
    return _merge_duplicate_edges(
        Edges(edges.row[parent[a]], edges.ring[parent[a]], x[a], y[a], x[b], y[b])
    )


def _extract_boundary(edges: Edges, subject_tag: int) -> Edges:
    """Return the edges with only the subject polygon on one side, oriented so that side is on the left."""
    left_tags = np.zeros_like(edges.ring)
    for edge, above in _iter_ray_crossings(
        edges, edges.row, (edges.x1 + edges.x2) / 2, (edges.y1 + edges.y2) / 2
    ):
        np.bitwise_xor.at(left_tags, edge, edges.ring[above] * (edge != above))
    endpoints = np.where(
        left_tags == subject_tag, edges[2:], [edges.x2, edges.y2, edges.x1, edges.y1]
    )
    return Edges(*edges[:2], *endpoints).take(
        (left_tags == subject_tag) | (left_tags ^ edges.ring == subject_tag)
    )


def find_cycles(successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest index reachable from each edge and the number of steps to it, using pointer doubling."""
    lowest = np.arange(len(successor))
    steps = np.zeros(len(successor), int)
    for stride in 1 << np.arange(len(successor).bit_length()):
        is_lower = lowest[successor] < lowest
        lowest, steps = np.where(
            is_lower, [lowest[successor], steps[successor] + stride], [lowest, steps]
        )
        successor = successor[successor]
    return lowest, steps


def _assemble_rings(boundary: Edges) -> Edges:
    """Order boundary edges into rings with no repeated vertex, storing the ring ID in `ring`.

    Always taking the leftmost turn traverses one face. Where the traversal visits a vertex twice,
    turning right instead splits it into a shell and a hole.
    """
    size = len(boundary.row)
    vertices = np.hstack(
        [[boundary.row, *boundary[2:4]], [boundary.row, *boundary[4:]]]
    )
    start, end = np.split(
        np.unique(vertices + 0.0, axis=1, return_inverse=True)[1].ravel(), 2
    )
    outgoing = np.argsort(start)
    degree = np.bincount(start, minlength=2 * size)
    edge, offset = counting(degree[end])
    candidate = outgoing[(np.cumsum(degree) - degree)[end[edge]] + offset]
    heading = boundary.x2 - boundary.x1 + 1j * (boundary.y2 - boundary.y1)
    turn_angle = np.angle(heading[candidate] / heading[edge])

    def select_successors(cost: np.ndarray) -> np.ndarray:
        successor = np.arange(size)
        best = np.lexsort((cost, edge))[offset == 0]
        successor[edge[best]] = candidate[best]
        return successor

    face = find_cycles(select_successors(-turn_angle))[0]
    cycle, steps = find_cycles(
        select_successors(np.where(face[edge] == face[candidate], turn_angle, np.inf))
    )
    order = np.lexsort((-steps, cycle))
    return boundary.take(order)._replace(
        ring=np.cumsum(mark_run_starts(cycle[order])) - 1
    )


def _assign_shells(edges: Edges, area: np.ndarray) -> np.ndarray:
    """Return each ring's shell ID: its own for a shell, the smallest enclosing shell for a hole, otherwise -1."""
    shell = np.where(area >= 1, np.arange(len(area)), -1)
    holes = edges.take(mark_run_starts(edges.ring)).take(area <= -1)
    shell_edges = edges.take(area[edges.ring] >= 1).eastward()
    crossings = [np.zeros(0, int)]
    for hole, edge in _iter_ray_crossings(
        shell_edges, holes.row, (holes.x1 + holes.x2) / 2, (holes.y1 + holes.y2) / 2
    ):
        crossings.append(holes.ring[hole] * len(area) + shell_edges.ring[edge])
    pairs, counts = np.unique(np.concatenate(crossings), return_counts=True)
    hole, enclosing = np.divmod(pairs[counts % 2 == 1], len(area))
    smallest = np.lexsort((area[enclosing], hole))[mark_run_starts(hole)]
    shell[hole[smallest]] = enclosing[smallest]
    return shell


def subtract_polygons(polygons: pa.ListArray) -> pa.ListArray:
    """Given a list of polygon `coords` per row, return the `coords` of the first polygon minus all the others."""
    row, ordinal = counting(numbers(polygons.value_lengths()))
    shapes = Shapes(record(kind=ordinal, srid=ordinal, coords=polygons.flatten()))
    tags = _random_tags(ordinal.max() + 1)
    edges = shapes.edges().eastward()
    origin = shapes.boxes()[:2, ordinal == 0]
    snapped = np.rint(
        (edges[2:] - np.tile(origin, (2, 1))[:, row[edges.row]]) * SNAP_SCALE
    )
    boundary = _assemble_rings(
        _extract_boundary(
            _node_edges(
                _merge_duplicate_edges(
                    Edges(row[edges.row], tags[ordinal[edges.row]], *snapped)
                )
            ),
            tags[0],
        )
    )

    first = np.flatnonzero(mark_run_starts(boundary.ring))
    sizes = np.bincount(boundary.ring)
    area = (
        np.bincount(
            boundary.ring,
            boundary.side(
                boundary.x1[first][boundary.ring], boundary.y1[first][boundary.ring]
            ),
        )
        / 2
    )
    shell = _assign_shells(boundary, area)
    rings = np.lexsort((-area, shell, -area[shell], boundary.row[first]))
    rings = rings[shell[rings] >= 0]
    ring, position = counting(sizes[rings] + 1)
    ring_edges = boundary.take(first[rings][ring] + position % sizes[rings][ring])
    x, y = origin[:, ring_edges.row] + np.array(ring_edges[2:4]) / SNAP_SCALE
    is_shell = shell[rings] == rings
    members = nest(
        nest(record(x=x, y=y), ring, len(rings)),
        np.cumsum(is_shell) - 1,
        is_shell.sum(),
    )
    return nest(members, boundary.row[first[rings[is_shell]]], len(polygons))


def polygon_difference(geom: str, others: str) -> Column:
    """Subtract `others`, an array of `coords`, from a polygon's even-odd interior, producing valid rings."""

    @arrow_udf(COORDS)
    def rebuild_outline(polygons: pa.Array) -> pa.Array:
        return subtract_polygons(polygons)

    return col(geom).withField(
        "coords", rebuild_outline(expr(f"array({geom}.coords) || {others}"))
    )


@arrow_udf(BooleanType())
def is_plainly_valid(polygon: pa.Array) -> pa.Array:
    """Return True if only consecutive edges touch and the only nested rings are holes in their own shell."""
    shapes = Shapes(polygon)
    edges = shapes.edges().eastward()
    tags = _random_tags(len(shapes.ring_row))
    tag_mismatch = np.where(
        shapes.ring_is_shell,
        0,
        tags[shapes.ring_is_shell][np.cumsum(shapes.ring_is_shell) - 1],
    )
    for ring, edge in _iter_ray_crossings(
        edges, shapes.ring_row, *shapes.ring_origins()
    ):
        np.bitwise_xor.at(
            tag_mismatch, ring, tags[edges.ring[edge]] * (edges.ring[edge] != ring)
        )
    invalid_nesting = np.bincount(shapes.ring_row, tag_mismatch != 0, shapes.size) > 0
    return pa.array(
        ~invalid_nesting & (classify_self_intersections(shapes, across_rings=True) > 0)
    )
