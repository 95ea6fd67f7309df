"""Exact spatial predicates and measurements between the two shapes in a row.

These compare the edges of one shape with the edges of the other. Spark interprets nested array
lambdas, so this step runs on Arrow batches instead, after a grid join has found the candidate pairs.
Touching counts as intersecting, a polygon includes its boundary, and interiors follow the even-odd rule.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from fallreach.functions.batches import (
    Edges,
    Shapes,
    numbers,
    iter_range_pairs,
    record,
    mark_run_starts,
    iter_same_row_pairs,
    unpack_shape_pair,
)
from fallreach.functions.edge_trees import iter_edge_pairs_within, should_use_tree_index

CLOSEST_POINT_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in ("distance", "x", "y", "side")]
)


def _boxes_intersect(a, i, b, j) -> np.ndarray:
    return (
        (a[0][i] <= b[2][j])
        & (b[0][j] <= a[2][i])
        & (a[1][i] <= b[3][j])
        & (b[1][j] <= a[3][i])
    )


def _group_sort_keys(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build complex-valued keys that sort by group and then by value. Values may be infinite."""
    return np.column_stack([group, values]).view(complex)[:, 0]


def _iter_boxes_starting_within(
    a_group, a, b_group, b, side: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the `iter_overlapping_boxes` pairs where `b` starts east of `a`, including ties if `side` is "left"."""
    order = np.lexsort((b[0], b_group))
    starts = _group_sort_keys(b_group, b[0])[order]
    south = b[1][order]
    north = b[3][order]
    first = np.searchsorted(starts, _group_sort_keys(a_group, a[0]), side)
    for i, j in iter_range_pairs(
        first, np.searchsorted(starts, _group_sort_keys(a_group, a[2]), "right") - first
    ):
        overlapping = np.flatnonzero((a[1][i] <= north[j]) & (south[j] <= a[3][i]))
        yield i[overlapping], order[j[overlapping]]


def iter_overlapping_boxes(
    a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of intersecting boxes from `a` and `b` within each group, in bounded chunks."""
    yield from _iter_boxes_starting_within(a_group, a, b_group, b, "left")
    yield from (
        (i, j) for j, i in _iter_boxes_starting_within(b_group, b, a_group, a, "right")
    )


def _classify_intersection(e: Edges, f: Edges) -> np.ndarray:
    """Classify edge pairs whose bounding boxes intersect: negative if crossing, 0 if touching, else positive."""
    return np.maximum(
        e.side(f.x1, f.y1) * e.side(f.x2, f.y2), f.side(e.x1, e.y1) * f.side(e.x2, e.y2)
    )


def _points_in_polygon(
    edges: Edges, row: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return whether each point is inside or on the boundary of the polygon in its batch row."""
    crossings = np.zeros(len(row), int)
    on_boundary = np.zeros(len(row), bool)
    west, south, east, north = edges.boxes()
    for i, j in iter_same_row_pairs(row, edges.row):
        in_y_range = np.flatnonzero((south[j] <= y[i]) & (y[i] <= north[j]))
        i, j = i[in_y_range], j[in_y_range]
        edge, px, py = edges.take(j), x[i], y[i]
        side = edge.side(px, py)
        on_boundary[i[(side == 0) & (west[j] <= px) & (px <= east[j])]] = True
        upward = edge.y2 > py
        np.add.at(crossings, i[((edge.y1 > py) != upward) & ((side > 0) == upward)], 1)
    return on_boundary | (crossings % 2 == 1)


def _iter_candidate_edge_pairs(
    p: Edges, q: Edges, num_rows: int
) -> Iterator[tuple[Edges, Edges]]:
    """Yield edge pairs from the same batch row whose bounding boxes intersect, in bounded chunks."""
    if (use_tree := should_use_tree_index(p, q, num_rows)).any():
        indexed_p = p.take(use_tree[p.row])
        indexed_q = q.take(use_tree[q.row])
        for i, j in iter_edge_pairs_within(indexed_p, indexed_q, np.zeros(num_rows)):
            yield indexed_p.take(i), indexed_q.take(j)
        p = p.take(~use_tree[p.row])
    p_box, q_box = p.boxes(), q.boxes()
    for i, j in iter_same_row_pairs(p.row, q.row):
        overlapping = np.flatnonzero(_boxes_intersect(p_box, i, q_box, j))
        yield p.take(i[overlapping]), q.take(j[overlapping])


def _shapes_intersect(
    a: Shapes, a_edges: Edges, b: Shapes, b_edges: Edges
) -> np.ndarray:
    intersects = np.zeros(a.size, bool)
    a_box, b_box = a.boxes(), b.boxes()
    p = a_edges.take(
        np.flatnonzero(_boxes_intersect(a_edges.boxes(), ..., b_box, a_edges.row))
    )
    q = b_edges.take(
        np.flatnonzero(_boxes_intersect(b_edges.boxes(), ..., a_box, b_edges.row))
    )
    for e, f in _iter_candidate_edge_pairs(p, q, a.size):
        intersects[e.row[_classify_intersection(e, f) <= 0]] = True

    # If no edges intersect, each ring is either entirely inside or entirely outside the other shape.
    for inner, outer, edges, box in ((a, b, b_edges, b_box), (b, a, a_edges, a_box)):
        row, x, y = (
            values[inner.starts_ring] for values in (inner.row, inner.x, inner.y)
        )
        is_candidate = (
            ~intersects[row]
            & outer.is_polygon()[row]
            & _boxes_intersect((x, y, x, y), ..., box, row)
        )
        row = row[is_candidate]
        x = x[is_candidate]
        y = y[is_candidate]
        intersects[row[_points_in_polygon(edges, row, x, y)]] = True
    return intersects


def edge_distance(edge: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the distance from each point to its edge. Dividing last preserves exact ties."""
    dx = edge.x2 - edge.x1
    dy = edge.y2 - edge.y1
    px = x - edge.x1
    py = y - edge.y1
    dot = px * dx + py * dy
    length_sq = dx * dx + dy * dy
    endpoint_dist_sq = np.where(
        dot <= 0, px * px + py * py, (x - edge.x2) ** 2 + (y - edge.y2) ** 2
    )
    projects_onto_edge = (dot > 0) & (dot < length_sq)
    norm = np.sqrt(np.where(projects_onto_edge, length_sq, endpoint_dist_sq))
    return np.divide(
        np.abs(dx * py - dy * px), norm, out=norm, where=projects_onto_edge
    )


@arrow_udf(BooleanType())
def meets(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return True if two shapes intersect; never null."""
    a, b = unpack_shape_pair(first, second)
    return pa.array(_shapes_intersect(a, a.edges(), b, b.edges()))


@arrow_udf(BooleanType())
def meets_any(shape: pa.Array, others: pa.Array) -> pa.Array:
    """Return True if a shape intersects any shape in the array `others`; never null."""
    row = np.repeat(
        np.arange(len(others)), numbers(others.value_lengths().fill_null(0))
    )
    a, b = unpack_shape_pair(shape.take(row), others.flatten())
    return pa.array(
        np.bincount(row, _shapes_intersect(a, a.edges(), b, b.edges()), len(others)) > 0
    )


@arrow_udf(BooleanType())
def holds(polygon: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    """Return True if the point is inside the polygon or on its boundary; never null."""
    shapes = Shapes(polygon)
    return pa.array(
        _points_in_polygon(
            shapes.edges(), np.arange(shapes.size), numbers(x), numbers(y)
        )
    )


def sweep_edge_pairs(
    edges: Edges, group: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sweep west to east, yielding unique index pairs of edges in a group whose bounding boxes intersect."""
    boxes = edges.boxes()
    order = np.lexsort((boxes[0], group))
    west, east = ((group + 1j * side)[order] for side in boxes[::2])
    first = np.arange(len(order)) + 1
    for i, j in iter_range_pairs(first, np.searchsorted(west, east, "right") - first):
        overlapping = _boxes_intersect(boxes, order[i], boxes, order[j])
        yield order[i[overlapping]], order[j[overlapping]]


def classify_self_intersections(
    shapes: Shapes, across_rings: bool = False
) -> np.ndarray:
    """Return each shape's minimum `_classify_intersection` value over non-adjacent edge pairs.

    Edges are compared within each ring, or across the whole shape if `across_rings` is set.
    """
    edges = shapes.edges()
    result = np.ones(shapes.size)
    last = np.bincount(edges.ring)[edges.ring] - 1
    for i, j in sweep_edge_pairs(edges, edges.row if across_rings else edges.ring):
        non_adjacent = (edges.ring[i] != edges.ring[j]) | (
            (abs(j - i) > 1) & (abs(j - i) < last[i])
        )
        e = edges.take(i[non_adjacent])
        f = edges.take(j[non_adjacent])
        np.minimum.at(result, e.row, _classify_intersection(e, f))
    return result


@arrow_udf(BooleanType())
def crosses_itself(polygon: pa.Array) -> pa.Array:
    """Return True if two edges of one ring cross at a single point that is interior to both."""
    return pa.array(classify_self_intersections(Shapes(polygon)) < 0)


def _update_min_distance_with_trees(p: Edges, q: Edges, min_dist: np.ndarray) -> None:
    """Update `min_dist` in place with each row's minimum distance between the eastward edges `p` and `q`."""
    bound = min_dist.copy()
    for i, j in iter_edge_pairs_within(p, q, bound):
        e, f = p.take(i), q.take(j)
        edge_point_pairs = (
            (edge, *end)
            for edge, other in ((e, f), (f, e))
            for end in (other[2:4], other[4:])
        )
        np.minimum.at(
            min_dist,
            e.row,
            np.min([edge_distance(*pair) for pair in edge_point_pairs], axis=0),
        )
        np.minimum(bound, min_dist, out=bound)


@arrow_udf(DoubleType())
def distance(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the minimum distance between two shapes: 0 if they intersect, null if either has no geometry.

    For shapes with many edges, a tree index prunes pairs that cannot be nearest; the result is the same.
    """
    a, b = unpack_shape_pair(first, second)
    a_edges, b_edges = a.edges(), b.edges()
    min_dist = np.where(_shapes_intersect(a, a_edges, b, b_edges), 0.0, np.inf)
    if (use_tree := should_use_tree_index(a_edges, b_edges, a.size)).any():
        needs_search = use_tree & (min_dist > 0)
        _update_min_distance_with_trees(
            *(
                edges.take(needs_search[edges.row]).eastward()
                for edges in (a_edges, b_edges)
            ),
            min_dist,
        )
        a_edges, b_edges = (
            edges.take(~use_tree[edges.row]) for edges in (a_edges, b_edges)
        )
    for vertices, edges in ((a, b_edges.eastward()), (b, a_edges.eastward())):
        for i, j in iter_same_row_pairs(vertices.row, edges.row):
            edge = edges.take(j)
            np.minimum.at(
                min_dist, edge.row, edge_distance(edge, vertices.x[i], vertices.y[i])
            )
    return pa.array(min_dist, mask=np.isinf(min_dist))


@arrow_udf(CLOSEST_POINT_SCHEMA)
def closest_point(line: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    """Return the point on a line closest to `(x, y)`, taking the earliest along the line on ties.

    `side` is 1 if `(x, y)` is left of the first positive-length edge containing the closest point,
    -1 if it is right of that edge, and 0 if it is collinear or there is no such edge.
    """
    shapes = Shapes(line)
    edges = shapes.edges()
    non_degenerate = edges.lengths() > 0
    has_length = np.bincount(edges.row[non_degenerate], minlength=shapes.size) > 0
    edges = edges.take(non_degenerate | ~has_length[edges.row])
    px, py = numbers(x), numbers(y)
    distances = edge_distance(edges.eastward(), px[edges.row], py[edges.row])
    min_dist = np.full(shapes.size, np.inf)
    np.minimum.at(min_dist, edges.row, np.nan_to_num(distances, nan=np.inf))
    best = np.flatnonzero(distances == min_dist[edges.row])
    nearest = edges.take(best[mark_run_starts(edges.row[best])])

    edge = nearest.eastward()
    px = px[nearest.row]
    py = py[nearest.row]
    dx, dy = edge.x2 - edge.x1, edge.y2 - edge.y1
    dot = (px - edge.x1) * dx + (py - edge.y1) * dy
    length_sq = dx * dx + dy * dy
    at_endpoint = [dot <= 0, dot >= length_sq]
    divisor = np.where(length_sq > 0, length_sq, 1)
    result = np.full((4, shapes.size), np.nan)
    result[:, edge.row] = [
        min_dist[edge.row],
        np.select(at_endpoint, [edge.x1, edge.x2], edge.x1 + dx * dot / divisor),
        np.select(at_endpoint, [edge.y1, edge.y2], edge.y1 + dy * dot / divisor),
        np.sign(nearest.side(px, py)),
    ]
    return record(**dict(zip(CLOSEST_POINT_SCHEMA.names, result)))


def _signed_edges(shapes: Shapes, other_box: np.ndarray) -> tuple[Edges, np.ndarray]:
    """Return edges overlapping the x range of `other_box`, with +1 for a lower boundary and -1 for an upper."""
    edges = shapes.edges()
    sign = shapes.ring_signs(edges)[edges.ring] * np.sign(edges.x2 - edges.x1)
    edges = edges.eastward()
    keep = (
        (sign != 0)
        & (edges.x1 < other_box[2][edges.row])
        & (edges.x2 > other_box[0][edges.row])
    )
    return edges.take(keep), sign[keep]


def _area_between(e: Edges, f: Edges) -> np.ndarray:
    """Return the unsigned area between two eastward edges over their shared x range."""
    west = np.maximum(e.x1, f.x1)
    east = np.minimum(e.x2, f.x2)
    e_slope = (e.y2 - e.y1) / (e.x2 - e.x1)
    f_slope = (f.y2 - f.y1) / (f.x2 - f.x1)
    west_gap, east_gap = (
        e.y1 - f.y1 + e_slope * (x - e.x1) - f_slope * (x - f.x1) for x in (west, east)
    )
    gap_sum = np.abs(west_gap) + np.abs(east_gap)
    np.divide(
        west_gap * west_gap + east_gap * east_gap,
        gap_sum,
        out=gap_sum,
        where=west_gap * east_gap < 0,
    )
    return gap_sum * (east - west) / 2


@arrow_udf(DoubleType())
def common_area(first: pa.Array, second: pa.Array) -> pa.Array:
    """Return the intersection area of two polygons, excluding holes.

    On a vertical line, the overlap of two intervals is half of: the distances between their opposite
    bounds, minus the lower-to-lower and upper-to-upper distances. Integrating that over x avoids
    building the intersection geometry, so shared edges and vertices are not special cases.
    """
    a, b = unpack_shape_pair(first, second)
    (p, p_sign), (q, q_sign) = _signed_edges(a, b.boxes()), _signed_edges(b, a.boxes())
    total = np.zeros(a.size)
    magnitude = np.zeros(a.size)
    for i, j in iter_same_row_pairs(p.row, q.row):
        overlapping = np.flatnonzero((p.x1[i] < q.x2[j]) & (q.x1[j] < p.x2[i]))
        i, j = i[overlapping], j[overlapping]
        area = _area_between(p.take(i), q.take(j))
        np.add.at(total, p.row[i], -p_sign[i] * q_sign[j] * area / 2)
        np.add.at(magnitude, p.row[i], area)
    return pa.array(np.where(total > 1e-13 * magnitude, total, 0.0))
