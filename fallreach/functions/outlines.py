"""Arrow UDFs for centroids and simplification, which traverse all of a geometry's vertices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DoubleType, StructField, StructType

from fallreach.functions.batches import Edges, Shapes, nest, record, mark_run_starts
from fallreach.functions.geometry import COORDS, LINE, POINT
from fallreach.functions.relations import edge_distance

AREA_CENTROID_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in ("area", "centroid_x", "centroid_y")]
)


def _compute_areas_and_centroids(shapes: Shapes) -> np.ndarray:
    edges = shapes.edges()
    local_edges, cross_products = shapes.fan(edges)
    signs = shapes.ring_signs(edges)
    boxes = shapes.boxes()

    def sum_by_row(per_edge: np.ndarray) -> np.ndarray:
        per_ring = signs * np.bincount(edges.ring, per_edge, len(signs))
        return np.bincount(shapes.ring_row, per_ring, shapes.size)

    twice_area = sum_by_row(cross_products)
    centroid = []
    for low, high, origin, endpoint_sums in zip(
        boxes[:2],
        boxes[2:],
        shapes.ring_origins(),
        (local_edges.x1 + local_edges.x2, local_edges.y1 + local_edges.y2),
    ):
        moment = sum_by_row(
            cross_products * (endpoint_sums + 3 * (origin[edges.ring] - low[edges.row]))
        )
        offset = np.divide(
            moment, 3 * twice_area, out=(high - low) / 2, where=twice_area != 0
        )
        centroid.append(low + offset)
    return np.array([np.where(np.isnan(boxes[0]), np.nan, twice_area / 2), *centroid])


@arrow_udf(AREA_CENTROID_SCHEMA)
def centre_of_area(polygon: pa.Array) -> pa.Array:
    """Return a polygon's area and centroid. The centroid may lie outside the polygon.

    Zero-area polygons fall back to the centre of the bounding box.
    """
    return record(
        **dict(
            zip(
                AREA_CENTROID_SCHEMA.names,
                _compute_areas_and_centroids(Shapes(polygon)),
            )
        )
    )


def _compute_edge_centroids(
    edges: Edges, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and each row's weighted mean edge midpoint, or its first vertex if the total weight is 0."""
    is_row_start = mark_run_starts(edges.row)
    row_starts = np.flatnonzero(is_row_start)
    start_points = np.array(edges[2:4])
    end_points = np.array(edges[4:])
    origin = start_points[:, row_starts[np.cumsum(is_row_start) - 1]]
    moment = np.add.reduceat(
        weights * ((start_points - origin) + (end_points - origin)) / 2,
        row_starts,
        axis=1,
    )
    total_weight = np.add.reduceat(weights, row_starts)
    return edges.row[row_starts], start_points[:, row_starts] + moment / np.where(
        total_weight > 0, total_weight, 1
    )


@arrow_udf(AREA_CENTROID_SCHEMA)
def centre_of_mass(geom: pa.Array) -> pa.Array:
    """Return the area and centroid of any geometry. Polygons match `centre_of_area`; lines and points have area 0.

    A line's centroid is the length-weighted mean of its edge midpoints, or its first vertex if its length is 0.
    The centroid of a set of points is their mean.
    """
    shapes = Shapes(geom)
    result = _compute_areas_and_centroids(shapes)
    is_point_or_line = np.isin(shapes.kind, (POINT, LINE))
    if is_point_or_line[shapes.row].any():
        edges = shapes.edges()
        edges = edges.take(is_point_or_line[edges.row])
        rows, centroids = _compute_edge_centroids(
            edges, np.where(shapes.kind[edges.row] == POINT, 1.0, edges.lengths())
        )
        result[0, rows], result[1:, rows] = 0.0, centroids
    return record(**dict(zip(AREA_CENTROID_SCHEMA.names, result)))


def _douglas_peucker(shapes: Shapes, tolerance: float) -> np.ndarray:
    """Return a mask of vertices to keep, splitting the segments of all rings at once until each is within tolerance."""
    x, y = shapes.x, shapes.y
    keep_mask = shapes.starts_ring | np.roll(shapes.starts_ring, -1)
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        anchors = np.flatnonzero(keep_mask)
        segment_idx = np.searchsorted(anchors, candidates)
        start = anchors[segment_idx - 1]
        end = anchors[segment_idx]
        chord = Edges(segment_idx, segment_idx, x[start], y[start], x[end], y[end])
        distance = np.round(edge_distance(chord, x[candidates], y[candidates]), 6)
        max_distance = np.zeros(len(anchors))
        np.maximum.at(max_distance, segment_idx, distance)
        needs_split = max_distance[segment_idx] > tolerance
        farthest = np.flatnonzero(needs_split & (distance == max_distance[segment_idx]))
        keep_mask[candidates[farthest[mark_run_starts(segment_idx[farthest])]]] = True
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    is_collapsed = (
        np.bincount(shapes.ring[keep_mask], minlength=len(shapes.ring_row)) < 4
    )
    return keep_mask | is_collapsed[shapes.ring]


def simplify_polygon(geom: str, tolerance: float) -> Column:
    """Simplify each ring of a polygon with the Douglas-Peucker algorithm.

    Every removed vertex is within `tolerance` of the result. Ties go to the earliest vertex,
    and a ring that would have fewer than four vertices is left unchanged.
    """

    @arrow_udf(COORDS)
    def simplify_rings(polygon: pa.Array) -> pa.Array:
        shapes = Shapes(polygon)
        keep_mask = _douglas_peucker(shapes, tolerance)
        points = record(x=shapes.x[keep_mask], y=shapes.y[keep_mask])
        rings = nest(points, shapes.ring[keep_mask], len(shapes.ring_member))
        members = nest(rings, shapes.ring_member, len(shapes.member_row))
        return nest(members, shapes.member_row, shapes.size)

    return col(geom).withField("coords", simplify_rings(geom))
