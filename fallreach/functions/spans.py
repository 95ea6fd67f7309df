"""Find the spans of a line that lie inside a polygon or within a given distance of it.

A span is a pair of distances along the line from its first vertex. Spans are computed analytically
rather than by sampling.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fallreach.functions.batches import (
    Edges,
    nest,
    numbers,
    record,
    mark_run_starts,
    iter_same_row_pairs,
    unpack_shape_pair,
)

SPANS_SCHEMA = ArrayType(
    StructType([StructField(name, DoubleType()) for name in ("start", "stop")])
)

_Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def _x_intercepts(edge: Edges) -> np.ndarray:
    """Return each edge's x-intercept, or NaN if it does not cross the x axis."""
    crosses = (edge.y1 > 0) != (edge.y2 > 0)
    intercepts = edge.x1 + (edge.x2 - edge.x1) * edge.y1 / np.where(
        crosses, edge.y1 - edge.y2, np.nan
    )
    return np.where(crosses & (edge.y2 == 0), edge.x2, intercepts)


def _iter_interior_spans(edge: Edges) -> Iterator[_Spans]:
    """Yield the x-axis spans inside the polygon: between alternate crossings and along collinear edges."""
    intercepts = _x_intercepts(edge)
    crossings = np.flatnonzero(~np.isnan(intercepts))
    crossings = crossings[np.lexsort((intercepts[crossings], edge.row[crossings]))]
    yield edge.row[crossings[::2]], intercepts[crossings[::2]], intercepts[
        crossings[1::2]
    ]
    collinear = edge.take(np.flatnonzero((edge.y1 == 0) & (edge.y2 == 0)))
    yield collinear.row, np.minimum(collinear.x1, collinear.x2), np.maximum(
        collinear.x1, collinear.x2
    )


def _edge_buffer_spans(edge: Edges, radius: np.ndarray) -> _Spans:
    """Return the x-axis span within `radius` of each edge.

    An edge's buffer is convex, bounded by two arcs and two parallel lines, so it gives at most one span.
    """
    near = (np.minimum(edge.y1, edge.y2) <= radius) & (
        np.maximum(edge.y1, edge.y2) >= -radius
    )
    near = np.flatnonzero(near & (radius > 0))
    edge, radius = edge.take(near), radius[near]
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        half_chord1 = np.sqrt(radius**2 - edge.y1**2)
        half_chord2 = np.sqrt(radius**2 - edge.y2**2)
        scale = radius / edge.lengths()
        dx = (edge.y1 - edge.y2) * scale
        dy = (edge.x2 - edge.x1) * scale
        intercepts = [
            edge.x1 - half_chord1,
            edge.x1 + half_chord1,
            edge.x2 - half_chord2,
            edge.x2 + half_chord2,
        ]
        for x, y in ((dx, dy), (-dx, -dy)):
            offset_edge = edge._replace(
                x1=edge.x1 + x, y1=edge.y1 + y, x2=edge.x2 + x, y2=edge.y2 + y
            )
            intercepts.append(_x_intercepts(offset_edge))
    return edge.row, np.fmin.reduce(intercepts), np.fmax.reduce(intercepts)


def _merge_overlapping_spans(
    row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> _Spans:
    """Merge the overlapping spans of each row."""
    row, position, delta = (
        np.tile(row, 2),
        np.concatenate([start, stop]),
        np.repeat([1, -1], len(row)),
    )
    order = np.lexsort((position, row))
    depth = np.cumsum(delta[order])
    start_events = order[(depth == 1) & (delta[order] == 1)]
    stop_events = order[depth == 0]
    return row[start_events], position[start_events], position[stop_events]


def _spans(line: pa.Array, polygon: pa.Array, radius: np.ndarray) -> _Spans:
    lines, polygons = unpack_shape_pair(line, polygon)
    segments, edges = lines.edges(), polygons.edges()
    segments = segments.take(segments.lengths() > 0)
    lengths = segments.lengths()
    spans = [(np.zeros(0, int), np.zeros(0), np.zeros(0))]
    for i, j in iter_same_row_pairs(segments.row, edges.row):
        # Transform each polygon edge into a local frame whose x axis is the line segment.
        segment = segments.take(i)
        edge = edges.take(j)
        endpoints = []
        for x, y in ((edge.x1, edge.y1), (edge.x2, edge.y2)):
            dot = (x - segment.x1) * (segment.x2 - segment.x1) + (y - segment.y1) * (
                segment.y2 - segment.y1
            )
            endpoints += [dot / lengths[i], segment.side(x, y) / lengths[i]]
        local_edges = Edges(i, edge.ring, *endpoints)
        spans += [
            *_iter_interior_spans(local_edges),
            _edge_buffer_spans(local_edges, radius[segment.row]),
        ]
    i, start, stop = (np.concatenate(field) for field in zip(*spans))
    start = np.maximum(start, 0)
    stop = np.minimum(stop, lengths[i])
    offsets = np.cumsum(lengths) - lengths
    offsets -= np.maximum.accumulate(
        np.where(mark_run_starts(segments.row), offsets, 0)
    )
    non_degenerate = stop - start > 1e-12 * lengths[i]
    i = i[non_degenerate]
    return (
        segments.row[i],
        offsets[i] + start[non_degenerate],
        offsets[i] + stop[non_degenerate],
    )


def merge_spans_by_piece(
    piece_id: np.ndarray, line: pa.Array, polygon: pa.Array, radius: pa.Array
) -> _Spans:
    """Compute spans like `spans_within`, merging them across all rows with the same line `piece_id`.

    Returns, per span, the first row of its piece, its start and its stop.
    """
    _, first_row, piece_index = np.unique(
        piece_id, return_index=True, return_inverse=True
    )
    row, start, stop = _spans(line, polygon, numbers(radius))
    return _merge_overlapping_spans(first_row[piece_index[row]], start, stop)


@arrow_udf(SPANS_SCHEMA)
def spans_within(line: pa.Array, polygon: pa.Array, radius: pa.Array) -> pa.Array:
    """Return the disjoint spans of a line that are inside a polygon or at most `radius` from it."""
    row, start, stop = _merge_overlapping_spans(*_spans(line, polygon, numbers(radius)))
    return nest(record(start=start, stop=stop), row, len(line))


@arrow_udf(DoubleType())
def inside_length(line: pa.Array, polygon: pa.Array) -> pa.Array:
    """Return the length of a line that lies inside a polygon or on its boundary."""
    row, start, stop = _merge_overlapping_spans(
        *_spans(line, polygon, np.zeros(len(line)))
    )
    return pa.array(np.bincount(row, stop - start, len(line)), pa.float64())
