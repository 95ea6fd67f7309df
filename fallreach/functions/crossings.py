"""Numerically robust edge intersections and slopes.

An intersection is rarely representable as a double, so it is stored as the nearest double plus a residual (`rest`).
All edges through the same point then agree on its coordinates, and nearby intersections stay distinct and ordered.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fallreach.functions.batches import Edges, nest, numbers, record

# Both structs sort in exact numeric order; positions sort by x, then y.
EXACT_POSITION = StructType(
    [StructField(name, DoubleType()) for name in ("x", "x_rest", "y", "y_rest")]
)
EXACT_NUMBER = StructType(
    [StructField(name, DoubleType()) for name in ("value", "rest")]
)

# Error bound of the floating-point orientation test, relative to its two products (Shewchuk, 1997).
_ROUNDING_TOLERANCE = 1e-15


def _as_fractions(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(Fraction, values.tolist()), object, len(values))


def _unpack_edges(edge: pa.StructArray) -> Edges:
    row = np.arange(len(edge))
    return Edges(row, row, *map(numbers, edge.flatten()))


def _to_fraction_edges(edges: Edges) -> Edges:
    return Edges(*edges[:2], *map(_as_fractions, edges[2:]))


def _sides(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the exact sign of `Edges.side`, using rational arithmetic only for the rare uncertain cases."""
    det_left = (edges.x2 - edges.x1) * (y - edges.y1)
    det_right = (edges.y2 - edges.y1) * (x - edges.x1)
    sign = np.sign(det_left - det_right)
    at_end = (x == edges.x2) & (y == edges.y2)
    uncertain = np.flatnonzero(
        (
            np.abs(det_left - det_right)
            < _ROUNDING_TOLERANCE * (np.abs(det_left) + np.abs(det_right))
        )
        & ~at_end
    )
    sign[uncertain] = np.sign(
        _to_fraction_edges(edges.take(uncertain)).side(
            *map(_as_fractions, (x[uncertain], y[uncertain]))
        )
    )
    return sign


def _crossing_points(a: Edges, b: Edges) -> list[np.ndarray]:
    a = _to_fraction_edges(a)
    b = _to_fraction_edges(b)
    start_side = b.side(a.x1, a.y1)
    end_side = b.side(a.x2, a.y2)
    fields = []
    for start, end in ((a.x1, a.x2), (a.y1, a.y2)):
        exact = (end * start_side - start * end_side) / (start_side - end_side)
        fields += [
            exact.astype(float),
            (exact - _as_fractions(exact.astype(float))).astype(float),
        ]
    return fields


@arrow_udf(ArrayType(EXACT_POSITION))
def cuts(edge: pa.Array, other: pa.Array) -> pa.Array:
    """Return the interior points of an eastward `struct<x1, y1, x2, y2>` edge where `other` crosses or ends on it."""
    a, b = _unpack_edges(edge), _unpack_edges(other)
    start_side = _sides(a, b.x1, b.y1)
    end_side = _sides(a, b.x2, b.y2)
    crossing = np.flatnonzero(
        (start_side * end_side < 0)
        & (_sides(b, a.x1, a.y1) * _sides(b, a.x2, a.y2) < 0)
    )
    intersections = [(crossing, *_crossing_points(a.take(crossing), b.take(crossing)))]
    for side, x, y in ((start_side, b.x1, b.y1), (end_side, b.x2, b.y2)):
        touching = np.flatnonzero(
            (side == 0)
            & (a.x1 + 1j * a.y1 < x + 1j * y)
            & (x + 1j * y < a.x2 + 1j * a.y2)
        )
        intersections.append(
            (
                touching,
                x[touching],
                np.zeros(len(touching)),
                y[touching],
                np.zeros(len(touching)),
            )
        )
    row, *fields = map(np.concatenate, zip(*intersections))
    points = record(**dict(zip(EXACT_POSITION.names, fields)))
    return nest(points.take(np.argsort(row)), np.sort(row), len(edge))


def _dekker_split(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split doubles into high and low parts that can be multiplied without rounding error (Dekker, 1971)."""
    scaled = values * (2.0**27 + 1)
    high = scaled - (scaled - values)
    return high, values - high


@arrow_udf(EXACT_NUMBER)
def slope(edge: pa.Array) -> pa.Array:
    """Return the slope of an eastward edge in double-double precision, or infinity for a vertical edge."""
    edges = _unpack_edges(edge)
    is_vertical = edges.x1 == edges.x2
    rise = edges.y2 - edges.y1
    run = np.where(is_vertical, 1, edges.x2 - edges.x1)
    value = rise / run
    product, (value_hi, value_lo), (run_hi, run_lo) = (
        value * run,
        _dekker_split(value),
        _dekker_split(run),
    )
    rounding_error = (
        value_hi * run_hi
        - product
        + value_hi * run_lo
        + value_lo * run_hi
        + value_lo * run_lo
    )
    return record(
        value=np.where(is_vertical, np.inf, value),
        rest=(rise - product - rounding_error) / run,
    )
