"""Unoptimised reference planar geometry. A shape is a list of members, each a list of rings of (x, y) pairs."""

import math
from fractions import Fraction
from functools import cached_property
from itertools import pairwise, product

import numpy as np

EARTH_RADIUS = 6378137


def to_map(x, y):
    return EARTH_RADIUS * math.radians(x), EARTH_RADIUS * math.asinh(
        math.tan(math.radians(y))
    )


def to_lonlat(x, y):
    return math.degrees(x / EARTH_RADIUS), math.degrees(
        math.atan(math.sinh(y / EARTH_RADIUS))
    )


def exact(point):
    return Fraction(point[0]), Fraction(point[1])


def turn(a, b, c):
    """Return the exact orientation of a -> b -> c: 1 if counter-clockwise, -1 if clockwise, 0 if collinear."""
    product_term = (b[0] - a[0]) * (c[1] - a[1])
    determinant = product_term - (b[1] - a[1]) * (c[0] - a[0])
    if abs(determinant) <= 1e-12 * abs(product_term):
        a, b, c = exact(a), exact(b), exact(c)
        determinant = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (determinant > 0) - (determinant < 0)


def on_edge(p, a, b):
    in_bbox = min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[
        1
    ] <= max(a[1], b[1])
    return in_bbox and turn(a, b, p) == 0


def segments_cross(a, b, c, d):
    return turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0


def segments_intersect(a, b, c, d):
    return (
        segments_cross(a, b, c, d)
        or on_edge(a, c, d)
        or on_edge(b, c, d)
        or on_edge(c, a, b)
        or on_edge(d, a, b)
    )


def interpolate(a, b, fraction):
    return a[0] + (b[0] - a[0]) * fraction, a[1] + (b[1] - a[1]) * fraction


def nearest_point_fraction(p, a, b):
    squared_length = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    dot = (p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])
    return min(max(dot / squared_length, 0), 1) if squared_length else 0


def intersection_fraction(a, b, c, d):
    dx, dy = d[0] - c[0], d[1] - c[1]
    return ((c[0] - a[0]) * dy - (c[1] - a[1]) * dx) / (
        (b[0] - a[0]) * dy - (b[1] - a[1]) * dx
    )


def gap(p, a, b):
    p = (p[0] - a[0], p[1] - a[1])
    b = (b[0] - a[0], b[1] - a[1])
    return math.dist(p, interpolate((0, 0), b, nearest_point_fraction(p, (0, 0), b)))


class Shape:
    def __init__(self, members, is_polygon=True):
        self.members = members
        self.is_polygon = is_polygon
        self.rings = [ring for member in members for ring in member]
        self.points = [point for ring in self.rings for point in ring]
        self.edges = [
            edge
            for ring in self.rings
            for edge in pairwise(ring if ring[1:] else ring * 2)
        ]
        xs, ys = zip(*self.points)
        self.box = min(xs), min(ys), max(xs), max(ys)

    @staticmethod
    def of(geom):
        """Build a shape from a geometry struct, or return None if it has no vertices."""
        coords = geom and geom["coords"] or []
        members = [
            [[(v["x"], v["y"]) for v in ring] for ring in member] for member in coords
        ]
        return (
            Shape(members, geom["kind"] >= 3)
            if any(any(member) for member in members)
            else None
        )

    @staticmethod
    def line(*points):
        return Shape([[list(points)]], False)

    def stored(self, srid=3857):
        kind = 3 if self.is_polygon else min(len(self.points), 2)
        coords = [
            [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in m]
            for m in self.members
        ]
        return {"kind": kind, "srid": srid, "coords": coords}

    def mapped(self, transform):
        return Shape(
            [[[transform(*p) for p in ring] for ring in m] for m in self.members],
            self.is_polygon,
        )

    @cached_property
    def length(self):
        return sum(math.dist(a, b) for a, b in self.edges)

    @cached_property
    def _moments(self):
        total = np.zeros(3, object)
        for member in self.members:
            for ring_index, ring in enumerate(member):
                ring_moments = np.zeros(3, object)
                for (x1, y1), (x2, y2) in pairwise(map(exact, ring)):
                    ring_moments += np.array(
                        [Fraction(1, 2), (x1 + x2) / 6, (y1 + y2) / 6]
                    ) * (x1 * y2 - x2 * y1)
                total += (
                    ring_moments
                    if (ring_moments[0] >= 0) == (ring_index == 0)
                    else -ring_moments
                )
        return total

    @property
    def area(self):
        return float(self._moments[0])

    @cached_property
    def centroid(self):
        area, x, y = self._moments
        west, south, east, north = self.box
        return (
            (float(x / area), float(y / area))
            if area
            else ((west + east) / 2, (south + north) / 2)
        )

    def edges_near(self, bbox):
        west, south, east, north = bbox
        return [
            (a, b)
            for a, b in self.edges
            if (a[1] >= south or b[1] >= south)
            and (a[1] <= north or b[1] <= north)
            and (a[0] >= west or b[0] >= west)
            and (a[0] <= east or b[0] <= east)
        ]

    def holds(self, p):
        edges = self.edges_near((p[0], p[1], math.inf, p[1]))
        upward_edges = (sorted(edge, key=lambda vertex: vertex[1]) for edge in edges)
        crossings = sum(
            a[1] <= p[1] < b[1] and turn(a, b, p) > 0 for a, b in upward_edges
        )
        return any(on_edge(p, a, b) for a, b in edges) or (
            self.is_polygon and crossings % 2 == 1
        )

    def meets(self, other):
        edge_pairs = product(self.edges_near(other.box), other.edges_near(self.box))
        return (
            any(self.holds(ring[0]) for ring in other.rings)
            or any(other.holds(ring[0]) for ring in self.rings)
            or any(segments_intersect(*e, *f) for e, f in edge_pairs)
        )

    def distance(self, other):
        if self.meets(other):
            return 0.0
        return min(
            gap(p, *e)
            for a, b in ((self, other), (other, self))
            for p in a.points
            for e in b.edges
        )

    def nearest(self, p):
        """Return the exact squared distance to `p`, the nearest point and its edge. Ties use the first edge."""
        target, candidates = exact(p), []
        edges = [edge for edge in self.edges if edge[0] != edge[1]] or self.edges
        min_distance = min(gap(p, *edge) for edge in edges)
        for edge in (edge for edge in edges if gap(p, *edge) < min_distance + 1e-6):
            a, b = map(exact, edge)
            x, y = interpolate(a, b, nearest_point_fraction(target, a, b))
            candidates.append(
                (
                    (x - target[0]) ** 2 + (y - target[1]) ** 2,
                    (float(x), float(y)),
                    edge,
                )
            )
        return min(candidates, key=lambda candidate: candidate[0])

    def length_inside(self, polygon):
        total = 0.0
        for a, b in self.edges:
            boundary = polygon.edges_near(Shape.line(a, b).box)
            splits = {
                0,
                1,
                *(
                    intersection_fraction(a, b, *edge)
                    for edge in boundary
                    if segments_cross(a, b, *edge)
                ),
            }
            splits |= {
                nearest_point_fraction(p, a, b)
                for edge in boundary
                for p in edge
                if on_edge(p, a, b)
            }
            spans = (
                t - s
                for s, t in pairwise(sorted(splits))
                if polygon.holds(interpolate(a, b, (s + t) / 2))
            )
            total += math.dist(a, b) * sum(spans)
        return total

    def _column(self, x):
        """Return the y intervals where the vertical line at `x` lies inside the shape."""
        spanning_edges = ((a, b) for a, b in self.edges if (a[0] < x) != (b[0] < x))
        ys = sorted(
            interpolate(a, b, (x - a[0]) / (b[0] - a[0]))[1] for a, b in spanning_edges
        )
        return list(zip(ys[::2], ys[1::2]))

    def common_area(self, other):
        """Compute the intersection area by decomposing it into vertical slabs within which no edges cross."""
        edge_pairs = product(self.edges_near(other.box), other.edges_near(self.box))
        splits = {
            interpolate(*e, intersection_fraction(*e, *f))[0]
            for e, f in edge_pairs
            if segments_cross(*e, *f)
        }
        west = max(self.box[0], other.box[0])
        east = min(self.box[2], other.box[2])
        splits |= {x for x, _ in self.points + other.points if west <= x <= east}
        return sum(
            (right - left) * max(0, min(a[1], b[1]) - max(a[0], b[0]))
            for left, right in pairwise(sorted(splits))
            for a, b in product(
                self._column((left + right) / 2), other._column((left + right) / 2)
            )
        )


class BruteForceIndex:
    """Spatial lookup that scans every row's bounding box. Rows without geometry are excluded."""

    def __init__(self, rows, field="shape"):
        self.rows = [row for row in rows if getattr(row, field)]
        self._field = field
        self._boxes = (
            np.array([getattr(row, field).box for row in self.rows])
            .reshape(-1, 4)
            .T.copy()
        )

    def near(self, shape, margin=0.0):
        west, south, east, north = self._boxes
        x1, y1, x2, y2 = shape.box
        overlaps = (
            (west <= x2 + margin)
            & (east >= x1 - margin)
            & (south <= y2 + margin)
            & (north >= y1 - margin)
        )
        return [self.rows[index] for index in np.flatnonzero(overlaps)]

    def meeting(self, shape):
        return (
            [row for row in self.near(shape) if getattr(row, self._field).meets(shape)]
            if shape
            else []
        )

    def holding(self, point):
        return [
            row
            for row in self.near(Shape.line(point))
            if getattr(row, self._field).holds(point)
        ]

    @cached_property
    def reaches(self):
        """Return each row's height as a search margin for `near`, using 0 for invalid heights."""
        heights = np.array([row.height for row in self.rows], float)
        return np.nan_to_num(heights, posinf=0).clip(0)
