"""The geometry column schema and Spark expressions that operate on a single geometry.

A geometry is `struct<kind, srid, coords>`, where `coords` nests member > ring > vertex. In a
polygon member the first ring is the shell and the others are holes; rings are closed and may have
either winding order. A null or empty geometry intersects nothing and has null measurements.

Functions take column names (or SQL fragments) and return columns.
"""

from itertools import pairwise, starmap

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, raise_error, when

POINT, LINE, POLYGON = 1, 2, 3
LON_LAT, WEB_MERCATOR = 4326, 3857
GLOBAL_SRIDS = (LON_LAT, WEB_MERCATOR)
EARTH_RADIUS = 6378137.0

COORDS = "array<array<array<struct<x:double,y:double>>>>"
GEOMETRY = f"struct<kind:tinyint,srid:int,coords:{COORDS}>"
BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def _vertices_sql(geom: str) -> str:
    return f"flatten(flatten({geom}.coords))"


def _vertex_sql(x: str, y: str) -> str:
    return f"named_struct('x', {x}, 'y', {y})"


def shape(kind: int | str, srid: int | str, coords: str) -> Column:
    """Build a geometry struct from its three fields."""
    return expr(
        f"named_struct('kind', tinyint({kind}), 'srid', {srid}, 'coords', {coords})"
    )


def point(x: str, y: str, srid: int = WEB_MERCATOR) -> Column:
    """Build a point at (x, y). In EPSG:4326, x is the longitude."""
    return shape(POINT, srid, f"array(array(array({_vertex_sql(x, y)})))")


def line(path: str, srid: int | str = WEB_MERCATOR) -> Column:
    """Build a line from an array of vertices."""
    return shape(LINE, srid, f"array(array({path}))")


def segment(x1: str, y1: str, x2: str, y2: str, srid: int = WEB_MERCATOR) -> Column:
    """Build a line segment from (x1, y1) to (x2, y2)."""
    return line(f"array({_vertex_sql(x1, y1)}, {_vertex_sql(x2, y2)})", srid)


def rectangle(bbox: str, srid: int = WEB_MERCATOR) -> Column:
    """Convert a bounding box to a polygon."""
    corners = (
        (f"{bbox}.x{x}", f"{bbox}.y{y}")
        for x, y in pairwise(("min", "min", "max", "max", "min", "min"))
    )
    return shape(
        POLYGON,
        srid,
        f"array(array(array({', '.join(starmap(_vertex_sql, corners))})))",
    )


def vertices(geom: str = "geom") -> Column:
    """Return all vertices in stored order, including closing and duplicate vertices."""
    return expr(_vertices_sql(geom))


def vertex_count(geom: str = "geom") -> Column:
    """Return the number of stored vertices, or 0 for a null or empty geometry."""
    return expr(f"coalesce(array_size({_vertices_sql(geom)}), 0)")


def has_geometry(geom: str = "geom") -> Column:
    """Return whether the geometry has at least one vertex. The result is never null."""
    return expr(f"coalesce(array_size({_vertices_sql(geom)}), 0) > 0")


def first_vertex(geom: str = "geom") -> Column:
    """Return the coordinates of a point or the first vertex of a line."""
    return expr(f"try_element_at({_vertices_sql(geom)}, 1)")


def last_vertex(geom: str = "geom") -> Column:
    """Return the last vertex of a line."""
    return expr(f"try_element_at({_vertices_sql(geom)}, -1)")


def line_endpoints(geom: str = "geom") -> list[Column]:
    """Return a line's endpoints as the columns `start_x`, `start_y`, `end_x` and `end_y`."""
    endpoints = {"start": first_vertex(geom), "end": last_vertex(geom)}
    return [
        vertex[axis].alias(f"{prefix}_{axis}")
        for prefix, vertex in endpoints.items()
        for axis in "xy"
    ]


def box(
    xmin: str, ymin: str, xmax: str, ymax: str, margin: float | str = 0.0
) -> Column:
    """Build a `struct<xmin, ymin, xmax, ymax>` bounding box, expanded by `margin` on every side."""
    margin_sql = f"double({margin})"
    return expr(
        f"named_struct('xmin', {xmin} - {margin_sql}, 'ymin', {ymin} - {margin_sql},"
        f" 'xmax', {xmax} + {margin_sql}, 'ymax', {ymax} + {margin_sql})"
    )


def box_around(x: str, y: str, margin: float | str = 0.0) -> Column:
    """Build a bounding box that extends `margin` from (x, y) on every side."""
    return box(x, y, x, y, margin)


def bounds(geom: str = "geom", margin: float | str = 0.0) -> Column:
    """Return the bounding box expanded by `margin`. Its fields are null for a null or empty geometry."""
    xs = f"{_vertices_sql(geom)}.x"
    ys = f"{_vertices_sql(geom)}.y"
    return box(
        f"array_min({xs})",
        f"array_min({ys})",
        f"array_max({xs})",
        f"array_max({ys})",
        margin,
    )


def envelope(boxes: str) -> dict[str, Column]:
    """Return aggregate expressions for the four bounds enclosing all boxes; 0 for empty input."""
    aggregations = zip(BOX_FIELDS, (F.min, F.min, F.max, F.max))
    return {
        field: coalesce(agg_fn(f"{boxes}.{field}"), lit(0.0))
        for field, agg_fn in aggregations
    }


def extent() -> list[Column]:
    """Return aggregate expressions for the extent of `xmin`, `ymin`, `xmax` and `ymax`; null for empty input."""
    return [
        agg_fn(field).alias(field)
        for field, agg_fn in zip(BOX_FIELDS, (F.min, F.min, F.max, F.max))
    ]


def boxes_intersect(a: str, b: str) -> Column:
    """Return whether two bounding boxes overlap or touch."""
    return expr(
        f"{a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax"
        f" AND {a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax"
    )


def point_distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return the planar distance between two points."""
    return expr(f"sqrt(({x1} - {x2}) * ({x1} - {x2}) + ({y1} - {y2}) * ({y1} - {y2}))")


def _array_sum_sql(values: str) -> str:
    return f"aggregate({values}, 0D, (total, part) -> total + part)"


def _ring_sum_sql(term: str, last_idx: str) -> str:
    """Build SQL that sums `term` over the vertex indices `i` from 1 to `last_idx`."""
    return f"if({last_idx} < 1, 0D, aggregate(sequence(1, {last_idx}), 0D, (total, i) -> total + {term}))"


def length(geom: str = "geom") -> Column:
    """Return the length of a line or the total length of a polygon's rings."""
    edge_length = (
        "sqrt(pow(ring[i].x - ring[i - 1].x, 2) + pow(ring[i].y - ring[i - 1].y, 2))"
    )
    ring_lengths = f"transform(flatten({geom}.coords), ring -> {_ring_sum_sql(edge_length, 'size(ring) - 1')})"
    return when(has_geometry(geom), expr(_array_sum_sql(ring_lengths)))


def area(geom: str = "geom") -> Column:
    """Return a polygon's planar area (shells minus holes) in CRS units, or 0 for a line or point.

    The shoelace formula multiplies only coordinate differences. Products of raw map coordinates
    are around 1e13 and would cause catastrophic cancellation.
    """
    shoelace_term = "(ring[i].x - ring[0].x) * (ring[i + 1].y - ring[i - 1].y)"
    ring_area = f"if(ring_no = 0, 0.5D, -0.5D) * abs({_ring_sum_sql(shoelace_term, 'size(ring) - 2')})"
    ring_areas = f"flatten(transform({geom}.coords, m -> transform(m, (ring, ring_no) -> {ring_area})))"
    return when(
        has_geometry(geom),
        expr(f"if({geom}.kind IN ({POINT}, {LINE}), 0D, {_array_sum_sql(ring_areas)})"),
    )


def dedup_consecutive_vertices(path: str) -> str:
    """Build SQL that removes consecutive duplicates from an array of vertices."""
    return f"filter({path}, (v, i) -> i = 0 OR v.x != {path}[i - 1].x OR v.y != {path}[i - 1].y)"


def _transform_xy_sql(x: str, y: str, srid: int) -> tuple[str, str]:
    radius = f"{EARTH_RADIUS}D"
    if srid == WEB_MERCATOR:
        # Spark's asinh loses precision on negative inputs, so use the absolute latitude and restore the sign.
        return (
            f"{radius} * radians({x})",
            f"{radius} * sign({y}) * asinh(tan(radians(abs({y}))))",
        )
    if srid == LON_LAT:
        return f"degrees({x} / {radius})", f"degrees(atan(sinh({y} / {radius})))"
    raise ValueError(f"unsupported coordinate system EPSG:{srid}")


def reproject_position(x: str, y: str, srid: int) -> dict[str, Column]:
    """Return `x` and `y` columns reprojected to `srid` from the other supported CRS (EPSG:4326 or EPSG:3857)."""
    new_x, new_y = _transform_xy_sql(x, y, srid)
    return {"x": expr(new_x), "y": expr(new_y)}


def map_vertices(geom: str, x: str, y: str, srid: int | None = None) -> Column:
    """Transform each vertex `v` using the SQL expressions `x` and `y`."""
    coords = (
        f"transform({geom}.coords, m -> transform(m, ring ->"
        f" transform(ring, v -> {_vertex_sql(x, y)})))"
    )
    transformed = shape(f"{geom}.kind", srid or f"{geom}.srid", coords)
    return when(expr(f"{geom} IS NOT NULL"), transformed)


def projected(geom: str, srid: int) -> Column:
    """Reproject a geometry to `srid` vertex by vertex. Geometries already in `srid` are unchanged."""
    source_srid = LON_LAT if srid == WEB_MERCATOR else WEB_MERCATOR
    reprojected = map_vertices(geom, *_transform_xy_sql("v.x", "v.y", srid), srid)
    return (
        when(expr(f"{geom}.srid = {source_srid}"), reprojected)
        .when(expr(f"{geom}.srid = {srid}") | ~has_geometry(geom), col(geom))
        .otherwise(
            raise_error("cannot convert a shape whose coordinate system is unknown")
        )
    )
