"""Measure and join geometries in ground metres, anywhere on the globe.

No single projection preserves distances, so each geometry is projected to the UTM zone of its first vertex.
For a join, the other layer's geometries are replicated to every zone within range, which is usually just one.
The zones are then offset onto a common plane, so a single bounding-box join handles them all, including
matches across zone boundaries, the equator, the antimeridian and the poles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
)

from fallreach.functions import geometry as G
from fallreach.functions import utm
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.coordinate_systems import ensure_crs
from fallreach.operators.shapes import (
    split_line_chunks,
    with_distance,
    with_column_once,
)

# Lower bound on the length of a degree of latitude, or of longitude at the equator, in any UTM zone.
_MIN_METRES_PER_DEGREE = 110_000.0

# Offset between zones on the common plane. It exceeds the possible extent of any one zone's geometries.
_ZONE_SPACING = float(1 << 24)


def _project_to_zones(lonlat_df: DataFrame, zone_col: Column) -> DataFrame:
    return with_column_once(
        lonlat_df.withColumn("_zone", zone_col),
        "geom",
        utm.from_lonlat("geom", "_zone"),
    ).drop("_zone")


def project_to_local_utm(layer: DataFrame) -> DataFrame:
    """Project each geometry to the UTM zone of its first vertex, giving lengths in ground metres to within 0.1%.

    The error bound holds inside that zone, which is 6 degrees wide. An empty geometry loses its SRID.
    """
    with_start = ensure_crs(layer, G.LON_LAT).withColumn("_start", G.first_vertex())
    return _project_to_zones(
        with_start,
        expr(utm.zone_for_strip(utm.longitude_strip("_start.x"), "_start.y")),
    ).drop("_start")


def _replicate_to_nearby_zones(
    layer: DataFrame, zones: list[int], max_distance: float
) -> DataFrame:
    """Project a copy of each geometry to each of `zones` that may lie within `max_distance` of it."""
    lat_margin = f"{(max_distance + 1) / _MIN_METRES_PER_DEGREE}D"
    max_abs_lat = f"least(greatest(-_span.ymin, _span.ymax) + {lat_margin}, 90)"
    lon_margin = f"least({lat_margin} / cos(radians({max_abs_lat})), 180)"
    west = utm.longitude_strip(f"_span.xmin - {lon_margin}")
    east = utm.longitude_strip(f"_span.xmax + {lon_margin}")
    strips = f"sequence({west}, least({east}, {west} + {utm.STRIPS}))"
    south, north = (
        utm.zone_for_strip("strip", lat)
        for lat in (f"_span.ymin - {lat_margin}", f"_span.ymax + {lat_margin}")
    )
    nearby_zones = expr(
        f"flatten(transform({strips}, strip -> array({south}, {north})))"
    )
    with_bounds = ensure_crs(layer, G.LON_LAT).withColumn("_span", G.bounds())
    return _project_to_zones(
        with_bounds,
        explode(array_intersect(nearby_zones, lit(zones).cast("array<int>"))),
    ).drop("_span")


class _MultiZoneLayout(BoxJoinSide):
    """A join side spanning several UTM zones, with each geometry's `box` offset onto the common plane."""

    def __init__(self, rows: DataFrame, shape: str, box: Column):
        offset = (col(shape)["srid"] - utm.NORTH) * _ZONE_SPACING
        bounds = (box["xmin"] + offset, box["ymin"], box["xmax"] + offset, box["ymax"])
        super().__init__(
            rows,
            struct(*(bound.alias(name) for bound, name in zip(bounds, G.BOX_FIELDS))),
        )
        self._shape = shape

    def _metrics(self) -> dict[str, Column]:
        max_diagonal = expr(
            "coalesce(max(hypot(_box.xmax - _box.xmin, _box.ymax - _box.ymin)), 0D)"
        )
        return {"zones": collect_set(f"{self._shape}.srid"), "reach": max_diagonal}


def ground_distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float | str = "height",
    in_stretches: bool = False,
) -> DataFrame:
    """Join geometries within `radius` ground metres, returning one row per pair with `other_geom` and `distance`.

    The layers may use any CRS that `reproject` supports, and must not share column names other than `geom`.
    Both geometries and their distance are returned in the left geometry's zone; see `project_to_local_utm`.
    `radius` is a number or a column of `left`. Rows with a null, negative or non-finite radius, or without geometry,
    match nothing. A geometry or radius spanning thousands of kilometres may fail the job, since it fits in no zone.

    Prefer `in_stretches` when the right side has long lines; see `split_line_chunks`. A pair then appears at least
    once per chunk within the radius, and the minimum of those distances is the distance to the line.
    """
    valid_left = left.filter(f"{radius} >= 0 AND {radius} < double('inf')")
    left_side = _MultiZoneLayout(
        project_to_local_utm(valid_left), "geom", G.bounds("geom", radius)
    )
    metrics = left_side.prepare().seen
    replicated = _replicate_to_nearby_zones(
        right, sorted(metrics["zones"]), metrics["reach"]
    )
    parts, box = (
        (split_line_chunks(replicated), col("box"))
        if in_stretches
        else (replicated, G.bounds())
    )
    right_parts = parts.select(*right.columns, box.alias("_part")).withColumnRenamed(
        "geom", "other_geom"
    )
    pairs = box_join(
        left_side, _MultiZoneLayout(right_parts, "other_geom", col("_part"))
    )
    pairs = pairs.filter("geom.srid = other_geom.srid").drop("_part")
    return with_distance(pairs, "geom", "other_geom").filter(f"distance <= {radius}")
