"""Measure buildings, roads and places in ground metres, so that cities at different latitudes can be compared."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, bool_or, col, expr

from fallreach.functions import geometry as G
from fallreach.functions import utm
from fallreach.operators.coordinate_systems import ensure_crs
from fallreach.operators.ground import ground_distance_join, project_to_local_utm
from fallreach.operators.shapes import (
    points_from_lonlat,
    with_area,
    with_centroid,
    with_column_once,
)
from fallreach.plans.places import open_places
from fallreach.session import checkpoint
from fallreach.sources.places import drop_missing_coordinates

# Straight-line distance in metres, roughly a 15-minute walk.
WALK_DISTANCE_M = 1000.0


def ground_measures(buildings: DataFrame) -> DataFrame:
    """Return each footprint's UTM zone `srid` and its area, perimeter and centroid in that zone.

    `map_stretch` is the ratio of EPSG:3857 area to ground area, and is null for areas below a square centimetre.
    All measures are null for rows without geometry.
    """
    mercator = with_centroid(ensure_crs(buildings.select("id", "geom"), G.WEB_MERCATOR))
    # Reprojection turns a zero-area polygon into a sliver with an unstable centroid, so reproject the Mercator centroid.
    with_lonlat = mercator.withColumns(
        G.reproject_position("centroid_x", "centroid_y", G.LON_LAT)
    )
    projected = project_to_local_utm(
        with_lonlat.withColumns(
            {"centre": G.point("x", "y", G.LON_LAT), "map_area": col("area")}
        )
    )
    return with_area(
        with_column_once(projected, "centre", utm.from_lonlat("centre", "geom.srid"))
    ).select(
        "id",
        "geom.srid",
        expr("area AS area_m2"),
        G.length().alias("perimeter_m"),
        G.first_vertex("centre")["x"].alias("easting"),
        G.first_vertex("centre")["y"].alias("northing"),
        expr("if(area >= 1e-4, map_area / area, null) AS map_stretch"),
    )


def roads_within_ground_reach(buildings: DataFrame, roads: DataFrame) -> DataFrame:
    """Return the (`building_id`, `road_id`) pairs whose ground `distance_m` is at most the building's valid height."""
    footprints = buildings.selectExpr("id AS building_id", "height", "geom")
    pairs = ground_distance_join(
        footprints,
        roads.selectExpr("id AS road_id", "geom"),
        "height",
        in_stretches=True,
    )
    return pairs.groupBy("building_id", "road_id").agg(
        expr("min(distance) AS distance_m")
    )


def facilities_within_walk(
    records: DataFrame, label: str, max_distance_m: float = WALK_DISTANCE_M
) -> DataFrame:
    """Count the `sites` with category `label` within `max_distance_m` of each distinct open place location.

    Records with the same coordinates are grouped before the join and count as one site. `nearest_m` is null
    if no site is in range. Records with a missing, zero or out-of-range coordinate are dropped.
    """
    coord_cols = ["longitude", "latitude"]
    valid_records = drop_missing_coordinates(open_places(records)).filter(
        "abs(longitude) <= 180 AND abs(latitude) <= 90"
    )
    is_site = bool_or(array_contains("fsq_category_labels", label)).alias("is_site")
    locations = checkpoint(
        valid_records.groupBy(coord_cols).agg(expr("count(*) AS records"), is_site)
    )
    sites = points_from_lonlat(locations.filter("is_site")).select("geom")
    pairs = ground_distance_join(
        points_from_lonlat(locations.select(coord_cols)), sites, max_distance_m
    )
    site_stats = pairs.groupBy(coord_cols).agg(
        expr("count(*) AS sites"), expr("min(distance) AS nearest_m")
    )
    return (
        locations.drop("is_site")
        .join(site_stats.hint("merge"), coord_cols, "left")
        .fillna({"sites": 0})
    )
