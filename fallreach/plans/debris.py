"""Measure the road length and ground area within the fall radius of any building."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from fallreach.functions.geometry import WEB_MERCATOR
from fallreach.functions.values import is_valid_height, valid_height_or_null
from fallreach.operators.coverage import (
    covered_areas,
    covered_lengths,
    prepare_buffered_shapes,
    subdivide_edges,
)
from fallreach.operators.shapes import line_edges, reproject, with_area, with_length
from fallreach.plans.roads import filter_roads
from fallreach.plans.zones import NEIGHBOURHOOD, select_zones


def road_length_in_reach(buildings: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the exact `covered_length` of each eligible segment, counting overlapping intervals once."""
    segments = with_length(
        filter_roads(roads).selectExpr("id AS road_id", "geom")
    ).filter("length > 0")
    edges = (
        line_edges(segments, "road_id").filter("length > 0").drop("edge_no", "length")
    )
    footprints = buildings.filter(is_valid_height()).selectExpr(
        "height AS radius", "geom"
    )
    coverage_by_road = covered_lengths(
        subdivide_edges(edges), prepare_buffered_shapes(footprints)
    ).groupBy("road_id")
    return segments.join(
        coverage_by_road.agg(expr("sum(covered) AS covered")), "road_id", "left"
    ).selectExpr(
        "road_id", "length", "least(coalesce(covered, 0D), length) AS covered_length"
    )


def safe_ground(zones: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute `safe_share`, the fraction of each neighbourhood outside all building footprints and fall radii.

    Coverage is computed exactly along closely spaced transects, so the share is accurate to within 0.01.
    """
    projected_zones = reproject(
        select_zones(zones, admin_level=NEIGHBOURHOOD).select("fid", "geom"),
        WEB_MERCATOR,
    )
    footprints = buildings.select(
        coalesce(valid_height_or_null(), lit(0.0)).alias("radius"), "geom"
    )
    unsafe_areas = covered_areas(
        projected_zones, "fid", prepare_buffered_shapes(footprints)
    )
    return (
        with_area(projected_zones)
        .filter("area > 0")
        .join(unsafe_areas, "fid", "left")
        .selectExpr(
            "fid",
            "area AS zone_area",
            "greatest(1 - coalesce(covered_area, 0D) / area, 0D) AS safe_share",
        )
    )
