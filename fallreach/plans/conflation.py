"""Filter layers to a city and merge its building sources into one layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from fallreach.functions.geometry import LON_LAT, WEB_MERCATOR
from fallreach.operators.coordinate_systems import infer_srid
from fallreach.operators.ids import assign_ids, next_id
from fallreach.operators.shapes import reproject, with_area
from fallreach.operators.skew import join_lookup
from fallreach.operators.spatial_join import (
    flag_overlap,
    obstacles,
    spatial_join,
    transfer_attribute,
)
from fallreach.operators.zone_join import ZoneIndex
from fallreach.plans.zones import NEIGHBOURHOOD, select_zones, build_zone_index
from fallreach.session import checkpoint, run_concurrently
from fallreach.sources.footprints import STUDY_LOCATION, listed_urls
from fallreach.sources.geojson import numeric_property, parse_footprints


def region_index(zones: DataFrame, name: str, srid: int = WEB_MERCATOR) -> ZoneIndex:
    """Build a reusable spatial index of the zones named `name`, for filtering layers in `srid`."""
    return build_zone_index(select_zones(zones, name), None, srid=srid)


def extract_region(layer: DataFrame, zones: DataFrame, name: str) -> DataFrame:
    """Return each feature that intersects any zone named `name` once, unclipped and in the layer's own CRS."""
    return region_index(zones, name, infer_srid(layer)).keep_meeting(layer)


def unmatched_footprints(
    candidates: DataFrame, base: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the candidates, reprojected to EPSG:3857, that intersect no feature of the base layer."""
    return spatial_join(
        checkpoint(reproject(candidates, WEB_MERCATOR)), base, "anti", key
    )


def append_unmatched(base: DataFrame, unmatched: DataFrame, source: str) -> DataFrame:
    """Append footprints with their `height`, assigning new ids above the base layer's maximum id."""
    new_rows = reproject(unmatched, WEB_MERCATOR).select(
        lit(source).alias("source"), expr("id AS source_id"), "height", "geom"
    )
    return base.unionByName(
        assign_ids(new_rows, start=next_id(base)), allowMissingColumns=True
    )


def transfer_heights(
    buildings: DataFrame, footprints: DataFrame, stored: bool = False
) -> DataFrame:
    """Set each building's height to that of the intersecting footprint with the lowest id, even if it is null.

    Intersection is tested in EPSG:4326. Rows are tagged with the `source` "base" and their `source_id`.
    If the footprints are `stored`, as a table or a checkpoint, they may be read more than once.
    """
    updated = transfer_attribute(
        buildings, footprints, "height", srid=LON_LAT, stored=stored
    )
    return updated.selectExpr("*", "'base' AS source", "id AS source_id")


def conflate_buildings(buildings: DataFrame, footprints: DataFrame) -> DataFrame:
    """Merge two sources keyed by `id`: apply `transfer_heights`, then append footprints that intersect no building."""
    base, unmatched = run_concurrently(
        buildings.sparkSession,
        lambda: checkpoint(transfer_heights(buildings, footprints)),
        lambda: unmatched_footprints(footprints, buildings),
    )
    return append_unmatched(base, unmatched, "heights")


def listed_lines(
    tile_lines: DataFrame, manifest: DataFrame, location: str = STUDY_LOCATION
) -> DataFrame:
    """Return the lines of the files that the manifest lists for `location`."""
    return join_lookup(tile_lines, listed_urls(manifest, location), ["url"])


def parse_detected_footprints(lines: DataFrame) -> DataFrame:
    """Parse valid lines into an EPSG:3857 layer keyed by line id. Non-positive `height` and `confidence` become null."""
    valid_footprints = reproject(
        parse_footprints(lines).filter("fault IS NULL"), WEB_MERCATOR
    )
    properties = {name: numeric_property(name) for name in ("height", "confidence")}
    positive_or_null = (
        when(col(name) > 0, col(name)).alias(name) for name in properties
    )
    return valid_footprints.withColumns(properties).select(
        expr("line_id AS id"), *positive_or_null, "geom"
    )


def city_detections(lines: DataFrame, zones: DataFrame, city: str) -> DataFrame:
    """Return the detected footprints that intersect a city, checkpointed. Duplicate lines keep the lowest `line_id`."""
    deduplicated = lines.groupBy("line").agg(expr("min(line_id) AS line_id"))
    return checkpoint(
        extract_region(
            parse_detected_footprints(deduplicated).drop("confidence"), zones, city
        )
    )


def add_detected(merged: DataFrame, detected: DataFrame) -> DataFrame:
    """Append the detected footprints that intersect none of the merged buildings."""
    return append_unmatched(merged, spatial_join(detected, merged, "anti"), "tiles")


def mapping_completeness(
    zones: DataFrame, buildings: DataFrame, detected: DataFrame
) -> DataFrame:
    """Compute, per neighbourhood, how many of the detected footprints overlap a manually mapped building."""
    mapped_buildings = obstacles(buildings)
    zone_index = build_zone_index(zones, NEIGHBOURHOOD)
    detected_with_area = with_area(detected.select("id", "geom"))
    detected, *_ = run_concurrently(
        zones.sparkSession,
        lambda: checkpoint(detected_with_area),
        zone_index.prepare,
        mapped_buildings.prepare,
    )
    totals = (
        zone_index.join(flag_overlap(detected, mapped_buildings))
        .groupBy("fid")
        .agg(
            expr("count(*) AS detected"),
            expr("count_if(osm) AS mapped"),
            expr("sum(if(osm, 0, area)) AS unmapped_area"),
        )
    )
    neighbourhoods = select_zones(zones, admin_level=NEIGHBOURHOOD).select("fid")
    return (
        neighbourhoods.join(totals, "fid", "left")
        .fillna(0)
        .selectExpr(
            "fid",
            "detected",
            "mapped",
            "try_divide(mapped, detected) AS completeness",
            "unmapped_area",
        )
    )
