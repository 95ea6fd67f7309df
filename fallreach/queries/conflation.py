"""Queries for city extraction, building source comparison and conflation, and the full city pipeline."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fallreach.functions import geometry as G
from fallreach.functions.well_known import to_wkt
from fallreach.operators.shapes import with_area
from fallreach.operators.spatial_join import flag_overlap
from fallreach.plans import conflation, matching, repair
from fallreach.plans.city import STUDY_CITY, CityRun
from fallreach.plans.zones import REPORT_COLUMNS
from fallreach.session import run_concurrently, unique_folder_path
from fallreach.sources.layers import create_scratch_layer
from fallreach.sources.tables import Tables


def _create_city_run(tables: Tables) -> CityRun:
    return CityRun.of(tables, STUDY_CITY, unique_folder_path(tables.spark, "city"))


def extract_city_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and store the city's roads, buildings and height footprints.

    Returns one row per feature that intersects any zone with the city's exact name. Features are not
    clipped, so a building on the boundary keeps its full geometry.
    """
    layers = zip(
        ("roads", "buildings", "heights"),
        _create_city_run(Tables(spark, folder)).extract(),
    )
    feature_dfs = (
        df.select(
            lit(name).alias("layer"),
            expr("id AS feature_id"),
            G.vertex_count().alias("vertex_count"),
        )
        for name, df in layers
    )
    return reduce(DataFrame.union, feature_dfs)


def conflate_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Conflate the city's two building sources and store them as one layer.

    Mapped buildings (`source` base) take the estimated height of an intersecting footprint. Footprints
    that intersect no building are added (`source` heights) with new ids.
    """
    merged = _create_city_run(Tables(spark, folder)).conflate()
    return with_area(merged).select("source", "source_id", "id", "height", "area")


def conflate_three_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Store the conflated city buildings plus the detected footprints missing from both sources.

    Added rows have `source` set to tiles and carry their input line's id. The manually mapped layer has the
    highest priority and detections the lowest, so a detection is added only where there is no other building.
    """
    tables = Tables(spark, folder)
    lines = conflation.listed_lines(tables.scan("tile_lines"), tables.manifest)
    merged, detected = run_concurrently(
        spark,
        _create_city_run(tables).conflate,
        lambda: conflation.city_detections(lines, tables.zones, STUDY_CITY),
    )
    stored = create_scratch_layer(spark, "three-sources").replace(
        conflation.add_detected(merged, detected)
    )
    return with_area(stored).select("source", "source_id", "height", "area")


def city_exposure_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full city pipeline, from raw layers to zone scores and hexagons.

    Returns the zone report, computed from the city's road segments and conflated buildings. Each stage's
    output is stored so that `CityRun` can resume an interrupted run.
    """
    return _create_city_run(Tables(spark, folder)).run().select(*REPORT_COLUMNS)


def city_hexagons(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full city pipeline and return its exposure hexagons with WKT boundaries for mapping.

    One row per resolution 10 H3 cell that contains an unobstructed point.
    """
    run = _create_city_run(Tables(spark, folder))
    run.run()
    return (
        run.layer("hexagons")
        .read()
        .select("hex", "point_count", "sum_height_width", to_wkt().alias("wkt"))
    )


def flag_mapped_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the height footprints that intersect a building in the base layer.

    One row per footprint. `osm` is true if it intersects or touches any building, and is never null.
    """
    tables = Tables(spark, folder)
    return flag_overlap(tables.height_footprints, tables.buildings, key="ogc_fid").drop(
        "geom"
    )


def unmatched_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Store the height footprints that are missing from the base layer.

    One row per footprint that intersects no building in the entire layer, for mappers to review.
    Footprints without geometry never match and are returned with a null area.
    """
    tables = Tables(spark, folder)
    unmatched = conflation.unmatched_footprints(
        tables.height_footprints, tables.buildings, "ogc_fid"
    )
    return with_area(
        create_scratch_layer(spark, "unmatched").replace(unmatched)
    ).select("ogc_fid", "height", "area")


def building_footprint_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Left join buildings to the height footprints they intersect.

    One row per intersecting pair with both heights, or one row with nulls for an unmatched building.
    Use it to compare the two sources.
    """
    tables = Tables(spark, folder)
    return matching.building_footprint_pairs(tables.buildings, tables.height_footprints)


def footprint_best_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each building to the height footprint with the highest intersection over union (IoU).

    IoU must be at least 0.3, which prevents matching a neighbouring footprint that only touches the
    building. Unmatched buildings are excluded.
    """
    tables = Tables(spark, folder)
    matches = matching.best_matches(tables.buildings, tables.height_footprints)
    return matches.select(
        "building_id", "ogc_fid", "iou", "building_height", "footprint_height"
    )


def height_source_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List the buildings whose mapped height conflicts with the height footprints.

    A conflict is a difference of more than 6 metres, about two storeys, between a valid mapped height and
    the median height of the intersecting footprints.
    """
    tables = Tables(spark, folder)
    return matching.height_conflicts(tables.buildings, tables.height_footprints)


def mapping_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many of each neighbourhood's detected buildings are already in the base layer.

    One row per neighbourhood, with the area of the unmapped detections. Where completeness is low,
    exposure scores are underestimated.
    """
    tables = Tables(spark, folder)
    detected = conflation.parse_detected_footprints(
        conflation.listed_lines(tables.tile_lines, tables.manifest)
    )
    return conflation.mapping_completeness(tables.zones, tables.buildings, detected)


def repair_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the detected footprints and store them as valid, separate polygons.

    One row per valid input line, with its repair `status` and repaired geometry; see `plans.repair`.
    """
    repaired = repair.repair_footprints(
        conflation.parse_detected_footprints(Tables(spark, folder).tile_lines)
    )
    stored = create_scratch_layer(spark, "repaired-footprints").replace(repaired)
    return stored.select(
        expr("id AS line_id"),
        "status",
        "area_before",
        "area_after",
        to_wkt().alias("wkt"),
    )


def align_footprint_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Align the height footprints to the base layer, store them and return their offsets.

    One row per footprint. Each is translated by the median displacement of nearby matched footprints (its
    `anchors`), or left unchanged if they indicate no displacement.
    """
    tables = Tables(spark, folder)
    aligned = matching.align_footprints(tables.buildings, tables.height_footprints)
    return (
        create_scratch_layer(spark, "aligned-footprints")
        .replace(aligned)
        .withColumn("wkt", to_wkt())
        .drop("geom")
    )
