"""Convert raw detected footprints into valid, non-overlapping polygons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fallreach.functions import geometry as G
from fallreach.functions.grid import z_order
from fallreach.functions.overlay import SNAP_SCALE, is_plainly_valid, polygon_difference
from fallreach.operators.ranking import latest_per_key
from fallreach.operators.shapes import (
    with_centroid,
    with_struct_fields,
    with_column_once,
)
from fallreach.operators.spatial_join import overlapping_pairs
from fallreach.operators.suppression import find_suppressed_ids
from fallreach.session import checkpoint

# Minimum area for a footprint to count as a building, in square map units.
MIN_AREA = 1.0

# Two footprints are duplicates if their intersection exceeds this fraction of the smaller one's area.
DUPLICATE_OVERLAP_THRESHOLD = 0.5


def _make_valid(footprints: DataFrame) -> DataFrame:
    """Snap and repair each footprint. Those that pass the quick validity check, even with holes, are not rebuilt."""
    snapped_geom = G.map_vertices(
        "geom", *(f"rint(v.{axis} * {SNAP_SCALE}) / {SNAP_SCALE}" for axis in "xy")
    )
    deduped_coords = f"transform(geom.coords, m -> transform(m, ring -> {G.dedup_consecutive_vertices('ring')}))"
    snapped = footprints.withColumn("geom", snapped_geom).withColumn(
        "geom", G.shape(G.POLYGON, G.WEB_MERCATOR, deduped_coords)
    )
    checked = checkpoint(
        with_column_once(snapped, "simple", is_plainly_valid("geom")).withColumn(
            "area_before", G.area()
        )
    )
    repaired = checked.filter("NOT simple").withColumn(
        "geom", polygon_difference("geom", "array()")
    )
    return checkpoint(
        with_centroid(checked.filter("simple").union(repaired)).drop("simple")
    )


def _deduplicate_footprints(valid_footprints: DataFrame) -> DataFrame:
    """Deduplicate by bounding box, centroid and size in whole map units, keeping the highest-confidence footprint.

    Grouping removes repeated detections up front, so they are never compared pairwise.
    """
    dedup_key = "array(xmin, ymin, xmax, ymax, centroid_x, centroid_y, sqrt(area))::array<bigint>"
    keyed = with_struct_fields(valid_footprints, G.bounds()).withColumn(
        "likeness", expr(dedup_key)
    )
    return latest_per_key(keyed, ["likeness"], ["trust"]).select(
        "id", "trust", "area", "geom"
    )


def _resolve_overlaps(valid_footprints: DataFrame) -> DataFrame:
    """Drop lower-confidence duplicates, then resolve the remaining overlaps by trimming the smaller footprint.

    A footprint is trimmed only by larger ones that are not duplicates of each other, so there are few to subtract.
    """
    deduped = checkpoint(_deduplicate_footprints(valid_footprints))
    others = deduped.selectExpr(
        "id AS other_id", "trust AS other_trust", "area", "geom"
    )
    overlaps = overlapping_pairs(deduped, others).filter(
        "(area, id) < (other_area AS area, other_id AS id)"
    )
    overlaps = checkpoint(overlaps.drop("geom"))
    pair_exprs = (
        "if(trust < other_trust, id, other_id) AS loser",
        "if(trust < other_trust, other_id, id) AS winner",
    )
    spatial_key = z_order(
        *(f"other_geom.coords[0][0][0].{axis}" for axis in "xy")
    ).alias("place")
    duplicate_ids = find_suppressed_ids(
        overlaps.filter(f"common_area > {DUPLICATE_OVERLAP_THRESHOLD} * area").select(
            *map(expr, pair_exprs), spatial_key
        )
    )
    clip_polygons = (
        overlaps.join(duplicate_ids.toDF("other_id"), "other_id", "anti")
        .groupBy("id")
        .agg(expr("collect_list(other_geom.coords) AS cutters"))
    )
    retained = checkpoint(
        deduped.join(duplicate_ids, "id", "anti").join(clip_polygons, "id", "left")
    )
    untrimmed = retained.filter("cutters IS NULL").selectExpr(
        "id", "geom", "false AS trimmed"
    )
    trimmed = retained.filter("cutters IS NOT NULL").select(
        "id", polygon_difference("geom", "cutters"), lit(True)
    )
    return untrimmed.union(trimmed)


def repair_footprints(footprints: DataFrame) -> DataFrame:
    """Repair EPSG:3857 footprints that have an `id` and a `confidence`, returning one row per input row.

    Rows in the cleaned layer have `status` `kept`, `untangled` or `trimmed`. Rows that are
    `collapsed`, or a `duplicate` of a retained detection, have null geometry.
    """
    scored = footprints.selectExpr(
        "id", "struct(confidence, -id AS age) AS trust", "geom"
    )
    valid_footprints = _make_valid(scored)
    cleaned = with_column_once(
        _resolve_overlaps(valid_footprints.filter(f"area >= {MIN_AREA}")),
        "area_after",
        G.area(),
    )
    status_expr = f"""CASE
        WHEN area IS NULL OR area < {MIN_AREA} THEN 'collapsed'
        WHEN area_after IS NULL THEN 'duplicate'
        WHEN trimmed THEN 'trimmed'
        WHEN abs(area - area_before) > 1e-6 THEN 'untangled'
        ELSE 'kept' END"""
    joined = valid_footprints.drop("geom").join(
        cleaned.filter(f"area_after >= {MIN_AREA}"), "id", "left"
    )
    return joined.selectExpr(
        "id", f"{status_expr} AS status", "area_before", "area_after", "geom"
    )
