"""Match mapped buildings against a second footprint source, and align the two.

Footprints are keyed by `ogc_fid` and may be in either coordinate system.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from fallreach.functions import geometry as G
from fallreach.functions.values import is_valid_height, round_for_comparison
from fallreach.operators.ranking import exact_medians, top_k
from fallreach.operators.shapes import (
    distinct_geometries,
    reproject,
    with_centroid,
    with_outline_id,
)
from fallreach.operators.skew import join_lookup
from fallreach.operators.spatial_join import overlapping_pairs, spatial_join
from fallreach.session import checkpoint

MIN_IOU = 0.3
HEIGHT_TOLERANCE = 6.0

# The displacement between the sources is estimated per grid cell of this size, from the matches in
# the cell's 3x3 neighbourhood, provided there are at least MIN_ANCHORS of them.
ALIGNMENT_CELL = 128.0
MIN_ANCHORS = 8


def building_footprint_pairs(buildings: DataFrame, footprints: DataFrame) -> DataFrame:
    """Left join buildings to the footprints they intersect; unmatched buildings get null footprint columns."""
    left = buildings.selectExpr(
        "id AS building_id", "height AS building_height", "geom"
    )
    right = reproject(
        footprints.withColumnRenamed("height", "footprint_height"), G.WEB_MERCATOR
    )
    pairs = spatial_join(left, right, "left", "building_id")
    return pairs.select("building_id", "ogc_fid", "building_height", "footprint_height")


def best_matches(
    buildings: DataFrame, footprints: DataFrame, least_iou: float = MIN_IOU
) -> DataFrame:
    """Return each building's best footprint by intersection over union, breaking ties by lowest `ogc_fid`.

    Each match includes `iou`, both heights, the ratio of the two areas and the offset `dx`, `dy`
    from the footprint centroid `x`, `y` to the building centroid.
    """
    min_fid_aggs = expr("min(ogc_fid) AS ogc_fid"), expr(
        "min_by(height, ogc_fid) AS footprint_height"
    )
    outlines = with_centroid(
        reproject(distinct_geometries(footprints, *min_fid_aggs), G.WEB_MERCATOR)
    )
    right = outlines.withColumnsRenamed({"centroid_x": "x", "centroid_y": "y"})
    left = with_centroid(
        buildings.selectExpr("id AS building_id", "height AS building_height", "geom")
    )
    pairs = overlapping_pairs(left, right).selectExpr(
        "building_id",
        "ogc_fid",
        "least(common_area / (area + other_area - common_area), 1D) AS iou",
        "building_height",
        "footprint_height",
        "other_area / area AS area_ratio",
        "centroid_x - x AS dx",
        "centroid_y - y AS dy",
        "x",
        "y",
    )
    candidates = pairs.filter(round_for_comparison("iou") >= least_iou)
    return top_k(
        candidates, ["building_id"], [round_for_comparison("iou").desc(), "ogc_fid"], 1
    ).drop("rank")


def height_conflicts(
    buildings: DataFrame, footprints: DataFrame, tolerance: float = HEIGHT_TOLERANCE
) -> DataFrame:
    """Return buildings whose height differs from the median of intersecting footprints by more than `tolerance`."""
    buildings = buildings.filter(is_valid_height()).select("id", "height", "geom")
    outlines = checkpoint(distinct_geometries(buildings, expr("min(id) AS outline")))
    estimates = footprints.filter(is_valid_height()).groupBy("geom", "height").count()
    pairs = spatial_join(outlines, reproject(estimates, G.WEB_MERCATOR))
    medians = exact_medians(pairs, ["outline"], "height", "count")
    with_medians = join_lookup(
        with_outline_id(buildings, outlines), medians, ["outline"]
    )
    return with_medians.filter(
        round_for_comparison(expr("abs(height - median)")) > tolerance
    ).selectExpr(
        "id AS building_id",
        "count AS footprint_count",
        "height",
        "median AS median_height",
    )


def _with_alignment_cell(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"floor({x_col} / {ALIGNMENT_CELL}D) AS i",
        f"floor({y_col} / {ALIGNMENT_CELL}D) AS j",
    )


def displacement_field(matches: DataFrame) -> DataFrame:
    """Estimate the median footprint-to-building offset `shift_x`, `shift_y` for each grid cell `i`, `j`.

    Only matches of similar area count as `anchors`, since splitting or merging outlines moves their
    centroids. A median within two standard errors of zero is treated as noise and gives no shift.
    """
    anchors = _with_alignment_cell(
        matches.filter("area_ratio BETWEEN 0.75 AND 1.33"), "x", "y"
    )
    quartiles = (
        anchors.selectExpr("explode(sequence(i - 1, i + 1)) AS i", "j", "dx", "dy")
        .selectExpr("i", "explode(sequence(j - 1, j + 1)) AS j", "dx", "dy")
        .groupBy("i", "j")
        .agg(
            expr("count(*) AS anchors"),
            *(
                percentile_approx(offset_col, [0.25, 0.5, 0.75]).alias(offset_col)
                for offset_col in ("dx", "dy")
            ),
        )
    )
    standard_error = "0.93 * hypot(dx[2] - dx[0], dy[2] - dy[0]) / sqrt(anchors)"
    is_significant = (
        f"anchors >= {MIN_ANCHORS} AND hypot(dx[1], dy[1]) > 2 * {standard_error}"
    )
    shifts = (f"if({is_significant}, d{axis}[1], 0D) AS shift_{axis}" for axis in "xy")
    return quartiles.selectExpr("i", "j", "anchors", *shifts)


def align_footprints(buildings: DataFrame, footprints: DataFrame) -> DataFrame:
    """Reproject footprints to EPSG:3857 and translate each by the local displacement between the two sources."""
    projected = checkpoint(with_centroid(reproject(footprints, G.WEB_MERCATOR)))
    shifts = displacement_field(best_matches(buildings, projected, least_iou=0.1))
    with_shifts = join_lookup(
        _with_alignment_cell(projected, "centroid_x", "centroid_y"),
        shifts,
        ["i", "j"],
        "left",
    )
    shift_cols = ["anchors", "shift_x", "shift_y"]
    aligned = with_shifts.fillna(0, shift_cols).withColumn(
        "geom", G.map_vertices("geom", "v.x + shift_x", "v.y + shift_y")
    )
    return aligned.select(*footprints.columns, *shift_cols)
