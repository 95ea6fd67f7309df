"""Street-level views of exposure, and variants of the analysis under other assumptions."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, try_divide

from fallreach.functions.geometry import EARTH_RADIUS
from fallreach.functions.values import (
    normalize_name,
    height_ratio,
    round_for_comparison,
    valid_height_or_null,
)
from fallreach.operators.ranking import scan_in_order, top_k
from fallreach.operators.shapes import distinct_geometries, with_length, with_outline_id
from fallreach.operators.skew import join_lookup
from fallreach.operators.spatial_join import prepare_right_side, intersecting_pairs
from fallreach.plans.exposure import (
    PAIR,
    StreetMatcher,
    exposure_ratio,
    road_points,
    road_profile,
)
from fallreach.plans.roads import MAIN_ROAD_CLASSES, filter_roads
from fallreach.plans.zones import DISTRICT, NEIGHBOURHOOD, build_zone_index
from fallreach.session import checkpoint, checkpoint_observed, run_concurrently

REACH_FACTORS = (0.5, 1.0, 1.5, 2.0)
ROAD_LIMITS = (1, 2, 3)


def reach_sensitivity(
    buildings: DataFrame,
    roads: DataFrame,
    factors: Sequence[float] = REACH_FACTORS,
    limits: Sequence[int] = ROAD_LIMITS,
) -> DataFrame:
    """Compute exposure totals per reach factor and road limit, searching the same streets once per factor."""
    scenario_keys = ["reach_factor", "road_limit"]
    exploded_factors = explode(lit([float(factor) for factor in factors]))
    exploded_limits = explode(lit(list(limits)))
    matcher = StreetMatcher(roads, max(limits))

    def match_points(factor: float) -> DataFrame:
        return matcher.points(buildings, f"{factor}D * height").withColumn(
            "reach_factor", lit(float(factor))
        )

    ranked = reduce(
        DataFrame.union,
        run_concurrently(
            roads.sparkSession, *(partial(match_points, factor) for factor in factors)
        ),
    )
    totals = (
        exposure_ratio(ranked)
        .withColumn("road_limit", exploded_limits)
        .filter("road_rank <= road_limit")
        .groupBy(scenario_keys)
        .agg(
            expr("count(*) AS points"),
            expr("count_if(road_rank = 1) AS building_count"),
            expr("count(DISTINCT road_id) AS road_count"),
            expr("sum(ratio) AS sum_height_width"),
        )
    )
    scenarios = buildings.sparkSession.range(0, 1, 1, 1).select(
        exploded_factors.alias("reach_factor")
    )
    return (
        scenarios.withColumn("road_limit", exploded_limits)
        .join(totals, scenario_keys, "left")
        .fillna(0)
    )


def ground_metre_road_profile(buildings: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the road profile with distances in ground metres, correcting for the Mercator scale factor."""
    scale_factor = f"cosh(centroid_y / {EARTH_RADIUS}D)"
    points = road_points(buildings, roads, reach=f"height * {scale_factor}")
    return road_profile(
        roads,
        points.withColumn(
            "distance_to_road", expr(f"distance_to_road / {scale_factor}")
        ),
    )


def shielding_by_height(lines: DataFrame, buildings: DataFrame) -> DataFrame:
    """Count the other buildings blocking each sight line and flag whether any is at least as tall as its source.

    Lines are tested against deduplicated outlines. Only the two tallest buildings per outline are
    needed: the second is used when the tallest is the line's source building.
    """
    outlines = prepare_right_side(
        distinct_geometries(buildings, expr("min(id) AS outline"))
    )
    building_heights = buildings.select(
        "id", valid_height_or_null().alias("height"), "geom"
    )
    building_heights = checkpoint(
        with_outline_id(
            building_heights, outlines.rows.withColumnRenamed("other_geom", "geom")
        )
    )
    tallest_two = (
        top_k(
            building_heights.filter("height IS NOT NULL"),
            ["outline"],
            [desc("height"), "id"],
            2,
        )
        .groupBy("outline")
        .agg(
            expr(
                "sort_array(collect_list(struct(-height AS depth, id, height))) AS top"
            )
        )
    )
    source_buildings = building_heights.selectExpr(
        "id AS building_id", "height AS own_height", "outline AS own_outline"
    )
    lines = checkpoint(lines.join(source_buildings, "building_id"))
    intersections = checkpoint(
        intersecting_pairs(lines, outlines).select(
            *PAIR, "own_outline", "outline", "copies"
        )
    )
    blockers = (
        join_lookup(intersections, tallest_two, ["outline"], "left")
        .groupBy(PAIR)
        .agg(
            expr("sum(copies - int(outline = own_outline)) AS blocker_count"),
            expr("min(get(top, int(top[0].id = building_id))) AS tallest"),
        )
    )
    return lines.join(blockers, PAIR, "left").selectExpr(
        *PAIR,
        "coalesce(blocker_count, 0) AS blocker_count",
        "tallest.id AS tallest_id",
        "tallest.height AS tallest_height",
        "coalesce(tallest.height >= own_height, false) AS shielded",
    )


def street_canyons(points: DataFrame) -> DataFrame:
    """Compute the height-to-width `aspect` of each segment that has road points on both sides."""

    def sum_side_means_sql(column: str) -> str:
        return f"avg({column}) FILTER (WHERE side > 0) + avg({column}) FILTER (WHERE side < 0)"

    road_stats = points.groupBy("road_id").agg(
        expr("count_if(side > 0) AS left_count"),
        expr("count_if(side < 0) AS right_count"),
        expr(f"({sum_side_means_sql('height')}) / 2 AS wall_height"),
        expr(f"{sum_side_means_sql('distance_to_road')} AS width"),
    )
    canyons = road_stats.filter("left_count > 0 AND right_count > 0")
    return canyons.withColumn("aspect", height_ratio("wall_height", "width"))


def street_exposure_by_name(zones: DataFrame, profile: DataFrame) -> DataFrame:
    """Aggregate eligible segments by district and street name, weighting exposure by length."""
    named_segments = with_length(filter_roads(profile)).select(
        normalize_name("name").alias("street"),
        "length",
        expr("coalesce(exposure, 0D) AS exposure"),
        "geom",
    )
    joined = build_zone_index(zones, DISTRICT).join(
        named_segments.filter("street != '' AND length > 0")
    )
    return joined.groupBy("fid", "street").agg(
        expr("count(*) AS segments"),
        expr("sum(length) AS total_length"),
        expr("sum(length * exposure) / sum(length) AS mean_exposure"),
        expr("max(exposure) AS max_exposure"),
    )


def worst_roads_per_neighbourhood(
    zones: DataFrame, profile: DataFrame, k: int = 5
) -> DataFrame:
    """Return the `k` most exposed segments that intersect each neighbourhood."""
    exposed = profile.filter("exposure IS NOT NULL").selectExpr(
        "id AS road_id", "name", "exposure", "geom"
    )
    joined = build_zone_index(zones, NEIGHBOURHOOD).join(exposed)
    most_exposed = top_k(
        joined,
        ["fid"],
        [round_for_comparison("exposure").desc(), "road_id"],
        k,
        "road_rank",
    )
    return most_exposed.select("fid", "road_rank", "road_id", "name", "exposure")


def retrofit_priorities(points: DataFrame, roads: DataFrame) -> DataFrame:
    """Rank buildings by their threat to main roads and add the cumulative share of total threat."""
    main_roads = roads.filter(col("highway").isin(*MAIN_ROAD_CLASSES)).selectExpr(
        "id AS road_id"
    )
    by_building = join_lookup(exposure_ratio(points), main_roads, ["road_id"]).groupBy(
        "building_id"
    )
    ranked = scan_in_order(
        by_building.agg(expr("sum(ratio) AS threat")),
        keys=[],
        order=[round_for_comparison("threat").desc(), "building_id"],
        running={"priority": lit(1), "so_far": col("threat")},
    )
    ranked, metrics = checkpoint_observed(ranked, total=F.max("so_far"))
    share = try_divide("so_far", lit(metrics["total"]))
    return ranked.select(
        "building_id", "priority", "threat", share.alias("cumulative_share")
    )
