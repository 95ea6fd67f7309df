"""Per-zone statistics: roads, building coverage, residents, heights and exposed ways."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    least,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from fallreach.functions import relations
from fallreach.functions.spans import inside_length
from fallreach.functions.values import (
    is_positive_height,
    is_valid_height,
    valid_height_or_null,
)
from fallreach.operators.ranking import top_k
from fallreach.operators.shapes import centroids, with_struct_fields, with_length
from fallreach.operators.skew import join_lookup, with_group_totals
from fallreach.plans.exposure import PAIR, exposure_ratio
from fallreach.plans.zones import (
    NEIGHBOURHOOD,
    select_zones,
    with_zone_area,
    build_zone_index,
)
from fallreach.session import checkpoint

# Default height (one storey) for buildings without a usable height.
STOREY_HEIGHT = 3.0

# HyperLogLog sketches have 2**14 registers: at most 16 kB, with a standard error of 0.8%.
SKETCH_BITS = 14


def roads_in_zones(zones: DataFrame, roads: DataFrame) -> DataFrame:
    """Return one row per intersecting neighbourhood and segment, with the segment's `inside_length`."""
    roads_with_length = with_length(roads.selectExpr("id AS road_id", "geom"))
    pairs = build_zone_index(zones, NEIGHBOURHOOD).candidates(roads_with_length)
    overlap_fields = struct(
        relations.meets("geom", "zone_geom").alias("met"),
        least(inside_length("geom", "zone_geom"), "length").alias("inside_length"),
    )
    return (
        with_struct_fields(pairs, overlap_fields)
        .filter("met")
        .select("fid", "road_id", "length", "inside_length")
    )


def building_coverage(zones: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute each neighbourhood's built area and volume, clipping footprints to its boundary."""
    pairs = build_zone_index(zones, NEIGHBOURHOOD).candidates(
        buildings.select(valid_height_or_null().alias("height"), "geom")
    )
    built_totals = (
        pairs.withColumn("shared", relations.common_area("geom", "zone_geom"))
        .groupBy("fid")
        .agg(
            expr("sum(shared) AS built_area"),
            expr("sum(shared * height) AS built_volume"),
        )
    )
    zone_areas = with_zone_area(select_zones(zones, admin_level=NEIGHBOURHOOD)).select(
        "fid", "zone_area"
    )
    zone_totals = zone_areas.join(built_totals, "fid", "left").fillna(
        0.0, ["built_area", "built_volume"]
    )
    return zone_totals.withColumn("coverage", try_divide("built_area", "zone_area"))


def estimate_building_residents(zones: DataFrame, buildings: DataFrame) -> DataFrame:
    """Allocate each neighbourhood's population to the buildings whose centroids it contains, weighted by `volume`."""
    height = when(is_positive_height(), col("height")).otherwise(STOREY_HEIGHT)
    volumes = centroids(
        buildings, expr("id AS building_id"), (col("area") * height).alias("volume")
    )
    located = checkpoint(
        build_zone_index(zones, NEIGHBOURHOOD, "population").locate(volumes)
    )
    with_totals = with_group_totals(located, ["fid"], expr("sum(volume) AS total"))
    residents = "try_divide(population * volume, total) AS residents"
    return with_totals.selectExpr("fid", "building_id", "volume", residents, "x", "y")


def height_quantiles(zones: DataFrame, buildings: DataFrame) -> DataFrame:
    """Estimate height percentiles for zones at every level, using mergeable sketches with rank error 0.0005."""
    located = build_zone_index(zones, None).locate(
        centroids(buildings.filter(is_valid_height()), "height")
    )
    quantiles = located.groupBy("fid").agg(
        expr("count(*) AS building_count"),
        percentile_approx("height", [0.5, 0.9, 0.99], 2000).alias("at"),
    )
    return quantiles.selectExpr(
        "fid", "building_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def exposed_way_summaries(
    zones: DataFrame, points: DataFrame, roads: DataFrame
) -> DataFrame:
    """For each zone with road points, return their count and a HyperLogLog sketch of their way ids.

    `first_points` counts a point only in the zone with the lowest `fid` among those containing it
    at each level, so summing it over a level avoids double counting.
    """
    ways = roads.selectExpr("id AS road_id", "way_id")
    located = build_zone_index(zones, None, "admin_level").locate(
        join_lookup(points.select(*PAIR, "x", "y"), ways, ["road_id"])
    )
    zones_per_point = located.groupBy(*PAIR, "way_id", "admin_level").agg(
        expr("collect_list(fid) AS fids")
    )
    return (
        zones_per_point.selectExpr("*", "explode(fids) AS fid")
        .groupBy("fid", "admin_level")
        .agg(
            expr("count(*) AS point_count"),
            expr("count_if(fid = array_min(fids)) AS first_points"),
            hll_sketch_agg("way_id", SKETCH_BITS).alias("ways"),
        )
    )


def estimate_distinct_exposed_ways(summaries: DataFrame) -> DataFrame:
    """Estimate the number of distinct exposed ways per zone and across all neighbourhoods."""
    per_zone = summaries.selectExpr(
        "'zone' AS scope",
        "fid",
        "point_count",
        "hll_sketch_estimate(ways) AS way_estimate",
    )
    level_filter = f"FILTER (WHERE admin_level = {NEIGHBOURHOOD})"
    overall = summaries.groupBy(lit("all_neighbourhoods").alias("scope")).agg(
        expr(f"coalesce(sum(first_points) {level_filter}, 0) AS point_count"),
        expr(
            f"coalesce(hll_sketch_estimate(hll_union_agg(ways, true) {level_filter}), 0) AS way_estimate"
        ),
    )
    return per_zone.unionByName(overall, allowMissingColumns=True)


def sample_buildings_for_inspection(
    zones: DataFrame, points: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample buildings per neighbourhood without replacement, weighted by exposure.

    Each building gets an exponentially distributed key with its weight as the rate, and the smallest
    keys are selected (Efraimidis and Spirakis, 2006). Random values come from a seeded hash of the
    id, so the sample is independent of row order.
    """
    weights = (
        exposure_ratio(points)
        .groupBy("building_id", "centroid_x", "centroid_y")
        .agg(expr("sum(ratio) AS weight"))
        .filter("weight > 0")
    )
    located = build_zone_index(zones, NEIGHBOURHOOD).locate(
        weights, "centroid_x", "centroid_y"
    )
    candidates = checkpoint(
        located.groupBy("building_id", "weight").agg(expr("min(fid) AS fid"))
    )
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}L, building_id), 12) + 0.5D) / {2.0**52}D"
    )
    sampled = top_k(
        candidates,
        ["fid"],
        [expr(f"-ln({uniform}) / weight"), "building_id"],
        sample_size,
        "draw_no",
    )
    strata = candidates.groupBy("fid").agg(expr("count(*) AS stratum_size"))
    return sampled.join(strata, "fid").select(
        "fid", "draw_no", "stratum_size", "building_id", "weight"
    )
