"""Queries for the indicators, scores and contents of administrative zones."""

from pyspark.sql import DataFrame, SparkSession

from fallreach.plans import debris, zone_contents, zone_scores, zones
from fallreach.plans.exposure import Exposure, floor_road_distance
from fallreach.session import run_concurrently
from fallreach.sources.layers import create_scratch_layer
from fallreach.sources.tables import Tables


def _build_report(tables: Tables) -> DataFrame:
    return zones.build_zone_report(tables.zones, Exposure.of(tables))


def zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store every zone with its density and exposure indicators and its score.

    One row per zone. Population density is computed at every admin level; the building, street and point
    indicators are computed only for neighbourhoods. `calc` is the two-factor score.
    """
    tables = Tables(spark, folder)
    exposure = Exposure.of(tables)
    report = zones.build_zone_report(tables.zones, exposure)
    stored, _ = run_concurrently(
        spark,
        lambda: create_scratch_layer(spark, "zone-report").replace(report),
        lambda: create_scratch_layer(spark, "road-profile").write(
            floor_road_distance(exposure.profile)
        ),
    )
    return stored.select(*zones.REPORT_COLUMNS)


def four_factor_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank the neighbourhoods using the four-factor and two-factor formulas.

    One row per neighbourhood. Comparing the two ranks shows where including population and built-up
    area changes the priority.
    """
    return zone_scores.rank_scores(_build_report(Tables(spark, folder)))


def preview_zone_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the four score inputs to help choose weights.

    Returns the five neighbourhoods with the lowest ids. Nulls are replaced with 0, as in the score.
    """
    return zones.preview_indicators(_build_report(Tables(spark, folder)))


def district_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the neighbourhood indicators up to districts.

    One row per district. A neighbourhood belongs to the district that contains its centroid. The score is
    a population-weighted mean, and `worst_fid` identifies the highest-scoring neighbourhood.
    """
    return zone_scores.district_rollup(_build_report(Tables(spark, folder)))


def zone_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """List the pairs of neighbourhoods that touch or overlap.

    Each pair appears once, with the lower id first. A single shared corner counts as touching.
    """
    return zone_scores.zone_neighbours(Tables(spark, folder).zones)


def zone_gaps(
    spark: SparkSession, folder: str, max_distance: float = 500.0
) -> DataFrame:
    """Compute the distance between nearby zones at the same admin level, from neighbourhoods to provinces.

    One row per pair with boundaries at most `max_distance` apart, lower id first; the distance is 0 if they intersect.
    These zones are close enough for mutual aid on foot. A gap of a few units usually indicates a shared boundary that
    was digitised twice.
    """
    return zone_scores.zone_gaps(Tables(spark, folder).zones, max_distance)


def zone_score_hot_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot spots and spatial outliers in the neighbourhood scores.

    One row per neighbourhood with geometry: its standardised score, its neighbours' mean, their product
    and a `pattern` such as `high_high` for a cluster or `high_low` for an outlier.
    """
    tables = Tables(spark, folder)
    inputs = run_concurrently(
        spark,
        lambda: _build_report(tables),
        lambda: zone_scores.zone_neighbours(tables.zones),
    )
    return zone_scores.score_hot_spots(*inputs)


def roads_in_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Join segments to the neighbourhoods they intersect, with the length inside each.

    One row per intersecting neighbourhood and segment. A section along the boundary counts as inside, and
    a segment that only touches at a point has length 0.
    """
    tables = Tables(spark, folder)
    return zone_contents.roads_in_zones(tables.zones, tables.roads)


def zone_building_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the building coverage of each neighbourhood.

    Footprints are clipped to the boundary, so unlike in the zone report, a building that spans two
    neighbourhoods is split between them rather than counted twice.
    """
    tables = Tables(spark, folder)
    return zone_contents.building_coverage(tables.zones, tables.buildings)


def building_residents(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each neighbourhood's population to its buildings in proportion to their volume.

    One row per neighbourhood and building whose centroid it contains. A building without a valid height
    counts as one storey. Use the estimates to plan routes and shelters.
    """
    tables = Tables(spark, folder)
    return zone_contents.estimate_building_residents(
        tables.zones, tables.buildings
    ).drop("x", "y")


def zone_safe_ground(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fraction of each neighbourhood that is outside every building's fall reach.

    One row per neighbourhood with positive area. Buildings outside the boundary are included. The
    estimate is accurate to about 0.01.
    """
    tables = Tables(spark, folder)
    return debris.safe_ground(tables.zones, tables.buildings)


def zone_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate building height percentiles for zones at every admin level.

    One row per zone that contains the centroid of a building with a valid height. The count is exact, and
    each percentile is an observed height rather than an interpolated value.
    """
    tables = Tables(spark, folder)
    return zone_contents.height_quantiles(tables.zones, tables.buildings)


def zone_distinct_exposed_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Store a cardinality sketch of each zone's exposed ways and return approximate distinct counts.

    One row per zone with unobstructed points, plus a total for all neighbourhoods. Sketches can be merged
    for any set of zones without double-counting ways that span several zones.
    """
    tables = Tables(spark, folder)
    sketches = zone_contents.exposed_way_summaries(
        tables.zones, Exposure.of(tables).unobstructed, tables.roads
    )
    return zone_contents.estimate_distinct_exposed_ways(
        create_scratch_layer(spark, "way-summaries").replace(sketches)
    )


def inspection_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible weighted sample of buildings per neighbourhood.

    Samples up to 20 buildings per neighbourhood without replacement, weighted by each building's total
    exposure.
    """
    tables = Tables(spark, folder)
    return zone_contents.sample_buildings_for_inspection(
        tables.zones, Exposure.of(tables).unobstructed
    )
