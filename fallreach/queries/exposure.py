"""Queries for road points, sight lines and street-level exposure."""

from pyspark.sql import DataFrame, SparkSession

from fallreach.functions import geometry as G
from fallreach.operators.ids import assign_ids
from fallreach.plans import debris, exposure, streets
from fallreach.plans.exposure import PAIR, Exposure
from fallreach.plans.roads import VEHICLE_EXCLUDED_CLASSES
from fallreach.session import run_concurrently
from fallreach.sources.layers import Layer, create_scratch_layer
from fallreach.sources.tables import Tables

_POINT_COLUMNS = ("x", "y", "height", "distance_to_road")


def _points(tables: Tables) -> DataFrame:
    return exposure.road_points(tables.buildings, tables.roads)


def roads_within_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Join each building to every road or railway within a distance equal to its height.

    Segments are not filtered or ranked. `distance` is measured from the footprint and
    `centroid_distance` from its centroid.
    """
    tables = Tables(spark, folder)
    pairs = exposure.roads_within_reach(tables.buildings, tables.roads)
    return pairs.selectExpr(*PAIR, "distance_to_road AS distance", "centroid_distance")


def road_points(spark: SparkSession, folder: str) -> DataFrame:
    """Store a point on each of the two nearest streets within a building's fall reach.

    One row per building and street, at the street's closest point to the centroid. `distance_to_road` is
    the setback of the footprint. All other exposure metrics are derived from these points.
    """
    points = _points(Tables(spark, folder))
    return (
        create_scratch_layer(spark, "road-points")
        .replace(points)
        .select(*PAIR, *_POINT_COLUMNS)
    )


def connector_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sight line from each road point to its building, with a generated `line_id`.

    One row per road point. The line ends at the building's centroid and represents the debris path.
    """
    lines = assign_ids(
        exposure.connector_lines(_points(Tables(spark, folder))), "line_id"
    )
    stored = create_scratch_layer(spark, "connector-lines").replace(lines)
    return stored.select(
        *PAIR, "line_id", *G.line_endpoints(), G.length().alias("length")
    )


def road_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Store every segment with the mean height and setback of the buildings that could reach it.

    One row per segment, with nulls where no building reaches it. `exposure` is mean height divided by
    mean setback, with the divisor clamped to a minimum of 3. Shielded buildings are included.
    """
    tables = Tables(spark, folder)
    profile = exposure.road_profile(tables.roads, _points(tables))
    return exposure.profile_values(
        create_scratch_layer(spark, "road-profile").replace(profile)
    )


def blocked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sight lines that intersect more than one building.

    `building_count` counts every intersecting building regardless of height, normally including the
    line's own building.
    """
    analysis = Exposure.of(Tables(spark, folder))
    blocked = exposure.blocked_lines(analysis.lines, analysis.obstacles)
    return (
        create_scratch_layer(spark, "blocked-lines")
        .replace(blocked)
        .select(*PAIR, "building_count", *G.line_endpoints()[:2])
    )


def _pruned_layers(tables: Tables) -> tuple[Layer, Layer]:
    spark = tables.spark
    analysis = Exposure.of(tables)
    points_layer = create_scratch_layer(spark, "road-points")
    lines_layer = create_scratch_layer(spark, "connector-lines")
    sight_lines = analysis.lines
    run_concurrently(
        spark,
        lambda: points_layer.write(analysis.points),
        lambda: lines_layer.write(sight_lines),
    )
    exposure.remove_shielded(points_layer, lines_layer, analysis.obstacles)
    return points_layer, lines_layer


def unobstructed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Store the road points and sight lines, delete the shielded ones and return the remaining points.

    A point is deleted if any blocked line starts at its exact coordinates. Zone counts and hexagons use
    the remaining points.
    """
    points_layer, _ = _pruned_layers(Tables(spark, folder))
    return points_layer.read().select(*PAIR, *_POINT_COLUMNS)


def unobstructed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the road points and sight lines, delete the shielded ones and return the remaining lines.

    Only blocked lines are deleted, so an unobstructed line is kept even if its point was deleted because
    a blocked line starts at the same coordinates.
    """
    _, lines_layer = _pruned_layers(Tables(spark, folder))
    return lines_layer.read().select(*PAIR, *G.line_endpoints())


def vehicle_road_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the points on vehicle roads whose own sight line is unobstructed.

    Footways, cycleways, pedestrian streets and steps are excluded before the two nearest roads are
    selected. Use it to assess access for rescue vehicles.
    """
    tables = Tables(spark, folder)
    analysis = Exposure(
        tables.buildings, tables.roads, VEHICLE_EXCLUDED_CLASSES, match="key"
    )
    return analysis.unobstructed.select(*PAIR, "road_rank", *_POINT_COLUMNS)


def shielding_by_height(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each road point's sight line is blocked by a building at least as tall as its own.

    One row per road point, with the count and maximum height of the other buildings on the line.
    Unlike the standard rule, a shorter building cannot shield the road from a taller one.
    """
    tables = Tables(spark, folder)
    return streets.shielding_by_height(
        exposure.connector_lines(_points(tables)), tables.buildings
    )


def reach_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of the totals to the assumed reach and the number of roads per building.

    Returns twelve rows: reaches of 0.5 to 2 times the height, each with one to three roads. Shielding is
    ignored.
    """
    tables = Tables(spark, folder)
    return streets.reach_sensitivity(tables.buildings, tables.roads)


def ground_metre_road_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the road profile with distances in ground metres.

    Map units are shorter than metres away from the equator, so the standard profile underestimates
    building reach. This profile is comparable across latitudes.
    """
    tables = Tables(spark, folder)
    return exposure.profile_values(
        streets.ground_metre_road_profile(tables.buildings, tables.roads)
    )


def street_canyons(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the height-to-width ratio of streets with buildings on both sides.

    One row per segment with unobstructed points on both its left and right. These streets can be blocked
    by debris from both sides at once.
    """
    return streets.street_canyons(Exposure.of(Tables(spark, folder)).unobstructed)


def street_exposure_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate length-weighted segment exposure by district and street name.

    Names are compared ignoring case and surrounding whitespace. A segment's full length counts in each
    district it intersects. Street names are easier for users to recognise than segments.
    """
    tables = Tables(spark, folder)
    return streets.street_exposure_by_name(tables.zones, Exposure.of(tables).profile)


def worst_roads_per_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """List each neighbourhood's five most exposed segments.

    Ranks start at 1, with ties broken by lowest segment id. A segment on a boundary can appear twice.
    """
    tables = Tables(spark, folder)
    return streets.worst_roads_per_neighbourhood(
        tables.zones, Exposure.of(tables).profile
    )


def retrofit_priority_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank buildings for retrofitting by their threat to main roads.

    `threat` sums a building's exposure on trunk, primary and secondary roads. `cumulative_share` is the
    fraction of total threat removed by retrofitting that building and all those ranked above it.
    """
    tables = Tables(spark, folder)
    return streets.retrofit_priorities(Exposure.of(tables).unobstructed, tables.roads)


def road_length_in_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length of each street that is within fall reach of any building.

    One row per eligible segment of positive length. Shielded buildings are included, and a section
    within reach of several buildings is counted once.
    """
    tables = Tables(spark, folder)
    return debris.road_length_in_reach(tables.buildings, tables.roads)
