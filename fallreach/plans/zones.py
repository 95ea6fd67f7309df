"""Neighbourhood indicators and scores.

A feature that intersects several zones counts fully in each. Densities are per square degree and
areas are in EPSG:3857 units, which overstate ground area away from the equator; the score weights
are tuned to those units.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_divide

from fallreach.functions import geometry as G
from fallreach.operators.shapes import centroids, with_column_once
from fallreach.operators.spatial_join import update_from
from fallreach.operators.zone_join import ZoneIndex
from fallreach.plans.exposure import Exposure, floor_road_distance
from fallreach.session import checkpoint, run_concurrently

# Values of `admin_level`.
PROVINCE, DISTRICT, NEIGHBOURHOOD = 4, 6, 10

# Score weights by indicator.
TWO_FACTOR = {"points_area": 1, "building_height_width": 1_000_000}
FOUR_FACTOR = {
    "population_area": 5,
    "points_area": 6,
    "building_height_width": 70_000,
    "building_area_area": 40_000,
}

REPORT_COLUMNS = (
    "fid",
    "admin_level",
    "pop_area",
    "population_area",
    "building_area_area",
    "building_height_width",
    "points_area",
    "area",
    "num_of_points",
    "num_buildings",
    "calc",
)


def select_zones(
    zones: DataFrame, name: str | None = None, admin_level: int | None = None
) -> DataFrame:
    """Filter zones by exact name, admin level, or both."""
    zones = zones if name is None else zones.filter(col("name") == name)
    return (
        zones
        if admin_level is None
        else zones.filter(col("admin_level") == admin_level)
    )


def build_zone_index(
    zones: DataFrame,
    admin_level: int | None,
    *columns: str | Column,
    srid: int = G.WEB_MERCATOR,
) -> ZoneIndex:
    """Index the zones at `admin_level` (all levels if None) for spatial joins that return `fid` and `columns`."""
    return ZoneIndex(
        select_zones(zones, admin_level=admin_level).select("fid", *columns, "geom"),
        srid,
    )


def with_zone_area(zones: DataFrame) -> DataFrame:
    """Add `zone_area` in EPSG:3857 units, leaving the geometries unchanged."""
    projected = zones.withColumn("_flat", G.projected("geom", G.WEB_MERCATOR))
    return with_column_once(projected, "zone_area", G.area("_flat")).drop("_flat")


def with_population_density(zones: DataFrame) -> DataFrame:
    """Add residents per square degree as both `pop_area` and `population_area`."""
    with_density = with_column_once(
        zones, "pop_area", try_divide("population", G.area())
    )
    return with_density.withColumn("population_area", col("pop_area"))


def with_zone_area_km2(zones: DataFrame) -> DataFrame:
    """Add `area` in millions of EPSG:3857 square units, for neighbourhoods only."""
    area = expr(f"if(admin_level = {NEIGHBOURHOOD}, zone_area / 1000 / 1000, null)")
    return with_zone_area(zones).withColumn("area", area).drop("zone_area")


def with_weighted_score(
    zones: DataFrame,
    weights: Mapping[str, float] = TWO_FACTOR,
    output_col: str = "calc",
) -> DataFrame:
    """Add the weighted sum of the indicators in `weights`, treating nulls as 0."""
    terms = (
        f"{float(weight)}D * coalesce({column}, 0D)"
        for column, weight in weights.items()
    )
    return zones.withColumn(output_col, expr(" + ".join(terms)))


def zone_area_ratio(index: ZoneIndex, buildings: DataFrame) -> DataFrame:
    """Divide the index's `zone_area` by the total unclipped area of the buildings that intersect the zone."""
    ratio = expr("try_divide(first(zone_area), sum(area)) AS building_area_area")
    return (
        index.join_values(buildings.select(G.area().alias("area"), "geom"), stored=True)
        .groupBy("fid")
        .agg(ratio)
    )


def zone_height_width(index: ZoneIndex, profile: DataFrame) -> DataFrame:
    """Compute the unweighted mean exposure of the profiled segments that intersect each zone."""
    exposed = floor_road_distance(
        profile.filter("avg_height IS NOT NULL AND avg_distance IS NOT NULL")
    )
    ratios = exposed.selectExpr("avg_height / avg_distance AS ratio", "geom")
    return (
        index.join_values(ratios, stored=True)
        .groupBy("fid")
        .agg(expr("avg(ratio) AS building_height_width"))
    )


def zone_point_density(index: ZoneIndex, points: DataFrame) -> DataFrame:
    """Divide each zone's road point count by the index's `square_degrees`."""
    density = expr("try_divide(count(*), first(square_degrees)) AS points_area")
    return index.locate(points.select("x", "y")).groupBy("fid").agg(density)


def zone_point_count(lonlat_index: ZoneIndex, points: DataFrame) -> DataFrame:
    """Count the road points in each zone, testing containment in longitude and latitude."""
    lonlat = points.select("x", "y").withColumns(
        G.reproject_position("x", "y", G.LON_LAT)
    )
    return (
        lonlat_index.locate(lonlat)
        .groupBy("fid")
        .agg(expr("count(*) AS num_of_points"))
    )


def zone_building_count(index: ZoneIndex, buildings: DataFrame) -> DataFrame:
    """Count the buildings whose centroid is in each zone."""
    return (
        index.locate(checkpoint(centroids(buildings)))
        .groupBy("fid")
        .agg(expr("count(*) AS num_buildings"))
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


class IndicatorCalculator:
    """Compute the indicators that need a spatial join, running them concurrently on shared indexes.

    The layers are read more than once, so they should be scans or checkpoints.
    """

    def __init__(self, zones: DataFrame):
        self._zones = zones
        zones_with_area = with_zone_area(select_zones(zones, admin_level=NEIGHBOURHOOD))
        self._index = build_zone_index(
            zones_with_area, None, "zone_area", G.area().alias("square_degrees")
        )
        self._lonlat_index = build_zone_index(zones, NEIGHBOURHOOD, srid=G.LON_LAT)

    def of_buildings(self, buildings: DataFrame) -> DataFrame:
        run_concurrently(
            buildings.sparkSession, self._index.prepare, self._lonlat_index.prepare
        )
        return _union_by_name(
            zone_area_ratio(self._index, buildings),
            zone_building_count(self._index, buildings),
        )

    def of_streets(self, profile: DataFrame) -> DataFrame:
        return zone_height_width(self._index, profile)

    def of_points(self, points: DataFrame) -> DataFrame:
        return _union_by_name(
            zone_point_density(self._index, points),
            zone_point_count(self._lonlat_index, points),
        )

    def report(
        self, weights: Mapping[str, float], *steps: Callable[[], DataFrame]
    ) -> DataFrame:
        unioned = _union_by_name(*run_concurrently(self._zones.sparkSession, *steps))
        indicators = unioned.groupBy("fid").agg(
            *(F.max(name).alias(name) for name in unioned.columns[1:])
        )
        report = update_from(
            with_zone_area_km2(with_population_density(self._zones)),
            indicators,
            "fid",
            reset=True,
        )
        default_count = expr(f"if(admin_level = {NEIGHBOURHOOD}, 0L, null)")
        filled_cols = {
            "points_area": coalesce("points_area", try_divide(default_count, G.area())),
            "num_of_points": coalesce("num_of_points", default_count),
            "num_buildings": coalesce("num_buildings", default_count),
        }
        return with_weighted_score(report.withColumns(filled_cols), weights)


def zone_report(
    zones: DataFrame,
    buildings: DataFrame,
    profile: DataFrame,
    points: DataFrame,
    weights: Mapping[str, float] = TWO_FACTOR,
) -> DataFrame:
    """Return every EPSG:4326 zone with the `REPORT_COLUMNS`; most are null unless the zone is a neighbourhood.

    `profile` holds per-segment averages over all road points; `points` holds only unshielded points.
    """
    calculator = IndicatorCalculator(zones)
    return calculator.report(
        weights,
        lambda: calculator.of_buildings(buildings),
        lambda: calculator.of_streets(profile),
        lambda: calculator.of_points(points),
    )


def build_zone_report(
    zones: DataFrame, exposure: Exposure, weights: Mapping[str, float] = TWO_FACTOR
) -> DataFrame:
    """Build the `zone_report` for `exposure`, running its stages concurrently with the building aggregations."""
    calculator = IndicatorCalculator(zones)
    profile_cols = ("avg_height", "avg_distance", "geom")
    return calculator.report(
        weights,
        lambda: checkpoint(calculator.of_buildings(exposure.buildings)),
        lambda: checkpoint(
            calculator.of_streets(checkpoint(exposure.profile.select(*profile_cols)))
        ),
        lambda: checkpoint(calculator.of_points(exposure.unobstructed)),
    )


def preview_indicators(report: DataFrame, n: int = 5) -> DataFrame:
    """Return the four score inputs of the `n` neighbourhoods with the lowest `fid`, replacing nulls with 0."""
    indicator_exprs = (f"coalesce({name}, 0D) AS {name}" for name in FOUR_FACTOR)
    preview = select_zones(report, admin_level=NEIGHBOURHOOD).orderBy("fid").limit(n)
    return preview.selectExpr("fid", "name", *indicator_exprs)
