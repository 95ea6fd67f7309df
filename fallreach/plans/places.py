"""Spatial analysis of places against zones, roads and buildings. All functions expect one current row per place."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, desc, expr, lit

from fallreach.functions import geometry as G
from fallreach.functions.values import normalize_name, valid_height_or_null
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.nearest import nearest_sites, with_nearest_line
from fallreach.operators.proximity import with_proximity_groups
from fallreach.operators.shapes import centroids
from fallreach.operators.skew import join_lookup, with_group_totals
from fallreach.operators.spatial_join import distance_join
from fallreach.plans.zones import DISTRICT, NEIGHBOURHOOD, PROVINCE, build_zone_index
from fallreach.session import checkpoint, checkpoint_observed, run_concurrently

PLACE_ID_COLUMN = "fsq_place_id"

# Category labels.
OPEN_SPACE_PREFIX = "Outdoors > "
HOSPITAL = "Health > Hospital"
FIRE_STATION = "Safety > Fire Station"


def project_places(places: DataFrame, *columns: str | Column) -> DataFrame:
    """Return each place's id, `columns` and EPSG:3857 coordinates `x`, `y`."""
    projected = places.withColumns(
        G.reproject_position("longitude", "latitude", G.WEB_MERCATOR)
    )
    return projected.select(PLACE_ID_COLUMN, *columns, "x", "y")


def open_places(places: DataFrame, label: str | None = None) -> DataFrame:
    """Return places that have not closed, optionally filtered to an exact category label."""
    places = places.filter("date_closed IS NULL")
    return (
        places.filter(array_contains("fsq_category_labels", label)) if label else places
    )


def open_spaces(places: DataFrame) -> DataFrame:
    """Return the projected coordinates of parks and other outdoor places where people could gather."""
    is_outdoors = expr(
        f"exists(fsq_category_labels, label -> startswith(label, '{OPEN_SPACE_PREFIX}'))"
    )
    return project_places(open_places(places).filter(is_outdoors))


def main_categories() -> Column:
    """Return an array of a place's distinct top-level categories, or `['unknown']` if it has none."""
    top_level = "transform(array_compact(fsq_category_labels), label -> substring_index(label, ' > ', 1))"
    return expr(
        f"coalesce(nullif(array_distinct({top_level}), array()), array('unknown'))"
    )


def places_in_zones(places: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each place's province, district and neighbourhood (lowest `fid` per level) and its `zone_count`."""
    index = build_zone_index(zones, None, "admin_level", srid=G.LON_LAT)
    locations = places.select(PLACE_ID_COLUMN, "longitude", "latitude")
    places, _ = run_concurrently(
        places.sparkSession, lambda: checkpoint(locations), index.prepare
    )
    levels = {
        "province": PROVINCE,
        "district": DISTRICT,
        "neighbourhood": NEIGHBOURHOOD,
    }
    place_zones = (
        index.locate(places, "longitude", "latitude")
        .groupBy(PLACE_ID_COLUMN)
        .agg(
            *(
                expr(f"min(if(admin_level = {level}, fid, null)) AS {name}_fid")
                for name, level in levels.items()
            ),
            expr("count(*) AS zone_count"),
        )
    )
    return (
        places.select(PLACE_ID_COLUMN)
        .join(place_zones, PLACE_ID_COLUMN, "left")
        .fillna({"zone_count": 0})
    )


def category_mix(places: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the count, share and location quotient of open places per neighbourhood and top-level category."""
    places = open_places(places).select(
        PLACE_ID_COLUMN, main_categories().alias("categories"), "longitude", "latitude"
    )
    place_zones = build_zone_index(zones, NEIGHBOURHOOD, srid=G.LON_LAT).locate(
        places, "longitude", "latitude"
    )
    counts, metrics = checkpoint_observed(
        place_zones.groupBy(PLACE_ID_COLUMN, "categories")
        .agg(expr("min(fid) AS fid"))
        .selectExpr("fid", "explode(categories) AS category")
        .groupBy("fid", "category")
        .agg(expr("count(*) AS place_count")),
        total=F.sum("place_count"),
    )
    overall_shares = counts.groupBy("category").agg(
        (F.sum("place_count") / lit(metrics["total"])).alias("overall")
    )
    with_zone_totals = with_group_totals(
        counts, ["fid"], expr("sum(place_count) AS in_zone")
    )
    return join_lookup(with_zone_totals, overall_shares, ["category"]).selectExpr(
        "fid",
        "category",
        "place_count",
        "place_count / in_zone AS share",
        "share / overall AS concentration",
    )


def snap_to_roads(
    places: DataFrame, roads: DataFrame, max_distance: float = 500.0
) -> DataFrame:
    """Return each place's nearest street within `max_distance` and the snapped point `x`, `y`."""
    streets = roads.filter("class = 'highway'").selectExpr("id AS road_id", "geom")
    snapped = with_nearest_line(
        project_places(places), streets, "road_id", max_distance
    )
    return snapped.selectExpr(
        PLACE_ID_COLUMN, "road_id", "snap_x AS x", "snap_y AS y", "distance"
    )


def within_fall_reach(places: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return each open place's containing building, with statistics on other buildings that could fall on it."""
    places = checkpoint(project_places(open_places(places)))
    locations = places.select("x", "y").distinct().withColumn("geom", G.point("x", "y"))
    distinct_buildings = buildings.groupBy(
        "geom", coalesce(valid_height_or_null(), lit(0.0)).alias("height")
    ).agg(expr("min(id) AS id"), expr("count(*) AS copies"))
    threat_stats = (
        distance_join(distinct_buildings, locations, "height")
        .groupBy("x", "y")
        .agg(
            expr("min(id) FILTER (WHERE distance = 0) AS host_id"),
            expr("sum(copies) FILTER (WHERE distance > 0) AS threat_count"),
            expr("max(height) FILTER (WHERE distance > 0) AS tallest_threat"),
            expr("min(distance) FILTER (WHERE distance > 0) AS nearest_threat"),
        )
    )
    return (
        join_lookup(places, threat_stats, ["x", "y"], "left")
        .drop("x", "y")
        .fillna({"threat_count": 0})
    )


def nearest_open_spaces(
    buildings: DataFrame, places: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` open spaces nearest to each building's centroid, with no distance limit."""
    building_centroids = centroids(buildings, expr("id AS building_id"))
    nearest = nearest_sites(
        building_centroids, "building_id", open_spaces(places), PLACE_ID_COLUMN, k
    )
    return nearest.select("building_id", "nearness", PLACE_ID_COLUMN, "distance")


def find_duplicate_places(places: DataFrame, radius: float = 50.0) -> DataFrame:
    """Group places with the same normalized name, using single-linkage clustering with threshold `radius`."""
    normalized = checkpoint(
        project_places(places, normalize_name("name").alias("name"))
    )
    venues = with_proximity_groups(
        normalized.filter("name != ''"),
        radius,
        F.min(PLACE_ID_COLUMN).alias("venue_id"),
        expr("count(*) AS venue_size"),
        keys=["name"],
    )
    unnamed = normalized.filter("name IS NULL OR name = ''").selectExpr(
        PLACE_ID_COLUMN, f"{PLACE_ID_COLUMN} AS venue_id", "1L"
    )
    return venues.select(PLACE_ID_COLUMN, "venue_id", "venue_size").union(unnamed)


def select_assembly_sites(
    buildings: DataFrame, places: DataFrame, max_sites: int = 10, radius: float = 300.0
) -> DataFrame:
    """Select open spaces by greedy maximum coverage of the buildings within `radius`.

    Selecting a site only reduces the marginal gain of candidates within twice the radius. Gains are
    therefore recomputed only when the next best candidate is that close to a site in the current batch.
    """
    by_location = open_spaces(places).groupBy(expr("x AS site_x"), expr("y AS site_y"))
    candidates = by_location.agg(F.min(PLACE_ID_COLUMN).alias(PLACE_ID_COLUMN))
    pairs = box_join(
        BoxJoinSide(
            centroids(buildings).groupBy("x", "y").count(),
            G.box_around("x", "y"),
            radius,
        ),
        BoxJoinSide(candidates, G.box_around("site_x", "site_y", radius), radius),
    )
    uncovered = checkpoint(
        pairs.filter(G.point_distance("x", "y", "site_x", "site_y") <= radius)
    )
    selected = []
    while len(selected) < max_sites:
        gains = uncovered.groupBy(PLACE_ID_COLUMN, "site_x", "site_y").agg(
            expr("sum(count) AS gain")
        )
        batch_coords = []
        for place_id, x, y, gain in gains.orderBy(desc("gain"), PLACE_ID_COLUMN).take(
            max_sites - len(selected)
        ):
            if any(
                math.dist((x, y), coord) <= 2 * radius + 1e-6 for coord in batch_coords
            ):
                break
            batch_coords.append((x, y))
            selected.append(
                (
                    len(selected) + 1,
                    place_id,
                    gain,
                    gain + (selected[-1][3] if selected else 0),
                )
            )
            uncovered = uncovered.filter(
                G.point_distance("x", "y", f"({x!r}D)", f"({y!r}D)") > radius
            )
        if not batch_coords:
            break
    schema = f"pick_no int, {PLACE_ID_COLUMN} string, newly_covered bigint, total_covered bigint"
    return buildings.sparkSession.createDataFrame(selected, schema)
