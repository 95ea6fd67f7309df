"""Core exposure analysis: find the roads each building could fall on and check for obstructions.

Layers are reprojected to EPSG:3857 if needed, and heights are compared with its units without scale correction.
"""

import logging
import math
from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, struct

from fallreach.functions import geometry as G
from fallreach.functions import relations
from fallreach.functions.values import (
    DISTANCE_FLOOR,
    clamp_distance,
    height_ratio,
    is_valid_height,
)
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.coordinate_systems import ensure_crs
from fallreach.operators.pairing import UdfCall, PairSpec
from fallreach.operators.ranking import top_k
from fallreach.operators.shapes import (
    top_k_per_geometry,
    with_centroid,
    with_declared_crs,
    with_start_xy,
)
from fallreach.operators.skew import join_lookup
from fallreach.operators.spatial_join import (
    JoinSide,
    prepare_line_chunks,
    keys_with_min_intersections,
    stored_intersecting_attributes,
    obstacles,
    update_from,
)
from fallreach.plans.roads import LITERAL_EXCLUDED_CLASSES, filter_roads
from fallreach.session import (
    Once,
    checkpoint,
    checkpoint_and_count,
    checkpoint_observed,
    run_concurrently,
)
from fallreach.sources.layers import Layer
from fallreach.sources.tables import Tables

log = logging.getLogger(__name__)

PAIR = ["building_id", "road_id"]
ROADS_PER_BUILDING = 2

# Radius around a building's centroid for each successive pass of the nearest-road search.
SEARCH_RADII = (192.0, 2048.0, 32768.0, math.inf)

_BUILDING_COLUMNS = ("building_id", "height", "centroid_x", "centroid_y")


def _build_search_boxes(
    buildings: DataFrame, reach: str, search_radius: float
) -> BoxJoinSide:
    """Build a box of radius `search` around the centroid of each building with a valid height.

    The footprint lies within `extent` of the centroid, so a road within reach is at most reach + extent
    from the centroid. If that exceeds `search_radius`, the search is `narrowed` to the roads within
    that radius, plus enough margin to include the part of each road nearest the footprint.
    """
    valid_buildings = buildings.filter(is_valid_height()).selectExpr(
        "id AS building_id", "height", "geom"
    )
    extent = """1e-6 + hypot(
        greatest(box.xmax - centroid_x, centroid_x - box.xmin),
        greatest(box.ymax - centroid_y, centroid_y - box.ymin))"""
    full_radius = f"{reach} + extent"
    capped_radius = f"double('{search_radius}') + 2 * extent"
    search_areas = (
        with_centroid(ensure_crs(valid_buildings, G.WEB_MERCATOR))
        .withColumn("box", G.bounds())
        .selectExpr("*", f"{extent} AS extent")
        .selectExpr(
            *_BUILDING_COLUMNS,
            "geom",
            f"least({full_radius}, {capped_radius}) AS search",
            f"{full_radius} > {capped_radius} AS narrowed",
        )
    )
    return BoxJoinSide(search_areas, G.box_around("centroid_x", "centroid_y", "search"))


def _match_buildings_to_roads(
    search_boxes: BoxJoinSide, road_chunks: BoxJoinSide, reach: str
) -> DataFrame:
    measures = {
        "gap": UdfCall(relations.distance, ["geom", "other_geom"]),
        "snap": UdfCall(
            relations.closest_point, ["other_geom", "centroid_x", "centroid_y"]
        ),
    }
    pair_spec = PairSpec(
        [*_BUILDING_COLUMNS, "search", "narrowed", "road_id", "stretch_no"],
        measures=measures,
    )
    nearest = "struct(snap.distance AS centroid_distance, stretch_no, snap.x, snap.y, snap.side)"
    return (
        box_join(search_boxes, road_chunks, pair_spec)
        .filter("snap.distance <= search")
        .groupBy(*_BUILDING_COLUMNS, "narrowed", "road_id")
        .agg(expr("min(gap) AS distance_to_road"), expr(f"min({nearest}) AS nearest"))
        .filter(f"distance_to_road <= {reach}")
        .selectExpr("*", "nearest.*")
        .drop("nearest", "stretch_no")
    )


def roads_within_reach(
    buildings: DataFrame, roads: DataFrame, reach: str = "height"
) -> DataFrame:
    """Return one row per building-road pair at most `reach` apart.

    `reach` is a SQL expression over `height`, `centroid_x` and `centroid_y`; buildings without a
    valid height are excluded. Besides those three columns, the result has `distance_to_road` from the
    footprint, and the road's point `x`, `y` nearest the centroid with its `centroid_distance` and
    the `side` of the road that the centroid is on.
    """
    road_chunks = prepare_line_chunks(roads.selectExpr("id AS road_id", "geom"))
    return _match_buildings_to_roads(
        _build_search_boxes(buildings, reach, math.inf), road_chunks, reach
    ).drop("narrowed")


def nearest_k(pairs: DataFrame, k: int = ROADS_PER_BUILDING) -> DataFrame:
    """Keep the `k` roads nearest each building's centroid and add `road_rank`, breaking ties by lowest road id."""
    return top_k(
        pairs, ["building_id"], ["centroid_distance", "road_id"], k, "road_rank"
    )


class StreetMatcher:
    """Matches building layers to the eligible streets, which are prepared once and reused."""

    def __init__(
        self,
        roads: DataFrame,
        k: int = ROADS_PER_BUILDING,
        excluded: Sequence[str] = LITERAL_EXCLUDED_CLASSES,
    ):
        streets = filter_roads(roads, excluded).selectExpr("id AS road_id", "geom")
        self._k = k
        self._stretches = prepare_line_chunks(top_k_per_geometry(streets, "road_id", k))

    def points(self, buildings: DataFrame, reach: str = "height") -> DataFrame:
        """Return the `nearest_k` of each building's `roads_within_reach`, checkpointed.

        An outlier height would join a building to every road in a region only to keep two. To avoid that,
        the search radius expands iteratively, retrying only the buildings with fewer than `k` matches.
        """
        resolved_matches = []
        for search_radius in SEARCH_RADII:
            search_boxes = _build_search_boxes(buildings, reach, search_radius)
            pairs = _match_buildings_to_roads(search_boxes, self._stretches, reach)
            nearest = nearest_k(
                pairs.filter(
                    ~col("narrowed") | (col("centroid_distance") <= search_radius)
                ),
                self._k,
            )
            has_k_matches = expr(f"narrowed AND road_rank = {self._k}")
            narrowed = search_boxes.rows.filter("narrowed")
            (matches, metrics), narrowed_count = run_concurrently(
                buildings.sparkSession,
                partial(
                    checkpoint_observed, nearest, satisfied=count_if(has_k_matches)
                ),
                narrowed.count,
            )
            if metrics["satisfied"] == narrowed_count:
                break
            unresolved = narrowed.join(
                matches.filter(has_k_matches), "building_id", "anti"
            )
            buildings = checkpoint(
                unresolved.selectExpr("building_id AS id", "height", "geom")
            )
            resolved_matches.append(
                matches.join(
                    buildings.selectExpr("id AS building_id"), "building_id", "anti"
                )
            )
        return reduce(DataFrame.unionByName, resolved_matches, matches).drop("narrowed")


def road_points(
    buildings: DataFrame,
    roads: DataFrame,
    k: int = ROADS_PER_BUILDING,
    excluded: Sequence[str] = LITERAL_EXCLUDED_CLASSES,
    reach: str = "height",
) -> DataFrame:
    """Return a point on each of the `k` nearest streets that a building could reach if it fell."""
    return (
        StreetMatcher(roads, k, excluded)
        .points(buildings, reach)
        .withColumn("geom", G.point("x", "y"))
    )


def exposure_ratio(points: DataFrame, floor: float = DISTANCE_FLOOR) -> DataFrame:
    """Add each road point's `ratio` of height to distance, with the distance clamped to at least `floor`."""
    return points.withColumn("ratio", height_ratio(floor=floor))


def road_averages(points: DataFrame) -> DataFrame:
    """Aggregate points by road `id` into `point_count`, `avg_height` and `avg_distance`."""
    return points.groupBy(expr("road_id AS id")).agg(
        expr("count(*) AS point_count"),
        expr("avg(height) AS avg_height"),
        expr("avg(distance_to_road) AS avg_distance"),
    )


def road_profile(roads: DataFrame, points: DataFrame) -> DataFrame:
    """Add each segment's road point averages and their ratio, `exposure`.

    Values from an earlier run are dropped. The distance floor applies to the mean distance, only in the ratio.
    """
    profiled = update_from(roads, road_averages(points), "id", reset=True)
    return profiled.fillna({"point_count": 0}).withColumn(
        "exposure", height_ratio("avg_height", "avg_distance")
    )


def profile_values(profile: DataFrame) -> DataFrame:
    """Select `road_id` and the four computed columns from a road profile."""
    return profile.selectExpr(
        "id AS road_id", "point_count", "avg_height", "avg_distance", "exposure"
    )


def floor_road_distance(roads: DataFrame, floor: float = DISTANCE_FLOOR) -> DataFrame:
    """Clamp `avg_distance` to at least `floor`, preserving nulls."""
    return roads.withColumn("avg_distance", clamp_distance("avg_distance", floor))


def connector_lines(points: DataFrame) -> DataFrame:
    """Build the sight line from each road point to its building's centroid."""
    lines = points.select(
        *PAIR, G.segment("x", "y", "centroid_x", "centroid_y").alias("geom")
    )
    return with_declared_crs(lines, G.WEB_MERCATOR)


def blocked_lines(lines: DataFrame, buildings: DataFrame | JoinSide) -> DataFrame:
    """Return the sight lines that intersect more than one building of any height, with `building_count`.

    `lines` is read more than once. Only their ids and four coordinates are shuffled.
    """
    with_endpoints = lines.select("*", *G.line_endpoints())
    intersections = stored_intersecting_attributes(with_endpoints, obstacles(buildings))
    counts = intersections.groupBy(with_endpoints.drop("geom").columns).agg(
        expr("sum(copies) AS building_count")
    )
    blocked = counts.filter("building_count > 1").withColumn(
        "geom", G.segment("start_x", "start_y", "end_x", "end_y")
    )
    return blocked.select(*lines.columns, "building_count")


def shielded_lines(lines: DataFrame, buildings: DataFrame | JoinSide) -> DataFrame:
    """Return `blocked_lines` without the count, so a line is tested against only a few of many overlapping footprints."""
    keyed_lines = lines.select(
        struct(*lines.drop("geom").columns, *G.line_endpoints()).alias("line"), "geom"
    )
    blocked = keys_with_min_intersections(
        keyed_lines, obstacles(buildings), "line", 2
    ).select("line.*")
    return blocked.withColumn(
        "geom", G.segment("start_x", "start_y", "end_x", "end_y")
    ).select(lines.columns)


def prune_lines(lines: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return the sight lines that are not blocked."""
    return lines.join(blocked.select(PAIR), PAIR, "anti")


def prune_points(
    points: DataFrame, blocked: DataFrame, match: str = "coordinates"
) -> DataFrame:
    """Return the road points that are not shielded.

    Matching by `coordinates` drops a point if any blocked line starts at exactly its position.
    Matching by `key` drops it only if its own line is blocked.
    """
    if match not in ("coordinates", "key"):
        raise ValueError(f"match must be 'coordinates' or 'key', not {match!r}")
    if match == "key":
        return points.join(blocked.select(PAIR), PAIR, "anti")
    start_points = with_start_xy(blocked).select("x", "y").distinct()
    return join_lookup(points, start_points, ["x", "y"], "anti").select(points.columns)


def unobstructed_points(
    points: DataFrame, buildings: DataFrame | JoinSide, match: str = "coordinates"
) -> DataFrame:
    """Return the road points that are not shielded by another building. `points` is read twice."""
    return prune_points(
        points, shielded_lines(connector_lines(points), buildings), match
    )


def remove_shielded(
    points: Layer, lines: Layer, buildings: DataFrame | JoinSide
) -> int:
    """Delete blocked lines and shielded points from their stored layers and return the blocked line count.

    Points are written first: if the job fails between the writes, a rerun can still find the blocked lines.
    """
    blocked, blocked_count = checkpoint_and_count(
        shielded_lines(lines.read(), buildings)
    )
    if blocked_count:
        points.write(prune_points(points.read(), blocked), "replace")
        lines.write(prune_lines(lines.read(), blocked), "replace")
    log.info("removed %d blocked lines", blocked_count)
    return blocked_count


class Exposure:
    """Exposure analysis of one building layer against one road layer, with each stage computed once."""

    def __init__(
        self,
        buildings: DataFrame,
        roads: DataFrame,
        excluded: Sequence[str] = LITERAL_EXCLUDED_CLASSES,
        match: str = "coordinates",
    ):
        self.buildings, self.roads = buildings, roads
        self.obstacles = obstacles(buildings)
        self._points = Once(partial(road_points, buildings, roads, excluded=excluded))
        self._match = match

    @classmethod
    def of(cls, tables: Tables) -> "Exposure":
        """Create an analysis of the buildings and roads in `tables` with default settings."""
        return cls(tables.buildings, tables.roads)

    @property
    def points(self) -> DataFrame:
        """All road points, including shielded ones."""
        return self._points()

    @property
    def profile(self) -> DataFrame:
        """Every road segment with the averages of all its points."""
        return road_profile(self.roads, self.points)

    @property
    def lines(self) -> DataFrame:
        """The sight lines. The obstacles that they are tested against are prepared concurrently."""
        run_concurrently(self.roads.sparkSession, self._points, self.obstacles.prepare)
        return connector_lines(self.points)

    @cached_property
    def blocked(self) -> DataFrame:
        """The sight lines that intersect more than one building."""
        return blocked_lines(self.lines, self.obstacles)

    @cached_property
    def unobstructed(self) -> DataFrame:
        """The unshielded road points, with their `ratio`."""
        shielded = shielded_lines(self.lines, self.obstacles)
        return checkpoint(
            exposure_ratio(prune_points(self.points, shielded, self._match))
        )
