"""Analyse the drivable road network before and after debris closes its most exposed segments.

The graph is undirected. Segments connect at any shared vertex, whether an endpoint or an interior vertex.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, expr, inline, lit

from fallreach.functions import geometry as G
from fallreach.functions.grid import z_order
from fallreach.functions.values import round_for_comparison
from fallreach.operators.blocks import ENDPOINT_COLUMNS
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.components import with_components
from fallreach.operators.cut_links import cut_links
from fallreach.operators.paths import with_shortest_distances
from fallreach.operators.ranking import top_k
from fallreach.operators.shapes import line_edges
from fallreach.operators.skew import join_lookup
from fallreach.operators.traffic import with_trips
from fallreach.plans.roads import MAIN_ROAD_CLASSES, drivable_roads
from fallreach.session import checkpoint, run_concurrently

# A segment with at least this exposure is treated as blocked.
CLOSURE_EXPOSURE_THRESHOLD = 3.0

# Maximum distance for snapping a facility to its nearest network vertex.
SNAP_DISTANCE = 200.0


def with_closures(
    profile: DataFrame, exposure_threshold: float = CLOSURE_EXPOSURE_THRESHOLD
) -> DataFrame:
    """Return the drivable segments of a road profile with a boolean `closed` column."""
    is_closed = coalesce(
        round_for_comparison("exposure") >= exposure_threshold, lit(False)
    )
    return drivable_roads(profile).withColumn("closed", is_closed)


def _explode_vertices(segments: DataFrame) -> DataFrame:
    return segments.select("id", inline(G.vertices()))


def _with_network_totals(segments: DataFrame, *aggs: Column) -> DataFrame:
    """Add aggregates per connected component. At a junction, each segment links only to the lowest segment id."""
    vertices = _explode_vertices(segments)
    id_ranges = vertices.groupBy("x", "y").agg(
        expr("min(id) AS b"), expr("max(id) AS last")
    )
    links = join_lookup(vertices, id_ranges.filter("b < last"), ["x", "y"]).filter(
        "id != b"
    )
    links = links.select(expr("id AS a"), "b", z_order("x", "y").alias("place"))
    return with_components(segments.drop("geom"), "id", links, *aggs)


def network_components(roads: DataFrame) -> DataFrame:
    """Assign each drivable segment to a connected component, identified by its lowest segment id."""
    aggs = expr("min(id) AS component_id"), expr("count(*) AS component_size")
    components = _with_network_totals(drivable_roads(roads).select("id", "geom"), *aggs)
    return components.withColumnRenamed("id", "road_id")


def roads_cut_off(profile: DataFrame) -> DataFrame:
    """Return each drivable segment's `status`: `closed`, `connected` to a main road, or `cut_off`."""
    segments = checkpoint(
        with_closures(profile).select("id", "highway", "closed", "geom")
    )
    components = _with_network_totals(
        segments.filter("NOT closed"),
        expr("min(id) AS component_id"),
        bool_or(col("highway").isin(*MAIN_ROAD_CLASSES)).alias("has_main_road"),
    )
    status_expr = "if(has_main_road, 'connected', 'cut_off') AS status"
    closed_segments = segments.filter("closed").selectExpr("id", "'closed'", "null")
    return components.selectExpr("id AS road_id", status_expr, "component_id").union(
        closed_segments
    )


def nearest_facility_vertices(
    facilities: DataFrame, segments: DataFrame, max_distance: float = SNAP_DISTANCE
) -> DataFrame:
    """Return each facility's nearest network vertex `x`, `y` in range, breaking ties by lowest x, then y."""
    locations = facilities.selectExpr("x AS from_x", "y AS from_y").distinct()
    pairs = box_join(
        BoxJoinSide(
            _explode_vertices(segments).select("x", "y").distinct(),
            G.box_around("x", "y"),
        ),
        BoxJoinSide(locations, G.box_around("from_x", "from_y", max_distance)),
    ).withColumn("gap", G.point_distance("x", "y", "from_x", "from_y"))
    nearest = top_k(
        pairs.filter(col("gap") <= max_distance),
        ["from_x", "from_y"],
        ["gap", "x", "y"],
        1,
    )
    return checkpoint(nearest.select("x", "y"))


def facility_access(profile: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute each drivable segment's driving distance to the nearest facility, before and after closures."""
    segments = checkpoint(with_closures(profile).select("id", "closed", "geom"))
    sources = nearest_facility_vertices(facilities, segments)
    links = line_edges(segments, expr("id AS road_id"), "closed")

    def compute_distances(cost_expr: str, output_col: str) -> DataFrame:
        distances = with_shortest_distances(
            links.selectExpr("road_id", *ENDPOINT_COLUMNS, f"{cost_expr} AS cost"),
            sources,
        )
        return distances.groupBy("road_id").agg(
            expr(f"min(least(distance1, distance2)) AS {output_col}")
        )

    before, after = run_concurrently(
        profile.sparkSession,
        lambda: compute_distances("length", "distance_before"),
        lambda: compute_distances(
            "if(closed, double('inf'), length)", "distance_after"
        ),
    )
    return before.join(after, "road_id")


def next_hop_links(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the first link on each vertex's shortest path to any source vertex, with the path's `distance`.

    Links are oriented to start at `x1`, `y1`. Ties are broken by lowest segment id, then next vertex.
    """
    both_directions = """inline(array(
        struct(x1, y1, x2, y2, distance1 AS distance, distance2 AS rest),
        struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2, distance2 AS distance, distance1 AS rest)))"""
    candidates = with_shortest_distances(links, sources).selectExpr(
        "road_id", "cost", both_directions
    )
    candidates = candidates.filter("distance = rest + cost AND distance > rest")
    return top_k(candidates, ["x1", "y1"], ["road_id", "x2", "y2"], 1).select(
        "road_id", *ENDPOINT_COLUMNS, "distance"
    )


def route_load(roads: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each segment's maximum trips per link, routing one trip from every vertex to its nearest station."""
    segments = drivable_roads(roads)
    links = line_edges(segments, expr("id AS road_id")).filter("length > 0")
    links = links.selectExpr(
        "road_id", *ENDPOINT_COLUMNS, "double(ceil(length)) AS cost"
    )
    routes = next_hop_links(
        links, nearest_facility_vertices(stations, segments)
    ).withColumn("own_trips", lit(1.0))
    peak_trips = (
        with_trips(routes)
        .groupBy("road_id")
        .agg(expr("bigint(max(trips)) AS peak_trips"))
    )
    return (
        segments.selectExpr("id AS road_id")
        .join(peak_trips, "road_id", "left")
        .fillna(0)
    )


def single_access_roads(roads: DataFrame) -> DataFrame:
    """Return the segments that contain cut edges (graph bridges), with the count and total length of those edges."""
    links = line_edges(drivable_roads(roads), expr("id AS road_id")).filter(
        "length > 0"
    )
    return (
        cut_links(links)
        .groupBy("road_id")
        .agg(expr("count(*) AS critical_links"), expr("sum(length) AS critical_length"))
    )
