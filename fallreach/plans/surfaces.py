"""Exposure surfaces: planar hexagonal bins, heat maps and density-based clusters of exposed points."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from fallreach.functions import geometry as G
from fallreach.functions.values import round_for_comparison
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.proximity import with_proximity_groups
from fallreach.operators.skew import join_lookup, with_group_totals
from fallreach.plans.exposure import PAIR, exposure_ratio
from fallreach.session import checkpoint

# Axial coordinate offsets for a planar hexagon and its six neighbours.
_HEX_NEIGHBOUR_OFFSETS = ((0, 0), (1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1))

# The kernel is truncated at the distance where the highest-weight cell's contribution falls to this value.
NEGLIGIBLE_HEAT = 1e-5


def planar_hex_exposure(points: DataFrame, edge_length: float = 100.0) -> DataFrame:
    """Sum exposure per pointy-top hexagon (`q`, `r`), then average it over each hexagon and its neighbours."""
    width = f"{edge_length * math.sqrt(3)}D"
    row_height = f"{edge_length * 1.5}D"

    def nearest_in_row_sql(r: str) -> str:
        q = f"ceil(x / {width} - ({r}) / 2 - 0.5D)"
        squared_distance = f"pow(x - {width} * ({q} + ({r}) / 2), 2) + pow(y - {row_height} * ({r}), 2)"
        return f"struct({squared_distance} AS gap, {r} AS r, {q} AS q)"

    lower_row = f"floor(y / {row_height})"
    nearest_hex = f"inline(array(least({nearest_in_row_sql(lower_row)}, {nearest_in_row_sql(f'{lower_row} + 1')})))"
    cells = exposure_ratio(points).selectExpr("ratio", nearest_hex).groupBy("q", "r")
    offsets = ", ".join(
        f"struct({dq} AS dq, {dr} AS dr)" for dq, dr in _HEX_NEIGHBOUR_OFFSETS
    )
    return (
        cells.agg(expr("count(*) AS points"), expr("sum(ratio) AS total"))
        .selectExpr("*", f"inline(array({offsets}))")
        .groupBy(expr("q + dq AS q"), expr("r + dr AS r"))
        .agg(
            expr("sum(if(dq = 0 AND dr = 0, points, 0)) AS point_count"),
            expr("sum(if(dq = 0 AND dr = 0, total, 0)) AS sum_height_width"),
            expr(f"sum(total) / {len(_HEX_NEIGHBOUR_OFFSETS)} AS smoothed"),
        )
    )


def heat_map(
    points: DataFrame, cell_size: float = 50.0, bandwidth: float = 50.0
) -> DataFrame:
    """Compute Gaussian `heat` at the centres of square cells containing road points and their adjacent cells.

    The kernel radius is derived from the maximum cell weight, so the truncation error stays well
    below 0.01 regardless of how the weights are distributed.
    """
    size_sql = f"{cell_size}D"
    twice_variance = 2 * bandwidth**2
    locations = (
        exposure_ratio(points)
        .groupBy("x", "y")
        .agg(expr("count(*) AS points"), expr("sum(ratio) AS weight"))
    )
    locations = checkpoint(
        locations.selectExpr(
            "*", f"floor(x / {size_sql}) AS i", f"floor(y / {size_sql}) AS j"
        )
    )
    max_weight = (
        locations.groupBy("i", "j")
        .agg(expr("sum(weight) AS weight"))
        .agg(F.max("weight"))
        .first()[0]
    )
    squared_radius = twice_variance * math.log(
        max(max_weight or 0, 1) / NEGLIGIBLE_HEAT
    )
    num_rings = math.ceil(math.sqrt(squared_radius) / cell_size)
    dx = f"((i + di + 0.5D) * {size_sql} - x)"
    dy = f"((j + dj + 0.5D) * {size_sql} - y)"
    return (
        locations.selectExpr("*", f"explode(sequence(-{num_rings}, {num_rings})) AS di")
        .selectExpr("*", f"explode(sequence(-{num_rings}, {num_rings})) AS dj")
        .selectExpr(
            "*",
            f"{dx} * {dx} + {dy} * {dy} AS squared",
            "greatest(abs(di), abs(dj)) AS ring",
        )
        .filter(f"ring <= 1 OR squared <= {squared_radius}D")
        .groupBy(expr("i + di AS cell_x"), expr("j + dj AS cell_y"))
        .agg(
            expr("sum(if(ring = 0, points, 0)) AS point_count"),
            expr(f"sum(weight * exp(-squared / {twice_variance}D)) AS heat"),
            expr("min(ring) AS ring"),
        )
        .filter("ring <= 1")
        .drop("ring")
    )


def exposure_clusters(
    points: DataFrame, min_ratio: float = 3.0, radius: float = 30.0, min_points: int = 4
) -> DataFrame:
    """Cluster highly exposed road points with DBSCAN (Ester et al., 1996).

    A cluster's id is the minimum key of its core points, and a border point joins the cluster in
    range with the lowest id. Points in a dense grid cell are always core points, so only those in
    sparse cells need a neighbour search, which keeps the number of pairs linear.
    """
    search_radius = radius + 5e-7
    exposed = (
        exposure_ratio(points)
        .filter(round_for_comparison("ratio") >= min_ratio)
        .select(*PAIR, "x", "y")
    )
    locations = exposed.groupBy("x", "y").agg(
        expr("count(*) AS points"), F.min(struct(*PAIR)).alias("first")
    )
    locations = checkpoint(
        locations.selectExpr(
            "*",
            *(
                f"floor({axis} / {search_radius / 1.5}D) AS cell_{axis}"
                for axis in "xy"
            ),
        )
    )
    is_dense = expr(f"sum(points) >= {min_points} AS crowded")
    locations = with_group_totals(locations, ["cell_x", "cell_y"], is_dense)

    neighbours = box_join(
        BoxJoinSide(
            locations.filter("NOT crowded").select("x", "y", "first"),
            G.box_around("x", "y", search_radius),
        ),
        BoxJoinSide(
            locations.selectExpr("x AS x2", "y AS y2", "points"),
            G.box_around("x2", "y2"),
        ),
    )
    neighbours = checkpoint(
        neighbours.filter(G.point_distance("x", "y", "x2", "y2") <= search_radius)
    )
    density_flags = neighbours.groupBy("x", "y", "first").agg(is_dense)
    core_points = density_flags.union(locations.select(density_flags.columns)).filter(
        "crowded"
    )
    core_points = with_proximity_groups(
        core_points, search_radius, expr("min(first) AS cluster")
    ).select("x", "y", "cluster")

    border_candidates = neighbours.join(
        core_points.toDF("x2", "y2", "cluster"), ["x2", "y2"]
    ).select(core_points.columns)
    roles = core_points.withColumn("role", lit("core")).union(
        border_candidates.withColumn("role", lit("border"))
    )
    roles = roles.groupBy("x", "y").agg(
        expr("max(role) AS role"), expr("min(cluster) AS cluster")
    )
    return join_lookup(exposed, roles, ["x", "y"], "left").selectExpr(
        *PAIR,
        "coalesce(role, 'noise') AS role",
        "cluster.building_id AS cluster_building_id",
        "cluster.road_id AS cluster_road_id",
    )
