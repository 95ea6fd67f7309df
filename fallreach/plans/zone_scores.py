"""Compare neighbourhood scores: rankings, district rollups, adjacency and hot spots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from fallreach.functions import geometry as G
from fallreach.functions import relations
from fallreach.functions.outlines import centre_of_area
from fallreach.operators.ranking import scan_in_order
from fallreach.operators.shapes import centroids, reproject, with_column_once
from fallreach.operators.skew import join_lookup
from fallreach.operators.spatial_join import distance_join
from fallreach.operators.zone_join import ZoneIndex
from fallreach.plans.zones import (
    DISTRICT,
    FOUR_FACTOR,
    NEIGHBOURHOOD,
    TWO_FACTOR,
    select_zones,
    with_weighted_score,
    build_zone_index,
)
from fallreach.session import checkpoint, checkpoint_observed

FORMULAS = {"four_factor": FOUR_FACTOR, "two_factor": TWO_FACTOR}


def rank_scores(
    report: DataFrame, formulas: Mapping[str, Mapping[str, float]] = FORMULAS
) -> DataFrame:
    """Compute each neighbourhood's score and `NAME_rank` for every named set of weights.

    Scores are rounded to integers for ranking, highest first, and ties share a rank.
    """
    scored = select_zones(report, admin_level=NEIGHBOURHOOD)
    for name, weights in formulas.items():
        scored = with_weighted_score(scored, weights, name)
    scores = scored.unpivot("fid", list(formulas), "formula", "score")
    scores = checkpoint(scores.withColumn("whole", F.round("score")))
    cumulative_counts = scan_in_order(
        scores.groupBy("formula", "whole").count(),
        ["formula"],
        [desc("whole")],
        running={"at_least": col("count")},
    )
    ranked = join_lookup(scores, cumulative_counts, ["formula", "whole"])
    return ranked.groupBy("fid").agg(
        *(
            expr(f"max(if(formula = '{name}', score, null)) AS {name}")
            for name in formulas
        ),
        *(
            expr(
                f"max(if(formula = '{name}', at_least - count + 1, null)) AS {name}_rank"
            )
            for name in formulas
        ),
    )


def district_rollup(report: DataFrame) -> DataFrame:
    """Aggregate neighbourhoods by the district containing their centroid, breaking ties by lowest `fid`."""
    report = checkpoint(report)
    metric_cols = ["population", "num_buildings", "num_of_points", "calc"]
    neighbourhoods = reproject(
        select_zones(report, admin_level=NEIGHBOURHOOD), G.WEB_MERCATOR
    )
    located = build_zone_index(report, DISTRICT).locate(
        centroids(neighbourhoods, expr("fid AS member"), *metric_cols)
    )
    assignments = located.groupBy("member", *metric_cols).agg(expr("min(fid) AS fid"))
    populated_filter = "FILTER (WHERE population > 0 AND NOT isnan(population))"
    totals = assignments.groupBy("fid").agg(
        expr("count(*) AS neighbourhoods"),
        *(F.sum(name).alias(name) for name in metric_cols[:3]),
        expr(
            f"sum(population * calc) {populated_filter} / sum(population) {populated_filter} AS weighted_calc"
        ),
        expr("min_by(member, struct(-round(calc), member)) AS worst_fid"),
    )
    districts = select_zones(report, admin_level=DISTRICT).select("fid")
    total_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("neighbourhoods", *metric_cols[:3])
    )
    return districts.join(totals, "fid", "left").selectExpr(
        "fid", *total_exprs, "weighted_calc", "worst_fid"
    )


def zone_neighbours(zones: DataFrame) -> DataFrame:
    """Return pairs of neighbourhoods that intersect in EPSG:4326, with the distance between their centroids.

    The zone with fewer vertices probes the other's indexed patches, so a long boundary is not
    replicated to each of its many neighbours.
    """
    neighbourhoods = select_zones(zones, admin_level=NEIGHBOURHOOD)
    with_centroids = with_column_once(
        neighbourhoods, "centre", centre_of_area(G.projected("geom", G.WEB_MERCATOR))
    )
    zone_attrs = struct(
        G.vertex_count().alias("vertices"),
        "fid",
        "centre.centroid_x",
        "centre.centroid_y",
    )
    zones_with_attrs = checkpoint(with_centroids.select(zone_attrs.alias("a"), "geom"))
    index = ZoneIndex(zones_with_attrs.toDF("b", "geom"), G.LON_LAT)
    pairs = (
        index.candidates(zones_with_attrs)
        .filter("a < b")
        .filter(relations.meets("geom", "zone_geom"))
    )
    distance = G.point_distance(
        "a.centroid_x", "a.centroid_y", "b.centroid_x", "b.centroid_y"
    )
    return pairs.select(
        expr("least(a.fid, b.fid) AS fid_a"),
        expr("greatest(a.fid, b.fid) AS fid_b"),
        distance.alias("centroid_distance"),
    )


def zone_gaps(
    zones: DataFrame, max_distance: float, cell_size: float = 4096.0
) -> DataFrame:
    """Return pairs of same-level zones within `max_distance` EPSG:3857 units, with their minimum `distance`."""
    other_zones = zones.selectExpr(
        "fid AS other_fid", "admin_level AS other_level", "geom"
    )
    pairs = distance_join(
        zones.select("admin_level", "fid", "geom"), other_zones, max_distance, cell_size
    )
    same_level_pairs = pairs.filter("admin_level = other_level AND fid < other_fid")
    return same_level_pairs.select("admin_level", "fid", "other_fid", "distance")


def score_hot_spots(report: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute local Moran's I (Anselin, 1995) for the score, using the pairs from `zone_neighbours`."""
    scores, metrics = checkpoint_observed(
        select_zones(report, admin_level=NEIGHBOURHOOD)
        .filter(G.has_geometry())
        .select("fid", "calc"),
        mean=avg("calc"),
        deviation=stddev_pop("calc"),
    )
    z_score = try_divide(col("calc") - lit(metrics["mean"]), lit(metrics["deviation"]))
    scores = scores.select("fid", z_score.alias("z_score"))
    symmetric_pairs = "inline(array(struct(fid_a AS own, fid_b AS fid), struct(fid_b AS own, fid_a AS fid)))"
    neighbour_stats = (
        neighbours.selectExpr(symmetric_pairs)
        .join(scores, "fid")
        .groupBy(expr("own AS fid"))
        .agg(expr("count(*) AS neighbour_count"), expr("avg(z_score) AS neighbour_z"))
    )
    zone_label, neighbour_label = (
        f"CASE WHEN {z} > 0 THEN 'high' WHEN {z} <= 0 THEN 'low' END"
        for z in ("z_score", "neighbour_z")
    )
    return scores.join(neighbour_stats, "fid", "left").selectExpr(
        "fid",
        "coalesce(neighbour_count, 0) AS neighbour_count",
        "z_score",
        "neighbour_z",
        "z_score * neighbour_z AS local_moran",
        f"{zone_label} || '_' || {neighbour_label} AS pattern",
    )
