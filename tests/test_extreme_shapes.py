"""Test correctness and query cost for extreme zones, roads and building heights."""

import math

import pytest
from pyspark.sql.functions import lit

from fallreach.functions.geometry import LON_LAT
from fallreach.operators import ids
from fallreach.operators.shapes import line_edges, reproject
from fallreach.plans import exposure, streets
from fallreach.plans.debris import safe_ground
from fallreach.plans.roads import split_at_junctions, split_by_length
from tests.support.planar import Shape
from tests.support.rows import assert_rows_close, box, make_df, explain_plan, polygon

BUILDINGS_SCHEMA = "id bigint, height double, geom shape"


def neighbourhoods(spark, *shapes):
    zones = make_df(spark, "fid bigint, geom shape", enumerate(shapes))
    return reproject(zones, LON_LAT).withColumn("admin_level", lit(10))


def make_street_layer(spark, lines):
    tags = {
        "class": "highway",
        "highway": "residential",
        "tunnel": 0,
        "bridge": 0,
        "name": "Main Street",
    }
    return make_df(spark, "id bigint, geom shape", enumerate(lines)).withColumns(
        {k: lit(v) for k, v in tags.items()}
    )


def test_road_side_is_detected_despite_duplicate_vertex(spark):
    roads = make_street_layer(spark, [Shape.line((0, 0), (0, 0), (300, 300))])
    buildings = make_df(
        spark,
        BUILDINGS_SCHEMA,
        [(1, 20.0, box(-12, 0, -8, 4)), (2, 20.0, box(0, -12, 4, -8))],
    )
    points = exposure.road_points(buildings, roads)
    assert dict(points.select("building_id", "side").collect()) == {1: 1, 2: -1}
    assert streets.street_canyons(points).count() == 1


def test_no_edge_connects_multilinestring_parts(spark):
    roads = make_street_layer(
        spark,
        [Shape([[[(0, 0), (10, 0)]], [[(90, 0), (100, 0)]]]).stored() | {"kind": 2}],
    )
    buildings = make_df(
        spark,
        BUILDINGS_SCHEMA,
        [(1, 9.0, box(45, 2, 55, 8)), (2, 9.0, box(92, 2, 98, 8))],
    )
    assert exposure.road_points(buildings, roads).select(
        "building_id", "x"
    ).collect() == [(2, 95)]
    assert line_edges(roads).select("x1", "x2").collect() == [(0, 10), (90, 100)]

    network = roads.union(
        make_street_layer(spark, [None, Shape.line((90, 0), (90, 9))])
    )
    for pieces, expected in (
        (split_at_junctions(network), [0, 90]),
        (split_by_length(roads, 5), [0, 5, 90, 95]),
    ):
        edges = line_edges(pieces.filter("road_id = 0"), "piece_no").select(
            "piece_no", "x1"
        )
        assert_rows_close(edges.collect(), enumerate(expected, 1))


def test_split_by_length_does_not_broadcast(spark, tmp_path, monkeypatch):
    make_street_layer(
        spark, [Shape.line((0, n), (120, n)) for n in range(20)]
    ).write.parquet(str(tmp_path / "roads"))
    plans, original_checkpoint = [], ids.checkpoint
    monkeypatch.setattr(
        ids,
        "checkpoint",
        lambda df: plans.append(explain_plan(df)) or original_checkpoint(df),
    )
    pieces = split_by_length(spark.read.parquet(str(tmp_path / "roads"))).select(
        "road_id", "piece_no", "name"
    )
    assert_rows_close(
        pieces.collect(),
        [(n, piece, "Main Street") for n in range(20) for piece in (1, 2, 3)],
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_outlier_height_does_not_cause_join_explosion(spark, monkeypatch):
    roads = make_street_layer(
        spark, [Shape.line((100 * n, 0), (100 * n, 50)) for n in range(2000)]
    )
    row_counts, join = [], exposure.box_join
    monkeypatch.setattr(
        exposure,
        "box_join",
        lambda *args: row_counts.append(join(*args).count()) or join(*args),
    )
    totals = streets.reach_sensitivity(
        make_df(spark, BUILDINGS_SCHEMA, [(1, 1e7, box(5010, 10, 5020, 20))]), roads
    ).collect()
    assert len(totals) == 12 and all(row.points == row.road_limit for row in totals)
    assert max(row_counts) < 10


def test_safe_ground_handles_huge_sparse_zone_and_sliver_zone(spark):
    huge = box(0, 0, 2e6, 2e6)
    sliver = polygon((-9e4, -9e4), (-89_980, -9e4), (-9_980, -1e4), (-1e4, -1e4))
    houses = [
        (n, 10.0, box(9973 * n, 7919 * n, 9973 * n + 20, 7919 * n + 20))
        for n in range(1, 200)
    ]
    buildings = make_df(
        spark, BUILDINGS_SCHEMA, [*houses, (0, None, box(-1e5, -3e4, -1, -1))]
    )
    shares = dict(
        safe_ground(neighbourhoods(spark, huge, sliver), buildings)
        .select("fid", "safe_share")
        .collect()
    )
    assert (1 - shares[0]) * 4e12 == pytest.approx(
        199 * (400 + 800 + 100 * math.pi), rel=0.01
    )
    assert shares[1] == pytest.approx(0.75, abs=0.001)
