"""Exposure tests on a dataset small enough to verify by hand: eight buildings, ten roads and three zones."""

import random
from itertools import product
from types import SimpleNamespace as Record

import pytest

from fallreach.functions.geometry import LON_LAT
from fallreach.operators.shapes import reproject
from fallreach.plans import exposure
from fallreach.plans.roads import VEHICLE_EXCLUDED_CLASSES, filter_roads
from fallreach.plans.zones import build_zone_report, zone_report
from fallreach.sources.layers import Layer
from tests.support.city import find_roads_in_reach
from tests.support.planar import BruteForceIndex, Shape
from tests.support.rows import assert_rows_close, box, make_df

ROADSIDE_LINE = Shape.line((0, -1), (100, -1))
ROADS = [
    (1, "highway", "residential", 0, 0, "A Sokak", Shape.line((0, 0), (100, 0))),
    (2, "highway", "primary", 0, 0, "", Shape.line((0, 0), (0, 100))),
    (3, "highway", "footway", 0, 0, "Park Yolu", Shape.line((0, 40), (100, 40))),
    (4, "highway", "primary", 1, 0, "C", ROADSIDE_LINE),
    (5, "highway", "primary", 0, 1, "D", ROADSIDE_LINE),
    (6, "highway", "primary", 0, 0, None, ROADSIDE_LINE),
    (7, "highway", "primary", 0, 0, "Sahil TÜNELİ", ROADSIDE_LINE),
    (8, "railway", "rail", 0, 0, "E", ROADSIDE_LINE),
    (9, "highway", "", 0, 0, "F", ROADSIDE_LINE),
    (10, "highway", "service", 0, 0, "G", Shape.line((150, 0), (190, 0))),
]
BUILDINGS = [
    (1, 12.0, box(40, 2, 50, 12)),
    (2, 20.0, box(40, 16, 50, 26)),
    (3, 5.0, box(70, 5, 80, 15)),
    (4, 30.0, box(4, 10, 14, 20)),
    (5, None, box(85, 1, 95, 11)),
    (6, 9.0, box(20, 1, 30, 9)),
    (7, 30.0, box(1, 28, 35, 34)),
    (8, 6.0, box(160, 0, 170, 10)),
]
ROAD_SCHEMA = "id bigint, class string, highway string, tunnel int, bridge int, name string, geom shape"
BUILDING_SCHEMA = "id bigint, height double, geom shape"


@pytest.fixture(scope="module")
def scene(spark):
    return exposure.Exposure(
        make_df(spark, BUILDING_SCHEMA, BUILDINGS), make_df(spark, ROAD_SCHEMA, ROADS)
    )


def pairs(df):
    return {(row.building_id, row.road_id) for row in df.collect()}


def test_filter_roads_keeps_footways_unless_limited_to_vehicle_roads(scene):
    assert [road.id for road in filter_roads(scene.roads).collect()] == [1, 2, 3, 10]
    assert [
        road.id
        for road in filter_roads(scene.roads, VEHICLE_EXCLUDED_CLASSES).collect()
    ] == [1, 2, 10]


def test_points_rank_by_centroid_distance_but_report_footprint_distance(scene):
    actual_df = scene.points.select(
        "building_id",
        "road_id",
        "road_rank",
        "x",
        "y",
        "distance_to_road",
        "centroid_distance",
    )
    expected = [
        (1, 1, 1, 45, 0, 2, 7),
        (2, 3, 1, 45, 40, 14, 19),
        (2, 1, 2, 45, 0, 16, 21),
        (3, 1, 1, 75, 0, 5, 10),
        (4, 2, 1, 0, 15, 4, 9),
        (4, 1, 2, 9, 0, 10, 15),
        (6, 1, 1, 25, 0, 1, 5),
        (7, 3, 1, 18, 40, 6, 9),
        (7, 2, 2, 0, 31, 1, 18),
        (8, 10, 1, 165, 0, 0, 5),
    ]
    assert_rows_close(actual_df.collect(), expected, tolerance=0)


def test_blocked_line_removes_all_coincident_points_unless_matched_by_key(scene):
    assert pairs(scene.points) - pairs(scene.unobstructed) == {(1, 1), (2, 1)}
    assert pairs(scene.points) - pairs(
        exposure.unobstructed_points(scene.points, scene.buildings, "key")
    ) == {(2, 1)}
    assert sum(point.ratio for point in scene.unobstructed.collect()) == pytest.approx(
        32.928571
    )


def test_road_profile_includes_shielded_points_and_overwrites_previous_values(scene):
    averages_df = exposure.floor_road_distance(scene.profile).select(
        "id", "avg_height", "avg_distance"
    )
    expected = [
        (1, 15.2, 6.8),
        (2, 30, 3),
        (3, 25, 10),
        (10, 6, 3),
        *((road_id, None, None) for road_id in range(4, 10)),
    ]
    assert_rows_close(averages_df.collect(), expected)
    recomputed_df = exposure.road_profile(
        scene.profile, scene.points.filter("road_id = 10")
    )
    assert [
        road.id for road in recomputed_df.filter("avg_height IS NOT NULL").collect()
    ] == [10]


def test_zone_indicators(spark, scene):
    boundaries = [
        box(-10, -10, 25.5, 50),
        box(24.5, -10, 200, 50),
        box(300, 0, 400, 100),
    ]
    rows = [(fid, 10, 100.0, boundary) for fid, boundary in enumerate(boundaries, 1)]
    zones_df = reproject(
        make_df(
            spark, "fid bigint, admin_level int, population double, geom shape", rows
        ),
        LON_LAT,
    )
    columns = (
        "fid",
        "building_area_area",
        "building_height_width",
        "num_of_points",
        "num_buildings",
    )
    expected = [
        (1, 2130 / 384, 4.911765, 5, 3),
        (2, 10530 / 784, 2.245098, 4, 6),
        (3, None, None, 0, 0),
    ]
    assert_rows_close(
        build_zone_report(zones_df, scene).select(*columns).collect(), expected
    )
    layer_report_df = zone_report(
        zones_df, scene.buildings, scene.profile, scene.unobstructed
    )
    assert_rows_close(layer_report_df.select(*columns).collect(), expected)


def test_remove_shielded_is_idempotent(spark, scene, tmp_path):
    points = Layer(spark, tmp_path / "points")
    lines = Layer(spark, tmp_path / "lines")
    points.write(scene.points)
    lines.write(scene.lines)
    assert [
        exposure.remove_shielded(points, lines, scene.obstacles) for _ in range(2)
    ] == [1, 0]
    assert (points.read().count(), lines.read().count()) == (8, 9)


def test_nearest_point_can_be_on_out_of_reach_segment(spark):
    road_coords = [
        (101, -5),
        (101, 5),
        *((500 + n, 300) for n in range(20)),
        (60, 30),
        (40, 30),
    ]
    roads_df = make_df(spark, "id bigint, geom shape", [(1, Shape.line(*road_coords))])
    buildings_df = make_df(
        spark,
        BUILDING_SCHEMA,
        [(1, 2.0, box(0, -1, 100, 1)), (2, 1e300, box(-9, -9, -7, -7))],
    )
    actual_df = exposure.roads_within_reach(buildings_df, roads_df).select(
        "building_id", "x", "y", "distance_to_road"
    )
    assert_rows_close(
        actual_df.collect(), [(1, 50, 30, 1), (2, 40, 30, (47**2 + 37**2) ** 0.5)]
    )


def test_expanding_radius_search_matches_brute_force(any_scale):
    rng = random.Random(6)
    lines = [Shape.line((-9000, -7000), (8000, 9000), (8100, 9000))] * 4
    lines += [
        Shape.line(*((x + 40 * n, y + 9 * (n % 2)) for n in range(12)))
        for x, y in product((0, 700), (0, 300))
    ]
    positions = [
        (rng.gauss(0, sigma), rng.gauss(0, sigma)) for sigma in (300, 3000, 3e5) * 20
    ]
    footprints = (box(x, y, x + rng.choice([10, 500]), y + 10) for x, y in positions)
    roads = [Record(id=i, shape=line) for i, line in enumerate(lines)]
    buildings = [
        Record(id=i, height=rng.choice([20.0, 999.0, 5e4, 1e9]), shape=s)
        for i, s in enumerate(footprints)
    ]
    points_df = exposure.road_points(
        make_df(
            any_scale,
            BUILDING_SCHEMA,
            [vars(building).values() for building in buildings],
        ),
        make_df(
            any_scale,
            ROAD_SCHEMA,
            [(road.id, "highway", "service", 0, 0, "", road.shape) for road in roads],
        ),
    )
    expected = [
        (*p.key, *p.at, p.distance)
        for b in buildings
        for p in find_roads_in_reach(b, BruteForceIndex(roads))[:2]
    ]
    assert_rows_close(
        points_df.select(*exposure.PAIR, "x", "y", "distance_to_road").collect(),
        expected,
    )
