"""Tests for UTM projection and for measures and distance joins in ground metres."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.errors import PySparkException

from fallreach.functions.geometry import LON_LAT, WEB_MERCATOR
from fallreach.operators.ground import ground_distance_join, project_to_local_utm
from fallreach.operators.shapes import reproject, set_crs, with_start_xy
from fallreach.plans import ground
from fallreach.plans.places import HOSPITAL
from fallreach.queries.ground import (
    building_ground_measures,
    hospitals_within_walk,
    roads_within_ground_reach,
)
from fallreach.sources.tables import Tables
from tests.support.city import is_valid_height
from tests.support.ellipsoid import chord_distance, in_zone, to_zone, utm_srid_at
from tests.support.planar import BruteForceIndex, Shape, to_lonlat, to_map
from tests.support.rows import assert_rows_close, make_df, explain_plan
from tests.support.town import EMPTY_GEOMETRY


def points(spark, positions, key="id"):
    return set_crs(
        make_df(spark, f"{key} int, geom shape", enumerate(map(Shape.line, positions))),
        LON_LAT,
    )


def collect_start_positions(df):
    return with_start_xy(df).select("id", "geom.srid", "x", "y").collect()


def test_all_utm_zones_match_meridian_integral_and_round_trip(spark):
    rng = random.Random(1)
    positions = [
        (rng.uniform(-180, 180), rng.uniform(-89, 89)) for _ in range(1500)
    ] + [(3, 0), (-174, 84)]
    srids = [utm_srid_at(*lonlat) for lonlat in positions]
    utm_df = project_to_local_utm(points(spark, positions))
    assert len(set(srids)) == 120
    assert_rows_close(
        collect_start_positions(utm_df),
        [
            (n, srids[n], *to_zone(srids[n], *lonlat))
            for n, lonlat in enumerate(positions)
        ],
    )
    assert (
        max(
            math.dist(row[2:], to_zone(row.srid, *positions[row.id]))
            for row in collect_start_positions(utm_df)
        )
        < 1e-6
    )
    assert (
        max(
            chord_distance(row[2:], positions[row.id])
            for row in collect_start_positions(reproject(utm_df, LON_LAT))
        )
        < 1e-5
    )
    expected_mercator = [
        (n, WEB_MERCATOR, *to_map(*lonlat)) for n, lonlat in enumerate(positions)
    ]
    assert_rows_close(
        collect_start_positions(reproject(utm_df, WEB_MERCATOR)),
        expected_mercator,
        1e-4,
    )


def test_utm_reprojection_only_accepts_geometries_within_45_degrees(spark):
    positions = [(-178.5, -16.8), (133, 1), (-139, -30), (177, -90)]
    zone_60s_df = reproject(project_to_local_utm(points(spark, positions)), 32760)
    assert (
        max(
            math.dist(row[2:], to_zone(32760, *positions[row.id]))
            for row in collect_start_positions(zone_60s_df)
        )
        < 1e-3
    )
    assert_rows_close(
        collect_start_positions(reproject(zone_60s_df.filter("id = 0"), LON_LAT)),
        [(0, LON_LAT, -178.5, -16.8)],
    )
    for out_of_range_position in ((87, 0), (-3, 10)):
        with pytest.raises(
            PySparkException, match="too far from the UTM zone EPSG:32760"
        ):
            reproject(points(spark, [out_of_range_position]), 32760).collect()


def test_distance_join_matches_pairs_once_across_zones_equator_antimeridian_and_pole(
    any_scale,
):
    rng = random.Random(2)

    def sample_positions():
        centres = [(30, 41), (-78, 0), (180, -16.8), (180, 0), (12, 78)] * 12
        jittered = [
            (lon + rng.uniform(-0.01, 0.01), lat + rng.uniform(-0.01, 0.01))
            for lon, lat in centres
        ]
        polar = [(rng.uniform(-180, 180), rng.uniform(-90, -89.99)) for _ in range(12)]
        return [(math.remainder(lon, 360), lat) for lon, lat in jittered + polar]

    left_positions = sample_positions()
    right_positions = sample_positions()
    joined_df = ground_distance_join(
        points(any_scale, left_positions),
        points(any_scale, right_positions, "other"),
        900.0,
    )
    actual = joined_df.select("id", "other", "distance").collect()
    expected_distances = {
        (i, j): chord_distance(a, b)
        for (i, a), (j, b) in product(
            enumerate(left_positions), enumerate(right_positions)
        )
    }
    pair_counts = Counter(row[:2] for row in actual)
    assert all(
        pair_counts[pair] == 1
        for pair in expected_distances
        if expected_distances[pair] <= 899
    )
    assert all(
        row.distance <= 900
        and row.distance == pytest.approx(expected_distances[row[:2]], rel=1e-3)
        for row in actual
    )
    assert (
        sum(
            utm_srid_at(*left_positions[i]) != utm_srid_at(*right_positions[j])
            for i, j in pair_counts
        )
        > 100
    )
    assert "Cartesian" not in explain_plan(
        joined_df
    ) and "NestedLoop" not in explain_plan(joined_df)


def test_distance_join_handles_invalid_radii_missing_geometries_and_empty_layers(
    spark, city
):
    point = Shape.line((5e6, 5e6))
    radii = (0.0, None, -1.0, math.nan, math.inf)
    rows = [
        *((n, radius, point) for n, radius in enumerate(radii)),
        (8, 5.0, None),
        (9, 5.0, EMPTY_GEOMETRY),
    ]
    left_df = make_df(spark, "id int, height double, geom shape", rows)
    right_df = make_df(
        spark,
        "other int, geom shape",
        [(1, point), (1, point), (2, None), (3, EMPTY_GEOMETRY)],
    )
    assert_rows_close(
        ground_distance_join(left_df, right_df)
        .select("id", "other", "distance")
        .collect(),
        [(0, 1, 0)] * 2,
    )
    tables = Tables(spark, str(city.folder))
    assert (
        ground.roads_within_ground_reach(left_df, tables.roads.limit(0)).collect() == []
    )
    assert (
        ground.facilities_within_walk(tables.places.limit(0), HOSPITAL).collect() == []
    )


def project_to_utm(building):
    srid = utm_srid_at(*to_lonlat(*building.shape.points[0]))
    return srid, in_zone(building.shape.mapped(to_lonlat), srid)


def test_building_ground_measures(run, city):
    def compute_measures(building):
        srid, footprint = project_to_utm(building)
        area_scale = (
            building.shape.area / footprint.area if footprint.area >= 1e-4 else None
        )
        return (
            srid,
            footprint.area,
            footprint.length,
            *to_zone(srid, *to_lonlat(*building.shape.centroid)),
            area_scale,
        )

    expected = [
        (row.id, *(compute_measures(row) if row.shape else [None] * 6))
        for row in city.buildings
    ]
    assert_rows_close(run(building_ground_measures), expected, 1e-4)


def test_roads_within_ground_reach(run, city):
    road_index = BruteForceIndex(city.roads)
    expected = []
    for building in (
        row for row in city.buildings if row.shape and is_valid_height(row.height)
    ):
        srid, footprint = project_to_utm(building)
        for road in road_index.near(building.shape, 2 * building.height + 50):
            distance = footprint.distance(in_zone(road.shape.mapped(to_lonlat), srid))
            expected += [(building.id, road.id, distance)] * (
                distance <= building.height
            )
    assert_rows_close(run(roads_within_ground_reach), expected)


def test_hospitals_within_walk(run, city):
    records = [
        row
        for row in city.records
        if row.date_closed is None and row.longitude and row.latitude
    ]
    records = [
        row for row in records if abs(row.longitude) <= 180 and abs(row.latitude) <= 90
    ]
    hospitals = {
        (row.longitude, row.latitude)
        for row in records
        if HOSPITAL in (row.fsq_category_labels or [])
    }
    expected = []
    for lonlat, count in Counter(
        (row.longitude, row.latitude) for row in records
    ).items():
        srid = utm_srid_at(*lonlat)
        distances = [
            math.dist(to_zone(srid, *lonlat), to_zone(srid, *hospital))
            for hospital in hospitals
            if chord_distance(lonlat, hospital) < 2000
        ]
        walkable_distances = [distance for distance in distances if distance <= 1000]
        expected.append(
            (
                lonlat,
                count,
                len(walkable_distances),
                min(walkable_distances, default=None),
            )
        )
    assert any(row[2] for row in expected)
    assert_rows_close(
        [(row[:2], *row[2:]) for row in run(hospitals_within_walk)], expected
    )
