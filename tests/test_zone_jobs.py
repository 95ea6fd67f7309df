"""Test zone indicator, score and content jobs against brute-force reference implementations."""

import math
import statistics

import numpy as np
import pytest

from fallreach.queries import zones as jobs
from tests.support.city import is_valid_height
from tests.support.planar import BruteForceIndex
from tests.support.rows import assert_rows_close, group_by, mean, ratio
from tests.support.sampling import buildings_in_reach, contains_point


def find_neighbour_pairs(city):
    zones = BruteForceIndex(city.level(10), "stored")
    return [
        (a, b)
        for a in zones.rows
        for b in zones.near(a.stored)
        if a.fid < b.fid and a.stored.meets(b.stored)
    ]


def test_zone_report(run, city):
    assert_rows_close(
        run(jobs.zone_report), [vars(row).values() for row in city.report.values()]
    )


def test_four_factor_score(run, city):
    scores = {}
    for row in (city.report[zone.fid] for zone in city.level(10)):
        factors = [
            value or 0
            for value in (row.population_area, row.points_area, row.exposure, row.built)
        ]
        scores[row.fid] = np.dot(factors, (5, 6, 70_000, 40_000)), row.calc
    expected = [
        (
            fid,
            *pair,
            *(
                1 + sum(round(other[i]) > round(pair[i]) for other in scores.values())
                for i in (0, 1)
            ),
        )
        for fid, pair in scores.items()
    ]
    assert_rows_close(run(jobs.four_factor_score), expected)


def test_preview_zone_indicators(run, city):
    expected = []
    for zone in sorted(city.level(10), key=lambda zone: zone.fid)[:5]:
        row = city.report[zone.fid]
        expected.append(
            (
                zone.fid,
                zone.name,
                *(
                    v or 0
                    for v in (
                        row.population_area,
                        row.points_area,
                        row.exposure,
                        row.built,
                    )
                ),
            )
        )
    assert_rows_close(run(jobs.preview_zone_indicators), expected)


def test_district_rollup(run, city):
    districts = BruteForceIndex(city.level(6))
    zones_by_district = group_by(
        city.neighbourhoods.rows,
        lambda zone: min(
            (d.fid for d in districts.holding(zone.shape.centroid)), default=None
        ),
    )
    expected = []
    for district in city.level(6):
        rows = [
            (zone.population or 0, city.report[zone.fid])
            for zone in zones_by_district[district.fid]
        ]
        scores = [(population, row.calc) for population, row in rows if population > 0]
        expected.append(
            (
                district.fid,
                len(rows),
                sum(population for population, _ in rows),
                sum(row.buildings for _, row in rows),
                sum(row.points for _, row in rows),
                ratio(
                    sum(weight * score for weight, score in scores),
                    sum(weight for weight, _ in scores),
                ),
                min(
                    ((-round(row.calc), row.fid) for _, row in rows), default=(0, None)
                )[1],
            )
        )
    assert_rows_close(run(jobs.district_rollup), expected)


def test_zone_neighbours(run, city):
    expected = [
        (a.fid, b.fid, math.dist(a.shape.centroid, b.shape.centroid))
        for a, b in find_neighbour_pairs(city)
    ]
    assert_rows_close(run(jobs.zone_neighbours), expected)


def test_zone_score_hot_spots(run, city):
    scores = {zone.fid: city.report[zone.fid].calc for zone in city.neighbourhoods.rows}
    mean_score = mean(scores.values())
    stddev = statistics.pstdev(scores.values())
    z = {fid: (score - mean_score) / stddev for fid, score in scores.items()}
    pairs = [
        (a.fid, b.fid)
        for pair in find_neighbour_pairs(city)
        for a, b in (pair, pair[::-1])
    ]
    expected = []
    for fid in z:
        neighbour_z = [z[b] for a, b in pairs if a == fid]
        pattern = neighbour_z and "_".join(
            "high" if value > 0 else "low" for value in (z[fid], mean(neighbour_z))
        )
        moran_stats = (
            (mean(neighbour_z), z[fid] * mean(neighbour_z), pattern)
            if neighbour_z
            else (None,) * 3
        )
        expected.append((fid, len(neighbour_z), z[fid], *moran_stats))
    assert_rows_close(run(jobs.zone_score_hot_spots), expected)


def test_roads_in_zones(run, city):
    expected = [
        (zone.fid, road.id, road.shape.length, road.shape.length_inside(zone.shape))
        for road in city.roads
        for zone in city.neighbourhoods.meeting(road.shape)
    ]
    assert_rows_close(run(jobs.roads_in_zones), expected, tolerance=1e-4)


def test_zone_building_coverage(run, city):
    expected = []
    for zone in city.level(10):
        overlaps = [
            (b.shape.common_area(zone.shape), b.height)
            for b in city.built.meeting(zone.shape)
        ]
        zone_area = zone.shape and zone.shape.area
        built_area = sum(area for area, _ in overlaps)
        volume = sum(
            area * height for area, height in overlaps if is_valid_height(height)
        )
        expected.append(
            (zone.fid, zone_area, built_area, volume, ratio(built_area, zone_area))
        )
    assert_rows_close(run(jobs.zone_building_coverage), expected, tolerance=1e-4)


def test_building_residents(run, city):
    expected = []
    for zone in city.level(10):
        volumes = {
            b.id: b.shape.area * (is_valid_height(b.height) and b.height or 3)
            for b in city.centred_in[zone.fid]
        }
        density = ratio(zone.population, sum(volumes.values()))
        expected += [
            (zone.fid, key, v, None if density is None else density * v)
            for key, v in volumes.items()
        ]
    assert_rows_close(run(jobs.building_residents), expected)


def test_zone_safe_ground(run, city):
    zones = {
        zone.fid: zone.shape for zone in city.neighbourhoods.rows if zone.shape.area > 0
    }
    rows = run(jobs.zone_safe_ground)
    assert_rows_close(
        [row[:2] for row in rows],
        [(fid, shape.area) for fid, shape in zones.items()],
        tolerance=1e-4,
    )
    lattice = (np.arange(75_025) + 0.5) / 75_025
    for fid, _, safe_fraction in rows:
        west, south, east, north = zones[fid].box
        x = west + (east - west) * lattice
        y = south + (north - south) * (lattice * 46_368 % 1)
        in_zone = contains_point(zones[fid], x, y)
        in_reach = buildings_in_reach(city.built, x[in_zone], y[in_zone])
        assert safe_fraction == pytest.approx(
            1 - in_reach.mean(), abs=0.01 if in_reach.any() else 0
        )


def test_zone_height_quantiles(run, city):
    heights = {
        fid: [b.height for b in group if is_valid_height(b.height)]
        for fid, group in city.centred_in.items()
    }
    rows = run(jobs.zone_height_quantiles)
    assert_rows_close(
        [row[:2] for row in rows],
        [(fid, len(values)) for fid, values in heights.items() if values],
    )
    for fid, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in heights[fid]
            assert (
                sum(height < value for height in heights[fid])
                <= (probability + 0.01) * count
            )
            assert (
                sum(height <= value for height in heights[fid])
                >= (probability - 0.01) * count
            )


def test_zone_distinct_exposed_ways(run, city):
    zones = BruteForceIndex(city.zones)
    ways_by_scope = {}
    for point in city.clear:
        containing_zones = zones.holding(point.at)
        scopes = {("zone", z.fid) for z in containing_zones} | {
            ("all_neighbourhoods", None)
            for z in containing_zones
            if z.admin_level == 10
        }
        for scope in scopes:
            ways_by_scope.setdefault(scope, []).append(point.road.way_id)
    rows = run(jobs.zone_distinct_exposed_ways)
    assert_rows_close(
        [row[:3] for row in rows],
        [(*scope, len(way_ids)) for scope, way_ids in ways_by_scope.items()],
    )
    for row in rows:
        assert row.way_estimate == pytest.approx(
            len(set(ways_by_scope[row[:2]])), rel=0.05, abs=2
        )


def test_inspection_sample(run, city):
    strata = {}
    for building_id, points in group_by(
        city.clear, lambda point: point.building.id
    ).items():
        containing_zones = city.neighbourhoods.holding(
            points[0].building.shape.centroid
        )
        if containing_zones and points[0].ratio > 0:
            strata.setdefault(min(zone.fid for zone in containing_zones), {})[
                building_id
            ] = sum(p.ratio for p in points)
    samples_by_zone = group_by(run(jobs.inspection_sample), lambda row: row.fid)
    assert samples_by_zone.keys() == strata.keys()
    for fid, sample in samples_by_zone.items():
        size = len(strata[fid])
        assert sorted(row.draw_no for row in sample) == list(
            range(1, min(size, 20) + 1)
        )
        assert_rows_close(
            [row[2:] for row in sample],
            {(size, row.building_id, strata[fid][row.building_id]) for row in sample},
        )
