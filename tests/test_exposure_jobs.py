"""Test road point, line-of-sight and street metric jobs against pure-Python reference implementations."""

import math

import numpy as np
import pytest

from fallreach.queries import exposure as jobs
from tests.support.city import (
    NON_VEHICLE_CLASSES,
    fold,
    compute_road_profile,
    find_roads_in_reach,
    is_valid_height,
)
from tests.support.planar import BruteForceIndex, interpolate, to_lonlat
from tests.support.rows import assert_rows_close, group_by, mean
from tests.support.sampling import buildings_in_reach


def values(point):
    return *point.at, point.building.height, point.distance


def test_roads_within_reach(run, city):
    roads = BruteForceIndex(city.roads)
    pairs = (
        point
        for building in city.buildings
        for point in find_roads_in_reach(building, roads)
    )
    assert_rows_close(
        run(jobs.roads_within_reach),
        [(*p.key, p.distance, math.sqrt(p.squared)) for p in pairs],
    )


def test_road_points(run, city):
    assert_rows_close(
        run(jobs.road_points), [(*point.key, *values(point)) for point in city.points]
    )


def test_connector_lines(run, city):
    lines = run(jobs.connector_lines)
    assert sorted(line.line_id for line in lines) == list(range(1, len(lines) + 1))
    expected = [
        (*p.key, *p.at, *p.building.shape.centroid, p.line.length) for p in city.points
    ]
    assert_rows_close([line[:2] + line[3:] for line in lines], expected)


def test_road_profile(run, city):
    assert_rows_close(
        run(jobs.road_profile),
        [(road_id, *row) for road_id, row in city.profile.items()],
    )


def test_blocked_lines(run, city):
    assert_rows_close(
        run(jobs.blocked_lines),
        [(*p.key, len(city.in_sight[p.key]), *p.at) for p in city.blocked],
    )


def test_unobstructed_points(run, city):
    assert_rows_close(
        run(jobs.unobstructed_points),
        [(*point.key, *values(point)) for point in city.clear],
    )


def test_unobstructed_lines(run, city):
    unobstructed = (
        point for point in city.points if len(city.in_sight[point.key]) <= 1
    )
    assert_rows_close(
        run(jobs.unobstructed_lines),
        [(*p.key, *p.at, *p.building.shape.centroid) for p in unobstructed],
    )


def test_vehicle_road_points(run, city):
    roads = BruteForceIndex(
        road for road in city.eligible.rows if road.highway not in NON_VEHICLE_CLASSES
    )
    expected = [
        (*point.key, rank, *values(point))
        for building in city.buildings
        for rank, point in enumerate(find_roads_in_reach(building, roads)[:2], 1)
        if len(city.built.meeting(point.line)) <= 1
    ]
    assert_rows_close(run(jobs.vehicle_road_points), expected)


def test_shielding_by_height(run, city):
    expected = []
    for point in city.points:
        blockers = [
            building
            for building in city.in_sight[point.key]
            if building is not point.building
        ]
        tallest = max(
            (b for b in blockers if is_valid_height(b.height)),
            key=lambda b: (b.height, -b.id),
            default=None,
        )
        shielded = bool(tallest) and tallest.height >= point.building.height
        expected.append(
            (
                *point.key,
                len(blockers),
                tallest and tallest.id,
                tallest and tallest.height,
                shielded,
            )
        )
    assert_rows_close(run(jobs.shielding_by_height), expected)


def test_reach_sensitivity(run, city):
    candidates = [
        find_roads_in_reach(building, city.eligible, lambda b: 2 * b.height)
        for building in city.buildings
    ]
    expected = []
    for factor in (0.5, 1, 1.5, 2):
        in_reach = [
            [p for p in points if p.distance <= factor * p.building.height]
            for points in candidates
        ]
        for limit in (1, 2, 3):
            nearest = [point for points in in_reach for point in points[:limit]]
            distinct_counts = (len({point.key[i] for point in nearest}) for i in (0, 1))
            expected.append(
                (
                    factor,
                    limit,
                    len(nearest),
                    *distinct_counts,
                    sum(point.ratio for point in nearest),
                )
            )
    assert_rows_close(run(jobs.reach_sensitivity), expected)


def test_ground_metre_road_profile(run, city):
    def ground_scale(building):
        return math.cos(math.radians(to_lonlat(*building.shape.centroid)[1]))

    points = [
        p
        for b in city.buildings
        for p in find_roads_in_reach(
            b, city.eligible, lambda b: b.height / ground_scale(b)
        )[:2]
    ]
    for point in points:
        point.distance *= ground_scale(point.building)
    expected = [
        (road_id, *row)
        for road_id, row in compute_road_profile(city.roads, points).items()
    ]
    assert_rows_close(run(jobs.ground_metre_road_profile), expected)


def test_street_canyons(run, city):
    expected = []
    for road_id, points in group_by(city.clear, lambda point: point.road.id).items():
        sides = [[point for point in points if point.side == side] for side in (1, -1)]
        if all(sides):
            wall_height = mean(
                mean(point.building.height for point in side) for side in sides
            )
            width = sum(mean(point.distance for point in side) for side in sides)
            expected.append(
                (
                    road_id,
                    *map(len, sides),
                    wall_height,
                    width,
                    wall_height / max(width, 3),
                )
            )
    assert_rows_close(run(jobs.street_canyons), expected)


def test_street_exposure_by_name(run, city):
    roads = BruteForceIndex(
        road for road in city.eligible.rows if road.shape.length and fold(road.name)
    )
    expected = []
    for zone in city.level(6):
        for street, segments in group_by(
            roads.meeting(zone.shape), lambda road: fold(road.name)
        ).items():
            lengths = [road.shape.length for road in segments]
            exposures = [city.profile[road.id][3] or 0 for road in segments]
            weighted_mean = np.average(exposures, weights=lengths)
            expected.append(
                (
                    zone.fid,
                    street,
                    len(segments),
                    sum(lengths),
                    weighted_mean,
                    max(exposures),
                )
            )
    assert_rows_close(run(jobs.street_exposure_by_name), expected)


def test_worst_roads_per_neighbourhood(run, city):
    exposed = BruteForceIndex(road for road in city.roads if city.profile[road.id][0])
    expected = []
    for zone in city.level(10):
        worst = sorted(
            exposed.meeting(zone.shape),
            key=lambda road: (-round(city.profile[road.id][3], 6), road.id),
        )
        expected += [
            (zone.fid, n, road.id, road.name, city.profile[road.id][3])
            for n, road in enumerate(worst[:5], 1)
        ]
    assert_rows_close(run(jobs.worst_roads_per_neighbourhood), expected)


def test_retrofit_priority_buildings(run, city):
    main_road_points = (
        point
        for point in city.clear
        if point.road.highway in ("trunk", "primary", "secondary")
    )
    scores = {
        key: sum(p.ratio for p in group)
        for key, group in group_by(main_road_points, lambda p: p.building.id).items()
    }
    ranked_ids = sorted(scores, key=lambda key: (-round(scores[key], 6), key))
    cumulative_shares = np.cumsum([scores[key] for key in ranked_ids]) / sum(
        scores.values()
    )
    ranked = run(jobs.retrofit_priority_buildings)
    assert_rows_close(
        ranked,
        [
            (key, n + 1, scores[key], cumulative_shares[n])
            for n, key in enumerate(ranked_ids)
        ],
    )
    assert max(row.cumulative_share for row in ranked) == 1


def test_road_length_in_reach(run, city):
    roads = {road.id: road.shape for road in city.eligible.rows if road.shape.length}
    rows = run(jobs.road_length_in_reach)
    assert_rows_close(
        [row[:2] for row in rows],
        [(road_id, shape.length) for road_id, shape in roads.items()],
    )
    for road_id, length, covered_length in rows:
        estimated_length = 0
        for a, b in roads[road_id].edges:
            count = 1 + int(20 * math.dist(a, b))
            in_reach = buildings_in_reach(
                city.built,
                *interpolate(a, b, (np.arange(count) + 0.5) / count),
                needs_height=True,
            )
            estimated_length += math.dist(a, b) * in_reach.mean()
        assert 0 <= covered_length <= length
        assert covered_length == pytest.approx(estimated_length, abs=0.2, rel=1e-3)
