"""Tests comparing place jobs with brute-force reference implementations."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from fallreach.queries import places as jobs
from tests.support.city import fold, is_valid_height
from tests.support.planar import BruteForceIndex
from tests.support.rows import assert_rows_close, connected_components, group_by


def test_places_in_zones(run, city):
    zone_index = BruteForceIndex(city.zones, "stored")
    expected = []
    for place in city.places:
        containing_zones = zone_index.holding((place.longitude, place.latitude))
        min_fids = (
            min(
                (z.fid for z in containing_zones if z.admin_level == level),
                default=None,
            )
            for level in (4, 6, 10)
        )
        expected.append((place.id, *min_fids, len(containing_zones)))
    assert_rows_close(run(jobs.places_in_zones), expected)


def test_zone_category_mix(run, city):
    zone_index, zone_categories = BruteForceIndex(city.level(10), "stored"), []
    for place in city.open_places():
        if containing_zones := zone_index.holding((place.longitude, place.latitude)):
            categories = {label.split(" > ")[0] for label in place.labels} or {
                "unknown"
            }
            zone_categories += [
                (min(zone.fid for zone in containing_zones), category)
                for category in categories
            ]
    zone_totals, category_totals = (
        Counter(pair[i] for pair in zone_categories) for i in (0, 1)
    )
    expected = [
        (
            fid,
            category,
            count,
            count / zone_totals[fid],
            count
            / zone_totals[fid]
            / (category_totals[category] / len(zone_categories)),
        )
        for (fid, category), count in Counter(zone_categories).items()
    ]
    assert_rows_close(run(jobs.zone_category_mix), expected)


def test_snap_places_to_roads(run, city):
    road_index = BruteForceIndex(
        road for road in city.roads if getattr(road, "class") == "highway"
    )
    expected = []
    for place in city.places:
        for radius in (60, 500):
            nearest_points = (
                (road.id, road.shape.nearest(place.at)[1])
                for road in road_index.near(place.shape, radius)
            )
            snaps = [
                (road_id, *point, math.dist(point, place.at))
                for road_id, point in nearest_points
                if math.dist(point, place.at) <= radius
            ]
            if snaps:
                break
        expected.append(
            (
                place.id,
                *min(
                    snaps,
                    key=lambda snap: (round(snap[3], 6), snap[0]),
                    default=[None] * 4,
                ),
            )
        )
    assert_rows_close(run(jobs.snap_places_to_roads), expected)


def test_places_within_fall_reach(run, city):
    expected = []
    for place in city.open_places():
        candidates = [
            (b, b.shape.distance(place.shape))
            for b in city.built.near(place.shape, city.built.reaches)
        ]
        threats = [
            (b.height, distance)
            for b, distance in candidates
            if is_valid_height(b.height) and 0 < distance <= b.height
        ]
        host_building_id = min(
            (building.id for building, distance in candidates if distance == 0),
            default=None,
        )
        max_height = max((t[0] for t in threats), default=None)
        min_distance = min((t[1] for t in threats), default=None)
        expected.append(
            (place.id, host_building_id, len(threats), max_height, min_distance)
        )
    assert_rows_close(run(jobs.places_within_fall_reach), expected)


def test_nearest_open_spaces(run, city):
    spaces = sorted(city.open_places("Outdoors > "), key=lambda place: place.id)
    expected = []
    coords = np.array([complex(*place.at) for place in spaces])
    for building in city.built.rows:
        distances = np.abs(coords - complex(*building.shape.centroid))
        nearest = np.argsort(distances.round(6), kind="stable")[:3]
        expected += [
            (building.id, rank, spaces[index].id, distances[index])
            for rank, index in enumerate(nearest, 1)
        ]
    assert_rows_close(run(jobs.nearest_open_spaces), expected)


def test_assembly_site_selection(run, city):
    coverage_by_site = {
        place.id: {
            b.id
            for b in city.built.near(place.shape, 300)
            if math.dist(b.shape.centroid, place.at) <= 300
        }
        for place in city.open_places("Outdoors > ")
    }
    covered, expected = set(), []
    for rank in range(1, 11):
        best_site = min(
            coverage_by_site,
            key=lambda site: (-len(coverage_by_site[site] - covered), site),
        )
        if newly_covered := coverage_by_site[best_site] - covered:
            covered |= newly_covered
            expected.append((rank, best_site, len(newly_covered), len(covered)))
    assert_rows_close(run(jobs.assembly_site_selection), expected)


def test_duplicate_places(run, city):
    places_by_name = group_by(
        (place for place in city.places if fold(place.name)),
        lambda place: fold(place.name),
    )
    pairs = (
        pair for group in places_by_name.values() for pair in combinations(group, 2)
    )
    components = connected_components(
        (p.id for p in city.places),
        ((a.id, b.id) for a, b in pairs if math.dist(a.at, b.at) <= 50),
    )
    assert_rows_close(
        run(jobs.duplicate_places),
        [
            (place_id, min(members), len(members))
            for place_id, members in components.items()
        ],
    )
