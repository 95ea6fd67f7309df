"""Test hex grid, heat map and clustering jobs against reference implementations."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from fallreach.queries import grids as jobs
from tests.support.planar import BruteForceIndex, to_lonlat
from tests.support.rows import assert_rows_close, connected_components, group_by, ratio


def test_planar_hex_exposure(run, city):
    def hex_centre(q, r):
        return 100 * math.sqrt(3) * (q + r / 2), 150 * r

    def hex_neighbourhood(q, r):
        return [
            (q + dq, r + dr)
            for dq, dr in product((-1, 0, 1), repeat=2)
            if abs(dq + dr) < 2
        ]

    def point_to_cell(point):
        r = round(point.at[1] / 150)
        approx_cell = round(point.at[0] / (100 * math.sqrt(3)) - r / 2), r
        return min(
            hex_neighbourhood(*approx_cell),
            key=lambda cell: (math.dist(hex_centre(*cell), point.at), cell[::-1]),
        )

    points_by_cell = group_by(city.clear, point_to_cell)
    ratio_sums = Counter(
        {
            cell: sum(point.ratio for point in cell_points)
            for cell, cell_points in points_by_cell.items()
        }
    )
    cells = {neighbour for cell in ratio_sums for neighbour in hex_neighbourhood(*cell)}
    expected = [
        (
            *cell,
            len(points_by_cell[cell]),
            ratio_sums[cell],
            sum(ratio_sums[neighbour] for neighbour in hex_neighbourhood(*cell)) / 7,
        )
        for cell in cells
    ]
    assert_rows_close(run(jobs.planar_hex_exposure), expected)


def test_exposure_heat_map(run, city):
    counts = Counter(
        (math.floor(point.at[0] / 50), math.floor(point.at[1] / 50))
        for point in city.clear
    )
    cells = {
        (i + di, j + dj) for i, j in counts for di, dj in product((-1, 0, 1), repeat=2)
    }
    rows = run(jobs.exposure_heat_map)
    assert_rows_close(
        [row[:3] for row in rows], [(*cell, counts[cell]) for cell in cells]
    )
    x, y, weight = np.array([(*point.at, point.ratio) for point in city.clear]).T
    for i, j, _, heat in rows:
        expected_heat = (
            weight * np.exp(-((x - 50 * i - 25) ** 2 + (y - 50 * j - 25) ** 2) / 5000)
        ).sum()
        assert heat == pytest.approx(expected_heat, abs=1e-3)


def test_exposure_clusters(run, city):
    exposed_index = BruteForceIndex(
        point for point in city.clear if round(point.ratio, 6) >= 3
    )
    neighbours = {
        point.key: [
            other.key
            for other in exposed_index.near(point.shape, 31)
            if round(math.dist(point.at, other.at), 6) <= 30
        ]
        for point in exposed_index.rows
    }
    core_keys = {key for key in neighbours if len(neighbours[key]) >= 4}
    clusters = connected_components(
        core_keys, ((a, b) for a in core_keys for b in neighbours[a] if b in core_keys)
    )
    expected = []
    for key in neighbours:
        cluster_id = min(
            (min(clusters[other]) for other in neighbours[key] if other in core_keys),
            default=None,
        )
        expected.append(
            (
                *key,
                "core" if key in core_keys else "border" if cluster_id else "noise",
                *(cluster_id or (None, None)),
            )
        )
    assert_rows_close(run(jobs.exposure_clusters), expected)
