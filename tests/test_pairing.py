"""Tests for partition-local spatial joins, used when neither side can be broadcast."""

import math
import random
from itertools import product

import numpy as np
import pytest

from fallreach.functions import geometry as G
from fallreach.functions.batches import VALUES_PER_CHUNK, rechunk_by_size
from fallreach.operators.pairing import PairSpec, pairs_in_tasks
from fallreach.plans.exposure import roads_within_reach
from fallreach.session import BROADCAST_BYTES_SETTING
from tests.support.costs import measure_shuffled_rows
from tests.support.planar import Shape
from tests.support.rows import assert_rows_close, box, make_df


@pytest.fixture
def shuffling(spark):
    """Spark session with broadcasts disabled and Arrow batches small enough that one key's rows span several."""
    settings = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("extra", ["array(string(a))", "map(0, string(a))"])
def test_intersecting_boxes_with_same_join_key_are_paired_once(shuffling, extra):
    rng = random.Random(3)

    def make_box_rows():
        squares = (
            (rng.randint(0, 12), rng.randint(0, 12), rng.choice([0, 1, 5]))
            for _ in range(90)
        )
        boxes = [(x, y, x + size, y + size) for x, y, size in squares] + [
            (-math.inf, 3, math.inf, 3)
        ]
        return [(i, i % 3, *map(float, bounds)) for i, bounds in enumerate(boxes)]

    inputs = (make_box_rows(), make_box_rows())
    bbox_cols = [[f"{side}_{field}" for field in G.BOX_FIELDS] for side in "ab"]
    schemas = (
        f"{side} int, key int, {' double, '.join(cols)} double"
        for side, cols in zip("ab", bbox_cols)
    )
    null_bbox_row = (-1, 0, 0.0, 0.0, None, None)
    left_df, right_df = (
        shuffling.createDataFrame([*rows, null_bbox_row], schema)
        for rows, schema in zip(inputs, schemas)
    )
    pairs_df = pairs_in_tasks(
        left_df.selectExpr("*", f"{extra} AS extra"),
        right_df,
        ["key"],
        bbox_cols,
        PairSpec(["extra", "b"]),
    )
    expected = [
        (str(a[0]), b[0])
        for a, b in product(*inputs)
        if a[1] == b[1]
        and a[2] <= b[4]
        and b[2] <= a[4]
        and a[3] <= b[5]
        and b[3] <= a[5]
    ]
    assert_rows_close(pairs_df.selectExpr("extra[0]", "b").collect(), expected)


def test_rechunk_limits_pairs_per_chunk_for_large_geometry():
    sizes = np.array([VALUES_PER_CHUNK / 4, *[10] * 99])
    pairs = np.array([[0] * 99, range(1, 100)])
    chunks = list(rechunk_by_size(np.hsplit(pairs, [1, 1, 50]), sizes))
    assert np.array_equal(np.hstack(chunks), pairs)
    assert max(chunk.shape[1] for chunk in chunks) == 4


def test_roads_within_reach_shuffles_each_building_about_once(shuffling):
    positions = list(product(range(100, 900, 40), repeat=2))
    buildings = [
        (i, 90.0, box(x, y, x + 10, y + 10)) for i, (x, y) in enumerate(positions)
    ]
    layers = (
        make_df(shuffling, "id bigint, height double, geom shape", buildings),
        make_df(
            shuffling, "id bigint, geom shape", [(7, Shape.line((0, 40), (1000, 40)))]
        ),
    )
    actual, shuffled_count = measure_shuffled_rows(
        shuffling, lambda: roads_within_reach(*layers).collect()
    )
    expected = [(i, 7, 60, x + 5, 40) for i, (x, y) in enumerate(positions) if y == 100]
    assert_rows_close(
        [
            (row.building_id, row.road_id, row.distance_to_road, row.x, row.y)
            for row in actual
        ],
        expected,
    )
    assert 0 < shuffled_count < 1.5 * len(buildings)
