"""Tests for the correctness and cost of pairwise layer overlap counts."""

from itertools import permutations, product

import pytest

from fallreach.functions.geometry import WEB_MERCATOR
from fallreach.operators import box_join
from fallreach.operators.spatial_join import (
    JoinSide,
    prepare_right_side,
    intersecting_attributes,
)
from fallreach.plans.overlaps import overlap_matrix
from fallreach.session import BROADCAST_BYTES_SETTING
from tests.support.planar import Shape
from tests.support.rows import assert_rows_close, box, make_df, explain_plan
from tests.support.town import make_star


@pytest.fixture
def shuffling(spark):
    spark.conf.set(BROADCAST_BYTES_SETTING, "0")
    yield spark
    spark.conf.unset(BROADCAST_BYTES_SETTING)


def expected_counts(shapes_by_layer):
    def count_overlaps(left, right):
        match_counts = [
            sum(bool(a and b and a.meets(b)) for b in shapes_by_layer[right])
            for a in shapes_by_layer[left]
        ]
        return (
            left,
            right,
            WEB_MERCATOR,
            sum(match_counts),
            len(match_counts) - match_counts.count(0),
            match_counts.count(0),
        )

    return [count_overlaps(*pair) for pair in permutations(shapes_by_layer, 2)]


def test_largest_layer_is_exploded_into_grid_cells_once(spark, monkeypatch):
    houses = [
        box(x + 9, y + 9, x + 20, y + 20)
        for x, y in product(range(0, 640, 32), repeat=2)
    ]
    shapes_by_layer = {
        "roads": [Shape.line((1, 10), (200, 10))] * 2
        + [Shape.line((10, 1), (10, 99)), None],
        "zones": [
            make_star(-9e5, 0, 9e5 + 300, 70),
            box(1, 1, 100, 100),
            box(50, 50, 120, 120),
        ],
        "houses": [*houses, houses[0], None],
        "lakes": [],
    }
    cell_row_counts = []
    original_cells = box_join._cells
    monkeypatch.setattr(
        box_join,
        "_cells",
        lambda *args: cell_row_counts.append(original_cells(*args).count())
        or original_cells(*args),
    )
    actual_df = overlap_matrix(
        {
            name: make_df(spark, "id int, geom shape", enumerate(shapes))
            for name, shapes in shapes_by_layer.items()
        }
    )
    assert_rows_close(actual_df.collect(), expected_counts(shapes_by_layer))
    assert len(houses) < sum(cell_row_counts) < 1.2 * len(houses)


def test_large_layers_join_without_materializing_geometry_pairs(shuffling):
    houses = [(1, box(1, 1, 9, 9))] * 2 + [
        (None, box(90, 90, 99, 99)),
        (2, None),
        (3, box(0, -9, 5, -5)),
    ]
    left = JoinSide(make_df(shuffling, "id int, geom shape", houses), WEB_MERCATOR)
    right = prepare_right_side(
        make_df(
            shuffling,
            "zone int, geom shape",
            [(7, box(0, 0, 90, 90)), (None, box(9, 9, 20, 20))],
        )
    )
    pairs_df = intersecting_attributes(left, right)
    plan = explain_plan(pairs_df)
    assert "Join" not in plan and "ArrowEvalPython" not in plan
    assert_rows_close(
        pairs_df.collect(), [(1, 7), (1, 7), (1, None), (1, None), (None, 7)]
    )


def test_large_layers_count_duplicates_and_null_geometries_but_not_same_layer_pairs(
    shuffling,
):
    shapes_by_layer = {
        "roads": [Shape.line((1, 10), (2500, 10))] * 2
        + [Shape.line((10, 1), (10, 99)), None],
        "zones": [box(1, 1, 2100, 100), box(50, 50, 120, 120), box(-9e4, -9e4, 10, 10)],
        "houses": [box(x, 10, x + 20, 60) for x in (0, 0, 15, 120, 2040, 3000)]
        + [None],
        "lakes": [],
    }
    layers = {
        name: make_df(shuffling, "id int, geom shape", product([None], shapes))
        for name, shapes in shapes_by_layer.items()
    }
    assert_rows_close(
        overlap_matrix(layers).collect(), expected_counts(shapes_by_layer)
    )
