"""Test Monte Carlo road blockage on a network small enough to compute the probabilities by hand."""

import pytest

from fallreach.functions.trials import Trials
from fallreach.plans.isolation import isolation_risk
from tests.support.planar import Shape
from tests.support.rows import assert_rows_close, make_df

# Each street's path and the IDs of buildings that can block it. 1 and 2 are independent routes from the
# hospital, but one building blocks both 3 and 4. Street 6 is disconnected, and street 7 has zero length.
STREETS = {
    1: ([(0, 0), (500, 0)], [10]),
    2: ([(0, 0), (250, 90), (500, 0)], [11, 12]),
    3: ([(500, 0), (1000, 0)], [13]),
    4: ([(500, 0), (750, 90), (1000, 0)], [13]),
    5: ([(1000, -50), (1000, 0), (1000, 50)], []),
    6: ([(0, 900), (50, 900)], []),
    7: ([(0, 0), (0, 0)], [14]),
}


def collect_isolation_risks(
    spark, hospitals=((1.0, 1.0),), probability=0.5, seed=0, step=1
):
    streets = list(STREETS.items())[::step]
    road_rows = [
        (road_id, "highway", "residential", Shape.line(*path))
        for road_id, (path, _) in streets
    ]
    hazard_rows = [
        (building_id, road_id)
        for road_id, (_, building_ids) in streets
        for building_id in building_ids
    ]
    roads_df = make_df(
        spark, "id long, class string, highway string, geom shape", road_rows
    )
    hazards_df = make_df(spark, "building_id long, road_id long", hazard_rows)
    hospitals_df = make_df(spark, "x double, y double", hospitals)
    return sorted(
        isolation_risk(
            roads_df, hazards_df, hospitals_df, probability, Trials(seed=seed)
        ).collect()
    )


def test_probabilities_reflect_shared_and_independent_hazards_and_seed(spark):
    rows = collect_isolation_risks(spark)
    both_blocked_prob = 0.5 * 0.75
    isolation_probs = {
        1: 0,
        2: 0,
        3: both_blocked_prob,
        4: both_blocked_prob,
        5: 1 - (1 - both_blocked_prob) * 0.5,
        6: 1,
        7: 0,
    }
    expected = [
        (
            road_id,
            len(building_ids),
            1 - 0.5 ** len(building_ids),
            isolation_probs[road_id],
        )
        for road_id, (_, building_ids) in STREETS.items()
    ]
    assert_rows_close(rows, expected, tolerance=0.04)
    assert [
        row.isolated_chance for row in rows if isolation_probs[row.road_id] in (0, 1)
    ] == [0, 0, 1, 0]
    assert (
        collect_isolation_risks(spark, step=-1)
        == rows
        != collect_isolation_risks(spark, seed=1)
    )


def test_all_streets_are_isolated_without_hospitals(spark):
    assert [
        row.isolated_chance for row in collect_isolation_risks(spark, hospitals=[])
    ] == [1] * len(STREETS)


def test_invalid_trial_parameters_raise():
    with pytest.raises(ValueError):
        Trials(100)
    with pytest.raises(ValueError):
        Trials().drawn("id", 1.5)
