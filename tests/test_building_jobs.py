"""Test building neighbourhood and edit jobs against pure-Python reference implementations."""

import math

from fallreach.plans.buildings import fill_heights
from tests.support.rows import assert_rows_close, box, make_df, mean


def test_fill_heights_propagates_from_both_ends_of_long_building_row(spark):
    houses = [
        (n, {0: 6.0, 40: 18.0}.get(n), box(15 * n, 0, 15 * n + 15, 9))
        for n in range(41)
    ]
    filled = fill_heights(
        make_df(spark, "id bigint, height double, geom shape", houses)
    )
    assert_rows_close(
        filled.collect(),
        [
            (n, 6 if n < 20 else 12 if n == 20 else 18, min(n, 40 - n))
            for n in range(41)
        ],
    )
