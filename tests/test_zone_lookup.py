"""Test the shuffle volume of a zone lookup when the zones exceed the broadcast threshold."""

from itertools import product

from fallreach.operators import zone_join
from fallreach.session import BROADCAST_BYTES_SETTING
from tests.support.rows import assert_rows_close, make_df
from tests.support.town import make_star


def test_large_zone_does_not_replicate_distant_points(spark, monkeypatch):
    zones = [(i, make_star(500 * i, 0, 400, 60)) for i in range(6)] + [
        (6, make_star(-9e5, 0, 5e4, 300))
    ]
    coords = [
        *product(range(0, 2000, 50), range(-400, 400, 100)),
        (-9e5, 0),
        (-9e5 + 100, 4e4),
    ]
    points = spark.createDataFrame(
        [(i, *map(float, xy)) for i, xy in enumerate(coords)],
        "id int, x double, y double",
    )
    row_counts, real_join = [], zone_join.join_crowded
    monkeypatch.setattr(
        zone_join,
        "join_crowded",
        lambda *args: row_counts.append(args[0].count()) or real_join(*args),
    )

    spark.conf.set(BROADCAST_BYTES_SETTING, "40000")
    try:
        actual = (
            zone_join.ZoneIndex(make_df(spark, "fid int, geom shape", zones))
            .locate(points)
            .select("id", "fid")
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES_SETTING)
    expected = [
        (i, fid)
        for (i, xy), (fid, zone) in product(enumerate(coords), zones)
        if zone.holds(xy)
    ]
    assert_rows_close(actual.collect(), expected)
    assert len(coords) <= sum(row_counts) < 1.1 * len(coords)
