"""Tests comparing streaming jobs with reference implementations, in normal runs and after crash recovery."""

from datetime import UTC, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from fallreach.queries import streams as jobs
from fallreach.sources import keyed_layers
from fallreach.sources.tables import Tables
from fallreach.streaming.edits import ExposureAlerts, HeightJumps, ZoneBuildingStock
from fallreach.streaming.footprints import FootprintTiles
from fallreach.streaming.zone_counts import EditActivity, PlaceZoneCounts
from tests.support.city import find_roads_in_reach, is_valid_height
from tests.support.planar import BruteForceIndex
from tests.support.rows import assert_rows_close, group_by, mean


def footprint_totals(city):
    for url, lines in group_by(city.listed_lines, lambda row: row.url).items():
        valid_rows = [row for row in lines if row.shape]
        yield url, len(valid_rows), len(lines) - len(valid_rows), sum(
            row.osm for row in valid_rows
        ), sum(row.shape.area for row in valid_rows)


def place_counts(city):
    zone_index = BruteForceIndex(city.level(10), "stored")
    rows_by_zone = {}
    for row in (row for row in city.clean_records if row.fsq_place_id):
        for zone in zone_index.holding((row.longitude, row.latitude)):
            rows_by_zone.setdefault(zone.fid, []).append(row)
    for fid, rows in rows_by_zone.items():
        last_refreshed = max(
            (row.date_refreshed for row in rows if row.date_refreshed), default=None
        )
        closed_ids = {row.fsq_place_id for row in rows if row.date_closed}
        yield fid, len({row.fsq_place_id for row in rows}), len(
            closed_ids
        ), last_refreshed


def alerts(city):
    for edit in (edit for edit in city.ordered_edits if edit.edit_type != "delete"):
        event_time = edit.edited_at.astimezone().replace(tzinfo=None)
        for point in find_roads_in_reach(
            SimpleNamespace(**vars(edit), id=edit.edit_id), city.eligible
        )[:2]:
            if round(point.ratio, 6) >= 5:
                yield *point.key, edit.building_id, event_time, point.distance, point.ratio


def building_stock(city):
    for zone in city.level(10):
        buildings = city.edited.centred_in[zone.fid]
        yield zone.fid, len(buildings), mean(
            building.height
            for building in buildings
            if is_valid_height(building.height)
        )


def edit_activity(city):
    district_index = BruteForceIndex(city.level(6))
    edits_by_zone_day = {}
    for edit in (edit for edit in city.ordered_edits if edit.shape):
        for zone in district_index.holding(edit.shape.centroid):
            edits_by_zone_day.setdefault(
                (zone.fid, edit.edited_at.astimezone(UTC).date()), []
            ).append(edit)
    for key, edits in edits_by_zone_day.items():
        on_time = [
            edit
            for edit in edits
            if edit.published_at - edit.edited_at <= timedelta(hours=24)
        ]
        distinct_counts = len({edit.building_id for edit in on_time}), len(
            {edit.editor_id for edit in on_time}
        )
        yield *key, len(on_time), *distinct_counts, len(edits) - len(on_time)


def height_jumps(city):
    latest_heights = {
        building.id: building.height
        for building in city.buildings
        if is_valid_height(building.height) and building.height
    }
    for edit in city.ordered_edits:
        if edit.edit_type != "delete" and is_valid_height(edit.height) and edit.height:
            previous_height, latest_heights[edit.building_id] = (
                latest_heights.get(edit.building_id),
                edit.height,
            )
            if (
                previous_height
                and not previous_height / 2 < edit.height < previous_height * 2
            ):
                yield edit.edit_id, edit.building_id, edit.editor_id, previous_height, edit.height


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.stream_footprint_tiles, footprint_totals),
        (jobs.stream_place_zone_counts, place_counts),
        (jobs.stream_exposure_alerts, alerts),
        (jobs.stream_zone_building_stock, building_stock),
        (jobs.stream_edit_activity, edit_activity),
        (jobs.stream_height_jumps, height_jumps),
    ],
)
def test_replayed_stream_matches_reference(run, city, job, expected):
    assert_rows_close(run(job), expected(city), tolerance=1e-4)


@pytest.mark.parametrize(
    ("job_class", "inputs", "expected"),
    [
        (FootprintTiles, ["manifest", "buildings"], footprint_totals),
        (PlaceZoneCounts, ["zones"], place_counts),
        (ExposureAlerts, ["roads"], alerts),
        (ZoneBuildingStock, ["zones", "buildings"], building_stock),
        (EditActivity, ["zones"], edit_activity),
        (HeightJumps, ["buildings"], height_jumps),
    ],
)
def test_restart_after_crash_with_out_of_order_input(
    spark, city, tmp_path, job_class, inputs, expected
):
    class CrashingJob(job_class):
        """Job that fails after writing its second micro-batch, before Spark commits it to the checkpoint."""

        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash")

    tables = Tables(spark, str(city.folder))
    tables.scan(job_class.table).repartition(2).write.parquet(str(tmp_path / "feed"))
    job_args = *(getattr(tables, name) for name in inputs), str(tmp_path / "job")
    job = job_class(*job_args)
    stream_df = job.read_feed(str(tmp_path / "feed"), files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingJob(*job_args).catch_up(stream_df)
    assert_rows_close(job.catch_up(stream_df).collect(), expected(city), tolerance=1e-4)
    if job_class is FootprintTiles:
        assert job.footprints.read().count() + job.rejected.read().count() == len(
            city.listed_lines
        )


def test_live_counts_recover_from_crash_in_aggregation_query(spark, city, tmp_path):
    class CrashingJob(PlaceZoneCounts):
        def store_counts(self, updates_df, batch_id):
            super().store_counts(updates_df, batch_id)
            raise RuntimeError("made-up crash")

    tables = Tables(spark, str(city.folder))
    feed_path = str(tmp_path / "feed")
    job = PlaceZoneCounts(tables.zones, str(tmp_path / "job"))
    tables.places.sample(0.5, 1).write.parquet(feed_path)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingJob(tables.zones, job.folder).start(
            job.read_feed(feed_path), 2
        ).awaitTermination()
    tables.places.write.parquet(feed_path, "append")
    queries = job.start(job.read_feed(feed_path))
    for query in queries:
        query.processAllAvailable()
    queries.stop()
    assert_rows_close(job.result().collect(), place_counts(city))


def test_stream_with_broadcast_disabled(scaled_out, run, city):
    assert_rows_close(run(jobs.stream_place_zone_counts), place_counts(city))


def test_single_edit_writes_only_affected_rows(spark, city, tmp_path):
    tables = Tables(spark, str(city.folder))
    buildings_in_zones = (
        b for zone in city.level(10) for b in city.centred_in[zone.fid]
    )
    building = next(
        b for b in buildings_in_zones if is_valid_height(b.height) and b.height
    )
    edit_df = tables.buildings.filter(col("id") == building.id).selectExpr(
        *(
            "1L AS edit_id",
            "id AS building_id",
            "'modify' AS edit_type",
            "now() AS edited_at",
        ),
        *("3 * height AS height", "geom"),
    )
    edit_df.repartition(1).write.parquet(str(tmp_path / "feed"))
    stock_job = ZoneBuildingStock(
        tables.zones, tables.buildings, str(tmp_path / "stock")
    )
    jumps_job = HeightJumps(tables.buildings, str(tmp_path / "jumps"))
    for job in (stock_job, jumps_job):
        job.catch_up(job.read_feed(str(tmp_path / "feed")), state_partitions=2)
    zone_rows, verdict_rows = (
        table.layer.read(table.layer.folders()[-1:]).collect()
        for table in (stock_job.totals, jumps_job.verdicts)
    )
    expected_zones = [
        (zone.fid,) for zone in city.level(10) if building in city.centred_in[zone.fid]
    ]
    assert_rows_close([(row.fid,) for row in zone_rows], expected_zones)
    assert [row.edit_id for row in verdict_rows] == [1]
    assert list(
        tmp_path.glob("jumps/progress/state/**/*.changelog")
    ), "the state is not kept in RocksDB"


def test_height_readings_are_compacted_across_batches(
    spark, city, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_layers, "MOST_CHANGE_SETS", 2)
    tables = Tables(spark, str(city.folder))
    job = HeightJumps(tables.buildings, str(tmp_path))
    assert_rows_close(job.replay(tables, batches=5).collect(), height_jumps(city))
    assert all(len(job.layer(name).folders()) <= 2 for name in ("readings", "verdicts"))
