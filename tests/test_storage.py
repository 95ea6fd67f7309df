"""Tests for layer storage, ingestion and pipeline runs: idempotency, resumption and failure handling."""

import bz2
import gzip
import math
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from fallreach import session
from fallreach.functions.geometry import GEOMETRY
from fallreach.operators.shapes import points_from_lonlat
from fallreach.plans import conflation, exposure
from fallreach.plans.city import CityRun
from fallreach.sources import database, keyed_layers, places, window_store
from fallreach.sources.layers import Layer, LayerExistsError, read_layer, write_layer
from fallreach.sources.tables import Tables
from tests.support.rows import assert_rows_close, box, make_df, explain_plan, ring
from tests.support.town import CITY


@pytest.fixture
def tables(spark, city):
    return Tables(spark, str(city.folder))


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    assert session.unique_folder_path(spark, "any").startswith(
        spark.conf.get(session.CHECKPOINT_SETTING)
    )


def test_failed_write_preserves_existing_layer(spark, tmp_path):
    layer = Layer(spark, tmp_path / "odd [name]")
    layer.write(spark.range(5))
    with pytest.raises(SparkRuntimeException):
        layer.write(
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('made-up failure'), id) AS id"
            ),
            "replace",
        )
    assert layer.read().count() == 5
    assert layer.replace(layer.read().filter("id > 2")).count() == 2
    assert [Path(folder).exists() for folder in layer.superseded_folders()] == [True]


def test_append_requires_matching_columns_and_skips_committed_labels(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    assert [
        layer.write(spark.range(3), "append", label) for label in ("a-1", "b", "a-1")
    ] == [3, 3, None]
    with pytest.raises(ValueError, match="columns differ"):
        layer.write(spark.range(3).toDF("other"), "append")


def test_read_layer_normalizes_column_names_and_crs(spark, tmp_path):
    df = make_df(spark, "ogc_fid bigint, geometry shape", [(4, box(0, 0, 1, 1))])
    write_layer(df, str(tmp_path / "layer"))
    df.write.parquet(str(tmp_path / "plain"))
    for source in ("layer", "plain"):
        actual_df = read_layer(
            spark, str(tmp_path / source), "geometry", "ogc_fid", 4326
        )
        assert actual_df.select("id", "geom.srid").collect() == [(4, 4326)]


@pytest.mark.parametrize("partitions", [None, "kind"])
def test_plain_parquet_files_are_treated_as_existing_layer(spark, tmp_path, partitions):
    old_df, new_df = (
        spark.range(count).withColumn("kind", lit("house")) for count in (320, 3)
    )
    target = str(tmp_path / "plain")
    old_df.write.parquet(target, partitionBy=partitions)
    with pytest.raises(LayerExistsError):
        write_layer(new_df, target, "create")
    expected = {"create_if_absent": (None, 320), "append": (3, 323), "replace": (3, 3)}
    assert {
        mode: (write_layer(new_df, target, mode), read_layer(spark, target).count())
        for mode in expected
    } == expected
    assert Layer(spark, target).superseded_folders()[-1] == target


def test_layer_can_be_registered_as_view_and_read_by_name(spark, tmp_path):
    counts = []
    for mode in ("create", "append", "replace"):
        write_layer(spark.range(4), str(tmp_path), mode, view="published_layer")
        counts.append(read_layer(spark, "table:published_layer").count())
    assert counts == [4, 8, 4]


def test_merges_are_commutative_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_layers, "MOST_CHANGE_SETS", 2)
    table = keyed_layers.KeyedLayer(Layer(spark, tmp_path), ["key"], ["version"])
    batches = [
        [(1, 5), (2, None)],
        [(1, 4), (2, 1), (3, 1), (3, 2)],
        [(2, 1), (3, 2)],
        [(2, None), (3, 9)],
    ]
    assert [
        table.merge(spark.createDataFrame(rows, "key int, version int"))
        for rows in batches
    ] == [2, 2, 0, 1]
    assert dict(table.read().collect()) == {1: 5, 2: 1, 3: 9}
    assert len(table.layer.folders()) <= 2


def test_compaction_rewrites_base_only_when_changes_reach_comparable_size(
    spark, tmp_path
):
    table = keyed_layers.LastWriteWinsLayer(Layer(spark, tmp_path), ["id"])
    table.put(spark.range(1000).withColumn("value", lit(0)))
    (base_folder,) = table.layer.folders()
    for version in range(1, 41):
        table.put(
            spark.range(version % 30, version % 30 + 1, 1, 1).withColumn(
                "value", lit(version)
            )
        )
        assert (
            table.layer.folders()[0] == base_folder
            and len(table.layer.folders()) <= keyed_layers.MOST_CHANGE_SETS
        )
    assert dict(table.read().collect()) == dict.fromkeys(range(1000), 0) | {
        n % 30: n for n in range(1, 41)
    }
    while table.layer.folders()[0] == base_folder:
        table.put(spark.range(700, 1200).withColumn("value", lit(-1)))
    assert table.layer.read().count() == 1200


def test_upsert_places_is_order_independent_and_idempotent(spark, tables, tmp_path):
    bulk_table, incremental_table = (
        places.place_table(spark, str(tmp_path / name)) for name in ("a", "b")
    )
    places.upsert_places(bulk_table, tables.places)
    old_df, new_df = keyed_layers.split_into_periods(tables.places, "date_refreshed", 2)
    assert [
        places.upsert_places(incremental_table, batch_df) > 0
        for batch_df in (new_df, old_df, new_df)
    ] == [True, True, False]
    assert_rows_close(
        incremental_table.read().collect(), bulk_table.read().collect(), tolerance=0
    )


def test_place_ingestion_pushes_down_filters_and_appends_with_new_ids(
    spark, tables, city, tmp_path
):
    assert (
        "GreaterThanOrEqual(latitude,35.71"
        in explain_plan(places.clean_places(tables.places)).split("PushedFilters")[1]
    )
    counts = [
        places.ingest_places(
            spark, f"{city.folder}/pla*.parquet", places.STUDY_BOX, str(tmp_path)
        )
        for _ in range(2)
    ]
    stored_df = Layer(spark, tmp_path).read()
    assert counts == [len(city.clean_records)] * 2
    assert stored_df.select("id").distinct().count() == sum(counts)
    assert stored_df.select("geom.kind", "geom.srid").distinct().collect() == [
        (1, 4326)
    ]


def test_postgis_export_encodes_geometry_and_array_columns(spark):
    target = database.Database(
        spark, "jdbc:postgresql://made-up.invalid/maps", postgis=True
    )
    rows = [
        (["a,b", 'say "hi" \\', None], 29.0, 41.5),
        ([], 1.0, 2.0),
        (None, 1.0, 2.0),
    ]
    tagged_df = spark.createDataFrame(rows, "tags array<string>, x double, y double")
    points_df = points_from_lonlat(tagged_df, "x", "y").drop("y")
    assert database.create_table_sql(target, "places", points_df) == (
        'CREATE TABLE "places" ("id" BIGINT PRIMARY KEY, "tags" TEXT[], "x" DOUBLE PRECISION,'
        ' "geom" GEOMETRY(Point, 4326))'
    )
    db_rows = database.to_database_rows(target, points_df).collect()
    assert [row.tags for row in db_rows] == [
        r'{"a,b","say \"hi\" \\",NULL}',
        "{}",
        None,
    ]
    assert db_rows[0].geom == "SRID=4326;POINT (29.0 41.5)"


def test_read_window_prunes_distant_partitions(spark, tmp_path):
    shapes = [
        (n, box(40_000 * n, 16_380, 40_000 * n + 9, 16_390)) for n in range(6)
    ] + [(6, box(0, 0, 2e5, 2e4)), (7, None)]
    layer = Layer(spark, tmp_path)
    assert (
        window_store.write_by_location(
            make_df(spark, "id bigint, geom shape", shapes), layer
        )
        == 8
    )
    for distant_file in tmp_path.glob("*/region_x=12/*/*.parquet"):
        distant_file.write_text(
            "made-up damage, which only a read of this file would notice"
        )
    assert {
        row.id
        for row in window_store.read_window(
            layer, 79_000, 16_390, 80_000, 17_000
        ).collect()
    } == {2, 6}


def test_city_run_fails_fast_on_invalid_input(tables, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns height"):
        CityRun(
            tables.zones,
            tables.roads,
            tables.buildings.drop("height"),
            tables.height_footprints,
            CITY,
            str(tmp_path),
        )
    with pytest.raises(ValueError, match="no zone is named"):
        CityRun.of(tables, "Atlantis", str(tmp_path)).run()
    assert not list(tmp_path.iterdir())


def test_city_run_resumes_after_failure_and_is_idempotent(
    tables, city, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(exposure, "blocked_lines", lambda *_: 1 / 0)
        CityRun.of(tables, CITY, str(tmp_path)).run()
    resumed, repeated = (CityRun.of(tables, CITY, str(tmp_path)) for _ in range(2))
    for city_run in (resumed, repeated):
        assert_rows_close(
            city_run.run().select("fid", "calc").collect(),
            [(row.fid, row.calc) for row in city.merged.report.values()],
        )
    assert resumed.row_counts == repeated.row_counts
    assert resumed.row_counts["unobstructed_points"] == len(city.merged.clear)
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == len(resumed.row_counts)
    with pytest.raises(ValueError, match="another city"):
        CityRun.of(tables, "Ilvaren", str(tmp_path)).run()


def test_city_run_with_broadcast_disabled(scaled_out, tables, city, tmp_path):
    report_df = (
        CityRun.of(tables, CITY, str(tmp_path))
        .run()
        .select("fid", "calc", "num_buildings")
    )
    assert_rows_close(
        report_df.collect(),
        [(row.fid, row.calc, row.buildings) for row in city.merged.report.values()],
    )


def test_extract_region_shuffles_only_region_boundary(tables):
    plan = explain_plan(conflation.extract_region(tables.buildings, tables.zones, CITY))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "SortMergeJoin" not in plan and all("_cell" in line for line in shuffles)
