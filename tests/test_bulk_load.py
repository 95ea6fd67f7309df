"""Test the exact contents of bulk-load files and that every value round-trips."""

import struct
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from fallreach.operators.shapes import points_from_lonlat
from fallreach.sources import places
from fallreach.sources.bulk_load import read_dump, write_dump
from fallreach.sources.tables import Tables
from tests.support.formats import format_array_literal, copy_field, write_wkb
from tests.support.planar import Shape
from tests.support.rows import assert_rows_close, make_df, ring

# Synthetic strings that resemble the COPY format's escape sequences and delimiters.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    r"\N",
    r"\.",
    "\\",
    r"\\t",
    "\\\t",
    "a\tb\r\nc\n",
    '{"x",}',
    '\\"',
    "İ😀 ",
    '"y' * 9000,
]


def read_dump_lines(folder):
    return [
        line
        for part in folder.glob("data/part-*")
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def test_edge_case_values_are_escaped_and_round_trip(spark, tmp_path):
    multipolygon = Shape([[ring(0, 0, 9, 9), ring(1, 1, 2, 2)], [ring(20, 0, 21, 0.1)]])
    rows = [
        (text, [text, None, text], 0.1 + 0.2, date(999, 2, 3), multipolygon)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [(None, None, None, None, None), (None, [], None, None, None)]
    layer = make_df(
        spark,
        "name string, tags array<string>, size double, day date, geom shape",
        rows,
    )
    assert write_dump(layer, str(tmp_path), "odd") == len(rows)

    ewkb_hex = (
        (struct.pack("<BII", 1, 0x20000006, 3857) + write_wkb(multipolygon)[5:])
        .hex()
        .upper()
    )
    fields = [
        (name, format_array_literal(tags), size, day, shape and ewkb_hex)
        for name, tags, size, day, shape in rows
    ]
    assert sorted(read_dump_lines(tmp_path)) == sorted(
        "\t".join(map(copy_field, line)) for line in fields
    )
    assert_rows_close(
        read_dump(spark, str(tmp_path), dict(layer.dtypes)).collect(),
        layer.collect(),
        tolerance=0,
    )


def test_places_dump_round_trips_and_is_not_overwritten(spark, city, tmp_path):
    tables = Tables(spark, str(city.folder))
    assert places.dump_places(
        spark, tables.path("places"), places.STUDY_BOX, str(tmp_path)
    ) == len(city.clean_records)
    with pytest.raises(AnalysisException):
        places.dump_places(spark, tables.path("places"), places.WORLD, str(tmp_path))
    layer = points_from_lonlat(places.clean_places(tables.places))
    assert_rows_close(
        read_dump(spark, str(tmp_path), dict(layer.dtypes)).collect(),
        layer.collect(),
        tolerance=0,
    )


def test_empty_dump_still_writes_table_ddl(spark, city, tmp_path):
    empty_bbox = places.Box(1, 1, -1, -1)
    assert (
        places.dump_places(
            spark, str(city.folder / "places.parquet"), empty_bbox, str(tmp_path)
        )
        == 0
    )
    header, *columns, _ = (
        line.strip(" ,")
        for line in (tmp_path / "definition.sql").read_text().splitlines()
    )
    assert header == 'CREATE TABLE IF NOT EXISTS "places" ('
    sql_types = {
        "string": "TEXT",
        "double": "DOUBLE PRECISION",
        "date": "DATE",
        "array<string>": "TEXT[]",
    }
    attributes = [
        f'"{name}" {sql_types[dtype]}' for name, dtype in places.ATTRIBUTES.items()
    ]
    assert columns == [
        "id SERIAL PRIMARY KEY",
        *attributes,
        '"geom" GEOMETRY(Point, 4326)',
    ]
    assert (
        (tmp_path / "copy.sql")
        .read_text()
        .startswith('COPY "places" ("fsq_place_id", "name", ')
    )
    assert read_dump_lines(tmp_path) == []
