"""Test the command-line interface."""

from fallreach.cli import main
from fallreach.operators.shapes import with_start_xy
from fallreach.sources.layers import read_layer
from tests.support.rows import assert_rows_close, ring
from tests.support.town import geojson_feature


def test_load_footprints_from_mirror(spark, city, tmp_path, capsys):
    # Synthetic manifest and tile file; the tile contains one malformed line.
    (tmp_path / "links.csv").write_text(
        "Location,Key,Url\nOskaria,1,https://tiles.example/a\nOskaria,2,https://tiles.example/b\n"
    )
    (tmp_path / "a").write_text(f"{geojson_feature([ring(1, 1, 2, 2)])}\r\nbroken\r\n")
    options = {
        "--location": "Oskaria",
        "--buildings": city.folder / "buildings.parquet",
        "--output": tmp_path / "out",
    }
    mirror_args = ["--mirror", "https://tiles.example", str(tmp_path)]
    main(
        [
            "load-footprints",
            str(tmp_path / "links.csv"),
            *mirror_args,
            *(f"{name}={value}" for name, value in options.items()),
        ]
    )
    assert capsys.readouterr().out == "1 footprints written, 1 lines rejected\n"
    assert read_layer(spark, str(tmp_path / "out")).columns == ["id", "geom", "osm"]


def test_dump_places(spark, city, tmp_path, capsys):
    main(
        [
            "dump-places",
            str(city.folder / "places.parquet"),
            "--table",
            "venues",
            "--output",
            str(tmp_path),
        ]
    )
    assert capsys.readouterr().out == f"{len(city.clean_records):,} places written\n"
    assert '"venues"' in (tmp_path / "definition.sql").read_text()


def test_convert_round_trips_layer_through_utm(spark, city, tmp_path, capsys):
    main(
        [
            "convert",
            str(city.folder / "road_segments.parquet"),
            "--srid=3857",
            f"--output={tmp_path}/utm",
        ]
    )
    main(["convert", f"{tmp_path}/utm", "--to=3857", f"--output={tmp_path}/map"])
    assert capsys.readouterr().out == f"{len(city.roads):,} rows converted\n" * 2
    start_points = (
        with_start_xy(read_layer(spark, f"{tmp_path}/map"))
        .select("id", "x", "y")
        .dropna()
    )
    assert_rows_close(
        start_points.collect(),
        [(road.id, *road.shape.points[0]) for road in city.roads if road.shape],
    )
