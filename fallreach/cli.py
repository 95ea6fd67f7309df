"""Command-line interface. See `python -m fallreach --help`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fallreach import queries
from fallreach.functions.geometry import WEB_MERCATOR
from fallreach.operators.ground import project_to_local_utm
from fallreach.operators.shapes import reproject
from fallreach.plans.city import CityRun, Settings
from fallreach.plans.hexagons import RESOLUTION
from fallreach.plans.publishing import Results, publish_results
from fallreach.plans.roads import LITERAL_EXCLUDED_CLASSES, VEHICLE_EXCLUDED_CLASSES
from fallreach.plans.zones import FOUR_FACTOR, TWO_FACTOR
from fallreach.session import build_session
from fallreach.sources import footprints, places
from fallreach.sources.database import Database, import_layer
from fallreach.sources.layers import WRITE_MODES, Layer, read_layer, write_layer
from fallreach.sources.publication import synchronize_layer_jdbc
from fallreach.sources.stages import Stages
from fallreach.sources.tables import Tables


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` package, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_builtin_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    result_df = get_builtin_jobs()[options.name](build_session(), options.tables)
    if options.output:
        write_layer(result_df, options.output, options.mode)
    else:
        result_df.show()


def _run_city(options: argparse.Namespace) -> None:
    settings = Settings(
        excluded=(
            VEHICLE_EXCLUDED_CLASSES
            if options.vehicle_roads
            else LITERAL_EXCLUDED_CLASSES
        ),
        weights=FOUR_FACTOR if options.four_factor else TWO_FACTOR,
        resolution=options.resolution,
    )
    city_run = CityRun.of(
        Tables(build_session(), options.tables), options.name, options.output, settings
    )
    city_run.run()
    for stage, outcome in city_run.stages.outcomes.items():
        print(f"{stage:22}{outcome}")


def _import_table(options: argparse.Namespace) -> None:
    source = Database(build_session(), options.url, postgis=options.postgis)
    target = Layer(source.spark, options.output)
    imported_df = import_layer(
        source,
        options.schema,
        options.table,
        options.key,
        options.geometry,
        options.srid,
        target,
    )
    print(f"{imported_df.count():,} rows imported")


def _convert_layer(options: argparse.Namespace) -> None:
    layer_df = read_layer(build_session(), options.layer, srid=options.srid)
    reprojected_df = (
        reproject(layer_df, options.to)
        if options.to
        else project_to_local_utm(layer_df)
    )
    print(f"{write_layer(reprojected_df, options.output):,} rows converted")


def _sync_table(options: argparse.Namespace) -> None:
    target = Database(
        build_session(), options.url, postgis=options.postgis, schema=options.schema
    )
    diff = synchronize_layer_jdbc(
        read_layer(target.spark, options.layer), target, options.table
    )
    print(
        ", ".join(
            f"{count:,} {change_type}" for change_type, count in diff.counts.items()
        )
    )


def _publish_city(options: argparse.Namespace) -> None:
    target = Database(build_session(), options.url, postgis=options.postgis)
    results = Results.stored(Stages(target.spark, options.folder))
    for table, count in publish_results(results, target, options.schema).items():
        print(f"{table:22}{count:,} rows")


def _load_places(options: argparse.Namespace) -> None:
    rows_written = places.ingest_places(
        build_session(), options.files, places.Box(*options.box), options.output
    )
    print(f"{rows_written:,} places written")


def _dump_places(options: argparse.Namespace) -> None:
    bbox = places.Box(*options.box)
    print(
        f"{places.dump_places(build_session(), options.files, bbox, options.output, options.table):,} places written"
    )


def _load_footprints(options: argparse.Namespace) -> None:
    spark = build_session()
    buildings_df = read_layer(spark, options.buildings, srid=WEB_MERCATOR)
    url_prefix, mirror_dir = options.mirror

    def resolve_path(url: str) -> str:
        return (
            mirror_dir + url.removeprefix(url_prefix)
            if url.startswith(url_prefix)
            else url
        )

    counts = footprints.ingest_footprints(
        spark,
        options.manifest,
        options.location,
        options.output,
        buildings_df,
        resolve_path,
    )
    print(
        f"{counts['written']:,} footprints written, {counts['rejected']:,} lines rejected"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fallreach", description="Measure how exposed streets are to their buildings."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs, "list the ready-made jobs")

    job_parser = add_command("job", _run_job, "run a ready-made job")
    job_parser.add_argument("name", choices=get_builtin_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--tables", required=True, help="the folder of input tables"
    )
    job_parser.add_argument(
        "--output",
        help="store the result as a layer here, instead of showing its first rows",
    )
    job_parser.add_argument("--mode", choices=WRITE_MODES, default="create")

    city_parser = add_command(
        "city", _run_city, "analyse one city, or continue or refresh its analysis"
    )
    city_parser.add_argument("name", help="the exact name of the city's zone")
    city_parser.add_argument(
        "--tables", required=True, help="the folder of input tables"
    )
    city_parser.add_argument(
        "--output", required=True, help="the folder for the layers of all stages"
    )
    city_parser.add_argument(
        "--resolution",
        type=int,
        default=RESOLUTION,
        help="the H3 resolution of the hexagons",
    )
    city_parser.add_argument(
        "--vehicle-roads",
        action="store_true",
        help="leave out footways, cycleways and steps",
    )
    city_parser.add_argument(
        "--four-factor",
        action="store_true",
        help="let population and building area count in the score",
    )

    publish_parser = add_command(
        "publish",
        _publish_city,
        "publish a finished city analysis to a database, all or nothing",
    )
    publish_parser.add_argument("folder", help="the output folder of the command city")

    import_parser = add_command(
        "import-table", _import_table, "store a database table as a layer"
    )
    import_parser.add_argument("table")
    import_parser.add_argument("--key", default="id", help="the table's key column")
    import_parser.add_argument(
        "--geometry", default="geom", help="the table's geometry column"
    )
    import_parser.add_argument(
        "--srid", type=int, help="the coordinate system of shapes that name none"
    )
    import_parser.add_argument(
        "--output", required=True, help="the layer to create or replace"
    )

    sync_parser = add_command(
        "sync-table",
        _sync_table,
        "make a database table equal to a layer, sending only what differs",
    )
    sync_parser.add_argument("layer", help="a stored layer with the unique key id")
    sync_parser.add_argument("table")

    for db_parser in (publish_parser, import_parser, sync_parser):
        db_parser.add_argument(
            "--url", required=True, help="the JDBC url of the database"
        )
        db_parser.add_argument("--schema", help="by default that of the connection")
        db_parser.add_argument(
            "--postgis", action="store_true", help="the database has PostGIS"
        )

    convert_parser = add_command(
        "convert", _convert_layer, "store a layer in another coordinate system"
    )
    convert_parser.add_argument("layer")
    convert_parser.add_argument(
        "--srid",
        type=int,
        help="the layer's own system, if its labels are missing or wrong",
    )
    convert_parser.add_argument(
        "--to",
        type=int,
        help="an EPSG code; by default each shape goes to its own UTM zone",
    )
    convert_parser.add_argument("--output", required=True, help="the layer to create")

    places_parser = add_command(
        "load-places", _load_places, "append place files to a point layer"
    )
    places_parser.add_argument("files", help="a pattern of Parquet files")
    places_parser.add_argument(
        "--box",
        nargs=4,
        type=float,
        default=places.STUDY_BOX,
        metavar=("W", "S", "E", "N"),
    )
    places_parser.add_argument("--output", required=True, help="the layer to append to")

    dump_parser = add_command(
        "dump-places", _dump_places, "turn place files into bulk-load files for PostGIS"
    )
    dump_parser.add_argument("files", help="a pattern of Parquet files")
    dump_parser.add_argument(
        "--box",
        nargs=4,
        type=float,
        default=places.STUDY_BOX,
        metavar=("W", "S", "E", "N"),
    )
    dump_parser.add_argument(
        "--table", default="places", help="the name of the database table"
    )
    dump_parser.add_argument(
        "--output", required=True, help="a new folder for the files"
    )

    footprints_parser = add_command(
        "load-footprints",
        _load_footprints,
        "append a country's footprint files to a layer",
    )
    footprints_parser.add_argument(
        "manifest", help="a CSV file with the columns Location and Url"
    )
    footprints_parser.add_argument("--location", default=footprints.STUDY_LOCATION)
    footprints_parser.add_argument(
        "--buildings", required=True, help="the mapped buildings, in EPSG:3857"
    )
    footprints_parser.add_argument(
        "--mirror",
        nargs=2,
        default=("", ""),
        metavar=("URL", "FOLDER"),
        help="where urls are copied to",
    )
    footprints_parser.add_argument(
        "--output", required=True, help="the layer to append to"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, logging the layers it writes to stderr."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fallreach").setLevel(logging.INFO)
    options.action(options)
