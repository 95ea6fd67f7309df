"""Ingest global point-of-interest files and maintain the latest record for each place."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fallreach.functions.geometry import LON_LAT
from fallreach.operators.ids import assign_ids, next_id
from fallreach.operators.ranking import latest_per_key
from fallreach.operators.shapes import points_from_lonlat
from fallreach.sources.bulk_load import write_dump
from fallreach.sources.keyed_layers import KeyedLayer
from fallreach.sources.layers import Layer
from fallreach.sources.tables import SCHEMAS


class Box(NamedTuple):
    """Inclusive longitude and latitude bounds."""

    west: float
    south: float
    east: float
    north: float


# Bounding box of the study country: west, south, east and north, in degrees.
STUDY_BOX = Box(
    25.283581252371732, 35.71056077182571, 45.21968507382431, 42.237869676245595
)
WORLD = Box(-180.0, -90.0, 180.0, 90.0)

ATTRIBUTES = dict(column.split() for column in SCHEMAS["places"].split(","))
ARRAY_COLUMNS = [
    name for name, dtype in ATTRIBUTES.items() if dtype.startswith("array")
]

# Sort keys for deduplication: the highest-sorting record per place is kept, and nulls sort lowest.
RECORD_ORDER = (
    "date_refreshed",
    "date_closed",
    "latitude",
    "longitude",
    "name",
    "array_join(fsq_category_labels, '|')",
)


def read_places(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the Parquet files matching a glob pattern, using the declared schema."""
    return spark.read.schema(SCHEMAS["places"]).parquet(pattern)


def filter_bbox(places: DataFrame, bbox: Box = STUDY_BOX) -> DataFrame:
    """Filter rows to a bounding box. The predicate is pushed down to the scan."""
    latitude = col("latitude")
    longitude = col("longitude")
    return places.filter(
        latitude.between(bbox.south, bbox.north)
        & longitude.between(bbox.west, bbox.east)
    )


def drop_missing_coordinates(places: DataFrame, drop_zero: bool = True) -> DataFrame:
    """Drop rows with a null, NaN or (by default) zero coordinate. Sources use 0 to mean unknown."""
    for name in ("latitude", "longitude"):
        places = places.filter(f"{name} IS NOT NULL AND NOT isnan({name})")
        places = places.filter(f"{name} != 0") if drop_zero else places
    return places


def normalize_places(places: DataFrame) -> DataFrame:
    """Select the 24 attributes, cast them to their declared types and convert empty strings to null."""
    return places.selectExpr(
        *(
            (
                f"nullif(string({name}), '') AS {name}"
                if dtype == "string"
                else f"cast({name} AS {dtype})"
            )
            for name, dtype in ATTRIBUTES.items()
        )
    )


def clean_places(places: DataFrame, bbox: Box = STUDY_BOX) -> DataFrame:
    """Return normalized records with valid coordinates within `bbox`. Duplicates are retained."""
    return normalize_places(drop_missing_coordinates(filter_bbox(places, bbox)))


def ingest_places(spark: SparkSession, pattern: str, bbox: Box, target: str) -> int:
    """Assign IDs to the places within `bbox`, append them to a point layer and return the row count."""
    layer = Layer(spark, target)
    start_id = next_id(layer.read()) if layer.exists() else 1
    places_with_ids = assign_ids(
        clean_places(read_places(spark, pattern), bbox), start=start_id
    )
    return layer.write(
        points_from_lonlat(places_with_ids.select("id", *ATTRIBUTES)), "append"
    )


def dump_places(
    spark: SparkSession, pattern: str, bbox: Box, target: str, table: str = "places"
) -> int:
    """Export the places within `bbox` as bulk-load files for a PostGIS table and return the row count."""
    points = points_from_lonlat(clean_places(read_places(spark, pattern), bbox))
    return write_dump(points, target, table, f"GEOMETRY(Point, {LON_LAT})")


def clean_places_with_id(places: DataFrame, bbox: Box = STUDY_BOX) -> DataFrame:
    """Return the cleaned records that have a non-empty `fsq_place_id`."""
    return clean_places(places.filter("fsq_place_id != ''"), bbox)


def get_latest_places(places: DataFrame, bbox: Box = STUDY_BOX) -> DataFrame:
    """Return the latest record for each place, including closed places."""
    return latest_per_key(
        clean_places_with_id(places, bbox), ["fsq_place_id"], RECORD_ORDER
    )


def place_table(spark: SparkSession, path: str) -> KeyedLayer:
    """Return the table of current places. Ties on `RECORD_ORDER` are broken by the remaining attributes."""
    tiebreakers = [name for name in ATTRIBUTES if name not in RECORD_ORDER]
    return KeyedLayer(
        Layer(spark, path), ["fsq_place_id"], [*RECORD_ORDER, *tiebreakers]
    )


def upsert_places(table: KeyedLayer, batch_df: DataFrame, bbox: Box = STUDY_BOX) -> int:
    """Upsert a batch of raw records into the place table and return the number of places changed."""
    return table.merge(clean_places_with_id(batch_df, bbox))
