"""Schemas and readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from fallreach.functions.geometry import GEOMETRY, LON_LAT, WEB_MERCATOR
from fallreach.operators.shapes import set_crs
from fallreach.sources import files

SCHEMAS = {
    "admin_zones": f"fid bigint, name string, admin_level int, population double, geom {GEOMETRY}",
    "road_segments": (
        "id bigint, way_id bigint, class string, highway string, tunnel int, bridge int,"
        f" name string, geom {GEOMETRY}"
    ),
    "buildings": f"id bigint, building_type string, height double, geom {GEOMETRY}",
    "height_footprints": f"ogc_fid bigint, height double, geom {GEOMETRY}",
    "building_edits": (
        "edit_id bigint, building_id bigint, edit_type string, editor_id bigint,"
        " edited_at timestamp, published_at timestamp, building_type string, height double,"
        f" geom {GEOMETRY}"
    ),
    "tile_manifest": "url string, location string, upload_date date",
    "tile_lines": "line_id bigint, url string, line string",
    "places": (
        "fsq_place_id string, name string, latitude double, longitude double, address string,"
        " locality string, region string, postcode string, admin_region string, post_town string,"
        " po_box string, country string, date_created date, date_refreshed date, date_closed date,"
        " tel string, website string, email string, facebook_id string, instagram string,"
        " twitter string, fsq_category_ids array<string>, fsq_category_labels array<string>,"
        " placemaker_url string"
    ),
}

# The actual CRS of each table, regardless of the SRID stored in its rows.
COORDINATE_SYSTEMS = {
    "admin_zones": LON_LAT,
    "road_segments": WEB_MERCATOR,
    "buildings": WEB_MERCATOR,
    "height_footprints": LON_LAT,
    "building_edits": WEB_MERCATOR,
}

# The key column of each map layer.
LAYER_KEYS = {
    "admin_zones": "fid",
    "road_segments": "id",
    "buildings": "id",
    "height_footprints": "ogc_fid",
}

# Geometry is far more expensive to process per byte than Spark's file splitting assumes.
MIN_BYTES_PER_TASK = 400 << 10
BYTES_PER_SPLIT = 128 << 20

# Tables below this size are assumed to be a single row group; for larger ones, non-empty splits are counted.
_MIN_BYTES_TO_INSPECT = 16 << 20


def require_columns(df: DataFrame, name: str, columns: tuple[str, ...]) -> None:
    """Fail fast with a descriptive ValueError if any required columns are missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")


@dataclass(frozen=True)
class Tables:
    """Reader for a folder that contains one `NAME.parquet` file or subfolder per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        size_bytes = files.total_bytes(self.spark, self.path(name))
        cores = self.spark.sparkContext.defaultParallelism
        if size_bytes > cores * BYTES_PER_SPLIT:
            return df
        num_partitions = min(cores, size_bytes // MIN_BYTES_PER_TASK)
        num_splits = (
            1
            if size_bytes < _MIN_BYTES_TO_INSPECT
            else df.select(spark_partition_id()).distinct().count()
        )
        return (
            df.repartition(num_partitions)
            if num_partitions >= 2 * max(num_splits, 1)
            else df
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if it has too few splits to use the available cores."""
        return self._spread(name, self.scan(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, repartitioning it if needed."""
        return self._spread(name, self.spark.read.parquet(self.path(name)))

    def layer(self, name: str) -> DataFrame:
        """Read a spatial table and set its CRS from `COORDINATE_SYSTEMS`."""
        return set_crs(self.spread(name), COORDINATE_SYSTEMS[name])

    @property
    def zones(self) -> DataFrame:
        return self.layer("admin_zones")

    @property
    def roads(self) -> DataFrame:
        return self.layer("road_segments")

    @property
    def buildings(self) -> DataFrame:
        return self.layer("buildings")

    @property
    def height_footprints(self) -> DataFrame:
        return self.layer("height_footprints")

    @property
    def edits(self) -> DataFrame:
        return self.layer("building_edits")

    @property
    def manifest(self) -> DataFrame:
        return self.scan("tile_manifest")

    @property
    def tile_lines(self) -> DataFrame:
        return self.spread("tile_lines")

    @property
    def places(self) -> DataFrame:
        return self.scan("places")
