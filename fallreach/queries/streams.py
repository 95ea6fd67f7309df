"""Queries that run the streaming jobs by replaying the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from fallreach.session import unique_folder_path
from fallreach.sources.tables import Tables
from fallreach.streaming.edits import ExposureAlerts, HeightJumps, ZoneBuildingStock
from fallreach.streaming.footprints import FootprintTiles
from fallreach.streaming.zone_counts import EditActivity, PlaceZoneCounts


def stream_footprint_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and flag footprint lines as they arrive, maintaining running totals per file."""
    tables = Tables(spark, folder)
    return FootprintTiles(
        tables.manifest, tables.buildings, unique_folder_path(spark, "footprint-tiles")
    ).replay(tables)


def stream_place_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running count of distinct places per neighbourhood."""
    tables = Tables(spark, folder)
    return PlaceZoneCounts(
        tables.zones, unique_folder_path(spark, "place-counts")
    ).replay(tables)


def stream_exposure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever an edit results in a tall building very close to a road."""
    tables = Tables(spark, folder)
    return ExposureAlerts(tables.roads, unique_folder_path(spark, "alerts")).replay(
        tables
    )


def stream_zone_building_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Update each neighbourhood's building count and mean height as edits arrive."""
    tables = Tables(spark, folder)
    return ZoneBuildingStock(
        tables.zones, tables.buildings, unique_folder_path(spark, "building-stock")
    ).replay(tables)


def stream_edit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the map edits per district and day."""
    tables = Tables(spark, folder)
    return EditActivity(tables.zones, unique_folder_path(spark, "activity")).replay(
        tables
    )


def stream_height_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect edits that double or halve a building's height, even if they arrive out of order."""
    tables = Tables(spark, folder)
    return HeightJumps(tables.buildings, unique_folder_path(spark, "jumps")).replay(
        tables
    )
