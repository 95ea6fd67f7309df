"""Queries for measurements and distances in ground metres rather than map units."""

from pyspark.sql import DataFrame, SparkSession

from fallreach.plans import ground
from fallreach.plans.places import HOSPITAL
from fallreach.sources.tables import Tables


def building_ground_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every footprint in square metres and metres, using its local UTM zone.

    One row per building, including the easting and northing that surveyors and rescue teams use.
    `map_stretch` is the factor by which EPSG:3857 overstates its area.
    """
    return ground.ground_measures(Tables(spark, folder).buildings)


def roads_within_ground_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Join each building to every road or railway within a ground distance equal to its height in metres.

    One row per pair, with the distance from the footprint. Map units are shorter than metres, so this
    finds exposed roads that `roads_within_reach` misses.
    """
    tables = Tables(spark, folder)
    return ground.roads_within_ground_reach(tables.buildings, tables.roads)


def hospitals_within_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hospital sites within 1,000 ground metres of every open place worldwide.

    One row per location, with its number of place `records` and the distance to the nearest site. Locations
    with no site in range depend on open roads for hospital access.
    """
    return ground.facilities_within_walk(Tables(spark, folder).places, HOSPITAL)
