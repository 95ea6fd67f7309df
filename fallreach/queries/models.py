"""Queries for machine learning predictions and statistical estimates."""

from pyspark.sql import DataFrame, SparkSession

from fallreach.plans import estimates, learning
from fallreach.plans.exposure import Exposure
from fallreach.plans.zones import build_zone_report
from fallreach.session import unique_folder_path
from fallreach.sources.places import get_latest_places
from fallreach.sources.tables import Tables


def predict_building_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on building shape, type and surroundings, and predict every building's height."""
    model_path = unique_folder_path(spark, "height-model")
    return learning.predict_heights(
        Tables(spark, folder).buildings, model_path
    ).predictions


def classify_building_use(spark: SparkSession, folder: str) -> DataFrame:
    """Train a building use classifier and predict a type for every building."""
    tables = Tables(spark, folder)
    model_path = unique_folder_path(spark, "use-model")
    return learning.classify_use(
        tables.buildings, get_latest_places(tables.places), model_path
    ).predictions


def calibrate_footprint_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate the footprint heights against the mapped building heights to correct their bias."""
    tables = Tables(spark, folder)
    return estimates.calibrate_heights(tables.buildings, tables.height_footprints)


def estimate_missing_population(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each neighbourhood's population from its buildings and impute missing values."""
    tables = Tables(spark, folder)
    return estimates.estimate_population(tables.zones, tables.buildings)


def neighbourhood_typology(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the neighbourhoods into four types by density and exposure."""
    tables = Tables(spark, folder)
    return estimates.neighbourhood_typology(
        build_zone_report(tables.zones, Exposure.of(tables))
    )
