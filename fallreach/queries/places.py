"""Queries that relate places to zones, roads and buildings."""

from pyspark.sql import DataFrame, SparkSession

from fallreach.plans import places
from fallreach.sources.places import get_latest_places
from fallreach.sources.tables import Tables


def places_in_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every place with its province, district and neighbourhood.

    One row per current place, matched by coordinates rather than address. If zones at the same level
    overlap, the one with the lowest id is used.
    """
    tables = Tables(spark, folder)
    return places.places_in_zones(get_latest_places(tables.places), tables.zones)


def zone_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each neighbourhood's open places by main category.

    `share` is the category's fraction of the neighbourhood's places. `concentration` is the location
    quotient, or that share divided by the category's overall share: above 1 means over-represented.
    """
    tables = Tables(spark, folder)
    return places.category_mix(get_latest_places(tables.places), tables.zones)


def snap_places_to_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Snap every place to the closest point on the nearest street.

    One row per current place, with nulls if no street is within 500 units. This links each place to the
    segment it depends on for access.
    """
    tables = Tables(spark, folder)
    return places.snap_to_roads(get_latest_places(tables.places), tables.roads)


def places_within_fall_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find each open place's host building and the other buildings that could fall on it.

    One row per open place, with its host building, if any, and the count, maximum height and minimum
    distance of the buildings that reach it.
    """
    tables = Tables(spark, folder)
    return places.within_fall_reach(get_latest_places(tables.places), tables.buildings)


def nearest_open_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three nearest open spaces to each building.

    Up to three rows per building, ranked by straight-line distance from its centroid. The search radius
    is unbounded so that buildings far from any open space can be identified.
    """
    tables = Tables(spark, folder)
    return places.nearest_open_spaces(
        tables.buildings, get_latest_places(tables.places)
    )


def assembly_site_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Select ten open spaces as assembly sites using greedy maximum coverage.

    One row per selected site. Each iteration selects the site with the most uncovered buildings within
    300 units.
    """
    tables = Tables(spark, folder)
    return places.select_assembly_sites(
        tables.buildings, get_latest_places(tables.places)
    )


def duplicate_places(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate places that describe the same venue under different ids.

    One row per current place. Places are linked if they are within 50 units and have the same name, ignoring
    case and surrounding whitespace. Each connected component is one venue, identified by its lowest id.
    """
    return places.find_duplicate_places(get_latest_places(Tables(spark, folder).places))
