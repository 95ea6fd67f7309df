"""Queries for storing, validating, converting and exporting layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    sha2,
)

from fallreach.functions import geometry as G
from fallreach.functions.outlines import simplify_polygon
from fallreach.functions.well_known import geometry_type
from fallreach.operators.shapes import reproject, with_struct_fields
from fallreach.plans import quality
from fallreach.plans.buildings import window_totals
from fallreach.plans.city import STUDY_CITY, InputTables, create_city_tables
from fallreach.plans.exposure import Exposure, blocked_lines, prune_points
from fallreach.plans.overlaps import overlap_matrix
from fallreach.plans.roads import filter_roads
from fallreach.plans.zones import (
    DISTRICT,
    NEIGHBOURHOOD,
    build_zone_report,
    select_zones,
)
from fallreach.session import (
    checkpoint,
    checkpoint_observed,
    run_concurrently,
    unique_folder_path,
)
from fallreach.sources import exchange, geojson, window_store
from fallreach.sources.catalog import create_unique_schema
from fallreach.sources.layers import LayerExistsError, create_scratch_layer
from fallreach.sources.places import clean_places
from fallreach.sources.tables import COORDINATE_SYSTEMS, LAYER_KEYS, Tables
from fallreach.sources.vector_tiles import TileLayer, vector_tiles


def standardize_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the four map layers to a common schema in EPSG:3857 and store them.

    Returns one row per feature, with its bounding box. `relabelled` flags features whose stored coordinate
    reference system (CRS) was wrong or unset.
    """

    def standardize(name: str) -> DataFrame:
        raw = Tables(spark, folder).spread(name)
        standardized = quality.standardize_layer(
            raw, LAYER_KEYS[name], COORDINATE_SYSTEMS[name]
        )
        return (
            create_scratch_layer(spark, name)
            .replace(standardized)
            .select(
                lit(name).alias("layer"),
                expr("id AS feature_id"),
                "relabelled",
                G.vertex_count().alias("vertex_count"),
                inline(array(G.bounds())),
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(standardize, name) for name in LAYER_KEYS)),
    )


def layer_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the buildings to one target using each write mode, and summarise the target after each step.

    Returns five rows: a create, a rejected second create, a skipped create-if-absent, an append and a
    replace. Use it to check that a storage backend supports the write semantics that layers require.
    """
    buildings = Tables(spark, folder).scan("buildings")
    target = create_scratch_layer(spark, "buildings")
    summaries = []
    for step_no, mode in enumerate(
        ("create", "create", "create_if_absent", "append", "replace"), 1
    ):
        try:
            outcome = "skipped" if target.write(buildings, mode) is None else "written"
        except LayerExistsError:
            outcome = "refused"
        summary = target.read().agg(
            lit(step_no).alias("step_no"),
            lit(mode).alias("mode"),
            lit(outcome).alias("outcome"),
            expr("count(*) AS row_count"),
            expr("count(DISTINCT id) AS distinct_ids"),
            coalesce(F.sum(G.vertex_count()), lit(0)).alias("vertex_count"),
        )
        summaries.append(checkpoint(summary))
    return reduce(DataFrame.union, summaries)


def catalog_city_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Save the map layers as catalog tables, extract the city's tables by name and summarise every table.

    One row per table in the schema, including empty tables, with its row, geometry and vertex counts and
    its extent in its native CRS. The tables can be queried with SQL without this package.
    """
    tables = Tables(spark, folder)
    schema = create_unique_schema(spark, "maps")

    def write_table(name: str) -> None:
        schema.write(name, tables.as_stored(name))

    def summarize_table(name: str) -> DataFrame:
        return with_struct_fields(schema.read(name), G.bounds()).agg(
            lit(name).alias("table_name"),
            expr("count(*) AS row_count"),
            count_if(G.has_geometry()).alias("geometry_count"),
            coalesce(F.sum(G.vertex_count()), lit(0)).alias("vertex_count"),
            *G.extent(),
        )

    run_concurrently(spark, *(partial(write_table, name) for name in InputTables()))
    create_city_tables(
        spark,
        InputTables(*map(schema.qualified, InputTables())),
        STUDY_CITY,
        schema.name,
    )
    return reduce(DataFrame.union, map(summarize_table, schema.tables()))


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows at each pipeline stage as a sanity check.

    Returns seven rows, from the places read to the unobstructed points, including zero counts.
    """
    tables = Tables(spark, folder)
    exposure = Exposure.of(tables)
    blocked = checkpoint(blocked_lines(exposure.lines, exposure.obstacles))
    return quality.count_layer_rows(
        {
            "places_read": tables.places,
            "places_loaded": clean_places(tables.places),
            "buildings": tables.scan("buildings"),
            "eligible_roads": filter_roads(tables.scan("road_segments")),
            "road_points": exposure.points,
            "blocked_lines": blocked,
            "unobstructed_points": prune_points(exposure.points, blocked),
        }
    )


def layer_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data quality issues in each stored map layer.

    One row per layer and issue type, including zero counts: missing, degenerate or duplicate geometries,
    repeated vertices, unset CRS and invalid heights.
    """
    reports = (
        quality.count_layer_faults(Tables(spark, folder).scan(name)).select(
            lit(name).alias("layer"), "*"
        )
        for name in LAYER_KEYS
    )
    return reduce(DataFrame.union, reports)


def cross_system_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Check map layer alignment by spatially joining each pair of layers as stored.

    One row per ordered pair, evaluated in the first layer's CRS, with counts of intersecting feature pairs
    and of that layer's matched and unmatched features. A shifted or mislabelled layer has few matches.
    """
    tables = Tables(spark, folder)
    return overlap_matrix({name: tables.layer(name) for name in LAYER_KEYS})


def building_window_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Store the buildings by location and query them with each district's bounding box.

    One row per district, with the count and maximum height of the buildings whose bounding box intersects
    the query window. `sources.window_store.read_window` reads one window and skips distant data.
    """
    tables = Tables(spark, folder)
    layer = create_scratch_layer(spark, "buildings-by-location")
    window_store.write_by_location(tables.scan("buildings"), layer)
    districts = reproject(
        select_zones(tables.zones, admin_level=DISTRICT), G.WEB_MERCATOR
    )
    windows = districts.filter(G.has_geometry()).select("fid", G.bounds().alias("box"))
    windows, envelope = checkpoint_observed(windows, **G.envelope("box"))
    return window_totals(windows, window_store.read_window(layer, **envelope))


def geometry_exchange_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Store the footprints as WKT and WKB, and check that both round-trip exactly.

    One row per building, with nulls for missing geometry. Geometries are not repaired or reordered, so a
    spatial database receives exactly what is stored.
    """
    stored = create_scratch_layer(spark, "exchange").replace(
        exchange.encode_layer(Tables(spark, folder).buildings)
    )
    return exchange.decode_layer(stored, G.WEB_MERCATOR).select(
        "id",
        geometry_type().alias("geometry_type"),
        F.hex("wkb").alias("wkb_hex"),
        "wkt",
        array_size(G.vertices()).alias("vertex_count"),
    )


def simplify_zone_borders(
    spark: SparkSession, folder: str, tolerance: float = 10.0
) -> DataFrame:
    """Simplify the zone boundaries for overview maps and store them.

    Returns one row per zone with geometry, with its vertex count and EPSG:3857 area before and after.
    Every removed vertex is within `tolerance` of the simplified boundary.
    """
    zones = reproject(
        Tables(spark, folder).zones.filter(G.has_geometry()), G.WEB_MERCATOR
    )
    simplified = zones.withColumns(
        {
            "vertices_before": G.vertex_count(),
            "area_before": G.area(),
            "geom": simplify_polygon("geom", tolerance),
        }
    )
    return (
        create_scratch_layer(spark, "simplified-zones")
        .replace(simplified)
        .select(
            "fid",
            "vertices_before",
            G.vertex_count().alias("vertices_after"),
            "area_before",
            G.area().alias("area_after"),
        )
    )


def export_road_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """Export the exposed segments as newline-delimited GeoJSON, then read back and summarise the output.

    One row per feature. The files use longitude and latitude, so web maps and desktop GIS can open them
    directly.
    """
    tables = Tables(spark, folder)
    exposed_roads = Exposure.of(tables).profile.filter("exposure IS NOT NULL")
    output_path = unique_folder_path(spark, "road-geojson")
    geojson.write_road_features(exposed_roads, output_path)
    endpoint_columns = {
        f"{endpoint}_{name}": vertex[axis]
        for endpoint, vertex in (("start", G.first_vertex()), ("end", G.last_vertex()))
        for name, axis in (("longitude", "x"), ("latitude", "y"))
    }
    features = geojson.read_road_features(spark, output_path)
    return features.withColumns(
        {"vertex_count": G.vertex_count(), **endpoint_columns}
    ).drop("geom")


def export_vector_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Export zone scores, exposed roads and buildings as vector tiles, and return the tile metadata.

    One row per tile, layer and part, with its feature count, size and SHA-256 digest. Zones appear from
    zoom 8, roads from 12 and buildings from 14, all up to 15.
    """
    tables = Tables(spark, folder)
    exposure = Exposure.of(tables)
    scores = select_zones(
        build_zone_report(tables.zones, exposure), admin_level=NEIGHBOURHOOD
    )
    tiles = vector_tiles(
        [
            TileLayer(
                "zones",
                reproject(scores, G.WEB_MERCATOR).withColumnRenamed("fid", "id"),
                "calc",
                8,
                15,
            ),
            TileLayer(
                "roads",
                exposure.profile.filter("exposure IS NOT NULL"),
                "exposure",
                12,
                15,
            ),
            TileLayer("buildings", tables.buildings, "height", 14, 15),
        ]
    )
    stored = create_scratch_layer(spark, "vector-tiles").replace(tiles)
    return stored.withColumns(
        {"bytes": octet_length("data"), "sha256": sha2("data", 256)}
    ).drop("data")
