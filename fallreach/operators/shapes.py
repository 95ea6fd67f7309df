"""Layer-level geometry operations: CRS assignment, reprojection, measurement and line splitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    when,
    xxhash64,
)

from fallreach.functions import geometry as G
from fallreach.functions import relations, utm
from fallreach.functions.outlines import centre_of_mass
from fallreach.operators.ranking import top_k
from fallreach.operators.skew import join_lookup

# For joins, lines are split into chunks with at most this many edges and a bounding box at most this
# wide on its shorter side. An edge that would need more than MAX_BOXES boxes gets wider ones instead.
LINE_CHUNK_EDGES = 8
LINE_CHUNK_WIDTH = 128.0
MAX_BOXES = 4096

# A geometry with more copies than this counts as heavily duplicated.
DUPLICATE_THRESHOLD = 8


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter and join condition that references it.
    It does not inline through a generator, so the value is wrapped in a single-element explode.
    """
    return df.withColumn(name, value).withColumn(
        name, expr(f"explode(array(`{name}`))")
    )


def with_struct_fields(df: DataFrame, value: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row."""
    return df.select("*", inline(array(value)))


def declared_crs(layer: DataFrame) -> int | None:
    """Return the layer-wide SRID declared in the schema metadata, if any."""
    return layer.schema["geom"].metadata.get("srid")


def with_declared_crs(layer: DataFrame, srid: int) -> DataFrame:
    """Record the geometries' SRID in the schema metadata, so that joins need not scan the data for it."""
    return layer.withMetadata("geom", {"srid": srid})


def points_from_lonlat(
    df: DataFrame, lon: str = "longitude", lat: str = "latitude"
) -> DataFrame:
    """Convert a table to an EPSG:4326 point layer."""
    return with_declared_crs(
        df.withColumn("geom", G.point(lon, lat, G.LON_LAT)), G.LON_LAT
    )


def set_crs(layer: DataFrame, srid: int) -> DataFrame:
    """Set a layer's CRS without transforming its coordinates."""
    return with_declared_crs(
        layer.withColumn("geom", col("geom").withField("srid", lit(srid))), srid
    )


def _replace_geom_where(
    layer: DataFrame, condition: Column, new_geom: Column
) -> DataFrame:
    return with_column_once(
        layer, "geom", when(condition, new_geom).otherwise(col("geom"))
    )


def reproject(layer: DataFrame, srid: int, strict: bool = True) -> DataFrame:
    """Reproject each geometry from its own SRID. Supports EPSG:4326, EPSG:3857 and the WGS 84 UTM zones.

    A geometry in any other CRS fails the job if `strict`. Otherwise it keeps its coordinates and SRID.
    """
    geom_srid = col("geom.srid")
    is_utm_target = srid in utm.ZONES
    if declared_crs(layer) not in (*G.GLOBAL_SRIDS, srid):
        layer = _replace_geom_where(
            layer, utm.is_zone(geom_srid) & (geom_srid != srid), utm.to_lonlat("geom")
        )
    needs_projection = (
        ~geom_srid.eqNullSafe(srid) if strict else geom_srid.isin(*G.GLOBAL_SRIDS)
    )
    layer = _replace_geom_where(
        layer,
        needs_projection,
        G.projected("geom", G.LON_LAT if is_utm_target else srid),
    )
    if is_utm_target:
        layer = _replace_geom_where(
            layer, geom_srid == G.LON_LAT, utm.from_lonlat("geom", srid)
        )
    return with_declared_crs(layer, srid)


def with_area(layer: DataFrame) -> DataFrame:
    """Add `area`, in the layer's CRS units. Lines and points have zero area."""
    return with_column_once(layer, "area", G.area())


def with_length(layer: DataFrame) -> DataFrame:
    """Add `length`, in the layer's CRS units."""
    return with_column_once(layer, "length", G.length())


def with_centroid(layer: DataFrame) -> DataFrame:
    """Add `area`, `centroid_x` and `centroid_y`, weighting polygons by area, lines by length and points equally."""
    return with_struct_fields(
        layer.drop("area", "centroid_x", "centroid_y"), centre_of_mass("geom")
    )


def centroids(layer: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `columns` and the centroid `x`, `y` of each polygon, skipping rows without geometry."""
    valid_df = with_centroid(layer).filter("centroid_x IS NOT NULL")
    return valid_df.select(*columns, expr("centroid_x AS x"), expr("centroid_y AS y"))


def with_start_xy(layer: DataFrame) -> DataFrame:
    """Add `x` and `y` of a point, or of a line's first vertex."""
    start = G.first_vertex()
    return layer.withColumns({"x": start["x"], "y": start["y"]})


def with_distance(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Add the minimum `distance` between the geometries in columns `a` and `b`."""
    return with_column_once(pairs, "distance", relations.distance(a, b))


def snap_to_line(pairs: DataFrame, line: str, x: str, y: str) -> DataFrame:
    """Add a `snap` struct with `distance`, `x`, `y` and `side` for the closest point on the line."""
    return pairs.withColumn("snap", relations.closest_point(line, x, y))


def distinct_geometries(layer: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per distinct geometry, with its number of `copies` and any additional aggregates.

    Deduplicating before a join prevents n copies of a geometry from producing n * n pairs. The
    aggregates should be numeric; otherwise Spark falls back from hash to sort aggregation.
    """
    return (
        layer.filter(G.has_geometry())
        .groupBy("geom")
        .agg(expr("count(*) AS copies"), *aggregates)
    )


def has_heavy_duplicates(layer: DataFrame) -> bool:
    """Return whether any geometry occurs more than `DUPLICATE_THRESHOLD` times.

    Only hashes are shuffled; collisions cannot cause false negatives.
    """
    hash_counts = layer.filter(G.has_geometry()).groupBy(xxhash64("geom")).count()
    return hash_counts.filter(col("count") > DUPLICATE_THRESHOLD).count() > 0


def top_k_per_geometry(layer: DataFrame, key: str, k: int) -> DataFrame:
    """Keep the `k` lowest keys per geometry, which is enough for a search that breaks ties by lowest key."""
    hashed = layer.filter(G.has_geometry()).withColumn("_hash", xxhash64("geom"))
    return top_k(hashed, ["_hash", "geom"], [key], k, "_copy").drop("_hash", "_copy")


def with_outline_id(layer: DataFrame, distinct_geoms: DataFrame) -> DataFrame:
    """Replace `geom` with `outline`, the lowest `id` sharing that geometry, dropping rows without geometry.

    `distinct_geoms` is the layer's materialised `distinct_geometries`, with that id in `outline`.
    """
    duplicates = distinct_geoms.filter("copies > 1").select("geom", "outline")
    joined = join_lookup(layer.filter(G.has_geometry()), duplicates, ["geom"], "left")
    return joined.withColumn("outline", coalesce("outline", "id")).drop("geom")


def _split_into_runs(lines: DataFrame, max_edges: str) -> DataFrame:
    """Split each `_path` into chunks of up to `max_edges` edges, advancing `stretch_no` to each one's first vertex."""
    start_offsets = (
        "explode(sequence(0, greatest(size(_path) - 2, 0), _edges)) AS _start"
    )
    chunk_cols = {
        "_path": expr("slice(_path, _start + 1, _edges + 1)"),
        "stretch_no": expr("stretch_no + _start"),
    }
    return (
        lines.withColumn("_edges", expr(max_edges))
        .selectExpr("*", start_offsets)
        .withColumns(chunk_cols)
        .drop("_start")
    )


def _part_extent(axis: str) -> Column:
    """Return coordinates spanning one `_part` of a `_path` along `axis`. A path with several parts is a single edge."""
    start = f"_path[0].{axis}"
    step = f"(_path[1].{axis} - _path[0].{axis}) / _parts"
    overlapping_ends = f"array({start} + {step} * (_part - 1.000001D), {start} + {step} * (_part + 0.000001D))"
    return expr(f"if(_parts = 1, _path.{axis}, {overlapping_ends})")


def split_line_chunks(lines: DataFrame) -> DataFrame:
    """Split lines into chunks, each with a tight bounding `box`, its edges as `geom`, and a `stretch_no`.

    A long diagonal line has a bounding box far larger than the line itself. Lines are therefore split
    into short chunks, chunks that are still wide into single edges, and a wide edge is repeated for
    each of several boxes along it. No vertices are added, and most lines remain one row. Consecutive
    duplicate vertices are removed, so only a zero-length line produces a zero-length chunk.
    """
    width = "least(array_max(_path.x) - array_min(_path.x), array_max(_path.y) - array_min(_path.y))"
    members = lines.selectExpr(
        "*", "posexplode(flatten(geom.coords)) AS (_member, _path)"
    ).filter("size(_path) > 0")
    paths = members.withColumns(
        {
            "_path": expr(G.dedup_consecutive_vertices("_path")),
            "stretch_no": expr("shiftleft(bigint(_member), 32)"),
        }
    )
    chunks = _split_into_runs(
        _split_into_runs(paths, str(LINE_CHUNK_EDGES)),
        f"if({width} < {LINE_CHUNK_WIDTH}D, {LINE_CHUNK_EDGES}, 1)",
    )
    return (
        chunks.selectExpr(
            "*",
            f"1 + floor(least({width} / {LINE_CHUNK_WIDTH}D, {MAX_BOXES - 1})) AS _parts",
        )
        .selectExpr("*", "explode(sequence(1, _parts)) AS _part")
        .withColumns(
            {
                "_xs": _part_extent("x"),
                "_ys": _part_extent("y"),
                "geom": G.line("_path", "geom.srid"),
            }
        )
        .withColumn(
            "box",
            G.box(
                "array_min(_xs)", "array_min(_ys)", "array_max(_xs)", "array_max(_ys)"
            ),
        )
        .select(*lines.columns, "stretch_no", "box")
    )


def line_edges(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per edge: `columns`, an increasing `edge_no`, endpoints `x1`, `y1`, `x2`, `y2` and `length`.

    No edge connects separate members of a multi-line geometry.
    """
    null_separated_path = expr(
        "flatten(transform(flatten(geom.coords), path -> path || array(null))) AS _path"
    )
    return (
        lines.select(*columns, null_separated_path)
        .selectExpr(
            "*",
            "posexplode(slice(_path, 2, greatest(size(_path) - 2, 0))) AS (edge_no, _end)",
        )
        .selectExpr(
            "*",
            "_path[edge_no].x AS x1",
            "_path[edge_no].y AS y1",
            "_end.x AS x2",
            "_end.y AS y2",
        )
        .filter("x1 IS NOT NULL AND x2 IS NOT NULL")
        .withColumn("length", G.point_distance("x1", "y1", "x2", "y2"))
        .drop("_path", "_end")
    )
