"""Filter road segments for the analysis and split roads into comparable pieces."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, flatten, lag, when

from fallreach.functions import geometry as G
from fallreach.operators.ids import assign_ids
from fallreach.operators.shapes import line_edges, with_length
from fallreach.operators.skew import join_lookup
from fallreach.session import checkpoint

# Values of `highway` for ways that vehicles cannot use.
NON_VEHICLE_CLASSES = ("cycleway", "footway", "pedestrian", "steps")

# Values of `highway` excluded from the standard analysis. The four path types are concatenated into
# one string, so paths are not filtered out; existing scores depend on this behaviour.
# Use VEHICLE_EXCLUDED_CLASSES to exclude them.
LITERAL_EXCLUDED_CLASSES = ("cyclewayfootwaypedestriansteps", "")
VEHICLE_EXCLUDED_CLASSES = LITERAL_EXCLUDED_CLASSES + NON_VEHICLE_CLASSES

# Values of `highway` for the roads that a city's rescue traffic depends on.
MAIN_ROAD_CLASSES = ("trunk", "primary", "secondary")

# Case-insensitive match on the Turkish word for tunnel: some tunnels are identifiable only by name.
TUNNEL_NAME_PATTERN = "(?iu)tünel"

MAX_PIECE_LENGTH = 50.0


def _filter_conditions(excluded: Sequence[str]) -> dict[str, Column]:
    """Return the predicates an open-air street must satisfy, keyed by rejection reason."""
    return {
        "class": expr("class = 'highway'"),
        "highway": ~col("highway").isin(*excluded),
        "tunnel": expr("tunnel = 0"),
        "bridge": expr("bridge = 0"),
        "no_name": expr("name IS NOT NULL"),
        "tunnel_name": ~col("name").rlike(TUNNEL_NAME_PATTERN),
    }


def filter_roads(
    roads: DataFrame, excluded: Sequence[str] = LITERAL_EXCLUDED_CLASSES
) -> DataFrame:
    """Keep the segments that debris could block. Rows with a null in any filter column are dropped."""
    for condition in _filter_conditions(excluded).values():
        roads = roads.filter(condition)
    return roads


def drivable_roads(roads: DataFrame) -> DataFrame:
    """Keep the segments that vehicles can use, including tunnels and bridges."""
    is_drivable = expr("class = 'highway'") & ~col("highway").isin(
        "", *NON_VEHICLE_CLASSES
    )
    return roads.filter(is_drivable & G.has_geometry())


def road_filter_audit(roads: DataFrame) -> DataFrame:
    """Aggregate segment count, way count and length by `reason`: the first failed filter or the kept category."""
    reason = coalesce(
        *(
            when(~condition.eqNullSafe(True), name)
            for name, condition in _filter_conditions(LITERAL_EXCLUDED_CLASSES).items()
        ),
        when(col("highway").isin(*NON_VEHICLE_CLASSES), "kept_path").otherwise(
            "kept_road"
        ),
    )
    classified = roads.select(
        reason.alias("reason"), "way_id", G.length().alias("length")
    )
    return classified.groupBy("reason").agg(
        expr("count(*) AS segments"),
        expr("count(DISTINCT way_id) AS ways"),
        expr("coalesce(sum(length), 0D) AS total_length"),
    )


def _as_road_layer(pieces: DataFrame) -> DataFrame:
    """Convert rows with a `path` to segments with new ids, keeping the original id as `road_id`."""
    lines = pieces.withColumn("geom", G.line("path")).drop("path")
    return assign_ids(lines.withColumnRenamed("id", "road_id"))


def split_at_junctions(roads: DataFrame) -> DataFrame:
    """Split lines into numbered pieces at part boundaries and at interior vertices shared with another segment."""
    line_parts = expr(
        f"transform(flatten(geom.coords), part -> {G.dedup_consecutive_vertices('part')})"
    )
    end_indices = expr(
        "transform(_members, (part, n) -> size(flatten(slice(_members, 1, n + 1))) - 1)"
    )
    paths = roads.filter(G.has_geometry()).withColumn("_members", line_parts)
    paths = checkpoint(
        paths.withColumns({"path": flatten("_members"), "_ends": end_indices}).drop(
            "geom", "_members"
        )
    )
    vertices = paths.selectExpr("id", "_ends", "posexplode(path) AS (at, v)").select(
        "id", "_ends", "at", "v.*"
    )
    junctions = (
        vertices.groupBy("x", "y")
        .agg(expr("min(id) != max(id) AS shared"))
        .filter("shared")
    )
    split_indices = (
        join_lookup(
            vertices.filter("at > 0 AND NOT arrays_overlap(_ends, array(at - 1, at))"),
            junctions,
            ["x", "y"],
        )
        .groupBy("id")
        .agg(expr("sort_array(collect_list(at)) AS cuts"))
    )
    return (
        paths.join(split_indices, "id", "left")
        .withColumn("cuts", expr("sort_array(coalesce(cuts, array()) || _ends)"))
        .selectExpr("*", "posexplode(cuts) AS (piece_no, stop)")
        .withColumn("start", expr("get(cuts, piece_no - 1)"))
        .withColumn(
            "start", expr("coalesce(start + int(array_contains(_ends, start)), 0)")
        )
        .withColumns(
            {
                "path": expr("slice(path, start + 1, stop - start + 1)"),
                "piece_no": expr("piece_no + 1"),
            }
        )
        .drop("cuts", "start", "stop", "_ends")
        .transform(_as_road_layer)
    )


def split_by_length(
    roads: DataFrame, max_length: float = MAX_PIECE_LENGTH
) -> DataFrame:
    """Split each line part into the fewest equal pieces no longer than `max_length`, preserving its shape."""
    line_parts = roads.selectExpr(
        "id", "posexplode(flatten(geom.coords)) AS (member, path)"
    )
    parts_with_length = with_length(
        line_parts.withColumn("geom", G.line("path"))
    ).selectExpr(
        "id",
        "member",
        "geom",
        "length AS total",
        f"greatest(ceil(round(length, 6) / {max_length}D), 1) AS pieces",
    )
    piece_offset = F.sum("pieces").over(
        Window.partitionBy("id").orderBy("member")
    ) - col("pieces")
    edge_window = Window.partitionBy("id", "earlier").orderBy("edge_no")
    edges = (
        line_edges(
            parts_with_length.withColumn("earlier", piece_offset),
            "id",
            "earlier",
            "total",
            "pieces",
        )
        .withColumn("stop", F.sum("length").over(edge_window))
        .withColumn("start", lag("stop", default=0.0).over(edge_window))
    )

    def piece_number_sql(distance: str) -> str:
        return f"least(coalesce(floor(try_divide({distance} * pieces, total)), 0) + 1, pieces)"

    def split_point_sql(piece_no: str) -> str:
        fraction = f"(total * {piece_no} / pieces - start) / length"
        return f"struct(x1 + (x2 - x1) * {fraction} AS x, y1 + (y2 - y1) * {fraction} AS y)"

    pieces = (
        edges.selectExpr(
            "*",
            f"{piece_number_sql('start')} AS first",
            f"{piece_number_sql('stop')} AS last",
        )
        .selectExpr("*", "explode(sequence(int(first), int(last))) AS piece_no")
        .selectExpr(
            "*",
            f"if(piece_no = first, struct(x1 AS x, y1 AS y), {split_point_sql('(piece_no - 1)')}) AS tail",
            f"if(piece_no = last, struct(x2 AS x, y2 AS y), {split_point_sql('piece_no')}) AS head",
        )
        .groupBy("id", expr("int(earlier + piece_no) AS piece_no"))
        .agg(expr("sort_array(collect_list(struct(edge_no, tail, head))) AS parts"))
        .selectExpr("id", "piece_no", "array(parts[0].tail) || parts.head AS path")
        .withColumn("path", expr(G.dedup_consecutive_vertices("path")))
        .withColumn("path", expr("if(size(path) > 1, path, path || path)"))
    )
    # Force a sort-merge join: attributes compress so well in Parquet that Spark would underestimate
    # their size and broadcast them for the whole network.
    return _as_road_layer(roads.drop("geom").join(pieces.hint("merge"), "id"))
