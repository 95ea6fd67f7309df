"""Polygonize a network of lines.

1. Find edge intersections with a bounding-box self-join and split the edges there.
2. Create two opposite half-edges per segment. A window over each node links every half-edge to its successor,
   taking the leftmost turn. Each cycle of half-edges is a boundary walk around one face.
3. Identify walks as connected components, so networks and faces of any size are distributed across the cluster.
4. Add the single outer walk of each connected network as a hole in the smallest enclosing face.

All intersection and ordering predicates are exact. Only the boundary of an output polygon is collected in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    expr,
    first,
    lag,
    lead,
    min_by,
    monotonically_increasing_id,
)

from fallreach.functions import crossings
from fallreach.functions import geometry as G
from fallreach.functions.batches import counting, nest, numbers, record, mark_run_starts
from fallreach.functions.grid import z_order
from fallreach.functions.overlay import find_cycles
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.components import with_components
from fallreach.operators.shapes import (
    line_edges,
    split_line_chunks,
    with_area,
    with_declared_crs,
    with_column_once,
)
from fallreach.operators.skew import join_lookup
from fallreach.operators.zone_join import ZoneIndex
from fallreach.session import checkpoint

# Rings with a smaller area are dropped: rounding their intersections to doubles could flip their orientation.
MIN_RING_AREA = 1e-6


def _distinct_edges(lines: DataFrame) -> DataFrame:
    """Return each distinct `edge` of non-zero length, with its endpoints sorted by x, then y."""
    endpoints = line_edges(lines).selectExpr(
        "sort_array(array(array(x1, y1), array(x2, y2))) AS ends"
    )
    edge_sql = "struct(ends[0][0] AS x1, ends[0][1] AS y1, ends[1][0] AS x2, ends[1][1] AS y2) AS edge"
    return checkpoint(
        endpoints.filter("ends[0] != ends[1]").selectExpr(edge_sql).distinct()
    )


def _pieces(edges: DataFrame) -> DataFrame:
    """Split edges at their intersections into distinct `tail` to `head` segments with the parent edge's `slope`."""
    edge_geoms = edges.withColumn(
        "geom", G.segment("edge.x1", "edge.y1", "edge.x2", "edge.y2")
    )
    join_side = BoxJoinSide(split_line_chunks(edge_geoms).select("edge", "box"), "box")
    pairs = box_join(
        join_side, join_side.derived(lambda df: df.withColumnRenamed("edge", "other"))
    )
    intersections = pairs.filter("edge != other").select(
        "edge", explode_outer(crossings.cuts("edge", "other")).alias("tail")
    )
    endpoints_sql = ", ".join(
        f"struct(edge.x{end} AS x, 0D AS x_rest, edge.y{end} AS y, 0D AS y_rest)"
        for end in "12"
    )
    nodes = edges.selectExpr("edge", f"explode(array({endpoints_sql})) AS tail").union(
        intersections.filter("tail IS NOT NULL")
    )
    segments = nodes.distinct().withColumn(
        "head", lead("tail").over(Window.partitionBy("edge").orderBy("tail"))
    )
    with_slope = segments.filter("head IS NOT NULL").withColumn(
        "slope", crossings.slope("edge")
    )
    return with_slope.groupBy("tail", "head").agg(F.min("slope").alias("slope"))


def _around(*keys: str) -> WindowSpec:
    """Return a window over a node's incoming half-edges, ordered by origin, anticlockwise from south."""
    return Window.partitionBy("node", *keys).orderBy(expr("half % 2"), "slope")


def _build_half_edges(segments: DataFrame) -> DataFrame:
    """Build half-edges with an ID `half`, destination `node` and successor `next`. Twin IDs differ in the lowest bit.

    `wraps` is true if the turn to the successor wraps past the start of the angular order around the node.
    """
    with_ids = checkpoint(segments.withColumn("piece", monotonically_increasing_id()))
    twins_sql = "struct(2 * piece AS half, tail AS node), struct(2 * piece + 1 AS half, head AS node)"
    previous = lag("half").over(_around())
    last = F.last("half").over(
        _around().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    successor_cols = {
        "next": coalesce(previous, last).bitwiseXOR(1),
        "wraps": previous.isNull(),
    }
    return checkpoint(
        with_ids.selectExpr(f"inline(array({twins_sql}))", "slope").withColumns(
            successor_cols
        )
    )


def _find_boundary_walks(half_edges: DataFrame) -> DataFrame:
    """Return the half-edges that separate two faces, with their `walk`, its minimum node `corner` and an `outer` flag.

    Only an outer walk passes its westernmost node on the west side. When a walk visits a node more than once,
    each incoming half-edge is relinked to the outgoing half-edge of the next visit, splitting the walk into simple
    rings. Dangles and other segments with the same face on both sides then link to their own twin and are dropped.
    """
    links = half_edges.select(
        expr("half AS a"), expr("next AS b"), z_order("node.x", "node.y").alias("place")
    )
    lowest = expr("min(struct(node, NOT wraps AS inner, half)) AS lowest")
    walks = with_components(half_edges, "half", links, lowest).withColumn(
        "walk", col("lowest.half")
    )
    successor = coalesce(
        lead("next").over(_around("walk")), first("next").over(_around("walk"))
    )
    rings = walks.withColumn("next", successor).filter("next != half ^ 1")
    walk_cols = "lowest.node AS corner", "NOT lowest.inner AS outer"
    return checkpoint(
        rings.selectExpr(
            "walk", *walk_cols, "struct(node.x, node.y, half, next) AS step"
        )
    )


def _trace_rings(steps: pa.Array) -> pa.Array:
    """Assemble each row's half-edges into rings, sorted by descending area so that the shell comes first."""
    row_idx = counting(numbers(steps.value_lengths()))[0]
    x, y, half_ids, next_ids = map(numbers, steps.flatten().flatten())
    id_order = np.argsort(half_ids)
    next_idx = id_order[np.searchsorted(half_ids, next_ids, sorter=id_order)]
    start, steps_remaining = find_cycles(next_idx)
    dx, dy = x - x[start], y - y[start]
    area = np.abs(np.bincount(start, dx * dy[next_idx] - dy * dx[next_idx]))[start] / 2
    order = np.lexsort((-steps_remaining, steps_remaining > 0, start, -area, row_idx))
    order = order[area[order] >= MIN_RING_AREA]
    offsets = np.flatnonzero(mark_run_starts(start[order]))
    sizes = np.diff(offsets, append=len(order))
    ring_idx, position = counting(sizes + 1)
    vertex_idx = order[offsets[ring_idx] + position % sizes[ring_idx]]
    return nest(
        nest(record(x=x[vertex_idx], y=y[vertex_idx]), ring_idx, len(offsets)),
        row_idx[order[offsets]],
        len(steps),
    )


def _build_polygons(boundaries: DataFrame) -> DataFrame:
    """Build one polygon `geom` per `walk`."""
    trace_udf = arrow_udf(_trace_rings, "array<array<struct<x:double,y:double>>>")
    grouped = boundaries.groupBy("walk").agg(
        expr("sort_array(collect_list(step)) AS steps")
    )
    rings = with_column_once(grouped, "rings", trace_udf("steps")).filter(
        "size(rings) > 0"
    )
    coords = f"array(transform(rings, ring -> {G.dedup_consecutive_vertices('ring')}))"
    return rings.select(
        "walk", G.shape(G.POLYGON, G.WEB_MERCATOR, coords).alias("geom")
    )


def _find_holes(outer_walks: DataFrame, faces: DataFrame) -> DataFrame:
    """Return the rings of disconnected networks inside each face as `holes`, keyed by the face's `walk`.

    Testing one corner is enough: a network lies entirely inside or outside another network's shell,
    and none of its own shells extends west of that corner.
    """
    shell = col("geom").withField("coords", expr("array(slice(geom.coords[0], 1, 1))"))
    shells = faces.select(
        expr("walk AS around"), G.bounds()["xmin"].alias("west"), shell.alias("geom")
    )
    corners = outer_walks.select("walk", "corner.x", "corner.y").distinct()
    candidates = ZoneIndex(with_area(shells)).locate(corners).filter("west < x")
    enclosing_faces = candidates.groupBy("walk").agg(
        min_by("around", "area").alias("around")
    )
    hole_boundaries = join_lookup(outer_walks, enclosing_faces, ["walk"]).selectExpr(
        "around AS walk", "step"
    )
    return _build_polygons(hole_boundaries).selectExpr(
        "walk", "geom.coords[0] AS holes"
    )


def polygonize(lines: DataFrame) -> DataFrame:
    """Return the bounded faces enclosed by EPSG:3857 lines as polygons in `geom`.

    Lines are split at every intersection, with or without a shared vertex. Dangles and duplicate lines add no
    faces, and gaps are not snapped closed. A loop inside a face becomes a hole and also encloses its own faces.
    Shells run anticlockwise from their minimum vertex. The result is independent of line direction and order.
    """
    boundaries = _find_boundary_walks(
        _build_half_edges(_pieces(_distinct_edges(lines)))
    )
    faces = checkpoint(_build_polygons(boundaries.filter("NOT outer")))
    holes = _find_holes(boundaries.filter("outer"), faces)
    rings = expr("array(geom.coords[0] || coalesce(holes, array()))")
    with_holes = faces.join(holes.hint("merge"), "walk", "left")
    return with_declared_crs(
        with_holes.select(col("geom").withField("coords", rings).alias("geom")),
        G.WEB_MERCATOR,
    )
