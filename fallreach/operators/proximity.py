"""Single-linkage clustering of points, without enumerating all pairs within the radius.

Grid cells are small enough that all points in a cell are linked, so the graph is built on cells and
a dense cell costs no more than a single point (Gan and Tao, 2015). Most neighbouring cell pairs are
resolved from their bounding boxes and one representative point each; the rest are subdivided until resolved.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct, to_json

from fallreach.functions import geometry as G
from fallreach.functions.grid import z_order
from fallreach.operators.components import with_components
from fallreach.operators.skew import join_lookup
from fallreach.session import checkpoint, checkpoint_observed

# Offsets of cells up to two steps away, limited to one half-plane so that each cell pair appears once.
_NEIGHBOUR_OFFSETS = [(i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)]

# Subdivisions per axis when refining the bounding boxes of an uncertain pair.
_REFINEMENT_FACTOR = 16


def _cell_key(keys: Sequence[str], i_expr: str, j_expr: str) -> Column:
    return to_json(struct(expr(f"{i_expr} AS _i"), expr(f"{j_expr} AS _j"), *keys))


def _min_box_distance(a: str, b: str) -> Column:
    """Return the minimum distance between two bounding boxes."""
    dx, dy = (
        f"greatest({a}.{axis}min - {b}.{axis}max, {b}.{axis}min - {a}.{axis}max, 0D)"
        for axis in "xy"
    )
    return expr(f"sqrt({dx} * {dx} + {dy} * {dy})")


def _summary_aggregates() -> list[Column]:
    """Return aggregates that summarise points by their bounding `box` and a representative point, `at`."""
    return [
        G.box("min(x)", "min(y)", "max(x)", "max(y)").alias("box"),
        expr("struct(min(x) x, min_by(y, x) y) at"),
    ]


def _filter_candidate_pairs(pairs: DataFrame, radius: float) -> DataFrame:
    """Keep the summary pairs that may have points within `radius`, flagging confirmed pairs as `linked`."""
    return pairs.filter(_min_box_distance("box", "b_box") <= radius).select(
        "a",
        "b",
        expr("box AS a_box"),
        "b_box",
        z_order("at.x", "at.y").alias("place"),
        (G.point_distance("at.x", "at.y", "b_at.x", "b_at.y") <= radius).alias(
            "linked"
        ),
    )


def _neighbouring_cell_pairs(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the summaries of each pair of cells `a` and `b` close enough that they could be linked."""
    cells = points.groupBy("_cell", "_i", "_j", *keys).agg(*_summary_aggregates())
    offsets = ", ".join(
        f"struct({i} AS _di, {j} AS _dj)" for i, j in _NEIGHBOUR_OFFSETS
    )
    neighbours = cells.selectExpr("*", f"inline(array({offsets}))").select(
        expr("_cell AS a"),
        _cell_key(keys, "_i + _di", "_j + _dj").alias("b"),
        "box",
        "at",
    )
    return neighbours.join(
        cells.selectExpr("_cell AS b", "box AS b_box", "at AS b_at"), "b"
    )


def _refine_uncertain_pairs(
    uncertain_pairs: DataFrame, points: DataFrame, cell_size: float
) -> DataFrame:
    """Split both boxes of each uncertain pair into subcells of `cell_size` and pair up their summaries."""
    explode_pair = "inline(array(struct(a AS _cell, a_box AS own), struct(b AS _cell, b_box AS own)))"
    boxes_to_refine = uncertain_pairs.selectExpr(
        "struct(a, b, a_box, b_box) AS doubt", explode_pair
    )
    subcells = (
        join_lookup(points.select("_cell", "x", "y"), boxes_to_refine, ["_cell"])
        .filter("x BETWEEN own.xmin AND own.xmax AND y BETWEEN own.ymin AND own.ymax")
        .groupBy(
            "doubt",
            "_cell",
            *(expr(f"floor(({axis} - own.{axis}min) / {cell_size}D)") for axis in "xy"),
        )
        .agg(*_summary_aggregates())
    )
    left = subcells.filter("_cell = doubt.a").selectExpr(
        "doubt", "_cell AS a", "box", "at"
    )
    right = subcells.filter("_cell = doubt.b").selectExpr(
        "doubt", "_cell AS b", "box AS b_box", "at AS b_at"
    )
    return left.join(right, "doubt")


def _cell_links(
    points: DataFrame, keys: Sequence[str], radius: float, cell_size: float
) -> DataFrame:
    """Return the cell pairs with points within `radius`. At worst, refinement terminates at single points."""
    pairs = _neighbouring_cell_pairs(points, keys)
    links = []
    while True:
        candidates, metrics = checkpoint_observed(
            _filter_candidate_pairs(pairs, radius), doubts=expr("count_if(NOT linked)")
        )
        links.append(candidates.filter("linked").select("a", "b", "place"))
        if not metrics["doubts"]:
            return reduce(DataFrame.union, links)
        cell_size /= _REFINEMENT_FACTOR
        pairs = _refine_uncertain_pairs(
            candidates.filter("NOT linked").join(links[-1], ["a", "b"], "anti"),
            points,
            cell_size,
        )


def with_proximity_groups(
    points: DataFrame, radius: float, *aggregates: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add aggregates over each point's proximity group.

    Two points `x`, `y` are linked if their `keys` are equal and they are at most `radius` apart.
    Each group is a connected component of the resulting graph.
    """
    cell_size = radius / 1.5
    binned = points.selectExpr(
        "*", f"floor(x / {cell_size}D) AS _i", f"floor(y / {cell_size}D) AS _j"
    )
    binned = checkpoint(binned.withColumn("_cell", _cell_key(keys, "_i", "_j")))
    links = _cell_links(binned, keys, radius, cell_size)
    return with_components(binned, "_cell", links, *aggregates).drop(
        "_cell", "_i", "_j"
    )
