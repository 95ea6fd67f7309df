"""Per-building measurements and neighbourhood analyses."""

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from fallreach.functions import geometry as G
from fallreach.functions import relations
from fallreach.functions.grid import z_order
from fallreach.functions.values import (
    is_valid_height,
    round_for_comparison,
    valid_height_or_null,
)
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.components import with_components
from fallreach.operators.shapes import (
    distinct_geometries,
    with_area,
    with_centroid,
    with_outline_id,
)
from fallreach.operators.skew import repartition_for_fanout, join_lookup
from fallreach.operators.spatial_join import (
    distance_join,
    overlapping_pairs,
    spatial_join,
)
from fallreach.session import (
    checkpoint,
    checkpoint_and_count,
    run_concurrently,
    reset_size_estimates,
)

# Distances are compared at six decimal places, so joins extend their search radius by this much.
_ROUNDING_TOLERANCE = 1e-6


def _checkpoint_distinct_outlines(
    buildings: DataFrame, *aggregates: Column
) -> DataFrame:
    return checkpoint(
        distinct_geometries(buildings, expr("min(id) AS outline"), *aggregates)
    )


def building_measures(buildings: DataFrame) -> DataFrame:
    """Return each footprint's area, perimeter and centroid, and whether the centroid lies inside it."""
    centroid_distance = relations.distance("geom", G.point("centroid_x", "centroid_y"))
    return with_centroid(buildings).select(
        "id",
        "area",
        G.length().alias("perimeter"),
        "centroid_x",
        "centroid_y",
        (centroid_distance <= 1e-6).alias("centroid_inside"),
    )


class _BuildingGroups:
    """Buildings deduplicated on the given columns, so joins process one row per group (identified by `kind`)."""

    def __init__(self, buildings: DataFrame, *columns: str):
        self._buildings = buildings.filter(G.has_geometry()).select("id", *columns)
        self._columns = columns
        grouped = self._buildings.groupBy(*columns)
        self.rows = checkpoint(
            grouped.agg(expr("min(id) AS kind"), expr("count(*) AS copies"))
        )

    def expand(self, pairs: DataFrame, *group_columns: str) -> DataFrame:
        """Expand pairs of group ids, held in `group_columns`, into pairs of individual buildings."""
        duplicates = join_lookup(
            self._buildings, self.rows.filter("copies > 1"), self._columns
        ).select("kind", "id")
        pairs, duplicates = run_concurrently(
            pairs.sparkSession,
            partial(checkpoint, pairs),
            partial(checkpoint, duplicates),
        )
        for i, column in enumerate(group_columns):
            if i:
                pairs = checkpoint(
                    repartition_for_fanout(pairs, f"{group_columns[0]}_id")
                )
            pairs = join_lookup(pairs, duplicates.toDF(column, "id"), [column], "left")
            pairs = pairs.withColumn(f"{column}_id", coalesce("id", column)).drop("id")
        return pairs


def duplicate_buildings(
    buildings: DataFrame, overlap_threshold: float = 0.5
) -> DataFrame:
    """Return building pairs whose overlap, as a fraction of the smaller area, exceeds `overlap_threshold`."""
    groups = _BuildingGroups(buildings, "geom")
    footprints = with_area(groups.rows)
    left = footprints.withColumnRenamed("kind", "a")
    right = footprints.selectExpr("kind AS b", "area", "geom")
    overlaps = (
        overlapping_pairs(left, right)
        .filter("a < b OR (a = b AND copies > 1)")
        .selectExpr(
            "a",
            "b",
            "common_area AS overlap_area",
            "common_area / least(area, other_area) AS overlap_share",
        )
    )
    pairs = groups.expand(
        overlaps.filter(round_for_comparison("overlap_share") > overlap_threshold),
        "a",
        "b",
    )
    return pairs.filter("a < b OR a_id < b_id").selectExpr(
        "least(a_id, b_id) AS keep_id",
        "greatest(a_id, b_id) AS drop_id",
        "overlap_area",
        "overlap_share",
    )


def adjacent_height_differences(
    buildings: DataFrame, max_gap: float = 1.0, min_difference: float = 6.0
) -> DataFrame:
    """Return building pairs at most `max_gap` apart whose heights differ by at least `min_difference`."""
    groups = _BuildingGroups(buildings.filter(is_valid_height()), "geom", "height")
    taller = groups.rows.selectExpr("kind AS taller", "height", "geom")
    lower = groups.rows.selectExpr("kind AS lower", "height AS low", "geom")
    pairs = (
        distance_join(taller, lower, max_gap + _ROUNDING_TOLERANCE)
        .selectExpr(
            "taller", "lower", "distance AS gap", "height - low AS height_difference"
        )
        .filter(
            (round_for_comparison("gap") <= max_gap)
            & (round_for_comparison("height_difference") >= min_difference)
        )
    )
    return groups.expand(pairs, "taller", "lower").select(
        "taller_id", "lower_id", "gap", "height_difference"
    )


def building_blocks(buildings: DataFrame) -> DataFrame:
    """Group buildings into blocks, the connected components of touching or overlapping footprints."""
    outlines = _checkpoint_distinct_outlines(buildings)
    touching = spatial_join(
        outlines.selectExpr("outline AS a", "geom"),
        outlines.selectExpr("outline AS b", "geom"),
    )
    links = (
        touching.filter("a < b")
        .withColumn("at", G.first_vertex())
        .withColumn("place", z_order("at.x", "at.y"))
    )
    members = with_outline_id(
        buildings.select("id", valid_height_or_null().alias("height"), "geom"), outlines
    )
    return with_components(
        members,
        "outline",
        links,
        expr("min(id) AS block_id"),
        expr("count(*) AS block_size"),
        expr("max(height) AS block_max_height"),
    ).drop("outline", "height")


def _propagate_heights(neighbours: DataFrame, frontier: DataFrame) -> DataFrame:
    """Propagate heights breadth-first between outlines and return each reached outline's `filled` height.

    `frontier` holds the sum (`total`) and count (`givers`) of each outline's heights. Each round takes heights
    only from the previous one and can revisit only the previous two, so it reads little besides
    `neighbours`. The rows of filled outlines are pruned from `neighbours` after rounds 8, 16, 32 and so on.
    """
    results, recent_rounds = [], []
    for fill_round in count(1):
        newly_filled = (
            neighbours.join(frontier, "neighbour")
            .groupBy("outline", "takers")
            .agg(
                expr("sum(total) / sum(givers) AS filled"),
                lit(fill_round).alias("wave"),
            )
        )
        if recent_rounds:
            newly_filled = newly_filled.join(
                reduce(DataFrame.union, recent_rounds), "outline", "anti"
            )
        newly_filled, num_filled = checkpoint_and_count(newly_filled)
        if not num_filled:
            return reduce(DataFrame.union, results, newly_filled)
        newly_filled = reset_size_estimates(newly_filled, fill_round)
        results = [*results, newly_filled]
        recent_rounds = [*recent_rounds[-1:], newly_filled]
        frontier = newly_filled.selectExpr(
            "outline AS neighbour", "filled * takers AS total", "takers AS givers"
        )
        if fill_round >= 8 and fill_round.bit_count() == 1:
            results = [checkpoint(reduce(DataFrame.union, results).hint("rebalance"))]
            neighbours = checkpoint(neighbours.join(results[0], "outline", "anti"))


def fill_heights(buildings: DataFrame, radius: float = 10.0) -> DataFrame:
    """Impute missing heights with the mean height of neighbouring buildings, propagating outwards in rounds.

    `fill_round` is 0 for an original height, otherwise the round that filled it, or null if it was never filled.
    """
    buildings = buildings.select("id", valid_height_or_null().alias("height"), "geom")
    outlines = _checkpoint_distinct_outlines(
        buildings, expr("sum(height) AS total"), expr("count(height) AS givers")
    )

    def find_neighbours() -> DataFrame:
        unfilled = outlines.selectExpr(
            "outline", "copies - givers AS takers", "geom"
        ).filter("takers > 0")
        pairs = distance_join(
            unfilled,
            outlines.selectExpr("outline AS neighbour", "geom"),
            radius + _ROUNDING_TOLERANCE,
        )
        return checkpoint(
            pairs.filter(round_for_comparison("distance") <= radius).select(
                "outline", "takers", "neighbour"
            )
        )

    neighbours, members = run_concurrently(
        buildings.sparkSession,
        find_neighbours,
        lambda: checkpoint(with_outline_id(buildings, outlines)),
    )
    known_heights = outlines.filter("givers > 0").selectExpr(
        "outline AS neighbour", "total", "givers"
    )
    return join_lookup(
        members, _propagate_heights(neighbours, known_heights), ["outline"], "left"
    ).selectExpr(
        "id",
        "coalesce(height, filled) AS height",
        "if(height IS NULL, wave, 0) AS fill_round",
    )


def window_totals(
    windows: DataFrame, stored: DataFrame, cell_size: float = 512.0
) -> DataFrame:
    """Return the count and max height of stored buildings whose bounding box intersects each window (`fid`, `box`)."""
    boxes = stored.select(
        valid_height_or_null().alias("height"), G.box(*G.BOX_FIELDS).alias("box")
    )
    pairs = box_join(
        BoxJoinSide(boxes, "box", cell_size), BoxJoinSide(windows, "box", cell_size)
    )
    totals = pairs.groupBy("fid").agg(
        expr("count(*) AS building_count"), expr("max(height) AS max_height")
    )
    return (
        windows.select("fid").join(totals, "fid", "left").fillna({"building_count": 0})
    )
