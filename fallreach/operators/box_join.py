"""Join two tables on overlapping bounding boxes, using an equi-join on grid cells.

This is the partition-based spatial merge join (Patel and DeWitt, 1996). A pair is kept only in the
cell that contains the south-west corner of the two boxes' intersection (Dittrich and Seeger, 2000), and
only on the grid level of the larger box, so it appears once and no `distinct` is needed.
"""

import copy
from collections.abc import Callable
from functools import partial, reduce
from itertools import count
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr
from pyspark.sql.types import BooleanType

from fallreach.functions import geometry as G
from fallreach.functions import grid
from fallreach.functions.batches import numbers
from fallreach.operators.pairing import UdfCall, PairSpec, pairs_in_tasks
from fallreach.operators.skew import (
    checkpoint_with_size,
    content_hash,
    fits_broadcast,
    join_crowded,
    join_lookup,
)
from fallreach.session import (
    Once,
    checkpoint,
    checkpoint_and_count,
    checkpoint_observed,
    run_concurrently,
    observed,
)

_BOUND_COLUMNS = {"_west": "xmin", "_south": "ymin", "_east": "xmax", "_north": "ymax"}
_HELPER_COLUMNS = ("_box", "_own", *_BOUND_COLUMNS)

# In `keys_with_match`, a cell with more candidates than this is processed in rounds: a single candidate
# first, then _ROUND_GROWTH_FACTOR times as many in each following round.
CANDIDATE_BATCH_SIZE = 256
_ROUND_GROWTH_FACTOR = 16


class _Census(NamedTuple):
    rows: DataFrame
    shifts: list[int]
    size: int
    seen: dict

    def widened(self) -> "_Census":
        """Promote rows on the finest grid level to the next one, where few of them span more than one cell."""
        rows = self.rows.withColumn(
            "_own", expr(f"if(_own = 0, {grid.LEVEL_BITS}, _own)")
        )
        return self._replace(
            rows=rows,
            shifts=sorted({shift or grid.LEVEL_BITS for shift in self.shifts}),
        )


class BoxJoinSide:
    """One side of a box join: rows and their bounding boxes. Rows with a null box match nothing.

    `box` is an expression, or the name of a column that is used only as the box.
    On first use, or on `prepare()`, the rows are checkpointed; the same pass collects their grid levels
    and size. Set `stored` for rows already in a table or checkpoint to collect only the statistics.
    Reuse the instance across joins. `cell_size` affects only performance.
    """

    def __init__(
        self,
        rows: DataFrame,
        box: Column | str,
        cell_size: float = grid.CELL_SIZE[G.WEB_MERCATOR],
        stored: bool = False,
    ):
        self.spark = rows.sparkSession
        self.cell_size, self._stored = cell_size, stored
        self._rows = (
            rows.withColumnRenamed(box, "_box")
            if isinstance(box, str)
            else rows.withColumn("_box", box)
        )
        self.columns = [name for name in self._rows.columns if name != "_box"]
        self.prepare = Once(self._take_census)

    def _metrics(self) -> dict[str, Column]:
        """Return additional aggregates to compute during the statistics pass."""
        return {}

    def _check(self, stats: dict) -> None:
        """Validate the observed `_metrics`. Subclasses raise here to reject the input."""

    def _measure(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Collect `metrics` in one pass, checkpointing the rows unless they are already stored."""
        return (
            observed(rows, **metrics)
            if self._stored
            else checkpoint_observed(rows, **metrics)
        )

    def _take_census(self) -> _Census:
        cell_bounds = (
            f"{grid.cell_index(f'_box.{edge}', self.cell_size)} AS {name}"
            for name, edge in _BOUND_COLUMNS.items()
        )
        level_shift = grid.level_shift_for_span(
            "greatest(_east - _west, _north - _south)"
        )
        indexed = self._rows.selectExpr("*", *cell_bounds).selectExpr(
            "*",
            f"if(_box.xmin <= _box.xmax AND _box.ymin <= _box.ymax, {level_shift}, null) AS _own",
        )
        cell_count = (
            "(shiftright(_east, _own) - shiftright(_west, _own) + 1)"
            " * (shiftright(_north, _own) - shiftright(_south, _own) + 1)"
        )
        stored, stats = checkpoint_with_size(
            indexed,
            cell_count,
            self._measure,
            levels=grid.level_bitmask("_own"),
            **self._metrics(),
        )
        self._check(stats)
        return _Census(
            stored, grid.decode_level_bitmask(stats["levels"]), stats["size"], stats
        )

    @property
    def rows(self) -> DataFrame:
        """All the rows, read from storage."""
        return self.prepare().rows.drop(*_HELPER_COLUMNS)

    def derived(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy with `transform` applied. It may only filter or rename, since the statistics are reused."""
        side = copy.copy(self)
        prepared = self.prepare()._replace(rows=transform(self.prepare().rows))
        side.prepare, side.columns = (
            lambda: prepared,
            prepared.rows.drop(*_HELPER_COLUMNS).columns,
        )
        return side

    def _part(self, condition: Column, levels: int | None, size: int | None) -> Self:
        """Return a copy filtered by `condition`, using the subset's precomputed grid `levels` and `size`."""
        side, prepared = copy.copy(self), self.prepare()
        subset = prepared._replace(
            rows=prepared.rows.filter(condition),
            shifts=grid.decode_level_bitmask(levels),
            size=size or 0,
        )
        side.prepare = lambda: subset
        return side


def _coarser_shifts(side: _Census, other: _Census) -> list[int]:
    return [shift for shift in other.shifts if shift > side.shifts[0]]


def _cells(side: _Census, other: _Census, name: str, columns: list[str]) -> DataFrame:
    """Explode each row into its grid cells, on its own level and on the other side's coarser levels."""
    coarser = (
        f"if(_own < {shift}, {shift}, null)" for shift in _coarser_shifts(side, other)
    )
    west, south, east, north = (
        f"shiftright({edge}, _shift)" for edge in _BOUND_COLUMNS
    )
    ownership_flags = (
        f"if(_i = {west}, 1, 0) + if(_j = {south}, 2, 0) + if(_shift = _own, 4, 0)"
    )
    return (
        side.rows.selectExpr(
            "*", f"explode(array({', '.join(['_own', *coarser])})) AS _shift"
        )
        .selectExpr("*", f"explode(sequence({west}, {east})) AS _i")
        .selectExpr("*", f"explode(sequence({south}, {north})) AS _j")
        .selectExpr(
            *(f"`{column}`" for column in columns),
            f"{grid.cell_key('_shift', '_i', '_j')} AS _cell",
            f"_box AS {name}",
            f"{ownership_flags} AS {name}_claims",
        )
    )


@arrow_udf(BooleanType())
def _is_owned(left_claims: pa.Array, right_claims: pa.Array) -> pa.Array:
    return pa.array((numbers(left_claims) | numbers(right_claims)) == 7)


class _JoinGrid:
    """The `left` and `right` sides of a join, exploded onto a common grid."""

    def __init__(self, left: BoxJoinSide, right: BoxJoinSide):
        if left.cell_size != right.cell_size:
            raise ValueError("both sides of a box join need the same cell size")
        a, b = run_concurrently(left.spark, left.prepare, right.prepare)
        self.left = _cells(a, b, "_left", left.columns)
        self.right = _cells(b, a, "_right", right.columns)
        self._left_size = a.size * (1 + len(_coarser_shifts(a, b)))
        self._right_size = b.size * (1 + len(_coarser_shifts(b, a)))
        self._is_shuffled = not fits_broadcast(
            left.spark, min(self._left_size, self._right_size)
        )
        self._sides = left, right

    def pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join the two sides, or subsets of their rows, on overlapping boxes."""
        if self._is_shuffled:
            pairs = join_crowded(left, right, ["_cell"])
        elif self._right_size <= self._left_size:
            pairs = left.join(broadcast(right), "_cell")
        else:
            pairs = broadcast(left).join(right, "_cell")
        cell_owns_pair = expr("(_left_claims | _right_claims) = 7")
        helper_columns = ("_cell", "_left", "_left_claims", "_right", "_right_claims")
        return pairs.filter(cell_owns_pair & G.boxes_intersect("_left", "_right")).drop(
            *helper_columns
        )

    def after(self, step: PairSpec) -> DataFrame:
        """Apply `step` to all pairs. Shuffle joins use coarser cells, since each task sweeps its cells' boxes."""
        if not self._is_shuffled:
            return step.applied(self.pairs(self.left, self.right))
        (a, a_columns), (b, b_columns) = (
            (side.prepare().widened(), side.columns) for side in self._sides
        )
        boxes = [
            [f"{name}.{field}" for field in G.BOX_FIELDS]
            for name in ("_left", "_right")
        ]
        dedup_step = step._replace(
            tests=[UdfCall(_is_owned, ["_left_claims", "_right_claims"]), *step.tests]
        )
        join = partial(pairs_in_tasks, boxes=boxes, step=dedup_step)
        return join_crowded(
            _cells(a, b, "_left", a_columns),
            _cells(b, a, "_right", b_columns),
            ["_cell"],
            join,
        )


def box_join(
    left: BoxJoinSide, right: BoxJoinSide, step: PairSpec | None = None
) -> DataFrame:
    """Return each pair of rows whose boxes overlap or touch exactly once, with the columns of both sides.

    The sides must have distinct column names and the same cell size. If the pairs are only filtered or
    measured, pass that as `step`: for two large sides it is far cheaper than doing so after the join.
    """
    join_grid = _JoinGrid(left, right)
    return (
        join_grid.after(step)
        if step
        else join_grid.pairs(join_grid.left, join_grid.right)
    )


def keys_with_match(
    left: BoxJoinSide,
    right: BoxJoinSide,
    key: str,
    test: UdfCall,
    enough: int = 1,
    weight: str = "",
) -> DataFrame:
    """Return each distinct `key` of `left` for which at least `enough` pairs of the `box_join` pass `test`.

    Each pair counts as 1, or as the value of the `weight` column if one is given.
    Dense cells of `right` are processed in rounds, and keys that reach the threshold skip later rounds.
    Two sets of n shapes that all intersect thus produce about n pairs, and no pair is tested twice.
    """
    join_grid = _JoinGrid(left, right)
    step = PairSpec([key, weight] if weight else [key], [test])

    def sum_hits(matches: DataFrame, *previous_counts: DataFrame) -> DataFrame:
        hits = matches.select(key, expr(f"bigint({weight or 1}) AS _hits"))
        return (
            reduce(DataFrame.union, previous_counts, hits)
            .groupBy(key)
            .agg(expr("sum(_hits) AS _hits"))
        )

    def join_and_count(
        probes: DataFrame, candidates: DataFrame, *previous_counts: DataFrame
    ) -> DataFrame:
        return sum_hits(
            step.applied(join_grid.pairs(probes, candidates)), *previous_counts
        )

    def select_matched_keys(hits: DataFrame) -> DataFrame:
        return hits.filter(f"_hits >= {enough}").select(key)

    def round_for_rank(rank: str) -> str:
        return f"1 + floor(log({_ROUND_GROWTH_FACTOR}, {rank}))"

    hashed = join_grid.right.withColumn("_lot", content_hash(join_grid.right))
    cell_stats = hashed.groupBy("_cell").agg(
        F.count("*").alias("_crowd"), F.min("_lot").alias("_first")
    )
    dense_cells, dense_count = checkpoint_and_count(
        cell_stats.filter(col("_crowd") > CANDIDATE_BATCH_SIZE)
    )
    if not dense_count:
        return select_matched_keys(sum_hits(join_grid.after(step)))
    assigned_round = expr(
        f"if(_crowd IS NULL OR _lot = _first, 0, {round_for_rank('1 + pmod(_lot, _crowd)')}) AS _turn"
    )
    scheduled = join_lookup(hashed, dense_cells, ["_cell"], "left").select(
        *join_grid.right.columns, assigned_round
    )
    deferred = Once(lambda: checkpoint(scheduled.filter("_turn > 0")))
    hit_counts = [
        checkpoint(join_and_count(join_grid.left, scheduled.filter("_turn = 0")))
    ]
    pending = join_lookup(
        join_grid.left,
        dense_cells.selectExpr("_cell", f"{round_for_rank('_crowd')} AS _last_turn"),
        ["_cell"],
    )
    for round_num in count(1):
        matched_keys = select_matched_keys(hit_counts[-1])
        partial_counts = hit_counts[-1].filter(f"_hits < {enough}")
        pending, pending_count = checkpoint_and_count(
            pending.filter(f"_last_turn >= {round_num}").join(matched_keys, key, "anti")
        )
        if not pending_count:
            return reduce(DataFrame.union, map(select_matched_keys, hit_counts))
        hit_counts.append(
            checkpoint(
                join_and_count(
                    pending, deferred().filter(f"_turn = {round_num}"), partial_counts
                )
            )
        )
