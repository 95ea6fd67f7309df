"""Resolve conflicts between ranked nodes: a node is suppressed if it loses to a node that is kept.

The result is equivalent to greedy non-maximum suppression, processing nodes from highest to lowest rank.
Each block resolves as many conflicts as it can locally and defers only those that depend on another block.
The number of passes therefore grows with the block boundaries a chain crosses, not with its length.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fallreach.functions.batches import counting
from fallreach.operators.blocks import block_count, in_blocks, needed_blocks
from fallreach.operators.skew import join_lookup
from fallreach.session import (
    checkpoint_and_count,
    checkpoint_observed,
    reset_size_estimates,
)


def _resolve_block_conflicts(conflicts: pa.Table) -> pa.Table:
    """Return a block's unresolved conflicts, plus each suppressed `loser` with a null `winner`.

    A node is kept once all its suppressors (`threats`) are suppressed. It is deferred if any are in another block.
    """
    endpoints = np.concatenate(
        [conflicts["winner"].to_numpy(), conflicts["loser"].to_numpy()]
    )
    nodes, index = np.unique(endpoints, return_inverse=True)
    winner, loser = np.split(index, 2)
    order = np.argsort(winner)
    out_degree = np.bincount(winner, minlength=len(nodes))
    edge_starts = np.cumsum(out_degree) - out_degree

    def get_losers(winners: np.ndarray) -> np.ndarray:
        group_idx, offset = counting(out_degree[winners])
        return loser[order[edge_starts[winners[group_idx]] + offset]]

    in_degree = np.bincount(loser, minlength=len(nodes))
    is_suppressed = np.zeros(len(nodes), bool)
    in_degree[winner] = np.maximum(
        in_degree[winner], conflicts["threats"].fill_null(0).to_numpy()
    )
    frontier = np.flatnonzero(in_degree == 0)
    while len(frontier):
        candidates = get_losers(frontier)
        newly_suppressed = np.unique(candidates[~is_suppressed[candidates]])
        is_suppressed[newly_suppressed] = True
        successors, decrements = np.unique(
            get_losers(newly_suppressed), return_counts=True
        )
        in_degree[successors] -= decrements
        frontier = successors[in_degree[successors] == 0]
    unresolved = conflicts.select(["winner", "loser", "place"]).filter(
        ~is_suppressed[winner] & ~is_suppressed[loser]
    )
    return pa.concat_tables(
        [unresolved, pa.table({"loser": nodes[is_suppressed]})],
        promote_options="default",
    )


def _with_suppressor_counts(conflicts: DataFrame, num_blocks: int) -> DataFrame:
    """Add `threats`, the number of conflicts that each `winner` loses. A single block computes this locally."""
    if num_blocks == 1:
        return conflicts.withColumn("threats", lit(0))
    suppressor_counts = conflicts.groupBy("loser").count().toDF("winner", "threats")
    return join_lookup(conflicts, suppressor_counts, ["winner"], "left")


def find_suppressed_ids(conflicts: DataFrame) -> DataFrame:
    """Return the `id` of each `loser` with at least one `winner` that is not itself suppressed.

    Both columns are non-null long ids, and the conflict graph must be acyclic. `place` is a long locality key,
    similar for nearby conflicts; it only affects performance. A node may have any number of conflicts.
    """
    spark, suppressed = conflicts.sparkSession, []
    for iteration in count():
        conflicts, num_conflicts = checkpoint_and_count(
            reset_size_estimates(
                conflicts.select("winner", "loser", "place"), iteration
            )
        )
        num_blocks = (needed_blocks if iteration else block_count)(spark, num_conflicts)
        partitioned = in_blocks(
            _with_suppressor_counts(conflicts, num_blocks),
            num_blocks,
            "place",
            "loser",
            "winner",
        )
        results = partitioned.groupBy("block").applyInArrow(
            _resolve_block_conflicts, "winner long, loser long, place long"
        )
        results, stats = checkpoint_observed(results, open=F.count("winner"))
        suppressed.append(results.filter("winner IS NULL").select("loser").distinct())
        if not stats["open"]:
            return reduce(DataFrame.union, suppressed).toDF("id")
        if stats["open"] == num_conflicts:
            raise ValueError("conflicts must not form a cycle")
        conflicts = results.filter("winner IS NOT NULL")
        for side in ("loser", "winner"):
            conflicts = join_lookup(
                conflicts, suppressed[-1].toDF(side), [side], "anti"
            )
