"""Link reachability from a set of source vertices, computed for thousands of random trials at once.

Each vertex holds a bitset of the trials in which it is reachable, so one bitwise operation per link
advances all trials without copying the graph per trial. Each block propagates its bitsets to convergence.
The bitsets of shared vertices are then merged across blocks, and any block whose state changed is recomputed.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fallreach.functions.batches import counting
from fallreach.functions.grid import z_order
from fallreach.functions.trials import TRIAL_BITSET_TYPE, Trials, to_bitsets
from fallreach.operators.blocks import (
    ENDPOINT_COLUMNS,
    block_count,
    block_vertices,
    in_blocks,
    index_endpoints,
    to_complex_coords,
    extend_schema,
    apply_per_block,
)
from fallreach.operators.skew import join_lookup
from fallreach.session import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_observed,
    reset_size_estimates,
)

# A link with this many bitset words uses roughly the memory budgeted for one row when sizing blocks.
WORDS_PER_ROW = 8


def _spread(
    trials: Trials, links: pa.Table, known: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate reachability in one block; return bitsets for each `known` vertex and each link (either endpoint)."""
    vertices, a, b = index_endpoints(links)
    passable = ~trials.matrix(links["closed"])
    known_idx = np.searchsorted(vertices, to_complex_coords(known))
    reached = np.zeros((len(vertices), trials.words), np.int64)
    reached[known_idx] = trials.matrix(known["reached"])
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    arcs_by_src = np.argsort(src)
    degree = np.bincount(src)
    first_arc = np.cumsum(degree) - degree
    frontier = known_idx
    while len(frontier):
        frontier_idx, offset = counting(degree[frontier])
        arcs = arcs_by_src[first_arc[frontier[frontier_idx]] + offset]
        arcs = arcs[np.argsort(dst[arcs])]
        targets, group_starts = np.unique(dst[arcs], return_index=True)
        new_bits = (
            np.bitwise_or.reduceat(
                reached[src[arcs]] & passable[arcs % len(a)], group_starts
            )
            & ~reached[targets]
        )
        reached[targets] |= new_bits
        frontier = targets[new_bits.any(1)]
    return reached[known_idx], reached[a] | reached[b]


def _boundary_reachability(
    trials: Trials, links: pa.Table, known: pa.Table
) -> pa.Table:
    return known.drop_columns("reached").append_column(
        "reached", to_bitsets(_spread(trials, links, known)[0])
    )


def _link_reachability(trials: Trials, links: pa.Table, known: pa.Table) -> pa.Table:
    return links.drop_columns(["block", "closed"]).append_column(
        "reached", to_bitsets(_spread(trials, links, known)[1])
    )


def _converge_boundary_reachability(
    links: DataFrame, sources: DataFrame, trials: Trials
) -> DataFrame:
    """Return each block's source and boundary vertices with their converged `reached` bitsets."""
    source_flags = sources.selectExpr("x", "y", "true AS is_start").distinct()
    boundary = join_lookup(
        checkpoint(block_vertices(links)), source_flags, ["x", "y"], "left"
    ).filter("shared OR is_start")
    state = boundary.select(
        "block",
        "x",
        "y",
        trials.all_if("is_start").alias("reached"),
        expr("is_start AS is_news"),
    )
    schema = extend_schema(
        boundary.select("block", "x", "y"), f"reached {TRIAL_BITSET_TYPE}"
    )
    for step in count():
        state, metrics = checkpoint_observed(
            state, blocks=expr("collect_set(if(is_news, block, null))")
        )
        state = reset_size_estimates(state.drop("is_news"), step)
        if not metrics["blocks"]:
            return state
        is_active = expr(f"block IN ({', '.join(map(str, metrics['blocks']))})")
        updated = apply_per_block(
            links.filter(is_active),
            state.filter(is_active),
            partial(_boundary_reachability, trials),
            schema,
        )

        # A vertex has at most one row per block, so this window stays small even for a high-degree vertex.
        merged = updated.union(state.filter(~is_active)).withColumn(
            "pooled", trials.union("reached", "PARTITION BY x, y")
        )
        state = merged.selectExpr(
            "block", "x", "y", "pooled AS reached", "pooled != reached AS is_news"
        )


def with_reachability(
    links: DataFrame, sources: DataFrame, trials: Trials
) -> DataFrame:
    """Replace the `closed` bitset with `reached`: the trials in which open links connect either endpoint to a source.

    Links are undirected, with endpoints `x1`, `y1` and `x2`, `y2`, and are always open if `closed` is null.
    `sources` has `x` and `y`. The result is exact regardless of path length or graph partitioning.
    """
    links, num_links = checkpoint_and_count(links)
    num_blocks = block_count(
        links.sparkSession, num_links * max(trials.words // WORDS_PER_ROW, 1)
    )
    base_links = links.drop("closed")
    links = in_blocks(links, num_blocks, z_order("x1", "y1"), *base_links.columns)
    boundary = _converge_boundary_reachability(
        links.select("block", *ENDPOINT_COLUMNS, "closed"), sources, trials
    )
    return apply_per_block(
        links,
        boundary,
        partial(_link_reachability, trials),
        extend_schema(base_links, f"reached {TRIAL_BITSET_TYPE}"),
    )
