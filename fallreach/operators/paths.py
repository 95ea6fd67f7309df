"""Multi-source shortest paths.

Each link is a graph edge with endpoints `x1`, `y1` and `x2`, `y2`. Vertices are identified by their coordinates.
"""

from functools import partial
from itertools import count as steps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fallreach.functions.batches import counting
from fallreach.operators.blocks import (
    ENDPOINT_COLUMNS,
    block_count,
    block_vertices,
    in_blocks,
    needed_blocks,
    index_endpoints,
    to_complex_coords,
    extend_schema,
    apply_per_block,
    apply_per_block_in_place,
)
from fallreach.session import (
    checkpoint_and_count,
    checkpoint_observed,
    reset_size_estimates,
)


def _relax_arcs(
    src: np.ndarray,
    dst: np.ndarray,
    cost: np.ndarray,
    distance: np.ndarray,
    extend: np.ufunc,
) -> None:
    """Relax the outgoing arcs of the frontier, updating `distance` in place until it converges."""
    arcs_by_src = np.argsort(src, kind="stable")
    degree = np.bincount(src, minlength=len(distance))
    first_arc = np.cumsum(degree) - degree
    frontier = np.flatnonzero(np.isfinite(distance))
    while len(frontier):
        frontier_idx, offset = counting(degree[frontier])
        arcs = arcs_by_src[first_arc[frontier[frontier_idx]] + offset]
        candidate = extend(distance[src[arcs]], cost[arcs])
        improved = candidate < distance[dst[arcs]]
        np.minimum.at(distance, dst[arcs[improved]], candidate[improved])
        frontier = np.unique(dst[arcs[improved]])


def _block_distances(
    extend: np.ufunc, links: pa.Table, gates: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return one block's distances at its source and boundary vertices (`gates`) and at both link endpoints."""
    vertices, a, b = index_endpoints(links)
    boundary_idx = np.searchsorted(vertices, to_complex_coords(gates))
    distance = np.full(len(vertices), np.inf)
    distance[boundary_idx] = gates["distance"].to_numpy()
    _relax_arcs(
        np.append(a, b),
        np.append(b, a),
        np.tile(links["cost"].to_numpy(), 2),
        distance,
        extend,
    )
    return distance[boundary_idx], distance[a], distance[b]


def _boundary_distances(extend: np.ufunc, links: pa.Table, gates: pa.Table) -> pa.Table:
    columns = {name: gates[name] for name in ("block", "x", "y")}
    return pa.table(columns | {"distance": _block_distances(extend, links, gates)[0]})


def _link_distances(extend: np.ufunc, links: pa.Table, gates: pa.Table) -> pa.Table:
    _, distance1, distance2 = (
        pa.array(dist, mask=np.isinf(dist))
        for dist in _block_distances(extend, links, gates)
    )
    return pa.table(
        [*links.columns, distance1, distance2],
        [*links.column_names, "distance1", "distance2"],
    )


def _converge_boundary_distances(
    links: DataFrame, gates: DataFrame, extend: np.ufunc
) -> DataFrame:
    """Exchange boundary distances until convergence, recomputing only the blocks where one improved."""
    gates = gates.withColumn("improved", expr("distance = 0"))
    active_blocks = expr("collect_set(if(improved, block, null))")
    for step in steps():
        gates, metrics = checkpoint_observed(
            gates, blocks=active_blocks, count=F.count("*")
        )
        gates = reset_size_estimates(gates.drop("improved"), step)
        if not metrics["blocks"]:
            break
        is_active = expr(f"block IN ({', '.join(map(str, metrics['blocks']))})")
        updated = apply_per_block_in_place(
            links.filter(is_active),
            gates.filter(is_active),
            metrics["count"],
            partial(_boundary_distances, extend),
            "block int, x double, y double, distance double",
        )
        min_distance = F.min("distance").over(Window.partitionBy("x", "y"))
        gates = updated.unionByName(gates.filter(~is_active)).withColumns(
            {"improved": min_distance < col("distance"), "distance": min_distance}
        )
    return gates


def with_shortest_distances(
    links: DataFrame,
    sources: DataFrame,
    extend: np.ufunc = np.add,
    contracted: bool = False,
) -> DataFrame:
    """Add `distance1` and `distance2`: the shortest distance from any source to each link endpoint.

    Links are undirected and weighted by `cost`; an infinite cost makes a link impassable. `sources`
    holds vertices `x`, `y`. A distance is null where no path exists. With `extend=np.maximum`, a
    path's cost is the maximum of its link costs rather than their sum. A `contracted` graph is
    partitioned into only as many blocks as its size requires.
    """
    links, num_links = checkpoint_and_count(links)
    num_blocks = (needed_blocks if contracted else block_count)(
        links.sparkSession, num_links
    )
    links = in_blocks(links, num_blocks)
    sources = sources.selectExpr("x", "y", "0D AS distance").distinct()
    boundary = (
        block_vertices(links)
        .join(sources, ["x", "y"], "left")
        .filter("shared OR distance = 0")
        .selectExpr("block", "x", "y", "coalesce(distance, double('inf')) AS distance")
    )
    if num_blocks > 1:
        boundary = _converge_boundary_distances(
            links.select("block", *ENDPOINT_COLUMNS, "cost"), boundary, extend
        )
    schema = extend_schema(links, "distance1 double, distance2 double")
    return apply_per_block(
        links, boundary, partial(_link_distances, extend), schema
    ).drop("block")
