"""Accumulate trips along routes that merge towards their destinations.

Each block maps its entry vertices to their exits. These shortcuts form a much smaller graph,
which is solved recursively to find how many trips enter each block and at which vertices.
Routes with poor spatial locality do not contract this way, so they are repartitioned by a new hash instead.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, least, lit, xxhash64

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
)
from fallreach.session import checkpoint_and_count, reset_size_estimates


def _index_block_routes(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's vertices, each link's source index, and each vertex's next hop (itself at an exit)."""
    vertices, src, dst = index_endpoints(links)
    next_hop = np.arange(len(vertices))
    next_hop[src] = dst
    return vertices, src, next_hop


def _block_shortcuts(links: pa.Table, shared: pa.Table) -> pa.Table:
    """For each shared vertex, return the exit it leads to and the block-local trips that end at the vertex."""
    vertices, src, next_hop = _index_block_routes(links)
    for _ in range(len(vertices).bit_length()):
        next_hop = next_hop[next_hop]
    shared_idx = np.searchsorted(vertices, to_complex_coords(shared))
    exit_trips = np.bincount(
        next_hop[src], links["own_trips"].to_numpy(), len(vertices)
    )
    start = vertices[shared_idx]
    end = vertices[next_hop[shared_idx]]
    return pa.table(
        [start.real, start.imag, end.real, end.imag, exit_trips[shared_idx]],
        [*ENDPOINT_COLUMNS, "own_trips"],
    )


def _accumulate_link_trips(links: pa.Table, entering: pa.Table) -> pa.Table:
    vertices, src, next_hop = _index_block_routes(links)
    trips = np.zeros(len(vertices))
    trips[src] = links["own_trips"].to_numpy()
    trips[
        np.searchsorted(vertices, to_complex_coords(entering, "x1", "y1"))
    ] += entering["trips"].to_numpy()

    # Pointer doubling: each iteration adds the trips that start between one and two strides upstream of a vertex.
    is_active = np.isin(np.arange(len(vertices)), src)
    for _ in range(len(vertices).bit_length()):
        np.add.at(trips, next_hop[is_active], trips[is_active])
        is_active = is_active & is_active[next_hop]
        next_hop = next_hop[next_hop]
    return pa.table([*links.columns, trips[src]], [*links.column_names, "trips"])


def _random_vertex_order(depth: int) -> list[Column | str]:
    """Return sort keys that co-locate all incident links for about a third of the vertices on any route."""
    return [
        least(
            *(
                xxhash64(lit(depth), *end)
                for end in (ENDPOINT_COLUMNS[:2], ENDPOINT_COLUMNS[2:])
            )
        ),
        *ENDPOINT_COLUMNS,
    ]


def _block_inflows(links: DataFrame, num_blocks: int, depth: int) -> DataFrame:
    """Return the `trips` that enter each `block` from other blocks, by entry vertex (`x1`, `y1`)."""
    source_vertices = links.select("block", "x1", "y1")
    if num_blocks == 1:
        return source_vertices.withColumn("trips", lit(0.0)).limit(0)
    endpoints = links.select("block", *ENDPOINT_COLUMNS, "own_trips")
    schema = extend_schema(links.select(ENDPOINT_COLUMNS), "own_trips double")
    by_vertex = apply_per_block(
        endpoints, block_vertices(links).filter("shared"), _block_shortcuts, schema
    ).groupBy("x1", "y1")
    exits = (
        expr(f"max({axis}) FILTER (WHERE x1 != x2 OR y1 != y2) AS {axis}")
        for axis in ("x2", "y2")
    )
    shortcuts = by_vertex.agg(*exits, expr("sum(own_trips) AS own_trips")).filter(
        "x2 IS NOT NULL"
    )
    shortcuts, num_shortcuts = checkpoint_and_count(shortcuts)
    next_num_blocks = needed_blocks(links.sparkSession, num_shortcuts)
    sort_keys = [] if 2 * next_num_blocks <= num_blocks else _random_vertex_order(depth)
    return source_vertices.join(
        _with_trips(shortcuts, next_num_blocks, depth + 1, *sort_keys), ["x1", "y1"]
    )


def _with_trips(
    links: DataFrame, num_blocks: int, depth: int, *sort_keys: Column | str
) -> DataFrame:
    links = in_blocks(reset_size_estimates(links, depth), num_blocks, *sort_keys)
    link_trips = apply_per_block(
        links,
        _block_inflows(links, num_blocks, depth),
        _accumulate_link_trips,
        extend_schema(links, "trips double"),
    )
    return link_trips.drop("block")


def with_trips(next_hop_links: DataFrame) -> DataFrame:
    """Add `trips`, the total traffic on each link when every source vertex sends `own_trips` along its route.

    Links are directed from `x1`, `y1` to `x2`, `y2`. Each vertex must have at most one outgoing link,
    and the graph must be acyclic.
    """
    links, num_links = checkpoint_and_count(next_hop_links)
    return _with_trips(links, block_count(links.sparkSession, num_links), 0)
