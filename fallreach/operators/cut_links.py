"""Find the bridges (cut edges) of a network: links whose removal disconnects their endpoints.

Most links are classified within their block: a link on a local cycle is not a bridge, and one that leads
only to a local dead end is. The rest of each block reduces to a small tree connecting its shared vertices.
These trees form a much smaller equivalent network, which is solved recursively.
Networks with poor spatial locality do not shrink this way and fall back to a join-based algorithm.
"""

from itertools import count as levels

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from fallreach.operators.blocks import (
    ENDPOINT_COLUMNS,
    block_count,
    block_vertices,
    in_blocks,
    needed_blocks,
    index_endpoints,
    to_complex_coords,
    apply_per_block,
)
from fallreach.operators.components import label_components
from fallreach.operators.ranking import top_k
from fallreach.operators.skew import join_salted
from fallreach.session import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_observed,
    reset_size_estimates,
)

# Link status after block reduction: the link is a bridge, has the same result as its `leader`,
# or is passed on to the reduced network.
_CRITICAL, _FOLLOWS, _REMAINS = 0, 1, 2
_LINK_STATUS_SCHEMA = "role bigint, link bigint, leader bigint, x1 double, y1 double, x2 double, y2 double"
_TIE = -1


def _is_bridge(src: np.ndarray, dst: np.ndarray, num_vertices: int) -> np.ndarray:
    """Return a boolean mask of bridges, using depth-first search with low-link values (Tarjan, 1974)."""
    tails = np.append(src, dst)
    order = np.argsort(tails, kind="stable")
    heads = np.append(dst, src)[order].tolist()
    links = np.tile(np.arange(len(src)), 2)[order].tolist()
    offsets = np.searchsorted(tails[order], np.arange(num_vertices + 1)).tolist()
    cursor = offsets[:-1]
    depth = [0] * num_vertices
    low = [0] * num_vertices
    bridge_mask = np.zeros(len(src), bool)
    for root in range(num_vertices):
        stack = [] if depth[root] else [(root, -1)]
        while stack:
            vertex, parent_link = stack[-1]
            if not depth[vertex]:
                depth[vertex] = low[vertex] = len(stack)
            if cursor[vertex] < offsets[vertex + 1]:
                head = heads[cursor[vertex]]
                link = links[cursor[vertex]]
                cursor[vertex] += 1
                if not depth[head]:
                    stack.append((head, link))
                elif link != parent_link:
                    low[vertex] = min(low[vertex], depth[head])
                continue
            stack.pop()
            if stack:
                bridge_mask[parent_link] = low[vertex] == depth[vertex]
                low[stack[-1][0]] = min(low[stack[-1][0]], low[vertex])
    return bridge_mask


def _build_status_table(
    role: int, link_ids: np.ndarray, leader=_TIE, start=0j, end=0j
) -> pa.Table:
    values = (
        role,
        link_ids,
        leader,
        np.real(start),
        np.imag(start),
        np.real(end),
        np.imag(end),
    )
    columns = [np.broadcast_to(value, len(link_ids)).copy() for value in values]
    return pa.table(columns, ["role", "link", "leader", *ENDPOINT_COLUMNS])


def _reduce_block(links: pa.Table, shared: pa.Table) -> pa.Table:
    vertices, src, dst = index_endpoints(links)
    num_vertices = len(vertices)
    link_ids = links["link"].to_numpy()
    boundary = np.searchsorted(vertices, to_complex_coords(shared))

    # Contract each 2-edge-connected component to one of its vertices, leaving a forest.
    is_local_bridge = _is_bridge(src, dst, num_vertices)
    component = label_components(
        src[~is_local_bridge], dst[~is_local_bridge], num_vertices
    )
    src = component[src[is_local_bridge]]
    dst = component[dst[is_local_bridge]]
    link_ids = link_ids[is_local_bridge]

    # A bridge is confirmed if it remains one with all boundary vertices connected outside the block.
    outside = np.full(len(boundary), num_vertices)
    confirmed = _is_bridge(
        np.append(src, component[boundary]), np.append(dst, outside), num_vertices + 1
    )[: len(src)]
    endpoints = np.append(src[~confirmed], dst[~confirmed])
    unresolved = link_ids[~confirmed]

    # In a chain with no interior branch or boundary vertex, either every link is a bridge or none is.
    link_idx = np.tile(np.arange(len(unresolved)), 2)
    is_interior = (
        np.bincount(endpoints, minlength=num_vertices)[endpoints] == 2
    ) & ~np.isin(endpoints, component[boundary])
    adjacent_links = link_idx[is_interior][np.argsort(endpoints[is_interior])]
    chain = label_components(adjacent_links[::2], adjacent_links[1::2], len(unresolved))
    chain_ends = np.flatnonzero(~is_interior)[np.argsort(chain[link_idx[~is_interior]])]
    start = vertices[endpoints[chain_ends[::2]]]
    end = vertices[endpoints[chain_ends[1::2]]]

    # Connect each boundary vertex to its contracted component with two parallel links, which cannot be bridges.
    merged = np.repeat(boundary[component[boundary] != boundary], 2)
    return pa.concat_tables(
        [
            _build_status_table(_CRITICAL, link_ids[confirmed]),
            _build_status_table(_FOLLOWS, unresolved, leader=unresolved[chain]),
            _build_status_table(
                _REMAINS,
                unresolved[chain[link_idx[chain_ends[::2]]]],
                start=start,
                end=end,
            ),
            _build_status_table(
                _REMAINS,
                np.full(len(merged), _TIE),
                start=vertices[merged],
                end=vertices[component[merged]],
            ),
        ]
    )


def _contract_stars(endpoints: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Merge a random half of the vertices into neighbours in the other half, each along one `chosen` link.

    The input has two rows per `edge`, each with an endpoint `vertex` and the `other` endpoint. Returns the
    endpoint rows of the merged vertices, and those of the links that still connect two distinct vertices.
    """
    candidates = endpoints.filter(
        f"xxhash64({level}, vertex) < 0 AND xxhash64({level}, other) >= 0"
    )
    targets = top_k(candidates, ["vertex"], ["edge"], 1).selectExpr(
        "vertex", "edge AS chosen", "other AS target"
    )
    contracted = join_salted(endpoints, targets, ["vertex"], "left")
    contracted = checkpoint(
        contracted.selectExpr("edge", "chosen", "coalesce(target, vertex) AS vertex")
    )
    edges = contracted.groupBy("edge").agg(
        expr("min(vertex) AS a"), expr("max(vertex) AS b")
    )
    return contracted.filter("chosen IS NOT NULL"), _explode_endpoints(edges)


def _explode_endpoints(links: DataFrame) -> DataFrame:
    endpoints_sql = "inline(array(struct(a AS vertex, b AS other), struct(b AS vertex, a AS other)))"
    return links.filter("a != b").selectExpr("edge", endpoints_sql)


def _find_bridges_by_cycle_sampling(links: DataFrame) -> DataFrame:
    """Find the bridges of any network in a logarithmic number of joins (Pritchard and Thurimella, 2011).

    Star contraction builds a spanning forest. Non-tree links get random 64-bit labels, and tree links are
    labelled so that the labels at each vertex XOR to zero. The links labelled 0 are the bridges.
    """
    links = checkpoint(links.withColumn("edge", monotonically_increasing_id()))
    endpoints = _explode_endpoints(
        links.selectExpr("edge", "array(x1, y1) AS a", "array(x2, y2) AS b")
    )
    contractions = []
    for level in levels():
        endpoints, num_remaining = checkpoint_and_count(endpoints)
        if not num_remaining:
            break
        contracted, endpoints = _contract_stars(
            reset_size_estimates(endpoints, level), level
        )
        contractions.append(contracted)
    labels = links.selectExpr("edge", "0L AS mark").limit(0)
    for step, contracted in enumerate(reversed(contractions)):
        label_xor = expr(
            "bit_xor(if(edge = chosen, 0, coalesce(mark, xxhash64(edge))))"
        )
        new_labels = (
            contracted.join(labels, "edge", "left").groupBy("chosen").agg(label_xor)
        )
        labels = reset_size_estimates(checkpoint(labels.union(new_labels)), step)
    return links.join(labels.filter("mark = 0"), "edge").select("link")


def _find_bridges(links: DataFrame, num_blocks: int) -> DataFrame:
    links = in_blocks(links, num_blocks)
    shared = block_vertices(links).filter("shared")
    statuses, metrics = checkpoint_observed(
        apply_per_block(links, shared, _reduce_block, _LINK_STATUS_SCHEMA),
        remaining=expr(f"count_if(role = {_REMAINS})"),
    )
    bridges = statuses.filter(f"role = {_CRITICAL}").select("link")
    if not metrics["remaining"]:
        return bridges
    reduced = statuses.filter(f"role = {_REMAINS}").select("link", *ENDPOINT_COLUMNS)
    num_needed = needed_blocks(links.sparkSession, metrics["remaining"])
    leaders = (
        _find_bridges(reduced, num_needed)
        if 4 * num_needed <= 3 * num_blocks
        else _find_bridges_by_cycle_sampling(reduced)
    )
    chain_bridges = statuses.filter(f"role = {_FOLLOWS}").join(
        leaders.toDF("leader"), "leader", "semi"
    )
    return bridges.union(chain_bridges.select("link"))


def cut_links(links: DataFrame) -> DataFrame:
    """Return the bridges: links whose removal disconnects their endpoints `x1`, `y1` and `x2`, `y2`."""
    links, num_links = checkpoint_and_count(
        links.withColumn("link", monotonically_increasing_id())
    )
    bridges = _find_bridges(
        links.select("link", *ENDPOINT_COLUMNS),
        block_count(links.sparkSession, num_links),
    )
    return links.join(bridges, "link", "semi").drop("link")
