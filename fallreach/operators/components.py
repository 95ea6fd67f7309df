"""Compute connected components by repeated contraction.

Each block of links is collapsed to its local components; nodes that appear in multiple blocks then link
those components, which gives a much smaller graph of the same form. Representatives are chosen by
a new hash in every pass, so even a graph without any locality shrinks by a constant factor
(Boegeholz, Brand and Todor, 2020).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, first, lit, row_number, xxhash64

from fallreach.operators.blocks import block_count, in_blocks, needed_blocks
from fallreach.operators.skew import join_lookup, with_group_totals
from fallreach.session import checkpoint, checkpoint_and_count


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes 0 to num_nodes - 1 with the smallest node id in their component, given links (a, b)."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    return root


def _contract_components(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        links["a"].chunks + links["b"].chunks
    ).dictionary_encode()
    index = endpoints.indices.to_numpy()
    priority = np.zeros(len(endpoints.dictionary), np.int64)
    priority[index] = np.concatenate([links["a_priority"], links["b_priority"]])
    order = np.argsort(priority)
    rank = np.argsort(order)[index]
    root = order[label_components(rank[: len(links)], rank[len(links) :], len(order))]
    nodes = endpoints.dictionary
    return pa.table(
        {
            "node": nodes.take(order),
            "root": nodes.take(root),
            "priority": priority[root],
        }
    )


def _find_representatives(links: DataFrame, depth: int) -> DataFrame:
    links, num_links = checkpoint_and_count(links)
    num_blocks = (needed_blocks if depth else block_count)(
        links.sparkSession, num_links
    )
    node_type = dict(links.dtypes)["a"]
    labels = (
        in_blocks(links, num_blocks, "place", "a", "b")
        .withColumns({f"{end}_priority": xxhash64(lit(depth), end) for end in "ab"})
        .groupBy("block")
        .applyInArrow(
            _contract_components, f"node {node_type}, root {node_type}, priority bigint"
        )
    )
    if num_blocks == 1:
        return labels.selectExpr("node", "root AS component")

    # A node has at most one label per block, so this window stays small even for a high-degree node.
    node_window = Window.partitionBy("node").orderBy("priority", "root")
    labels = checkpoint(
        labels.withColumns(
            {
                "best": first("root").over(node_window),
                "nth": row_number().over(node_window),
            }
        )
    )
    cross_block_links = labels.filter("root != best").selectExpr(
        "best AS a", "root AS b", "0L AS place"
    )
    root_labels = _find_representatives(
        cross_block_links.distinct(), depth + 1
    ).withColumnRenamed("node", "best")
    nodes = join_lookup(
        labels.filter("nth = 1").select("node", "best"), root_labels, ["best"], "left"
    )
    return nodes.selectExpr("node", "coalesce(component, best) AS component")


def with_components(
    df: DataFrame, node_col: str, links: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add `aggregates` computed over each row's connected component in `links`.

    `links` has columns `a` and `b`, which hold values of `node_col` (numeric or string), and `place`,
    a numeric sort key that is similar for nearby links. A node without links forms its own component.
    """
    components = _find_representatives(
        links.select("a", "b", "place"), 0
    ).withColumnRenamed("node", node_col)
    labelled = join_lookup(df, components, [node_col], "left")
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("component", node_col))
    )
    return with_group_totals(labelled, ["component"], *aggregates).drop("component")
