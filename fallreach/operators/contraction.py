"""Contract a graph to the links flagged as `kept`, block by block in a single pass.

Vertices shared between blocks are preserved, so blocks exchange no data. Amounts attached to vertices
`x1`, `y1`, such as resident counts, are reassigned to each vertex's representative.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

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
from fallreach.operators.components import label_components
from fallreach.session import checkpoint, checkpoint_and_count

# Takes a block's links, its sorted vertices, the links' endpoint indices and the indices of vertices to preserve.
# Returns the remaining links and each vertex's representative.
_ContractionRule = Callable[
    [pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    tuple[pa.Table, np.ndarray],
]


def _with_endpoints(columns: dict, start: np.ndarray, end: np.ndarray) -> pa.Table:
    return pa.table(
        columns
        | dict(zip(ENDPOINT_COLUMNS, (start.real, start.imag, end.real, end.imag)))
    )


def _columns(links: pa.Table, mask: np.ndarray) -> dict:
    return dict(zip(links.column_names, links.filter(mask).columns))


def _compress_paths(
    links: pa.Table,
    vertices: np.ndarray,
    tail: np.ndarray,
    head: np.ndarray,
    staying: np.ndarray,
) -> tuple[pa.Table, np.ndarray]:
    keep_mask = links["kept"].to_numpy() | np.isin(tail, staying)
    successor = np.arange(len(vertices))
    successor[tail[~keep_mask]] = head[~keep_mask]
    for _ in range(len(vertices).bit_length()):
        successor = successor[successor]
    return (
        _with_endpoints(
            _columns(links, keep_mask),
            vertices[tail[keep_mask]],
            vertices[successor[head[keep_mask]]],
        ),
        successor,
    )


def _merge_connected(
    links: pa.Table,
    vertices: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    staying: np.ndarray,
) -> tuple[pa.Table, np.ndarray]:
    keep_mask = links["kept"].to_numpy()
    root = label_components(a[~keep_mask], b[~keep_mask], len(vertices))
    retained_links = _with_endpoints(
        _columns(links, keep_mask),
        vertices[root[a[keep_mask]]],
        vertices[root[b[keep_mask]]],
    )
    connector_links = _with_endpoints(
        {"kept": np.zeros(len(staying), bool)},
        vertices[staying],
        vertices[root[staying]],
    )
    return (
        pa.concat_tables([retained_links, connector_links], promote_options="default"),
        root,
    )


def _contract_block(
    rule: _ContractionRule, links: pa.Table, marked: pa.Table
) -> pa.Table:
    vertices, a, b = index_endpoints(links)
    marked_indices = np.searchsorted(vertices, to_complex_coords(marked))
    remaining_links, representative = rule(
        links, vertices, a, b, marked_indices[marked["stays"].to_numpy()]
    )
    amounts = np.bincount(
        representative[marked_indices], marked["amount"].to_numpy(), len(vertices)
    ).astype(float)
    nonzero_vertices = vertices[amounts != 0]
    reassigned_amounts = pa.table(
        {
            "x1": nonzero_vertices.real,
            "y1": nonzero_vertices.imag,
            "amount": amounts[amounts != 0],
        }
    )
    return pa.concat_tables(
        [remaining_links, reassigned_amounts], promote_options="default"
    )


def _contract(
    rule: _ContractionRule, links: DataFrame, amounts: DataFrame, fixed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    links, num_links = checkpoint_and_count(links)
    links = in_blocks(links, block_count(links.sparkSession, num_links))
    in_first_block = col("block") == F.min("block").over(Window.partitionBy("x", "y"))
    vertex_attrs = amounts.toDF("x", "y", "amount").unionByName(
        fixed.selectExpr("x", "y", "true AS fixed"), True
    )
    vertex_attrs = vertex_attrs.groupBy("x", "y").agg(
        F.sum("amount").alias("amount"), F.max("fixed").alias("fixed")
    )
    marked = (
        block_vertices(links)
        .join(vertex_attrs, ["x", "y"], "left")
        .select(
            "block",
            "x",
            "y",
            expr("shared OR fixed IS TRUE AS stays"),
            coalesce(when(in_first_block, col("amount")), lit(0.0)).alias("amount"),
        )
    )
    contract_block = partial(_contract_block, rule)
    schema = extend_schema(links, "amount double")
    contracted = checkpoint(
        apply_per_block(
            links, marked.filter("stays OR amount != 0"), contract_block, schema
        )
    )
    reassigned_amounts = (
        contracted.filter("amount IS NOT NULL")
        .groupBy("x1", "y1")
        .sum("amount")
        .toDF(*amounts.columns)
    )
    return (
        contracted.filter("amount IS NULL").drop("block", "amount"),
        reassigned_amounts,
    )


def contract_routes(
    next_hop_links: DataFrame, amounts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compress converging routes, in the format `with_trips` expects. Return the remaining links and the amounts.

    Each remaining link points directly to the next one on its route, and each amount moves forward likewise.
    """
    return _contract(
        _compress_paths,
        next_hop_links,
        amounts,
        amounts.toDF("x", "y", "amount").limit(0),
    )


def contract_links(
    links: DataFrame, amounts: DataFrame, fixed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge vertices connected by links that are not `kept`. Return the remaining links and the amounts.

    Shared and `fixed` vertices `x`, `y` are preserved, each with a new non-`kept` link to its representative.
    """
    return _contract(_merge_connected, links, amounts, fixed)
