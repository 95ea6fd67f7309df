"""Partition a graph's links into spatially compact blocks of bounded size.

The graph operators process each block independently and exchange only data that crosses block boundaries,
so they need only a few shuffles regardless of path length. Blocks are equal-sized ranges of a space-filling
curve: a dense city centre, or one vertex with millions of links, is simply split into more blocks.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import count, lit, spark_partition_id
from pyspark.sql.types import StructType

from fallreach.functions.grid import z_order
from fallreach.operators.skew import fits_broadcast
from fallreach.session import ROWS_PER_BLOCK_SETTING, checkpoint, get_tuning_setting

# A graph is always split into at least MIN_BLOCKS blocks. Extra blocks for idle cores are added only down
# to about MIN_ROWS_PER_BLOCK rows each, since the overhead of smaller ones outweighs the parallelism.
MIN_BLOCKS = 2
MIN_ROWS_PER_BLOCK = 10_000

ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]


def needed_blocks(spark: SparkSession, rows: int) -> int:
    """Return the minimum number of blocks that hold `rows` links, which suffices for a contracted graph."""
    return max(math.ceil(rows / get_tuning_setting(spark, ROWS_PER_BLOCK_SETTING)), 1)


def block_count(spark: SparkSession, rows: int) -> int:
    """Return the number of blocks to use for a full graph with `rows` links."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS_PER_BLOCK)
    )
    return max(needed_blocks(spark, rows), parallelism, MIN_BLOCKS)


def in_blocks(links: DataFrame, num_blocks: int, *order_by: Column | str) -> DataFrame:
    """Add a `block` id by range partitioning on `order_by`, by default the Z-order of each link's first endpoint."""
    if num_blocks == 1:
        return links.withColumn("block", lit(0))
    partitioned = links.repartitionByRange(
        num_blocks, *(order_by or (z_order("x1", "y1"), *links.columns))
    )
    return checkpoint(partitioned.withColumn("block", spark_partition_id()))


def block_vertices(links: DataFrame) -> DataFrame:
    """Return one row per `block` and vertex `x`, `y`; `shared` flags vertices that are in multiple blocks."""
    endpoints = "inline(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)))"
    blocks_per_vertex = count("*").over(Window.partitionBy("x", "y"))
    return (
        links.selectExpr("block", endpoints)
        .distinct()
        .withColumn("shared", blocks_per_vertex > 1)
    )


def apply_per_block(
    links: DataFrame,
    vertices: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup `links` and `vertices` by block and apply `func` to each block."""
    cogrouped = links.groupBy("block").cogroup(
        vertices.toDF(*vertices.columns).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda link_table, vertex_table: func(link_table, vertex_table), schema
    )


def apply_per_block_in_place(
    links: DataFrame,
    vertices: DataFrame,
    vertex_count: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `apply_per_block`, but broadcast `vertices` if small, to avoid reshuffling the links on every iteration.

    `links` must hold complete blocks, one per partition, as checkpointed by `in_blocks`.
    """
    spark = links.sparkSession
    output_columns = StructType.fromDDL(schema).names
    if not fits_broadcast(spark, 8 * len(vertices.columns) * vertex_count):
        return apply_per_block(links, vertices, func, schema)
    broadcast_vertices = spark.sparkContext.broadcast(vertices.toArrow())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty := list(filter(len, batches)):
            link_table = pa.Table.from_batches(non_empty)
            vertex_table = broadcast_vertices.value.filter(
                pc.equal(broadcast_vertices.value["block"], link_table["block"][0])
            )
            yield from func(link_table, vertex_table).select(
                output_columns
            ).to_batches()

    return links.mapInArrow(process_partition, schema)


def extend_schema(df: DataFrame, extra_fields: str) -> str:
    """Return the schema of `df` as a DDL string, with `extra_fields` appended."""
    return ", ".join(
        [*(f"`{name}` {dtype}" for name, dtype in df.dtypes), extra_fields]
    )


def to_complex_coords(rows: pa.Table, x: str = "x", y: str = "y") -> np.ndarray:
    """Encode two coordinate columns as complex numbers, which sort and compare as pairs."""
    return rows[x].to_numpy() + 1j * rows[y].to_numpy()


def index_endpoints(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted vertices, and the vertex indices of each link's first and second endpoints."""
    endpoints = np.concatenate(
        [to_complex_coords(links, "x1", "y1"), to_complex_coords(links, "x2", "y2")]
    )
    vertices, index = np.unique(endpoints, return_inverse=True)
    return vertices, index[: len(links)], index[len(links) :]
