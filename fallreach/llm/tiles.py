"""Run pairwise comparisons within groups without materializing the pairs as rows.

Each group is hashed into chunks of bounded size, and each pair of chunks forms a tile: a small matrix
computed in one task. A tile emits only each member's link count and component root, so a group of
any size is distributed across the cluster and its output stays as small as its input.

The number of tiles is still quadratic in the group size. Large groups can therefore be pruned by first
identifying a core: the members so close to the group's leader that comparisons among them can be skipped.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit

from fallreach.llm.arrays import (
    Columns,
    group_starts,
    map_partitions,
    to_numpy,
    rebatch_by_group,
)
from fallreach.operators.components import label_components, with_components
from fallreach.operators.skew import with_group_totals
from fallreach.session import checkpoint, checkpoint_observed, get_shuffle_partitions

MEMBERS_PER_CHUNK = 1500

# Takes a batch of members and returns a function that computes the adjacency matrix between two slices of it.
Comparison = Callable[[pa.RecordBatch], Callable[[slice, slice], np.ndarray]]


def _component_roots(adjacency: np.ndarray, column_offset: int) -> np.ndarray:
    """Return the lowest index in each member's component. Rows are indexed from 0, columns from `column_offset`.

    A first pass with one link per row and column connects most of a dense tile, leaving few links to enumerate.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    src = np.append(rows, adjacency.argmax(axis=0)[columns])
    dst = np.append(adjacency.argmax(axis=1)[rows], columns)
    root = label_components(
        src, dst + column_offset, column_offset + adjacency.shape[1]
    )
    src, dst = np.nonzero(
        adjacency & (root[: len(adjacency), None] != root[column_offset:])
    )
    return label_components(root[src], root[dst + column_offset], len(root))[root]


def _compare_tile_batches(
    comparison: Comparison, tile_keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, tile_keys):
        node, chunk, copies, low, high = (
            to_numpy(batch[name]) for name in ("node", "chunk", "copies", "low", "high")
        )
        compare_slices = comparison(batch)
        root = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in pairwise([*group_starts(batch, tile_keys), len(batch)]):
            is_diagonal = low[start] == high[start]
            left_end = start + np.count_nonzero(chunk[start:end] == low[start])
            left = slice(start, left_end)
            right = slice(start if is_diagonal else left_end, end)
            if left_end == start or right.start == end:
                continue
            adjacency = (
                np.triu(compare_slices(left, right), 1)
                if is_diagonal
                else compare_slices(left, right)
            )
            if adjacency.any():
                link_counts[left] += np.einsum("ij,j->i", adjacency, copies[right])
                link_counts[right] += np.einsum("ij,i->j", adjacency, copies[left])
                root[start:end] = start + _component_roots(
                    adjacency, right.start - start
                )
        yield {
            "node": node[link_counts > 0],
            "root": node[root[link_counts > 0]],
            "links": link_counts[link_counts > 0],
        }


def _repartition_and_sort(
    rows: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).sortWithinPartitions(*keys, expr(order))


def _in_tiles(
    members: DataFrame, keys: Sequence[str], comparison: Comparison
) -> DataFrame:
    """Compare each member's `chunk` with the first `partners` chunks of its group."""
    tile_keys = [*keys, "low", "high"]
    tiled = (
        members.filter("partners > 0")
        .selectExpr("*", "explode(sequence(0L, partners - 1)) AS partner")
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
        .drop("partners", "partner")
    )
    compare = partial(_compare_tile_batches, comparison, tile_keys)
    return map_partitions(
        _repartition_and_sort(tiled, tile_keys, "chunk"),
        compare,
        "node long, root long, links long",
    )


def compare_in_tiles(
    members: DataFrame, keys: Sequence[str], comparison: Comparison
) -> DataFrame:
    """Apply `comparison` once to each pair of members with the same integer `keys`, unless both are in the `core`.

    Each member has a long `node` id, the number of `copies` it represents, and its group's `core_chunks`
    and `fringe_chunks` counts. Returns one row per linked `node` per tile, where `links` is the total copies
    of its neighbours in the tile and `root` is the node that identifies its connected component in the tile.
    """
    chunked = members.selectExpr(
        "* EXCEPT (core, core_chunks, fringe_chunks)",
        "pmod(xxhash64(node), if(core, core_chunks, fringe_chunks)) + if(core, fringe_chunks, 0) AS chunk",
        "fringe_chunks + if(core, 0, core_chunks) AS partners",
    )
    return _in_tiles(chunked, keys, comparison)


def with_core_flag(
    members: DataFrame, keys: Sequence[str], core_comparison: Comparison
) -> DataFrame:
    """Add a `core` flag for the members that match their `leader` under `core_comparison`.

    The leader is replicated to all of the group's `chunks` for the comparison. Also adds the group's
    `core_copies` and splits its chunk count into `core_chunks` and `fringe_chunks`.
    """
    chunk_keys = [*keys, "visited"]
    columns = members.columns

    def flag_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, chunk_keys):
            compare_slices, bounds = core_comparison(batch), pairwise(
                [*group_starts(batch, chunk_keys), len(batch)]
            )
            is_core = np.concatenate(
                [
                    compare_slices(slice(start, start + 1), slice(start, end))[0]
                    for start, end in bounds
                ]
            )
            in_assigned_chunk = to_numpy(batch["chunk"]) == to_numpy(batch["visited"])
            yield batch.select(columns).append_column("core", pa.array(is_core)).filter(
                in_assigned_chunk
            )

    chunked = members.withColumn("chunk", expr("pmod(xxhash64(node), chunks)"))
    target_chunks = expr(
        "explode(if(node = leader, sequence(0L, chunks - 1), array(chunk)))"
    )
    leader_first = _repartition_and_sort(
        chunked.withColumn("visited", target_chunks), chunk_keys, "node != leader"
    )
    return with_group_totals(
        checkpoint(
            leader_first.mapInArrow(
                flag_core_members, members.withColumn("core", lit(True)).schema
            )
        ),
        keys,
        expr("sum(if(core, copies, 0)) AS core_copies"),
        expr("ceil(avg(if(core, chunks, 0))) AS core_chunks"),
        expr("ceil(avg(if(core, 0, chunks))) AS fringe_chunks"),
    )


def core_links(flagged_members: DataFrame) -> DataFrame:
    """Return the links within the cores flagged by `with_core_flag`, in the output schema of `compare_in_tiles`."""
    linked_members = flagged_members.filter("core AND core_copies > copies")
    return linked_members.selectExpr(
        "node", "leader AS root", "core_copies - copies AS links"
    )


def compare_with_core_pruning(
    members: DataFrame,
    keys: Sequence[str],
    comparison: Comparison,
    core_comparison: Comparison,
) -> DataFrame:
    """Compute and checkpoint all links within each group. Only groups with multiple `chunks` use core pruning."""
    members, metrics = checkpoint_observed(
        members, crowded=expr("count_if(chunks > 1)")
    )
    small_groups = members.filter("chunks = 1").selectExpr(
        "*", "false AS core", "0L AS core_chunks", "1L AS fringe_chunks"
    )
    if not metrics["crowded"]:
        return checkpoint(compare_in_tiles(small_groups, keys, comparison))
    large_groups = with_core_flag(members.filter("chunks > 1"), keys, core_comparison)
    tile_links = compare_in_tiles(
        small_groups.union(large_groups.select(small_groups.columns)), keys, comparison
    )
    return checkpoint(tile_links.union(core_links(large_groups)))


def spanning_links(tile_links: DataFrame) -> DataFrame:
    """Convert the output of `compare_in_tiles` to an edge list for `with_components`."""
    return (
        tile_links.filter("node != root")
        .selectExpr("root AS a", "node AS b", "root AS place")
        .distinct()
    )


def summarize_linked_classes(nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Aggregate the links between `nodes`, which have `node`, `digest`, `copies` and `keeper` columns.

    For each digest with links or duplicates, returns the link count per copy (`n_links`), along with the
    `class_size` and minimum `keeper` of its connected component.
    """
    link_totals = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_counts = nodes.join(
        link_totals.hint("merge"), "node", "left"
    ).selectExpr(
        "node",
        "digest",
        "copies",
        "keeper AS own",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    component_aggs = F.min("own").alias("keeper"), F.sum("copies").alias("class_size")
    components = with_components(
        checkpoint(nodes_with_counts.filter("n_links > 0")),
        "node",
        spanning_links(tile_links),
        *component_aggs
    )
    return components.select("digest", "n_links", "class_size", "keeper")
