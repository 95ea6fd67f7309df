"""Build a prefix trie over conversations to measure the savings from prefix caching or tree-structured training.

Each conversation is encoded as a path of message digests. When paths are sorted, the conversations that
share a node are contiguous. After range partitioning by splitter paths, a node can therefore span shards
only if it lies on a splitter. The small trie of splitters (the skeleton) is broadcast. Each shard computes
all other nodes locally and emits partial aggregates for skeleton nodes, which a single groupBy merges.

Ties between equal paths are broken by id, so a common first turn or a heavily duplicated conversation is
spread across shards. Message text is never shuffled. Very long conversations are split into segments, each
a separate path in a subtrie rooted at the end of the previous one, so no conversation has to fit in one task.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    octet_length,
    rpad,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from fallreach.llm.arrays import (
    Columns,
    WorkerSingleton,
    flatten_bytes,
    map_partitions,
    offsets,
    run_ids,
    concat_ranges,
    to_numpy,
)
from fallreach.llm.columns import whole_text
from fallreach.operators.blocks import extend_schema
from fallreach.operators.ranking import scan_in_order
from fallreach.operators.skew import join_lookup
from fallreach.session import (
    ROWS_PER_BLOCK_SETTING,
    checkpoint,
    checkpoint_and_count,
    checkpoint_observed,
    get_tuning_setting,
    get_shuffle_partitions,
    working_table,
)

# Maximum total size of the splitter paths. The longest are dropped to stay within the limit,
# which merges adjacent shards without affecting the result.
SKELETON_BYTES = 64 << 20

MESSAGES_PER_SEGMENT = 4096

_SAMPLES_PER_SHARD = 32
_DIGESTS_PER_BATCH = 10_000

# One node of a path. The first step is the segment root, which represents all earlier messages and has no tokens.
_STEP_DTYPE = np.dtype([("digest", "V16"), ("tokens", ">i8")])

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = (
    "shard int, skeleton long, skeleton_parent long, conv_id long, depth long, parent_conv_id long, tokens long,"
    " n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>"
)

# Contributions from the subtries below a segment. The first applies only to its last node, the rest to all its nodes.
_DESCENDANT_SUM_COLUMNS = ("children_below", "leaves_below", "saved_below")


class PrefixTrie(NamedTuple):
    """A trie stored as two DataFrames. Nodes are keyed by the minimum `conv_id` passing through them and their `depth`.

    `nodes` also has `parent_conv_id` (null for the root), `tokens` (size of the node's last message), `n_convs`
    (conversations sharing the prefix), `n_children`, `n_leaves` (leaves in the node's subtree) and `saved_tokens`
    (tokens saved in that subtree by processing each shared message only once). A subtree includes the node itself.
    `endings` lists in `ends` the conversations that end at each node, sorted ascending across chunks ordered by `run`.
    """

    nodes: DataFrame
    endings: DataFrame


def _common_prefix_lengths(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in nodes, of each pair of adjacent paths."""
    starts = offsets(lengths)[:-1]
    prefix_lengths = np.minimum(lengths[:-1], lengths[1:])
    pair_ids = run_ids(prefix_lengths)
    positions = concat_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
    is_mismatch = (
        steps[starts[pair_ids] + positions] != steps[starts[pair_ids + 1] + positions]
    )
    np.minimum.at(prefix_lengths, pair_ids[is_mismatch], positions[is_mismatch])
    return prefix_lengths


def _unpack_paths(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = flatten_bytes(paths)
    return data.view(_STEP_DTYPE), sizes // _STEP_DTYPE.itemsize


class Skeleton(NamedTuple):
    """A trie of `splitters`, the (path, id) range boundaries. Splitter s is the inclusive upper bound of shard s.

    `nodes[s]` holds the node ids along the path of splitter s, starting at the root.
    """

    splitters: list[tuple[bytes, int]]
    nodes: list[np.ndarray]

    @classmethod
    def of(cls, splitters: list[tuple[bytes, int]]) -> "Skeleton":
        skeleton = cls(sorted(splitters), [])
        next_id = 0
        node_ids = np.empty(0, np.int64)
        steps, lengths = _unpack_paths(
            pa.array([path for path, _ in skeleton.splitters], pa.binary())
        )
        for length, prefix_length in zip(
            lengths, [0, *_common_prefix_lengths(steps, lengths)]
        ):
            node_ids = np.concatenate(
                [node_ids[:prefix_length], next_id + np.arange(length - prefix_length)]
            )
            next_id += length - prefix_length
            skeleton.nodes.append(node_ids)
        return skeleton

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_left(self.splitters, (path, conv_id))


def _steps(messages: DataFrame, ids: DataFrame | None, tokens: Column) -> DataFrame:
    """Return `conv_id` and a sortable `message` struct with the encoded `step`. Rows from `ids` have a null `message`."""
    conv_id = col("conv_id").cast("long")
    role = whole_text("role")
    digest = md5(
        concat(octet_length(role).cast("string"), lit(":"), role, whole_text())
    )
    step = unhex(
        concat(digest, lpad(F.hex(coalesce(tokens.cast("long"), lit(0))), 16, "0"))
    )
    steps = messages.select(
        conv_id, struct("turn", role, step.alias("step")).alias("message")
    )
    if ids is not None:
        steps = steps.unionByName(
            ids.select(conv_id).distinct(), allowMissingColumns=True
        )
    return steps.filter("conv_id IS NOT NULL")


def _split_into_segments(steps: DataFrame, length: int) -> DataFrame:
    """Add `base`, the start depth of each message's segment. A full segment always has a successor, possibly empty."""
    with_row_ids = checkpoint(
        steps.filter("message IS NOT NULL").withColumn(
            "copy", monotonically_increasing_id()
        )
    )
    numbered = scan_in_order(
        with_row_ids, ["conv_id"], ["message", "copy"], running={"depth": lit(1)}
    )
    placeholders = numbered.filter(f"depth % {length} = 0").selectExpr(
        "conv_id", "null AS message", "depth AS base"
    )
    return numbered.selectExpr(
        "conv_id", "message", f"(depth - 1) DIV {length} * {length} AS base"
    ).union(placeholders)


def _build_segment_paths(steps: DataFrame, length: int) -> DataFrame:
    """Return `conv_id`, `base` and `path` per segment. A later segment's root is a digest of cumulative hashes of earlier ones."""

    def aggregate_paths(df: DataFrame, root_digest: Column) -> DataFrame:
        hex_steps = expr(
            "array_join(transform(sort_array(collect_list(message)), one -> hex(one.step)), '') AS steps"
        )
        path = unhex(concat(rpad(root_digest, 2 * _STEP_DTYPE.itemsize, "0"), "steps"))
        return (
            df.groupBy("conv_id", "base")
            .agg(hex_steps)
            .select("conv_id", "base", path.alias("path"))
        )

    sizes = steps.groupBy("conv_id").agg(count("message").alias("size"))
    long_conv_ids, num_long_convs = checkpoint_and_count(
        sizes.filter(col("size") >= length).drop("size")
    )
    short_conv_steps = (
        join_lookup(steps, long_conv_ids, ["conv_id"], "anti")
        if num_long_convs
        else steps
    )
    paths = aggregate_paths(
        short_conv_steps.withColumn("base", lit(0).cast("long")), lit("")
    )
    if not num_long_convs:
        return paths
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("base")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hash_sums = (
        F.sum(xxhash64(lit(salt), "base", "steps").cast("decimal(28)")).over(
            preceding_window
        )
        for salt in "ab"
    )
    root_digest = when(col("base") > 0, md5(concat_ws(" ", *hash_sums))).otherwise("")
    return paths.union(
        aggregate_paths(
            _split_into_segments(
                join_lookup(steps, long_conv_ids, ["conv_id"]), length
            ),
            root_digest,
        )
    )


def _skeleton(paths: DataFrame, visits: int, shards: int) -> Skeleton:
    """Range-partition a length-weighted sample of paths and use the maximum of each partition as a splitter."""
    probability = F.length("path") * (
        _SAMPLES_PER_SHARD * shards / max(visits, 1) / _STEP_DTYPE.itemsize
    )
    sample = paths.filter(xxhash64("conv_id", "base") / 2.0**64 + 0.5 < probability)
    partitioned = sample.repartitionByRange(shards, "path", "conv_id").withColumn(
        "range", spark_partition_id()
    )
    upper_bounds = (
        partitioned.groupBy("range")
        .agg(F.max(struct("path", "conv_id")).alias("last"))
        .select("last.*")
    )
    cumulative_bytes = F.sum(F.length("path")).over(
        Window.orderBy(F.length("path"), "conv_id")
    )
    splitters = upper_bounds.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= SKELETON_BYTES
    )
    return Skeleton.of([(bytes(row.path), row.conv_id) for row in splitters.collect()])


def _assign_shards(
    skeleton: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        shards = list(
            map(
                skeleton.get().shard_of,
                batch["path"].to_pylist(),
                batch["conv_id"].to_pylist(),
            )
        )
        yield dict(zip(batch.schema.names, batch.columns), shard=shards)


class _NodeVisits:
    """One entry per node of each sorted segment: its `row`, path position (`place`) and contribution to the node's sums.

    A segment's contribution needs only a comparison with the preceding path, so the sums are additive across shards.
    """

    def __init__(self, segments: pa.Table, before: bytes):
        paths = segments["path"].combine_chunks()
        steps, lengths = _unpack_paths(
            pa.concat_arrays([pa.array([before], paths.type), paths])
        )
        prefix_lengths = _common_prefix_lengths(steps, lengths)
        diverges = prefix_lengths < lengths[:-1]
        self.tokens = steps["tokens"][lengths[0] :].astype(int)
        lengths = lengths[1:]
        self.row = run_ids(lengths)
        self.place = concat_ranges(np.zeros_like(lengths), lengths)
        self.opens, self.is_last = (
            self.place >= prefix_lengths[self.row],
            self.place + 1 == lengths[self.row],
        )
        cumulative_tokens = offsets(self.tokens)
        remaining_shared_tokens = (
            cumulative_tokens[offsets(lengths)[:-1] + prefix_lengths][self.row]
            - cumulative_tokens[:-1]
        )
        children_below, leaves_below, saved_below = (
            to_numpy(segments[name])[self.row] for name in _DESCENDANT_SUM_COLUMNS
        )
        self.sums = {
            "n_convs": np.ones_like(self.row),
            "n_children": np.where(
                self.is_last, children_below, self.place + 1 >= prefix_lengths[self.row]
            ),
            "n_leaves": (self.opens | diverges[self.row]) + leaves_below,
            "saved_tokens": np.where(self.opens, 0, remaining_shared_tokens)
            + saved_below,
        }


def _build_shard_nodes(
    skeleton: Skeleton, leg_length: int, segments: pa.Table
) -> pa.Table:
    """Build one shard's nodes. Those with a `skeleton` id hold partial aggregates; the rest are complete."""
    segments = segments.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    shard = segments["shard"][0].as_py()
    visits = _NodeVisits(segments, skeleton.splitters[shard - 1][0] if shard else b"")

    # Sorting by path position, then row, makes the visits to each node contiguous.
    order = np.argsort(visits.place, kind="stable")
    starts = np.flatnonzero((visits.opens | (visits.row == 0))[order])
    first = order[starts]
    last = order[np.append(starts[1:], len(order)) - 1]
    visit_to_node = np.empty_like(order)
    visit_to_node[order] = run_ids(np.diff(starts, append=len(order)))
    positions = visits.place[first]
    parents = visit_to_node[first - 1]
    conv_ids = to_numpy(segments["conv_id"])[visits.row[order]]

    skeleton_ids = np.full(len(starts), -1)
    for splitter, on_splitter in (
        (shard - 1, ~visits.opens[first]),
        (shard, visits.row[last] == len(segments) - 1),
    ):
        if 0 <= splitter < len(skeleton.nodes):
            skeleton_ids[on_splitter] = skeleton.nodes[splitter][positions[on_splitter]]

    def sum_by_node(parts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(parts[order], starts, dtype=np.int64)

    min_conv_ids = np.minimum.reduceat(conv_ids, starts)
    is_conv_end = visits.is_last & (visits.place < leg_length)
    return pa.table(
        {
            "shard": np.full(len(starts), shard, np.int32),
            "skeleton": pa.array(skeleton_ids, mask=skeleton_ids < 0),
            "skeleton_parent": pa.array(
                skeleton_ids[parents],
                mask=(skeleton_ids[parents] < 0) | (positions == 0),
            ),
            "conv_id": min_conv_ids,
            "depth": to_numpy(segments["base"])[visits.row[first]] + positions,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=positions == 0),
            "tokens": visits.tokens[first],
            **{name: sum_by_node(visits.sums[name]) for name in _SUM_COLUMNS},
            "ends": pa.ListArray.from_arrays(
                offsets(sum_by_node(is_conv_end)).astype(np.int32),
                conv_ids[is_conv_end[order]],
            ),
        }
    )


def _reduced(parts: DataFrame) -> PrefixTrie:
    """Merge the partial aggregates of skeleton nodes and propagate their keys to their children and endings."""
    local_nodes = parts.filter("skeleton IS NULL")
    partial_sums = parts.filter("skeleton IS NOT NULL")
    skeleton_nodes = partial_sums.groupBy(
        "skeleton", "skeleton_parent", "depth", "tokens"
    ).agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    key_lookup = skeleton_nodes.select("skeleton", "conv_id")
    unresolved_cols = ["conv_id", "depth", "tokens", *_SUM_COLUMNS, "skeleton_parent"]
    unresolved = (
        local_nodes.filter("skeleton_parent IS NOT NULL")
        .select(unresolved_cols)
        .union(skeleton_nodes.select(unresolved_cols))
    )
    resolved = join_lookup(
        unresolved,
        key_lookup.toDF("skeleton_parent", "parent_conv_id"),
        ["skeleton_parent"],
        "left",
    )
    node_cols = ["conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "tokens"]
    nodes = (
        local_nodes.filter("skeleton_parent IS NULL")
        .select(node_cols)
        .union(resolved.select(node_cols))
    )

    endings = local_nodes.unionByName(
        join_lookup(partial_sums.drop("conv_id"), key_lookup, ["skeleton"])
    )
    return PrefixTrie(
        nodes,
        endings.filter("size(ends) > 0").selectExpr(
            "conv_id", "depth", "shard AS run", "ends"
        ),
    )


def _build_subtries(segments: DataFrame, visits: int, leg_length: int) -> PrefixTrie:
    """Build the subtrie under each segment root. `visits` is the total number of steps across all paths."""
    spark = segments.sparkSession
    num_shards = max(
        get_shuffle_partitions(spark),
        -(-visits // get_tuning_setting(spark, ROWS_PER_BLOCK_SETTING)),
    )
    skeleton = WorkerSingleton(
        spark, Skeleton, *_skeleton(segments, visits, num_shards)
    )
    sharded = map_partitions(
        segments,
        partial(_assign_shards, skeleton),
        extend_schema(segments, "shard int"),
    )
    parts = sharded.groupBy("shard").applyInArrow(
        lambda table: _build_shard_nodes(skeleton.get(), leg_length, table),
        _PARTIAL_NODE_SCHEMA,
    )
    return _reduced(working_table(parts, "trie"))


def _with_descendant_sums(
    paths: DataFrame, subtrie_roots: DataFrame, leg_length: int
) -> DataFrame:
    """Propagate each subtrie's sums to all its ancestors through the earlier segments of its minimum `conv_id`."""
    subtrie_sums = subtrie_roots.selectExpr(
        "conv_id",
        f"depth - {leg_length} AS base",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(desc("base"))
    sums = (
        col("n_children"),
        F.sum(col("n_leaves") - 1).over(reverse_window),
        F.sum("saved_tokens").over(reverse_window),
    )
    with_sums = paths.join(
        subtrie_sums.hint("merge"), ["conv_id", "base"], "left"
    ).withColumns(dict(zip(_DESCENDANT_SUM_COLUMNS, sums)))
    return checkpoint(
        with_sums.select(*paths.columns, *_DESCENDANT_SUM_COLUMNS).fillna(0)
    )


def build_prefix_trie(
    messages: DataFrame,
    ids: DataFrame | None = None,
    tokens: Column | None = None,
    leg_length: int = MESSAGES_PER_SEGMENT,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix and a root at depth 0.

    Expects one row per message with `conv_id`, `turn`, `role` and `text`. Messages are compared by role and
    full text. `ids` can supply additional `conv_id`s; those without messages end at the root.
    `tokens` computes a message's size from its role and text, and defaults to the text's UTF-8 byte length.
    Conversations can be any length. `leg_length`, the messages per segment, affects only speed and memory use.

    A null role or text is treated as empty, and null turns sort first. Duplicate rows count as separate
    messages, and ties on turn are broken by role, then digest. Rows with a null id are dropped and
    other columns are ignored. If there are no conversations, the trie is empty and has no root.
    """
    steps = checkpoint(
        _steps(messages, ids, octet_length(whole_text()) if tokens is None else tokens)
    )
    visits = expr(f"length(path) DIV {_STEP_DTYPE.itemsize}")
    metrics = {
        "all": coalesce(F.sum(visits), lit(0)),
        "later": F.sum(when(col("base") > 0, visits)),
    }
    paths, visit_counts = checkpoint_observed(
        _build_segment_paths(steps, leg_length), **metrics
    )
    segments = paths.withColumns(dict.fromkeys(_DESCENDANT_SUM_COLUMNS, lit(0)))
    if visit_counts["later"]:
        subtries = _build_subtries(
            segments.filter("base > 0"), visit_counts["later"], leg_length
        )
        segments = _with_descendant_sums(
            paths, subtries.nodes.filter("parent_conv_id IS NULL"), leg_length
        )
    nodes, endings = _build_subtries(segments, visit_counts["all"], leg_length)
    return PrefixTrie(nodes.filter("parent_conv_id IS NOT NULL OR depth = 0"), endings)


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        runs = (
            run
            for batch in batches
            for run in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node_key, node_runs in groupby(runs, lambda run: run[:2]):
            digest = hashlib.sha256()
            for i, (*_, ids_csv) in enumerate(node_runs):
                digest.update((f",{ids_csv}" if i else ids_csv).encode())
            yield *node_key, digest.hexdigest()

    rows = iter_digests()
    while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield dict(
            zip(("conv_id", "depth", "ends_sha256"), map(list, zip(*batch_rows)))
        )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the ids ending at each (decimal, ascending, comma-separated).

    SHA-256 does not support partial aggregation, so each node's runs are streamed through it in order.
    """
    key_cols = ["conv_id", "depth"]
    runs = trie.endings.selectExpr(
        *key_cols, "run", "array_join(cast(ends AS array<string>), ',') AS listed"
    )
    sorted_runs = (
        runs.repartition(*key_cols).sortWithinPartitions(*key_cols, "run").drop("run")
    )
    digests = map_partitions(
        sorted_runs, _digest_runs, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests.hint("merge"), key_cols, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
