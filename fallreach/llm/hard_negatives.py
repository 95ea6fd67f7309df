"""Mine hard negatives for contrastive training, with a positive-aware margin (Moreira et al., 2024).

A useful negative scores high against its anchor, but clearly lower than the positive does: one that
scores about as high is probably a false negative. Each positive therefore defines a score window.

Candidates are hash-partitioned into shards of bounded size, and each shard is indexed by a persisted `CoverTree`.
Blocks of anchors query every tree twice, for positives and then for negatives, and only each query's top-k
rows are shuffled. With many trees, a pre-search of a few of them tightens the windows for the rest.
Vectors are quantised to integers, so scores and ties are the same on every machine.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, desc, expr, transform, xxhash64

from fallreach.llm.arrays import run_ids, concat_ranges, to_numpy
from fallreach.llm.cover_tree import LEAF_SIZE, CoverTree, Probes
from fallreach.operators.ranking import top_k
from fallreach.session import checkpoint, get_shuffle_partitions, working_table

# Approximate maximum number of vector components per shard. An anchor block holds a quarter as many.
COMPONENTS_PER_SHARD = 1 << 22

# Exclusive upper bound on the absolute value of a score.
_SCORE_LIMIT = 1 << 62

# With fewer trees than this, the pre-search costs more than it saves. It does not affect results.
MIN_TREES_FOR_PRESEARCH = 16

_MIN_ROWS_PER_SHARD = 1024
_TREE_SCHEMA = "shard long, " + ", ".join(
    f"{name} array<{'double' if name == 'radius' else 'long'}>"
    for name in CoverTree._fields
)
_HIT_COLUMNS = ("anchor_id", "window", "found_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of `positives` per anchor and `negatives` per positive.

    A negative scores from `least_percent` to `most_percent` of its positive's score. A component x is quantised to
    floor(`scale` * x). `vectors_per_shard` and `leaf_size` affect only speed and memory.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256
    vectors_per_shard: int = 32_768
    leaf_size: int = LEAF_SIZE

    def __post_init__(self):
        if (
            min(
                self.positives,
                self.negatives,
                self.scale,
                self.vectors_per_shard,
                self.leaf_size,
            )
            < 1
        ):
            raise ValueError("all sizes must be positive")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the percentages must rise from 0 to 100 at most")


def _prepare_candidates(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return one valid row per `vec_id`, with a hashed `label`, a quantised `vector` and an `anchor` flag."""
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = embeddings.select(
        col("vec_id").cast("long"),
        "label",
        scaled.alias("vector"),
        is_anchor.alias("anchor"),
    )
    valid = rows.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL"
        f" AND aggregate(vector, 0D, (total, x) -> total + pow(abs(x) + 1, 2)) < {_SCORE_LIMIT}D"
    )
    quantised = valid.withColumn(
        "vector", expr("transform(vector, x -> int(floor(x)))")
    )
    deduplicated = top_k(quantised, ["vec_id"], ["label", "vector", desc("anchor")], 1)
    return deduplicated.select(
        "vec_id", xxhash64("label").alias("label"), "vector", "anchor"
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    sizes = to_numpy(vectors.value_lengths())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[run_ids(sizes), concat_ranges(np.zeros_like(sizes), sizes)] = to_numpy(
        vectors.flatten()
    )
    return matrix


def _build_shard_tree(width: int, leaf_size: int, shard: pa.Table) -> pa.Table:
    ids, labels = (to_numpy(shard[name]) for name in ("vec_id", "label"))
    tree = CoverTree.build(ids, labels, _to_matrix(shard["vector"], width), leaf_size)
    arrays = (
        pa.ListArray.from_arrays([0, values.size], values.ravel()) for values in tree
    )
    return pa.table([shard["shard"][:1], *arrays], ["shard", *tree._fields])


def _search_shard(
    width: int, count: int, same_label: bool, stored: pa.Table, anchors: pa.Table
) -> pa.Table:
    if not len(stored) or not len(anchors):
        return pa.table(dict.fromkeys(_HIT_COLUMNS, np.empty(0, np.int64)))
    tree = CoverTree(*(to_numpy(stored[name][0].values) for name in CoverTree._fields))
    tree = tree._replace(vectors=tree.vectors.reshape(len(tree.ids), width))
    windows = anchors["windows"].combine_chunks()
    anchor_idx, (window, low, high) = run_ids(to_numpy(windows.value_lengths())), map(
        to_numpy, windows.flatten().flatten()
    )
    ids, labels = (
        to_numpy(anchors[name])[anchor_idx] for name in ("anchor_id", "label")
    )
    hits = tree.search(
        Probes(
            ids, labels, _to_matrix(anchors["vector"], width)[anchor_idx], low, high
        ),
        count,
        same_label,
    )
    return pa.table(
        [ids[hits.probe], window[hits.probe], hits.ids, hits.scores], _HIT_COLUMNS
    )


def _leading(found: DataFrame, count: int) -> DataFrame:
    return top_k(found, ["anchor_id", "window"], [desc("score"), "found_id"], count)


def _tighten_windows(anchors: DataFrame, kth_hits: DataFrame) -> DataFrame:
    """Raise each full window's lower bound to its k-th hit's score, inclusive because a tie can displace that hit."""
    lower_bounds = kth_hits.groupBy("anchor_id").agg(
        expr("map_from_entries(collect_list(struct(window, score))) AS floors")
    )
    tightened = expr(
        "transform(windows, w -> struct(w.window, greatest(w.low, floors[w.window]) AS low, w.high))"
    )
    return (
        anchors.join(lower_bounds.hint("merge"), "anchor_id", "left")
        .withColumn("windows", tightened)
        .drop("floors")
    )


class _ShardedIndex:
    """Cover trees over all candidates, sharded by id so that frequent labels or vectors cause no skew."""

    def __init__(self, candidates: DataFrame, config: MiningConfig):
        spark = candidates.sparkSession
        num_candidates, num_anchors, self._width = candidates.selectExpr(
            "count(*)", "count_if(anchor)", "max(size(vector))"
        ).first()
        capacity = max(
            min(config.vectors_per_shard, COMPONENTS_PER_SHARD // (self._width or 1)), 1
        )
        min_shards = min(
            spark.sparkContext.defaultParallelism, num_candidates // _MIN_ROWS_PER_SHARD
        )
        self._shards = max(-(-num_candidates // capacity), min_shards, 1)
        self._blocks = max(-(-4 * num_anchors // capacity), 1)
        self._tasks = get_shuffle_partitions(spark)
        sharded = candidates.selectExpr(
            "* EXCEPT (anchor)", f"pmod(xxhash64(vec_id), {self._shards}) AS shard"
        )
        build_tree = partial(_build_shard_tree, self._width, config.leaf_size)
        trees = self._grouped(sharded, "shard").applyInArrow(
            lambda shard: build_tree(shard), _TREE_SCHEMA
        )
        self._trees = working_table(trees, "cover_trees")

    def _grouped(self, rows: DataFrame, *keys: str) -> GroupedData:
        """Group by `keys` with a fixed partition count, so small but compute-heavy partitions are not coalesced."""
        return rows.repartition(self._tasks, *keys).groupBy(*keys)

    def _found(
        self, shards: range, anchors: DataFrame, count: int, same_label: bool
    ) -> DataFrame:
        """Search the given `shards` and return the top `count` hits per shard in each of the anchors' `windows`."""
        selected_trees = self._trees.filter(col("shard").between(shards[0], shards[-1]))
        trees = selected_trees.selectExpr(
            "*", f"explode(sequence(0L, {self._blocks - 1})) AS block"
        )
        queries = anchors.selectExpr(
            "*",
            f"pmod(xxhash64(anchor_id), {self._blocks}) AS block",
            f"explode(sequence({shards[0]}L, {shards[-1]})) AS shard",
        )
        cogrouped = self._grouped(trees, "shard", "block").cogroup(
            self._grouped(queries, "shard", "block")
        )
        search = partial(_search_shard, self._width, count, same_label)
        return cogrouped.applyInArrow(
            lambda tree, block: search(tree, block),
            ",".join(f"{name} long" for name in _HIT_COLUMNS),
        )

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top `count` hits in each of the anchors' `windows`, as `found_id`, `score` and `rank`.

        Shards are similarly distributed, so after a pre-search of sqrt(n) of the n shards, the remaining shards
        together return only about as many hits as the pre-search did.
        """
        shards = range(self._shards)
        num_presearch = math.isqrt(self._shards)
        if len(shards) < MIN_TREES_FOR_PRESEARCH:
            return _leading(self._found(shards, anchors, count, same_label), count)
        initial_hits = checkpoint(
            _leading(
                self._found(shards[:num_presearch], anchors, count, same_label), count
            )
        )
        tightened = _tighten_windows(anchors, initial_hits.filter(col("rank") == count))
        return _leading(
            self._found(shards[num_presearch:], tightened, count, same_label).union(
                initial_hits.select(*_HIT_COLUMNS)
            ),
            count,
        )


def _build_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Collect each anchor's non-empty integer score windows, keyed by positive id."""
    one_percent = "cast(positive_score AS decimal(20)) * 0.01"
    bounds = positives.selectExpr(
        "anchor_id",
        "positive_id AS window",
        f"bigint(ceil({one_percent} * {config.least_percent})) AS low",
        f"bigint(floor({one_percent} * {config.most_percent})) AS high",
    )
    windows_agg = expr("collect_list(struct(window, low, high)) AS windows")
    return bounds.filter("low <= high").groupBy("anchor_id").agg(windows_agg)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets by exact search for the rows that satisfy `is_anchor`.

    Expects `vec_id`, `embedding` and `label`. A row's score is its inner product with the anchor; rows are ranked by
    descending score, then ascending id. An anchor's positives are the top other rows with its label, and their
    negatives are the top rows with a different label in the window; there may be fewer than requested, or none.
    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if its scaled
    norm approaches 2 ** 31, where scores could overflow. Shorter or empty vectors are zero-padded.
    Rows are deduplicated by id, keeping the smallest by label and vector. A positive with a score below 0 has an
    empty window. Other columns are ignored. Empty input returns no rows.
    """
    candidates = working_table(
        _prepare_candidates(embeddings, is_anchor, config.scale), "candidates"
    )
    index = _ShardedIndex(candidates, config)
    anchors = candidates.filter("anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )
    unbounded_windows = expr(
        f"array(struct(0L AS window, {-_SCORE_LIMIT}L AS low, {_SCORE_LIMIT}L AS high))"
    )
    positives = index.best(
        anchors.withColumn("windows", unbounded_windows),
        config.positives,
        same_label=True,
    )
    positives = checkpoint(
        positives.selectExpr(
            "anchor_id", "found_id AS positive_id", "score AS positive_score"
        )
    )
    negative_queries = anchors.join(
        _build_score_windows(positives, config).hint("merge"), "anchor_id"
    )
    negatives = index.best(
        negative_queries, config.negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "window AS positive_id",
        "rank",
        "found_id AS negative_id",
        "score AS negative_score",
    )
    triplets = negatives.join(positives.hint("merge"), ["anchor_id", "positive_id"])
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )
