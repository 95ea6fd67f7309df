"""Find near-duplicate embeddings using a pivot-permutation index (Amato and Savino, 2008).

Similar vectors have the same nearest reference points (pivots), in roughly the same order. Each vector's
signature (`description`) lists its nearest pivots, and the first few, its `head`, select its posting lists.
Two vectors in a posting list are a candidate pair if their heads share two pivots and their full signatures
overlap enough. Candidates are verified by exact cosine similarity.

A vector appears in many posting lists, so these store only its int8-quantized `code`. The quantization error is
bounded, and the full vector is joined only to the lists where a candidate could still reach the threshold.

Each pair is assigned to the list of the lowest pivot id shared by both heads, so it is counted once.
When very many vectors have the same nearest pivot, those within half the threshold angle of one
representative form a dense group (`crowd`). Its pairs are guaranteed to match, so they are only counted.

Text embeddings often occupy a narrow cone, so the index adapts to the data: pivots are spaced more closely in
dense regions, hub pivots are penalized, and signatures are lengthened to reach a target recall on synthetic pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from fallreach.llm.arrays import (
    Columns,
    pack_binary_runs,
    flatten_bytes,
    map_partitions,
    offsets,
    run_ids,
    concat_ranges,
    to_numpy,
)
from fallreach.llm.sampling import bounded_sample
from fallreach.llm.tiles import (
    MEMBERS_PER_CHUNK,
    Comparison,
    compare_in_tiles,
    core_links,
    summarize_linked_classes,
    with_core_flag,
)
from fallreach.operators.blocks import extend_schema
from fallreach.operators.skew import join_lookup
from fallreach.session import checkpoint, checkpoint_and_count

# Minimum pivot spacing, in multiples of the threshold angle. DENSE_SPACING applies where one pivot would cover
# many sampled vectors. Closer pivots would split a group of near-duplicates at random.
PIVOT_SPACING, DENSE_SPACING = 4, 1.5
_MANY_VECTORS = 16

# Heads and signatures grow by at most this factor, until recall on synthetic pairs reaches the target.
_MOST_GROWTH = 4
_TARGET_RECALL = 0.97

_VECTORS_PER_STEP = 512
_NODE_COLUMNS = ["node", "copies", "scope"]
_POSTING_LIST_KEYS = ["scope", "pivot", "second"]


@dataclass(frozen=True)
class PivotSearchConfig:
    """Similarity threshold and search parameters for the pivot index.

    Pivots are selected from a sample of at most `most_pivots` distinct vectors. A vector's signature is its
    `described_by` nearest pivots. The first `head` select its posting lists, and a candidate must share at least
    `least_shared` signature pivots. `described_by` and `head` are minimums and may grow up to 4x on dense data.
    """

    threshold: float = 0.98
    most_pivots: int = 4096
    described_by: int = 16
    head: int = 6
    least_shared: int = 6
    members_per_chunk: int = MEMBERS_PER_CHUNK

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie between 0 and 1")
        if not (
            2 <= self.head <= self.described_by
            and self.least_shared <= self.described_by
        ):
            raise ValueError(
                "a description must hold the head, of two pivots or more, and the shared pivots"
            )
        if not (1 <= self.most_pivots <= 1 << 16 and self.members_per_chunk >= 1):
            raise ValueError("sizes must be positive, with 65,536 pivots at most")


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize finite, nonzero vectors. Return the flattened float64 values and each vector's dimension."""
    values = to_numpy(vectors.flatten()).astype(np.float64)
    sizes = to_numpy(vectors.value_lengths())
    starts = offsets(sizes)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    return values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), sizes), sizes


def _quantize_vectors(vectors: pa.ListArray) -> pa.Array:
    """Quantize finite, nonzero vectors to int8, scaling each so that its largest absolute component is 127."""
    values, sizes = _normalize_vectors(vectors)
    max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets(sizes)[:-1]), sizes)
    return pack_binary_runs(np.rint(127 * values / max_abs).astype(np.int8), sizes)


def _fold_to_dimension(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return the normalized vectors as rows of width `dimension`. Extra components wrap around and are summed."""
    values, sizes = _normalize_vectors(vectors)
    flat_indices = (
        run_ids(sizes) * dimension
        + concat_ranges(np.zeros_like(sizes), sizes) % dimension
    )
    return np.bincount(flat_indices, values, len(sizes) * dimension).reshape(
        -1, dimension
    )


def _steps(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        unit_vectors, range(_VECTORS_PER_STEP, len(unit_vectors), _VECTORS_PER_STEP)
    )


def _add_spaced_pivots(
    pivots: np.ndarray, sample: np.ndarray, min_angle: float
) -> np.ndarray:
    """Greedily add sample vectors that are more than `min_angle` (capped at 60 degrees) from every pivot so far."""
    max_similarity = math.cos(min(min_angle, math.pi / 3))
    for chunk in _steps(sample):
        chunk = chunk[(chunk @ pivots.T < max_similarity).all(axis=1)]
        too_close = chunk @ chunk.T >= max_similarity
        selected = np.zeros(len(chunk), bool)
        for i, conflicts in enumerate(too_close):
            selected[i] = not (conflicts & selected).any()
        pivots = np.concatenate([pivots, chunk[selected]])
    return pivots


def select_spaced_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Select well-separated pivots from a sample of unit vectors, with tighter spacing in dense regions."""
    pivots = _add_spaced_pivots(
        sample[:0], sample, PIVOT_SPACING * math.acos(threshold)
    )
    nearest = np.concatenate(
        [find_nearest_pivots(chunk, pivots, 1)[:, 0] for chunk in _steps(sample)]
    )
    dense_sample = sample[np.bincount(nearest)[nearest] > _MANY_VECTORS]
    return _add_spaced_pivots(
        pivots, dense_sample, DENSE_SPACING * math.acos(threshold)
    )


def find_nearest_pivots(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    k: int,
    penalties: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return each vector's `k` nearest pivot ids, nearest first, padded with unused ids if there are too few pivots."""
    pad_width = [(0, 0), (0, max(k - len(pivots), 0))]
    distances = np.pad(
        penalties - unit_vectors @ pivots.T, pad_width, constant_values=np.inf
    )
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        nearest, np.lexsort((nearest, np.take_along_axis(distances, nearest, 1))), 1
    )


class _Pivots(NamedTuple):
    """Pivot vectors and the hubness penalties (`handicaps`) subtracted from their cosine similarities.

    A pivot near the center of a cone would appear in almost every signature. Each pivot is therefore penalized
    by its similarity to the last pivot in its own signature, so that all are selected about equally often.
    """

    directions: np.ndarray
    handicaps: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, search: PivotSearchConfig) -> "_Pivots":
        pivots = select_spaced_pivots(sample, search.threshold)
        kth = -search.described_by
        if len(pivots) <= search.described_by:
            return cls(pivots, np.zeros(len(pivots)))
        penalties = [
            np.partition(chunk @ pivots.T, kth).take(kth, axis=1)
            for chunk in _steps(pivots)
        ]
        return cls(pivots, np.concatenate(penalties))

    def nearest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        return find_nearest_pivots(unit_vectors, self.directions, k, self.handicaps)


def _tune_description_length(
    search: PivotSearchConfig, pivots: _Pivots, sample: np.ndarray
) -> PivotSearchConfig:
    """Return a config with signatures lengthened toward the target recall for pairs exactly at the threshold.

    Each synthetic pair is a sampled vector and a copy rotated in a direction in which the data varies. The
    vector's nearest pivot is excluded, because it is often the vector itself.
    """
    queries = sample[-_VECTORS_PER_STEP:]
    tangents = np.roll(queries, 1, axis=0) - np.roll(queries, 2, axis=0)
    tangents -= queries * (tangents * queries).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True).clip(1e-12)
    rotated = search.threshold * queries + math.sqrt(1 - search.threshold**2) * tangents
    query_pivots, rotated_pivots = (
        pivots.nearest(vectors, search.described_by * _MOST_GROWTH + 1)
        for vectors in (queries, rotated)
    )

    def count_shared(length: int) -> np.ndarray:
        return (
            query_pivots[:, 1 : length + 1, None]
            == rotated_pivots[:, None, : length + 1]
        ).sum(axis=(1, 2))

    for head in range(search.head, search.head * _MOST_GROWTH + 1):
        tuned = replace(
            search, head=head, described_by=search.described_by * head // search.head
        )
        is_candidate = (count_shared(tuned.head) >= 2) & (
            count_shared(tuned.described_by) >= search.least_shared
        )
        if is_candidate.sum() >= _TARGET_RECALL * len(is_candidate):
            break
    return tuned


def _fit_pivots(
    nodes: DataFrame, search: PivotSearchConfig
) -> tuple[_Pivots, PivotSearchConfig]:
    vectors = (
        bounded_sample(nodes, ["digest"], search.most_pivots)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    sample = (
        _fold_to_dimension(vectors, int(np.median(to_numpy(vectors.value_lengths()))))
        if len(vectors)
        else np.zeros((0, 1))
    )
    pivots = _Pivots.fit(sample, search)
    return pivots, _tune_description_length(search, pivots, sample)


def _describe_batches(
    arrays: Broadcast, search: PivotSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pivots = _Pivots(*arrays.value)
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_STEP):
            rows = batch[start : start + _VECTORS_PER_STEP]
            nearest = pivots.nearest(
                _fold_to_dimension(rows["vector"], pivots.directions.shape[1]),
                search.described_by,
            )
            yield {name: rows[name] for name in _NODE_COLUMNS} | {
                "code": _quantize_vectors(rows["vector"]),
                "description": pack_binary_runs(
                    nearest.astype("<u2"), np.full(len(rows), search.described_by)
                ),
                "nearest": nearest[:, 0],
                "head": pa.FixedSizeListArray.from_arrays(
                    np.sort(nearest[:, : search.head]).ravel(), search.head
                ),
            }


def _describe_nodes(
    nodes: DataFrame, pivots: _Pivots, search: PivotSearchConfig
) -> DataFrame:
    """Compute each node's quantized `code`, signature (`description`), `nearest` pivot and `head` sorted by pivot id."""
    compute_signatures = partial(
        _describe_batches,
        nodes.sparkSession.sparkContext.broadcast(tuple(pivots)),
        search,
    )
    schema = extend_schema(
        nodes.select(_NODE_COLUMNS),
        "code binary, description binary, nearest int, head array<int>",
    )
    return checkpoint(
        map_partitions(
            nodes.select(*_NODE_COLUMNS, "vector"), compute_signatures, schema
        )
    )


def _with_vectors(df: DataFrame, nodes: DataFrame) -> DataFrame:
    return join_lookup(nodes.select("node", "vector"), df, ["node"])


def _build_postings(
    signatures_df: DataFrame, nodes_per_pivot: float, search: PivotSearchConfig
) -> DataFrame:
    """Explode each node into one row per posting list, keyed by `scope`, `pivot` and `second`.

    Candidates share two head pivots, so the highest pivot id needs no list. If the average list would
    exceed one chunk, lists are subdivided by a second pivot, which does not affect the result.
    """
    if nodes_per_pivot * (search.head - 1) > search.members_per_chunk:
        keys = [
            (f"head[{first}]", f"head[{second}]")
            for first, second in combinations(range(search.head), 2)
        ]
    else:
        keys = [(f"head[{first}]", "-1") for first in range(search.head - 1)]
    key_structs = ", ".join(
        f"struct({pivot} AS pivot, {second} AS second)" for pivot, second in keys
    )
    return signatures_df.selectExpr("*", f"inline(array({key_structs}))").drop(
        "nearest", "head"
    )


def _chunk_postings(postings: DataFrame, search: PivotSearchConfig) -> DataFrame:
    """Drop singleton posting lists and add chunk counts for tiling. Each list's largest `crowd` is flagged as its core."""
    group_counts_df = postings.groupBy(*_POSTING_LIST_KEYS, "crowd").count()
    chunk_size = search.members_per_chunk
    list_sizes_df = group_counts_df.groupBy(_POSTING_LIST_KEYS).agg(
        expr("sum(count) AS size"),
        expr("max(struct(if(crowd IS NULL, 0, count) AS size, crowd)) AS main"),
    )
    chunk_counts_df = list_sizes_df.filter("size > 1").selectExpr(
        *_POSTING_LIST_KEYS,
        "main.crowd AS main",
        f"ceil(main.size / {chunk_size}) AS core_chunks",
        f"ceil((size - main.size) / {chunk_size}) AS fringe_chunks",
    )
    group_columns = {
        "core": expr("(crowd = main) IS TRUE"),
        "crowd": coalesce("crowd", "node"),
    }
    return (
        join_lookup(postings, chunk_counts_df, _POSTING_LIST_KEYS)
        .withColumns(group_columns)
        .drop("main")
    )


def _candidate_mask(
    search: PivotSearchConfig,
    left: np.ndarray,
    right: np.ndarray,
    pivot: int,
    second: int,
) -> np.ndarray:
    """Return a mask of the (left, right) signature pairs that are candidates assigned to this posting list."""
    pivots, columns = np.unique(np.concatenate([left, right]), return_inverse=True)
    rank = np.full((len(columns), len(pivots)), search.described_by, np.int16)
    np.put_along_axis(rank, columns, np.arange(search.described_by), 1)

    def count_shared(mask: np.ndarray) -> np.ndarray:
        return mask[: len(left)].astype(np.float32) @ mask[len(left) :].T.astype(
            np.float32
        )

    in_head = rank < search.head
    is_lower_pivot = (pivots < max(pivot, second)) & (pivots != pivot)
    is_assigned = (count_shared(in_head) >= 2) & (
        count_shared(in_head[:, is_lower_pivot]) == 0
    )
    return is_assigned & (
        count_shared(rank < search.described_by) >= search.least_shared
    )


def _make_matrix_slicer(
    values: np.ndarray, sizes: np.ndarray
) -> Callable[[slice], np.ndarray]:
    """Return a function that reshapes a slice of flattened vectors, all of the same dimension, into a matrix."""
    bounds = offsets(sizes)
    return lambda rows: values[bounds[rows.start] : bounds[rows.stop]].reshape(
        -1, sizes[rows.start]
    )


def _make_cosine_matcher(
    threshold: float, batch: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    get_unit_vectors = _make_matrix_slicer(*_normalize_vectors(batch["vector"]))
    return (
        lambda left, right: get_unit_vectors(left) @ get_unit_vectors(right).T
        >= threshold
    )


def _make_quantized_matcher(
    threshold: float, batch: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    """Build a prefilter that accepts every pair `_make_cosine_matcher` does, with few false positives.

    The bound holds because the rounding error is at most 0.5 per component.
    """
    code_bytes, sizes = flatten_bytes(batch["code"])
    values = code_bytes.view(np.int8).astype(np.float64)
    norms = np.sqrt(np.add.reduceat(values**2, offsets(sizes)[:-1]))
    angle_errors = np.arcsin(np.minimum(np.sqrt(sizes) / 2 / norms, 1))
    get_unit_vectors = _make_matrix_slicer(values / np.repeat(norms, sizes), sizes)

    def may_match(left: slice, right: slice) -> np.ndarray:
        max_angle = (
            math.acos(threshold) + angle_errors[left].max() + angle_errors[right].max()
        )
        return get_unit_vectors(left) @ get_unit_vectors(right).T >= math.cos(
            min(max_angle, math.pi)
        )

    return may_match


def _make_candidate_matcher(
    search: PivotSearchConfig, test: Comparison, batch: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    signatures = (
        flatten_bytes(batch["description"])[0].view("<u2").reshape(len(batch), -1)
    )
    pivot, second, group_ids = (
        to_numpy(batch[name]) for name in ("pivot", "second", "crowd")
    )
    is_similar = test(batch)

    def match_candidates(left: slice, right: slice) -> np.ndarray:
        is_candidate = _candidate_mask(
            search,
            signatures[left],
            signatures[right],
            pivot[left.start],
            second[left.start],
        )
        is_candidate &= group_ids[left, None] != group_ids[right]
        return (
            is_candidate & is_similar(left, right)
            if is_candidate.any()
            else is_candidate
        )

    return match_candidates


def _link_dense_groups(
    signatures_df: DataFrame, nodes: DataFrame, search: PivotSearchConfig
) -> DataFrame:
    keys = ["scope", "nearest"]
    num_chunks = ceil(count("*") / search.members_per_chunk).alias("chunks")
    groups_df = signatures_df.groupBy(keys).agg(
        F.min("node").alias("leader"), num_chunks
    )
    dense_groups_df, num_dense_groups = checkpoint_and_count(
        groups_df.filter("chunks > 1")
    )
    if not num_dense_groups:
        return signatures_df.selectExpr("node", "node AS root", "0L AS links").limit(0)
    half_angle_matcher = partial(
        _make_cosine_matcher, math.cos(math.acos(search.threshold) / 2)
    )
    members_df = join_lookup(
        signatures_df.select(*keys, "node", "copies"), dense_groups_df, keys
    )
    return core_links(
        with_core_flag(_with_vectors(members_df, nodes), keys, half_angle_matcher)
    )


def _prefilter_postings(postings: DataFrame, search: PivotSearchConfig) -> DataFrame:
    """Keep postings with a candidate that passes the quantized prefilter. A hash collision only keeps an extra posting."""
    posting_hash = xxhash64("node", "pivot", "second")
    prefilter = partial(
        _make_candidate_matcher,
        search,
        partial(_make_quantized_matcher, search.threshold),
    )
    matched_df = compare_in_tiles(
        _chunk_postings(postings, search).withColumn("node", posting_hash),
        _POSTING_LIST_KEYS,
        prefilter,
    )
    keyed_df = postings.drop("code").withColumn("posting", posting_hash)
    return checkpoint(
        join_lookup(
            keyed_df, matched_df.selectExpr("node AS posting").distinct(), ["posting"]
        ).drop("posting")
    )


def _find_links(
    nodes: DataFrame, num_nodes: int, search: PivotSearchConfig
) -> DataFrame:
    pivots, search = _fit_pivots(nodes, search)
    signatures_df = _describe_nodes(nodes, pivots, search)
    dense_links_df = _link_dense_groups(signatures_df, nodes, search)
    labeled_df = signatures_df.join(
        dense_links_df.selectExpr("node", "root AS crowd").hint("merge"), "node", "left"
    )
    postings = _prefilter_postings(
        _build_postings(labeled_df, num_nodes / max(len(pivots.directions), 1), search),
        search,
    )
    exact_matcher = partial(
        _make_candidate_matcher, search, partial(_make_cosine_matcher, search.threshold)
    )
    verified_links_df = compare_in_tiles(
        _with_vectors(_chunk_postings(postings, search), nodes),
        _POSTING_LIST_KEYS,
        exact_matcher,
    )
    return checkpoint(verified_links_df.union(dense_links_df))


def _hash_embeddings(embeddings: DataFrame, within: Column) -> DataFrame:
    """Return each row's `vec_id`, `vector`, `digest` (null if it cannot be linked) and comparison `scope`."""
    is_float32 = (
        dict(embeddings.select("embedding").dtypes)["embedding"] == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), vector.alias("vector"), within.alias("within")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_valid = f"within IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    digest = "struct(xxhash64(1, within, vector) AS high, xxhash64(2, within, vector) AS low)"
    return vectors_df.selectExpr(
        "vec_id",
        "vector",
        f"if({is_valid}, {digest}, null) AS digest",
        "xxhash64(within, size(vector)) AS scope",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    within: str | None = None,
    search: PivotSearchConfig = PivotSearchConfig(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity reaches the threshold.

    The search may miss pairs, but never links a pair below the threshold.

    Requires `vec_id` and `embedding` columns. If `within` names a column, only rows with the same value in it
    are compared. Every row is indexed and returned with: `vec_id`; `n_links`, the number of other vectors linked
    directly to it; `component_id`, the smallest id in its connected component; and `kept`, true if that is its own id.

    A vector is never linked if it is null, empty or all zeros, has a null or non-finite component, or has a
    null `within` value. Vectors of different dimensions are never linked. Exact duplicates are always linked,
    however many there are, and a duplicate row counts as another vector. `component_id` is null only if the
    component has no non-null id. Other columns are ignored. Empty input returns no rows. The input is read
    more than once, so it should be a stored table or a checkpoint.
    """
    hashed_df = _hash_embeddings(embeddings, lit(0) if within is None else col(within))
    distinct_df = (
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest", "scope")
        .agg(
            count("*").alias("copies"),
            F.min("vec_id").alias("keeper"),
            F.first("vector").alias("vector"),
        )
    )
    indexed_df = distinct_df.sortWithinPartitions("digest", "scope").withColumn(
        "node", monotonically_increasing_id()
    )
    nodes, num_nodes = checkpoint_and_count(indexed_df)
    components_df = summarize_linked_classes(
        nodes, _find_links(nodes, num_nodes, search)
    )
    return (
        join_lookup(
            hashed_df.select("vec_id", "digest"), components_df, ["digest"], "left"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(keeper, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
