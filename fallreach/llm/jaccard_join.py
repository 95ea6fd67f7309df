"""Join documents by the Jaccard similarity of their word shingles, with Bayesian pruning of candidates.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Documents with equal shingle sets are collapsed into one node, with a MinHash signature.
2. Nodes whose signatures match on a whole band are candidates.
3. A candidate pair's signatures are compared incrementally. The pair is pruned as soon as the posterior
   probability that it reaches the threshold falls below a tolerance.
4. The remaining pairs are verified exactly, on their texts.

Remaining candidates are passed on as clusters rather than as pairs, so only the texts of likely near-duplicates
are shuffled, and a dense cluster never expands to one row per pair. Jaccard distance obeys the triangle
inequality, so texts within half the allowed distance of a cluster's leader are guaranteed to be linked.
When only the classes are needed, texts that link to the leader need not be compared with each other.

A cluster can also be large and sparse, like a long chain of revisions. Large clusters are therefore split into
neighbourhoods, and a text is replicated only to its own and to the few others in which it has a candidate.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from fallreach.llm.arrays import (
    Columns,
    pack_binary_runs,
    flatten_bytes,
    map_texts,
    to_numpy,
)
from fallreach.llm.columns import doc_id, to_keyed_rows, row_key, whole_text
from fallreach.llm.shingles import SHINGLE_WORDS, ShingleSets
from fallreach.llm.tiles import (
    MEMBERS_PER_CHUNK,
    compare_with_core_pruning,
    summarize_linked_classes,
    spanning_links,
)
from fallreach.operators.components import with_components
from fallreach.operators.ranking import top_k
from fallreach.operators.skew import join_lookup, with_group_totals
from fallreach.session import checkpoint, checkpoint_observed

VALUES_PER_STEP = 32
SHINGLES_PER_CHUNK = 1_000_000
_ROWS_PER_STRIP = 64

# Clusters of up to this many chunks are compared without splitting, which replicates each text once per chunk.
_MAX_UNSPLIT_CHUNKS = 2


@dataclass(frozen=True)
class JaccardSearchConfig:
    """Similarity threshold, LSH and pruning settings for the Jaccard join.

    A pair exactly at the `threshold` shares no band with probability (1 - threshold ** band_width) ** bands,
    and is pruned with a probability of about `tolerance` at each step. With the defaults, the combined false
    negative rate is under one in 100,000, and under one in 100 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    tolerance: float = 1e-6
    bands: int = 32
    band_width: int = 5
    members_per_chunk: int = MEMBERS_PER_CHUNK

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if (
            min(self.shingle_words, self.bands, self.band_width, self.members_per_chunk)
            < 1
        ):
            raise ValueError("all sizes must be positive")

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_width

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum matches among `num_compared` values for which P(similarity >= threshold) >= tolerance.

        Under a uniform prior, m matches give a Beta(m + 1, num_compared - m + 1) posterior. Its mass above
        t equals the probability of at most m successes in num_compared + 1 trials with success rate t.
        """
        trials, rate = num_compared + 1, self.threshold
        cdf = accumulate(
            math.comb(trials, m) * rate**m * (1 - rate) ** (trials - m)
            for m in range(num_compared)
        )
        return sum(prob < self.tolerance for prob in cdf)


class Pruner:
    """Prunes candidate pairs by comparing their signatures incrementally."""

    def __init__(self, search: JaccardSearchConfig):
        starts = range(0, search.values, VALUES_PER_STEP)
        steps = [
            slice(start, min(start + VALUES_PER_STEP, search.values))
            for start in starts
        ]
        self._steps = [(step, search.least_matches(step.stop)) for step in steps]

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the `left` and `right` signature pairs that pass every pruning step."""
        mask = np.zeros((len(left), len(right)), bool)
        right_t = np.ascontiguousarray(right.T)
        for start in range(0, len(left), _ROWS_PER_STRIP):
            strip = left[start : start + _ROWS_PER_STRIP].T.copy()
            columns = np.arange(len(right))
            matches, active = np.int16(0), True
            for step, min_matches in self._steps:
                equal = (
                    strip[step, :, None] == right_t[step].take(columns, axis=1)[:, None]
                )
                matches = matches + equal.view(np.uint8).sum(axis=0, dtype=np.uint8)
                active = active & (matches >= min_matches)
                if not (active_cols := active.any(axis=0)).all():
                    columns = columns[active_cols]
                    matches = matches[:, active_cols]
                    active = active[:, active_cols]
                if not len(columns):
                    break
            mask[start : start + _ROWS_PER_STRIP, columns] = active
        return mask

    def connecting(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Like `survivors`, but may skip pairs that are already connected through the first node of each side."""
        if len(left) < _ROWS_PER_STRIP:
            return self.survivors(left, right)
        mask = np.zeros((len(left), len(right)), bool)
        mask[:1], mask[:, :1] = (
            self.survivors(left[:1], right),
            self.survivors(right[:1], left).T,
        )
        linked_left = mask[:, 0] & mask[0, 0]
        unlinked_right = ~mask[0]
        mask[~linked_left] = self.survivors(left[~linked_left], right)
        mask[np.ix_(linked_left, unlinked_right)] = self.survivors(
            left[linked_left], right[unlinked_right]
        )
        return mask


def _compute_sketches(search: JaccardSearchConfig, batch: pa.RecordBatch) -> Columns:
    sets = ShingleSets.of(batch["text"], search.shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "row_key": batch["row_key"],
        "digest": pa.array(sets.digests(), pa.binary()),
        "shingles": sets.sizes,
        "signature": pack_binary_runs(
            sets.signatures(search.values), np.full(len(batch), search.values)
        ),
    }


def _unpack_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["signature"])[0].view("<u2").reshape(len(batch), -1)


def _make_signature_matcher(
    pruner: Pruner, batch: pa.RecordBatch
) -> Callable[[slice, slice], np.ndarray]:
    signatures = _unpack_signatures(batch)
    return lambda left, right: pruner.connecting(signatures[left], signatures[right])


def _make_text_verifier(
    search: JaccardSearchConfig,
    pruner: Pruner,
    concerned: np.ufunc,
    batch: pa.RecordBatch,
) -> Callable[[slice, slice], np.ndarray]:
    """Build an exact Jaccard check for the pairs whose two `at_home` flags satisfy the predicate `concerned`."""
    signatures = _unpack_signatures(batch)
    sets = ShingleSets.of(batch["text"], search.shingle_words)
    is_primary = to_numpy(batch["at_home"])

    def verify_pairs(left: slice, right: slice) -> np.ndarray:
        mask = pruner.survivors(signatures[left], signatures[right]) & concerned.outer(
            is_primary[left], is_primary[right]
        )
        if mask.any():
            intersection_sizes = sets[left].overlaps(sets[right])[mask]
            union_sizes = (
                np.add.outer(sets.sizes[left], sets.sizes[right])[mask]
                - intersection_sizes
            )
            mask[mask] = intersection_sizes / union_sizes >= search.threshold
        return mask

    return verify_pairs


def _assign_lsh_buckets(
    nodes: DataFrame, search: JaccardSearchConfig, *columns: str
) -> DataFrame:
    """Return one row per node and band, with the given `columns` and the band's LSH `bucket`."""
    band_bytes = 2 * search.band_width
    bands = nodes.selectExpr("*", f"explode(sequence(0, {search.bands - 1})) AS band")
    return bands.selectExpr(
        *columns,
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )


def _prune_candidate_pairs(nodes: DataFrame, search: JaccardSearchConfig) -> DataFrame:
    """Prune the candidate pairs in each LSH bucket, after deduplicating buckets with identical members."""
    bands = _assign_lsh_buckets(nodes, search, "node")
    buckets = (
        bands.groupBy("bucket")
        .agg(
            *map(
                expr,
                (
                    "count(*) AS size",
                    "min(node) AS leader",
                    "bit_xor(xxhash64(node)) AS checksum",
                ),
            )
        )
        .filter("size > 1")
        .groupBy("size", "leader", "checksum")
        .agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            "leader",
            ceil(col("size") / search.members_per_chunk).alias("chunks"),
        )
    )
    signatures = nodes.select("node", "copies", "signature").hint("merge")
    prune = partial(_make_signature_matcher, Pruner(search))
    return compare_with_core_pruning(
        join_lookup(bands, buckets, ["bucket"]).join(signatures, "node"),
        ["bucket"],
        prune,
        prune,
    )


def _leader_and_chunk_aggs(search: JaccardSearchConfig) -> list[Column]:
    """Return aggregates for a group's `leader` (its `at_home` node with the most links) and number of `chunks`."""
    load = greatest(
        count("*") / search.members_per_chunk, F.sum("shingles") / SHINGLES_PER_CHUNK
    )
    leader = expr("max_by(node, if(at_home, links, null)) AS leader")
    return [leader, least(ceil(load), count("*")).alias("chunks")]


def _split_into_neighbourhoods(
    clustered: DataFrame, search: JaccardSearchConfig
) -> DataFrame:
    """Split clusters into overlapping groups, each with its own `leader` and `chunks`.

    A node's primary group, flagged by `at_home`, is keyed by the node with the most links in any of its buckets,
    which keeps dense regions together. The node is also replicated to the higher-ranked primary groups of the other
    nodes in its buckets. Each candidate pair thus shares exactly one group that is primary for either node.
    """
    bucket_keys = ["leader", "bucket"]
    rank_expr = "struct(-links AS rank, xxhash64(node) AS lot, node) AS standing"
    bucketed = checkpoint(
        _assign_lsh_buckets(clustered, search, "node", "leader", rank_expr)
    )
    primary = F.min("best").over(Window.partitionBy("node")).alias("home")
    primaries = checkpoint(
        with_group_totals(
            bucketed, bucket_keys, F.min("standing").alias("best")
        ).select("node", *bucket_keys, primary)
    )
    bucket_groups = primaries.select(*bucket_keys, col("home").alias("host")).distinct()
    assignments = join_lookup(primaries, bucket_groups, bucket_keys).filter(
        "host <= home"
    )
    assignments = assignments.selectExpr(
        "node", "host.node AS host", "host = home AS at_home"
    ).distinct()
    members = checkpoint(
        clustered.drop("leader", "chunks", "at_home").join(
            assignments.hint("merge"), "node"
        )
    )
    return with_group_totals(members, ["host"], *_leader_and_chunk_aggs(search)).drop(
        "host"
    )


def _build_candidate_groups(nodes: DataFrame, search: JaccardSearchConfig) -> DataFrame:
    """Group nodes by connected component of the pruned candidate graph, splitting large ones into neighbourhoods."""
    candidates = _prune_candidate_pairs(nodes, search)
    link_counts = candidates.groupBy("node").agg(
        F.sum("links").alias("links"), lit(True).alias("at_home")
    )
    linked = checkpoint(nodes.join(link_counts.hint("merge"), "node"))
    clustered = with_components(
        linked, "node", spanning_links(candidates), *_leader_and_chunk_aggs(search)
    )
    is_large = col("chunks") > _MAX_UNSPLIT_CHUNKS
    clustered, metrics = checkpoint_observed(clustered, large=count_if(is_large))
    if not metrics["large"]:
        return clustered
    return clustered.filter(~is_large).unionByName(
        _split_into_neighbourhoods(clustered.filter(is_large), search)
    )


def _verified(
    documents: DataFrame,
    nodes: DataFrame,
    search: JaccardSearchConfig,
    core_similarity: float,
) -> DataFrame:
    """Verify the links within each group. Nodes that reach `core_similarity` with their leader count as linked."""
    groups = _build_candidate_groups(nodes, search)
    members = groups.select(
        "keeper.row_key", "node", "copies", "signature", "leader", "chunks", "at_home"
    )
    texts = join_lookup(
        documents.select(row_key(), whole_text()), members, ["row_key"]
    ).drop("row_key")
    core_search = replace(search, threshold=core_similarity)
    link_verifier = partial(_make_text_verifier, search, Pruner(search), np.logical_or)
    core_verifier = partial(
        _make_text_verifier, core_search, Pruner(core_search), np.logical_and
    )
    return compare_with_core_pruning(
        texts.dropDuplicates(["node", "leader"]),
        ["leader"],
        link_verifier,
        core_verifier,
    )


def _assign_classes(
    documents: DataFrame, search: JaccardSearchConfig, count_links: bool
) -> DataFrame:
    """Return each document's `row_key` and `compute_jaccard_classes` columns, with `n_links` only if `count_links`."""
    texts = documents.select(doc_id(), row_key(), whole_text())
    schema = (
        "doc_id long, row_key binary, digest binary, shingles long, signature binary"
    )
    sketches = checkpoint(map_texts(texts, partial(_compute_sketches, search), schema))
    distinct = sketches.groupBy("digest").agg(
        count("*").alias("copies"),
        expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS keeper"),
        *(first(name).alias(name) for name in ("shingles", "signature")),
    )
    nodes = checkpoint(
        distinct.sortWithinPartitions("digest").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    core_similarity = (1 + search.threshold) / 2 if count_links else search.threshold
    classes = summarize_linked_classes(
        nodes, _verified(documents, nodes, search, core_similarity)
    )
    rows = join_lookup(
        sketches.select("doc_id", "row_key", "digest"), classes, ["digest"], "left"
    ).selectExpr(
        "row_key",
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(keeper.row_key = row_key, true) AS kept",
    )
    return rows if count_links else rows.drop("n_links")


def compute_jaccard_classes(
    documents: DataFrame, search: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Link documents whose word shingles reach the Jaccard similarity threshold; no pair below it is linked.

    Returns one row per document: `doc_id`; `class_id`, the smallest id in its connected component; `n_links`,
    the number of other documents linked to it directly, including exact duplicates; `class_size`; and `kept`,
    which flags the class representative, whose id is the `class_id`.

    Texts of any length are compared in full, ignoring case and the kind of whitespace. A text with
    fewer words than a shingle links only to those with the same words, so null, empty and blank
    texts form one class. Every row counts as a document, and rows with the same id and text get
    the same result. Null ids sort last. Empty input returns no rows.
    """
    return _assign_classes(documents, search, count_links=True).drop("row_key")


def drop_near_duplicates(
    documents: DataFrame, search: JaccardSearchConfig = JaccardSearchConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per class of `compute_jaccard_classes`."""
    classified = _assign_classes(documents, search, count_links=False)
    key_counts = classified.filter("class_size > 1").groupBy("row_key", "kept").count()
    duplicate_keys = checkpoint(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    rows = to_keyed_rows(documents)
    unaffected = join_lookup(rows, duplicate_keys, ["row_key"], "left").filter(
        "kept IS NULL"
    )
    repeated_representatives = join_lookup(
        rows, duplicate_keys.filter("kept"), ["row_key"]
    )
    deduplicated = top_k(
        repeated_representatives, ["row_key"], [col("row").cast("string")], 1
    )
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")
