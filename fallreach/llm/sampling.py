"""Deterministic, size-bounded sampling for model training, independent of row order and partitioning."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from fallreach.llm.arrays import Columns, map_texts
from fallreach.llm.columns import doc_id, whole_text
from fallreach.llm.shingles import ShingleSets
from fallreach.operators.ranking import top_k

MAX_EXAMPLES = 20_000


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the `max_rows` rows whose unique `keys` hash lowest. A prefilter sends about twice that many to one task."""
    normalized_hash = xxhash64(*keys) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash <= (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(normalized_hash, *keys)
        .limit(max_rows)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(doc_id().cast("string")) % num_folds).eqNullSafe(fold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id`, dropping null ids, invalid labels and ids with conflicting labels."""
    valid_labels = labels.select(doc_id(), col("label").cast("double")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )


def _with_dedup_key(batch: pa.RecordBatch) -> Columns:
    min_hashes = ShingleSets.of(batch["text"]).least().view(np.int64)
    return {"family": min_hashes, **dict(zip(batch.schema.names, batch.columns))}


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int, unlabelled: bool = False
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_examples` documents, optionally including `unlabelled` ones.

    Texts are deduplicated by minimum shingle hash within each label so that near-duplicates cannot bias the model.
    """
    ids = documents.select(doc_id()).dropna().distinct()
    eligible = ids.join(
        clean_labels(labels).hint("merge"), "doc_id", "left" if unlabelled else "inner"
    )
    sampled = broadcast(bounded_sample(eligible, ["doc_id"], max_examples))
    texts = top_k(
        documents.select(doc_id(), whole_text()).join(sampled, "doc_id"),
        ["doc_id"],
        ["text"],
        1,
    )
    keyed_texts = map_texts(
        texts, _with_dedup_key, "doc_id long, text string, label double, family long"
    )
    return top_k(keyed_texts, ["family", "label"], ["doc_id"], 1).select(
        "doc_id", "text", "label"
    )
