"""Pack documents by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into as many maximum-length sequences as fit, and the remainder into one sequence
per set bit of its length. Sequences of equal length form a bucket, and each batch is drawn from a single
bucket. This avoids padding and truncation, and attention never crosses a document boundary.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)

from fallreach.llm.arrays import (
    Columns,
    WorkerSingleton,
    pack_binary_runs,
    map_partitions,
    offsets,
    run_ids,
    rebatch_by_text_size,
)
from fallreach.llm.columns import doc_id, whole_text
from fallreach.llm.tokenizing import IdEncoder
from fallreach.operators.blocks import extend_schema
from fallreach.operators.skew import join_lookup
from fallreach.session import working_table

# Use larger slices than usual, because each one requires a pass over the encoder's word cache.
_SLICE_BYTES = 4 << 20

# Number of low bits of a sequence id that store the rank within the bucket. The high bits store the bucket.
_RANK_BITS = 48

_PIECES_SCHEMA = "doc_id long, doc_tokens long, start long, length long, tokens binary, bucket int, place long"


def split_power_of_two_pieces(
    lengths: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's document index and bucket (log2 of its length), longest first within a document."""
    buckets = np.arange(longest.bit_length())[::-1]
    counts = lengths[:, None] >> buckets
    counts[:, 1:] &= 1
    doc_indices, bucket_indices = np.divmod(run_ids(counts.ravel()), len(buckets))
    return doc_indices, buckets[bucket_indices]


def _cut(
    encoder: WorkerSingleton,
    end_id: int,
    longest: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Tokenize and split one partition's documents. `place` numbers each bucket's pieces from 0."""
    bucket_counts = np.zeros(longest.bit_length(), np.int64)
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        token_ids, token_counts = encoder.get()(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
        token_counts = token_counts + 1
        doc_indices, buckets = split_power_of_two_pieces(token_counts, longest)
        running_counts = bucket_counts + np.cumsum(
            buckets[:, None] == np.arange(len(bucket_counts)), axis=0
        )
        bucket_counts = running_counts[-1]
        lengths = 1 << buckets
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "doc_tokens": token_counts[doc_indices],
            "start": offsets(lengths)[:-1] - offsets(token_counts)[doc_indices],
            "length": lengths,
            "tokens": pack_binary_runs(token_ids.astype("<u4", copy=False), lengths),
            "bucket": buckets,
            "part": batch["part"].take(doc_indices),
            "place": running_counts[np.arange(len(buckets)), buckets] - 1,
        }


def _with_bucket_rank(pieces: DataFrame) -> DataFrame:
    """Add each piece's `rank` within its bucket. The window only processes one count per bucket and `part`."""
    counts_df = pieces.groupBy("bucket", "part").agg(
        count("*").alias("count"), F.max("place").alias("last")
    )
    rank_offset = (
        F.sum("count").over(Window.partitionBy("bucket").orderBy("part"))
        - 1
        - col("last")
    )
    joined_df = join_lookup(
        pieces,
        counts_df.select("bucket", "part", rank_offset.alias("shift")),
        ["bucket", "part"],
    )
    return joined_df.withColumn("rank", expr("place + shift"))


def shuffled_order(seed: int = 0) -> list[Column]:
    """Return sort keys for a deterministic pseudo-random document order."""
    return [xxhash64(lit(seed), doc_id(), whole_text()), doc_id()]


def _partition_by_file_split(documents: DataFrame) -> DataFrame:
    """Add each document's input file split as `part`, without a shuffle. Files sort by the numbers in their names."""
    patterns = {"task": r"/part-(\d+)[^/]*$", "file": r"[-.]c(\d+)\.[^/-]*$"}
    file_numbers = (
        regexp_extract(input_file_name(), pattern, 1).try_cast("long").alias(name)
        for name, pattern in patterns.items()
    )
    part = struct(
        *file_numbers,
        xxhash64(input_file_name()).alias("name"),
        input_file_block_start().alias("split"),
    )
    return documents.select(doc_id(), whole_text(), part.alias("part"))


def _partition_by_range(documents: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition and sort the documents by `order`, adding the partition id as `part`."""
    partitioned_df = documents.select(
        doc_id(), whole_text(), struct(*order).alias("order")
    ).repartitionByRange("order")
    return partitioned_df.sortWithinPartitions("order").select(
        "doc_id", "text", spark_partition_id().alias("part")
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: Path | str,
    end_id: int,
    longest: int = 4096,
    batch_tokens: int = 1 << 19,
    order: Sequence[Column] | Literal["stored"] | None = None,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them into sequences of power-of-two length.

    Returns one row per sequence: `doc_id`; `doc_tokens`, the document's length including `end_id`;
    `start` and `length` within the document; `tokens`, as little-endian uint32 ids; `bucket`,
    log2 of the length; `sequence_id`, which is unique and increases within a bucket; and `batch`.
    Every batch in a bucket except the last has exactly `batch_tokens` tokens. Sequences are
    numbered by the documents' `order` (default `shuffled_order()`), regardless of partitioning.
    Pass "stored" to preserve the order in which Spark wrote the input files and avoid shuffling text.

    Null or empty text produces one sequence containing only `end_id`. Text is never truncated.
    Rows are not deduplicated, so duplicate rows or ids each produce sequences, and a null id stays null.
    Empty input returns no rows.
    """
    if (
        longest < 1
        or longest & (longest - 1)
        or batch_tokens < 1
        or batch_tokens % longest
    ):
        raise ValueError("longest must be a power of two that divides batch_tokens")
    encoder = WorkerSingleton(
        documents.sparkSession,
        IdEncoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )
    ordered_df = (
        _partition_by_file_split(documents)
        if order == "stored"
        else _partition_by_range(documents, order or shuffled_order())
    )
    schema = extend_schema(ordered_df.select("part"), _PIECES_SCHEMA)
    pieces = working_table(
        map_partitions(ordered_df, partial(_cut, encoder, end_id, longest), schema),
        "sequences",
    )
    return _with_bucket_rank(pieces).selectExpr(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "tokens",
        "bucket",
        f"shiftleft(bigint(bucket), {_RANK_BITS}) + rank AS sequence_id",
        f"rank * length DIV {batch_tokens} AS batch",
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write packed sequences to Parquet, partitioned by `length` and sorted by `sequence_id` within each file."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(output_dir)
