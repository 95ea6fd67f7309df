"""Deduplicate lines shared by many documents, using a sharded minimal perfect hash.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The index stores neither
lines nor their full hashes. In each shard, a perfect hash function maps a line's 128-bit hash to a
slot in three arrays: a fingerprint, the line's document frequency, and the id of the document that
retains it. Line hashes are shuffled to the shards as probes, and only the numbers of the lines to
drop are returned.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    size,
    sort_array,
    when,
)

from fallreach.llm.arrays import (
    Columns,
    map_texts,
    offsets,
    run_ids,
    concat_ranges,
    run_sums,
    to_numpy,
)
from fallreach.llm.columns import (
    ASCII_SPACE,
    doc_id,
    to_keyed_rows,
    row_key,
    whole_text,
)
from fallreach.llm.perfect_hash import PerfectHash
from fallreach.operators.skew import join_lookup
from fallreach.session import checkpoint, checkpoint_and_count

LINES_PER_TASK = 500_000

# Counts saturate at the maximum value of their uint16 array.
MAX_COUNT = 0xFFFF

# Replaces null ids and sorts before all other ids.
_NULL_ID_SENTINEL = np.iinfo(np.int64).min


class _Shard(NamedTuple):
    """One shard's arrays. Each is serialised to a binary column using its dtype in `_ARRAY_TYPES`."""

    words: np.ndarray
    levels: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray


_ARRAY_TYPES = {
    "words": "<u8",
    "levels": "<i8",
    "fingerprints": "<u4",
    "counts": "<u2",
    "keepers": "<i8",
}


def _hash_lines(shortest: int, batch: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(batch["text"], "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), ASCII_SPACE))
    counts = to_numpy(lines.value_lengths())
    long_enough = to_numpy(pc.utf8_length(keys)) >= shortest
    digests = map(
        xxhash.xxh3_128_digest,
        keys.filter(long_enough).cast(pa.large_binary()).to_pylist(),
    )
    halves = np.frombuffer(b"".join(digests), "<i8")
    doc_idx = run_ids(counts)[long_enough]
    return {
        "row_key": batch["row_key"].take(doc_idx),
        "doc_id": batch["doc_id"].fill_null(_NULL_ID_SENTINEL).take(doc_idx),
        "line": concat_ranges(np.zeros_like(counts), counts)[long_enough],
        "high": halves[0::2],
        "low": halves[1::2],
    }


def _compute_line_hashes(documents: DataFrame, shortest: int) -> tuple[DataFrame, int]:
    """Hash every line whose key has at least `shortest` code points, and return the hashes and their row count."""
    texts = documents.select(row_key(), doc_id(), whole_text())
    schema = "row_key binary, doc_id long, line int, high long, low long"
    return checkpoint_and_count(
        map_texts(texts, partial(_hash_lines, shortest), schema)
    )


def _hash_halves(rows: pa.Table) -> list[np.ndarray]:
    return [rows[half].to_numpy().view(np.uint64) for half in ("high", "low")]


def _build_shard(keys: pa.Table) -> pa.Table:
    high, low = _hash_halves(keys)
    perfect_hash = PerfectHash.of(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = np.minimum(keys["count"].to_numpy(), MAX_COUNT)
    shard = _Shard(
        *perfect_hash,
        low[slot_order],
        counts[slot_order],
        keys["keeper"].to_numpy()[slot_order],
    )
    arrays = {
        name: [values.astype(_ARRAY_TYPES[name]).tobytes()]
        for name, values in shard._asdict().items()
    }
    return pa.table({"shard": keys["shard"][:1], **arrays})


def _probe_shard(min_documents: int, stored: pa.Table, probes: pa.Table) -> pa.Table:
    line_refs = probes.select(["row_key", "line"])
    if not len(stored) or not len(probes):
        return line_refs[:0]
    shard = _Shard(
        *(
            np.frombuffer(stored[name][0].as_py(), dtype)
            for name, dtype in _ARRAY_TYPES.items()
        )
    )
    high, low = _hash_halves(probes)
    slot = PerfectHash(shard.words, shard.levels).slots(high, low)
    is_indexed = (slot >= 0) & (shard.fingerprints[slot] == low.astype(np.uint32))
    is_frequent = is_indexed & (shard.counts[slot] >= min_documents)
    return line_refs.filter(
        is_frequent & (shard.keepers[slot] != probes["doc_id"].to_numpy())
    )


def _remove_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    counts = to_numpy(lines.value_lengths())
    keep_mask = np.ones(counts.sum(), bool)
    keep_mask[
        offsets(counts)[run_ids(to_numpy(dropped.value_lengths().fill_null(0)))]
        + to_numpy(dropped.flatten())
    ] = False
    retained_lines = pa.LargeListArray.from_arrays(
        offsets(run_sums(keep_mask, counts)), lines.flatten().filter(keep_mask)
    )
    return pc.binary_join(retained_lines, pa.scalar("\n", texts.type))


@dataclass(frozen=True)
class LineIndex:
    """A document frequency index of a corpus's line keys with at least `shortest` code points.

    It uses under 15 bytes per distinct line. Lookups are exact for lines in the indexed corpus; for
    other lines, the false positive rate is about one in four billion.
    """

    shards: DataFrame
    shard_count: int
    shortest: int
    lines_per_task: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        shortest: int = 20,
        lines_per_task: int = LINES_PER_TASK,
    ) -> "LineIndex":
        """Index a corpus so that later batches can be deduplicated against it."""
        return cls._of_hashes(
            *_compute_line_hashes(documents, shortest), shortest, lines_per_task
        )

    @classmethod
    def _of_hashes(
        cls, lines: DataFrame, num_lines: int, shortest: int, lines_per_task: int
    ) -> "LineIndex":
        shard_count = max(
            math.ceil(num_lines / lines_per_task),
            4 * lines.sparkSession.sparkContext.defaultParallelism,
        )
        shards = (
            lines.groupBy("high", "low")
            .agg(
                count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper")
            )
            .withColumn("shard", pmod("high", lit(shard_count)))
            .groupBy("shard")
            .applyInArrow(
                _build_shard,
                ", ".join(["shard long", *(f"{name} binary" for name in _ARRAY_TYPES)]),
            )
        )
        return cls(checkpoint(shards), shard_count, shortest, lines_per_task)

    def _lines_to_drop(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Probe the shards for lines to drop, replicating hot shards across tasks to handle skew from common lines."""
        if not 1 <= min_documents <= MAX_COUNT:
            raise ValueError(f"min_documents must lie between 1 and {MAX_COUNT}")
        probes = lines.withColumn("shard", pmod("high", lit(self.shard_count)))
        probe_counts = checkpoint(probes.groupBy("shard").count())
        target_load = min(
            probe_counts.agg(avg("count")).first()[0] or 1, self.lines_per_task
        )
        replica_counts = probe_counts.select(
            "shard", ceil(col("count") / (1.5 * target_load)).alias("copies")
        )
        replica_expr = "explode(sequence(0L, copies - 1)) AS copy"
        shards = join_lookup(self.shards, replica_counts, ["shard"]).selectExpr(
            "*", replica_expr
        )
        probes = join_lookup(probes, replica_counts, ["shard"]).selectExpr(
            "*", "pmod(xxhash64(row_key, line), copies) AS copy"
        )
        return (
            shards.groupBy("shard", "copy")
            .cogroup(probes.drop("copies").groupBy("shard", "copy"))
            .applyInArrow(
                lambda shard, batch: _probe_shard(min_documents, shard, batch),
                "row_key binary, line int",
            )
            .groupBy("row_key")
            .agg(sort_array(collect_set("line")).alias("dropped"))
        )

    def _clean(
        self, documents: DataFrame, lines: DataFrame, min_documents: int
    ) -> DataFrame:
        rows = join_lookup(
            to_keyed_rows(documents),
            self._lines_to_drop(lines, min_documents),
            ["row_key"],
            "left",
        )
        text = whole_text("row.text")
        is_unchanged = col("dropped").isNull()
        cleaned_text = arrow_udf(_remove_lines, "string")(
            when(is_unchanged, "").otherwise(text), "dropped"
        )
        return rows.select(
            "row",
            when(is_unchanged, text).otherwise(cleaned_text).alias("kept_text"),
            _line_count(text).alias("n_lines"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped_lines"),
        )

    def clean(self, documents: DataFrame, min_documents: int = 3) -> DataFrame:
        """Like `drop_repeated_lines`, but the indexed corpus determines counts and which document retains each line."""
        return self._clean(
            documents, _compute_line_hashes(documents, self.shortest)[0], min_documents
        )


def _line_count(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit("\n"))) + 1).cast(
        "long"
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 3,
    shortest: int = 20,
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """Drop lines whose key has at least `shortest` code points and occurs in at least `min_documents` documents.

    Of the documents that contain a key, the one with the largest id retains all its lines with that key.
    Returns one row per document: `row`, a struct of its original columns; `kept_text`; `n_lines`
    before dropping; and `dropped_lines`, the sorted 0-based line numbers.

    Lines are split on line feeds only. A null or empty text is one empty line, and texts are never
    truncated. Documents are counted by distinct id, so rows with a duplicate id count once, though
    each is returned. All null ids count as one id that sorts first. Empty input returns no rows.
    """
    lines, num_lines = _compute_line_hashes(documents, shortest)
    return LineIndex._of_hashes(lines, num_lines, shortest, lines_per_task)._clean(
        documents, lines, min_documents
    )


def restore_document_schema(cleaned: DataFrame) -> DataFrame:
    """Restore the original columns, updating `text` and `n_chars` (if present) where lines were dropped."""
    updated_row = col("row").withField("text", col("kept_text"))
    row_schema = cleaned.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(row_schema["n_chars"].dataType)
        )
    row = when(size("dropped_lines") > 0, updated_row).otherwise(col("row"))
    return cleaned.select(row.alias("row")).select("row.*")
