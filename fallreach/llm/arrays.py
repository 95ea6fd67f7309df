"""Helpers for processing Arrow batches inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text is processed in slices of about this size because the intermediate arrays are many times larger.
SLICE_BYTES = 2 << 20

Columns = dict[str, object]


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of integers. Empty runs sum to 0."""
    return np.diff(offsets(values)[offsets(lengths)])


def chunks(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to `max_weight`. An oversized item gets its own slice."""
    prefix_sums, start = offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array without nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value lengths of a string or binary array without nulls."""
    binary = values.cast(pa.large_binary())
    bounds = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    return np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
        bounds[0] : bounds[-1]
    ], np.diff(bounds)


def pack_binary_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive run of `values` into one binary value."""
    bounds = offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


class Words(NamedTuple):
    """Dictionary-encoded words: the vocabulary, each occurrence's index into it, and the word count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Words":
        """Encode tokenized texts, dropping empty tokens."""
        tokens = token_lists.flatten()
        non_empty = to_numpy(pc.binary_length(tokens)) > 0
        encoded = (
            tokens if non_empty.all() else tokens.filter(non_empty)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            to_numpy(encoded.indices),
            run_sums(non_empty, to_numpy(token_lists.value_lengths())),
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and term frequency for each distinct word in each text."""
        vocab_size = max(len(self.vocabulary), 1)
        keys, frequencies = np.unique(
            run_ids(self.counts) * vocab_size + self.codes, return_counts=True
        )
        return *np.divmod(keys, vocab_size), frequencies


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split non-null texts into slices of at most `max_bytes`. An oversized text gets its own slice."""
    return chunks(to_numpy(pc.binary_length(texts)), max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, or a single oversized row."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row in each run of equal integer `keys`."""
    key_changed = np.any([np.diff(to_numpy(batch[key])) != 0 for key in keys], axis=0)
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer `keys` so that no group spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = group_starts(batch, keys)[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `step` with `mapInArrow`, casting the dictionaries of arrays it yields to `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in step(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, step: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `step` to batches bounded by the size of their `text` column."""
    return map_partitions(
        df, lambda batches: map(step, rebatch_by_text_size(batches)), schema
    )


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast arguments and caches across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
