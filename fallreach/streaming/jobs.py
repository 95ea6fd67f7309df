"""Base class and helpers for streaming jobs: storage layout, query startup and table replay."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fallreach.sources import files
from fallreach.sources.layers import Layer
from fallreach.sources.tables import (
    BYTES_PER_SPLIT,
    MIN_BYTES_PER_TASK,
    SCHEMAS,
    Tables,
)

# Sort columns that define arrival order when replaying a stored table.
ARRIVAL_ORDER = {
    "building_edits": ("published_at", "edit_id"),
    "places": ("date_refreshed", "fsq_place_id"),
    "tile_lines": ("line_id",),
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Duplicates can arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _override_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily override session settings. A streaming query retains the settings it started with."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on `keys`, keeping the first row no matter how late duplicates arrive.

    Spark's streaming deduplication shuffles every row, so duplicates are first dropped within each
    Arrow batch. Otherwise a hot key would send all of its rows to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {key: batch[key] for key in keys} | {"_row": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoints and layers in `folder`, on shared storage.

    Spark reprocesses a micro-batch if the job stopped before committing it. Each write is labelled with
    its batch ID and layers skip labels that are already committed, so no rows are lost or duplicated.
    """

    table: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def layer(self, name: str) -> Layer:
        """Return the named layer in the job's folder."""
        return Layer(self.spark, f"{self.folder}/{name}")

    def read_feed(self, folder: str, files_per_batch: int = 1000) -> DataFrame:
        """Stream the Parquet files that arrive in a folder, using the declared schema of `table`."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Joins belong in `store`, where key skew can be measured."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored layers with one micro-batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last stored micro-batch."""

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. `trigger` is passed to `DataStreamWriter.trigger`.

        `state_partitions` is fixed on the first run and defaults to the session's number of
        shuffle partitions.
        """
        writer = self.transform(stream_df).writeStream.foreachBatch(self.store)
        return self._launch(writer, "progress", state_partitions, trigger)

    def _launch(
        self,
        writer: DataStreamWriter,
        checkpoint_name: str,
        state_partitions: int | None,
        trigger: dict,
    ) -> StreamingQuery:
        writer = writer.trigger(**trigger) if trigger else writer
        with _override_settings(
            self.spark,
            _STATE_SETTINGS
            | (
                {_SHUFFLE_PARTITIONS_SETTING: state_partitions}
                if state_partitions
                else {}
            ),
        ):
            return writer.start(checkpointLocation=f"{self.folder}/{checkpoint_name}")

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, state_partitions, availableNow=True).awaitTermination()
        return self.result()

    def replay(self, tables: Tables, batches: int = 3) -> DataFrame:
        """Replay the job's entire source table as micro-batches in arrival order."""
        folder = f"{self.folder}/replayed"
        batch_bytes = files.total_bytes(self.spark, tables.path(self.table)) / batches
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(batch_bytes / MIN_BYTES_PER_TASK),
        )
        tasks_per_batch = max(parallelism, math.ceil(batch_bytes / BYTES_PER_SPLIT), 1)
        sort_columns = *ARRIVAL_ORDER[self.table], "_metadata.row_index"
        tables.scan(self.table).repartitionByRange(
            batches * tasks_per_batch, *sort_columns
        ).write.parquet(folder)
        return self.catch_up(
            self.read_feed(folder, tasks_per_batch), batches * tasks_per_batch
        )
