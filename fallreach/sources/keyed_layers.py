"""Stored layers that support upserts and expose the latest row for each key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    floor,
    lit,
    pmod,
    struct,
)

from fallreach.operators.ranking import latest_per_key
from fallreach.operators.skew import join_lookup
from fallreach.session import checkpoint, checkpoint_observed
from fallreach.sources.layers import Layer

# Maximum number of folders in a layer. Exceeding it triggers compaction of the latest folders.
MOST_CHANGE_SETS = 16

NUM_BUCKETS = 1024

# A folder with at most this many rows is always worth compacting.
_SMALL_ROW_COUNT = 16


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(F.hash(*(col(key).cast("string") for key in keys)), lit(NUM_BUCKETS))


def in_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows for writing by a `_bucket` hash of their keys, so that `filter_by_keys` can skip other buckets."""
    return (
        rows.withColumn("_bucket", _bucket(keys))
        .hint("rebalance", "_bucket")
        .sortWithinPartitions("_bucket")
    )


def filter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter rows written with `in_buckets` to those matching `keys`, pushing a bucket filter down to the scan."""
    distinct_keys_df, metrics = checkpoint_observed(
        keys.distinct(), buckets=collect_set(_bucket(keys.columns))
    )
    pruned_df = stored.filter(
        f"_bucket IN ({', '.join(map(str, [-1, *metrics['buckets']]))})"
    )
    return join_lookup(pruned_df, distinct_keys_df, keys.columns).drop("_bucket")


def compact_latest_folders(
    layer: Layer, rewrite: Callable[[DataFrame], DataFrame]
) -> None:
    """Compact a layer's latest folders to limit their number, at a cost proportional to the appended data.

    Folders are included from newest to oldest until one has more than twice the rows accumulated so far. This
    limits write amplification: a large base is rewritten only once the changes reach a comparable size.
    """
    folders = layer.folders()
    if len(folders) <= MOST_CHANGE_SETS:
        return
    num_folders = 2
    total_rows = layer.read(folders[-2:]).count()
    for folder in reversed(folders[:-2]):
        if (
            row_count := layer.read([folder]).count()
        ) > 2 * total_rows + _SMALL_ROW_COUNT:
            break
        num_folders = num_folders + 1
        total_rows = total_rows + row_count
    layer.rewrite_latest(num_folders, rewrite)


def split_into_periods(rows: DataFrame, time_col: str, count: int) -> list[DataFrame]:
    """Split rows into `count` batches covering equal, consecutive periods. Null timestamps go in the first batch."""
    epoch_seconds = expr(f"unix_seconds(timestamp({time_col}))")
    min_ts, max_ts = (
        bound or 0
        for bound in rows.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    )
    period = coalesce(
        floor((epoch_seconds - min_ts) * count / (max_ts + 1 - min_ts)), lit(0)
    )
    return [rows.filter(period == index) for index in range(count)]


class KeyedLayer:
    """A layer that deduplicates on `keys`, keeping the row with the highest `version_cols` values.

    A merge appends only new or newer rows, so the write size is proportional to the changes.
    Merges are atomic, idempotent and order-independent.
    Rows are bucketed for lookups by `lookup_keys`, which defaults to all of `keys`.
    """

    def __init__(
        self,
        layer: Layer,
        keys: Sequence[str],
        version_cols: Sequence[str],
        lookup_keys: Sequence[str] = (),
    ):
        self.layer = layer
        self._keys = list(keys)
        self._found_by = list(lookup_keys or keys)
        self._version = list(version_cols)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = self.layer.folders()
        base_df = self.layer.read(folders[:1])
        if len(folders) == 1:
            return base_df.drop("_bucket")
        changes_df = self.layer.read(folders[1:])
        unchanged_df = base_df.join(changes_df.select(self._keys), self._keys, "anti")
        return (
            latest_per_key(changes_df, self._keys, self._version)
            .unionByName(unchanged_df)
            .drop("_bucket")
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return the latest rows matching the lookup keys in `rows`. Small lookups scan and shuffle little data."""
        return latest_per_key(
            filter_by_keys(self.layer.read(), rows.select(self._found_by)),
            self._keys,
            self._version,
        )

    def merge(self, rows: DataFrame) -> int:
        """Upsert `rows`, ignoring stale versions, and return the number of rows inserted or updated."""
        updates_df = latest_per_key(rows, self._keys, self._version)
        if self.layer.exists():
            updates_df = checkpoint(updates_df)
            updates_df = self.newer(updates_df, self.look_up(updates_df))
        return self.put(updates_df)

    def newer(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the rows whose key has no equal or higher version in `existing_df`."""
        version = expr(f"struct({', '.join(self._version)})")
        existing_df = existing_df.select(
            struct(*self._keys).alias("_key"), version.alias("_version")
        )
        return rows.join(
            existing_df,
            (struct(*self._keys) == col("_key")) & (version <= col("_version")),
            "anti",
        )

    def put(self, rows: DataFrame, label: str = "") -> int:
        """Append `rows`, which must be unique by key and newer than the stored versions."""
        rows_written = (
            self.layer.write(in_buckets(rows, self._found_by), "append", label) or 0
        )
        compact_latest_folders(self.layer, self._newest_only)
        return rows_written

    def _newest_only(self, rows: DataFrame) -> DataFrame:
        return in_buckets(
            latest_per_key(rows, self._keys, self._version), self._found_by
        )


class LastWriteWinsLayer:
    """A keyed layer that keeps the most recently written row for each key."""

    def __init__(
        self, layer: Layer, keys: Sequence[str], lookup_keys: Sequence[str] = ()
    ):
        self.layer = layer
        self._rows = KeyedLayer(layer, keys, ["_revision"], lookup_keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._rows.read().drop("_revision")

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return the latest rows matching the lookup keys in `rows`."""
        return self._rows.look_up(rows).drop("_revision")

    def put(self, rows: DataFrame, label: str = "") -> int:
        """Upsert `rows`, which must be unique by key."""
        return self._rows.put(
            rows.withColumn("_revision", lit(self.layer.revision()).cast("bigint")),
            label,
        )
