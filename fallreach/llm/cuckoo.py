"""A sharded cuckoo filter over SHA-256 digests (Fan et al., 2014).

Membership tests use about two to four bytes per digest, with no false negatives and a false positive
rate of about one in 10,000. Unlike a Bloom filter, it supports deletion.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from fallreach.llm.arrays import (
    Columns,
    pack_binary_runs,
    flatten_bytes,
    map_partitions,
    splitmix64,
)
from fallreach.session import checkpoint_observed

DIGESTS_PER_SHARD = 500_000

DIGEST = np.dtype("S32")
SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
_TARGET_LOAD_FACTOR = 0.9

_SHARD_SCHEMA = "shard long, slots binary, keys binary"


class CuckooFilter:
    """A single shard: buckets of 16-bit fingerprints and the sorted `keys` they represent.

    A key's fingerprint is stored in its primary bucket or in an alternate bucket derived only from the
    primary bucket and the fingerprint. Lookups read only the `slots`.
    """

    def __init__(self, slots: np.ndarray, keys: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS_PER_BUCKET)
        self.keys = keys

    @classmethod
    def with_room_for(cls, capacity: int) -> "CuckooFilter":
        num_buckets = (
            1 << int(capacity / _TARGET_LOAD_FACTOR / SLOTS_PER_BUCKET).bit_length()
        )
        return cls(np.zeros(num_buckets * SLOTS_PER_BUCKET, "<u2"), np.empty(0, DIGEST))

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's non-zero fingerprint and primary bucket."""
        words = keys.view("<u8").reshape(-1, 4)
        return (words[:, 0] % 0xFFFF + 1).astype(np.uint16), words[:, 1] % len(
            self.slots
        )

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ splitmix64(fingerprints.astype(np.uint64)) % len(self.slots)

    def _holds(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return (self.slots[buckets] == fingerprints[:, None]).any(axis=1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. May return false positives, but never false negatives."""
        fingerprints, buckets = self._locate(keys)
        return self._holds(fingerprints, buckets) | self._holds(
            fingerprints, self._other(fingerprints, buckets)
        )

    def _place(self, keys: np.ndarray) -> bool:
        """Store the keys' fingerprints, evicting others to their alternate bucket. Return False on overflow."""
        (fingerprints, buckets), rng = self._locate(keys), np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            bucket, first_idx = np.unique(buckets, return_index=True)
            is_free = self.slots[bucket] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(first_idx)),
            )
            self.slots[bucket, slot], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self.slots[bucket, slot],
            )
            buckets[first_idx] = self._other(fingerprints[first_idx], bucket)
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        return not len(fingerprints)

    def _add(self, keys: np.ndarray) -> None:
        """Store new keys. On overflow, double the bucket count and rehash all stored keys."""
        self.keys = np.concatenate([self.keys, keys])
        while not self._place(keys):
            self.slots, keys = (
                np.zeros((2 * len(self.slots), SLOTS_PER_BUCKET), "<u2"),
                self.keys,
            )

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys and return the distinct ones that already matched the filter at insertion time.

        Each round inserts one key per primary bucket, so a duplicate matches the fingerprint of its first occurrence.
        """
        is_hit = np.zeros(len(keys), bool)
        pending = np.arange(len(keys))
        while len(pending):
            is_hit[pending] = self.contains(keys[pending])
            pending = pending[~is_hit[pending]]
            first_idx = np.unique(self._locate(keys[pending])[1], return_index=True)[1]
            self._add(keys[pending[first_idx]])
            pending = np.delete(pending, first_idx)
        hits = np.unique(keys[is_hit])
        # A false positive needs its own fingerprint, or deleting the colliding key would cause a false negative.
        self._add(np.setdiff1d(hits, self.keys, assume_unique=True))
        self.keys = np.sort(self.keys)
        return hits

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys. Absent keys are ignored, so a colliding key never loses its fingerprint."""
        delete_mask = np.isin(self.keys, keys)
        (fingerprints, buckets), self.keys = (
            self._locate(self.keys[delete_mask]),
            self.keys[~delete_mask],
        )
        while len(fingerprints):
            buckets = np.where(
                self._holds(fingerprints, buckets),
                buckets,
                self._other(fingerprints, buckets),
            )
            bucket, first_idx = np.unique(buckets, return_index=True)
            self.slots[
                bucket,
                (self.slots[bucket] == fingerprints[first_idx, None]).argmax(axis=1),
            ] = 0
            fingerprints = np.delete(fingerprints, first_idx)
            buckets = np.delete(buckets, first_idx)


def _keys(digests: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(digests)[0].view(DIGEST) if len(digests) else np.empty(0, DIGEST)
    )


def _to_digest_array(keys: np.ndarray) -> pa.Array:
    return pack_binary_runs(keys, np.ones(len(keys), np.int64)).cast(pa.binary())


def _drop_excess_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Drop excess duplicates before the shuffle. Two copies of a digest are enough to trigger a hit."""

    def cap_duplicates(key_arrays: list[np.ndarray]) -> Columns:
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        return {"digest": _to_digest_array(np.repeat(keys, np.minimum(counts, 2)))}

    buffer = []
    for batch in batches:
        buffer.append(_keys(batch["digest"]))
        if sum(map(len, buffer)) >= DIGESTS_PER_SHARD:
            yield cap_duplicates(buffer)
            buffer = []
    if buffer:
        yield cap_duplicates(buffer)


def _load_filter_and_keys(
    stored: pa.Table, arrivals: pa.Table
) -> tuple[CuckooFilter, np.ndarray]:
    keys = _keys(arrivals["digest"].combine_chunks())
    if not len(stored):
        return CuckooFilter.with_room_for(len(keys)), keys
    row = stored.to_pylist()[0]
    return (
        CuckooFilter(
            np.frombuffer(row["slots"], "<u2").copy(),
            np.frombuffer(row.get("keys", b""), DIGEST),
        ),
        keys,
    )


def _serialize_shard(key: tuple, shard: CuckooFilter) -> pa.Table:
    return pa.table(
        {
            "shard": [key[0]],
            "slots": [shard.slots.tobytes()],
            "keys": [shard.keys.tobytes()],
        }
    )


def _insert(key: tuple, stored: pa.Table, arrivals: pa.Table) -> pa.Table:
    shard, keys = _load_filter_and_keys(stored, arrivals)
    hits = _to_digest_array(shard.insert(keys))
    return _serialize_shard(key, shard).append_column(
        "hits", pa.ListArray.from_arrays([0, len(hits)], hits)
    )


def _delete(key: tuple, stored: pa.Table, arrivals: pa.Table) -> pa.Table:
    shard, keys = _load_filter_and_keys(stored, arrivals)
    shard.delete(keys)
    return _serialize_shard(key, shard)


def _probe(stored: pa.Table, arrivals: pa.Table) -> pa.Table:
    shard, keys = _load_filter_and_keys(stored, arrivals)
    return pa.table({"digest": _to_digest_array(np.unique(keys[shard.contains(keys)]))})


@dataclass(frozen=True)
class DigestFilter:
    """A distributed digest filter, stored as a DataFrame with one cuckoo filter per row. Updates return a new filter.

    Methods take a DataFrame with a non-null, 32-byte `digest` column, which may contain any number of duplicates.
    """

    shards: DataFrame
    shard_count: int
    size: int
    digests_per_shard: int = DIGESTS_PER_SHARD

    @classmethod
    def empty(
        cls, spark: SparkSession, digests_per_shard: int = DIGESTS_PER_SHARD
    ) -> "DigestFilter":
        shards = spark.range(0).selectExpr(
            "id AS shard", "binary(null) AS slots", "binary(null) AS keys"
        )
        return cls(
            shards, 4 * spark.sparkContext.defaultParallelism, 0, digests_per_shard
        )

    def _meet(self, shards: DataFrame, df: DataFrame):
        """Cogroup each shard with the digests that hash to it."""
        digests = map_partitions(
            df.select("digest"), _drop_excess_duplicates, "digest binary"
        )
        sharded_digests = digests.withColumn(
            "shard", pmod(xxhash64("digest"), lit(self.shard_count))
        )
        return shards.groupBy("shard").cogroup(sharded_digests.groupBy("shard"))

    def _holding(self, shards: DataFrame) -> "DigestFilter":
        shards, metrics = checkpoint_observed(
            shards, size=expr("coalesce(sum(length(keys)), 0) DIV 32")
        )
        return replace(self, shards=shards, size=metrics["size"])

    def _with_room_for(self, num_incoming: int) -> "DigestFilter":
        """Reshard to twice the required shard count if the incoming digests would make shards too large for a task."""
        required_shards = math.ceil((self.size + num_incoming) / self.digests_per_shard)
        if required_shards <= self.shard_count:
            return self
        packed_keys = self.shards.filter("length(keys) > 0").select("keys")
        stored = map_partitions(
            packed_keys,
            lambda batches: (
                {"digest": _to_digest_array(_keys(batch["keys"]))} for batch in batches
            ),
            "digest binary",
        )
        return replace(
            self, shards=self.shards.limit(0), shard_count=2 * required_shards, size=0
        ).insert(stored)[0]

    def insert(self, df: DataFrame) -> tuple["DigestFilter", DataFrame]:
        """Insert digests. Also return the distinct hits: existing or duplicate digests, plus a few false positives."""
        resized = self._with_room_for(df.count())
        updated = resized._holding(
            resized._meet(resized.shards, df).applyInArrow(
                _insert, f"{_SHARD_SCHEMA}, hits array<binary>"
            )
        )
        return replace(
            updated, shards=updated.shards.drop("hits")
        ), updated.shards.selectExpr("explode(hits) AS digest")

    def delete(self, df: DataFrame) -> "DigestFilter":
        """Delete digests, ignoring any that are not in the filter."""
        return self._holding(
            self._meet(self.shards, df).applyInArrow(_delete, _SHARD_SCHEMA)
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Return the distinct digests that may be in the filter, without reading the stored keys."""
        return self._meet(self.shards.drop("keys"), df).applyInArrow(
            _probe, "digest binary"
        )
