"""Joins that stay balanced when join keys are skewed.

A side is broadcast only after its size has been measured. Above the broadcast threshold the join
shuffles, and skewed keys are salted to distribute their rows across many tasks.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from fallreach.session import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_KEY_SETTING,
    checkpoint_observed,
    run_concurrently,
    get_tuning_setting,
    get_shuffle_partitions,
)

# Per shuffle partition, the limit on both the number of salted keys and the salts per key. Any
# group left unsplit then holds less than an eighth of a task's share of the rows.
SALTS_PER_PARTITION = 8

# Takes two DataFrames and the names of their join keys.
_JoinFn = Callable[[DataFrame, DataFrame, list[str]], DataFrame]

# Takes a DataFrame and named aggregates, and returns the DataFrame to use downstream and the aggregate values.
_MeasureFn = Callable[..., tuple[DataFrame, dict]]


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a join side of `size_bytes` is within the broadcast threshold."""
    return size_bytes <= get_tuning_setting(spark, BROADCAST_BYTES_SETTING)


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_bytes(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, (MapType, VariantType)):
        return f"48 + 2L * coalesce(octet_length(string({expr})), 0)"
    if not isinstance(data_type, ArrayType):
        return "8"
    if isinstance(data_type.elementType, ArrayType):
        return "24 + " + _value_bytes(f"flatten({expr})", data_type.elementType)
    array_bytes = f"24 + 32L * coalesce(array_size({expr}), 0)"
    if isinstance(data_type.elementType, StringType):
        return f"{array_bytes} + octet_length(concat_ws('', {expr}))"
    return array_bytes


def _row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including vertices and strings."""
    sizes = (_value_bytes(f"`{field.name}`", field.dataType) for field in rows.schema)
    return F.expr(" + ".join(["16L", *sizes]))


def checkpoint_with_size(
    rows: DataFrame,
    copies: str = "1",
    measure: _MeasureFn = checkpoint_observed,
    **metrics: Column,
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and collect any `metrics` plus the estimated `size` in bytes, counting each row `copies` times.

    Metrics may reference the per-row `_bytes`. Already materialised rows can use another `measure`, like `observed`.
    """
    sized_df = rows.withColumn("_bytes", F.expr(copies) * _row_bytes(rows))
    measured_df, metric_values = measure(
        sized_df, size=F.expr("coalesce(sum(_bytes), 0)"), **metrics
    )
    return measured_df.drop("_bytes"), metric_values


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _hashable_parts(value: Column, data_type: DataType) -> list[Column]:
    if _is_hashable(data_type):
        # Spark's hash functions skip nulls, so add a flag to distinguish which column is null.
        return [value, value.isNull()]
    if isinstance(data_type, StructType):
        return [
            part
            for field in data_type
            for part in _hashable_parts(value[field.name], field.dataType)
        ]
    return [value.cast("string")]


def content_hash(rows: DataFrame) -> Column:
    """Hash all columns of a row. Maps and variants, which Spark cannot hash, are cast to strings first."""
    parts = (
        _hashable_parts(col(f"`{field.name}`"), field.dataType) for field in rows.schema
    )
    return xxhash64(*chain.from_iterable(parts))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores ahead of a fan-out, however small the input is."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def crowded_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each skewed key to the number of salts it needs.

    Sampling is sufficient because the result affects only partitioning, not correctness.
    """
    max_rows_per_key = get_tuning_setting(rows.sparkSession, ROWS_PER_KEY_SETTING)
    salt_limit = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, 100 / max_rows_per_key)
    counts = (
        rows.select(xxhash64(*keys).alias("key"))
        .sample(fraction, 0)
        .groupBy("key")
        .count()
    )
    skewed = counts.filter(col("count") > max_rows_per_key * fraction).orderBy(
        desc("count")
    )
    return {
        key: min(math.ceil(count / fraction / max_rows_per_key), salt_limit)
        for key, count in skewed.limit(salt_limit).collect()
    }


def _with_salts(
    rows: DataFrame,
    keys: Sequence[str],
    own_salts: dict[int, int],
    other_salts: dict[int, int],
) -> DataFrame:
    """Salt each row by content hash (`_own`) and replicate it for every salt of the other join side (`_other`)."""
    key_hashes = sorted(own_salts.keys() | other_salts.keys())
    salt_counts = {
        "_key": key_hashes,
        "_own": [own_salts.get(key, 1) for key in key_hashes],
        "_other": [other_salts.get(key, 1) for key in key_hashes],
    }
    salt_lookup = broadcast(rows.sparkSession.createDataFrame(pa.table(salt_counts)))
    return (
        rows.withColumn("_key", xxhash64(*keys))
        .join(salt_lookup, "_key", "left")
        .select(
            *rows.columns,
            pmod(content_hash(rows), F.expr("coalesce(_own, 1)")).alias("_own"),
            F.expr("explode(sequence(0L, coalesce(_other, 1) - 1)) AS _other"),
        )
    )


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    return left.join(right.hint("merge"), keys, how)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salts: dict[int, int],
    right_salts: dict[int, int],
    join: _JoinFn,
) -> DataFrame:
    """Run a shuffle join that splits each skewed key into task-sized (left salt, right salt) buckets.

    Only an inner join may salt the right side, because doing so replicates left rows.
    """
    if not left_salts and not right_salts:
        return join(left, right, list(keys))
    salt_cols = ["_left_salt", "_right_salt"]
    left = _with_salts(left, keys, left_salts, right_salts).toDF(
        *left.columns, *salt_cols
    )
    right = _with_salts(right, keys, right_salts, left_salts).toDF(
        *right.columns, *reversed(salt_cols)
    )
    return join(left, right, [*keys, *salt_cols]).drop(*salt_cols)


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join `rows`, whose keys may be skewed, to a large lookup table with few rows per key.

    `rows` is read twice, so it should be a scan or a checkpoint.
    """
    return _salted_join(
        rows,
        lookup,
        keys,
        crowded_keys(rows, keys),
        {},
        partial(_sort_merge_join, how=how),
    )


def join_crowded(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    join: _JoinFn = _sort_merge_join,
) -> DataFrame:
    """Run an inner shuffle `join` of two large tables, either of which may have skewed keys. Both are read twice."""
    salt_counts = run_concurrently(
        left.sparkSession,
        *(partial(crowded_keys, side, keys) for side in (left, right)),
    )
    return _salted_join(left, right, keys, *salt_counts, join)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join `lookup` if its measured size is small enough; otherwise fall back to `join_salted`."""
    lookup, metrics = checkpoint_with_size(lookup)
    if fits_broadcast(rows.sparkSession, metrics["size"]):
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's group, without shuffling a whole group to a single task."""
    return join_lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys)
