"""Surrogate keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, monotonically_increasing_id, when

from fallreach.operators.skew import content_hash
from fallreach.session import checkpoint

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def assign_ids(
    rows: DataFrame,
    name: str = "id",
    start: int = 1,
    where: str = "true",
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Assign consecutive IDs from `start`. By default the order is arbitrary and the rows are not shuffled.

    With `order_by`, IDs follow that order, with ties broken by a hash of the whole row, so they are deterministic
    under any partitioning. This requires a range shuffle but avoids a single-partition sort.

    Rows are checkpointed with their index within the partition, so duplicate rows get distinct IDs
    and IDs are stable across task retries. Only one count per partition is collected.
    Rows that do not match the SQL predicate `where` are kept with a null ID.
    """
    if order_by:
        rows = rows.orderBy(*order_by, content_hash(rows))
    indexed = checkpoint(
        rows.withColumn(name, when(expr(where), monotonically_increasing_id()))
    )
    partition_id = expr(f"int(shiftright({name}, {_ROW_INDEX_BITS}))")
    counts = dict(indexed.dropna(subset=name).groupBy(partition_id).count().collect())
    partition_sizes = (counts.get(i, 0) for i in range(max(counts, default=0)))
    offsets = expr(
        f"array({', '.join(f'{offset}L' for offset in accumulate(partition_sizes, initial=start))})"
    )
    return indexed.withColumn(
        name, get(offsets, partition_id) + col(name) % (1 << _ROW_INDEX_BITS)
    )


def next_id(rows: DataFrame, name: str = "id") -> int:
    """Return the smallest positive integer greater than every existing ID."""
    return max(rows.agg(F.max(name)).first()[0] or 0, 0) + 1
