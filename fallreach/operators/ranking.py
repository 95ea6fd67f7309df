"""Rankings and running totals that do not require a group to fit in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from fallreach.operators.skew import crowded_keys, with_group_totals
from fallreach.session import checkpoint


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep each group's first `k` rows, numbered from 1 in `rank_col`.

    Spark also applies a literal rank limit before the shuffle, so even a very large group shuffles
    at most `k` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_exprs: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key, ordered by the SQL expressions in `version_exprs`; nulls sort lowest."""
    return top_k(
        df, keys, [F.expr(expr).desc() for expr in version_exprs], 1, "_rank"
    ).drop("_rank")


class _ScanColumns(NamedTuple):
    """Output column names of an ordered scan. Output column NAME is computed from input column _NAME."""

    running: list[str]
    previous: list[str]
    following: list[str]

    def within_ranges(
        self, partitioned: DataFrame, order: Sequence[Column | str]
    ) -> DataFrame:
        """Apply the window functions within each range partition, flagging each group's `_first` and `_last` row."""
        window = Window.partitionBy("_range", "_group").orderBy(*order)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return partitioned.select(
            "*",
            *(
                F.sum(f"_{name}").over(cumulative_window).alias(name)
                for name in self.running
            ),
            *(lag(f"_{name}").over(window).alias(name) for name in self.previous),
            *(lead(f"_{name}").over(window).alias(name) for name in self.following),
            lag("_range").over(window).isNull().alias("_first"),
            lead("_range").over(window).isNull().alias("_last"),
        )

    def carries(self, local_results: DataFrame) -> DataFrame:
        """Compute each partition's `_carry` (sum offsets, lag and lead values) for groups that span partitions."""
        boundaries = (
            local_results.filter("_first OR _last")
            .groupBy("_range", "_group")
            .agg(
                *(
                    F.expr(f"max(if(_last, {name}, null)) AS {name}")
                    for name in self.running
                ),
                *(
                    F.expr(f"max(if(_last, _{name}, null)) AS {name}")
                    for name in self.previous
                ),
                *(
                    F.expr(f"max(if(_first, _{name}, null)) AS {name}")
                    for name in self.following
                ),
            )
        )
        window = Window.partitionBy("_group").orderBy("_range")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        carry = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in self.running),
            *(lag(name).over(window).alias(name) for name in self.previous),
            *(lead(name).over(window).alias(name) for name in self.following),
        )
        spans_ranges = count("*").over(Window.partitionBy("_group")) > 1
        return boundaries.select(
            "_range", "_group", carry.alias("_carry"), spans_ranges.alias("_spans")
        ).filter("_spans")

    def corrected(self, with_carry: DataFrame) -> DataFrame:
        return with_carry.withColumns(
            {
                name: F.expr(f"{name} + coalesce(_carry.{name}, 0)")
                for name in self.running
            }
            | {
                name: F.expr(f"if(_first, _carry.{name}, {name})")
                for name in self.previous
            }
            | {
                name: F.expr(f"if(_last, _carry.{name}, {name})")
                for name in self.following
            }
        )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    running: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
    following: dict[str, Column] | None = None,
) -> DataFrame:
    """Apply window functions to groups of any size, or to the whole table if `keys` is empty.

    Adds the `running` sums of non-null values up to and including each row, and the values of the
    `previous` (lag) and `following` (lead) row. `order` must have no ties within a group.

    Rows are split into range partitions of roughly equal size, and the windows run within each.
    Only a partition's first and last group can cross its boundaries, so the carry-over state
    is at most two rows per partition and is broadcast.
    """
    specs = [running or {}, previous or {}, following or {}]
    scan = _ScanColumns(*map(list, specs))
    values = {name: value for spec in specs for name, value in spec.items()}
    partitioned = checkpoint(
        df.withColumns({f"_{name}": value for name, value in values.items()})
        .repartitionByRange(*keys, *order)
        .withColumns({"_range": spark_partition_id(), "_group": struct(lit(0), *keys)})
    )
    local_results = checkpoint(scan.within_ranges(partitioned, order))
    with_carry = local_results.join(
        broadcast(scan.carries(local_results)), ["_range", "_group"], "left"
    )
    return scan.corrected(with_carry).select(*df.columns, *values)


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, frequency_col: str
) -> DataFrame:
    """Return each group's `count` and exact `median`, weighting each row by `frequency_col`.

    Spark's built-in percentile holds a group's distinct values in memory, so it is used only if no
    group has high cardinality. Otherwise the middle values are located by cumulative count.
    """
    counts = checkpoint(
        df.groupBy(*keys, value_col).agg(F.sum(frequency_col).alias("_copies"))
    )
    if not crowded_keys(counts, keys):
        median = F.expr(f"percentile({value_col}, 0.5, _copies) AS median")
        return counts.groupBy(*keys).agg(F.expr("sum(_copies) AS count"), median)
    with_totals = with_group_totals(counts, keys, F.expr("sum(_copies) AS count"))
    median_rows = scan_in_order(
        with_totals, keys, [value_col], running={"_upto": col("_copies")}
    ).filter("2 * _upto >= count AND 2 * (_upto - _copies) <= count")
    return median_rows.groupBy(*keys, "count").agg(avg(value_col).alias("median"))
