"""Interleave sources to target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks, and each slot of a
`pfair.Schedule` is assigned one block. After any number of slots, each source is less than one block
from its target share, so training can stop at any point.

Slots are split into windows that are scheduled in parallel, with the same result as a sequential pass.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fallreach.llm.columns import doc_id, to_keyed_rows, row_key, whole_text
from fallreach.llm.pfair import SLOTS_PER_BATCH, Schedule
from fallreach.operators.ranking import scan_in_order
from fallreach.session import (
    ROWS_PER_KEY_SETTING,
    checkpoint,
    get_tuning_setting,
    get_shuffle_partitions,
)

# Cap the number of sources, because the weights list every source and are sent to every task.
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float]

_SLOT_ROW = pa.struct(
    {"name": pa.string(), "weight": pa.float64()}
    | dict.fromkeys(["number", "epoch", "release", "deadline", "slot"], pa.int64())
)


def to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights to the smallest integers with the same ratios, sorted by source name."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is not None, name),
    )
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total = sum(exact_weights)
    common_denominator = math.lcm(
        *((weight / total).denominator for weight in exact_weights)
    )
    return {
        name: int(weight / total * common_denominator)
        for name, weight in zip(names, exact_weights)
    }


def pfair_cycle(shares: list[int]) -> list[tuple[int, int]]:
    """Return (source, block index) for each slot of one cycle. Ties go to the lower source index."""
    return [
        (source, block) for source, block, *_ in Schedule(shares).play(0, sum(shares))
    ]


def compute_tempered_weights(
    sizes: Mapping[str | None, int], budget: float, exponent: float = 0.5
) -> dict[str | None, int]:
    """Allocate `budget` blocks to sources in proportion to size ** exponent, capped at each source's size.

    Any allocation a small source cannot fill is redistributed to larger ones. Each source gets at least one block.
    """
    if not 0 <= exponent <= 1:
        raise ValueError("exponent must lie between 0 and 1")
    remaining_mass = math.fsum(size**exponent for size in sizes.values())
    weights = {}
    for name in sorted(sizes, key=lambda name: (sizes[name], name is not None, name)):
        mass = sizes[name] ** exponent
        weights[name] = min(max(round(budget * mass / remaining_mass), 1), sizes[name])
        budget = budget - weights[name]
        remaining_mass = remaining_mass - mass
    return weights


class SourceBlocks:
    """Documents grouped by their `source` column and split into blocks of `block_size`.

    Sizes are in code points unless `size` provides another measure, such as a token count. Null or
    empty text, and any size below 1, counts as 1. A long document spans as many blocks as it
    needs. A null source is treated as a separate source named None. All rows are included, even
    duplicates and rows with a null id. The result depends on `seed` but not on the partitioning,
    and a source does not need to fit in a single task.
    """

    def __init__(
        self,
        documents: DataFrame,
        block_size: int = 8192,
        size: Column | None = None,
        seed: int = 0,
    ):
        if block_size < 1:
            raise ValueError("block_size must be positive")
        size = greatest(
            (length(whole_text()) if size is None else size).cast("long"), lit(1)
        )
        source = col("source").cast("string")
        row_id = monotonically_increasing_id()
        sizes_df = checkpoint(
            documents.select(
                doc_id(), row_key(), source, size.alias("size"), row_id.alias("copy")
            )
        )
        sort_keys = [xxhash64(lit(seed), "row_key"), "row_key", "size", "copy"]
        self._laid_out = scan_in_order(
            sizes_df, ["source"], sort_keys, running={"end": col("size")}
        )
        self._measured = sizes_df
        self._block_size = block_size

    @cached_property
    def counts(self) -> dict[str | None, int]:
        """Number of blocks per source. A source's last block may be partial."""
        totals = (
            self._measured.groupBy("source")
            .sum("size")
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"group the sources into at most {MAX_SOURCES} before mixing them"
            )
        return {source: -(-total // self._block_size) for source, total in totals}

    def _pieces(self) -> DataFrame:
        """Explode each document into one row per `block` it spans."""
        block_size = self._block_size
        blocks = expr(
            f"explode(sequence((end - size) DIV {block_size}, (end - 1) DIV {block_size})) AS block"
        )
        piece_start = expr(f"greatest(end - size, block * {block_size})")
        return self._laid_out.select("*", blocks).withColumns(
            {
                "start": piece_start - expr("end - size"),
                "length": expr(f"least(end, (block + 1) * {block_size})") - piece_start,
                "offset": piece_start % block_size,
            }
        )

    def _slots(
        self, schedule: Schedule, names: list[str | None], num_slots: int, epochs: int
    ) -> DataFrame:
        """Return one row per filled slot, with its source `name` and block `number`."""
        spark = self._measured.sparkSession
        block_counts = [self.counts[name] for name in names]
        num_windows = (
            min(
                -(-num_slots // get_tuning_setting(spark, ROWS_PER_KEY_SETTING)),
                get_shuffle_partitions(spark),
            )
            if names
            else 0
        )

        def iter_filled_slots(window: int) -> Iterator[tuple]:
            for source, subtask, *times in schedule.play(
                num_slots * window // num_windows,
                num_slots * (window + 1) // num_windows,
            ):
                epoch, block = divmod(subtask, block_counts[source])
                if epoch < epochs:
                    yield names[source], schedule.weight(
                        source, subtask
                    ), block, epoch, *times

        def schedule_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for window in batch["id"].to_pylist()
                for row in iter_filled_slots(window)
            )
            while batch_rows := list(islice(rows, SLOTS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _SLOT_ROW))

        windows_df = spark.range(0, num_windows, numPartitions=max(num_windows, 1))
        return windows_df.mapInArrow(
            schedule_partition, from_arrow_schema(pa.schema(_SLOT_ROW))
        )

    def _placed(
        self,
        schedule: Schedule,
        names: list[str | None],
        num_slots: int,
        epochs: int = 1,
    ) -> DataFrame:
        # Force a sort-merge join: Spark estimates the slots' size from the few window rows and would broadcast them.
        slots_df = self._slots(schedule, names, num_slots, epochs).hint("merge")
        scheduled_df = self._pieces().join(
            slots_df, expr("source <=> name AND block = number"), "left"
        )
        piece_columns = [
            "doc_id",
            "row_key",
            "source",
            "start",
            "length",
            "block",
            "offset",
        ]
        return scheduled_df.select(
            *piece_columns, "epoch", "release", "deadline", "slot", "weight"
        )

    def interleave(
        self, weights: Weights, num_slots: int | None = None, epochs: int = 1
    ) -> DataFrame:
        """Assign blocks to slots so that each source's share of the slots follows `weights`.

        The mix has `num_slots` slots, or by default runs until a source is exhausted. Each source is read
        up to `epochs` times; if it is exhausted before `num_slots` is reached, its remaining slots stay
        empty. Weights for sources with no documents are ignored.

        Returns one row per piece of a document in a block: `doc_id`, `row_key`, `source`; `start` and
        `length` within the document; `block` and the `offset` within it; `epoch`, `release`, `deadline`, `slot`
        and `weight`, the source's share of the slots when the block is released. Sort by slot and offset to get
        the mix order. A piece that is never scheduled, or whose source has no weight, appears once with
        the last five columns null. Empty input returns no rows.
        """
        if epochs < 1:
            raise ValueError("epochs must be positive")
        shares = to_integer_shares(
            {name: weight for name, weight in weights.items() if name in self.counts}
        )
        schedule = Schedule(list(shares.values()))
        if num_slots is None:
            num_slots = schedule.first_shortage(
                [self.counts[name] * epochs for name in shares]
            )
        return self._placed(schedule, list(shares), num_slots, epochs)

    def interleave_all(self, weights: Weights) -> DataFrame:
        """Like `interleave`, but schedule every block of every weighted source exactly once.

        When a source is exhausted, its share is redistributed to the others in proportion to their weights.
        The mix follows `weights` up to that point and ends with the sources that have the most blocks for
        their weight. The `weight` column reflects this, increasing each time another source is exhausted.
        """
        shares = to_integer_shares(
            {name: weight for name, weight in weights.items() if name in self.counts}
        )
        block_counts = [self.counts[name] for name in shares]
        return self._placed(
            Schedule(list(shares.values()), block_counts),
            list(shares),
            sum(block_counts),
        )


def tempered_mix(
    documents: DataFrame, budget: float | None = None, exponent: float = 0.5
) -> DataFrame:
    """Interleave a whole corpus, weighting each source by size ** exponent until it is exhausted.

    If `budget` is set, only that fraction of the blocks is mixed, as allocated by `compute_tempered_weights`.
    """
    if not 0 <= exponent <= 1:
        raise ValueError("exponent must lie between 0 and 1")
    blocks = SourceBlocks(documents)
    if budget is None:
        return blocks.interleave_all(
            {name: round(count**exponent, 6) for name, count in blocks.counts.items()}
        )
    weights = compute_tempered_weights(
        blocks.counts, budget * sum(blocks.counts.values()), exponent
    )
    return blocks.interleave(weights, sum(weights.values()))


def order_by_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Return the full rows of the documents that start in `mix`, in mix order. `mix` must be built from `documents`.

    Each row appears once, at its first start position. Rows with the same id, text and source are kept or
    dropped together. Documents are not split, so a source never lags its blocks in the mix, but may lead them
    by the remainder of its latest document. Use the pieces in `mix` directly if that deviation is too large.
    """
    first_positions_df = (
        mix.where("start = 0 AND slot IS NOT NULL")
        .groupBy(struct("row_key", "source").alias("key"))
        .agg(F.min(struct("slot", "offset")).alias("place"))
    )
    keyed_df = to_keyed_rows(documents).selectExpr(
        "struct(row_key, string(row.source) AS source) AS key", "row"
    )
    return (
        keyed_df.join(checkpoint(first_positions_df).hint("merge"), "key")
        .orderBy("place.slot", "place.offset")
        .select("row.*")
    )
