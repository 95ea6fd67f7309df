"""Join two large tables and evaluate predicates and measures in the same task.

A join followed by an Arrow UDF copies and serialises both geometries for every pair. Here Spark shuffles and
sorts the two tables together, and each task matches the bounding boxes for its join keys. Each geometry is
converted to Arrow once, regardless of its number of matches, and only the requested columns are returned.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, lit, struct, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fallreach.functions.batches import (
    numbers,
    mark_run_starts,
    rechunk_by_size,
    value_counts,
)
from fallreach.functions.relations import iter_overlapping_boxes
from fallreach.operators.shapes import with_struct_fields

_ARROW_SAFE_TYPES = (NumericType, BooleanType, BinaryType, DateType, TimestampType)


class UdfCall(NamedTuple):
    """An Arrow UDF and the names of its input columns."""

    udf: Callable[..., Column]
    inputs: Sequence[str]

    def column(self) -> Column:
        return self.udf(*self.inputs)


class PairSpec(NamedTuple):
    """Join output specification: columns to `keep`, predicates to filter on (`tests`) and `measures` to compute."""

    keep: Sequence[str]
    tests: Sequence[UdfCall] = ()
    measures: Mapping[str, UdfCall] = {}

    def applied(self, pairs: DataFrame) -> DataFrame:
        """Apply the predicates, measures and column selection to already joined pairs."""
        for predicate in self.tests:
            pairs = pairs.filter(predicate.column())
        if self.measures:
            pairs = with_struct_fields(
                pairs,
                struct(
                    *(call.column().alias(name) for name, call in self.measures.items())
                ),
            )
        return pairs.select(*self.keep, *self.measures)


def _is_arrow_safe(data_type: DataType) -> bool:
    """Return whether values of this type round-trip through Arrow unchanged."""
    if isinstance(data_type, StructType):
        return len(set(data_type.names)) == len(data_type) and all(
            _is_arrow_safe(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _is_arrow_safe(data_type.elementType)
    return isinstance(data_type, _ARROW_SAFE_TYPES) or data_type == StringType()


def _placeholder_value(data_type: DataType) -> Column:
    """Return a typed placeholder. Arrays are empty because Spark converts consecutive null arrays in quadratic time."""
    if isinstance(data_type, StructType):
        return struct(
            *(
                _placeholder_value(field.dataType).alias(field.name)
                for field in data_type
            )
        )
    return (array() if isinstance(data_type, ArrayType) else lit(None)).cast(data_type)


def _union_sides(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    columns_by_side: Sequence[list[str]],
) -> tuple[DataFrame, dict]:
    """Return the union of both sides' selected columns, and a mapping from each name to its `_side` and union column.

    The sides share union columns of the same type, since a placeholder costs Arrow about as much as a real value.
    """
    aligned_dfs = []
    column_map = {}
    type_ids = {}
    placeholders = {}
    for side, (df, columns) in enumerate(zip(sides, columns_by_side)):
        type_counts = Counter()
        for name, field in zip(columns, df.select(columns).schema.toNullable()):
            type_id = type_ids.setdefault(field.dataType.simpleString(), len(type_ids))
            type_counts[type_id] += 1
            union_col = f"_{type_id}_{type_counts[type_id]}"
            column_map[name], placeholders[union_col] = (
                side,
                union_col,
            ), _placeholder_value(field.dataType)
    for side, (df, columns) in enumerate(zip(sides, columns_by_side)):
        projection = (
            placeholders
            | {column_map[name][1]: col(name) for name in columns}
            | {"_side": lit(side)}
        )
        aligned_dfs.append(
            df.select(
                *keys,
                *(value.alias(union_col) for union_col, value in projection.items()),
            )
        )
    return aligned_dfs[0].union(aligned_dfs[1]), column_map


def _extract_boxes(
    batch: pa.RecordBatch, side_mask: np.ndarray, columns: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values of one side's non-null boxes. As in Spark, NaN sorts above every number."""
    indices = np.flatnonzero(
        np.all([side_mask, *(numbers(batch[name].is_valid()) for name in columns)], 0)
    )
    boxes = np.array([numbers(batch[name])[indices] for name in columns], float)
    return indices, np.where(np.isnan(boxes), np.inf, boxes)


def _pair_batches(
    keys: Sequence[str],
    places: dict[str, tuple[int, str]],
    boxes: Sequence[Sequence[str]],
    keep: Sequence[str],
    tests: list[tuple],
    measures: dict[str, tuple],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Join rows sorted by key, right side first. Only the last key's right rows are buffered between batches."""

    def take_columns(
        rows: pa.RecordBatch, pairs: np.ndarray, names: Sequence[str]
    ) -> list[pa.Array]:
        return [
            rows[column].take(pairs[side]) for side, column in map(places.get, names)
        ]

    buffered = []
    for batch in filter(len, batches):
        rows = pa.RecordBatch.from_struct_array(
            pa.concat_arrays([part.to_struct_array() for part in (*buffered, batch)])
        )
        side, group = numbers(rows["_side"]), np.cumsum(
            np.any([mark_run_starts(numbers(rows[key])) for key in keys], 0)
        )
        buffered = [rows.filter((side == 1) & (group == group[-1]))]
        (left_idx, left_boxes), (right_idx, right_boxes) = (
            _extract_boxes(rows, side == n, [places[name][1] for name in boxes[n]])
            for n in (0, 1)
        )
        candidates = (
            np.array([left_idx[i], right_idx[j]])
            for i, j in iter_overlapping_boxes(
                group[left_idx], left_boxes, group[right_idx], right_boxes
            )
        )
        for pairs in rechunk_by_size(candidates, sum(map(value_counts, rows.columns))):
            for predicate, inputs in tests:
                pairs = (
                    pairs[:, numbers(predicate(*take_columns(rows, pairs, inputs)))]
                    if pairs.size
                    else pairs
                )
            if pairs.size:
                measure_values = [
                    measure(*take_columns(rows, pairs, inputs))
                    for measure, inputs in measures.values()
                ]
                yield pa.record_batch(
                    [*take_columns(rows, pairs, keep), *measure_values],
                    [*keep, *measures],
                )


def pairs_in_tasks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    boxes: Sequence[Sequence[str]],
    step: PairSpec,
) -> DataFrame:
    """Apply `step` to the row pairs with equal join `keys` and intersecting or touching bounding boxes.

    Keys must be non-null integers. `boxes` names the xmin, ymin, xmax and ymax columns of each side.
    The right rows for each key must fit in memory, so skewed keys should be salted. The left side has no such limit.
    """
    required_cols = [
        *step.keep,
        *(
            name
            for call in (*step.tests, *step.measures.values())
            for name in call.inputs
        ),
    ]
    columns_by_side = [
        list(
            dict.fromkeys(
                [
                    *box,
                    *(
                        name
                        for name in required_cols
                        if (name in right.columns) == side
                    ),
                ]
            )
        )
        for side, box in enumerate(boxes)
    ]
    unioned, column_map = _union_sides((left, right), keys, columns_by_side)
    if not _is_arrow_safe(unioned.schema):
        a, b = ([col(name) for name in box] for box in boxes)
        boxes_intersect = (
            (a[0] <= b[2]) & (b[0] <= a[2]) & (a[1] <= b[3]) & (b[1] <= a[3])
        )
        return step.applied(
            left.join(right.hint("merge"), list(keys)).filter(boxes_intersect)
        )
    predicates = [(call.udf.func, call.inputs) for call in step.tests]
    measures = {
        name: (call.udf.func, call.inputs) for name, call in step.measures.items()
    }
    fields = [(left, right)[column_map[name][0]].schema[name] for name in step.keep]
    fields += [
        StructField(name, call.udf.returnType) for name, call in step.measures.items()
    ]
    join_batches = partial(
        _pair_batches, keys, column_map, boxes, step.keep, predicates, measures
    )
    sorted_df = unioned.repartition(*keys).sortWithinPartitions(
        xxhash64(*keys), *keys, desc("_side")
    )
    return sorted_df.mapInArrow(
        lambda batches: join_batches(batches), StructType(fields).toNullable()
    )
