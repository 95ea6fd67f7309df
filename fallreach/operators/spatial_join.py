"""Intersection and distance joins between two large layers, and the updates built on them.

The layers may use different coordinate systems. Predicates are evaluated in a single CRS, `srid`, with a grid
cell size suited to its units. Geometries in EPSG:4326, EPSG:3857 or a UTM zone are reprojected to it. A geometry
that cannot be reprojected, or has no SRID, raises `CoordinateSystemError` instead of silently matching nothing.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    concat,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    min_by,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType

from fallreach.functions import geometry as G
from fallreach.functions import grid, relations
from fallreach.functions.patches import PATCH_VERTICES
from fallreach.operators.box_join import BoxJoinSide, box_join, keys_with_match
from fallreach.operators.coordinate_systems import (
    SUPPORTED_SRIDS,
    CoordinateSystemError,
    try_reproject,
    infer_srid,
    ensure_crs,
    mismatched_srid,
)
from fallreach.operators.pairing import UdfCall, PairSpec
from fallreach.operators.ranking import top_k
from fallreach.operators.shapes import (
    declared_crs,
    distinct_geometries,
    has_heavy_duplicates,
    split_line_chunks,
    with_distance,
    with_column_once,
)
from fallreach.operators.zone_join import ZoneIndex
from fallreach.session import checkpoint, run_concurrently, run_with_metrics

JOIN_TYPES = ("inner", "left", "semi", "anti")

# A detailed polygon spanning more grid cells than this counts as large: it would be replicated to too many pairs.
_LARGE_POLYGON_CELLS = 8


class JoinSide(BoxJoinSide):
    """A layer prepared for reuse across joins in `srid`, with its geometries in the column `shape`.

    Bounding boxes are expanded by `margin`. SRIDs are validated in the same pass that collects metrics.
    """

    def __init__(
        self,
        layer: DataFrame,
        srid: int,
        cell_size: float | None = None,
        shape: str = "geom",
        margin: float | str = 0.0,
        stored: bool = False,
    ):
        self.srid, self.shape = srid, shape
        rows = try_reproject(layer, srid).withColumnRenamed("geom", shape)
        super().__init__(
            rows, G.bounds(shape, margin), cell_size or grid.cell_size_for(srid), stored
        )

    def _is_vast(self) -> Column:
        is_wide = expr(
            f"{self.shape}.kind <=> {G.POLYGON} AND greatest(_east - _west, _north - _south) > {_LARGE_POLYGON_CELLS}"
        )
        return (
            is_wide
            & (G.vertex_count(self.shape) > PATCH_VERTICES)
            & lit(self.srid in SUPPORTED_SRIDS)
        )

    def _metrics(self) -> dict[str, Column]:
        return {
            "stray": F.min(mismatched_srid(self.srid, self.shape)),
            "vast": count_if(self._is_vast()),
            "rest_levels": bit_or(when(~self._is_vast(), expr("shiftleft(1L, _own)"))),
            "rest_size": F.sum(when(~self._is_vast(), col("_bytes"))),
        }

    def _check(self, stats: dict) -> None:
        if stats["stray"] is not None:
            raise CoordinateSystemError.between(stats["stray"], self.srid)

    def with_prefix(self, prefix: str) -> "JoinSide":
        """Return the same prepared rows with `prefix` added to every column name, for use in a self-join."""
        side = self.derived(
            lambda rows: rows.withColumnsRenamed(
                {name: prefix + name for name in self.columns}
            )
        )
        side.shape = prefix + self.shape
        return side

    def layer(self) -> DataFrame:
        """Return the prepared rows with the geometry column named `geom`."""
        return self.rows.withColumnRenamed(self.shape, "geom")

    def vast_and_rest(self) -> tuple[ZoneIndex | None, "JoinSide"]:
        """Split into an index of the large polygons (None if there are none) and the remaining rows."""
        stats = self.prepare().seen
        if not stats["vast"]:
            return None, self
        large_polygons = self.derived(lambda rows: rows.filter(self._is_vast()))
        return ZoneIndex(large_polygons.layer(), self.srid), self._part(
            ~self._is_vast(), stats["rest_levels"], stats["rest_size"]
        )


def prepare_right_side(
    layer: DataFrame, srid: int = G.WEB_MERCATOR, cell_size: float | None = None
) -> JoinSide:
    """Prepare a layer as a reusable right join side, with its geometry column named `other_geom`."""
    return JoinSide(layer, srid, cell_size, "other_geom")


def _is_cheap_to_rescan(layer: DataFrame, srid: int, stored: bool) -> bool:
    """Return whether a layer is stored and can be rescanned in `srid` without reprojecting it each time."""
    return stored and declared_crs(layer) in (None, srid)


class _DuplicateCheckedSide(JoinSide):
    """A stored join side that collects metrics and checks for heavily duplicated geometries in one pass."""

    def _has_piles(self, rows: DataFrame) -> bool:
        return has_heavy_duplicates(rows.withColumnRenamed(self.shape, "geom"))

    def _measure(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        heavily_duplicated, stats = run_with_metrics(rows, self._has_piles, **metrics)
        return rows, stats | {"piled": heavily_duplicated}


def _prepare_stored_right_side(
    layer: DataFrame, srid: int, cell_size: float | None = None
) -> JoinSide | None:
    """Prepare a stored layer as is, or return None if it has heavy duplicates and should be deduplicated first."""
    if not _is_cheap_to_rescan(layer, srid, True):
        return (
            None
            if has_heavy_duplicates(layer)
            else prepare_right_side(layer, srid, cell_size)
        )
    side = _DuplicateCheckedSide(layer, srid, cell_size, "other_geom", stored=True)
    return None if side.prepare().seen["piled"] else side


def obstacles(
    layer: DataFrame | JoinSide,
    srid: int = G.WEB_MERCATOR,
    cell_size: float | None = None,
    stored: bool = False,
) -> JoinSide:
    """Prepare a layer for joins that only detect or count intersections. Each row has a `copies` count.

    Deduplication shuffles every geometry, so a `stored` layer is first checked for enough duplicates to justify it.
    """
    if isinstance(layer, JoinSide):
        return layer
    if stored and (
        side := _prepare_stored_right_side(
            layer.selectExpr("geom", "1L AS copies"), srid, cell_size
        )
    ):
        return side
    return prepare_right_side(distinct_geometries(layer), srid, cell_size)


def prepare_line_chunks(lines: DataFrame) -> BoxJoinSide:
    """Prepare lines for minimum-distance joins in EPSG:3857; see `split_line_chunks`."""
    return BoxJoinSide(
        split_line_chunks(ensure_crs(lines, G.WEB_MERCATOR)).withColumnRenamed(
            "geom", "other_geom"
        ),
        "box",
    )


def _prepare_left_side(layer: DataFrame, right: JoinSide, stored: bool) -> JoinSide:
    return JoinSide(
        layer,
        right.srid,
        right.cell_size,
        stored=_is_cheap_to_rescan(layer, right.srid, stored),
    )


def _join_intersecting(
    left: JoinSide, right: JoinSide, step: PairSpec | None = None
) -> DataFrame:
    """Return intersecting pairs, filtered and projected by `step` if given. Its predicates are evaluated first."""
    intersects = UdfCall(relations.meets, [left.shape, right.shape])
    if step is None:
        return box_join(left, right).filter(intersects.column())
    return box_join(left, right, step._replace(tests=[*step.tests, intersects]))


def intersecting_pairs(
    left: DataFrame, right: JoinSide, stored: bool = False
) -> DataFrame:
    """Return one row per intersecting pair from `left`, which may already be `stored`, and the prepared `right`."""
    return _join_intersecting(_prepare_left_side(left, right, stored), right)


def _intersects_call(right: JoinSide) -> UdfCall:
    return UdfCall(relations.meets, ["geom", right.shape])


def stored_intersecting_attributes(layer: DataFrame, right: JoinSide) -> DataFrame:
    """Return `intersecting_pairs` for a stored layer, omitting geometries to avoid copying them to every pair."""
    left = _prepare_left_side(layer, right, stored=True)
    columns = [
        name for side in (left, right) for name in side.columns if name != side.shape
    ]
    return box_join(left, right, PairSpec(columns, [_intersects_call(right)]))


def _join_splitting_large_polygons(
    left: JoinSide,
    right: JoinSide,
    default_join: Callable[[JoinSide, JoinSide], DataFrame],
) -> list[DataFrame]:
    """Join in up to three parts: large polygons are split into patches, and the remaining rows use `default_join`."""
    run_concurrently(left.spark, left.prepare, right.prepare)
    (left_index, left_rest), (right_index, right_rest) = (
        left.vast_and_rest(),
        right.vast_and_rest(),
    )
    indexed = ((left_index, right), (right_index, left_rest))
    index_joins = (
        partial(index.join, side.layer(), stored=True)
        for index, side in indexed
        if index
    )
    return run_concurrently(
        left.spark, partial(default_join, left_rest, right_rest), *index_joins
    )


@arrow_udf(BooleanType())
def _is_less(first: pa.Array, second: pa.Array) -> pa.Array:
    return pc.less(first, second).fill_null(False)


def intersecting_attributes(
    left: JoinSide, right: JoinSide, rising: tuple[str, str] | None = None
) -> DataFrame:
    """Return intersecting pairs without geometries, so a zone's boundary is not copied to every building in it.

    If `rising` names two integer columns, only pairs where the first is less than the second are tested and returned.
    """
    columns = [
        name for side in (left, right) for name in side.columns if name != side.shape
    ]
    pair_spec = PairSpec(columns, [UdfCall(_is_less, rising)] if rising else [])
    parts = _join_splitting_large_polygons(
        left, right, partial(_join_intersecting, step=pair_spec)
    )
    pairs = reduce(DataFrame.union, (part.select(columns) for part in parts))
    # Spark pushes this filter down into the broadcast and large-polygon joins, ahead of their predicates.
    return pairs.filter(col(rising[0]) < col(rising[1])) if rising else pairs


def intersecting_keys(layer: DataFrame, right: JoinSide, key: str) -> DataFrame:
    """Return each distinct `key` of a stored layer that intersects `right`. Dense cells stop at the first match."""
    semi_join = partial(keys_with_match, key=key, test=_intersects_call(right))
    matched, *extra_parts = _join_splitting_large_polygons(
        _prepare_left_side(layer.select(key, "geom"), right, stored=True),
        right,
        semi_join,
    )
    return (
        reduce(
            DataFrame.union, (part.select(key) for part in extra_parts), matched
        ).distinct()
        if extra_parts
        else matched
    )


def keys_with_min_intersections(
    layer: DataFrame, right: JoinSide, key: str, min_count: int
) -> DataFrame:
    """Return each unique `key` of a stored layer intersecting at least `min_count` `obstacles`, counting duplicates."""
    left = _prepare_left_side(layer.select(key, "geom"), right, stored=True)
    return keys_with_match(
        left, right, key, _intersects_call(right), min_count, "copies"
    )


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    key: str = "id",
    cell_size: float | None = None,
    srid: int | None = None,
) -> DataFrame:
    """Join two layers on geometry intersection in `srid`, which defaults to the left layer's CRS.

    Column names other than `geom` must differ. An `inner` join returns both geometries in `srid`, the
    right one as `other_geom`. Other join types require a unique `key` in the left layer, read that layer
    more than once and leave its geometries unchanged.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    srid = srid or infer_srid(left)
    if how in ("semi", "anti"):
        return left.join(
            intersecting_keys(left, obstacles(right, srid, cell_size), key), key, how
        )
    right_side = prepare_right_side(right, srid, cell_size)
    if how == "inner":
        return intersecting_pairs(left, right_side)
    # Spark can split a skewed key in an inner join, but not in an outer join.
    matches = checkpoint(
        intersecting_attributes(
            _prepare_left_side(left.select(key, "geom"), right_side, stored=False),
            right_side,
        )
    )
    unmatched = left.join(matches.select(key).distinct(), key, "anti")
    return left.join(matches, key).unionByName(unmatched, allowMissingColumns=True)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float | str = "height",
    cell_size: float | None = None,
    srid: int | None = None,
) -> DataFrame:
    """Join geometries that are at most `radius` apart, adding `other_geom` and `distance`.

    `radius` is a number or a column of `left`; a null, negative or non-finite radius matches nothing. Geometries
    and distances are returned in `srid`. It defaults to the left layer's CRS, with EPSG:3857 replacing EPSG:4326
    because a radius is rarely meant in degrees.
    """
    if srid is None and (srid := infer_srid(left)) == G.LON_LAT:
        srid = G.WEB_MERCATOR
    valid_left = left.filter(f"{radius} >= 0 AND {radius} < double('inf')")
    pairs = box_join(
        JoinSide(valid_left, srid, cell_size, margin=radius),
        prepare_right_side(right, srid, cell_size),
    )
    return with_distance(pairs, "geom", "other_geom").filter(f"distance <= {radius}")


def overlapping_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join EPSG:3857 polygons whose areas overlap, adding `other_geom`, `other_area` and `common_area`.

    Both layers must have an `area` column; `common_area` is capped at the smaller of the two.
    """
    right_side = prepare_right_side(
        right.filter("area > 0").withColumnRenamed("area", "other_area")
    )
    pairs = box_join(
        _prepare_left_side(left.filter("area > 0"), right_side, stored=False),
        right_side,
    )
    overlap_area = least(
        relations.common_area("geom", "other_geom"), "area", "other_area"
    )
    return with_column_once(pairs, "common_area", overlap_area).filter(
        "common_area > 0"
    )


def _ensure_one_row_per_key(
    values: DataFrame, keys: list[str], prefer: Sequence[Column | str]
) -> DataFrame:
    if prefer:
        return top_k(values, keys, prefer, 1, "_rank")
    duplicate_key_error = raise_error(
        concat(lit("several rows give values for the key "), to_json(struct(*keys)))
    )
    return top_k(values, keys, keys, 2, "_rank").filter(
        when(col("_rank") == 1, True).otherwise(duplicate_key_error)
    )


def update_from(
    target: DataFrame,
    values: DataFrame,
    key: str | Sequence[str],
    reset: bool = False,
    prefer: Sequence[Column | str] = (),
) -> DataFrame:
    """Update `target` by `key` with the non-key columns of `values`, including nulls. Rows are never duplicated.

    Unmatched rows, including all with a null key, keep their existing values, or get nulls if `reset` is set.
    For duplicate keys in `values`, the first row ordered by `prefer` is used; without `prefer` the job fails.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value_columns = [name for name in values.columns if name not in keys]
    updates = reduce(DataFrame.where, map(isnotnull, keys), values)
    joined = target.join(
        _ensure_one_row_per_key(updates, keys, prefer).select(
            *keys, struct(*value_columns).alias("_new")
        ),
        keys,
        "left",
    )

    def merge_column(name: str):
        new_value = col("_new")[name]
        keep_existing = name in target.columns and not reset
        return (
            when(expr("_new IS NULL"), col(name)).otherwise(new_value)
            if keep_existing
            else new_value
        )

    return joined.withColumns(
        {name: merge_column(name) for name in value_columns}
    ).drop("_new")


def flag_overlap(
    layer: DataFrame,
    other: DataFrame | JoinSide,
    flag: str = "osm",
    key: str = "id",
    srid: int = G.WEB_MERCATOR,
) -> DataFrame:
    """Add a boolean `flag` column marking rows that intersect `other` (a layer or prepared `obstacles`) in `srid`.

    `layer` is read more than once, so it should be a scan or a checkpoint. Its geometries are unchanged.
    """
    matched_keys = intersecting_keys(layer, obstacles(other, srid), key)
    return (
        layer.drop(flag)
        .join(matched_keys.withColumn(flag, lit(True)), key, "left")
        .fillna({flag: False})
    )


def transfer_attribute(
    target: DataFrame,
    source: DataFrame,
    column: str = "height",
    key: str = "id",
    srid: int = G.WEB_MERCATOR,
    stored: bool = False,
) -> DataFrame:
    """Overwrite `column` with the value from the intersecting source feature that has the lowest `key`.

    Null source values are copied too. Intersection is tested in `srid`; unmatched rows keep their value.
    `target` and a `stored` source are read more than once, so each should be a scan or a checkpoint; see `obstacles`.
    """
    source_side = (
        _prepare_stored_right_side(
            source.select("geom", col(key).alias("donor"), column), srid
        )
        if stored
        else None
    )
    if source_side is None:
        aggregates = F.min(key).alias("donor"), min_by(column, key).alias(column)
        source_side = prepare_right_side(
            distinct_geometries(source, *aggregates).drop("copies"), srid
        )
    pairs = stored_intersecting_attributes(target.select(key, "geom"), source_side)
    return update_from(
        target, pairs.groupBy(key).agg(min_by(column, "donor").alias(column)), key
    )
