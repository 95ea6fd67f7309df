"""Join points and geometries to zones, which may be country-sized and have very long boundaries.

Zones are split once into patches of a few vertices each, which match the zone exactly within their cell
and a margin around it. A feature then looks up only the cell of its south-west corner, so it is not
replicated to every cell it covers. This also limits skew: even a zone containing a third of all features
has one join key per cell. Features too large for the margin use a coarser tier of patches, built lazily.
"""

import threading
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    struct,
    when,
)

from fallreach.functions import geometry as G
from fallreach.functions import grid, relations
from fallreach.functions.patches import split_into_patches
from fallreach.operators.coordinate_systems import (
    CoordinateSystemError,
    mismatched_srid,
)
from fallreach.operators.pairing import UdfCall, PairSpec, pairs_in_tasks
from fallreach.operators.shapes import reproject, with_column_once
from fallreach.operators.skew import (
    checkpoint_with_size,
    fits_broadcast,
    join_crowded,
    join_salted,
)
from fallreach.session import checkpoint, checkpoint_observed, observed

# A tier is identified by a bit shift, like a grid level: its cell size and margin are 2**tier times tier 0's.
_MAX_TIER = 45

_JOIN_KEYS = ["_tier", "_cell"]
_KEY_BYTES = 40

_BOX, _ZONE_BOX = (
    [f"{name}.{field}" for field in G.BOX_FIELDS] for name in ("_box", "_zone_box")
)


class _Patches(NamedTuple):
    rows: DataFrame
    shifts: list[int]
    size: int
    envelope: Column
    coarse_count: int


class ZoneIndex:
    """A reusable spatial index over a polygon layer, for joins in the coordinate system `srid`.

    Results contain the feature columns and all zone columns except `geom`, so pass only the zone
    columns that are needed. Zones are reprojected to `srid`; features in another CRS are rejected.
    """

    def __init__(self, zones: DataFrame, srid: int = G.WEB_MERCATOR):
        self._zones = reproject(zones, srid)
        self._srid = srid
        self._columns = [name for name in zones.columns if name != "geom"]
        self._cell_size = 2 * grid.cell_size_for(srid)
        self._margin = 0.75 * self._cell_size
        self._tiers, self._cutting = {}, threading.Lock()

    def prepare(self) -> None:
        """Build the base tier of patches eagerly rather than on first use."""
        self._cuts([0])

    def _cut_zones(self, tier: int) -> DataFrame:
        patches = split_into_patches(
            "geom", self._cell_size * 2**tier, self._margin * 2**tier
        )
        return (
            self._zones.withColumn("_zone_box", G.bounds())
            .withColumn("_cut", explode_outer(patches))
            .filter("_cut IS NOT NULL")
            .selectExpr(
                *self._columns,
                "_zone_box",
                "_cut.patch AS zone_geom",
                f"{tier} AS _tier",
                "int(_cut.shift) AS _level",
                f"{grid.cell_key('_cut.shift', '_cut.i', '_cut.j')} AS _cell",
            )
        )

    def _cuts(self, tiers: list[int]) -> list[_Patches]:
        """Return the patches for each of `tiers`, building any uncached tiers together."""
        with self._cutting:
            if missing := [tier for tier in tiers if tier not in self._tiers]:
                metrics = G.envelope("_zone_box")
                for tier in missing:
                    metrics[f"levels_{tier}"] = grid.level_bitmask(
                        f"if(_tier = {tier}, _level, null)"
                    )
                    metrics[f"size_{tier}"] = expr(
                        f"coalesce(sum(if(_tier = {tier}, _bytes, 0)), 0)"
                    )
                    metrics[f"coarse_{tier}"] = expr(
                        f"count_if(_tier = {tier} AND _level > 0)"
                    )
                rows, stats = checkpoint_with_size(
                    reduce(DataFrame.union, map(self._cut_zones, missing)), **metrics
                )
                envelope = struct(
                    *(lit(stats[side]).alias(side) for side in G.BOX_FIELDS)
                )
                for tier in missing:
                    shifts = grid.decode_level_bitmask(stats[f"levels_{tier}"])
                    size, coarse_count = stats[f"size_{tier}"], stats[f"coarse_{tier}"]
                    self._tiers[tier] = _Patches(
                        rows.filter(f"_tier = {tier}"),
                        shifts,
                        size,
                        envelope,
                        coarse_count,
                    )
            return [self._tiers[tier] for tier in tiers]

    def _cell(self, shift: int | str) -> Column:
        """Return the cell key for the south-west corner of `_box`, at level `shift` of its `_tier`."""
        column, row = (
            f"shiftright({grid.cell_index(corner, self._cell_size)}, _tier + {shift})"
            for corner in ("_box.xmin", "_box.ymin")
        )
        return expr(grid.cell_key(shift, column, row))

    def _look_up(
        self,
        rows: DataFrame,
        tiers: list[int],
        step: PairSpec,
        box: Sequence[str] = _BOX,
    ) -> DataFrame:
        """Join rows that have a `_box` and a `_tier` to the nearby patches of that tier, and apply `step`.

        `box` may name columns equal to the fields of `_box`, which avoids shuffling `_box` itself.
        """
        spark = rows.sparkSession
        patch_sets = self._cuts(tiers)
        shifts = coalesce(
            *(
                when(col("_tier") == tier, lit(patches.shifts))
                for tier, patches in zip(tiers, patch_sets)
            )
        )
        keyed = rows.withColumn("_shift", explode(shifts)).withColumn(
            "_cell", self._cell("_shift")
        )
        index = reduce(DataFrame.union, (patches.rows for patches in patch_sets))
        if fits_broadcast(spark, sum(patches.size for patches in patch_sets)):
            pairs = keyed.join(broadcast(index), _JOIN_KEYS)
        else:
            # A single large zone adds several coarse levels. Only rows near it need to be shuffled for those levels.
            coarse_count = sum(patches.coarse_count for patches in patch_sets)
            if coarse_count and fits_broadcast(spark, _KEY_BYTES * coarse_count):
                occupied = (
                    index.filter("_level > 0")
                    .selectExpr(*_JOIN_KEYS, "true AS _occupied")
                    .distinct()
                )
                keyed = keyed.join(broadcast(occupied), _JOIN_KEYS, "left").filter(
                    "_shift = 0 OR _occupied"
                )
            if step.tests:
                return join_crowded(
                    keyed,
                    index,
                    _JOIN_KEYS,
                    partial(pairs_in_tasks, boxes=(box, _ZONE_BOX), step=step),
                )
            pairs = join_crowded(keyed, index, _JOIN_KEYS)
        return step.applied(pairs.filter(G.boxes_intersect("_box", "_zone_box")))

    def locate(self, points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
        """Return one row per point and containing zone, including points on the boundary."""
        with_bounds = points.withColumns({"_box": G.box_around(x, y), "_tier": lit(0)})
        contains_spec = PairSpec(
            [*points.columns, *self._columns],
            [UdfCall(relations.holds, ["zone_geom", x, y])],
        )
        return self._look_up(with_bounds, [0], contains_spec, [x, y, x, y])

    def _tiered(self, features: DataFrame, stored: bool) -> tuple[DataFrame, list[int]]:
        """Return the features near the zones, with `_box` and `_tier` added, and their distinct tiers."""
        with_bounds = with_column_once(features, "_box", G.bounds()).withColumn(
            "_envelope", self._cuts([0])[0].envelope
        )
        invalid_srid = mismatched_srid(self._srid)
        nearby = with_bounds.filter(
            G.boxes_intersect("_box", "_envelope") | invalid_srid.isNotNull()
        ).drop("_envelope")
        log_size_ratio = f"log2(greatest(_box.xmax - _box.xmin, _box.ymax - _box.ymin, {self._margin}D) / {self._margin}D)"
        tier = expr(
            f"int({grid.LEVEL_BITS} * ceil(least({log_size_ratio}, {_MAX_TIER}) / {grid.LEVEL_BITS}))"
        )
        collect_metrics = observed if stored else checkpoint_observed
        tiered, stats = collect_metrics(
            nearby.withColumn("_tier", tier),
            tiers=grid.level_bitmask("_tier"),
            stray=F.min(invalid_srid),
        )
        if stats["stray"] is not None:
            raise CoordinateSystemError.between(stats["stray"], self._srid)
        return tiered, grid.decode_level_bitmask(stats["tiers"])

    def candidates(self, features: DataFrame, stored: bool = False) -> DataFrame:
        """Return one row per feature and zone that may intersect. Features are checkpointed unless already `stored`.

        `zone_geom` matches the zone throughout the feature's bounding box, so it can replace the zone in
        any predicate or measurement of their intersection.
        """
        candidate_spec = PairSpec([*features.columns, *self._columns, "zone_geom"])
        return self._look_up(*self._tiered(features, stored), candidate_spec)

    def join(self, features: DataFrame, stored: bool = False) -> DataFrame:
        """Return one row per intersecting feature and zone, including pairs that only touch."""
        return self.candidates(features, stored).filter(
            relations.meets("geom", "zone_geom")
        )

    def join_values(self, features: DataFrame, stored: bool = False) -> DataFrame:
        """Return the same pairs as `join`, omitting geometries to avoid copying them to every pair."""
        columns = [*features.drop("geom").columns, *self._columns]
        intersects_spec = PairSpec(
            columns, [UdfCall(relations.meets, ["geom", "zone_geom"])]
        )
        return self._look_up(*self._tiered(features, stored), intersects_spec)

    def _around_by_broadcast(
        self, rows: DataFrame, index: DataFrame, shifts: list[int]
    ) -> DataFrame:
        """Add `_around`, the patches covering each row's cell, using one broadcast join per grid level."""
        cell_patches = index.groupBy(_JOIN_KEYS).agg(collect_list("zone_geom"))
        names = [f"_patches_{n}" for n in shifts]
        for shift, name in zip(shifts, names):
            lookup = broadcast(cell_patches.toDF(*_JOIN_KEYS, name))
            rows = rows.withColumn("_cell", self._cell(shift)).join(
                lookup, _JOIN_KEYS, "left"
            )
        return rows.withColumn("_around", flatten(array_compact(array(*names))))

    def _around_by_shuffle(
        self, rows: DataFrame, index: DataFrame, shifts: list[int]
    ) -> DataFrame:
        """Add `_around` for an index of any size. Only occupied cells are joined per level, so rows shuffle once."""
        keyed = rows.withColumn("_cell", self._cell(shifts[0]))
        occupied = keyed.select(
            *_JOIN_KEYS, array(*map(self._cell, shifts)).alias("_above")
        ).distinct()
        lookup_keys = checkpoint(
            occupied.selectExpr("_tier", "_cell AS _finest", "explode(_above) AS _cell")
        )
        cell_patches = (
            join_crowded(lookup_keys, index, _JOIN_KEYS)
            .groupBy("_tier", "_finest")
            .agg(collect_list("zone_geom"))
        )
        return join_salted(keyed, cell_patches.toDF(*_JOIN_KEYS, "_around"), _JOIN_KEYS)

    def keep_meeting(self, features: DataFrame, stored: bool = False) -> DataFrame:
        """Return the features that intersect any zone. Patches are collected per cell, so no row is duplicated."""
        rows, tiers = self._tiered(features, stored)
        patch_sets = self._cuts(tiers)
        index = reduce(
            DataFrame.union, (patches.rows for patches in patch_sets)
        ).select(*_JOIN_KEYS, "zone_geom")
        can_broadcast = fits_broadcast(
            features.sparkSession, sum(patches.size for patches in patch_sets)
        )
        attach_patches = (
            self._around_by_broadcast if can_broadcast else self._around_by_shuffle
        )
        with_patches = attach_patches(
            rows,
            index,
            sorted({shift for patches in patch_sets for shift in patches.shifts}),
        )
        return with_patches.filter(relations.meets_any("geom", "_around")).select(
            features.columns
        )
