"""Nearest-neighbour joins. Distances are compared to six decimal places, with ties broken by the lowest key."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, StructField, StructType

from fallreach.functions import geometry as G
from fallreach.functions.batches import PAIRS_PER_CHUNK, numbers
from fallreach.functions.values import round_for_comparison
from fallreach.operators.box_join import BoxJoinSide, box_join
from fallreach.operators.ranking import top_k
from fallreach.operators.shapes import top_k_per_geometry, snap_to_line
from fallreach.operators.skew import join_lookup
from fallreach.operators.spatial_join import prepare_line_chunks
from fallreach.session import checkpoint, checkpoint_observed, run_concurrently

# Query points are grouped into square tiles of this width, with one candidate search per tile.
TILE_SIZE = 128.0

# Sites are aggregated into squares of 2**shift tiles per side. The coarsest square covers the whole map.
_SHIFTS = range(21, -1, -3)
_SQUARES_PER_STEP = 64

_TILE = ["tile_x", "tile_y"]

# Neighbouring tiles share most candidates, so candidates are fetched once per sheet (a square block of tiles).
_SHEET_SIZE = 16 * TILE_SIZE
_SHEET = ["sheet_x", "sheet_y"]

_FIRST_K = StructField(
    "first_k", StructType([StructField(name, DoubleType()) for name in G.BOX_FIELDS])
)

# Pruning margin that retains sites whose distances may tie after rounding.
_DISTANCE_TOLERANCE = 1e-3


def _square_key_sql(shift: int | str, x: str, y: str) -> str:
    """Return a SQL expression for the key of the grid square containing a point."""
    i, j = (
        f"if({shift} = {_SHIFTS[0]}, 0, shiftright(floor({axis} / {TILE_SIZE}D), {shift}))"
        for axis in (x, y)
    )
    return f"struct({i} AS i, {j} AS j)"


def _farthest_corner_distance_sql(box: str, x: str, y: str) -> str:
    return f"hypot(greatest({x} - {box}.xmin, {box}.xmax - {x}), greatest({y} - {box}.ymin, {box}.ymax - {y}))"


def _iter_candidate_masks(
    tiles: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of tiles, with a mask of the candidates that may hold a k-nearest site for a point in each tile.

    Each candidate has a bounding `box` and a count of `sites`. A tile's best candidates, enclosed by `first_k`, give
    an upper bound on the distance from its centre to the k-th nearest site. Elsewhere in the tile, the difference
    between the squared distances to two sites changes by at most the tile width times the Manhattan distance
    between the sites. A distant tile therefore retains no more candidates than a nearby one.
    """
    boxes = np.array(
        [numbers(field) for field in candidates["box"].combine_chunks().flatten()]
    )
    box_min = boxes[:2, None]
    box_max = boxes[2:, None]
    site_counts = candidates["sites"].to_numpy()
    batch_size = max(PAIRS_PER_CHUNK // max(len(site_counts), 1), 1)
    for start in range(0, len(tiles), batch_size):
        batch = tiles.slice(start, batch_size)
        centre = np.array([batch[axis].to_numpy() for axis in _TILE])[:, :, None]
        min_dist = np.hypot(*np.maximum(box_min - centre, centre - box_max).clip(0))
        max_dist = (
            np.hypot(*np.maximum(centre - box_min, box_max - centre))
            + _DISTANCE_TOLERANCE
        )
        order = np.argsort(max_dist)[:, :k]
        in_first_k = np.cumsum(site_counts[order], 1) - site_counts[order] < k
        bound = np.take_along_axis(max_dist, order, 1).max(
            -1, keepdims=True, initial=0, where=in_first_k
        )
        first_k_min = boxes[:2, order].min(
            -1, keepdims=True, initial=np.inf, where=in_first_k
        )
        first_k_max = boxes[2:, order].max(
            -1, keepdims=True, initial=-np.inf, where=in_first_k
        )
        max_manhattan = np.maximum(box_max - first_k_min, first_k_max - box_min).sum(0)
        pruned = (min_dist > bound + TILE_SIZE * 2**0.5) | (
            (min_dist - bound) * (min_dist + bound) > TILE_SIZE * max_manhattan
        )
        first_k = pa.StructArray.from_arrays(
            [*first_k_min[..., 0], *first_k_max[..., 0]], G.BOX_FIELDS
        )
        yield batch.select(_TILE).append_column("first_k", first_k), ~pruned


def _select_candidate_squares(tiles: pa.Table, squares: pa.Table, k: int) -> pa.Table:
    is_candidate = np.any(
        [mask.any(0) for _, mask in _iter_candidate_masks(tiles, squares, k)], 0
    )
    return squares.select([*_SHEET, "square"]).filter(is_candidate)


def _select_candidate_sites(tiles: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    pairs = (
        (batch, *np.nonzero(mask))
        for batch, mask in _iter_candidate_masks(tiles, sites, k)
    )
    return pa.concat_tables(
        batch.take(i).append_column("site", sites["site"].take(j))
        for batch, i, j in pairs
    )


def _apply_per_sheet(
    tiles: DataFrame,
    candidates: DataFrame,
    select_fn: Callable[..., pa.Table],
    k: int,
    schema: StructType,
) -> DataFrame:
    """Cogroup tiles and candidates by sheet and apply `select_fn`, so their pairs are never shuffled or sorted."""
    cogrouped = tiles.groupBy(_SHEET).cogroup(
        candidates.toDF(*candidates.columns).groupBy(_SHEET)
    )
    return cogrouped.applyInArrow(
        lambda sheet_tiles, sheet_candidates: select_fn(
            sheet_tiles, sheet_candidates, k
        ),
        schema,
    )


def find_tile_candidates(tiles: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Pair each tile centre `tile_x`, `tile_y` with every `site` that may be among the `k` nearest within that tile.

    The search descends a grid hierarchy from coarse to fine, expanding only squares that may contain a match.
    """
    site_levels = sites.selectExpr("x", "y", f"explode(array{tuple(_SHIFTS)}) AS shift")
    square_stats = site_levels.groupBy(
        "shift", expr(f"{_square_key_sql('shift', 'x', 'y')} AS square")
    ).agg(
        expr("count(*) AS sites"),
        G.box("min(x)", "min(y)", "max(x)", "max(y)").alias("box"),
    )
    count_exprs = {str(shift): expr(f"count_if(shift = {shift})") for shift in _SHIFTS}
    square_stats, square_counts = checkpoint_observed(square_stats, **count_exprs)
    start_shift = min(
        shift for shift in _SHIFTS if square_counts[str(shift)] <= _SQUARES_PER_STEP
    )
    tiles = checkpoint(
        tiles.selectExpr(
            *_TILE,
            *(f"floor(tile_{axis} / {_SHEET_SIZE}D) AS sheet_{axis}" for axis in "xy"),
        )
    )
    frontier = (
        tiles.select(_SHEET)
        .distinct()
        .withColumn("parent", expr(_square_key_sql(_SHIFTS[0], *_SHEET)))
    )
    for parent_shift, shift in pairwise(
        [_SHIFTS[0], *(shift for shift in _SHIFTS[1:] if shift <= start_shift)]
    ):
        children = square_stats.filter(f"shift = {shift}").withColumn(
            "parent", expr(_square_key_sql(parent_shift, "box.xmin", "box.ymin"))
        )
        candidates = join_lookup(checkpoint(frontier), children, ["parent"]).select(
            *_SHEET, "square", "sites", "box"
        )
        frontier = _apply_per_sheet(
            tiles,
            candidates,
            _select_candidate_squares,
            k,
            candidates.select(*_SHEET, "square").schema,
        )
        frontier = frontier.withColumnRenamed("square", "parent")
    leaves = sites.selectExpr(
        "struct(*) AS site", "1L AS sites", f"{_square_key_sql(0, 'x', 'y')} AS parent"
    )
    candidates = join_lookup(checkpoint(frontier), leaves, ["parent"]).withColumn(
        "box", G.box_around("site.x", "site.y")
    )
    schema = StructType(
        [*tiles.select(_TILE).schema, _FIRST_K, candidates.schema["site"]]
    )
    return _apply_per_sheet(
        tiles, candidates.drop("parent"), _select_candidate_sites, k, schema
    ).select(*_TILE, "site", "first_k")


def nearest_sites(
    points: DataFrame, point_key: str, sites: DataFrame, site_key: str, k: int
) -> DataFrame:
    """Return the `k` nearest sites to each point, with both keys, the 1-based rank `nearness` and `distance`.

    Both inputs need `x` and `y` columns. There is no distance limit, but each point is compared only
    with its tile's candidates from `find_tile_candidates`.
    """
    tile_centres = [
        f"(floor({axis} / {TILE_SIZE}D) + 0.5D) * {TILE_SIZE}D AS tile_{axis}"
        for axis in "xy"
    ]
    # Among sites with identical coordinates, only the k with the lowest keys can be selected.
    tiled_points, eligible_sites = run_concurrently(
        points.sparkSession,
        lambda: checkpoint(points.selectExpr(point_key, "x", "y", *tile_centres)),
        lambda: checkpoint(
            top_k(sites.select(site_key, "x", "y"), ["x", "y"], [site_key], k).drop(
                "rank"
            )
        ),
    )
    pairs = (
        join_lookup(
            tiled_points,
            find_tile_candidates(
                tiled_points.select(_TILE).distinct(), eligible_sites, k
            ),
            _TILE,
        )
        .withColumn("distance", G.point_distance("x", "y", "site.x", "site.y"))
        .filter(
            f"distance <= {_farthest_corner_distance_sql('first_k', 'x', 'y')} + {_DISTANCE_TOLERANCE}D"
        )
        .select(point_key, f"site.{site_key}", "distance")
    )
    return top_k(
        pairs, [point_key], [round_for_comparison("distance"), site_key], k, "nearness"
    )


def _snap_within_radius(
    locations: DataFrame, line_chunks: BoxJoinSide, key: str, radius: float
) -> DataFrame:
    pairs = box_join(
        BoxJoinSide(locations, G.box_around("x", "y", radius)), line_chunks
    )
    snapped = snap_to_line(pairs, "other_geom", "x", "y")
    sort_key = f"struct(round(snap.distance, 6), {key}, snap.distance, stretch_no, snap.x, snap.y)"
    nearest = snapped.groupBy("x", "y").agg(
        expr(f"min({sort_key}) FILTER (WHERE snap.distance <= {radius}D) AS best")
    )
    return nearest.selectExpr(
        "x", "y", f"best.{key}", "best.x AS snap_x", "best.y AS snap_y", "best.distance"
    )


def with_nearest_line(
    points: DataFrame, lines: DataFrame, key: str, max_distance: float
) -> DataFrame:
    """Add the nearest line's `key`, the closest point on it (`snap_x`, `snap_y`) and the `distance` to that point.

    All four are null if no line is within `max_distance`. Coordinates are deduplicated before the search,
    and the full radius is searched only for points with no match within a smaller initial radius.
    """
    points = checkpoint(points)
    locations = points.select("x", "y").distinct()
    line_chunks = prepare_line_chunks(
        top_k_per_geometry(lines.select(key, "geom"), key, 1)
    )
    initial_radius = max_distance / 8
    near_matches = _snap_within_radius(locations, line_chunks, key, initial_radius)
    near_matches = checkpoint(
        near_matches.filter(f"distance < {initial_radius}D - 1e-5")
    )
    far_matches = _snap_within_radius(
        locations.join(near_matches, ["x", "y"], "anti"), line_chunks, key, max_distance
    )
    return join_lookup(points, near_matches.union(far_matches), ["x", "y"], "left")
