"""Prioritise the clearing of blocked roads to restore residents' access to a hospital.

A segment's `work` is its length times its exposure. Each resident is routed along the path with the
least work. The closed segments on those paths are ranked by yield: the maximum number of residents
they help reconnect per unit of work. Finally the plan is replayed on the whole network, so the gain
reported for each step is exact. For ranking and replay, each block first contracts its open roads,
which reduces the graph to little more than the closed segments.
"""

import heapq
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, when

from fallreach.functions import geometry as G
from fallreach.functions.values import is_finite
from fallreach.operators.blocks import (
    ENDPOINT_COLUMNS,
    in_blocks,
    needed_blocks,
    index_endpoints,
    to_complex_coords,
    apply_per_block,
    apply_per_block_in_place,
)
from fallreach.operators.contraction import contract_links, contract_routes
from fallreach.operators.nearest import nearest_sites
from fallreach.operators.paths import with_shortest_distances
from fallreach.operators.ranking import scan_in_order
from fallreach.operators.shapes import line_edges
from fallreach.operators.skew import join_lookup
from fallreach.plans.network import (
    nearest_facility_vertices,
    next_hop_links,
    with_closures,
)
from fallreach.session import (
    Once,
    checkpoint,
    checkpoint_and_count,
    run_concurrently,
    reset_size_estimates,
)

# Work per unit length of open road. It only breaks ties in favour of the shorter route.
DRIVING_EFFORT = 1e-4

# Nominal work, in yield calculations, of a link that needs no clearing. Negligible even when summed over many links.
MIN_EFFORT = 1e-12

_VERTEX_COLUMNS = ["x1", "y1"]

# Yields are compared in logarithmic buckets about 1% wide, with boundaries offset to avoid round numbers.
_YIELD_BUCKET_SQL = "floor(100 * ln(yield) + 0.5)"

# A bundle is a set of links that are best cleared together, stored as total residents, total work and link count.
_BUNDLE_COLUMNS = ["residents", "effort", "links"]
_LINK_COLUMNS = ["road_id", "work", "distance", *ENDPOINT_COLUMNS]
_YIELDS_SCHEMA = ", ".join(
    [
        "block int, road_id bigint",
        *(f"{name} double" for name in (*_LINK_COLUMNS[1:], "yield", *_BUNDLE_COLUMNS)),
    ]
)


def _snap_residents_to_vertices(residents: DataFrame, segments: DataFrame) -> DataFrame:
    """Snap each position `x`, `y` to the nearest road vertex `x1`, `y1` and sum `residents` per vertex."""
    homes = residents.filter(is_finite("residents") & (col("residents") > 0)).groupBy(
        "x", "y"
    )
    homes = homes.agg(expr("sum(residents) AS residents")).selectExpr(
        "struct(*) AS home", "x", "y"
    )
    vertices = segments.select(inline(G.vertices())).selectExpr(
        "struct(x AS x1, y AS y1) AS corner", "x", "y"
    )
    nearest = nearest_sites(homes, "home", vertices, "corner", 1)
    return checkpoint(
        nearest.groupBy("corner.x1", "corner.y1").agg(
            expr("sum(home.residents) AS residents")
        )
    )


def _bundle_block(links: pa.Table, arriving: pa.Table) -> pa.Table:
    """Return each route link in a block with its best `yield`, followed by the block's outgoing bundles.

    Working from the leaves to the root, each link merges its upstream bundles in descending yield order
    for as long as that raises its ratio of residents to work (Horn, 1972).
    """

    def iter_bundles(table: pa.Table) -> zip:
        return zip(*(table[name].to_pylist() for name in _BUNDLE_COLUMNS))

    links = links.sort_by([("distance", "descending")])
    vertices, tail, head = index_endpoints(links)
    heaps, yields = defaultdict(list), []
    for vertex, bundle in zip(
        np.searchsorted(vertices, to_complex_coords(arriving, *_VERTEX_COLUMNS)),
        iter_bundles(arriving),
    ):
        heapq.heappush(heaps[vertex], (-bundle[0] / bundle[1], *bundle))
    for start, end, current in zip(tail, head, iter_bundles(links)):
        upstream = heaps.pop(start, [])
        while upstream and -upstream[0][0] > current[0] / current[1]:
            current = [
                total + part
                for total, part in zip(current, heapq.heappop(upstream)[1:])
            ]
        yields.append(current[0] / current[1])
        smaller_heap, heaps[end] = sorted((upstream, heaps[end]), key=len)
        for bundle in (
            (*smaller_heap, (-yields[-1], *current)) if current[0] else smaller_heap
        ):
            heapq.heappush(heaps[end], bundle)
    outgoing_rows = [
        (vertices[idx].real, vertices[idx].imag, -neg_yield, *totals)
        for idx in heaps
        for neg_yield, *totals in heaps[idx]
    ]
    outgoing = pa.table(
        list(np.reshape(outgoing_rows, (-1, 6)).T),
        [*_VERTEX_COLUMNS, "yield", *_BUNDLE_COLUMNS],
    )
    link_yields = links.select(_LINK_COLUMNS).append_column("yield", [yields])
    combined = pa.concat_tables([link_yields, outgoing], promote_options="default")
    return combined.append_column("block", pa.repeat(links["block"][0], len(combined)))


def _propagate_bundles(links: DataFrame, arriving: DataFrame) -> DataFrame:
    """Propagate bundles between blocks until convergence, recomputing only blocks whose incoming link count changed."""
    is_stale, link_counts, outgoing, arriving_count = lit(True), {}, None, 0
    for iteration in count():
        recomputed = apply_per_block_in_place(
            links.filter(is_stale),
            arriving.filter(is_stale),
            arriving_count,
            _bundle_block,
            _YIELDS_SCHEMA,
        )
        recomputed = recomputed.filter("links > 0")
        outgoing = reset_size_estimates(
            checkpoint(
                recomputed
                if outgoing is None
                else recomputed.union(outgoing.filter(~is_stale))
            ),
            iteration,
        )
        merged = outgoing.groupBy(*_VERTEX_COLUMNS, expr(_YIELD_BUCKET_SQL)).agg(
            *(F.sum(name).alias(name) for name in _BUNDLE_COLUMNS)
        )
        routed = join_lookup(
            links.select("block", *_VERTEX_COLUMNS),
            merged.select(*_VERTEX_COLUMNS, *_BUNDLE_COLUMNS),
            _VERTEX_COLUMNS,
        )
        arriving, arriving_count = checkpoint_and_count(routed.select(arriving.columns))
        previous_counts, link_counts = link_counts, dict(
            arriving.groupBy("block").sum("links").collect()
        )
        if previous_counts == link_counts:
            return arriving
        is_stale = col("block").isin(
            [
                block
                for block in link_counts
                if link_counts[block] != previous_counts.get(block)
            ]
        )


def with_best_yield_bucket(routes: DataFrame) -> DataFrame:
    """Add `rung`, the bucket of the best yield among the subtrees rooted at each route link.

    Each link has the `residents` whose route starts there and its segment's `work`, which is charged
    where the segment is entered. Blocks propagate bundles towards the hospitals until link counts converge.
    Bundles in the same bucket are merged, which preserves the bucket, so block boundaries do not affect
    the result. Links that no resident uses are dropped.
    """
    next_links = routes.selectExpr("x1 AS x2", "y1 AS y2", "road_id", "0D AS paid")
    efforts = routes.join(next_links, ["x2", "y2", "road_id"], "left").selectExpr(
        *_LINK_COLUMNS,
        "residents",
        f"coalesce(paid, work) + {MIN_EFFORT}D AS effort",
        "1D AS links",
    )
    links, link_count = checkpoint_and_count(efforts)
    num_blocks = needed_blocks(links.sparkSession, link_count)
    links = in_blocks(links, num_blocks)
    arriving = links.select("block", *_VERTEX_COLUMNS, *_BUNDLE_COLUMNS).limit(0)
    yields = apply_per_block(
        links,
        _propagate_bundles(links, arriving) if num_blocks > 1 else arriving,
        _bundle_block,
        _YIELDS_SCHEMA,
    )
    return yields.filter("links IS NULL AND yield > 0").selectExpr(
        *_LINK_COLUMNS, f"{_YIELD_BUCKET_SQL} AS rung"
    )


def _order_clearing_steps(
    segments: DataFrame,
    routes: DataFrame,
    homes: DataFrame,
    hospital_vertices: DataFrame,
) -> DataFrame:
    """Return the closed segments on any resident's route, with `step`, `work` and `total_work`.

    A link must not outrank its prerequisites, so each takes the lowest yield bucket on its path from the hospital.
    """
    work = when(col("closed"), G.length() * col("exposure")).otherwise(0.0)
    segment_work = segments.select(expr("id AS road_id"), work.alias("work"))
    contracted_routes, homes = contract_routes(
        routes.join(segment_work, "road_id").withColumn("kept", col("work") > 0), homes
    )
    ranked = with_best_yield_bucket(
        contracted_routes.join(homes, _VERTEX_COLUMNS, "left").fillna(
            {"residents": 0.0}
        )
    )
    closed_segments = (
        with_shortest_distances(
            ranked.withColumn("cost", expr("1e6D - rung")),
            hospital_vertices,
            np.maximum,
            contracted=True,
        )
        .filter("work > 0")
        .groupBy("road_id", "work")
        .agg(expr("min(distance1) AS rank"), expr("min(distance) AS distance"))
    )
    running_totals = {"step": lit(1), "total_work": col("work")}
    return scan_in_order(
        closed_segments, [], ["rank", "distance", "road_id"], running_totals
    )


def _reconnected_residents_per_step(
    links: DataFrame, steps: DataFrame, hospital_vertices: DataFrame, homes: DataFrame
) -> DataFrame:
    """Sum residents by the `step` that reconnects them, which clears the last closure on their best path."""
    reopen_step_sql = "if(kept, coalesce(double(step), double('inf')), 0D) AS cost"
    scheduled = links.join(steps, "road_id", "left").selectExpr(
        "road_id", *ENDPOINT_COLUMNS, reopen_step_sql
    )
    replay = with_shortest_distances(
        scheduled, hospital_vertices, np.maximum, contracted=True
    )
    endpoints_sql = "inline(array(struct(x1, y1, distance1 AS step), struct(x2 AS x1, y2 AS y1, distance2 AS step)))"
    reconnected = (
        replay.selectExpr(endpoints_sql)
        .filter("step > 0")
        .distinct()
        .join(homes, _VERTEX_COLUMNS)
    )
    return reconnected.groupBy(expr("bigint(step) AS step")).agg(
        expr("sum(residents) AS residents_regained")
    )


def plan_road_clearing(
    profile: DataFrame, residents: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Return one row per `step`: the segment to clear, its work, the residents reconnected, and running totals."""
    segments = checkpoint(
        with_closures(profile).select("id", "closed", "exposure", "geom")
    )
    links = line_edges(segments, expr("id AS road_id"), "closed", "exposure").filter(
        "length > 0"
    )
    weighted_links = links.selectExpr(
        "road_id",
        *ENDPOINT_COLUMNS,
        f"length * if(closed, exposure, {DRIVING_EFFORT}D) AS cost",
    )
    hospital_vertices = Once(lambda: nearest_facility_vertices(hospitals, segments))
    homes = Once(lambda: _snap_residents_to_vertices(residents, segments))
    routes, (contracted_links, contracted_homes) = run_concurrently(
        profile.sparkSession,
        lambda: next_hop_links(weighted_links, hospital_vertices()),
        lambda: contract_links(
            links.selectExpr("road_id", *ENDPOINT_COLUMNS, "closed AS kept"),
            homes(),
            hospital_vertices(),
        ),
    )
    steps = checkpoint(
        _order_clearing_steps(segments, routes, homes(), hospital_vertices())
    )
    reconnected = _reconnected_residents_per_step(
        contracted_links, steps, hospital_vertices(), contracted_homes
    )
    step_results = steps.join(reconnected, "step", "left").fillna(
        {"residents_regained": 0.0}
    )
    with_totals = scan_in_order(
        checkpoint(step_results),
        [],
        ["step"],
        running={"total_regained": col("residents_regained")},
    )
    return with_totals.select(
        "step", "road_id", "work", "residents_regained", "total_work", "total_regained"
    )
