"""Test block-partitioned graph operators against reference algorithms, with single and multiple blocks."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fallreach import session
from fallreach.functions.trials import Trials
from fallreach.operators.blocks import in_blocks
from fallreach.operators.components import with_components
from fallreach.operators.cut_links import cut_links
from fallreach.operators.paths import with_shortest_distances
from fallreach.operators.reachability import with_reachability
from fallreach.operators.traffic import with_trips
from fallreach.plans.clearing import MIN_EFFORT, with_best_yield_bucket
from tests.support.graphs import shortest_distances, find_bridges
from tests.support.rows import assert_rows_close, connected_components


def make_street_grid(seed):
    """Build a grid with gaps, a ring road, a long dead end, parallel edges, a self-loop and a disconnected edge."""
    rng = random.Random(seed)
    grid_edges = (
        ((i, j), (i + di, j + 1 - di))
        for i, j, di in product(range(11), range(11), (0, 1))
    )
    edges = [edge[:: rng.choice([1, -1])] for edge in grid_edges if rng.random() < 0.6]
    edges += pairwise(
        [
            (0, 0),
            *((n, -5) for n in range(25)),
            *((n, -9) for n in range(25, -2, -1)),
            (0, 0),
        ]
    )
    edges += pairwise((5, 5 + 7 * n) for n in range(30))
    edges += [*rng.sample(edges, 8), ((3, 3), (3, 3)), ((-40, 0), (-41, 0))]
    return [
        (
            (50.0 * a[0], 50.0 * a[1]),
            (50.0 * b[0], 50.0 * b[1]),
            float(rng.randint(1, 9)),
        )
        for a, b in edges
    ]


def make_links_df(spark, edges, weight_col):
    rows = [(edge_id, *a, *b, weight) for edge_id, (a, b, weight) in enumerate(edges)]
    return spark.createDataFrame(
        rows,
        f"number int, x1 double, y1 double, x2 double, y2 double, {weight_col} double",
    )


def test_connected_components_of_chains_stars_and_isolated_nodes(any_scale):
    rng = random.Random(2)
    edges = [
        *pairwise(range(300)),
        *((400, leaf) for leaf in range(401, 560)),
        (600, 600),
    ]
    edges += [(rng.randint(700, 899), rng.randint(700, 899)) for _ in range(110)]
    edges_df = any_scale.createDataFrame(
        [(*edge, rng.randint(0, 99)) for edge in edges], "a long, b long, place long"
    )
    result_df = with_components(
        any_scale.range(900), "id", edges_df, F.min("id").alias("first")
    )
    assert_rows_close(
        result_df.collect(),
        [
            (node, min(component))
            for node, component in connected_components(range(900), edges).items()
        ],
    )


def test_multi_source_shortest_distances(any_scale):
    edges = [
        (a, b, math.inf if n % 31 == 30 else cost)
        for n, (a, b, cost) in enumerate(make_street_grid(1))
    ]
    sources = [(0.0, 0.0), (250.0, 250.0), (250.0, 250.0), (-1.0, -1.0)]
    result_df = with_shortest_distances(
        make_links_df(any_scale, edges, "cost"),
        any_scale.createDataFrame(sources, "x double, y double"),
    )
    distances = shortest_distances(
        [edge for edge in edges if edge[2] < math.inf], sources
    )
    expected = [
        (edge_id, distances.get(a), distances.get(b))
        for edge_id, (a, b, _) in enumerate(edges)
    ]
    assert_rows_close(
        result_df.select("number", "distance1", "distance2").collect(), expected
    )


def test_trips_accumulate_along_routes(any_scale):
    edges = make_street_grid(4)
    distances = shortest_distances(edges, [(0.0, 0.0), (250.0, 250.0)])
    arcs = (
        (a, b, cost)
        for *endpoints, cost in edges
        for a, b in (endpoints, endpoints[::-1])
    )
    next_hops = {
        a: (b, cost)
        for a, b, cost in arcs
        if a in distances and distances[a] == distances[b] + cost
    }
    trips = Counter()
    for vertex, (_, own_trips) in next_hops.items():
        while vertex in next_hops:
            trips[vertex] += own_trips
            vertex = next_hops[vertex][0]
    result_df = with_trips(
        make_links_df(
            any_scale, [(a, *hop) for a, hop in next_hops.items()], "own_trips"
        )
    )
    assert_rows_close(
        result_df.select("x1", "y1", "trips").collect(),
        [(*vertex, total) for vertex, total in trips.items()],
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cut_links_finds_bridges(any_scale, seed):
    edges = make_street_grid(seed)
    result_df = cut_links(make_links_df(any_scale, edges, "cost"))
    assert sorted(row.number for row in result_df.collect()) == find_bridges(edges)


def make_random_tree(num_vertices):
    """Build a tree with no spatial locality by connecting each randomly placed vertex to an earlier one."""
    rng = random.Random(6)
    positions = [
        (rng.uniform(-1e6, 1e6), rng.uniform(-1e6, 1e6)) for _ in range(num_vertices)
    ]
    return [
        (positions[n], positions[max(n - rng.randint(1, 30), 0)], 1.0)
        for n in range(1, num_vertices)
    ]


def test_block_size_is_bounded_without_spatial_locality(scaled_out, monkeypatch):
    scaled_out.conf.set(session.ROWS_PER_BLOCK_SETTING, "100")
    max_block_sizes, tree = [], make_random_tree(400)

    def spy_in_blocks(*args):
        edges_df = in_blocks(*args)
        max_block_sizes.append(
            max(Counter(edges_df.select("block").collect()).values(), default=0)
        )
        return edges_df

    for module in ("traffic", "cut_links"):
        monkeypatch.setattr(f"fallreach.operators.{module}.in_blocks", spy_in_blocks)
    trips = Counter(start for start, _, _ in tree)
    for start, end, _ in reversed(tree):
        trips[end] += trips[start]
    result_df = with_trips(make_links_df(scaled_out, tree, "own_trips")).select(
        "x1", "y1", "trips"
    )
    assert_rows_close(
        result_df.collect(), [(*start, trips[start]) for start, _, _ in tree]
    )

    cyclic_graph = tree + [(tree[n][0], tree[7 * n % 399][0], 1.0) for n in range(150)]
    result_df = cut_links(make_links_df(scaled_out, cyclic_graph, "cost"))
    assert sorted(row.number for row in result_df.collect()) == find_bridges(
        cyclic_graph
    )
    assert max(max_block_sizes) <= 125


def test_yields_propagate_across_block_boundaries(any_scale):
    rng = random.Random(7)
    tree = make_random_tree(110)
    work_values = [0.0, 5.0, 90.0]
    rows = [
        (n, rng.choice(work_values), n + 1.0, *a, *b, rng.uniform(1, 50))
        for n, (a, b, _) in enumerate(tree)
    ]
    schema = "road_id long, work double, distance double, x1 double, y1 double, x2 double, y2 double, residents double"

    def meets_yield_threshold(road_id, bucket):
        """Return whether any subtree rooted at this road serves enough residents for the yield bucket."""
        surplus = Counter()
        for _, work, _, x1, y1, x2, y2, residents in reversed(rows[road_id:]):
            surplus[x1, y1] += residents - math.exp((bucket - 0.5) / 100) * (
                work + MIN_EFFORT
            )
            surplus[x2, y2] += max(surplus[x1, y1], 0)
        return surplus[tree[road_id][0]] >= 0

    actual = with_best_yield_bucket(any_scale.createDataFrame(rows, schema)).collect()
    assert sorted(row.road_id for row in actual) == list(range(len(rows)))
    assert all(
        meets_yield_threshold(row.road_id, row.rung)
        and not meets_yield_threshold(row.road_id, row.rung + 1)
        for row in actual
    )


def test_reachability_matches_reference_search_for_each_trial(any_scale):
    edges = make_street_grid(1)
    sources = [(0.0, 0.0), (250.0, 250.0), (250.0, 250.0), (7.0, 7.0)]
    trials = Trials(128)
    closures_df = make_links_df(any_scale, edges, "cost").withColumn(
        "closed", trials.drawn("number", 0.15)
    )
    edges_df = closures_df.withColumn("closed", expr("if(cost > 2, closed, null)"))

    def decode_bitset(words):
        return {
            trial
            for trial in range(trials.count)
            if words and words[trial // 64] >> trial % 64 & 1
        }

    closed_trials = {
        row.number: decode_bitset(row.closed) for row in edges_df.collect()
    }
    distances_by_trial = [
        shortest_distances(
            [edge for n, edge in enumerate(edges) if t not in closed_trials[n]], sources
        )
        for t in range(128)
    ]
    actual = with_reachability(
        edges_df, any_scale.createDataFrame(sources, "x double, y double"), trials
    ).collect()
    assert sorted((row.number, decode_bitset(row.reached)) for row in actual) == [
        (
            edge_id,
            {
                trial
                for trial, reachable in enumerate(distances_by_trial)
                if a in reachable or b in reachable
            },
        )
        for edge_id, (a, b, _) in enumerate(edges)
    ]
