"""Tests for cover trees and hard negative mining, checked against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fallreach.llm import hard_negatives
from fallreach.llm.cover_tree import BASE, CoverTree, Probes, project_to_unit_sphere
from fallreach.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.corpus import assert_rows_equal, documents
from tests.support.rows import explain_plan

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(seed, count, dim, noise_std):
    """Generate integer vectors with widely varying norms, clustered around 40 centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, dim)) * rng.uniform(20, 100, (40, 1))
    return (
        centres[rng.integers(40, size=count)] + rng.normal(0, noise_std, (count, dim))
    ).astype(np.int64)


def expected_triples(rows, anchor_step, config=MiningConfig()):
    """Yield the expected triples by brute force. `rows` must be valid (id, vector, label) tuples with unique IDs."""
    quantized = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    for anchor, anchor_vector, anchor_label in (
        row for row in quantized if row[0] % anchor_step == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), key, label)
            for key, vector, label in quantized
        )
        positives = [
            (key, -score)
            for score, key, label in ranked
            if label == anchor_label and key != anchor
        ]
        negatives = [
            (key, -score) for score, key, label in ranked if label != anchor_label
        ]
        for positive, positive_score in positives[: config.positives]:
            low, high = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            in_window = [
                (key, score) for key, score in negatives if low <= 100 * score <= high
            ]
            for rank, (negative, score) in enumerate(in_window[: config.negatives], 1):
                yield anchor, positive, rank, negative, positive_score, score


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = make_clustered_vectors(0, 3000, 12, 15)
    tree = CoverTree.build(np.arange(3000), np.zeros(3000, int), vectors, leaf_size=4)
    unit_vectors = project_to_unit_sphere(tree.vectors)
    assert (
        np.allclose(np.linalg.norm(unit_vectors, axis=1), 1)
        and (tree.vectors == vectors[tree.ids]).all()
    )
    for centre, radius, start, end, first_child, num_children in zip(*tree[3:]):
        assert np.linalg.norm(
            unit_vectors[start:end] - unit_vectors[centre], axis=1
        ).max() == pytest.approx(radius, abs=1e-6)
        if num_children:
            children = slice(first_child, first_child + num_children)
            assert tree.centre[first_child] == centre and [
                *tree.start[children],
                end,
            ] == [start, *tree.end[children]]
            centres = unit_vectors[tree.centre[children]]
            assert (
                np.linalg.norm(centres[:, None] - centres, axis=2)[
                    np.triu_indices(num_children, 1)
                ].min()
                > radius / BASE
            )
        else:
            assert end - start <= 4


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(1, 1500, 16, 10),
        make_clustered_vectors(2, 600, 8, 0),
        make_clustered_vectors(3, 400, 3, 30) * 2_000_000,
        np.random.default_rng(4).integers(-1, 2, (700, 4)),
        np.eye(200, dtype=np.int64),
        np.zeros((300, 2), np.int64),
    ],
    ids=["clusters", "copies", "beyond doubles", "ties", "equidistant", "zeros"],
)
@pytest.mark.parametrize("same_label", [True, False])
def test_search_matches_brute_force(vectors, same_label):
    rng = np.random.default_rng(5)
    ids = rng.permutation(len(vectors)) - 50
    labels = rng.integers(3, size=len(vectors))
    scores = vectors[:60] @ vectors.T
    low, high = np.sort(rng.permuted(scores, axis=1)[:, :2]).T
    tree = CoverTree.build(ids, labels, vectors, leaf_size=8)
    hits = tree.search(
        Probes(ids[:60], labels[:60], vectors[:60], low, high), 7, same_label
    )
    for probe, probe_scores in enumerate(scores):
        eligible = (
            (low[probe] <= probe_scores)
            & (probe_scores <= high[probe])
            & ((labels == labels[probe]) == same_label)
        )
        eligible[probe] = False
        hit_mask = hits.probe == probe
        assert (
            list(zip(-hits.scores[hit_mask], hits.ids[hit_mask]))
            == sorted(zip(-probe_scores[eligible], ids[eligible]))[:7]
        )


def test_search_prunes_nodes_outside_score_window():
    vectors = make_clustered_vectors(6, 20_000, 32, 2)
    ids = np.arange(len(vectors))
    tree = CoverTree.build(ids, ids, vectors)
    squared_norms = np.einsum("ij,ij->i", vectors[:200], vectors[:200])
    for low, high in (
        (-10 * squared_norms, 10 * squared_norms),
        (-10 * squared_norms, squared_norms // 10),
    ):
        hits = tree.search(
            Probes(ids[:200], ids[:200], vectors[:200], low, high), 10, same_label=False
        )
        assert len(hits.ids) == 2000 and hits.verified < 0.3 * 200 * len(vectors)


@pytest.mark.parametrize(
    "vectors_per_shard", [150, 54], ids=["all trees at once", "scouted"]
)
def test_sharded_mining_matches_brute_force_with_skewed_duplicates(
    spark, vectors_per_shard
):
    rng = np.random.default_rng(7)
    vectors = make_clustered_vectors(7, 900, 10, 40) / 200
    labels = rng.integers(5, size=900)
    vectors[::3], labels[::3] = vectors[0], labels[0]
    rows = list(zip(range(-100, 800), vectors.tolist(), labels.tolist()))
    config = MiningConfig(vectors_per_shard=vectors_per_shard, leaf_size=6)
    triples_df = mine_hard_negatives(
        documents(spark, rows, SCHEMA), col("vec_id") % 10 == 0, config
    )
    expected = list(expected_triples(rows, 10))
    assert_rows_equal(triples_df.collect(), expected)
    assert len(expected) > 3000 and not {"Cartesian", "Broadcast"} & set(
        explain_plan(triples_df).split()
    )


def test_initial_search_reduces_candidates_from_remaining_trees(spark, monkeypatch):
    rng = np.random.default_rng(8)
    candidate_counts = []
    original_leading = hard_negatives._leading
    rows = list(
        zip(
            range(6400),
            rng.normal(size=(6400, 8)).tolist(),
            rng.integers(3, size=6400).tolist(),
        )
    )

    def leading_spy(candidates_df, k):
        candidate_counts.append(candidates_df.count())
        return original_leading(candidates_df, k)

    monkeypatch.setattr(hard_negatives, "_leading", leading_spy)
    config = MiningConfig(least_percent=0, vectors_per_shard=100)
    num_trees = 64
    num_anchors = 16
    triples_df = mine_hard_negatives(
        documents(spark, rows, SCHEMA), col("vec_id") % 400 == 0, config
    )
    assert_rows_equal(triples_df.collect(), expected_triples(rows, 400, config))
    assert sum(candidate_counts) < 0.3 * num_trees * num_anchors * config.positives * (
        1 + config.negatives
    )


def test_ignores_duplicate_ids_and_invalid_rows(spark):
    valid_rows = [
        *(
            (0, [1.0, 0.0], 1),
            (1, [1.0, 0.5], 1),
            (2, [-1.0, 0.0], 1),
            (3, [0.0, 0.0], 1),
            (4, [], 2),
        ),
        *(
            (5, [0.9], 2),
            (6, [0.5, 0.0, 7.0], 2),
            (7, [0.5, 9.0], 3),
            (8, [0.302, -0.001], 4),
            (9, [0.3, 0.0], 4),
        ),
    ]
    duplicate_rows = [valid_rows[0], (1, [9.0, 9.0], 1), (5, None, 0)]
    invalid_rows = [(10, None, 1), (11, [0.5, 0.0], None), (None, [0.5, 0.0], 2)]
    invalid_rows += [
        (12 + i, [0.5, x], 2)
        for i, x in enumerate((None, math.nan, -math.inf, 1e30, 1e308))
    ]
    triples_df = mine_hard_negatives(
        documents(spark, valid_rows + duplicate_rows + invalid_rows, SCHEMA), lit(True)
    )
    assert_rows_equal(triples_df.collect(), expected_triples(valid_rows, 1))


def test_empty_input_and_invalid_score_window(spark):
    assert mine_hard_negatives(documents(spark, [], SCHEMA), lit(True)).collect() == []
    with pytest.raises(ValueError):
        MiningConfig(least_percent=95)
