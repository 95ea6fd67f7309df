"""Tests for near-duplicate vector search, checked against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fallreach.llm import queries
from fallreach.llm.pivot_index import (
    PivotSearchConfig,
    _make_quantized_matcher,
    _quantize_vectors,
    _Pivots,
    find_near_duplicate_vectors,
    find_nearest_pivots,
)
from tests.llm.corpus import assert_rows_equal, documents, table
from tests.support.rows import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector at the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def expected_rows(vectors, labels):
    unit_vectors = normalize(vectors.astype(np.float32).astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), min(component), i == min(component))
        for i, component in components.items()
    ]


def as_rows(vectors, labels):
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize(
    "search",
    [
        PivotSearchConfig(members_per_chunk=40),
        PivotSearchConfig(most_pivots=40, members_per_chunk=50),
    ],
)
def test_matches_brute_force_on_clusters_chains_and_borderline_pairs(any_scale, search):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(200, 24)))
    chain = [base[1]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.985))
    cluster = random_vectors_at_cosine(rng, base[[0] * 150], 0.99)
    duplicates = base[[2] * 60]
    above_threshold = 7 * random_vectors_at_cosine(rng, base[:40], 0.9801)
    below_threshold = random_vectors_at_cosine(rng, base[:40], 0.9799)
    dense_clusters = [
        random_vectors_at_cosine(rng, base[[3] * 90], cosine)
        for cosine in (0.99999, 0.997, 0.985)
    ]
    vectors = np.vstack(
        [
            base,
            cluster,
            *dense_clusters,
            duplicates,
            chain,
            above_threshold,
            below_threshold,
        ]
    )
    labels = rng.choice([3, 3, 3, 4], len(vectors))
    result_df = find_near_duplicate_vectors(
        documents(any_scale, as_rows(vectors, labels), SCHEMA), "label", search
    )
    assert_rows_equal(result_df.collect(), expected_rows(vectors, labels))


def test_find_similar_vectors_query_recall_at_threshold(spark, tmp_path):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(3000, 64)))
    rows = as_rows(
        np.vstack([base, random_vectors_at_cosine(rng, base, 0.98001)]),
        np.zeros(6000, int),
    )
    table(spark, rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    matched = (
        queries.find_similar_vectors(spark, str(tmp_path))
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        (row.n_links, row.component_id) == (1, row.vec_id % 3000) for row in matched
    )
    assert len(matched) / 6000 > 0.99


def random_vectors_in_cone(rng, count, dimension, cosine):
    """Return unit vectors with roughly the given pairwise cosine similarity, at varying angles to the cone axis."""
    axis = normalize(rng.normal(size=dimension))
    noise = normalize(rng.normal(size=(count, dimension)))
    return normalize(
        axis + noise * math.sqrt(1 / cosine - 1) * rng.uniform(0.85, 1.15, (count, 1))
    )


@pytest.mark.parametrize(
    ("dimension", "cosine", "size"), [(64, 0.9, 2000), (768, 0.8, 800)]
)
def test_narrow_cone_search_scales_linearly_with_high_recall(
    spark, tile_places, dimension, cosine, size
):
    for count in (size, 2 * size):
        rng = np.random.default_rng(count)
        base = random_vectors_in_cone(rng, count, dimension, cosine)
        vectors = np.vstack(
            [base, random_vectors_at_cosine(rng, base[: count // 4], 0.98001)]
        ).astype(np.float32)
        arrow_table = pa.table(
            {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
        )
        matched = (
            find_near_duplicate_vectors(spark.createDataFrame(arrow_table))
            .filter("n_links > 0")
            .collect()
        )
        assert all(
            (row.n_links, row.component_id) == (1, row.vec_id % count)
            for row in matched
        )
        assert len(matched) > 0.9 * count / 2
    quantized_counts = tile_places[::2]
    full_vector_counts = tile_places[1::2]
    assert (
        quantized_counts[1] < 2.5 * quantized_counts[0]
        and full_vector_counts[1] < 2.5 * full_vector_counts[0]
    )
    assert full_vector_counts[1] < len(vectors)


@pytest.mark.parametrize("dimension", [64, 768])
@pytest.mark.parametrize("cosine", [0.8, 0.9])
def test_pivot_assignments_are_not_skewed_with_multiple_cones(dimension, cosine):
    rng = np.random.default_rng(4)
    vectors = rng.permutation(
        np.vstack(
            [random_vectors_in_cone(rng, 1500, dimension, cosine) for _ in range(2)]
        )
    )
    nearest_pivots = _Pivots.fit(vectors[:1000], PivotSearchConfig()).nearest(
        vectors[1000:], 6
    )
    assert np.bincount(nearest_pivots.ravel()).max() < 0.05 * len(nearest_pivots)


def test_counts_dense_cluster_links_without_pairwise_comparison(spark, tile_places):
    rng = np.random.default_rng(3)
    centre = normalize(rng.normal(size=(1, 64)))
    vectors = np.vstack(
        [
            random_vectors_at_cosine(rng, centre[[0] * 4000], 0.9999),
            normalize(rng.normal(size=(100, 64))),
        ]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, as_rows(vectors, np.zeros(4100, int)), SCHEMA)
    )
    assert dict(result_df.groupBy("n_links").count().collect()) == {3999: 4000, 0: 100}
    assert sum(tile_places) < 6 * len(vectors)


@pytest.mark.parametrize("dimension", [2, 3, 64, 768])
@pytest.mark.parametrize("power", [1, 9], ids=["even", "spiky"])
def test_quantized_matcher_has_no_false_negatives_at_threshold(dimension, power):
    base, orthogonal = (
        np.random.default_rng(dimension).normal(size=(2, 300, dimension)) ** power
    )
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (orthogonal * base).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = np.concatenate(
        [
            base,
            1e30 * (0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal),
            base + orthogonal,
        ]
    )
    is_candidate = _make_quantized_matcher(
        0.98, pa.record_batch({"code": _quantize_vectors(pa.array(list(vectors)))})
    )
    for row in range(300):
        assert is_candidate(slice(row, row + 1), slice(300 + row, 301 + row)).all()
        assert not is_candidate(slice(row, row + 1), slice(600 + row, 601 + row)).any()


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 0.0], None)
    ] * 2
    unmatched = [(row[0], 0, row[0], True) for row in rows] + [
        (34, 0, 34, True),
        (35, 0, 35, True),
        (None, 0, None, True),
    ]
    rows += [
        (31, [1e300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    rows += [(34, [1.0, 0.0, 0.0], 1), (35, [-1.0, 0.0], 1), (None, [0.0, 1.0], 1)]
    rows += [(40, [0.0, 1.0, 2.0, 3.0, 4.0], 1), (41, [0.1, 1.0, 2.0, 3.0, 4.0], 1)]
    matched = [(30, 3, 30, True)] * 2 + [
        (31, 3, 30, False),
        (None, 3, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    result_df = find_near_duplicate_vectors(
        documents(spark, rows, SCHEMA.replace("float", "double")), "label"
    )
    assert_rows_equal(result_df.collect(), unmatched + matched)


def test_pivots_are_listed_nearest_first():
    pivots = normalize(np.array([[0.0, 1.0], [1.0, 0.0], [1.0, 1.0]]))
    assert find_nearest_pivots(
        normalize(np.array([[1.0, 0.2]])), pivots, 5
    ).tolist() == [[1, 2, 0, 3, 4]]


def test_empty_input(spark):
    assert find_near_duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []
