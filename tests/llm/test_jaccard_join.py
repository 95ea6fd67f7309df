"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fallreach.llm import queries
from fallreach.llm.jaccard_join import (
    JaccardSearchConfig,
    Pruner,
    drop_near_duplicates,
    compute_jaccard_classes,
)
from fallreach.llm.shingles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    nulls_last,
    make_prose_rows,
    words,
)
from tests.support.rows import connected_components


def shingles(text):
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def expected_classes(rows):
    sets = [shingles(text) for _, text in rows]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 5 * overlap >= 4 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    degree = Counter(node for edge in edges for node in edge)
    for node, component in connected_components(range(len(rows)), edges).items():
        yield rows[node][0], min(
            (rows[member][0] for member in component), key=nulls_last
        ), degree[node], len(component)


def edited(rng, text, num_edits):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def make_near_duplicate_rows():
    """Generate near-duplicates (a cluster, a chain, a long text), pairs around the threshold and similar non-matches."""
    rng, rows = random.Random(5), make_prose_rows(30)
    cluster_base, shared_prefix, revision = (
        " ".join(words(rng, 160)) for _ in range(3)
    )
    texts = [edited(rng, cluster_base, rng.randint(0, 4)) for _ in range(170)]
    texts += [revision := edited(rng, revision, 3) for _ in range(25)]
    texts += [" ".join([shared_prefix, *words(rng, 45)]) for _ in range(40)]
    for name, truncated_length in (("at", 84), ("under", 83)):
        texts += [
            " ".join(f"{name}{i}" for i in range(length))
            for length in (104, truncated_length)
        ]
    (_, long_text), (_, short_text) = rows[:2]
    texts += [
        edited(rng, long_text, 200),
        long_text[: len(long_text) // 2],
        short_text.upper().replace(" ", "\n\N{NO-BREAK SPACE}"),
    ]
    return rows + list(enumerate(rng.sample(texts, len(texts)), 100)) + EDGE_CASE_ROWS


@pytest.mark.parametrize(("session", "chunk"), [("spark", 1500), ("scaled_out", 30)])
def test_link_counts_and_classes_match_brute_force(request, session, chunk):
    rows = make_near_duplicate_rows()
    classes_df = compute_jaccard_classes(
        documents(request.getfixturevalue(session), rows),
        JaccardSearchConfig(members_per_chunk=chunk),
    )
    assert_rows_equal(
        classes_df.collect(),
        [(*row, row[0] == row[1]) for row in expected_classes(rows)],
    )


def test_counts_dense_cluster_links_without_all_pairs_comparison(spark, tile_places):
    base = " ".join(words(random.Random(12), 400))
    rows = [(doc_id, f"{base} copy{doc_id}") for doc_id in range(3000)] + [
        (3000, base[: len(base) * 85 // 100])
    ]
    classes_df = compute_jaccard_classes(
        documents(spark, rows), JaccardSearchConfig(members_per_chunk=50)
    )
    assert classes_df.select(
        "class_id", "n_links", "class_size"
    ).distinct().collect() == [(0, 3000, 3001)]
    assert tile_places[-1] < 1.1 * len(rows)


def test_deduplicates_sparse_cluster_without_all_pairs_comparison(spark, tile_places):
    rng = random.Random(13)
    base = " ".join(words(rng, 400))
    rows = list(enumerate([base, *(edited(rng, base, 6) for _ in range(1500))]))
    deduped_df = drop_near_duplicates(
        documents(spark, rows), JaccardSearchConfig(members_per_chunk=50)
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert tile_places[-1] < 1.1 * len(rows)


@pytest.mark.parametrize(("count", "step", "reach"), [(24_000, 4, 1), (3000, 1, 6)])
def test_revision_chain_has_bounded_row_replication(
    spark, tile_places, count, step, reach
):
    rows = [
        (n, " ".join(f"w{i}" for i in range(step * n, step * n + 62)))
        for n in range(count)
    ]
    classes_df = compute_jaccard_classes(
        documents(spark, rows), JaccardSearchConfig(members_per_chunk=100)
    )
    degrees = (min(n, reach) + min(count - 1 - n, reach) for n in range(count))
    assert_rows_equal(
        classes_df.collect(),
        ((n, 0, degree, count, n == 0) for n, degree in enumerate(degrees)),
    )
    assert tile_places[-1] < 3.5 * count


def test_dedup_matches_brute_force_for_clusters_with_outliers(spark):
    rows = make_near_duplicate_rows()[: -len(EDGE_CASE_ROWS)]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), JaccardSearchConfig(members_per_chunk=10)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {row[1] for row in expected_classes(rows)}
    )


def test_keeps_exactly_one_row_per_class(spark):
    rows = make_near_duplicate_rows()
    df = documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    class_counts = Counter()
    for _, class_id, _, size in expected_classes(rows):
        class_counts[class_id] += 1 / size
    expected_counts = {
        class_id: round(count) for class_id, count in class_counts.items()
    }
    assert Counter(row.doc_id for row in deduped_df.collect()) == expected_counts


def test_pruning_thresholds_match_posterior():
    config = JaccardSearchConfig(tolerance=0.01)
    similarity = (np.arange(100_000) + 0.5) / 100_000

    def posterior_probability(matches, num_hashes):
        density = similarity**matches * (1 - similarity) ** (num_hashes - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    for num_hashes in (32, 96, 160):
        min_matches = config.least_matches(num_hashes)
        assert (
            posterior_probability(min_matches - 1, num_hashes)
            < 0.01
            <= posterior_probability(min_matches, num_hashes)
        )


@pytest.mark.parametrize(
    ("similarity", "fewest", "most"), [(0.8, 1, 1), (0.5, 0, 0.01)]
)
def test_pruner_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    similarity, fewest, most
):
    hashes = np.random.default_rng(0).integers(2**63, size=(600, 100), dtype=np.uint64)
    overlap = round(100 * similarity)
    left, right = (
        ShingleSets(hashes[:, :size].ravel(), np.full(600, size)).signatures(160)
        for size in (100, overlap)
    )
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)
    assert (
        fewest
        <= Pruner(JaccardSearchConfig()).survivors(left, right).sum() / 600
        <= most
    )


def test_skipping_redundant_pairs_preserves_connected_components():
    rng = random.Random(7)
    pruner = Pruner(JaccardSearchConfig())
    bases = [" ".join(words(rng, 100)) for _ in range(3)]
    texts = [edited(rng, rng.choice(bases), rng.randint(0, 7)) for _ in range(200)]
    signatures = ShingleSets.of(pa.array(texts)).signatures(160)
    for start in range(100, 110):
        sides = signatures[:100], signatures[start:]
        pair_masks = pruner.survivors(*sides), pruner.connecting(*sides)
        all_edges, reduced_edges = (
            (np.argwhere(mask) + [0, start]).tolist() for mask in pair_masks
        )
        assert connected_components(range(200), all_edges) == connected_components(
            range(200), reduced_edges
        )


def test_overlaps_of_common_and_rare_shingles_are_exact():
    rng = random.Random(6)
    base = " ".join(words(rng, 60))
    texts = [edited(rng, base, 3) for _ in range(150)]
    sets = ShingleSets.of(pa.array(texts))
    reference_sets = list(map(shingles, texts))
    assert sets[0:70].overlaps(sets[70:150]).tolist() == [
        [len(a & b) for b in reference_sets[70:]] for a in reference_sets[:70]
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_join_similar_documents_job_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    rows = (
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        queries.join_similar_documents(spark, input_dir).drop("kept").collect(),
        expected_classes(rows),
    )
