"""Tests for source mixing, checked against a slot-by-slot reference scheduler."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fallreach.llm import queries
from fallreach.llm.mixing import (
    SourceBlocks,
    order_by_mix,
    pfair_cycle,
    tempered_mix,
    compute_tempered_weights,
    to_integer_shares,
)
from fallreach.llm.pfair import Schedule
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    make_prose_rows,
)
from tests.support.rows import group_by

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {None: 0.15, "books": 0.25, "web": 0.6}


def make_rows_with_sources():
    rng = random.Random(1)
    sources = ["web", "web", "web", "books", "unwanted", None]
    return [
        (*row, rng.choice(sources))
        for row in make_prose_rows(120, longest=3000) + EDGE_CASE_ROWS
    ]


def earliest_deadline_first(weights, num_slots):
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    block_counts = Counter()
    for slot in range(num_slots):
        released = [
            name
            for name in exact_weights
            if math.floor(block_counts[name] / exact_weights[name]) <= slot
        ]
        selected = min(
            released,
            key=lambda name: math.ceil((block_counts[name] + 1) / exact_weights[name]),
        )
        yield slot, selected, block_counts[selected]
        block_counts[selected] += 1


def fair_shares(weights, capacities, num_slots):
    """Allocate slots by weight, redistributing any share beyond a source's capacity to the other sources."""
    shares, total_weight = {}, sum(weights.values())
    for name in sorted(weights, key=lambda name: capacities[name] / weights[name]):
        shares[name] = min(num_slots * weights[name] / total_weight, capacities[name])
        num_slots = num_slots - shares[name]
        total_weight = total_weight - weights[name]
    return shares


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_lag_stays_below_one_block(shares):
    block_counts = [0] * len(shares)
    for elapsed, (source, _) in enumerate(pfair_cycle(shares), 1):
        block_counts[source] += 1
        assert all(
            abs(count - Fraction(share * elapsed, sum(shares))) < 1
            for count, share in zip(block_counts, shares)
        )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=8),
    st.sampled_from([1, 10**16, 10**20]),
)
def test_schedule_can_start_at_any_slot(shares, scale):
    shares = [share * scale + i for i, share in enumerate(shares)]
    expected = earliest_deadline_first(
        {i: Fraction(share, sum(shares)) for i, share in enumerate(shares)}, 90
    )
    for slot, source, block in expected:
        assert next(Schedule(shares).play(slot, slot + 1))[:2] == (source, block)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 20)), min_size=1, max_size=8),
    st.integers(0, 20),
)
def test_redistributes_share_of_exhausted_source(sources, exponent):
    shares = [
        share * 10**exponent + i * exponent for i, (share, _) in enumerate(sources)
    ]
    capacities = [capacity for _, capacity in sources]
    block_counts = [0] * len(sources)
    schedule = Schedule(shares, capacities)
    for source, block, release, deadline, slot in schedule.play(0, sum(capacities)):
        assert (
            schedule.turns_before(slot) == block_counts
            and block == block_counts[source]
            and release <= slot < deadline
        )
        block_counts[source] += 1
        expected_shares = fair_shares(
            dict(enumerate(map(Fraction, shares))), capacities, slot + 1
        )
        assert all(
            abs(count - expected_shares[i]) < 1 for i, count in enumerate(block_counts)
        )
    assert block_counts == capacities


@pytest.mark.parametrize(
    "sizes", [[30], [20, 20, 20], [1, 12, 14, 90]], ids=["one", "equal", "uneven"]
)
def test_tempered_mix_preserves_all_documents(any_scale, sizes):
    sources = [f"source {i}" for i, size in enumerate(sizes) for _ in range(size)]
    docs_df = documents(
        any_scale,
        [(doc_id, "x" * 5000, source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )
    assert sorted(
        row.doc_id for row in order_by_mix(docs_df, tempered_mix(docs_df)).collect()
    ) == list(range(len(sources)))


def test_large_mix_schedules_exact_block_count_per_source(spark):
    sizes = {"web": 170_003, "books": 60_001, "letters": 43} | {
        f"site {n}": 1 + n % 3 for n in range(3000)
    }
    rows = [
        (doc_id, "x" * size, name) for doc_id, (name, size) in enumerate(sizes.items())
    ]
    total = sum(sizes.values())
    block_counts = Counter()
    mix_df = SourceBlocks(documents(spark, rows, SCHEMA), block_size=1).interleave(
        sizes, total
    )
    scheduled = sorted(
        mix_df.filter("slot IS NOT NULL").select("slot", "source", "block").collect()
    )
    assert Counter(source for _, source, _ in scheduled) == sizes
    assert [slot for slot, _, _ in scheduled] == list(range(total))
    for slot, source, block in scheduled:
        assert (
            block == block_counts[source]
            and block * total // sizes[source]
            <= slot
            < (block + 1) * total / sizes[source]
        )
        block_counts[source] += 1


def test_block_slots_match_reference_schedule(any_scale):
    rows = make_rows_with_sources()
    blocks = SourceBlocks(documents(any_scale, rows, SCHEMA), block_size=400)
    pieces = blocks.interleave(WEIGHTS | {"absent": 9}).collect()
    by_slot = group_by(
        (piece for piece in pieces if piece.slot is not None), lambda piece: piece.slot
    )
    *expected, (_, exhausted_source, missing_block) = earliest_deadline_first(
        WEIGHTS, len(by_slot) + 1
    )
    assert {
        (piece.slot, piece.source, piece.block)
        for group in by_slot.values()
        for piece in group
    } == set(expected)
    assert missing_block == blocks.counts[exhausted_source]
    for group in by_slot.values():
        offsets = [
            pos
            for piece in group
            for pos in range(piece.offset, piece.offset + piece.length)
        ]
        assert sorted(offsets) == list(range(len(offsets)))
        assert (
            len(offsets) == 400 or group[0].block == blocks.counts[group[0].source] - 1
        )
        assert all(piece.release <= piece.slot < piece.deadline for piece in group)
    covered = (
        (piece.doc_id, pos)
        for piece in pieces
        for pos in range(piece.start, piece.start + piece.length)
    )
    assert_rows_equal(
        covered,
        ((doc_id, pos) for doc_id, text, _ in rows for pos in range(len(text or "-"))),
    )


def test_pieces_report_effective_weight(any_scale):
    rows = [
        (1, "x" * 20, "letters"),
        (2, "y" * 40, "books"),
        (3, "z" * 120, "web"),
        (4, "-", "unwanted"),
    ]
    blocks = SourceBlocks(documents(any_scale, rows, SCHEMA), 10)
    pieces = (
        blocks.interleave_all({"letters": 1, "books": 1, "web": 2})
        .orderBy("block")
        .collect()
    )
    weights = {
        source: [piece.weight for piece in group]
        for source, group in group_by(pieces, lambda p: p.source).items()
    }
    assert weights == {
        "letters": [1 / 4] * 2,
        "books": [1 / 4] * 2 + [1 / 3] * 2,
        "web": [1 / 2] * 4 + [2 / 3] * 4 + [1] * 4,
        "unwanted": [None],
    }


def test_small_source_repeats_across_epochs(spark):
    rows = [(1, "x" * 30, "small"), (2, "y" * 900, "large")]
    mix_df = SourceBlocks(documents(spark, rows, SCHEMA), 10).interleave(
        {"small": 1, "large": 2}, epochs=3
    )
    small_source_blocks = (
        mix_df.filter("source = 'small'")
        .orderBy("slot")
        .select("epoch", "block")
        .collect()
    )
    assert small_source_blocks == [
        (epoch, block) for epoch in range(3) for block in range(3)
    ]


def test_returns_whole_documents_in_mix_order(any_scale):
    docs_df = documents(
        any_scale,
        [row for row in make_rows_with_sources() if row[0] not in (None, 9006, 9007)],
        SCHEMA,
    )
    mix_df = SourceBlocks(docs_df, 400).interleave(WEIGHTS)
    ordered_df = order_by_mix(
        docs_df, SourceBlocks(docs_df.repartition(5), 400).interleave(WEIGHTS)
    )
    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    first_pieces = (
        mix_df.filter("start = 0 AND slot IS NOT NULL")
        .orderBy("slot", "offset")
        .collect()
    )
    assert ordered_df.collect() == [docs_by_id[piece.doc_id] for piece in first_pieces]
    assert 0 < len(first_pieces) < len(docs_by_id)


def test_source_exceeds_share_by_less_than_one_block_plus_one_document(spark):
    rows = [(n, "x" * 400, "books") for n in range(6)] + [
        (10 + n, "x" * 3, "notes") for n in range(800)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    mix_df = SourceBlocks(docs_df, 10).interleave({"books": 1, "notes": 1})
    start_slots = dict(mix_df.filter("start = 0").select("doc_id", "slot").collect())
    ordered_rows = order_by_mix(docs_df, mix_df).collect()
    for num_slots in range(1, 481):
        prefix = ordered_rows[: sum(slot < num_slots for slot in start_slots.values())]
        for source, max_length in (("books", 400), ("notes", 3)):
            assert (
                -10
                < sum(len(row.text) for row in prefix if row.source == source)
                - 5 * num_slots
                < 10 + max_length
            )


def test_integer_shares_and_tempered_weights():
    assert to_integer_shares({"b": 0.3, "a": 0.45, "c": 0}) == {"a": 3, "b": 2}
    assert compute_tempered_weights({"a": 10_000, "b": 400, "c": 1}, 601) == {
        "a": 500,
        "b": 100,
        "c": 1,
    }
    with pytest.raises(ValueError, match="not negative"):
        to_integer_shares({"a": -1})


def test_empty_input(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert order_by_mix(empty_df, tempered_mix(empty_df)).collect() == []


def test_mix_sources_query(spark, data_dir):
    pieces = queries.mix_sources(spark, str(data_dir / "sf0.01")).collect()
    input_rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()
    by_source = group_by(input_rows, lambda row: row.source)
    counts = {
        name: math.ceil(sum(len(row.text or "-") for row in group) / 8192)
        for name, group in by_source.items()
    }
    assert {piece.slot for piece in pieces} == set(range(sum(counts.values())))
    assert sum(piece.start == 0 for piece in pieces) == len(input_rows)
    order = [
        source for _, source in sorted({(piece.slot, piece.source) for piece in pieces})
    ]
    assert Counter(order) == counts
    for end in range(len(order)):
        expected_shares = fair_shares(
            {name: math.sqrt(count) for name, count in counts.items()}, counts, end
        )
        assert all(
            abs(order[:end].count(source) - share) < 1
            for source, share in expected_shares.items()
        )


def test_budget_limits_mix_to_corpus_subset(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    pieces = tempered_mix(docs_df, budget=0.8).collect()
    order = [
        source
        for _, source in sorted(
            {(piece.slot, piece.source) for piece in pieces if piece.slot is not None}
        )
    ]
    assert {piece.slot for piece in pieces} == {None, *range(len(order))}
    assert sum(piece.start == 0 for piece in pieces) == docs_df.count()
    for source, share in Counter(order).items():
        assert all(
            abs(order[:end].count(source) - share * end / len(order)) < 1
            for end in range(len(order))
        )
