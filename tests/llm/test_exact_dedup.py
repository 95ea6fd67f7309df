"""Tests for the cuckoo filter and for exact deduplication, checked against a pure-Python group-by."""

import hashlib
import re
import uuid

import numpy as np

from fallreach.llm.cuckoo import DIGEST, CuckooFilter, DigestFilter
from fallreach.llm.exact_dedup import DuplicateIndex, exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    nulls_last,
    make_prose_rows,
)
from tests.support.rows import group_by


def digests(numbers):
    return np.array(
        [hashlib.sha256(str(number).encode()).digest() for number in numbers], DIGEST
    )


def expected_verdicts(rows):
    def sort_key(row):
        return -len(row[1] or ""), nulls_last(row[0])

    for content, group in group_by(
        rows, lambda row: re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")
    ).items():
        canonical, digest = (
            min(group, key=sort_key),
            hashlib.sha256(content.encode()).hexdigest(),
        )
        yield from (
            (
                row[0],
                canonical[0],
                len(group),
                sort_key(row) == sort_key(canonical),
                digest,
            )
            for row in group
        )


def test_filter_resizes_on_overflow_and_removes_only_deleted_keys():
    cuckoo_filter = CuckooFilter.with_room_for(10)
    for start in range(0, 60_000, 20_000):
        assert len(cuckoo_filter.insert(digests(range(start, start + 20_000)))) < 20
    assert cuckoo_filter.contains(digests(range(60_000))).all()
    assert cuckoo_filter.contains(digests(range(60_000, 160_000))).mean() < 3e-4
    cuckoo_filter.delete(digests([*range(30_000), *range(60_000, 160_000)]))
    assert cuckoo_filter.contains(digests(range(30_000, 60_000))).all()
    assert cuckoo_filter.contains(digests(range(30_000))).mean() < 3e-4
    assert np.count_nonzero(cuckoo_filter.slots) == len(cuckoo_filter.keys) == 30_000


def test_filter_reports_duplicates_within_batch():
    assert set(
        CuckooFilter.with_room_for(9).insert(digests([1, 2, 1, 3, *[4] * 50]))
    ) == set(digests([1, 4]))


def test_exact_duplicates_match_reference(any_scale):
    rows = make_prose_rows(40) + EDGE_CASE_ROWS
    rows += [
        (100 + doc_id, text.replace(" ", "\t \r" if doc_id % 2 else ""))
        for doc_id, text in rows[:10]
    ]
    rows += [
        (200, rows[0][1] + "!"),
        (201, rows[1][1].upper()),
        (202, rows[2][1].replace(" ", " ")),
    ]
    rows += [(doc_id, "a crowd of copies") for doc_id in (None, *range(400, 300, -1))]
    assert_rows_equal(
        exact_duplicates(documents(any_scale, rows)).collect(), expected_verdicts(rows)
    )


def test_index_stores_each_text_once_with_skewed_duplicates(scaled_out):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "only here"),
        *((doc_id, "a crowd of copies") for doc_id in range(300, 600)),
    ]
    index, _ = DuplicateIndex.empty(scaled_out).insert(documents(scaled_out, rows))
    entries = index.texts.selectExpr(
        "keeper.doc_id", "group_size", "lower(hex(digest))"
    ).collect()
    assert_rows_equal(
        entries,
        {
            (keep_id, size, digest)
            for _, keep_id, size, _, digest in expected_verdicts(rows)
        },
    )


def test_content_check_discards_filter_false_positives(spark, monkeypatch):
    original_insert = DigestFilter.insert
    monkeypatch.setattr(
        DigestFilter,
        "insert",
        lambda self, df: (original_insert(self, df)[0], df.select("digest").distinct()),
    )
    assert_rows_equal(
        exact_duplicates(documents(spark, EDGE_CASE_ROWS)).collect(),
        expected_verdicts(EDGE_CASE_ROWS),
    )


def test_index_supports_incremental_inserts_and_deletes(spark):
    first_batch = [(i, f"text {i}") for i in range(100)]
    second_batch = [(1000 + i, f"text{i}") for i in range(90, 600)]
    index_name = f"live_{uuid.uuid4().hex}"
    DuplicateIndex.empty(spark, digests_per_shard=15).insert(
        documents(spark, first_batch)
    )[0].save(index_name)
    index, result_df = DuplicateIndex.load(spark, index_name).insert(
        documents(spark, second_batch)
    )
    assert_rows_equal(
        result_df.collect(),
        (
            row
            for row in expected_verdicts(first_batch + second_batch)
            if row[0] >= 1000
        ),
    )
    assert index.digests.size == 600 and index.digests.shard_count >= 600 / 15
    index = index.delete(documents(spark, [(0, "text 5"), (0, "never seen")]))
    query_df = documents(
        spark, [(1, "text 5"), (2, "t e x t 6"), (3, "text 500"), (4, "new")]
    )
    assert_rows_equal(index.matches(query_df).collect(), [(2, 6), (3, 1500)])
    assert index.digests.size == 599


def test_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
