"""Tests for the perfect hash and for line deduplication, checked against a pure-Python reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from fallreach.llm.line_dedup import (
    LineIndex,
    restore_document_schema,
    drop_repeated_lines,
)
from fallreach.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    make_prose_rows,
)

FOOTER = "All rights are reserved here."


def expected_texts(rows):
    """Yield each row's ID, deduplicated text, original line count and dropped line count."""

    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_hash_is_minimal_perfect_and_compact(count):
    high = np.arange(count, dtype=np.uint64) // 7
    low = np.arange(count, dtype=np.uint64) % 7
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * count + 64


def test_drop_repeated_lines_matches_reference(any_scale):
    rng = random.Random(2)
    shared_lines = [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        f" {FOOTER}",
        "",
    ]
    rows = [
        (doc_id, "\n".join([*rng.choices(shared_lines, k=2), text, FOOTER]))
        for doc_id, text in make_prose_rows(60)
    ]
    rows += [
        (100, "only two documents have this\n" * 3),
        (101, "only two documents have this"),
        (None, FOOTER),
    ]
    rows += [
        (doc_id, "three documents have only this\nthree documents have only this")
        for doc_id in (110, 112, 111)
    ]
    rows += EDGE_CASE_ROWS + EDGE_CASE_ROWS
    result_df = drop_repeated_lines(documents(any_scale, rows), lines_per_task=100)
    columns = "row.doc_id", "kept_text", "n_lines", "size(dropped_lines)"
    assert_rows_equal(result_df.selectExpr(*columns).collect(), expected_texts(rows))


def test_index_deduplicates_new_batch_and_preserves_schema(spark):
    indexed_rows = [
        (doc_id, f"{text}\n{FOOTER}")
        for doc_id, text in make_prose_rows(5, longest=900)
    ]
    index = LineIndex.of(documents(spark, indexed_rows))
    unseen_text = "\n".join(
        f"a line that the index never saw, number {i}" for i in range(2000)
    )
    batch_df = documents(
        spark,
        [(7, f"{FOOTER}\n{unseen_text}", 0), (8, None, None)],
        "doc_id long, text string, n_chars int",
    )
    cleaned_df = restore_document_schema(index.clean(batch_df))
    assert cleaned_df.dtypes == batch_df.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_chars").collect(),
        [(7, unseen_text, len(unseen_text)), (8, None, None)],
    )


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
