"""Tests for winnowing, checked against a reference that hashes each k-gram from scratch and scans every window."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import coalesce, col, lit

from fallreach.llm.winnowing import (
    CHARACTERS,
    WinnowingConfig,
    format_fingerprint,
    fingerprint_documents,
    likeness,
    locate_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    make_prose_rows,
    table,
    words,
)
from tests.support.rows import explain_plan


def tokenize(text, config):
    pattern = (
        r"\S" if config.token == CHARACTERS else r"[^\s\U00002E80-\U00009FFF]{1,24}|\S"
    )
    return re.findall(pattern, (text or "").lower(), re.ASCII)


def gram_hash(token_hashes):
    acc = 0
    for token_hash in token_hashes:
        acc = (acc << 1 | acc >> 63) % 2**64 ^ token_hash
    return acc - (acc >> 63 << 64)


def rightmost_minima(hashes, window):
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window, 0) + 1)
    )
    return tuple(
        (pos, hashes[pos])
        for pos in sorted(
            {min(indices[::-1], key=hashes.__getitem__) for indices in windows}
        )
    )


def expected_fingerprint(text, config=WinnowingConfig()):
    token_hashes, k = [
        xxhash.xxh64_intdigest(token.encode(), 42) for token in tokenize(text, config)
    ], config.k
    token_hashes += [0] * (k - len(token_hashes))
    return rightmost_minima(
        [gram_hash(token_hashes[i : i + k]) for i in range(len(token_hashes) - k + 1)],
        config.window,
    )


def expected_similarity(left_text, right_text):
    a, b = (
        {value for _, value in expected_fingerprint(text)}
        for text in (left_text, right_text)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "winnowing",
    [WinnowingConfig(), WinnowingConfig(1, 1), WinnowingConfig(20, 13, CHARACTERS)],
)
def test_document_fingerprints_match_reference(spark, winnowing):
    short_rows = [
        (100 + count, " ".join(words(random.Random(count), count)))
        for count in range(45)
    ]
    rows = [
        *make_prose_rows(20, longest=30_000),
        *short_rows,
        (200, "la " * 70),
        (201, "x" * 500),
        *EDGE_CASE_ROWS,
    ]
    actual = fingerprint_documents(documents(spark, rows), winnowing).collect()
    expected = (
        (doc_id, expected_fingerprint(text, winnowing)) for doc_id, text in rows
    )
    assert_rows_equal(
        ((doc_id, tuple(map(tuple, fingerprint))) for doc_id, fingerprint in actual),
        expected,
    )


@pytest.mark.parametrize("window", [2, 4, 9])
def test_selects_rightmost_hash_on_ties(spark, window):
    rng = random.Random(window)
    rows = [
        ([rng.randint(-1, max_hash) for _ in range(size)],)
        for size in range(1, 40)
        for max_hash in (-1, 1, 6)
    ]
    hashes_df = table(spark, rows, "hashes array<long>")
    for hashes, selected in hashes_df.select(
        "hashes", WinnowingConfig(window=window).selected(col("hashes"))
    ).collect():
        assert tuple(map(tuple, selected)) == rightmost_minima(hashes, window)


def test_fingerprint_similarity_and_formatting(spark):
    text, other_text = (text for _, text in make_prose_rows(2, longest=400))
    pairs = [
        (text, text.upper().replace(" ", "\n ")),
        (text, text[:1500] + other_text),
        (text, other_text),
        (None, " "),
    ]
    left, right = (
        WinnowingConfig().fingerprint(coalesce(name, lit(""))) for name in "ab"
    )
    actual = (
        table(spark, pairs, "a string, b string")
        .select(likeness(left, right), format_fingerprint(left))
        .collect()
    )
    assert [row[0] for row in actual] == [expected_similarity(*pair) for pair in pairs]
    assert actual[0][0] == actual[3][0] == 1 > actual[1][0] > actual[2][0] == 0
    assert actual[0][1] == " ".join(
        f"{pos}:{value % 2**64:X}" for pos, value in expected_fingerprint(text)
    )


def test_locates_passage_at_guarantee_threshold_but_not_below_k(any_scale):
    rng, config = random.Random(3), WinnowingConfig()
    passage = [f"quoted{i}" for i in range(60)]
    quotes = {}
    for doc_id in range(120):
        length = config.guarantee if doc_id % 3 else config.k - 1
        start = rng.randrange(doc_id % 2 * 40 + 1)
        quotes[doc_id] = (
            words(rng, rng.randrange(50)),
            passage[start : start + length],
            words(rng, doc_id % 9),
        )
    rows = [
        (doc_id, " ".join(prefix + quote + suffix))
        for doc_id, (prefix, quote, suffix) in quotes.items()
    ]
    passages_df = documents(
        any_scale, [(7, " ".join(passage)), (8, None)], "passage_id long, text string"
    )
    matches = locate_passages(
        passages_df, documents(any_scale, rows + EDGE_CASE_ROWS)
    ).collect()
    assert_rows_equal(
        (row[:2] for row in matches), ((7, doc_id) for doc_id in quotes if doc_id % 3)
    )
    for row in matches:
        prefix, quote, _ = quotes[row.doc_id]
        assert len(prefix) <= row.start < row.end <= len(prefix + quote)


def test_fingerprinting_plan_has_no_python_udf_or_shuffle(spark):
    plan = explain_plan(fingerprint_documents(documents(spark, EDGE_CASE_ROWS)))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_and_invalid_k(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        WinnowingConfig(k=64)
