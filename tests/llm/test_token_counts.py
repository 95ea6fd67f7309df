"""Tests for token attribution, checked against offsets from another tokenizer library with the same vocabulary."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from fallreach.llm import queries
from fallreach.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTIONS,
    attribute_tokens,
    join_fields,
    lead_and_paragraph_sections,
)
from fallreach.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    make_prose_rows,
)
from tests.support.rows import assert_rows_close, group_by

SCHEMA = f"doc_id long, text string, spans {SECTIONS}"


def count(table, sections, rule="largest_overlap"):
    return attribute_tokens(
        table, sections, vocabulary_path("byte_bpe_50k.tiktoken"), rule
    )


def expected_counts(rows, rule):
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    for doc_id, text, sections in rows:
        char_to_section = [
            i for i, (_, start, end) in enumerate(sections) for _ in range(start, end)
        ]
        spans, token_counts, crossing_counts = (
            tokenizer.encode(text or "").offsets,
            Counter(),
            Counter(),
        )
        for start, end in spans:
            overlaps = Counter(char_to_section[start:end])
            shares_by_rule = {
                "first_character": {char_to_section[start]: 1},
                "largest_overlap": {max(overlaps, key=overlaps.get): 1},
                "proportional": {
                    section: size / (end - start) for section, size in overlaps.items()
                },
            }
            token_counts.update(shares_by_rule[rule])
            crossing_counts.update(list(overlaps) if len(overlaps) > 1 else [])
        yield from (
            (doc_id, i, token_counts[i], crossing_counts[i], len(spans))
            for i in range(len(sections))
        )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attributes_tokens_to_sections_by_rule(spark, rule):
    rng, rows = random.Random(4), []
    for doc_id, text in make_prose_rows(30, longest=20_000) + EDGE_CASE_ROWS:
        boundaries = sorted(
            [0, len(text or ""), *(rng.randint(0, len(text or "")) for _ in range(9))]
        )
        rows.append(
            (doc_id, text, [("part", *bounds) for bounds in pairwise(boundaries)])
        )
    result_df = count(documents(spark, rows, SCHEMA), col("spans"), rule)
    columns = "doc_id", "section", "tokens", "crossing_tokens", "doc_tokens"
    assert_rows_close(result_df.select(*columns).collect(), expected_counts(rows, rule))


def test_gaps_overlaps_and_invalid_sections(spark):
    text = "one two three four"
    overlapping = [("late", 5, 99), ("early", 3, 7)]
    rows = [
        (1, text, overlapping),
        (2, text, None),
        (3, None, []),
        (4, text, [("bad", 3, None)]),
    ]
    result_df = count(documents(spark, rows, SCHEMA), col("spans")).select(
        "doc_id", "name", "start", "end", "tokens"
    )
    expected = [(1, None, 0, 3, 1), (1, "early", 3, 7, 1), (1, "late", 7, 18, 2)]
    expected += [(2, None, 0, 18, 4), (3, None, 0, 0, 0)]
    assert_rows_equal(
        result_df.collect(),
        [*expected, (4, None, 0, 3, 1), (4, "bad", 3, 3, 0), (4, None, 3, 18, 3)],
    )


def test_fields_are_encoded_together(spark):
    records_df = documents(
        spark,
        [(1, "inter", None, "national")],
        "doc_id long, head string, middle string, tail string",
    )
    result_df = count(
        join_fields(records_df, ["head", "middle", "tail"], ""), col("sections")
    )
    expected = [("head", 0, 1), ("middle", 0, 0), ("tail", 1, 1)]
    assert_rows_equal(
        result_df.select("name", "tokens", "crossing_tokens").collect(), expected
    )


def test_splits_text_into_lead_and_paragraphs(spark):
    text = "It costs 3.5 euros. Not much.\n\nThe end"
    actual = (
        count(documents(spark, [(1, text)]), lead_and_paragraph_sections())
        .orderBy("start")
        .collect()
    )
    expected = [
        ("lead", "It costs 3.5 euros. "),
        ("paragraph", "Not much.\n"),
        (None, "\n"),
        ("paragraph", "The end"),
    ]
    assert [(row.name, text[row.start : row.end]) for row in actual] == expected


def split_sections_by_line(text):
    first_sentence = re.match(r"[^\n]*?[.!?](?= |\n|\Z) *\n?", text)
    lead_end = first_sentence.end() if first_sentence else 0
    lines = re.compile(r"[^\n]+").finditer(text, lead_end)
    return [("lead", 0, lead_end)] * bool(lead_end) + [
        ("paragraph", line.start(), line.end() + 1) for line in lines
    ]


def test_splits_sections_for_many_texts_in_one_batch(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        "\n",
        *("".join(rng.choices("aé😀. \n", k=rng.randint(1, 14))) for _ in range(500)),
    ]
    result_df = (
        documents(spark, list(enumerate(texts)))
        .coalesce(1)
        .select("doc_id", lead_and_paragraph_sections())
    )
    assert dict(result_df.collect()) == {
        doc_id: split_sections_by_line(text or "") for doc_id, text in enumerate(texts)
    }


def test_empty_input(spark):
    assert count(documents(spark, []), lead_and_paragraph_sections()).collect() == []


def test_count_section_tokens_query(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    sections_by_doc = group_by(
        queries.count_section_tokens(spark, input_dir).collect(), lambda row: row.doc_id
    )
    assert sections_by_doc.keys() == texts.keys()
    for doc_id, sections in sections_by_doc.items():
        assert sum(row.tokens for row in sections) == sections[0].doc_tokens
        assert sum(row.end - row.start for row in sections) == len(texts[doc_id] or "")
