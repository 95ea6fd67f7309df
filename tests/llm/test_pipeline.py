"""Tests for the corpus pipeline, checking each stage against a reference implementation."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    make_prose_rows,
    random_prose,
    table,
)
from tests.llm.test_classifiers import make_junk_text
from tests.llm.test_jaccard_join import expected_classes
from tests.llm.test_line_dedup import FOOTER, expected_texts
from tests.llm.test_packing import expected_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, rows, labels):
    rng = random.Random(0)
    sources = ["web"] * 8 + ["books", None]
    doc_rows = [
        (doc_id, text, None, rng.choice(sources), len(text or ""))
        for doc_id, text in rows
    ]
    documents(spark, doc_rows, SCHEMA).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


@pytest.fixture
def stored_stages(monkeypatch):
    """Capture the tables written during a pipeline run, keyed by stage name."""
    outputs = {}
    write_table = corpus_pipeline.working_table
    monkeypatch.setattr(
        corpus_pipeline,
        "working_table",
        lambda df, name: outputs.setdefault(name, write_table(df, name)),
    )
    return outputs


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, stored_stages):
    rng = random.Random(11)
    good_texts = [
        random_prose(rng, rng.randint(40, 400)) + f"\n{FOOTER}" * (i % 3 == 0)
        for i in range(240)
    ]
    good_texts += [
        text.replace("\n", " ") + " So it is." for text in good_texts[1:60:3]
    ]
    junk_texts = [make_junk_text(rng, text) for text in good_texts[:90]]
    labels = [
        (doc_id, int(doc_id < len(good_texts)))
        for doc_id in range(len(good_texts + junk_texts))
    ]
    write_tables(
        spark, tmp_path, [*enumerate(good_texts + junk_texts), *EDGE_CASE_ROWS], labels
    )
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()

    stage_dfs = [stored_stages[name] for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        for df in stage_dfs
    )
    filtered, cleaned, deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )
    assert {doc_id for doc_id, _ in filtered} & set(dict(labels)) == set(
        range(len(good_texts))
    )
    assert_rows_equal(
        ((doc_id, text or "") for doc_id, text in cleaned),
        (row[:2] for row in expected_texts(filtered)),
    )
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()
    assert {doc_id for doc_id, _ in deduped} == {
        class_id for _, class_id, *_ in expected_classes(cleaned)
    }
    assert len(deduped) <= len(cleaned) - 20 and Counter(mixed) == Counter(
        deduped
    ) < Counter(cleaned)
    pieces = (
        (row.doc_id, row.doc_tokens, row.start, row.length, row.tokens)
        for row in sequences
    )
    assert_rows_equal(pieces, expected_pieces(mixed, 4096))

    bucket_order = [
        row.doc_id
        for row in sorted(sequences, key=lambda row: row.sequence_id)
        if row.length == 128
    ]
    mix_order = (
        stage_dfs[3]
        .orderBy("_metadata.file_name", "_metadata.row_index")
        .select("doc_id")
        .collect()
    )
    assert bucket_order == [doc_id for (doc_id,) in mix_order if doc_id in bucket_order]


def test_scaled_out_pipeline_handles_edge_cases_map_column_and_all_negative_labels(
    scaled_out, tmp_path, stored_stages
):
    rows = [
        *make_prose_rows(12, longest=120_000),
        *[(50, f"A row that is stored very often.\n{FOOTER}")] * 40,
        *EDGE_CASE_ROWS,
    ]
    rows += [(60 + i, f"{FOOTER}\nnote {i}") for i in range(3)]
    write_tables(scaled_out, tmp_path, rows, [(doc_id, 0) for doc_id in range(12)])
    docs_df = scaled_out.read.parquet(f"{tmp_path}/documents.parquet").selectExpr(
        "*", "map('from', source) AS meta"
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = corpus_pipeline.working_table(
            stage(scaled_out, docs_df, str(tmp_path)), name
        )

    *stage_dfs, _ = stored_stages.values()
    filtered, cleaned, deduped, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs
    )
    assert_rows_equal(filtered, rows)
    assert_rows_equal(
        ((doc_id, text or "") for doc_id, text in cleaned),
        (row[:2] for row in expected_texts(rows)),
    )
    assert {doc_id for doc_id, _ in deduped} == {
        class_id for _, class_id, *_ in expected_classes(cleaned)
    }
    assert Counter(mixed) == Counter(set(deduped))
    assert stored_stages["source_mix"].filter("NOT meta['from'] <=> source").isEmpty()
    pieces = docs_df.select(
        "doc_id", "doc_tokens", "start", "length", "tokens"
    ).collect()
    assert_rows_equal(pieces, expected_pieces(mixed, 4096))


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
