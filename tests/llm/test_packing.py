"""Tests for sequence packing, checked against direct tokenizer output."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fallreach.llm import queries, tokenizing
from fallreach.llm.packing import pack_sequences, write_buckets
from fallreach.llm.tokenizing import IdEncoder, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    make_prose_rows,
)
from tests.support.rows import group_by

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(WORDS)))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(2 ** ((len(ids) - start).bit_length() - 1), max_length)
            yield doc_id, len(ids), start, length, np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def test_packs_each_token_once_and_fills_batches(spark, tmp_path):
    rows = make_prose_rows(60) + EDGE_CASE_ROWS
    packed_df = pack_sequences(
        documents(spark, rows),
        vocabulary_path(WORDS),
        2,
        longest=256,
        batch_tokens=1024,
    )
    pieces = packed_df.collect()
    assert_rows_equal((piece[:5] for piece in pieces), expected_pieces(rows, 256))
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    for bucket, group in group_by(pieces, lambda piece: piece.bucket).items():
        assert {piece.length for piece in group} == {2**bucket}
        batches = [
            piece.batch for piece in sorted(group, key=lambda piece: piece.sequence_id)
        ]
        assert batches == [rank * 2**bucket // 1024 for rank in range(len(group))]
    write_buckets(packed_df, str(tmp_path / "buckets"))
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={2**bucket}" for bucket in range(9)
    }


def test_sequences_are_independent_of_partitioning(spark):
    docs_df = documents(spark, make_prose_rows(40, longest=500))
    assert_rows_equal(
        *(
            pack_sequences(docs_df.repartition(n), vocabulary_path(WORDS), 2).collect()
            for n in (1, 5)
        )
    )


def test_stored_order_sorts_part_files_numerically(any_scale, tmp_path):
    files = [(7, 0), (7, 999), (7, 1000), (20_000, 0), (99_999, 0), (100_000, 0)]
    for i, (task_id, file_number) in enumerate(files):
        ids = range(100 * i + 3 + i, 100 * i, -1)
        file_name = f"part-{task_id:05d}-c0ffee12-c123-c{file_number:03d}.zstd.parquet"
        pq.write_table(
            pa.table({"doc_id": ids, "text": [""] * len(ids)}), tmp_path / file_name
        )
    packed_df = pack_sequences(
        any_scale.read.parquet(str(tmp_path)), vocabulary_path(WORDS), 2, order="stored"
    )
    expected_ids = [
        doc_id
        for i in range(len(files))
        for doc_id in range(100 * i + 3 + i, 100 * i, -1)
    ]
    assert sorted(packed_df.select("sequence_id", "doc_id").collect()) == list(
        enumerate(expected_ids)
    )


def test_empty_input_and_invalid_max_length(spark):
    assert (
        pack_sequences(documents(spark, []), vocabulary_path(WORDS), 2).collect() == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents(spark, []), vocabulary_path(WORDS), 2, longest=100)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    encoder = IdEncoder(vocabulary_path(name).read_text())
    reference = Tokenizer.from_file(str(vocabulary_path(name)))
    edge_cases = [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        " ",
        "́",
        "'s",
        "Σ",
        "İ",
        "ab",
        "7",
        "<|endoftext|>",
        "<|",
        "!",
    ]

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(edge_cases) | st.text(max_size=2)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, counts = encoder(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()


def test_pack_documents_query(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    rows = (
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    columns = "doc_id", "doc_tokens", "start", "length", "ids_crc32", "offset"
    result_df = queries.pack_documents(spark, input_dir).select(*columns)
    assert_rows_equal(
        result_df.collect(),
        [(*piece, zlib.crc32(ids), 0) for *piece, ids in expected_pieces(rows, 4096)],
    )
