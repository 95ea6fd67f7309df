"""Predefined corpus jobs. Each takes a SparkSession and a folder of tables and returns a flat DataFrame."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_json

from fallreach.llm import (
    chat,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    pivot_index,
    quality,
    token_counts,
    toxicity,
)
from fallreach.llm.sampling import in_fold
from fallreach.llm.tokenizing import vocabulary_path
from fallreach.sources.tables import Tables

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Maps each label to (held-out fold, number of folds). The fold is excluded from training for use in evaluation.
HELD_OUT_FOLDS = {"toxic": (0, 5), "quality": (1, 3)}


def read_duckdb_sql(name: str) -> str:
    """Read a bundled `.sql` file. These files define some of the jobs' results in DuckDB SQL."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    return Tables(spark, folder).as_stored(table_name)


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` aliased to `label`, excluding that label's held-out fold."""
    return (
        _read_table(spark, folder, "labels")
        .filter(~in_fold(*HELD_OUT_FOLDS[label_col]))
        .select("doc_id", col(label_col).alias("label"))
    )


def _to_predictions(scores: DataFrame, label_col: str) -> DataFrame:
    held_out = in_fold(*HELD_OUT_FOLDS[label_col]).alias("held_out")
    return scores.select(
        "doc_id", held_out, "score", expr("int(score >= 0.5) AS predicted")
    )


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Return packed sequences with the token checksum `ids_crc32`. Each chunk fills its sequence from `offset` 0."""
    chunk_exprs = [
        "doc_id",
        "start",
        "length",
        "crc32(tokens) AS ids_crc32",
        "doc_tokens",
    ]
    return sequences.selectExpr(
        *chunk_exprs, "sequence_id", "0L AS offset", "bucket", "batch", "tokens"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per training sequence of up to 4096 tokens, with its position in the document and its batch."""
    tokenizer = vocabulary_path(PACKING_TOKENIZER)
    return with_checksums(
        packing.pack_sequences(_read_table(spark, folder), tokenizer, END_OF_DOCUMENT)
    ).drop("tokens")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document chunk, with its slot in a mix that weights sources by the square root of their size.

    `weight` is the share of the chunk's source among the sources not yet exhausted at that slot.
    """
    return mixing.tempered_mix(_read_table(spark, folder)).drop("row_key")


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per conversation that no other conversation extends, rendered as ChatML with its training spans."""
    rendered = chat.format_conversations(_read_table(spark, folder, "conversations"))
    return rendered.withColumn("trained_spans", to_json("trained_spans"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, identifying the canonical copy among texts that differ only in whitespace."""
    return exact_dedup.exact_duplicates(_read_table(spark, folder))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, with the number of boilerplate lines dropped and a hash of the remaining text."""
    return line_dedup.drop_repeated_lines(
        _read_table(spark, folder).select("doc_id", "text")
    ).selectExpr(
        "row.doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(kept_text, 256) AS kept_sha256",
    )


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each document's lead sentence and one per paragraph, with the tokens attributed to it."""
    vocabulary = vocabulary_path(COUNTING_VOCABULARY)
    return token_counts.attribute_tokens(
        _read_table(spark, folder),
        token_counts.lead_and_paragraph_sections(),
        vocabulary,
    )


def find_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per embedding, with its same-label matches (cosine threshold 0.98) and connected component."""
    return pivot_index.find_near_duplicate_vectors(
        _read_table(spark, folder, "embeddings"), within="label"
    )


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, with its matches (Jaccard threshold 0.8 on five-word shingles) and its class."""
    return jaccard_join.compute_jaccard_classes(_read_table(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, with the probability that it is toxic and whether its label was held out."""
    documents = _read_table(spark, folder)
    model = toxicity.fit_toxicity(
        documents, load_training_labels(spark, folder, "toxic")
    )
    return _to_predictions(toxicity.score_toxicity(documents, model), "toxic")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document, with the probability that it is good and whether its label was held out."""
    documents = _read_table(spark, folder)
    model = quality.fit_quality(
        documents, load_training_labels(spark, folder, "quality")
    )
    return _to_predictions(quality.score_quality(documents, model), "quality")
