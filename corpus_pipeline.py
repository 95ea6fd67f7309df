"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Its result is written as Parquet to the shared directory, where the next stage reads it.
All stages treat null text as empty, read text of any length without truncation, accept extra columns of
any name, type or nullability, and return no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fallreach.llm import jaccard_join, line_dedup, mixing, packing, quality
from fallreach.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    load_training_labels,
    with_checksums,
)
from fallreach.llm.tokenizing import vocabulary_path
from fallreach.session import build_session, working_table
from fallreach.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using rules fitted on the labelled documents.

    Scoring depends only on the text, so duplicate rows get the same result and null ids have no effect.
    If the labels are missing or contain a single class, no rules can be fitted and all documents are kept.
    """
    return quality.filter_by_quality_score(
        docs, quality.fit_quality(docs, load_training_labels(spark, sf_dir, "quality"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least three documents, keeping them in the one with the largest id.

    Rows are kept even if all their lines are removed. Rows with the same id count as one document, as do all null ids.
    """
    return line_dedup.restore_document_schema(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group (nulls last).

    At most one copy of a duplicate row is kept. All empty and blank texts form one group.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave documents so that every contiguous range follows the weights of the sources not yet exhausted.

    Documents are never split, so a source can lag its target share by up to one block, or lead it by one block plus
    the remainder of one document. No rows are dropped. Null counts as its own source, and empty text has size 1.
    """
    return mixing.order_by_mix(docs, mixing.tempered_mix(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, numbered in the order written by the mixing stage.

    All rows are packed, including duplicates and null ids. Empty text produces only the end-of-document token.
    """
    tokenizer = vocabulary_path(PACKING_TOKENIZER)
    return with_checksums(
        packing.pack_sequences(docs, tokenizer, END_OF_DOCUMENT, order="stored")
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return one row per training sequence."""
    df = Tables(spark, sf_dir).as_stored("documents")
    for name, stage in STAGES:
        df = working_table(stage(spark, df, sf_dir), name)
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument(
        "output",
        help="a new folder for the sequences, with one subfolder for each length",
    )
    options = parser.parse_args()
    packing.write_buckets(run(build_session(), options.tables), options.output)


if __name__ == "__main__":
    main()
