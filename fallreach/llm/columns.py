"""Column conventions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def row_key() -> Column:
    """Return a 16-byte digest of id and text, which distinguishes documents even with null or duplicate ids."""
    return unhex(md5(concat(whole_text("doc_id"), lit(":"), whole_text()))).alias(
        "row_key"
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's `row_key`, with its columns nested in a `row` struct to avoid name collisions."""
    return documents.select(row_key(), struct("*").alias("row"))
