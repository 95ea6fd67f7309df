"""Write and read layers as files in PostgreSQL's COPY text format.

Executors write the files in parallel without connecting to a database. A dump is a folder containing:

    data/part-*.txt    one line per row, in UTF-8
    definition.sql     creates the PostGIS table if it does not exist; written last as the completion marker
    copy.sql           the COPY statement that loads one data file from standard input
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    unhex,
    when,
)

from fallreach.functions.well_known import from_wkb, to_ewkb_hex
from fallreach.sources import files
from fallreach.sources.database import array_literal, postgis_types
from fallreach.sources.jdbc import quoted

log = logging.getLogger(__name__)

# The COPY text format's null marker and its escape sequences for field and line delimiters.
NULL_FIELD = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

_ARRAY_ELEMENT = r'(?s)"(?:[^"\\]++|\\.)*+"|NULL'


def escape_field(text: Column) -> Column:
    """Escape a string column for the COPY text format, encoding nulls as `NULL_FIELD`."""
    for char, escape_sequence in {"\\": r"\\", **ESCAPES}.items():
        text = replace(text, lit(char), lit(escape_sequence))
    return coalesce(text, lit(NULL_FIELD))


def unescape_field(col_name: str) -> Column:
    """Decode a column of COPY text fields. Inverse of `escape_field`."""

    def unescape_segment(segment: Column) -> Column:
        for char, escape_sequence in ESCAPES.items():
            segment = replace(segment, lit(escape_sequence), lit(char))
        return segment

    return when(
        col(col_name) != NULL_FIELD,
        array_join(transform(split(col_name, r"\\\\"), unescape_segment), "\\"),
    )


def _serialize_column(name: str, dtype: str) -> Column:
    if name == "geom":
        return to_ewkb_hex(name)
    return (
        array_literal(name) if dtype.startswith("array") else col(name).cast("string")
    )


def _deserialize_column(name: str, dtype: str) -> Column:
    def unquote_element(element: Column) -> Column:
        return when(element != "NULL", regexp_replace(element, r'(?s)\\(.)|"', "$1"))

    if name == "geom":
        return from_wkb(name)
    if dtype.startswith("array"):
        return transform(
            regexp_extract_all(unescape_field(name), lit(_ARRAY_ELEMENT), 0),
            unquote_element,
        ).cast(dtype)
    return unescape_field(name).cast(dtype)


def write_dump(
    df: DataFrame, folder: str, table: str, geom_type: str | None = None
) -> int:
    """Write a layer as a new dump for `table` and return the number of rows written.

    The database generates `id`, so an existing `id` column is renamed to `source_id`. `geom_type` is the SQL
    type of the geometry column, inferred from the data by default. Fails if `folder` already contains a dump.
    """
    df, observation = df.withColumnRenamed("id", "source_id"), Observation()
    lines_df = df.select(
        concat_ws(
            "\t", *(escape_field(_serialize_column(*column)) for column in df.dtypes)
        ).alias("line")
    )
    lines_df.observe(observation, expr("count(*) AS rows")).write.text(
        f"{folder}/data", "none", "\n"
    )
    column_defs = "".join(
        f",\n    {quoted(name)} {sql_type}"
        for name, sql_type in postgis_types(df, geom_type).items()
    )
    column_names = ", ".join(map(quoted, df.columns))
    statements = {
        "copy": f"COPY {quoted(table)} ({column_names}) FROM STDIN WITH (FORMAT text, ENCODING 'UTF8')",
        "definition": f"CREATE TABLE IF NOT EXISTS {quoted(table)} (\n    id SERIAL PRIMARY KEY{column_defs}\n)",
    }
    for name, statement in statements.items():
        files.write_text(df.sparkSession, f"{folder}/{name}.sql", f"{statement};\n")
    rows_written = observation.get["rows"]
    log.info("wrote %d rows to %s", rows_written, folder)
    return rows_written


def read_fields(spark: SparkSession, folder: str, column_names: list[str]) -> DataFrame:
    """Read a dump and split each line into named string columns, without unescaping them."""
    lines_df = spark.read.text(f"{files.literal(folder)}/data", lineSep="\n")
    fields_df = lines_df.select(split("value", "\t").alias("fields"))
    return fields_df.select(
        *(col("fields")[index].alias(name) for index, name in enumerate(column_names))
    )


def read_dump(spark: SparkSession, folder: str, dtypes: dict[str, str]) -> DataFrame:
    """Read a dump as a layer. `dtypes` maps column names to Spark types, in the dump's column order."""
    fields_df = read_fields(spark, folder, list(dtypes)).withColumn(
        "geom", unhex(unescape_field("geom"))
    )
    return fields_df.select(
        *(
            _deserialize_column(name, dtype).alias(name)
            for name, dtype in dtypes.items()
        )
    )
