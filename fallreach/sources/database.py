"""Map layers to relational database tables and read such tables over JDBC.

Geometries are stored as EWKT (well-known text with an SRID) and arrays as JSON strings, so no spatial or
array support is needed. PostGIS databases use native geometry and array columns instead.
The JDBC driver jar must be on Spark's classpath. For writing, see `publication`.
"""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType

from fallreach.functions import geometry as G
from fallreach.functions.well_known import from_ewkt, from_wkb, geometry_type, to_ewkt
from fallreach.operators.shapes import declared_crs, with_column_once
from fallreach.session import unique_folder_path, is_local
from fallreach.sources import jdbc
from fallreach.sources.jdbc import Transaction, as_spelt, quoted, text_literal
from fallreach.sources.layers import Layer

URL_SETTING = "spark.fallreach.jdbcUrl"
POSTGIS_SETTING = "spark.fallreach.jdbcPostgis"
BATCH_SIZE = 5000

# The Simple Features metadata table that lists geometry columns. PostGIS maintains it automatically.
GEOMETRY_COLUMNS = "geometry_columns"

# Simple Features geometry type names. The generic type accepts any geometry.
GENERIC_GEOMETRY_TYPE = "Geometry"
GEOMETRY_TYPES = (
    GENERIC_GEOMETRY_TYPE,
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)

# Mapping from Spark types to SQL column types. Other types are stored as unbounded text.
_COLUMN_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "smallint": "SMALLINT",
    "tinyint": "SMALLINT",
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


class GeometryColumn(NamedTuple):
    """A geometry column definition: one of `GEOMETRY_TYPES` and an SRID, where 0 allows any SRID."""

    type: str
    srid: int

    @classmethod
    def fitting(cls, df: DataFrame) -> "GeometryColumn":
        """Infer the narrowest column definition that accepts every geometry in `df`."""
        geometries_df = df.filter(G.has_geometry())
        srid_col = expr("coalesce(geom.srid, 0)")
        types, min_srid, max_srid = geometries_df.agg(
            collect_set(geometry_type()), F.min(srid_col), F.max(srid_col)
        ).first()
        srid = (min_srid if min_srid == max_srid else 0) if types else declared_crs(df)
        return cls(
            (
                as_spelt(types[0], GEOMETRY_TYPES)
                if len(types) == 1
                else GENERIC_GEOMETRY_TYPE
            ),
            srid or 0,
        )

    def widened(self) -> "GeometryColumn":
        """Widen any type except Point to the generic type, since later loads may contain multipart geometries."""
        return (
            self if self.type == "Point" else self._replace(type=GENERIC_GEOMETRY_TYPE)
        )

    def is_broken(self) -> Column:
        """Return a predicate that is true for geometries that violate the declared type or SRID."""
        type_mismatch = lit(self.type != GENERIC_GEOMETRY_TYPE) & (
            geometry_type() != self.type.upper()
        )
        return G.has_geometry() & (
            type_mismatch
            | lit(self.srid != 0) & ~col("geom.srid").eqNullSafe(self.srid)
        )

    def __str__(self) -> str:
        return f"GEOMETRY({self.type}, {self.srid})" if self.srid else "GEOMETRY"


@dataclass(frozen=True)
class Database:
    """A JDBC database: its URL, connection properties, connection limit and whether it uses PostGIS.

    Tables are resolved in `schema`, or in the connection's default schema if it is not set.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    postgis: bool = False
    schema: str | None = None

    def transaction(self) -> AbstractContextManager[Transaction]:
        """Open a connection for a single transaction."""
        return jdbc.transaction(self.spark, self.url, self.properties)

    def find(self, transaction: Transaction, table: str) -> str | None:
        """Return the quoted, schema-qualified table name, or None if the table does not exist."""
        schema = transaction.schema(self.schema)
        resolved_name = schema and as_spelt(table, transaction.tables(schema))
        return quoted(schema, resolved_name) if resolved_name else None

    def require(self, transaction: Transaction, table: str) -> str:
        """Like `find`, but raise `LookupError` if the table does not exist."""
        if not (qualified_name := self.find(transaction, table)):
            raise LookupError(f"the database has no table {quoted(self.schema, table)}")
        return qualified_name

    def declaration(
        self, transaction: Transaction, table: str, column: str | None = None
    ) -> GeometryColumn | None:
        """Look up the registered definition of a geometry column, by default the table's first."""
        metadata_table = (
            GEOMETRY_COLUMNS
            if self.postgis
            else self.find(transaction, GEOMETRY_COLUMNS)
        )
        if not (metadata_table and (schema := transaction.schema(self.schema))):
            return None
        table = as_spelt(table, transaction.tables(schema)) or table
        predicate = f"f_table_schema = {text_literal(schema)} AND f_table_name = {text_literal(table)}"
        for name, geom_type, srid in transaction.rows(
            f"SELECT f_geometry_column, type, srid FROM {metadata_table} WHERE {predicate}"
        ):
            if name.lower() == (column or name).lower():
                return GeometryColumn(
                    as_spelt(geom_type, GEOMETRY_TYPES) or geom_type, int(srid)
                )
        return None

    def geometry_column(
        self, table: str, column: str | None = None
    ) -> GeometryColumn | None:
        """Look up a geometry column's current definition in a new transaction. See `declaration`."""
        with self.transaction() as transaction:
            return self.declaration(transaction, table, column)

    def _key_ranges(self, transaction: Transaction, table: str, key: str) -> list[str]:
        """Build partition predicates that split a table evenly across connections, even if its integer keys are skewed.

        Each boundary query resumes from the previous boundary, so the key's index is scanned only once in total.
        """
        partition_size = max(
            -(-transaction.number(f"SELECT COUNT(*) FROM {table}") // self.connections),
            1,
        )
        bounds = []
        while len(bounds) < self.connections - 1:
            query = f"SELECT {key} FROM {table} WHERE {key} {f'> {bounds[-1]}' if bounds else 'IS NOT NULL'} ORDER BY {key}"
            if (
                bound := transaction.number(
                    f"{query} OFFSET {partition_size - 1} ROWS FETCH FIRST 1 ROW ONLY"
                )
            ) is None:
                break
            bounds.append(bound)
        if not bounds:
            return ["1 = 1"]
        inner_ranges = (
            f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{key} <= {bounds[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} > {bounds[-1]}",
        ]

    def read(self, table: str, key: str = "id") -> DataFrame:
        """Read a table with its source column types, in parallel if `key` is an integer column."""
        reader = self.spark.read.option("fetchsize", BATCH_SIZE)
        with self.transaction() as transaction:
            qualified_name = self.require(transaction, table)
            unpartitioned_df = reader.jdbc(
                self.url, qualified_name, properties=self.properties
            )
            key = _column(unpartitioned_df, key, table)
            if not isinstance(unpartitioned_df.schema[key].dataType, IntegralType):
                return unpartitioned_df
            predicates = self._key_ranges(transaction, qualified_name, quoted(key))
        return reader.jdbc(
            self.url, qualified_name, predicates=predicates, properties=self.properties
        )


def _column(df: DataFrame, name: str, table: str) -> str:
    if not (resolved_name := as_spelt(name, df.columns)):
        raise LookupError(f"{table} has no column {name}, only {', '.join(df.columns)}")
    return resolved_name


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database. Tasks can only access it in local mode.

    It is stored in the shared folder if that is on a local file system, and in memory otherwise.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    folder_uri = urlparse(unique_folder_path(spark, "database"))
    subprotocol = "directory" if folder_uri.scheme in ("", "file") else "memory"
    return Database(spark, f"jdbc:derby:{subprotocol}:{folder_uri.path};create=true")


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database set in the session config, falling back to a new embedded database."""
    url = spark.conf.get(URL_SETTING, None)
    postgis = spark.conf.get(POSTGIS_SETTING, "false") == "true"
    return (
        Database(spark, url, postgis=postgis)
        if url
        else create_embedded_database(spark)
    )


def unique_table_name(prefix: str) -> str:
    """Return a table name with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _scalar_sql_type(dtype: str) -> str | None:
    return dtype.upper() if dtype.startswith("decimal") else _COLUMN_TYPES.get(dtype)


def postgis_types(
    df: DataFrame, geom_type: GeometryColumn | str | None = None
) -> dict[str, str]:
    """Map each column to its PostGIS type. `geom` uses `geom_type`, or by default the widened inferred type."""
    types = {
        name: (
            "TEXT[]" if dtype.startswith("array") else _scalar_sql_type(dtype) or "TEXT"
        )
        for name, dtype in df.dtypes
    }
    return (
        types | {"geom": str(geom_type or GeometryColumn.fitting(df).widened())}
        if "geom" in types
        else types
    )


def column_types(
    database: Database, df: DataFrame, geom_type: GeometryColumn | None = None
) -> dict[str, str]:
    """Map each column to its SQL type in the database's dialect."""
    if database.postgis:
        return postgis_types(df, geom_type)
    text_type = "CLOB" if database.url.startswith("jdbc:derby:") else "TEXT"
    return {name: _scalar_sql_type(dtype) or text_type for name, dtype in df.dtypes}


def array_literal(col_name: str) -> Column:
    """Format an array column as a PostgreSQL array literal, double-quoting every non-null element."""

    def quote_element(value: Column) -> Column:
        return coalesce(
            concat(lit('"'), regexp_replace(value, r'["\\]', r"\\$0"), lit('"')),
            lit("NULL"),
        )

    return concat(
        lit("{"),
        array_join(transform(col(col_name).cast("array<string>"), quote_element), ","),
        lit("}"),
    )


def to_database_rows(database: Database, df: DataFrame) -> DataFrame:
    """Serialize geometries, arrays and other nested columns to text for writing, and rename `id` to `source_id`."""

    def serialize_column(name: str, dtype: str) -> Column:
        if name == "geom":
            return to_ewkt()
        return (
            array_literal(name)
            if database.postgis and dtype.startswith("array")
            else to_json(name)
        )

    serialized_cols = {
        name: serialize_column(name, dtype)
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    }
    return df.withColumnRenamed("id", "source_id").withColumns(serialized_cols)


def create_table_sql(
    database: Database,
    table: str,
    df: DataFrame,
    not_null_cols: Sequence[str] = (),
    geom_type: GeometryColumn | None = None,
) -> str:
    """Build the CREATE TABLE statement for the output of `to_database_rows`, with `id` as the primary key.

    Columns in `not_null_cols` get a NOT NULL constraint.
    """
    types = column_types(database, df.withColumnRenamed("id", "source_id"), geom_type)
    column_defs = (
        f"{quoted(name)} {sql_type}{' NOT NULL' if name in not_null_cols else ''}"
        for name, sql_type in types.items()
    )
    return f'CREATE TABLE {quoted(database.schema, table)} ("id" BIGINT PRIMARY KEY, {", ".join(column_defs)})'


def _decode_geometry(df: DataFrame) -> DataFrame:
    """Parse the `geom` column from WKB, hex-encoded WKB or WKT."""
    if dict(df.dtypes)["geom"] == "binary":
        return with_column_once(df, "geom", from_wkb("geom"))
    is_hexadecimal = col("geom").startswith("0")
    encoded_cols = {
        "_binary": when(is_hexadecimal, unhex("geom")),
        "geom": when(~is_hexadecimal, col("geom")),
    }
    parsed_geom = coalesce(from_ewkt("geom"), from_wkb("_binary"))
    return with_column_once(df.withColumns(encoded_cols), "geom", parsed_geom).drop(
        "_binary"
    )


def read_layer_jdbc(
    database: Database,
    table: str,
    array_cols: Sequence[str] = (),
    key: str = "id",
    geom_col: str = "geom",
    srid: int | None = None,
) -> DataFrame:
    """Read a table as a layer, renaming its key and geometry columns to `id` and `geom`.

    Other columns keep their source types and are prefixed with `source_` if they collide with either name.
    `array_cols` names the string array columns written by `write_layer_jdbc`.
    Geometries may be WKB, EWKB, WKT or EWKT. A missing SRID falls back to `srid`, then to the SRID
    registered for the column in the database, and otherwise stays unset.
    """
    df = database.read(table, key)
    renames = {_column(df, key, table): "id", _column(df, geom_col, table): "geom"}
    collision_renames = {
        name: f"source_{name}"
        for name in df.columns
        if name.lower() in renames.values()
    }
    df = _decode_geometry(
        df.toDF(*((collision_renames | renames).get(name, name) for name in df.columns))
    )
    if srid is None:
        srid = (
            database.geometry_column(table, geom_col)
            or GeometryColumn(GENERIC_GEOMETRY_TYPE, 0)
        ).srid
    geom_with_srid = col("geom").withField(
        "srid", expr(f"coalesce(nullif(geom.srid, 0), {srid})")
    )
    parsed_arrays = (
        {}
        if database.postgis
        else {name: from_json(name, "array<string>") for name in array_cols}
    )
    return df.withColumns({"geom": geom_with_srid, **parsed_arrays})


def import_layer(
    database: Database,
    schema: str,
    table: str,
    key: str,
    geom_col: str,
    srid: int | None,
    target: Layer,
) -> DataFrame:
    """Overwrite the `target` layer with a database table written by any tool, and return the stored rows.

    The source table is not modified; see `read_layer_jdbc`.
    """
    return target.replace(
        read_layer_jdbc(
            replace(database, schema=schema), table, (), key, geom_col, srid
        )
    )
