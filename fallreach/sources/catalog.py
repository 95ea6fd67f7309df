"""Store layers as Parquet tables in the Spark catalog, queryable with plain SQL without this package.

Each write goes to a new folder under the schema's location, and the table is only repointed afterwards.
As a result, a failed write leaves the previous table readable, a table can be replaced by a query that
reads from it, and no data is ever deleted. Concurrent writes to the same table are not supported.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fallreach.session import unique_folder_path
from fallreach.sources.layers import LayerExistsError

log = logging.getLogger(__name__)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Schema:
    """A schema in the session's current catalog."""

    spark: SparkSession
    name: str

    def create_if_absent(self, location: str | None = None) -> "Schema":
        """Create the schema if it does not exist, at `location` or by default in the warehouse directory."""
        location_clause = f" LOCATION {_quote_string(location)}" if location else ""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)}{location_clause}"
        )
        return self

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return _quote_identifier(self.name, table)

    def tables(self) -> list[str]:
        """Return the sorted table names in this schema, excluding temporary views."""
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        """Read the current contents of a table."""
        return self.spark.table(self.qualified(table))

    def require_absent(self, *tables: str) -> None:
        """Raise `LayerExistsError` if any of the tables already exists."""
        if existing_tables := [
            table
            for table in tables
            if self.spark.catalog.tableExists(self.qualified(table))
        ]:
            raise LayerExistsError(
                f"the schema {self.name} already has {', '.join(existing_tables)}"
            )

    def write(self, table: str, df: DataFrame, replace: bool = False) -> None:
        """Write `df` as a table. Fails if the table exists, unless `replace` is set.

        An unpartitioned, unbucketed Parquet table with the same columns is repointed atomically. Any other table
        is dropped and recreated. It must be external, since dropping a managed table would delete its files.
        """
        qualified_name = self.qualified(table)
        if not replace:
            self.require_absent(table)
        metadata = (
            self._details(f"TABLE EXTENDED {qualified_name}")
            if replace and self.spark.catalog.tableExists(qualified_name)
            else {}
        )
        has_flat_layout = not metadata.keys() & {
            "# Partition Information",
            "Num Buckets",
        }
        is_compatible = (
            has_flat_layout
            and metadata.get("Provider", "").lower() == "parquet"
            and self.read(table).dtypes == df.dtypes
        )
        if metadata and not is_compatible and metadata["Type"] != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} has another layout and is not an external table; drop it first"
            )

        folder = f"{self._details(f'SCHEMA {_quote_identifier(self.name)}')['Location']}/{table}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        if is_compatible:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_string(folder)}"
            )
        else:
            if metadata:
                self.spark.sql(f"DROP TABLE {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} USING parquet LOCATION {_quote_string(folder)}"
            )
        log.info("stored %s at %s", qualified_name, folder)

    def _details(self, target: str) -> dict[str, str]:
        return {
            row[0]: row[1] for row in self.spark.sql(f"DESCRIBE {target}").collect()
        }


def create_unique_schema(spark: SparkSession, prefix: str) -> Schema:
    """Create a uniquely named schema located in the shared folder."""
    return Schema(spark, f"{prefix}_{uuid.uuid4().hex[:12]}").create_if_absent(
        unique_folder_path(spark, prefix)
    )
