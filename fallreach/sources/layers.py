"""Versioned Parquet layers with atomic append and replace.

Each write goes to a new numbered subfolder and is committed only once Spark writes its success
marker. A layer consists of its latest committed `base` folder plus the subsequent `more` (append)
folders. As a result, a failed write leaves the previous version readable, a job can overwrite the
layer it is reading, and nothing is ever deleted. Parquet files written to the path by an external
tool are treated as the initial base. A `fromN` folder supersedes the `more` folders from version N
onward, which allows small appends to be compacted. Concurrent writers are not supported.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from fallreach.functions.well_known import from_wkb, from_wkt
from fallreach.operators.shapes import set_crs, with_column_once
from fallreach.session import unique_folder_path
from fallreach.sources import files

log = logging.getLogger(__name__)

WRITE_MODES = ("create", "create_if_absent", "append", "replace")

# Write folders are named NUMBER-KIND-TOKEN or NUMBER-KIND-TOKEN-LABEL.
_WRITE_NAME_PATTERN = re.compile(r"(\d+)-(base|more|from\d+)-\w+-?(.*)")

# Prefix that marks a source as a catalog table or view rather than a path.
TABLE_PREFIX = "table:"


class LayerExistsError(FileExistsError):
    """Raised when creating a layer at a path that already contains one."""


class _Write(NamedTuple):
    number: int
    kind: str
    label: str
    folder: str

    @property
    def first_number(self) -> int:
        """The earliest version number covered by this write."""
        if self.kind.startswith("from"):
            return int(self.kind.removeprefix("from"))
        return self.number if self.kind == "more" else 0


class Layer:
    """A versioned Parquet dataset stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schema = None

    def _listing(self) -> tuple[list[_Write], list[str]]:
        """List all writes, committed or not, newest first, and the paths of any external data."""
        writes, external_paths = [], []
        for path in files.list_data_files(self.spark, self.path):
            if match := _WRITE_NAME_PATTERN.fullmatch(name := path.rpartition("/")[2]):
                writes.append(
                    _Write(int(match[1]), match[2], match[3], f"{self.path}/{name}")
                )
            else:
                external_paths.append(path)
        return sorted(writes, reverse=True), external_paths

    def _begun(self) -> list[_Write]:
        """List all writes, committed or not, newest first. External data is treated as version 0."""
        writes, external_paths = self._listing()
        return [*writes, _Write(0, "base", "", self.path)] if external_paths else writes

    def _is_complete(self, write: _Write) -> bool:
        return write.folder == self.path or files.exists(
            self.spark, f"{write.folder}/_SUCCESS"
        )

    def _writes(self, label: str | None = None) -> Iterator[_Write]:
        """Iterate over committed writes, newest first. Success markers are checked lazily."""
        return (
            write
            for write in self._begun()
            if label in (None, write.label) and self._is_complete(write)
        )

    def _current(self) -> list[_Write]:
        """Return the writes in the current version, oldest first. Superseded folders are not accessed."""
        current = []
        for write in self._begun():
            if (
                not current or write.number < current[-1].first_number
            ) and self._is_complete(write):
                current.append(write)
        return current[::-1]

    def exists(self) -> bool:
        """Return whether the layer has any committed write."""
        return any(self._writes())

    def revision(self) -> int:
        """Return the current version number, which increases with each committed write."""
        return next((write.number for write in self._writes()), 0)

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {write.label for write in self._writes() if write.label}

    def last_label(self) -> str:
        """Return the label of the latest committed write, or an empty string if there is none."""
        return next((write.label for write in self._writes()), "")

    def folders(self) -> list[str]:
        """Return the folders in the current version, oldest first, for use by external tools."""
        return [write.folder for write in self._current()]

    def superseded_folders(self) -> list[str]:
        """Return the folders of previous versions, which the layer's owner may archive or delete."""
        current = self._current()
        return [write.folder for write in self._writes() if write not in current]

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """Read a snapshot of the layer, or only the given `folders`. Later writes do not affect the result."""
        folders = folders or self.folders()
        if not folders:
            raise FileNotFoundError(f"no layer is stored at {self.path}")
        dfs = []
        if self.path in folders:
            external_paths = map(files.literal, self._listing()[1])
            read_options = (
                {"basePath": self.path}
                if files.is_folder(self.spark, self.path)
                else {}
            )
            dfs.append(self.spark.read.options(**read_options).parquet(*external_paths))
        if managed_paths := [
            files.literal(folder) for folder in folders if folder != self.path
        ]:
            dfs.append(self.spark.read.load(managed_paths, "parquet", self._schema))
            self._schema = dfs[-1].schema
        return reduce(DataFrame.unionByName, dfs)

    def publish(self, view: str) -> None:
        """Create or replace a catalog view over the current snapshot, so it can be queried by name in SQL."""
        folders = self.folders()
        if self.path in folders or not folders:
            raise ValueError(f"replace the layer at {self.path} before publishing it")
        names = ",".join(files.literal(folder.rpartition("/")[2]) for folder in folders)
        pattern = f"{files.literal(self.path)}/{{{names}}}".replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{pattern}`"
        )

    def write(
        self,
        df: DataFrame,
        mode: str = "create",
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> int | None:
        """Write `df` atomically and return the number of rows written.

        If the layer exists, `create` raises and `create_if_absent` skips the write. `append` and
        `replace` create the layer if needed. A write whose `label` is already committed is also
        skipped, which makes retries idempotent. A skipped write returns None.
        Layers written with `partition_by` do not support appends.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        latest = next(self._writes(), None)
        if latest and mode == "create":
            raise LayerExistsError(f"a layer is already stored at {self.path}")
        if latest and mode == "create_if_absent" or label and any(self._writes(label)):
            return None
        is_append = bool(latest) and mode == "append"
        if is_append and sorted(df.dtypes) != sorted(self.read([latest.folder]).dtypes):
            raise ValueError(
                f"the columns differ from those of the layer at {self.path}"
            )
        return self._store(
            df,
            latest.number + 1 if latest else 1,
            "more" if is_append else "base",
            label,
            partition_by,
        )

    def rewrite_latest(
        self, count: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically compact the latest `count` folders into one, applying `transform` to their rows."""
        current = self._current()
        to_compact = current[-count:]
        kind = "base" if to_compact == current else f"from{to_compact[0].first_number}"
        self._store(
            transform(self.read([write.folder for write in to_compact])),
            current[-1].number + 1,
            kind,
        )

    def _store(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> int:
        name_parts = (f"{version:06d}", kind, uuid.uuid4().hex[:8], label)
        observation = Observation()
        (
            df.observe(observation, expr("count(*) AS rows"))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(
                f"{self.path}/{'-'.join(filter(None, name_parts))}",
                partitionBy=list(partition_by) or None,
            )
        )
        self._schema = df.schema
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s", row_count, self.path)
        return row_count

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the layer with `df` and return the data read back from storage."""
        self.write(df, "replace")
        return self.read()


def create_scratch_layer(spark: SparkSession, name: str) -> Layer:
    """Return a layer at a unique path in the shared folder."""
    return Layer(spark, unique_folder_path(spark, name))


def write_layer(
    df: DataFrame, target: str, mode: str = "create", view: str | None = None
) -> int | None:
    """Write `df` to `target` and optionally publish the layer as `view`. See `Layer.write`."""
    layer = Layer(df.sparkSession, target)
    row_count = layer.write(df, mode)
    if view:
        layer.publish(view)
    return row_count


def read_layer(
    spark: SparkSession,
    source: str,
    geom_col: str = "geom",
    id_col: str = "id",
    srid: int | None = None,
) -> DataFrame:
    """Read a layer, plain Parquet files or `table:NAME`, renaming the key to `id` and the geometry to `geom`.

    `srid`, if given, overrides the stored SRID. It is required when geometries are encoded as
    WKT or WKB, as in GeoParquet files and database exports.
    """
    if source.startswith(TABLE_PREFIX):
        df = spark.table(source.removeprefix(TABLE_PREFIX))
    else:
        df = (
            layer.read()
            if (layer := Layer(spark, source)).exists()
            else spark.read.parquet(source)
        )
    df = df.withColumnsRenamed({geom_col: "geom", id_col: "id"})
    decode = {"string": from_wkt, "binary": from_wkb}.get(dict(df.dtypes).get("geom"))
    if decode is None:
        return df if srid is None else set_crs(df, srid)
    if srid is None:
        raise ValueError(f"give the srid of the encoded shapes in {source}")
    return with_column_once(df, "geom", decode("geom", srid))
