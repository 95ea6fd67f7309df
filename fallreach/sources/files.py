"""List and publish files on any file system Spark supports: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from itertools import compress

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark's readers ignore file names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")

_MAX_CONCURRENT_PROBES = 16


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the paths matching a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-hidden files at `path`, which may be a file or a folder. A missing path gives an empty list."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    file_paths = (
        status.getPath().toString() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        file_path
        for file_path in file_paths
        if not file_path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
    )


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, in the format Spark uses to report a row's source file."""
    file_system, hadoop_path = _resolve(spark, path)
    return shorten_uri(file_system.makeQualified(hadoop_path).toUri().toString())


def shorten_uri(uri: str) -> str:
    """Strip an empty authority from a URI, so that `file:///a` becomes `file:/a`."""
    return re.sub(r"^(\w+):///", r"\1:/", uri)


def _has_data(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if not statuses.next().getPath().getName().startswith(_HIDDEN_PREFIXES):
            return True
    return False


def find_paths_with_data(spark: SparkSession, paths: Collection[str]) -> set[str]:
    """Return the paths that are or contain a non-hidden file. Checks run concurrently and avoid full listings."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_PROBES) as pool:
        return set(compress(paths, pool.map(partial(_has_data, spark), paths)))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new UTF-8 file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def publish_lines(lines_df: DataFrame, folder: str, name_template: str) -> None:
    """Write a string column as text files in `folder`, named by formatting `name_template` with the part number.

    Files are written to a hidden staging folder, then each is atomically renamed over any previous version.
    Surplus part files from an earlier call are emptied. Other files in the folder are left untouched.
    """
    spark = lines_df.sparkSession
    staging_folder = f"{folder}/_staging-{uuid.uuid4().hex}"
    lines_df.write.text(staging_folder)
    file_system, staging_path = _resolve(spark, staging_folder)
    parts = list_data_files(spark, staging_folder)
    while exists(spark, f"{folder}/{name_template.format(len(parts))}"):
        parts.append(f"{staging_folder}/{len(parts)}")
        file_system.create(_hadoop_path(spark, parts[-1])).close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    for index, part in enumerate(parts):
        context.rename(
            _hadoop_path(spark, part),
            _hadoop_path(spark, f"{folder}/{name_template.format(index)}"),
            rename_options,
        )
    file_system.delete(staging_path, True)
