"""Spark session setup and helpers for checkpoints and intermediate tables in shared storage."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Size thresholds that control broadcasting and partitioning.
BROADCAST_BYTES_SETTING = "spark.fallreach.broadcastBytes"
ROWS_PER_KEY_SETTING = "spark.fallreach.rowsPerKey"
ROWS_PER_BLOCK_SETTING = "spark.fallreach.rowsPerBlock"
TUNING_DEFAULTS = {
    BROADCAST_BYTES_SETTING: 48 << 20,
    ROWS_PER_KEY_SETTING: 20_000,
    ROWS_PER_BLOCK_SETTING: 1_000_000,
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The package also works with any other session."""
    builder = SparkSession.builder.appName("fallreach").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_tuning_setting(spark: SparkSession, name: str) -> int:
    """Return a tuning setting from the session config, falling back to `TUNING_DEFAULTS`."""
    return int(spark.conf.get(name, str(TUNING_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in separate threads so that their Spark jobs share the cluster."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


class Once:
    """Thread-safe wrapper that runs a step on the first call and caches its result."""

    def __init__(self, step: Callable[[], object]):
        self._step = cache(step)
        self._lock = threading.Lock()

    def __call__(self):
        with self._lock:
            return self._step()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by `spark.checkpoint.dir`, which must be accessible to all executors.

    The setting is optional only in local mode, where it defaults to a temporary folder deleted when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fallreach-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def unique_folder_path(spark: SparkSession, name: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Return `rows` and their aggregate metrics. Use when the input is as cheap to rescan as a checkpoint."""
    return (
        rows,
        rows.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .collect()[0]
        .asDict(),
    )


def run_with_metrics(
    rows: DataFrame, step: Callable[[DataFrame], object], **metrics: Column
) -> tuple[object, dict]:
    """Run a `step` that scans all of `rows` once. Return its result and the metrics collected in the same pass."""
    observation = Observation()
    result = step(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    try:
        return result, observation.get
    except Py4JJavaError:
        # Spark prunes empty shuffle stages from the plan along with their observed metrics, so recompute them.
        return result, observed(rows, **metrics)[1]


def checkpoint_observed(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_observed(rows, count=count("*"))
    return checkpointed_df, metrics["count"]


def working_table(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` as Parquet to the shared folder and read them back.

    Unlike a checkpoint, the table is compact, has accurate size statistics and supports column pruning.
    """
    folder = unique_folder_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def reset_size_estimates(rows: DataFrame, step: int) -> DataFrame:
    """Materialize loop state as Parquet on every sixth iteration to reset its size estimate.

    A checkpoint inherits its plan's size estimate and every join multiplies the estimates, so in a long
    loop computing them would dominate the runtime. A Parquet table has accurate size statistics.
    """
    return working_table(rows, "state") if step % 6 == 5 else rows
