"""Materialize intermediate tables in the cluster's shared directory.

Writing a table under `spark.checkpoint.dir` truncates its lineage. The table survives executor loss and gives the
optimizer accurate size statistics, so it is only broadcast when it is actually small.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txrisk.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Materializes a DataFrame and returns a scan of the written table.
Stage = Callable[[DataFrame], DataFrame]

_lock = threading.Lock()
_app_scratch_dirs: dict[tuple[str, str], str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    with _lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if shared_dir:
            return shared_dir
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
        return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so that iterative MLlib algorithms can truncate their lineage."""
    shared_dir = get_shared_dir(spark)
    with _lock:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(shared_dir)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Data written there is deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to scratch storage so they are computed only once, and return a scan of the written table."""
    return _write_and_read_back(
        rows,
        new_scratch_path(rows.sparkSession, label),
        rows.sparkSession,
        partition_by,
    )


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary subdirectory of the shared directory and delete it on exit."""
    temp_dir = new_scratch_path(spark, label)
    file_system, hadoop_path = files.resolve_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a `materialize` variant whose tables are deleted on exit, so long-running jobs do not accumulate them."""
    with scratch_folder(spark, "staging") as staging_dir:
        yield lambda rows: _write_and_read_back(
            rows, f"{staging_dir}/{uuid.uuid4().hex}", spark
        )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, created with a random name on first use and deleted on exit."""
    shared_dir = get_shared_dir(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _lock:
        if cache_key not in _app_scratch_dirs:
            scratch_dir = f"{shared_dir}/txrisk-{uuid.uuid4().hex}"
            file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _app_scratch_dirs[cache_key] = scratch_dir
        return _app_scratch_dirs[cache_key]


def _write_and_read_back(
    rows: DataFrame, path: str, spark: SparkSession, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)
