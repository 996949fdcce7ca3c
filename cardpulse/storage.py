"""Small helpers over the cluster file system (through Hadoop's FileSystem API).

Writers in this package never delete: snapshots are new versions beside the old
ones, and a batch folder that already holds a committed write is left as it is.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and bool(fs.getFileStatus(p).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Folders ``<prefix><number>`` under ``path`` by their number; only ``write_once`` makes them, so they are complete."""
    names = [d for d in child_dirs(spark, path) if d.startswith(prefix)]
    return {int(d.removeprefix(prefix)): f"{path}/{d}" for d in names}


def write_once(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None, **options) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there.

    Makes replayed stream batches idempotent without deleting anything: each attempt
    writes a folder of its own, which readers ignore, and a finished one is renamed to
    ``path``. A batch committed before a failure is skipped when it runs again.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if is_committed(spark, path):
        return False
    attempt = f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    df.write.format(fmt).options(**options).save(attempt, partitionBy=partition_by)
    fs, source = _fs(spark, attempt)
    if not fs.rename(source, _fs(spark, path)[1]):
        raise OSError(f"could not move {attempt} to {path}")
    return True


def new_version_name() -> str:
    """A sortable, unique folder name for a new snapshot version."""
    return f"version={datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%fZ')}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under a snapshot root, or None."""
    versions = [d for d in child_dirs(spark, root) if d.startswith("version=")]
    for name in reversed(versions):
        path = f"{root.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None
