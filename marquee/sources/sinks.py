"""Stored tables that a rerun replaces without deleting anything.

A table is a folder of snapshots.  Each write goes to a new snapshot folder
named by its time of writing; Spark's ``_SUCCESS`` marker commits it.  Readers
take the newest committed snapshot, so a rerun replaces the table as seen by
readers, a write interrupted by a failure is ignored, and no path is ever
removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def file_version(spark: SparkSession, path: str) -> str:
    """Length and modification time of the single file at ``path``; empty for a folder, which may grow."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return ""
    status = fs.getFileStatus(hpath)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def committed_snapshots(spark: SparkSession, path: str) -> list[str]:
    """Committed snapshot folders of the table at ``path``, oldest first."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_SNAPSHOT_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return [f"{path.rstrip('/')}/{n}" for n in sorted(names)]


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as the newest snapshot of the table at ``path`` and read it back."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{_SNAPSHOT_PREFIX}{stamp}"
    df.write.format(fmt).save(target)
    return df.sparkSession.read.format(fmt).load(target)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed snapshot of the table at ``path``."""
    snaps = committed_snapshots(spark, path)
    if not snaps:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return spark.read.format(fmt).load(snaps[-1])
