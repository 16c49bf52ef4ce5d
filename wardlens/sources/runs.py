"""Write-once run folders.

Jobs never delete or replace existing files. Each run writes into a new
folder whose name sorts by time, and a folder counts as complete once Spark
has written its ``_SUCCESS`` marker. Readers take the latest complete run,
so a rerun replaces what readers see without removing anything, and a run
stopped half-way is simply never picked.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def new_run_name() -> str:
    """A unique folder name that sorts by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_folder(base: str) -> str:
    """A fresh folder path under ``base`` for one run's output (not created yet)."""
    return f"{base.rstrip('/')}/{new_run_name()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``, sorted; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a pattern with ``*`` in place of names, found with one request per level."""
    fs, hpath = _fs(spark, pattern)
    return [str(s.getPath().toString()) for s in fs.globStatus(hpath) or []]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` has committed."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def latest_complete(spark: SparkSession, base: str, prefix: str = "run-") -> str | None:
    """The newest complete child folder of ``base`` whose name starts with ``prefix``."""
    for name in reversed(children(spark, base)):
        if name.startswith(prefix) and is_complete(spark, f"{base.rstrip('/')}/{name}"):
            return f"{base.rstrip('/')}/{name}"
    return None
