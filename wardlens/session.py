"""Where jobs keep their intermediate and output tables.

Jobs that cut lineage or write tables use the shared folder the cluster names
in ``spark.checkpoint.dir``, never a machine-local temporary folder, so their
files survive the loss of any executor.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not yet set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


# Version of the on-disk layout of job outputs and stream state. A new layout
# gets new folders, so state written by an older layout is never misread.
LAYOUT_VERSION = 4


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a job's tables, keyed by the job and its input location.

    Re-running the same job on the same input uses the same folder; jobs add
    new run folders inside it and never replace earlier ones.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/wardlens/layout-{LAYOUT_VERSION}/{job}/{tag}"


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming a table stored at ``path``.

    A file stream reads a folder. A table that is a folder of part files is
    streamed as is; a table stored as a single file is streamed from its
    parent folder, keeping only files with its name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None
