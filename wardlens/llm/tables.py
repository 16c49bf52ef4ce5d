"""Helpers shared by the corpus operators: stored intermediates, Arrow batches, bounded memos."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardlens.session import shared_dir
from wardlens.sources.runs import new_run_folder


#: Folders stored so far by the work whose result ``concluded`` waits for.
ON_THE_WAY: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


#: How jobs that store a table run. Spark deletes their shuffle files as soon as they end; otherwise these stay until the driver
#: happens to collect garbage, and a long row of jobs would fill the disks with many times the input. Long texts go to Python in
#: small batches, which both sides hold in memory beside the heap.
FRUGAL = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}


@contextmanager
def frugal_jobs(spark: SparkSession) -> Iterator[None]:
    """Apply the settings in ``FRUGAL`` to the jobs inside."""
    before = {setting: spark.conf.get(setting) for setting in FRUGAL}
    try:
        for setting, value in FRUGAL.items():
            spark.conf.set(setting, value)
        yield
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Used where a table feeds several later steps: the work behind it runs once,
    and the loss of an executor costs at most the tasks that were running.
    """
    spark = df.sparkSession
    folder = new_run_folder(f"{shared_dir(spark)}/wardlens/llm/{name}")
    with frugal_jobs(spark):
        df.write.option("compression", "zstd").parquet(folder)
    if (on_the_way := ON_THE_WAY.get()) is not None:
        on_the_way.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def concluded(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove the tables that were stored while it worked.

    For results much smaller than what leads to them. Nothing else may read
    those tables later. An error leaves them in place.
    """
    on_the_way: list[str] = []
    before = ON_THE_WAY.set(on_the_way)
    try:
        result = make()
    finally:
        ON_THE_WAY.reset(before)
    kept = stored(result, name)
    context = kept.sparkSession.sparkContext
    for folder in on_the_way:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return kept


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], dict[str, pa.Array]], schema: str, rows: int | None = None) -> DataFrame:
    """Replace each Arrow batch by the columns that ``work`` makes of it, at most ``rows`` rows at a time."""
    target = T._parse_datatype_string(schema)
    names = target.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, rows or max(1, batch.num_rows)):
                made = work(batch.slice(first, rows))
                yield pa.RecordBatch.from_arrays([made[n] for n in names], names=names)

    return df.mapInArrow(run, target)


def add_columns(df: DataFrame, work: Callable[[pa.RecordBatch], dict[str, pa.Array]], schema: str) -> DataFrame:
    """Keep the columns of ``df`` and add those that ``work`` makes; an old column of a new one's name goes."""
    added = T._parse_datatype_string(schema)
    kept = [f for f in df.schema.fields if f.name not in added.fieldNames()]
    target = T.StructType(kept + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = work(batch)
            columns = [made[f.name] if f.name in made else batch.column(f.name) for f in target.fields]
            yield pa.RecordBatch.from_arrays(columns, names=target.fieldNames())

    return df.mapInArrow(run, target)


class Memo(dict):
    """Remembers ``make(key)`` for recently used keys, at most about twice ``limit`` of them."""

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
