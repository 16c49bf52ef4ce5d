"""Stored intermediates and the disk they take."""

import time

import pyarrow as pa

from wardlens.llm.tables import map_batches, stored


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    held = disk.getAllFiles().size()
    numbers = stored(spark.range(1000).repartition(7), "numbers")
    deadline = time.monotonic() + 20  # Spark deletes them in the background.
    while disk.getAllFiles().size() > held and time.monotonic() < deadline:
        time.sleep(0.2)
    assert disk.getAllFiles().size() <= held
    assert numbers.count() == 1000


def test_batches_are_worked_on_a_few_rows_at_a_time(spark):
    def size(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"id": batch.column("id"), "together": pa.array([batch.num_rows] * batch.num_rows)}

    rows = map_batches(spark.range(0, 2500, 1, 1), size, "id long, together long", rows=1000).collect()
    assert [r.id for r in rows] == list(range(2500))
    assert {r.together for r in rows} == {1000, 500}


def test_long_texts_go_to_python_in_small_batches(spark):
    def size(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat('long text ', 1000) as text")
    assert max(r.size for r in stored(texts.mapInArrow(size, "size long"), "sizes").collect()) < 8 * 2**20
