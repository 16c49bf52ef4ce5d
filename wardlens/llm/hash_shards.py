"""Extendible hashing of rows into shards of a bounded size.

Rows are dealt out by the leading bits of a hash of their key. The directory
starts with as many bits as the total size asks for. Only buckets over the
limit are split on their next bit, again and again, so most shards keep a short
prefix and none has to be rewritten when a neighbour splits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tables import stored


def prefix(key_hash: str, bits: int) -> Column:
    """The leading ``bits`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(F.col(key_hash), 64 - bits) if bits else F.lit(0).cast("long")


def assign_shards(df: DataFrame, key: list[str], size: Column, limit: int) -> DataFrame:
    """Add ``shard`` (the bits of its prefix as text), ``shard_bytes`` and ``row_bytes`` to every row.

    No shard is larger than ``limit`` unless all of its rows have one and the
    same key: rows of equal keys stay together, and a single larger row has a
    shard of its own. A null size counts as 0. Small inputs fit the one shard
    with the empty prefix; no rows give no shards.
    """
    hashed = df.withColumn("row_bytes", F.coalesce(size, F.lit(0)).cast("long")).withColumn("_hash", F.xxhash64(*key))
    # Equal keys count as one entry, so a frequent key is summed up before anything is shuffled.
    entries = stored(hashed.groupBy("_hash").agg(F.sum("row_bytes").alias("bytes")), "shard-sizes")
    total = entries.agg(F.sum("bytes")).first()[0] or 0
    first = bits = max(0, math.ceil(math.log2(max(1, total / limit))))

    leaves, pending = [], entries
    while True:
        buckets = pending.groupBy(prefix("_hash", bits).alias("bucket")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("keys")
        )
        buckets = stored(buckets.withColumn("over", (F.col("bytes") > limit) & (F.col("keys") > 1)), "shard-buckets")
        leaves.append(buckets.where(~F.col("over")).select(F.lit(bits).alias("bits"), "bucket", "bytes"))
        over = buckets.where("over").select("bucket")
        if over.isEmpty():
            break
        pending = pending.join(over, prefix("_hash", bits) == F.col("bucket"), "left_semi")
        bits += 1

    directory = leaves[0]
    for more in leaves[1:]:
        directory = directory.unionAll(more)
    # One directory entry per starting bucket, holding the leaves that it was split into.
    entry = F.expr(f"shiftrightunsigned(bucket, bits - {first})") if first else F.lit(0).cast("long")
    leaf = F.struct(
        "bits", "bucket", "bytes", F.expr("if(bits = 0, '', lpad(bin(bucket), bits, '0'))").alias("shard")
    )
    directory = directory.groupBy(entry.alias("_entry")).agg(F.collect_list(leaf).alias("_leaves"))
    found = F.expr(
        "filter(_leaves, l -> if(l.bits = 0, 0L, shiftrightunsigned(_hash, 64 - l.bits)) = l.bucket)[0]"
    )
    return (
        hashed.withColumn("_entry", prefix("_hash", first))
        .join(directory, "_entry")
        .withColumn("_leaf", found)
        .withColumn("shard", F.col("_leaf.shard"))
        .withColumn("shard_bytes", F.col("_leaf.bytes"))
        .drop("_entry", "_hash", "_leaves", "_leaf")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write every shard as one file in a folder of its own, ``shard=<bits>``."""
    count = sharded.select("shard").distinct().count()
    sharded.repartition(max(1, count), "shard").write.partitionBy("shard").parquet(folder)
