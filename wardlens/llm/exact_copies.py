"""Exact duplicates by an exchange of compressed fingerprints.

Each task fingerprints its documents, sorts the fingerprints and sends every
owner its range of them, Golomb-coded: only the gaps between neighbours are
stored. An owner merges what it got and answers each task with a bitmap of the
fingerprints that occur more than once. Only documents marked there are
suspects; their texts alone are compared byte by byte.

All documents but the suspects are settled with a few bytes each, and the text
of a large group of copies is combined within each task before it moves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.llm.tables import stored

WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"
#: Different fingerprints that one owner merges, about; the number of owners follows from it.
PER_OWNER = 1_000_000
FEWEST_OWNERS = 16


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit numbers as Golomb-coded gaps, the divisor being a power of two near their mean.

    Layout: bits of the remainder (1 byte), number of values (4), first value
    (8), then the quotients in unary and the remainders, each packed to bits.
    """
    if not len(values):
        return b"\0" * 13
    gaps = np.diff(values)
    low = max(0, int(np.log2(max(1.0, float(gaps.mean() if len(gaps) else 1)))))
    quotients = (gaps >> np.uint64(low)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(low, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = bytes([low]) + len(values).to_bytes(4, "little") + int(values[0]).to_bytes(8, "little")
    return head + np.packbits(unary).tobytes() + np.packbits(rest.ravel()).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    low, count = coded[0], int.from_bytes(coded[1:5], "little")
    if not count:
        return np.zeros(0, np.uint64)
    bits = np.unpackbits(np.frombuffer(coded, np.uint8, offset=13))
    ends = np.flatnonzero(bits)[: count - 1]
    quotients = np.diff(ends, prepend=-1) - 1
    start = 8 * (-(-(int(ends[-1]) + 1) // 8)) if count > 1 else 0
    rest = bits[start : start + low * (count - 1)].reshape(count - 1, low).astype(np.uint64)
    gaps = (quotients.astype(np.uint64) << np.uint64(low)) + (rest << np.arange(low, dtype=np.uint64)).sum(1, dtype=np.uint64)
    first = np.array([int.from_bytes(coded[5:13], "little")], np.uint64)
    return np.cumsum(np.concatenate([first, gaps]), dtype=np.uint64)


def fingerprint_documents(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, code points of the text, SHA-256 of its bytes without white space, and the sending batch."""
    schema = T.StructType([df.schema[key], *T._parse_datatype_string("chars long, digest binary").fields])

    def run(batches):
        for batch in batches:
            texts = batch.column(text).fill_null("")
            digests = [
                hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in texts.cast(pa.binary()).to_pylist()
            ]
            chars = pa.compute.utf8_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), chars, pa.array(digests, pa.binary())], names=schema.fieldNames()
            )

    return df.select(key, text).mapInArrow(run, schema)


def send_fingerprints(prints: DataFrame, key: str, owners: int) -> DataFrame:
    """One message from each task to each owner: Golomb-coded different fingerprints.

    Beside it the task keeps what it needs to read the answer: how often each
    fingerprint occurs in it, and the keys in the order of their fingerprints.
    """
    kept = T.StructType([T.StructField("keys", T.ArrayType(prints.schema[key].dataType))])
    schema = T.StructType(
        [*T._parse_datatype_string("sender int, owner int, coded binary, repeats array<int>").fields, *kept.fields]
    )

    def run(batches):
        received = [b for b in batches if b.num_rows]
        if not received:
            return
        table = pa.Table.from_batches(received)
        digests = b"".join(table.column("digest").to_pylist())
        values = np.frombuffer(digests, ">u8").reshape(-1, 4)[:, 0].astype(np.uint64)
        order = np.argsort(values, kind="stable")
        keys = table.column(key).combine_chunks().take(pa.array(order))
        different, repeats = np.unique(values, return_counts=True)
        owner = (different >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
        ends = np.concatenate([[0], np.cumsum(repeats)])
        sender = TaskContext.get().partitionId()
        for o in np.unique(owner):
            a, b = np.searchsorted(owner, [o, o + np.uint64(1)])
            own = keys.slice(ends[a], ends[b] - ends[a])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([sender], pa.int32()),
                    pa.array([int(o)], pa.int32()),
                    pa.array([golomb_encode(different[a:b])], pa.binary()),
                    pa.array([repeats[a:b].astype(np.int32)], pa.list_(pa.int32())),
                    pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                ],
                names=schema.fieldNames(),
            )

    return prints.select(key, "digest").mapInArrow(run, schema)


def answer_bitmaps(messages: DataFrame) -> DataFrame:
    """Each owner's answers: for every message a bitmap of the fingerprints that some other message holds too."""

    def merge(group: pa.Table) -> pa.Table:
        received = [golomb_decode(c) for c in group.column("coded").to_pylist()]
        different, senders = np.unique(np.concatenate(received), return_counts=True)
        shared = different[senders > 1]
        marks = [np.packbits(np.isin(r, shared, assume_unique=True)).tobytes() for r in received]
        return pa.table({"sender": group.column("sender"), "owner": group.column("owner"), "marks": pa.array(marks, pa.binary())})

    return messages.select("sender", "owner", "coded").groupBy("owner").applyInArrow(merge, "sender int, owner int, marks binary")


def suspect_keys(messages: DataFrame, answers: DataFrame, key: str) -> DataFrame:
    """Keys of the documents whose fingerprint occurs again, in their own task or in another."""
    schema = T.StructType([T.StructField(key, messages.schema["keys"].dataType.elementType)])

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                repeats = batch.column("repeats")[row].values.to_numpy()
                marks = np.unpackbits(np.frombuffer(batch.column("marks")[row].as_py(), np.uint8))[: len(repeats)]
                chosen = np.repeat((marks == 1) | (repeats > 1), repeats)
                yield pa.RecordBatch.from_arrays([batch.column("keys")[row].values.filter(pa.array(chosen))], names=[key])

    kept = messages.select("sender", "owner", "repeats", "keys")
    return kept.join(answers, ["sender", "owner"]).select("repeats", "keys", "marks").mapInArrow(read, schema)


def find_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts that are identical without their ASCII white space.

    Returns one row per row of ``df``: ``key``, ``keep_id`` (the row that
    stays: most characters in the original text, then smallest key),
    ``group_size``, ``kept`` and ``digest`` (SHA-256 of the text without white
    space). Null texts count as empty, so they are copies of each other. Rows
    that share a key stay or go together.
    """
    prints = stored(fingerprint_documents(df, key, text), "fingerprints")
    owners = max(FEWEST_OWNERS, -(-prints.count() // PER_OWNER))
    messages = stored(send_fingerprints(prints, key, owners), "fingerprint-messages")
    suspects = suspect_keys(messages, answer_bitmaps(messages), key).withColumnRenamed(key, "_suspect")

    plain = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE.decode(), "")
    compared = (
        df.select(key, text)
        .join(suspects, F.col(key).eqNullSafe(F.col("_suspect")), "left_semi")
        .select(key, F.length(F.coalesce(text, F.lit(""))).alias("chars"), plain.alias("plain"))
    )
    groups = (
        compared.groupBy("plain")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("chars"), F.col(key).alias("key"))).alias("best"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2(F.encode("plain", "UTF-8"), 256)).alias("digest"), "group_size", F.col("best.key").alias("keep_id"))
    )
    return prints.join(groups, "digest", "left").select(
        key,
        F.coalesce("keep_id", key).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(key) == F.col("keep_id"), F.lit(True)).alias("kept"),
        "digest",
    )
