"""The corpus operators applied to the tables of a data folder, each with its production settings."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.llm.exact_copies import find_copies
from wardlens.llm.hash_shards import assign_shards
from wardlens.llm.language_model import judge_quality
from wardlens.llm.license_scan import find_licenses
from wardlens.llm.near_vectors import link_vectors
from wardlens.llm.page_text import add_page_text
from wardlens.llm.prefix_trie import prefix_trie
from wardlens.llm.repeated_passages import remove_repeated
from wardlens.llm.sentencepiece_table import encode_texts
from wardlens.llm.sequence_packing import pack_sequences
from wardlens.llm.shingle_join import link_documents
from wardlens.llm.tables import concluded, stored
from wardlens.llm.whitening import identity_error, whiten
from wardlens.llm.word_tokens import token_pieces

SHARD_BYTES = 32 * 2**20
SEQUENCE_LENGTH = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document: its hash prefix, with the bytes of text in the shard and in the document."""
    documents = read(spark, data_dir, "documents").select("doc_id", F.octet_length("text").alias("size"))
    return assign_shards(documents, ["doc_id"], F.col("size"), SHARD_BYTES).drop("size")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_documents(documents: DataFrame) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    pieces = token_pieces(documents, tokenizer_path("word_bpe_49k.json"), SEQUENCE_LENGTH)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack_sequences(pieces, ["doc_id", "piece"], "length", SEQUENCE_LENGTH)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed_documents(read(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, white space aside."""
    copies = find_copies(read(spark, data_dir, "documents"))
    return copies.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return add_page_text(read(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that reviewers found good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document reads like the trusted documents of its language."""
    return judge_quality(read(spark, data_dir, "documents"), trusted_documents(read(spark, data_dir, "labels")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal labels and the groups they form."""
    return link_vectors(read(spark, data_dir, "embeddings"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return concluded(lambda: link_documents(read(spark, data_dir, "documents")), "near-copies")


def whole_characters(column: str) -> Column:
    """UTF-8 bytes as text, without characters of which a cut left only a part."""
    return F.regexp_replace(F.make_valid_utf8(F.col(column).cast("string")), "\ufffd", "")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    documents = remove_repeated(read(spark, data_dir, "documents").select("doc_id", "text"), 400)
    return documents.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        whole_characters("kept_bytes").alias("text"),
    )


def component_rows(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row for each vector of whole numbers and each of its leading whitened components.

    ``deviation`` is the squared distance of a vector x from the mean, times the
    squared number of vectors, so it is exact; beyond the range of a long it is null.
    """
    rows, learned = whiten(vectors.select("vec_id", "embedding"), components=components)
    rows = stored(rows, "whitened")
    if learned is None:
        learned_rows, count, sums, error = [], 0, [], None
    else:
        learned_rows = [float(v / learned.total_variance) for v in learned.eigenvalues]
        count, sums, error = learned.count, [int(s) for s in learned.sums], identity_error(rows)
    apart = F.zip_with(F.col("embedding").cast("array<long>"), F.lit(sums).cast("array<long>"), lambda x, s: x * F.lit(count) - s)
    squares = F.transform(apart, lambda d: F.try_multiply(d, d))
    explained = F.lit(learned_rows).cast("array<double>")
    return (
        rows.withColumn("deviation", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: F.try_add(a, b)))
        .select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("place", "one"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(count).cast("long").alias("n"),
            "deviation",
            F.col("one.whitened").alias("whitened"),
            F.col("one.explained").alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )


def joined_digests(pieces: DataFrame, key: list[str]) -> DataFrame:
    """SHA-256 of the texts of each key's pieces, joined by commas in their order; a piece is the most that is held at a time."""
    schema = T.StructType([*(pieces.schema[k] for k in key), T.StructField("sha256", T.StringType())])

    def run(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for *found, text in zip(*(batch.column(c).to_pylist() for c in [*key, "text"])):
                if found != current:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = found, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(text.encode())
            yield made(done)
        yield made([(*current, digest.hexdigest())] if current else [])

    def made(rows):
        columns = zip(*rows) if rows else [[] for _ in schema]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, to_arrow_schema(schema).types)], names=schema.names)

    return pieces.repartition(*key).sortWithinPartitions(*key, "piece").select(*key, "text").mapInArrow(run, schema)


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have, with the characters saved by reading it once."""
    nodes, ends = prefix_trie(conversations)
    texts = ends.withColumn("text", F.array_join(F.col("conv_ids").cast("array<string>"), ","))
    digests = joined_digests(texts, ["conv_id", "depth"])
    none = F.sha2(F.lit("").cast("binary"), 256)
    return (
        nodes.join(digests, ["conv_id", "depth"], "left")
        .withColumn("ends_sha256", F.coalesce("sha256", none))
        .withColumnRenamed("saved", "saved_tokens")
        .drop("sha256")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names in a short phrase or quotes in a notice.

    ``score`` is the largest part of a notice that is there; a phrase counts as a whole one.
    """
    found = find_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    starts = F.col("phrases.first")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", "notices.label")), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
