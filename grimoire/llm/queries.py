"""The corpus queries: each applies one operator to its whole table."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_path
from .boosting import Forest
from .decontamination import contaminated
from .filter_audit import filter_interactions, repeats_earlier
from .licenses import licenses
from .nearest import nearest
from .packing import pack_documents
from .quality import THRESHOLD, fit_quality, quality_score
from .simhash_dedup import near_duplicates
from .staging import stored, table, text_keys
from .substring_dedup import remove_repeated
from .token_files import read_token_files, write_token_files
from .tokens import Decoder, Encoder, round_trip
from .toxicity import THRESHOLD as TOXIC_FROM
from .toxicity import expected_severity, fit_severity
from .whitening import whiten

#: Id that marks the end of a document in token files.
END_ID = 1
#: Length of packed sequences, and the id that closes each document in them.
SEQUENCE_LENGTH, PACKED_END_ID = 1024, 2


def tokenizer_path() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words and more that occur elsewhere."""
    docs = remove_repeated(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "deduplicated.n_words", "deduplicated.n_removed", F.sha2("deduplicated.kept", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most three bits apart, directly or through others."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = round_trip(F.col("text"), Encoder(docs, tokenizer_path()), Decoder(spark, tokenizer_path()))
    return docs.select("doc_id", coded.alias("coded")).select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def tokenized_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files in document order, and report each document as read back from them."""
    docs, path = table(spark, tables_dir, "documents").select("doc_id", "text"), run_path(spark, "token-files")
    write_token_files(docs, Encoder(docs, tokenizer_path()), path, end_id=END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by their ids, on which classifiers are tested and never fitted."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_classifier(docs: DataFrame, labels: DataFrame) -> Forest:
    return fit_quality(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier fitted on the labels that are not held out."""
    docs = table(spark, tables_dir, "documents")
    forest = quality_classifier(docs, table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), forest).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and the place of the best match."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner product."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document's language, by a model of the labels that are not held out."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_severity(docs, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")))
    return docs.select("doc_id", held_out().alias("held_out"), expected_severity(F.col("text"), model).alias("severity")).withColumn(
        "toxic", (F.col("severity") >= TOXIC_FROM).cast("int")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each license text or notice in a document."""
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", F.explode(licenses(F.col("text"))).alias("found")).select("doc_id", "found.*")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document, or each piece of a long one, stands in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(table(spark, tables_dir, "documents"), tokenizer, SEQUENCE_LENGTH, PACKED_END_ID)
    return pieces.select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset",
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, in steps of 1/64.

    `deviation` is null where it exceeds a long.
    """
    finite = F.forall("embedding", lambda c: ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = table(spark, tables_dir, "embeddings").where(finite)
    return whiten(vectors, "vec_id", steps, 16).withColumn("deviation", F.col("deviation").try_cast("long"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source in each of their 120 orders.

    A: fewer than 200 words; B: fewer than half of the words distinct; C: over 2 % of
    the characters are the letters A to Z; D: holds one of #$%&*|; E: repeats the
    text of a smaller doc_id.
    """
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    text = F.coalesce("text", F.lit(""))
    white = " \t\n\x0b\f\r"
    # A text without words is split into one empty string, which fails A and B like no word.
    split = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.split(F.btrim(text, F.lit(white)), f"[{white}]+").alias("words"),
    )
    capitals = F.char_length("text") - F.char_length(F.translate("text", string.ascii_uppercase, ""))
    judged = split.select(
        "doc_id", "part", *text_keys(F.col("text")),
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * capitals > 2 * F.char_length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = repeats_earlier(stored(judged, "filters"), "doc_id", ["key_a", "key_b"], "E").join(marks, "doc_id", "left")
    found = filter_interactions(rows, "part", "doc_id", list("ABCDE"), ["good", "toxic"])
    return found.withColumn("filter_order", F.array_join("filter_order", ""))
