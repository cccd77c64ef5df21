"""From raw documents to token ids: five stages, each written as Parquet and read again by the next.

Every stage works on all rows that the one before it kept, and all but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.decontamination import without_contaminated
from grimoire.llm.quality import THRESHOLD, quality_score
from grimoire.llm.queries import quality_classifier, tokenizer_path
from grimoire.llm.simhash_dedup import without_near_duplicates
from grimoire.llm.staging import stored, table
from grimoire.llm.substring_dedup import remove_repeated
from grimoire.llm.tokens import Decoder, Encoder, round_trip


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    forest = quality_classifier(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), forest) >= THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; a text that has none stays as it is, white space included."""
    found, row = F.col("deduplicated"), F.col("row")
    text = F.when(found.n_removed > 0, found.kept).otherwise(F.col("text"))
    # All columns travel in one, so that none can clash with those that are added.
    changed = remove_repeated(docs.select("text", F.struct("*").alias("row"))).select(row, text.alias("text"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(row.withField("text", F.col("text")).withField("n_chars", length).alias("row")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (32-bit little-endian integers), their number, and a digest of what they decode to."""
    coded = round_trip(F.col("text"), Encoder(docs, tokenizer_path()), Decoder(spark, tokenizer_path()))
    return docs.select("doc_id", coded.alias("coded")).select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        "coded.ids",
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", remove_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
