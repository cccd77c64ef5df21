"""A full-text index over the current spells, and searches in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields
from ..operators.graph import stored
from ..operators.joins import join_counted
from ..session import output_path, run_path
from ..sources.versioned import commit_version, read_current
from . import crawl

INDEX = "word string, spell_id bigint, occurrences bigint, weight double"
# BM25: how soon repeats of a word stop to matter, and how much long texts are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def word_weights(spells: DataFrame) -> DataFrame:
    """``INDEX`` rows for ``spells`` (spell_id, words): each word of each spell with its BM25 weight."""
    spells = spells.withColumn("length", F.size("words"))
    n, length = spells.agg(F.count(F.lit(1)), F.sum("length")).first()
    entries = (
        spells.select("spell_id", "length", F.explode("words").alias("word"))
        .groupBy("word", "spell_id").agg(F.count(F.lit(1)).alias("occurrences"), F.first("length").alias("length"))
    )
    entries = stored(entries, run_path(spells.sparkSession, "index-entries"))
    having = entries.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log(1 + (n - F.col("having") + 0.5) / (F.col("having") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") * n / F.lit(length or 1))
    often = F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + held_back)
    counted = join_counted(entries, having, "word", "having", entries.count())
    return counted.select("word", "spell_id", "occurrences", (rarity * often).alias("weight"))


def spell_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The words of each current spell's name and description, weighted for searches.

    The index is committed as a new version of ``out_dir``, sorted by word over all
    its files, so that a search reads only the row groups that hold its words.
    """
    out_dir = out_dir or output_path(spark, "spell_search_index", scope=tables_dir)
    words = F.concat(fields.words(F.coalesce("name", F.lit(""))), fields.words(F.coalesce("description", F.lit(""))))
    latest = crawl.latest_records(spark, tables_dir, ["name", "description"])
    spells = stored(latest.select("spell_id", words.alias("words")), run_path(spark, "spell-words"))
    index = word_weights(spells).repartitionByRange("word", "spell_id").sortWithinPartitions("word", "spell_id")
    return spark.read.schema(INDEX).parquet(commit_version(spark, index, out_dir))


def search_spells(spark: SparkSession, index_dir: str, text: str, n: int = 20) -> DataFrame:
    """``spell_id, score``: the ``n`` spells that match the words of ``text`` best, from the index under ``index_dir``.

    Spells of equal score come in the order of their ids.
    """
    asked = spark.range(1).select(F.array_distinct(fields.words(F.lit(text)))).first()[0]
    entries = read_current(spark, index_dir, INDEX).where(F.col("word").isin(asked))
    # A spell has at most one weight per asked word; sorted, they add up alike on every run.
    weights = F.sort_array(F.collect_list("weight"))
    score = F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight)
    return entries.groupBy("spell_id").agg(score.alias("score")).orderBy(F.desc("score"), "spell_id").limit(n)
