"""Benchmark passages in training texts, found by spaced seeds.

A seed is the hash of five words at fixed places behind a start, the MASKS; the
words between them may differ.  A benchmark text and a document that share a
seed are compared word by word along it: they overlap where, of `WINDOW` words
in line, at least four fifths agree.  The three masks miss no such window: for
every way in which a window of 8 to 15 words can differ in a fifth of its
words, one of them fits between the differences.

A benchmark text of fewer than 8 words may occur in any text by chance.  It counts
where a whole line or sentence consists of just its words.

Everything runs as DataFrame expressions.  Documents are split, hashed and
looked up without a shuffle as long as the benchmark has at most
`BROADCAST_SEEDS` seeds; a larger one is joined by shuffling both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stored, text_keys

MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 5, 6), (0, 1, 2, 5, 7))
WINDOW = 15
#: Shorter benchmark texts are ordinary phrases, found only as whole lines or sentences.
LEAST_WORDS = 8
#: 12 bytes each.
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: lower-cased runs of letters and digits."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def seeds(texts: DataFrame) -> DataFrame:
    """One row for each mask and word position of `texts` (column `words`): mask, seed, place, and the other columns."""
    at = [F.xxhash64(*[F.get("words", F.col("place") + i) for i in mask]) for mask in MASKS]
    fits = [F.col("place") + mask[-1] < F.size("words") for mask in MASKS]
    keys = F.array(*[F.when(fit, seed) for fit, seed in zip(fits, at, strict=True)])
    # The outer form keeps Spark from hashing each text a second time, to filter out empty ones.
    places = texts.select("*", F.posexplode_outer("words").alias("place", "word")).drop("word")
    return places.select("*", F.posexplode(keys).alias("mask", "seed")).where("seed is not null")


def first_places(found: DataFrame, of: list[str]) -> DataFrame:
    """Of the places where a text has the same seed between the same words, the first; repetitive texts have very many."""
    start = F.greatest(F.lit(0), F.col("place") + 1 - WINDOW)
    around = F.slice("words", start + 1, 2 * WINDOW + MASKS[-1][-1]).alias("around")
    alike = [*of, "mask", "seed", "around", "at"]
    places = found.select(*of, "mask", "seed", around, (F.col("place") - start).alias("at"), "place").groupBy(*alike)
    return places.agg(F.min("place").alias("place")).withColumn("around_from", F.col("place") - F.col("at"))


def short_overlaps(docs: DataFrame, items: DataFrame, text: str) -> DataFrame:
    """The result of `overlaps` for benchmark texts of fewer than `LEAST_WORDS` words."""
    short = items.where(F.size("words").between(1, LEAST_WORDS - 1)).select("item", F.col("words").alias("wanted"))
    lines = F.split(text, r"[\n\r]+")
    sentences = F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<=[.!?])\s+")))
    units = docs.select(*text_keys(F.col(text)), F.col(text).alias("text"), F.explode(F.array_union(lines, sentences)).alias("unit"))
    found = units.withColumn("wanted", word_hashes(F.col("unit"))).join(F.broadcast(short), "wanted")
    words = found.select("key_a", "key_b", "item", "wanted", word_hashes(F.col("text")).alias("words"))
    size = F.size("wanted")
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - size), lambda i: F.slice("words", i + 1, size) == F.col("wanted"))
    return words.groupBy("key_a", "key_b", "item").agg(
        F.first(size).alias("matched"), F.min(F.array_min(starts)).alias("first_word")
    )


def overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """key_a, key_b (see `text_keys`), item, first_word, matched: the best overlap of each text with each benchmark row.

    `matched` counts the equal words of the best window, which starts at
    `first_word` of the document.  Null and empty texts overlap with nothing.
    """
    every = benchmark.select(F.col(item).alias("item"), word_hashes(F.col(item_text)).alias("words")).distinct()
    items = every.where(F.size("words") >= LEAST_WORDS)
    places = first_places(seeds(items), ["item"]).select("mask", "seed", "item", F.col("place").alias("item_place"))
    wanted = stored(places, "benchmark-seeds")
    known = wanted.select("mask", "seed").distinct()
    side = F.broadcast(known) if wanted.count() <= BROADCAST_SEEDS else known
    rows = docs.select(*text_keys(F.col(text)), word_hashes(F.col(text)).alias("words"))
    hits = first_places(seeds(rows).join(side, ["mask", "seed"]), ["key_a", "key_b"]).join(wanted, ["mask", "seed"])
    shift = F.col("place") - F.col("item_place")
    size = F.least(F.lit(WINDOW), F.size("words"))
    # Windows that hold the seed, lie within the benchmark text, and within the words kept around the seed.
    low = F.greatest(F.lit(0), F.col("item_place") + 1 - size, F.col("around_from") - shift)
    high = F.least("item_place", F.size("words") - size, F.col("around_from") + F.size("around") - shift - size)
    counted = lambda start: F.size(
        F.filter(
            F.sequence(start, start + size - 1),
            lambda i: F.get("words", i) == F.get("around", i + shift - F.col("around_from")),
        )
    )
    compared = hits.join(items, "item").where(low <= high).select(
        "key_a", "key_b", "item", size.alias("size"),
        F.explode(F.transform(F.sequence(low, high), lambda s: F.struct(counted(s).alias("matched"), (s + shift).alias("first_word")))).alias("w"),
    )
    enough = F.col("w.matched") * 5 >= F.col("size") * 4
    best = F.max_by("w", F.struct(F.col("w.matched"), -F.col("w.first_word")))
    found = compared.where(enough).groupBy("key_a", "key_b", "item").agg(best.alias("w")).select("key_a", "key_b", "item", "w.*")
    return found.unionByName(short_overlaps(docs, every, text))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, first_word, matched) for each row of `docs` and each benchmark row it overlaps with."""
    found = stored(overlaps(docs, benchmark, text), "benchmark-overlaps")
    rows = docs.select(F.col(key).alias("key"), *text_keys(F.col(text)))
    return rows.join(found, ["key_a", "key_b"]).select(F.col("key").alias(key), F.col("item").alias("item_id"), "first_word", "matched")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` that overlap with no benchmark row."""
    found = stored(overlaps(docs, benchmark, text).select("key_a", "key_b").distinct(), "benchmark-overlaps")
    a, b = text_keys(F.col(text))
    return docs.join(found, (a == found.key_a) & (b == found.key_b), "left_anti")
