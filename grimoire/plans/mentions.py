"""Which spells a description mentions by name.

Every run of words in a description may be a title, but few are.  A compact bit
map of all titles' hashes goes to every task and rules out nearly all runs where
they are read; only the rest are shuffled, as text, to meet the titles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields
from ..operators.graph import stored
from ..session import run_path
from . import crawl

BASE = 0x9E3779B97F4A7C15
#: Bits of the map for each title, and its greatest size (32 MB) as a power of two.  A fuller map
#: rules out fewer runs of words; the result stays the same.
TITLE_BITS, MOST_BITS = 32, 28
#: Bits in one row of Spark's bitmap functions.
ROW_BITS = 1 << 15


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


class Runs:
    """Hashes of runs of words, from a column of lists of word hashes."""

    def __init__(self, lists: pa.ListArray):
        self.offsets = lists.offsets.to_numpy().astype(np.int64)
        words = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
        powers, self.inverse = (np.full(len(words) + 1, base, np.uint64) for base in (BASE, pow(BASE, -1, 1 << 64)))
        powers[0] = self.inverse[0] = 1
        self.inverse = np.cumprod(self.inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1])])

    def cells(self, start: np.ndarray, stop: np.ndarray, power: int) -> tuple[np.ndarray, np.ndarray]:
        """The two bits, of ``2 ** power``, that stand for the words from each ``start`` to its ``stop``."""
        hashes = (self.sums[stop] - self.sums[start]) * self.inverse[start]
        return (hashes >> np.uint64(64 - power)).astype(np.int64), (hashes & np.uint64((1 << power) - 1)).astype(np.int64)


def title_map(titles: DataFrame, power: int) -> np.ndarray:
    """A map of ``2 ** power`` bits, of which those of every ``title`` are set."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = Runs(batch.column("hashes"))
            both = np.concatenate(runs.cells(runs.offsets[:-1], runs.offsets[1:], power))
            yield pa.RecordBatch.from_arrays([pa.array(both + 1)], names=["cell"])  # Spark counts bits from 1

    found = titles.select(word_hashes(F.split("title", " ")).alias("hashes")).mapInArrow(cells, "cell bigint")
    rows = found.groupBy(F.bitmap_bucket_number("cell").alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros(((1 << power) // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def likely_titles(read: DataFrame, lengths: list[int], bits: np.ndarray) -> DataFrame:
    """``spell_id, own, title`` for every run of words in ``said`` that ``bits`` do not rule out."""
    power, shared = (len(bits) * 8).bit_length() - 1, read.sparkSession.sparkContext.broadcast(bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            runs = Runs(batch.column("hashes"))
            ends = np.repeat(runs.offsets[1:], np.diff(runs.offsets))
            starts, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for length in lengths:
                start = np.flatnonzero(np.arange(length, len(ends) + length) <= ends)
                one, other = (bits[cell >> 3] >> (cell & 7) & 1 for cell in runs.cells(start, start + length, power))
                start = start[(one & other) == 1]
                starts.append(start)
                sizes.append(np.full(len(start), length))
            start, size = np.concatenate(starts), np.concatenate(sizes)
            order = np.argsort(start, kind="stable")
            start, size = start[order], size[order]
            cuts = np.searchsorted(start, runs.offsets)
            place = start - np.repeat(runs.offsets[:-1], np.diff(cuts)) + 1
            lists = [pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(v.astype(np.int32))) for v in (place, size)]
            kept = [batch.column(name) for name in ("spell_id", "own", "said")]
            yield pa.RecordBatch.from_arrays([*kept, *lists], names=["spell_id", "own", "said", "places", "sizes"])

    schema = "spell_id bigint, own string, said array<string>, places array<int>, sizes array<int>"
    found = read.withColumn("hashes", word_hashes(F.col("said"))).mapInArrow(search, schema)
    # Made within one expression, so that no place carries the whole text with it.
    runs = F.zip_with("places", "sizes", lambda place, size: F.array_join(F.slice("said", place, size), " "))
    return found.select("spell_id", "own", F.explode(runs).alias("title"))


def mentions(texts: DataFrame) -> DataFrame:
    """``spell_id, title, mentions, pages`` for ``texts`` (spell_id, name, description), one row per page.

    A title is the word sequence of a name.  Every place of a description is
    tried with every number of words that titles have.
    """
    spark = texts.sparkSession
    own = F.coalesce(F.array_join(fields.words("name"), " "), F.lit(""))
    said = F.coalesce(fields.words("description"), F.array().cast("array<string>"))
    read = stored(texts.select("spell_id", own.alias("own"), said.alias("said")), run_path(spark, "descriptions"))
    titles = read.where("own != ''").groupBy(F.col("own").alias("title")).agg(F.count(F.lit(1)).alias("pages"))
    titles = stored(titles, run_path(spark, "titles"))
    lengths = [row[0] for row in titles.select(F.size(F.split("title", " "))).distinct().collect()]
    power = min(max((titles.count() * TITLE_BITS).bit_length(), ROW_BITS.bit_length() - 1), MOST_BITS)
    likely = likely_titles(read, lengths, title_map(titles, power)).where("title != own")
    counted = likely.groupBy("spell_id", "title").agg(F.count(F.lit(1)).alias("mentions"))
    return counted.join(titles, "title").select("spell_id", "title", "mentions", "pages")


def spell_cross_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spells that each current description mentions by name, and how often."""
    return mentions(crawl.latest_records(spark, tables_dir, ["name", "description"]))
