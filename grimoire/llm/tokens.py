"""Byte-pair encoding of whole texts through a table of distinct words, and back.

For tokenizers that drop white space, a text's ids are those of its words in
order, so a word needs encoding only once.  Tasks count the words of the texts
they read, and Spark adds the counts up.  The most frequent words are encoded
into a table of at most `max_words` rows, small enough to send to every task,
where ids are joined back by the position of each word.  Words too rare for the
table are encoded in the task that meets them, once for each slice of text.
Decoding joins ids with the vocabulary's pieces.

Ids travel as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .staging import stored
from .words import coded_words, slices

MAX_WORDS = 1_000_000
#: Text whose distinct words are looked up in the table at once.
LOOKUP_BYTES = 16 << 20


@lru_cache(maxsize=4)
def _loaded(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def tokenizer_definition(path: str) -> str:
    """The tokenizer file's text, checked for what word-by-word coding relies on."""
    definition = Path(path).read_text(encoding="utf-8")
    parts = json.loads(definition)
    split = json.dumps(parts.get("pre_tokenizer"))
    if parts.get("decoder") is not None or '"invert": true' not in split or "\\\\s" not in split:
        raise ValueError(f"{path}: only tokenizers that drop white space and have no decoder can be used")
    return definition


def gathered(starts: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The runs values[start : start + size], one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def encoded_words(words: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each word, and all ids.

    Words are encoded many at a time, joined by spaces, which takes half as long as
    one by one; the place of each token in the joined text tells its word.
    """
    sizes, ids = np.zeros(len(words), np.int64), [np.empty(0, np.uint32)]
    for start in range(0, len(words), 8192):  # an encoding holds much more than the ids
        parts = [words[at : at + 256] for at in range(start, min(start + 8192, len(words)), 256)]
        for number, found in enumerate(tokenizer.encode_batch(list(map(" ".join, parts)), add_special_tokens=False)):
            part, first = parts[number], start + 256 * number
            begins = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            at = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found))
            sizes[first : first + len(part)] = np.bincount(np.searchsorted(begins, at, "right"), minlength=len(part))
            ids.append(np.array(found.ids, np.uint32))
    return sizes, np.concatenate(ids)


def packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary value for each run of ids."""
    ends = pa.py_buffer((offsets * 4).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])


def word_table(texts: DataFrame, definition: str, max_words: int) -> pa.Table:
    """(word, ids) of the most frequent words of column `text`, `max_words` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(0), LOOKUP_BYTES):
                codes, distinct, _ = coded_words(batch.column(0).slice(start, stop - start))
                yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(codes, minlength=len(distinct)))], ["word", "n"])

    words = texts.select("text").mapInArrow(count, "word string, n long")
    # How often, in steps of an eighth of a doubling: a few hundred levels at any size.
    counts = stored(
        words.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
        .select("word", F.floor(F.log2("n") * 8).cast("int").alias("level")),
        "words",
    )
    least, total = 1 << 20, 0
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += n
        if total > max_words:
            break
        least = level

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = encoded_words(batch.column(0).to_pylist(), _loaded(definition))
            yield pa.RecordBatch.from_arrays([batch.column(0), packed(ids, np.append(0, np.cumsum(sizes)))], ["word", "ids"])

    return counts.where(F.col("level") >= least).select("word").mapInArrow(encode, "word string, ids binary").toArrow()


def encode_texts(texts: pa.Array, table: pa.Table, tokenizer: Tokenizer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of consecutive texts, and the offsets of each text's ids, slice by slice."""
    known, ids = (pa.concat_arrays([pa.array([], c.type), *c.chunks]) for c in table.columns)
    cuts = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1) // 4 if len(ids) else np.zeros(1, np.int32)
    values = np.frombuffer(ids.buffers()[2], "<u4") if len(ids) and ids.buffers()[2] else np.empty(0, np.uint32)
    for start, stop in slices(texts, LOOKUP_BYTES):
        codes, distinct, offsets = coded_words(texts.slice(start, stop - start))
        at = pc.fill_null(pc.index_in(distinct, value_set=known), -1).to_numpy()
        rare = at < 0
        sizes, more = encoded_words(distinct.filter(pa.array(rare)).to_pylist(), tokenizer)
        lengths, begins = np.diff(cuts)[at] if len(known) else np.zeros(len(at), np.int32), cuts[at].copy()
        lengths[rare], begins[rare] = sizes, len(values) + np.cumsum(sizes) - sizes
        found = np.concatenate([values, more])
        for a, b in slices(texts.slice(start, stop - start)):
            part = codes[offsets[a] : offsets[b]]
            each = lengths[part].astype(np.int64)
            yield gathered(begins[part], each, found), np.append(0, np.cumsum(each))[offsets[a : b + 1] - offsets[a]]


class Encoder:
    """Encodes texts as the tokenizer does with whole texts, without special tokens added, truncation or padding.

    The word table is made from the texts it is given; others are encoded
    rightly too.  A null or empty text has no ids.
    """

    def __init__(self, docs: DataFrame, path: str, column: str = "text", max_words: int = MAX_WORDS):
        definition = tokenizer_definition(path)
        table = word_table(docs.select(F.col(column).alias("text")), definition, max_words)
        self.sent = docs.sparkSession.sparkContext.broadcast((definition, table))

    def ids(self, texts: pa.Array) -> pa.Array:
        """Packed ids of texts, inside a task."""
        definition, table = self.sent.value
        parts = [packed(*part) for part in encode_texts(texts, table, _loaded(definition))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    def __call__(self, text: Column) -> Column:
        return F.arrow_udf(lambda texts: self.ids(texts), "binary")(text)


class Decoder:
    """Turns ids into text: the pieces of known ids, special ones included, joined by a space.  Null stands for no ids."""

    def __init__(self, spark: SparkSession, path: str):
        by_id = {i: piece for piece, i in _loaded(tokenizer_definition(path)).get_vocab(with_added_tokens=True).items()}
        pieces = pa.array([by_id.get(i) for i in range(max(by_id, default=-1) + 1)], pa.string())
        self.sent = spark.sparkContext.broadcast(pieces)

    def texts(self, ids: pa.Array) -> pa.Array:
        """Texts of packed ids, inside a task."""
        pieces, parts = self.sent.value, [pa.array([], pa.string())]
        ids = pc.fill_null(ids, b"")
        for start, stop in slices(ids):
            part = ids.slice(start, stop - start)
            ends = np.append(0, np.cumsum(pc.binary_length(part).to_numpy() // 4))
            values = np.frombuffer(b"".join(part.to_pylist()), "<u4")
            known = pa.array(values, mask=values >= len(pieces))
            parts.append(joined(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pieces.take(known))))
        return pa.concat_arrays(parts)

    def __call__(self, ids: Column) -> Column:
        return F.arrow_udf(lambda values: self.texts(values), "string")(ids)


def round_trip(text: Column, encoder: Encoder, decoder: Decoder) -> Column:
    """A struct of a text's ids and of the text that they decode to, in one pass through Python."""

    def both(texts: pa.Array) -> pa.Array:
        ids = encoder.ids(texts)
        coded = pa.StructArray.from_arrays([ids, decoder.texts(ids)], ["ids", "decoded"])
        pa.default_memory_pool().release_unused()  # before the result is copied on its way out
        return coded

    return F.arrow_udf(both, "ids binary, decoded string")(text)


def joined(lists: pa.ListArray) -> pa.Array:
    """Each list's pieces joined by a space; ids without a piece are left out."""
    known = pc.is_valid(lists.values)
    if lists.values.null_count:
        ends = np.append(0, np.cumsum(known.to_numpy(zero_copy_only=False)))[lists.offsets.to_numpy()]
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), lists.values.filter(known))
    return pc.binary_join(lists, " ")
