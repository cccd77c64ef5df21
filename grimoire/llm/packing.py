"""Packing token ids of whole documents into training sequences of one size.

Each task packs the documents it reads as they come, by best fit over a fixed
number of open sequences: a piece goes where it leaves the least space.  A set
of bits, one for each possible free space, finds that place in one step.  When
too many sequences are open, the fullest closes.  No document leaves its task,
so packing shuffles nothing, and a lost task packs its documents again alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .byte_tokens import byte_token_ids, byte_tokenizer_definition
from .tokens import packed
from .words import slices

OPEN_SEQUENCES = 4096
PIECE = "piece int, start long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """At most `limit` sequences that still have free space."""

    def __init__(self, size: int, limit: int, first: int = 0):
        self.size, self.limit, self.next = size, limit, first
        self.with_free: list[list[int]] = [[] for _ in range(size)]
        self.bits = self.open = 0  # bit f is set while a sequence with f free places is open

    def _take(self, free: int) -> int:
        sequence = self.with_free[free].pop()
        if not self.with_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of `length` ids, and the piece's offset there."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next
            self.next += 1
        left = free - length
        if left:
            self.with_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.size - free


def cut(sizes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of each piece: all but a document's first one are full."""
    counts = -(-sizes // size)
    document = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    ends = sizes[document] - (counts[document] - 1 - piece) * size
    start = np.where(piece == 0, 0, ends - size)
    return document, piece, start, ends - start


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int, end_id: int | None = None,
    key: str = "doc_id", column: str = "text", open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Cut and place every document: (key, piece, start, ids, sequence_id, offset).

    `tokenizer` is the JSON file of a byte-level tokenizer; `end_id` closes each
    document.  Only documents of more than `size` ids are cut, into full pieces
    after a first one that may be shorter.  `start` counts the document's ids
    before the piece; `ids` are little-endian unsigned 32-bit integers; `offset` is
    the piece's place in its sequence, which has no gaps.  A null text counts as
    empty; without `end_id` an empty text has no piece.  Rows that share a key, or
    lack one, are documents of their own.  Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(byte_tokenizer_definition(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 36)
        for batch in batches:
            keys, texts = batch.columns
            for first, stop in slices(texts):
                ids, offsets = byte_token_ids(texts.slice(first, stop - first), sent.value, end_id)
                document, piece, start, length = cut(np.diff(offsets), size)
                places = np.empty((len(length), 2), np.int64)
                # The longest first: short ones then fill what is left.
                for at in np.argsort(-length, kind="stable").tolist():
                    places[at] = bins.place(int(length[at]))
                columns = [
                    keys.take(pa.array(document + first)), pa.array(piece.astype(np.int32)), pa.array(start),
                    packed(ids, np.append(0, np.cumsum(length))), pa.array(places[:, 0]), pa.array(places[:, 1]),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.StructType.fromDDL(PIECE)])
    return docs.select(F.col(key).alias("key"), F.col(column).alias("text")).mapInArrow(pack, schema).withColumnRenamed("key", key)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids) of each packed sequence, its pieces one after the other."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(placed.alias("placed")).select(
        "sequence_id", F.aggregate("placed.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids")
    )
