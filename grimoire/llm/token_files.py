"""Token ids in files: concatenated id arrays with Elias-Fano document boundaries.

A table of segments, each a row of a Parquet file:

    shard, segment   place in the whole order: the writing task, and the segment within it
    before           ids in the shard before the segment
    n_ids            ids in the segment
    ids              all ids of the segment's documents, little-endian, `width` bytes each
    width            2 if every id fits, else 4
    ends             Elias-Fano code of the positions where documents end
    keys             Elias-Fano code of the document keys less `least`; null if the segment's keys are null
    least            smallest key

Documents stand in ascending order of their key.  An Elias-Fano code keeps the
low bits of n ascending numbers as they are and the high bits in unary, about
2 + log2(largest / n) bits a number.  Samples of every 256th set bit let
`select` find any of them without decoding the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import Encoder
from .words import slices

SAMPLE = 256
#: Bytes of 32-bit ids in a segment; a longer document stands alone.
SEGMENT_BYTES = 8 << 20
SCHEMA = "shard int, segment int, before long, n_ids long, width int, ids binary, ends binary, keys binary, least long"
FIELDS = pa.schema(
    [("shard", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32())]
    + [("ids", pa.binary()), ("ends", pa.binary()), ("keys", pa.binary()), ("least", pa.int64())]
)


class EliasFano:
    """Ascending non-negative numbers, as bytes: header, samples, high bits, low bits."""

    def __init__(self, data: bytes):
        self.n, self.low_bits, high = (int(x) for x in np.frombuffer(data, "<u8", 3))
        samples = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(data, "<u8", samples, 24)
        self.high = np.frombuffer(data, np.uint8, high, 24 + 8 * samples)
        self.low = np.frombuffer(data, np.uint8, offset=24 + 8 * samples + high)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, bool)
        high[at] = True
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        high_bytes = np.packbits(high, bitorder="little")
        head = np.array([n, low_bits, len(high_bytes)], "<u8")
        return b"".join(
            [head.tobytes(), at[::SAMPLE].astype("<u8").tobytes(), high_bytes.tobytes(), np.packbits(low.astype(bool), bitorder="little").tobytes()]
        )

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = np.asarray(index, np.int64)[..., None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
        return (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=-1, dtype=np.uint64)

    def select(self, index: int) -> int:
        """The number at `index`, read from the sample before it."""
        if not 0 <= index < self.n:
            raise IndexError(index)
        start, left = int(self.samples[index // SAMPLE]), index % SAMPLE
        stop = int(self.samples[index // SAMPLE + 1]) if index // SAMPLE + 1 < len(self.samples) else len(self.high) * 8
        bits = np.unpackbits(self.high[start >> 3 : (stop >> 3) + 1], bitorder="little")[start & 7 :]
        high = start + int(np.flatnonzero(bits)[left]) - index
        return (high << self.low_bits) | int(self._low(np.array(index)))

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.uint64) - np.arange(self.n, dtype=np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(np.arange(self.n))


def segment(keys: pa.Array, ids: pa.Array, end_id: int | None) -> dict:
    """The columns of the format that hold consecutive documents, from their keys and packed ids."""
    sizes = pc.binary_length(ids).to_numpy() // 4
    values = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
    ends = np.cumsum(sizes)
    if end_id is not None:
        values, ends = np.insert(values, ends, end_id), ends + np.arange(1, len(ends) + 1)
    width = 2 if not len(values) or values.max() < 1 << 16 else 4
    row = {"n_ids": len(values), "width": width, "ids": values.astype(f"<u{width}").tobytes(), "ends": EliasFano.encode(ends)}
    if not keys.null_count:
        least = keys[0].as_py()
        row |= {"least": least, "keys": EliasFano.encode(keys.to_numpy().view(np.uint64) - np.uint64(least % (1 << 64)))}
    return row


def segments(batches: Iterator[pa.RecordBatch], encode: Encoder, end_id: int | None) -> Iterator[pa.RecordBatch]:
    """Encode sorted documents and cut them into segments; null keys, which come first, have segments of their own."""
    shard, number, before = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        nulls = batch.column("key").null_count
        encoded = pa.RecordBatch.from_arrays([batch.column("key"), encode.ids(batch.column("text"))], ["key", "ids"])
        for part in (encoded.slice(0, nulls), encoded.slice(nulls)):
            for start, stop in slices(part.column("ids"), SEGMENT_BYTES):
                docs = part.slice(start, stop - start)
                row = segment(docs.column("key"), docs.column("ids"), end_id)
                yield pa.RecordBatch.from_pylist([{"shard": shard, "segment": number, "before": before} | row], FIELDS)
                number, before = number + 1, before + row["n_ids"]


def write_token_files(
    docs: DataFrame, encode: Encoder, path: str, key: str = "doc_id", column: str = "text", end_id: int | None = None
) -> None:
    """Write the ids of each text of `docs` to a new folder, in ascending order of the integer `key`.

    `end_id` is appended to each document; a null text has no other id.
    Repeated keys all stay, in a fixed order; null keys come first.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(column).alias("text"))
    # The text's hash decides between equal keys, so that many rows of one key need not share a task.
    place = ["key", F.xxhash64("text")]
    (
        rows.repartitionByRange(*place).sortWithinPartitions(*place)
        .mapInArrow(lambda batches: segments(batches, encode, end_id), SCHEMA)
        .write.option("compression", "zstd").parquet(path)
    )


def documents(batches: Iterator[pa.RecordBatch], first: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """The documents of each segment, their ids as 32-bit integers."""
    for batch in batches:
        for row in batch.to_pylist():
            ends = EliasFano(row["ends"]).all().astype(np.int64)
            starts = np.append(0, ends[:-1])
            keys = None
            if row["keys"] is not None:
                keys = (EliasFano(row["keys"]).all() + np.uint64(row["least"] % (1 << 64))).view(np.int64)
            ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
            cuts = pa.py_buffer((np.append(0, ends) * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys) if keys is not None else pa.nulls(len(ends), pa.int64()),
                    pa.array(starts + row["before"] + first[row["shard"]]),
                    pa.array(ends - starts),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, cuts, pa.py_buffer(ids)]),
                ],
                ["key", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) of every document; start counts the ids of all documents before it."""
    files = spark.read.schema(SCHEMA).parquet(path)
    # One number for each task that wrote, however many segments it wrote.
    first, total = {}, 0
    for shard, n in sorted(files.groupBy("shard").agg(F.sum("n_ids")).collect()):
        first[shard], total = total, total + n
    return files.mapInArrow(
        lambda batches: documents(batches, first), "key long, start long, n_tokens long, ids binary"
    ).withColumnRenamed("key", key)


def first_not_below(keys: EliasFano, wanted: int) -> int:
    """Index of the first of the ascending `keys` that is at least `wanted`, found with `select` alone."""
    low, high = 0, keys.n
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if keys.select(middle) < wanted else (low, middle)
    return low


def read_documents(spark: SparkSession, path: str, wanted: list[int], key: str = "doc_id") -> DataFrame:
    """(key, ids) of the documents with the `wanted` keys, without decoding those between them.

    Segments that begin after the largest wanted key are not read.  Repeated keys
    give all their documents; keys that are not there give none.
    """
    sought = sorted(set(wanted))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, bytes]] = []
            for row in batch.to_pylist():
                keys, ends = EliasFano(row["keys"]), EliasFano(row["ends"])
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                for number in sought:
                    at = first_not_below(keys, number - row["least"])
                    while at < keys.n and keys.select(at) == number - row["least"]:
                        start = ends.select(at - 1) if at else 0
                        found.append((number, ids[start : ends.select(at)].astype("<u4").tobytes()))
                        at += 1
            columns = [pa.array([k for k, _ in found], pa.int64()), pa.array([i for _, i in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids"])

    files = spark.read.schema(SCHEMA).parquet(path).where(F.col("least") <= max(sought, default=-(1 << 63)))
    return files.mapInArrow(find, "key long, ids binary").withColumnRenamed("key", key)
