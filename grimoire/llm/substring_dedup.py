"""Removal of passages that occur more than once in a corpus.

A window is `width` consecutive words of one text.  Every word covered by a
window that also starts anywhere else, in the same text or another, is removed.

Counting every window exactly would shuffle the whole corpus several times
over, so the work is done in two passes:

1.  Each partition counts its windows in a count-min sketch, and the partition
    sketches are merged.  A window is counted by its smallest 16-word gram,
    which equal windows share at the same offset; one gram serves about ten
    neighbouring windows.  Sketch counts are never too low.
2.  Only windows whose estimate is two or more are grouped exactly.  They
    travel as segments (neighbouring windows with the same smallest gram), so
    that a passage copied thousands of times is combined before the shuffle.

The sketch grows with the corpus up to `max_cells`.  Beyond that its estimates
get coarser and the second pass groups more windows; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stored, text_keys
from .words import coded_words, hashed, slices, words_of

WIDTH = 35
GRAM = 16
MAX_CELLS = 1 << 29
#: Cells that one merging step holds at a time.
BLOCK = 1 << 20
#: Windows in a segment; each has one bit of a long.
SEGMENT = 32
BASE = 0x9E3779B97F4A7C15
#: Grams that a partition gathers before it passes on a sketch.
FLUSH = 4_000_000
MERGED = pa.schema([("line", pa.int32()), ("block", pa.int32()), ("bits", pa.binary())])


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = x ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def sliding(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`op` over each run of `width` values."""
    size = 1
    while size * 2 <= width:
        values, size = op(values[:-size], values[size:]), size * 2
    rest = width - size
    return op(values[: len(values) - rest], values[rest:]) if rest else values


def windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its text, its first word, its hash and its smallest gram; and the grams that serve windows."""
    gram = min(GRAM, width)
    codes, distinct, offsets = coded_words(texts)
    none = np.empty(0, np.int64)
    if len(codes) < width:
        return none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(np.uint64)
    words = hashed(distinct)[codes]
    n = len(words)
    powers = np.full(n + 1, BASE, np.uint64)
    powers[0] = 1
    inverse = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.cumprod(powers, out=powers)
    np.cumprod(inverse, out=inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])])
    whole = (sums[width:] - sums[:-width]) * inverse[: n - width + 1]
    grams = mixed((sums[gram:] - sums[:-gram]) * inverse[: n - gram + 1])
    smallest = sliding(np.minimum, grams, width - gram + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(whole)]
    first = np.arange(len(whole))
    inside = offsets[owner + 1] - first >= width
    # A gram serves a window if it is the smallest of one of those that hold it.
    span = width - gram
    edge = np.zeros(span, np.uint64)
    held = sliding(np.maximum, np.concatenate([edge, np.where(inside, smallest, np.uint64(0)), edge]), span + 1)
    serving = grams[held == grams]
    return owner[inside], (first - offsets[owner])[inside], whole[inside], smallest[inside], serving


def cells_of(grams: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each gram in both rows of the sketch."""
    return [(mixed(grams, seed) & np.uint64(cells - 1)).astype(np.int64) for seed in (0x5BD1E995, 0x1B873593)]


def partition_sketch(batches: Iterator[pa.RecordBatch], width: int, cells: int) -> Iterator[pa.RecordBatch]:
    """Cells seen once and more often, by sketch row and block."""

    def blocks(grams: list[np.ndarray]) -> pa.RecordBatch:
        rows = []
        for line, found in enumerate(cells_of(np.concatenate(grams), cells)):
            cell, seen = np.unique(found, return_counts=True)
            cuts = np.searchsorted(cell, np.arange(0, cells + 1, min(BLOCK, cells)))
            for block, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    part, more = (cell[a:b] % BLOCK).astype(np.uint32), seen[a:b] > 1
                    rows.append((line, block, part[~more].tobytes(), part[more].tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
            ["line", "block", "once", "more"],
        )

    grams, held = [], 0
    for batch in batches:
        for start, stop in slices(batch.column(0)):
            found = windows(batch.column(0).slice(start, stop - start), width)[-1]
            if len(found):
                grams.append(found)
                held += len(found)
            if held > FLUSH:
                yield blocks(grams)
                grams, held = [], 0
    if grams:
        yield blocks(grams)


def merged_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up partition sketches that arrive sorted by row and block; one bit a cell says whether it reached two."""
    at, counts = None, np.zeros(BLOCK, np.uint8)

    def done() -> pa.RecordBatch:
        bits = np.packbits(counts > 1).tobytes()
        return pa.RecordBatch.from_pylist([{"line": at[0], "block": at[1], "bits": bits}], MERGED)

    for batch in batches:
        for row in batch.to_pylist():
            if at != (row["line"], row["block"]):
                if at is not None:
                    yield done()
                at, counts = (row["line"], row["block"]), np.zeros(BLOCK, np.uint8)
            once = np.frombuffer(row["once"], np.uint32)
            counts[once] = np.minimum(counts[once] + 1, 2)
            counts[np.frombuffer(row["more"], np.uint32)] = 2
    if at is not None:
        yield done()


def repeated_cells(texts: DataFrame, width: int, cells: int) -> np.ndarray:
    """The merged sketch, one bit for each cell of both rows: at most `max_cells` / 4 bytes."""
    parts = texts.mapInArrow(
        lambda batches: partition_sketch(batches, width, cells), "line int, block int, once binary, more binary"
    )
    merged = (
        parts.repartition("line", "block").sortWithinPartitions("line", "block")
        .mapInArrow(merged_blocks, "line int, block int, bits binary")
    )
    bits = np.zeros((2, max(1, cells // BLOCK), BLOCK // 8), np.uint8)
    for row in merged.collect():
        bits[row.line, row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(2, -1)


def estimated_repeated(grams: np.ndarray, bits: np.ndarray, cells: int) -> np.ndarray:
    keep = np.ones(len(grams), bool)
    for line, cell in zip(bits, cells_of(grams, cells), strict=True):
        keep &= (line[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
    return keep


def segments(batches: Iterator[pa.RecordBatch], width: int, cells: int, sketch) -> Iterator[pa.RecordBatch]:
    """Neighbouring windows that the sketch takes for repeated, cut where the smallest gram changes."""
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            owner, first, whole, gram, _ = windows(part.column("text"), width)
            keep = estimated_repeated(gram, sketch.value, cells)
            owner, first, whole, gram = owner[keep], first[keep], whole[keep], gram[keep]
            if not len(owner):
                continue
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (first[1:] != first[:-1] + 1) | (gram[1:] != gram[:-1])
            run = np.flatnonzero(new)
            place = np.arange(len(owner)) - np.repeat(run, np.diff(np.append(run, len(owner))))
            head = np.flatnonzero(place % SEGMENT == 0)
            ends = np.append(head[1:], len(owner))
            content = mixed(whole[head] ^ mixed(whole[ends - 1], 1)) + (ends - head).astype(np.uint64)
            rows = pa.array(owner[head])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key_a").take(rows),
                    part.column("key_b").take(rows),
                    pa.array(first[head].astype(np.int32)),
                    pa.array(gram[head].view(np.int64)),
                    pa.array(content.view(np.int64)),
                    pa.ListArray.from_arrays(np.append(head, len(owner)).astype(np.int32), pa.array(whole.view(np.int64))),
                ],
                ["key_a", "key_b", "first", "gram", "content", "windows"],
            )


def repeated_windows(texts: DataFrame, width: int, max_cells: int) -> DataFrame:
    """key_a, key_b, hits: for each text with repeated windows, (first word, bit mask of repeated windows from there)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About eight bytes of text a cell: a sixth of the cells get filled.
    cells = min(max_cells, 1 << max(20, int(size // 8).bit_length()))
    sketch = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts.select("text"), width, cells))
    keyed = texts.select("text", *text_keys(F.col("text")))

    def found(schema: str) -> DataFrame:
        # Hashing a text again costs less than keeping every window's hash.
        names = [column.split()[0] for column in schema.split(", ")]
        return keyed.mapInArrow(lambda batches: (b.select(names) for b in segments(batches, width, cells, sketch)), schema)

    distinct = stored(
        found("gram long, content long, windows array<long>")
        .groupBy("gram", "content").agg(F.count("*").alias("n"), F.first("windows").alias("windows")),
        "repeated-windows",
    )
    often = (
        distinct.select("gram", "n", F.explode("windows").alias("window"))
        .groupBy("gram", "window").agg(F.sum("n").alias("n")).where("n > 1").select("gram", "window")
    )
    # All windows of a segment that occurs again are repeated; others are looked up one by one.
    again = distinct.where("n > 1").select("gram", "content", F.expr("shiftleft(1L, size(windows)) - 1").alias("mask"))
    single = (
        distinct.where("n = 1").select("gram", "content", F.posexplode("windows").alias("place", "window"))
        .join(often, ["gram", "window"])
        .groupBy("gram", "content").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"))
    )
    return (
        found("key_a long, key_b long, first int, gram long, content long")
        .join(again.union(single), ["gram", "content"])
        .groupBy("key_a", "key_b")
        .agg(F.collect_set(F.struct("first", "mask")).alias("hits"))
    )


def without_hits(texts: pa.Array, hits: pa.Array, width: int) -> pa.Array:
    """Texts without the words that repeated windows cover, joined by one space; with word counts."""
    parts = []
    for start, stop in slices(texts):
        flat, offsets = words_of(texts.slice(start, stop - start))
        found = hits.slice(start, stop - start)
        owner = pc.list_parent_indices(found).to_numpy()
        found = found.flatten()
        base = offsets[owner] + found.field("first").to_numpy()
        mask = found.field("mask").to_numpy()
        at = np.concatenate([base[mask >> i & 1 == 1] + i for i in range(SEGMENT)])
        steps = np.bincount(at, minlength=len(flat) + 1) - np.bincount(at + width, minlength=len(flat) + 1)
        kept = np.cumsum(steps)[: len(flat)] == 0
        left = np.concatenate([[0], np.cumsum(kept)])[offsets]
        lists = pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), flat.filter(pa.array(kept)))
        parts.append(
            pa.StructArray.from_arrays(
                [pc.binary_join(lists, " "), pa.array(np.diff(offsets)), pa.array(np.diff(offsets) - np.diff(left))],
                ["kept", "n_words", "n_removed"],
            )
        )
    kind = pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    return pa.chunked_array(parts, kind).combine_chunks() if parts else pa.array([], kind)


def remove_repeated(docs: DataFrame, column: str = "text", width: int = WIDTH, max_cells: int = MAX_CELLS) -> DataFrame:
    """All rows and columns of `docs`, and a struct `deduplicated` (kept, n_words, n_removed).

    Words are runs of characters other than ASCII white space.  A null or empty
    text has no words and keeps the empty text; repeated rows repeat each
    other's windows and lose them.  A column named `deduplicated` is replaced.
    """
    if width > 1 << 15 or width < 1:
        raise ValueError("width must be between 1 and 32768")
    text = F.coalesce(F.col(column), F.lit(""))
    hits = repeated_windows(docs.select(text.alias("text")), width, max_cells)
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), *text_keys(text))
    apply = F.arrow_udf(
        lambda texts, found: without_hits(texts, found, width), "kept string, n_words long, n_removed long"
    )
    none = F.array().cast("array<struct<first:int,mask:long>>")
    joined = rows.join(hits, ["key_a", "key_b"], "left").select(
        "row", apply("text", F.coalesce("hits", none)).alias("deduplicated")
    )
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c != "deduplicated"]
    return joined.select(*others, "deduplicated")
