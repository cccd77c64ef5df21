"""How document filters interact: what each removes in every order in which they can be applied.

For each part of a corpus and each filter, the ids of the documents that fail it
are kept as sorted lists, cut into id ranges that a task can hold.  What a set of
filters removes is the union of its lists; the sizes of all unions, summed over
the ranges, answer for every order at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .staging import stored


def gallop(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each of the ascending `wanted` among the ascending `ids`.

    Each search starts where even spacing would put it.  Its steps double until the
    place is passed, and the last step is halved until it is found.
    """
    n = len(ids)
    low = np.arange(len(wanted)) * n // max(len(wanted), 1)
    if not n:
        return low
    high, step = low.copy(), 1
    while (behind := (low > 0) & (ids[np.maximum(low, 1) - 1] >= wanted)).any():
        low, step = np.where(behind, np.maximum(low - step, 0), low), 2 * step
    step = 1
    while (ahead := (high < n) & (ids[np.minimum(high, n - 1)] < wanted)).any():
        high, step = np.where(ahead, np.minimum(high + step, n), high), 2 * step
    while (low < high).any():
        middle = (low + high) // 2
        less = (middle < high) & (ids[np.minimum(middle, n - 1)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    return low


def missing(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of `wanted` that are not among `ids`, and their places there."""
    at = gallop(ids, wanted)
    new = at == len(ids)
    new[~new] = ids[at[~new]] != wanted[~new]
    return wanted[new], at[new]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two lists: the shorter one's ids are put in their places in the longer one."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    new, at = missing(longer, shorter)
    return np.insert(longer, at, new)


def left_by_filters(fails: list[np.ndarray], groups: list[np.ndarray]) -> np.ndarray:
    """For each set of filters, how many ids of each group fail none of them; bit i of a set's number stands for filter i."""
    unions = [np.empty(0, np.int64)]
    for chosen in range(1, 1 << len(fails)):
        last = chosen.bit_length() - 1
        unions.append(merged(unions[chosen ^ (1 << last)], fails[last]))
    return np.array([[len(missing(union, group)[0]) for group in groups] for union in unions], np.int64)


def posting_lists(rows: DataFrame, part: str, key: str, filters: list[str], marks: list[str]) -> DataFrame:
    """(part, ids, fails, marks): the sorted ids of a range, of those failing each filter, and of those with each mark.

    `filters` and `marks` name boolean columns; null counts as false.  Rows of a part
    that share the integer `key`, or have none, are one document, which fails what
    any of them fails.
    """
    flags = [*filters, *marks]
    each = rows.groupBy(F.col(part).alias("part"), F.col(key).cast("long").alias("id")).agg(
        F.array(*[F.coalesce(F.bool_or(name), F.lit(False)) for name in flags]).alias("flags")
    )
    ids = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("part", rows.schema[part].dataType), T.StructField("ids", ids)])
    schema = schema.add("fails", T.ArrayType(ids)).add("marks", T.ArrayType(ids))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column("part").dictionary_encode(null_encoding="encode").indices.to_numpy()
            # A missing id stands before all others.
            numbers = batch.column("id").fill_null(-(1 << 63)).to_numpy()
            flagged = batch.column("flags").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(flags)).T
            cuts = [0, *(np.flatnonzero(np.diff(coded)) + 1).tolist(), len(coded)]
            for start, stop in zip(cuts, cuts[1:]):
                found = [numbers[start:stop][flag[start:stop]] for flag in flagged]
                columns = [[numbers[start:stop]], [found[: len(filters)]], [found[len(filters) :]]]
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.list_(pa.int64()), *[pa.list_(pa.list_(pa.int64()))] * 2))]
                yield pa.RecordBatch.from_arrays([batch.column("part").slice(start, 1), *arrays], schema.names)

    return each.repartitionByRange("part", "id").sortWithinPartitions("part", "id").mapInArrow(lists, schema)


def _orders(filters: list[str]) -> Column:
    """Every order of the filters and each step in it: the filter, and the set of those before it."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": [filters[j] for j in order], "step": step, "own": 1 << i, "before": before})
            before |= 1 << i
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:array<string>,step:int,own:int,before:int>>")


def filter_interactions(rows: DataFrame, part: str, key: str, filters: list[str], marks: list[str]) -> DataFrame:
    """For each part, each order of the filters and each step: what the step's filter does there.

    Counts of documents of the part: `kept` after the step; `removed` by it;
    `redundant`, which fail its filter and were removed before; `unique_fails`, which
    fail its filter only; `<mark>_lost`, removed here and marked; and `shapley`, what its
    filter removes summed over all orders.  A part in which nothing fails has rows
    too; a table without rows has no part.  See `posting_lists` for odd rows.
    """
    names = ["kept", *(f"{mark}_lost" for mark in marks)]
    kind = rows.schema[part].dataType
    schema = T.StructType([T.StructField("part", kind), T.StructField("chosen", T.IntegerType())])
    for name in names:
        schema = schema.add(name, T.LongType())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, fails, marked = (batch.column(name)[at].values for name in ("ids", "fails", "marks"))
                groups = [ids, *(group.values for group in marked)]
                left = left_by_filters([f.values.to_numpy() for f in fails], [g.to_numpy() for g in groups])
                repeated = batch.column("part").take(pa.array(np.full(len(left), at)))
                counts = [pa.array(column) for column in left.T]
                yield pa.RecordBatch.from_arrays([repeated, pa.array(np.arange(len(left), dtype=np.int32)), *counts], schema.names)

    lists = stored(posting_lists(rows, part, key, filters, marks), "posting-lists")
    left = lists.mapInArrow(count, schema).groupBy("part", "chosen").agg(*[F.sum(name).alias(name) for name in names])
    # One entry for each set of filters.
    sets = left.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("chosen", F.struct(*names)))).alias("left"))
    steps = sets.select("part", "left", F.explode(_orders(filters)).alias("at")).select("part", "left", "at.*")

    def after(chosen: Column, name: str = "kept") -> Column:
        return F.col("left")[chosen][name]

    own, before = F.col("own"), F.col("before")
    every = F.lit((1 << len(filters)) - 1)
    done = before.bitwiseOR(own)
    removed = after(before) - after(done)
    return steps.select(
        F.col("part").alias(part), "filter_order", "step", after(done).alias("kept"), removed.alias("removed"),
        (after(F.lit(0)) - after(own) - removed).alias("redundant"),
        (after(every.bitwiseXOR(own)) - after(every)).alias("unique_fails"),
        *[(after(before, name) - after(done, name)).alias(name) for name in names[1:]],
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def repeats_earlier(rows: DataFrame, key: str, text_keys: list[str], column: str) -> DataFrame:
    """`rows` with the boolean `column`: a row of a smaller `key` has the same text, as hashed in `text_keys`.

    Rows without a key repeat none.  Each text's smallest key is joined by that key,
    so a text that very many rows share gathers in no task.
    """
    first = rows.groupBy(text_keys).agg(F.min(key).alias(key)).withColumn("first", F.lit(True))
    found = rows.join(first, [key, *text_keys], "left")
    return found.withColumn(column, F.col("first").isNull() & F.col(key).isNotNull()).drop("first")
