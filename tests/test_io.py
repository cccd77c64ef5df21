"""JSON array folders, URL frontiers and versioned tables."""

import datetime
import glob
import json
import os

from pyspark.sql import functions as F

from grimoire import schemas
from grimoire.sources.frontier import url_frontier
from grimoire.sources.versioned import commit_version, new_version, read_batches, read_current, write_batch

T0 = datetime.datetime(2026, 3, 1, 12, 30, 45, 123456)
# Made-up records covering NULLs, empty arrays, repeats, Unicode and spaces.
RECORDS = [
    (3, "  Fire ", True, 1, False, ["V", "S"], "Burn.", T0),
    (1, None, False, None, True, [], "", T0),
    (2, "Été \"quoted\"", True, 9, False, None, "Line\nbreak", T0),
    (2, "Été \"quoted\"", True, 9, False, None, "Line\nbreak", T0),
    (5, "x", True, 0, False, ["M/DF", "M/DF"], "ß", None),
]


def test_frontier_ranges(spark):
    ranges = spark.createDataFrame(
        [
            (1, "https://h.example/v?id={id}&again={id}", 5, 7, T0, "scheduler"),
            (2, "https://h.example/v?id={id}", 7, 7, T0, "scheduler"),
            (3, "https://h.example/v?id={id}", 9, 8, T0, "ops-manual"),
            (4, "https://h.example/v?id={id}", 1, None, T0, "ops-manual"),
        ],
        schemas.CRAWL_RANGES,
    )
    rows = sorted(tuple(r) for r in url_frontier(ranges).collect())
    assert rows == [
        (1, 5, "https://h.example/v?id=5&again=5"),
        (1, 6, "https://h.example/v?id=6&again=6"),
        (1, 7, "https://h.example/v?id=7&again=7"),
        (2, 7, "https://h.example/v?id=7"),
    ]


def test_frontier_splits_large_ranges(spark):
    ranges = spark.createDataFrame(
        [(1, "u{id}", 10, 250_009, T0, "scheduler")], schemas.CRAWL_RANGES
    )
    out = url_frontier(ranges, chunk=1000)
    agg = out.agg(F.count("*"), F.countDistinct("spell_id"), F.min("spell_id"), F.max("spell_id")).first()
    assert tuple(agg) == (250_000, 250_000, 10, 250_009)


def test_versions_replace_without_deleting(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    schema = spark.createDataFrame([], "k long, v string").schema
    first_folder = commit_version(spark, spark.createDataFrame([(1, "a")], schema), table)
    assert [tuple(r) for r in read_current(spark, table, schema).collect()] == [(1, "a")]
    commit_version(spark, spark.createDataFrame([(1, "b"), (2, "c")], schema), table)
    assert sorted(tuple(r) for r in read_current(spark, table, schema).collect()) == [(1, "b"), (2, "c")]
    assert os.path.exists(first_folder)  # the earlier version is kept
    # an uncommitted (half-written) version is never read
    spark.createDataFrame([(9, "z")], schema).write.parquet(new_version(table))
    assert sorted(tuple(r) for r in read_current(spark, table, schema).collect()) == [(1, "b"), (2, "c")]


def test_replayed_micro_batch_is_read_once(spark, scratch_dir):
    base = f"{scratch_dir}/batches"
    schema = spark.createDataFrame([], "k long").schema
    write_batch(spark, spark.createDataFrame([(1,)], schema), base, 0)
    write_batch(spark, spark.createDataFrame([(2,)], schema), base, 1)
    write_batch(spark, spark.createDataFrame([(2,)], schema), base, 1)  # replay of batch 1
    assert sorted(r.k for r in read_batches(spark, base, schema).collect()) == [1, 2]
