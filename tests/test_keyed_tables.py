"""Tables upserted by micro-batches: folding, replays and what readers open, on rows made up for the tests."""

import random

from pyspark.sql import functions as F

from grimoire.sources import versioned
from grimoire.sources.versioned import keyed_folders, read_keyed, upsert_batch, write_batch
from grimoire.streaming import jobs

SCHEMA = "key string, at int, value int"


def newest(rows):
    return rows.groupBy("key").agg(F.max(F.struct("at", "value")).alias("row")).select("key", "row.*")


def test_readers_open_few_folders_however_many_batches(spark, scratch_dir):
    schema, best, rng = spark.createDataFrame([], SCHEMA).schema, {}, random.Random(3)
    for batch_id in range(11):
        rows = [(f"k{rng.randrange(6)}", rng.randrange(100), i) for i in range(8)]
        table = spark.createDataFrame(rows, SCHEMA)
        upsert_batch(table, scratch_dir, batch_id, newest, every=3)
        if batch_id in (2, 5):  # a stopped stream repeats its last batch, also one that was folded
            upsert_batch(table, scratch_dir, batch_id, newest, every=3)
        for key, *row in rows:
            best[key] = max(best.get(key, ()), tuple(row))
        assert len(keyed_folders(spark, scratch_dir)) <= 3
        found = read_keyed(spark, scratch_dir, schema, newest).collect()
        assert {r.key: (r.at, r.value) for r in found} == best and len(found) == len(best)


def test_an_unfinished_fold_is_not_read(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1, 1)], SCHEMA)
    write_batch(spark, rows, scratch_dir, 0)
    rows.withColumn("value", F.lit(9)).write.parquet(versioned.batch_folder(scratch_dir, 0, "f"))
    assert [tuple(r) for r in read_keyed(spark, scratch_dir, rows.schema, newest).collect()] == [("a", 1, 1)]


def test_outcomes_fold_to_what_the_queue_needs(spark):
    schema = "fetch_id bigint, spell_id bigint, fetched_at timestamp, http_status int"
    rows = [(1, 1, 503), (2, 1, 404), (2, 1, 404), (3, 2, 503), (4, 2, 200), (5, 2, 200), (6, None, 503), (7, 3, None)]
    table = spark.createDataFrame([(f, s, None, h) for f, s, h in rows], schema)
    once = jobs._open_outcomes(table)
    assert {(r.fetch_id, r.spell_id) for r in once.collect()} == {(1, 1), (2, 1), (5, 2), (7, 3)}
    again = jobs._open_outcomes(once.union(table))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
