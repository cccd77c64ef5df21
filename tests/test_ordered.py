"""Positions, record versions and schedules, on rows made up for the tests, against plain loops."""

import datetime
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from grimoire import schemas
from grimoire.operators.ordered import numbered
from grimoire.plans.history import as_of, record_versions
from grimoire.plans.pacing import scheduled, url_host

BASE = datetime.datetime(2026, 3, 1)


@pytest.fixture()
def small_partitions(spark):
    """Shuffles keep all their partitions, as they would with much data."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


def test_positions_have_no_gaps_in_a_group_over_many_tasks(spark, small_partitions):
    rows = [("big", i * 3) for i in range(900)] + [(f"g{i % 40}", i) for i in range(100)]
    random.Random(1).shuffle(rows)
    found = numbered(spark.createDataFrame(rows, "host string, id long"), "host", ["id"], "turn").collect()
    wanted = {(h, i, n) for h, of in groupby(sorted(rows), lambda r: r[0]) for n, (_, i) in enumerate(of, 1)}
    assert {tuple(r) for r in found} == wanted
    assert numbered(spark.createDataFrame([], "host string, id long"), "host", ["id"], "turn").count() == 0


def versions_of(rows):
    """The rules of record versions as a loop over each page's fetches."""
    for spell_id, of in groupby(sorted(set(rows), key=lambda r: (r[1], r[2], r[0])), lambda r: r[1]):
        runs = [list(run) for _, run in groupby(of, lambda r: r[3])]
        for n, run in enumerate(runs, 1):
            end = runs[n][0][2] if n < len(runs) else None
            yield spell_id, n, run[0][2], end, len(run), run[0][3]


def test_record_versions(spark, small_partitions):
    rng = random.Random(2)
    names = ["Fire", "Fire ", None, "Ice"]
    rows = [(i, 1, BASE + datetime.timedelta(minutes=i // 2), names[i // 150 % 4]) for i in range(800)]  # rarely changes
    rows += [(1000 + i, 2, BASE + datetime.timedelta(minutes=rng.randrange(50)), rng.choice(names)) for i in range(300)]
    rows += [(2000 + i, 3 + i, BASE, "Once") for i in range(50)]
    rng.shuffle(rows)
    # The third field of each record changes nothing but is NULL or empty; every tenth row is delivered twice.
    table = spark.createDataFrame(rows + rows[::10], "fetch_id long, spell_id long, fetched_at timestamp, name string").select(
        "*", F.lit(True).alias("is_wizard"), F.lit(None).cast("bigint").alias("level"), F.lit(False).alias("resistance"),
        F.array(F.lit("V"), F.lit(None)).alias("components"), F.lit("").alias("description"),
    )
    history = record_versions(table).persist()
    got = {tuple(r) for r in history.select("spell_id", "version", "valid_from", "valid_to", "fetches", "name").collect()}
    assert got == set(versions_of(rows))
    assert history.columns == ["spell_id", "version", "valid_from", "valid_to", "fetches", *schemas.RECORD_FIELDS]
    at = BASE + datetime.timedelta(minutes=100)
    valid = {r.spell_id: r.name for r in as_of(history, at).collect()}
    latest = {i: max(r for r in rows if r[1] == i and r[2] <= at) for i in (1, 3)}
    assert {i: valid[i] for i in latest} == {i: r[3] for i, r in latest.items()}
    assert len(valid) == 52


def test_hosts_of_urls_and_their_turns(spark):
    urls = {"http://A.Example:80/x": "a.example:80", "https://a.example:80?q://b": "a.example:80", "É://É#x": "É", "no scheme": "", None: ""}
    rows = spark.createDataFrame([(9 - i, u) for i, u in enumerate(urls)], "spell_id long, url string")
    assert {r.url: r[1] for r in rows.select("url", url_host(F.col("url"))).collect()} == urls
    turns = {r.spell_id: (r.host, r.turn) for r in scheduled(rows).collect()}
    assert turns == {9: ("a.example:80", 2), 8: ("a.example:80", 1), 7: ("É", 1), 6: ("", 2), 5: ("", 1)}
