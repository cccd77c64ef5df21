"""Filter interactions against sets of ids, on made-up failures."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from grimoire.llm.filter_audit import filter_interactions, gallop, merged, repeats_earlier

SCHEMA = "source string, id long, short boolean, copy boolean, odd boolean, good boolean, part int, kept string"


def test_galloping_finds_every_place():
    rng = np.random.default_rng(8)
    for n, m in ((0, 3), (3, 0), (1, 1), (50, 50), (4000, 7), (7, 4000)):
        ids, wanted = (np.unique(rng.integers(-(2**40), 2**40, size)) for size in (n, m))
        wanted = np.union1d(wanted, ids[::3]) if m else wanted
        assert gallop(ids, wanted).tolist() == np.searchsorted(ids, wanted).tolist()
        assert merged(ids, wanted).tolist() == np.union1d(ids, wanted).tolist()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(9)
    flags = rng.random((3000, 4)) < [0.3, 0.05, 0.5, 0.4]
    sources = ["hot"] * 2000 + ["b"] * 900 + [None] * 99 + ["clean"]
    made = [(s, int(i) * 7 - 50, *map(bool, f), 1, "x") for i, (s, f) in enumerate(zip(sources, flags))]
    return [*made[:-1], ("clean", 5, False, None, False, None, None, None)]


def by_sets(rows, filters, orders):
    for source in {r[0] for r in rows}:
        ids = {r[1] for r in rows if r[0] == source}
        fails = {f: {r[1] for r in rows if r[0] == source and r[2 + i]} for i, f in enumerate(filters)}
        good = {r[1] for r in rows if r[0] == source and r[5]}
        removed = {}
        for order in orders:
            gone = set()
            for f in order:
                removed[order, f] = fails[f] - gone
                gone |= fails[f]
        for order in orders:
            gone = set()
            for step, f in enumerate(order, 1):
                now = removed[order, f]
                others = set().union(*(fails[g] for g in filters if g != f))
                values = len(ids - gone - now), len(now), len(fails[f] & gone), len(fails[f] - others), len(now & good)
                yield source, order, step, *values, sum(len(removed[o, f]) for o in orders)
                gone |= now


def test_every_order_equals_sets_of_ids(spark, rows):
    filters = ["short", "copy", "odd"]
    # Made up: a repeated row, and one id in two rows that fail different filters.
    odd = [*rows, rows[5], ("b", 99_999, True, False, False, False, 1, "x"), ("b", 99_999, False, True, False, True, 1, "x")]
    found = filter_interactions(spark.createDataFrame(odd, SCHEMA), "source", "id", filters, ["good"])
    got = {(r[0], tuple(r[1]), *r[2:]) for r in found.collect()}
    assert got == set(by_sets(odd, filters, list(permutations(filters))))
    assert found.columns == [
        "source", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"
    ]


def test_rows_without_id_and_empty_table(spark):
    table = spark.createDataFrame([("a", None, True, False, False, True, 1, ""), ("a", None, False, True, None, None, 1, "")], SCHEMA)
    first = filter_interactions(table, "source", "id", ["short", "copy"], []).where("step = 1").collect()
    assert {(r.kept, r.removed, r.unique_fails) for r in first} == {(0, 1, 0)}
    assert filter_interactions(table.limit(0), "source", "id", ["short"], []).count() == 0


def test_repeats_of_smaller_ids(spark):
    rows = [(5, "a"), (3, "a"), (3, "b"), (None, "a"), (9, "b"), (4, "c"), (4, "c")]
    table = spark.createDataFrame(rows, "id long, text string").withColumn("hash", F.xxhash64("text"))
    found = repeats_earlier(table, "id", ["hash"], "repeats").select("id", "text").where("repeats").collect()
    assert {tuple(r) for r in found} == {(5, "a"), (9, "b")}
