"""PageRank semantics on small graphs whose ranks are known."""

import pytest
from pyspark.sql import functions as F

from grimoire.operators import graph as pr

SCHEMA = "name string, adjlist array<string>"
SQUARE = [("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"]), ("D", ["C"])]
IRREGULAR = [("P", ["P", "Q", "Q", "X"]), ("Q", []), ("R", None)]


def ranks(df):
    return {r.name: r.rank for r in df.collect()}


def test_square_graph_twenty_steps(spark):
    got = ranks(pr.pagerank(spark.createDataFrame(SQUARE, SCHEMA)))
    want = {"A": 1.490125956420, "B": 0.783255271320, "C": 1.576618772259, "D": 0.15}
    assert got == pytest.approx(want, abs=1e-9)
    assert sum(got.values()) == pytest.approx(4.0, abs=1e-9)


def test_trace_numbers_steps_from_one(spark):
    trace = pr.pagerank_trace(spark.createDataFrame(SQUARE, SCHEMA), steps=3)
    rows = {(r.iteration, r.name): r.rank for r in trace.collect()}
    assert rows[(1, "C")] == pytest.approx(2.275)
    assert rows[(2, "A")] == pytest.approx(2.08375)
    assert rows[(3, "B")] == pytest.approx(1.03559375)
    assert {i for i, _ in rows} == {1, 2, 3}


def test_irregular_graph(spark):
    g = spark.createDataFrame(IRREGULAR, SCHEMA)
    one = ranks(pr.pagerank(g, steps=1))
    assert one == pytest.approx({"P": 0.3625, "Q": 0.575, "R": 0.15, "X": 0.3625})
    twenty = ranks(pr.pagerank(g))
    assert twenty == pytest.approx(
        {"P": 0.190476190476, "Q": 0.230952380952, "R": 0.15, "X": 0.190476190476}, abs=1e-9
    )


def test_zero_steps_and_parameters(spark):
    g = spark.createDataFrame(IRREGULAR, SCHEMA)
    assert ranks(pr.pagerank(g, steps=0)) == {"P": 1.0, "Q": 1.0, "R": 1.0}
    half = ranks(pr.pagerank(g, steps=1, damping=0.5))
    assert half["R"] == pytest.approx(0.5) and half["Q"] == pytest.approx(0.5 + 0.5 * 0.5)
    with pytest.raises(ValueError):
        pr.pagerank(g, damping=1.5)


def test_duplicate_names_null_elements_and_lists(spark):
    # A is declared twice: each list shares A's rank by its own length; the
    # NULL element counts in its list's length but passes nothing.
    g = spark.createDataFrame([("A", ["B"]), ("A", ["C", None]), ("B", None)], SCHEMA)
    one = ranks(pr.pagerank(g, steps=1))
    assert one == pytest.approx({"A": 0.15, "B": 0.15 + 0.85 * 1.0, "C": 0.15 + 0.85 * 0.5})


def test_one_long_list_equals_many_short_ones(spark):
    # E links to A a thousand times and to B once: shares of 1000/1001 and 1/1001.
    g = spark.createDataFrame([("E", ["A"] * 1000 + ["B"]), ("A", []), ("B", None)], SCHEMA)
    one = ranks(pr.pagerank(g, steps=1))
    assert one == pytest.approx({"E": 0.15, "A": 0.15 + 0.85 * 1000 / 1001, "B": 0.15 + 0.85 / 1001})


def test_empty_graph_converges_at_once(spark):
    assert pr.pagerank_until_converged(spark.createDataFrame([], SCHEMA), max_steps=5).count() == 0


def test_repartitioned_input_same_result(spark):
    g = spark.createDataFrame(SQUARE, SCHEMA)
    assert ranks(pr.pagerank(g.repartition(3))) == pytest.approx(ranks(pr.pagerank(g)), abs=1e-12)


def test_converged_reaches_fixed_point(spark):
    got = pr.pagerank_until_converged(spark.createDataFrame(SQUARE, SCHEMA))
    rows = {r.name: (r.rank, r.steps) for r in got.collect()}
    fixed = {"A": 1.490107405314, "B": 0.783295647258, "C": 1.576596947428, "D": 0.15}
    for name, value in fixed.items():
        assert rows[name][0] == pytest.approx(value, rel=1e-6)
    assert len({s for _, s in rows.values()}) == 1


def test_plan_does_not_grow_with_steps(spark):
    g = spark.createDataFrame(SQUARE, SCHEMA)
    staged = pr.stage(g)
    r = pr.initial_ranks(staged)
    sizes = []
    for _ in range(4):
        r = pr.step(staged, r).select("name", "rank")
        sizes.append(len(r._jdf.queryExecution().analyzed().toString()))
    # linear growth: each step adds about the same amount of plan
    growth = [b - a for a, b in zip(sizes, sizes[1:])]
    assert max(growth) < 2 * min(growth)
    assert "Python" not in r._jdf.queryExecution().executedPlan().toString()


def test_every_declared_page_without_inlinks_stays_at_floor(spark):
    g = spark.createDataFrame(SQUARE, SCHEMA)
    trace = pr.pagerank_trace(g, steps=5)
    assert trace.where(F.col("name") == "D").agg(F.max(F.abs(F.col("rank") - 0.15))).first()[0] < 1e-12
