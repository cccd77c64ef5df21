"""Clicks from a start page and broken links, on small graphs made up for the tests."""

from collections import deque
from random import Random

from conftest import data_dir

from grimoire.operators import graph as link_graph
from grimoire.operators import mutual
from grimoire.plans.navigation import INDEX_PAGE, click_depths, link_click_depth, linked_groups
from grimoire.sources import tables

GRAPH = "name string, adjlist array<string>"


def by_queue(rows, start):
    links = {}
    for name, targets in rows:
        links.setdefault(name, []).extend(t for t in targets or [] if t is not None)
    clicks, queue = dict.fromkeys({*links, *(t for of in links.values() for t in of)}), deque([start])
    if start in clicks:
        clicks[start] = 0
    while queue:
        page = queue.popleft()
        for target in links.get(page, []):
            if clicks[target] is None:
                clicks[target] = clicks[page] + 1
                queue.append(target)
    return clicks


def test_clicks_on_odd_links(spark):
    chain = [(f"c{i}", [f"c{i + 1}", f"c{max(i - 3, 0)}"]) for i in range(14)]
    rows = [("start", ["a", "a", None, "start"]), ("start", ["c0"]), ("a", None), ("A", ["a "]), ("lone", []), *chain]
    graph = spark.createDataFrame(rows, GRAPH)
    for start in ("start", "c5", "a", "missing"):
        assert {r.name: r.clicks for r in click_depths(graph, start).collect()} == by_queue(rows, start)
    assert click_depths(graph.limit(0), "start").count() == 0


def test_clicks_from_the_index(spark):
    found = link_click_depth(spark, data_dir("sf0.001"))
    rows = [tuple(r) for r in tables.link_graph(spark, data_dir("sf0.001")).select("name", "adjlist").collect()]
    assert {r.name: r.clicks for r in found.collect()} == by_queue(rows, INDEX_PAGE)
    assert dict(found.dtypes) == {"name": "string", "clicks": "bigint"}


def reachable(rows):
    """All pages that links lead to from each page, itself included."""
    return {page: {n for n, clicks in by_queue(rows, page).items() if clicks is not None} for page in by_queue(rows, None)}


def groups_by_search(rows):
    reached = reachable(rows)
    links = {(name, t) for name, targets in rows for t in targets or [] if t is not None}
    found = {}
    for page in reached:
        group = {other for other in reached[page] if page in reached[other]}
        stays = [dst in group for src, dst in links if src in group]
        found[page] = (min(group), len(group), bool(stays) and all(stays))
    return found


def test_pages_that_reach_each_other(spark):
    ring = [(f"r{i}", [f"r{(i + 1) % 9}"]) for i in range(9)]
    odd = [
        ("a", ["b", "b", None]), ("a", ["self"]), ("b", ["a", "A"]), ("self", ["self"]), ("lone", []), ("none", None),
        ("é", ["z", "r3"]), ("z", ["é"]), ("r8", ["forum"]), ("chain", ["a"]), ("a ", ["a"]),
    ]
    random = Random(5)
    for rows in (
        ring + odd,
        *([(f"p{i}", [f"p{random.randrange(60)}" for _ in range(random.randrange(3))]) for i in range(60)] for _ in range(2)),
    ):
        found = {r.name: tuple(r)[1:] for r in linked_groups(spark.createDataFrame(rows, GRAPH)).collect()}
        assert found == groups_by_search(rows)
    assert linked_groups(spark.createDataFrame([], GRAPH)).count() == 0
    assert [tuple(r) for r in linked_groups(spark.createDataFrame([("a", None)], GRAPH)).collect()] == [("a", "a", 1, False)]


def test_page_tables_are_joined_without_the_driver(spark, scratch_dir, monkeypatch):
    plans = []

    def stored(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return link_graph.stored(df, path)

    monkeypatch.setattr(mutual, "stored", stored)
    links = stored(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string"), f"{scratch_dir}/links")
    marks = mutual.coloured(links, stored(mutual.crossed_pages(links), f"{scratch_dir}/pages"), f"{scratch_dir}/colours")
    assert len({r.mark for r in marks.collect()}) == 1
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)
