"""Repaired links on a small graph made up for the test."""

from grimoire import schemas
from grimoire.operators.graph import pagerank
from grimoire.plans.repair import repair_link_graph, repaired
from grimoire.sources.tables import table_path
from grimoire.sources.versioned import read_current

ROWS = [
    ("h/A", 1.0, ["h/b", None, "H/B/", "h/b//", "h/c", "h/C", "h/a"]), ("h/b/", None, ["h/A", "h/b", "h/x"]), ("h/b/", 1.0, ["H/a/"]),
    ("h/C", 1.0, None), ("h/c/", 1.0, []), ("É", 1.0, ["é", "É/"]),
]
# "h/c" is alike to two names, "h/b//" keeps a slash, and only A-Z ignore case.
REPAIRED = [
    ("h/A", ["h/b/", None, "h/b/", "h/b//", "h/c", "h/C", "h/A"]), ("h/b/", ["h/A", "h/b/", "h/x"]), ("h/b/", ["h/A"]),
    ("h/C", None), ("h/c/", []), ("É", ["é", "É"]),
]


def test_links_find_their_page(spark, scratch_dir):
    graph = spark.createDataFrame(ROWS, schemas.LINK_GRAPH)
    graph.write.parquet(table_path(scratch_dir, "link_graph"))
    found = {r.name: tuple(r)[1:] for r in repair_link_graph(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    new = read_current(spark, f"{scratch_dir}/out", schemas.LINK_GRAPH)
    assert sorted(map(repr, ((r.name, r.adjlist) for r in new.collect()))) == sorted(map(repr, REPAIRED))
    after, before = ({r.name: r.rank for r in pagerank(g.select("name", "adjlist")).collect()} for g in (new, graph))
    assert {name: n for name, (n, *_) in found.items() if n} == {"h/b/": 3, "h/A": 2, "É": 1}
    assert {name: ranks for name, (_, *ranks) in found.items()} == {name: [after[name], before[name]] for name in after}
    assert repaired(new).where("size(fixed) > 0").count() == 0
    assert repaired(graph.limit(0)).count() == 0
