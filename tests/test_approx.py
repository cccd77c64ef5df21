"""Approximate statistics and samples stay within their error bounds, counted exactly by DuckDB."""

import pytest
from compare import duck
from conftest import data_dir

from grimoire.plans import approx, links, records

LINKS = "(SELECT unnest(adjlist) AS dst FROM link_graph)"


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    return data_dir(request.param)


def assert_quantiles(rows, values, bound):
    """Each value occurs, and one of its places lies within ``bound`` of the wanted share."""
    values = sorted(values)
    for p, value in rows:
        places = [i for i, v in enumerate(values, start=1) if v == value]
        assert places and places[0] - 1 <= (p + bound) * len(values) and places[-1] + 1 >= (p - bound) * len(values)


def test_description_length_quantiles(spark, tables_dir):
    rows = approx.approx_description_length_quantiles(spark, tables_dir).collect()
    lengths = duck(tables_dir).sql("SELECT length(coalesce(description, '')) FROM spell_records").fetchall()
    assert [r.p for r in rows] == [0.1, 0.5, 0.9, 0.99]
    assert_quantiles(rows, [v for (v,) in lengths], 0.01)


def test_delivery_delay_quantiles(spark, tables_dir):
    rows = approx.approx_delivery_delay_quantiles(spark, tables_dir).collect()
    delays = duck(tables_dir).sql(
        "SELECT any_value(epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 FROM spell_fetches GROUP BY fetch_id"
    ).fetchall()
    assert [r.p for r in rows] == [0.5, 0.99, 0.999]
    assert_quantiles(rows, [v for (v,) in delays if v is not None], 0.001)


def test_rank_quantiles(spark):
    tables_dir = data_dir("odd")
    rows = approx.approx_rank_quantiles(spark, tables_dir).collect()
    ranks = sorted(r.rank for r in links.pagerank(spark, tables_dir).collect())
    for p, rank in rows:
        # Sums of doubles may differ in their last digits between two runs.
        below, up_to = sum(r < rank - 1e-9 for r in ranks), sum(r <= rank + 1e-9 for r in ranks)
        assert below < up_to and below <= (p + 0.01) * len(ranks) and up_to >= (p - 0.01) * len(ranks)


def test_distinct_counts(spark, tables_dir):
    exact = duck(tables_dir).sql(f"SELECT count(DISTINCT dst) FROM {LINKS}").fetchall()[0][0]
    assert approx.approx_distinct_link_targets(spark, tables_dir).first()[0] == pytest.approx(exact, rel=0.05)
    names = duck(tables_dir).sql(
        "SELECT is_wizard, count(DISTINCT name) FROM spell_records WHERE name IS NOT NULL GROUP BY is_wizard"
    ).fetchall()
    assert dict(map(tuple, approx.approx_distinct_spell_names(spark, tables_dir).collect())) == pytest.approx(dict(names), rel=0.05)


def test_top_linked_targets(spark, tables_dir):
    counts = dict(duck(tables_dir).sql(f"SELECT dst, count(*) FROM {LINKS} WHERE dst IS NOT NULL GROUP BY dst").fetchall())
    total = sum(counts.values())
    found = dict(map(tuple, approx.approx_top_linked_targets(spark, tables_dir).collect()))
    assert {name for name, n in counts.items() if n > 0.01 * total} <= set(found)
    assert all(counts[name] >= 0.005 * total and abs(counts[name] - n) <= 0.005 * total for name, n in found.items())


def test_sample_keeps_whole_rows_at_the_given_rate(spark):
    tables_dir = data_dir("sf0.01")
    table = records.tables.spell_records(spark, tables_dir)
    n, kept = table.count(), records.sample_spell_records(spark, tables_dir, fraction=0.3, seed=7)
    assert abs(kept.count() - 0.3 * n) < 5 * (0.21 * n) ** 0.5
    assert kept.exceptAll(table).isEmpty()


def test_explode_links(spark, tables_dir):
    rows = links.explode_links(spark, tables_dir)
    exact = duck(tables_dir).sql(f"SELECT dst, count(*) FROM {LINKS} WHERE dst IS NOT NULL GROUP BY dst").fetchall()
    assert {r.dst: r["count"] for r in rows.groupBy("dst").count().collect()} == dict(exact)
