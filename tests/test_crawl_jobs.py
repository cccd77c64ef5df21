"""Jobs that combine extracted records with other tables, on small made-up tables."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pages import EMPTY_PAGE, ERROR_PAGE, MALFORMED_PAGE, arrow_table, fetch, spell_page
from pyspark.sql import functions as F

from grimoire import schemas
from grimoire.plans import crawl, records

T0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def write_records(path, rows):
    cols = list(zip(*rows))
    types = [pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.bool_(), pa.list_(pa.string()),
             pa.string(), pa.timestamp("us", tz="UTC")]
    arrays = [pa.array(list(c), type=t) for c, t in zip(cols, types)]
    pq.write_table(pa.Table.from_arrays(arrays, names=schemas.SPELL_RECORDS.fieldNames()), path)


def write_ranges(path, rows):
    cols = list(zip(*rows))
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.timestamp("us", tz="UTC"), pa.string()]
    arrays = [pa.array(list(c), type=t) for c, t in zip(cols, types)]
    pq.write_table(pa.Table.from_arrays(arrays, names=schemas.CRAWL_RANGES.fieldNames()), path)


@pytest.fixture()
def tables_dir(scratch_dir):
    d = f"{scratch_dir}/tables"
    os.makedirs(d)
    fire = spell_page("Fire", " sorcerer/wizard 1", " V", "yes")
    fire_new = spell_page("Fire", " sorcerer/wizard 1", " V", "yes", description="Hotter.")
    ice = spell_page("Ice", " cleric 2", " V, S")
    fetches = [
        fetch(1, 1, 0, html=fire),                  # page 1: ok, then edited
        fetch(2, 1, 100, html=fire_new),
        fetch(2, 1, 100, html=fire_new),            # repeated delivery
        fetch(3, 2, 5, html=ice),                   # page 2: ok
        fetch(4, 3, 6, html=EMPTY_PAGE),            # page 3: 200 but empty
        fetch(5, 3, 7, html=MALFORMED_PAGE),
        fetch(6, 4, 8, 503, ERROR_PAGE),            # page 4: only failures
        fetch(7, None, 9, 200, html=ice),           # no spell id
    ]
    pq.write_table(arrow_table(fetches), f"{d}/spell_fetches.parquet")
    write_records(
        f"{d}/spell_records.parquet",
        [
            # page 1 exported before the crawl, page 2 after it, page 9 only exported
            (1, "Fire", True, 1, True, ["V"], "Text.", T0 - datetime.timedelta(days=30)),
            (2, "Ice", False, 2, False, ["V", "S"], "Text.", T0 + datetime.timedelta(days=30)),
            (2, "Ice", False, 2, False, ["V", "S"], "Text.", T0 + datetime.timedelta(days=30)),
            (9, "Gone", True, 3, False, None, "", T0),
        ],
    )
    write_ranges(
        f"{d}/crawl_ranges.parquet",
        [(1, "https://spelldb.example.net/spells/view?id={id}", 1, 5, T0, "scheduler"),
         (2, "https://mirror.example.org/v?id={id}&x=1", 4, 6, T0, "ops-manual"),
         (3, "https://spelldb.example.net/spells/view?id={id}", 5, None, T0, "scheduler")],
    )
    return d


def test_status_and_summary(spark, tables_dir):
    status = {r.fetch_id: r.status for r in crawl.page_status(spark, tables_dir).collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "empty", 5: "malformed", 6: "failed", 7: "ok"}
    summary = {r.status: (r.fetches, r.pages) for r in crawl.extraction_summary(spark, tables_dir).collect()}
    assert summary == {"ok": (4, 2), "empty": (1, 1), "malformed": (1, 1), "failed": (1, 1)}
    assert sum(f for f, _ in summary.values()) == 7


def test_latest_and_drift(spark, tables_dir):
    latest = {r.spell_id: r for r in crawl.latest_records(spark, tables_dir).collect()}
    assert set(latest) == {1, 2} and latest[1].fetch_id == 2 and latest[1].description == "Hotter."
    drift = {r.page_id: r.changed for r in records.record_drift(spark, tables_dir).collect()}
    assert drift == {1: ["description"]}


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_law(spark, tables_dir, scratch_dir):
    merged = records.upsert_records_from_fetches(spark, tables_dir, out_dir=f"{scratch_dir}/up")
    rows = {r.page_id: r for r in merged.collect()}
    assert {k: r.origin for k, r in rows.items()} == {1: "fetch", 2: "export", 9: "export"}
    assert rows[1].description == "Hotter."
    again = records.merge_records(merged, crawl.latest_records(spark, tables_dir))
    assert rows_of(again) == rows_of(merged)


def test_content_changes(spark, tables_dir):
    got = [tuple(r)[:3] for r in crawl.content_changes(spark, tables_dir).collect()]
    assert got == [(1, 2, 2)]


def test_coverage_and_resume(spark, tables_dir):
    cov = {r.range_id: tuple(r)[1:] for r in crawl.crawl_coverage_by_range(spark, tables_dir).collect()}
    # ids 1..5: 1, 2 ok; 3 other; 4 failed; 5 missing.  ids 4..6: 4 failed; 5, 6 missing.
    assert cov == {1: (5, 2, 1, 1, 1), 2: (3, 0, 0, 1, 2), 3: (0, 0, 0, 0, 0)}
    for requested, *parts in cov.values():
        assert sum(parts) == requested
    resume = {r.spell_id: r.url for r in crawl.crawl_resume_frontier(spark, tables_dir).collect()}
    assert resume == {
        4: "https://spelldb.example.net/spells/view?id=4",
        5: "https://spelldb.example.net/spells/view?id=5",
        6: "https://mirror.example.org/v?id=6&x=1",
    }


def test_extract_and_find_end_to_end(spark, tables_dir):
    extracted = crawl.extract_spell_records(spark, tables_dir)
    assert sorted(r.fetch_id for r in extracted.collect()) == [1, 2, 3, 7]
    names = [tuple(r) for r in crawl.crawl_to_spell_names(spark, tables_dir).collect()]
    assert names == [(1, "Fire")]
    assert extracted.where(F.col("fetch_id") == 3).first().components == ["V", "S"]
