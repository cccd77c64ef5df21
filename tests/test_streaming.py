"""Streaming jobs over arrival-ordered files equal the batch jobs, across restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pages import arrival_batches, arrow_table
from pyspark.sql import functions as F

from grimoire.plans import crawl
from grimoire.streaming import jobs

COLS = ["fetch_id", "spell_id", "name", "is_wizard", "level", "resistance", "components", "description"]


def stage_files(source, batches, start=0):
    os.makedirs(source, exist_ok=True)
    for i, rows in enumerate(batches, start=start):
        path = f"{source}/arrival-{i:03d}.parquet"
        pq.write_table(arrow_table(rows), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture()
def tables(scratch_dir):
    batches = arrival_batches()
    tables_dir = f"{scratch_dir}/tables"
    os.makedirs(tables_dir)
    pq.write_table(arrow_table([r for b in batches for r in b]), f"{tables_dir}/spell_fetches.parquet")
    return tables_dir, batches


def bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_extract_stream_matches_batch_across_restart(spark, scratch_dir, tables):
    tables_dir, batches = tables
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/out"
    stage_files(source, batches[:2])
    jobs.extract_records_stream(spark, source, out)
    stage_files(source, batches[2:], start=2)
    jobs.extract_records_stream(spark, source, out)  # restart from the checkpoint
    jobs.extract_records_stream(spark, source, out)  # nothing new: no change
    got = jobs.read_batches(spark, f"{out}/records", jobs.schemas.FETCH_RECORD)
    want = crawl.fetch_records(spark, tables_dir).where(F.col("status") == "ok").dropDuplicates(["fetch_id"])
    assert bag(got, COLS) == bag(want, COLS)
    assert got.count() == got.select("fetch_id").distinct().count() == 5
    report = jobs.read_batches(spark, f"{out}/report", jobs.T.StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": "fetch_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "url", "type": "string", "nullable": True, "metadata": {}},
            {"name": "status", "type": "string", "nullable": True, "metadata": {}}]}))
    assert {r.status for r in report.collect()} == {"empty", "malformed"}


def test_dedup_stream_keeps_each_fetch_once(spark, scratch_dir, tables):
    tables_dir, batches = tables
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/out"
    stage_files(source, batches)
    jobs.dedup_fetch_stream(spark, source, out)
    got = spark.read.parquet(f"{out}/fetches")
    distinct_ids = {r[0] for b in batches for r in b}
    assert got.count() == len(distinct_ids) and {r.fetch_id for r in got.collect()} == distinct_ids


def test_window_counts_and_alerts(spark, scratch_dir, tables):
    tables_dir, batches = tables
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/out"
    stage_files(source, batches[:3])
    def alert(batch_id, counts):
        jobs.emit_final_alerts(spark, out, batch_id, counts)

    jobs.window_counts_stream(spark, source, out, on_batch=alert)
    stage_files(source, batches[3:], start=3)
    jobs.window_counts_stream(spark, source, out, on_batch=alert)
    streamed = jobs.sent_alerts(spark, out).count()
    jobs.flush_alerts_at_end(spark, out)
    counts = jobs.window_counts(spark, out)
    distinct = crawl.distinct_fetches(spark, tables_dir, ["fetched_at", "http_status"])
    want = distinct.groupBy(F.window("fetched_at", "1 hour").start.alias("ws"), "http_status").count()
    assert bag(counts, ["window_start", "http_status", "fetches"]) == bag(want, ["ws", "http_status", "count"])
    alerts = jobs.sent_alerts(spark, out).collect()
    assert len(alerts) == 1 and alerts[0].fetches == 12 and alerts[0].throttled == 12
    assert streamed == 0  # that hour is within 73 hours of the last fetch: flushed at the end


def test_latest_and_progress_streams(spark, scratch_dir, tables):
    tables_dir, batches = tables
    source = f"{scratch_dir}/source"
    stage_files(source, batches)
    jobs.latest_records_stream(spark, source, f"{scratch_dir}/latest")
    got = jobs.latest_records(spark, f"{scratch_dir}/latest")
    want = crawl.latest_records(spark, tables_dir)
    cols = ["spell_id", "fetch_id", "fetched_at"] + COLS[2:]
    assert bag(got, cols) == bag(want, cols)
    assert {r.spell_id: r.fetch_id for r in got.collect()}[1] == 8  # the later fetch wins

    jobs.crawl_progress_stream(spark, source, f"{scratch_dir}/progress")
    first = jobs.first_successes(spark, f"{scratch_dir}/progress")
    progress = jobs.progress_by_day(first).orderBy("day").collect()
    assert [r.total_pages for r in progress][-1] == 4  # pages 1, 2, 3 and 6 have ok fetches
    assert sum(r.new_pages for r in progress) == 4


def test_alerts_are_sent_once_when_more_arrives_after_the_end(spark, scratch_dir):
    from pages import fetch

    source, out = f"{scratch_dir}/source", f"{scratch_dir}/out"

    def alert(batch_id, counts):
        jobs.emit_final_alerts(spark, out, batch_id, counts)

    throttled = [fetch(i, i, 0, 503, None) for i in range(12)]
    for i, rows in enumerate([throttled, [fetch(90, 90, 24 * 9, 404, None)], [fetch(91, 91, 24 * 10, 404, None)]]):
        stage_files(source, [rows], start=i)
        jobs.window_counts_stream(spark, source, out, on_batch=alert)
        jobs.flush_alerts_at_end(spark, out)
        assert [r.fetches for r in jobs.sent_alerts(spark, out).collect()] == [12]


def test_refetch_queue_stream_matches_batch(spark, scratch_dir, tables):
    tables_dir, batches = tables
    source, out = f"{scratch_dir}/source", f"{scratch_dir}/out"
    want = crawl.refetch_queue(spark, tables_dir)
    for order in (batches, batches[::-1]):
        stage_files(f"{source}{id(order)}", order)
        jobs.fetch_outcomes_stream(spark, f"{source}{id(order)}", f"{out}{id(order)}", files_per_trigger=1)
        assert bag(jobs.refetch_queue(spark, f"{out}{id(order)}"), want.columns) == bag(want, want.columns)
    assert want.count() > 0


def test_replaced_file_starts_a_new_output(spark, scratch_dir):
    from pages import fetch

    tables_dir = f"{scratch_dir}/tables"
    os.makedirs(tables_dir)
    for n in (1, 5, 5):
        pq.write_table(arrow_table([fetch(i, i, i, 404, None) for i in range(n)]), f"{tables_dir}/spell_fetches.parquet")
        assert jobs.stream_dedup_fetches(spark, tables_dir).count() == n


def test_spell_name_changes(spark, scratch_dir):
    from pages import fetch, spell_page

    rows = [
        fetch(1, 9, 0, html=spell_page("Old Name", " wizard 1", " V")),
        fetch(2, 9, 5, html=spell_page("New Name", " wizard 1", " V")),
        fetch(3, 9, 9, html=spell_page("New Name", " wizard 1", " V")),
        fetch(3, 9, 9, html=spell_page("New Name", " wizard 1", " V")),
        fetch(4, 8, 1, html=spell_page("Same", " wizard 1", " V")),
        fetch(5, 8, 2, html=spell_page("Same", " wizard 1", " V")),
        fetch(6, 9, 12, 503, None),
    ]
    tables_dir = f"{scratch_dir}/tables"
    os.makedirs(tables_dir)
    pq.write_table(arrow_table(rows), f"{tables_dir}/spell_fetches.parquet")
    got = [tuple(r) for r in crawl.spell_name_changes(spark, tables_dir).collect()]
    assert got == [(9, ["Old Name", "New Name"], "Old Name", "New Name")]


def test_page_field_views(spark, scratch_dir, tables):
    tables_dir, _ = tables
    names = {r.fetch_id: (r.status, r.name) for r in crawl.html_first_heading(spark, tables_dir).collect()}
    assert names[1] == ("ok", "Fire") and names[5][0] == "empty" and names[6] == ("malformed", "Half")
    texts = {r.fetch_id: r for r in crawl.html_value_after_child(spark, tables_dir).collect()}
    assert texts[3].level_text == " sorcerer/wizard 3" and texts[3].components_text == " V/DF"
    desc = {r.fetch_id: r.description for r in crawl.html_description(spark, tables_dir).collect()}
    assert desc[8] == "Text. New paragraph." and desc[4] == "Text.More."
    assert len(names) == len(texts) == len(desc) == 7  # fetches 1, 3, 4, 5, 6, 8 and 10


def test_page_status_takes_only_the_status_from_the_parser(spark, tables):
    plan = crawl.page_status(spark, tables[0])._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "description" not in plan and "headings" not in plan


def test_mythic_pages_and_links(spark, tables):
    tables_dir, _ = tables
    (mythic,) = crawl.mythic_pages(spark, tables_dir).collect()
    assert tuple(mythic) == (4, 2, 2, ["Mythic Ice"])
    links = {r.name.rsplit("=")[-1]: r.adjlist for r in crawl.page_link_graph(spark, tables_dir).collect()}
    assert links == {"1": [], "2": [], "3": ["https://spelldb.example.net/spells/view?id=1"], "6": []}
    assert crawl.extraction_layout_check(spark, tables_dir).count() == 0
