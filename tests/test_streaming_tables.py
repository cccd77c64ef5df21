"""Streaming jobs over a whole fetch table equal their batch counterparts."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from grimoire.plans import crawl
from grimoire.streaming import jobs

SCALE = "sf0.01"


def bag(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def tables_dir():
    return data_dir(SCALE)


def test_extract_and_latest(spark, tables_dir, scratch_dir):
    got = jobs.stream_extract_spell_records(spark, tables_dir, out_dir=f"{scratch_dir}/x")
    want = crawl.extract_spell_records(spark, tables_dir, out_dir=f"{scratch_dir}/b")
    assert bag(got) == bag(want)
    got = jobs.stream_latest_record_per_spell(spark, tables_dir, out_dir=f"{scratch_dir}/l")
    assert bag(got) == bag(crawl.latest_records(spark, tables_dir), got.columns)


def test_dedup(spark, tables_dir, scratch_dir):
    got = jobs.stream_dedup_fetches(spark, tables_dir, out_dir=f"{scratch_dir}/d")
    want = crawl.tables.spell_fetches(spark, tables_dir).distinct()
    assert got.count() == want.count() == got.select("fetch_id").distinct().count()
    assert bag(got.drop("html")) == bag(want.drop("html"))


def test_windows_and_alerts(spark, tables_dir, scratch_dir):
    got = jobs.stream_fetch_status_windows(spark, tables_dir, out_dir=f"{scratch_dir}/w")
    f = crawl.distinct_fetches(spark, tables_dir, ["fetched_at", "http_status"])
    w = F.window("fetched_at", "1 hour")
    want = f.groupBy(w.start.alias("window_start"), w.end.alias("window_end"), "http_status").agg(
        F.count(F.lit(1)).alias("fetches")
    )
    assert bag(got) == bag(want)
    alerts = jobs.stream_throttle_alerts(spark, tables_dir, out_dir=f"{scratch_dir}/a")
    per_hour = want.groupBy("window_start").agg(
        F.sum("fetches").alias("fetches"),
        F.sum(F.when(F.col("http_status") == 503, F.col("fetches")).otherwise(0)).alias("throttled"),
    )
    expected = per_hour.where((F.col("fetches") >= 10) & (F.col("throttled") * 2 > F.col("fetches")))
    assert bag(alerts, ["window_start", "fetches", "throttled"]) == bag(expected)
    assert alerts.count() > 0


def test_progress(spark, tables_dir, scratch_dir):
    got = jobs.stream_crawl_progress(spark, tables_dir, out_dir=f"{scratch_dir}/p")
    ok = crawl.ok_records(spark, tables_dir, ("fetch_id", "spell_id", "fetched_at")).where(
        F.col("spell_id").isNotNull()
    )
    first = ok.groupBy("spell_id").agg(F.min("fetched_at").alias("first_success"))
    assert bag(got) == bag(jobs.progress_by_day(first))
    rows = got.orderBy("day").collect()
    assert rows[-1].total_pages == first.count()


def test_refetch_queue(spark, tables_dir, scratch_dir):
    got = jobs.stream_refetch_queue(spark, tables_dir, out_dir=f"{scratch_dir}/r")
    assert bag(got) == bag(crawl.refetch_queue(spark, tables_dir)) and got.count() > 0
