"""How fast the site may be crawled: a schedule per host, and throttling by request rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import numbered
from ..session import output_path
from ..sources.versioned import commit_version
from . import crawl
from .crawl import distinct_fetches

THROTTLED = 503


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the next ``/``, ``?`` or ``#``, with A-Z in lower case; '' without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def scheduled(pages: DataFrame) -> DataFrame:
    """``pages`` (spell_id, url) with their ``host`` and ``turn``: 1, 2, ... by ascending spell_id on each host."""
    hosts = pages.select("spell_id", "url", url_host(F.col("url")).alias("host"))
    return numbered(hosts, "host", ["spell_id"], "turn")


def crawl_schedule(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The pages still to fetch, in turn for each host, so that a host gets one request at a time.

    Committed as a new version of ``out_dir``, where the crawler reads each
    host's pages in order of turn.
    """
    out_dir = out_dir or output_path(spark, "crawl_schedule", scope=tables_dir)
    schedule = scheduled(crawl.crawl_resume_frontier(spark, tables_dir))
    in_turn = schedule.repartitionByRange("host", "turn").sortWithinPartitions("host", "turn")
    folder = commit_version(spark, in_turn, out_dir)
    return spark.read.schema(schedule.schema).parquet(folder)


def throttling_by_request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each number of requests in a minute, how often it occurred and the share answered with 503."""
    fetches = distinct_fetches(spark, tables_dir, ["fetched_at", "http_status"])
    minute = F.floor(F.unix_micros("fetched_at") / 60_000_000)
    minutes = fetches.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("requests_per_minute"), F.count_if(F.col("http_status") == THROTTLED).alias("throttled")
    )
    rates = minutes.groupBy("requests_per_minute").agg(
        F.count(F.lit(1)).alias("minutes"), F.sum("requests_per_minute").alias("fetches"), F.sum("throttled").alias("throttled")
    )
    return rates.withColumn("share", F.col("throttled") / F.col("fetches"))


THROTTLING_BY_REQUEST_RATE_SQL = """
WITH minutes AS (
  SELECT count(*) AS requests_per_minute, count(*) FILTER (WHERE http_status = 503) AS throttled
  FROM (SELECT DISTINCT fetch_id, fetched_at, http_status FROM spell_fetches)
  GROUP BY date_trunc('minute', fetched_at))
SELECT requests_per_minute, count(*) AS minutes, requests_per_minute * count(*) AS fetches,
       sum(throttled)::BIGINT AS throttled, sum(throttled) / (requests_per_minute * count(*)) AS share
FROM minutes GROUP BY requests_per_minute
"""
