"""Jobs over the fetch table: extraction, page status, crawl health and coverage.

A fetch is one delivered fetch result; deliveries are at-least-once, so every
job that counts fetches counts distinct ``fetch_id``.  Page bodies are parsed
once per job, before any shuffle, and only the small parsed columns are
deduplicated or aggregated afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import fields
from ..functions.spellpage import FIELDS, STATUS_OK
from ..operators import finder
from ..operators.dedup import distinct_on, latest_by
from ..operators.pages import (
    LABEL_COLUMNS,
    RECORD_SOURCES,
    parse_detail_sheets,
    parse_spell_pages,
    parse_spells,
    select_page_text,
    typed_record,
)
from ..session import output_path
from ..sources import tables
from ..sources.frontier import url_frontier as expand_ranges
from ..sources.jsonfiles import read_json_arrays, write_json_arrays
from ..sources.versioned import commit_version, mark_committed, new_version

STATUS_FAILED = "failed"
# Site page URL of a spell id, as the link graph names spell pages.
SPELL_PAGE_URL = "https://spelldb.example.net/spells/view?id="
# The detail labels position-based extraction expects at children 1 and 3.
EXPECTED_LABEL_1 = "Level"
EXPECTED_LABEL_3 = "Components"
DEFAULT_SELECTOR = ".SpellDiv .SPDet"

RECORD_COLUMNS = ["fetch_id", "spell_id"] + schemas.RECORD_FIELDS
LATEST_COLUMNS = ["spell_id", "fetch_id", "fetched_at"] + schemas.RECORD_FIELDS


# -- shared building blocks ---------------------------------------------------

def parsed_fetches(
    spark: SparkSession, tables_dir: str, columns=("fetch_id", "spell_id"), wanted: tuple[str, ...] = FIELDS
) -> DataFrame:
    """Status-200 fetches, parsed for the ``wanted`` fields, with ``columns`` passed through (copies kept)."""
    fetches = tables.spell_fetches(spark, tables_dir)
    pages = fetches.where(F.col("http_status") == 200).select(*columns, "html")
    return parse_spell_pages(pages, wanted=wanted)


def fetch_records(spark: SparkSession, tables_dir: str, columns=("fetch_id", "spell_id")) -> DataFrame:
    """Typed records of all status-200 fetches with their page status (copies kept)."""
    return typed_record(parsed_fetches(spark, tables_dir, columns, RECORD_SOURCES))


def ok_records(spark, tables_dir, columns=("fetch_id", "spell_id")) -> DataFrame:
    return fetch_records(spark, tables_dir, columns).where(F.col("status") == STATUS_OK)


def latest_per_page(pages: DataFrame, values: list[str]) -> DataFrame:
    """Per spell_id, ``values`` of its latest ok fetch (by fetched_at, then fetch_id)."""
    ok = pages.where((F.col("status") == STATUS_OK) & F.col("spell_id").isNotNull())
    return latest_by(ok, "spell_id", ["fetched_at", "fetch_id"], values)


def latest_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current record of every page, whole or with just the ``columns`` asked for."""
    records = fetch_records(spark, tables_dir, ("fetch_id", "spell_id", "fetched_at"))
    return latest_per_page(records, columns or LATEST_COLUMNS[1:])


def distinct_fetches(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """``columns`` of the fetch table, one row per fetch_id (page bodies not read)."""
    cols = list(dict.fromkeys(["fetch_id"] + list(columns)))
    return distinct_on(tables.spell_fetches(spark, tables_dir).select(*cols), "fetch_id")


# -- extraction ---------------------------------------------------------------

def page_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct fetch with its status: failed (not 200), empty, malformed or ok."""
    fetches = tables.spell_fetches(spark, tables_dir).select(
        "fetch_id",
        "spell_id",
        "url",
        "http_status",
        F.when(F.col("http_status") == 200, F.col("html")).alias("html"),
    )
    parsed = parse_spell_pages(fetches, wanted=("status",))
    status = F.when(
        F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit(STATUS_FAILED)
    ).otherwise(F.col("status"))
    return distinct_on(
        parsed.select("fetch_id", "spell_id", "url", "http_status", status.alias("status")), "fetch_id"
    )


def extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches and distinct pages per page status."""
    return page_status(spark, tables_dir).groupBy("status").agg(
        F.count(F.lit(1)).alias("fetches"), F.countDistinct("spell_id").alias("pages")
    )


def extract_spell_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract one typed record per ok status-200 fetch and publish them as JSON.

    Writes a new version of ``out_dir`` (see ``sources.versioned``) holding
    ``report`` (empty and malformed fetches: fetch_id, url, status) and
    ``records`` (JSON array files ordered by fetch_id), which replaces the
    earlier one once complete, and returns the records read back from JSON.
    """
    version = new_version(out_dir or output_path(spark, "extract_spell_records", scope=tables_dir))
    parsed = distinct_on(
        fetch_records(spark, tables_dir, ("fetch_id", "spell_id", "url")).select(
            "url", "status", *RECORD_COLUMNS
        ),
        "fetch_id",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where(F.col("status") != STATUS_OK).select("fetch_id", "url", "status").write.mode(
            "error"
        ).parquet(f"{version}/report")
        records = parsed.where(F.col("status") == STATUS_OK).select(*RECORD_COLUMNS)
        write_json_arrays(records, f"{version}/records", ["fetch_id"])
        mark_committed(spark, version)
    finally:
        parsed.unpersist()
    return read_json_arrays(spark, f"{version}/records", schemas.FETCH_RECORD)


def extract_latest_spell_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current record per page from its latest ok fetch, written as a table keyed by spell_id."""
    out_dir = out_dir or output_path(spark, "extract_latest_spell_records", scope=tables_dir)
    table = latest_records(spark, tables_dir).repartition("spell_id").sortWithinPartitions("spell_id")
    folder = commit_version(spark, table, out_dir)
    return spark.read.schema(schemas.LATEST_RECORD).parquet(folder)


def html_select_text(spark: SparkSession, tables_dir: str, selector: str = DEFAULT_SELECTOR) -> DataFrame:
    """Per distinct status-200 fetch, the concatenated text of the elements matching ``selector``."""
    fetches = tables.spell_fetches(spark, tables_dir)
    pages = fetches.where(F.col("http_status") == 200).select("fetch_id", "html")
    return distinct_on(select_page_text(pages, selector), "fetch_id")


def extraction_layout_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ok pages whose detail children 1 and 3 are not the Level and Components labels.

    The flagged fetches are committed as a new version of ``out_dir``, the
    quarantine report.
    """
    out_dir = out_dir or output_path(spark, "extraction_layout_check", scope=tables_dir)
    labels = parsed_fetches(spark, tables_dir, wanted=("status", "label_1", "label_3"))
    pages = labels.where(F.col("status") == STATUS_OK)
    flagged = pages.where(
        (F.col("label_1") != EXPECTED_LABEL_1) | (F.col("label_3") != EXPECTED_LABEL_3)
    ).select("fetch_id", "spell_id", "label_1", "label_3")
    folder = commit_version(spark, distinct_on(flagged, "fetch_id"), out_dir)
    return spark.read.schema(flagged.schema).parquet(folder)


def mythic_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok pages with two or more headings in the spell block, and the extra heading texts."""
    pages = parsed_fetches(spark, tables_dir, wanted=("status", "headings")).where(
        (F.col("status") == STATUS_OK) & (F.size("headings") >= 2)
    )
    out = pages.select(
        "fetch_id",
        "spell_id",
        F.size("headings").alias("headings"),
        F.slice("headings", 2, F.size("headings") - 1).alias("extra_headings"),
    )
    return distinct_on(out, "fetch_id")


def split_mythic_spells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per spell of each page's current fetch, mythic versions included, as JSON files for the finders.

    All spells of a page share the level, components and resistance of its details.
    """
    version = new_version(out_dir or output_path(spark, "split_mythic_spells", scope=tables_dir))
    fetches = tables.spell_fetches(spark, tables_dir).where(F.col("http_status") == 200)
    pages = typed_record(parse_spells(fetches.select("fetch_id", "spell_id", "fetched_at", "html")))
    details = ["is_wizard", "level", "resistance", "components"]
    latest = latest_per_page(pages, [*details, "spell_names", "spell_descriptions"])
    spells = latest.select(
        "spell_id", *details, F.posexplode(F.arrays_zip("spell_names", "spell_descriptions")).alias("at", "spell")
    ).select(
        "spell_id",
        (F.col("at") + 1).cast("bigint").alias("position"),
        F.col("spell.spell_names").alias("name"),
        *details,
        F.col("spell.spell_descriptions").alias("description"),
    )
    write_json_arrays(spells, f"{version}/records", ["spell_id", "position"])
    mark_committed(spark, version)
    return read_json_arrays(spark, f"{version}/records", spells.schema)


def crawl_to_spell_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: fetches -> current records -> JSON files -> exact finder -> names."""
    version = new_version(out_dir or output_path(spark, "crawl_to_spell_names", scope=tables_dir))
    write_json_arrays(latest_records(spark, tables_dir), f"{version}/records", ["spell_id"])
    mark_committed(spark, version)
    records = read_json_arrays(spark, f"{version}/records", schemas.LATEST_RECORD)
    return finder.find(records, mode="exact").select("spell_id", "name")


def page_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency lists from the links inside the description of each page's current fetch."""
    pages = parsed_fetches(spark, tables_dir, ("fetch_id", "spell_id", "fetched_at"), ("status", "links"))
    latest = latest_per_page(pages, ["links"])
    return latest.select(
        F.concat(F.lit(SPELL_PAGE_URL), F.col("spell_id").cast("string")).alias("name"),
        F.col("links").alias("adjlist"),
    )


def content_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose extracted record took two or more distinct values across ok fetches.

    Fetches are grouped by (page, record) first, which also collapses repeated
    deliveries map-side (copies share their record); a second, small
    aggregate per page counts the versions and adds up the distinct fetches.
    """
    records = ok_records(spark, tables_dir, ("fetch_id", "spell_id", "fetched_at")).where(
        F.col("spell_id").isNotNull()
    )
    # A digest stands for the record, so that descriptions are not shuffled.
    fields = F.struct(*[F.col(c) for c in schemas.RECORD_FIELDS])
    record = F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256).alias("record")
    per_version = records.groupBy("spell_id", record).agg(
        F.countDistinct("fetch_id").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        per_version.groupBy("spell_id")
        .agg(
            F.sum("fetches").cast("bigint").alias("ok_fetches"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("versions") >= 2)
    )


# -- crawl health -------------------------------------------------------------

def fetch_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct fetches per UTC day of fetched_at and HTTP status."""
    f = distinct_fetches(spark, tables_dir, ["fetched_at", "http_status"])
    return f.groupBy(_utc_day("fetched_at").alias("day"), "http_status").agg(
        F.count(F.lit(1)).alias("fetches")
    )


def _utc_day(ts: str):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def duplicate_fetch_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fetch_ids delivered on more than one row, with their delivery count."""
    fetches = tables.spell_fetches(spark, tables_dir).select("fetch_id")
    return fetches.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("deliveries")).where(
        F.col("deliveries") > 1
    )


def late_fetch_rows(spark: SparkSession, tables_dir: str, max_delay_seconds: float = 3600.0) -> DataFrame:
    """Fetches that landed more than ``max_delay_seconds`` after they were fetched."""
    f = distinct_fetches(spark, tables_dir, ["spell_id", "fetched_at", "received_at"])
    delay = (F.unix_micros("received_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    return f.select("fetch_id", "spell_id", "fetched_at", "received_at", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > max_delay_seconds
    )


def fetch_attempts_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: attempts, successes, first fetch and first status-200 fetch."""
    f = distinct_fetches(spark, tables_dir, ["spell_id", "fetched_at", "http_status"]).where(
        F.col("spell_id").isNotNull()
    )
    ok = F.col("http_status") == 200
    return f.groupBy("spell_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, 1)).alias("successes"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_success_at"),
    )


def refetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages tried but never fetched with status 200, with attempts and last outcome."""
    return never_fetched(distinct_fetches(spark, tables_dir, ["spell_id", "fetched_at", "http_status"]))


def never_fetched(fetches: DataFrame) -> DataFrame:
    """The refetch queue of ``fetches``, which hold each fetch once."""
    last = F.max_by(F.struct("http_status", "fetched_at"), F.struct("fetched_at", "fetch_id"))
    return (
        fetches.where(F.col("spell_id").isNotNull())
        .groupBy("spell_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(F.col("http_status") == 200, 1)).alias("ok"),
            last.alias("last"),
        )
        .where(F.col("ok") == 0)
        .select(
            "spell_id",
            "attempts",
            F.col("last.http_status").alias("last_status"),
            F.col("last.fetched_at").alias("last_fetched_at"),
        )
    )


def worker_status_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches, failures (status other than 200) and failure rate per crawler worker."""
    f = distinct_fetches(spark, tables_dir, ["worker", "http_status"])
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return f.groupBy("worker").agg(
        F.count(F.lit(1)).alias("fetches"), F.count(F.when(failed, 1)).alias("failures")
    ).withColumn("failure_rate", F.col("failures") / F.col("fetches"))


# -- requested ranges -----------------------------------------------------------

def url_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (range, id, URL) the crawler was asked to fetch."""
    return expand_ranges(tables.crawl_ranges(spark, tables_dir))


def crawl_resume_frontier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requested ids without any status-200 fetch, with the URL of their first range.

    The list is committed as a new version of ``out_dir``; the crawler picks
    up the latest committed version on restart.
    """
    out_dir = out_dir or output_path(spark, "crawl_resume_frontier", scope=tables_dir)
    requested = url_frontier(spark, tables_dir)
    done = (
        tables.spell_fetches(spark, tables_dir)
        .where((F.col("http_status") == 200) & F.col("spell_id").isNotNull())
        .select("spell_id")
        .distinct()
    )
    remaining = requested.join(done, "spell_id", "left_anti")
    first = remaining.groupBy("spell_id").agg(F.min_by("url", "range_id").alias("url"))
    folder = commit_version(spark, first, out_dir)
    return spark.read.schema(first.schema).parquet(folder)


def page_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched spell_id: ok, other (200 but never ok) or failed (never 200)."""
    fetches = tables.spell_fetches(spark, tables_dir).where(F.col("spell_id").isNotNull()).select(
        "spell_id", "http_status", F.when(F.col("http_status") == 200, F.col("html")).alias("html")
    )
    parsed = parse_spell_pages(fetches, wanted=("status",))
    per_page = parsed.groupBy("spell_id").agg(
        F.max((F.col("status") == STATUS_OK) & (F.col("http_status") == 200)).alias("any_ok"),
        F.max(F.col("http_status") == 200).alias("any_200"),
    )
    outcome = (
        F.when(F.col("any_ok"), F.lit("ok")).when(F.col("any_200"), F.lit("other")).otherwise(F.lit("failed"))
    )
    return per_page.select("spell_id", outcome.alias("outcome"))


def crawl_coverage_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested range: ids requested and how many are ok, other, failed or missing."""
    ids = url_frontier(spark, tables_dir).select("range_id", "spell_id")
    joined = ids.join(page_outcomes(spark, tables_dir), "spell_id", "left")
    o = F.col("outcome")
    counted = joined.groupBy("range_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count(F.when(o == "ok", 1)).alias("ok_pages"),
        F.count(F.when(o == "other", 1)).alias("other_pages"),
        F.count(F.when(o == "failed", 1)).alias("failed_pages"),
        F.count(F.when(o.isNull(), 1)).alias("missing_pages"),
    )
    ranges = tables.crawl_ranges(spark, tables_dir).select("range_id")
    return ranges.join(counted, "range_id", "left").select(
        "range_id",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
          ("requested", "ok_pages", "other_pages", "failed_pages", "missing_pages")],
    )


# -- reference SQL (DuckDB) stating what the jobs above return ------------------------
# (Jobs that parse HTML have none: SQL cannot state the page rules.)

_DISTINCT_FETCHES = "WITH f AS (SELECT DISTINCT fetch_id, spell_id, url, fetched_at, received_at, http_status, worker FROM spell_fetches)\n"

DUPLICATE_FETCH_DELIVERIES_SQL = """
SELECT fetch_id, count(*) AS deliveries FROM spell_fetches GROUP BY fetch_id HAVING count(*) > 1
"""

LATE_FETCH_ROWS_SQL = _DISTINCT_FETCHES + """
SELECT fetch_id, spell_id, fetched_at, received_at,
       (epoch_us(received_at) - epoch_us(fetched_at)) / 1000000.0 AS delay_seconds
FROM f WHERE (epoch_us(received_at) - epoch_us(fetched_at)) / 1000000.0 > 3600
"""

FETCH_STATUS_DAILY_SQL = _DISTINCT_FETCHES + """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, http_status, count(*) AS fetches
FROM f GROUP BY ALL
"""

FETCH_ATTEMPTS_PER_PAGE_SQL = _DISTINCT_FETCHES + """
SELECT spell_id, count(*) AS attempts, count(*) FILTER (WHERE http_status = 200) AS successes,
       min(fetched_at) AS first_fetched_at, min(fetched_at) FILTER (WHERE http_status = 200) AS first_success_at
FROM f WHERE spell_id IS NOT NULL GROUP BY spell_id
"""

REFETCH_QUEUE_SQL = _DISTINCT_FETCHES + """
SELECT spell_id, count(*) AS attempts,
       arg_max(http_status, (fetched_at, fetch_id)) AS last_status,
       max(fetched_at) AS last_fetched_at
FROM f WHERE spell_id IS NOT NULL GROUP BY spell_id
HAVING count(*) FILTER (WHERE http_status = 200) = 0
"""

WORKER_STATUS_RATES_SQL = _DISTINCT_FETCHES + """
SELECT worker, count(*) AS fetches, count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failures,
       CAST(count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS DOUBLE) / count(*) AS failure_rate
FROM f GROUP BY worker
"""

_FRONTIER = """
WITH frontier AS (
  SELECT range_id, id AS spell_id, replace(url_template, '{id}', CAST(id AS VARCHAR)) AS url
  FROM (SELECT range_id, url_template, unnest(range(first_id, last_id + 1)) AS id
        FROM crawl_ranges WHERE last_id IS NOT NULL AND first_id <= last_id))
"""

URL_FRONTIER_SQL = _FRONTIER + "SELECT range_id, spell_id, url FROM frontier"

CRAWL_RESUME_FRONTIER_SQL = _FRONTIER + """
SELECT spell_id, arg_min(url, range_id) AS url FROM frontier
WHERE spell_id NOT IN (SELECT spell_id FROM spell_fetches WHERE http_status = 200 AND spell_id IS NOT NULL)
GROUP BY spell_id
"""


def spell_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose extracted spell name differs between ok fetches (renamed spells).

    One row per spell_id with two or more distinct names: names = the
    distinct names in order of their first ok fetch, first_name and
    last_name = the names of the earliest and latest ok fetch.  Names are
    compared exactly.  Each (page, name) pair is reduced map-side first, so
    a page fetched many times contributes one row per name.
    """
    ok = ok_records(spark, tables_dir, ("fetch_id", "spell_id", "fetched_at")).where(
        F.col("spell_id").isNotNull()
    )
    per_name = ok.groupBy("spell_id", "name").agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("first_seen"),
        F.max(F.struct("fetched_at", "fetch_id")).alias("last_seen"),
    )
    per_page = per_name.groupBy("spell_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_list(F.struct("first_seen", "name"))).alias("seen"),
        F.min_by("name", "first_seen").alias("first_name"),
        F.max_by("name", "last_seen").alias("last_name"),
    )
    return per_page.where(F.col("versions") >= 2).select(
        "spell_id",
        F.transform("seen", lambda s: s["name"]).alias("names"),
        "first_name",
        "last_name",
    )


# -- single page fields, one row per distinct status-200 fetch -------------------------

def _page_fields(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return distinct_on(parsed_fetches(spark, tables_dir, ("fetch_id",), tuple(columns)), "fetch_id")


def html_first_heading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spell name of every fetched page: the first text node of the heading's first element."""
    return _page_fields(spark, tables_dir, ["status", "name"])


def html_value_after_child(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw level and component texts: the text right after detail children 1 and 3."""
    return _page_fields(spark, tables_dir, ["status", "label_1", "level_text", "label_3", "components_text"])


def html_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The description text of every fetched page, all description blocks joined."""
    return _page_fields(spark, tables_dir, ["status", "description"])


def spell_detail_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The details of each page's current fetch by their labels, wherever they stand on the page."""
    fetches = tables.spell_fetches(spark, tables_dir).where((F.col("http_status") == 200) & F.col("spell_id").isNotNull())
    sheets = parse_detail_sheets(fetches.select("spell_id", "fetch_id", "fetched_at", "html"))
    return latest_per_page(sheets, ["name", *LABEL_COLUMNS]).select(
        "spell_id", "name", *LABEL_COLUMNS,
        fields.class_flag("level_text").alias("is_wizard"),
        fields.class_level("level_text").alias("level"),
        fields.component_tokens("components_text").alias("components"),
    )
