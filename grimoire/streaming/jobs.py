"""Structured Streaming jobs over the arriving fetch results.

Fetch results arrive in arrival order, up to 72 hours after they were
fetched, and some are delivered twice.  Every job here

* reads the stream with the explicit fetch schema,
* keeps its progress in a checkpoint folder, so a stopped job resumes where
  it left off,
* writes its output idempotently: either through Spark's exactly-once file
  sink, or from ``foreachBatch`` into one committed folder per micro-batch
  attempt (a replayed batch is read once, never twice).

Keyed tables are upserted: each batch adds its best row for each key, and every
few batches all rows so far are folded into one per key (``sources.versioned``).
Neither late rows nor repeated deliveries change the result.

Elsewhere duplicates are removed, after parsing, with ``dropDuplicatesWithinWatermark`` on
``fetch_id`` under an event-time watermark of ``LATENESS`` on
``fetched_at``: a first delivery is at most 72 hours late, so it is never
behind the watermark, and a fetch id is remembered until the watermark has
moved ``LATENESS`` past its fetch time, which covers a second delivery up to
72 hours after the first.

The ``stream_*`` functions run a job over the whole fetch table with
``availableNow`` and return the job's final output as a batch DataFrame.  A
later call goes on with the files that are new.  If a file that was read has
been replaced or removed, the job starts over with a new output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.spellpage import STATUS_OK
from ..operators.dedup import distinct_on, latest_by
from ..operators.pages import RECORD_SOURCES, parse_spell_pages, typed_record
from ..plans.crawl import never_fetched
from ..session import output_path
from ..sources.tables import stream_path
from ..sources.versioned import (
    commit_version,
    committed_batch,
    committed_batches,
    latest_version,
    mark_committed,
    new_version,
    read_batches,
    read_current,
    read_keyed,
    upsert_batch,
    write_batch,
)

# How late a fetch result may arrive (72 hours) plus one hour of margin for
# the watermark's per-batch granularity.
LATENESS = "73 hours"
LATENESS_SECONDS = 73 * 3600
WINDOW = "1 hour"
# Throttle alert: a window with at least this many fetches, over half 503s.
ALERT_MIN_FETCHES = 10
THROTTLE_STATUS = 503

RECORD_COLUMNS = ["fetch_id", "spell_id"] + schemas.RECORD_FIELDS


def stream_output(spark: SparkSession, tables_dir: str, job: str, base: str | None = None) -> str:
    """The folder in which ``job`` keeps its output and checkpoint for the fetch table.

    It is a new one for another version of the library, and once a file that the
    job has read was replaced or removed, since a stream reads each path once.
    """
    from .. import __version__

    base = base or output_path(spark, job, scope=f"{tables_dir}@{__version__}")
    files = spark.read.format("binaryFile").load(stream_path(tables_dir, "spell_fetches")).select(
        "path", "length", "modificationTime"
    )
    folder = latest_version(spark, base)
    if folder is not None:
        seen = read_current(spark, f"{folder}/files", files.schema)
        if not seen.join(files, files.columns, "left_anti").isEmpty():
            folder = None
    known = folder is not None
    folder = folder or new_version(base)
    commit_version(spark, files, f"{folder}/files")
    if not known:
        mark_committed(spark, folder)
    return folder


# -- sources ----------------------------------------------------------------------

def read_fetch_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The fetch table as a stream of parquet files, oldest first; all new files at once unless told otherwise."""
    reader = spark.readStream.schema(schemas.SPELL_FETCHES)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def deduplicated(fetches: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a fetch_id (state kept ``LATENESS`` past fetch time)."""
    return fetches.withWatermark("fetched_at", LATENESS).dropDuplicatesWithinWatermark(["fetch_id"])


def _parsed_records(fetches: DataFrame, columns) -> DataFrame:
    pages = fetches.where(F.col("http_status") == 200).select(*columns, "html")
    return typed_record(parse_spell_pages(pages, wanted=RECORD_SOURCES))


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# -- jobs -------------------------------------------------------------------------

def extract_records_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None):
    """Append one record per new ok fetch to ``out_dir/records``; empty and malformed
    fetches go to ``out_dir/report``.  Returns the finished query."""
    fetches = read_fetch_stream(spark, source, files_per_trigger)
    parsed = deduplicated(_parsed_records(fetches, ["fetch_id", "spell_id", "url", "fetched_at"]))
    records_path, report_path = f"{out_dir}/records", f"{out_dir}/report"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ok = batch.where(F.col("status") == STATUS_OK).select(*RECORD_COLUMNS)
            write_batch(spark, ok, records_path, batch_id)
            bad = batch.where(F.col("status") != STATUS_OK).select("fetch_id", "url", "status")
            write_batch(spark, bad, report_path, batch_id)
        finally:
            batch.unpersist()

    return _run(parsed.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")


def stream_extract_spell_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = stream_output(spark, tables_dir, "stream_extract_spell_records", out_dir)
    extract_records_stream(spark, stream_path(tables_dir, "spell_fetches"), out_dir)
    return read_batches(spark, f"{out_dir}/records", schemas.FETCH_RECORD)


def dedup_fetch_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None):
    """Write each fetch once to ``out_dir/fetches`` with the exactly-once file sink."""
    fetches = deduplicated(read_fetch_stream(spark, source, files_per_trigger))
    writer = fetches.writeStream.format("parquet").option("path", f"{out_dir}/fetches").outputMode("append")
    return _run(writer, f"{out_dir}/_checkpoint")


def stream_dedup_fetches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = stream_output(spark, tables_dir, "stream_dedup_fetches", out_dir)
    dedup_fetch_stream(spark, stream_path(tables_dir, "spell_fetches"), out_dir)
    return spark.read.schema(schemas.SPELL_FETCHES).parquet(f"{out_dir}/fetches")


# Window counts are kept as per-batch partial counts; a window's count is the
# sum of its partials.
PARTIAL_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetches", T.LongType()),
    ]
)


def window_counts_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None, on_batch=None):
    """Per micro-batch, distinct new fetches per hour window and status into ``out_dir/partials``.

    ``on_batch(batch_id, counts)`` runs after each batch's partials are written.
    """
    fetches = deduplicated(read_fetch_stream(spark, source, files_per_trigger))
    windowed = fetches.select(F.window("fetched_at", WINDOW).alias("w"), "http_status", "fetched_at")
    partials_path = f"{out_dir}/partials"

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("w", "http_status").agg(F.count(F.lit(1)).alias("fetches")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "http_status", "fetches"
        )
        folder = write_batch(spark, counts, partials_path, batch_id)
        if on_batch is not None:
            on_batch(batch_id, spark.read.schema(PARTIAL_COUNTS).parquet(folder))

    return _run(windowed.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")


def _sum_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "window_end", "http_status").agg(
        F.sum("fetches").cast("bigint").alias("fetches")
    )


def window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct fetches per hour window and status over everything the stream has seen."""
    return _sum_partials(read_batches(spark, f"{out_dir}/partials", PARTIAL_COUNTS))


def stream_fetch_status_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = stream_output(spark, tables_dir, "stream_fetch_status_windows", out_dir)
    window_counts_stream(spark, stream_path(tables_dir, "spell_fetches"), out_dir)
    return window_counts(spark, out_dir)


ALERTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("fetches", T.LongType()),
        T.StructField("throttled", T.LongType()),
        T.StructField("share", T.DoubleType()),
    ]
)


def _alerts(counts: DataFrame) -> DataFrame:
    per_window = counts.groupBy("window_start").agg(
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.sum(F.when(F.col("http_status") == THROTTLE_STATUS, F.col("fetches")).otherwise(0))
        .cast("bigint")
        .alias("throttled"),
    )
    return per_window.withColumn("share", F.col("throttled") / F.col("fetches")).where(
        (F.col("fetches") >= ALERT_MIN_FETCHES) & (F.col("share") > 0.5)
    )


def emit_final_alerts(spark: SparkSession, out_dir: str, batch_id: int, counts: DataFrame) -> None:
    """After micro-batch ``batch_id``, alert on the windows that have just become final.

    A window is final once the latest window end seen is ``LATENESS`` past its
    own end.  The counts of windows that are not final go from batch to batch
    in ``out_dir/open``.  A replayed batch writes the same alerts under the same
    batch id, and readers take one.
    """
    if batch_id > 0:
        before = committed_batch(spark, f"{out_dir}/open", batch_id - 1)
        if before is None:
            raise FileNotFoundError(f"no open windows of batch {batch_id - 1} under {out_dir}")
        counts = _sum_partials(counts.unionByName(spark.read.schema(PARTIAL_COUNTS).parquet(before)))
    latest = F.lit(counts.agg(F.max("window_end")).first()[0]).cast("timestamp")
    final = F.col("window_end") <= latest - F.expr(f"INTERVAL {LATENESS_SECONDS} SECONDS")
    closed = _alerts(counts.where(final)).join(_sent_at_end(spark, out_dir), "window_start", "left_anti")
    write_batch(spark, closed, f"{out_dir}/alerts", batch_id)
    write_batch(spark, counts.where(~final), f"{out_dir}/open", batch_id)


def _sent_at_end(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/alerts_at_end", ALERTS)


def flush_alerts_at_end(spark: SparkSession, out_dir: str) -> None:
    """At the end of the input, alert on the windows still open.

    Each call adds a folder to ``out_dir/alerts_at_end``.  If more fetch results
    arrive later, the windows alerted here are not alerted again.
    """
    last = max(committed_batches(spark, f"{out_dir}/open"), default=None)
    if last is None:
        return
    still_open = spark.read.schema(PARTIAL_COUNTS).parquet(committed_batch(spark, f"{out_dir}/open", last))
    new = _alerts(still_open).join(_sent_at_end(spark, out_dir), "window_start", "left_anti")
    number = max(committed_batches(spark, f"{out_dir}/alerts_at_end"), default=-1) + 1
    write_batch(spark, new, f"{out_dir}/alerts_at_end", number)


def sent_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/alerts", ALERTS).unionByName(_sent_at_end(spark, out_dir))


def stream_throttle_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for hours where most fetches got 503, over the whole fetch table."""
    out_dir = stream_output(spark, tables_dir, "stream_throttle_alerts", out_dir)
    window_counts_stream(
        spark,
        stream_path(tables_dir, "spell_fetches"),
        out_dir,
        on_batch=lambda batch_id, counts: emit_final_alerts(spark, out_dir, batch_id, counts),
    )
    flush_alerts_at_end(spark, out_dir)
    return sent_alerts(spark, out_dir)


def _latest_records(records: DataFrame) -> DataFrame:
    values = [c for c in schemas.LATEST_RECORD.fieldNames() if c != "spell_id"]
    return latest_by(records, "spell_id", ["fetched_at", "fetch_id"], values)


def latest_records_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None):
    """Upsert each page's latest ok record into the table ``out_dir/records``."""
    fetches = read_fetch_stream(spark, source, files_per_trigger)
    parsed = _parsed_records(fetches, ["fetch_id", "spell_id", "fetched_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where((F.col("status") == STATUS_OK) & F.col("spell_id").isNotNull())
        upsert_batch(ok, f"{out_dir}/records", batch_id, _latest_records)

    return _run(parsed.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")


def latest_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each page's latest record over everything the stream has seen."""
    return read_keyed(spark, f"{out_dir}/records", schemas.LATEST_RECORD, _latest_records)


def stream_latest_record_per_spell(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = stream_output(spark, tables_dir, "stream_latest_record_per_spell", out_dir)
    latest_records_stream(spark, stream_path(tables_dir, "spell_fetches"), out_dir)
    return latest_records(spark, out_dir)


FIRST_SUCCESS = T.StructType(
    [T.StructField("spell_id", T.LongType()), T.StructField("first_success", T.TimestampType())]
)


def _first_success(successes: DataFrame) -> DataFrame:
    return successes.groupBy("spell_id").agg(F.min("first_success").alias("first_success"))


def crawl_progress_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None):
    """Upsert each page's first successful extraction time into the table ``out_dir/pages``."""
    fetches = read_fetch_stream(spark, source, files_per_trigger).where(F.col("spell_id").isNotNull())
    parsed = _parsed_records(fetches, ["spell_id", "fetched_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("status") == STATUS_OK).withColumnRenamed("fetched_at", "first_success")
        upsert_batch(ok, f"{out_dir}/pages", batch_id, _first_success)

    return _run(parsed.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")


def first_successes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each page's first success over everything the stream has seen."""
    return read_keyed(spark, f"{out_dir}/pages", FIRST_SUCCESS, _first_success)


def progress_by_day(first: DataFrame) -> DataFrame:
    """New and cumulative pages per UTC day of first success (one row per day: small)."""
    from pyspark.sql import Window

    day = F.to_date(F.to_utc_timestamp(F.col("first_success"), F.current_timezone()))
    per_day = first.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("new_pages"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("total_pages", F.sum("new_pages").over(running).cast("bigint"))


def stream_crawl_progress(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = stream_output(spark, tables_dir, "stream_crawl_progress", out_dir)
    crawl_progress_stream(spark, stream_path(tables_dir, "spell_fetches"), out_dir)
    return progress_by_day(first_successes(spark, out_dir))


OUTCOME = T.StructType([schemas.SPELL_FETCHES[c] for c in ("fetch_id", "spell_id", "fetched_at", "http_status")])


def _open_outcomes(outcomes: DataFrame) -> DataFrame:
    """Each failed fetch of the pages that were never fetched, and one successful fetch of each other page."""
    known = outcomes.where(F.col("spell_id").isNotNull()).select(*OUTCOME.fieldNames())
    fetched = F.col("http_status") == 200
    done = latest_by(known.where(fetched), "spell_id", ["fetch_id"]).select(*known.columns)
    failed = distinct_on(known.where(F.coalesce(~fetched, F.lit(True))), "fetch_id")
    return failed.join(done.select("spell_id"), "spell_id", "left_anti").select(*known.columns).union(done)


def fetch_outcomes_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None):
    """Upsert what the refetch queue needs of each page into the table ``out_dir/outcomes``."""
    outcomes = read_fetch_stream(spark, source, files_per_trigger).select(*OUTCOME.fieldNames())

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{out_dir}/outcomes", batch_id, _open_outcomes)

    return _run(outcomes.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")


def refetch_queue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pages tried but never fetched, as of the last finished batch.

    A fetch id counts once however late it is delivered again.
    """
    return never_fetched(read_keyed(spark, f"{out_dir}/outcomes", OUTCOME, _open_outcomes))


def stream_refetch_queue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The queue of pages to fetch again, kept current while fetch results arrive."""
    out_dir = stream_output(spark, tables_dir, "stream_refetch_queue", out_dir)
    fetch_outcomes_stream(spark, stream_path(tables_dir, "spell_fetches"), out_dir)
    return refetch_queue(spark, out_dir)
