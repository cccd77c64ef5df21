"""Every version of each page's record, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators.graph import stored
from ..operators.ordered import along, before, cut_groups, in_stretches
from ..session import run_path
from . import crawl


def version_spans(digests: DataFrame) -> DataFrame:
    """Runs of neighbours with one digest: ``spell_id, version, valid_from, valid_to, fetches, fetch_id``.

    ``digests`` has one row (spell_id, fetched_at, fetch_id, digest) per fetch.
    ``fetch_id`` is the first of its run.  A page fetched very often is cut by
    time; each stretch learns from the table of cut pages what came before it,
    and where the next version begins after it.
    """
    rows = in_stretches(digests, "spell_id", ["fetched_at", "fetch_id"])
    inside = Window.partitionBy("spell_id", "stretch").orderBy("fetched_at", "fetch_id")
    whole = Window.partitionBy("spell_id", "stretch")
    page = Window.partitionBy("spell_id")

    edges = cut_groups(
        rows, "spell_id", size=F.count(F.lit(1)), last=F.max_by("digest", F.struct("fetched_at", "fetch_id"))
    ).select(
        "spell_id", "stretch", F.lag("last").over(along("spell_id")).alias("digest_before"),
        F.sum("size").over(before("spell_id")).alias("rows_before"), F.sum("size").over(page).alias("page_rows"),
    )
    placed = rows.join(F.broadcast(edges), ["spell_id", "stretch"], "left").select(
        "spell_id", "stretch", "fetched_at", "fetch_id", "digest",
        F.coalesce(F.lag("digest").over(inside), "digest_before").alias("previous"),
        (F.row_number().over(inside) + F.coalesce("rows_before", F.lit(0))).alias("position"),
        F.coalesce("page_rows", F.count(F.lit(1)).over(whole)).alias("page_rows"),
    )
    starts = stored(
        placed.where(F.col("previous").isNull() | (F.col("previous") != F.col("digest"))).drop("digest", "previous"),
        run_path(digests.sparkSession, "version-starts"),
    )

    start = F.struct("fetched_at", "fetch_id", "position")
    following = along("spell_id").rowsBetween(1, 1)
    edges = cut_groups(starts, "spell_id", versions=F.count(F.lit(1)), first=F.min(start)).select(
        "spell_id", "stretch", F.sum("versions").over(before("spell_id")).alias("versions_before"),
        F.first("first").over(following).alias("first_after"),
    )
    ended = starts.join(F.broadcast(edges), ["spell_id", "stretch"], "left").withColumn(
        "next", F.coalesce(F.lead(start).over(inside), "first_after")
    )
    return ended.select(
        "spell_id",
        (F.row_number().over(inside) + F.coalesce("versions_before", F.lit(0))).cast("bigint").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
        (F.coalesce("next.position", F.col("page_rows") + 1) - F.col("position")).alias("fetches"),
        "fetch_id",
    )


def record_versions(records: DataFrame) -> DataFrame:
    """The versions of each page's record, from ``records`` of ok fetches with their ``fetched_at``.

    Repeated deliveries are allowed.  Digests stand for the records while rows
    are ordered; only the first record of each version is joined back.
    """
    fields = F.struct(*[F.col(c) for c in schemas.RECORD_FIELDS])
    digest = F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256).alias("digest")
    spans = version_spans(records.select("spell_id", "fetched_at", "fetch_id", digest).distinct())
    contents = records.select("fetch_id", *schemas.RECORD_FIELDS)
    return spans.join(contents, "fetch_id").dropDuplicates(["fetch_id"]).select(
        "spell_id", "version", "valid_from", "valid_to", "fetches", *schemas.RECORD_FIELDS
    )


def spell_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each page's record and the span in which the crawl saw it."""
    records = crawl.ok_records(spark, tables_dir, ("fetch_id", "spell_id", "fetched_at"))
    parsed = stored(
        records.where(F.col("spell_id").isNotNull()).select("fetch_id", "spell_id", "fetched_at", *schemas.RECORD_FIELDS),
        run_path(spark, "page-records"),
    )
    return record_versions(parsed)


def as_of(history: DataFrame, time) -> DataFrame:
    """The version of each page that was valid at ``time``."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
