"""An archive of fetched pages that keeps each distinct body once.

An archive folder holds one committed part per run that had something to add,
with two tables: ``bodies`` (body_id, bytes, html) and ``log`` (the fetches
without their html, and the body_id they returned).  Together they restore every
fetch.  One run at a time may add to an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.dedup import distinct_on
from ..session import output_path
from ..sources import tables
from ..sources.versioned import committed_versions, mark_committed, new_version

BODIES = T.StructType(
    [T.StructField("body_id", T.StringType()), T.StructField("bytes", T.LongType()), T.StructField("html", T.StringType())]
)
LOG = T.StructType([*(f for f in schemas.SPELL_FETCHES if f.name != "html"), T.StructField("body_id", T.StringType())])


def read_archive(spark: SparkSession, archive_dir: str, part: str) -> DataFrame:
    """The table ``bodies`` or ``log`` of an archive; empty if there is none yet."""
    schema = {"bodies": BODIES, "log": LOG}[part]
    folders = [f"{version}/{part}" for version in committed_versions(spark, archive_dir)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add_to_archive(fetches: DataFrame, archive_dir: str) -> None:
    """Add the fetches and bodies that the archive lacks; it stays as it is if it has them all."""
    spark = fetches.sparkSession
    hashed = fetches.withColumn("body_id", F.sha2("html", 256))
    log = distinct_on(hashed.select(*LOG.names), "fetch_id").join(
        read_archive(spark, archive_dir, "log").select("fetch_id"), "fetch_id", "left_anti"
    )
    version = new_version(archive_dir)
    log.select(*LOG.names).write.parquet(f"{version}/log")
    if spark.read.schema(LOG).parquet(f"{version}/log").isEmpty():
        return  # the part is never committed, so readers don't see it
    # Copies of a body are reduced to one in each task before they are shuffled.
    bodies = hashed.where(F.col("html").isNotNull()).groupBy("body_id").agg(F.first("html").alias("html"))
    new = bodies.join(read_archive(spark, archive_dir, "bodies").select("body_id"), "body_id", "left_anti")
    new.select("body_id", F.octet_length("html").cast("bigint").alias("bytes"), "html").write.parquet(f"{version}/bodies")
    mark_committed(spark, version)


def restored_fetches(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every archived fetch with its html, as the fetch table had it."""
    bodies = read_archive(spark, archive_dir, "bodies").select("body_id", "html")
    return read_archive(spark, archive_dir, "log").join(bodies, "body_id", "left").select(*schemas.SPELL_FETCHES.names)


def archive_pages(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive all fetches and give each distinct body's size, number of fetches and time span.

    ``archive_dir`` names the archive to add to; without it a new one is started.
    """
    archive_dir = archive_dir or new_version(output_path(spark, "archive_pages", scope=tables_dir))
    add_to_archive(tables.spell_fetches(spark, tables_dir), archive_dir)
    uses = read_archive(spark, archive_dir, "log").where(F.col("body_id").isNotNull()).groupBy("body_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return read_archive(spark, archive_dir, "bodies").select("body_id", "bytes").join(uses, "body_id")
