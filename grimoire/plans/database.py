"""The one spell database to search, from crawled pages, the record export and the text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.dedup import latest_by
from ..operators.graph import stored
from ..session import output_path, run_path
from ..sources import tables
from ..sources.jsonfiles import write_json_arrays
from ..sources.versioned import mark_committed, new_version
from . import crawl
from .blocks import typed_blocks
from .records import broken_rules

# Where a record comes from; of records as old as each other the later source here wins.
SOURCES = ("text", "export", "fetch")

DATABASE = T.StructType(
    [T.StructField("page_id", T.LongType())]
    + [schemas.SPELL_RECORDS[c] for c in schemas.RECORD_FIELDS]
    + [T.StructField("origin", T.StringType()), T.StructField("recorded_at", T.TimestampType())]
)


def candidates(fetched: DataFrame, exported: DataFrame, blocks: DataFrame) -> DataFrame:
    """The records of all three sources in the columns of ``DATABASE``, with their ``fetch_id`` if they have one."""

    def of(records: DataFrame, origin: str, page: str, time, fetch_id) -> DataFrame:
        return records.select(
            F.col(page).alias("page_id"), *schemas.RECORD_FIELDS, F.lit(origin).alias("origin"),
            time.cast("timestamp").alias("recorded_at"), fetch_id.cast("bigint").alias("fetch_id"),
        )

    none = F.lit(None)
    return (
        of(fetched.where(F.col("spell_id").isNotNull()), "fetch", "spell_id", F.col("fetched_at"), F.col("fetch_id"))
        .unionByName(of(exported, "export", "page_id", F.col("crawled_at"), none))
        .unionByName(of(blocks, "text", "page_id", none, none))
    )


def chosen(valid: DataFrame) -> DataFrame:
    """One record per page: the latest one, untimed ones last; at equal times by source, then by fetch_id."""
    ranked = valid.withColumn("rank", F.array_position(F.array(*map(F.lit, SOURCES)), F.col("origin")))
    return latest_by(ranked, "page_id", ["recorded_at", "rank", "fetch_id"], DATABASE.fieldNames()[1:])


def build_spell_database(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose each page's record among the valid ones, and publish database, quarantine and finder files at once.

    A new version of ``out_dir`` holds ``database`` (sorted by page_id),
    ``quarantine`` (records that break a rule, with ``reasons``) and ``records``
    (the database as JSON array files).  It replaces the earlier version when all
    three are complete.
    """
    version = new_version(out_dir or output_path(spark, "build_spell_database", scope=tables_dir))
    fetched = crawl.ok_records(spark, tables_dir, ("fetch_id", "spell_id", "fetched_at"))
    every = candidates(fetched, tables.spell_records(spark, tables_dir), typed_blocks(tables.spell_blocks(spark, tables_dir)))
    # Pages are parsed once for both tables.
    checked = stored(every.withColumn("reasons", broken_rules()), run_path(spark, "candidates"))

    broken = checked.where(F.size("reasons") > 0).dropDuplicates()
    broken.write.mode("error").parquet(f"{version}/quarantine")
    best = chosen(checked.where(F.size("reasons") == 0).drop("reasons"))
    best.repartitionByRange("page_id").sortWithinPartitions("page_id").write.mode("error").parquet(f"{version}/database")
    database = spark.read.schema(DATABASE).parquet(f"{version}/database")
    write_json_arrays(database, f"{version}/records", ["page_id"])
    mark_committed(spark, version)
    return database
