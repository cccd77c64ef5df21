"""Readers of the crawl tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def spell_fetches(spark, base_dir):
    return read_table(spark, base_dir, "spell_fetches")


def spell_records(spark, base_dir):
    return read_table(spark, base_dir, "spell_records")


def spell_blocks(spark, base_dir):
    return read_table(spark, base_dir, "spell_blocks")


def link_graph(spark, base_dir):
    return read_table(spark, base_dir, "link_graph")


def crawl_ranges(spark, base_dir):
    return read_table(spark, base_dir, "crawl_ranges")


def stream_path(base_dir: str, name: str) -> str:
    """Path for a streaming file source over ``<base_dir>/<name>.parquet``.

    The file source needs a directory or a glob; the one-character class
    ``[t]`` turns the table path into a glob that matches only that table,
    whether it is a single file or a folder of part files.
    """
    return table_path(base_dir, name)[:-1] + "[t]"
