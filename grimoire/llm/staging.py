"""Small shared steps: written intermediate tables, tables by folder, keys of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import table_path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a fresh folder under the shared checkpoint folder and go on from the written table.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    path = run_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def text_keys(text: Column) -> list[Column]:
    """key_a, key_b: two independent 64-bit hashes, for results that depend on a row's text alone."""
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]


def join_each(rows: DataFrame, values: DataFrame, on: list[str], count: str = "count") -> DataFrame:
    """Join every row with the one row of `values` that has its key; `count` there says how many rows have it.

    Keys that hold more than a thousandth of all rows are fewer than a thousand.
    They are broadcast, so that no task has to gather the rows of a frequent one.
    """
    total = values.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(values.where(F.col(count) > total / 1000).drop(count))
    rare = values.where(F.col(count) <= total / 1000).drop(count)
    others = rows.join(frequent.select(on), on, "left_anti").join(rare, on)
    return rows.join(frequent, on).unionByName(others)
