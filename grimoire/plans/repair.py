"""Links that miss their page by letter case or a final slash, sent to that page."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.graph import pagerank, stored
from ..session import output_path, run_path
from ..sources import tables
from ..sources.versioned import commit_version


def loose_name(name: Column) -> Column:
    """The name with A-Z in lower case and without one final slash; alike names share it."""
    return F.regexp_replace(F.translate(name, ascii_uppercase, ascii_lowercase), r"/\z", "")


def repaired(graph: DataFrame) -> DataFrame:
    """``graph`` with ``fixed``: the names put in place of elements that no row declares.

    An element is replaced where exactly one declared name is alike.  Order and
    length of the lists stay.  Only elements to be replaced are shuffled one by
    one, and lists get them by their row's number.
    """
    numbered = stored(graph.withColumn("row", F.monotonically_increasing_id()), run_path(graph.sparkSession, "repair"))
    names = numbered.select("name").distinct()
    sole = names.groupBy(loose_name(F.col("name")).alias("loose")).agg(F.count(F.lit(1)).alias("n"), F.first("name").alias("right"))
    elements = numbered.select(F.explode("adjlist").alias("name")).where(F.col("name").isNotNull()).distinct()
    wrong = elements.join(names, "name", "left_anti").withColumn("loose", loose_name(F.col("name")))
    fixes = stored(wrong.join(sole.where("n = 1"), "loose").select(F.col("name").alias("element"), "right"), run_path(graph.sparkSession, "fixes"))
    at = numbered.select("row", F.posexplode("adjlist").alias("at", "element")).join(fixes, "element")
    by_row = at.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("at", "right"))).alias("right"))
    better = F.transform("adjlist", lambda element, i: F.coalesce(F.col("right")[i], element))
    return numbered.join(by_row, "row", "left").select(
        *[c for c in graph.columns if c != "adjlist"],
        F.when(F.col("right").isNull(), F.col("adjlist")).otherwise(better).alias("adjlist"),
        F.map_values("right").alias("fixed"),
    )


def repair_link_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranks of all pages after and before the repair, and how many links each page got back.

    The repaired graph is committed as a new version of ``out_dir``, in the form of
    the link graph, for other ranking jobs.
    """
    out_dir = out_dir or output_path(spark, "repair_link_graph", scope=tables_dir)
    graph = tables.link_graph(spark, tables_dir)
    found = stored(repaired(graph), run_path(spark, "repaired"))
    folder = commit_version(spark, found.select(*schemas.LINK_GRAPH.fieldNames()), out_dir)
    links = found.select(F.explode("fixed").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("repaired_links"))
    after = pagerank(spark.read.schema(schemas.LINK_GRAPH).parquet(folder).select("name", "adjlist"))
    before = pagerank(graph.select("name", "adjlist")).withColumnRenamed("rank", "rank_before")
    return after.join(links, "name", "left").join(before, "name", "left").select(
        "name", F.coalesce("repaired_links", F.lit(0)).alias("repaired_links"), "rank", "rank_before"
    )
