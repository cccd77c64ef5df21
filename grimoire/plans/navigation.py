"""How pages can be reached: clicks from a start page, links to broken pages, and groups that link to each other."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import explode_links, stored
from ..operators.joins import join_counted, join_shuffled
from ..operators.mutual import mutual_groups
from ..session import run_path
from ..sources import tables
from . import crawl

INDEX_PAGE = "https://spelldb.example.net/spells/index"


def click_depths(graph: DataFrame, start: str) -> DataFrame:
    """``name, clicks`` for every name and link target of ``graph``; NULL clicks where no path leads.

    A breadth-first search: the pages reached with each number of clicks are
    written as a partition of one table, from which the next step starts.  It
    ends when a step reaches nothing new.
    """
    spark, table = graph.sparkSession, run_path(graph.sparkSession, "clicks")
    lists = (
        graph.where(F.array_size("adjlist") > 0).select("name", F.array_distinct("adjlist").alias("targets"))
        .repartition("name").persist(StorageLevel.MEMORY_AND_DISK)
    )
    level, clicks = spark.createDataFrame([(start,)], "name string"), 0
    try:
        while True:
            level.write.parquet(f"{table}/clicks={clicks}")
            reached = spark.read.schema("name string, clicks bigint").parquet(table)
            level = reached.where(F.col("clicks") == clicks).select("name")
            if level.isEmpty():
                break
            targets = lists.join(level, "name").select(F.explode("targets").alias("name")).where("name is not null")
            level, clicks = targets.distinct().join(reached, "name", "left_anti"), clicks + 1
    finally:
        lists.unpersist()
    pages = graph.select("name").union(explode_links(graph).select("dst")).distinct()
    return pages.join(reached, "name", "left")


def link_click_depth(spark: SparkSession, tables_dir: str, start: str = INDEX_PAGE) -> DataFrame:
    """Least clicks from the spell index to every page; pages that following links never finds have none."""
    return click_depths(tables.link_graph(spark, tables_dir).select("name", "adjlist"), start)


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links to spell pages whose latest fetch failed, with that fetch's status.

    The failed pages are few beside the links, which are therefore filtered
    before they are counted.
    """
    fetches = crawl.distinct_fetches(spark, tables_dir, ["spell_id", "fetched_at", "http_status"])
    last = fetches.where(F.col("spell_id").isNotNull()).groupBy("spell_id").agg(
        F.max_by("http_status", F.struct("fetched_at", "fetch_id")).alias("last_status")
    )
    page = F.concat(F.lit(crawl.SPELL_PAGE_URL), F.col("spell_id").cast("string"))
    failed = last.where(F.col("last_status") != 200).select(page.alias("target"), "last_status")
    links = explode_links(tables.link_graph(spark, tables_dir)).select(F.col("src").alias("name"), F.col("dst").alias("target"))
    return links.join(failed, "target").groupBy("name", "target", "last_status").agg(
        F.count(F.lit(1)).alias("links")
    ).select("name", "target", "last_status", "links")


BROKEN_LINKS_SQL = """
WITH last AS (
  SELECT 'https://spelldb.example.net/spells/view?id=' || spell_id AS target,
         arg_max(http_status, (fetched_at, fetch_id)) AS last_status
  FROM spell_fetches WHERE spell_id IS NOT NULL GROUP BY spell_id)
SELECT name, target, last_status, count(*) AS links
FROM (SELECT name, unnest(adjlist) AS target FROM link_graph) JOIN last USING (target)
WHERE last_status <> 200 GROUP BY ALL
"""


def linked_groups(graph: DataFrame) -> DataFrame:
    """``name, group_name, pages, trap`` for every name and link target of ``graph``.

    Pages of a group reach each other by links.  ``group_name`` is its first name,
    and a ``trap`` has links among its pages but none that leaves it.
    """
    scratch = run_path(graph.sparkSession, "linked-groups")
    links = stored(explode_links(graph).select("src", "dst").distinct(), f"{scratch}/links")
    targets = links.groupBy(F.col("dst").alias("name")).agg(F.count(F.lit(1)).alias("in_links"))
    pages = join_shuffled(graph.select("name").distinct(), targets, "name", "full")
    rooted = join_shuffled(pages, mutual_groups(links), "name", "left").select(
        "name", F.coalesce("in_links", F.lit(0)).alias("in_links"), F.coalesce("root", "name").alias("root")
    )
    rooted = stored(rooted, f"{scratch}/rooted")
    # A link's two ends meet by their roots; only then does a group get its name.
    by_target = rooted.select(F.col("name").alias("dst"), "in_links", F.col("root").alias("dst_root"))
    rooted_links = join_shuffled(links, rooted.select(F.col("name").alias("src"), "root"), "src")
    ends = join_counted(rooted_links, by_target, "dst", "in_links", links.count())
    stays = F.col("root") == F.col("dst_root")
    leaving = ends.groupBy("root").agg(F.every(stays).alias("trap"))
    groups = rooted.groupBy("root").agg(F.min("name").alias("group_name"), F.count(F.lit(1)).alias("pages"))
    groups = stored(join_shuffled(groups, leaving, "root", "left"), f"{scratch}/groups")
    return join_counted(rooted.select("name", "root"), groups, "root", "pages", rooted.count()).select(
        "name", "group_name", "pages", F.coalesce("trap", F.lit(False)).alias("trap")
    )


def mutual_link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of pages that reach each other by links, and which of them PageRank flows into but never out of."""
    return linked_groups(tables.link_graph(spark, tables_dir))
