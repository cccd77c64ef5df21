"""Groups of pages that reach each other by links (strongly connected components).

Each round colours the pages left: every page takes the greatest mark among its
own and those of the pages that reach it.  The pages of a colour that also lead
back to the page with that mark are a group.  Links between colours join no
group, and neither do those of pages that nothing links to or that link nowhere,
so only links among the rest of a colour remain for the next round.

Marks are ordered by how many paths cross a page, which finds the largest groups
first.  All steps start from written tables, so plans stay short and a lost
executor repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from .graph import stored
from .joins import join_counted, join_shuffled


def crossed_pages(links: DataFrame) -> DataFrame:
    """``name, in_links, mark`` for pages that have links in both directions."""
    ends = links.select(F.col("src").alias("name"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    ends = ends.union(links.select("dst", F.lit(0), F.lit(1)))
    degrees = ends.groupBy("name").agg(F.sum("out").alias("out"), F.sum("in").alias("in_links"))
    mark = F.struct((F.col("out").cast("double") * F.col("in_links")).alias("paths"), "name")
    return degrees.where("out > 0 and in_links > 0").select("name", "in_links", mark.alias("mark"))


def coloured(links: DataFrame, pages: DataFrame, folder: str) -> DataFrame:
    """``pages`` with the greatest ``mark`` that reaches each by ``links``."""
    step, state = 0, stored(pages.withColumn("changed", F.lit(True)), f"{folder}/step-0")
    while not (changed := state.where("changed")).isEmpty():
        marks = join_shuffled(links, changed.select(F.col("name").alias("src"), "mark"), "src")
        better = marks.groupBy(F.col("dst").alias("name")).agg(F.max("mark").alias("other"))
        step, state = step + 1, stored(
            join_shuffled(state, better, "name", "left").select(
                "name", "in_links", F.greatest("mark", "other").alias("mark"),
                F.coalesce(F.col("other") > F.col("mark"), F.lit(False)).alias("changed"),
            ),
            f"{folder}/step-{step + 1}",
        )
    return state.drop("changed")


def leading_back(links: DataFrame, roots: DataFrame, total: int, folder: str) -> DataFrame:
    """``name, in_links, root``: the pages from which ``links`` (src, src_in_links, dst) lead to one of ``roots``."""
    spark, level, step = links.sparkSession, roots, 0
    while True:
        level.write.parquet(f"{folder}/step={step}")
        reached = spark.read.schema("name string, in_links bigint, root string, step int").parquet(folder)
        last = reached.where(F.col("step") == step).select(F.col("name").alias("dst"), "in_links", "root")
        if last.isEmpty():
            return reached.drop("step")
        before = join_counted(links, last, "dst", "in_links", total)
        level = before.select(F.col("src").alias("name"), F.col("src_in_links").alias("in_links"), "root").distinct()
        level, step = join_shuffled(level, reached, "name", "left_anti"), step + 1


def mutual_groups(links: DataFrame) -> DataFrame:
    """``name, root`` for every page on a cycle of ``links`` (src, dst; each once), and for some single pages.

    Pages with the same ``root`` reach each other.  A page without a row is alone.
    """
    scratch, groups, turn = run_path(links.sparkSession, "mutual-groups"), None, 0
    links = stored(links.where("src != dst"), f"{scratch}/links")
    while total := links.count():
        folder = f"{scratch}/round-{turn}"
        pages = stored(crossed_pages(links), f"{folder}/pages")
        targets = pages.select(F.col("name").alias("dst"), "in_links")
        crossed = join_shuffled(links, pages.select(F.col("name").alias("src")), "src", "left_semi")
        crossed = stored(join_counted(crossed, targets, "dst", "in_links", total).select("src", "dst"), f"{folder}/crossed")
        colours = coloured(crossed, pages, f"{folder}/colours")
        sources = colours.select(F.col("name").alias("src"), F.col("in_links").alias("src_in_links"), F.col("mark").alias("src_mark"))
        both = join_counted(join_shuffled(crossed, sources, "src"), colours.withColumnRenamed("name", "dst"), "dst", "in_links", total)
        inside = stored(both.where("src_mark = mark").select("src", "src_in_links", "dst"), f"{folder}/inside")
        roots = colours.where("name = mark.name").select("name", "in_links", F.col("name").alias("root"))
        found = leading_back(inside, roots, total, f"{folder}/groups")
        groups = found.select("name", "root") if groups is None else groups.union(found.select("name", "root"))
        left = join_shuffled(inside.select("src", "dst"), found.select(F.col("name").alias("src")), "src", "left_anti")
        links, turn = stored(left, f"{folder}/links"), turn + 1
    return links.select(F.col("src").alias("name"), F.col("dst").alias("root")) if groups is None else groups
