"""Jobs over the link graph: audits, degrees and the crawler's PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import graph as pr
from ..session import run_path
from ..sources import tables
from . import crawl


def _graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.link_graph(spark, tables_dir).select("name", "adjlist")


def _elements(g: DataFrame) -> DataFrame:
    """Non-NULL list elements: ``src, dst``."""
    return pr.explode_links(g).select("src", "dst")


def _number(top: DataFrame, order) -> DataFrame:
    """Positions 1..k for an already-limited top-k result."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


# -- audits ---------------------------------------------------------------------------

AUDIT_COLUMNS = [
    "declared_rows", "declared_pages", "duplicate_names", "null_lists", "empty_lists",
    "links", "self_links", "distinct_links", "undeclared_targets", "pages_without_inlinks",
]


def _metrics(df: DataFrame, **exprs) -> DataFrame:
    """Turn a one-row aggregate into (metric, value) rows."""
    row = df.agg(*[e.cast("bigint").alias(k) for k, e in exprs.items()])
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in exprs])
        ).alias("m")
    ).select("m.metric", "m.value")


def validate_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row audit of the graph: duplicates, missing lists, self-links, dangling targets.

    Three passes over the graph: row figures in one aggregate, names grouped
    once, links grouped by (source, target) and then by target.  Declared
    names and link targets meet in one full outer join, whose two unmatched
    sides are the undeclared targets and the pages without in-links.  The
    figures are stacked as (metric, value) rows and folded into one row.
    """
    g = _graph(spark, tables_dir)
    size = F.coalesce(F.array_size("adjlist"), F.lit(0))
    rows = _metrics(
        g,
        declared_rows=F.count(F.lit(1)),
        null_lists=F.count(F.when(F.col("adjlist").isNull(), 1)),
        empty_lists=F.count(F.when(F.array_size("adjlist") == 0, 1)),
        links=F.coalesce(F.sum(size), F.lit(0)),
        self_links=F.coalesce(
            F.sum(F.coalesce(F.array_size(F.filter("adjlist", lambda x: x == F.col("name"))), F.lit(0))), F.lit(0)
        ),
    )
    names = g.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    # Distinct (source, target) pairs, then per target the number of sources.
    targets = (
        _elements(g).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("dst").alias("name")).agg(F.count(F.lit(1)).alias("sources"))
    )
    both = names.join(targets, "name", "full_outer")
    per_name = _metrics(
        both,
        declared_pages=F.count("rows"),
        duplicate_names=F.count(F.when(F.col("rows") >= 2, 1)),
        distinct_links=F.coalesce(F.sum("sources"), F.lit(0)),
        undeclared_targets=F.count(F.when(F.col("rows").isNull(), 1)),
        pages_without_inlinks=F.count(F.when(F.col("sources").isNull(), 1)),
    )
    stacked = rows.unionByName(per_name)
    return stacked.agg(
        *[F.coalesce(F.max(F.when(F.col("metric") == k, F.col("value"))), F.lit(0)).cast("bigint").alias(k)
          for k in AUDIT_COLUMNS]
    )


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared page and link target with its out-degree and in-degree."""
    g = _graph(spark, tables_dir)
    out = g.groupBy("name").agg(
        F.sum(F.coalesce(F.array_size("adjlist"), F.lit(0))).cast("bigint").alias("out_links")
    ).withColumn("declared", F.lit(True))
    inl = _elements(g).groupBy(F.col("dst").alias("name")).agg(F.count(F.lit(1)).alias("in_links"))
    both = out.join(inl, "name", "full_outer")
    return both.select(
        "name",
        F.coalesce(F.col("declared"), F.lit(False)).alias("declared"),
        F.coalesce(F.col("out_links"), F.lit(0)).cast("bigint").alias("out_links"),
        F.coalesce(F.col("in_links"), F.lit(0)).cast("bigint").alias("in_links"),
    )


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared pages whose every list is NULL or empty."""
    g = _graph(spark, tables_dir)
    return (
        g.groupBy("name")
        .agg(F.max(F.coalesce(F.array_size("adjlist"), F.lit(0))).alias("longest"))
        .where(F.col("longest") == 0)
        .select("name")
    )


def pages_without_inlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared pages that no list links to (a self-link counts as a link)."""
    g = _graph(spark, tables_dir)
    targets = _elements(g).select(F.col("dst").alias("name")).distinct()
    return g.select("name").distinct().join(targets, "name", "left_anti")


def undeclared_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets that are not declared, with in-links and distinct linking pages."""
    g = _graph(spark, tables_dir)
    e = _elements(g)
    per_source = e.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    per_target = per_source.groupBy(F.col("dst").alias("name")).agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("sources")
    )
    return per_target.join(g.select("name").distinct(), "name", "left_anti")


def in_link_counts(g: DataFrame) -> DataFrame:
    return _elements(g).groupBy(F.col("dst").alias("name")).agg(F.count(F.lit(1)).alias("in_links"))


def top_linked_targets(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most linked targets, declared or not."""
    g = _graph(spark, tables_dir)
    order = [F.col("in_links").desc(), F.col("name").asc()]
    top = in_link_counts(g).orderBy(*order).limit(n)
    declared = g.select("name").distinct().withColumn("declared", F.lit(True))
    top = top.join(declared, "name", "left").withColumn(
        "declared", F.coalesce(F.col("declared"), F.lit(False))
    )
    return _number(top, order).select("position", "name", "in_links", "declared")


# -- PageRank --------------------------------------------------------------------------

def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every page and link target after the crawler's 20 steps (d = 0.85)."""
    return pr.pagerank(_graph(spark, tables_dir))


def pagerank_with_parameters(
    spark: SparkSession, tables_dir: str, steps: int = pr.STEPS, damping: float = pr.DAMPING
) -> DataFrame:
    return pr.pagerank(_graph(spark, tables_dir), steps=steps, damping=damping)


def pagerank_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's rank after each of the 20 steps, numbered from 1."""
    return pr.pagerank_trace(_graph(spark, tables_dir))


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step until ranks stop moving (relative 1e-9) or 1000 steps."""
    return pr.pagerank_until_converged(_graph(spark, tables_dir))


def top_ranked_pages(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    order = [F.col("rank").desc(), F.col("name").asc()]
    top = pagerank(spark, tables_dir).orderBy(*order).limit(n)
    return _number(top, order).select("position", "name", "rank")


def top_ranked_spells(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Current wizard records ordered by the rank of their page; the top ``n``."""
    ranks = pagerank(spark, tables_dir)
    records = crawl.latest_records(spark, tables_dir, ["name", "is_wizard", "level"]).where(F.col("is_wizard")).select(
        "spell_id", "name", "level",
        F.concat(F.lit(crawl.SPELL_PAGE_URL), F.col("spell_id").cast("string")).alias("page"),
    )
    joined = records.join(ranks.select(F.col("name").alias("page"), "rank"), "page")
    order = [F.col("rank").desc(), F.col("spell_id").asc()]
    top = joined.orderBy(*order).limit(n)
    return _number(top, order).select("position", "spell_id", "name", "level", "rank")


def pagerank_crawled_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank over the graph of links found in crawled spell descriptions."""
    # Written first, so that pages are parsed once however often ranking reads the links.
    links = pr.stored(crawl.page_link_graph(spark, tables_dir), f"{run_path(spark, 'crawled-links')}/graph")
    return pr.pagerank(links)


# -- reference SQL (DuckDB) stating what the jobs above return ------------------------

_ELEMENTS = """
WITH g AS (SELECT name, adjlist FROM link_graph),
el AS (SELECT name AS src, unnest(adjlist) AS dst FROM g),
e AS (SELECT src, dst FROM el WHERE dst IS NOT NULL)
"""

NODE_DEGREES_SQL = _ELEMENTS + """
, o AS (SELECT name, sum(coalesce(len(adjlist), 0)) AS out_links FROM g GROUP BY name)
, i AS (SELECT dst AS name, count(*) AS in_links FROM e GROUP BY dst)
SELECT coalesce(o.name, i.name) AS name, o.name IS NOT NULL AS declared,
       CAST(coalesce(o.out_links, 0) AS BIGINT) AS out_links, CAST(coalesce(i.in_links, 0) AS BIGINT) AS in_links
FROM o FULL OUTER JOIN i ON o.name = i.name
"""

DANGLING_PAGES_SQL = """
SELECT name FROM link_graph GROUP BY name HAVING max(coalesce(len(adjlist), 0)) = 0
"""

PAGES_WITHOUT_INLINKS_SQL = _ELEMENTS + """
SELECT DISTINCT name FROM g WHERE name NOT IN (SELECT dst FROM e)
"""

UNDECLARED_TARGETS_SQL = _ELEMENTS + """
SELECT dst AS name, count(*) AS in_links, count(DISTINCT src) AS sources
FROM e WHERE dst NOT IN (SELECT name FROM g) GROUP BY dst
"""

TOP_LINKED_TARGETS_SQL = _ELEMENTS + """
, c AS (SELECT dst AS name, count(*) AS in_links FROM e GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_links DESC, name) AS INTEGER) AS position, name, in_links,
       name IN (SELECT name FROM g) AS declared
FROM c ORDER BY in_links DESC, name LIMIT 20
"""

VALIDATE_LINK_GRAPH_SQL = _ELEMENTS + """
SELECT
  (SELECT count(*) FROM g) AS declared_rows,
  (SELECT count(DISTINCT name) FROM g) AS declared_pages,
  (SELECT count(*) FROM (SELECT name FROM g GROUP BY name HAVING count(*) >= 2)) AS duplicate_names,
  (SELECT count(*) FROM g WHERE adjlist IS NULL) AS null_lists,
  (SELECT count(*) FROM g WHERE len(adjlist) = 0) AS empty_lists,
  (SELECT CAST(coalesce(sum(len(adjlist)), 0) AS BIGINT) FROM g) AS links,
  (SELECT count(*) FROM e WHERE src = dst) AS self_links,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_links,
  (SELECT count(DISTINCT dst) FROM e WHERE dst NOT IN (SELECT name FROM g)) AS undeclared_targets,
  (SELECT count(DISTINCT name) FROM g WHERE name NOT IN (SELECT dst FROM e)) AS pages_without_inlinks
"""

# The crawler's PageRank as one recursive query: step k+1 sums, per page, a
# zero for every page ranked at step k and rank/length for every link.
_PAGERANK_STEPS = """
WITH RECURSIVE
lists AS (SELECT name AS src, coalesce(adjlist, []) AS adj FROM link_graph),
exploded AS (SELECT src, len(adj) AS deg, unnest(adj) AS dst FROM lists),
e AS (SELECT src, deg, dst FROM exploded WHERE dst IS NOT NULL),
r(it, name, rank) AS (
  SELECT 0, name, CAST(1.0 AS DOUBLE) FROM (SELECT DISTINCT name FROM link_graph)
  UNION ALL
  SELECT max(it) + 1, name, CAST(0.15 AS DOUBLE) + CAST(0.85 AS DOUBLE) * sum(c)
  FROM (
    SELECT r.it, r.name, CAST(0.0 AS DOUBLE) AS c FROM r WHERE r.it < 20
    UNION ALL
    SELECT r.it, e.dst, r.rank / e.deg FROM r JOIN e ON r.name = e.src WHERE r.it < 20
  ) GROUP BY name
)
"""

PAGERANK_SQL = _PAGERANK_STEPS + "SELECT name, rank FROM r WHERE it = 20"

PAGERANK_WITH_PARAMETERS_SQL = PAGERANK_SQL

PAGERANK_TRACE_SQL = _PAGERANK_STEPS + "SELECT CAST(it AS INTEGER) AS iteration, name, rank FROM r WHERE it >= 1"

TOP_RANKED_PAGES_SQL = _PAGERANK_STEPS + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, name) AS INTEGER) AS position, name, rank
FROM r WHERE it = 20 ORDER BY rank DESC, name LIMIT 100
"""


def near_miss_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets that miss a declared page only by letter case or a trailing '/'.

    Such links pass their share to an undeclared name, so the page they
    meant never receives it.  One row per undeclared target whose
    normalised form (lower case, trailing slashes removed) equals the
    normalised form of a declared name: target, page (the declared name),
    in_links = links to the target.
    """
    g = _graph(spark, tables_dir)

    def norm(c):
        return F.regexp_replace(F.lower(c), "/+$", "")

    declared = g.select("name").distinct()
    targets = in_link_counts(g).join(declared, "name", "left_anti")
    keyed_pages = declared.select(F.col("name").alias("page"), norm(F.col("name")).alias("key"))
    keyed_targets = targets.select(F.col("name").alias("target"), "in_links", norm(F.col("name")).alias("key"))
    return keyed_targets.join(keyed_pages, "key").select("target", "page", "in_links")


NEAR_MISS_LINKS_SQL = _ELEMENTS + """
, d AS (SELECT DISTINCT name FROM g)
, t AS (SELECT dst AS target, count(*) AS in_links FROM e WHERE dst NOT IN (SELECT name FROM d) GROUP BY dst)
SELECT t.target, d.name AS page, t.in_links FROM t
JOIN d ON regexp_replace(lower(t.target), '/+$', '') = regexp_replace(lower(d.name), '/+$', '')
"""


def explode_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of the graph as a row: source, position in its list, target and list length."""
    return pr.explode_links(_graph(spark, tables_dir))


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One PageRank step from the starting ranks: every page and target with its rank after step 1."""
    return pr.pagerank(_graph(spark, tables_dir), steps=1)
