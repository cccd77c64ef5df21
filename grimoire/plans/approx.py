"""Approximate statistics with stated error bounds, each in one aggregate.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary that
returns values present in the input, rank error 1/accuracy); distinct counts
use ``approx_count_distinct`` (HyperLogLog++).  Both merge map-side, so a
single task never sees more than a fixed-size summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables
from . import crawl, links

# HyperLogLog++ relative standard deviation: 1%, five times inside a 5% bound.
DISTINCT_RSD = 0.01


def _quantile_rows(df: DataFrame, column: str, probs: list[float], accuracy: int, out: str, cast: str) -> DataFrame:
    q = df.agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", "v")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("v").cast(cast).alias(out),
    )


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 of the final PageRank values (rank error <= 1e-4)."""
    ranks = links.pagerank(spark, tables_dir)
    return _quantile_rows(ranks, "rank", [0.5, 0.9, 0.99], 10_000, "rank", "double")


def approx_description_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of description length in code points over all exported rows."""
    r = tables.spell_records(spark, tables_dir).select(
        F.char_length(F.coalesce(F.col("description"), F.lit(""))).cast("bigint").alias("length")
    )
    return _quantile_rows(r, "length", [0.1, 0.5, 0.9, 0.99], 10_000, "length", "bigint")


def approx_delivery_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late fetch results land: quantiles 0.5, 0.99, 0.999 of the delay in seconds."""
    f = crawl.distinct_fetches(spark, tables_dir, ["fetched_at", "received_at"])
    delay = (F.unix_micros("received_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)
    return _quantile_rows(
        f.select(delay.alias("delay_seconds")), "delay_seconds", [0.5, 0.99, 0.999], 100_000, "delay_seconds", "double"
    )


def approx_distinct_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = links._elements(links._graph(spark, tables_dir))
    return e.agg(F.approx_count_distinct("dst", DISTINCT_RSD).cast("double").alias("distinct_targets"))


def approx_distinct_spell_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = tables.spell_records(spark, tables_dir).where(F.col("name").isNotNull())
    return r.groupBy("is_wizard").agg(
        F.approx_count_distinct("name", DISTINCT_RSD).cast("double").alias("distinct_names")
    )


# A target is reported when its share of links reaches the midpoint of the
# must-report (1%) and must-not-report (0.5%) levels.
HEAVY_SHARE = 0.0075
# A frequent-items sketch that tracks m targets is off by at most 3.5 / m of all links.
TRACKED_TARGETS = 10_000


def approx_top_linked_targets(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Targets holding at least ``share`` of all links, with their estimated in-link counts.

    Each task counts its links in a sketch of fixed size, so one scan is enough and
    the shuffle carries a sketch per task, however many targets there are.
    """
    links_to = links._elements(links._graph(spark, tables_dir)).select("dst")
    most = F.expr(f"approx_top_k(dst, {int(1 / share) + 1}, {TRACKED_TARGETS})")
    found = links_to.agg(F.count("dst").alias("n"), most.alias("top")).select("n", F.explode("top").alias("target"))
    return found.where(F.col("target.count") >= F.col("n") * share).select(
        F.col("target.item").alias("name"), F.col("target.count").cast("double").alias("est_in_links")
    )
