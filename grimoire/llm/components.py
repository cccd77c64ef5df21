"""Connected components of a link table, by alternating stars.

Each step points nodes at the smallest neighbour they know, and is written to
the shared checkpoint folder, so no step needs more than one pass over the
links that remain and nothing is gathered outside Spark's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Adds the least of a node `a` and its neighbours `b`; minima are combined before the shuffle."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b); root is the smallest node of its component."""
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = pairs.union(pairs.select("b", "a"))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        pairs = small.select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("link")
        ).select("link.*").where("a <> b").distinct()
        pairs = stored(pairs, "components")
