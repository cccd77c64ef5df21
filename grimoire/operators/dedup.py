"""Deduplication and latest-row selection that stay correct under skew.

"Latest row per key" is an aggregate (``max_by`` over an ordering struct),
not a window: the aggregate combines map-side, so a page fetched millions of
times sends one candidate per map task to the reducer instead of all of its
rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_on(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; rows sharing a key must be copies of each other."""
    return df.dropDuplicates([key])


def latest_by(df: DataFrame, key: str, order: list[str], values: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    ``order`` should end with a unique column (e.g. a fetch id) so ties are
    broken deterministically.  Returns ``key`` plus ``values`` (default: all
    other columns), with their original types.
    """
    if values is None:
        values = [c for c in df.columns if c != key]
    ordering: Column = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), ordering).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col("_row")[c].alias(c) for c in values])

