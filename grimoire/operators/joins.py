"""Joins of large tables: none passes through the driver, and a few keys may hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in so many rows; there are fewer frequent keys than that.
SHARE = 1000


def join_shuffled(rows: DataFrame, others: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join by shuffling both sides, however small the files of ``others`` are.

    Spark broadcasts a table whose files are small.  Page addresses compress so well
    that such a table can be many times larger in the driver, which every broadcast
    passes through.
    """
    return rows.join(others.hint("merge"), key, how)


def join_counted(rows: DataFrame, values: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has one row per ``key``.

    ``values`` says in ``count`` how many of the ``total`` rows have its key.  The
    frequent keys are broadcast, being fewer than ``SHARE``, so that no task has to
    gather all rows of one; the others are joined by shuffling.
    """
    frequent = F.broadcast(values.where(F.col(count) * SHARE > total))
    rare = values.where(F.col(count) * SHARE <= total)
    others = rows.join(frequent.select(key), key, "left_anti")
    return rows.join(frequent, key).unionByName(join_shuffled(others, rare, key))
