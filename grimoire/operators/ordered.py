"""Positions and neighbours in ordered groups of any size.

A window over a whole group puts it in one task.  Here the rows are range-
partitioned by group and order first, which cuts large groups into stretches
that follow each other.  Windows run inside stretches, and what has to pass from
one stretch to the next is taken from a small table of the groups that were cut:
each partition boundary cuts one group at most, so it has fewer than two rows
for every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_path
from .graph import stored


def in_stretches(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``stretch``: later stretches of a group hold its later rows.

    They are written to the checkpoint folder, so that a lost task cannot cut them anew.
    """
    cut = rows.repartitionByRange(group, *order).withColumn("stretch", F.spark_partition_id())
    return stored(cut, run_path(rows.sparkSession, "stretches"))


def along(group: str):
    """The stretches of a group in order."""
    return Window.partitionBy(group).orderBy("stretch")


def before(group: str):
    """All stretches of a group before the current one."""
    return along(group).rowsBetween(Window.unboundedPreceding, -1)


def cut_groups(rows: DataFrame, group: str, **figures: Column) -> DataFrame:
    """``figures`` of each stretch of the groups that lie in several stretches."""
    each = rows.groupBy(group, "stretch").agg(*[figure.alias(name) for name, figure in figures.items()])
    stretches = F.count(F.lit(1)).over(Window.partitionBy(group))
    return each.withColumn("stretches", stretches).where("stretches > 1").drop("stretches")


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with their positions, from 1 without gaps, among the rows of their ``group``, which is never NULL.

    ``order`` should name every row of a group apart; else ties may fall either way.
    """
    stretches = in_stretches(rows, group, order)
    earlier = cut_groups(stretches, group, size=F.count(F.lit(1))).select(
        group, "stretch", F.sum("size").over(before(group)).alias("earlier")
    )
    inside = F.row_number().over(Window.partitionBy(group, "stretch").orderBy(*order))
    return (
        stretches.join(F.broadcast(earlier), [group, "stretch"], "left")
        .withColumn(name, inside + F.coalesce("earlier", F.lit(0)))
        .select(*rows.columns, name)
    )
