"""Fixity audit of two copies of an archive by Merkle trees.

Records are hashed, and ranges of `FANOUT` offsets are hashed together level by
level up to one root.  Where many records share an offset, ranges of their own
hashes are further levels below it.  Two copies with equal roots are equal.
Otherwise only the branches below differing nodes are compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stored

#: Nodes below one, and the hexadecimal digits that tell so many apart.
FANOUT = 256
DIGITS = 2


def hashed(records: DataFrame, offset: str, columns: list[str]) -> DataFrame:
    """(node, part, digest): offset, hash and number of equal records.  The hash covers `columns`, nulls as such."""
    record = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    rows = records.select(F.col(offset).cast("long").alias("node"), record.alias("part"))
    return stored(rows.groupBy("node", "part").agg(F.count("*").cast("string").alias("digest")), "fixity")


def above(level: int, parts: int) -> tuple[Column, Column]:
    """The node over one of `level`: first ever shorter beginnings of the record hashes, then ranges of FANOUT offsets.

    Negative and null offsets have roots of their own.
    """
    if level <= parts:
        return F.col("node"), F.substring("part", 1, DIGITS * (parts - level))
    return F.shiftright("node", FANOUT.bit_length() - 1), F.col("part")


def tree(records: DataFrame, parts: int, levels: int) -> list[DataFrame]:
    """The nodes (node, part, digest) of each level: the hashed records, `parts` levels below the offsets, these, and `levels` above."""
    nodes = [records]
    for level in range(parts + 1 + levels):
        node, part = above(level, parts)
        children = F.sort_array(F.collect_list(F.struct("node", "part", "digest")))
        over = nodes[-1].groupBy(node.alias("over"), part.alias("over_part")).agg(F.sha2(F.to_json(children), 256).alias("digest"))
        nodes.append(stored(over.select(F.col("over").alias("node"), F.col("over_part").alias("part"), "digest"), "fixity"))
    return nodes


def differences(ours: list[DataFrame], theirs: list[DataFrame], parts: int) -> DataFrame:
    """The records in which two trees differ, as `audit` returns them."""
    found = None
    for level in range(len(ours) - 1, -1, -1):
        sides = []
        for nodes, name in ((ours[level], "ours"), (theirs[level], "theirs")):
            side = nodes.select("node", "part", F.col("digest").alias(name), *(k.alias(n) for k, n in zip(above(level, parts), ("over", "over_part"), strict=True)))
            if found is None:
                side = side.withColumn("state", F.lit(None).cast("string"))
            else:
                differing = found.select(F.col("node").alias("differing"), F.col("part").alias("differing_part"), "state")
                side = side.join(differing, F.col("over").eqNullSafe(F.col("differing")) & (F.col("over_part") == F.col("differing_part")))
            sides.append(side.select("node", "part", "state", name))
        a, b = sides[0].alias("a"), sides[1].alias("b")
        both = a.join(b, F.col("a.node").eqNullSafe(F.col("b.node")) & (F.col("a.part") == F.col("b.part")), "full").select(
            *(F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("node", "part", "state")), "ours", "theirs"
        )
        if level == parts + 1:
            state = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
            both = both.withColumn("state", state)
        found = stored(both.where(~F.col("ours").eqNullSafe(F.col("theirs"))), "fixity")
        if level and found.isEmpty():
            break
    copies = (F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name) for name in ("ours", "theirs"))
    return found.select(F.col("node").alias("offset"), "state", F.col("part").alias("digest"), *copies)


def audit(archive: DataFrame, copy: DataFrame, offset: str, columns: list[str]) -> DataFrame:
    """(offset, state, digest, ours, theirs): the records in which `copy` differs from `archive`; no rows if it does not.

    `offset` is an integer that orders the records; several can share one.  A row
    has a record's hash over `columns` and how often each side has it there.  The
    offset is 'missing' or 'extra' in the copy, or 'changed' if both have it.
    """
    sides = [hashed(side, offset, columns) for side in (archive, copy)]
    widest = most = 0
    for side in sides:
        last, records = side.groupBy("node").count().agg(F.max(F.abs(F.col("node").cast("decimal(20,0)"))), F.max("count")).first()
        widest, most = max(widest, int(last or 0)), max(most, records or 0)
    bits = FANOUT.bit_length() - 1
    parts, levels = max(0, -(-most.bit_length() // bits) - 1), max(1, -(-widest.bit_length() // bits))
    return differences(*[tree(side, parts, levels) for side in sides], parts)
