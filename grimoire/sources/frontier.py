"""Expanding requested id ranges into the URLs a crawler must fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholder for the page id inside a URL template.
ID_PLACEHOLDER = "{id}"
# Ids generated per task step; bounds the array any one row materialises.
CHUNK = 100_000


def url_frontier(ranges: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per range and id in ``first_id..last_id``: ``range_id, spell_id, url``.

    Ranges with a NULL end or a start after the end give nothing; overlapping
    ranges each keep their rows.  A range is first cut into chunks of at most
    ``chunk`` ids which are spread over tasks, so one huge range neither
    builds one giant array nor lands in a single task.
    """
    valid = ranges.where(F.col("last_id").isNotNull() & (F.col("first_id") <= F.col("last_id")))
    starts = valid.select(
        "range_id",
        "url_template",
        "last_id",
        F.explode(F.sequence(F.col("first_id"), F.col("last_id"), F.lit(chunk).cast("bigint"))).alias("start"),
    )
    spread = starts.repartition("range_id", "start")
    ids = spread.select(
        "range_id",
        "url_template",
        F.explode(
            F.sequence(F.col("start"), F.col("start") + F.least(F.lit(chunk - 1), F.col("last_id") - F.col("start")))
        ).alias("spell_id"),
    )
    return ids.select(
        "range_id",
        "spell_id",
        F.replace(F.col("url_template"), F.lit(ID_PLACEHOLDER), F.col("spell_id").cast("string")).alias("url"),
    )
