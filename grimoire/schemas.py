"""Explicit schemas of the crawl tables and of the records derived from them.

Every reader in the library passes one of these to ``spark.read.schema``, so
no job depends on schema inference and a drifting input fails loudly.
"""

from pyspark.sql import types as T

SPELL_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("spell_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("worker", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

SPELL_RECORDS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_wizard", T.BooleanType()),
        T.StructField("level", T.LongType()),
        T.StructField("resistance", T.BooleanType()),
        T.StructField("components", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
    ]
)

SPELL_BLOCKS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("level_text", T.StringType()),
        T.StructField("components_text", T.StringType()),
        T.StructField("details_text", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

LINK_GRAPH = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("page_rank", T.DoubleType()),
        T.StructField("adjlist", T.ArrayType(T.StringType())),
    ]
)

CRAWL_RANGES = T.StructType(
    [
        T.StructField("range_id", T.LongType()),
        T.StructField("url_template", T.StringType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("requested_by", T.StringType()),
    ]
)

TABLES = {
    "spell_fetches": SPELL_FETCHES,
    "spell_records": SPELL_RECORDS,
    "spell_blocks": SPELL_BLOCKS,
    "link_graph": LINK_GRAPH,
    "crawl_ranges": CRAWL_RANGES,
}

# The six typed fields of a spell record, in the crawler's order.
RECORD_FIELDS = ["name", "is_wizard", "level", "resistance", "components", "description"]

# A record extracted from one fetch.
FETCH_RECORD = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("spell_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_wizard", T.BooleanType()),
        T.StructField("level", T.LongType()),
        T.StructField("resistance", T.BooleanType()),
        T.StructField("components", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
    ]
)

# The current record of a page, taken from its latest good fetch.
LATEST_RECORD = T.StructType(
    [
        T.StructField("spell_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + FETCH_RECORD.fields[2:]
)
