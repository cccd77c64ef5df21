"""Jobs over the text export: typing raw detail texts into spell records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import fields
from ..session import output_path
from ..sources import tables
from ..sources.versioned import commit_version

# A class entry ends with a space and its level digits ("cleric 2").
CLASS_ENTRY = "(?s)^(.*) ([0-9]+)$"


def class_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = tables.spell_blocks(spark, tables_dir)
    return b.select("page_id", fields.class_flag("level_text").alias("is_wizard"))


def class_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = tables.spell_blocks(spark, tables_dir)
    return b.select("page_id", fields.class_level("level_text").alias("level"))


def resistance_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = tables.spell_blocks(spark, tables_dir)
    return b.select("page_id", fields.resistance_flag("details_text").alias("resistance"))


def component_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = tables.spell_blocks(spark, tables_dir)
    return b.select("page_id", fields.component_tokens("components_text").alias("components"))


def typed_blocks(blocks: DataFrame) -> DataFrame:
    """All four field rules at once: the text export as typed spell records."""
    return blocks.select(
        "page_id",
        "name",
        fields.class_flag("level_text").alias("is_wizard"),
        fields.class_level("level_text").alias("level"),
        fields.resistance_flag("details_text").alias("resistance"),
        fields.component_tokens("components_text").alias("components"),
        "description",
    )


def parse_spell_blocks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of the text export, written as a table keyed (and sorted) by page_id."""
    out_dir = out_dir or output_path(spark, "parse_spell_blocks", scope=tables_dir)
    typed = typed_blocks(tables.spell_blocks(spark, tables_dir))
    folder = commit_version(spark, typed.repartitionByRange("page_id").sortWithinPartitions("page_id"), out_dir)
    return spark.read.schema(typed.schema).parquet(folder)


def class_level_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated class entry of each level text: class and level."""
    b = tables.spell_blocks(spark, tables_dir).where(F.col("level_text").isNotNull())
    pieces = F.filter(
        F.transform(F.split("level_text", ",", -1), lambda p: F.regexp_replace(p, "^\\s+|\\s+$", "")),
        lambda p: p != "",
    )
    entries = b.select("page_id", F.posexplode(pieces).alias("pos", "piece"))
    has_level = F.col("piece").rlike(CLASS_ENTRY)
    return entries.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.when(has_level, F.regexp_extract("piece", CLASS_ENTRY, 1)).otherwise(F.col("piece")).alias("class"),
        F.when(has_level, F.regexp_extract("piece", CLASS_ENTRY, 2).try_cast("bigint")).alias("level"),
    )


def spells_per_class_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages per (class, level) pair, NULL level being its own group."""
    pairs = class_level_pairs(spark, tables_dir).select("class", "level", "page_id").distinct()
    return pairs.groupBy("class", "level").agg(F.count(F.lit(1)).alias("spells"))


# -- reference SQL (DuckDB) stating what the jobs above return ------------------------

CLASS_FLAG_SQL = """
SELECT page_id, coalesce(contains(level_text, 'sorcerer/wizard'), false) AS is_wizard
FROM spell_blocks
"""

CLASS_LEVEL_SQL = """
SELECT page_id,
       coalesce(TRY_CAST(nullif(regexp_extract(level_text, 'sorcerer/wizard ([0-9])', 1), '') AS BIGINT),
                list_min(list_transform(regexp_extract_all(level_text, '[0-9]+'),
                                        lambda x: TRY_CAST(x AS BIGINT)))) AS level
FROM spell_blocks
"""

RESISTANCE_FLAG_SQL = """
SELECT page_id, coalesce(contains(details_text, 'Spell Resistance yes'), false) AS resistance
FROM spell_blocks
"""

COMPONENT_TOKENS_SQL = """
SELECT page_id,
       list_filter(list_transform(string_split(components_text, ','),
                                  lambda p: regexp_extract(p, '[A-Z]+(/[A-Z]+)?', 0)),
                   lambda p: p <> '') AS components
FROM spell_blocks
"""

PARSE_SPELL_BLOCKS_SQL = """
SELECT page_id, name,
       coalesce(contains(level_text, 'sorcerer/wizard'), false) AS is_wizard,
       coalesce(TRY_CAST(nullif(regexp_extract(level_text, 'sorcerer/wizard ([0-9])', 1), '') AS BIGINT),
                list_min(list_transform(regexp_extract_all(level_text, '[0-9]+'),
                                        lambda x: TRY_CAST(x AS BIGINT)))) AS level,
       coalesce(contains(details_text, 'Spell Resistance yes'), false) AS resistance,
       list_filter(list_transform(string_split(components_text, ','),
                                  lambda p: regexp_extract(p, '[A-Z]+(/[A-Z]+)?', 0)),
                   lambda p: p <> '') AS components,
       description
FROM spell_blocks
"""

CLASS_LEVEL_PAIRS_SQL = """
WITH pieces AS (
  SELECT page_id,
         list_filter(list_transform(string_split(level_text, ','),
                                    lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')),
                     lambda p: p <> '') AS parts
  FROM spell_blocks WHERE level_text IS NOT NULL
), entries AS (
  SELECT page_id, unnest(parts) AS piece, unnest(generate_series(1, len(parts))) AS position
  FROM pieces
)
SELECT page_id, CAST(position AS INTEGER) AS position,
       CASE WHEN regexp_matches(piece, '^(?s)(.*) ([0-9]+)$')
            THEN regexp_extract(piece, '^(?s)(.*) ([0-9]+)$', 1) ELSE piece END AS class,
       CASE WHEN regexp_matches(piece, '^(?s)(.*) ([0-9]+)$')
            THEN TRY_CAST(regexp_extract(piece, '^(?s)(.*) ([0-9]+)$', 2) AS BIGINT) END AS level
FROM entries
"""

SPELLS_PER_CLASS_LEVEL_SQL = """
WITH pieces AS (
  SELECT page_id,
         list_filter(list_transform(string_split(level_text, ','),
                                    lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')),
                     lambda p: p <> '') AS parts
  FROM spell_blocks WHERE level_text IS NOT NULL
), entries AS (
  SELECT page_id, unnest(parts) AS piece FROM pieces
), pairs AS (
  SELECT page_id,
         CASE WHEN regexp_matches(piece, '^(?s)(.*) ([0-9]+)$')
              THEN regexp_extract(piece, '^(?s)(.*) ([0-9]+)$', 1) ELSE piece END AS class,
         CASE WHEN regexp_matches(piece, '^(?s)(.*) ([0-9]+)$')
              THEN TRY_CAST(regexp_extract(piece, '^(?s)(.*) ([0-9]+)$', 2) AS BIGINT) END AS level
  FROM entries
)
SELECT class, level, count(DISTINCT page_id) AS spells FROM pairs GROUP BY class, level
"""


def finder_by_class(
    spark: SparkSession,
    tables_dir: str,
    class_name: str = "cleric",
    max_level: int = 2,
    component: str = "V",
    mode: str = "exact",
) -> DataFrame:
    """The finder for any class at that class's own level.

    The wizard finder reads one level per spell; here each spell's level
    text is split into its class entries, and a spell is kept when it lists
    ``class_name`` (exact, case-sensitive) at ``max_level`` or lower and its
    component list is the single ``component`` (``exact``) or contains it
    (``contains``).  One row per kept page: page_id, name, level.
    """
    from ..operators import finder

    pairs = class_level_pairs(spark, tables_dir).where(
        (F.col("class") == F.lit(class_name)) & (F.col("level") <= F.lit(max_level))
    )
    levels = pairs.groupBy("page_id").agg(F.min("level").alias("level"))
    typed = typed_blocks(tables.spell_blocks(spark, tables_dir)).drop("level")
    kept = finder.find(
        typed.join(levels, "page_id"), wizard_only=False, max_level=max_level, component=component, mode=mode
    )
    return kept.select("page_id", "name", "level")


FINDER_BY_CLASS_SQL = """
WITH pieces AS (
  SELECT page_id,
         list_filter(list_transform(string_split(level_text, ','),
                                    lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')),
                     lambda p: p <> '') AS parts
  FROM spell_blocks WHERE level_text IS NOT NULL
), entries AS (
  SELECT page_id, unnest(parts) AS piece FROM pieces
), levels AS (
  SELECT page_id, min(TRY_CAST(regexp_extract(piece, '^(?s)(.*) ([0-9]+)$', 2) AS BIGINT)) AS level
  FROM entries
  WHERE regexp_matches(piece, '^(?s)(.*) ([0-9]+)$')
    AND regexp_extract(piece, '^(?s)(.*) ([0-9]+)$', 1) = 'cleric'
    AND TRY_CAST(regexp_extract(piece, '^(?s)(.*) ([0-9]+)$', 2) AS BIGINT) <= 2
  GROUP BY page_id
), comps AS (
  SELECT page_id, name,
         list_filter(list_transform(string_split(components_text, ','),
                                    lambda p: regexp_extract(p, '[A-Z]+(/[A-Z]+)?', 0)),
                     lambda p: p <> '') AS components
  FROM spell_blocks
)
SELECT c.page_id, c.name, l.level FROM comps c JOIN levels l USING (page_id)
WHERE len(c.components) = 1 AND c.components[1] = 'V'
"""
