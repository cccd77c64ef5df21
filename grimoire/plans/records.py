"""Jobs over the exported record table: finders, exports, checks and statistics.

The finders read the records the way the crawler hands them over -- a folder
of JSON array files read with an explicit schema.  Without such a folder,
``find_spells_*`` first write the table as one.  Statistics are taken
over the *current* records, one per page (``dedup_spell_records``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import fields
from ..operators import finder
from ..operators.dedup import latest_by
from ..session import output_path
from ..sources import tables
from ..sources.jsonfiles import read_json_arrays, write_json_arrays
from ..sources.text import show_lines, write_lines
from ..sources.versioned import commit_version, mark_committed, new_version
from . import crawl

RECORD_COLUMNS = [f.name for f in schemas.SPELL_RECORDS.fields]
# Record rules: a component code is capitals, optionally "/" and capitals.
VALID_COMPONENT = "^[A-Z]+(/[A-Z]+)?\\z"
MIN_LEVEL, MAX_LEVEL = 0, 9
# Empty or only Unicode white space.
BLANK = "(?U)^\\s*$"


# -- publishing and reading ---------------------------------------------------

def export_records(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Publish every record as a new committed version of ``out_dir``; return its folder."""
    version = new_version(out_dir)
    write_json_arrays(tables.spell_records(spark, tables_dir), version, ["page_id"])
    mark_committed(spark, version)
    return version


def export_records_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every record as JSON array files ordered by page_id, and read them back."""
    out_dir = out_dir or output_path(spark, "export_records_json", scope=tables_dir)
    return read_json_arrays(spark, export_records(spark, tables_dir, out_dir), schemas.SPELL_RECORDS)


def crawler_records(spark: SparkSession, tables_dir: str, job: str, records_dir: str | None) -> DataFrame:
    """The crawler's JSON array files in ``records_dir``; without it, the record table written as such files."""
    if records_dir is None:
        records_dir = new_version(output_path(spark, job, "records", scope=tables_dir))
        write_json_arrays(tables.spell_records(spark, tables_dir), records_dir)
        mark_committed(spark, records_dir)
    return read_json_arrays(spark, records_dir, schemas.SPELL_RECORDS)


# -- the finders ----------------------------------------------------------------

def find_spells_exact(
    spark: SparkSession, tables_dir: str, records_dir: str | None = None, show: bool = False
) -> DataFrame:
    """Wizard spells of level <= 4 whose only component is exactly V, as listing lines.

    The lines are committed as a new version of ``<output>/find_spells_exact/lines``.
    """
    records = crawler_records(spark, tables_dir, "find_spells_exact", records_dir)
    found = finder.find(records, mode="exact").select(
        "page_id", "name", finder.listing_line().alias("line")
    )
    version = new_version(output_path(spark, "find_spells_exact", "lines", scope=tables_dir))
    write_lines(found, "line", version)
    mark_committed(spark, version)
    if show:
        show_lines(found, "line")
    return found


def find_spells_contains(
    spark: SparkSession, tables_dir: str, records_dir: str | None = None, show: bool = False
) -> DataFrame:
    """Wizard spells of level <= 4 with one component containing V.

    Reports the match count and every name untruncated in a new version of
    ``<output>/find_spells_contains/report``.
    """
    records = crawler_records(spark, tables_dir, "find_spells_contains", records_dir)
    found = finder.find(records, mode="contains").select("page_id", "name")
    report_matches(spark, found, output_path(spark, "find_spells_contains", "report", scope=tables_dir), show=show)
    return found


def report_matches(spark: SparkSession, found: DataFrame, path: str, show: bool = False) -> int:
    """Commit a new version of ``path`` with the match count (``count``) and
    every name, untruncated (``names``).

    The names are written as they are found (no sort, no gathering); only
    the count comes back to the driver, and is returned.
    """
    version = new_version(path)
    seen = Observation()
    names = found.select(F.coalesce(F.col("name"), F.lit("null")).alias("line"))
    # Counted as they are written: a name with a line break is two lines of one match.
    names.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("error").text(f"{version}/names")
    count = seen.get["n"]
    spark.createDataFrame([(f"matches: {count}",)], "line string").coalesce(1).write.mode(
        "error"
    ).text(f"{version}/count")
    mark_committed(spark, version)
    if show:
        print(f"matches: {count}")
        show_lines(names, "line")
    return count


def find_spells_parametrized(
    spark: SparkSession,
    tables_dir: str,
    wizard_only: bool = True,
    max_level: int = 4,
    component: str = "V",
    mode: str = "exact",
) -> DataFrame:
    """The finder with a chosen class flag, maximum level, component and match mode."""
    records = tables.spell_records(spark, tables_dir)
    return finder.find(records, wizard_only, max_level, component, mode).select("page_id", "name")


def finder_mode_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the substring finder keeps and the exact finder drops."""
    records = tables.spell_records(spark, tables_dir)
    kept = finder.find(records, mode="contains").where(
        ~finder.finder_condition(mode="exact")
    )
    return kept.select("page_id", "name", F.get(F.col("components"), 0).alias("component"))


def finder_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by each finder mode, counted in one pass over the records."""
    records = tables.spell_records(spark, tables_dir)
    counts = records.agg(
        F.count(F.when(finder.finder_condition(mode="exact"), 1)).alias("exact"),
        F.count(F.when(finder.finder_condition(mode="contains"), 1)).alias("contains"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("exact").alias("mode"), F.col("exact").alias("matches")),
                F.struct(F.lit("contains").alias("mode"), F.col("contains").alias("matches")),
            )
        ).alias("m")
    ).select("m.mode", "m.matches")


def record_summary_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawler's fixed-width log line for every record."""
    r = tables.spell_records(spark, tables_dir)
    return r.select(
        "page_id",
        fields.summary_line("name", "is_wizard", "level", "resistance", "components").alias("line"),
    )


# -- current records -------------------------------------------------------------

def latest_per_page(records: DataFrame, columns: list[str]) -> DataFrame:
    """``page_id`` and ``columns`` of each page's row with the latest crawled_at.

    Ties are broken by the short fields, so that no job reads descriptions for it.
    """
    order = ["crawled_at", "name", "level", "is_wizard", "resistance", "components"]
    return latest_by(records, "page_id", order, columns)


def current_records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per page_id: its latest row, whole or with just the ``columns`` asked for."""
    return latest_per_page(tables.spell_records(spark, tables_dir), columns or RECORD_COLUMNS[1:])


def dedup_spell_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_records(spark, tables_dir)


def broken_rules() -> Column:
    """Which of the record rules ``name``, ``level`` and ``components`` a record breaks."""
    bad_name = F.col("name").isNull() | F.col("name").rlike(BLANK)
    bad_level = F.col("level").isNotNull() & ~F.col("level").between(MIN_LEVEL, MAX_LEVEL)
    bad_components = F.col("components").isNull() | ~F.forall(
        "components", lambda c: F.coalesce(c.rlike(VALID_COMPONENT), F.lit(False))
    )
    rules = F.array(
        F.when(bad_name, F.lit("name")), F.when(bad_level, F.lit("level")), F.when(bad_components, F.lit("components"))
    )
    return F.filter(rules, lambda rule: rule.isNotNull())


def validate_spell_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the records into a clean table and a quarantine table with reasons.

    Rules: a non-blank name; a level that is NULL or 0..9; a non-NULL list of
    component codes.  Commits a new version of ``out_dir`` holding ``clean``
    and ``quarantine``.
    """
    version = new_version(out_dir or output_path(spark, "validate_spell_records", scope=tables_dir))
    checked = tables.spell_records(spark, tables_dir).withColumn("reasons", broken_rules())
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("error").parquet(f"{version}/clean")
    checked.where(F.size("reasons") > 0).write.mode("error").parquet(f"{version}/quarantine")
    mark_committed(spark, version)
    quarantined = spark.read.schema(checked.schema).parquet(f"{version}/quarantine")
    return quarantined.select("page_id", "crawled_at", "reasons")


def duplicate_spell_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by two or more distinct pages, with the sorted page ids."""
    r = tables.spell_records(spark, tables_dir).where(F.col("name").isNotNull())
    pairs = r.select("name", "page_id").distinct()
    return (
        pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("pages"), F.sort_array(F.collect_list("page_id")).alias("page_ids"))
        .where(F.col("pages") >= 2)
    )


def spells_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_records(spark, tables_dir, ["is_wizard", "level"]).groupBy("is_wizard", "level").agg(
        F.count(F.lit(1)).alias("spells")
    )


def component_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each component code and the number of pages requiring it."""
    r = current_records(spark, tables_dir, ["components"])
    tokens = r.select("page_id", F.explode("components").alias("token")).where(F.col("token").isNotNull())
    per_page = tokens.groupBy("token", "page_id").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("token").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("spells")
    )


def component_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = current_records(spark, tables_dir, ["components"])
    key = F.array_join("components", ",", "")
    return r.groupBy(key.alias("components_key")).agg(F.count(F.lit(1)).alias("spells"))


def description_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word and the number of pages using it."""
    r = current_records(spark, tables_dir, ["description"])
    w = r.select("page_id", F.explode(fields.words("description")).alias("word"))
    per_page = w.groupBy("word", "page_id").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("word").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("spells"))


def description_search(spark: SparkSession, tables_dir: str, term: str = "vel") -> DataFrame:
    """Current records whose description has ``term`` as a whole word, ignoring case."""
    r = current_records(spark, tables_dir, ["name", "description"])
    target = F.lower(F.lit(term))
    hits = F.size(F.filter(fields.words("description"), lambda w: w == target)).cast("bigint")
    return r.select("page_id", "name", hits.alias("hits")).where(F.col("hits") > 0)


def longest_descriptions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` current records with the longest descriptions (code points)."""
    length = F.char_length("description").cast("bigint")
    r = latest_per_page(tables.spell_records(spark, tables_dir).withColumn("length", length), ["name", "length"])
    top = r.orderBy(F.col("length").desc(), F.col("page_id").asc()).limit(n)
    return _positions(top, [F.col("length").desc(), F.col("page_id").asc()]).select(
        "position", "page_id", "name", "length"
    )


def _positions(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already-limited top-k result 1..k in ``order``."""
    from pyspark.sql import Window

    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def resistance_rate_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = current_records(spark, tables_dir, ["level", "resistance"])
    return r.groupBy("level").agg(
        F.count(F.lit(1)).alias("spells"),
        F.count(F.when(F.col("resistance"), 1)).alias("resisted"),
    ).withColumn("rate", F.col("resisted") / F.col("spells"))


def wizard_spell_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level, the number of current wizard spells and their distinct names, sorted.

    Pages are first counted per (level, name), combining map-side, so each
    name reaches the per-level step once; ``collect_list`` skips NULL names,
    which still count as spells.
    """
    r = current_records(spark, tables_dir, ["name", "is_wizard", "level"]).where(F.col("is_wizard") & F.col("level").isNotNull())
    per_name = r.groupBy("level", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("level").agg(
        F.sum("n").cast("bigint").alias("spells"),
        F.array_sort(F.collect_list("name")).alias("names"),
    )


# -- records against the crawl ---------------------------------------------------

def record_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose current exported record differs from the latest crawl, with the fields."""
    old = current_records(spark, tables_dir).select(
        "page_id", *[F.col(c).alias(f"old_{c}") for c in schemas.RECORD_FIELDS]
    )
    new = crawl.latest_records(spark, tables_dir).select(
        F.col("spell_id").alias("page_id"), *[F.col(c).alias(f"new_{c}") for c in schemas.RECORD_FIELDS]
    )
    joined = old.join(new, "page_id")
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c))
                for c in schemas.RECORD_FIELDS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select("page_id", changed.alias("changed")).where(F.size("changed") > 0)


def merge_records(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` (latest crawl) into ``target`` (one row per page_id).

    A source row wins when its fetch is later than the target's crawl time or
    the page has no target row.  Rows come out with ``origin`` 'fetch' or
    'export'.  Merging the output again with the same source is a no-op.
    """
    origin = F.col("origin") if "origin" in target.columns else F.lit("export")
    t = target.select(
        "page_id", *schemas.RECORD_FIELDS, "crawled_at", origin.alias("origin"), F.lit(True).alias("present")
    )
    s = source.select(
        F.col("spell_id").alias("page_id"),
        *schemas.RECORD_FIELDS,
        F.col("fetched_at").alias("crawled_at"),
        F.lit("fetch").alias("origin"),
        F.lit(True).alias("present"),
    )
    both = t.alias("t").join(s.alias("s"), "page_id", "full_outer")
    use_source = F.col("s.present") & (
        F.col("t.present").isNull() | (F.col("s.crawled_at") > F.col("t.crawled_at"))
    )
    use_source = F.coalesce(use_source, F.lit(False))
    cols = schemas.RECORD_FIELDS + ["crawled_at", "origin"]
    return both.select(
        "page_id",
        *[F.when(use_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols],
    )


def upsert_records_from_fetches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the latest crawl into the current exported records and commit the result."""
    out_dir = out_dir or output_path(spark, "upsert_records_from_fetches", scope=tables_dir)
    merged = merge_records(current_records(spark, tables_dir), crawl.latest_records(spark, tables_dir))
    folder = commit_version(spark, merged, out_dir)
    return spark.read.schema(UPSERTED_SCHEMA).parquet(folder)


UPSERTED_SCHEMA = T.StructType(
    schemas.SPELL_RECORDS.fields + [T.StructField("origin", T.StringType())]
)


# -- sampling -----------------------------------------------------------------------

def sample_spell_records(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed=None) -> DataFrame:
    """Each record kept independently with probability ``fraction`` (Bernoulli sample)."""
    return tables.spell_records(spark, tables_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


# -- reference SQL (DuckDB) stating what the jobs above return ------------------------

_FINDER_BASE = """
FROM spell_records
WHERE is_wizard AND level <= 4 AND len(components) = 1 AND components IS NOT NULL
"""

FIND_SPELLS_EXACT_SQL = (
    "SELECT page_id, name, '- ' || coalesce(name, 'null') AS line"
    + _FINDER_BASE
    + " AND components[1] = 'V'"
)

FIND_SPELLS_CONTAINS_SQL = (
    "SELECT page_id, name" + _FINDER_BASE + " AND contains(components[1], 'V')"
)

FIND_SPELLS_PARAMETRIZED_SQL = "SELECT page_id, name" + _FINDER_BASE + " AND components[1] = 'V'"

FINDER_MODE_DIFFERENCE_SQL = (
    "SELECT page_id, name, components[1] AS component"
    + _FINDER_BASE
    + " AND contains(components[1], 'V') AND components[1] <> 'V'"
)

FINDER_MATCH_COUNTS_SQL = (
    "SELECT 'exact' AS mode, count(*) AS matches" + _FINDER_BASE + " AND components[1] = 'V'"
    + " UNION ALL SELECT 'contains', count(*)" + _FINDER_BASE + " AND contains(components[1], 'V')"
)

EXPORT_RECORDS_JSON_SQL = """
SELECT page_id, name, is_wizard, level, resistance, components, description, crawled_at FROM spell_records
"""

RECORD_SUMMARY_LINE_SQL = """
SELECT page_id,
       'Name: ' || rpad(coalesce(name, 'null'), 30, ' ')
       || ' | Wizard: ' || rpad(coalesce(CAST(is_wizard AS VARCHAR), 'null'), 7, ' ')
       || '| level: ' || coalesce(CAST(level AS VARCHAR), 'NaN')
       || ' | resistance: ' || rpad(coalesce(CAST(resistance AS VARCHAR), 'null'), 7, ' ')
       || '| Components: '
       || rpad(coalesce(array_to_string(list_transform(components, lambda c: coalesce(c, '')), ','), 'null'), 10, ' ')
       || ' |' AS line
FROM spell_records
"""

# One row per page_id: the row with the latest crawled_at (ties: the greatest row).
_CURRENT = """
WITH current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id
                                 ORDER BY crawled_at DESC, name DESC NULLS LAST, level DESC NULLS LAST,
                                          is_wizard DESC, resistance DESC, components DESC) AS rn
    FROM spell_records) WHERE rn = 1)
"""

DEDUP_SPELL_RECORDS_SQL = _CURRENT + """
SELECT page_id, name, is_wizard, level, resistance, components, description, crawled_at FROM current
"""

SPELLS_BY_LEVEL_SQL = _CURRENT + "SELECT is_wizard, level, count(*) AS spells FROM current GROUP BY ALL"

COMPONENT_FREQUENCY_SQL = _CURRENT + """
, tokens AS (SELECT page_id, unnest(components) AS token FROM current)
SELECT token, count(*) AS occurrences, count(DISTINCT page_id) AS spells
FROM tokens WHERE token IS NOT NULL GROUP BY token
"""

COMPONENT_SETS_SQL = _CURRENT + """
SELECT array_to_string(list_transform(components, lambda c: coalesce(c, '')), ',') AS components_key,
       count(*) AS spells
FROM current GROUP BY 1
"""

DESCRIPTION_WORD_FREQUENCY_SQL = _CURRENT + """
, w AS (SELECT page_id, lower(unnest(regexp_extract_all(description, '\\p{L}+'))) AS word FROM current)
SELECT word, count(*) AS occurrences, count(DISTINCT page_id) AS spells FROM w GROUP BY word
"""

DESCRIPTION_SEARCH_SQL = _CURRENT + """
, h AS (
  SELECT page_id, name,
         len(list_filter(list_transform(regexp_extract_all(description, '\\p{L}+'), lambda x: lower(x)),
                         lambda x: x = lower('vel'))) AS hits
  FROM current)
SELECT page_id, name, CAST(hits AS BIGINT) AS hits FROM h WHERE hits > 0
"""

LONGEST_DESCRIPTIONS_SQL = _CURRENT + """
SELECT CAST(row_number() OVER (ORDER BY length(description) DESC, page_id) AS INTEGER) AS position,
       page_id, name, CAST(length(description) AS BIGINT) AS length
FROM current ORDER BY length(description) DESC, page_id LIMIT 10
"""

RESISTANCE_RATE_BY_LEVEL_SQL = _CURRENT + """
SELECT level, count(*) AS spells, count(*) FILTER (WHERE resistance) AS resisted,
       CAST(count(*) FILTER (WHERE resistance) AS DOUBLE) / count(*) AS rate
FROM current GROUP BY level
"""

WIZARD_SPELL_CATALOG_SQL = _CURRENT + """
SELECT level, count(*) AS spells,
       coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), []) AS names
FROM current WHERE is_wizard AND level IS NOT NULL GROUP BY level
"""

DUPLICATE_SPELL_NAMES_SQL = """
SELECT name, count(DISTINCT page_id) AS pages, list_sort(list_distinct(list(page_id))) AS page_ids
FROM spell_records WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT page_id) >= 2
"""

VALIDATE_SPELL_RECORDS_SQL = """
WITH checked AS (
  SELECT page_id, crawled_at,
         list_filter([
           CASE WHEN name IS NULL OR regexp_matches(name, '^\\s*$') THEN 'name' END,
           CASE WHEN level IS NOT NULL AND (level < 0 OR level > 9) THEN 'level' END,
           CASE WHEN components IS NULL
                  OR NOT list_bool_and(list_transform(components,
                         lambda c: coalesce(regexp_matches(c, '^[A-Z]+(/[A-Z]+)?$'), false)))
                THEN 'components' END], lambda x: x IS NOT NULL) AS reasons
  FROM spell_records)
SELECT page_id, crawled_at, reasons FROM checked WHERE len(reasons) > 0
"""
