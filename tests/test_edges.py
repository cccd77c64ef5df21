"""Jobs on rows made up for the tests that once gave wrong results, with the results that are right."""

import datetime

from grimoire import schemas
from grimoire.operators import finder
from grimoire.plans import records
from grimoire.sources.frontier import url_frontier
from grimoire.sources.tables import table_path

T0 = datetime.datetime(2026, 3, 1)


def write_records(spark, folder, rows):
    spark.createDataFrame(rows, schemas.SPELL_RECORDS).write.parquet(table_path(folder, "spell_records"))


def test_a_line_break_in_a_name_is_one_match(spark, scratch_dir):
    write_records(spark, scratch_dir, [
        (1, "Fire\nBolt", True, 1, False, ["V/DF"], "", T0), (2, "Ice", True, 5, False, ["V"], "", T0),
        (3, "Gust", True, None, False, ["V"], "", T0), (4, "Fog", True, 4, False, None, "", T0),
    ])
    found = records.find_spells_contains(spark, scratch_dir).collect()
    assert [r.name for r in found] == ["Fire\nBolt"]


def test_a_component_code_has_no_line_break(spark, scratch_dir):
    write_records(spark, scratch_dir, [
        (1, "A", True, 1, False, ["V\n"], "", T0), (2, "B", True, 1, False, ["V", "M/DF"], "", T0),
        (3, "　", True, 10, False, [None], "", T0), (4, "C", True, None, False, [], "", T0),
    ])
    broken = {r.page_id: r.reasons for r in records.validate_spell_records(spark, scratch_dir).collect()}
    assert broken == {1: ["components"], 3: ["name", "level", "components"]}


def test_ids_at_the_end_of_their_range(spark):
    top = 2**63 - 1
    ranges = [(1, "u/{id}", top - 2, top, T0, "s"), (2, "v", 5, 4, T0, "s"), (3, "w", 5, None, T0, "s")]
    found = url_frontier(spark.createDataFrame(ranges, schemas.CRAWL_RANGES), chunk=2).collect()
    assert {(r.range_id, r.spell_id, r.url) for r in found} == {(1, i, f"u/{i}") for i in (top - 2, top - 1, top)}


def test_missing_components_match_nothing_without_ansi_mode(spark):
    rows = spark.createDataFrame([("A", True, 1, None), ("B", True, 1, ["V"])], "name string, is_wizard boolean, level bigint, components array<string>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for mode in ("exact", "contains"):
            assert [r.name for r in finder.find(rows, mode=mode).collect()] == ["B"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
