"""The two finder modes on the truth table of kept and dropped records."""

import os

from grimoire.operators import finder
from grimoire.plans import records as jobs
from grimoire.sources.text import show_lines

# Made-up records: name, flag, level, components, kept by exact, kept by contains.
ROWS = [
    ("zero", True, 0, ["V"], True, True),
    ("boundary", True, 4, ["V"], True, True),
    ("too_high", True, 5, ["V"], False, False),
    ("other_class", False, 1, ["V"], False, False),
    ("two_parts", True, 1, ["V", "S"], False, False),
    ("somatic", True, 1, ["S"], False, False),
    ("slash", True, 1, ["V/DF"], False, True),
    ("lower", True, 1, ["v"], False, False),
    ("no_parts", True, 1, [], False, False),
    ("null_level", True, None, ["V"], False, False),
    ("null_parts", True, 1, None, False, False),
    ("null_flag", None, 1, ["V"], False, False),
    ("negative", True, -3, ["V"], True, True),
]
SCHEMA = "name string, is_wizard boolean, level bigint, components array<string>"


def records(spark):
    return spark.createDataFrame([r[:4] for r in ROWS] * 2, SCHEMA)


def test_exact_and_contains(spark):
    df = records(spark)
    exact = sorted(r.name for r in finder.find(df, mode="exact").collect())
    contains = sorted(r.name for r in finder.find(df, mode="contains").collect())
    assert exact == sorted([r[0] for r in ROWS if r[4]] * 2)
    assert contains == sorted([r[0] for r in ROWS if r[5]] * 2)
    assert set(exact) <= set(contains)


def test_parameters(spark):
    df = records(spark)
    any_class = {r.name for r in finder.find(df, wizard_only=False, max_level=1).collect()}
    assert "other_class" in any_class and "null_flag" in any_class and "boundary" not in any_class
    somatic = {r.name for r in finder.find(df, component="S").collect()}
    assert somatic == {"somatic"}


def test_plan_has_no_python(spark):
    plan = finder.find(records(spark)).select("name")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_listing_line(spark):
    df = spark.createDataFrame([("a",), (None,)], "name string")
    assert [r[0] for r in df.select(finder.listing_line()).collect()] == ["- a", "- null"]


def test_finders_read_an_existing_folder(spark, scratch_dir):
    # Records made up for the test, without page ids.
    folder = f"{scratch_dir}/crawled"
    os.makedirs(folder)
    with open(f"{folder}/spells.json", "w") as f:
        f.write(
            '[{"name": "Hush", "is_wizard": true, "level": 2, "components": ["V"]},\n'
            ' {"name": "Glow", "is_wizard": true, "level": 1, "components": ["V/DF"]},'
            ' {"name": "Calm", "is_wizard": false, "level": 1, "components": ["V"]}]'
        )
    exact = jobs.find_spells_exact(spark, scratch_dir, records_dir=folder)
    assert [tuple(r) for r in exact.collect()] == [(None, "Hush", "- Hush")]
    contains = jobs.find_spells_contains(spark, scratch_dir, records_dir=folder)
    assert sorted(r.name for r in contains.collect()) == ["Glow", "Hush"]


def test_show_lines(spark):
    lines = spark.createDataFrame([("a" * 300,), ("b",), ("c",)], "line string").coalesce(1)
    shown = []
    assert show_lines(lines, "line", out=shown.append) == 3 and shown == ["a" * 300, "b", "c"]
    assert show_lines(lines, "line", n=2, out=shown.append) == 2 and len(shown) == 5


def test_statistics_do_not_read_descriptions(spark, scratch_dir):
    from grimoire import schemas

    spark.createDataFrame([], schemas.SPELL_RECORDS).write.parquet(f"{scratch_dir}/spell_records.parquet")
    for job in (jobs.spells_by_level, jobs.component_sets, jobs.resistance_rate_by_level, jobs.wizard_spell_catalog):
        assert "description" not in job(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
