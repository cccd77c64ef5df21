"""Field rules on made-up level, component and detail texts."""

import pytest
from pyspark.sql import functions as F

from grimoire.functions import fields

LEVELS = [
    ("cleric 2, sorcerer/wizard 3", True, 3),
    ("bard 4, cleric 2", False, 2),
    ("bard 10, cleric 9", False, 9),
    ("sorcerer/wizard 10", True, 1),
    ("sorcerer/wizard 5, sorcerer/wizard 2", True, 5),
    ("sorcerer/wizard, bard 2", True, 2),
    ("sorcerer/wizard", True, None),
    ("wizard 3", False, 3),
    ("Sorcerer/Wizard 3, bard 1", False, 1),
    ("", False, None),
    (None, False, None),
]

COMPONENTS = [
    (" V, S, M/DF (a feather)", ["V", "S", "M/DF"]),
    (" V, M (ruby, salt)", ["V", "M"]),
    (" V, M (ash, Eye of newt)", ["V", "M", "E"]),
    (" V S", ["V"]),
    (" V/DF", ["V/DF"]),
    (" M/DF/F", ["M/DF"]),
    (" V, V", ["V", "V"]),
    (" Verbal", ["V"]),
    (" see text", []),
    ("", []),
    (None, None),
]

DETAILS = [
    ("Spell Resistance yes", True),
    ("Spell Resistance yes (harmless)", True),
    ("Spell Resistance no", False),
    ("Spell Resistance no or yes", False),
    ("Spell Resistance Yes", False),
    ("Spell  Resistance yes", False),
    ("Saving Throw none", False),
    (None, False),
]


def test_class_flag_and_level(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in LEVELS], "t string")
    got = df.select(fields.class_flag("t"), fields.class_level("t")).collect()
    assert [(r[0], r[1]) for r in got] == [(w, lv) for _, w, lv in LEVELS]


def test_component_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in COMPONENTS], "t string")
    got = [r[0] for r in df.select(fields.component_tokens("t")).collect()]
    assert got == [c for _, c in COMPONENTS]


def test_resistance_flag(spark):
    df = spark.createDataFrame([(t,) for t, _ in DETAILS], "t string")
    got = [r[0] for r in df.select(fields.resistance_flag("t")).collect()]
    assert got == [r for _, r in DETAILS]


@pytest.mark.parametrize(
    "row,line",
    [
        (("Magic Missile", True, 1, False, ["V", "S"]),
         "Name: Magic Missile                  | Wizard: true   | level: 1 | resistance: false  | Components: V,S        |"),
        ((None, False, None, True, None),
         "Name: null                           | Wizard: false  | level: NaN | resistance: true   | Components: null       |"),
        (("A" * 40, True, 9, True, ["V", "S", "M/DF", "F"]),
         "Name: " + "A" * 30 + " | Wizard: true   | level: 9 | resistance: true   | Components: V,S,M/DF,F |"),
        (("Été", True, 0, False, []),
         "Name: Été" + " " * 27 + " | Wizard: true   | level: 0 | resistance: false  | Components:            |"),
    ],
)
def test_summary_line(spark, row, line):
    df = spark.createDataFrame([row], "name string, w boolean, level bigint, r boolean, c array<string>")
    got = df.select(fields.summary_line("name", "w", "level", "r", "c")).first()[0]
    assert got == line


def test_words_lowercase_unicode(spark):
    df = spark.createDataFrame([("Ribré ribré, RIBRE-x 42 ßig",)], "t string")
    assert df.select(fields.words("t")).first()[0] == ["ribré", "ribré", "ribre", "x", "ßig"]
    assert df.select(F.size(fields.words(F.lit("")))).first()[0] == 0
