"""Column functions that type the raw text of a spell page.

All of them are native Spark expressions (regular expressions, higher-order
array functions), so they run inside whole-stage code generation.  Matching
is case-sensitive throughout, as on the source site.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The class whose level the finder cares about, as written in level texts.
WIZARD_CLASS = "sorcerer/wizard"
# Phrase in the detail lines that marks a spell as allowing spell resistance.
RESISTANCE_PHRASE = "Spell Resistance yes"
# A component code: a run of capitals, optionally "/" and a second run (M/DF).
COMPONENT_PATTERN = "[A-Z]+(?:/[A-Z]+)?"
# The wizard level: one digit right after the class name and a space.
WIZARD_LEVEL_PATTERN = "sorcerer/wizard ([0-9])"
DIGITS_PATTERN = "[0-9]+"
# Words of free text: maximal runs of Unicode letters.
WORD_PATTERN = "\\p{L}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_flag(level_text) -> Column:
    """True when the level text names the sorcerer/wizard class; never NULL."""
    return F.coalesce(_col(level_text).contains(WIZARD_CLASS), F.lit(False))


def class_level(level_text) -> Column:
    """The wizard level if the text has one, else the smallest number in it, else NULL.

    The wizard branch reads a single digit (``sorcerer/wizard 10`` gives 1);
    the fallback compares whole digit runs numerically.
    """
    text = _col(level_text)
    wizard = F.regexp_extract(text, WIZARD_LEVEL_PATTERN, 1).try_cast("bigint")
    numbers = F.transform(
        F.regexp_extract_all(text, F.lit(DIGITS_PATTERN), F.lit(0)),
        lambda n: n.try_cast("bigint"),
    )
    return F.coalesce(wizard, F.array_min(numbers))


def resistance_flag(details_text) -> Column:
    """True when the detail text contains 'Spell Resistance yes'; never NULL."""
    return F.coalesce(_col(details_text).contains(RESISTANCE_PHRASE), F.lit(False))


def component_tokens(components_text) -> Column:
    """Ordered component codes: one per comma-separated piece that has a capital.

    Commas inside parentheses split too; pieces without a capital are dropped;
    NULL text gives NULL.
    """
    pieces = F.split(_col(components_text), ",", -1)
    codes = F.transform(pieces, lambda p: F.regexp_extract(p, COMPONENT_PATTERN, 0))
    return F.filter(codes, lambda c: c != F.lit(""))


def _pad(text: Column, width: int) -> Column:
    # rpad both pads and cuts to exactly `width` code points.
    return F.rpad(text, width, " ")


def summary_line(name, is_wizard, level, resistance, components) -> Column:
    """The fixed-width line the crawler logs for each record.

    Name is padded or cut to 30 characters, the flags to 7 and the
    comma-joined components to 10; a missing level prints ``NaN`` and a
    missing name or component list prints ``null``.
    """

    def shown(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    joined = F.array_join(_col(components), ",", "")
    return F.concat(
        F.lit("Name: "),
        _pad(shown(_col(name)), 30),
        F.lit(" | Wizard: "),
        _pad(shown(_col(is_wizard)), 7),
        F.lit("| level: "),
        F.coalesce(_col(level).cast("string"), F.lit("NaN")),
        F.lit(" | resistance: "),
        _pad(shown(_col(resistance)), 7),
        F.lit("| Components: "),
        _pad(F.coalesce(joined, F.lit("null")), 10),
        F.lit(" |"),
    )


def words(text) -> Column:
    """Lower-cased words (maximal runs of Unicode letters) of a text, in order."""
    return F.transform(
        F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), F.lit(0)), lambda w: F.lower(w)
    )
