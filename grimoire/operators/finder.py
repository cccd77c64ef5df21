"""The crawler's spell finder as composable column predicates.

The finder keeps records of one class flag, up to a maximum level, whose
component list has exactly one element matching a component code.  It comes
in two modes that are *not* equivalent: ``exact`` compares the element with
the code, ``contains`` looks for the code as a substring (so ``V/DF`` passes
``contains`` but not ``exact``).  Rows with a NULL level or NULL components
are dropped in both modes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("exact", "contains")


def flag_is_true(column: str = "is_wizard") -> Column:
    return F.col(column) == F.lit(True)


def level_at_most(max_level: int, column: str = "level") -> Column:
    return F.col(column) <= F.lit(max_level)


def single_element(column: str = "components") -> Column:
    return F.size(F.col(column)) == 1


def first_equals(token: str, column: str = "components") -> Column:
    return F.get(F.col(column), 0) == F.lit(token)


def first_contains(token: str, column: str = "components") -> Column:
    return F.get(F.col(column), 0).contains(F.lit(token))


def finder_condition(
    wizard_only: bool = True, max_level: int = 4, component: str = "V", mode: str = "exact"
) -> Column:
    """The finder's predicate as a plain conjunction.

    NULL parts make it NULL, which ``where`` drops; kept as a conjunction so
    the optimizer can split it and push the flag and level tests to the scan.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    match = first_equals(component) if mode == "exact" else first_contains(component)
    cond = level_at_most(max_level) & single_element() & match & F.col("components").isNotNull()
    if wizard_only:
        cond = flag_is_true() & cond
    return cond


def find(
    records: DataFrame,
    wizard_only: bool = True,
    max_level: int = 4,
    component: str = "V",
    mode: str = "exact",
) -> DataFrame:
    """Rows of ``records`` kept by the finder, repeats kept, columns unchanged."""
    return records.where(finder_condition(wizard_only, max_level, component, mode))


def listing_line(name_column: str = "name") -> Column:
    """The finder's output line: ``- `` and the name (``- null`` for a missing name)."""
    return F.concat(F.lit("- "), F.coalesce(F.col(name_column), F.lit("null")))
