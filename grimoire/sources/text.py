"""Plain-text sinks for listings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one line per row of ``column`` to the new text folder ``path``."""
    df.select(column).write.mode("error").text(path)


def show_lines(df: DataFrame, column: str, n: int | None = None, out=print) -> int:
    """Print ``n`` values of ``column`` (all by default) untruncated, one partition at a time.

    Rows stream to the driver partition by partition (``toLocalIterator``),
    so the listing never has to fit in driver memory at once.
    """
    lines = df.select(column)
    shown = 0
    for row in (lines if n is None else lines.limit(n)).toLocalIterator():
        out(row[0])
        shown += 1
    return shown
