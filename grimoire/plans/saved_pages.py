"""Extraction from pages saved as files, which can be repeated without crawling the site again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.spellpage import STATUS_OK
from ..operators.pages import RECORD_SOURCES, parse_spell_pages, typed_record
from ..session import output_path
from ..sources import tables
from ..sources.htmlfiles import read_html_files, write_html_files
from ..sources.versioned import new_version


def save_pages(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Save the page of every status-200 fetch as a file named by its fetch_id."""
    fetches = tables.spell_fetches(spark, tables_dir).where(F.col("http_status") == 200)
    # Repeated deliveries write the same file, so they need no shuffle to find them.
    write_html_files(fetches, folder, "fetch_id")


def records_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """Status and record of every HTML file in ``folder``; the record fields are NULL unless the page is ok."""
    parsed = typed_record(parse_spell_pages(read_html_files(spark, folder, "fetch_id"), wanted=RECORD_SOURCES))
    ok = F.col("status") == STATUS_OK
    return parsed.select("fetch_id", "status", *[F.when(ok, F.col(c)).alias(c) for c in schemas.RECORD_FIELDS])


def extract_saved_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Extract records from saved pages alone: those in ``folder``, or all fetched ones, which are saved first."""
    if folder is None:
        folder = new_version(output_path(spark, "saved_pages", scope=tables_dir))
        save_pages(spark, tables_dir, folder)
    return records_of_files(spark, folder)
