"""Distributed HTML extraction over a column of stored pages.

HTML cannot be taken apart with Spark's built-in expressions (elements nest,
``<p>`` closes implicitly, scripts may contain ``</p>``), so pages go through
one ``mapInArrow`` pass: each Arrow batch of pages is parsed by the small tree
builder in ``grimoire.functions.markup`` and comes back as plain string and
array columns.  Everything after that pass -- typing the fields, filtering,
deduplicating, aggregating -- is native Spark.

The pass is narrow (no shuffle) and only the columns it is given travel
through Python, so callers should select and filter *before* parsing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions import fields
from ..functions.markup import compile_selector, select_text
from ..functions.spellpage import FIELDS, LABELS, read_detail_sheet, read_links, read_spell_page, read_spells

PAGE_FIELDS = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("level_text", T.StringType()),
        T.StructField("components_text", T.StringType()),
        T.StructField("label_1", T.StringType()),
        T.StructField("label_3", T.StringType()),
        T.StructField("details_text", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("headings", T.ArrayType(T.StringType())),
        T.StructField("detail_children", T.IntegerType()),
        T.StructField("links", T.ArrayType(T.StringType())),
    ]
)
assert tuple(f.name for f in PAGE_FIELDS.fields) == FIELDS
# What a typed record is made from.
RECORD_SOURCES = ("status", "name", "level_text", "components_text", "details_text", "description")


def _arrow_type(spark_type, string_type):
    if isinstance(spark_type, T.StringType):
        return string_type
    if isinstance(spark_type, T.IntegerType):
        return pa.int32()
    if isinstance(spark_type, T.ArrayType):
        return pa.list_(_arrow_type(spark_type.elementType, string_type))
    raise TypeError(spark_type)


# Pages parsed per output batch: bounds the Python objects held at once
# whatever size of Arrow batch Spark hands over.
PAGES_PER_SLICE = 256


def _slices(batches):
    for batch in batches:
        for offset in range(0, batch.num_rows, PAGES_PER_SLICE):
            yield batch.slice(offset, PAGES_PER_SLICE)


def _parse_batches(html_col: str, keep: list[str], read, fields: tuple[str, ...], wanted: T.StructType):
    """Replace pages by the ``wanted`` ones of the ``fields`` that ``read`` gives for each."""

    def run(batches):
        for batch in _slices(batches):
            html = batch.column(html_col)
            rows = [read(h) for h in html.to_pylist()]
            arrays = [batch.column(k) for k in keep]
            for field in wanted:
                i, kind = fields.index(field.name), _arrow_type(field.dataType, html.type)
                arrays.append(pa.array([r[i] for r in rows], type=kind))
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *wanted.names])

    return run


def _parsed(pages: DataFrame, html_col: str, read, fields: tuple[str, ...], wanted: T.StructType) -> DataFrame:
    others = [f for f in pages.schema.fields if f.name != html_col]
    run = _parse_batches(html_col, [f.name for f in others], read, fields, wanted)
    return pages.mapInArrow(run, T.StructType(others + wanted.fields))


def parse_spell_pages(pages: DataFrame, html_col: str = "html", wanted: tuple[str, ...] = FIELDS) -> DataFrame:
    """Replace ``html_col`` by the ``wanted`` ones of the raw page fields of ``PAGE_FIELDS``.

    ``status`` is ``empty`` (NULL html, or the headings inside the spell block
    hold no text), ``malformed`` (a heading without an element child, or fewer
    than four detail children) or ``ok``.  Other columns pass through.
    """
    return _parsed(pages, html_col, read_spell_page, FIELDS, T.StructType([PAGE_FIELDS[name] for name in wanted]))


# The columns of the detail sheet, in the order of ``LABELS``.
LABEL_COLUMNS = (
    "school", "level_text", "casting_time", "components_text", "range", "duration", "saving_throw", "spell_resistance",
)
SHEET_FIELDS = ("status", "name", *LABEL_COLUMNS)
assert len(LABEL_COLUMNS) == len(LABELS)


def parse_detail_sheets(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by the page's status and name and the values of its detail labels, NULL where one is missing."""
    wanted = T.StructType([T.StructField(name, T.StringType()) for name in SHEET_FIELDS])
    return _parsed(pages, html_col, read_detail_sheet, SHEET_FIELDS, wanted)


PAGE_LINKS = T.StructType([T.StructField("base", T.StringType()), T.StructField("hrefs", T.ArrayType(T.StringType()))])


def parse_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by the page's own ``base`` address, if it sets one, and the ``hrefs`` of all its links."""
    return _parsed(pages, html_col, read_links, tuple(PAGE_LINKS.names), PAGE_LINKS)


def parse_spells(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``RECORD_SOURCES`` and the arrays ``spell_names`` and ``spell_descriptions``, one element per spell."""
    both = [T.StructField(name, T.ArrayType(T.StringType())) for name in ("spell_names", "spell_descriptions")]
    wanted = T.StructType([*(PAGE_FIELDS[name] for name in RECORD_SOURCES), *both])
    return _parsed(pages, html_col, read_spells, (*FIELDS, *(f.name for f in both)), wanted)


def typed_record(page: DataFrame) -> DataFrame:
    """Add the typed record fields to pages parsed for ``RECORD_SOURCES`` (native expressions)."""
    return (
        page.withColumn("is_wizard", fields.class_flag("level_text"))
        .withColumn("level", fields.class_level("level_text"))
        .withColumn("resistance", fields.resistance_flag("details_text"))
        .withColumn("components", fields.component_tokens("components_text"))
    )


def _select_batches(html_col, keep, selector, out_col):
    compiled = compile_selector(selector)

    def run(batches):
        for batch in _slices(batches):
            html = batch.column(html_col)
            text = pa.array([select_text(h, compiled) for h in html.to_pylist()], type=html.type)
            arrays = [batch.column(k) for k in keep] + [text]
            yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + [out_col])

    return run


def select_page_text(
    pages: DataFrame, selector: str, html_col: str = "html", out_col: str = "text"
) -> DataFrame:
    """Replace ``html_col`` by the concatenated text of the elements matching ``selector``.

    Selectors are type, class and id selectors joined by descendant
    combinators, e.g. ``.SpellDiv .SPDet`` or ``article h1``.  NULL html or no
    match gives ``''``.
    """
    compile_selector(selector)  # fail on the driver, not in a task
    keep = [c for c in pages.columns if c != html_col]
    schema = T.StructType(
        [f for f in pages.schema.fields if f.name != html_col]
        + [T.StructField(out_col, T.StringType())]
    )
    return pages.mapInArrow(_select_batches(html_col, keep, selector, out_col), schema)

