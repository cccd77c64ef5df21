"""Folders of saved pages: one HTML file per page, named by its id.

Writing goes through a Spark data source, whose tasks write their pages as
files of their own.  A page is written in a hidden folder of its task and then
moved, so a repeated task leaves the same files and nobody sees half a page.
Once all tasks are done, the folder gets the marker of ``sources.versioned``.

Reading lists the folder once and deals the names evenly to tasks.  Spark's own
file reader plans a task for every few dozen small files, which for millions of
pages takes longer than reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from .versioned import MARKER

ENDING = ".html"
#: Names or bytes of pages that a task hands on at once; a larger page goes alone.
NAMES = 10_000
BYTES = 4 << 20


class PageFilesWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = FileSystem.from_uri(self.folder)
        system.create_dir(folder)
        # Tasks that create files in one folder wait for each other.
        hidden = f"{folder}/_{uuid.uuid4().hex}"
        system.create_dir(hidden)
        for batch in iterator:
            for number, html in zip(*(column.to_pylist() for column in batch.columns)):
                with system.open_output_stream(f"{hidden}/page") as file:
                    file.write(html.encode("utf-8"))
                system.move(f"{hidden}/page", f"{folder}/{number}{ENDING}")
        system.delete_dir(hidden)
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, folder = FileSystem.from_uri(self.folder)
        system.create_dir(folder)
        system.open_output_stream(f"{folder}/{MARKER}").close()


@dataclass
class PageFiles(DataSource):
    """Sink for rows of an id and a page."""

    options: dict

    @classmethod
    def name(cls) -> str:
        return "page_files"

    def writer(self, schema, overwrite: bool) -> PageFilesWriter:
        return PageFilesWriter(self.options["path"])


def write_html_files(pages: DataFrame, folder: str, key: str, html: str = "html") -> None:
    """Save each row's ``html`` as ``<key>.html`` in UTF-8, otherwise unchanged, in the new ``folder``.

    Rows that share a key must be copies; they make one file.  Rows without a
    key or a page make none.
    """
    pages.sparkSession.dataSource.register(PageFiles)
    pages.select(key, html).dropna().write.format(PageFiles.name()).mode("append").save(folder)


def _list_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.column("folder").to_pylist():
            system, path = FileSystem.from_uri(folder)
            files = system.get_file_info(FileSelector(path))
            for start in range(0, len(files), NAMES):
                some = [f.base_name for f in files[start : start + NAMES] if f.type == FileType.File]
                names = [name for name in some if name.endswith(ENDING) and name[0] not in "._"]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["name"])


def _read_pages(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)

        def packed(names: list[str], contents: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(contents, pa.binary())], names=["name", "content"])

        names, contents, size = [], [], 0
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with system.open_input_file(f"{path}/{name}") as file:
                    content = file.read()
                if names and size + len(content) > BYTES:
                    yield packed(names, contents)
                    names, contents, size = [], [], 0
                names.append(name)
                contents.append(content)
                size += len(content)
        yield packed(names, contents)

    return run


def read_html_files(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """(key, html) for every ``.html`` file in ``folder``, whoever saved it.

    The key is NULL where a file's name is no whole number.  Bytes that are not
    UTF-8 are replaced as browsers do.
    """
    names = spark.createDataFrame([(folder,)], "folder string").mapInArrow(_list_pages, "name string")
    # The number is given since Spark would otherwise join partitions that hold little but names.
    names = names.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name")
    pages = names.mapInArrow(_read_pages(folder), "name string, content binary")
    html = F.make_valid_utf8(F.col("content").cast("string")).alias("html")
    return pages.select(F.regexp_extract("name", rf"^(-?\d+)\{ENDING}$", 1).try_cast("long").alias(key), html)
