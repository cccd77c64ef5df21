"""Replacing outputs without deleting anything: versions and micro-batch folders.

A job that "replaces" its output writes a new version folder
``<base>/v-<time>-<id>`` and, once every part of it is written, drops an
empty ``_COMMITTED`` marker into it.  Readers take the latest committed
version, so a failed or half-written run never changes what they see, and
earlier versions stay in place until a retention job removes them.

A streaming micro-batch writes ``<base>/b-<batch id>-<id>``; a replayed
batch writes a second folder for the same id, and readers take one
committed folder per batch id.

A keyed table is kept in micro-batch folders too.  Every ``FOLD_EVERY`` batches
all that came before is folded into one folder ``<base>/f-<last batch id>-<id>``
with a row per key, so readers open that and a few batches, however many there
were.  A batch that is replayed after it was folded is not read again.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_COMMITTED"
_VERSION = re.compile(r"^v-(\d{20})-[0-9a-f]+$")
_BATCH = re.compile(r"^b-(\d{12})-\d{20}-[0-9a-f]+$")
_FOLDED = re.compile(r"^f-(\d{12})-\d{20}-[0-9a-f]+$")
FOLD_EVERY = 16


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _children(spark: SparkSession, base: str) -> list[str]:
    fs, p, _ = _jvm_path(spark, base)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def is_committed(spark: SparkSession, folder: str) -> bool:
    fs, p, jvm = _jvm_path(spark, folder)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, MARKER)))


def mark_committed(spark: SparkSession, folder: str) -> None:
    fs, p, jvm = _jvm_path(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), False).close()


def new_version(base: str) -> str:
    """A fresh version folder name under ``base`` (later versions sort later)."""
    return f"{base.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, base: str) -> str | None:
    names = sorted(n for n in _children(spark, base) if _VERSION.match(n))
    for name in reversed(names):
        folder = f"{base.rstrip('/')}/{name}"
        if is_committed(spark, folder):
            return folder
    return None


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """All committed version folders of ``base``, for tables that are the sum of them."""
    folders = [f"{base.rstrip('/')}/{name}" for name in sorted(_children(spark, base)) if _VERSION.match(name)]
    return [folder for folder in folders if is_committed(spark, folder)]


def commit_version(spark: SparkSession, df: DataFrame, base: str) -> str:
    """Write ``df`` as a new committed parquet version of ``base``."""
    folder = new_version(base)
    df.write.mode("error").parquet(folder)
    mark_committed(spark, folder)
    return folder


def read_current(spark: SparkSession, base: str, schema: T.StructType, part: str | None = None) -> DataFrame:
    """The latest committed version of ``base`` (its ``part`` sub-folder if given)."""
    folder = latest_version(spark, base)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.schema(schema).parquet(f"{folder}/{part}" if part else folder)


def batch_folder(base: str, batch_id: int, kind: str = "b") -> str:
    """A fresh folder for one attempt at micro-batch ``batch_id``."""
    return f"{base.rstrip('/')}/{kind}-{batch_id:012d}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(spark: SparkSession, df: DataFrame, base: str, batch_id: int, partition_by=None) -> str:
    """Write one micro-batch attempt and mark it committed."""
    folder = batch_folder(base, batch_id)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    mark_committed(spark, folder)
    return folder


def committed_batch(spark: SparkSession, base: str, batch_id: int) -> str | None:
    """The latest committed attempt at micro-batch ``batch_id``; looks at that batch's folders only."""
    fs, _, jvm = _jvm_path(spark, base)
    attempts = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/b-{batch_id:012d}-*")) or []
    names = sorted((a.getPath().getName() for a in attempts), reverse=True)
    return next((f for n in names if is_committed(spark, f := f"{base.rstrip('/')}/{n}")), None)


def committed_batches(spark: SparkSession, base: str, after: int = -1, names: list[str] | None = None) -> dict[int, str]:
    """Batch id -> its latest committed attempt folder, for ids above ``after``."""
    found: dict[int, str] = {}
    for name in sorted(_children(spark, base) if names is None else names):
        m = _BATCH.match(name)
        if not m:
            continue
        batch_id = int(m.group(1))
        if batch_id <= after:
            continue
        folder = f"{base.rstrip('/')}/{name}"
        if is_committed(spark, folder):
            found[batch_id] = folder
    return found


def read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """Rows of every committed micro-batch under ``base`` (empty if none)."""
    return _read(spark, list(committed_batches(spark, base).values()), schema)


def _read(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def keyed_folders(spark: SparkSession, base: str) -> dict[int, str]:
    """The folders that make up a keyed table: the last folded one, if any, and the later batches, by batch id."""
    names = _children(spark, base)
    folds = sorted((m.group(0) for m in map(_FOLDED.match, names) if m), reverse=True)
    folded = next((n for n in folds if is_committed(spark, f"{base.rstrip('/')}/{n}")), None)
    last = int(_FOLDED.match(folded).group(1)) if folded else -1
    start = {last: f"{base.rstrip('/')}/{folded}"} if folded else {}
    return start | committed_batches(spark, base, last, names)


def read_keyed(spark: SparkSession, base: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The keyed table under ``base``, up to its last committed batch."""
    return fold(_read(spark, list(keyed_folders(spark, base).values()), schema))


def upsert_batch(
    df: DataFrame, base: str, batch_id: int, fold: Callable[[DataFrame], DataFrame], every: int = FOLD_EVERY
) -> None:
    """Add micro-batch ``batch_id`` to the keyed table under ``base``.

    ``fold`` reduces rows of several batches to what the table holds of them.  It
    must not matter how often, or in which order, rows are folded.
    """
    spark, rows = df.sparkSession, fold(df)
    write_batch(spark, rows, base, batch_id)
    folders = keyed_folders(spark, base)
    if len(folders) > every:
        folder = batch_folder(base, max(folders), "f")
        fold(_read(spark, list(folders.values()), rows.schema)).write.mode("error").parquet(folder)
        mark_committed(spark, folder)
