"""The page archive, on fetches made up for the test."""

import hashlib

from grimoire import schemas
from grimoire.plans.archive import add_to_archive, archive_pages, read_archive, restored_fetches
from grimoire.sources.tables import table_path
from pages import ERROR_PAGE, fetch

FETCHES = [
    fetch(1, 1, 0, html="<p>É</p>"), fetch(2, 2, 5, 503, ERROR_PAGE), fetch(2, 2, 5, 503, ERROR_PAGE), fetch(3, None, -3, 503, ERROR_PAGE),
    fetch(4, 4, 1, 404, None), fetch(5, 5, 2, html=""), fetch(6, 1, 9, html="<p>é</p>"), fetch(7, 1, 9, html="<p>É</p>"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SPELL_FETCHES)


def summary(rows):
    by_body = {}
    for row in {r[0]: r for r in rows}.values():
        if row[7] is not None:
            by_body.setdefault(row[7].encode(), []).append(row[3])
    return {hashlib.sha256(b).hexdigest(): (len(b), len(t), min(t), max(t)) for b, t in by_body.items()}


def test_each_body_is_stored_once(spark, scratch_dir):
    frame(spark, FETCHES).write.parquet(table_path(scratch_dir, "spell_fetches"))
    found = archive_pages(spark, scratch_dir, f"{scratch_dir}/archive")
    assert {r.body_id: tuple(r)[1:] for r in found.collect()} == summary(FETCHES)
    assert [t for _, t in found.dtypes] == ["string", "bigint", "bigint", "timestamp", "timestamp"]


def test_an_archive_grows_by_what_it_lacks(spark, scratch_dir):
    folder = f"{scratch_dir}/archive"
    for rows in (FETCHES[:3], FETCHES, FETCHES[2:], [], FETCHES[::-1]):
        add_to_archive(frame(spark, rows), folder)
    assert read_archive(spark, folder, "bodies").count() == 4
    expected = frame(spark, FETCHES).distinct().collect()
    assert sorted(restored_fetches(spark, folder).collect(), key=lambda r: r.fetch_id) == sorted(expected, key=lambda r: r.fetch_id)
    assert restored_fetches(spark, f"{scratch_dir}/none").count() == 0
