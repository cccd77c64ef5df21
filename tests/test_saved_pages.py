"""Pages saved as files and the records read back from them."""

import os

from conftest import data_dir
from pages import EMPTY_PAGE, spell_page

from grimoire import schemas
from grimoire.plans.crawl import extract_spell_records
from grimoire.plans.saved_pages import extract_saved_pages
from grimoire.sources.htmlfiles import read_html_files, write_html_files
from grimoire.sources.versioned import is_committed


def test_files_hold_pages_unchanged(spark, scratch_dir):
    pages = {1: "a\r\nb\n", -7: "é 漢字 🙂\x00", 2**62: "", 5: "x" * 3_000_000}
    folder = f"{scratch_dir}/saved"
    rows = [*pages.items(), (1, pages[1]), (None, "no id"), (9, None)]
    write_html_files(spark.createDataFrame(rows, "id long, html string").repartition(3), folder, "id")
    assert is_committed(spark, folder)
    assert {f for f in os.listdir(folder) if f[0] not in "._"} == {f"{i}.html" for i in pages}
    for number, html in pages.items():
        with open(f"{folder}/{number}.html", "rb") as file:
            assert file.read() == html.encode()
    assert {tuple(r) for r in read_html_files(spark, folder, "id").collect()} == set(pages.items())


def test_no_pages_make_an_empty_folder(spark, scratch_dir):
    write_html_files(spark.createDataFrame([], "id long, html string"), f"{scratch_dir}/none", "id")
    assert read_html_files(spark, f"{scratch_dir}/none", "id").count() == 0


def test_many_small_files_need_few_tasks(spark, scratch_dir):
    pages = spark.range(2000).selectExpr("id", "concat('page ', id) AS html")
    write_html_files(pages, f"{scratch_dir}/many", "id")
    found = read_html_files(spark, f"{scratch_dir}/many", "id")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, pages.collect()))
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_folder_that_someone_else_saved(spark, scratch_dir):
    fire = spell_page("Fire", " sorcerer/wizard 1", " V, S", "yes")
    files = {"12.html": fire.encode(), "13.html": fire.encode(), "14.html": b"", "15.html": EMPTY_PAGE.encode(),
             "16.html": fire.replace("Fire", "Fé").encode("latin-1"), "index.html": b"<p>x", "notes.txt": fire.encode()}
    for name, content in files.items():
        with open(f"{scratch_dir}/{name}", "wb") as file:
            file.write(content)
    rows = {r.fetch_id: r for r in extract_saved_pages(spark, "", scratch_dir).collect()}
    assert {i: r.status for i, r in rows.items()} == {12: "ok", 13: "ok", 14: "empty", 15: "empty", 16: "ok", None: "empty"}
    assert tuple(rows[12])[2:] == ("Fire", True, 1, True, ["V", "S"], "Text.") == tuple(rows[13])[2:]
    assert rows[16].name == "F�"
    assert set(tuple(rows[15])[2:]) == {None}


def test_ok_rows_equal_the_records_of_the_fetches(spark):
    tables = data_dir("sf0.001")
    saved = extract_saved_pages(spark, tables).where("status = 'ok'").drop("status")
    direct = extract_spell_records(spark, tables).drop("spell_id")
    assert saved.columns == direct.columns == ["fetch_id", *schemas.RECORD_FIELDS]
    assert sorted(map(repr, saved.collect())) == sorted(map(repr, direct.collect()))
