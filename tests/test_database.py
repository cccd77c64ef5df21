"""The spell database and mentions of spells, on records made up for the tests."""

import datetime
import re
from collections import Counter

import numpy as np
from conftest import data_dir

from grimoire import schemas
from grimoire.plans import crawl
from grimoire.plans.database import build_spell_database, candidates, chosen
from grimoire.plans.mentions import likely_titles, mentions, spell_cross_references, title_map

T0 = datetime.datetime(2026, 3, 1)
HOUR = datetime.timedelta(hours=1)
FIELDS = "name string, is_wizard boolean, level bigint, resistance boolean, components array<string>, description string"


def record(name):
    return name, True, 1, False, ["V"], f"About {name}."


def test_the_latest_record_wins_and_text_comes_last(spark):
    fetched = [(1, 1, T0, *record("old")), (2, 1, T0 + HOUR, *record("new")), (3, 2, T0, *record("a")), (4, 2, T0, *record("b")),
               (5, 3, T0, *record("fetch")), (6, None, T0, *record("no page")), (2, 1, T0 + HOUR, *record("new"))]
    exported = [(3, *record("export"), T0), (4, *record("export"), T0), (1, *record("export"), T0)]
    blocks = [(4, *record("text")), (5, *record("text"))]
    every = candidates(
        spark.createDataFrame(fetched, f"fetch_id bigint, spell_id bigint, fetched_at timestamp, {FIELDS}"),
        spark.createDataFrame(exported, f"page_id bigint, {FIELDS}, crawled_at timestamp"),
        spark.createDataFrame(blocks, f"page_id bigint, {FIELDS}"),
    )
    found = {r.page_id: (r.name, r.origin, r.recorded_at) for r in chosen(every).collect()}
    assert found == {
        1: ("new", "fetch", T0 + HOUR), 2: ("b", "fetch", T0), 3: ("fetch", "fetch", T0),
        4: ("export", "export", T0), 5: ("text", "text", None),
    }


def plain_mentions(rows):
    words = lambda text: tuple(w.lower() for w in re.findall(r"[^\W\d_]+", text or ""))
    pages = Counter(words(name) for _, name, _ in rows if words(name))
    for spell_id, name, description in rows:
        said = words(description)
        for title, n in pages.items():
            times = sum(said[i : i + len(title)] == title for i in range(len(said)))
            if times and title != words(name):
                yield spell_id, " ".join(title), times, n


def test_mentions_of_titles(spark):
    rows = [
        (1, "Fire", "fire! FIRE-fire, fire bolt; Mass Fire Bolt"), (2, " Fire  Bolt ", "Fire2bolt and fire bolt"),
        (3, "fire bolt", "Éclair éclair"), (4, "Mass Fire-Bolt", None), (5, None, "mass fire mass fire bolt"), (6, "42", ""),
        (7, "É clair", "é\nclair"), (8, "Éclair", "go go go"), (9, "go GO", "fire"),
    ]
    texts = spark.createDataFrame(rows, "spell_id bigint, name string, description string")
    assert {tuple(r) for r in mentions(texts).collect()} == set(plain_mentions(rows))
    assert mentions(texts.limit(0)).count() == 0


def test_most_runs_of_words_are_ruled_out_before_they_are_shuffled(spark):
    said = [f"w{i % 700}" for i in range(3000)]
    read = spark.createDataFrame([(1, "own", said), (2, "own", ["w5"]), (3, "own", [])], "spell_id bigint, own string, said array<string>")
    titles = spark.createDataFrame([("w5",), ("w6 w7",), ("w9 w8",)], "title string")
    every = Counter((1, " ".join(said[i : i + n])) for n in (1, 2) for i in range(len(said) - n + 1)) + Counter([(2, "w5")])
    found = Counter((r.spell_id, r.title) for r in likely_titles(read, [1, 2], title_map(titles, 15)).collect())
    assert all(found[k] == every[k] for k in ((1, "w5"), (1, "w6 w7"), (2, "w5")))
    assert found <= every and found.total() < 30
    full = likely_titles(read, [1, 2], np.full(1 << 12, 255, np.uint8))
    assert Counter((r.spell_id, r.title) for r in full.collect()) == every


def test_cross_references_of_the_crawl(spark):
    tables = data_dir("sf0.001")
    rows = [tuple(r) for r in crawl.latest_records(spark, tables, ["name", "description"]).collect()]
    assert {tuple(r) for r in spell_cross_references(spark, tables).collect()} == set(plain_mentions(rows))
