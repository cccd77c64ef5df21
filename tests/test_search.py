"""The search index and records of every spell on a page, on pages made up for the tests."""

import math
import re
from collections import Counter

from grimoire import schemas
from grimoire.functions.spellpage import read_spells
from grimoire.plans.crawl import extract_latest_spell_records, split_mythic_spells
from grimoire.plans.search import search_spells, spell_search_index, word_weights
from grimoire.sources.tables import table_path
from pages import EMPTY_PAGE, fetch, spell_page

PAGES = [
    fetch(1, 1, 0, html=spell_page("Fire Bolt", " sorcerer/wizard 1", " V", description="A bolt of FIRE; fire!")),
    fetch(2, 2, 0, html=spell_page("Éclair", " cleric 2", " V, S", description="éclair d'or 2nd bolt", mythic=True)),
    fetch(3, 3, 0, html=spell_page("", " cleric 2", " V", description="", mythic=True)),
    fetch(4, 1, -5, html=spell_page("Older", " bard 1", " V")), fetch(5, 9, 0, html=EMPTY_PAGE), fetch(6, 2, 8, 503, None),
]


def weights(texts):
    words = {key: Counter(w.lower() for w in re.findall(r"[^\W\d_]+", text)) for key, text in texts.items()}
    average = sum(c.total() for c in words.values()) / len(words)
    having = Counter(w for c in words.values() for w in c)
    return {
        (w, key): math.log(1 + (len(words) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * c.total() / average)
        for key, c in words.items() for w, f in c.items()
    }


def write(spark, folder, rows):
    spark.createDataFrame(rows, schemas.SPELL_FETCHES).write.parquet(table_path(folder, "spell_fetches"))


def test_search_ranks_by_weight(spark, scratch_dir):
    write(spark, scratch_dir, PAGES)
    index = spell_search_index(spark, scratch_dir, f"{scratch_dir}/index")
    latest = extract_latest_spell_records(spark, scratch_dir, f"{scratch_dir}/latest").collect()
    expected = weights({r.spell_id: f"{r.name or ''} {r.description}" for r in latest})
    found = {(r.word, r.spell_id): r.weight for r in index.collect()}
    assert found.keys() == expected.keys() and all(math.isclose(found[k], expected[k]) for k in found)
    ranked = search_spells(spark, f"{scratch_dir}/index", "BOLT, bolt of fire?").collect()
    scores = Counter()
    for (word, key), weight in expected.items():
        scores[key] += weight if word in ("bolt", "of", "fire") else 0
    assert [r.spell_id for r in ranked] == [k for k, s in sorted(scores.items(), key=lambda s: (-s[1], s[0])) if s]
    assert all(math.isclose(r.score, scores[r.spell_id]) for r in ranked)
    assert search_spells(spark, f"{scratch_dir}/index", "123 ?").count() == 0


def test_no_spells_make_an_empty_index(spark):
    assert word_weights(spark.createDataFrame([], "spell_id bigint, words array<string>")).count() == 0
    assert word_weights(spark.createDataFrame([(1, [])], "spell_id bigint, words array<string>")).count() == 0


def test_every_spell_of_a_page_gets_a_record(spark, scratch_dir):
    write(spark, scratch_dir, PAGES)
    found = split_mythic_spells(spark, scratch_dir, f"{scratch_dir}/out").orderBy("spell_id", "position").collect()
    assert [(r.spell_id, r.position, r.name, r.level, r.components, r.description) for r in found] == [
        (1, 1, "Fire Bolt", 1, ["V"], "A bolt of FIRE; fire!"),
        (2, 1, "Éclair", 2, ["V", "S"], "éclair d'or 2nd bolt"), (2, 2, "Mythic Éclair", 2, ["V", "S"], "More."),
        (3, 1, "Mythic ", 2, ["V"], "More."),
    ]
    latest = extract_latest_spell_records(spark, scratch_dir, f"{scratch_dir}/latest").collect()
    assert {r.spell_id for r in latest} == {r.spell_id for r in found}
    texts = {r.spell_id: "".join(f.description for f in found if f.spell_id == r.spell_id) for r in latest}
    assert texts == {r.spell_id: r.description for r in latest}


def test_descriptions_go_to_the_heading_before_them():
    desc, head = '<p class="SPDesc">{}</p>', '<div class="heading">{}</div>'
    page = desc.format(0) + '<div class="SpellDiv">' + "".join(
        [desc.format(1), head.format("<b></b>x"), desc.format(2), head.format(""), desc.format(3), head.format("<b><i>n</i>m</b>")]
    ) + "</div>" + head.format("out") + desc.format(4)
    assert read_spells(page)[-2:] == ([None, "n"], ["0123", "4"])
    assert read_spells(None)[-2:] == ([], [])
