"""Corpus operators on small made-up texts, against brute force."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grimoire.llm import decontamination, simhash_dedup, substring_dedup
from grimoire.llm.components import components
from grimoire.llm.licenses import TEMPLATES, licenses, patience
from grimoire.llm.token_files import EliasFano, read_documents, read_token_files, write_token_files
from grimoire.llm.tokens import Decoder, Encoder, round_trip

WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(f"p{i}" for i in range(50))
# Made up: copies, a shared passage, periodic text, white space, marks beyond ASCII, nulls and repeated rows.
TEXTS = [
    " ".join(WORDS[:120]), " ".join(WORDS[:120]), f"start {PASSAGE} end", f"other\n{PASSAGE}  tail", "again " * 90,
    "", None, "   ", "É x <|endoftext|> don'T 12½", "short text", "short text", " ".join(reversed(WORDS)),
]
SCHEMA = "doc_id long, text string, key string, row int, deduplicated int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "k", 1, 2) for i, t in enumerate(TEXTS)] + [(None, TEXTS[2], None, None, None), (0, TEXTS[0], "k", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


def without_repeats(texts, width):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    for words in split:
        gone = set()
        for i in range(len(words) - width + 1):
            if seen[tuple(words[i : i + width])] > 1:
                gone |= set(range(i, i + width))
        yield b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone)


@pytest.mark.parametrize("width", [5, 35])
def test_repeated_passages_go(docs, width):
    got = substring_dedup.remove_repeated(docs, width=width).select("text", "deduplicated.*").collect()
    texts = [r.text for r in got]
    assert [tuple(r)[1:] for r in got] == list(without_repeats(texts, width))
    assert Counter(texts) == Counter(r.text for r in docs.collect())


def test_a_full_sketch_loses_no_window(docs):
    few = substring_dedup.remove_repeated(docs, width=5, max_cells=1 << 4).select("text", "deduplicated.kept")
    many = substring_dedup.remove_repeated(docs, width=5).select("text", "deduplicated.kept")
    assert Counter(few.collect()) == Counter(many.collect())


def test_fingerprints_link_at_three_bits(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(-(2**63), 2**63, 60)]
    flips = [b ^ sum(1 << int(i) for i in rng.choice(62, k, replace=False)) for b in base for k in (1, 3, 4)]
    prints = sorted(set(base + flips))
    root = {p: p for p in prints}
    for _ in range(6):
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for block in (4, 4096):
        found = {r.node: r.root for r in components(simhash_dedup.near_links(table, 3, block)).collect()}
        assert {p: found.get(p, p) for p in prints} == root


def test_near_duplicates_and_one_row_of_each_group(docs):
    got = {(r.doc_id, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert {(0, 0), (1, 0), (5, 5), (6, 5), (7, 5), (9, 9), (10, 9), (None, 2)} <= got
    kept = simhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted({c for _, c in got})


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7)], "a long, b long")
    assert {r.root for r in components(links).collect()} == {0}


def test_spaced_seeds_find_changed_passages(spark, docs):
    passage = PASSAGE.split()[:20]
    changed = " ".join("zzz" if i % 5 == 2 else w for i, w in enumerate(passage))
    far = " ".join("zzz" if i % 3 == 2 else w for i, w in enumerate(passage))
    more = spark.createDataFrame([(100, f"a b c {changed} d"), (101, far), (102, "; ".join(passage).upper())], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "too short"), (1, " ".join(passage))], "item_id long, text string")
    rows = docs.select("doc_id", "text").union(more)
    found = decontamination.contaminated(rows, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (3, 1), (None, 1), (100, 1), (102, 1)}
    assert decontamination.without_contaminated(rows, bench).count() == rows.count() - 5
    assert decontamination.contaminated(rows, bench.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("max_words", [0, 50, 1_000_000])
def test_ids_equal_those_of_whole_texts(spark, docs, tokenizer, max_words):
    coded = round_trip(F.col("text"), Encoder(docs, tokenizer, max_words=max_words), Decoder(spark, tokenizer))
    whole = Tokenizer.from_file(tokenizer)
    for row in docs.select("text", coded.alias("coded")).select("text", "coded.*").collect():
        ids = whole.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_token_files_come_back_in_order(spark, docs, tokenizer, scratch_dir):
    write_token_files(docs, Encoder(docs, tokenizer), f"{scratch_dir}/ids", end_id=1)
    rows = sorted(read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in rows]
    assert keys == [None, 0, *range(len(TEXTS))]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    whole = Tokenizer.from_file(tokenizer)
    for row in rows[2:]:
        ids = whole.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 1]


def test_chosen_documents_from_token_files(spark, docs, tokenizer, scratch_dir):
    shifted = docs.withColumn("doc_id", F.col("doc_id") * 5 - 12)
    write_token_files(shifted, Encoder(docs, tokenizer), f"{scratch_dir}/ids", end_id=1)
    every = Counter((r.doc_id, r.ids) for r in read_token_files(spark, f"{scratch_dir}/ids").collect())
    wanted = [-12, 3, 4, 43, 43, 10**15, -(10**15)]
    found = Counter(tuple(r) for r in read_documents(spark, f"{scratch_dir}/ids", wanted).collect())
    assert found == Counter({k: n for k, n in every.items() if k[0] in wanted}) and found.total() == 4
    assert read_documents(spark, f"{scratch_dir}/ids", []).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 5, 5, 9], [7] * 700, [2**63, 2**64 - 1], list(range(0, 10**6, 997))])
def test_elias_fano_gives_back_every_number(values):
    code = EliasFano(EliasFano.encode(np.array(values, np.uint64)))
    assert code.all().tolist() == values
    assert [code.select(i) for i in range(len(values))] == values


def test_patience_alignment():
    assert patience("x a b c y d".split(), "a b c d".split()) == [(1, 0), (2, 1), (3, 2), (5, 3)]
    assert patience([], ["a"]) == []


def test_license_texts_are_found(spark):
    mit = " ".join(TEMPLATES["MIT"].split())
    notice = TEMPLATES["MIT notice"]
    texts = [f"Hello world. {mit} Bye", f"{notice} code {notice.upper()}", "the license of the software", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", licenses(F.col("text")).alias("l"))
    got = {r.id: [(f.license, f.first_word) for f in r.l] for r in rows.collect()}
    assert got == {0: [("MIT", 2)], 1: [("MIT notice", 0), ("MIT notice", 6)], 2: [], 3: [], 4: []}


def test_a_license_after_prose_is_found_whole(spark):
    mit, prose = " ".join(TEMPLATES["MIT"].split()), "the story of a copy that is to be sold in the shop " * 6
    rows = spark.createDataFrame([(f"{prose}{mit} and that is the end of the story",)], "text string").select(licenses(F.col("text")).alias("l"))
    (found,) = rows.first().l
    start = len(prose.split())
    assert tuple(found) == ("MIT", start, start + len(mit.split()) - 1, 1.0)


def test_deciding_words_tell_licenses_apart(spark):
    texts = [
        "Released under the BSD License.", "Licensed under CC BY 4.0.", "Distributed under the MIT license.",
        "This work is licensed under the GNU General Public License, version 2.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This book is licensed under the GNU General Public License, version 3.",
    ]
    named = {n: TEMPLATES[n] for n in ("MIT notice", "CC-BY-NC-4.0 notice", "GPL-3.0 notice")}
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", licenses(F.col("text"), named).alias("l"))
    assert {r.id: [f.license for f in r.l] for r in rows.collect()} == {0: [], 1: [], 2: ["MIT notice"], 3: [], 4: [], 5: ["GPL-3.0 notice"]}


def test_common_licenses_are_named(spark):
    texts = {
        "(c) Example. All rights reserved.": "All rights reserved",
        "Released under the BSD License.": "BSD notice",
        "Licensed under CC BY 4.0.": "CC-BY-4.0 notice",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0 notice",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 notice",
        "Licensed under the GNU Lesser General Public License v2.1": "LGPL-2.1 notice",
        "Distributed under the AGPLv3.": "AGPL-3.0 notice",
        "Released under an MIT License": "MIT notice",
        "Available under the Mozilla Public License 2.0": "MPL-2.0 notice",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause identifier",
        **{TEMPLATES[name].replace("*", ""): name for name in TEMPLATES if ", wording " not in name},
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licenses(F.col("text")).alias("l"))
    assert {r.text: [f.license for f in r.l] for r in rows.collect()} == {text: [name] for text, name in texts.items()}


def test_a_name_alone_is_no_license(spark):
    rows = spark.createDataFrame([("She studied under MIT professors and worked under the MIT program.",)], "text string")
    assert rows.select(licenses(F.col("text")).alias("l")).first().l == []
