"""Packed sequences against the tokenizer itself and the rules of packing, on made-up texts."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from grimoire.llm.packing import OpenSequences, pack_documents, sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "", None, "a", " two  words\n", "<|endoftext|> inside é 漢字 🙂", "long " * 3000, "x" * 200_000, "same text", "same text",
    *(f"word{i} " * (i % 37) for i in range(300)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "s") for i, t in enumerate(TEXTS)] + [(None, "no id", 1, "s"), (2, "a", 1, "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, piece int, sequence_id string")


def test_pieces_hold_whole_documents_and_fill_sequences(docs):
    tokenizer, size = Tokenizer.from_file(PATH), 64
    rows = pack_documents(docs, PATH, size, end_id=2).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, len(row.ids) // 4))
    for key, text in [*enumerate(TEXTS), (None, "no id")]:
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_document[key], key=lambda row: row.piece)
        copies = 2 if key == 2 else 1
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == wanted * copies
        if copies == 1:
            assert [p.piece for p in pieces] == list(range(-(-len(wanted) // size)))
            assert all(len(p.ids) == 4 * size for p in pieces[1:])
            assert [p.start for p in pieces] == np.cumsum([0, *(len(p.ids) // 4 for p in pieces)])[:-1].tolist()
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= size
    assert len(by_sequence) <= 1.02 * sum(len(r.ids) // 4 for r in rows) / size + 8


def test_sequences_join_their_pieces(docs):
    pieces = pack_documents(docs, PATH, 50, end_id=2).persist()
    found = {r.sequence_id: r.ids for r in sequences(pieces).collect()}
    for row in pieces.collect():
        assert found[row.sequence_id][4 * row.offset :].startswith(row.ids)
    assert sum(map(len, found.values())) == sum(len(r.ids) for r in pieces.collect())


def test_empty_table_and_texts_without_ids(docs):
    assert pack_documents(docs.limit(0), PATH, 50, end_id=2).count() == 0
    assert pack_documents(docs.where("text = '' or text is null"), PATH, 50).count() == 0


def test_best_fit_and_the_fullest_closes():
    bins = OpenSequences(10, limit=2)
    assert [bins.place(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]  # the least space that fits
    assert bins.place(8) == (2, 0)
    assert bins.place(5) == (3, 0)  # three are open: the one with 2 free places closes
    assert [bins.place(n) for n in (2, 5, 2)] == [(0, 6), (3, 5), (0, 8)]
