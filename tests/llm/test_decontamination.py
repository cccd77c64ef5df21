"""Benchmark overlaps against a comparison of all windows, on made-up texts."""

import time

import numpy as np

from grimoire.llm.decontamination import contaminated

DOCS, ITEMS = "doc_id long, text string, item string", "item_id long, text string"


def every_window(docs, items):
    """(doc, item): most equal words of any window of up to 15 words, and its first place."""
    for d, text in docs:
        for i, item in items:
            a, b = text.split(), item.split()
            size, best = min(15, len(b)), (0, 0)
            for at in range(len(a) - size + 1):
                for s in range(len(b) - size + 1):
                    equal = sum(x == y for x, y in zip(a[at : at + size], b[s : s + size]))
                    best = max(best, (equal, -at))
            if best[0] * 5 >= size * 4:
                yield d, i, -best[1], best[0]


def test_equals_a_comparison_of_all_windows(spark):
    rng = np.random.default_rng(10)
    few = lambda n, words: " ".join(f"w{i}" for i in rng.integers(0, words, n))
    items = [(i, few(n, 3 + i)) for i, n in enumerate((8, 11, 15, 16, 30, 40))]
    docs = [(i, few(int(rng.integers(5, 90)), 3 + i % 8)) for i in range(60)]
    for i, (_, item) in enumerate(items):  # copies with every seventh word replaced
        docs.append((100 + i, " ".join(w if n % 7 else "other" for n, w in enumerate(item.split()))))
    found = contaminated(spark.createDataFrame([(*d, "") for d in docs], DOCS), spark.createDataFrame(items, ITEMS))
    assert {tuple(r) for r in found.collect()} == set(every_window(docs, items))


def test_one_word_repeated_very_often(spark):
    docs = spark.createDataFrame([(1, "again " * 100_000, ""), (2, "again " * 14, "")], DOCS)
    items = spark.createDataFrame([(1, "again " * 200), (2, "again and " * 100)], ITEMS)
    contaminated(docs.limit(0), items).collect()
    start = time.time()
    assert [tuple(r) for r in contaminated(docs, items).collect()] == [(1, 1, 0, 15)]
    assert time.time() - start < 60


def test_short_texts_count_as_whole_lines_or_sentences(spark):
    texts = ["Who wrote it?", "He asked: who wrote it? Nobody knew.", "Yes. Who wrote it? No.", "a\nwho wrote it\nb", "so who wrote it", None, ""]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(7, "Who wrote it?"), (8, ""), (9, None)], ITEMS)
    assert {tuple(r) for r in contaminated(docs, items).collect()} == {(0, 7, 0, 3), (2, 7, 1, 3), (3, 7, 1, 3)}
