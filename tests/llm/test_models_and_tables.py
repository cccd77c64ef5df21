"""Classifiers on made-up labelled texts, nearest vectors and fixity trees against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from grimoire.llm.boosting import fit
from grimoire.llm.fixity import audit
from grimoire.llm.nearest import nearest
from grimoire.llm.quality import fit_quality, quality_score
from grimoire.llm.toxicity import expected_severity, fit_severity


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 5))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 3] > 0.3)).astype(int)
    forest = fit(rows[:3000], labels[:3000])
    assert ((forest.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_boosted_trees_without_both_classes():
    assert fit(np.empty((0, 3)), np.empty(0)).scores(np.zeros((2, 3))).tolist() == [0.5, 0.5]
    assert fit(np.zeros((9, 3)), np.ones(9)).scores(np.zeros((1, 3)))[0] > 0.9


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: every fourth is shouted, every fifth holds an invented insult."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(1500):
        words = [f"{'abcdefgh'[j % 8]}{j}word" for j in rng.integers(0, 300, rng.integers(5, 60))]
        if i % 5 == 0:
            words.insert(len(words) // 2, "grumblix")
        text = " ".join(words)
        rows.append((i, text.upper() + "!!" if i % 4 == 0 else text, int(i % 4 != 0), int(i % 5 == 0)))
    return spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, good int, toxic int")


def test_quality_on_held_out_texts(labelled):
    forest = fit_quality(labelled, labelled.where("doc_id % 3 > 0").select("doc_id", F.col("good").alias("label")))
    scored = labelled.select("doc_id", "good", quality_score(F.col("text"), forest).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score > 0.5) == r.good for r in scored if r.doc_id is not None and r.doc_id % 3 == 0]) > 0.98


def test_severity_on_held_out_texts(labelled):
    model = fit_severity(labelled, labelled.where("doc_id % 3 > 0").select("doc_id", F.col("toxic").alias("label")))
    scored = labelled.select("doc_id", "toxic", expected_severity(F.col("text"), model).alias("severity")).collect()
    assert (np.diff(model.thresholds) >= 0).all()
    assert np.mean([(r.severity > 0.5) == r.toxic for r in scored if r.doc_id is not None and r.doc_id % 3 == 0]) > 0.98


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8)) * 3
    vectors = [(centres[i % 12] + rng.normal(size=8)).tolist() for i in range(1200)]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] * 8), (5005, [9.0] * 3), (5020, [9.0] * 9), (5004, vectors[7]), (3, vectors[3])]
    table = spark.createDataFrame(list(enumerate(vectors)) + odd, "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id % 20 = 0"), 10, list_size=60).collect()
    ids, matrix = np.array([*range(1200), 5004]), np.array([*vectors, vectors[7]])
    hits = 0
    for query in range(0, 1200, 20):
        found = sorted((r for r in rows if r.query_id == query), key=lambda r: r.rank)
        scores = matrix @ matrix[query]
        assert [r.rank for r in found] == list(range(1, 11))
        assert [r.score for r in found] == pytest.approx([scores[np.flatnonzero(ids == r.vec_id)[0]] for r in found])
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        scores[ids == query] = -np.inf
        hits += len({r.vec_id for r in found} & set(ids[np.argsort(-scores, kind="stable")[:10]].tolist()))
    assert hits >= 0.9 * 600
    assert nearest(table.limit(0), table, 3).count() == 0


def test_nearest_vectors_with_one_very_common_vector(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 6))
    vectors[300:] = vectors[300]
    vectors[600:640] += rng.normal(size=(40, 6)) * 1e-9
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id % 20 = 0"), 15, list_size=30).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in rows} == dict.fromkeys(range(0, 900, 20), 15)


def test_nearest_vectors_without_clusters_in_many_lists(spark):
    vectors = np.random.default_rng(6).normal(size=(8000, 24))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id % 40 = 0"), 10, list_size=16).collect()
    scores = vectors[::40] @ vectors.T
    scores[np.arange(200), np.arange(0, 8000, 40)] = -np.inf
    true = {(40 * q, v) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :10].tolist()) for v in best}
    assert len(true & {(r.query_id, r.vec_id) for r in rows}) >= 0.92 * len(true)


def test_fixity_audit_names_damaged_offsets(spark):
    rows = [(i * 37, f"page {i}") for i in range(500)] + [(-4, "negative"), (None, "no offset"), (37, "page 1")]
    archive = spark.createDataFrame(rows, "offset long, body string")
    assert audit(archive, archive.repartition(3), "offset", ["body"]).count() == 0
    copy = [(o, "damaged" if o == 74 else b) for o, b in rows[:-1] if o != 370] + [(99, "new")]
    found = audit(archive, spark.createDataFrame(copy, "offset long, body string"), "offset", ["body"]).collect()
    assert {(r.offset, r.state) for r in found} == {(37, "changed"), (74, "changed"), (370, "missing"), (99, "extra")}


def test_fixity_audit_names_a_damaged_record_among_many_of_one_offset(spark):
    archive = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("offset"), F.concat(F.lit("page "), "id").alias("body"))
    copy = archive.withColumn("body", F.when(F.col("body") == "page 300", "damaged").otherwise(F.col("body")))
    found = audit(archive, copy, "offset", ["body"]).collect()
    digests = [spark.range(1).select(F.sha2(F.lit(f'{{"body":"{body}"}}'), 256)).first()[0] for body in ("page 300", "damaged")]
    assert {tuple(r) for r in found} == {(None, "changed", digests[0], 1, 0), (None, "changed", digests[1], 0, 1)}
