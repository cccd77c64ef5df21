"""Whitened vectors against numpy on made-up vectors, many of them equal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from grimoire.llm.whitening import whiten

SCHEMA = "id long, x array<long>, component string, whitened int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    vectors[:, 5] = 17  # does not vary
    vectors[150:] = vectors[150]
    vectors[390:] = vectors[3]
    return [(i, v, "s", 0) for i, v in enumerate(vectors.tolist())]


ODD = [(900, None, None, None), (901, [1, None, 3, 4, 5, 6], None, None), (902, [1, 2], None, None), (903, [], None, None)]


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_numpy(spark, rows, by_count):
    table = spark.createDataFrame(rows + ODD, SCHEMA)
    found = whiten(table, "id", F.col("x"), 3, by_count=by_count).collect()
    x = np.array([v for _, v, *_ in rows])
    fitted = x if by_count else np.unique(x, axis=0)
    n, cov = len(fitted), np.cov(fitted.T.astype(float), bias=True)
    values, directions = np.linalg.eigh(cov)
    expected = (x - fitted.mean(axis=0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = np.full((len(x), 3), np.nan)
    for row in found:
        got[row.id, row.component - 1] = row.whitened
        assert row.n == n and row.identity_error < 1e-9
        assert row.explained == pytest.approx(values[-row.component] / cov.trace())
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[row.id], fitted.sum(axis=0)))
    assert len(found) == got.size
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9


def test_directions_without_variance_have_no_component(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert whiten(table, "id", F.col("x"), 16).agg(F.max("component")).first()[0] == 5


def test_empty_table_and_equal_vectors(spark, rows):
    assert whiten(spark.createDataFrame([], SCHEMA), "id", F.col("x"), 3).count() == 0
    assert whiten(spark.createDataFrame(rows[200:300], SCHEMA), "id", F.col("x"), 3).count() == 0
