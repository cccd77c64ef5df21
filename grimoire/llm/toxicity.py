"""Severity of toxic language, by cumulative-link ordinal regression.

A text has the sparse features of its distinct lower-cased words and their
five-letter beginnings.  One weight for each feature serves all grades: the
chance that the grade is above g is sigmoid(sum of weights - threshold g), with
thresholds in ascending order.  The expected severity is the sum of those chances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import coded_words, hashed, slices

#: Labelled texts that the weights are fitted on, at most.
SAMPLE = 10_000
FEATURES = 1 << 22
BEGINNING = 5
#: Only features that this many sampled texts have, and whose texts are graded unlike the rest, get a weight.
LEAST_TEXTS = 5
LEAST_EVIDENCE = 4.0
#: Toxic from this expected severity on.
THRESHOLD = 0.5


@dataclass
class Severity:
    weights: np.ndarray  # by feature
    thresholds: np.ndarray  # ascending, one less than there are grades

    def expected(self, sums: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(self.thresholds - sums[:, None]))).sum(axis=1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every text's distinct features; null and empty texts have none."""
    marks = " .,;:!?\"'()[]*#|"
    words, distinct, offsets = coded_words(texts)
    plain = [w.strip(marks).lower() for w in distinct.to_pylist()]
    both = np.stack([hashed(pa.array(column, pa.string())) for column in (plain, ["^" + w[:BEGINNING] for w in plain])], axis=1)
    blank = np.array([not w for w in plain], bool)[words]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[~blank]
    found = (both % np.uint64(FEATURES)).astype(np.int64)[words[~blank]]
    return np.divmod(np.unique((owner[:, None] * FEATURES + found).ravel()), FEATURES)


def fit_ordinal(text: np.ndarray, feature: np.ndarray, grades: np.ndarray, steps: int = 600, ridge: float = 1e-5) -> Severity:
    """Weights and thresholds for grades 0, 1, ... of texts given by (text, feature) pairs, by gradient ascent."""
    levels = int(grades.max(initial=0))
    n, toxic = len(grades), grades > 0
    texts = np.bincount(feature, minlength=FEATURES)
    graded = np.bincount(feature, toxic[text].astype(float), FEATURES)
    share = toxic.mean() if n else 0.0
    evidence = (graded - texts * share) / np.sqrt(np.maximum(texts * share * (1 - share), 1e-9))
    used = np.flatnonzero((texts >= LEAST_TEXTS) & (np.abs(evidence) > LEAST_EVIDENCE))
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    text, column = text[place[feature] >= 0], place[feature][place[feature] >= 0]
    above = grades[:, None] > np.arange(levels)
    weights = np.zeros(len(used))
    chance = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3) if n else np.zeros(0)
    thresholds = np.log(1 / chance - 1)
    squares = [np.full(len(used), 1e-8), np.full(levels, 1e-8)]
    for _ in range(steps if n else 0):
        sums = np.bincount(text, weights[column], n)
        chances = 1 / (1 + np.exp(np.append(np.insert(thresholds, 0, -np.inf), np.inf) - sums[:, None]))
        # The likelihood of grade g is P(above g - 1) - P(above g).
        likely = np.maximum(-np.diff(chances, axis=1)[np.arange(n), grades], 1e-9)
        slope = chances * (1 - chances)
        low, high = slope[np.arange(n), grades], slope[np.arange(n), grades + 1]
        by_weight = np.bincount(column, ((low - high) / likely)[text], len(used)) / n - ridge * weights
        by_threshold = np.zeros(levels + 2)
        np.add.at(by_threshold, grades, -low / likely / n)
        np.add.at(by_threshold, grades + 1, high / likely / n)
        for values, gradient, square in ((weights, by_weight, squares[0]), (thresholds, by_threshold[1:-1], squares[1])):
            square += gradient**2
            values += gradient / np.sqrt(square)
        thresholds.sort()
    all_weights = np.zeros(FEATURES, np.float32)
    all_weights[used] = weights
    return Severity(all_weights, thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text") -> Severity:
    """Fitted on at most `sample` of `labels` (key, label), chosen by hash; null keys and labels are left out.

    Of several texts of one key, one counts.
    Labels above 1 are grades as they stand.  Where labels only say toxic or
    not, the toxic texts with more toxic features than their median are given
    grade 2, so that severity tells a slip from abuse.
    """
    chosen = (
        labels.select(F.col(key).alias("key"), F.col("label").cast("int").alias("label")).dropna()
        .groupBy("key").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key").limit(sample)
    )
    found = F.arrow_udf(feature_lists, "array<int>")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    each = texts.select("key", "label", found("text").alias("features")).groupBy("key", "label")
    rows = each.agg(F.min("features").alias("features")).toArrow().sort_by("key").combine_chunks()
    lists = rows.column("features").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    owner, feature = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy().astype(np.int64)
    grades = rows.column("label").to_numpy().astype(np.int64)
    model = fit_ordinal(owner, feature, grades)
    toxic = grades == 1
    if grades.max(initial=0) == 1:
        marked = np.bincount(owner, model.weights[feature] > 0, len(grades))
        grades = np.where(toxic & (marked > np.median(marked[toxic])), 2, grades)
        model = fit_ordinal(owner, feature, grades)
    return model


def feature_lists(texts: pa.Array) -> pa.Array:
    parts = [pa.array([], pa.list_(pa.int32()))]
    for start, stop in slices(texts):
        owner, feature = features(texts.slice(start, stop - start))
        ends = np.append(0, np.cumsum(np.bincount(owner, minlength=stop - start)))
        parts.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(feature.astype(np.int32))))
    return pa.concat_arrays(parts)


def expected_severity(text: Column, model: Severity) -> Column:
    """From 0 (harmless) to the highest grade; a null text gets what an empty one gets."""
    used = np.flatnonzero(model.weights)
    # Few features have a weight, so only those travel to the tasks.
    weights, thresholds = model.weights[used], model.thresholds

    def score(texts: pa.Array) -> pa.Array:
        here = Severity(np.zeros(FEATURES, np.float32), thresholds)
        here.weights[used] = weights
        parts = [np.empty(0)]
        for start, stop in slices(texts):
            owner, feature = features(texts.slice(start, stop - start))
            parts.append(here.expected(np.bincount(owner, here.weights[feature], stop - start)))
        return pa.array(np.concatenate(parts))

    return F.arrow_udf(score, "double")(text)
