"""Quality scores of texts: boosted trees over statistics of each document's text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .boosting import Forest, fit
from .words import coded_words, slices

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 20_000
#: Text measured at once; each byte takes some thirty in between.
SLICE_BYTES = 1 << 20
#: Kept from this score on.
THRESHOLD = 0.3

#: Kinds of bytes: lower case, upper case, digits, white space, sentence marks, other marks, outside ASCII.
KINDS = np.full(256, 5)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\n\x0b\f\r", b".,;:?'-")):
    KINDS[list(_bytes)] = _kind
KINDS[128:] = 6


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; all zero for a null or empty one.

    Size in bytes and words (logarithms), the share of each kind of byte, mean
    word length, the shares of distinct words, of words equal to the one
    before, of one-byte words, and of the most frequent word.
    """
    parts = [np.empty((0, 14))]
    for start, stop in slices(texts, SLICE_BYTES):
        codes, distinct, offsets = coded_words(texts.slice(start, stop - start))
        values = [(t or "").encode() for t in texts.slice(start, stop - start).to_pylist()]
        n, size, words = len(values), np.fromiter(map(len, values), np.int64, stop - start), np.diff(offsets)
        kinds = KINDS[np.frombuffer(b"".join(values), np.uint8)]
        kinds = np.bincount(np.repeat(np.arange(n) * 7, size) + kinds, minlength=n * 7).reshape(n, 7)
        owner = np.repeat(np.arange(n), words)
        lengths = np.fromiter(map(len, distinct.cast(pa.binary()).to_pylist()), np.int64, len(distinct))[codes]
        pairs, often = np.unique(owner * max(len(distinct), 1) + codes, return_counts=True)
        whose = pairs // max(len(distinct), 1)
        most = np.zeros(n)
        np.maximum.at(most, whose, often)
        same = np.bincount(owner[1:][(codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
        of_words = [np.bincount(owner, lengths, n), np.bincount(whose, minlength=n), same, np.bincount(owner[lengths == 1], minlength=n), most]
        shares = np.stack(of_words, axis=1) / np.maximum(words, 1)[:, None]
        sizes = np.log1p(np.stack([size, words], axis=1))
        parts.append(np.concatenate([sizes, kinds / np.maximum(size, 1)[:, None], shares], axis=1))
    return np.concatenate(parts)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text") -> Forest:
    """A classifier of `labels` (key, label 0 or 1), fitted on at most `sample` of them, chosen by hash.

    Null keys and labels are left out; of several labels of one key the largest counts,
    and of several texts one.
    """
    chosen = (
        labels.select(F.col(key).alias("key"), F.col("label").cast("int").alias("label")).dropna()
        .groupBy("key").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key").limit(sample)
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    measured = F.arrow_udf(lambda t: pa.array(list(statistics(t)), pa.list_(pa.float64())), "array<double>")
    # `sample` rows of 12 bytes.
    each = texts.join(F.broadcast(chosen), "key").select("key", "label", measured("text").alias("statistics"))
    rows = each.groupBy("key", "label").agg(F.min("statistics").alias("statistics")).toArrow()
    found = np.array(rows.column("statistics").to_pylist(), float).reshape(-1, 14)
    order = np.lexsort(found.T)
    return fit(found[order], rows.column("label").to_numpy()[order])


def quality_score(text: Column, forest: Forest) -> Column:
    """Chance that a text is good, from 0 to 1; null and empty texts are scored like any other."""
    return F.arrow_udf(lambda texts: pa.array(forest.scores(statistics(texts))), "double")(text)
