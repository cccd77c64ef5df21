"""Whitening of integer vectors of which many are equal.

Equal vectors are grouped first: the covariance is fitted, and each vector
whitened, once for every distinct one, and the rows get their results by a join.
Sums are exact, and vectors are centred before they are multiplied, so a large
common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import join_each, stored

#: Directions with a smaller share of the largest variance are noise of rounding.
LEAST_VARIANCE = 1e-10
KEYS = ["key_a", "key_b"]


def vector_keys(x: Column) -> list[Column]:
    return [F.xxhash64(x).alias("key_a"), F.xxhash64(F.lit(1), x).alias("key_b")]


def matrix(lists: pa.Array, dims: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), dims)


def sums(vectors: DataFrame, column: str, dims: int) -> list:
    """Weighted sum of each dimension; exact for integers."""
    entries = vectors.select("weight", F.posexplode(column).alias("dim", "value"))
    found = dict(entries.groupBy("dim").agg(F.sum(F.col("weight") * F.col("value"))).collect())
    return [found[dim] for dim in range(dims)]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, total: int) -> np.ndarray:
    """Weighted covariance with divisor `total`; each task adds up the products of its vectors."""
    dims = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros((dims, dims))
        for batch in batches:
            centred = matrix(batch.column(column), dims) - mean
            added += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(added.ravel())], ["cell", "value"])

    cells = vectors.select("weight", column).mapInArrow(products, "cell long, value double")
    found = dict(cells.groupBy("cell").agg(F.sum("value")).collect())
    return np.array([found.get(cell, 0.0) for cell in range(dims * dims)]).reshape(dims, dims) / max(total, 1)


def principal(cov: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest variances, falling, and their unit directions as columns."""
    values, directions = np.linalg.eigh(cov)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    kept = values > LEAST_VARIANCE * values.max(initial=0)
    return values[kept], directions[:, kept]


def projector(dims: int, total: int, added: list[int], values: np.ndarray, directions: np.ndarray) -> Callable:
    """Whitens the distinct vectors of a task, and measures how far each is from the mean."""
    mean, exact, axes = np.array([s / total for s in added]), np.array(added, np.int64), directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), dims)
            deviations = [Decimal(sum(d * d for d in row)) for row in (total * x - exact).tolist()]
            whitened = (x - mean) @ axes
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(values)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(deviations, pa.decimal128(38, 0)), lists],
                [*KEYS, "count", "weight", "deviation", "whitened"],
            )

    return project


def whiten(rows: DataFrame, key: str, x: Column, components: int, by_count: bool = False) -> DataFrame:
    """A row for each row's vector `x` of integers and each of the first `components` principal components.

    Columns: `key`; `component`, from 1 by falling variance; `n`, the total weight
    of the fit; `deviation`, the exact squared length of n times the vector less
    the sum of all; `whitened`, the centred vector along the component in units of
    its standard deviation; `explained`, the component's share of the whole
    variance; `identity_error`, the largest entry of the whitened vectors'
    covariance less the identity.

    Each distinct vector weighs one in the fit or, with `by_count`, as much as it has
    rows.  Rows whose vector is null or holds null are left out, and so are vectors
    of another length than most rows have.  Directions in which the vectors do not
    vary have no component, so a table of equal vectors gives no row.
    """
    vectors = rows.select(F.col(key).alias("row"), x.alias("x")).where(F.col("x").isNotNull() & ~F.exists("x", F.isnull))
    weight = F.col("count") if by_count else F.lit(1).cast("long")
    distinct = stored(
        vectors.groupBy("x").count().select(*vector_keys(F.col("x")), "count", weight.alias("weight"), "x"), "whitening"
    )
    lengths = distinct.groupBy(F.size("x").alias("dims")).agg(F.sum("count").alias("rows"), F.sum("weight").alias("total"))
    dims, _, total = lengths.orderBy(F.desc("rows"), F.desc("dims")).first() or (0, 0, 0)
    distinct = distinct.where(F.size("x") == dims)
    added = sums(distinct, "x", dims)
    cov = covariance(distinct, "x", np.array([s / total for s in added]), total)
    values, directions = principal(cov, components)

    schema = "key_a long, key_b long, count long, weight long, deviation decimal(38,0), whitened array<double>"
    whitened = stored(distinct.mapInArrow(projector(dims, total, added, values, directions), schema), "whitening")
    mean = np.array(sums(whitened, "whitened", len(values))) / max(total, 1)
    error = np.abs(covariance(whitened, "whitened", mean, total) - np.eye(len(values))).max(initial=0)

    found = join_each(vectors.select("row", *vector_keys(F.col("x"))), whitened.drop("weight"), KEYS)
    explained = F.array(*map(F.lit, (values / cov.trace()).tolist())).cast("array<double>")
    return found.select("row", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("row").alias(key), (F.col("at") + 1).alias("component"), F.lit(total).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
