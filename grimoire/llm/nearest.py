"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are dealt into lists around centroids; a vector near a boundary stands
in several.  A query visits only the lists whose centroids are nearly as close
as its closest one, and scores every vector there exactly.  A sample of queries is
first compared with all vectors; if they would miss too many of their neighbours,
all queries visit as many lists as it takes.

One more coordinate gives all vectors the same length, so that the largest inner
product becomes the smallest distance.  Centroids come from a bounded sample,
cut in halves at the median until the parts are small, which keeps the lists
balanced.  Tasks search them through a graph of neighbouring centroids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .staging import stored

#: Vectors that the centroids are made from, at most, and how many of the table a list is made for.
SAMPLE = 50_000
LIST_SIZE = 500
#: Lists visited at least, and lists joined: those at most this many times as far as the nearest.
VISIT = 1.1
REPLICATE = 1.01
COPIES = 2
NEIGHBOURS = 16
#: Centroids whose neighbours are looked at together.
EXPAND = 8
#: The graph is searched for at most one in so many of all centroids.
FEW = 4
#: Share of the true neighbours that queries have to find, and queries on which it is measured.
RECALL = 0.95
MEASURED = 256
#: Vectors that a task places at once.
BATCH = 256
#: Neighbouring lists that one task searches together, and rows of theirs, and queries to them, that it compares.
GROUP = 8
BLOCK = 8192


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors as the rows of a matrix."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(whole), -1)


@dataclass
class Lists:
    """Centroids, each one's nearest others, and the length that all vectors are brought to."""

    centroids: np.ndarray
    graph: np.ndarray
    length: float

    def nearest(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The `beam` closest centroids found for each vector and their distances, nearest first, along the graph.

        A search for more than a few of all centroids would meet nearly all of them, so it compares all at once.
        """
        if beam * FEW >= len(self.centroids):
            return self.ordered(vectors)
        rows, beam, at, still = np.arange(len(vectors))[:, None], min(beam, len(self.centroids)), 0, 0
        squares, own = (self.centroids**2).sum(axis=1), (vectors**2).sum(axis=1)[:, None]
        # Starting points lie all over: centroids are numbered along the cuts that made them.
        best = np.tile(np.linspace(0, len(self.centroids) - 1, beam).astype(np.int64), (len(vectors), 1))
        while True:
            more = self.graph[best[:, at : at + EXPAND]].reshape(len(vectors), -1)
            near = np.sort(np.concatenate([best, more], axis=1), axis=1)
            products = (self.centroids[near] @ vectors[:, :, None])[:, :, 0]
            far = np.sqrt(np.maximum(squares[near] - 2 * products + own, 0))
            far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
            order = np.argsort(far, axis=1, kind="stable")[:, :beam]
            found = near[rows, order]
            still = still + EXPAND if (found == best).all() else 0
            if still >= beam:
                return found, far[rows, order]
            best, at = found, (at + EXPAND) % beam if still else 0

    def ordered(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All centroids for each vector and their distances, nearest first."""
        squares = (self.centroids**2).sum(axis=1) + (vectors**2).sum(axis=1)[:, None]
        far = np.sqrt(np.maximum(squares - 2 * vectors @ self.centroids.T, 0))
        order = np.argsort(far, axis=1, kind="stable")
        return order, np.take_along_axis(far, order, axis=1)

    def visited(self, queries: np.ndarray, ratio: float, held: np.ndarray, least: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """At least the `beam` closest lists of each query, nearest first, and whether it visits them.

        It visits lists at most `ratio` times as far as the nearest, and further ones until it meets `least` rows.
        The search goes wider until it finds lists too far for every query.
        Queries are brought to the table's length, which does not change their order.
        """
        points = extended(queries * (self.length / np.sqrt((queries**2).sum(axis=1, keepdims=True))), self.length)
        while True:
            near, far = self.nearest(points, beam)
            marked = (far <= far[:, :1] * ratio + 1e-6 * self.length) | (np.cumsum(held[near], axis=1) - held[near] < least)
            if near.shape[1] == len(self.centroids) or not marked[:, -1].any():
                return near, marked
            beam *= 2


def halves(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Centroids of `parts` equal parts, cut at the median along the direction of widest spread."""
    if parts < 2 or len(vectors) < 2:
        return [vectors.mean(axis=0)]
    middle = vectors - vectors.mean(axis=0)
    direction = np.linalg.eigh(middle.T @ middle)[1][:, -1]
    order, cut = np.argsort(middle @ direction, kind="stable"), len(vectors) * (parts // 2) // parts
    return halves(vectors[order[:cut]], parts // 2) + halves(vectors[order[cut:]], parts - parts // 2)


def extended(vectors: np.ndarray, length: float) -> np.ndarray:
    return np.concatenate([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))[:, None]], axis=1)


def build_lists(vectors: DataFrame, sample: int, list_size: int) -> Lists | None:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, length = vectors.agg(F.count("*"), F.max(norm)).first()
    if not n:
        return None
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    points = extended(matrix(chosen.column(0)), length)
    centroids = np.array(halves(points, max(1, min(n // list_size, len(points) // 8))))
    # Copies of one vector can fill several parts, which then are one list.
    centroids = centroids[np.sort(np.unique((centroids / length).round(7), axis=0, return_index=True)[1])]
    apart = ((centroids[:, None] - centroids[None]) ** 2).sum(2) if len(centroids) < 2000 else None
    if apart is None:
        squares = (centroids**2).sum(1)
        apart = squares[:, None] + squares - 2 * centroids @ centroids.T
    return Lists(centroids, np.argsort(apart, axis=1, kind="stable")[:, : NEIGHBOURS + 1], length)


def in_lists(rows: DataFrame, place: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """A row (list, id, vector) for each list that `place` marks for a vector; it gives lists and marks, a row for each vector."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                near, marked = place(matrix(part.column("vector")))
                row, column = np.nonzero(marked)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near[row, column].astype(np.int32)), taken.column("id"), taken.column("vector")], ["list", "id", "vector"]
                )

    return rows.mapInArrow(placed, T.StructType([T.StructField("list", T.IntegerType()), *rows.schema]))


def joined(lists: Lists, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that vectors of the table stand in: the nearest, and others that are nearly as close."""
    near, far = lists.nearest(extended(vectors, lists.length), 4 * COPIES)
    return near[:, :COPIES], (far <= far[:, :1] * REPLICATE + 1e-6 * lists.length)[:, :COPIES]


def lists_needed(rows: DataFrame, asked: DataFrame, k: int, visited: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> int:
    """How many of its nearest lists a query has to visit, besides those `visited`, to find the share RECALL of its neighbours.

    The true neighbours of a sample of queries come from all `rows` (list, id, vector).
    """
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(MEASURED).toArrow()
    if not sample.num_rows:
        return 0
    queries, own = matrix(sample.column("vector")), sample.column("id").to_numpy()[:, None]
    near, marked = visited(queries)
    # By query and list: how many lists have to be visited to reach it, 0 if it is visited anyway.
    needed = np.empty(near.shape, np.int32)
    np.put_along_axis(needed, near, np.where(marked, 0, np.arange(1, near.shape[1] + 1)).astype(np.int32), axis=1)

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((len(own), 0)), np.empty((len(own), 0), np.int64), np.empty((len(own), 0), np.int32)]
        for batch in batches:
            ids = np.broadcast_to(batch.column("id").to_numpy(), (len(own), batch.num_rows))
            scores = np.where(ids == own, -np.inf, queries @ matrix(batch.column("vector")).T)
            both = [np.concatenate(c, axis=1) for c in zip(best, (scores, ids, needed[:, batch.column("list").to_numpy()]), strict=True)]
            # A vector can come once from each of its lists.
            top = np.argpartition(-both[0], min(COPIES * k, both[0].shape[1]) - 1, axis=1)[:, : COPIES * k]
            best = [np.take_along_axis(c, top, axis=1) for c in both]
        query, column = np.nonzero(best[0] > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(c[query, column]) for c in best)], ["query", "score", "id", "needed"])

    found = rows.select("list", "id", "vector").mapInArrow(closest, "query long, score double, id long, needed int")
    found = found.groupBy("query", "id").agg(F.max("score").alias("score"), F.min("needed").alias("needed"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id", "needed")))
    true = found.groupBy("query").agg(F.slice(ranked, 1, k).needed.alias("needed")).select(F.explode("needed")).toArrow()
    counts = np.sort(true.column(0).to_numpy())
    return int(counts[int(np.ceil(RECALL * len(counts))) - 1]) if len(counts) else 0


def first_k(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best different vectors of each query, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])
    query, vec, score = query[new], vec[new], score[new]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], vec[best], score[best]


def best_of(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows for each query, each compared with the rows of the lists that it visits.

    A matrix product finds the candidates.  Their scores are then summed in the
    order of the components, so that equal vectors get equal scores anywhere.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and rows.num_rows:
        (visits, query_ids, left), (lists, ids, right) = (
            (t.column("list").to_numpy(), t.column("id").to_numpy(), matrix(t.column("vector"))) for t in (queries, rows)
        )
        rounding = 1e-9 * np.sqrt((left**2).sum(axis=1).max() * (right**2).sum(axis=1).max())
        for number in np.intersect1d(visits, lists):
            here, visitors = np.flatnonzero(lists == number), np.flatnonzero(visits == number)
            for start in range(0, len(visitors), BATCH):
                asked = visitors[start : start + BATCH]
                near = left[asked] @ right[here].T
                near[query_ids[asked, None] == ids[here]] = -np.inf
                last = len(here) - min(k, len(here))
                least = np.partition(near, last, axis=1)[:, last, None] - rounding
                q, r = np.nonzero((near >= least) & (near > -np.inf))
                q, r = asked[q], here[r]
                score = np.zeros(len(q))
                for a, b in zip(left.T, right.T, strict=True):
                    score += a[q] * b[r]
                found.append(first_k(query_ids[q], ids[r], score, k))
    best = first_k(*(np.concatenate(c) for c in zip(*found, strict=True)), k)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), best, strict=True)))


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """(id, vector) once for each id, without null or zero vectors and those with null or non-finite parts."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    single = vectors.schema[column].dataType == T.ArrayType(T.FloatType())
    return (
        vectors.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<float>" if single else "array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", column: str = "embedding",
    visit: float = VISIT, sample: int = SAMPLE, list_size: int = LIST_SIZE,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors found with the largest inner product, ties to the smaller id.

    `queries` has the columns of `vectors`; a query never finds its own id.
    Rows that repeat an id count once.  Null and zero vectors, and those with
    null or non-finite parts, take no part, nor do those of another length than most.
    """
    lengths = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("dims")).count()
    dims = (lengths.orderBy(F.desc("count"), F.desc("dims")).first() or [0])[0]
    table, asked = (usable(rows.where(F.size(column) == dims), key, column) for rows in (vectors, queries))
    lists = build_lists(table, sample, list_size)
    if lists is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Lists are numbered along the cuts, so that those of a group lie side by side.
    group = F.floor(F.col("list") / GROUP).cast("int")
    rows = stored(in_lists(table, partial(joined, lists)).withColumn("group", group), "vector-lists")
    held = np.zeros(len(lists.centroids), np.int64)
    for number, count in rows.groupBy("list").count().collect():
        held[number] = count
    visited = partial(lists.visited, ratio=visit, held=held, least=COPIES * (k + 1))
    more = lists_needed(rows, asked, k, partial(visited, beam=len(held)))

    def widened(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, marked = visited(queries, beam=more + 2 * NEIGHBOURS)
        return near, marked | (np.arange(near.shape[1]) < more)

    wanted = stored(in_lists(asked, widened).withColumn("group", group), "vector-queries")
    # Both sides of a large group are dealt into blocks, and every two blocks meet.  One row for each group.
    sizes = [s.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(n)) for s, n in ((rows, "row_blocks"), (wanted, "query_blocks"))]
    blocks = F.broadcast(vectors.sparkSession.createDataFrame(sizes[0].join(sizes[1], "group").toArrow()))
    dealt = [
        side.join(blocks, "group").select(
            "group", (F.pmod(F.xxhash64("id"), own)).cast("int").alias(name), F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other),
            "list", "id", "vector",
        )
        for side, own, name, others, other in (
            (wanted, F.col("query_blocks"), "q", "row_blocks", "r"), (rows, F.col("row_blocks"), "r", "query_blocks", "q"),
        )
    ]
    cell = ["group", "q", "r"]
    found = dealt[0].groupBy(*cell).cogroup(dealt[1].groupBy(*cell)).applyInArrow(
        lambda q, r: best_of(q, r, k), "query_id long, vec_id long, score double"
    )
    # A query has k rows from each group that it visits; a vector in lists of two groups comes twice.
    candidates = F.array_distinct(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id")))
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(candidates), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", (-F.col("b.minus")).alias("score")
    )
