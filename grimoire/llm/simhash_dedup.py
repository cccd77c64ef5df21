"""Near-duplicate texts by 64-bit SimHash fingerprints.

Two fingerprints are linked when they differ in at most `distance` bits.  The
search follows the general pigeonhole principle: the 64 bits are dealt into
parts, part i gets a threshold t_i, and if the t_i + 1 add up to distance + 1
then linked fingerprints differ in at most t_i bits of some part.  Bits that
agree often are put together, so that the other parts tell fingerprints apart
well, and a small dynamic program gives each part its threshold by the number
of candidates it would cause.  A part of threshold -1 is never searched.

Only distinct fingerprints are compared.  Buckets that are too large for one
task are dealt into blocks, and every two blocks meet in a task of their own.
A task returns a tree of verified links, not all pairs, which is all that
connected components need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .staging import stored

BITS = 64
SHINGLE = 3
DISTANCE = 3
#: Fingerprints of one bucket that a task compares with those of another block.
BLOCK = 4096
#: Cost of shuffling a key, in comparisons of two fingerprints.
KEY_COST = 100.0
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    last = ends[shingle:] or ends[-1:]
    hashed = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(last), CHUNK):
        hashes = np.array(
            [hashed(joined[a : b - 1], 42) for a, b in zip(ends[at : at + CHUNK], last[at : at + CHUNK], strict=False)], "<u8"
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(last), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of the lower-cased (A-Z) text's word shingles as a long; 0 for a text without words, null included."""
    of = F.arrow_udf(lambda texts: pa.array([fingerprint_of(t.as_py(), shingle) for t in texts], pa.int64()), "long")
    return of(text)


def agreement(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits in how many both are set."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy())
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([both.ravel().tolist()])], ["n", "both"])

    parts = fingerprints.mapInArrow(sums, "n long, both array<double>")
    total = parts.select("n", F.posexplode("both").alias("pair", "both")).groupBy("pair").agg(F.sum("n"), F.sum("both"))
    rows = sorted(total.collect())
    return (int(rows[0][1]) if rows else 0), np.array([r[2] for r in rows] or [0.0] * BITS**2).reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of equal size, each grown from a bit by those that correlate with it most."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    linked = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, dealt = set(range(BITS)), []
    for size in [BITS // parts + (i < BITS % parts) for i in range(parts)]:
        # Start from the bit that says least, so that weak bits end up together.
        part = [min(left, key=lambda b: (spread[b], b))]
        left.remove(part[0])
        while len(part) < size:
            best = max(left, key=lambda b: (linked[b, part].sum(), -b))
            part.append(best)
            left.remove(best)
        dealt.append(sorted(part))
    return dealt


def candidate_costs(n: int, share: np.ndarray, part: list[int], distance: int) -> list[float]:
    """Estimated cost of searching a part with threshold -1, 0, 1, ...: keys, and pairs that fall within it."""
    differ = 2 * share[part] * (1 - share[part])
    chance = np.zeros(distance + 1)
    chance[0] = 1.0
    for p in differ:
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    costs, keys = [0.0], 0
    for t in range(distance + 1):
        keys += math.comb(len(part), t)
        costs.append(n * keys * KEY_COST + float(n) ** 2 * chance[: t + 1].sum() * (1 + t))
    return costs


def thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds of which t + 1 adds up to distance + 1, by dynamic programming over the parts."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        ahead: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more in range(distance + 2 - used):
                option = (cost + part[more], [*chosen, more - 1])
                if used + more not in ahead or option < ahead[used + more]:
                    ahead[used + more] = option
        best = ahead
    return best[distance + 1]


def plan(fingerprints: DataFrame, distance: int) -> list[tuple[int, int, list[int]]]:
    """(part, mask of its bits, masks to probe) of the cheapest way to search all fingerprints."""
    n, both = agreement(fingerprints)
    share, options = np.diag(both) / max(n, 1), []
    for parts in range(1, distance + 2):
        dealt = correlated_parts(n, both, parts)
        cost, allowed = thresholds([candidate_costs(max(n, 1), share, p, distance) for p in dealt], distance)
        options.append((cost, [(p, t) for p, t in zip(dealt, allowed, strict=True) if t >= 0]))
    signed = lambda bits: int.from_bytes(sum(1 << b for b in bits).to_bytes(8, "little"), "little", signed=True)
    return [
        (i, signed(part), [signed(flips) for k in range(t + 1) for flips in combinations(part, k)])
        for i, (part, t) in enumerate(min(options, key=lambda o: o[0])[1])
    ]


def bucket_trees(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each bucket (rows arrive sorted by bucket); link each to the first of its tree."""

    def trees(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        root, rows, step = np.arange(len(prints)), np.arange(len(prints)), 0
        while len(rows):
            step += 1
            rows = rows[rows + step < len(prints)]
            rows = rows[group[rows] == group[rows + step]]
            near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
            a, b = root[near], root[near + step]
            while (a != b).any():
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (root[root] != root).any():
                    root = root[root]
                a, b = root[near], root[near + step]
        tied = np.flatnonzero(root != np.arange(len(prints)))
        ends = [prints[tied].view(np.int64), prints[root[tied]].view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    keys, prints = np.empty((0, 4), np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)], axis=1)])
        prints = np.concatenate([prints, batch.column(4).to_numpy().view(np.uint64)])
        new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])[: len(keys)]
        whole = int(np.flatnonzero(new)[-1]) if len(keys) else 0
        if whole:
            yield trees(np.cumsum(new[:whole]), prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield trees(np.zeros(len(keys), np.int64), prints)


def near_links(fingerprints: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column `fingerprint`) whose components are those of all near pairs."""
    keys = [
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)).alias("key"))
        for i, mask, flips in plan(fingerprints, distance)
        for flip in flips
    ]
    rows = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("k.part", "k.key", "fingerprint")
    large = (
        rows.groupBy("part", "key").agg(F.count("*").alias("n")).where(F.col("n") > block)
        .select("part", "key", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    met = (
        rows.join(large, ["part", "key"], "left")
        .select("part", "key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"))
        .select("part", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    bucket = ["part", "key", "low", "high"]
    return (
        met.repartition(*bucket).sortWithinPartitions(*bucket)
        .mapInArrow(lambda batches: bucket_trees(batches, distance), "a long, b long")
    )


def near_groups(fingerprints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, root) for each of the distinct `fingerprints`; those linked directly or through others share a root."""
    found = components(near_links(fingerprints.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(found, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", column: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """(key, fingerprint, component_id) for every row; component_id is the smallest key of all texts linked to it.

    A text with fewer words than a shingle counts as one shingle.  Texts
    without words have fingerprint 0 and are linked like any other.  Repeated
    rows stay; a null key is never the smallest while another is there.
    """
    rows = stored(docs.select(F.col(key).alias("id"), fingerprint(F.col(column), shingle).alias("fingerprint")), "simhash")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-distinct")
    rooted = near_groups(distinct, distance)
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, key: str = "doc_id", column: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE
) -> DataFrame:
    """One row of each group of linked texts: that of the smallest key, a null key last, and of equal keys any one."""
    rows = stored(
        docs.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("place"),
            fingerprint(F.col(column), shingle).alias("fingerprint"),
        ),
        "simhash-rows",
    )
    first = F.min(F.struct(F.col("row").getField(key).isNull().alias("unnamed"), F.col("row").getField(key).alias("id"), "place"))
    distinct = stored(rows.groupBy("fingerprint").agg(first.alias("least")), "simhash-distinct")
    kept = near_groups(distinct, distance).groupBy("root").agg(F.min("least").alias("least")).select("least.place")
    return rows.join(kept, "place", "left_semi").select("row.*")
