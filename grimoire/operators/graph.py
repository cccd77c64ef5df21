"""The crawler's PageRank over a link graph, as an iterative Spark job.

Semantics (kept on purpose, they are not textbook PageRank):

* pages V are the distinct declared names; a name on several rows is one page
  with several lists, and every list shares its page's rank separately;
* links are list elements as a bag: self-links and repeats count each time; a
  NULL list is empty; a NULL element counts in its list's length but passes
  to no page;
* every declared page starts at rank 1 (no division by the page count);
* one step: ``r'(v) = (1 - d) + d * sum(r(u) / len(list))`` over the links of
  every page ``u`` into ``v``, for every declared page and every link target;
* targets that are not declared get a rank but pass nothing on, and pages
  without links lose their mass: nothing is normalised or redistributed.

Plan shape, the same at every size:

* the lists are shuffled once on their page and persisted, so no step re-reads
  the link table, and a join that keeps that partitioning moves only the ranks;
* a step joins each rank with the page's lists and explodes them afterwards, so
  a page with a million links is one row until its contributions are made, and
  these are summed map-side before they move;
* every page carries its own rank along once, in a row that contributes nothing;
* the rank lineage is cut by writing the ranks to a table in the run's
  folder under ``spark.checkpoint.dir`` every few steps and continuing from
  the written table, so a lost executor recomputes at most those steps and
  the plan does not grow with the number of steps.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import StorageLevel

from ..session import run_path

DAMPING = 0.85
STEPS = 20

# The setting before the first running loop, then an entry for each running loop.
_LOOPS: list[str | None] = []
_LOCK = Lock()


@dataclass
class LinkGraph:
    """A link graph staged for ranking."""

    pages: DataFrame  # name: one row per declared page
    lists: DataFrame  # src, targets, out_degree, own; hash-partitioned and sorted by src, persisted
    scratch: str  # folder (under spark.checkpoint.dir) for the rank tables of this run

    def release(self) -> None:
        self.lists.unpersist()
        self.pages.unpersist()


def declared_pages(graph: DataFrame) -> DataFrame:
    return graph.select("name").distinct()


def explode_links(graph: DataFrame) -> DataFrame:
    """One row per non-NULL list element: ``src, pos, dst, out_degree`` (list length)."""
    lists = graph.select(
        F.col("name").alias("src"),
        F.coalesce(F.col("adjlist"), F.array().cast("array<string>")).alias("adj"),
    )
    links = lists.select("src", F.size("adj").alias("out_degree"), F.posexplode("adj").alias("pos", "dst"))
    return links.where(F.col("dst").isNotNull())


def stage(graph: DataFrame, partitions: int | None = None) -> LinkGraph:
    """Partition the lists of ``graph`` (columns ``name, adjlist``) by page.

    Each declared page also has an ``own`` row that lists only the page itself.
    """
    spark = graph.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = declared_pages(graph).persist(StorageLevel.MEMORY_AND_DISK)
    lists = graph.where(F.array_size("adjlist") > 0).select(
        F.col("name").alias("src"), F.col("adjlist").alias("targets"), F.array_size("adjlist").alias("out_degree"), F.lit(False).alias("own")
    )
    own = pages.select(F.col("name").alias("src"), F.array("name").alias("targets"), F.lit(1).alias("out_degree"), F.lit(True).alias("own"))
    # Cached under a fixed plan, the lists keep reporting their partitioning
    # and order, so later merge joins against them need no exchange or sort.
    with fixed_plan(spark):
        staged = (
            lists.union(own).repartition(partitions, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
        )
    return LinkGraph(pages=pages, lists=staged, scratch=run_path(spark, "pagerank"))


def initial_ranks(g: LinkGraph) -> DataFrame:
    return g.pages.select("name", F.lit(1.0).alias("rank"))


def step(g: LinkGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One step: ``ranks(name, rank)`` -> ``(name, rank, prev)``, ``prev`` NULL for new pages.

    ``ranks`` is read once, which keeps the plan of ``k`` uncheckpointed steps
    linear in ``k``.  Targets that are not declared have no lists; they only
    carry their own rank.
    """
    # A merge join against the lists as stored: only the rank side moves.
    joined = ranks.select(F.col("name").alias("src"), "rank").join(g.lists.hint("merge"), "src", "left")
    own = F.coalesce("own", F.lit(True))
    links = joined.select(
        "rank", "out_degree", own.alias("own"), F.explode(F.coalesce("targets", F.array("src"))).alias("name")
    ).where(F.col("own") | F.col("name").isNotNull())
    rows = links.select(
        "name",
        F.when(F.col("own"), F.lit(0.0)).otherwise(F.col("rank") / F.col("out_degree")).alias("contrib"),
        F.when(F.col("own"), F.col("rank")).alias("prev"),
    )
    summed = rows.groupBy("name").agg(F.sum("contrib").alias("total"), F.max("prev").alias("prev"))
    # round() keeps 1 - 0.85 at 0.15 instead of 0.15000000000000002.
    floor = round(1.0 - damping, 12)
    return summed.select(
        "name", (F.lit(floor) + F.lit(damping) * F.col("total")).alias("rank"), "prev"
    )


@contextmanager
def fixed_plan(spark):
    """Run the step loop with adaptive execution off, restoring the setting after.

    The loop's physical plan is fixed by design (lists pre-partitioned,
    contributions combined map-side); re-optimising it after every stage costs
    more than it saves when a job has many short stages.  Of several loops in
    one session the first saves the setting and the last restores it.
    """
    key = "spark.sql.adaptive.enabled"
    with _LOCK:
        if not _LOOPS:
            _LOOPS.append(spark.conf.get(key, None))
        _LOOPS.append(None)
        spark.conf.set(key, "false")
    try:
        yield
    finally:
        with _LOCK:
            _LOOPS.pop()
            if len(_LOOPS) == 1:
                before = _LOOPS.pop()
                if before is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, before)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and continue from the written table (cuts the lineage)."""
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _check_args(steps: int, damping: float) -> None:
    if steps < 0:
        raise ValueError("steps must be >= 0")
    if not 0.0 <= damping <= 1.0:
        raise ValueError("damping must be between 0 and 1")


def pagerank(
    graph: DataFrame,
    steps: int = STEPS,
    damping: float = DAMPING,
    store_every: int = 5,
    staged: LinkGraph | None = None,
) -> DataFrame:
    """Ranks ``(name, rank)`` after ``steps`` steps; ``steps=0`` gives the declared pages at 1.

    Every ``store_every`` steps and after the last one the ranks are written
    to the run's folder under ``spark.checkpoint.dir`` and read back, so a
    lost executor recomputes at most ``store_every`` steps.
    """
    _check_args(steps, damping)
    g = staged or stage(graph)
    ranks = initial_ranks(g)
    with fixed_plan(graph.sparkSession):
        for i in range(1, steps + 1):
            ranks = step(g, ranks, damping).select("name", "rank")
            if i % store_every == 0 or i == steps:
                ranks = stored(ranks, f"{g.scratch}/ranks-{i}")
    if steps == 0:
        ranks = stored(ranks, f"{g.scratch}/ranks-0")
    if staged is None:
        g.release()
    return ranks


def pagerank_trace(
    graph: DataFrame, steps: int = STEPS, damping: float = DAMPING, staged: LinkGraph | None = None
) -> DataFrame:
    """Ranks after every step, numbered from 1: ``(iteration, name, rank)``.

    Each step is written as partition ``iteration=i`` of one table in the
    run's folder, and the next step starts from what was written; the result
    is that table.
    """
    _check_args(steps, damping)
    g = staged or stage(graph)
    table = f"{g.scratch}/trace"
    ranks = initial_ranks(g)
    with fixed_plan(graph.sparkSession):
        for i in range(1, steps + 1):
            ranks = stored(step(g, ranks, damping).select("name", "rank"), f"{table}/iteration={i}")
    if staged is None:
        g.release()
    spark = graph.sparkSession
    if steps == 0:
        return spark.createDataFrame([], "iteration int, name string, rank double")
    return spark.read.schema("name string, rank double, iteration int").parquet(table).select(
        "iteration", "name", "rank"
    )


def pagerank_until_converged(
    graph: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
    max_steps: int = 1000,
    check_every: int = 5,
    staged: LinkGraph | None = None,
) -> DataFrame:
    """Step until no rank moves by more than ``tolerance`` times its new value.

    Returns ``(name, rank, steps)`` where ``steps`` is the first step at which
    the ranks stopped moving.  The previous rank travels with each step's
    contributions, so the change is measured without a join.  Steps are run
    ``check_every`` at a time: their outputs are persisted, one job measures
    the change of all of them, and the last one is written to the run's
    folder before the next batch starts from it.
    """
    g = staged or stage(graph)
    spark = graph.sparkSession
    ranks = initial_ranks(g)
    done = 0
    result = None
    with fixed_plan(spark):
        while result is None and done < max_steps:
            batch = []
            current = ranks
            for _ in range(min(check_every, max_steps - done)):
                nxt = step(g, current, damping).persist(StorageLevel.MEMORY_AND_DISK)
                batch.append(nxt)
                current = nxt.select("name", "rank")
            worst = F.max(
                F.when(F.col("prev").isNull(), F.lit(float("inf"))).otherwise(
                    F.abs(F.col("rank") - F.col("prev")) - F.lit(tolerance) * F.abs(F.col("rank"))
                )
            )
            checks = [b.agg(worst.alias("worst")).select(F.lit(j).alias("j"), "worst") for j, b in enumerate(batch)]
            union = checks[0]
            for c in checks[1:]:
                union = union.unionByName(c)
            moved = {r.j: r.worst for r in union.collect()}
            # No ranks at all (an empty graph) have nowhere to move.
            settled = [j for j in range(len(batch)) if moved[j] is None or moved[j] <= 0.0]
            last = settled[0] if settled else len(batch) - 1
            done += last + 1
            kept = stored(batch[last].select("name", "rank"), f"{g.scratch}/converge-{done}")
            for b in batch:
                b.unpersist()
            ranks = kept
            if settled:
                result = kept
    if result is None:
        result = ranks
    if staged is None:
        g.release()
    return result.select("name", "rank", F.lit(done).cast("int").alias("steps"))
