"""Where jobs keep their files, read from the Spark session.

Intermediate results (PageRank rank tables) are written into the folder the
cluster names in ``spark.checkpoint.dir``, which cuts their lineage; job
outputs default to a sub-folder of it unless ``spark.grimoire.outputDir``
names another shared location.  Only a local-mode session without a
checkpoint folder gets a temporary one, since all its tasks run locally.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.grimoire.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; also registers it with the SparkContext.

    On a cluster ``spark.checkpoint.dir`` must be set.  Only a local-mode
    session without one gets a fresh folder of its own, since there every
    task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="grimoire-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return base.rstrip("/") + "/grimoire-output"


def output_path(spark: SparkSession, job: str, part: str | None = None, scope: str | None = None) -> str:
    """Stable output location of ``job`` (reruns replace it).

    ``scope`` (e.g. the input folder) gives each input its own location, which
    streaming jobs need because their checkpoints are bound to one source.
    """
    path = f"{output_root(spark)}/{job}"
    if scope is not None:
        path += "-" + hashlib.sha1(scope.encode("utf-8")).hexdigest()[:10]
    return f"{path}/{part}" if part else path


def run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
