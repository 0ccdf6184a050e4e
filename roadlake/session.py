"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Runtime settings that change results if left at other values.
_RESULT_SETTINGS = {
    # Period times carry no zone and ledger times are UTC; a UTC session keeps
    # wall-clock arithmetic free of daylight-saving jumps.
    "spark.sql.session.timeZone": "UTC",
    # Strict casts: one bad value must fail a build instead of becoming NULL.
    "spark.sql.ansi.enabled": "true",
    # Spark leaves out a repartition of a union whose inputs are already dealt by the same key, and then merges
    # the small partitions of each input on their own, which parts the rows of a key again.
    "spark.sql.unionOutputPartitioning": "false",
}

# Settings for efficient plans; safe to override by the cluster.
_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Measurements take about ten times their shuffled size in memory. Many small
    # partitions, merged up to this size, let a task sort its rows without spilling.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "800",
    # The virtual machine compiles methods of up to 8000 bytes only; wide projections in longer ones are interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in _RESULT_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in _PLAN_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_library(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Steps that run Python on executors (file parsing, stateful streaming)
    refer to functions of this package; the package is zipped once and added
    with ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = os.path.join(tempfile.mkdtemp(prefix="roadlake-lib-"), "roadlake.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, path.relative_to(package.parent).as_posix())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints live below it, so they survive
    the loss of any executor. A job refuses to run without it rather than
    fall back to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session: a fresh local folder is shared by definition.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadlake-checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")
