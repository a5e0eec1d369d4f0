"""Spark session settings and the shared work folder.

Every job in this package runs on a plain ``SparkSession``. ``build_session``
creates one with the settings the jobs assume (UTC session zone, adaptive
execution with skew-join splitting, no web UI); ``work_root`` returns the
shared folder that tables, checkpoints and exports go to.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes. Adaptive execution re-plans shuffles at runtime:
# it coalesces small partitions, splits skewed join partitions and turns a
# sort-merge join into a broadcast when a side turns out to be small.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    list_in_few_tasks(spark)
    return spark


def list_in_few_tasks(spark: SparkSession) -> None:
    """Bound the tasks of the jobs that list files, whoever created the session.

    Landing zones hold many small files and folders. By default each gets a task of
    its own, with a report that the driver keeps, every time the zone is listed.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(2 * spark.sparkContext.defaultParallelism))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; create a private one only in local mode.

    On a cluster the folder must be shared by all executors, so it has to be
    configured; a machine-local folder is only acceptable when driver and
    executors are one process.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="strata-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables, below the shared checkpoint folder.

    Each call gets a new sub-folder so runs never overwrite each other.
    """
    base = ensure_checkpoint_dir(spark)
    run = f"{name}-{os.getpid()}-{next(_RUN_IDS)}-{os.urandom(4).hex()}"
    return f"{base.rstrip('/')}/strata/{run}"


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_RUN_IDS = _counter()
