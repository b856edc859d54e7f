"""Spark session helpers.

Library code never creates folders of its own on a cluster: shared state (checkpoints,
stored stream tables) lives under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "adrank",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster profile (UTC, AQE, no UI).

    ``checkpoint_dir`` holds checkpoints and stored tables; by default a new folder for this session.
    """
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="adrank-"))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and stored tables that the session names in ``spark.checkpoint.dir``.

    All executors must share it, so none is made up here: without the setting this raises ValueError.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for a stored table or stream checkpoint."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession):
    """Queries that run inside leave no shuffle files behind; else these stay until the driver collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def reliable_checkpoint(df):
    """Checkpoint ``df`` into the shared checkpoint folder, computing it only once.

    A reliable checkpoint writes its files in a second job; without a cached copy that job
    would compute the whole plan again. The frame is cached for the duration of the write
    and released after, and the result reads from the checkpoint files (lineage cut).
    """
    from pyspark import StorageLevel

    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
