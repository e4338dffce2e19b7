"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write (stages, reports, streams) put their output under the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must name shared
storage; it is read from the session and never replaced.  Only a local session
without the setting gets a private temporary folder, as tests need.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tagscope") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a private temporary folder is
    created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_CONF} to a shared folder before running jobs that write"
        )
    # The setting itself cannot be changed in a running session.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagscope-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but runs the plan once (an
    eager checkpoint computes it twice), and the re-read table carries its
    true size, so later joins can be planned on it.  The table lives in the
    shared folder, so it survives the loss of any executor.  The plan's own
    shuffle files are removed once it is written.
    """
    path = new_run_folder(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, before)
    return df.sparkSession.read.parquet(path)
