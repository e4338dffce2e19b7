"""Keyed results kept as an append-only log of changed rows.

A streaming aggregate in update mode emits, per micro-batch, only the keys
whose value changed.  Each batch is appended as its own folder tagged with
the batch id; the current table is the newest row per key.  Writes therefore
grow with the changes, not with the table, and a replayed batch appends the
same rows again, which the newest-row rule reads the same way.

``compact`` writes the current table as a *base* batch; readers start from
the newest committed base, so the log they read stays short.  Earlier
folders are left in place, never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "__batch"


def append_changes(df: DataFrame, folder: str, batch_id: int) -> str:
    path = f"{folder.rstrip('/')}/{batch_id:020d}-{uuid.uuid4().hex[:12]}"
    df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
    return path


def committed_folders(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """Committed batch folders from the newest base on, oldest first; only those of batches before ``before`` if given."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory())
    root = folder.rstrip("/")
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS"))]
    done = [n for n in done if before is None or int(n.split("-", 1)[0]) < before]
    start = max((i for i, n in enumerate(done) if "-base-" in n), default=0)
    return [f"{root}/{n}" for n in done[start:]]


def read_current(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across all committed change batches."""
    paths = committed_folders(spark, folder)
    if not paths:
        raise FileNotFoundError(f"no committed changes under {folder}")
    return _newest(spark, paths, keys)


def read_before(spark: SparkSession, folder: str, keys: Sequence[str], batch_id: int) -> DataFrame | None:
    """The newest row per key as it was before a batch, which may be a replayed one; None before the first."""
    paths = committed_folders(spark, folder, batch_id)
    return _newest(spark, paths, keys) if paths else None


def _newest(spark: SparkSession, paths: Sequence[str], keys: Sequence[str]) -> DataFrame:
    changes = spark.read.parquet(*paths)
    values = [c for c in changes.columns if c not in (*keys, BATCH)]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, folder: str, keys: Sequence[str]) -> str:
    """Write the current table as a base batch carrying the newest batch id; return its path.

    The log is listed once, so a batch committed meanwhile stays after the base.
    """
    paths = committed_folders(spark, folder)
    if not paths:
        raise FileNotFoundError(f"no committed changes under {folder}")
    current = _newest(spark, paths, keys)
    newest = max(int(p.rsplit("/", 1)[1].split("-", 1)[0]) for p in paths)
    path = f"{folder.rstrip('/')}/{newest:020d}-base-{uuid.uuid4().hex[:12]}"
    current.withColumn(BATCH, F.lit(newest).cast("bigint")).write.mode("errorifexists").parquet(path)
    return path
