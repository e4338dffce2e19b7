"""Named stages of the data flow, stored as folders of committed write batches.

Four stages exist: two raw landing stages (search pages and video responses
as nested JSON) and two processed stages (preprocessed rows and the lake, as
Parquet).  Every write is one Spark job into a new batch folder
``<stage>/<sequence>-<append|refresh>-<id>``; Spark's commit protocol marks
it ``_SUCCESS`` only when all of it is written.  A reader takes the newest
committed refresh and the committed appends after it, so:

* ``append`` adds rows and leaves earlier batches untouched;
* ``refresh`` replaces the stage's contents without deleting anything, and a
  failed write is never visible, so the stage is never half written;
* earlier landed files are never rewritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from tagscope.errors import EmptyStageError, RawStageError
from tagscope.schemas import SEARCH_PAGES, VIDEO_RESPONSES
from tagscope.sources.landing import JSON_OPTIONS, read_landed_json


class Stage(Enum):
    SEARCH_PAGES = "search_pages"
    VIDEO_RESPONSES = "video_responses"
    PREPROCESSED = "preprocessed"
    LAKE = "lake"

    @property
    def is_raw(self) -> bool:
        return self in (Stage.SEARCH_PAGES, Stage.VIDEO_RESPONSES)

    @property
    def format(self) -> str:
        return "json" if self.is_raw else "parquet"


RAW_SCHEMAS = {Stage.SEARCH_PAGES: SEARCH_PAGES, Stage.VIDEO_RESPONSES: VIDEO_RESPONSES}


class StageStore:
    """Stages under one root folder (local, HDFS or object storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ----------------------------------------------------------
    def stage_path(self, stage: Stage) -> str:
        return f"{self.root}/{stage.value}"

    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def committed_batches(self, stage: Stage) -> list[str]:
        """Paths of the batches that make up the stage's current contents, oldest first."""
        fs, base = self._fs_and_path(self.stage_path(stage))
        if not fs.exists(base):
            return []
        names = sorted(
            s.getPath().getName()
            for s in fs.listStatus(base)
            if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
        )
        jvm = self.spark.sparkContext._jvm
        committed = [
            n for n in names
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.stage_path(stage)}/{n}/_SUCCESS"))
        ]
        start = max((i for i, n in enumerate(committed) if "-refresh-" in n), default=0)
        return [f"{self.stage_path(stage)}/{n}" for n in committed[start:]]

    def _new_batch(self, stage: Stage, kind: str) -> str:
        return f"{self.stage_path(stage)}/{time.time_ns():020d}-{kind}-{uuid.uuid4().hex[:12]}"

    # -- writes ---------------------------------------------------------
    def _write(self, df: DataFrame, stage: Stage, kind: str, fmt: str | None) -> str:
        path = self._new_batch(stage, kind)
        fmt = fmt or stage.format
        options = JSON_OPTIONS if fmt == "json" else {}
        df.write.mode("errorifexists").format(fmt).options(**options).save(path)
        return path

    def append(self, df: DataFrame, stage: Stage, fmt: str | None = None) -> str:
        """Add ``df``'s rows to the stage; earlier rows stay as they are.

        ``fmt="text"`` writes a single string column as is, for example one
        JSON array per line, which the JSON reader splits back into rows.
        """
        return self._write(df, stage, "append", fmt)

    def refresh(self, df: DataFrame, stage: Stage, fmt: str | None = None) -> str:
        """Make ``df``'s rows the whole content of the stage."""
        return self._write(df, stage, "refresh", fmt)

    # -- reads ----------------------------------------------------------
    def read(self, stage: Stage, schema=None) -> DataFrame:
        batches = self.committed_batches(stage)
        if not batches:
            raise EmptyStageError(f"stage {stage.value} under {self.root} has no committed rows")
        schema = schema or RAW_SCHEMAS.get(stage)
        if stage.is_raw:
            return read_landed_json(self.spark, batches, schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(stage.format).load(batches)

    def scan_processed(self, stage: Stage, columns: Sequence[str] | None = None) -> DataFrame:
        """Chosen columns of a processed stage; raw stages are rejected before any read."""
        if stage.is_raw:
            raise RawStageError(f"{stage.value} is a raw landing stage, not processed data")
        df = self.read(stage)
        return df.select(*columns) if columns else df
