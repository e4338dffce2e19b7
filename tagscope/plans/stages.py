"""Stage jobs: append to, refresh and scan the processed stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.operators.cleaning import clean_videos
from tagscope.operators.purge import gone_videos, purge_stage
from tagscope.operators.search import extract_video_ids
from tagscope.session import materialize, new_run_folder
from tagscope.sources import tables
from tagscope.sources.stages import Stage, StageStore


def _response_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.video_responses(spark, tables_dir).drop("items")


def write_stage_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the response rows as a chunk to a new stage; return the stage after the append.

    The stage is created empty first, and an empty chunk is appended after
    the rows, which changes nothing.
    """
    rows = _response_rows(spark, tables_dir)
    store = StageStore(spark, new_run_folder(spark, "write_stage_parquet"))
    store.refresh(rows.limit(0), Stage.PREPROCESSED)
    store.append(rows, Stage.PREPROCESSED)
    store.append(rows.limit(0), Stage.PREPROCESSED)
    return store.scan_processed(Stage.PREPROCESSED)


def scan_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read response_id and requested_id from a processed stage holding the response rows."""
    store = StageStore(spark, new_run_folder(spark, "scan_stage"))
    store.refresh(_response_rows(spark, tables_dir), Stage.LAKE)
    return store.scan_processed(Stage.LAKE, ["response_id", "requested_id"])


def refresh_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a stage that holds an earlier run's rows with the response rows, twice; return the stage.

    The earlier run appended the rows twice; after the refreshes the stage
    holds each row exactly as often as given.
    """
    rows = _response_rows(spark, tables_dir)
    store = StageStore(spark, new_run_folder(spark, "refresh_stage"))
    store.append(rows, Stage.PREPROCESSED)
    store.append(rows, Stage.PREPROCESSED)
    store.refresh(rows, Stage.PREPROCESSED)
    store.refresh(rows, Stage.PREPROCESSED)
    return store.scan_processed(Stage.PREPROCESSED)


def purge_gone_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned rows and the search hits, take gone videos out of both, and return those videos."""
    pages, responses = tables.search_pages(spark, tables_dir), tables.video_responses(spark, tables_dir)
    run = new_run_folder(spark, "purge_gone_videos")
    videos, hits = StageStore(spark, f"{run}/videos"), StageStore(spark, f"{run}/hits")
    videos.refresh(clean_videos(responses), Stage.PREPROCESSED)
    hits.refresh(extract_video_ids(pages), Stage.PREPROCESSED)
    gone = materialize(gone_videos(pages, responses), "gone_videos")
    purge_stage(videos, Stage.PREPROCESSED, gone)
    purge_stage(hits, Stage.PREPROCESSED, gone, column="video_id")
    return gone
