"""Cleaning jobs over landed video responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.operators import cleaning, videos
from tagscope.operators.elements import video_records
from tagscope.session import new_run_folder
from tagscope.sources import tables
from tagscope.sources.stages import Stage, StageStore


def scan_video_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed detail response, read with the declared nested schema."""
    return tables.read_table(spark, tables_dir, "video_responses")


def write_raw_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the detail responses as raw nested JSON records and read the landing back.

    The records are appended as a new batch of files; earlier landed files
    are never rewritten.  Timestamps keep their microseconds.
    """
    responses = tables.read_table(spark, tables_dir, "video_responses")
    store = StageStore(spark, new_run_folder(spark, "write_raw_json"))
    store.append(responses, Stage.VIDEO_RESPONSES, fmt="json")
    return store.read(Stage.VIDEO_RESPONSES)


def unnest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per video element of every landed response."""
    return cleaning.unnest_items(tables.video_responses(spark, tables_dir))


def flatten_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every nested field of every video element as its own column."""
    return cleaning.flatten_videos(tables.video_responses(spark, tables_dir))


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tag position of every video element."""
    return cleaning.explode_tags(tables.video_responses(spark, tables_dir))


def explode_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag rows crossed with the element's topics."""
    return cleaning.explode_topics(tables.video_responses(spark, tables_dir))


def fill_missing_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag rows with missing tags replaced by the marker."""
    return cleaning.fill_missing_tags(tables.video_responses(spark, tables_dir))


def parse_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, minutes, seconds and total seconds of every element's duration."""
    return cleaning.parse_durations(tables.video_responses(spark, tables_dir))


def parse_durations_with_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total seconds of full ISO 8601 durations, days and fractions included."""
    return cleaning.parse_durations_with_days(tables.video_responses(spark, tables_dir))


def clean_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job: writes the cleaned rows as the preprocessed stage and reads them back."""
    store = StageStore(spark, new_run_folder(spark, "clean_videos"))
    store.refresh(cleaning.clean_videos(tables.video_responses(spark, tables_dir)), Stage.PREPROCESSED)
    return store.scan_processed(Stage.PREPROCESSED)


def dedup_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per video id."""
    return videos.dedup_videos(video_records(tables.video_responses(spark, tables_dir)))


def validate_video_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every landed response; usable ones go on to cleaning, the rest to quarantine.

    Writes the quarantine table (rejected rows with their status) and the
    preprocessed stage built from the usable rows only.
    """
    responses = tables.video_responses(spark, tables_dir)
    store = StageStore(spark, new_run_folder(spark, "validate_video_responses"))
    ok, quarantine = cleaning.split_valid_responses(responses)
    quarantine.write.parquet(f"{store.root}/quarantine")
    store.refresh(cleaning.clean_videos(ok), Stage.PREPROCESSED)
    return cleaning.validate_responses(responses)
