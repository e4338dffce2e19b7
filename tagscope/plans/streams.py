"""Streaming jobs over the landed tables, run to completion on what has landed.

Each job reads its table as a file stream (every file matching the table's
name), writes to a fresh folder under the checkpoint root, and returns the
final result.  Run it again with the same folders and it resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.operators.trends import rising_tags
from tagscope.session import new_run_folder
from tagscope.sources.tables import table_path
from tagscope.streaming import jobs


def _source(tables_dir: str, name: str) -> str:
    # A glob, because a file stream source reads folders and patterns, not single files.
    return table_path(tables_dir, name) + "*"


def ingest_video_responses_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed responses into the cleaned tag table; return the table."""
    run = new_run_folder(spark, "ingest_video_responses")
    jobs.start_response_ingest(spark, _source(tables_dir, "video_responses"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out")


def ingest_search_pages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed search pages into the hit table; return the table."""
    run = new_run_folder(spark, "ingest_search_pages")
    jobs.start_search_hit_ingest(spark, _source(tables_dir, "search_pages"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out")


def videos_per_tag_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos per tag, kept current by a streaming job; return its latest result."""
    run = new_run_folder(spark, "videos_per_tag_stream")
    jobs.start_videos_per_tag(spark, _source(tables_dir, "video_responses"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.read_result(spark, f"{run}/out", ["tags"])


def engagement_per_tag_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement sums per tag, kept current by a streaming job; return its latest result."""
    run = new_run_folder(spark, "engagement_per_tag_stream")
    jobs.start_engagement_per_tag(spark, _source(tables_dir, "video_responses"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.read_result(spark, f"{run}/out", ["tags"])


def trending_tags_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's ten fastest-rising tags, from weekly counts that a streaming job keeps current."""
    run = new_run_folder(spark, "trending_tags_stream")
    jobs.start_weekly_tag_counts(spark, _source(tables_dir, "video_responses"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return rising_tags(jobs.read_result(spark, f"{run}/out", ["week_start", "tag"]))
