"""Search-side jobs: hits of landed search pages, detail lookup and keyword search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators import coverage, search
from tagscope.operators.elements import item_fields, video_records
from tagscope.schemas import COUNTER_COLUMNS, COUNTERS
from tagscope.session import materialize, new_run_folder
from tagscope.sources import tables


def scan_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed search page, read with the declared nested schema."""
    return tables.search_pages(spark, tables_dir)


def extract_video_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One video id per search hit across all landed pages."""
    return search.extract_video_ids(tables.search_pages(spark, tables_dir))


def _detail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = tables.video_responses(spark, tables_dir)
    fields = {
        "id": "id",
        "title": "snippet.title",
        "duration_iso": "contentDetails.duration",
        **{c: f"statistics.{n}" for c, n in zip(COUNTER_COLUMNS, COUNTERS)},
    }
    rows = item_fields(responses, fields, keep=("response_id", "source_file"))
    return rows.select(
        "response_id", "source_file", "item_pos", "id", "title", "duration_iso",
        F.col("view_count").alias("view_count_text"),
        *[F.col(c).try_cast("bigint").alias(c) for c in COUNTER_COLUMNS],
    )


def attach_video_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search hit with the current detail record of its video."""
    hits = search.extract_video_ids(tables.search_pages(spark, tables_dir))
    return search.attach_video_details(hits, _detail_records(spark, tables_dir))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.catalog(video_records(tables.video_responses(spark, tables_dir)))


def search_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every requested keyword search: ranked, capped and paged video ids."""
    return search.search_catalog(_catalog(spark, tables_dir), tables.search_requests(spark, tables_dir))


def search_tag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos per tag among each search request's kept hits."""
    return search.search_tag_report(_catalog(spark, tables_dir), tables.search_requests(spark, tables_dir))


def check_search_landing(pages: DataFrame, responses: DataFrame, fetch_list: str) -> DataFrame:
    """Each keyword's coverage; the distinct ids of videos without details are written to ``fetch_list``."""
    found = materialize(coverage.found_videos(pages, responses), "found_videos")
    coverage.videos_to_fetch(found).write.parquet(fetch_list)
    return coverage.search_coverage(pages, found)


def search_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing pages and videos without details for each keyword, with the list of videos still to fetch."""
    pages, responses = tables.search_pages(spark, tables_dir), tables.video_responses(spark, tables_dir)
    return check_search_landing(pages, responses, new_run_folder(spark, "videos_to_fetch"))
