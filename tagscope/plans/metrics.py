"""Per-tag metric jobs over landed video responses.

Each job reads only the nested fields it needs (id, tags, and duration or
counters when used), computes the metric, writes it as a report table named
after the metric and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.operators import metrics
from tagscope.operators.elements import item_fields, tag_records, video_records
from tagscope.operators.videos import element_tags, video_tag_facts, video_tag_pairs
from tagscope.plans.reports import write_report
from tagscope.schemas import COUNTER_COLUMNS
from tagscope.sources import tables


def _tag_rows(spark: SparkSession, tables_dir: str, keep=("id",)) -> DataFrame:
    responses = tables.video_responses(spark, tables_dir)
    rows = item_fields(responses, {"id": "id", "tags": "snippet.tags"}, keep=("keyword",))
    return element_tags(rows, keep=keep)


def _facts(spark: SparkSession, tables_dir: str, payload: list[str]) -> DataFrame:
    """Distinct (id, tag) with payload columns of the current record.

    Tags and records are read by separate narrow scans, so each reads only
    the nested fields it needs.
    """
    responses = tables.video_responses(spark, tables_dir)
    records = video_records(responses, with_title=False)
    return video_tag_facts(element_tags(tag_records(responses)), records, payload)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_tag_pairs(_tag_rows(spark, tables_dir))


def videos_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos carrying each tag."""
    return write_report(spark, "videos_per_tag", metrics.videos_per_tag(_pairs(spark, tables_dir)))


def tag_with_most_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag carried by the most distinct videos."""
    return write_report(spark, "tag_with_most_videos", metrics.tag_with_most_videos(_pairs(spark, tables_dir)))


def tag_with_least_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag carried by the fewest distinct videos."""
    return write_report(spark, "tag_with_least_videos", metrics.tag_with_least_videos(_pairs(spark, tables_dir)))


def avg_video_duration_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean video seconds per tag, longest first."""
    facts = _facts(spark, tables_dir, ["duration"])
    return write_report(spark, "avg_video_duration_per_tag", metrics.avg_video_duration_per_tag(facts))


def most_video_time_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag whose videos add up to the most seconds."""
    facts = _facts(spark, tables_dir, ["duration"])
    return write_report(spark, "most_video_time_tag", metrics.most_video_time_tag(facts))


def least_video_time_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tag whose videos add up to the fewest seconds."""
    facts = _facts(spark, tables_dir, ["duration"])
    return write_report(spark, "least_video_time_tag", metrics.least_video_time_tag(facts))


def engagement_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of the five counters per tag, each video once per tag."""
    facts = _facts(spark, tables_dir, list(COUNTER_COLUMNS))
    return write_report(spark, "engagement_per_tag", metrics.engagement_per_tag(facts))


def distinct_video_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (video, tag) with the video's duration."""
    return _facts(spark, tables_dir, ["duration"]).select("id", "tag", "duration")


def video_time_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean video seconds per tag."""
    return metrics.video_time_sum_and_mean(_facts(spark, tables_dir, ["duration"]))


def keyword_videos_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos per tag within each search keyword."""
    return metrics.keyword_videos_per_tag(_tag_rows(spark, tables_dir, keep=("keyword", "id")))


def approx_videos_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct videos per tag, without a distinct pass."""
    return metrics.approx_videos_per_tag(_tag_rows(spark, tables_dir))


def approx_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 tags with the most videos, by estimated count."""
    return metrics.approx_top_tags(_tag_rows(spark, tables_dir))


