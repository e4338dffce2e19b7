"""Metrics per tag and per (category, tag).

Inputs are *facts*: one row per distinct (id, tag), with the video's
duration and counters from its current record, and *categories*: one row per
distinct (id, category) with a non-null category.  Counting metrics need only
id and tag.

Every metric aggregates before it ranks.  Single-row answers use
``orderBy(...).limit(1)``, which Spark runs as a per-task top-k
(TakeOrderedAndProject); per-category answers use ``row_number() == 1``, which
Spark splits into a partial and a final WindowGroupLimit, so each task ships
one row per category instead of every tag.  Ties go to the smallest tag in
binary (UTF-8 byte) order.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.errors import InvalidMetricError
from tagscope.schemas import COUNTER_COLUMNS, COUNTERS


def _first_per_group(df: DataFrame, group: str, *order: Column) -> DataFrame:
    rn = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("__rn", rn).where(F.col("__rn") == 1).drop("__rn")


# --- per tag -----------------------------------------------------------------


def videos_per_tag(facts: DataFrame) -> DataFrame:
    """tags, n_videos: distinct videos carrying each tag."""
    return facts.groupBy(F.col("tag").alias("tags")).agg(F.count(F.lit(1)).alias("n_videos"))


def tag_with_most_videos(facts: DataFrame) -> DataFrame:
    return videos_per_tag(facts).orderBy(F.desc("n_videos"), F.asc("tags")).limit(1)


def tag_with_least_videos(facts: DataFrame) -> DataFrame:
    return videos_per_tag(facts).orderBy(F.asc("n_videos"), F.asc("tags")).limit(1)


def video_time_per_tag(facts: DataFrame, agg: Callable[[Column], Column] = F.sum) -> DataFrame:
    """tag, duration: a caller-chosen aggregate of the videos' seconds per tag."""
    return facts.groupBy("tag").agg(agg(F.col("duration")).alias("duration"))


def video_time_sum_and_mean(facts: DataFrame) -> DataFrame:
    """tag, duration_sum, duration_avg over the distinct videos with the tag."""
    return facts.groupBy("tag").agg(
        F.sum("duration").alias("duration_sum"), F.avg("duration").alias("duration_avg")
    )


def avg_video_duration_per_tag(facts: DataFrame) -> DataFrame:
    """tag, duration (mean seconds), longest first."""
    return video_time_per_tag(facts, F.avg).orderBy(F.desc_nulls_last("duration"), F.asc("tag"))


def most_video_time_tag(facts: DataFrame) -> DataFrame:
    return video_time_per_tag(facts).orderBy(F.desc_nulls_last("duration"), F.asc("tag")).limit(1)


def least_video_time_tag(facts: DataFrame) -> DataFrame:
    return video_time_per_tag(facts).orderBy(F.asc_nulls_last("duration"), F.asc("tag")).limit(1)


def engagement_per_tag(facts: DataFrame) -> DataFrame:
    """tags and the sums of the five counters; nulls skipped, an all-null sum is 0."""
    sums = [
        F.coalesce(F.sum(col), F.lit(0).cast("bigint")).alias(name)
        for col, name in zip(COUNTER_COLUMNS, COUNTERS)
    ]
    return facts.groupBy(F.col("tag").alias("tags")).agg(*sums)


def keyword_videos_per_tag(tag_rows: DataFrame) -> DataFrame:
    """keyword, tags, n_videos: distinct videos per tag among each keyword's records."""
    pairs = tag_rows.where(F.col("id").isNotNull()).select("keyword", "id", "tag").distinct()
    return pairs.groupBy("keyword", F.col("tag").alias("tags")).agg(F.count(F.lit(1)).alias("n_videos"))


def approx_videos_per_tag(tag_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """tags, n_videos estimated with HyperLogLog sketches from (id, tag) rows, repeats allowed.

    No distinct pass is needed: the sketch ignores repeats.  A rare tag's
    sketch is a short list of hashes; only frequent tags fill all registers,
    whose number follows from the relative error ``rsd``.
    """
    registers = math.ceil(math.log2((1.04 / rsd) ** 2))
    est = F.hll_sketch_estimate(F.hll_sketch_agg("id", registers))
    return (
        tag_rows.where(F.col("id").isNotNull())
        .groupBy(F.col("tag").alias("tags"))
        .agg(F.greatest(est, F.lit(1)).cast("bigint").alias("n_videos"))
    )


def approx_top_tags(tag_rows: DataFrame, n: int = 100, rsd: float = 0.008) -> DataFrame:
    """The ``n`` tags with the largest estimated video counts."""
    return approx_videos_per_tag(tag_rows, rsd).orderBy(F.desc("n_videos"), F.asc("tags")).limit(n)


# --- per (category, tag) -----------------------------------------------------


def category_facts(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Facts crossed with each of the video's categories (joined on id)."""
    return facts.join(categories.where(F.col("category").isNotNull()), "id")


def videos_per_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """category, tags, n_videos for every (category, tag)."""
    return (
        category_facts(facts, categories)
        .groupBy("category", F.col("tag").alias("tags"))
        .agg(F.count(F.lit(1)).alias("n_videos"))
    )


def category_with_most_videos(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return _first_per_group(
        videos_per_category(facts, categories), "category", F.desc("n_videos"), F.asc("tags")
    )


def category_with_least_videos(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return _first_per_group(
        videos_per_category(facts, categories), "category", F.asc("n_videos"), F.asc("tags")
    )


def video_time_per_category(
    facts: DataFrame, categories: DataFrame, agg: Callable[[Column], Column] = F.sum
) -> DataFrame:
    return (
        category_facts(facts, categories)
        .groupBy("category", "tag")
        .agg(agg(F.col("duration")).alias("duration"))
    )


def avg_video_duration_per_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return video_time_per_category(facts, categories, F.avg).orderBy(
        F.desc_nulls_last("duration"), F.asc("category"), F.asc("tag")
    )


def most_video_time_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return _first_per_group(
        video_time_per_category(facts, categories), "category", F.desc_nulls_last("duration"), F.asc("tag")
    )


def least_video_time_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return _first_per_group(
        video_time_per_category(facts, categories), "category", F.asc_nulls_last("duration"), F.asc("tag")
    )


# Metrics a report may name: name -> (needs categories, function).
TAG_METRICS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "videos_per_tag": videos_per_tag,
    "tag_with_most_videos": tag_with_most_videos,
    "tag_with_least_videos": tag_with_least_videos,
    "avg_video_duration_per_tag": avg_video_duration_per_tag,
    "most_video_time_tag": most_video_time_tag,
    "least_video_time_tag": least_video_time_tag,
    "engagement_per_tag": engagement_per_tag,
}
CATEGORY_METRICS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "videos_per_category": videos_per_category,
    "category_with_most_videos": category_with_most_videos,
    "category_with_least_videos": category_with_least_videos,
    "avg_video_duration_per_category": avg_video_duration_per_category,
    "most_video_time_category": most_video_time_category,
    "least_video_time_category": least_video_time_category,
}
METRIC_NAMES = [*TAG_METRICS, *CATEGORY_METRICS]

# The preset of per-category metrics and the report it is written as.
CLASSIFY_METRICS = list(CATEGORY_METRICS)
CLASSIFY_REPORT = "classify_videos_metrics"


# Metrics whose tables list the longest duration first, and what breaks ties.
LONGEST_FIRST = {"avg_video_duration_per_tag": ["tag"], "avg_video_duration_per_category": ["category", "tag"]}


def in_order(name: str, table: DataFrame) -> DataFrame:
    """A metric's table as read from files, which come in any order, in the order the metric states."""
    if name not in LONGEST_FIRST:
        return table
    return table.orderBy(F.desc_nulls_last("duration"), *LONGEST_FIRST[name])


def compute_metric(name: str, facts: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Compute one named metric from shared inputs."""
    if name in TAG_METRICS:
        return TAG_METRICS[name](facts)
    if name in CATEGORY_METRICS:
        if categories is None:
            raise ValueError(f"{name} needs video categories")
        return CATEGORY_METRICS[name](facts, categories)
    raise InvalidMetricError(f"{name!r} is not a metric")
