"""Clustering, labelling and per-category metric jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators import clustering, labels, metrics, saved_categories
from tagscope.operators.categorize import Categorization, categorize
from tagscope.operators.cleaning import clean_elements
from tagscope.operators.elements import item_fields, video_records
from tagscope.operators.elements import tag_records as item_tags
from tagscope.operators.tokens import video_stems
from tagscope.operators.videos import element_tags, video_tag_facts
from tagscope.plans.reports import write_report
from tagscope.plans.text import distinct_video_stems, tag_records
from tagscope.session import checkpoint_root, materialize, new_run_folder
from tagscope.sources import tables


def _categorization(spark: SparkSession, tables_dir: str, method: str = "frequency") -> Categorization:
    checkpoint_root(spark)
    return categorize(tag_records(spark, tables_dir), tables.stop_words(spark, tables_dir), method=method)


def _stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return materialize(distinct_video_stems(spark, tables_dir), "video_stems")


def cluster_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (video, stem) row's cluster by the frequency rule, k = 4."""
    return clustering.frequency_clusters(_stems(spark, tables_dir))


def cluster_terms_mllib(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (video, stem) row's cluster by MLlib k-means on its TF-IDF vector, k = 4."""
    return clustering.mllib_clusters(_stems(spark, tables_dir))


def elbow_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster cost of the frequency rule for k = 2..10."""
    return clustering.elbow_costs(_stems(spark, tables_dir))


def elbow_cost_mllib(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MLlib k-means cost of the stem clustering for k = 2..10."""
    return clustering.mllib_elbow_costs(_stems(spark, tables_dir))


def videos_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos per cluster code."""
    return clustering.videos_per_cluster(cluster_terms(spark, tables_dir))


def primary_cluster_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster holding most of each video's stems."""
    return clustering.primary_cluster_per_video(cluster_terms(spark, tables_dir))


def rank_label_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top four candidate label tokens of each cluster, with their scores."""
    return _categorization(spark, tables_dir).candidates


def label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cluster's label: its best candidate not taken by an earlier cluster."""
    return _categorization(spark, tables_dir).labels


def video_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's distinct (category code, label) pairs."""
    return _categorization(spark, tables_dir).video_categories


def category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos in each labelled category."""
    return labels.category_sizes(_categorization(spark, tables_dir).video_categories)


def categorize_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows left-joined to each video's categories."""
    cats = _categorization(spark, tables_dir).video_categories
    elements = clean_elements(tables.video_responses(spark, tables_dir))
    return labels.categorize_elements(elements, cats, lineage=False)


def _category_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    responses = tables.video_responses(spark, tables_dir)
    records = video_records(responses, with_title=False)
    facts = video_tag_facts(element_tags(item_tags(responses)), records, ["duration"])
    cats = labels.named_categories(_categorization(spark, tables_dir).video_categories)
    return facts, cats


def _category_metric(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    facts, cats = _category_inputs(spark, tables_dir)
    return write_report(spark, name, metrics.CATEGORY_METRICS[name](facts, cats), report_name=metrics.CLASSIFY_REPORT)


def videos_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos per (category, tag)."""
    return _category_metric(spark, tables_dir, "videos_per_category")


def avg_video_duration_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean video seconds per (category, tag), longest first."""
    return _category_metric(spark, tables_dir, "avg_video_duration_per_category")


def category_with_most_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's tag with the most distinct videos."""
    return _category_metric(spark, tables_dir, "category_with_most_videos")


def category_with_least_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's tag with the fewest distinct videos."""
    return _category_metric(spark, tables_dir, "category_with_least_videos")


def most_video_time_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's tag with the most total video seconds."""
    return _category_metric(spark, tables_dir, "most_video_time_category")


def least_video_time_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's tag with the fewest total video seconds, nulls last."""
    return _category_metric(spark, tables_dir, "least_video_time_category")


#: Records landed from then on are categorised with the categories fitted on earlier ones.
FITTED_BEFORE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def categorize_later_videos(responses: DataFrame, stop_words: DataFrame, folder: str, fitted_before: dt.datetime = FITTED_BEFORE) -> DataFrame:
    """id, category_code, n_stems of videos first landed from ``fitted_before`` on.

    The categories are fitted on the records landed before and saved to the
    new folder ``folder``; the later videos are dealt to them from there.
    """
    records = item_fields(responses, {"id": "id", "tags": "snippet.tags"}, keep=("landed_at",)).where("id is not null")
    old = F.col("landed_at") < F.lit(fitted_before)
    saved_categories.save_categories(materialize(video_stems(records.where(old), stop_words), "video_stems"), folder)
    later = records.where(~old).join(records.where(old).select("id").distinct(), "id", "left_anti")
    stems = materialize(video_stems(later, stop_words), "video_stems")
    return saved_categories.categorize_stems(stems, saved_categories.load_categories(responses.sparkSession, folder))


def categorize_new_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved category codes of every newly landed video, with its number of stems in each."""
    folder = new_run_folder(spark, "saved_categories")
    return categorize_later_videos(tables.video_responses(spark, tables_dir), tables.stop_words(spark, tables_dir), folder)
