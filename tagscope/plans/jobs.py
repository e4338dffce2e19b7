"""End-to-end jobs: land raw data, preprocess it into the lake, export reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators.categorize import categorize
from tagscope.operators.cleaning import clean_elements
from tagscope.operators.labels import categorize_elements
from tagscope.operators.metrics import CLASSIFY_METRICS, CLASSIFY_REPORT, TAG_METRICS
from tagscope.operators.search import raw_hits
from tagscope.operators.tokens import english_stop_words
from tagscope.plans.reports import LakeMetrics, export_report, report_requests, report_table_path
from tagscope.session import materialize, new_run_folder
from tagscope.sources import tables
from tagscope.sources.landing import JSON_OPTIONS
from tagscope.sources.stages import Stage, StageStore

DEFAULT_KEYWORD = "python"


def land_raw(
    store: StageStore, pages: DataFrame, responses: DataFrame, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """The raw job: land a keyword's search pages and one detail record per hit.

    Earlier raw, stage and lake contents are superseded first (refreshed to
    empty), then each search page is landed as a nested JSON record and each
    page's detail records as one JSON array.  Landed files are only ever
    added.  Returns page_id, hit_pos, video_id, response_id per hit.
    """
    for stage in Stage:
        empty = (pages if stage is Stage.SEARCH_PAGES else responses).limit(0)
        if stage.is_raw:
            as_json = F.to_json(F.struct(*empty.columns), JSON_OPTIONS)
            store.refresh(empty.select(as_json.alias("value")), stage, fmt="text")
        else:
            store.refresh(empty.drop("items"), stage)
    chosen_pages = pages.where(F.col("keyword") == keyword)
    store.append(chosen_pages, Stage.SEARCH_PAGES)
    hits = materialize(raw_hits(chosen_pages, responses, keyword), "hits")
    picked = hits.where(F.col("response_id").isNotNull()).select("page_id", "hit_pos", "response_id")
    # Only wanted records are compared for repeats; the others never leave their scan if the hits fit a broadcast.
    wanted = responses.join(picked.select("response_id"), "response_id", "left_semi")
    one_per_response = wanted.dropDuplicates(["response_id"])
    details = picked.join(one_per_response.drop("page_id"), "response_id")
    # One JSON array per page; a page holds at most one record per hit.
    record = F.struct(*responses.columns).alias("r")
    arrays = details.groupBy("page_id").agg(
        F.to_json(
            F.transform(F.sort_array(F.collect_list(F.struct("hit_pos", record))), lambda x: x["r"]),
            JSON_OPTIONS,
        ).alias("value")
    )
    store.append(arrays.select("value"), Stage.VIDEO_RESPONSES, fmt="text")
    return hits


def land_raw_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the 'python' search pages and their detail records as raw JSON; return the hits."""
    store = StageStore(spark, new_run_folder(spark, "land_raw_videos"))
    land_raw(store, tables.search_pages(spark, tables_dir), tables.video_responses(spark, tables_dir))
    landed = store.read(Stage.SEARCH_PAGES)
    answers = store.read(Stage.VIDEO_RESPONSES)
    return raw_hits(landed, answers, DEFAULT_KEYWORD)


def preprocess(
    store: StageStore, responses: DataFrame, stop_words: DataFrame | None = None, method: str = "frequency"
) -> DataFrame:
    """The preprocess job: clean all responses, categorise videos, write the lake; return the lake.

    Without ``stop_words`` the library's own English list is used.

    The landed responses are read once: the preprocessed stage holds one row
    per video element, with tags and topics as lists, and both the categories
    and the lake are made from it.  The lake joins categories to these rows
    before tags and topics are exploded, which keeps the shuffle small.
    """
    store.refresh(clean_elements(responses), Stage.PREPROCESSED)
    elements = store.scan_processed(Stage.PREPROCESSED)
    if stop_words is None:
        stop_words = english_stop_words(store.spark)
    cats = categorize(elements.select("id", "tags"), stop_words, method=method).video_categories
    store.refresh(categorize_elements(elements, cats), Stage.LAKE)
    return store.scan_processed(Stage.LAKE)


def preprocess_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and categorise every landed response and write the lake table; return the lake."""
    store = StageStore(spark, new_run_folder(spark, "preprocess_to_lake"))
    return preprocess(store, tables.video_responses(spark, tables_dir), tables.stop_words(spark, tables_dir))


def export_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every report in metric_requests; write the valid ones, skip those with invalid names.

    Returns one row per requested metric with its resolved report name and
    whether the name is valid and the report was written.
    """
    run = new_run_folder(spark, "export_report")
    store = StageStore(spark, run)
    lake = preprocess(store, tables.video_responses(spark, tables_dir), tables.stop_words(spark, tables_dir))
    status = report_requests(tables.metric_requests(spark, tables_dir))
    # The report definitions are a small control table: one row per requested metric.
    plans = (
        status.where("written")
        .groupBy("report_id", "report_name")
        .agg(F.sort_array(F.collect_list(F.struct("position", "metric_name"))).alias("metrics"))
        .orderBy("report_id")
        .collect()
    )
    shared = LakeMetrics(lake)
    for plan in plans:
        names = [m["metric_name"] for m in plan["metrics"]]
        export_report(shared, names, f"{run}/reports/{plan['report_id']}", plan["report_name"])
    return status


def classify_videos_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six per-category metrics as one report named classify_videos_metrics.

    Returns report_name, metric_name, path and row count of each written table.
    """
    run = new_run_folder(spark, "classify_videos")
    store = StageStore(spark, run)
    lake = preprocess(store, tables.video_responses(spark, tables_dir), tables.stop_words(spark, tables_dir))
    out = f"{run}/reports"
    export_report(lake, CLASSIFY_METRICS, out, CLASSIFY_REPORT)
    parts = [
        spark.read.parquet(report_table_path(out, CLASSIFY_REPORT, m)).select(
            F.lit(CLASSIFY_REPORT).alias("report_name"),
            F.lit(m).alias("metric_name"),
            F.lit(report_table_path(out, CLASSIFY_REPORT, m)).alias("path"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        for m in CLASSIFY_METRICS
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def report_keyword(store: StageStore, pages: DataFrame, responses: DataFrame, reports: str, keyword: str = DEFAULT_KEYWORD) -> dict[str, str]:
    """Land a keyword's raw records, preprocess them and write every report; return each tag metric's path.

    Each stage reads only what the one before it wrote into ``store``, and the
    metrics read only the lake.  Each tag metric is a report of its own under
    ``reports``; the six category metrics form one report.
    """
    land_raw(store, pages, responses, keyword)
    lake = LakeMetrics(preprocess(store, store.read(Stage.VIDEO_RESPONSES)))
    written = {}
    for metric in TAG_METRICS:
        written |= export_report(lake, [metric], reports)
    export_report(lake, CLASSIFY_METRICS, reports, CLASSIFY_REPORT)
    return written


def raw_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole chain for the keyword 'python'; return the per-tag reports side by side.

    One row per tag: tags, n_videos, duration (mean seconds) and the sums of
    the five counters.
    """
    run = new_run_folder(spark, "raw_to_reports")
    paths = report_keyword(
        StageStore(spark, run), tables.search_pages(spark, tables_dir), tables.video_responses(spark, tables_dir), f"{run}/reports"
    )
    videos, duration, engagement = (
        spark.read.parquet(paths[m]) for m in ("videos_per_tag", "avg_video_duration_per_tag", "engagement_per_tag")
    )
    return videos.join(duration.withColumnRenamed("tag", "tags"), "tags").join(engagement, "tags")
