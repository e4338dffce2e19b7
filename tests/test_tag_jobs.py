"""Jobs on tags against brute-force versions on small made-up rows, and the tables they save."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagscope.operators import clustering, coverage, duration_summaries, lift, saved_categories, suggest, tfidf
from tagscope.operators.metrics import CLASSIFY_METRICS, CLASSIFY_REPORT, METRIC_NAMES, TAG_METRICS
from tagscope.operators.purge import purge_stage
from tagscope.plans import categories, jobs, search
from tagscope.plans.reports import report_table_path
from tagscope.session import materialize, new_run_folder
from tagscope.sources import tables
from tagscope.sources.stages import Stage, StageStore
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def video_tags() -> dict[str, frozenset]:
    """Made-up videos: reused tag lists with small changes, and one with 300 tags of its own."""
    rng = random.Random(4)
    pool = [f"tag {i} word{i % 7}" for i in range(25)]
    lists = [rng.sample(pool, rng.randint(1, 9)) for _ in range(12)]
    videos = {f"v{i}": frozenset(rng.choice(lists) + rng.sample(pool, rng.randint(0, 2))) for i in range(150)}
    return videos | {"many": frozenset(f"own{i:03d}" for i in range(300)), "odd": frozenset(["", "  "])}


@pytest.fixture(scope="module")
def pairs(spark, video_tags):
    return spark.createDataFrame([(i, t) for i, own in video_tags.items() for t in own], "id string, tag string")


def test_channel_medians_are_exact(spark):
    rng = random.Random(6)
    views = {"hot": [int(rng.paretovariate(0.5)) for _ in range(20_001)], "even": [1, 2, 2, 9], "one": [5], "ties": [3] * 400}
    videos = spark.createDataFrame([(c, v) for c, own in views.items() for v in own], "channel string, views long")
    got = {r.channel: (r.low + r.high) / 2 for r in lift.channel_medians(videos).collect()}
    assert got == {c: statistics.median(own) for c, own in views.items()}


def test_duration_summaries_grow_with_each_landing(spark, tmp_path):
    rng = random.Random(7)
    rows = [(f"v{i % 2500}", dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i), i, 0, ["a"] if i % 3 else None, f"PT{rng.randint(1, 5000)}S") for i in range(3000)]
    schema = "id string, landed_at timestamp, response_id long, item_pos int, tags array<string>, duration_iso string"
    for part in (rows[:1000], rows[1000:1001], rows[1001:]):  # the last ones repeat earlier videos
        duration_summaries.add_landing(spark.createDataFrame(part, schema), str(tmp_path))
    seconds = defaultdict(list)
    for i, row in enumerate(rows[:2500]):
        seconds["a" if i % 3 else "unknown-marker"].append(int(row[5][2:-1]))
    got = {r.tag: r for r in duration_summaries.duration_percentiles(spark, str(tmp_path)).collect()}
    assert got.keys() == seconds.keys()
    for tag, own in seconds.items():
        assert got[tag].n_videos == len(own)
        for name, p in duration_summaries.PERCENTILES.items():
            value = got[tag][name]
            assert sum(s < value for s in own) <= (p + 0.02) * len(own) and sum(s <= value for s in own) >= (p - 0.02) * len(own)


def test_saved_categories_do_not_change_with_new_stems(spark, tmp_path):
    old = spark.createDataFrame([("1", "cat"), ("2", "cat"), ("2", "dog"), ("3", "x"), ("4", "x"), ("5", "x")], "id string, stem string")
    saved_categories.save_categories(old, f"{tmp_path}/saved", k=3)
    new = spark.createDataFrame([("9", s) for s in ("dog", "eel", "x", "cat")] + [("8", "eel")], "id string, stem string")
    saved = saved_categories.load_categories(spark, f"{tmp_path}/saved")
    assert {tuple(r) for r in saved_categories.categorize_stems(new, saved).collect()} == {("9", 0, 1), ("9", 1, 1), ("9", 2, 2), ("8", 2, 1)}


def test_new_videos_are_categorised_from_the_saved_table(spark):
    folder = new_run_folder(spark, "test-saved-categories")
    where = tables_dir("sf0.001")
    categories.categorize_later_videos(tables.video_responses(spark, where), tables.stop_words(spark, where), folder)
    assert sorted(r.category_code for r in saved_categories.load_categories(spark, folder).collect()) == [0, 1, 2, 3]


def test_coverage_writes_the_videos_to_fetch(spark, tmp_path):
    pages, responses = tables.search_pages(spark, tables_dir("odd")), tables.video_responses(spark, tables_dir("odd"))
    search.check_search_landing(pages, responses, f"{tmp_path}/fetch").collect()
    found = coverage.found_videos(pages, responses).where("status != 'detailed'")
    written = [r.video_id for r in spark.read.parquet(f"{tmp_path}/fetch").collect()]
    assert written and len(written) == len(set(written)) and set(written) == {r.video_id for r in found.collect()}


def test_chain_clears_earlier_data_and_writes_every_report(spark):
    run = new_run_folder(spark, "test-chain")
    store = StageStore(spark, run)
    pages, responses = tables.search_pages(spark, tables_dir("sf0.001")), tables.video_responses(spark, tables_dir("sf0.001"))
    store.append(responses, Stage.VIDEO_RESPONSES)  # an earlier run's rows
    written = jobs.report_keyword(store, pages, responses, f"{run}/reports")
    assert list(written) == list(TAG_METRICS) and set(METRIC_NAMES) == {*TAG_METRICS, *CLASSIFY_METRICS}
    for metric in CLASSIFY_METRICS:
        assert spark.read.parquet(report_table_path(f"{run}/reports", CLASSIFY_REPORT, metric)).columns
    landed = {r.page_id for r in store.read(Stage.VIDEO_RESPONSES).select("page_id").distinct().collect()}
    assert landed <= {r.page_id for r in pages.where("keyword = 'python'").collect()}


def test_a_second_purge_removes_nothing(spark):
    store = StageStore(spark, new_run_folder(spark, "test-purge"))
    store.refresh(spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "id string, n int"), Stage.PREPROCESSED)
    gone = spark.createDataFrame([("b",), ("z",)], "video_id string")
    assert [purge_stage(store, Stage.PREPROCESSED, gone) for _ in range(2)] == [2, 0]
    assert {tuple(r) for r in store.scan_processed(Stage.PREPROCESSED).collect()} == {("a", 1), (None, 4)}


def test_a_local_session_without_a_setting_has_a_work_folder(spark):
    folder = new_run_folder(spark, "test-work-folder")
    spark.range(3).select(F.col("id")).write.parquet(folder)
    assert spark.read.parquet(folder).count() == 3


def test_points_are_dealt_into_small_parts(spark):
    stems = spark.range(1000).select(F.col("id").cast("string"), F.concat(F.lit("stem"), "id").alias("stem")).coalesce(1)
    parts = clustering._in_small_parts(stems, 100)
    assert max(r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()) < 200
    assert parts.count() == 1000 and clustering._in_small_parts(stems, 1000).rdd.getNumPartitions() == 1


def test_equal_texts_are_weighed_once(spark):
    docs = spark.createDataFrame([(f"v{i}", t) for i in range(50) for t in ("web tips", f"tips {i % 2}x")], "id string, tag string")
    weights = tfidf.tfidf(docs.withColumn("text", F.col("tag")), ["id", "tag"], "text")
    # The terms of 3 texts are weighed, not those of 100 documents.
    plan = weights._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and all("__text" in line for line in plan.splitlines() if "Window [" in line)
    assert weights.count() == 300 and weights.select("tag", "term", "weight").distinct().count() == 9


def test_tags_to_look_for_are_written_first(spark, monkeypatch):
    """Only a table whose size is known before can go to the texts instead of meeting their words in a shuffle."""
    written = {}

    def recorded(df, purpose):
        return written.setdefault(purpose, materialize(df, purpose))

    monkeypatch.setattr(suggest, "materialize", recorded)
    rows = [("a", ["Web Tips", "web  tips"], "web tips", None), ("b", None, "more web tips", None)]
    records = spark.createDataFrame(rows, "id string, tags array<string>, title string, description string")
    assert [tuple(r) for r in suggest.suggest_tags(records).collect()] == [("b", 1, "web tips", 1, 1, 1.0)]
    assert [r.tag for r in written["tags"].collect()] == ["web tips"]
