"""Stage writes and reads, report export and the search paths."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagscope.errors import EmptyStageError, InvalidMetricError, RawStageError
from tagscope.operators import cleaning, search
from tagscope.operators.elements import video_records
from tagscope.plans.jobs import land_raw, preprocess
from tagscope.plans import reports
from tagscope.plans.reports import LakeMetrics, export_report, report_table_path
from tagscope.session import new_run_folder
from tagscope.sources import tables
from tagscope.schemas import SEARCH_PAGES, VIDEO_RESPONSES
from tagscope.sources.stages import Stage, StageStore
from tests.conftest import assert_same_rows, spark_rows, tables_dir
from tests.fixtures import golden_responses, golden_stop_words


@pytest.fixture()
def store(spark):
    return StageStore(spark, new_run_folder(spark, "tests"))


def test_append_keeps_earlier_rows(spark, store):
    rows = tables.video_responses(spark, tables_dir("odd")).drop("items")
    store.append(rows, Stage.PREPROCESSED)
    store.append(rows.limit(0), Stage.PREPROCESSED)
    store.append(rows, Stage.PREPROCESSED)
    assert_same_rows(spark_rows(store.scan_processed(Stage.PREPROCESSED)), spark_rows(rows.unionAll(rows)))


def test_refresh_replaces_and_is_repeatable(spark, store):
    rows = tables.video_responses(spark, tables_dir("odd")).drop("items")
    store.append(rows, Stage.LAKE)
    store.refresh(rows.limit(3), Stage.LAKE)
    store.refresh(rows.limit(3), Stage.LAKE)
    assert store.scan_processed(Stage.LAKE).count() == 3
    store.refresh(rows.limit(0), Stage.LAKE)
    empty = store.scan_processed(Stage.LAKE)
    assert empty.count() == 0 and empty.schema == rows.schema


def test_uncommitted_batches_are_invisible(spark, store):
    rows = tables.video_responses(spark, tables_dir("odd")).drop("items")
    store.refresh(rows, Stage.PREPROCESSED)
    # A write that failed part-way leaves a folder without a commit marker.
    spark.range(3).write.parquet(f"{store.stage_path(Stage.PREPROCESSED)}/99999999999999999999-refresh-broken")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{store.stage_path(Stage.PREPROCESSED)}/99999999999999999999-refresh-broken/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)
    assert store.scan_processed(Stage.PREPROCESSED).count() == rows.count()


def test_raw_stage_scan_is_rejected_and_missing_stage_is_an_error(store):
    with pytest.raises(RawStageError):
        store.scan_processed(Stage.SEARCH_PAGES)
    with pytest.raises(RawStageError):
        store.scan_processed(Stage.VIDEO_RESPONSES, ["response_id"])
    with pytest.raises(EmptyStageError):
        store.scan_processed(Stage.LAKE)


def test_raw_landing_round_trip(spark, store):
    folder = tables_dir("sf0.01")
    pages = tables.search_pages(spark, folder)
    responses = tables.video_responses(spark, folder)
    hits = land_raw(store, pages, responses, "python")
    landed_pages = store.read(Stage.SEARCH_PAGES)
    assert_same_rows(spark_rows(landed_pages), spark_rows(pages.where(F.col("keyword") == "python")))
    landed = store.read(Stage.VIDEO_RESPONSES)
    expected_ids = {r["response_id"] for r in hits.collect() if r["response_id"] is not None}
    assert {r["response_id"] for r in landed.select("response_id").collect()} == expected_ids
    original = responses.where(F.col("response_id").isin(list(expected_ids))).dropDuplicates(["response_id"])
    assert_same_rows(spark_rows(landed), spark_rows(original))


def test_export_report_rejects_invalid_names_and_writes_nothing(spark, store):
    lake = preprocess(store, golden_responses(spark), golden_stop_words(spark))
    out = new_run_folder(spark, "reports")
    with pytest.raises(InvalidMetricError):
        export_report(lake, ["videos_per_tag", "Videos_Per_Tag"], out, "bad")
    with pytest.raises(InvalidMetricError):
        export_report(lake, [], out)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out}/bad")
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    written = export_report(lake, ["videos_per_tag", "category_with_most_videos"], out)
    assert set(written) == {"videos_per_tag", "category_with_most_videos"}
    table = spark.read.parquet(report_table_path(out, "category_with_most_videos", "videos_per_tag"))
    assert {r["tags"]: r["n_videos"] for r in table.collect()}["learning"] == 3
    export_report(lake, ["tag_with_most_videos"], out, "as_csv", fmt="csv")
    csv = spark.read.option("header", "true").csv(report_table_path(out, "as_csv", "tag_with_most_videos"))
    assert [tuple(r) for r in csv.collect()] == [("learning", "3")]


def test_search_ranks_ties_nulls_and_pages(spark):
    videos = spark.createDataFrame(
        [("a", "Learn PYTHON", None, 5), ("b", None, ["python3"], 5), ("c", "py", ["thon"], 9), ("d", "python", [None], None), ("e", "", [], 7)],
        "id string, title string, tags array<string>, view_count bigint",
    )
    requests = spark.createDataFrame(
        [(1, "Python", 5000, 2), (2, "", 3, None), (3, "y", 1, 5), (4, None, 5, 5), (5, "py", 0, 5), (6, "python", 3, 2)],
        "request_id bigint, keyword string, max_results int, max_per_request int",
    )
    rows = {tuple(r) for r in search.search_catalog(videos, requests).collect()}
    assert rows == {
        (1, 1, 1, "a"), (1, 2, 1, "b"), (1, 3, 2, "d"),
        (2, 1, 1, "c"), (2, 2, 1, "e"), (2, 3, 1, "a"),
        (3, 1, 1, "c"),
        (6, 1, 1, "a"), (6, 2, 1, "b"), (6, 3, 2, "d"),
    }


def test_average_durations_come_back_in_order(spark):
    from tagscope.plans import metrics

    rows = metrics.avg_video_duration_per_tag(spark, tables_dir("sf0.01")).collect()
    assert rows == sorted(rows, key=lambda r: (r.duration is None, -(r.duration or 0), r[0].encode()))


def test_a_trailing_newline_makes_durations_and_counters_invalid(spark):
    from tagscope.functions.counters import DIGITS
    from tagscope.functions.durations import duration_seconds_with_days

    row = spark.createDataFrame([("PT5M\n", "12\n")], "d string, n string").select(
        duration_seconds_with_days(F.col("d")).alias("d"), F.col("n").rlike(DIGITS).alias("n")
    ).first()
    assert row.d is None and row.n is False


def test_classify_report_tables_equal_the_category_metrics(spark):
    from tagscope.plans import categories, jobs

    folder = tables_dir("sf0.01")
    manifest = {r["metric_name"]: r for r in jobs.classify_videos_report(spark, folder).collect()}
    assert set(manifest) == {
        "videos_per_category", "category_with_most_videos", "category_with_least_videos",
        "avg_video_duration_per_category", "most_video_time_category", "least_video_time_category",
    }
    for name, row in manifest.items():
        assert row["report_name"] == "classify_videos_metrics"
        written = spark.read.parquet(row["path"])
        assert written.count() == row["n_rows"]
        assert_same_rows(spark_rows(written), spark_rows(getattr(categories, name)(spark, folder)))


def _page(page_id, video_ids):
    """A made-up search page for 'python' with these hits."""
    hits = [(("youtube#video", v), (f"title of {v}",)) for v in video_ids]
    values = {"page_id": page_id, "keyword": "python", "page_no": page_id, "items": hits}
    return tuple(values.get(f.name) for f in SEARCH_PAGES.fields)


def test_landing_preprocessing_and_reports_work_as_one_chain(spark, store):
    responses = golden_responses(spark)
    # What an earlier run landed is superseded.
    store.append(responses.limit(1), Stage.VIDEO_RESPONSES)
    pages = spark.createDataFrame([_page(1, ["v1", "v2", "v3", "v4", "v5", "v6", "missing"])], SEARCH_PAGES)
    hits = {r["video_id"]: r["response_id"] for r in land_raw(store, pages, responses).collect()}
    assert hits == {"v1": 1, "v2": 2, "v3": 3, "v4": 4, "v5": 5, "v6": 6, "missing": None}
    landed = store.read(Stage.VIDEO_RESPONSES)
    assert sorted(r["response_id"] for r in landed.collect()) == [1, 2, 3, 4, 5, 6]
    lake = preprocess(store, landed, golden_stop_words(spark))
    assert store.scan_processed(Stage.PREPROCESSED).count() == 6
    out = new_run_folder(spark, "reports")
    written = export_report(lake, ["videos_per_tag", "most_video_time_tag"], out, "chain")
    counts = {r["tags"]: r["n_videos"] for r in spark.read.parquet(written["videos_per_tag"]).collect()}
    assert (counts["python"], counts["learning"], counts["tutorials"], counts["unknown-marker"]) == (3, 3, 2, 1)
    assert [tuple(r) for r in spark.read.parquet(written["most_video_time_tag"]).collect()] == [("learning", 3723 + 1200)]


def test_reports_over_one_lake_compute_each_metric_once(spark, store, monkeypatch):
    lake = preprocess(store, golden_responses(spark), golden_stop_words(spark))
    computed = []
    plain = reports.compute_metric
    monkeypatch.setattr(reports, "compute_metric", lambda name, *inputs: computed.append(name) or plain(name, *inputs))
    shared, out = LakeMetrics(lake), new_run_folder(spark, "reports")
    first = export_report(shared, ["videos_per_tag", "avg_video_duration_per_tag"], out, "first")
    second = export_report(shared, ["avg_video_duration_per_tag", "videos_per_category"], out, "second")
    assert sorted(computed) == ["avg_video_duration_per_tag", "videos_per_category", "videos_per_tag"]
    same = "avg_video_duration_per_tag"
    assert_same_rows(spark_rows(spark.read.parquet(first[same])), spark_rows(spark.read.parquet(second[same])))


def test_quarantine_keeps_each_rejected_response_once(spark):
    def landed(response_id, day, items):
        return (response_id, 1, "k", "v", f"f{response_id}", dt.datetime(2024, 1, day), dt.datetime(2024, 1, day), items)

    rows = [landed(1, 1, None), landed(1, 2, None), landed(2, 1, []), landed(None, 1, None), landed(3, 1, [])]
    ok, quarantine = cleaning.split_valid_responses(spark.createDataFrame(rows, VIDEO_RESPONSES))
    assert ok.count() == 0
    assert sorted((str(r["response_id"]), r["status"]) for r in quarantine.collect()) == [
        ("1", "null_items"), ("2", "empty_items"), ("3", "empty_items"), ("None", "null_items"),
    ]


def test_current_records_are_sought_among_the_first_tags_rows(spark, store, monkeypatch):
    lake = preprocess(store, golden_responses(spark), golden_stop_words(spark))
    sought, plain = [], reports.video_tag_facts
    monkeypatch.setattr(reports, "video_tag_facts", lambda tags, records, payload: sought.append(records) or plain(tags, records, payload))
    facts = LakeMetrics(lake).facts
    assert {r["tag_pos"] for r in sought[0].select("tag_pos").distinct().collect()} == {None, 0}
    assert_same_rows(spark_rows(facts), spark_rows(plain(lake, lake, facts.columns[2:])))
