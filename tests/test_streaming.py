"""Streaming jobs survive a stop and restart and end with the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagscope.operators.trends import rising_tags
from tagscope.plans import metrics
from tagscope.plans.sql import reference_sql
from tagscope.schemas import COUNTER_COLUMNS
from tagscope.session import new_run_folder
from tagscope.sources import tables
from tagscope.streaming import jobs
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows, tables_dir


def _land_in_chunks(spark, name, folder):
    """Split a table into three landing batches by landing time; the last batch also repeats rows."""
    table = tables.read_table(spark, tables_dir("odd"), name)
    times = sorted(r[0] for r in table.select("landed_at").collect())
    t1, t2 = times[len(times) // 3], times[2 * len(times) // 3]
    first = table.where(F.col("landed_at") < t1)
    second = table.where((F.col("landed_at") >= t1) & (F.col("landed_at") < t2))
    third = table.where(F.col("landed_at") >= t2).unionAll(first.limit(20))
    return [(f"{folder}/batch-{i}", part) for i, part in enumerate([first, second, third])]


def _run_with_restart(spark, name, start):
    run = new_run_folder(spark, f"stream-{name}")
    chunks = _land_in_chunks(spark, name, f"{run}/landing")
    source = f"{run}/landing/*"
    for path, part in chunks[:2]:
        part.write.parquet(path)
    start(source, run).awaitTermination()
    path, part = chunks[2]
    part.write.parquet(path)
    start(source, run).awaitTermination()
    return run


def test_response_ingest_restarts_without_loss_or_repeats(spark):
    run = _run_with_restart(
        spark,
        "video_responses",
        lambda src, run: jobs.start_response_ingest(spark, src, f"{run}/out", f"{run}/chk", files_per_trigger=2),
    )
    expected = duck_rows(duck(tables_dir("odd")), reference_sql()["ingest_video_responses_stream"])
    assert_same_rows(spark_rows(spark.read.parquet(f"{run}/out")), expected)


def test_search_hit_ingest_restarts(spark):
    run = _run_with_restart(
        spark,
        "search_pages",
        lambda src, run: jobs.start_search_hit_ingest(spark, src, f"{run}/out", f"{run}/chk"),
    )
    expected = duck_rows(duck(tables_dir("odd")), reference_sql()["ingest_search_pages_stream"])
    assert_same_rows(spark_rows(spark.read.parquet(f"{run}/out")), expected)


def test_videos_per_tag_stream_matches_batch(spark):
    run = _run_with_restart(
        spark,
        "video_responses",
        lambda src, run: jobs.start_videos_per_tag(spark, src, f"{run}/out", f"{run}/chk", files_per_trigger=1),
    )
    batch = metrics.videos_per_tag(spark, tables_dir("odd"))
    assert_same_rows(spark_rows(jobs.read_result(spark, f"{run}/out", ["tags"])), spark_rows(batch))
    # After compaction the reader starts from the base batch and sees the same table.
    jobs.compact_result(spark, f"{run}/out", ["tags"])
    assert_same_rows(spark_rows(jobs.read_result(spark, f"{run}/out", ["tags"])), spark_rows(batch))


@pytest.mark.parametrize("per_trigger", [1, None])
def test_engagement_stream_matches_batch(spark, per_trigger):
    run = _run_with_restart(
        spark,
        "video_responses",
        lambda src, run: jobs.start_engagement_per_tag(spark, src, f"{run}/out", f"{run}/chk", files_per_trigger=per_trigger),
    )
    batch = metrics.engagement_per_tag(spark, tables_dir("odd"))
    assert_same_rows(spark_rows(jobs.read_result(spark, f"{run}/out", ["tags"])), spark_rows(batch))


def test_weekly_tag_counts_restart_and_take_late_rows(spark):
    run = _run_with_restart(
        spark,
        "video_responses",
        lambda src, run: jobs.start_weekly_tag_counts(spark, src, f"{run}/out", f"{run}/chk", files_per_trigger=2),
    )
    expected = duck_rows(duck(tables_dir("odd")), reference_sql()["trending_tags_stream"])
    assert_same_rows(spark_rows(rising_tags(jobs.read_result(spark, f"{run}/out", ["week_start", "tag"]))), expected)


def test_a_replayed_engagement_batch_changes_nothing(spark):
    run = new_run_folder(spark, "replayed")
    write = jobs._engagement_sink(f"{run}/out", f"{run}/videos")
    fields = [f"{c}_{kind} bigint" for kind in ("rank", "value") for c in COUNTER_COLUMNS]
    schema = f"id string, record struct<source_file string, {', '.join(fields[:5])}, response_id bigint, item_pos int, {', '.join(fields[5:])}>, tag_lists array<array<string>>"

    def batch(*rows):
        return spark.createDataFrame([(i, (file, *[n] * 5, 1, 0, *[n] * 5), [tags]) for i, file, n, tags in rows], schema)

    later = batch(("a", "1", 3, ["x", "y"]), ("c", "2", 4, ["x"]))
    write(batch(("a", "2", 10, ["x"]), ("b", "2", 20, ["x", "z"])), 0)
    for _ in range(2):
        write(later, 1)
        assert {(r[0], r[1]) for r in jobs.read_result(spark, f"{run}/out", ["tags"]).collect()} == {("x", 27), ("y", 3), ("z", 20)}
