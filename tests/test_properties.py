"""Properties: metrics ignore partitioning, repeats and topics; labels and clusters are well formed."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tagscope.operators import metrics
from tagscope.operators.categorize import categorize
from tagscope.operators.elements import item_fields, video_records
from tagscope.operators.videos import element_tags, video_tag_facts
from tagscope.schemas import COUNTER_COLUMNS, VIDEO_RESPONSES
from tagscope.session import new_run_folder
from tagscope.sources import tables
from tagscope.sources.landing import read_landed_json
from tests.conftest import spark_rows, tables_dir
from tests.fixtures import golden_responses, golden_stop_words


def _all_tag_metrics(responses):
    records = video_records(responses)
    facts = video_tag_facts(element_tags(records), records, ["duration", *COUNTER_COLUMNS])
    return {name: spark_rows(fn(facts)) for name, fn in metrics.TAG_METRICS.items()}


def test_metrics_ignore_partitioning_repeats_and_topics(spark):
    responses = tables.read_table(spark, tables_dir("odd"), "video_responses")
    base = _all_tag_metrics(responses)
    more_topics = responses.withColumn(
        "items",
        F.transform(
            "items",
            lambda it: it.withField(
                "topicDetails",
                F.struct(F.array_union(F.coalesce(it["topicDetails"]["topicCategories"], F.array().cast("array<string>")),
                                       F.array(F.lit("extra topic"))).alias("topicCategories")),
            ),
        ),
    )
    shuffled = responses.unionAll(responses.limit(50)).repartition(13)
    assert _all_tag_metrics(shuffled) == base
    assert _all_tag_metrics(more_topics.repartition(3)) == base


def test_labels_unique_and_one_cluster_per_stem(spark):
    from tagscope.session import checkpoint_root

    checkpoint_root(spark)
    responses = tables.read_table(spark, tables_dir("odd"), "video_responses")
    cat = categorize(item_fields(responses, {"id": "id", "tags": "snippet.tags"}, keep=()),
                     tables.read_table(spark, tables_dir("odd"), "stop_words"))
    named = [r["category"] for r in cat.labels.collect() if r["category"] is not None]
    assert len(named) == len(set(named))
    per_stem = cat.clusters.groupBy("stem").agg(F.countDistinct("category_code").alias("n"))
    assert per_stem.where("n > 1").count() == 0


def test_landed_json_reads_arrays_pretty_files_and_missing_fields(spark):
    folder = new_run_folder(spark, "landed-json")
    os.makedirs(folder)
    # Made-up landed responses: one compact array file and one pretty-printed array file.
    compact = [{"response_id": 1, "requested_id": "a", "items": [{"id": "a", "statistics": {"viewCount": "5"}}]},
               {"response_id": 2, "requested_id": "b", "items": []}]
    pretty = [{"response_id": 3, "requested_id": "c", "source_file": "given.json",
               "items": [{"id": "c", "snippet": {"tags": ["x", None]}}]}]
    with open(os.path.join(folder, "one.json"), "w") as f:
        f.write(json.dumps(compact))
    with open(os.path.join(folder, "two.json"), "w") as f:
        f.write(json.dumps(pretty, indent=2))
    one = read_landed_json(spark, os.path.join(folder, "one.json"), VIDEO_RESPONSES)
    two = read_landed_json(spark, os.path.join(folder, "two.json"), VIDEO_RESPONSES, multiline=True)
    rows = {r["response_id"]: r for r in one.unionByName(two).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["source_file"].endswith("one.json") and rows[3]["source_file"] == "given.json"
    assert rows[1]["items"][0]["snippet"] is None and rows[2]["items"] == []
    assert rows[3]["items"][0]["snippet"]["tags"] == ["x", None]


def test_golden_categories_do_not_depend_on_partitioning(spark):
    from tagscope.session import checkpoint_root

    checkpoint_root(spark)
    responses = golden_responses(spark)
    one = categorize(item_fields(responses, {"id": "id", "tags": "snippet.tags"}, keep=()), golden_stop_words(spark))
    other = categorize(item_fields(responses.repartition(7), {"id": "id", "tags": "snippet.tags"}, keep=()),
                       golden_stop_words(spark))
    assert spark_rows(one.video_categories) == spark_rows(other.video_categories)


def test_one_video_holding_a_third_of_all_rows_changes_nothing(spark):
    from tagscope.operators.videos import dedup_videos

    responses = tables.read_table(spark, tables_dir("odd"), "video_responses")
    hot = responses.where(F.size("items") > 0).orderBy("response_id").limit(1)
    copies = hot.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1500)))).drop("copy")
    skewed = responses.unionByName(copies).repartition(8)
    assert _all_tag_metrics(skewed) == _all_tag_metrics(responses)
    hot_id = hot.select(F.col("items")[0]["id"]).first()[0]
    before = dedup_videos(video_records(responses)).where(F.col("id") == hot_id).first()["n_records"]
    after = dedup_videos(video_records(skewed)).where(F.col("id") == hot_id).first()["n_records"]
    assert after == before + 1500
