"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tagscope.plans import categories, cleaning, metrics, search, text
from tests.conftest import tables_dir
from tests.porter_reference import stem as reference_stem


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.01")


def test_metric_scans_read_only_needed_nested_fields(spark, folder):
    from tagscope.operators import metrics as ops
    from tagscope.plans import metrics as plans
    from tagscope.schemas import COUNTER_COLUMNS

    computed = {
        "videos_per_tag": ops.videos_per_tag(plans._pairs(spark, folder)),
        "engagement_per_tag": ops.engagement_per_tag(plans._facts(spark, folder, list(COUNTER_COLUMNS))),
        "avg_video_duration_per_tag": ops.avg_video_duration_per_tag(plans._facts(spark, folder, ["duration"])),
    }
    for name, df in computed.items():
        plan = _plan(df)
        assert "description" not in plan and "title" not in plan, name


def test_no_cartesian_products(spark, folder):
    jobs = [
        cleaning.clean_videos, cleaning.dedup_videos, metrics.distinct_video_tags, metrics.keyword_videos_per_tag,
        text.distinct_video_stems, text.tfidf_tag_documents, categories.cluster_terms,
        categories.primary_cluster_per_video, categories.rank_label_candidates, search.attach_video_details,
    ]
    for job in jobs:
        plan = _plan(job(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_per_category_top_tag_is_cut_before_the_shuffle(spark, folder):
    from tagscope.operators import metrics as ops

    facts, cats = categories._category_inputs(spark, folder)
    plan = _plan(ops.most_video_time_category(facts, cats))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    cands = categories._categorization(spark, folder).candidates
    assert "WindowGroupLimit" in _plan(cands)


def test_current_record_combines_before_the_shuffle(spark, folder):
    plan = _plan(cleaning.dedup_videos(spark, folder))
    assert "partial_min_by" in plan


def test_single_answers_use_top_k(spark, folder):
    from tagscope.operators import metrics as ops
    from tagscope.plans import metrics as plans

    plan = _plan(ops.tag_with_most_videos(plans._pairs(spark, folder)))
    assert "TakeOrderedAndProject" in plan


def test_distinct_video_stems_matches_brute_force(spark, folder):
    tokens = text.drop_domain_terms(spark, folder).collect()
    first = {}
    for r in tokens:
        key = (r["id"], reference_stem(r["token"]))
        order = (-1 if r["tag_pos"] is None else r["tag_pos"], r["token_pos"], r["token"].encode())
        if key not in first or order < first[key][0]:
            first[key] = (order, r["token"])
    got = {(r["id"], r["stem"]): r["token"] for r in text.distinct_video_stems(spark, folder).collect()}
    assert got == {k: v[1] for k, v in first.items()}


def test_lake_joins_categories_before_exploding_tags(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(categories.categorize_videos(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join = plan.index("SortMergeJoin")
    assert plan.index("Generate explode(topics") < join and plan.index("Generate posexplode(tags") < join


def test_texts_are_parsed_before_tags_and_topics_are_exploded(spark, folder):
    from tagscope.operators.cleaning import clean_videos
    from tagscope.sources import tables

    above_the_explosions = clean_videos(tables.video_responses(spark, folder))._jdf.queryExecution().optimizedPlan().toString().split("Generate ")[0]
    assert "regexp_extract" not in above_the_explosions and "RLIKE" not in above_the_explosions


def test_first_spellings_are_found_without_sorting_all_tokens(spark):
    from tagscope.operators.tokens import distinct_video_stems

    # Made-up tokens: a null position comes first, then the tag's position, then the word's.
    rows = [("a", 1, 0, "tests"), ("a", 0, 5, "testing"), ("a", 0, 5, "testing"), ("b", 0, 0, "test"), ("b", None, 3, "tested")]
    found = distinct_video_stems(spark.createDataFrame(rows, "id string, tag_pos int, token_pos int, token string"))
    # Only the few spellings of one stem are sorted, before and after their shuffle.
    assert _plan(found).count("SortAggregate") == 2
    assert {tuple(r) for r in found.collect()} == {("a", "test", "testing"), ("b", "test", "tested")}
