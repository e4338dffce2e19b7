"""Clustering, labelling support and approximate counts against brute-force versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagscope.operators import clustering
from tagscope.operators import metrics as tag_metrics
from tagscope.plans import categories, metrics, text
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def stems(spark):
    from tagscope.session import checkpoint_root

    checkpoint_root(spark)
    df = text.distinct_video_stems(spark, tables_dir("sf0.01")).checkpoint()
    return df, [(r["id"], r["stem"]) for r in df.select("id", "stem").collect()]


def _frequency_rule(rows, k):
    counts = Counter(stem for _, stem in rows)
    ranked = sorted((s for s in counts if len(s) >= 2), key=lambda s: (-counts[s], s.encode()))
    code = {s: i for i, s in enumerate(ranked[: k - 1])}
    return {(i, s): code.get(s, k - 1) for i, s in rows}


def _cost(assign):
    per = defaultdict(Counter)
    for (_, stem), c in assign.items():
        per[c][stem] += 1
    total = 0.0
    for stems_in in per.values():
        rows = sum(stems_in.values())
        nonzero = sum(n for s, n in stems_in.items() if len(s) >= 2)
        squares = sum(n * n for s, n in stems_in.items() if len(s) >= 2)
        total += nonzero - squares / rows
    return total


def test_frequency_rule_matches_brute_force(stems):
    df, rows = stems
    got = {(r["id"], r["stem"]): r["category_code"] for r in clustering.frequency_clusters(df, 4).collect()}
    assert got == _frequency_rule(rows, 4)


def test_elbow_costs_match_brute_force(stems):
    df, rows = stems
    got = {r["k"]: r["cost"] for r in clustering.elbow_costs(df).collect()}
    assert got == pytest.approx({k: _cost(_frequency_rule(rows, k)) for k in range(2, 11)})


def test_videos_and_primary_cluster(stems):
    df, rows = stems
    clusters = clustering.frequency_clusters(df, 4)
    assign = _frequency_rule(rows, 4)
    per_code = defaultdict(set)
    per_video = defaultdict(Counter)
    for (vid, _), code in assign.items():
        per_code[code].add(vid)
        per_video[vid][code] += 1
    got = {r["category_code"]: r["n_videos"] for r in clustering.videos_per_cluster(clusters).collect()}
    assert got == {c: len(v) for c, v in per_code.items()}
    primary = {r["id"]: (r["category_code"], r["n_stems"]) for r in clustering.primary_cluster_per_video(clusters).collect()}
    expected = {}
    for vid, c in per_video.items():
        best = min(c, key=lambda code: (-c[code], code))
        expected[vid] = (best, c[best])
    assert primary == expected


def test_mllib_clusters_obey_cost_law(stems):
    df, rows = stems
    got = clustering.mllib_clusters(df, 4).collect()
    assign = {(r["id"], r["stem"]): r["category_code"] for r in got}
    assert set(assign) == set(rows)
    assert set(assign.values()) <= {0, 1, 2, 3}
    by_stem = defaultdict(set)
    for (_, s), c in assign.items():
        by_stem[s].add(c)
    assert all(len(c) == 1 for c in by_stem.values())
    assert _cost(assign) <= 1.05 * _cost(_frequency_rule(rows, 4)) + 1e-9


def test_mllib_elbow_costs_are_bounded(stems):
    df, rows = stems
    costs = {r["k"]: r["cost"] for r in clustering.mllib_elbow_costs(df, 2, 5).collect()}
    one_cluster = _cost({key: 0 for key in rows})
    assert set(costs) == {2, 3, 4, 5}
    assert all(0 <= c <= one_cluster + 1e-6 for c in costs.values())


def test_mllib_hashed_vectors_obey_cost_law(stems):
    df, rows = stems
    got = clustering.mllib_clusters(df, 4, seeds=(1,), max_iter=20, vectorizer="hash").collect()
    assign = {(r["id"], r["stem"]): r["category_code"] for r in got}
    assert set(assign) == set(rows)
    assert _cost(assign) <= 1.05 * _cost(_frequency_rule(rows, 4)) + 1e-9


def test_mllib_with_fewer_points_than_k(spark):
    df = spark.createDataFrame([("a", "learn"), ("b", "learn"), ("c", "x")], "id string, stem string")
    got = {r["id"]: r["category_code"] for r in clustering.mllib_clusters(df, 4, seeds=(1,)).collect()}
    assert got["a"] == got["b"] and got["c"] != got["a"]


def test_tfidf_features_are_unit_weights(spark):
    rows = text.tfidf_features(spark, tables_dir("sf0.01")).collect()
    assert rows and all(r["weight"] == pytest.approx(1.0) and r["term"] == r["stem"] for r in rows)
    assert all(len(r["stem"]) >= 2 for r in rows)


def test_approx_counts_within_bounds(spark):
    folder = tables_dir("sf0.01")
    exact = {r["tags"]: r["n_videos"] for r in metrics.videos_per_tag(spark, folder).collect()}
    approx = {r["tags"]: r["n_videos"] for r in metrics.approx_videos_per_tag(spark, folder).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[t] - n) <= max(1, 0.05 * n) for t, n in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(approx[t] - n) <= max(2, 0.15 * n) for t, n in exact.items())
    top = {r["tags"]: r["n_videos"] for r in metrics.approx_top_tags(spark, folder).collect()}
    c100 = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert len(top) <= 100
    assert all(abs(top[t] - exact[t]) <= 0.05 * exact[t] for t in top)
    assert all(t in top for t, n in exact.items() if n > 1.05 * c100)
    assert not any(exact[t] < 0.95 * c100 for t in top)


def test_category_reports_cover_labelled_categories(spark):
    folder = tables_dir("sf0.01")
    labels = {r["category"] for r in categories.label_clusters(spark, folder).collect() if r["category"]}
    most = categories.category_with_most_videos(spark, folder).collect()
    assert {r["category"] for r in most} == labels
    per = categories.videos_per_category(spark, folder)
    assert per.where(F.col("category").isNull()).count() == 0


def test_approximate_counts_of_rare_tags_are_exact(spark):
    rows = spark.range(3000).select(
        (F.col("id") % 1500).cast("string").alias("id"), F.concat(F.lit("t"), (F.col("id") % 500).cast("string")).alias("tag")
    )
    got = tag_metrics.approx_videos_per_tag(rows).collect()
    assert len(got) == 500 and all(r["n_videos"] == 3 for r in got)
    no_ids = rows.withColumn("id", F.lit(None).cast("string"))
    assert tag_metrics.approx_videos_per_tag(no_ids).count() == 0
