"""The six-video golden fixture: tag metrics, stems, clusters, labels and category metrics."""

from __future__ import annotations

import pytest

from tagscope.operators import clustering, labels, metrics, tokens
from tagscope.operators.categorize import categorize
from tagscope.operators.cleaning import clean_videos
from tagscope.operators.elements import item_fields, video_records
from tagscope.operators.videos import element_tags, video_tag_facts
from tagscope.schemas import COUNTER_COLUMNS
from tests.fixtures import golden_responses, golden_stop_words

# tag -> (n_videos, total seconds, mean seconds, views, likes, dislikes, favorites, comments)
TAGS = {
    "C++": (1, 600, 600, 50, 5, 0, 0, 0),
    "Python Tutorial": (1, 3723, 3723, 100, 10, 1, 0, 5),
    "café": (1, 0, 0, 3, 1, 0, 0, 2),
    "games": (1, 1200, 1200, 40, 4, 1, 0, 3),
    "learn": (1, 0, 0, 3, 1, 0, 0, 2),
    "learning": (3, 4923, 1641, 143, 15, 2, 0, 10),
    "python": (3, 4323, 1441, 170, 17, 1, 0, 5),
    "python3": (1, 0, 0, 20, 2, 0, 0, 0),
    "the": (1, 0, 0, 3, 1, 0, 0, 2),
    "tutorials": (2, 1800, 900, 90, 9, 1, 0, 3),
    "unknown-marker": (1, 45, 45, 7, 0, 0, 0, 1),
}


@pytest.fixture(scope="module")
def golden(spark):
    from tagscope.session import checkpoint_root

    checkpoint_root(spark)
    responses = golden_responses(spark)
    records = video_records(responses)
    facts = video_tag_facts(element_tags(records), records, ["duration", *COUNTER_COLUMNS])
    cat = categorize(item_fields(responses, {"id": "id", "tags": "snippet.tags"}, keep=()), golden_stop_words(spark))
    return responses, facts, cat


def test_clean_rows(golden):
    responses, _, _ = golden
    rows = clean_videos(responses).collect()
    assert len(rows) == 22
    assert len({(r["id"], r["tag"]) for r in rows}) == 16


def test_tag_metrics(golden):
    _, facts, _ = golden
    counts = {r["tags"]: r["n_videos"] for r in metrics.videos_per_tag(facts).collect()}
    assert counts == {t: v[0] for t, v in TAGS.items()}
    avg = {r["tag"]: r["duration"] for r in metrics.avg_video_duration_per_tag(facts).collect()}
    assert avg == pytest.approx({t: v[2] for t, v in TAGS.items()})
    eng = {r["tags"]: tuple(r)[1:] for r in metrics.engagement_per_tag(facts).collect()}
    assert eng == {t: v[3:] for t, v in TAGS.items()}
    assert [tuple(r) for r in metrics.tag_with_most_videos(facts).collect()] == [("learning", 3)]
    assert [tuple(r) for r in metrics.tag_with_least_videos(facts).collect()] == [("C++", 1)]
    assert [tuple(r) for r in metrics.most_video_time_tag(facts).collect()] == [("learning", 4923)]
    assert [tuple(r) for r in metrics.least_video_time_tag(facts).collect()] == [("café", 0)]


def test_avg_duration_order(golden):
    _, facts, _ = golden
    order = [r["tag"] for r in metrics.avg_video_duration_per_tag(facts).collect()]
    assert order[:3] == ["Python Tutorial", "learning", "python"]


def test_stems_and_clusters(golden):
    _, _, cat = golden
    stems = {(r["id"], r["stem"]): r["token"] for r in cat.video_stems.collect()}
    assert stems == {
        ("v1", "tutori"): "tutorial", ("v1", "learn"): "learning",
        ("v2", "tutori"): "tutorials", ("v2", "c"): "c",
        ("v3", "unknownmark"): "unknownmarker",
        ("v5", "learn"): "learning", ("v5", "caf"): "caf",
        ("v6", "tutori"): "tutorials", ("v6", "game"): "games", ("v6", "learn"): "learning",
    }
    codes = {r["stem"]: r["category_code"] for r in cat.clusters.collect()}
    assert codes == {"learn": 0, "tutori": 1, "caf": 2, "c": 3, "game": 3, "unknownmark": 3}


def test_labels(golden):
    _, _, cat = golden
    cands = {}
    for r in cat.candidates.collect():
        cands.setdefault(r["category_code"], []).append((r["rank"], r["token"], r["score"]))
    assert sorted(cands[0]) == [(1, "learning", 3), (2, "caf", 1), (3, "games", 1), (4, "tutorial", 1)]
    assert sorted(cands[1]) == [(1, "learning", 2), (2, "tutorials", 2), (3, "c", 1), (4, "games", 1)]
    assert sorted(cands[2]) == [(1, "caf", 1), (2, "learning", 1)]
    assert sorted(cands[3]) == [(1, "tutorials", 2), (2, "c", 1), (3, "games", 1), (4, "learning", 1)]
    named = {r["category_code"]: r["category"] for r in cat.labels.collect()}
    assert named == {0: "learning", 1: "tutorials", 2: "caf", 3: "c"}
    per_video = {}
    for r in cat.video_categories.collect():
        per_video.setdefault(r["id"], set()).add(r["category"])
    assert per_video == {
        "v1": {"learning", "tutorials"}, "v2": {"tutorials", "c"}, "v3": {"c"},
        "v5": {"learning", "caf"}, "v6": {"learning", "tutorials", "c"},
    }


def test_category_metrics(golden):
    _, facts, cat = golden
    cats = labels.named_categories(cat.video_categories)
    assert metrics.videos_per_category(facts, cats).count() == 24
    most = {r["category"]: (r["tags"], r["n_videos"]) for r in metrics.category_with_most_videos(facts, cats).collect()}
    assert most == {"c": ("tutorials", 2), "caf": ("café", 1), "learning": ("learning", 3), "tutorials": ("learning", 2)}
    least = {r["category"]: (r["tags"], r["n_videos"]) for r in metrics.category_with_least_videos(facts, cats).collect()}
    assert least == {"c": ("C++", 1), "caf": ("café", 1), "learning": ("Python Tutorial", 1), "tutorials": ("C++", 1)}
    most_t = {r["category"]: (r["tag"], r["duration"]) for r in metrics.most_video_time_category(facts, cats).collect()}
    assert most_t == {"c": ("tutorials", 1800), "caf": ("café", 0), "learning": ("learning", 4923), "tutorials": ("learning", 4923)}
    least_t = {r["category"]: (r["tag"], r["duration"]) for r in metrics.least_video_time_category(facts, cats).collect()}
    assert least_t == {"c": ("unknown-marker", 45), "caf": ("café", 0), "learning": ("café", 0), "tutorials": ("C++", 600)}


def test_cluster_laws(golden):
    _, _, cat = golden
    elbow = {r["k"]: r["cost"] for r in clustering.elbow_costs(cat.video_stems).collect()}
    assert set(elbow) == set(range(2, 11))
    # k = 4: the mixed cluster holds c (zero point), game and unknownmark: 2 - 2/3.
    assert elbow[4] == pytest.approx(2 - 2 / 3)
    cost = clustering.clustering_cost(cat.clusters).first()["cost"]
    assert cost == pytest.approx(elbow[4])


def test_empty_input_gives_empty_metrics(golden, spark):
    responses, _, _ = golden
    empty = video_records(responses.limit(0))
    facts = video_tag_facts(element_tags(empty), empty, ["duration", *COUNTER_COLUMNS])
    for name, fn in metrics.TAG_METRICS.items():
        assert fn(facts).count() == 0, name
    assert tokens.stem_tokens(spark.createDataFrame([], "token string")).count() == 0
