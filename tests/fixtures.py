"""Small landed responses built by the tests, with the odd cases the jobs must handle.

The videos, tags and counters below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tagscope.schemas import STOP_WORDS, VIDEO_RESPONSES

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def item(vid, tags, topics, duration, views, likes, dislikes, favorites, comments, title=None):
    stats = (
        None if views is None else str(views),
        None if likes is None else str(likes),
        None if dislikes is None else str(dislikes),
        None if favorites is None else str(favorites),
        None if comments is None else str(comments),
    )
    return (
        "youtube#video",
        vid,
        (None, None, title or f"title of {vid}", None, None, tags, None, None),
        (duration, None, None),
        stats,
        None if topics is None else (topics,),
    )


V1 = item("v1", ["python", "Python Tutorial", "learning"], ["tech", "knowledge"], "PT1H2M3S", 100, 10, 1, 0, 5)
V2 = item("v2", ["python", "tutorials", "C++"], ["tech"], "PT10M", 50, 5, 0, 0, None)
V3 = item("v3", None, None, "PT45S", 7, None, None, 0, 1)
V4 = item("v4", ["python", "python3"], [], "P0D", 20, 2, 0, 0, 0)
V5 = item("v5", ["learning", "learn", "café", "the"], ["knowledge"], "P1DT2H", 3, 1, 0, 0, 2)
V6 = item("v6", ["tutorials", "games", "learning"], ["tech"], "PT20M", 40, 4, 1, 0, 3)


def response(rid, vid_item, source_file, page_id=1, keyword="python"):
    requested = vid_item[1] if vid_item else f"gone{rid}"
    items = [] if vid_item is None else [vid_item]
    return (rid, page_id, keyword, requested, source_file, T0, T0, items)


def golden_responses(spark):
    """Two response files: v1-v3, then v4-v6, an exact repeat of v2 and an empty response."""
    rows = [
        response(1, V1, "f1"),
        response(2, V2, "f1"),
        response(3, V3, "f1"),
        response(4, V4, "f2"),
        response(5, V5, "f2"),
        response(6, V6, "f2"),
        response(2, V2, "f1"),
        response(7, None, "f2"),
    ]
    return spark.createDataFrame(rows, VIDEO_RESPONSES)


def golden_stop_words(spark):
    return spark.createDataFrame([("the",), (" The ",), ("a",), ("of",)], STOP_WORDS)
