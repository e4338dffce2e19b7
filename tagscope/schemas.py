"""Declared schemas of the landed tables.

Schemas are declared rather than inferred so that every file reads the same
way: a field absent from a record reads as null, and counters stay strings as
the service sends them (a quoted count read as a number would become null).
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(name, dtype=StringType()):
    return StructField(name, dtype, True)


SEARCH_HIT = StructType(
    [
        _s("id", StructType([_s("kind"), _s("videoId")])),
        _s("snippet", StructType([_s("title")])),
    ]
)

SEARCH_PAGES = StructType(
    [
        _s("page_id", LongType()),
        _s("keyword"),
        _s("page_no", IntegerType()),
        _s("page_token"),
        _s("next_page_token"),
        _s("total_results", LongType()),
        _s("fetched_at", TimestampType()),
        _s("landed_at", TimestampType()),
        _s("items", ArrayType(SEARCH_HIT)),
    ]
)

VIDEO_ITEM = StructType(
    [
        _s("kind"),
        _s("id"),
        _s(
            "snippet",
            StructType(
                [
                    _s("publishedAt"),
                    _s("channelId"),
                    _s("title"),
                    _s("description"),
                    _s("channelTitle"),
                    _s("tags", ArrayType(StringType())),
                    _s("categoryId"),
                    _s("defaultAudioLanguage"),
                ]
            ),
        ),
        _s("contentDetails", StructType([_s("duration"), _s("definition"), _s("caption")])),
        _s(
            "statistics",
            StructType(
                [
                    _s("viewCount"),
                    _s("likeCount"),
                    _s("dislikeCount"),
                    _s("favoriteCount"),
                    _s("commentCount"),
                ]
            ),
        ),
        _s("topicDetails", StructType([_s("topicCategories", ArrayType(StringType()))])),
    ]
)

VIDEO_RESPONSES = StructType(
    [
        _s("response_id", LongType()),
        _s("page_id", LongType()),
        _s("keyword"),
        _s("requested_id"),
        _s("source_file"),
        _s("fetched_at", TimestampType()),
        _s("landed_at", TimestampType()),
        _s("items", ArrayType(VIDEO_ITEM)),
    ]
)

SEARCH_REQUESTS = StructType(
    [
        _s("request_id", LongType()),
        _s("keyword"),
        _s("max_results", IntegerType()),
        _s("max_per_request", IntegerType()),
        _s("requested_at", TimestampType()),
    ]
)

METRIC_REQUESTS = StructType(
    [
        _s("request_id", LongType()),
        _s("report_id", LongType()),
        _s("report_name"),
        _s("metric_name"),
        _s("position", IntegerType()),
    ]
)

STOP_WORDS = StructType([_s("word")])

TABLES = {
    "search_pages": SEARCH_PAGES,
    "video_responses": VIDEO_RESPONSES,
    "search_requests": SEARCH_REQUESTS,
    "metric_requests": METRIC_REQUESTS,
    "stop_words": STOP_WORDS,
}

# The five statistics counters, in the order the current-record rule compares them.
COUNTERS = ["viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"]
COUNTER_COLUMNS = ["view_count", "like_count", "dislike_count", "favorite_count", "comment_count"]

__all__ = [
    "SEARCH_HIT",
    "SEARCH_PAGES",
    "VIDEO_ITEM",
    "VIDEO_RESPONSES",
    "SEARCH_REQUESTS",
    "METRIC_REQUESTS",
    "STOP_WORDS",
    "TABLES",
    "COUNTERS",
    "COUNTER_COLUMNS",
]
