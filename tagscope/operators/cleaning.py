"""The cleaning job: unnest, flatten, explode tags and topics, fill tags, parse durations.

All of it is narrow (no shuffle): each landed response row becomes its
cleaned rows in the same task.  Only ``validate_responses`` shuffles, to count
a response landed twice once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.functions.counters import counter_value, is_digit_string
from tagscope.functions.durations import duration_parts, duration_seconds_with_days
from tagscope.operators.elements import UNKNOWN_TAG, flatten_items, item_fields
from tagscope.schemas import COUNTER_COLUMNS, COUNTERS


def unnest_items(responses: DataFrame) -> DataFrame:
    """One row per element: response_id, source_file, item_pos, video_id."""
    return item_fields(responses, {"video_id": "id"})


def flatten_videos(responses: DataFrame) -> DataFrame:
    """One row per element with every nested field as a column (see ``flatten_items``)."""
    return flatten_items(responses)


def _tag_rows(responses: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    fields = {"video_id": "id", "tags": "snippet.tags", **(extra or {})}
    rows = item_fields(responses, fields, keep=("response_id",))
    return rows.select(
        "response_id",
        "item_pos",
        "video_id",
        *(extra or {}),
        F.posexplode_outer("tags").alias("tag_pos", "tag"),
    )


def explode_tags(responses: DataFrame) -> DataFrame:
    """One row per tag position; untagged elements keep one row with null tag_pos and tag."""
    return _tag_rows(responses)


def explode_topics(responses: DataFrame) -> DataFrame:
    """Tag rows crossed with the element's topics; topic-less elements keep their rows."""
    rows = _tag_rows(responses, {"topics": "topicDetails.topicCategories"})
    return rows.select(
        "response_id", "item_pos", "video_id", "tag_pos", "tag", F.explode_outer("topics").alias("topic")
    )


def fill_missing_tags(responses: DataFrame, marker: str = UNKNOWN_TAG) -> DataFrame:
    """Tag rows with a null tag given the marker; empty and blank tags stay as they are."""
    return _tag_rows(responses).select(
        "response_id", "item_pos", "video_id", "tag_pos", F.coalesce("tag", F.lit(marker)).alias("tag")
    )


def parse_durations(responses: DataFrame) -> DataFrame:
    """One row per element with hours, minutes, seconds and total seconds of its duration."""
    rows = item_fields(
        responses, {"video_id": "id", "duration_iso": "contentDetails.duration"}, keep=("response_id",)
    )
    parts = duration_parts(F.col("duration_iso"))
    return rows.select(
        "response_id",
        "item_pos",
        "video_id",
        "duration_iso",
        parts["hours"].alias("hours"),
        parts["minutes"].alias("minutes"),
        parts["seconds"].alias("seconds"),
        parts["duration"].alias("duration"),
    )


def parse_durations_with_days(responses: DataFrame) -> DataFrame:
    """One row per element with the full ISO 8601 duration (days, fractions) in seconds."""
    rows = item_fields(
        responses, {"video_id": "id", "duration_iso": "contentDetails.duration"}, keep=("response_id",)
    )
    return rows.select(
        "response_id",
        "item_pos",
        "video_id",
        "duration_iso",
        duration_seconds_with_days(F.col("duration_iso")).alias("duration"),
    )


CLEAN_COLUMNS = [
    "id", "title", "duration_iso", "source_file", "tag_pos", "tag", "topic",
    "hours", "minutes", "seconds", "duration", *COUNTER_COLUMNS,
]


def clean_elements(responses: DataFrame) -> DataFrame:
    """One row per element with the fields the cleaned rows need, tags and topics still lists."""
    fields = {
        "id": "id",
        "title": "snippet.title",
        "duration_iso": "contentDetails.duration",
        "tags": "snippet.tags",
        "topics": "topicDetails.topicCategories",
        **{c: f"statistics.{n}" for c, n in zip(COUNTER_COLUMNS, COUNTERS)},
    }
    return item_fields(responses, fields, keep=("response_id", "source_file"))


def explode_clean(
    elements: DataFrame, marker: str = UNKNOWN_TAG, lineage: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Cleaned rows from ``clean_elements`` rows: one per (element, tag position, topic).

    ``extra`` columns (for example categories joined per element) ride along.
    """
    parts = duration_parts(F.col("duration_iso"))
    kept = ["id", "title", "duration_iso", "source_file"]
    # Texts are parsed once per element, not once for each of its cleaned rows.
    values = {name: parts[name] for name in ("hours", "minutes", "seconds", "duration")}
    values |= {c: counter_value(F.col(c)) for c in COUNTER_COLUMNS}
    others = [*(["response_id", "item_pos"] if lineage else []), *extra]
    parsed = elements.select(*kept, "tags", "topics", *[v.alias(name) for name, v in values.items()], *others)
    rows = parsed.select("*", F.posexplode_outer("tags").alias("tag_pos", "__tag")).select(
        "*", F.explode_outer("topics").alias("topic")
    )
    return rows.select(*kept, "tag_pos", F.coalesce("__tag", F.lit(marker)).alias("tag"), "topic", *values, *others)


def clean_videos(
    responses: DataFrame, marker: str = UNKNOWN_TAG, lineage: bool = False
) -> DataFrame:
    """The cleaned rows: one per (element, tag position, topic).

    With ``lineage`` the rows also carry response_id and item_pos, which the
    lake keeps so that the current-record rule can break its last ties.
    """
    return explode_clean(clean_elements(responses), marker, lineage)


def response_status(responses: DataFrame) -> DataFrame:
    """Per landed row, why the cleaning job cannot use it, or 'ok'.

    The first that applies: null_items, empty_items, bad_id (an element id is
    null or differs from requested_id), bad_duration (a duration is null or
    does not start with P), bad_counter (a non-null counter is not a string of
    decimal digits), else ok.
    """
    items = F.col("items")
    bad_id = F.exists(items, lambda x: x["id"].isNull() | (x["id"] != F.col("requested_id")))
    bad_duration = F.exists(
        items,
        lambda x: x["contentDetails"]["duration"].isNull()
        | ~x["contentDetails"]["duration"].startswith("P"),
    )

    def counter_bad(x):
        checks = [
            x["statistics"][name].isNotNull() & ~is_digit_string(x["statistics"][name]) for name in COUNTERS
        ]
        out = checks[0]
        for c in checks[1:]:
            out = out | c
        return out

    bad_counter = F.exists(items, counter_bad)
    status = (
        F.when(items.isNull(), "null_items")
        .when(F.size(items) == 0, "empty_items")
        .when(bad_id, "bad_id")
        .when(bad_duration, "bad_duration")
        .when(bad_counter, "bad_counter")
        .otherwise("ok")
    )
    return responses.withColumn("status", status)


def validate_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id with its status; copies of a landed row count once."""
    return response_status(responses).select("response_id", "status").dropDuplicates(["response_id"])


def split_valid_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable responses, quarantined responses with their status).

    A quarantined response is kept once, however often the same content landed.
    """
    checked = response_status(responses)
    ok = checked.where(F.col("status") == "ok").drop("status")
    content = [c for c in checked.columns if c not in ("fetched_at", "landed_at")]
    quarantine = checked.where(F.col("status") != "ok").dropDuplicates(content)
    return ok, quarantine
