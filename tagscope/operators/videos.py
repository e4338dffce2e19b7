"""Video-level views: the current record of each video and its distinct tags.

A video id can recur across landed rows (hits on several pages, later
refetches, landing copies).  One record per id is chosen by a fixed rule:
smallest source_file, then smallest view, like, dislike, favorite and comment
counts (null as -1), then smallest response_id and item position.  The rule
is an aggregate (``min_by``) so it combines map-side: a video fetched
millions of times is reduced in each task before the shuffle.

Tags belong to a video if any of its records carries them, so tags and the
current record are computed separately and joined on id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.functions.counters import counter_rank
from tagscope.operators.elements import UNKNOWN_TAG
from tagscope.schemas import COUNTER_COLUMNS


def record_order(columns: list[str]) -> Column:
    """The ordering key of the current-record rule over the columns a table has."""
    parts = [F.col("source_file")]
    parts += [counter_rank(F.col(c)) for c in COUNTER_COLUMNS]
    parts += [F.col(c) for c in ("response_id", "item_pos") if c in columns]
    return F.struct(*parts)


def current_records(records: DataFrame, payload: list[str], count_as: str | None = None) -> DataFrame:
    """One row per non-null id: id plus the ``payload`` columns of its current record.

    ``records`` needs id, source_file and the five counters; response_id and
    item_pos are used for the last ties when present.  With ``count_as`` the
    number of input rows per id is added under that name.
    """
    aggs = [F.min_by(F.struct(*payload), record_order(records.columns)).alias("__r")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = records.where(F.col("id").isNotNull()).groupBy("id").agg(*aggs)
    return out.select("id", *[F.col(f"__r.{c}").alias(c) for c in payload], *([count_as] if count_as else []))


def element_tags(
    records: DataFrame, marker: str | None = UNKNOWN_TAG, keep: tuple[str, ...] = ("id",)
) -> DataFrame:
    """(keep..., tag) per tag of each element; null tags and null or empty lists give the marker."""
    exploded = records.select(*keep, F.explode_outer("tags").alias("tag"))
    if marker is None:
        return exploded
    return exploded.select(*keep, F.coalesce("tag", F.lit(marker)).alias("tag"))


def video_tag_pairs(tag_rows: DataFrame) -> DataFrame:
    """Distinct (id, tag) for non-null ids."""
    return tag_rows.where(F.col("id").isNotNull()).select("id", "tag").distinct()


def video_tag_facts(tag_rows: DataFrame, records: DataFrame, payload: list[str]) -> DataFrame:
    """One row per distinct (id, tag) with ``payload`` from the video's current record."""
    return video_tag_pairs(tag_rows).join(current_records(records, payload), "id")


def dedup_videos(records: DataFrame) -> DataFrame:
    """One current record per video id, with the number of landed elements carrying the id."""
    payload = ["response_id", "title", "tags", "duration_iso", *COUNTER_COLUMNS]
    out = current_records(records, payload, count_as="n_records")
    return out.select("id", "response_id", "n_records", "title", "tags", "duration_iso", *COUNTER_COLUMNS)
