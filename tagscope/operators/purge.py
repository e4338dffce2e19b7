"""Videos that the service no longer has, and taking them out of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.elements import item_fields
from tagscope.sources.stages import Stage, StageStore


def gone_videos(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """video_id, gone_since, n_records, n_hits of every video that was missed after it was last seen, or never seen.

    A video is missed when a response to its id holds an empty list; a null
    list says nothing.  The counts are of landed elements, repeats included.
    """
    seen = item_fields(responses, {"video_id": "id"}, keep=("fetched_at",)).where("video_id is not null").groupBy("video_id").agg(
        F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("n_records")
    )
    missed = responses.where((F.size("items") == 0) & F.col("requested_id").isNotNull()).select(
        F.col("requested_id").alias("video_id"), "fetched_at"
    ).distinct()
    gone = missed.join(seen, "video_id", "left").where("last_seen is null or fetched_at > last_seen").groupBy("video_id").agg(
        F.min("fetched_at").alias("gone_since"), F.coalesce(F.max("n_records"), F.lit(0)).alias("n_records")
    )
    hits = item_fields(pages, {"video_id": "id.videoId"}, keep=()).groupBy("video_id").agg(F.count(F.lit(1)).alias("n_hits"))
    return gone.join(hits, "video_id", "left").select("video_id", "gone_since", "n_records", F.coalesce("n_hits", F.lit(0)).alias("n_hits"))


def purge_stage(store: StageStore, stage: Stage, gone: DataFrame, column: str = "id") -> int:
    """Rewrite a processed stage without the videos of ``gone``; return how many rows went.

    Other rows stay as they are, those without an id too.  A stage that holds
    none of the videos is not written again.
    """
    rows = store.scan_processed(stage)
    ids = gone.select(F.col("video_id").alias(column))
    removed = rows.join(ids, column, "left_semi").count()
    if removed:
        store.refresh(rows.join(ids, column, "left_anti").select(*rows.columns), stage)
    return removed
