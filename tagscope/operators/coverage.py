"""What a search landing lacks: result pages that never came, and videos without details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.operators.elements import item_fields

DETAILED, UNANSWERED, UNREQUESTED = "detailed", "unanswered", "unrequested"


def missing_pages(pages: DataFrame) -> DataFrame:
    """keyword, page_token of every next page that a keyword's pages name but that is none of them."""
    ends = F.explode(F.array(*[
        F.struct(F.col(c).alias("token"), F.lit(named).alias("named")) for c, named in (("next_page_token", True), ("page_token", False))
    ]))
    tokens = pages.select("keyword", ends.alias("t")).where("t.token is not null")
    return tokens.groupBy("keyword", F.col("t.token").alias("page_token")).agg(F.bool_and("t.named").alias("only_named")).where(
        "only_named"
    ).drop("only_named")


def found_videos(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """keyword, video_id, status for every distinct video that a keyword's pages found.

    A video is detailed if some response holds its record, unanswered if one
    was only asked for, and unrequested otherwise, whatever search asked.
    """
    hits = item_fields(pages, {"video_id": "id.videoId"}, keep=("keyword",))
    found = hits.where("video_id is not null").select("keyword", "video_id").distinct()
    held = item_fields(responses, {"video_id": "id"}, keep=()).select("video_id", F.lit(True).alias("held"))
    asked = responses.select(F.col("requested_id").alias("video_id"), F.lit(False).alias("held"))
    known = held.union(asked).where("video_id is not null").groupBy("video_id").agg(F.bool_or("held").alias("held"))
    status = F.when(F.col("held"), DETAILED).when(~F.col("held"), UNANSWERED).otherwise(UNREQUESTED)
    return found.join(known, "video_id", "left").select("keyword", "video_id", status.alias("status"))


def videos_to_fetch(found: DataFrame) -> DataFrame:
    """video_id of every found video without details, once."""
    return found.where(F.col("status") != DETAILED).select("video_id").distinct()


def search_coverage(pages: DataFrame, found: DataFrame) -> DataFrame:
    """keyword, n_pages, n_missing_pages, n_hits, n_videos, n_detailed, n_unanswered, n_unrequested.

    ``found`` comes from ``found_videos``.  A null keyword counts as a keyword
    for its pages and hits, but not for what is joined to them.
    """
    sizes = pages.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum(F.coalesce(F.greatest(F.size("items.id"), F.lit(0)), F.lit(0)).cast("bigint")).alias("n_hits")
    )
    missing = missing_pages(pages).groupBy("keyword").agg(F.count(F.lit(1)).alias("n_missing_pages"))
    statuses = [DETAILED, UNANSWERED, UNREQUESTED]
    videos = found.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_videos"), *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in statuses]
    )
    joined = sizes.join(missing, "keyword", "left").join(videos, "keyword", "left").na.fill(0)
    return joined.select("keyword", "n_pages", "n_missing_pages", "n_hits", "n_videos", *[f"n_{s}" for s in statuses])
