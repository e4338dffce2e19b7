"""Search hits, detail lookup and keyword search over the video catalog.

The keyword search matches a request's keyword as a substring of a video's
lower-cased title or tags: an equi-join on the keyword's first characters
finds the texts in which the whole keyword is then looked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.operators.elements import UNKNOWN_TAG, item_fields
from tagscope.operators.videos import current_records, element_tags

DEFAULT_MAX_RESULTS = 100
DEFAULT_PAGE_SIZE = 25
#: Characters of a keyword that texts are joined on.
_START = 3
#: Parts in which a keyword's matches are ranked first.
_PARTS = 256


def extract_video_ids(pages: DataFrame) -> DataFrame:
    """page_id, hit_pos, kind, video_id: one row per element of each page's items."""
    hits = item_fields(pages, {"kind": "id.kind", "video_id": "id.videoId"}, keep=("page_id",), position="hit_pos")
    return hits.select("page_id", "hit_pos", "kind", "video_id")


def attach_video_details(hits: DataFrame, records: DataFrame) -> DataFrame:
    """Every hit with its video's current record: response_id, title, duration_iso, view_count text.

    Hits with a null id or no record keep nulls.  ``records`` are element
    rows with raw counter text under ``view_count_text``.
    """
    details = current_records(records, ["response_id", "title", "duration_iso", "view_count_text"])
    joined = hits.join(details, hits["video_id"] == details["id"], "left")
    return joined.select(
        "page_id", "hit_pos", "video_id", "response_id", "title", "duration_iso",
        F.col("view_count_text").alias("view_count"),
    )


def catalog(records: DataFrame) -> DataFrame:
    """One row per video: id, title, tags, view_count from its current record."""
    return current_records(records, ["title", "tags", "view_count"])


def _normalized_requests(requests: DataFrame) -> DataFrame:
    page = F.least(
        F.coalesce("max_results", F.lit(DEFAULT_MAX_RESULTS)),
        F.coalesce("max_per_request", F.lit(DEFAULT_PAGE_SIZE)),
    )
    cap = F.coalesce("max_results", F.lit(DEFAULT_MAX_RESULTS))
    # A zero or negative cap or page size asks for nothing.
    kept = F.when(page > 0, F.ceil(cap / page) * page).otherwise(F.lit(0))
    return requests.where(F.col("keyword").isNotNull()).select(
        "request_id",
        F.lower("keyword").alias("needle"),
        page.alias("page_size"),
        kept.cast("bigint").alias("keep"),
    )


def _matches(videos: DataFrame, needles: DataFrame) -> DataFrame:
    """id, view_count, needle for every video whose lower-cased title or a tag contains the needle.

    Texts are joined to needles on their first three characters (fewer for
    shorter needles), and the whole needle is looked for only there.  The
    empty needle meets every video once.
    """
    texts = videos.select(
        "id", "view_count",
        F.explode(F.concat(F.array(F.coalesce("title", F.lit(""))), F.coalesce("tags", F.array().cast("array<string>")))).alias("text"),
    ).select("id", "view_count", F.lower("text").alias("text"))
    # At most one start for each request; texts give only starts that some request has.
    wanted = [row[0] for row in needles.where("needle != ''").select(F.substring("needle", 1, _START)).distinct().collect()]
    def parts(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length("text")), lambda i: F.substring("text", i, n))

    every = [parts(n) for n in sorted({len(start) for start in wanted})]
    if not every:
        return videos.select("id", "view_count", F.lit("").alias("needle"))
    starts = F.when(F.length("text") > 0, F.array_distinct(F.filter(F.concat(*every), lambda s: s.isin(wanted))))
    found = (
        texts.select("id", "view_count", "text", F.explode(starts).alias("start"))
        .join(needles.where("needle != ''").withColumn("start", F.substring("needle", 1, _START)), "start")
        .where(F.contains("text", "needle"))
        .select("id", "view_count", "needle")
        .distinct()
    )
    return found.unionByName(videos.select("id", "view_count", F.lit("").alias("needle")))


def search_catalog(videos: DataFrame, requests: DataFrame) -> DataFrame:
    """request_id, rank, page_no, video_id for the kept matches of each search request.

    ``videos`` is the catalog (id, title, tags, view_count); ``requests`` has
    request_id, keyword, max_results, max_per_request.  Matches rank by
    view_count descending (nulls last), then id; each request keeps its cap
    rounded up to whole pages.

    Every distinct keyword is searched once.  Its matches are cut to the
    largest wanted number in many parts before they are ranked together, so no
    keyword's matches all meet in one task.
    """
    reqs = _normalized_requests(requests)
    needles = reqs.groupBy("needle").agg(F.max("keep").alias("most")).where(F.col("most") > 0)
    matches = _matches(videos, needles.select("needle")).join(needles, "needle")
    order = [F.desc_nulls_last("view_count"), F.asc("id")]
    parts = Window.partitionBy("needle", F.pmod(F.xxhash64("id"), F.lit(_PARTS))).orderBy(*order)
    best = matches.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= F.col("most"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("needle").orderBy(*order)))
    kept = ranked.select("needle", "id", "rank").join(reqs, "needle").where(F.col("rank") <= F.col("keep"))
    return kept.select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        (F.floor((F.col("rank") - 1) / F.col("page_size")) + 1).cast("int").alias("page_no"),
        F.col("id").alias("video_id"),
    )


def search_tag_report(videos: DataFrame, requests: DataFrame, marker: str = UNKNOWN_TAG) -> DataFrame:
    """request_id, tags, n_videos: distinct kept videos per tag for every request."""
    kept = search_catalog(videos, requests)
    tags = element_tags(videos, marker)
    pairs = kept.select("request_id", F.col("video_id").alias("id")).join(tags, "id").distinct()
    return pairs.groupBy("request_id", F.col("tag").alias("tags")).agg(F.count(F.lit(1)).alias("n_videos"))


def raw_hits(pages: DataFrame, responses: DataFrame, keyword: str) -> DataFrame:
    """page_id, hit_pos, video_id, response_id for the hits of pages with ``keyword``.

    response_id is the smallest landed response for that page and video.
    """
    hits = extract_video_ids(pages.where(F.col("keyword") == keyword)).select("page_id", "hit_pos", "video_id")
    answers = (
        responses.where(F.col("page_id").isNotNull())
        .groupBy("page_id", F.col("requested_id").alias("video_id"))
        .agg(F.min("response_id").alias("response_id"))
    )
    return hits.join(answers, ["page_id", "video_id"], "left").select("page_id", "hit_pos", "video_id", "response_id")
