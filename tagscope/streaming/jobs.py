"""Streaming ingestion and per-tag metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagscope.functions.counters import counter_value
from tagscope.functions.durations import duration_seconds
from tagscope.operators.elements import UNKNOWN_TAG, item_fields
from tagscope.operators.trends import week_start
from tagscope.schemas import COUNTER_COLUMNS, COUNTERS, SEARCH_PAGES, VIDEO_RESPONSES
from tagscope.session import materialize
from tagscope.sources.changelog import append_changes, compact, read_before, read_current


def read_landed(
    spark: SparkSession, path: str, schema, files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A stream of landed files in landing (modification time) order, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def _drop_landing_copies(stream: DataFrame, key: str, within: str | None) -> DataFrame:
    """Drop rows landed again under the same key.

    Without ``within`` every key is remembered (exact, state grows with the
    number of keys).  With ``within`` (e.g. "7 days") keys are remembered for
    that long after their landing time, bounding the state; a copy landing
    later than that would count again.
    """
    if within:
        return stream.withWatermark("landed_at", within).dropDuplicatesWithinWatermark([key])
    return stream.dropDuplicates([key])


def _marked_tags(tags) -> F.Column:
    """Tags with a null element, or a null or empty list, replaced by the marker."""
    return F.when(F.size(tags) > 0, F.transform(tags, lambda t: F.coalesce(t, F.lit(UNKNOWN_TAG)))).otherwise(
        F.array(F.lit(UNKNOWN_TAG))
    )


def response_tag_rows(responses: DataFrame) -> DataFrame:
    """response_id, item_pos, video_id, tag_pos, tag, duration, view_count per tag position."""
    rows = item_fields(
        responses,
        {"video_id": "id", "tags": "snippet.tags", "duration_iso": "contentDetails.duration", "views": "statistics.viewCount"},
        keep=("response_id",),
    )
    exploded = rows.select("*", F.posexplode_outer("tags").alias("tag_pos", "tag"))
    return exploded.select(
        "response_id",
        "item_pos",
        "video_id",
        F.when(F.col("tag").isNotNull(), F.col("tag_pos")).alias("tag_pos"),
        F.coalesce("tag", F.lit(UNKNOWN_TAG)).alias("tag"),
        duration_seconds(F.col("duration_iso")).alias("duration"),
        counter_value(F.col("views")).alias("view_count"),
    )


def start_response_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    dedup_within: str | None = None,
) -> StreamingQuery:
    """Append the cleaned tag rows of landed responses to ``sink`` (Parquet), exactly once."""
    stream = _drop_landing_copies(read_landed(spark, source, VIDEO_RESPONSES, files_per_trigger), "response_id", dedup_within)
    return (
        response_tag_rows(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def start_search_hit_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    dedup_within: str | None = None,
) -> StreamingQuery:
    """Append one row per search hit (page_id, keyword, hit_pos, kind, video_id) to ``sink``."""
    stream = _drop_landing_copies(read_landed(spark, source, SEARCH_PAGES, files_per_trigger), "page_id", dedup_within)
    hits = item_fields(
        stream, {"kind": "id.kind", "video_id": "id.videoId"}, keep=("page_id", "keyword"), position="hit_pos"
    )
    return (
        hits.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )


def _changelog_sink(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, folder, batch_id)

    return write


def start_videos_per_tag(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep tags, n_videos current as responses land; each batch appends the tags that changed.

    Distinct (id, tag) pairs are remembered in state, so repeated and late
    rows never count twice; the count per tag is a streaming aggregate in
    update mode.  Read the result with ``read_result(spark, out, ["tags"])``.
    """
    stream = read_landed(spark, source, VIDEO_RESPONSES, files_per_trigger)
    rows = item_fields(stream, {"id": "id", "tags": "snippet.tags"}, keep=())
    pairs = rows.where(F.col("id").isNotNull()).select("id", F.explode(_marked_tags(F.col("tags"))).alias("tag"))
    counts = pairs.dropDuplicates(["id", "tag"]).groupBy(F.col("tag").alias("tags")).agg(
        F.count(F.lit(1)).alias("n_videos")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_changelog_sink(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_weekly_tag_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep week_start, tag, n_videos current as responses land; a null tag counts all of a week's videos.

    Distinct (week, id, tag) rows are remembered in state without a time
    limit, so late rows correct the weeks they belong to.  Rank the result of
    ``read_result(spark, out, ["week_start", "tag"])`` with ``rising_tags``.
    """
    stream = read_landed(spark, source, VIDEO_RESPONSES, files_per_trigger)
    rows = item_fields(stream, {"id": "id", "tags": "snippet.tags"}, keep=("fetched_at",)).where("id is not null")
    own = F.filter(F.coalesce("tags", F.array().cast("array<string>")), lambda t: t.isNotNull())
    tags = F.explode(F.concat(F.array(F.lit(None).cast("string")), own)).alias("tag")
    seen = rows.select(week_start(F.col("fetched_at")).alias("week_start"), "id", tags).dropDuplicates(["week_start", "id", "tag"])
    return (
        seen.groupBy("week_start", "tag").agg(F.count(F.lit(1)).alias("n_videos"))
        .writeStream.outputMode("update")
        .foreachBatch(_changelog_sink(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _videos(records: DataFrame) -> DataFrame:
    """id, record, tag_lists: each video's current record and its different tag lists."""
    lists = F.array_distinct(F.flatten(F.collect_set("tag_lists")))
    return records.groupBy("id").agg(F.min("record").alias("record"), lists.alias("tag_lists"))


def _tag_sums(videos: DataFrame, sign: int) -> DataFrame:
    """tags and the counters of each video with the tag, times ``sign``."""
    tags = F.explode(F.array_distinct(F.flatten("tag_lists"))).alias("tags")
    values = [(F.coalesce(F.col(f"record.{c}_value"), F.lit(0)) * sign).alias(n) for c, n in zip(COUNTER_COLUMNS, COUNTERS)]
    return videos.select(tags, *values)


def _engagement_sink(out: str, seen: str):
    """Adds a batch's videos to the log ``seen`` and the changed sums per tag to the log ``out``.

    A video whose record or tags change first gives back what it added before.
    Both logs are read as they were before the batch, so a replay changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        videos, earlier = _videos(batch), read_before(spark, seen, ["id"], batch_id)
        if earlier is None:
            changes = _tag_sums(spark.read.parquet(append_changes(videos, seen, batch_id)), 1)
        else:
            # The batch is read once: its videos are written before they are joined.
            new = materialize(videos, "landed_videos")
            old = materialize(earlier.join(new.select("id"), "id", "left_semi"), "earlier_videos")
            now = materialize(_videos(new.unionByName(old)), "current_videos")
            append_changes(now, seen, batch_id)
            changes = _tag_sums(now, 1).unionByName(_tag_sums(old, -1))
        sums = changes.groupBy("tags").agg(*[F.sum(n).cast("bigint").alias(n) for n in COUNTERS])
        before = read_before(spark, out, ["tags"], batch_id)
        if before is not None:
            sums = materialize(sums, "changed_tags")
            known = before.join(sums.select("tags"), "tags", "left_semi")
            sums = sums.unionByName(known).groupBy("tags").agg(*[F.sum(n).cast("bigint").alias(n) for n in COUNTERS])
        append_changes(sums, out, batch_id)

    return write


def start_engagement_per_tag(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep per-tag engagement sums current as responses land; each batch appends changed tags.

    Each video's current record and tags are kept in a log beside the
    checkpoint's own files, so a record landing later that wins the
    current-record rule replaces the earlier one.
    """
    stream = read_landed(spark, source, VIDEO_RESPONSES, files_per_trigger)
    fields = {"id": "id", "tags": "snippet.tags", **{c: f"statistics.{n}" for c, n in zip(COUNTER_COLUMNS, COUNTERS)}}
    rows = item_fields(stream, fields, keep=("response_id", "source_file"))
    values = {c: counter_value(F.col(c)) for c in COUNTER_COLUMNS}
    # Structs compare field by field: the smallest one is the current record.
    record = F.struct(
        "source_file",
        *[F.coalesce(v, F.lit(-1)).alias(f"{c}_rank") for c, v in values.items()],
        "response_id",
        "item_pos",
        *[v.alias(f"{c}_value") for c, v in values.items()],
    )
    records = rows.where(F.col("id").isNotNull()).select("id", record.alias("record"), F.array(_marked_tags(F.col("tags"))).alias("tag_lists"))
    return (
        records.writeStream.outputMode("append")
        .foreachBatch(_engagement_sink(out, f"{checkpoint.rstrip('/')}/videos"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_result(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current result of a streaming aggregate written by ``_changelog_sink``."""
    return read_current(spark, out, keys)


def compact_result(spark: SparkSession, out: str, keys: list[str]) -> str:
    """Fold a streaming aggregate's change log into a base batch (safe while the stream runs)."""
    return compact(spark, out, keys)
