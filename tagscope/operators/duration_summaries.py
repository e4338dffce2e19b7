"""Typical video length per tag from saved summaries that grow with every landing.

Each landing adds two small tables under one folder: the ids of the videos it
brought first, and a count and a quantile sketch for each of their tags.
Sketches merge, so earlier responses are never read again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.durations import duration_seconds
from tagscope.operators.videos import element_tags, video_tag_pairs
from tagscope.session import materialize
from tagscope.sources.changelog import committed_folders

#: Size of a sketch; the rank of its quantiles is then off by less than half a percent.
SKETCH_SIZE = 800
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def add_landing(records: DataFrame, folder: str) -> None:
    """Add the videos of newly landed ``records`` to the summaries under ``folder``.

    ``records`` are element rows (id, landed_at, response_id, item_pos, tags,
    duration_iso).  A video counts with its first record only, so those known
    from earlier landings are passed over.  The summary is written last; a
    landing that stopped before it can be added again.
    """
    spark = records.sparkSession
    known = [path.replace("/summaries/", "/videos/") for path in committed_folders(spark, f"{folder}/summaries")]
    records = records.where("id is not null")
    if known:
        records = records.join(spark.read.parquet(*known), "id", "left_anti")
    order = F.struct("landed_at", "response_id", "item_pos")
    first = materialize(records.groupBy("id").agg(F.min_by(F.struct("tags", "duration_iso"), order).alias("r")).select("id", "r.*"), "first_records")
    landing = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    first.select("id").write.parquet(f"{folder}/videos/{landing}")
    timed = first.withColumn("seconds", duration_seconds(F.col("duration_iso"))).where("seconds is not null")
    tags = video_tag_pairs(element_tags(timed)).join(timed.select("id", "seconds"), "id")
    sketches = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_videos"), F.kll_sketch_agg_bigint("seconds", SKETCH_SIZE).alias("sketch"))
    sketches.write.parquet(f"{folder}/summaries/{landing}")


def duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """tag, n_videos, p25, p50, p75 from the summaries of all landings."""
    summaries = spark.read.parquet(*committed_folders(spark, f"{folder}/summaries"))
    merged = summaries.groupBy("tag").agg(F.sum("n_videos").alias("n_videos"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("tag", "n_videos", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()])
