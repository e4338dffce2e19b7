"""Tags that go with more views than their channels usually get."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def channel_medians(videos: DataFrame) -> DataFrame:
    """channel, low, high: the two middle values of each channel's views (equal for an odd number of videos).

    ``videos`` has one row per video (channel, views).  An approximate
    percentile on either side of the middle brackets the median, so only the
    values in between are put in order, a few percent of a large channel.
    """
    sizes = videos.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("views", [0.49, 0.51], 1000).alias("bounds")
    )
    placed = videos.join(sizes, "channel").where(F.col("views") <= F.col("bounds")[1])
    # Everything below the bracket is one row, which the order begins with.
    value = F.when(F.col("views") >= F.col("bounds")[0], F.col("views"))
    counts = placed.groupBy("channel", "n", value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("channel").orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0)
    upto = counts.withColumn("upto", F.sum("count").over(order))
    middle = [F.min(F.when(F.col("upto") >= F.floor((F.col("n") + k) / 2), F.col("value"))).alias(name) for k, name in ((1, "low"), (2, "high"))]
    return upto.groupBy("channel").agg(*middle)


def tag_view_lift(pairs: DataFrame, videos: DataFrame) -> DataFrame:
    """tags, n_videos, n_above, n_below, share_above: each tag's videos against their channels' medians.

    ``pairs`` holds distinct (id, tag), ``videos`` one row per video (id,
    channel, views).  Videos without a channel or views count nowhere.
    share_above is null if no video lies above or below its median.
    """
    videos = videos.where("channel is not null and views is not null")
    twice = 2 * F.col("views").cast("decimal(20,0)") - F.col("low") - F.col("high")
    sides = videos.join(channel_medians(videos), "channel").select("id", F.signum(twice).cast("int").alias("side"))
    counts = pairs.join(sides, "id").groupBy(F.col("tag").alias("tags")).agg(
        F.count(F.lit(1)).alias("n_videos"), F.count_if(F.col("side") > 0).alias("n_above"), F.count_if(F.col("side") < 0).alias("n_below")
    )
    return counts.withColumn("share_above", F.try_divide("n_above", F.col("n_above") + F.col("n_below")))
