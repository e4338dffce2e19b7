"""Which tags rise from week to week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.operators.related import TOP

#: 5 January 1970 was a Monday.
_FIRST_MONDAY = 4


def week_start(time: Column) -> Column:
    """The Monday (in UTC) of a timestamp's week."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000))
    weeks = F.floor((days - _FIRST_MONDAY) / 7)
    return F.date_from_unix_date((weeks * 7 + _FIRST_MONDAY).cast("int"))


def rising_tags(counts: DataFrame, top: int = TOP) -> DataFrame:
    """week_start, rank, tag, n_videos, share, rise: the tags whose share of a week's videos grew most.

    ``counts`` holds (week_start, tag, n_videos); its rows with a null tag
    count all of a week's videos.  Only weeks that follow a week with videos
    are ranked.
    """
    weeks = counts.where("tag is null").select("week_start", F.col("n_videos").alias("all_videos"))
    later = F.date_add("week_start", 7).alias("week_start")
    before = weeks.select(later, F.col("all_videos").alias("all_before"))
    tags = counts.where("tag is not null")
    rows = tags.join(weeks.join(before, "week_start"), "week_start").join(
        tags.select(later, "tag", F.col("n_videos").alias("n_before")), ["week_start", "tag"], "left"
    ).na.fill(0, ["n_before"])
    wide = "decimal(38,0)"
    # Within a week all rises have one denominator, so whole numbers order them exactly.
    gain = F.col("n_videos").cast(wide) * F.col("all_before") - F.col("n_before").cast(wide) * F.col("all_videos")
    order = Window.partitionBy("week_start").orderBy(F.desc("gain"), "tag")
    ranked = rows.withColumn("gain", gain).where("gain > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    share = F.col("n_videos") / F.col("all_videos")
    return ranked.select("week_start", "rank", "tag", "n_videos", share.alias("share"), (share - F.col("n_before") / F.col("all_before")).alias("rise"))
