"""How videos and tags gain views between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MICROS_A_DAY = 86_400_000_000


def view_readings(records: DataFrame) -> DataFrame:
    """id, first_at, first_views, last_at, last_views for videos read at two times or more.

    ``records`` are element rows (id, fetched_at, view_count as text).  Of
    several readings at one time the largest counts.  Both ends are plain
    minima and maxima, so they combine within each task and with those of
    other landings.
    """
    readings = records.where(F.col("id").isNotNull() & F.col("view_count").rlike(r"^[0-9]{1,18}\z")).select(
        "id", "fetched_at", F.col("view_count").cast("bigint").alias("views")
    )
    ends = readings.groupBy("id").agg(
        F.min(F.struct("fetched_at", (-F.col("views")).alias("views"))).alias("first"),
        F.max(F.struct("fetched_at", "views")).alias("last"),
    )
    return ends.where("first.fetched_at < last.fetched_at").select(
        "id", F.col("first.fetched_at").alias("first_at"), (-F.col("first.views")).alias("first_views"),
        F.col("last.fetched_at").alias("last_at"), F.col("last.views").alias("last_views"),
    )


def view_growth_per_tag(pairs: DataFrame, readings: DataFrame) -> DataFrame:
    """tags, n_videos, views_gained, views_per_day over the videos of ``readings`` that carry each tag.

    ``pairs`` holds distinct (id, tag).  views_per_day divides the views by
    the sum of the videos' own days between first and last reading.
    """
    gains = readings.select(
        "id", (F.col("last_views") - F.col("first_views")).alias("gain"),
        (F.unix_micros("last_at") - F.unix_micros("first_at")).alias("micros"),
    )
    sums = pairs.join(gains, "id").groupBy(F.col("tag").alias("tags")).agg(
        F.count(F.lit(1)).alias("n_videos"), F.sum("gain").alias("views_gained"), F.sum(F.col("micros").cast("decimal(20,0)")).alias("micros")
    )
    return sums.select("tags", "n_videos", "views_gained", (F.col("views_gained") / (F.col("micros").cast("double") / _MICROS_A_DAY)).alias("views_per_day"))
