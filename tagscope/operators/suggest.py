"""Tags for untagged videos, from what their titles and descriptions mention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.operators.related import TOP
from tagscope.session import materialize

_BETWEEN = r"[,;:!?()\[\] \t\r\n]+"


def text_words(text: Column) -> Column:
    """The lower-cased words of a text."""
    return F.array_remove(F.split(F.lower(text), _BETWEEN), "")


def mentions(texts: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct (id, tag) for every tag whose words stand in a row in one of a video's texts.

    ``texts`` holds (id, text), ``tags`` distinct tags, each as its words
    joined by single spaces.  Runs of words are only formed in the lengths
    that tags have, and each different run of a text is looked up once.
    """
    lengths = [row[0] for row in tags.select(F.size(F.split("tag", " "))).distinct().collect()]
    if not lengths:
        return texts.select("id", F.col("text").alias("tag")).limit(0)
    words = texts.select("id", text_words(F.col("text")).alias("words"))

    def runs(n: int) -> Column:
        every = F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.concat_ws(" ", F.slice("words", i, n)))
        return F.when(F.size("words") >= n, F.array_distinct(every)).otherwise(F.array().cast("array<string>"))

    found = words.select("id", F.explode(F.concat(*[runs(n) for n in sorted(lengths)])).alias("tag"))
    return found.join(tags, "tag").select("id", "tag").distinct()


def suggest_tags(records: DataFrame, top: int = TOP) -> DataFrame:
    """id, rank, tag, n_mentioned, n_carried, share: up to ``top`` tags for each video without tags.

    ``records`` are element rows (id, tags, title, description).  share is the
    part of the tagged videos mentioning a tag that also carry it; tags that
    none of them carries are not suggested.
    """
    records = records.where("id is not null")
    carried = records.select("id", F.explode("tags").alias("tag")).select("id", F.array_join(text_words(F.col("tag")), " ").alias("tag"))
    carried = materialize(carried.where("tag != ''").distinct(), "carried_tags")
    texts = records.select("id", F.explode(F.array("title", "description")).alias("text")).where("text is not null").distinct()
    tagged = carried.select("id").distinct().withColumn("tagged", F.lit(True))
    # Written first, tags that are few go to the texts, whose runs of words are many and stay where they are.
    tags = materialize(carried.select("tag").distinct(), "tags")
    found = mentions(texts, tags).join(tagged, "id", "left")
    found = materialize(found.join(carried.withColumn("carries", F.lit(True)), ["id", "tag"], "left"), "mentioned_tags")
    shares = found.where("tagged").groupBy("tag").agg(F.count(F.lit(1)).alias("n_mentioned"), F.count("carries").alias("n_carried"))
    shares = shares.where("n_carried > 0").withColumn("share", F.col("n_carried") / F.col("n_mentioned"))
    order = Window.partitionBy("id").orderBy(F.desc("share"), F.desc("n_carried"), "tag")
    wanted = found.where("tagged is null").select("id", "tag").join(shares, "tag")
    return wanted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "id", "rank", "tag", "n_mentioned", "n_carried", "share"
    )
