"""Name each cluster after a popular token and attach categories to videos.

A token's score in a cluster is the sum, over the videos having the token, of
the video's rows in that cluster (the token itself need not be in the
cluster).  The join that computes it is made on pre-aggregated counts: per
video at most k cluster rows meet its tokens, never all pairs of rows.

Labels are then given in cluster-code order: each cluster takes its best
candidate that no earlier cluster took, or none.  That choice is sequential
but reads only k x candidates rows, so it runs as one ``aggregate`` over a
bounded array inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagscope.operators.cleaning import explode_clean

CANDIDATES = 4


def rank_label_candidates(video_stems: DataFrame, clusters: DataFrame, n: int = CANDIDATES) -> DataFrame:
    """category_code, rank (from 1), token, score: the top ``n`` tokens per cluster.

    ``video_stems`` is (id, stem, token); ``clusters`` is (id, stem,
    category_code).  Ties go to the smaller token.
    """
    code_rows = clusters.groupBy("id", "category_code").agg(F.count(F.lit(1)).alias("__in_code"))
    token_rows = video_stems.groupBy("id", "token").agg(F.count(F.lit(1)).alias("__with_token"))
    scores = (
        token_rows.join(code_rows, "id")
        .groupBy("category_code", "token")
        .agg(F.sum(F.col("__in_code") * F.col("__with_token")).alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("category_code").orderBy(F.desc("score"), F.asc("token"))
    )
    return scores.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "category_code", F.col("rank").cast("int").alias("rank"), "token", "score"
    )


def label_clusters(candidates: DataFrame) -> DataFrame:
    """category_code, category: each cluster's best candidate not taken by a smaller code, or null."""
    per_code = candidates.groupBy("category_code").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "token"))), lambda c: c["token"]).alias("tokens")
    )
    # One row holding the k clusters' candidate lists, in code order (k x n entries).
    lists = per_code.agg(
        F.sort_array(F.collect_list(F.struct("category_code", "tokens"))).alias("clusters")
    )
    start = F.struct(
        F.array().cast("array<string>").alias("taken"),
        F.array().cast("array<struct<category_code:int,category:string>>").alias("labels"),
    )

    def choose(acc, cluster):
        label = F.try_element_at(F.array_except(cluster["tokens"], acc["taken"]), F.lit(1))
        return F.struct(
            F.when(label.isNull(), acc["taken"]).otherwise(F.concat(acc["taken"], F.array(label))).alias("taken"),
            F.concat(
                acc["labels"],
                F.array(F.struct(cluster["category_code"].cast("int").alias("category_code"), label.alias("category"))),
            ).alias("labels"),
        )

    chosen = lists.select(F.explode(F.aggregate("clusters", start, choose)["labels"]).alias("l"))
    return chosen.select("l.category_code", "l.category")


def video_categories(clusters: DataFrame, labels: DataFrame) -> DataFrame:
    """id, category_code, category: the distinct codes of each video with their labels.

    ``labels`` has one row per cluster (at most k), so it is broadcast.
    """
    codes = clusters.select("id", "category_code").distinct()
    return codes.join(F.broadcast(labels), "category_code", "left").select("id", "category_code", "category")


def categorize_videos(clean_rows: DataFrame, categories: DataFrame) -> DataFrame:
    """Cleaned rows left-joined to each video's (category_code, category) pairs."""
    return clean_rows.join(categories, "id", "left")


def categorize_elements(elements: DataFrame, categories: DataFrame, lineage: bool = True) -> DataFrame:
    """Cleaned rows of ``clean_elements`` rows with each video's (category_code, category) pairs.

    The rows equal those of ``categorize_videos`` over the cleaned rows.
    Categories are joined to element rows before their tags and topics are
    exploded, so the shuffle on id moves one row per element and category
    instead of one per (element, tag, topic, category).
    """
    joined = elements.join(categories, "id", "left")
    return explode_clean(joined, lineage=lineage, extra=("category_code", "category"))


def named_categories(categories: DataFrame) -> DataFrame:
    """id, category for labelled clusters only (null labels dropped)."""
    return categories.where(F.col("category").isNotNull()).select("id", "category").distinct()


def category_sizes(categories: DataFrame) -> DataFrame:
    """category, n_videos: distinct videos in each labelled category."""
    return named_categories(categories).groupBy("category").agg(F.count(F.lit(1)).alias("n_videos"))
