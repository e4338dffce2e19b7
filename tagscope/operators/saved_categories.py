"""Categories that are fitted once, saved as a table, and applied to videos that land later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.operators.clustering import DEFAULT_K, ranked_stems


def save_categories(video_stems: DataFrame, folder: str, k: int = DEFAULT_K) -> None:
    """Fit ``k`` categories on (id, stem) rows and write them to the new folder ``folder``.

    The k - 1 stems with the most videos get codes from 0; the row with a null
    stem holds the code of all others.
    """
    top = ranked_stems(video_stems, k - 1).select("stem", F.col("rank").cast("int").alias("category_code"))
    rest = video_stems.sparkSession.createDataFrame([(None, k - 1)], "stem string, category_code int")
    top.union(rest).coalesce(1).write.parquet(folder)


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    """stem, category_code as ``save_categories`` wrote them: k rows."""
    return spark.read.parquet(folder)


def categorize_stems(video_stems: DataFrame, categories: DataFrame) -> DataFrame:
    """id, category_code, n_stems: each video's stems by saved category, without fitting anything.

    Stems that the categories do not name, unseen ones too, take the code of
    the rest.
    """
    # k rows, as saved.
    named = F.broadcast(categories.where("stem is not null"))
    rest = categories.where("stem is null").first()["category_code"]
    coded = video_stems.select("id", "stem").distinct().join(named, "stem", "left")
    return coded.groupBy("id", F.coalesce("category_code", F.lit(rest)).alias("category_code")).agg(F.count(F.lit(1)).alias("n_stems"))
