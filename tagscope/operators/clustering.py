"""Cluster the (video, stem) rows into k groups.

Each (video, stem) row is a point: the unit vector of its stem when the stem
has two or more letters (a one-word TF-IDF document, normalised), else zero.
On such points k-means has a simple fixed point, the *frequency rule*: the
k-1 stems held by the most videos each form a cluster and everything else
forms the last one.  A point of another stem is at squared distance 2 from a
one-stem centre and at less than 2 from the mixed centre, so no point moves.

``frequency_clusters`` computes that rule with one aggregate, a top-(k-1)
and a broadcast of k-1 rows.  ``mllib_clusters`` fits MLlib's k-means on the
vectors themselves, for when documents are not single words.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagscope.session import materialize

DEFAULT_K = 4
#: Points that one task of MLlib's k-means reads at a time, about.
ROWS_PER_TASK = 500_000


def stem_video_counts(video_stems: DataFrame) -> DataFrame:
    """stem, n_videos (rows are distinct (id, stem), so a row count is a video count)."""
    return video_stems.groupBy("stem").agg(F.count(F.lit(1)).alias("n_videos"))


def ranked_stems(video_stems: DataFrame, n: int) -> DataFrame:
    """The ``n`` stems of 2+ letters with most videos (ties by stem): stem, n_videos, rank from 0.

    At most ``n`` rows, so the result may be broadcast.
    """
    top = (
        stem_video_counts(video_stems)
        .where(F.length("stem") >= 2)
        .orderBy(F.desc("n_videos"), F.asc("stem"))
        .limit(n)
    )
    # A window over the whole frame, which limit() has cut to at most n rows.
    order = Window.orderBy(F.desc("n_videos"), F.asc("stem"))
    return top.withColumn("rank", F.row_number().over(order) - 1)


def frequency_clusters(video_stems: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """id, stem, category_code: top k-1 stems get codes 0..k-2 in rank order, the rest k-1."""
    top = ranked_stems(video_stems, k - 1).select("stem", F.col("rank").cast("int").alias("__code"))
    joined = video_stems.join(F.broadcast(top), "stem", "left")
    return joined.select(
        "id", "stem", F.coalesce("__code", F.lit(k - 1)).cast("int").alias("category_code")
    )


def elbow_costs(video_stems: DataFrame, k_min: int = 2, k_max: int = 10) -> DataFrame:
    """k, cost of the frequency rule for each k in [k_min, k_max].

    The cost of a cluster is its nonzero points minus the sum of squared
    per-stem counts over its row count; one-stem clusters cost 0, so only
    the last, mixed cluster counts.  Totals come from one aggregate and the
    top (k_max - 1) stems from one top-k; the rest is arithmetic on k_max rows.
    """
    spark = video_stems.sparkSession
    counts = stem_video_counts(video_stems)
    long_ = F.length("stem") >= 2
    totals = counts.agg(
        F.sum("n_videos").alias("rows"),
        F.sum(F.when(long_, F.col("n_videos"))).alias("nonzero"),
        F.sum(F.when(long_, F.pow(F.col("n_videos").cast("double"), F.lit(2.0)))).alias("squares"),
    )
    top = ranked_stems(video_stems, k_max - 1).select(
        (F.col("rank") + 1).alias("rank"), F.col("n_videos").cast("double").alias("n")
    )
    # k_max - 1 ranks, one row each: a window over them is bounded by k_max.
    ranks = spark.range(1, k_max).select(F.col("id").alias("rank"))
    cum = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = (
        ranks.join(F.broadcast(top), "rank", "left")
        .select("rank", F.coalesce("n", F.lit(0.0)).alias("n"))
        .select(
            (F.col("rank") + 1).cast("int").alias("k"),
            F.sum("n").over(cum).alias("taken"),
            F.sum(F.pow(F.col("n").cast("double"), F.lit(2.0))).over(cum).alias("taken_sq"),
        )
    )
    rest_rows = totals.select("rows").scalar() - F.col("taken")
    rest_nonzero = F.coalesce(totals.select("nonzero").scalar(), F.lit(0)) - F.col("taken")
    rest_squares = F.coalesce(totals.select("squares").scalar(), F.lit(0)) - F.col("taken_sq")
    cost = F.when(rest_rows > 0, rest_nonzero - rest_squares / rest_rows).otherwise(F.lit(0.0))
    return prefix.where(F.col("k").between(k_min, k_max)).select("k", cost.cast("double").alias("cost"))


VECTORIZERS = ("count", "hash")


def stem_points(
    video_stems: DataFrame, vectorizer: str = "count", vocab_size: int = 1 << 30, hash_features: int = 1 << 20
) -> tuple[DataFrame, object]:
    """(id, stem, features) with unit vectors for stems of 2+ letters, zero vectors otherwise.

    ``count`` indexes every distinct stem exactly; its fitted vocabulary is
    held by the driver, as MLlib's CountVectorizer does.  ``hash`` keeps no
    vocabulary at all (HashingTF into ``hash_features`` dimensions), at the
    price of collisions that make two stems one point; k-means centres are
    dense, so each costs ``hash_features`` doubles.
    """
    if vectorizer not in VECTORIZERS:
        raise ValueError(f"vectorizer must be one of {VECTORIZERS}")
    docs = video_stems.select(
        "id", "stem", F.when(F.length("stem") >= 2, F.array("stem")).otherwise(F.array().cast("array<string>")).alias("terms")
    )
    if vectorizer == "count":
        model = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=vocab_size, minDF=1.0).fit(docs)
        counted = model.transform(docs)
    else:
        model = HashingTF(inputCol="terms", outputCol="counts", numFeatures=hash_features)
        counted = model.transform(docs)
    unit = Normalizer(inputCol="counts", outputCol="features", p=2.0).transform(counted)
    return unit.select("id", "stem", "features"), model


def _in_small_parts(video_stems: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """The same rows in parts of about ``rows`` each, if they fill more than one.

    Vectors take many times the room of the stems they are made from, so a
    part of a file that is small as stems can be too large a part of vectors.
    """
    parts = -(-video_stems.count() // rows)
    return video_stems.repartition(parts, "id", "stem") if parts > 1 else video_stems


def mllib_clusters(
    video_stems: DataFrame,
    k: int = DEFAULT_K,
    seeds: tuple[int, ...] = (1, 2, 3, 4, 5),
    max_iter: int = 1000,
    vectorizer: str = "count",
) -> DataFrame:
    """id, stem, category_code from MLlib k-means, keeping the lowest-cost of several seeds.

    One point per (id, stem) row, never shrunk to weighted distinct stems,
    which converges to worse optima.  The ``row`` solver tolerates fewer
    distinct points than k.
    """
    points, _ = stem_points(_in_small_parts(video_stems), vectorizer)
    points = points.persist()
    best, best_cost = None, None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", solver="row").fit(points)
        cost = model.summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = model, cost
    clusters = best.transform(points).select("id", "stem", F.col("prediction").cast("int").alias("category_code"))
    clusters = materialize(clusters, "mllib_clusters")
    points.unpersist()
    return clusters


def mllib_elbow_costs(
    video_stems: DataFrame, k_min: int = 2, k_max: int = 10, seed: int = 1, max_iter: int = 1000
) -> DataFrame:
    """k, cost: MLlib k-means training cost (squared distances) for each k in [k_min, k_max].

    One fit per k over the same cached points; the k costs are returned as a
    small table of k_max - k_min + 1 rows.
    """
    points, _ = stem_points(_in_small_parts(video_stems))
    points = points.persist()
    costs = []
    for k in range(k_min, k_max + 1):
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", solver="row").fit(points)
        costs.append((k, float(model.summary.trainingCost)))
    points.unpersist()
    return video_stems.sparkSession.createDataFrame(costs, "k int, cost double")


def clustering_cost(clusters: DataFrame) -> DataFrame:
    """total squared distance of the points to their cluster means (one row: cost)."""
    per_stem = clusters.groupBy("category_code", "stem").agg(F.count(F.lit(1)).alias("n"))
    long_ = F.length("stem") >= 2
    per_cluster = per_stem.groupBy("category_code").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(long_, F.col("n"))).alias("nonzero"),
        F.sum(F.when(long_, F.pow(F.col("n").cast("double"), F.lit(2.0)))).alias("squares"),
    )
    cost = F.coalesce("nonzero", F.lit(0)) - F.coalesce("squares", F.lit(0)) / F.col("rows")
    return per_cluster.agg(F.sum(cost).cast("double").alias("cost"))


def videos_per_cluster(clusters: DataFrame) -> DataFrame:
    """category_code, n_videos: distinct videos with a row of each code."""
    return clusters.select("category_code", "id").distinct().groupBy("category_code").agg(
        F.count(F.lit(1)).alias("n_videos")
    )


def primary_cluster_per_video(clusters: DataFrame) -> DataFrame:
    """id, category_code, n_stems: the code holding most of the video's stems, ties to the smaller code."""
    per_code = clusters.groupBy("id", "category_code").agg(F.count(F.lit(1)).alias("n_stems"))
    best = per_code.groupBy("id").agg(
        F.min(F.struct((-F.col("n_stems")).alias("neg"), F.col("category_code").alias("code"))).alias("__b")
    )
    return best.select(
        "id", F.col("__b.code").alias("category_code"), (-F.col("__b.neg")).alias("n_stems")
    )
