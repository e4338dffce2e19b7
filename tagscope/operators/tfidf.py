"""TF-IDF of word 1- and 2-grams, as rows of (document keys, term, weight).

Terms are maximal runs of two or more word characters (letters, digits,
underscore) of the lower-cased text, plus each pair of consecutive runs
joined by one space.  weight = tf * (ln((1 + N) / (1 + df)) + 1), then each
document is scaled to unit Euclidean length; N counts every document, those
without terms included.

Rows stay sparse throughout: term frequencies are one aggregate, document
frequencies another, N is a scalar subquery, and the norm is a window over
one text's terms.  Documents meet the weights of their text at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD_RUN = r"[\p{L}\p{N}_]+"


def ngram_terms(text: str):
    """Column: the array of 1-gram and 2-gram terms of a text column."""
    runs = F.filter(F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD_RUN), 0), lambda t: F.length(t) >= 2)
    pairs = F.zip_with(
        F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))),
        F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    return F.concat(runs, F.filter(pairs, lambda p: p.isNotNull()))


def tfidf(docs: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """keys..., term, weight for every term of every document (one row per document key)."""
    keys = list(keys)
    n_docs = docs.select(F.count(F.lit(1)).cast("double")).scalar()
    # Equal texts have equal weights, so each different text is weighed once.
    texts = docs.groupBy(F.col(text).alias("__text")).agg(F.count(F.lit(1)).alias("__docs"))
    tf = (
        texts.select("__text", "__docs", F.explode(ngram_terms("__text")).alias("term"))
        .groupBy("__text", "__docs", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    df = tf.groupBy("term").agg(F.sum("__docs").alias("df"))
    raw = tf.join(df, "term").select(
        "__text", "term", (F.col("tf") * (F.log((n_docs + 1.0) / (F.col("df") + 1.0)) + 1.0)).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("__text")))
    weights = raw.select("__text", "term", (F.col("raw") / norm).alias("weight"))
    return docs.join(weights, F.col(text) == F.col("__text")).select(*keys, "term", "weight")
