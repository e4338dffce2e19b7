"""Tag-word jobs: the text steps of the categorisation, each as its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.operators import tokens
from tagscope.operators.elements import item_fields
from tagscope.operators.tfidf import tfidf
from tagscope.operators.videos import element_tags
from tagscope.session import checkpoint_root, materialize
from tagscope.sources import tables


def tag_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element rows with only id and tags read from the landed responses."""
    return item_fields(tables.video_responses(spark, tables_dir), {"id": "id", "tags": "snippet.tags"}, keep=())


def _words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens.normalize_tokens(tokens.tokenize_tags(tokens.tag_rows(tag_records(spark, tables_dir))))


def tokenize_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag split into its space-separated words."""
    return tokens.tokenize_tags(tokens.tag_rows(tag_records(spark, tables_dir)))


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag word reduced to lower-case ASCII letters."""
    return _words(spark, tables_dir)


def drop_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag tokens without stop words and empty tokens."""
    return tokens.drop_stop_words(_words(spark, tables_dir), tables.stop_words(spark, tables_dir))


def drop_domain_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag tokens without stop words, empty tokens and the search keyword."""
    return tokens.filtered_tokens(tag_records(spark, tables_dir), tables.stop_words(spark, tables_dir))


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Porter stem of every distinct surviving token."""
    return tokens.stem_tokens(drop_domain_terms(spark, tables_dir))


def distinct_video_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per video and stem with the stem's first spelling."""
    return tokens.distinct_video_stems(drop_domain_terms(spark, tables_dir))


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF over the (video, stem) documents the categorisation clusters."""
    checkpoint_root(spark)
    # The documents are read three times (N, tf, df): materialise them once.
    stems = materialize(distinct_video_stems(spark, tables_dir).select("id", "stem"), "video_stems")
    return tfidf(stems.withColumn("text", stems["stem"]), ["id", "stem"], "text")


def tfidf_tag_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF with whole tags as documents, so bigrams and document frequency matter."""
    docs = element_tags(tag_records(spark, tables_dir), marker=None).where("id is not null and tag is not null")
    # As above, the documents are read three times.
    docs = materialize(docs.select("id", "tag").distinct(), "tag_documents")
    return tfidf(docs.withColumn("text", docs["tag"]), ["id", "tag"], "text")
