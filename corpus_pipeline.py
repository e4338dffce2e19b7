"""From raw documents to token ids: the stages a training corpus goes through, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagscope.llm import bpe, line_quality, mixing, near_duplicates, repeats
from tagscope.llm.tables import read_table
from tagscope.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' boilerplate lines."""
    return line_quality.clean(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def passage_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those left without a word go."""
    return repeats.without_repeats(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their sources' target shares, in shuffled order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.encode_and_decode(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_deduplication),
    ("repeated passage removal", passage_deduplication),
    ("source mixing", source_mixing),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, each on the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
