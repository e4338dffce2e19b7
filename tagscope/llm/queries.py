"""Each corpus operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.llm import bpe, language, line_quality, lines, mixing, near_duplicates, phrases, repeats, sharding, token_store, toxicity
from tagscope.llm.tables import read_table
from tagscope.session import new_run_folder


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_shingles, component_id, kept: documents linked at a similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as often as its source's target share asks for, in shuffled order, with its copy number."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score; the model learns only from documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs, model)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: byte-pair encoding of every text and its way back."""
    encoded = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), bpe.vocabulary_path())
    return encoded.drop("ids")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of every document, and whether it is kept."""
    return line_quality.judge(read_table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32, read back from a newly written token store."""
    folder = new_run_folder(spark, "token-store")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), bpe.vocabulary_path(), folder)
    return token_store.read_documents(spark, folder)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256: every text without passages of an earlier document."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard: 16 shards of nearly equal bytes."""
    shards = sharding.shard_by_size(read_table(spark, tables_dir, "documents"), shards=16)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, toxic and a chance for each category of ``labels``, for every document."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    model = toxicity.fit(docs, labels, ["low_quality", "toxic"])
    return toxicity.score(docs, model).select("doc_id", (F.col("toxic") >= 0.7).alias("toxic"), "low_quality", F.col("toxic").alias("toxicity"))


def texts_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_lines, n_dropped, kept_sha256: every text without the lines of an earlier document."""
    docs = read_table(spark, tables_dir, "documents")
    kept = lines.kept_texts(docs, lines.line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the 2,000 phrases of each language that stick together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
