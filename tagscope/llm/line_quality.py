"""Quality rules: line frequency across a host's documents, on top of per-document measures.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.tables import unused_name, words_of
from tagscope.session import materialize

#: A line is boilerplate if more than this share of a host's different texts carry it, so the size of a host does not matter.
MAX_SHARE_WITH_LINE = 0.2
#: On a small host, so many texts may share a line in any case.
MIN_TEXTS_WITH_LINE = 10
#: A document is depleted if less than this share of its words is left.
MIN_SHARE_LEFT = 0.3

_WORD = r"[^\x20\x09-\x0D]"
_REPEAT_WINDOW = 8


def _after(values: Column, k: int) -> Column:
    return F.slice(values, k + 1, F.greatest(F.size(values) - k, F.lit(0)))


def _pairs(values: Column, k: int) -> Column:
    """Each value hashed with the one ``k`` places after it."""
    return F.zip_with(values, _after(values, k), lambda a, b: F.xxhash64(a, b))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    word_chars counts the code points in words; n_symbols the characters
    ``#*$%&|<>``; n_dup_lines the lines with a word that equal an earlier
    line; n_repeat_words the words inside eight-word windows found twice or
    more in the text, the first included.  A null text has none of them.

    Window hashes double in length (1, 2, 4, 8 words); their positions are
    sorted only for texts in which some window repeats.
    """
    base = docs.withColumn("_words", F.coalesce(words_of(F.col("text")), F.array().cast("array<string>")))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(_WORD))
    base = base.withColumns({"_n": F.size("_words"), "_lines": lines})
    # A column of its own for each step, as nested steps would be computed anew for every mention.
    base = base.withColumn("_windows", F.transform("_words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        base = base.withColumn("_windows", _pairs(F.col("_windows"), step))
    base = base.withColumn("_windows", F.slice("_windows", 1, F.greatest(F.col("_n") - (_REPEAT_WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    base = base.withColumn(
        "_sorted",
        F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    nothing = F.array(F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i")))
    like_before = F.zip_with("_sorted", F.concat(nothing, F.col("_sorted")), lambda a, b: F.struct(a["h"].alias("h"), a["i"].alias("i"), (a["h"] == b["h"]).alias("same")))
    places = F.zip_with(like_before, _after(F.col("_sorted"), 1), lambda a, b: F.when(F.coalesce(a["same"], F.lit(False)) | F.coalesce(a["h"] == b["h"], F.lit(False)), a["i"]))
    base = base.withColumn("_places", F.array_sort(F.filter(places, lambda i: i.isNotNull())))
    covered = F.aggregate(
        F.zip_with("_places", _after(F.col("_places"), 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(_REPEAT_WINDOW)), F.lit(_REPEAT_WINDOW))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return base.withColumns({
        "n_words": F.col("_n").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_n", "_windows", "_sorted", "_places", "_lines")


def _line_key(source: Column, line: Column) -> Column:
    """A line without case, numbers and outer or doubled white space, hashed with its host.

    Digits after a letter are part of a name and stay.
    """
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"\b[0-9]+", "0"), r"[\x20\x09-\x0D]+", " ")
    return F.xxhash64(F.coalesce(source, F.lit("")), F.trim(plain))


def _host() -> Column:
    return F.xxhash64(F.coalesce("source", F.lit(""))).alias("host")


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, host, text_hash, key, n: a row per line with a word, with its key."""
    lines = docs.where("doc_id is not null and text is not null").select(
        "doc_id", "source", _host(), F.xxhash64("text").alias("text_hash"), F.explode(F.split("text", "\n")).alias("line")
    )
    counted = lines.withColumn("n", F.size(words_of(F.col("line"))))
    return counted.where("n > 0").select(
        "doc_id", "host", "text_hash", _line_key(F.col("source"), F.col("line")).alias("key"), "n"
    )


def boilerplate_lines(docs: DataFrame, max_share: float = MAX_SHARE_WITH_LINE) -> DataFrame:
    """doc_id, keys, n_line_words: each document's lines above the limit, and the words they hold.

    A line's frequency is the share of the host's different texts that carry
    it, so exact copies count once.  Edited copies count each; those that make
    up no more than ``max_share`` of their host keep their common lines.
    """
    lines = _lines(docs)
    texts = docs.where("doc_id is not null and text is not null").select(_host(), F.xxhash64("text").alias("text_hash"))
    hosts = texts.distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_texts"))
    shared = lines.select("host", "key", "text_hash").distinct().groupBy("host", "key").count().where(F.col("count") > MIN_TEXTS_WITH_LINE)
    frequent = shared.join(hosts, "host").where(F.col("count") > max_share * F.col("n_texts")).select("key")
    return lines.join(frequent, "key").groupBy("doc_id").agg(
        F.collect_set("key").alias("keys"), F.sum("n").alias("n_line_words")
    )


def judge(docs: DataFrame, max_share: float = MAX_SHARE_WITH_LINE, min_share_left: float = MIN_SHARE_LEFT) -> DataFrame:
    """The measures of each document of ``docs`` (doc_id, text, source) with base_failed and kept.

    base_failed: fewer than 20 words, or over 30 % of them in repeated
    windows.  A document is kept if it passes that and its host's boilerplate
    lines leave at least ``min_share_left`` of its words.  Null texts fail.  A
    null source is a host of its own; rows without doc_id lose no lines.
    """
    # Written once: a filter pushed into the measures would compute their steps anew for every mention.
    rows = materialize(measured(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).drop("text"), "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost = boilerplate_lines(docs, max_share).select("doc_id", "n_line_words").withColumnRenamed("doc_id", "_id")
    left = F.col("n_words") - F.coalesce("n_line_words", F.lit(0)) >= min_share_left * F.col("n_words")
    return rows.join(lost, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & left).alias("kept"),
    )


def clean(docs: DataFrame) -> DataFrame:
    """The kept documents without their host's boilerplate lines; n_chars follows the text.

    Repeated rows of a doc_id are all judged alike; other columns stay.  Rows
    without a doc_id are left out.
    """
    kept = judge(docs).where("kept").select("doc_id").distinct()
    keys = unused_name(docs, "keys")
    lines = boilerplate_lines(docs).select("doc_id", F.col("keys").alias(keys))
    cleaned = docs.join(kept, "doc_id", "left_semi").join(lines, "doc_id", "left")
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(F.col(keys), _line_key(F.col("source"), line)))
    text = F.when(F.col(keys).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    cleaned = cleaned.withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
