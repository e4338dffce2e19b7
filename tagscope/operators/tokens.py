"""Tag words: split, normalise, filter, stem, and reduce to distinct stems per video.

The steps keep the order the categorisation needs: words are split on single
spaces, reduced to lower-case ASCII letters, stop words and empty words
removed, the domain term dropped (before stemming, so ``pythons`` stays) and
the survivors stemmed.  Stemming runs once per distinct token and is joined
back, so the expensive expression never runs per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.functions.porter import with_porter_stem
from tagscope.functions.stop_words import ENGLISH_STOP_WORDS
from tagscope.functions.text import ascii_letters_lower, split_on_spaces
from tagscope.operators.elements import UNKNOWN_TAG

DOMAIN_TERMS = ("python",)


def tag_rows(records: DataFrame, marker: str = UNKNOWN_TAG, distinct: bool = True) -> DataFrame:
    """Distinct (id, tag_pos, tag) over elements with an id.

    tag_pos is the 0-based position in the tag list; a null tag, or a null or
    empty list, gives the marker with a null position.  Without ``distinct``
    a row comes as often as elements hold it, and nothing is shuffled.
    """
    exploded = records.where(F.col("id").isNotNull()).select(
        "id", F.posexplode_outer("tags").alias("tag_pos", "tag")
    )
    rows = exploded.select(
        "id",
        F.when(F.col("tag").isNotNull(), F.col("tag_pos")).alias("tag_pos"),
        F.coalesce("tag", F.lit(marker)).alias("tag"),
    )
    return rows.distinct() if distinct else rows


def tokenize_tags(tags: DataFrame) -> DataFrame:
    """id, tag_pos, tag, token_pos, word: one row per space-separated word, empty words kept."""
    return tags.select("id", "tag_pos", "tag", F.posexplode(split_on_spaces(F.col("tag"))).alias("token_pos", "word"))


def normalize_tokens(words: DataFrame) -> DataFrame:
    """Adds token: the word reduced to lower-case ASCII letters (may be empty)."""
    return words.select("id", "tag_pos", "token_pos", "word", ascii_letters_lower(F.col("word")).alias("token"))


def english_stop_words(spark: SparkSession) -> DataFrame:
    """The library's own stop words, as a table with the column ``word``."""
    return spark.createDataFrame([(word,) for word in ENGLISH_STOP_WORDS], "word string")


def stop_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased, as column ``token``."""
    return stop_words.select(F.lower(F.trim("word")).alias("token")).where(F.col("token").isNotNull()).distinct()


def drop_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drops empty tokens and stop words; id, tag_pos, token_pos, token.

    The stop list is a small control table; the anti join is left to the
    planner, which broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    kept = tokens.where(F.col("token") != "").select("id", "tag_pos", "token_pos", "token")
    return kept.join(stop_set(stop_words), "token", "left_anti").select("id", "tag_pos", "token_pos", "token")


def drop_domain_terms(tokens: DataFrame, terms: Sequence[str] = DOMAIN_TERMS) -> DataFrame:
    """Drops tokens equal to a domain term (exact match)."""
    return tokens.where(~F.col("token").isin(list(terms))) if terms else tokens


def filtered_tokens(
    records: DataFrame, stop_words: DataFrame, terms: Sequence[str] = DOMAIN_TERMS, distinct: bool = True
) -> DataFrame:
    """Split, normalise and filter every tag of every video: id, tag_pos, token_pos, token."""
    words = normalize_tokens(tokenize_tags(tag_rows(records, distinct=distinct)))
    return drop_domain_terms(drop_stop_words(words, stop_words), terms)


def stem_tokens(tokens: DataFrame) -> DataFrame:
    """token, stem for every distinct token."""
    return with_porter_stem(tokens.select("token").distinct(), "token", "stem")


def distinct_video_stems(tokens: DataFrame, stems: DataFrame | None = None) -> DataFrame:
    """id, stem, token: one row per (video, stem) with the stem's first spelling.

    The first spelling is the token with the smallest (tag_pos, token_pos,
    token), a null tag_pos first.  Tokens are first reduced to one row per
    (id, token), so the join to the stem table carries no repeats, and
    repeated token rows change nothing.
    """
    stems = stems if stems is not None else stem_tokens(tokens)
    # Both positions as one number: its minimum is kept by hashing, that of a struct only by sorting all tokens.
    order = F.coalesce(F.col("tag_pos").cast("bigint") + 1, F.lit(0)) * F.lit(1 << 32) + F.col("token_pos")
    per_token = tokens.groupBy("id", "token").agg(F.min(order).alias("__first"))
    joined = per_token.join(stems, "token")
    return joined.groupBy("id", "stem").agg(
        F.min_by("token", F.struct("__first", "token")).alias("token")
    )


def video_stems(records: DataFrame, stop_words: DataFrame, terms: Sequence[str] = DOMAIN_TERMS) -> DataFrame:
    """id, stem, token for every video, from element records (id, tags)."""
    return distinct_video_stems(filtered_tokens(records, stop_words, terms, distinct=False))
