"""Phrases whose words stand together more often than their parts would by chance.

Counting goes level by level: a phrase can only be frequent if the two phrases
that it consists of but for its last and its first word are.  The frequent
counts are then read as two ordered streams.  In prefix order every phrase
follows its own beginnings, in suffix order its own endings, so one pass over
each gives the counts of all left and right parts and of all extensions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.llm.hashing import blocks, text_bytes
from tagscope.session import materialize

UNKNOWN_LANGUAGE = "und"
MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
#: A phrase goes if a longer one around it has at least this percentage of its count.
CONTAINED_PERCENT = 100
#: Bits of the filter that tells which phrases can be frequent: 16 MB, whatever the input.
FILTER_BITS = 1 << 27
#: Parts that the phrases with the same first, or last, word are spread over.
_PARTS = 64
_BITMAP = 1 << 15

_BREAK, _SPACE, _LETTER = 2, 1, 0
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[ord(c) for c in ".,;:!?\n\x0b\f\r"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

#: What ``collocations`` returns with its default settings, as DuckDB SQL over the table ``documents``.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
word_lists AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words)) AS n FROM word_lists GROUP BY lang),
places AS (SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS i FROM word_lists, range(1, 6) sizes(size)),
grams AS (SELECT lang, words[i : i + size - 1] AS phrase, count(*)::HUGEINT AS f FROM places GROUP BY ALL HAVING count(*) >= 100),
cuts AS (SELECT lang, phrase, f, unnest(range(1, len(phrase))) AS k FROM grams WHERE len(phrase) > 1),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, l.f AS l, r.f AS r, t.n, 1000 * c.f * t.n::HUGEINT // (l.f * r.f) AS score, k
    FROM cuts c JOIN totals t USING (lang)
    JOIN grams l ON l.lang = c.lang AND l.phrase = c.phrase[1 : k]
    JOIN grams r ON r.lang = c.lang AND r.phrase = c.phrase[k + 1 :]
),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
inner_phrases AS (
    SELECT lang, f, unnest(flatten([[phrase[i : j] FOR j IN range(i + 1, len(phrase) + 1) IF j - i + 1 < len(phrase)] FOR i IN range(1, len(phrase))])) AS phrase
    FROM grams WHERE len(phrase) > 2
),
longer AS (SELECT lang, phrase, max(f) AS f FROM inner_phrases GROUP BY ALL)
SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, array_to_string(s.phrase, ' ')) AS rank,
       array_to_string(s.phrase, ' ') AS phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM lowest s LEFT JOIN longer o ON o.lang = s.lang AND o.phrase = s.phrase
WHERE o.f IS NULL OR o.f < a
QUALIFY rank <= 2000
"""


@dataclass
class Words:
    """The words of a block of texts, lower-cased, with the piece and the language that each stands in."""

    data: np.ndarray  # every word followed by one space
    starts: np.ndarray
    stops: np.ndarray
    pieces: np.ndarray
    langs: np.ndarray
    names: list[str]

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each place on, joined by single spaces."""
        starts, stops = self.starts[at], self.stops[at + size - 1]
        lengths = stops - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        letters = self.data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(letters))


def read_words(part: pa.RecordBatch) -> Words:
    """The words of the columns ``text`` and ``lang``."""
    raw, ends = text_bytes(part.column("text"))
    kind = np.full(len(raw) + 1, _BREAK, np.uint8)
    kind[:-1] = _KIND[raw]
    inside = kind[:-1] == _LETTER
    first = np.zeros(len(raw) + 1, bool)
    first[ends] = True
    after = np.ones(len(raw), bool)
    after[1:] = ~inside[:-1]
    starts = np.flatnonzero(inside & (after | first[:-1]))
    stops = np.flatnonzero(inside & ((kind[1:] != _LETTER) | first[1:])) + 1
    # A new piece begins at every break and with every text.
    borders = np.cumsum((kind[:-1] == _BREAK) | first[:-1])
    rows = np.searchsorted(ends, starts, "right") - 1
    langs = part.column("lang").cast(pa.string()).fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
    # Words move together until one space parts them.
    lengths = stops - starts
    places = np.cumsum(lengths + 1) - lengths - 1
    data = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    data[np.arange(lengths.sum()) + np.repeat(np.arange(len(starts)), lengths)] = _LOWER[raw[inside]]
    return Words(data, places, places + lengths, borders[starts] if len(starts) else starts, langs.indices.to_numpy()[rows], langs.dictionary.to_pylist())


class Phrases:
    """All phrases of a block, told apart by exact numbers, one length after another."""

    def __init__(self, words: Words):
        self.words = words
        n = len(words.starts)
        spelled = words.phrases(np.arange(n), 1).dictionary_encode()
        self.ids = spelled.indices.to_numpy().astype(np.int64) * len(words.names) + words.langs
        self.size, self.at, self.keys = 1, np.arange(n), self.ids

    def grow(self, frequent: np.ndarray | None = None) -> None:
        """Go on to phrases of one more word; with ``frequent``, only where both shorter phrases are."""
        n = len(self.words.starts)
        key_at, known = np.zeros(n + 1, np.int64), np.zeros(n + 1, bool)
        key_at[self.at] = self.keys
        known[self.at] = True if frequent is None else frequent
        at = self.at[known[self.at] & known[self.at + 1]]
        at = at[self.words.pieces[at] == self.words.pieces[np.minimum(at + self.size, n - 1)]]
        at = at[at + self.size < n]
        # The two shorter phrases name the longer one; numbering them afresh keeps the keys small.
        _, left = np.unique(key_at[at], return_inverse=True)
        right_values, right = np.unique(key_at[at + 1], return_inverse=True)
        self.size, self.at, self.keys = self.size + 1, at, left * max(1, len(right_values)) + right

    def different(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first place of each different phrase, the phrase number of each place, and the counts."""
        _, first, which, counts = np.unique(self.keys, return_index=True, return_inverse=True, return_counts=True)
        return self.at[first], which, counts

    def in_filter(self, bits: np.ndarray) -> np.ndarray:
        """Whether the phrase at each place may be frequent."""
        first, which, _ = self.different()
        langs = [name.encode() + b" " for name in self.words.names]
        spelled = self.words.phrases(first, self.size).cast(pa.large_binary()).to_pylist()
        sums = np.array([zlib.crc32(langs[k] + p) for k, p in zip(self.words.langs[first].tolist(), spelled, strict=True)], np.int64)
        place = sums & (FILTER_BITS - 1)
        return ((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(bool)[which]


def _frequent_parts(words: Words, size: int, known: Broadcast | None) -> Phrases:
    """The phrases of ``size`` words; with a filter of shorter ones, only those that may be frequent."""
    found = Phrases(words)
    while found.size < size:
        found.grow(found.in_filter(np.frombuffer(known.value, np.uint8)) if known is not None and found.size == size - 1 else None)
    return found


def _counts(size: int, known: Broadcast | None):
    """lang, phrase, n of each block; a row with an empty phrase counts all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = read_words(part)
                if not len(words.starts):
                    continue
                first, _, counts = _frequent_parts(words, size, known).different()
                names = pa.array(words.names, pa.string())
                langs, phrases = names.take(pa.array(words.langs[first])), words.phrases(first, size).cast(pa.string())
                yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts.astype(np.int64))], ["lang", "phrase", "f"])
                if size == 1:
                    totals = np.bincount(words.langs, minlength=len(names)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([names, pa.array([""] * len(names)), pa.array(totals)], ["lang", "phrase", "f"])

    return run


def _stretches(size: int, known: Broadcast):
    """lang, text: what is left of each block if only phrases of ``size`` words that may be frequent count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = read_words(part)
                at = _frequent_parts(words, size, known).at if len(words.starts) else words.starts
                if not len(at):
                    continue
                begins = np.ones(len(at), bool)
                begins[1:] = at[1:] != at[:-1] + 1
                first, last = at[begins], at[np.append(begins[1:], True)] + size - 1
                texts = []
                for lang in range(len(words.names)):
                    own = words.langs[first] == lang
                    runs = zip(words.starts[first[own]].tolist(), words.stops[last[own]].tolist(), strict=True)
                    texts.append(b"\n".join([words.data[a:b].tobytes() for a, b in runs]).decode())
                yield pa.RecordBatch.from_arrays([pa.array(words.names, pa.string()), pa.array(texts, pa.string())], ["lang", "text"])

    return run


def _filter(counts: DataFrame) -> bytes:
    """A bitmap of FILTER_BITS bits that has the checksum of every phrase of ``counts``."""
    place = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")).bitwiseAND(F.lit(FILTER_BITS - 1))
    # One row for each piece of the bitmap, so the driver never holds more than the bitmap.
    pieces = (
        counts.select((place / _BITMAP).cast("int").alias("piece"), (place % _BITMAP).alias("bit")).distinct()
        .repartition("piece").groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    out = bytearray(FILTER_BITS // 8)
    for row in pieces.collect():
        out[row["piece"] * _BITMAP // 8 : (row["piece"] + 1) * _BITMAP // 8] = row["bits"]
    return bytes(out)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """lang, phrase, f for every phrase of up to ``max_words`` words that occurs ``min_count`` times in a language.

    A row with an empty phrase holds the number of words of the language.
    From three words on, only the stretches of text are read that can still
    hold a frequent phrase.
    """
    spark = docs.sparkSession
    source, known, levels = docs.select("lang", "text"), None, []
    for size in range(1, max_words + 1):
        if size > 2:
            source = materialize(source.mapInArrow(_stretches(size, known), "lang string, text string"), "phrases")
        found = source.mapInArrow(_counts(size, known if size == 2 else None), "lang string, phrase string, f long")
        totals = found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("phrase") == ""))
        levels.append(materialize(totals, "phrases"))
        if size < max_words:
            known = spark.sparkContext.broadcast(_filter(levels[-1].where("phrase != ''")))
    out = levels[0]
    for level in levels[1:]:
        out = out.union(level)
    return out


def _stream(counts: DataFrame, words: Column, max_words: int) -> DataFrame:
    """lang, phrase, size, f and parts: the counts of each phrase's first 1, 2, ... words, in the order of ``words``.

    A phrase follows all its beginnings, so the last count seen of each length
    is that of its own.  Phrases with a common first word are spread over many
    ordered parts by their second, and each part gets the first word's own count.
    """
    rows = counts.withColumn("words", words)
    spread = F.when(F.size("words") == 1, F.sequence(F.lit(0), F.lit(_PARTS - 1))).otherwise(
        F.array(F.pmod(F.crc32(F.get("words", F.lit(1)).cast("binary")), F.lit(_PARTS)).cast("int"))
    )
    rows = rows.withColumn("part", F.explode(spread))
    order = Window.partitionBy("lang", F.get("words", F.lit(0)), "part").orderBy("words").rowsBetween(Window.unboundedPreceding, 0)
    parts = [F.last(F.when(F.col("size") == n, F.col("f")), ignorenulls=True).over(order) for n in range(1, max_words)]
    return rows.withColumn("parts", F.array(*parts)).where("size > 1").select("lang", "phrase", "size", "f", "parts")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, contained_percent: int = CONTAINED_PERCENT
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: each language's ``top`` phrases of 2 to ``max_words`` words in ``docs`` (lang, text).

    Words are lower-cased in A-Z, and phrases do not cross punctuation or line
    breaks.  a counts the phrase, n all words of the language.  Of all cuts
    of the phrase in two, whose parts occur l and r times, the one with the
    lowest score 1000 * a * n / (l * r), rounded down, counts, the earliest of
    equal ones.  Phrases inside a longer one that occurs at least
    ``contained_percent`` percent as often are left out.

    A null language counts as ``und``.  Null and empty texts have no words.
    Repeated rows count as often as they come.
    """
    all_counts = frequent_phrases(docs, min_count, max_words)
    counts = all_counts.where("phrase != ''")
    counts = counts.withColumns({"words": F.split("phrase", " "), "size": F.size(F.split("phrase", " "))})
    forward = _stream(counts, F.col("words"), max_words)
    backward = _stream(counts, F.reverse("words"), max_words)

    def covered(stream: DataFrame, shorter: Column) -> DataFrame:
        """Phrases of at least two words that an extension by one word covers."""
        own = stream.where("size > 2").where(100 * F.col("f") >= contained_percent * F.get("parts", F.col("size") - 2))
        return own.select("lang", shorter.alias("phrase"))

    drop_last = F.expr("substring_index(phrase, ' ', size - 1)")
    drop_first = F.expr("substring_index(phrase, ' ', 1 - size)")
    inside = covered(forward, drop_last).union(covered(backward, drop_first)).distinct()
    both = forward.withColumnRenamed("parts", "lefts").join(
        backward.select("lang", "phrase", F.col("parts").alias("rights")).hint("merge"), ["lang", "phrase"]
    )
    totals = all_counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    wide = "decimal(38,0)"
    cuts = F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(k.alias("k"), F.get("lefts", k - 1).alias("l"), F.get("rights", F.col("size") - k - 1).alias("r")),
    )
    scored = both.join(totals, "lang").withColumn("cut", F.explode(cuts)).select(
        "lang", "phrase", F.col("f").alias("a"), "n", "cut.k", "cut.l", "cut.r",
        F.expr(f"cast(cast(cast(f as {wide}) * n as {wide}) * 1000 as {wide}) div cast(cast(cut.l as {wide}) * cut.r as {wide})").alias("score"),
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    kept = lowest.select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score").join(inside.hint("merge"), ["lang", "phrase"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return kept.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
