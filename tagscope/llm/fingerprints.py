"""SimHash fingerprints of documents, and the search for near ones through tables of their blocks.

Every term's hash votes on each bit of the fingerprint with the term's weight,
so texts that share most terms agree in most bits.  Only DataFrame functions
are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.tables import words_of

BITS = 128
#: Texts that share 80 % of their five-word shingles were found up to 21 bits apart, half of them over 12.
RADIUS = 23
#: A fingerprint is cut into 8 blocks of 16 bits; two within RADIUS bits differ by at most this many in some block.
_FLIPS = RADIUS // 8
_LARGEST_WEIGHT = 20
_LANES = 0x0000000100000001


def _terms(text: Column) -> Column:
    """Hash and weight of every pair of neighbouring words; long words say more than short ones."""
    words = words_of(text)
    return F.zip_with(
        words, F.slice(words, 2, F.greatest(F.size(words), F.lit(0))),
        lambda a, b: F.struct(
            F.xxhash64(a, b).alias("h"),
            F.least(F.length(a) + F.coalesce(F.length(b), F.lit(0)), F.lit(_LARGEST_WEIGHT)).cast("long").alias("w"),
        ),
    )


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys``, high, low: the 128-bit fingerprint of each row's text, as two longs.

    ``keys`` must tell the rows apart; equal rows count as one.  Equal texts
    have equal fingerprints, and texts without a word have only zeros.

    The votes on bits k and k + 32 are counted in the two halves of one sum.
    They are summed up within each task before anything is shuffled.
    """
    voted = texts.select(*keys, F.explode_outer(_terms(F.col(text))).alias("t")).select(
        *keys, F.coalesce("t.w", F.lit(0).cast("long")).alias("w"), F.col("t.h").alias("high"), F.xxhash64("t.h").alias("low")
    )
    lanes = [(half, k) for half in ("high", "low") for k in range(32)]
    sums = voted.groupBy(*keys).agg(
        F.sum("w").alias("_all"),
        *[F.sum(F.col("w") * F.shiftright(half, k).bitwiseAND(F.lit(_LANES))).alias(f"_{half}{k}") for half, k in lanes],
    )

    def half(name: str) -> Column:
        bits = []
        for k in range(32):
            votes = F.col(f"_{name}{k}")
            for shift, own in ((k, votes.bitwiseAND(F.lit(0xFFFFFFFF))), (k + 32, F.shiftright(votes, 32))):
                bit = 1 << shift if shift < 63 else -(1 << 63)
                bits.append(F.when(2 * own > F.col("_all"), F.lit(bit)).otherwise(F.lit(0)).cast("long"))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return sums.select(*keys, half("high").alias("high"), half("low").alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """The fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high_a: Column, low_a: Column, high_b: Column, low_b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(high_a.bitwiseXOR(high_b)) + F.bit_count(low_a.bitwiseXOR(low_b))


def likeness(high_a: Column, low_a: Column, high_b: Column, low_b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - distance(high_a, low_a, high_b, low_b) / F.lit(float(BITS))


def _blocks(high: Column, low: Column) -> list[Column]:
    return [F.shiftrightunsigned(half, 16 * i).bitwiseAND(F.lit(0xFFFF)) for half in (high, low) for i in range(4)]


def _tables(prints: DataFrame) -> DataFrame:
    """``prints`` once for each block, keyed by the block's place and its bits."""
    keys = [F.lit(place << 16).bitwiseOR(block) for place, block in enumerate(_blocks(F.col("high"), F.col("low")))]
    return prints.select("high", "low", F.explode(F.array(*keys)).alias("key"))


def near_fingerprints(prints: DataFrame, queries: DataFrame) -> DataFrame:
    """high, low, near_high, near_low: for each fingerprint of ``queries``, all of ``prints`` within RADIUS bits.

    Both have columns high and low.  Equal fingerprints are searched once.  A
    query looks up each of its blocks with up to _FLIPS bits flipped, and a
    pair is reported from the first block in which it meets.
    """
    columns = ["high", "low"]
    flips = [sum(1 << bit for bit in bits) for n in range(_FLIPS + 1) for bits in combinations(range(16), n)]
    wanted = _tables(queries.select(*columns).distinct()).withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
    wanted = wanted.select(*columns, F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
    found = _tables(prints.select(*columns).distinct()).withColumnsRenamed({"high": "near_high", "low": "near_low"})
    near = distance(F.col("high"), F.col("low"), F.col("near_high"), F.col("near_low")) <= RADIUS
    apart = _blocks(F.col("high").bitwiseXOR(F.col("near_high")), F.col("low").bitwiseXOR(F.col("near_low")))
    first = F.coalesce(*[F.when(F.bit_count(block) <= _FLIPS, F.lit(place)) for place, block in enumerate(apart)])
    met = F.shiftright("key", 16) == first
    # Sizes are estimated before keys multiply, so the planner would broadcast far more than it expects.
    return wanted.join(found.hint("merge"), "key").where(near & met).select("high", "low", "near_high", "near_low")


def representatives(prints: DataFrame) -> DataFrame:
    """high, low, representative: the smallest doc_id of each different fingerprint of ``prints`` (doc_id, high, low)."""
    return prints.groupBy("high", "low").agg(F.min("doc_id").alias("representative"))


def near_representatives(named: DataFrame, queries: DataFrame) -> DataFrame:
    """high, low, near: for each fingerprint of ``queries``, who stands for those within RADIUS bits, in ascending order.

    ``named`` comes from ``representatives``.  A fingerprint that is in it is near itself.
    """
    known = named.withColumnsRenamed({"high": "near_high", "low": "near_low"})
    return near_fingerprints(named, queries).join(known, ["near_high", "near_low"]).groupBy("high", "low").agg(
        F.array_sort(F.collect_list("representative")).alias("near")
    )
