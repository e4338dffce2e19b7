"""Mixing sources to target weights by Poisson replication.

A document's number of copies is drawn from a Poisson distribution whose mean
is its source's target repetition rate.  The draw inverts the distribution at
a number hashed from the document and a seed, so it can be repeated anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.tables import unused_name
from tagscope.session import materialize

#: Means above this are drawn as a sum of several counts, so that no term underflows.
_LARGEST_MEAN = 32.0


def _uniform(*parts: Column | str) -> Column:
    """A number from 0 to 1, excluding both, from a hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)


def _distribution(mean: Column) -> Column:
    """P(count <= k) for k from 0 on, as far as double precision tells the values from 1."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda s, k: F.struct(
            (s["p"] * mean / k).alias("p"),
            F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums"),
        ),
        lambda s: s["sums"],
    )


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """source, rate: how often each source's documents should appear on average.

    ``weights`` names each source's target share of the text; sources that it
    does not name get none.  Without it, shares follow the sources' sizes to
    the power ``exponent``, which favours small sources.  The rates keep the
    corpus at its size, measured in UTF-8 bytes plus one per document.  A
    null source counts as a source.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        wanted = F.pow("size", F.lit(float(exponent)))
    else:
        if not weights or any(not math.isfinite(w) or w < 0 for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        wanted = F.coalesce(F.when(F.col("source").isNotNull(), named[F.col("source")]), F.lit(0.0))
    sizes = materialize(sizes.withColumn("wanted", wanted), "mixing")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("wanted").alias("wanted")).first()
    share = F.col("wanted") / F.lit(total["wanted"] or 1.0)
    return sizes.select("source", (share * F.lit(total["size"] or 0.0) / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7, seed: int = 17
) -> DataFrame:
    """``docs`` with each document repeated to meet its source's target share, in shuffled order.

    Adds ``copy``, from 1.  Rows come back sorted by a hash of seed, doc_id,
    text and copy across the whole table.  A document drawn zero times is left
    out: that is how a source above its share shrinks.  Rows that are equal in
    doc_id and text draw the same count.  ``docs`` needs doc_id, text and
    source, any of which may be null; other columns stay as they are.
    """
    rates = source_rates(docs, weights, exponent)
    source, pieces, sums, count, order = (unused_name(docs, name) for name in ("of_source", "pieces", "sums", "count", "order"))
    n_pieces = F.greatest(F.ceil(F.col("rate") / _LARGEST_MEAN), F.lit(1)).cast("int")
    draws = materialize(
        rates.select(F.col("source").alias(source), n_pieces.alias(pieces), _distribution(F.col("rate") / n_pieces).alias(sums)),
        "mixing",
    )
    counts = F.aggregate(
        F.sequence(F.lit(1), F.col(pieces)),
        F.lit(0),
        lambda total, k: total + F.size(F.filter(sums, lambda p: p < _uniform(F.lit(seed), F.col("doc_id"), F.col("text"), k))),
    )
    drawn = docs.join(draws, docs["source"].eqNullSafe(draws[source])).withColumn(count, counts)
    copies = drawn.where(F.col(count) > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(count))))
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("text"), F.col("copy"))
    columns = [c for c in docs.columns if c != "copy"]
    return copies.withColumn(order, place).orderBy(order).select(*columns, "copy")
