"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component for every node of ``edges`` (a, b); component is its smallest reachable node.

    Every round links each node's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, until the edges form
    stars.  The number of rounds grows with the logarithm of the component
    size, no round makes more edges than it was given, and each round's edges
    are a written table, so a lost executor never costs more than one round.
    """
    links = materialize(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = materialize(
            links.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct(),
            "components",
        )
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Two sums that stay the same only if a round changed no edge."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)
