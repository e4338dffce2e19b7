"""Cutting a corpus into shards of nearly equal size without splitting groups of equal texts.

The groups keep one order, and each shard is a run of them.  The smallest
capacity for which a greedy pass needs no more than the given number of
shards is found by binary search.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.session import materialize

#: How many runs of consecutive groups the search sees at a time.
SEGMENTS = 4096


def cuts_for(capacity: int, ends: Sequence[int]) -> list[int]:
    """Greedy cuts: the number of groups before each further shard, for running totals ``ends``."""
    cuts, at, base = [], 0, 0
    while at < len(ends):
        after = bisect_right(ends, base + capacity, at)
        if after == at:
            raise ValueError("a group is larger than the capacity")
        at, base = after, ends[after - 1]
        if at < len(ends):
            cuts.append(at)
    return cuts


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity with which ``sizes``, in order, fill at most ``shards`` shards."""
    ends = list(accumulate(sizes))
    low, high = max([-(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(cuts_for(middle, ends)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _ranked(rows: DataFrame, order: Sequence[str], purpose: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in the given order; ties must be equal rows.

    Rows are numbered within range partitions; only the partitions' counts
    reach the driver.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), purpose
    )
    part = F.shiftright("_at", 33)
    before, offsets = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["count"]
    table = spark.createDataFrame(offsets, "_part long, _before long")
    return placed.withColumn("_part", part).join(F.broadcast(table), "_part").withColumn(
        "rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    ).drop("_part", "_before", "_at")


def _cut_places(groups: DataFrame, n_groups: int, shards: int) -> list[int]:
    """Ranks of the groups that begin the second and later shards.

    The driver holds a bounded number of pieces: runs of groups, and single
    groups only where a cut can fall.  Runs in which a cut can fall are looked
    into again, until every possible cut stands between two single groups.
    """
    largest = groups.agg(F.max("group_size")).first()[0]
    pieces: dict[tuple[int, int], int] = {}
    look, width = [(0, n_groups)], n_groups
    while True:
        # At least halved each time, so that the search ends however much is open.
        width = max(1, min(width // 2, -(-sum(b - a for a, b in look) // SEGMENTS)))
        start = F.lit(None).cast("long")
        for a, b in look:
            start = F.when(F.col("rank").between(a, b - 1), a + F.floor((F.col("rank") - a) / width) * width).otherwise(start)
        found = groups.select(start.alias("start"), "rank", "group_size").where("start is not null").groupBy("start").agg(
            F.sum("group_size").alias("size"), F.max("rank").alias("last")
        )
        pieces = {p: size for p, size in pieces.items() if not any(a <= p[0] < b for a, b in look)}
        pieces |= {(row["start"], row["last"] + 1): row["size"] for row in found.collect()}
        order = sorted(pieces)
        sizes = [pieces[p] for p in order]
        ends = list(accumulate(sizes))
        # Cutting only between pieces is possible, so the true capacity is no larger.
        high = smallest_capacity(sizes, shards)
        look = _where_cuts_can_fall(order, ends, max(largest, -(-ends[-1] // shards)), high, shards)
        if not look:
            return [order[i][0] for i in cuts_for(high, ends)]


def _where_cuts_can_fall(
    order: list[tuple[int, int]], ends: list[int], low: int, high: int, shards: int
) -> list[tuple[int, int]]:
    """Runs of pieces of several groups that a greedy cut can enter with a capacity from low to high."""
    least = most = 0
    found: set[tuple[int, int]] = set()
    for _ in range(shards - 1):
        at = bisect_right(ends, least + low)
        least = ends[at - 1] if at else 0
        most = min(most + high, ends[-1])
        found.update(order[i] for i in range(at, bisect_left(ends, most) + 1) if order[i][1] - order[i][0] > 1)
    runs: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if runs and runs[-1][1] == a:
            runs[-1] = (runs[-1][0], b)
        else:
            runs.append((a, b))
    return runs


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot for ``docs`` (doc_id, text).

    size is the text's UTF-8 bytes plus one; null texts count as empty.  Equal
    texts stay in one shard, so a shard exceeds the even share only by what
    its groups force.  Groups are ordered by their smallest doc_id and shards
    are numbered in that order; slot numbers a shard's rows from 0 by group
    and doc_id.  An empty table gives no rows, and repeated rows each get a
    slot of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        ),
        "shards",
    )
    same = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg(F.sum("size").alias("group_size"), F.coalesce(F.min("doc_id"), F.lit(-1)).alias("first"))
    groups = materialize(_ranked(groups, ["first", *same], "shards"), "shards")
    n_groups = groups.count()
    cuts = _cut_places(groups, n_groups, shards) if n_groups else []
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("rank") >= cut).cast("int")
    placed = rows.join(groups.select(*same, F.col("rank").alias("place"), shard.alias("shard")), same)
    ordered = materialize(_ranked(placed, ["place", "doc_id"], "shards"), "shards")
    starts = ordered.groupBy("shard").agg(F.min("rank").alias("start"))
    return ordered.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("start")).alias("slot")
    )
