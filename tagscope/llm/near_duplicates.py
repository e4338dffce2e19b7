"""Near-duplicate documents by MinHash with tensored banding and exact verification.

A document is the set of its five-word shingles.  Two small collections of
half keys are computed per document, each half key from two minimum hashes;
a table key is a pair of half keys, one from each collection.  So ``m * m``
tables cost only ``4 * m`` minimum hashes.  Documents that meet under a table
key are candidates, and every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagscope.llm.graph import connected_components
from tagscope.llm.hashing import blocks, mix, signed, window_hashes, word_hashes
from tagscope.session import materialize

SHINGLE_WORDS = 5
#: Shingles (and as many again per document as _DOCUMENT_WEIGHT) that one verification group holds.
GROUP_WEIGHT = 1_000_000
_DOCUMENT_WEIGHT = 250
_LEADERS = 8

_SKETCH = "doc_id long, n_shingles long, content_a long, content_b long, signature array<int>"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z folded.

    A text with fewer than five words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, counts = word_hashes(texts, lower=True)
    shingles = window_hashes(words, SHINGLE_WORDS)
    out, at = [], 0
    for n in counts.tolist():
        own = shingles[at : at + n - SHINGLE_WORDS + 1] if n >= SHINGLE_WORDS else window_hashes(words[at : at + n], n) if n else shingles[:0]
        out.append(np.unique(own))
        at += n
    return out


class Banding:
    """How many hashes a similarity threshold needs.

    Each collection has enough half keys that a pair at the threshold misses
    all of them with a chance below one in 100,000.  ``agree`` is the number of
    equal minimum hashes that such a pair falls short of as rarely.
    """

    def __init__(self, percent: int):
        share = percent / 100
        self.percent = percent
        self.half_keys = math.ceil(math.log(1e-5) / math.log(1 - min(share, 0.99) ** 2))
        self.hashes = 4 * self.half_keys
        spread = math.sqrt(self.hashes * share * (1 - share))
        self.agree = max(1, math.floor(self.hashes * share - 5 * spread))


def _sketches(banding: Banding):
    seeds = mix(np.arange(1, banding.hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = shingle_sets(part.column("text"))
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                values = np.concatenate(sets)
                at = np.concatenate([[0], np.cumsum(sizes)[:-1]])[full]
                least = np.zeros((len(sets), banding.hashes), np.uint32)
                content = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    for k, seed in enumerate(seeds):
                        least[full, k] = np.minimum.reduceat((values ^ (seed >> np.uint64(7))) * seed, at) >> np.uint64(32)
                    content[0, full] = np.add.reduceat(values, at)
                    content[1, full] = np.add.reduceat(mix(values), at)
                rows = np.arange(len(sets) + 1, dtype=np.int32) * banding.hashes
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").cast(pa.int64()),
                        pa.array(sizes),
                        pa.array(signed(content[0])),
                        pa.array(signed(content[1])),
                        pa.ListArray.from_arrays(pa.array(rows), pa.array(least.view(np.int32).ravel())),
                    ],
                    ["doc_id", "n_shingles", "content_a", "content_b", "signature"],
                )

    return run


def _table_keys(banding: Banding):
    """Every pair of a half key of the first collection with one of the second."""
    m = banding.half_keys

    def half(collection: int):
        return F.array(*[
            F.xxhash64(F.lit(i), F.col("signature")[2 * i], F.col("signature")[2 * i + 1])
            for i in range(collection * m, (collection + 1) * m)
        ])

    return half(0), half(1)


def _link(banding: Banding, rows: pa.Table) -> tuple[list[int], list[int]]:
    """Links that join the documents of one verification group as far as their shingle sets allow.

    Documents that are already joined are not compared again, and sets are
    intersected only where their shared shingles suffice and the signatures
    agree often enough.  With a column
    ``query`` set, only queries are compared with the rest.
    """
    order = np.argsort(-rows.column("popularity").to_numpy(), kind="stable")
    ids = rows.column("doc_id").to_numpy()[order]
    queries = rows.column("query").to_numpy(zero_copy_only=False)[order]
    lists = rows.column("signature").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    signatures = lists.flatten().to_numpy().reshape(len(ids), -1)[order]
    texts = rows.column("text").combine_chunks()
    sets = shingle_sets(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    # Shingles that one document alone has can be in no intersection.
    _, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    sets = [own[times[own] > 1] for own in np.split(codes, np.cumsum(sizes)[:-1])]
    shared = np.array([len(s) for s in sets])
    marked = np.zeros(len(times), bool)

    def near(common, i, other):
        return 100 * common >= banding.percent * (sizes[i] + sizes[other] - common)

    group = rows.column("known").to_numpy()[order].copy()
    any_query = queries.any()
    a, b = [], []
    for i in range(len(ids)):
        if any_query and not queries[i]:
            continue
        first = 0 if any_query else i + 1
        other = np.flatnonzero((group[first:] != group[i]) & near(np.minimum(shared[first:], shared[i]), i, slice(first, None))) + first
        other = other[(signatures[other] == signatures[i]).sum(axis=1) >= banding.agree]
        if not len(other):
            continue
        marked[sets[i]] = True
        common = np.add.reduceat(marked[np.concatenate([sets[j] for j in other])], np.cumsum([0, *shared[other[:-1]]]), dtype=np.int64)
        marked[sets[i]] = False
        for j in other[near(common, i, other)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                a.append(int(ids[i]))
                b.append(int(ids[j]))
    return a, b


def _verify(banding: Banding, members: DataFrame) -> DataFrame:
    """a, b: confirmed links within the cells of ``members``.

    A cell is (component, part, block).  Small cells share a group, so that
    groups are few and of bounded weight.
    """
    weight = members.agg(F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)).first()[0] or 0
    groups = max(1, math.ceil(2 * weight / GROUP_WEIGHT))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cells = table.column("cell").to_numpy()
        ends = np.flatnonzero(np.concatenate([cells[1:] != cells[:-1], [True]])) + 1
        a, b, at = [], [], 0
        for end in ends.tolist():
            if end - at > 1:
                more = _link(banding, table.slice(at, end - at))
                a += more[0]
                b += more[1]
            at = end
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    cell = F.xxhash64("component", "part", "block")
    return (
        members.select(F.pmod(cell, F.lit(groups)).alias("bin"), cell.alias("cell"), "doc_id", "known", "popularity", "query", "signature", "text")
        .groupBy("bin")
        .applyInArrow(run, "a long, b long")
    )


def _parts(weight) -> F.Column:
    return F.ceil(weight / F.lit(GROUP_WEIGHT / 2)).cast("int")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id, kept: near-duplicate groups of ``docs`` (doc_id, text).

    Documents are linked if 100 * |intersection| >= ``percent`` * |union| of
    their shingle sets; component_id is the smallest doc_id that links reach,
    and kept says that it is the document's own.  Texts that are null or
    without words have no shingles and stay alone.  A row per input row comes
    back; rows that repeat a doc_id count as one document with copies.

    Documents with equal sets are one candidate.  Candidates that meet under a
    table key form provisional components, which are verified part by part:
    each part of a large component also holds the component's most typical
    documents, and whatever is still apart afterwards is compared with every
    part.  So no group is held whole in one task and no link is lost to size.
    """
    banding = Banding(percent)
    source = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    sketches = materialize(source.mapInArrow(_sketches(banding), _SKETCH), "near-duplicates")
    content = ["n_shingles", "content_a", "content_b"]
    same = sketches.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("first"))
    copies = materialize(
        sketches.where("n_shingles > 0").select("doc_id", *content).join(same, content).select("doc_id", "first"), "near-duplicates"
    )
    firsts = copies.select("first").distinct()
    candidates = materialize(
        _popular(banding, sketches.join(firsts, sketches["doc_id"] == firsts["first"], "left_semi").dropDuplicates(["doc_id"])),
        "near-duplicates",
    )

    half_a, half_b = _table_keys(banding)
    keys = (
        candidates.select("doc_id", half_a.alias("half_a"), half_b.alias("half_b"))
        .select("doc_id", "half_b", F.explode("half_a").alias("key_a"))
        .select("doc_id", "key_a", F.explode("half_b").alias("key_b"))
        .select("doc_id", F.xxhash64("key_a", "key_b").alias("key"))
    )
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    met = keys.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    provisional = connected_components(met)

    members = candidates.join(provisional.withColumnRenamed("node", "doc_id"), "doc_id")
    weights = members.groupBy("component").agg(F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"))
    members = members.join(weights, "component").withColumn("parts", _parts(F.col("weight"))).drop("weight")
    members = materialize(members.join(source.dropDuplicates(["doc_id"]), "doc_id"), "near-duplicates")
    large = members.where("parts > 1")
    typical = Window.partitionBy("component").orderBy(F.desc("popularity"), "doc_id")
    leaders = (
        large.withColumn("place", F.row_number().over(typical)).where(F.col("place") <= _LEADERS).drop("place")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    own_part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    cells = members.withColumn("part", own_part).unionByName(leaders).dropDuplicates(["part", "doc_id"])
    plain = {"block": F.lit(0), "query": F.lit(False), "known": F.col("doc_id")}
    links = materialize(_verify(banding, cells.withColumns(plain)), "near-duplicates")

    if large.limit(1).count():
        links = links.union(_remaining_links(banding, large, links))
    joined = connected_components(links)
    reached = copies.join(joined, copies["first"] == joined["node"], "left").select(
        "doc_id", F.coalesce("component", "first").alias("component")
    )
    reached = reached.groupBy("doc_id").agg(F.min("component").alias("component"))
    out = sketches.select("doc_id", "n_shingles").join(reached, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _popular(banding: Banding, sketches: DataFrame) -> DataFrame:
    """The documents that share enough minimum hashes with others to be near any of them.

    popularity sums how common a document's minimum hashes are; the documents
    that a group's others were made from come out highest.
    """
    hashes = sketches.select("doc_id", F.posexplode("signature").alias("place", "value"))
    common = hashes.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    share = (
        hashes.join(common, ["place", "value"])
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("agree"), F.sum("n").cast("double").alias("popularity"))
        .where(F.col("agree") >= banding.agree)
    )
    return sketches.join(share, "doc_id").select("doc_id", "n_shingles", "signature", "popularity")


def _remaining_links(banding: Banding, large: DataFrame, links: DataFrame) -> DataFrame:
    """Links between what is still apart in components of several parts.

    The largest confirmed group of such a component needs no query of its
    own: every other document is a query against all parts, in blocks.
    """
    joined = connected_components(links)
    now = large.join(joined.select(F.col("node").alias("doc_id"), F.col("component").alias("known")), "doc_id", "left")
    now = now.withColumn("known", F.coalesce("known", "doc_id"))
    counts = now.groupBy("component", "known").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("component").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    now = materialize(now.join(main, "component"), "near-duplicates")
    asking = now.where("known != main")
    blocks_of = asking.groupBy("component").agg(_parts(F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)).alias("blocks"))
    queries = asking.join(blocks_of, "component").withColumns({
        "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1)),
        "block": F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int"),
        "query": F.lit(True),
    })
    rest = now.join(blocks_of, "component").withColumns({
        "part": F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"),
        "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        "query": F.lit(False),
    })
    return materialize(_verify(banding, queries.unionByName(rest)), "near-duplicates")


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest doc_id of each group stays.

    Rows without a doc_id are left out.
    """
    groups = near_duplicates(docs, percent)
    kept = groups.where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
