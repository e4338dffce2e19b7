"""Removing lines that an earlier document already has.

Line hashes are sorted over the whole table, with document and position as
further sort keys.  Reading them in order, the first document of each run of
equal hashes keeps its lines and the others lose theirs.  The result is a
compressed bitmap of the kept lines of each document, not its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tagscope.llm.hashing import blocks
from tagscope.session import materialize

#: Shorter lines, such as list marks and closing brackets, are never removed.
MIN_CHARACTERS = 10
_SPACES = " \t\n\x0b\f\r"

#: What a removal at the default length returns, as DuckDB SQL over the table ``documents``.
DEDUPLICATED_LINES_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS pos FROM texts),
keyed AS (
    SELECT *, translate(trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM placed
),
firsts AS (SELECT key, min(doc_id) AS first_id FROM keyed WHERE length(key) >= 10 GROUP BY key),
judged AS (SELECT k.*, coalesce(k.doc_id > f.first_id, false) AS dropped FROM keyed k LEFT JOIN firsts f USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

#: Rows that leave the ordered lines: removed for certain, in doubt because its run began in an earlier task, or a run at a task's edge.
_REMOVED, _IN_DOUBT, _EDGE = 0, 1, 2
_COLUMNS = ["kind", "hash_a", "hash_b", "doc_id", "position"]


def _line_hashes(min_characters: int):
    """hash_a, hash_b, doc_id, position of every line that is long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                lines = pc.split_pattern(part.column("text").cast(pa.large_string()), "\n")
                sizes = lines.value_lengths().to_numpy().astype(np.int64)
                keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _SPACES))
                long = pc.greater_equal(pc.utf8_length(keys), min_characters)
                wanted = long.to_numpy(zero_copy_only=False)
                position = (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes))[wanted]
                doc_id = np.repeat(part.column("doc_id").to_numpy(), sizes)[wanted]
                sums = b"".join(map(xxh3_128_digest, keys.filter(long).cast(pa.large_binary()).to_pylist()))
                halves = np.frombuffer(sums, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*halves, doc_id, position)], _COLUMNS[1:])

    return run


def _later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of all but the first document of each run; the run that a task begins with is left in doubt."""
    last, owner, in_first = None, 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc, position = (batch.column(c).to_numpy() for c in _COLUMNS[1:])
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        begins = last is None
        new[0] = begins or last != (a[0], b[0])
        run = np.cumsum(new)
        owners = np.concatenate([[owner], doc[new]])[run]
        first = run <= (1 if begins else 0) if in_first else np.zeros(len(a), bool)
        in_first = bool(first[-1])
        kind = np.where(first, _IN_DOUBT, _REMOVED)
        out = first | (doc != owners)
        yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (kind, a, b, doc, position)], _COLUMNS)
        if begins:
            yield _edge(a[0], b[0], doc[0])
        last, owner = (a[-1], b[-1]), owners[-1]
    if last is not None:
        yield _edge(*last, owner)


def _edge(a: int, b: int, doc_id: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (_EDGE, a, b, doc_id, 0)], _COLUMNS)


def repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """doc_id, position (from 0) of every line of ``docs`` (doc_id, text) that a smaller doc_id has too.

    Ranges are cut anywhere in the order, so a line that is in a third of all
    documents is spread over many tasks.  What such a cut leaves in doubt is
    settled by the runs at the tasks' edges, two for each task.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashes = texts.mapInArrow(_line_hashes(min_characters), ", ".join(f"{c} long" for c in _COLUMNS[1:]))
    order = _COLUMNS[1:]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = hashes.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    found = materialize(ordered.mapInArrow(_later_occurrences, ", ".join(f"{c} long" for c in _COLUMNS)), "repeated_lines")
    owners = found.where(F.col("kind") == _EDGE).groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("owner"))
    doubtful = found.where(F.col("kind") == _IN_DOUBT).join(F.broadcast(owners), ["hash_a", "hash_b"]).where("doc_id > owner")
    return found.where(F.col("kind") == _REMOVED).select("doc_id", "position").union(doubtful.select("doc_id", "position"))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        breaks = pc.count_substring(pc.fill_null(batch.column("text"), ""), "\n").cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.add(breaks, 1)], ["doc_id", "n_lines"])


@lru_cache(maxsize=1 << 12)
def _all_kept(n: int) -> bytes:
    return zlib.compress(np.packbits(np.ones(n, bool), bitorder="little").tobytes())


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, keep = batch.column("removed"), []
        for row, n in enumerate(batch.column("n_lines").to_pylist()):
            if not removed[row].is_valid:
                keep.append(_all_kept(n))
                continue
            bits = np.ones(n, bool)
            places = removed[row].values.to_numpy()
            bits[places[places < n]] = False
            keep.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes()))
        counts = removed.value_lengths().fill_null(0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_lines"), counts, pa.array(keep, pa.binary())], ["doc_id", "n_lines", "n_dropped", "keep"]
        )


def line_bitmaps(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """doc_id, n_lines, n_dropped, keep: which lines of each document stay.

    A line goes if a document with a smaller doc_id has an equal one, apart
    from white space at both ends and the case of A-Z, and if at least
    ``min_characters`` characters are left of it then.  keep is a compressed
    bitmap with one bit for each line, lowest bit first.

    Null and empty texts have one empty line.  Rows without a doc_id are left
    out.  Rows that repeat a doc_id count as one document and give one row;
    their texts should be equal.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = texts.mapInArrow(_sizes, "doc_id long, n_lines long").groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"))
    removed = repeated_lines(docs, min_characters).groupBy("doc_id").agg(F.collect_set("position").alias("removed"))
    return sizes.join(removed, "doc_id", "left").mapInArrow(_bitmaps, "doc_id long, n_lines long, n_dropped long, keep binary")


def _kept_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        cut = pc.greater(batch.column("n_dropped"), 0)
        kept = []
        for text, keep in zip(texts.filter(cut).to_pylist(), batch.column("keep").filter(cut).to_pylist(), strict=True):
            lines = text.split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines), bitorder="little")
            kept.append("\n".join([line for line, bit in zip(lines, bits.tolist(), strict=True) if bit]))
        texts = pc.replace_with_mask(texts, cut, pa.array(kept, texts.type))
        yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "n_lines", "n_dropped")), texts], ["doc_id", "n_lines", "n_dropped", "kept_text"])


def kept_texts(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped, kept_text: the texts of ``docs`` (doc_id, text) with the lines that ``bitmaps`` keep.

    A null text becomes empty.
    """
    met = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(bitmaps, "doc_id")
    return met.select("doc_id", "n_lines", "n_dropped", "text", "keep").mapInArrow(
        _kept_texts, "doc_id long, n_lines long, n_dropped long, kept_text string"
    )
