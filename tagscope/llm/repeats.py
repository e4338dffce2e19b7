"""Removing passages that an earlier document already has, by level-wise doubling of windows.

Only windows that repeat at one length are looked at again at up to twice that
length, until the wanted length is reached.  At the first level one short
window stands for each wanted window: the one with the smallest hash inside
it, which is the same wherever the wanted window occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.hashing import blocks, signed, window_hashes, word_hashes
from tagscope.llm.tables import unused_name
from tagscope.session import materialize

WINDOW_WORDS = 13


def levels(window: int) -> list[int]:
    """Window lengths from the first level to ``window``; none is more than twice the one before."""
    out = [window]
    while out[0] > 8:
        out.insert(0, (out[0] + 1) // 2)
    return out


def tested_windows(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """The hash that each wanted window of a run of words is tested by at a level.

    It belongs to the run of ``length`` words around the wanted window's
    anchor, its short window with the smallest hash, shifted to lie inside the
    wanted window.  So its place depends on the wanted window's words alone.
    """
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if length == window:
        return window_hashes(words, window)
    first = levels(window)[0]
    short = window_hashes(words, first)
    least, offset = short[:n].copy(), np.zeros(n, np.int64)
    for k in range(1, window - first + 1):
        other = short[k : n + k]
        np.putmask(offset, other < least, k)
        np.minimum(least, other, out=least)
    if length == first:
        return least
    return window_hashes(words, length)[np.arange(n) + np.clip(offset - (length - first) // 2, 0, window - length)]


def _documents(part: pa.RecordBatch, window: int, *lengths: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each row and the tested windows of its text at each of ``lengths``."""
    words, counts = word_hashes(part.column("text"))
    tested = [signed(tested_windows(words, length, window)) for length in lengths]
    at = 0
    for row, n in enumerate(counts.tolist()):
        yield row, [hashes[at : at + max(0, n - window + 1)] for hashes in tested]
        at += n


def _repeated(part: pa.RecordBatch, row: int) -> np.ndarray | None:
    value = part.column("repeated")[row]
    return np.frombuffer(value.values.buffers()[1], np.int64)[value.values.offset :][: len(value.values)] if value.is_valid else None


def _windows(length: int, before: int | None, window: int):
    """doc_id, hash: the distinct tested windows of each document that repeated at the level before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                ids = part.column("doc_id").to_numpy()
                hashes, owners = [], []
                for row, (own, *shorter) in _documents(part, window, length, *([] if before is None else [before])):
                    if shorter:
                        repeated = _repeated(part, row)
                        if repeated is None:
                            continue
                        own = own[np.isin(shorter[0], repeated)]
                    own = np.unique(own)
                    hashes.append(own)
                    owners.append(np.full(len(own), ids[row]))
                if hashes:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owners)), pa.array(np.concatenate(hashes))], ["doc_id", "hash"])

    return run


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                texts = part.column("text").to_pylist()
                rows = []
                for row, (hashes,) in _documents(part, window, window):
                    text = texts[row]
                    words = (text or "").encode().split()
                    repeated = _repeated(part, row)
                    if repeated is not None:
                        hit = np.isin(hashes, repeated)
                        change = np.zeros(len(words) + 1, np.int64)
                        change[: len(hit)] += hit
                        change[window : window + len(hit)] -= hit
                        keep = np.cumsum(change[:-1]) == 0
                        kept = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                        text = b" ".join(kept).decode()
                    else:
                        kept = words
                    rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(), text))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256, kept_text for ``docs`` (doc_id, text).

    A word goes if a window of ``window`` words that covers it also starts in
    a document with a smaller doc_id; windows are judged on the input.  A text
    that loses words becomes its kept words joined by one space, others stay
    as they are.  kept_sha256 is of the kept words joined by one space.  Null
    and empty texts have no words.  Rows that repeat a doc_id count as one
    document and are all returned; rows without a doc_id are left out.

    Each level counts windows with partial aggregates and meets them with the
    documents again by a join that splits hot windows; its result is written, so that its
    shuffles can go before the next level begins.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = None
    before = None
    for length in levels(window):
        texts = source if found is None else source.join(found, "doc_id", "left")
        windows = texts.mapInArrow(_windows(length, before, window), "doc_id long, hash long")
        shared = windows.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
        hits = windows.join(shared.select("hash", "least"), "hash")
        if length == window:
            hits = hits.where("least < doc_id")
        found = materialize(hits.groupBy("doc_id").agg(F.collect_set("hash").alias("repeated")), "repeats")
        before = length
    return source.join(found, "doc_id", "left").mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` without passages of earlier documents; n_chars follows the text.

    Documents that lose their last word go; texts that had none stay.  Rows
    without a doc_id are left out.
    """
    text = unused_name(docs, "kept_text")
    kept = remove_repeats(docs, window).where("n_words = 0 or n_removed < n_words").select(
        "doc_id", F.col("kept_text").alias(text)
    ).dropDuplicates(["doc_id"])
    rest = docs.drop("text").join(kept, "doc_id").withColumn("text", F.col(text))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)
