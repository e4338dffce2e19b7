"""A file format for token ids with direct access to any token.

Ids are kept as directly addressable codes: every id is split into chunks of
eight bits, the lowest chunks of all ids form the first level, and a bitmap
says which ids go on in the next level.  Counts of set bits before each block
of the bitmap (the rank directory) lead from a token's place in one level to
its place in the next, so one token is read without decoding its neighbours.

A store is a folder of Parquet files whose rows are segments of consecutive
documents, in ascending doc_id order over all files.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagscope.llm.bpe import phrases
from tagscope.llm.hashing import blocks

END_OF_DOCUMENT = 2
SEGMENT_TOKENS = 1 << 18
_RANK_BLOCK = 512
#: Encoded phrases, about 200 bytes each, that a worker remembers before it forgets all but those in use.
MEMORY = 1_000_000
#: Phrases that are encoded as one text.
RUN_PHRASES = 1000

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = (
    "part int, start_in_part long, doc_ids array<long>, sizes array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


class DirectCodes:
    """A sequence of token ids as chunk levels."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], ids.astype(np.uint32)
        while len(rest):
            more = rest > 0xFF
            bits = np.packbits(more, bitorder="little")
            ones = np.add.reduceat(more, np.arange(0, len(more), _RANK_BLOCK), dtype=np.uint32)
            levels.append((rest.astype(np.uint8), bits, np.concatenate([[0], np.cumsum(ones)[:-1]]).astype(np.uint32)))
            rest = rest[more] >> np.uint32(8)
        return cls(levels)

    def take(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``, in any order."""
        out = np.zeros(len(places), np.uint32)
        at, where = np.asarray(places, np.int64), np.arange(len(places))
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            out[where] |= chunks[at].astype(np.uint32) << np.uint32(8 * depth)
            more = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            where, at = where[more], at[more]
            if not len(at):
                break
            at = _rank(bits, ranks, at)
        return out

    def slice(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        out, spread = None, None
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            if start >= stop:
                break
            own = chunks[start:stop].astype(np.uint32) << np.uint32(8 * depth)
            if out is None:
                out, spread = own, np.arange(stop - start)
            else:
                out[spread] |= own
            first = start >> 3
            more = np.unpackbits(bits[first : (stop + 7) >> 3], bitorder="little")[start - 8 * first :][: stop - start] == 1
            spread = spread[more]
            start = int(_rank(bits, ranks, np.array([start]))[0])
            stop = start + len(spread)
        return np.zeros(0, np.uint32) if out is None else out


def _rank(bits: np.ndarray, ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many bits are set before each place of ``at``."""
    block = at // _RANK_BLOCK
    out = ranks[block].astype(np.int64)
    first, width = block * (_RANK_BLOCK // 8), (at >> 3) - block * (_RANK_BLOCK // 8)
    for k in range(int(width.max(initial=0))):
        inside = width > k
        out[inside] += np.bitwise_count(bits[first[inside] + k])
    return out + np.bitwise_count(bits[np.minimum(at >> 3, len(bits) - 1)] & ((1 << (at & 7)) - 1).astype(np.uint8))


class _Encoder:
    """The tokenizers library behind a memory of recent phrases.

    New phrases go to the library in long runs, and the ids are dealt back to
    them by the number of bytes that each id stands for.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        ids = self.tokenizer.get_vocab(with_added_tokens=True)
        self.lengths = np.zeros(max(ids.values()) + 1, np.int64)
        for token, i in ids.items():
            # A byte-level vocabulary spells every byte with one letter.
            self.lengths[i] = len(special[i].encode()) if i in special else len(token)
        #: Marks that always begin a new token after a letter.
        self.marks = "".join(c for c in string.punctuation if not any(c in token for token in special.values()))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [phrases(text) for text in texts]
        wanted = set().union(*cut)
        if len(self.known) > MEMORY:
            self.known = {p: self.known[p] for p in wanted if p in self.known}
        known = self.known
        new = wanted.difference(known)
        marked = {p: word for p in new if (word := p.rstrip(self.marks)) != p and "A" <= word[-1:] <= "z" and word[-1].isalpha()}
        self._learn((new.difference(marked) | set(marked.values()) | {p[len(word) :] for p, word in marked.items()}).difference(known))
        for p, word in marked.items():
            known[p] = known[word] + known[p[len(word) :]]
        out = [b"".join([known[p] for p in own]) for own in cut]
        for p in [p for p in new if len(p) > 64]:
            del known[p]
        return out

    def _learn(self, new: set[str]) -> None:
        """Encode phrases; those that begin with a space and a word can stand in one run."""
        runs: list[list[str]] = [[]]
        for p in new:
            if len(p) > 1 and p[0] == " " and not p[1].isspace() and not p[-1].isspace():
                if len(runs[-1]) == RUN_PHRASES:
                    runs.append([])
                runs[-1].append(p)
            else:
                runs.insert(0, [p])
        encodings = self.tokenizer.encode_batch_fast(["".join(run) for run in runs], add_special_tokens=False)
        for run, encoding in zip(runs, encodings, strict=True):
            ids = np.array(encoding.ids, np.uint32)
            ends = np.cumsum([len(p.encode()) for p in run])
            places = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right")).tolist()
            packed, at = ids.tobytes(), 0
            for p, end in zip(run, places, strict=True):
                self.known[p] = packed[at:end]
                at = end


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> _Encoder:
    return _Encoder(vocabulary)


def write_tokens(docs: DataFrame, vocabulary_file: str, folder: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode ``docs`` (doc_id, text) and write them as a token store into the new folder ``folder``.

    ``end_id`` is appended to every document.  A null text counts as empty.
    Rows that repeat a doc_id stand next to each other.  Each task writes one
    range of doc_ids, so the files, read in name order, are in doc_id order.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        codes: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(codes), np.uint32)
            levels = [dict(zip(("chunks", "more", "ranks"), (x.tobytes() for x in level), strict=True)) for level in DirectCodes.of(tokens).levels]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                    pa.array([[len(c) // 4 for c in codes]], pa.list_(pa.int64())), pa.array([levels], pa.list_(_LEVEL)),
                ],
                ["part", "start_in_part", "doc_ids", "sizes", "levels"],
            )

        for batch in batches:
            for own in blocks(batch, "text"):
                for doc_id, code in zip(own.column("doc_id").to_pylist(), encoder.encode([t or "" for t in own.column("text").to_pylist()]), strict=True):
                    ids.append(doc_id)
                    codes.append(code + end)
                    held += len(code) // 4 + 1
                    if held >= SEGMENT_TOKENS:
                        yield segment()
                        start, held, ids, codes = start + held, 0, [], []
        if ids:
            yield segment()

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _SEGMENT).write.parquet(folder)


def _levels(value) -> DirectCodes:
    return DirectCodes([
        (np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["more"], np.uint8), np.frombuffer(x["ranks"], np.uint32)) for x in value
    ])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every document of a token store, from its files.

    start counts the ids of all documents before it; ids_crc32 is of the ids
    as little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(folder)
    sizes = store.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    before, offsets = 0, []
    for row in sizes:
        offsets.append((row["part"], before))
        before += row["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes = _levels(batch.column("levels")[row].as_py())
                lengths = np.array(batch.column("sizes")[row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                tokens = codes.slice(0, int(ends[-1])).astype("<u4")
                sums = [zlib.crc32(tokens[b - n : b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_ids")[row].values, pa.array(ends - lengths + batch.column("start_in_part")[row].as_py() + batch.column("before")[row].as_py()),
                        pa.array(lengths), pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # One row for each task that wrote the store.
    starts = F.broadcast(spark.createDataFrame(offsets, "part int, before long"))
    return store.join(starts, "part").select("before", "start_in_part", "doc_ids", "sizes", "levels").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def read_tokens(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """doc_id, position, token for the distinct rows of ``wanted`` (doc_id, position from 0).

    Only the wanted tokens are decoded, whatever else their segments hold.
    The end id is the last position.  Positions outside a document and unknown or null
    doc_ids give no row; a doc_id that was stored twice gives a row for each.
    """
    store = spark.read.parquet(folder)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = np.array(batch.column("sizes")[row].as_py(), np.int64)
                own = [np.full(len(sizes), batch.column(name)[row].as_py()) for name in ("part", "start_in_part")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[0], pa.int32()), pa.array(own[1]), batch.column("doc_ids")[row].values, pa.array(sizes), pa.array(np.cumsum(sizes) - sizes)],
                    ["part", "start_in_part", "doc_id", "size", "first"],
                )

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked = pa.array(batch.column("asked")[row].as_py())
                tokens = _levels(batch.column("levels")[row].as_py()).take(asked.field("place").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [asked.field("doc_id"), asked.field("position"), pa.array(tokens.astype(np.int64))], ["doc_id", "position", "token"]
                )

    documents = store.select("part", "start_in_part", "doc_ids", "sizes").mapInArrow(
        locate, "part int, start_in_part long, doc_id long, size long, first long"
    )
    rows = wanted.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("position").cast("long").alias("position")).distinct()
    # No longer than the segment, as every place in it is asked for once.
    asked = (
        rows.join(documents, "doc_id").where("position >= 0 and position < size")
        .groupBy("part", "start_in_part")
        .agg(F.collect_list(F.struct("doc_id", "position", (F.col("first") + F.col("position")).alias("place"))).alias("asked"))
    )
    return store.select("part", "start_in_part", "levels").join(asked, ["part", "start_in_part"]).select("levels", "asked").mapInArrow(
        take, "doc_id long, position long, token long"
    )
