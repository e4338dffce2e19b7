"""Byte-pair encoding in linear time, and decoding through an offset table.

An encoding is a sequence of tokens in which every neighbouring pair is
compatible: the pair's own bytes would be split at the same place.  The
encoder takes the longest token at each position, found with an Aho-Corasick
automaton, and steps back to shorter ones where a pair is not compatible.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagscope.llm.hashing import blocks

#: The split that byte-level vocabularies of this kind are made with.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between other characters always begins a new piece, whatever surrounds it.
PHRASE = regex.compile(r"(?<=\S)(?= \S)")
#: Encoded phrases, about 200 bytes each, that a worker remembers before it forgets all but those in use.
MEMORY = 500_000
#: Longer phrases and pieces are encoded one by one and not remembered.
LONG = 64
_PAIRS = 1 << 21
_BORDER = 256


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def phrases(text: str) -> list[str]:
    """``text`` cut before each single space that stands between two other characters.

    The parts can be encoded one by one.  They are mostly words with their
    leading space, so that few of them are new.
    """
    if not text:
        return []
    parts = text.split(" ")
    if len(parts) == 1:
        return parts
    if not all(parts) or text[0] in _BREAKS or text[-1] in _BREAKS or any(c in text and (c + " " in text or " " + c in text) for c in _BREAKS):
        return PHRASE.split(text)
    return [parts[0], *[" " + p for p in parts[1:]]]


#: All white space but the plain space; none lies beyond U+3000.
_BREAKS = [c for c in map(chr, range(0x3001)) if c != " " and regex.match(r"\s", c)]


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairTable:
    """Whether the bytes of two tokens together are encoded as just these two.

    They are not if at some point of building both, the tokens that meet at
    the border merge first.  Of equal merges the left one comes first.  The
    table holds the pairs asked for lately, each in the one slot that its
    hash names.
    """

    def __init__(self, ranks: dict[tuple[int, int], int], parts: dict[int, tuple[int, int, int]]):
        self.ranks = ranks
        #: The merge that makes each token: its rank, the left and the right part.
        self.parts = parts
        self.pairs = np.full(_PAIRS, -1, np.int64)
        self.fits = np.zeros(_PAIRS, bool)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each token of ``left`` fits the one of ``right`` at its place."""
        pairs = left << 32 | right
        slots = (pairs * 0x1E3779B97F4A7C15 >> 40) & (_PAIRS - 1)
        out = self.fits[slots]
        missing = np.flatnonzero(self.pairs[slots] != pairs)
        if len(missing):
            new, places = np.unique(pairs[missing], return_inverse=True)
            out[missing] = np.array([self.compatible(p >> 32, p & 0xFFFFFFFF) for p in new.tolist()])[places]
            self.pairs[slots[missing]] = pairs[missing]
            self.fits[slots[missing]] = out[missing]
        return out

    def compatible(self, a: int, b: int) -> bool:
        ranks, parts = self.ranks, self.parts
        a_ends = b_ends = len(ranks)
        whole = (-1, -1, -1)
        # Both tokens are taken apart again, the latest merge first.
        while True:
            a_made, _, a_right = parts.get(a, whole)
            b_made, b_left, _ = parts.get(b, whole)
            rank = ranks.get((a, b))
            if rank is not None and a_made < rank < a_ends and b_made < rank <= b_ends:
                return False
            if a_made < 0 and b_made < 0:
                return True
            if a_made >= b_made:
                a, a_ends = a_right, a_made
            if b_made >= a_made:
                b, b_ends = b_left, b_made


class Codec:
    """Encoder and decoder for a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = _byte_letters()
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.spelled: list[bytes] = [b""] * size
        for token, i in ids.items():
            self.spelled[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.spelled[i] = token.encode()
        ranks: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]):
            ranks[ids[a], ids[b]] = rank
            parts.setdefault(ids[a + b], (rank, ids[a], ids[b]))
        #: The longest token of one or two letters by both letters; _BORDER is no letter of a token.
        self.short = np.full((_BORDER + 1, _BORDER + 1), -1)
        self.automaton = ahocorasick.Automaton()
        for i in sorted(ids.values(), key=lambda i: len(self.spelled[i])):
            word = self.spelled[i]
            if len(word) == 1:
                self.short[word[0]] = i
            elif i in parts and len(word) == 2:
                self.short[word[0], word[1]] = i
            elif i in parts:
                self.automaton.add_word(word.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.lengths = np.array([len(word) for word in self.spelled])
        by_bytes = {self.spelled[i]: i for i in ids.values()}
        #: The longest token that begins each token without being it, or -1.
        self.shorter = np.array([next((by_bytes[w[:n]] for n in range(len(w) - 1, 0, -1) if w[:n] in by_bytes), -1) for w in self.spelled])
        self.pairs = PairTable(ranks, parts)
        self.known: dict[str, bytes] = {}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.bytes_table = _offset_table(self.spelled)
        self.digits_table = _offset_table([b"%d," % i for i in range(size)])

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of pieces of the split, and where those of each piece end.

        All pieces advance together, a token at a time.
        """
        spelled = [piece.encode() for piece in pieces]
        letters = chr(_BORDER).join([piece.decode("latin-1") for piece in spelled]) + 2 * chr(_BORDER)
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        ends = np.cumsum(sizes + 1) - 1
        codes = np.frombuffer(letters.encode("utf-16-le"), np.uint16)
        longest = np.append(self.short[codes[:-1], codes[1:]], -1)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(letters)), np.int64).reshape(-1, 2)
        # Of the matches that begin at a place, the longest ends last.
        longest[found[:, 0] - self.lengths[found[:, 1]] + 1] = found[:, 1]
        taken, came_from, dead = np.full(len(letters), -1), np.full(len(letters), -1), np.zeros(len(letters), bool)
        at = ends - sizes
        at, ends_left = at[sizes > 0], ends[sizes > 0]
        token, before = longest[at], np.full(len(at), -1)
        while len(at):
            after = at + self.lengths[token]
            fits = ~dead[after]
            asked = np.flatnonzero(fits & (before >= 0))
            fits[asked] = self.pairs.look_up(before[asked], token[asked])
            taken[at[fits]] = token[fits]
            came_from[after[fits]] = at[fits]
            shorter = self.shorter[token]
            before = np.where(fits, token, before)
            at = np.where(fits, after, at)
            token = np.where(fits, longest[at], shorter)
            stuck = np.flatnonzero(~fits & (shorter < 0))
            if len(stuck):
                # Nothing fits here, so the token before has to end elsewhere.
                dead[at[stuck]] = True
                back = came_from[at[stuck]]
                at[stuck], token[stuck] = back, taken[back]
                taken[back] = -1
                earlier = came_from[back]
                before[stuck] = np.where(earlier >= 0, taken[earlier], -1)
            going = at < ends_left
            if not going.all():
                at, token, before, ends_left = at[going], token[going], before[going], ends_left[going]
        return taken[taken >= 0].astype(np.uint32), np.cumsum(taken >= 0)[ends]

    def _learn(self, new: set[str]) -> None:
        """Encode phrases; the strings of special tokens become these tokens."""
        plain, pieces, counts = [], [], []
        for phrase in new:
            if self.cut and self.cut.search(phrase):
                parts = [part for part in self.cut.split(phrase) if part]
                self._learn({part for part in parts if part not in self.special})
                self.known[phrase] = b"".join([np.uint32(self.special[p]).tobytes() if p in self.special else self.known[p] for p in parts])
            else:
                own = SPLIT.findall(phrase)
                plain.append(phrase)
                pieces += own
                counts.append(len(own))
        if plain:
            ids, ends = self.encode_pieces(pieces)
            packed, at = ids.tobytes(), 0
            for phrase, end in zip(plain, (4 * ends[np.cumsum(counts) - 1]).tolist(), strict=True):
                self.known[phrase] = packed[at:end]
                at = end

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        cut = [phrases(text) for text in texts]
        wanted = set().union(*cut)
        if len(self.known) > MEMORY:
            self.known = {p: self.known[p] for p in wanted if p in self.known}
        new = wanted.difference(self.known)
        self._learn(new)
        known = self.known
        out = [np.frombuffer(b"".join([known[p] for p in own]), np.uint32) for own in cut]
        for p in [p for p in new if len(p) > LONG]:
            del known[p]
        return out

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return _gather(ids, *self.bytes_table).decode("utf-8", "replace")


def _offset_table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All entries in one run of bytes, and where each begins; the last offset ends them."""
    return np.frombuffer(b"".join(entries), np.uint8), np.concatenate([[0], np.cumsum([len(e) for e in entries])])


def _gather(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, block: int = 1 << 16) -> bytes:
    """The entries of ``ids`` one after another."""
    out = []
    for first in range(0, len(ids), block):
        own = ids[first : first + block]
        starts = offsets[own]
        lengths = offsets[own + 1] - starts
        ends = np.cumsum(lengths)
        out.append(data[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)].tobytes())
    return b"".join(out)


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 and ids for every row of ``docs`` (doc_id, text).

    ids_sha256 is of the decimal ids joined by commas, decoded_sha256 of the
    text that the ids decode to.  A null text counts as empty, which has no
    tokens.  Rows may repeat; each is encoded.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, sums, decoded = codec.encode_all([text or "" for text in part.column("text").to_pylist()]), [], []
                for own in ids:
                    sums.append(hashlib.sha256(_gather(own, *codec.digits_table)[:-1]).hexdigest())
                    decoded.append(hashlib.sha256(codec.decode(own).encode()).hexdigest())
                sizes = np.array([len(x) for x in ids], np.int64)
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(sums), pa.array(decoded), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).view(np.int32)))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    )
