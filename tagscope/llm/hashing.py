"""Stable 64-bit hashes of words and word windows, computed on whole Arrow columns.

A word's hash is a polynomial over its bytes, so the hashes of all words of a
block come from one running sum instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters; other scripts' bytes count as letters.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = _powers(_BASE, _BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 row offsets into them; nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def blocks(batch: pa.RecordBatch, text: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``max_bytes`` of text each; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    _, ends = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def word_hashes(
    texts: pa.Array, lower: bool = False, letters: bool = False, prefix: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a column, in order, and the number of words of each row.

    ``lower`` folds the letters A-Z first.  ``letters`` splits at every ASCII
    character but letters instead of at white space, and ``prefix`` hashes
    only so many bytes of each word.  Null and empty texts have no words.
    """
    data, ends = text_bytes(texts)
    n = len(data)
    space = np.ones(n + 2, bool)
    space[1:-1] = (_NO_LETTER if letters else _SPACE)[data]
    inside = ~space[1:-1]
    breaks = np.zeros(n + 1, bool)
    breaks[ends] = True
    starts = np.flatnonzero(inside & (space[:-2] | breaks[:-1]))
    stops = np.flatnonzero(inside & (space[2:] | breaks[1:])) + 1
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, base + _BLOCK, "right")))
        part = data[base : stops[j - 1]]
        long = len(part) > _BLOCK
        powers = _powers(_BASE, len(part)) if long else _POWERS[: len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[part] if lower else part] * powers, out=total[1:])
        at = starts[i:j] - base
        to = stops[i:j] - base if prefix is None else np.minimum(stops[i:j] - base, at + prefix)
        out[i:j] = (total[to] - total[at]) * (_INVERSE[at] if not long else np.uint64(1))
        i = j
    return mix(out), np.diff(np.searchsorted(starts, ends))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive values; shorter input gives none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n] + np.uint64(size)
    for k in range(1, size):
        out = out * _STEP + words[k : n + k]
    return mix(out)


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as signed integers, as Spark stores them."""
    return x.view(np.int64)
