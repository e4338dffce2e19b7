"""Language identification in two steps: the language family, then the language within it.

Both steps use linear support vector machines on frequencies of hashed byte
trigrams: one against the rest for families, and one for each pair of closely
related languages, whose votes decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.llm.hashing import blocks, text_bytes
from tagscope.llm.linear import sigmoid, support_vector_machine
from tagscope.session import materialize

#: Families of common language codes; any other code is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
#: Training documents taken of each language.
TRAINING_DOCUMENTS = 500
UNDETERMINED = "und"

_FEATURE_BITS = 12
_FEATURES = 1 << _FEATURE_BITS
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 0x20
_LETTER = regex.compile(r"\p{L}")


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every byte trigram of a column, A-Z folded, and the n + 1 row offsets into them."""
    data, ends = text_bytes(texts)
    low = _LOWER[data]
    if len(low) < 3:
        return np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    code = low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)
    feature = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - _FEATURE_BITS)
    own = np.ones(len(feature), bool)
    inner = ends[1:-1]
    for back in (1, 2):
        at = inner - back
        own[at[(at >= 0) & (at < len(own))]] = False
    places = np.concatenate([[0], np.cumsum(own)])
    return feature[own].astype(np.int64), places[np.minimum(ends, len(own))]


def _sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            features, offsets = _trigrams(part.column("text"))
            rows = [(np.bincount(features[a:b], minlength=_FEATURES) / max(1, b - a)).astype(np.float32) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in rows])], ["lang", "frequencies"])


class LanguageModel:
    """Weights of the family and pair classifiers, one column each."""

    def __init__(self, languages: list[str], x: np.ndarray, labels: np.ndarray):
        self.languages = languages
        self.families = sorted({family_of(code) for code in languages})
        own = np.array([self.families.index(family_of(code)) for code in languages])
        self.members = [np.flatnonzero(own == f).tolist() for f in range(len(self.families))]
        self.pairs = [pair for members in self.members for pair in combinations(members, 2)]
        scale = 1 / max(1e-9, float(np.sqrt((x**2).sum(axis=1)).mean()))
        x = x * scale
        fits = [support_vector_machine(x, own[labels] == f) for f in range(len(self.families))] if len(self.families) > 1 else [np.zeros(_FEATURES + 1)]
        for a, b in self.pairs:
            rows = (labels == a) | (labels == b)
            fits.append(support_vector_machine(x[rows], labels[rows] == a))
        fits = np.array(fits).T
        self.weights, self.constants = (fits[:-1] * scale).astype(np.float32), fits[-1]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The index of each text's language and a score from 0 to 1."""
        features, offsets = _trigrams(texts)
        length = np.maximum(1, np.diff(offsets))
        margins = np.stack([_sum_rows(column[features], offsets) / length for column in self.weights.T], axis=1) + self.constants
        family = margins[:, : len(self.families)].argmax(axis=1)
        chance = sigmoid(2 * margins)
        votes = np.zeros((len(texts), len(self.languages)))
        for k, (a, b) in enumerate(self.pairs, len(self.families)):
            # A vote for the winner; the sum of chances breaks ties.
            votes[:, a] += (margins[:, k] >= 0) + 0.01 * chance[:, k]
            votes[:, b] += (margins[:, k] < 0) + 0.01 * (1 - chance[:, k])
        best, score = np.zeros(len(texts), np.int64), np.ones(len(texts))
        for f, members in enumerate(self.members):
            rows = np.flatnonzero(family == f)
            best[rows] = np.array(members)[votes[np.ix_(rows, members)].argmax(axis=1)]
            if len(self.families) > 1:
                score[rows] = chance[rows, f]
        for k, (a, b) in enumerate(self.pairs, len(self.families)):
            score = np.where(best == a, np.minimum(score, chance[:, k]), np.where(best == b, np.minimum(score, 1 - chance[:, k]), score))
        return best, score


def fit(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Train on ``labelled`` (doc_id, text, lang): at most ``per_language`` documents of each language.

    They are chosen by a hash of doc_id and text.  Rows without text or lang
    teach nothing; without any other row there is no model.
    """
    order = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = (
        labelled.where("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("order"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
        .select("doc_id", "lang").distinct()
    )
    chosen = materialize(chosen, "language")
    # Bounded by per_language and the number of languages.
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "lang")
    rows = materialize(texts.mapInArrow(_count_features, "lang string, frequencies binary"), "language").toArrow()
    if not rows.num_rows:
        return None
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    x = np.frombuffer(b"".join(rows.column("frequencies").to_pylist()), np.float32).reshape(len(names), _FEATURES)
    return LanguageModel(languages, x, np.array([languages.index(n) for n in names]))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score for every row of ``docs`` (doc_id, text), from the whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in blocks(batch, "text"):
                texts = part.column("text")
                has_letter = np.array([t is not None and _LETTER.search(t) is not None for t in texts.to_pylist()]) & (known is not None)
                best, score = known.predict(texts) if known else (np.zeros(len(texts), int), np.zeros(len(texts)))
                names = [known.languages[i] if ok else UNDETERMINED for i, ok in zip(best.tolist(), has_letter.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(names), pa.array(np.where(has_letter, score, 0.0))], ["doc_id", "lang_pred", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy: a third of all, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
