"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another, and each classifier also sees
the chances of the categories before it.  In training these come from models
that have not seen the document (out-of-fold), as they will in use.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagscope.llm.hashing import blocks, signed, word_hashes
from tagscope.llm.linear import logistic_regression, sigmoid
from tagscope.session import materialize

#: Labelled documents that train the models, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 10_000
#: Word features that the models weigh, and how many training documents must have each.
FEATURES = 600
_MIN_DOCUMENTS = 5
_FOLDS = 4
#: Whole words, and their beginnings, which inflected forms share.
_PREFIXES = (None, 4, 6)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of every word (a row for each prefix length) and the words of each text."""
    found = [word_hashes(texts, lower=True, letters=True, prefix=p) for p in _PREFIXES]
    return np.stack([signed(h ^ np.uint64(k)) for k, (h, _) in enumerate(found)]), found[0][1]


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            hashes, counts = _words(part.column("text"))
            ends = np.cumsum(counts)
            rows = [np.unique(hashes[:, b - n : b]) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))], ["doc_id", "features"]
            )


class ToxicityModel:
    """The chosen features, in order, and the weights of each category's classifier."""

    def __init__(self, categories: Sequence[str], features: np.ndarray, x: np.ndarray, labels: np.ndarray):
        self.categories, self.features = list(categories), features
        self.weights: list[np.ndarray] = []
        if not len(x):
            return
        fold = np.arange(len(x)) % _FOLDS
        for k in range(len(categories)):
            positive = labels[:, k] == 1
            self.weights.append(logistic_regression(x, positive))
            if k + 1 < len(categories):
                chance = np.empty(len(x))
                for f in range(_FOLDS):
                    out = fold == f
                    chance[out] = _chance(x[out], logistic_regression(x[~out], positive[~out])) if not out.all() else 0.5
                x = np.hstack([x, chance[:, None].astype(np.float32)])

    def predict(self, x: np.ndarray) -> list[np.ndarray]:
        out = []
        for w in self.weights:
            out.append(_chance(x, w))
            x = np.hstack([x, out[-1][:, None]])
        return out


def _chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return sigmoid(x @ w[:-1] + w[-1])


def fit(docs: DataFrame, labels: DataFrame, categories: Sequence[str], limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id and a 0/1 column for each category).

    At most ``limit`` labelled documents are used.  Rows with a null label or
    text teach nothing; without any other row the model
    gives every text the chance 0.  Features
    are the words most unevenly spread over a category.
    """
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    chosen = materialize(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit), "toxicity")
    # Bounded by limit.
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id")
    rows = materialize(texts.mapInArrow(_distinct_features, "doc_id long, features array<long>").join(F.broadcast(chosen), "doc_id"), "toxicity")
    total = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in categories]).first()
    if not total["n"]:
        return ToxicityModel(categories, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros((0, len(categories))))
    spread = rows.select(F.explode("features").alias("feature"), *categories).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]
    ).where(F.col("n") >= _MIN_DOCUMENTS)
    uneven = [F.abs(F.col(c) - F.col("n") * total[c]) / F.sqrt(F.col("n") * (total[c] * (1 - total[c]) + 1e-6)) for c in categories]
    each = FEATURES // len(categories)
    best = {row[0] for u in uneven for row in spread.orderBy(u.desc(), "feature").limit(each).select("feature").collect()}
    features = np.array(sorted(best), np.int64)
    wanted = F.array_intersect("features", F.lit(features.tolist()).cast("array<long>")) if best else F.array().cast("array<long>")
    sample = rows.select(wanted.alias("features"), *categories).toArrow()
    x = np.zeros((sample.num_rows, len(features)), np.float32)
    for row, own in enumerate(sample.column("features").to_pylist()):
        x[row, np.searchsorted(features, own)] = 1
    return ToxicityModel(categories, features, x, np.stack([sample.column(c).to_numpy() for c in categories], axis=1))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and each category's chance for every row of ``docs`` (doc_id, text), from the whole text.

    A text without a word has the chance 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    categories = model.categories

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in blocks(batch, "text"):
                chances = [np.zeros(part.num_rows)] * len(categories)
                if len(known.features):
                    hashes, counts = _words(part.column("text"))
                    x = np.zeros((part.num_rows, len(known.features)), np.float32)
                    owner = np.repeat(np.arange(part.num_rows), counts)
                    for own in hashes:
                        place = np.minimum(np.searchsorted(known.features, own), len(known.features) - 1)
                        hit = known.features[place] == own
                        x[owner[hit], place[hit]] = 1
                    chances = [np.where(counts > 0, c, 0.0) for c in known.predict(x)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *[pa.array(c.astype(np.float64)) for c in chances]], ["doc_id", *categories])

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(["doc_id long", *[f"`{c}` double" for c in categories]]))
