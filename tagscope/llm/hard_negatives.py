"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Vectors are scored by exact integer inner products.  Several candidates are
packed into one wide number, one field for each, so that a single product with
an anchor's component counts for all of them.  Anchors and candidates meet in
blocks of bounded size; only each block's best rows leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagscope.session import materialize

#: Rows of either side that meet in one task at a time.
BLOCK_ROWS = 1 << 14
#: Bits of the whole numbers that a double holds exactly.
_EXACT_BITS = 53
#: Fields of one number if they are too wide for a double and Python's integers take over.
_WIDE_FIELDS = 8
#: Anchors scored at once within a block.
_TILE = 256
_LONG = np.iinfo(np.int64)


def whole_components(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row for each vector; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(lengths) and (lengths == lengths[0]).all():
        return flat.reshape(len(lengths), int(lengths[0]))
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every candidate, from packed products.

    Components are whole numbers.  Both sides are raised by a bias that makes
    them positive, so a field never borrows from its neighbour, and the biases'
    share is taken off again.  Scores beyond 64 bits become the largest or
    smallest long.
    """
    width = max(anchors.shape[1], candidates.shape[1])
    anchors = np.pad(anchors, ((0, 0), (0, width - anchors.shape[1])))
    candidates = np.pad(candidates, ((0, 0), (0, width - candidates.shape[1])))
    if not (len(anchors) and len(candidates) and width):
        return np.zeros((len(anchors), len(candidates)), np.int64)
    low_a, low_c = int(-anchors.min()), int(-candidates.min())
    largest = width * (int(anchors.max()) + low_a) * (int(candidates.max()) + low_c)
    bits = max(1, largest.bit_length())
    exact = bits <= _EXACT_BITS
    kind, fields = (np.float64, _EXACT_BITS // bits) if exact else (object, _WIDE_FIELDS)
    whole = np.int64 if exact else object

    def integers(x: np.ndarray) -> np.ndarray:
        return x.astype(np.int64) if exact else np.frompyfunc(int, 1, 1)(x)

    a, c = integers(anchors), integers(candidates)
    groups = -(-len(c) // fields)
    raised = np.zeros((groups * fields, width), whole)
    raised[: len(c)] = c + low_c
    shifts = np.array([1 << (bits * k) for k in range(fields)], whole)
    packed = (raised.reshape(groups, fields, width) * shifts[None, :, None]).sum(axis=1)
    products = (a + low_a).astype(kind) @ packed.T.astype(kind)
    products = products.astype(whole)
    scores = np.stack([(products >> (bits * k)) & ((1 << bits) - 1) for k in range(fields)], axis=2)
    scores = scores.reshape(len(a), groups * fields)[:, : len(c)]
    scores = scores - low_c * a.sum(axis=1)[:, None] - low_a * c.sum(axis=1)[None, :] - width * low_a * low_c
    return scores if exact else np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)


def _best(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` of ``places`` with the highest scores, ties by smaller id."""
    own = scores[places]
    if len(places) > n:
        least = np.partition(own, len(own) - n)[len(own) - n]
        places, own = places[own >= least], own[own >= least]
    return places[np.lexsort((ids[places], np.invert(own)))][:n]


def _without_repeats(table: pa.Table) -> pa.Table:
    """One row for each vec_id, in ascending order."""
    _, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
    return table.take(pa.array(first))


def _scored(anchors: pa.Table, candidates: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's row number and its scores with all candidates."""
    a = whole_components(anchors.column("embedding").combine_chunks(), scale)
    c = whole_components(candidates.column("embedding").combine_chunks(), scale)
    for first in range(0, len(a), _TILE):
        for row, scores in enumerate(packed_scores(a[first : first + _TILE], c), first):
            yield row, scores


def _positives(scale: int, n: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors, candidates = _without_repeats(anchors), _without_repeats(candidates)
        ids, labels = candidates.column("vec_id").to_numpy(), candidates.column("label").to_numpy()
        own_ids, own_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        found = [np.zeros((3, 0), np.int64)]
        for row, scores in _scored(anchors, candidates, scale):
            best = _best(np.flatnonzero((labels == own_labels[row]) & (ids != own_ids[row])), scores, ids, n)
            found.append(np.stack([np.full(len(best), own_ids[row]), ids[best], scores[best]]))
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(scale: int, n: int, low: int, high: int):
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        anchors, candidates = _without_repeats(anchors), _without_repeats(candidates)
        ids, labels = candidates.column("vec_id").to_numpy(), candidates.column("label").to_numpy()
        own_ids, own_labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        positives = anchors.column("positives").to_pylist()
        found = [np.zeros((5, 0), np.int64)]
        for row, scores in _scored(anchors, candidates, scale):
            others = np.flatnonzero(labels != own_labels[row])
            own = scores[others]
            for positive in positives[row]:
                score = positive["positive_score"]
                inside = (own >= -(-low * score // 100)) & (own <= high * score // 100)
                best = _best(others[inside], scores, ids, n)
                same = [np.full(len(best), x) for x in (own_ids[row], positive["positive_id"], score)]
                found.append(np.stack([*same, ids[best], scores[best]]))
        return pa.table(
            list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        )

    return run


def _meet(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], run, schema: str) -> DataFrame:
    """``run`` on every block of anchors with every block of candidates."""
    own, other = blocks
    keys = ["anchor_block", "candidate_block"]

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = anchors.select("*", block(own).alias(keys[0]), every(other).alias(keys[1]))
    # Aliases keep the two sides apart where both come from one table.
    right = candidates.select(*[F.col(c).alias(c) for c in candidates.columns], block(other).alias(keys[1]), every(own).alias(keys[0]))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _ranked(rows: DataFrame, keys: list[str], name: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for ``vectors`` (vec_id, embedding, label).

    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores.  Each gets the first ``negatives`` rows of other
    labels that score from ``low`` to ``high`` percent of it, ranked from 1;
    equal scores go by vec_id.  A score is the inner product of the vectors
    times ``scale``, rounded down to whole numbers.

    Rows with a null vec_id, label or vector, or a null or non-finite
    component, take no part.  Missing last components count as zeros.  Rows
    that repeat a vec_id count once.  Anchors without a positive, and
    positives without a negative, give no row.
    """
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~unusable)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks = (max(1, -(-n_anchors // block_rows)), max(1, -(-n_rows // block_rows)))
    anchors, candidates = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    close = _meet(anchors, candidates, blocks, _positives(scale, positives), "anchor_id long, positive_id long, positive_score long")
    close = materialize(_ranked(close, ["anchor_id"], "positive", positives).drop("rank"), "hard_negatives")
    # At most ``positives`` entries for each anchor.
    lists = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _meet(
        anchors.join(lists, "vec_id"), candidates, blocks, _negatives(scale, negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return _ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
