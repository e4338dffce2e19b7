"""The categorisation job: tag words -> stems -> clusters -> labels -> video categories."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tagscope.operators import clustering, labels, tokens
from tagscope.session import materialize

METHODS = ("frequency", "mllib")


@dataclass
class Categorization:
    video_stems: DataFrame  # id, stem, token
    clusters: DataFrame  # id, stem, category_code
    candidates: DataFrame  # category_code, rank, token, score
    labels: DataFrame  # category_code, category
    video_categories: DataFrame  # id, category_code, category


def categorize(
    records: DataFrame,
    stop_words: DataFrame,
    k: int = clustering.DEFAULT_K,
    method: str = "frequency",
    terms: Sequence[str] = tokens.DOMAIN_TERMS,
    candidates: int = labels.CANDIDATES,
) -> Categorization:
    """Group videos into k labelled categories by their tag words.

    ``records`` are element rows with id and tags.  The stem table is
    materialised, since clustering, scoring and labelling all read it; so
    are MLlib's clusters, whose vectors would otherwise be rebuilt.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    stems = materialize(tokens.video_stems(records, stop_words, terms), "video_stems")
    if method == "frequency":
        # A broadcast join of k-1 rows onto the stem table: cheap to recompute.
        clusters = clustering.frequency_clusters(stems, k)
    else:
        clusters = clustering.mllib_clusters(stems, k)
    cands = labels.rank_label_candidates(stems, clusters, candidates)
    named = labels.label_clusters(cands)
    return Categorization(stems, clusters, cands, named, labels.video_categories(clusters, named))
