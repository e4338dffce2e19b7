"""Hard negatives, shared lines and phrase collocations against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.llm import hard_negatives, lines, phrases, queries
from tests.conftest import assert_same_rows, data_root, duck_rows, spark_rows

VECTORS = "vec_id long, embedding array<double>, label int, rank string, part string"
DOCUMENTS = "doc_id long, text string, lang string, keep string, n_lines string"


def vector_rows() -> list[tuple]:
    """Made-up vectors: ties, a repeated row, short and empty ones, and some that cannot take part."""
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1.5) for _ in range(7)], rng.randint(0, 2)) for i in range(300)]
    rows += [(300 + i, rows[10][1], i % 3) for i in range(30)]
    rows += [rows[20], (400, [0.5, 1.0], 1), (401, [], 1), (410, None, 1), (420, [1.0, None], 1), (430, [math.nan], 0)]
    rows += [(440, [math.inf], 0), (450, [1.0] * 7, None), (None, [1.0] * 7, 1)]
    return [(*r, "x", None) for r in rows]


def mined(rows: list[tuple], scale: int) -> set[tuple]:
    whole = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole[vec_id] = ([math.floor(scale * x) for x in vector], label)
    out = set()
    for anchor, (vector, label) in whole.items():
        if anchor % 10:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (v, _) in whole.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if whole[i][1] == label][:5]:
            wanted = [i for i in order if whole[i][1] != label and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            out |= {(anchor, positive, k, i, scores[positive], scores[i]) for k, i in enumerate(wanted[:10], 1)}
    return out


@pytest.mark.parametrize("scale", [256, 1 << 28])  # fields that fit a double, and fields that do not
def test_hard_negatives_equal_all_scores(spark, scale):
    rows = vector_rows()
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, scale=scale, block_rows=40)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == mined(rows, scale)


def test_packed_scores_are_exact_at_every_width():
    rng = np.random.default_rng(1)
    for bits in (1, 8, 20, 26, 40):
        a, c = (rng.integers(-(1 << bits), 1 << bits, (n, 5)).astype(float) for n in (3, 11))
        exact = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in c] for v in a]
        clipped = np.clip(np.array(exact, object), -(2**63), 2**63 - 1).astype(np.int64)
        assert (hard_negatives.packed_scores(a, c) == clipped).all()


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def line_documents() -> list[tuple]:
    """Made-up texts: one line on every third document, shared and short lines, and odd texts."""
    rng = random.Random(8)
    pool = [f"Line number {i} of a shared passage" for i in range(40)]
    texts = []
    for i in range(400):
        own = [f"own line {i} {k}" for k in range(rng.randint(0, 3))] + rng.sample(pool, rng.randint(0, 3))
        if i % 3 == 0:
            own += ["\t ALL Rights Reserved\r", "all rights reserved"]
        rng.shuffle(own)
        texts.append("\n".join([*own, *rng.choice([[], ["short"], ["", ""], ["ÉCOLE ÉLÉMENTAIRE"], ["école élémentaire"]])]))
    texts += [None, "", "\n", "\n\n", " " * 50, "x" * 300_000, "x" * 300_000 + "\n", "nbsp line "]
    return [(3 * i, t, None, "x", "y") for i, t in enumerate(texts)]


def kept_lines(rows: list[tuple]) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\f\r").translate(lower)

    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    out = set()
    for doc_id, text, *_ in rows:
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if len(key(line)) < 10 or first[key(line)] == doc_id]
        out.add((doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("tasks", [1, 8, 61])
def test_shared_lines_stay_in_the_first_document(spark, tasks):
    rows = line_documents()
    docs = spark.createDataFrame([*rows, rows[3], (None, "All rights reserved", None, None, None)], DOCUMENTS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)  # ranges are cut inside the most common line
    try:
        bitmaps = lines.line_bitmaps(docs)
        assert bitmaps.count() == len(rows)
        got = {tuple(r) for r in lines.kept_texts(docs, bitmaps).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == kept_lines(rows)


def test_phrases_equal_a_direct_count(spark):
    rng = random.Random(2)
    common = [[rng.choice("abcdefg") * rng.randint(1, 2) for _ in range(rng.randint(2, 7))] for _ in range(12)]
    texts = []
    for _ in range(300):
        parts = [rng.choice(common) if rng.random() < 0.7 else [rng.choice("uvwxyz")] for _ in range(rng.randint(0, 12))]
        texts.append(rng.choice([" ", "\t", "  ", ". ", "\n"]).join(" ".join(p) for p in parts))
    texts += [None, "", " .,; ", "é É é", "a a a a a a a a", "Za " * 5000]
    rows = [(1, t, [None, "en", "und", "fr"][i % 4], None, None) for i, t in enumerate(texts)]  # null and und are one language
    got = phrases.collocations(spark.createDataFrame(rows, DOCUMENTS).repartition(5), min_count=6, top=50)

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in counts.items() if n >= 6}
    expected = set()
    for lang in totals:
        scored = []
        for (own, *p), a in frequent.items():
            longer = [q for q, n in frequent.items() if q[0] == lang and len(q) - 1 > len(p) and n >= a]
            inside = any(list(q[i : i + len(p)]) == p for q in longer for i in range(1, len(q) - len(p) + 1))
            if own != lang or len(p) < 2 or inside:
                continue
            cuts = [(1000 * a * totals[lang] // (frequent[lang, *p[:k]] * frequent[lang, *p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), frequent[lang, *p[:k]], frequent[lang, *p[k:]]))
        expected |= {(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:50], 1)}
    assert expected and {tuple(r) for r in got.collect()} == expected


def test_no_documents_give_no_lines_and_no_phrases(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert lines.kept_texts(empty, lines.line_bitmaps(empty)).count() == 0
    assert phrases.collocations(empty).count() == 0


def documents_view(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    return con


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [(queries.texts_without_shared_lines, lines.DEDUPLICATED_LINES_SQL), (queries.phrase_collocations, phrases.COLLOCATIONS_SQL)],
)
def test_queries_equal_their_sql(spark, query, sql, folder):
    tables = f"{data_root()}/{folder}"
    assert_same_rows(spark_rows(query(spark, tables)), duck_rows(documents_view(tables), sql))


def test_digests_are_of_the_kept_text(spark, tmp_path):
    rows = line_documents()[:50]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in queries.texts_without_shared_lines(spark, str(tmp_path)).collect()}
    assert got == {(d, n, m, hashlib.sha256(t.encode()).hexdigest()) for d, n, m, t in kept_lines(rows)}
