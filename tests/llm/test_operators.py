"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagscope.llm import bpe, fingerprints, language, line_quality, mixing, near_duplicates, repeats, sharding, token_store, toxicity
from tagscope.session import new_run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, shard string"


def corpus() -> list[tuple]:
    """Made-up texts: a group of near copies, exact copies, shared passages, and odd rows."""
    rng = random.Random(3)

    def word() -> str:
        return "".join(rng.choices("abdeghilmnorstu", k=rng.randint(1, 9)))

    base = [word() for _ in range(120)]
    passage = [word() for _ in range(30)]
    texts = [" ".join(base)] * 4 + [None, None, "", " \n\t", "one", "One", "a b c", "x " * 3000, "\x1c é 日本 🙂"]
    for edits in (1, 1, 2, 2, 3, 5, 20):
        copy = list(base)
        for at in rng.sample(range(120), edits):
            copy[at] = word()
        texts.append(" ".join(copy).upper() if edits == 2 else " ".join(copy))
    for _ in range(25):
        own = [word() for _ in range(rng.randint(5, 80))]
        at = rng.randint(0, len(own))
        texts.append(" ".join(own[:at] + rng.choice([[], passage]) + own[at:]) + rng.choice(["", "\nAll rights reserved 2020", " .\n\n"]))
    return [(3 * i + 1, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or ""), "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_WEIGHT", 1500)  # several parts for the large group
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(lower))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    found = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {(d, len(sets[d]), group[d], group[d] == d) for d in sets}


def test_repeated_passages_equal_brute_force(docs, rows):
    first = {}
    texts = {d: WORD.findall(t or "") for d, t, *_ in rows}
    for d in sorted(texts):
        for i in range(len(texts[d]) - 12):
            first.setdefault(tuple(texts[d][i : i + 13]), d)
    expected = set()
    for d, words in texts.items():
        gone = {i + k for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < d for k in range(13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.add((d, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert {tuple(r) for r in repeats.remove_repeats(docs).drop("kept_text").collect()} == expected


def test_quality_measures_equal_brute_force(docs, rows):
    for r in line_quality.judge(docs).collect():
        text = next(x[1] for x in rows if x[0] == r.doc_id) or ""
        words, windows = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_boilerplate_lines_go_and_depleted_documents_are_rejected(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(12)]
    notice = "All rights reserved by this made-up site, whose notice stands below each of its short pages"
    rows = [(i, f"{own[i]}\n{notice}", "a") for i in range(12)] + [(20, f"{notice}\na b c d e f", "a"), (21, f"{notice}\na b c d e f", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in line_quality.clean(docs).collect()}
    assert cleaned == {i: own[i] for i in range(12)} | {21: rows[-1][1]}


def test_long_boilerplate_lines_go(spark):
    notice = "This made-up notice " + " ".join(f"{'abcdefghijklmnopqrstuvwxyz'[k]}word" for k in range(26))
    own = [" ".join(f"w{i}x{'y' * k}" for k in range(30)) for i in range(15)]
    rows = [(i, f"{text}\n\n{notice}", "a") for i, text in enumerate(own)] + [(20, f"{notice}\na b c", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_quality.clean(docs).collect()} == {i: f"{text}\n" for i, text in enumerate(own)}


def test_texts_that_share_lines_survive_on_a_large_host(spark):
    # Made-up texts: 60 edited copies and 12 clean texts with a common first line, among 400 of one host.
    article = [" ".join(f"l{i}x{k}" for k in range(12)) for i in range(10)]
    rows = [(i, "\n".join([*article[: i % 10], f"edit {'abcdefghij'[i // 10]} here", *article[i % 10 + 1 :]])) for i in range(60)]
    rows += [(i, ("a common first line of nine words or so\n" if i < 72 else "") + " ".join(f"w{i * i}x{'y' * k}" for k in range(25))) for i in range(60, 400)]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in line_quality.clean(docs).collect()} == dict(rows)


def test_encoding_equals_the_tokenizers_library():
    path = bpe.vocabulary_path()
    library, rng = Tokenizer.from_file(path), random.Random(5)
    with open(path, encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    parts = ["a", "th", "ing", " ", "  ", "\n", "\t", "é", "1", "!", "'s", " ", "🙂", "\x85", "\x1f", "<|endoftext|>", "AA", "中"]
    for text in ["", "a" * 3000, *["".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(3000)]]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_token_store_reads_back_every_document(spark, docs, rows):
    folder = new_run_folder(spark, "tests")
    token_store.write_tokens(docs, bpe.vocabulary_path(), folder)
    library, start, expected = Tokenizer.from_file(bpe.vocabulary_path()), 0, []
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_documents(spark, folder).collect())) == expected


def test_store_encoder_equals_the_library_when_it_forgets(monkeypatch):
    monkeypatch.setattr(token_store, "MEMORY", 50)
    path, rng = bpe.vocabulary_path(), random.Random(6)
    with open(path, encoding="utf-8") as file:
        encoder = token_store._Encoder(file.read())
    library = Tokenizer.from_file(path)
    parts = ["a", "th", "ing", " ", " ", "  ", "\n", "é", "1", "!", ",", ".", "_", "^", "'s", "\x85", "<|endoftext|>", "中", "q" * 70]
    for _ in range(100):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(20)]
        expected = [np.array(library.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]
        assert encoder.encode(texts) == expected


def test_direct_codes_give_any_token():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 3000).astype(np.uint32) >> np.arange(3000, dtype=np.uint32) % 20
    codes = token_store.DirectCodes.of(ids)
    places = np.random.default_rng(2).permutation(3000)
    assert (codes.take(places) == ids[places]).all() and (codes.slice(511, 2049) == ids[511:2049]).all()


def test_shards_are_minimax_and_keep_equal_texts_together(docs, rows, monkeypatch):
    monkeypatch.setattr(sharding, "SEGMENTS", 4)
    sizes, groups, slots = Counter(), defaultdict(set), defaultdict(list)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in sharding.shard_by_size(docs, 5).collect():
        assert (r["size"], r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        sizes[r.shard] += r["size"]
        groups[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    ordered = Counter()
    for d in sorted(texts):
        ordered[texts[d]] += len(texts[d].encode()) + 1
    assert max(sizes.values()) == sharding.smallest_capacity(list(ordered.values()), 5)
    assert all(len(g) == 1 for g in groups.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mixing_meets_target_rates(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 3 > 0, "a").alias("source"), F.lit(1).alias("copy"))
    mixed = mixing.mix_sources(docs, {"a": 1.0})
    assert abs(mixed.count() - 6000) < 400 and mixed.where("source is null").count() == 0
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()


def test_fingerprints_of_near_texts_are_near(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = fingerprints.fingerprints(docs, ["doc_id"])
    found = {r.doc_id: (r.high % (1 << 64)) << 64 | r.low % (1 << 64) for r in prints.collect()}
    assert found[1] == found[4] == found[7] and (found[1] ^ found[40]).bit_count() < 30
    pairs = fingerprints.near_fingerprints(prints, prints).count()
    distinct = set(found.values())
    assert pairs == sum((a ^ b).bit_count() <= fingerprints.RADIUS for a in distinct for b in distinct)


def test_fingerprint_search_finds_edited_copies(spark):
    rng = random.Random(11)  # made-up words
    texts = []
    for _ in range(40):
        words = ["".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 9))) for _ in range(300)]
        edited = list(words)
        for at in rng.sample(range(5, 295), 6):  # about 30 of 296 shingles change, a similarity of 0.8
            edited[at] = "edit"
        texts += [" ".join(words), " ".join(edited)]
    prints = fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])
    found = {r.doc_id: (r.high, r.low) for r in prints.collect()}
    pairs = [tuple(r) for r in fingerprints.near_fingerprints(prints, prints.where("doc_id % 2 = 0")).collect()]
    assert len(pairs) == len(set(pairs))
    assert {(*found[i], *found[i + 1]) for i in range(0, 80, 2)} <= set(pairs)


def test_language_and_toxicity_learn_from_labels(spark):
    rng = random.Random(9)  # invented words stand in for languages and insults
    syllables = {"en": "th ing er on at", "de": "sch ung ei ch en", "es": "ci ado que la os", "fr": "eau oi aux re ment"}
    rows = []
    for i in range(400):
        code = rng.choice(list(syllables))
        text = " ".join("".join(rng.choices(syllables[code].split(), k=3)) for _ in range(40))
        rows.append((i, text + " vilething" * (i % 4 == 0), code, int(i % 4 == 0), int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (998, None, None, None, 1), (999, "12 !", "en", None, None)], "doc_id long, text string, lang string, rude int, toxic int")
    model = language.fit(docs.where("doc_id < 200"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert found[998] == found[999] == ("und", 0.0)
    assert sum(found[r[0]][0] == r[2] for r in rows[200:]) >= 196
    judge = toxicity.fit(docs, docs.where("doc_id < 200").select("doc_id", "rude", "toxic"), ["rude", "toxic"])
    chances = {r.doc_id: r.toxic for r in toxicity.score(docs, judge).collect()}
    assert all((chances[r[0]] > 0.5) == bool(r[4]) for r in rows[200:]) and chances[998] == 0


def test_empty_tables_give_no_rows(spark, empty):
    folder = new_run_folder(spark, "tests")
    token_store.write_tokens(empty, bpe.vocabulary_path(), folder)
    judge = toxicity.fit(empty, empty.select("doc_id", F.lit(1).alias("toxic")), ["toxic"])
    results = [
        near_duplicates.near_duplicates(empty), repeats.remove_repeats(empty), line_quality.judge(empty), line_quality.clean(empty),
        bpe.encode_and_decode(empty, bpe.vocabulary_path()), token_store.read_documents(spark, folder), sharding.shard_by_size(empty),
        mixing.mix_sources(empty), fingerprints.fingerprints(empty, ["doc_id"]), language.identify(empty, language.fit(empty)), toxicity.score(empty, judge),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert os.path.exists(bpe.vocabulary_path())


def test_columns_with_clashing_names_pass_through(docs):
    names = ["_id", "kept_text", "keys", "_source", "of_source", "sums", "count", "order"]
    wide = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for change in (line_quality.clean, repeats.without_repeats, mixing.mix_sources):
        out = change(wide).select("doc_id", *names).collect()
        assert out
        assert all(row[name] == f"{name}{row['doc_id']}" for row in out for name in names)


def test_feature_sums_do_not_depend_on_neighbours():
    values = np.random.default_rng(1).normal(size=(200_000, 2)).astype(np.float32)
    got = language._sum_rows(values, np.array([0, 199_000, 199_050]))[1]
    assert np.allclose(got, values[199_000:199_050].sum(axis=0, dtype=np.float64), atol=1e-9)


def test_single_tokens_are_read_from_a_written_store(spark, docs, rows):
    folder = new_run_folder(spark, "tests") + "/store"
    token_store.write_tokens(docs, bpe.vocabulary_path(), folder)
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    tokenizer.no_truncation()
    ids = {row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, token_store.END_OF_DOCUMENT] for row in rows}
    rng = random.Random(2)
    inside = {(d, rng.randrange(len(own))) for d, own in ids.items() for _ in range(4)}
    outside = [(d, len(own)) for d, own in ids.items()] + [(1, -1), (-5, 0), (None, 0), (1, None)]
    wanted = spark.createDataFrame([*inside, *inside, *outside], "doc_id long, position long")
    got = sorted(tuple(r) for r in token_store.read_tokens(spark, folder, wanted).collect())
    assert got == sorted((d, at, ids[d][at]) for d, at in inside)
