"""Reference SQL (DuckDB) for the queries built on tag-word stems.

The Porter steps are written as one CTE per step over (token, w, cv), in
DuckDB's dialect; the suffix tables are the paper's, shared with the Spark
stemmer.  Each constant below is a complete query over the landed tables.
"""

from __future__ import annotations

from tagscope.functions.porter import STEP2_RULES, STEP3_RULES, STEP4_SUFFIXES

K = 4


def _q(text: str) -> str:
    return "'" + text + "'"


def _cut(x: str, n: int) -> str:
    return f"substr({x}, 1, length({x}) - {n})"


def _ends(x: str, s: str) -> str:
    return f"ends_with({x}, {_q(s)})"


def _nth_last(x: str, k: int) -> str:
    return f"substr({x}, length({x}) - {k - 1}, 1)"


def _measure_above(f: str, n: int) -> str:
    return f"regexp_matches({f}, {_q('.*'.join(['vc'] * (n + 1)))})"


def _measure_one(f: str) -> str:
    return f"({_measure_above(f, 0)} AND NOT {_measure_above(f, 1)})"


def _cvc(f: str, x: str) -> str:
    return f"({_ends(f, 'cvc')} AND {_nth_last(x, 1)} NOT IN ('w', 'x', 'y'))"


def _double(f: str, x: str) -> str:
    return f"(length({x}) >= 2 AND {_nth_last(x, 1)} = {_nth_last(x, 2)} AND {_ends(f, 'c')})"


def _vowel_form(letters: str) -> str:
    return "".join("v" if c in "aeiou" else "c" for c in letters)


def _arms(arms: list[tuple[str, str, str]]) -> tuple[str, str]:
    w = "CASE " + " ".join(f"WHEN {h} THEN {a}" for h, a, _ in arms) + " ELSE w END"
    cv = "CASE " + " ".join(f"WHEN {h} THEN {b}" for h, _, b in arms) + " ELSE cv END"
    return w, cv


def _replace(suffix: str, repl: str, cond) -> tuple[str, str, str]:
    n = len(suffix)
    ok = cond(_cut("cv", n), _cut("w", n))
    return (
        _ends("w", suffix),
        f"CASE WHEN {ok} THEN {_cut('w', n)} || {_q(repl)} ELSE w END",
        f"CASE WHEN {ok} THEN {_cut('cv', n)} || {_q(_vowel_form(repl))} ELSE cv END",
    )


def _after_strip(n: int) -> tuple[str, str]:
    s, f = _cut("w", n), _cut("cv", n)
    w = (
        f"CASE WHEN {_ends(s, 'at')} OR {_ends(s, 'bl')} OR {_ends(s, 'iz')} THEN {s} || 'e' "
        f"WHEN {_double(f, s)} AND {_nth_last(s, 1)} NOT IN ('l', 's', 'z') THEN {_cut(s, 1)} "
        f"WHEN {_measure_one(f)} AND {_cvc(f, s)} THEN {s} || 'e' ELSE {s} END"
    )
    cv = (
        f"CASE WHEN {_ends(s, 'at')} OR {_ends(s, 'bl')} OR {_ends(s, 'iz')} THEN {f} || 'v' "
        f"WHEN {_double(f, s)} AND {_nth_last(s, 1)} NOT IN ('l', 's', 'z') THEN {_cut(f, 1)} "
        f"WHEN {_measure_one(f)} AND {_cvc(f, s)} THEN {f} || 'v' ELSE {f} END"
    )
    return w, cv


def _steps() -> list[tuple[str, str]]:
    def by_length(rules):
        return sorted(rules, key=lambda r: -len(r[0]))

    steps = [
        _arms([
            (_ends("w", "sses"), _cut("w", 2), _cut("cv", 2)),
            (_ends("w", "ies"), _cut("w", 2), _cut("cv", 2)),
            (_ends("w", "ss"), "w", "cv"),
            (_ends("w", "s"), _cut("w", 1), _cut("cv", 1)),
        ])
    ]
    ed_w, ed_cv = _after_strip(2)
    ing_w, ing_cv = _after_strip(3)
    steps.append(_arms([
        _replace("eed", "ee", lambda f, _: _measure_above(f, 0)),
        (f"({_ends('w', 'ed')} AND contains({_cut('cv', 2)}, 'v'))", ed_w, ed_cv),
        (f"({_ends('w', 'ing')} AND contains({_cut('cv', 3)}, 'v'))", ing_w, ing_cv),
    ]))
    steps.append(_arms([(f"({_ends('w', 'y')} AND contains({_cut('cv', 1)}, 'v'))", _cut("w", 1) + " || 'i'", _cut("cv", 1) + " || 'v'")]))
    steps.append(_arms([_replace(s, r, lambda f, _: _measure_above(f, 0)) for s, r in by_length(STEP2_RULES)]))
    steps.append(_arms([_replace(s, r, lambda f, _: _measure_above(f, 0)) for s, r in by_length(STEP3_RULES)]))

    def step4_ok(suffix):
        if suffix == "ion":
            return lambda f, x: f"({_measure_above(f, 1)} AND {_nth_last(x, 1)} IN ('s', 't'))"
        return lambda f, _: _measure_above(f, 1)

    steps.append(_arms([_replace(s, "", step4_ok(s)) for s in sorted(STEP4_SUFFIXES, key=lambda s: -len(s))]))
    f1, s1 = _cut("cv", 1), _cut("w", 1)
    steps.append(_arms([(f"({_ends('w', 'e')} AND ({_measure_above(f1, 1)} OR ({_measure_one(f1)} AND NOT {_cvc(f1, s1)})))", s1, f1)]))
    steps.append(_arms([(f"({_ends('w', 'l')} AND {_double('cv', 'w')} AND {_measure_above('cv', 1)})", _cut("w", 1), _cut("cv", 1))]))
    return steps


def stem_ctes(source: str) -> str:
    """CTEs st0 .. st8 stemming the ``token`` column of ``source``; the last holds (token, stem)."""
    form = (
        "list_reduce(string_split(token, ''), lambda acc, ch: acc || CASE "
        "WHEN ch IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
        "WHEN ch = 'y' THEN CASE WHEN ends_with(acc, 'c') THEN 'v' ELSE 'c' END ELSE 'c' END, '')"
    )
    ctes = [f"st0 AS (SELECT token, token AS w, CASE WHEN length(token) > 2 THEN {form} END AS cv FROM {source})"]
    for i, (w, cv) in enumerate(_steps(), start=1):
        ctes.append(
            f"st{i} AS (SELECT token, CASE WHEN cv IS NULL THEN w ELSE {w} END AS w, "
            f"CASE WHEN cv IS NULL THEN cv ELSE {cv} END AS cv FROM st{i - 1})"
        )
    ctes.append(f"stems AS (SELECT token, w AS stem FROM st{len(ctes) - 1})")
    return ",\n".join(ctes)


_TOKENS = """WITH tr AS (
  SELECT DISTINCT u.it.id AS id,
         CASE WHEN t.tag IS NOT NULL THEN CAST(t.pos - 1 AS INTEGER) END AS tag_pos,
         coalesce(t.tag, 'unknown-marker') AS tag
  FROM video_responses r, unnest(r.items) AS u(it)
  LEFT JOIN LATERAL (SELECT * FROM unnest(u.it.snippet.tags) WITH ORDINALITY AS v(tag, pos)) t ON true
  WHERE u.it.id IS NOT NULL
), words AS (
  SELECT tr.id, tr.tag_pos, CAST(w.pos - 1 AS INTEGER) AS token_pos,
         lower(regexp_replace(w.word, '[^A-Za-z]', '', 'g')) AS token
  FROM tr, unnest(string_split(tr.tag, ' ')) WITH ORDINALITY AS w(word, pos)
), stops AS (
  SELECT DISTINCT lower(trim(word)) AS token FROM stop_words WHERE word IS NOT NULL
), toks AS (
  SELECT * FROM words
  WHERE token <> '' AND token <> 'python' AND token NOT IN (SELECT token FROM stops)
), distinct_tokens AS (SELECT DISTINCT token FROM toks),
"""

_VIDEO_STEMS = _TOKENS + stem_ctes("distinct_tokens") + """,
vs AS (
  SELECT id, stem, arg_min(token, (coalesce(tag_pos, -1), token_pos, token)) AS token
  FROM toks JOIN stems USING (token)
  GROUP BY id, stem
), counts AS (
  SELECT stem, count(*) AS n FROM vs GROUP BY stem
), ranked AS (
  SELECT stem, n, row_number() OVER (ORDER BY n DESC, stem) - 1 AS r
  FROM counts WHERE length(stem) >= 2
)"""


def _clusters(k: int) -> str:
    return f"""clusters AS (
  SELECT vs.id, vs.stem, CAST(coalesce(CASE WHEN ranked.r < {k - 1} THEN ranked.r END, {k - 1}) AS INTEGER) AS category_code
  FROM vs LEFT JOIN ranked USING (stem)
)"""


STEM_TOKENS = _TOKENS + stem_ctes("distinct_tokens") + "\nSELECT token, stem FROM stems\n"

DISTINCT_VIDEO_STEMS = _VIDEO_STEMS + "\nSELECT id, stem, token FROM vs\n"

CLUSTER_TERMS = _VIDEO_STEMS + ",\n" + _clusters(K) + "\nSELECT id, stem, category_code FROM clusters\n"

# Codes fitted on the records landed before April 2026, for videos without such a record.
CATEGORIZE_NEW_VIDEOS = _TOKENS.replace(
    "u.it.id AS id,", "u.it.id AS id, r.landed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' AS old,"
).replace("SELECT tr.id,", "SELECT tr.id, tr.old,") + stem_ctes("distinct_tokens") + """,
seen AS (SELECT DISTINCT id, old, stem FROM toks JOIN stems USING (token)),
top AS (
  SELECT stem, row_number() OVER (ORDER BY count(*) DESC, stem) - 1 AS code
  FROM seen WHERE old AND length(stem) >= 2 GROUP BY stem
)
SELECT id, CAST(CASE WHEN code < 3 THEN code ELSE 3 END AS INTEGER) AS category_code, count(*) AS n_stems
FROM seen LEFT JOIN top USING (stem)
WHERE id NOT IN (SELECT id FROM tr WHERE old) GROUP BY ALL
"""

VIDEOS_PER_CLUSTER = (
    _VIDEO_STEMS + ",\n" + _clusters(K)
    + "\nSELECT category_code, count(DISTINCT id) AS n_videos FROM clusters GROUP BY category_code\n"
)

PRIMARY_CLUSTER_PER_VIDEO = _VIDEO_STEMS + ",\n" + _clusters(K) + """,
per AS (SELECT id, category_code, count(*) AS n_stems FROM clusters GROUP BY id, category_code)
SELECT id, arg_min(category_code, (-n_stems, category_code)) AS category_code, max(n_stems) AS n_stems
FROM per GROUP BY id
"""

ELBOW_COST_BY_K = _VIDEO_STEMS + """,
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(2, 11) t(k)),
rest AS (
  SELECT ks.k,
         sum(c.n) AS rows_,
         sum(CASE WHEN length(c.stem) >= 2 THEN c.n ELSE 0 END) AS nonzero,
         sum(CASE WHEN length(c.stem) >= 2 THEN c.n * c.n ELSE 0 END) AS squares
  FROM ks JOIN counts c ON true
  LEFT JOIN ranked r ON r.stem = c.stem
  WHERE r.r IS NULL OR r.r >= ks.k - 1
  GROUP BY ks.k
)
SELECT ks.k, CAST(coalesce(CASE WHEN rest.rows_ > 0 THEN rest.nonzero - rest.squares / rest.rows_ END, 0.0) AS DOUBLE) AS cost
FROM ks LEFT JOIN rest USING (k)
"""

TFIDF_FEATURES = _VIDEO_STEMS + """,
docs AS (SELECT id, stem FROM vs),
terms AS (
  SELECT id, stem, t.term FROM docs,
    unnest(list_filter(regexp_extract_all(lower(stem), '[\\p{L}\\p{N}_]+'), lambda x: length(x) >= 2)) AS t(term)
), tf AS (SELECT id, stem, term, count(*) AS tf FROM terms GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (
  SELECT tf.id, tf.stem, tf.term, tf.tf * (ln((1 + (SELECT count(*) FROM docs)) / (1 + df.df)) + 1) AS raw
  FROM tf JOIN df USING (term)
)
SELECT id, stem, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id, stem)) AS weight FROM raw
"""

_LABELS = _VIDEO_STEMS + ",\n" + _clusters(K) + """,
code_rows AS (SELECT id, category_code, count(*) AS n FROM clusters GROUP BY ALL),
token_rows AS (SELECT id, token, count(*) AS t FROM vs GROUP BY ALL),
scores AS (
  SELECT c.category_code, t.token, sum(c.n * t.t) AS score
  FROM token_rows t JOIN code_rows c USING (id) GROUP BY ALL
), cands AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY category_code ORDER BY score DESC, token) AS rank FROM scores
  ) WHERE rank <= 4
), lists AS (
  SELECT category_code, list(token ORDER BY rank) AS tokens FROM cands GROUP BY category_code
), wide AS (
  SELECT (SELECT tokens FROM lists WHERE category_code = 0) AS t0,
         (SELECT tokens FROM lists WHERE category_code = 1) AS t1,
         (SELECT tokens FROM lists WHERE category_code = 2) AS t2,
         (SELECT tokens FROM lists WHERE category_code = 3) AS t3
), chosen AS (
  SELECT c0, c1, c2,
         list_filter(t3, lambda x: x IS DISTINCT FROM c0 AND x IS DISTINCT FROM c1 AND x IS DISTINCT FROM c2)[1] AS c3
  FROM (
    SELECT *, list_filter(t2, lambda x: x IS DISTINCT FROM c0 AND x IS DISTINCT FROM c1)[1] AS c2
    FROM (
      SELECT *, list_filter(t1, lambda x: x IS DISTINCT FROM c0)[1] AS c1
      FROM (SELECT *, t0[1] AS c0 FROM wide)
    )
  )
), labels AS (
  SELECT * FROM (
    SELECT 0 AS category_code, c0 AS category FROM chosen UNION ALL
    SELECT 1, c1 FROM chosen UNION ALL SELECT 2, c2 FROM chosen UNION ALL SELECT 3, c3 FROM chosen
  ) WHERE category_code IN (SELECT category_code FROM lists)
), video_categories AS (
  SELECT DISTINCT c.id, c.category_code, l.category FROM clusters c LEFT JOIN labels l USING (category_code)
)"""

RANK_LABEL_CANDIDATES = _LABELS + "\nSELECT category_code, CAST(rank AS INTEGER) AS rank, token, score FROM cands\n"

LABEL_CLUSTERS = _LABELS + "\nSELECT CAST(category_code AS INTEGER) AS category_code, category FROM labels\n"

VIDEO_CATEGORIES = _LABELS + "\nSELECT id, CAST(category_code AS INTEGER) AS category_code, category FROM video_categories\n"

REFERENCE_SQL = {
    "stem_tokens": STEM_TOKENS,
    "distinct_video_stems": DISTINCT_VIDEO_STEMS,
    "cluster_terms": CLUSTER_TERMS,
    "categorize_new_videos": CATEGORIZE_NEW_VIDEOS,
    "videos_per_cluster": VIDEOS_PER_CLUSTER,
    "primary_cluster_per_video": PRIMARY_CLUSTER_PER_VIDEO,
    "elbow_cost_by_k": ELBOW_COST_BY_K,
    "tfidf_features": TFIDF_FEATURES,
    "rank_label_candidates": RANK_LABEL_CANDIDATES,
    "label_clusters": LABEL_CLUSTERS,
    "video_categories": VIDEO_CATEGORIES,
}

_PATTERN = "'^P(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?'"


def _duration(text: str) -> str:
    parts = [f"coalesce(try_cast(nullif(regexp_extract({text}, {_PATTERN}, {g}), '') AS BIGINT), 0)" for g in (1, 2, 3)]
    return f"CASE WHEN starts_with({text}, 'P') THEN {parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} END"


_FACTS = f""",
rec AS (
  SELECT r.response_id, r.source_file, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.id AS id,
         u.it.snippet.tags AS tags, {_duration("u.it.contentDetails.duration")} AS duration,
         try_cast(u.it.statistics.viewCount AS BIGINT) AS vc, try_cast(u.it.statistics.likeCount AS BIGINT) AS lc,
         try_cast(u.it.statistics.dislikeCount AS BIGINT) AS dc, try_cast(u.it.statistics.favoriteCount AS BIGINT) AS fc,
         try_cast(u.it.statistics.commentCount AS BIGINT) AS cc
  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)
  WHERE u.it.id IS NOT NULL
), vt AS (
  SELECT DISTINCT rec.id, coalesce(t.tag, 'unknown-marker') AS tag
  FROM rec LEFT JOIN LATERAL (SELECT * FROM unnest(rec.tags) AS v(tag)) t ON true
), cur AS (
  SELECT id, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file, coalesce(vc, -1), coalesce(lc, -1),
           coalesce(dc, -1), coalesce(fc, -1), coalesce(cc, -1), response_id, item_pos) AS rn
    FROM rec) WHERE rn = 1
), cf AS (
  SELECT vc2.category, vt.tag, vt.id, cur.duration
  FROM vt JOIN cur USING (id)
  JOIN (SELECT DISTINCT id, category FROM video_categories WHERE category IS NOT NULL) vc2 USING (id)
), per_count AS (
  SELECT category, tag AS tags, count(*) AS n_videos FROM cf GROUP BY ALL
), per_time AS (
  SELECT category, tag, CAST(sum(duration) AS BIGINT) AS duration FROM cf GROUP BY ALL
)"""

_CAT = _LABELS + _FACTS

VIDEOS_PER_CATEGORY = _CAT + "\nSELECT category, tags, n_videos FROM per_count\n"

AVG_VIDEO_DURATION_PER_CATEGORY = (
    _CAT + "\nSELECT category, tag, avg(duration) AS duration FROM cf GROUP BY ALL"
    " ORDER BY duration DESC NULLS LAST, category, tag\n"
)

CATEGORY_WITH_MOST_VIDEOS = _CAT + """
SELECT category, arg_min(tags, (-n_videos, tags)) AS tags, max(n_videos) AS n_videos FROM per_count GROUP BY category
"""

CATEGORY_WITH_LEAST_VIDEOS = _CAT + """
SELECT category, arg_min(tags, (n_videos, tags)) AS tags, min(n_videos) AS n_videos FROM per_count GROUP BY category
"""

MOST_VIDEO_TIME_CATEGORY = _CAT + """
SELECT category, tag, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY duration DESC NULLS LAST, tag) AS rn FROM per_time
) WHERE rn = 1
"""

LEAST_VIDEO_TIME_CATEGORY = _CAT + """
SELECT category, tag, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY duration ASC NULLS LAST, tag) AS rn FROM per_time
) WHERE rn = 1
"""

CATEGORIZE_VIDEOS = _LABELS + f""",
el AS (
  SELECT r.source_file, u.it FROM video_responses r, unnest(r.items) AS u(it)
), tg AS (
  SELECT e.*, CAST(t.pos - 1 AS INTEGER) AS tag_pos, t.tag
  FROM el e LEFT JOIN LATERAL (SELECT * FROM unnest(e.it.snippet.tags) WITH ORDINALITY AS v(tag, pos)) t ON true
), clean AS (
  SELECT g.it.id AS id, g.it.snippet.title AS title, g.it.contentDetails.duration AS duration_iso, g.source_file,
         g.tag_pos, coalesce(g.tag, 'unknown-marker') AS tag, p.topic,
         CASE WHEN starts_with(g.it.contentDetails.duration, 'P') THEN coalesce(try_cast(nullif(regexp_extract(g.it.contentDetails.duration, {_PATTERN}, 1), '') AS BIGINT), 0) END AS hours,
         CASE WHEN starts_with(g.it.contentDetails.duration, 'P') THEN coalesce(try_cast(nullif(regexp_extract(g.it.contentDetails.duration, {_PATTERN}, 2), '') AS BIGINT), 0) END AS minutes,
         CASE WHEN starts_with(g.it.contentDetails.duration, 'P') THEN coalesce(try_cast(nullif(regexp_extract(g.it.contentDetails.duration, {_PATTERN}, 3), '') AS BIGINT), 0) END AS seconds,
         {_duration("g.it.contentDetails.duration")} AS duration,
         try_cast(g.it.statistics.viewCount AS BIGINT) AS view_count,
         try_cast(g.it.statistics.likeCount AS BIGINT) AS like_count,
         try_cast(g.it.statistics.dislikeCount AS BIGINT) AS dislike_count,
         try_cast(g.it.statistics.favoriteCount AS BIGINT) AS favorite_count,
         try_cast(g.it.statistics.commentCount AS BIGINT) AS comment_count
  FROM tg g LEFT JOIN LATERAL (SELECT * FROM unnest(g.it.topicDetails.topicCategories) AS w(topic)) p ON true
)
SELECT clean.*, CAST(v.category_code AS INTEGER) AS category_code, v.category
FROM clean LEFT JOIN video_categories v USING (id)
"""

REFERENCE_SQL.update({
    "videos_per_category": VIDEOS_PER_CATEGORY,
    "avg_video_duration_per_category": AVG_VIDEO_DURATION_PER_CATEGORY,
    "category_with_most_videos": CATEGORY_WITH_MOST_VIDEOS,
    "category_with_least_videos": CATEGORY_WITH_LEAST_VIDEOS,
    "most_video_time_category": MOST_VIDEO_TIME_CATEGORY,
    "least_video_time_category": LEAST_VIDEO_TIME_CATEGORY,
    "categorize_videos": CATEGORIZE_VIDEOS,
})

PREPROCESS_TO_LAKE = (
    CATEGORIZE_VIDEOS.replace(
        "SELECT r.source_file, u.it FROM video_responses r, unnest(r.items) AS u(it)",
        "SELECT r.source_file, r.response_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it\n"
        "  FROM video_responses r, unnest(r.items) WITH ORDINALITY AS u(it, pos)",
    )
    .replace("         try_cast(g.it.statistics.commentCount AS BIGINT) AS comment_count\n",
             "         try_cast(g.it.statistics.commentCount AS BIGINT) AS comment_count,\n"
             "         g.response_id, g.item_pos\n")
)

REFERENCE_SQL["preprocess_to_lake"] = PREPROCESS_TO_LAKE

CATEGORY_SIZES = _LABELS + """
SELECT category, count(DISTINCT id) AS n_videos FROM video_categories WHERE category IS NOT NULL GROUP BY category
"""

REFERENCE_SQL["category_sizes"] = CATEGORY_SIZES
