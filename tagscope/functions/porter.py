"""Porter stemming as Spark column expressions.

Follows M. F. Porter, "An algorithm for suffix stripping", Program 14(3),
1980, with three common departures: words of one or two letters are left
unchanged, step 2 maps ``bli`` to ``ble`` (instead of ``abli`` to ``able``)
and step 2 also maps ``logi`` to ``log``.

The paper's conditions are tests on the word's consonant/vowel form: ``m`` is
the number of ``vc`` pairs in that form, ``*v*`` means the stem holds a vowel,
``*d`` a double consonant ending and ``*o`` a ``cvc`` ending whose last letter
is not w, x or y.  A letter is a vowel if it is a, e, i, o or u, or a ``y``
after a consonant, so the form is built left to right with ``aggregate``.

In each step the longest matching suffix is chosen; if its condition fails,
the step leaves the word alone.  The form is built once; since no
replacement text contains a ``y``, each step updates it by cutting the
suffix's letters and appending the replacement's fixed form.  Each step is
one projection over (word, form), so the plan stays linear in the number of
steps.  Input words are expected to be lower-case ASCII letters.

The expressions are written as SQL text and parsed once per projection,
which keeps plan construction cheap (one call into the JVM per column
rather than one per operator).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rule tables of the paper, as (suffix, replacement).
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("logi", "log"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _form_sql(word: str) -> str:
    """SQL building the consonant/vowel form of ``word`` letter by letter."""
    return (
        f"aggregate(split({word}, ''), '', (acc, ch) -> concat(acc, CASE "
        "WHEN ch = '' THEN '' "
        "WHEN ch IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
        "WHEN ch = 'y' THEN CASE WHEN endswith(acc, 'c') THEN 'v' ELSE 'c' END "
        "ELSE 'c' END))"
    )


def _lit(text: str) -> str:
    return "'" + text + "'"


def _drop(x: str, n: int) -> str:
    return f"substr({x}, 1, length({x}) - {n})"


def _ends(x: str, suffix: str) -> str:
    return f"endswith({x}, {_lit(suffix)})"


def _last(x: str, k: int = 1) -> str:
    return f"substring({x}, -{k}, 1)"


def _form_of(letters: str) -> str:
    """Consonant/vowel form of replacement text, which never contains a y."""
    return "".join("v" if ch in "aeiou" else "c" for ch in letters)


def _m_over(form: str, n: int) -> str:
    """m > n, as a regex over the form."""
    return f"({form} RLIKE {_lit('.*'.join(['vc'] * (n + 1)))})"


def _m_is_one(form: str) -> str:
    return f"({_m_over(form, 0)} AND NOT {_m_over(form, 1)})"


def _ends_cvc(form: str, word: str) -> str:
    return f"({_ends(form, 'cvc')} AND {_last(word)} NOT IN ('w', 'x', 'y'))"


def _ends_double(form: str, word: str) -> str:
    return f"(length({word}) >= 2 AND {_last(word)} = {_last(word, 2)} AND {_ends(form, 'c')})"


def _case(branches: list[tuple[str, str, str]], w: str, cv: str) -> tuple[str, str]:
    """(hit, word, form) arms, first hit wins; otherwise the word and form stay."""
    word = "CASE " + " ".join(f"WHEN {h} THEN {bw}" for h, bw, _ in branches) + f" ELSE {w} END"
    form = "CASE " + " ".join(f"WHEN {h} THEN {bf}" for h, _, bf in branches) + f" ELSE {cv} END"
    return word, form


def _suffix_rule(w: str, cv: str, suffix: str, replacement: str, ok) -> tuple[str, str, str]:
    """Replace ``suffix`` when ``ok(stem_form, stem_word)`` holds, else keep the word."""
    n = len(suffix)
    stem_w, stem_cv = _drop(w, n), _drop(cv, n)
    cond = ok(stem_cv, stem_w)
    new_w = f"concat({stem_w}, {_lit(replacement)})"
    new_cv = f"concat({stem_cv}, {_lit(_form_of(replacement))})"
    return (
        _ends(w, suffix),
        f"CASE WHEN {cond} THEN {new_w} ELSE {w} END",
        f"CASE WHEN {cond} THEN {new_cv} ELSE {cv} END",
    )


def _longest_first(rules):
    return sorted(rules, key=lambda r: -len(r[0]))


def _step1a(w: str, cv: str):
    return _case(
        [
            (_ends(w, "sses"), _drop(w, 2), _drop(cv, 2)),
            (_ends(w, "ies"), _drop(w, 2), _drop(cv, 2)),
            (_ends(w, "ss"), w, cv),
            (_ends(w, "s"), _drop(w, 1), _drop(cv, 1)),
        ],
        w,
        cv,
    )


def _tidy(s: str, scv: str) -> tuple[str, str]:
    """After ed/ing removal: at, bl, iz gain an e; double consonants lose one; m=1 cvc gains an e."""
    return _case(
        [
            (f"({_ends(s, 'at')} OR {_ends(s, 'bl')} OR {_ends(s, 'iz')})", f"concat({s}, 'e')", f"concat({scv}, 'v')"),
            (f"({_ends_double(scv, s)} AND {_last(s)} NOT IN ('l', 's', 'z'))", _drop(s, 1), _drop(scv, 1)),
            (f"({_m_is_one(scv)} AND {_ends_cvc(scv, s)})", f"concat({s}, 'e')", f"concat({scv}, 'v')"),
        ],
        s,
        scv,
    )


def _step1b(w: str, cv: str):
    branches = [_suffix_rule(w, cv, "eed", "ee", lambda f, _: _m_over(f, 0))]
    for suffix in ("ed", "ing"):
        n = len(suffix)
        s, scv = _drop(w, n), _drop(cv, n)
        tw, tcv = _tidy(s, scv)
        branches.append((f"({_ends(w, suffix)} AND contains({scv}, 'v'))", tw, tcv))
    return _case(branches, w, cv)


def _step1c(w: str, cv: str):
    hit = f"({_ends(w, 'y')} AND contains({_drop(cv, 1)}, 'v'))"
    return _case([(hit, f"concat({_drop(w, 1)}, 'i')", f"concat({_drop(cv, 1)}, 'v')")], w, cv)


def _rules_step(rules, min_measure: int):
    def ok(form: str, _stem: str) -> str:
        return _m_over(form, min_measure)

    def step(w: str, cv: str):
        return _case([_suffix_rule(w, cv, s, r, ok) for s, r in _longest_first(rules)], w, cv)

    return step


def _step4(w: str, cv: str):
    def ok_for(suffix):
        if suffix == "ion":
            return lambda form, stem: f"({_m_over(form, 1)} AND {_last(stem)} IN ('s', 't'))"
        return lambda form, _: _m_over(form, 1)

    rules = _longest_first([(s, "") for s in STEP4_SUFFIXES])
    return _case([_suffix_rule(w, cv, s, r, ok_for(s)) for s, r in rules], w, cv)


def _step5a(w: str, cv: str):
    stem_w, stem_cv = _drop(w, 1), _drop(cv, 1)
    ok = f"({_m_over(stem_cv, 1)} OR ({_m_is_one(stem_cv)} AND NOT {_ends_cvc(stem_cv, stem_w)}))"
    return _case([(f"({_ends(w, 'e')} AND {ok})", stem_w, stem_cv)], w, cv)


def _step5b(w: str, cv: str):
    hit = f"({_ends(w, 'l')} AND {_ends_double(cv, w)} AND {_m_over(cv, 1)})"
    return _case([(hit, _drop(w, 1), _drop(cv, 1))], w, cv)


STEPS = (_step1a, _step1b, _step1c, _rules_step(STEP2_RULES, 0), _rules_step(STEP3_RULES, 0), _step4, _step5a, _step5b)


def with_porter_stem(df: DataFrame, word_col: str, stem_col: str) -> DataFrame:
    """Add ``stem_col``, the Porter stem of ``word_col``, to every row.

    Meant for a table of distinct words: stem each word once, then join the
    stems back, rather than stemming every occurrence.  Words of one or two
    letters are left unchanged (their form is null and every step skips them).
    """
    w, cv = "__w", "__cv"
    others = [c for c in df.columns if c not in (w, cv, stem_col)]
    out = df.select(
        *others,
        F.col(word_col).alias(w),
        F.expr(f"CASE WHEN length(`{word_col}`) > 2 THEN {_form_sql(f'`{word_col}`')} END").alias(cv),
    )
    for step in STEPS:
        new_w, new_cv = step(w, cv)
        out = out.select(
            *others,
            F.expr(f"CASE WHEN {cv} IS NULL THEN {w} ELSE {new_w} END").alias(w),
            F.expr(f"CASE WHEN {cv} IS NULL THEN {cv} ELSE {new_cv} END").alias(cv),
        )
    return out.select(*others, F.col(w).alias(stem_col))
