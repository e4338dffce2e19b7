"""The Spark Porter stemmer against the paper's examples and an independent implementation."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagscope.functions.porter import with_porter_stem
from tagscope.plans import text
from tests.conftest import tables_dir
from tests.porter_reference import stem as reference_stem

# Worked examples from Porter (1980), with the full stemmer's results.
PAPER = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "valenci": "valenc", "hesitanci": "hesit", "digitizer": "digit",
    "conformabli": "conform", "radicalli": "radic", "differentli": "differ", "vileli": "vile",
    "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic", "operator": "oper",
    "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous",
    "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic",
    "formative": "form", "formalize": "formal", "electriciti": "electr", "electrical": "electr",
    "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow",
    "inference": "infer", "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust",
    "defensible": "defens", "irritant": "irrit", "replacement": "replac", "adjustment": "adjust",
    "dependent": "depend", "adoption": "adopt", "homologou": "homolog", "communism": "commun",
    "activate": "activ", "angulariti": "angular", "homologous": "homolog", "effective": "effect",
    "bowdlerize": "bowdler", "probate": "probat", "rate": "rate", "cease": "ceas",
    "controll": "control", "roll": "roll", "generalizations": "gener", "oscillators": "oscil",
}
# Tag words the categorisation meets, and the short-word and y rules.
DOMAIN = {
    "tutorials": "tutori", "learning": "learn", "games": "game", "unknownmarker": "unknownmark",
    "pythons": "python", "c": "c", "as": "as", "ays": "ai", "yyy": "yyi", "apology": "apolog",
}


def _stems(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "token string")
    return dict(with_porter_stem(df, "token", "stem").collect())


def test_paper_examples(spark):
    got = _stems(spark, list(PAPER) + list(DOMAIN))
    expected = {**PAPER, **DOMAIN}
    assert {w: got[w] for w in expected if got[w] != expected[w]} == {}


def test_reference_implementation_agrees_with_paper():
    expected = {**PAPER, **DOMAIN}
    assert {w: reference_stem(w) for w in expected if reference_stem(w) != expected[w]} == {}


def test_every_token_matches_independent_stemmer(spark):
    stems = text.stem_tokens(spark, tables_dir("sf0.01")).collect()
    assert stems, "no tokens"
    wrong = {r["token"]: (r["stem"], reference_stem(r["token"])) for r in stems if r["stem"] != reference_stem(r["token"])}
    assert wrong == {}


def test_stem_depends_on_token_alone(spark):
    stems = text.stem_tokens(spark, tables_dir("odd"))
    assert stems.groupBy("token").count().where(F.col("count") > 1).count() == 0
