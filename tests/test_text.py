"""Normalisation, tokenising, tagging and stemming of story text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from presswork.functions import text as tx
from presswork.functions.porter import porter_stem


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("raw, expected", [
    ("#Vote now", " hashtag Vote now"),
    ("#2019", "#2019"),
    ("#_x", " hashtag _x"),
    ("U.S. wins...Next", "US winsNext"),
    ("3.5%", "3.5 percent"),
    ("50%off", "50 percentoff"),
    ("a@b.com", "a user_mention bcom"),
    ("café.", "café."),
])
def test_normalize_text(spark, raw, expected):
    assert _one_column(spark, [raw], tx.normalize_text) == [expected]


def test_word_tokens_keep_alphabetic_pieces(spark):
    out = _one_column(spark, ["India's well-known 5G firms don't wait", None, "", "   "], tx.word_tokens)
    assert out[0] == ["India", "firms", "do", "wait"]
    assert out[1:] == [[], [], []]


def test_mention_marker_splits_on_underscore(spark):
    out = _one_column(spark, ["@asha said #Go"], lambda c: tx.word_tokens(tx.normalize_text(c)))
    assert out == [["asha", "said", "hashtag", "Go"]]


def test_coarse_classes(spark):
    assert _one_column(spark, ["JJ", "VBD", "NNP", "RB"], tx.coarse_pos) == ["a", "v", "n", "n"]


def test_fallback_tag(spark):
    assert _one_column(spark, ["Delhi", "zzyx"], tx.fallback_tag) == ["NNP", "NN"]


# Word pairs from Porter's paper (and its step examples); both sides are standard.
PORTER_CASES = [("ies", "i"), ("eed", "eed"), ("ization", "izat"), ("caresses", "caress"), ("ponies", "poni"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"),
    ("motoring", "motor"), ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"),
    ("sized", "size"), ("hopping", "hop"), ("tanned", "tan"), ("falling", "fall"),
    ("hissing", "hiss"), ("fizzed", "fizz"), ("failing", "fail"), ("filing", "file"),
    ("happy", "happi"), ("relational", "relat"), ("conditional", "condit"), ("rational", "ration"),
    ("digitizer", "digit"), ("hopeful", "hope"), ("goodness", "good"), ("revival", "reviv"),
    ("allowance", "allow"), ("inference", "infer"), ("airliner", "airlin"), ("adjustable", "adjust"),
    ("defensible", "defens"), ("irritant", "irrit"), ("replacement", "replac"), ("adjustment", "adjust"),
    ("dependent", "depend"), ("adoption", "adopt"), ("homologou", "homolog"), ("communism", "commun"),
    ("activate", "activ"), ("angulariti", "angular"), ("homologous", "homolog"), ("effective", "effect"),
    ("bowdlerize", "bowdler"), ("probate", "probat"), ("rate", "rate"), ("cease", "ceas"),
    ("controll", "control"), ("roll", "roll"), ("this", "thi"), ("is", "is"), ("a", "a"),
    ("generalization", "gener"), ("oscillators", "oscil"),
]


def test_porter_stems(spark):
    words = [w for w, _ in PORTER_CASES]
    assert _one_column(spark, words, porter_stem) == [s for _, s in PORTER_CASES]
