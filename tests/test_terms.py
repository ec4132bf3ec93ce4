"""Term statistics, pruning, vocabulary and TF-IDF weights."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from presswork.operators import terms as tm

EXPECTED_IDF = {"aa": 1.223144, "bb": 1.510826, "cc": 1.510826, "dd": 1.916291}
EXPECTED_WEIGHTS = {
    1: {"aa": 0.850816, "bb": 0.525464},
    2: {"aa": 0.629228, "cc": 0.777221},
    3: {"bb": 0.447214, "cc": 0.894427},
    4: {"aa": 0.538029, "dd": 0.842926},
}


def test_idf_and_unit_weights(tiny_docs):
    model = tm.fit_tfidf(tiny_docs, [], k=None, min_df=1, max_df=1.0)
    idf = {r["term"]: r["idf"] for r in model.vocabulary.collect()}
    assert idf == pytest.approx(EXPECTED_IDF, abs=1e-6)
    got = {}
    for r in model.transform(tiny_docs).collect():
        got.setdefault(r["story_id"], {})[r["term"]] = r["weight"]
    for doc, weights in EXPECTED_WEIGHTS.items():
        assert got[doc] == pytest.approx(weights, abs=1e-6)
        assert math.isclose(sum(w * w for w in got[doc].values()), 1.0, rel_tol=1e-9)


def test_pruning_bounds_are_inclusive(tiny_docs):
    stats = tm.term_statistics(tm.term_counts(tiny_docs, []))
    kept = sorted(r["term"] for r in tm.prune_terms(stats, 4, min_df=2, max_df=0.5).collect())
    assert kept == ["bb", "cc"]


def test_vocabulary_cut_by_frequency_numbered_alphabetically(spark):
    docs = spark.createDataFrame([(1, "zz zz zz yy yy xx"), (2, "zz yy ww ww"), (3, "xx ww vv")],
                                 "story_id long, doc string")
    stats = tm.term_statistics(tm.term_counts(docs, []))
    vocab = tm.top_terms(stats, 3).orderBy("term_id").collect()
    # cf: zz 4, yy 3, ww 3, xx 2, vv 1 -> top three are zz, yy, ww; ids follow the alphabet.
    assert [(r["term_id"], r["term"]) for r in vocab] == [(0, "ww"), (1, "yy"), (2, "zz")]


def test_stop_words_and_short_terms_dropped(spark):
    docs = spark.createDataFrame([(1, "the cat x sat on the mat 42")], "story_id long, doc string")
    got = {r["term"]: r["tf"] for r in tm.term_counts(docs, ["the", "on"]).collect()}
    assert got == {"cat": 1, "sat": 1, "mat": 1, "42": 1}


def test_weights_match_brute_force(spark):
    rng = np.random.default_rng(7)
    words = ["w%02d" % i for i in range(12)]
    texts = [" ".join(rng.choice(words, size=rng.integers(1, 15))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "story_id long, doc string")
    model = tm.fit_tfidf(docs, [], k=None, min_df=1, max_df=1.0)
    got = {(r["story_id"], r["term"]): r["weight"] for r in model.transform(docs).collect()}
    vocab = sorted(set(" ".join(texts).split()))
    tf = np.array([[t.split().count(w) for w in vocab] for t in texts], dtype=float)
    df = (tf > 0).sum(axis=0)
    idf = np.log((1 + len(texts)) / (1 + df)) + 1
    x = tf * idf
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    for i in range(len(texts)):
        for j, w in enumerate(vocab):
            if tf[i, j]:
                assert got[(i, w)] == pytest.approx(x[i, j], abs=1e-9)
            else:
                assert (i, w) not in got


def test_refit_idf_uses_the_scored_batch(spark, tiny_docs):
    model = tm.fit_tfidf(tiny_docs, [], k=None, min_df=1, max_df=1.0)
    batch = spark.createDataFrame([(9, "aa bb"), (10, "aa")], "story_id long, doc string")
    fixed = {(r["story_id"], r["term"]): r["weight"] for r in model.transform(batch).collect()}
    refit = {(r["story_id"], r["term"]): r["weight"] for r in model.transform(batch, refit_idf=True).collect()}
    assert refit[(10, "aa")] == pytest.approx(1.0)
    a, b = math.log(3 / 3) + 1, math.log(3 / 2) + 1
    assert refit[(9, "aa")] == pytest.approx(a / math.hypot(a, b))
    assert fixed[(9, "aa")] == pytest.approx(1.223144 / math.hypot(1.223144, 1.510826), abs=1e-6)


def test_holdout_size_rounds_up():
    assert tm.holdout_size(0.0005, 7628) == 4
    assert tm.holdout_size(0.25, 8) == 2
    assert tm.holdout_size(0.25, 9) == 3


def test_repartition_does_not_change_weights(tiny_docs):
    model = tm.fit_tfidf(tiny_docs, [], k=None, min_df=1, max_df=1.0)
    a = sorted(tuple(r) for r in model.transform(tiny_docs).select("story_id", "term",
                                                                      F.round("weight", 9)).collect())
    b = sorted(tuple(r) for r in model.transform(tiny_docs.repartition(3)).select("story_id", "term",
                                                                                     F.round("weight", 9)).collect())
    assert a == b
