"""Multinomial naive Bayes on long-form weights, checked against a NumPy fit."""

from __future__ import annotations

import numpy as np
import pytest

from presswork.models.naive_bayes import fit_naive_bayes


@pytest.fixture(scope="module")
def fitted(spark):
    rng = np.random.default_rng(3)
    terms = ["t%d" % j for j in range(6)]
    x = rng.random((30, 6)) * (rng.random((30, 6)) < 0.5)
    y = np.array([i % 3 for i in range(30)])
    feats = [(i, terms[j], float(x[i, j])) for i in range(30) for j in range(6) if x[i, j] > 0]
    fdf = spark.createDataFrame(feats, "story_id long, term string, weight double")
    ldf = spark.createDataFrame([(i, int(y[i])) for i in range(30)], "story_id long, section int")
    vdf = spark.createDataFrame([(t,) for t in terms], "term string")
    return x, y, terms, fdf, ldf, fit_naive_bayes(fdf, ldf, vdf)


def test_log_probabilities_and_priors(fitted):
    x, y, terms, _, _, model = fitted
    got = {(r["section"], r["term"]): (r["log_prob"], r["log_prior"]) for r in model.table.collect()}
    for c in range(3):
        s = x[y == c].sum(axis=0)
        expect = np.log((s + 1.0) / (s.sum() + len(terms)))
        prior = np.log((y == c).mean())
        for j, t in enumerate(terms):
            assert got[(c, t)] == pytest.approx((expect[j], prior), abs=1e-9)


def test_predictions_are_the_arg_max(fitted):
    x, y, terms, fdf, ldf, model = fitted
    lp = np.array([[r["log_prob"] for r in sorted(model.table.where(f"section = {c}").collect(),
                                                  key=lambda r: terms.index(r["term"]))] for c in range(3)])
    scores = x @ lp.T + np.log(np.bincount(y) / len(y))
    got = {r["story_id"]: r["prediction"] for r in model.predict(fdf, ldf).collect()}
    assert got == {i: int(np.argmax(scores[i])) for i in range(len(y))}
