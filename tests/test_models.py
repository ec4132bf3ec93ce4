"""Linear classifiers on long-form features: closed-form ridge and invariants."""

from __future__ import annotations

import numpy as np
import pytest

from presswork.models import classifiers as clf

N_FEATURES = 8


@pytest.fixture(scope="module")
def separable(spark):
    """48 stories of 4 sections; section c leans on terms 2c and 2c+1."""
    rng = np.random.default_rng(11)
    x = rng.random((48, N_FEATURES)) * 0.3
    y = np.array([i % 4 for i in range(48)])
    for i, c in enumerate(y):
        x[i, 2 * c] += 1.0
        x[i, 2 * c + 1] += 0.5
    x[5] = 0.0  # a story with no weights at all
    feats = [(i, j, float(x[i, j])) for i in range(48) for j in range(N_FEATURES) if x[i, j] != 0]
    fdf = spark.createDataFrame(feats, "story_id long, term_id int, weight double")
    sdf = spark.createDataFrame([(i, int(c)) for i, c in enumerate(y)], "story_id long, label int")
    return x, y, fdf, sdf


def _coef_matrix(model):
    rows = sorted((r["term_id"], list(r["coefs"])) for r in model.coefs.collect())
    return np.array([c for _, c in rows]).T


def test_ridge_matches_closed_form(separable):
    x, y, fdf, sdf = separable
    model = clf.RidgeSections(alpha=1.0).fit(fdf, sdf, N_FEATURES)
    mu = x.mean(axis=0)
    xc = x - mu
    for k, c in enumerate(model.classes):
        t = np.where(y == c, 1.0, -1.0)
        w = np.linalg.solve(xc.T @ xc + np.eye(N_FEATURES), xc.T @ (t - t.mean()))
        b = t.mean() - mu @ w
        assert _coef_matrix(model)[k] == pytest.approx(w, abs=1e-6)
        assert model.intercepts[k] == pytest.approx(b, abs=1e-6)


def test_ridge_fits_all_sections_in_the_same_passes(separable, monkeypatch):
    """A large vocabulary and a small penalty take as many passes over the stories as there are terms in use, and get exact weights."""
    from presswork.models import ridge_cv
    x, y, fdf, sdf = separable
    passes, sums = [], ridge_cv.sums_by_term
    monkeypatch.setattr(ridge_cv, "sums_by_term", lambda *args: passes.append(1) or sums(*args))
    model = clf.RidgeSections(alpha=0.01).fit(fdf.withColumn("term_id", (fdf.term_id * 1_000).cast("int")), sdf, 1_000 * N_FEATURES)
    xc, t = x - x.mean(axis=0), np.where(y[:, None] == np.array(model.classes), 1.0, -1.0)
    w = np.linalg.solve(xc.T @ xc + 0.01 * np.eye(N_FEATURES), xc.T @ (t - t.mean(axis=0)))
    assert _coef_matrix(model)[:, ::1_000] == pytest.approx(w.T, abs=1e-6)
    assert 0 < len(passes) <= 2 * N_FEATURES


@pytest.mark.parametrize("name", ["ridge", "svm_one_vs_rest", "svm_one_vs_one", "logistic_regression"])
def test_one_prediction_per_story_from_known_sections(separable, name):
    x, y, fdf, sdf = separable
    model = clf.make(name).fit(fdf, sdf, N_FEATURES)
    preds = {r["story_id"]: r["prediction"] for r in model.predict(fdf, sdf).collect()}
    assert sorted(preds) == list(range(48))
    assert set(preds.values()) <= {0, 1, 2, 3}
    correct = sum(preds[i] == y[i] for i in range(48) if i != 5)
    assert correct >= 45


def test_ridge_cv_leave_one_out_errors_match_refits(separable):
    from presswork.models.ridge_cv import RidgeCVSections
    x, y, fdf, sdf = separable
    model = RidgeCVSections().fit(fdf, sdf, N_FEATURES)
    xc = x - x.mean(axis=0)
    t = np.where(y[:, None] == np.array(model.classes)[None, :], 1.0, -1.0)
    tc = t - t.mean(axis=0)
    expected = []
    for a in model.alphas:
        err = 0.0
        for i in range(len(y)):
            keep = np.arange(len(y)) != i
            w = np.linalg.solve(xc[keep].T @ xc[keep] + a * np.eye(N_FEATURES), xc[keep].T @ tc[keep])
            err += float(((tc[i] - xc[i] @ w) ** 2).sum())
        expected.append(err)
    assert model.loo_errors == pytest.approx(expected, rel=1e-8)
    best = min(range(len(expected)), key=lambda i: (expected[i], model.alphas[i]))
    assert model.alpha == model.alphas[best]


def test_ridge_cv_takes_more_terms_than_a_terms_by_terms_matrix_could(separable, spark):
    """The same weights at term numbers far apart give the same errors, fit and predictions."""
    from presswork.models.ridge_cv import RidgeCVSections
    x, y, fdf, sdf = separable
    near = RidgeCVSections().fit(fdf, sdf, N_FEATURES)
    spread = fdf.withColumn("term_id", (fdf.term_id * 5_000 + 17).cast("int")).join(sdf, "story_id")  # labels ride along
    far = RidgeCVSections().fit(spread, sdf, 5_000 * N_FEATURES)
    assert far.loo_errors == pytest.approx(near.loo_errors, rel=1e-9) and far.alpha == near.alpha
    assert _coef_matrix(far)[:, 17::5_000] == pytest.approx(_coef_matrix(near), abs=1e-6)
    assert sorted(far.predict(spread, sdf).collect()) == sorted(near.predict(fdf, sdf).collect())


@pytest.mark.parametrize("choosing", [1_500, 6])
def test_ridge_cv_fits_all_stories_with_the_chosen_penalty(separable, monkeypatch, choosing):
    from presswork.models import ridge_cv
    monkeypatch.setattr(ridge_cv, "CHOOSING_STORIES", choosing)
    x, y, fdf, sdf = separable
    model = ridge_cv.RidgeCVSections().fit(fdf, sdf, N_FEATURES)
    xc = x - x.mean(axis=0)
    t = np.where(y[:, None] == np.array(model.classes), 1.0, -1.0)
    w = np.linalg.solve(xc.T @ xc + model.alpha * np.eye(N_FEATURES), xc.T @ (t - t.mean(axis=0)))
    assert _coef_matrix(model) == pytest.approx(w.T, abs=1e-6)
    assert model.intercepts == pytest.approx(t.mean(axis=0) - x.mean(axis=0) @ w, abs=1e-6)


def test_quadratic_discriminant_picks_the_highest_posterior(separable):
    x, y, fdf, sdf = separable
    model = clf.make("quadratic_discriminant").fit(fdf, sdf, N_FEATURES)
    scores = []
    for c in range(4):
        own = x[y == c]
        spread = (1 - model.shrink) * np.cov(own.T) + model.shrink * np.eye(N_FEATURES)
        off = x - own.mean(axis=0)
        scores.append(np.log(len(own) / len(x)) - np.linalg.slogdet(spread)[1] / 2
                      - (off @ np.linalg.inv(spread) * off).sum(axis=1) / 2)
    expected = dict(enumerate(np.argmax(scores, axis=0).tolist()))
    assert {r["story_id"]: r["prediction"] for r in model.predict(fdf, sdf).collect()} == expected


def test_ridge_cv_sums_pairs_of_terms_in_one_pass(separable, monkeypatch):
    """A vocabulary of moderate size needs no pass over the stories per step, and gets the same weights."""
    from presswork.models import ridge_cv
    x, y, fdf, sdf = separable
    steps = ridge_cv.finish_fit

    def coefs():
        model = ridge_cv.RidgeCVSections().fit(fdf, sdf, N_FEATURES)
        return [x for r in sorted(model.coefs.collect()) for x in r["coefs"]] + model.intercepts

    monkeypatch.setattr(ridge_cv, "finish_fit", None)
    at_once = coefs()
    monkeypatch.setattr(ridge_cv, "finish_fit", steps)
    monkeypatch.setattr(ridge_cv, "PAIRED_TERMS", 0)
    assert at_once == pytest.approx(coefs(), abs=1e-6)
