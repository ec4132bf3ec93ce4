"""Support vector machines on overlapping classes: no other solution may do better."""

from __future__ import annotations

import numpy as np
import pytest

from presswork.models import classifiers as clf
from presswork.models.margins import hinge_machine, squared_hinge_machine


def overlapping(seed: int, n: int = 160, d: int = 12):
    rng = np.random.default_rng(seed)
    y = np.where(np.arange(n) % 3 == 0, 1.0, -1.0)
    x = rng.random((n, d)) + 0.15 * y[:, None] * (np.arange(d) < 4)
    x[7] = 0.0
    x[8:12] = x[20]  # copies, also with the other label
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9), y


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hinge_machine_closes_the_duality_gap(seed):
    x, y = overlapping(seed)
    w, b = hinge_machine(x, y, 1.2)
    value = x @ w + b
    primal = w @ w / 2 + 1.2 * np.maximum(1 - y * value, 0).sum()
    # Strong convexity in w: any point whose loss is not lower nearby is the optimum.
    rng = np.random.default_rng(seed)
    for size in (1e-1, 1e-2, 1e-3):
        for _ in range(300):
            v, a = w + size * rng.normal(size=len(w)), b + size * rng.normal()
            assert v @ v / 2 + 1.2 * np.maximum(1 - y * (x @ v + a), 0).sum() >= primal - 1e-7


@pytest.mark.parametrize("seed", [1, 2])
def test_squared_hinge_machine_has_no_slope_left(seed):
    x, y = overlapping(seed)
    w, b = squared_hinge_machine(x, y, 1.0)
    miss = np.maximum(1 - y * (x @ w + b), 0) * y
    assert w == pytest.approx(2 * miss @ x, abs=1e-6) and b == pytest.approx(2 * miss.sum(), abs=1e-6)


def test_sections_are_fitted_as_single_machines(spark):
    x, y = overlapping(5, 90, 6)
    label = np.where(y > 0, 3, np.arange(90) % 2)
    feats = spark.createDataFrame([(i, j, float(x[i, j])) for i in range(90) for j in range(6) if x[i, j]],
                                  "story_id long, term_id int, weight double")
    stories = spark.createDataFrame([(i, int(c)) for i, c in enumerate(label)], "story_id long, label int")
    pairs = clf.SvmOneVsOne().fit(feats, stories, 6)
    for k, (a, b) in enumerate(pairs.pairs):
        own = (label == a) | (label == b)
        w, b0 = hinge_machine(x[own], np.where(label[own] == b, 1.0, -1.0), 1.2)
        assert [r["coefs"][k] for r in pairs.coefs.orderBy("term_id").collect()] == pytest.approx(w, abs=1e-4)
        assert pairs.intercepts[k] == pytest.approx(b0, abs=1e-4)
    rest = clf.SvmOneVsRest().fit(feats, stories, 6)
    w, b0 = squared_hinge_machine(x, np.where(label == 3, 1.0, -1.0), 1.0)
    assert [r["coefs"][2] for r in rest.coefs.orderBy("term_id").collect()] == pytest.approx(w, abs=1e-6)
    assert rest.intercepts[2] == pytest.approx(b0, abs=1e-6)
