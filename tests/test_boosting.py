"""Boosted trees: single cuts against all possible ones, a round against a plain fit, and laws of the predictions."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from presswork.models import boosting as bo
from presswork.models import classifiers as clf


@pytest.fixture(scope="module")
def stories(spark):
    """120 stories of sections 0, 2 and 3, told apart by pairs of terms; story 7 has no terms."""
    rng = np.random.default_rng(8)
    x = np.where(rng.random((120, 6)) < 0.5, rng.random((120, 6)) + 0.1, 0).astype(np.float32)
    x[7] = 0
    y = np.where((x[:, 0] > 0) != (x[:, 1] > 0), 0, np.where(x[:, 2] > 0.5, 2, 3))
    rows = [(i, j, float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    rows = [(int(i), int(j), w) for i, j, w in rows]
    return (x, y, spark.createDataFrame(rows, "story_id long, term_id int, weight double"),
            spark.createDataFrame([(i, int(c)) for i, c in enumerate(y)], "story_id long, label int"))


def test_best_cut_is_the_best_of_all():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, bo.BINS + 1, (40, 3)).astype(np.uint8)
    sums = bo.slopes(rng.normal(size=(40, 2)), np.eye(2)[rng.integers(0, 2, 40)])
    node = rng.integers(0, 2, (40, 2))
    gain, term, cut, below, above = bo.best_cuts(*bo.level_sums(bins, sums, node, 2))
    for section, side in itertools.product(range(2), range(2)):
        slot, own = section * 2 + side, node[:, section] == side
        r = sums[own, section, 0]

        def error(t: int, b: int) -> float:
            right = bins[own, t] > b
            return sum(((part - part.mean()) ** 2).sum() for part in (r[right], r[~right]) if len(part))

        least = min(error(t, b) for t in range(3) for b in range(bo.BINS))
        assert error(term[slot], cut[slot]) == pytest.approx(least)
        assert gain[slot] == pytest.approx(((r - r.mean()) ** 2).sum() - least)
        assert below[slot][2] + above[slot][2] == own.sum()


def test_a_round_follows_the_softmax(stories):
    """One round of single cuts: every leaf is the Newton step of the stories that reach it."""
    x, y, features, labels = stories
    model = clf.BoostedTreesSections(rounds=1, depth=1, rate=1.0).fit(features, labels, 6).model
    shares = np.array([(y == c).mean() for c in (0, 2, 3)])
    assert np.allclose(model.start, np.log(shares))
    bins = bo.bins_of(x, model.bounds)
    for k, c in enumerate((0, 2, 3)):
        right = bins[:, model.term[k, 0]] > model.cut[k, 0]
        for leaf, part in enumerate((~right, right)):
            slope = (y[part] == c).sum() - part.sum() * shares[k]
            assert model.value[k, leaf] == pytest.approx(2 / 3 * slope / (part.sum() * shares[k] * (1 - shares[k])))


def test_learns_pairs_of_terms_and_repeats(stories):
    """No single term tells these sections apart, so only deeper trees can."""
    x, y, features, labels = stories
    runs = [{r.story_id: r.prediction for r in clf.BoostedTreesSections(rounds=12, rate=0.3).fit(features, labels, 6)
             .predict(features, labels).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and sorted(runs[0]) == list(range(120))
    assert sum(runs[0][i] == y[i] for i in runs[0]) > 110


def test_one_section_or_no_terms(spark, stories):
    _, y, features, labels = stories
    one = clf.BoostedTreesSections(rounds=2).fit(features, labels.where("label = 2"), 6)
    assert {r.prediction for r in one.predict(features, labels).collect()} == {2}
    none = clf.BoostedTreesSections(rounds=2).fit(features.where("false"), labels, 0)
    assert {r.prediction for r in none.predict(features.where("false"), labels).collect()} == {(0, 2, 3)[int(np.argmax(
        [(y == c).sum() for c in (0, 2, 3)]))]}
