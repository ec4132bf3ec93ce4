"""Forests and networks: laws of their predictions, and single cuts against all possible ones."""

from __future__ import annotations

import numpy as np
import pytest

from presswork.models import classifiers as clf
from presswork.models.trees import best_cut, disorder, grow_tree, join_trees, mean_votes, pack_tree, random_cut, unpack_tree


@pytest.fixture(scope="module")
def stories(spark):
    """120 stories of sections 0, 2 and 3 with overlapping weights; story 7 has none."""
    rng = np.random.default_rng(5)
    y = np.array([(0, 2, 3)[i % 3] for i in range(120)])
    x = rng.random((120, 12)) * 0.8
    x[np.arange(120), y * 3] += 0.6
    x[7] = 0
    rows = [(i, j, float(x[i, j])) for i in range(120) for j in range(12) if x[i, j]]
    return (y, spark.createDataFrame(rows, "story_id long, term_id int, weight double"),
            spark.createDataFrame([(i, int(c)) for i, c in enumerate(y)], "story_id long, label int"))


@pytest.mark.parametrize("make", [
    lambda: clf.ForestSections("random_forest", best_cut, bootstrap=True, trees=40),
    lambda: clf.ForestSections("extra_trees", random_cut, bootstrap=False, trees=40),
    lambda: clf.NetworkSections((15, 10), "network"),
    lambda: clf.NetworkSections((30,), "network")])
def test_better_than_the_majority_and_repeatable(stories, make):
    y, features, labels = stories
    train, rest = labels.where("story_id < 80"), labels.where("story_id >= 80")
    runs = [{r.story_id: r.prediction for r in make().fit(features.where("story_id < 80"), train, 12)
             .predict(features.where("story_id >= 80"), rest).collect()} for _ in range(2)]
    assert runs[0] == runs[1]
    assert sorted(runs[0]) == list(range(80, 120)) and set(runs[0].values()) <= {0, 2, 3}
    assert sum(runs[0][i] == y[i] for i in runs[0]) > 20


def test_best_cut_is_the_best_of_all():
    rng = np.random.default_rng(2)
    x, classes = rng.integers(0, 6, (30, 4)).astype(np.float32), np.eye(3)[rng.integers(0, 3, 30)]
    column, cut = best_cut(x, classes, rng)

    def cost(c, t):
        return disorder(classes[x[:, c] > t].sum(0)) + disorder(classes[x[:, c] <= t].sum(0))

    assert cost(column, cut) == pytest.approx(min(cost(c, t + 0.5) for c in range(4) for t in range(5)))


@pytest.mark.parametrize("cut", [best_cut, random_cut])
def test_trees_grow_until_leaves_are_pure(cut):
    """A single column that changes class at every value needs a tree deeper than 30 at times, and is learnt whole."""
    x, classes = np.arange(200, dtype=np.float32)[:, None], np.eye(2)[np.arange(200) % 2]
    tree = grow_tree(x, classes, np.random.default_rng(1), cut, bootstrap=False)
    assert (mean_votes(*join_trees([tree, tree]), x) == classes).all()


def test_packed_trees_are_small_and_whole():
    """A forest passes through the driver, so its trees travel in a fraction of their size and come back as they were."""
    rng = np.random.default_rng(4)
    x, classes = rng.random((3000, 5)).astype(np.float32), np.eye(4)[rng.integers(0, 4, 3000)]
    tree = grow_tree(x, classes, rng, random_cut, bootstrap=False)
    packed = pack_tree(tree)
    assert len(packed) < sum(part.nbytes for part in tree) / 4
    assert all((a == b).all() for a, b in zip(tree, unpack_tree(packed)))


def test_nodes_within_a_tree_take_little_room():
    """Forests of several models are in the driver at once, so their trees hold no votes but those of leaves."""
    rng = np.random.default_rng(4)
    x, classes = rng.random((3000, 5)).astype(np.float32), np.eye(4)[rng.integers(0, 4, 3000)]
    tree = grow_tree(x, classes, rng, random_cut, bootstrap=False)
    assert len(pack_tree(tree)) < 8 * len(tree.feature)
