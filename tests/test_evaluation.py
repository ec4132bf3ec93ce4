"""Metrics, majority vote, holdout splits and cross-validation folds."""

from __future__ import annotations

import itertools

import pytest
from presswork.operators import sampling as sp

LABELS = [0, 0, 0, 1, 1, 2, 2, 3]
PREDS = [0, 0, 1, 1, 1, 2, 0, 2]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(zip(LABELS, PREDS))],
                                 "story_id long, label int, prediction int")


VOTE_CASES = [([2, 2, 2, 2, 0, 1, 3], 2), ([3, 3, 3, 0, 0, 1, 2], 3), ([3, 3, 3, 1, 1, 1, 2], 1),
              ([3, 3, 2, 2, 1, 1, 0], 1)]


def _votes(spark, cases):
    rows = [(i, f"m{k}", v) for i, (votes, _) in enumerate(cases) for k, v in enumerate(votes)]
    return spark.createDataFrame(rows, "story_id long, model string, prediction int")


def test_folds_cut_each_class_in_order(spark):
    df = spark.createDataFrame([(i, 0) for i in range(7)] + [(100 + i, 1) for i in range(3)],
                               "story_id long, section int")
    folds = {r["story_id"]: r["fold"] for r in sp.stratified_folds(df, 3).collect()}
    assert [folds[i] for i in range(7)] == [0, 0, 0, 1, 1, 2, 2]
    assert [folds[100 + i] for i in range(3)] == [0, 1, 2]


@pytest.mark.parametrize("n, ratio", [(1, 0.25), (10, 0.25), (97, 0.3), (400, 0.0005)])
def test_exact_holdout_size_and_partition(spark, n, ratio):
    df = spark.createDataFrame([(i * 7 + 3,) for i in range(n)], "story_id long")
    split = sp.exact_holdout(df, ratio)
    rows = split.collect()
    assert len(rows) == n and len({r["story_id"] for r in rows}) == n
    assert sum(r["split"] == "holdout" for r in rows) == -(-int(ratio * 10_000) * n // 10_000)
    again = {r["story_id"]: r["split"] for r in sp.exact_holdout(df.repartition(5), ratio).collect()}
    assert again == {r["story_id"]: r["split"] for r in rows}


def test_threshold_holdout_is_deterministic(spark):
    df = spark.createDataFrame([(i,) for i in range(200)], "story_id long")
    a = {r[0]: r[1] for r in sp.threshold_holdout(df).collect()}
    b = {r[0]: r[1] for r in sp.threshold_holdout(df.repartition(3)).collect()}
    assert a == b
    assert 20 < sum(v == "holdout" for v in a.values()) < 80


def test_folds_partition_every_class(spark):
    rows = [(i, i % 4) for i in range(50)]
    df = spark.createDataFrame(rows, "story_id long, section int")
    folds = sp.stratified_folds(df, 3).collect()
    assert sorted(r["story_id"] for r in folds) == list(range(50))
    for c, grp in itertools.groupby(sorted(folds, key=lambda r: r["section"]), key=lambda r: r["section"]):
        sizes = sorted(sum(1 for r in g) for _, g in itertools.groupby(sorted(grp, key=lambda r: r["fold"]),
                                                                      key=lambda r: r["fold"]))
        assert sizes[-1] - sizes[0] <= 1


def test_rank_within_many_buckets_matches_sorting(spark):
    from presswork.operators.ranking import rank_within
    rows = [(i % 3, f"k{(i * 7919) % 1000:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, key string")
    got = {(r["g"], r["key"]): r["rank"] for r in rank_within(df, ["g"], "key", rows_per_bucket=37).collect()}
    for g in range(3):
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


def test_stratified_folds_with_small_buckets(spark):
    df = spark.createDataFrame([(i * 3 + 1, i % 2) for i in range(301)], "story_id long, section int")
    folds = {r["story_id"]: r["fold"] for r in sp.stratified_folds(df, 3, rows_per_bucket=16).collect()}
    for c in range(2):
        ids = sorted(i * 3 + 1 for i in range(301) if i % 2 == c)
        n, k = len(ids), 3
        q, r = divmod(n, k)
        expect = [f for f in range(k) for _ in range(q + (1 if f < r else 0))]
        assert [folds[i] for i in ids] == expect
