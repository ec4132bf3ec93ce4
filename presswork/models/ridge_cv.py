"""Ridge classifier with the penalty chosen by leave-one-out error.

With centred features ``X`` and +-1 targets ``Y``, and ``M`` the inverse of ``X X' + alpha I``,
a story's target differs from the fit without that story by ``(M Y)_i / M_ii``.  The matrices have a
line per story and none per term, so the vocabulary may be of any size.  Spark
deals each penalty the stories, and one task per penalty sums its errors.  Its weights
``X' M Y`` are where the fit on all labelled stories starts, which conjugate
gradients finish with sums over partitioned stories.  For a vocabulary of moderate size, one
pass over the stories sums the products of all pairs of terms instead, which give the weights directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.models.classifiers import _Linear, _coef_table
from presswork.models.samples import dense, fitting_stories, with_terms

ALPHAS = (0.001, 0.01, 0.1, 1.0)
#: About as many stories of a section choose the penalty; all, if it has fewer.
CHOOSING_STORIES = 1_500
#: Largest error of a weight.
GAP = 1e-7
#: Terms whose weights are laid out at once.
TERMS_AT_ONCE = 1_024
#: Largest vocabulary whose pairs of terms are summed (32 MB in each task).
PAIRED_TERMS = 2_000


def story_products(story: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Dot products of all pairs of ``n`` stories, from the weight of each story's terms."""
    order = np.argsort(term, kind="stable")
    story, weight = story[order], weight[order]
    # Terms that no story has take no room.
    _, term = np.unique(term[order], return_inverse=True)
    products = np.zeros((n, n))
    for low in range(0, int(term.max(initial=-1)) + 1, TERMS_AT_ONCE):
        own = slice(*np.searchsorted(term, [low, low + TERMS_AT_ONCE]))
        block = np.zeros((n, TERMS_AT_ONCE))
        block[story[own], term[own] - low] = weight[own]
        products += block @ block.T
    return products


def judge_penalty(rows: pd.DataFrame, classes: np.ndarray) -> pd.DataFrame:
    """``alpha, error, terms, start``: squared leave-one-out errors of a penalty, and the weights of its fit.

    ``rows`` has ``alpha, story_id, label, terms, weights``; ``start`` holds a weight per term and class.
    """
    rows = rows.sort_values("story_id")
    alpha, n = float(rows["alpha"].iloc[0]), len(rows)
    story = np.repeat(np.arange(n), [0 if t is None else len(t) for t in rows["terms"]])
    term = np.concatenate([np.zeros(0, np.int32), *rows["terms"].dropna()])
    weight = np.concatenate([np.zeros(0), *rows["weights"].dropna()])
    targets = np.where(rows["label"].to_numpy()[:, None] == classes, 1.0, -1.0)
    products = story_products(story, term, weight, n)
    mean = products.mean(0)
    inverse = np.linalg.inv(products - mean - mean[:, None] + mean.mean() + alpha * np.eye(n))
    shares = inverse @ (targets - targets.mean(0))
    error = float(((shares / np.diag(inverse)[:, None]) ** 2).sum())
    terms, place = np.unique(term, return_inverse=True)
    start = [np.bincount(place, weight * share[story], len(terms)) for share in shares.T]
    return pd.DataFrame({"alpha": [alpha], "error": [error], "terms": [terms], "start": [np.stack(start, 1).ravel()]})


def sums_by_term(rows: DataFrame, directions: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """``T' (T directions - shift)`` for the weights ``T`` of all stories in ``rows`` (``terms, weights``).

    Each task adds up its own stories, and one row per term leaves it.
    """
    sent = rows.sparkSession.sparkContext.broadcast((directions, shift))

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        directions, shift = sent.value
        total = np.zeros_like(directions)
        for frame in frames:
            for terms, weights in zip(frame["terms"], frame["weights"]):
                total[terms] += np.outer(weights, weights @ directions[terms] - shift)
        some = np.flatnonzero(total.any(1))
        if len(some):  # a column of no lists has no type
            yield pd.DataFrame({"term_id": some.astype(np.int32), "part": list(total[some])})

    sums = (rows.mapInPandas(add, "term_id int, part array<double>").groupBy("term_id")
            .agg(F.array(*[F.sum(F.col("part")[k]) for k in range(len(shift))]).alias("total")).toPandas())
    out = np.zeros_like(directions)
    if len(sums):
        out[sums["term_id"]] = np.stack(sums["total"])
    return out


def finish_fit(rows: DataFrame, weights: np.ndarray, mean: np.ndarray, wanted: np.ndarray, alpha: float) -> np.ndarray:
    """The ridge weights of all stories in ``rows``, by conjugate gradients from ``weights`` on.

    ``mean`` holds the terms' mean weights and ``wanted`` their products with the centred targets.
    """
    def product(w: np.ndarray) -> np.ndarray:
        return sums_by_term(rows, w, mean @ w) + alpha * w

    left = wanted - product(weights)
    step, size = left, (left ** 2).sum(0)
    # The penalty bounds how far a weight is off, given what is left.
    while np.sqrt(size.max()) > GAP * alpha:
        moved = product(step)
        length = size / np.maximum((step * moved).sum(0), np.finfo(float).tiny)
        weights, left = weights + length * step, left - length * moved
        before, size = size, (left ** 2).sum(0)
        step = left + size / np.maximum(before, np.finfo(float).tiny) * step
    return weights


def products_of_terms(rows: DataFrame, n_features: int) -> np.ndarray:
    """``T' T`` for the weights ``T`` of all stories in ``rows`` (``terms, weights``)."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_features, n_features))
        for frame in frames:
            for at in range(0, len(frame), TERMS_AT_ONCE):
                block = dense(frame.iloc[at:at + TERMS_AT_ONCE], n_features, np.float64)
                total += block.T @ block
        some = np.flatnonzero(total.any(1))
        if len(some):  # a column of no lists has no type
            yield pd.DataFrame({"term_id": some.astype(np.int32), "part": list(total[some])})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"term_id": group["term_id"].iloc[:1], "total": [np.sum(np.stack(group["part"]), 0)]})

    sums = (rows.mapInPandas(add, "term_id int, part array<double>").groupBy("term_id")
            .applyInPandas(join, "term_id int, total array<double>").toArrow())
    out = np.zeros((n_features, n_features))
    if len(sums):
        out[sums["term_id"].to_numpy()] = sums["total"].combine_chunks().flatten().to_numpy().reshape(len(sums), -1)
    return out


def fit_ridge(feats: DataFrame, stories: DataFrame, classes: list[int], start: np.ndarray, alpha: float) -> tuple[np.ndarray, list[float]]:
    """Weights (a line per term, a column per class) and intercepts of the ridge fit on all ``stories``, searched from ``start``."""
    n_features = len(start)
    sizes = {r["label"]: r["count"] for r in stories.groupBy("label").count().collect()}
    n = sum(sizes.values())
    target_mean = np.array([2 * sizes[c] / n - 1 for c in classes])
    totals = (feats.select("story_id", "term_id", "weight").join(stories.select("story_id", "label"), "story_id")
              .groupBy("term_id").agg(F.sum("weight"), *[F.sum(F.when(F.col("label") == c, F.col("weight")).otherwise(0.0)) for c in classes])
              .toPandas().to_numpy(float))
    term, total, own = totals[:, 0].astype(int), totals[:, 1], totals[:, 2:]
    mean, wanted = np.zeros(n_features), np.zeros_like(start)
    mean[term] = total / n
    wanted[term] = 2 * own - total[:, None] * (1 + target_mean)

    rows = with_terms(stories.select("story_id"), feats).where("terms is not null").select("terms", "weights").persist()
    if n_features <= PAIRED_TERMS:
        centred = products_of_terms(rows, n_features) - n * np.outer(mean, mean)
        weights = np.linalg.solve(centred + alpha * np.eye(n_features), wanted)
    else:
        weights = finish_fit(rows, start, mean, wanted, alpha)
    rows.unpersist()
    return weights, (target_mean - mean @ weights).tolist()


class RidgeCVSections(_Linear):
    """Ridge on +-1 targets with the penalty of least leave-one-out error; ties go to the smaller one."""

    def __init__(self, alphas=ALPHAS):
        super().__init__("ridge_cv")
        self.alphas = tuple(alphas)

    def fit(self, feats, stories, n_features, vocabulary=None):
        self.classes = self._classes_of(stories)
        classes = np.array(self.classes)
        chosen = with_terms(fitting_stories(stories, CHOOSING_STORIES).select("story_id", "label"), feats)
        judged = {r["alpha"]: r for r in
                  chosen.withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in self.alphas])))
                  .groupBy("alpha").applyInPandas(lambda rows: judge_penalty(rows, classes),
                                                  "alpha double, error double, terms array<int>, start array<double>").collect()}
        self.loo_errors = [judged[float(a)]["error"] for a in self.alphas]
        self.alpha = min(zip(self.loo_errors, self.alphas))[1]
        start = np.zeros((n_features, len(classes)))
        best = judged[float(self.alpha)]
        start[best["terms"]] = np.reshape(best["start"], (-1, len(classes)))

        weights, self.intercepts = fit_ridge(feats, stories, self.classes, start, self.alpha)
        self.coefs = _coef_table(feats.sparkSession, weights.T.tolist())
        return self
