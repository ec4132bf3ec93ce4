"""Multinomial naive Bayes fitted relationally on TF-IDF weights.

With ``S(c, t)`` the summed weight of term t over the stories of class c
and V the vocabulary size:

* ``log_prob(c, t) = ln((S(c, t) + 1) / (sum_u S(c, u) + V))`` (smoothing 1),
* ``log_prior(c) = ln(n_c / n)`` (priors not smoothed; stories without any
  weight still count in n_c).

Fitting is one grouped sum over the feature rows (map-side combined, so a
dominant class costs one partial row per task and term); scoring is the
linear scorer of :mod:`presswork.models.linear`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.models.linear import predict_linear
from presswork.session import ensure_checkpoint_dir


@dataclass
class NaiveBayesModel:
    table: DataFrame          # section, term, log_prob, log_prior
    classes: list[int]
    priors: list[float]

    def coefficients(self) -> DataFrame:
        """``term, coefs`` with log_prob per class in class order."""
        return (self.table.groupBy("term")
                .agg(F.array_sort(F.collect_list(F.struct("section", "log_prob"))).alias("_c"))
                .select("term", F.transform("_c", lambda x: x["log_prob"]).alias("coefs")))

    def predict(self, features: DataFrame, stories: DataFrame, key: str = "story_id") -> DataFrame:
        return predict_linear(features, self.coefficients(), self.priors, self.classes, stories, key)


def fit_naive_bayes(features: DataFrame, labels: DataFrame, vocabulary: DataFrame, key: str = "story_id",
                    label: str = "section", smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on ``features (key, term, weight)`` and ``labels (key, label)`` over ``vocabulary (term)``."""
    counts = sorted((r[0], r[1]) for r in labels.groupBy(label).count().collect())
    classes = [c for c, _ in counts]
    n = sum(k for _, k in counts)
    priors = [math.log(k / n) for _, k in counts]
    v = vocabulary.select("term").distinct()
    n_terms = v.count()
    sums = (features.join(labels.select(key, label), key)
            .groupBy(label, "term").agg(F.sum("weight").alias("s")))
    grid = v.withColumn(label, F.explode(F.array(*[F.lit(c) for c in classes])))
    full = grid.join(sums, [label, "term"], "left").withColumn("s", F.coalesce("s", F.lit(0.0)))
    totals = full.groupBy(label).agg(F.sum("s").alias("total"))
    prior_map = F.create_map(*[x for c, p in zip(classes, priors) for x in (F.lit(c), F.lit(p))])
    table = (full.join(F.broadcast(totals), label)
             .select(F.col(label).alias("section"), "term",
                     F.log((F.col("s") + smoothing) / (F.col("total") + smoothing * n_terms)).alias("log_prob"),
                     prior_map[F.col(label)].alias("log_prior")))
    # The fitted table (terms x sections) is stored once, so scoring and
    # every evaluation pass read it instead of repeating the fit.
    ensure_checkpoint_dir(features.sparkSession)
    return NaiveBayesModel(table.checkpoint(eager=True), classes, priors)
