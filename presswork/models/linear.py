"""Relational scoring of linear models over long-form features.

A linear model is a coefficient table ``term, coefs`` (one array entry per
class, in class order) plus per-class intercepts.  Scoring joins the
``story_id, term, weight`` rows to the coefficient table, sums per story,
and adds the intercepts; stories without rows score by the intercepts
alone.  The coefficient table is model-sized and is broadcast when its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def argmax_label(scores: list[Column], classes: list[int]) -> Column:
    """Class with the highest score; exact ties go to the smallest class."""
    order = sorted(range(len(classes)), key=lambda i: classes[i])
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    expr = None
    for i in order:
        cond = scores[i] == best
        expr = F.when(cond, F.lit(classes[i])) if expr is None else expr.when(cond, F.lit(classes[i]))
    return expr.otherwise(F.lit(classes[order[0]]))


def linear_scores(features: DataFrame, coefs: DataFrame, intercepts: list[float], stories: DataFrame,
                  key: str = "story_id", term_col: str = "term") -> DataFrame:
    """``key, s0..s{K-1}``: intercept plus summed weight x coefficient per class, for every story."""
    k = len(intercepts)
    joined = features.select(key, term_col, "weight").join(coefs.select(term_col, "coefs"), term_col)
    sums = joined.groupBy(key).agg(*[F.sum(F.col("weight") * F.col("coefs")[i]).alias(f"_p{i}") for i in range(k)])
    base = stories.select(key).join(sums, key, "left")
    return base.select(key, *[(F.lit(float(intercepts[i])) + F.coalesce(F.col(f"_p{i}"), F.lit(0.0))).alias(f"s{i}")
                              for i in range(k)])


def predict_linear(features: DataFrame, coefs: DataFrame, intercepts: list[float], classes: list[int],
                   stories: DataFrame, key: str = "story_id", term_col: str = "term") -> DataFrame:
    """``key, prediction`` by arg-max of the linear scores."""
    s = linear_scores(features, coefs, intercepts, stories, key, term_col)
    return s.select(key, argmax_label([F.col(f"s{i}") for i in range(len(classes))], classes).alias("prediction"))
