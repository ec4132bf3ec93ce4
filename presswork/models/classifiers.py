"""The section classifiers, behind one interface.

Every classifier is fitted on the labelled part of a
:class:`~presswork.plans.feature_jobs.FeatureSet` and predicts
``story_id, prediction`` for any part.  Linear models keep their
coefficients as a table and score relationally (a join and a grouped sum),
so scoring never builds vectors; forests, boosted trees and networks are sent to
the tasks, which score rows of weights.

Settings follow the original job: C = 1 and 1.2 for the linear machines,
1,000 entropy trees for the forests, hidden layers (150, 10) and (300)
for the networks.  The support vector machines are
fitted by :mod:`presswork.models.margins`, forests by :mod:`presswork.models.trees`,
boosted trees by :mod:`presswork.models.boosting`, networks by :mod:`presswork.models.networks` and ridge by
:mod:`presswork.models.ridge_cv`.  Multinomial logistic regression is pyspark.ml's: ``regParam = 1 / (C n)`` equals
``0.5 |W|^2 + C sum(NLL)`` with unpenalised intercepts.
"""

from __future__ import annotations

import itertools
import math
import threading
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.models.boosting import bins_of, boost, boosted_scores
from presswork.models.linear import argmax_label, linear_scores
from presswork.models.margins import fit_machines, hinge_machine, squared_hinge_machine
from presswork.models.naive_bayes import fit_naive_bayes
from presswork.models.networks import activations, fit_network
from presswork.models.samples import dense, fitting_stories, with_terms
from presswork.models.trees import best_cut, grow_tree, join_trees, mean_votes, pack_tree, random_cut, unpack_tree
from presswork.models.vectors import assemble

SEED = 128900
#: Weights laid out at once when stories are scored.
CELLS = 1 << 22
#: A forest keeps all cores busy, so forests fitted side by side wait for each other and do not fill the driver together.
ONE_FOREST = threading.Lock()


def _coef_table(spark, rows: list[list[float]]) -> DataFrame:
    """``term_id, coefs`` from per-output coefficient rows (outputs x features)."""
    d = len(rows[0]) if rows else 0
    data = [(j, [float(r[j]) for r in rows]) for j in range(d)]
    return spark.createDataFrame(data, "term_id int, coefs array<double>")


@dataclass
class Classifier:
    """Base: ``fit(train_features, train_stories, n_features)`` then ``predict(features, stories)``."""

    name: str = "classifier"
    classes: list[int] = field(default_factory=list)

    def _index(self, stories: DataFrame) -> DataFrame:
        m = F.create_map(*[x for i, c in enumerate(self.classes) for x in (F.lit(c), F.lit(float(i)))])
        return stories.withColumn("_y", m[F.col("label")])

    def _classes_of(self, stories: DataFrame) -> list[int]:
        return sorted(r[0] for r in stories.select("label").distinct().collect())


class NaiveBayes(Classifier):
    def __init__(self):
        super().__init__("naive_bayes")

    def fit(self, feats, stories, n_features, vocabulary=None):
        self.classes = self._classes_of(stories)
        vocab = vocabulary if vocabulary is not None else feats.select("term").distinct()
        self.model = fit_naive_bayes(feats, stories.select("story_id", F.col("label").alias("section")), vocab)
        return self

    def predict(self, feats, stories):
        return self.model.predict(feats, stories)


class _Linear(Classifier):
    """Scores ``intercepts + X coefs`` relationally; subclasses set coefs and how to vote."""

    def _scores(self, feats, stories):
        return linear_scores(feats.select("story_id", "term_id", "weight"), self.coefs, self.intercepts,
                             stories, term_col="term_id")

    def predict(self, feats, stories):
        s = self._scores(feats, stories)
        cols = [F.col(f"s{i}") for i in range(len(self.intercepts))]
        return s.select("story_id", argmax_label(cols, self.classes).alias("prediction"))


class LogisticRegressionSections(_Linear):
    def __init__(self, C: float = 1.0, max_iter: int = 300, tol: float = 1e-8):
        super().__init__("logistic_regression")
        self.C, self.max_iter, self.tol = C, max_iter, tol

    def fit(self, feats, stories, n_features, vocabulary=None):
        self.classes = self._classes_of(stories)
        data = self._index(assemble(feats, stories, n_features))
        n = data.count()
        lr = LogisticRegression(featuresCol="features", labelCol="_y", family="multinomial",
                                regParam=1.0 / (self.C * n), elasticNetParam=0.0, standardization=False,
                                fitIntercept=True, maxIter=self.max_iter, tol=self.tol)
        m = lr.fit(data)
        mat = m.coefficientMatrix.toArray()
        self.coefs = _coef_table(feats.sparkSession, [list(r) for r in mat])
        self.intercepts = list(m.interceptVector.toArray())
        return self


class SvmOneVsOne(_Linear):
    """A linear SVM per section pair; each pair votes; ties to the smallest section."""

    def __init__(self, C: float = 1.2):
        super().__init__("svm_one_vs_one")
        self.C = C

    def fit(self, feats, stories, n_features, vocabulary=None):
        self.classes = self._classes_of(stories)
        self.pairs = list(itertools.combinations(self.classes, 2))
        fitted = [([0.0] * n_features, 0.0)]
        if self.pairs:
            fitted = fit_machines(feats, stories, n_features, [([a], [b]) for a, b in self.pairs], hinge_machine, self.C)
        self.coefs = _coef_table(feats.sparkSession, [w for w, _ in fitted])
        self.intercepts = [b for _, b in fitted]
        return self

    def predict(self, feats, stories):
        if not self.pairs:
            return stories.select("story_id", F.lit(self.classes[0]).alias("prediction"))
        s = self._scores(feats, stories)
        wins = []
        for c in self.classes:
            w = F.lit(0)
            for i, (a, b) in enumerate(self.pairs):
                if c == a:
                    w = w + F.when(F.col(f"s{i}") <= 0, 1).otherwise(0)
                elif c == b:
                    w = w + F.when(F.col(f"s{i}") > 0, 1).otherwise(0)
            wins.append(w.cast("double"))
        return s.select("story_id", argmax_label(wins, self.classes).alias("prediction"))


class SvmOneVsRest(_Linear):
    """One squared-hinge SVM per section against the others; highest decision value wins."""

    def __init__(self, C: float = 1.0):
        super().__init__("svm_one_vs_rest")
        self.C = C

    def fit(self, feats, stories, n_features, vocabulary=None):
        self.classes = self._classes_of(stories)
        sides = [([o for o in self.classes if o != c], [c]) for c in self.classes]
        fitted = fit_machines(feats, stories, n_features, sides, squared_hinge_machine, self.C)
        self.coefs = _coef_table(feats.sparkSession, [w for w, _ in fitted])
        self.intercepts = [b for _, b in fitted]
        return self


class RidgeSections(_Linear):
    """Least squares on +-1 targets per section with penalty alpha; intercept unpenalised.  All sections share each pass over the stories."""

    def __init__(self, alpha: float = 1.0):
        super().__init__("ridge")
        self.alpha = alpha

    def fit(self, feats, stories, n_features, vocabulary=None):
        from presswork.models.ridge_cv import fit_ridge
        self.classes = self._classes_of(stories)
        weights, self.intercepts = fit_ridge(feats, stories, self.classes, np.zeros((n_features, len(self.classes))), self.alpha)
        self.coefs = _coef_table(feats.sparkSession, weights.T.tolist())
        return self


class _Rowwise(Classifier):
    """Models of bounded size that predict from rows of weights; subclasses give the class probabilities."""

    def _fitting_rows(self, feats, stories, n_features) -> DataFrame:
        self.classes, self.n_features = self._classes_of(stories), n_features
        return with_terms(fitting_stories(stories).select("story_id", "label"), feats)

    def predict(self, feats, stories):
        model = feats.sparkSession.sparkContext.broadcast(self.model)
        classes, n_features, opened, probabilities = np.array(self.classes), self.n_features, self.opened, self.probabilities
        lines = max(500, CELLS // max(1, n_features))

        def score(frames):
            known = opened(model.value)
            for frame in frames:
                for at in range(0, len(frame), lines):
                    rows = frame.iloc[at:at + lines]
                    best = probabilities(known, dense(rows, n_features)).argmax(1)
                    yield pd.DataFrame({"story_id": rows["story_id"], "prediction": classes[best]})

        # Scoring takes long for few bytes, so rows are dealt to all cores whatever their size.
        rows = with_terms(stories.select("story_id"), feats).repartition(4 * feats.sparkSession.sparkContext.defaultParallelism, "story_id")
        return rows.mapInPandas(score, "story_id long, prediction int")

    @staticmethod
    def opened(model):
        """The model as tasks use it, from the form in which it is sent."""
        return model


class ForestSections(_Rowwise):
    """Trees without a depth limit; the section with the highest mean share of the leaves wins."""

    def __init__(self, name: str, cut, bootstrap: bool, trees: int = 1000, seed: int = SEED):
        super().__init__(name)
        self.cut, self.bootstrap, self.trees, self.seed = cut, bootstrap, trees, seed

    def fit(self, feats, stories, n_features, vocabulary=None):
        # As Arrow data, since rows of Python numbers take ten times the driver's memory.
        rows = self._fitting_rows(feats, stories, n_features).toArrow().to_pandas().sort_values("story_id")
        sc = feats.sparkSession.sparkContext
        sent, classes, cut, bootstrap, seed = sc.broadcast(rows), self.classes, self.cut, self.bootstrap, self.seed

        def grow(frames):
            x = dense(sent.value, n_features)
            y = (sent.value["label"].to_numpy()[:, None] == np.array(classes)).astype(np.float64)
            for frame in frames:
                for i in frame["id"]:
                    tree = grow_tree(x, y, np.random.default_rng([seed, i]), cut, bootstrap)
                    yield pd.DataFrame({"id": [i], "tree": [pack_tree(tree)]})

        numbers = feats.sparkSession.range(0, self.trees, 1, min(self.trees, 4 * sc.defaultParallelism))
        with ONE_FOREST:
            grown = numbers.mapInPandas(grow, "id long, tree binary").collect()
            self.model = [bytes(r["tree"]) for r in sorted(grown, key=lambda r: r["id"])]
            del grown
        sent.destroy()
        return self

    @staticmethod
    def opened(model):
        return join_trees([unpack_tree(tree) for tree in model])

    @staticmethod
    def probabilities(model, x):
        return mean_votes(*model, x)


class NetworkSections(_Rowwise):
    def __init__(self, hidden: tuple[int, ...], name: str, seed: int = SEED):
        super().__init__(name)
        self.hidden, self.seed = hidden, seed

    def fit(self, feats, stories, n_features, vocabulary=None):
        rows = self._fitting_rows(feats, stories, n_features)
        classes, hidden, seed = self.classes, self.hidden, self.seed

        def fit(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("story_id")
            y = (group["label"].to_numpy()[:, None] == np.array(classes)).astype(np.float32)
            layers = fit_network(dense(group, n_features), y, hidden, seed)
            return pd.DataFrame({"layer": range(len(layers)), "w": [w.ravel() for w in layers]})

        # A network's steps build on each other: one task sees all fitting stories, whose number is bounded.
        found = rows.withColumn("network", F.lit(0)).groupBy("network").applyInPandas(fit, "layer int, w array<float>")
        found = found.toPandas().sort_values("layer")
        self.model = [np.reshape(w, (-1, size)) for w, size in zip(found["w"], [*hidden, len(classes)])]
        return self

    @staticmethod
    def probabilities(model, x):
        return activations(model, x)[-1]


class BoostedTreesSections(_Rowwise):
    """A tree per section and round, all fitted to one softmax; the highest summed score wins."""

    def __init__(self, rounds: int = 100, depth: int = 3, rate: float = 0.1):
        super().__init__("boosted_trees")
        self.rounds, self.depth, self.rate = rounds, depth, rate

    def fit(self, feats, stories, n_features, vocabulary=None):
        rows = self._fitting_rows(feats, stories, n_features)
        self.model = boost(rows, self.classes, n_features, self.rounds, self.depth, self.rate)
        return self

    @staticmethod
    def probabilities(model, x):
        return boosted_scores(model, bins_of(x, model.bounds))


def make(name: str) -> Classifier:
    """A classifier by its registry name, with the original job's settings."""
    if name == "naive_bayes":
        return NaiveBayes()
    if name == "logistic_regression":
        return LogisticRegressionSections()
    if name == "svm_one_vs_one":
        return SvmOneVsOne()
    if name == "svm_one_vs_rest":
        return SvmOneVsRest()
    if name == "ridge":
        return RidgeSections()
    if name == "ridge_cv":
        from presswork.models.ridge_cv import RidgeCVSections
        return RidgeCVSections()
    if name == "random_forest":
        return ForestSections("random_forest", best_cut, bootstrap=True)
    if name == "extra_trees":
        return ForestSections("extra_trees", random_cut, bootstrap=False)
    if name == "mlp_two_layer":
        return NetworkSections((150, 10), "mlp_two_layer")
    if name == "mlp_one_layer":
        return NetworkSections((300,), "mlp_one_layer")
    if name == "boosted_trees":
        return BoostedTreesSections()
    if name == "quadratic_discriminant":
        from presswork.models.qda import QdaSections
        return QdaSections()
    raise KeyError(name)


def majority_share(stories: DataFrame) -> float:
    """Share of the most frequent label (the accuracy a constant guess reaches)."""
    counts = [r[1] for r in stories.groupBy("label").count().collect()]
    return max(counts) / sum(counts) if counts else math.nan
