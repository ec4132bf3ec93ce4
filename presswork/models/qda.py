"""Quadratic discriminant analysis: one Gaussian per section with its own covariance.

Per class the mean and covariance are aggregated on the executors
(``RowMatrix.computeCovariance`` over that class's vectors); each
covariance is shrunk towards the identity, ``(1 - r) S + r I``, because a
class usually has fewer stories than terms.  Its eigendecomposition (d x
d, model-sized) is broadcast and a ``mapInPandas`` pass scores every story
by the class log-posterior ``log p_c - 0.5 log|S_c| - 0.5 (x - m_c)' S_c^-1 (x - m_c)``.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import functions as F

from presswork.models.classifiers import Classifier

SHRINK = 0.1
#: Most terms of a covariance matrix that the driver decomposes.
MAX_GRAM_FEATURES = 8192


class QdaSections(Classifier):
    def __init__(self, shrink: float = SHRINK):
        super().__init__("quadratic_discriminant")
        self.shrink = shrink

    def _rows(self, feats, stories):
        grouped = feats.groupBy("story_id").agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_t"))
        empty = F.array().cast("array<struct<term_id:int,weight:double>>")
        return (stories.join(grouped, "story_id", "left")
                .withColumn("_idx", F.transform(F.coalesce("_t", empty), lambda x: x["term_id"]))
                .withColumn("_val", F.transform(F.coalesce("_t", empty), lambda x: x["weight"])).drop("_t"))

    def fit(self, feats, stories, n_features, vocabulary=None):
        from presswork.models.vectors import assemble
        if n_features > MAX_GRAM_FEATURES:
            raise ValueError(f"{n_features} features exceed the covariance bound {MAX_GRAM_FEATURES}")
        self.classes = self._classes_of(stories)
        d = n_features
        data = assemble(feats, stories, d).persist()
        total = data.count()
        params = []
        for c in self.classes:
            part = MLUtils.convertVectorColumnsFromML(data.where(F.col("label") == c).select("features"), "features")
            rm = RowMatrix(part.rdd.map(lambda r: r[0]))
            n_c = rm.numRows()
            stats = rm.computeColumnSummaryStatistics()
            mean = np.asarray(stats.mean())
            cov = rm.computeCovariance().toArray() if n_c > 1 else np.zeros((d, d))
            cov = (1 - self.shrink) * cov + self.shrink * np.eye(d)
            lam, q = np.linalg.eigh(cov)
            lam = np.clip(lam, 1e-12, None)
            params.append((np.log(n_c / total), mean, lam, q))
        data.unpersist()
        self.d = d
        self.bparams = feats.sparkSession.sparkContext.broadcast(params)
        return self

    def predict(self, feats, stories):
        rows = self._rows(feats, stories.select("story_id"))
        bp, d, classes = self.bparams, self.d, self.classes

        def score(batches):
            import pandas as pd
            params = bp.value
            for pdf in batches:
                m = len(pdf)
                x = np.zeros((m, d))
                for r, (idx, val) in enumerate(zip(pdf["_idx"], pdf["_val"])):
                    if len(idx):
                        x[r, np.asarray(idx, dtype=int)] = np.asarray(val, dtype=float)
                best = np.full(m, -np.inf)
                pred = np.full(m, classes[0])
                for c, (lp, mean, lam, q) in zip(classes, params):
                    z = (x - mean) @ q
                    s = lp - 0.5 * np.log(lam).sum() - 0.5 * ((z * z) / lam).sum(axis=1)
                    better = s > best
                    best = np.where(better, s, best)
                    pred = np.where(better, c, pred)
                yield pd.DataFrame({"story_id": pdf["story_id"], "prediction": pred.astype("int32")})

        return rows.select("story_id", "_idx", "_val").mapInPandas(score, "story_id long, prediction int")
