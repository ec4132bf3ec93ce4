"""Sparse feature vectors for pyspark.ml estimators.

The long-form ``story_id, term_id, weight`` rows are grouped per story
(a story's terms are bounded by the story itself) into one sparse vector;
stories without any vocabulary term become zero vectors, so they still get
a prediction.
"""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@F.udf(returnType=VectorUDT())
def _sparse(size, indices, values):
    return SparseVector(size, indices or [], values or [])


def assemble(features: DataFrame, stories: DataFrame, n_features: int, key: str = "story_id",
             label: str | None = "label", partitions: int | None = None) -> DataFrame:
    """``key[, label], features`` with one sparse vector per story of ``stories``.

    The result is hash-partitioned by story over ``partitions`` (default:
    the cluster's parallelism), so iterative fits use every core.
    """
    grouped = (features.groupBy(key)
               .agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_t")))
    cols = [key] + ([label] if label else [])
    base = stories.select(*cols).join(grouped, key, "left")
    idx = F.transform(F.coalesce("_t", F.array().cast("array<struct<term_id:int,weight:double>>")),
                      lambda x: x["term_id"])
    val = F.transform(F.coalesce("_t", F.array().cast("array<struct<term_id:int,weight:double>>")),
                      lambda x: x["weight"])
    parts = partitions or base.sparkSession.sparkContext.defaultParallelism
    return base.select(*cols, _sparse(F.lit(n_features), idx, val).alias("features")).repartition(parts, key)
