"""Seeded holdout splits and stratified cross-validation folds.

Membership depends only on ``story_id`` and the seed (an MD5 digest), never
on partitioning or row order, so re-runs give the same assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.operators.ranking import ROWS_PER_BUCKET, rank_within
from presswork.operators.terms import holdout_size

#: Seed of the splits used by the classifier jobs.
SEED = 128900


def seeded_digest(key: Column, seed: int = SEED) -> Column:
    """Hex MD5 digest of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def seeded_hash(key: Column, seed: int = SEED) -> Column:
    """A 60-bit non-negative integer from the digest (uniform over keys)."""
    return F.conv(F.substring(seeded_digest(key, seed), 1, 15), 16, 10).cast("long")


def exact_holdout(corpus: DataFrame, ratio: float = 0.25, seed: int = SEED, key: str = "story_id",
                  n: int | None = None) -> DataFrame:
    """``key, split``: exactly ``ceil(ratio * N)`` rows get 'holdout', the rest 'train'.

    The rows with the smallest seeded hash are held out (ties by key).  The
    hash is uniform, so fixed hash ranges serve as rank buckets and no task
    sees more than its share of rows.
    """
    n = corpus.count() if n is None else n
    k = holdout_size(ratio, n)
    h = corpus.select(key).withColumn("_h", seeded_hash(F.col(key), seed))
    buckets = max(1, -(-n // 2_000_000))
    bucket = F.floor(F.col("_h") / F.lit(float(2 ** 60) / buckets)).cast("long")
    ordered = h.withColumn("_o", F.struct("_h", key))
    ranked = rank_within(ordered, [], "_o", bucket=bucket)
    return ranked.select(key, F.when(F.col("rank") < k, F.lit("holdout")).otherwise(F.lit("train")).alias("split"))


def threshold_holdout(corpus: DataFrame, ratio: float = 0.25, seed: int = SEED, key: str = "story_id") -> DataFrame:
    """``key, split``: 'holdout' where the first 8 hex digits of the digest are below ratio * 2^32."""
    first8 = F.conv(F.substring(seeded_digest(F.col(key), seed), 1, 8), 16, 10).cast("long")
    return corpus.select(key, F.when(first8 < F.lit(ratio * 2 ** 32), F.lit("holdout"))
                         .otherwise(F.lit("train")).alias("split"))


def stratified_folds(corpus: DataFrame, k: int = 3, label: str = "section", key: str = "story_id",
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``key, label, fold``: per label, rows ordered by key cut into k consecutive runs.

    With n rows in a label the first ``n mod k`` folds get one row more.
    """
    base = corpus.select(key, label)
    ranked = rank_within(base, [label], key, rows_per_bucket=rows_per_bucket)
    sizes = base.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") - q * k
    big = r * (q + 1)
    fold = (F.when(F.col("rank") < big, F.floor(F.col("rank") / (q + 1)))
            .otherwise(r + F.floor((F.col("rank") - big) / F.greatest(q, F.lit(1)))))
    return (ranked.join(F.broadcast(sizes), label)
            .select(key, label, fold.cast("int").alias("fold")))
