"""Bounded sets of labelled stories for fits that need all their rows in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About as many stories of a section are used for fitting, chosen by a hash of their id; all, if it has fewer.
FIT_STORIES = 5_000


def fitting_stories(stories: DataFrame, most: int = FIT_STORIES) -> DataFrame:
    """The rows of ``stories`` (``story_id, label``) that are used for fitting, about ``most`` of a section."""
    parts = 1 << 30
    sizes = {r["label"]: r["count"] for r in stories.groupBy("label").count().collect()}
    bound = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, int(parts * min(1, most / n)))])
    return stories.where(F.pmod(F.xxhash64("story_id"), F.lit(parts)) < bound[F.col("label")])


def with_terms(stories: DataFrame, features: DataFrame) -> DataFrame:
    """``stories`` with the arrays ``terms, weights``; they are null where a story has no features."""
    terms = features.groupBy("story_id").agg(F.collect_list("term_id").alias("terms"), F.collect_list("weight").alias("weights"))
    return stories.join(terms, "story_id", "left")


def dense(rows: pd.DataFrame, n_features: int, kind: type = np.float32) -> np.ndarray:
    """One line of weights for each of ``rows`` (``terms, weights``)."""
    x = np.zeros((len(rows), n_features), kind)
    for line, terms, weights in zip(x, rows["terms"], rows["weights"]):
        if terms is not None:
            line[terms] = weights
    return x
