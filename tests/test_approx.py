"""Sketch-based counts against exact counts on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from presswork.operators import terms as tm
from presswork.plans import feature_jobs
from presswork.plans.features import Corpora


@pytest.fixture(scope="module")
def exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    c = Corpora(spark, folder)
    tf = tm.term_counts(c.train_docs, c.lexicons.stop_words).checkpoint(eager=True)
    df = {r["term"]: r["df"] for r in tm.term_statistics(tf).collect()}
    joined = tf.join(c.labels, "story_id")
    per = {r[0]: r[1] for r in joined.groupBy("section").agg(F.count_distinct("term")).collect()}
    per[-1] = joined.select("term").distinct().count()
    return folder, df, per


def test_document_frequency_estimates_within_bounds(spark, exact):
    folder, df, _ = exact
    est = {r["term"]: r["df_estimate"] for r in feature_jobs.approx_term_doc_frequency(spark, folder).collect()}
    assert set(est) == set(df)
    assert all(v >= 1 for v in est.values())
    big = [t for t, n in df.items() if n >= 100]
    assert all(abs(est[t] - df[t]) <= 0.15 * df[t] for t in big)
    assert sum(abs(est[t] - df[t]) <= 0.05 * df[t] for t in big) >= 0.95 * len(big)
    assert all(abs(est[t] - n) <= max(0.15 * n, 3) for t, n in df.items() if n < 100)


def test_vocabulary_size_estimates_within_three_percent(spark, exact):
    folder, _, per = exact
    est = {r["section"]: r["distinct_terms"] for r in feature_jobs.approx_vocabulary_size(spark, folder).collect()}
    assert set(est) >= set(per)
    for section, n in per.items():
        assert abs(est[section] - n) <= 0.03 * n
