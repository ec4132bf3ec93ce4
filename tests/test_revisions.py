"""The latest-revision table: batch merges, restarts and repeats."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from presswork.operators.corpus import labelled_corpus, latest_revisions, quarantine
from presswork.sources.tables import STORY_TRAIN


def _rows(spark):
    day = dt.datetime(2019, 1, 1)
    rows = [
        (1, "first text", 0, "a", day, day, 1),
        (1, "first text", 0, "a", day, day, 1),                                  # exact repeat
        (1, "revised text", 9, "a", day, day + dt.timedelta(days=2), 2),         # revised to an invalid label
        (2, None, 3, "b", day, day + dt.timedelta(days=1), 1),
        (3, "  padded  ", None, "b", day, day, 1),
        (4, "x", 1, "c", day, day + dt.timedelta(days=3), 3),
        (4, "older", 2, "c", day, day, 1),                                      # arrives before revision 3
    ]
    return spark.createDataFrame(rows, STORY_TRAIN).withColumn("_day", F.to_date("ingested_at"))


def _as_set(df):
    return {tuple(r) for r in df.select(*STORY_TRAIN.fieldNames()).collect()}


def test_labelled_corpus_and_quarantine(spark):
    raw = _rows(spark).drop("_day")
    clean = {r["story_id"]: (r["story"], r["section"]) for r in labelled_corpus(raw).collect()}
    assert clean == {2: ("", 3), 4: ("x", 1)}
    held = {r["story_id"]: r["reason"] for r in quarantine(raw).collect()}
    assert held == {1: "section out of range", 3: "null section"}
