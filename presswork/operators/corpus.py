"""Cleaning of delivered story rows into the labelled corpus.

News feeds re-deliver and revise stories, so ``story_train`` holds several
rows per ``story_id``.  The labelled corpus keeps each story's highest
revision and only when its section is a valid label.  Rejected latest
revisions go to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Section labels: 0 politics, 1 technology, 2 entertainment, 3 business.
SECTIONS = (0, 1, 2, 3)

STORY_COLUMNS = ["story_id", "story", "section", "outlet", "published_at",
                 "ingested_at", "revision"]


def valid_section(col: Column | str = "section") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.isin(*SECTIONS)


def latest_revisions(raw: DataFrame, key: str = "story_id", order: str = "revision") -> DataFrame:
    """One row per ``key``: the row with the highest ``order`` value.

    Implemented as ``max(struct(revision, ...))`` grouped by key: a
    partial (map-side) aggregate, so a story re-delivered millions of times
    costs one row per map task in the shuffle, and ties between identical
    copies resolve deterministically.
    """
    others = [c for c in raw.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in others])).alias("best")
    return (raw.groupBy(key).agg(best)
            .select(key, *[F.col(f"best.{c}").alias(c) for c in [order] + others])
            .select(*raw.columns))


def labelled_corpus(raw: DataFrame) -> DataFrame:
    """Latest revision per story, kept only when its section is 0..3.

    A null story becomes the empty string; other text is kept byte for byte.
    """
    latest = latest_revisions(raw)
    return (latest.where(valid_section("section"))
            .withColumn("story", F.coalesce(F.col("story"), F.lit("")))
            .select(*raw.columns))


def quarantine(raw: DataFrame) -> DataFrame:
    """Latest revisions whose section is missing or out of range, with the reason."""
    latest = latest_revisions(raw)
    reason = (F.when(F.col("section").isNull(), F.lit("null section"))
              .otherwise(F.lit("section out of range")))
    return (latest.where(~valid_section("section"))
            .withColumn("reason", reason))


def collapsed_repeats(raw: DataFrame) -> DataFrame:
    """One row: how many delivered rows were exact repeats of another row."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("story_id", "revision").alias("distinct_versions"),
    ).select((F.col("rows") - F.col("distinct_versions")).alias("collapsed_rows"))


def stories_of_section(corpus: DataFrame, section: int = 2) -> DataFrame:
    """Stories of one section from the clean labelled corpus."""
    return corpus.where(F.col("section") == F.lit(section)).select("story_id", "story")


def score_corpus(score: DataFrame) -> DataFrame:
    """Scoring stories with null text read as the empty string."""
    return score.withColumn("story", F.coalesce(F.col("story"), F.lit("")))
