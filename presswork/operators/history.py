"""Every revision of a story with the period in which it was current."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTENT = ["story", "section", "outlet", "published_at"]


def revision_history(rows: DataFrame) -> DataFrame:
    """``story_id, revision``, the content, ``valid_from`` and ``valid_to`` of all revisions that were ever current.

    At any moment a story's highest revision ingested by then is current.  One that
    arrives with or after a higher one never is, and is left out.  ``valid_to`` is null for the latest.
    """
    once = (rows.groupBy("story_id", "revision").agg(F.min(F.struct("ingested_at", *CONTENT)).alias("x"))
            .select("story_id", "revision", *[f"x.{c}" for c in CONTENT], F.col("x.ingested_at").alias("valid_from")))
    higher = Window.partitionBy("story_id").orderBy(F.desc("revision")).rowsBetween(Window.unboundedPreceding, -1)
    return once.withColumn("valid_to", F.min("valid_from").over(higher)).where("valid_to is null or valid_from < valid_to")


def add_delivery(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` after a later delivery of story rows; taking one in again changes nothing."""
    known = history.withColumnRenamed("valid_from", "ingested_at").drop("valid_to")
    return revision_history(known.unionByName(rows.select(*known.columns)))


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The revisions that were current at ``moment``, one per story."""
    return history.where((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
