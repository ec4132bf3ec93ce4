"""Jobs over the delivered story rows: validation, section filter, revision merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import corpus as cp
from presswork.operators.history import revision_history
from presswork.session import run_dir, table_version
from presswork.sources.sinks import write_table
from presswork.sources.tables import Inputs
from presswork.streaming.revisions import RevisionTable

#: The clean labelled corpus: each story's highest revision, kept when its section is 0..3.
LABELLED_CORPUS_SQL = """
select story_id, coalesce(story, '') as story, section, outlet, published_at, ingested_at, revision
from (select *, row_number() over (partition by story_id order by revision desc) as rn
      from story_train) as latest
where rn = 1 and section in (0, 1, 2, 3)
"""

#: Labelled stories of section 2 (the default of ``stories_of_section``).
STORIES_OF_SECTION_SQL = """
select story_id, story from (""" + LABELLED_CORPUS_SQL + """) as corpus where section = 2
"""


def story_ingest_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean labelled corpus: latest revision per story, valid sections only.

    Writes the clean corpus, the quarantine of rejected latest revisions
    (with the reason) and the count of collapsed repeat rows; returns the
    clean corpus as written.
    """
    out = out_dir or run_dir(spark, "ingest", folder)
    raw = Inputs(spark, folder).story_train
    write_table(cp.quarantine(raw), f"{out}/quarantine")
    write_table(cp.collapsed_repeats(raw), f"{out}/collapsed_repeats")
    return write_table(cp.labelled_corpus(raw), f"{out}/labelled")


def stories_of_section(spark: SparkSession, folder: str, section: int = 2) -> DataFrame:
    """Stories of one section (default 2, entertainment) from the clean labelled corpus."""
    return cp.stories_of_section(cp.labelled_corpus(Inputs(spark, folder).story_train), section)


def story_revision_upsert(spark: SparkSession, folder: str, out_dir: str | None = None,
                          days_per_commit: int = 64) -> DataFrame:
    """Merge story rows day by day (UTC ingest day, oldest first) into a table keyed by story_id.

    The merge keeps each story's highest revision.  Applied days are logged,
    so a stopped run resumes from the first unapplied day and re-applying a
    day changes nothing.  Every version of the input has a log of its own.
    """
    stories = Inputs(spark, folder).story_train
    out = out_dir or run_dir(spark, "revision_upsert", folder, table_version(stories))
    raw = stories.withColumn("_day", F.to_date("ingested_at"))
    table = RevisionTable(spark, out)
    table.apply_batches(raw, "_day", batches_per_commit=days_per_commit)
    return table.read()


def story_revision_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All revisions that were ever current with their periods, written as a table, to rebuild a past corpus."""
    rows = Inputs(spark, folder).story_train
    return write_table(revision_history(rows), out_dir or run_dir(spark, "revision_history", folder))
