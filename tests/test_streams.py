"""Jobs that keep state: inputs stored as folders, restarts, and separate inputs."""

import os
import shutil
from pathlib import Path

import pytest

from presswork.operators.terms import term_counts, term_statistics
from presswork.plans.corpus_jobs import story_revision_upsert

TABLES = ("story_train", "story_score", "film_catalog", "actor_ranking", "stop_words", "tag_lexicon", "lemma_lexicon",
          "irregular_forms")


@pytest.fixture(scope="module")
def parted(spark, small_folder, tmp_path_factory):
    """Some rows of the small tables, each table a folder of part files."""
    out = tmp_path_factory.mktemp("parted")
    for name in TABLES:
        rows = spark.read.parquet(f"{small_folder}/{name}.parquet")
        if name.startswith("story"):
            rows = rows.where("story_id % 4 = 0").repartition(2)
        rows.write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_upsert_keeps_inputs_apart(spark, parted, small_folder):
    for folder in (parted, small_folder, parted):
        rows = spark.read.parquet(f"{folder}/story_train.parquet")
        assert story_revision_upsert(spark, folder).count() == rows.select("story_id").distinct().count()


def _rewrite(spark, folder, table, rows):
    """Replace the part files of a table by others with the same names."""
    old = sorted(Path(f"{folder}/{table}.parquet").glob("part-*"))
    rows.repartition(len(old)).write.parquet(f"{folder}/new-{table}")
    for name, new in zip(old, sorted(Path(f"{folder}/new-{table}").glob("part-*"))):
        name.write_bytes(new.read_bytes())
        name.with_name(f".{name.name}.crc").write_bytes(new.with_name(f".{new.name}.crc").read_bytes())
    spark.catalog.refreshByPath(f"{folder}/{table}.parquet")
