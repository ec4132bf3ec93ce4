"""Clean, deduplicate, decontaminate, mix and shard a document corpus.

Each stage takes the documents that its predecessor kept and returns the
documents it keeps, in the columns of the ``documents`` table; the last adds the
shard of each.  Every stage's result is stored as Parquet and read again, so a
lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.llm.decontaminate import drop_contaminated
from presswork.llm.jaccard_join import keep_one_of_each
from presswork.llm.mixing import repeat_documents
from presswork.llm.quality import keep_good
from presswork.llm.sharding import add_shard
from presswork.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose rule votes make them probably good."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return repeat_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard, of 16 with near-equal bytes."""
    return add_shard(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
