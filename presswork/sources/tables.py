"""Declared schemas and readers for the classifier's input tables.

Every table is read with an explicit schema, so a changed or corrupt file
fails at the scan instead of silently changing column types downstream,
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORY_TRAIN = T.StructType([
    T.StructField("story_id", T.LongType(), False),
    T.StructField("story", T.StringType(), True),
    T.StructField("section", T.IntegerType(), True),
    T.StructField("outlet", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("revision", T.IntegerType(), True),
])

STORY_SCORE = T.StructType([
    T.StructField("story_id", T.LongType(), False),
    T.StructField("story", T.StringType(), True),
    T.StructField("outlet", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
])

FILM_CATALOG = T.StructType([
    T.StructField("film_id", T.LongType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("director", T.StringType(), True),
    T.StructField("cast_names", T.StringType(), True),
    T.StructField("release_year", T.IntegerType(), True),
])

ACTOR_RANKING = T.StructType([
    T.StructField("actor_id", T.LongType(), False),
    T.StructField("actor_name", T.StringType(), True),
    T.StructField("film_count", T.IntegerType(), True),
    T.StructField("rating", T.DoubleType(), True),
])

DIRECTOR_RANKING = T.StructType([
    T.StructField("director_id", T.LongType(), False),
    T.StructField("director_name", T.StringType(), True),
    T.StructField("film_count", T.IntegerType(), True),
    T.StructField("rating", T.DoubleType(), True),
])

GIVEN_NAMES = T.StructType([
    T.StructField("name_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("gender", T.StringType(), True),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType(), False)])

TAG_LEXICON = T.StructType([
    T.StructField("token", T.StringType(), False),
    T.StructField("tag", T.StringType(), False),
])

LEMMA_LEXICON = T.StructType([
    T.StructField("lemma", T.StringType(), False),
    T.StructField("pos_class", T.StringType(), False),
])

IRREGULAR_FORMS = T.StructType([
    T.StructField("form", T.StringType(), False),
    T.StructField("pos_class", T.StringType(), False),
    T.StructField("lemma", T.StringType(), False),
])

SCHEMAS = {
    "story_train": STORY_TRAIN,
    "story_score": STORY_SCORE,
    "film_catalog": FILM_CATALOG,
    "actor_ranking": ACTOR_RANKING,
    "director_ranking": DIRECTOR_RANKING,
    "given_names": GIVEN_NAMES,
    "stop_words": STOP_WORDS,
    "tag_lexicon": TAG_LEXICON,
    "lemma_lexicon": LEMMA_LEXICON,
    "irregular_forms": IRREGULAR_FORMS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside an input folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (Parquet)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   null_value: str | None = None) -> DataFrame:
    """Read a delimited entity table that has a header row.

    Quoted cells may hold commas and line breaks.  Pass ``schema`` in
    production; without one the column types are inferred from a sample.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"'))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


class Inputs:
    """Lazily opened input tables of one folder.

    ``Inputs(spark, folder).story_train`` etc. return DataFrames; every
    attribute read builds a new lazy scan, which costs nothing until an
    action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
