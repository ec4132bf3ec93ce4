"""Reading corpus tables and storing intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.session import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(df: DataFrame) -> DataFrame:
    """Stored rows of ``df`` as ``number, row``: a number of its own for each, and all its columns."""
    return stored(df.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")))
