"""Writers for job outputs.

Outputs are Parquet folders written with ``mode('overwrite')`` so that a
re-run replaces, never duplicates, what an earlier run wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing earlier output) and return the read-back table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet folder (used by logs that grow run by run)."""
    df.write.mode("append").parquet(path)
