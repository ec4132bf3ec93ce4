"""Exact, distributed rank of rows within groups.

``row_number()`` over a window partitioned by a group puts a whole group
in one task, which fails when one group holds a large share of the rows.
Here every group is cut into key ranges first (the partitions of a range
repartition on the key, or a caller-supplied bucket expression), rows are
numbered within ``(group, bucket)`` windows, and per-bucket counts give
each bucket's offset.  The result is deterministic for a given input and
independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Target rows per (group, bucket) window.
ROWS_PER_BUCKET = 2_000_000


def rank_within(df: DataFrame, group_cols: list[str], order_col: str, bucket: Column | None = None,
                rows_per_bucket: int = ROWS_PER_BUCKET, out: str = "rank") -> DataFrame:
    """Add ``out``: 0-based position of each row within its group, by ``order_col`` ascending.

    ``order_col`` must be unique within a group.  ``bucket`` must be a
    non-decreasing function of ``order_col``.  Without it the rows are
    range-partitioned on ``order_col`` (sampled boundaries, any orderable
    type) into about ``rows / rows_per_bucket`` parts and the partition id
    is the bucket: equal keys share a part and parts follow key order.
    """
    if bucket is None:
        n = df.count()
        parts = max(1, -(-n // rows_per_bucket))
        if parts > 1:
            tagged = df.repartitionByRange(parts, order_col).withColumn("_bucket", F.spark_partition_id())
        else:
            tagged = df.withColumn("_bucket", F.lit(0))
    else:
        tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)) - 1
    # One offset row per (group, bucket): groups times about rows / rows_per_bucket.
    return (tagged.join(F.broadcast(offsets), [*group_cols, "_bucket"])
            .withColumn(out, (F.col("_offset") + local).cast("long"))
            .drop("_bucket", "_offset"))
