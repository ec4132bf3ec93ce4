"""Tables delivered as CSV files, without loss.

Text comes back character for character, with its quotes, line breaks and outer
white space.  A null is an empty cell, empty text a pair of quotes, and times
carry their offset from UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {"header": True, "escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
          "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: Stands for a pair of quotes while a file is parsed, to tell it from an empty cell.
EMPTY = "\0empty\0"


def write_deliveries(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` as CSV files with a header each."""
    df.write.mode("overwrite").options(emptyValue='""', **FORMAT).partitionBy(*partition_by).csv(path)


def import_deliveries(spark: SparkSession, path: str, schema: T.StructType, out: str) -> tuple[DataFrame, DataFrame]:
    """Load all CSV files below ``path`` into a typed table below ``out``; return it and the damaged records.

    A record is damaged if a value does not fit its declared type or cells are
    missing; its text is kept as ``record`` beside its ``file``.  The files are
    parsed once, and an earlier import to ``out`` is replaced.  A file is read
    by one task, since line breaks may be part of a story, so large deliveries
    should come as many files.
    """
    record = T.StructField("record", T.StringType())
    parsed = (spark.read.schema(T.StructType([*(T.StructField(f.name, f.dataType) for f in schema), record]))
              .options(multiLine=True, emptyValue=EMPTY, maxCharsPerColumn=-1, columnNameOfCorruptRecord="record",
                       recursiveFileLookup=True, **FORMAT).csv(path))
    values = [F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name
              for f in schema]
    (parsed.select(*values, "record", F.input_file_name().alias("file"), F.isnotnull("record").alias("damaged"))
     .write.mode("overwrite").partitionBy("damaged").parquet(out))
    kept = T.StructType([*(T.StructField(f.name, f.dataType) for f in schema), record, T.StructField("file", T.StringType()),
                         T.StructField("damaged", T.BooleanType())])
    rows = spark.read.schema(kept).parquet(out)
    return rows.where("not damaged").select(*schema.names), rows.where("damaged").select("file", "record")
