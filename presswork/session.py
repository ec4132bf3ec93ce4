"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "presswork", driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed shuffle partitions; timestamps are handled in UTC.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Return a folder below the session's shared checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``)
    names shared storage that every executor can reach; job outputs,
    streaming checkpoints and lineage cuts all live below it.  Only a
    local-mode session without either setting gets a fresh temporary
    folder, which then becomes its checkpoint directory.
    """
    sc = spark.sparkContext
    # The setting comes first: Spark's own directory below it is a new one in each session.
    base = spark.conf.get(WORK_DIR_KEY, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {WORK_DIR_KEY} to a shared folder before running presswork jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="presswork-"))
        base = sc.getCheckpointDir()
    return os.path.join(base, *parts) if parts else base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory and return the work folder."""
    base = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Later steps re-read the stored rows instead of repeating the work, also
    after an executor is lost, and the planner knows the table's true size.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str, folder: str, *parts: str) -> str:
    """Work folder of ``job`` for one input folder (restartable state lives here).

    ``parts`` distinguish states of the same folder, such as an input's version.
    """
    tag = hashlib.md5("\n".join([str(folder).rstrip("/"), *parts]).encode()).hexdigest()[:12]
    return work_dir(spark, "presswork", job, tag)


def table_version(df: DataFrame) -> str:
    """Names, sizes and times of the files of ``df``; rewritten input has another version."""
    spark = df.sparkSession
    conf, path = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = [(name, path(name)) for name in sorted(df.inputFiles())]
    status = [(name, p.getFileSystem(conf).getFileStatus(p)) for name, p in files]
    return "\n".join(f"{name} {s.getLen()} {s.getModificationTime()}" for name, s in status)
