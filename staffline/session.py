"""Session settings and the shared work folder.

Jobs that write intermediate tables, quarantine folders or streaming
checkpoints put them under the folder named by ``spark.checkpoint.dir``: on a
cluster that is a shared file system every executor can reach.  Only a local
session without that setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so timestamps carry no zone shift, ANSI
# casts, and adaptive execution for partition coalescing and skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "staffline", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session if unset.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a local
    session without one gets a new scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="staffline-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "staffline", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run, values
    that depend on the partitioning stay fixed from here on, and the planner
    knows the table's true size."""
    spark = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
