"""Where jobs store what they write.

Jobs that write layers take a root folder as an argument. When a job is run
from a (spark, source_dir) entry point, the root is a fresh folder under the
shared folder the session names in ``spark.checkpoint.dir``, which on a cluster
must be storage every executor can reach. Only a local session with no such
setting gets its own temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    then recorded in the session so later calls agree. A cluster session
    without the setting is an error: executors cannot share a local folder.
    """
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if not folder:
        folder = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="staymart-")
    spark.conf.set(CHECKPOINT_SETTING, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/staymart/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably (to the shared folder) and cut its lineage.

    Used between the rounds of iterative jobs, so that a lost executor
    recomputes at most one round and plans stay small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """A DataFrame written once as Parquet to the shared folder, and read back.

    Cuts lineage like ``cut_lineage``. Spark knows the size of what it reads
    back, so small tables are joined without a shuffle and read by few tasks.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
