"""Folder sinks with idempotent batch writes, and the job work area.

Outputs are Parquet folders partitioned by ``batch_id``. Writing a batch
replaces that batch's partition only, so a batch written again after a failure
or restart leaves each row once.

Job folders live under the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for checkpoints. Only a single-machine session without
that setting falls back to a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session on one machine (a ``local`` master) without one gets a fresh
    folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tickwise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable ``DataFrame.checkpoint()`` at the work root if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/lineage")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/tickwise/{job}/{uuid.uuid4().hex}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of ``folder``, replacing any earlier copy."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={int(batch_id)}")


def write_table(df: DataFrame, folder: str) -> None:
    """Write a whole table, replacing the folder's content."""
    df.write.mode("overwrite").parquet(folder)


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """All batches of ``folder`` (those with id below ``before`` if given).

    ``schema`` lists the data columns; ``batch_id`` is added. A folder not
    written yet reads as empty.
    """
    full = f"{schema}, {BATCH} long"
    try:
        df = spark.read.schema(full).option("basePath", folder).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], full)
    if before is not None:
        # Nothing lies before batch 0. Spark can tell from the condition, and leaves out what would be joined with it.
        df = df.where(F.col(BATCH) < F.lit(int(before))) if before > 0 else df.where(F.lit(False))
    return df


def read_batch(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """One batch of ``folder``, which must have been written."""
    return spark.read.schema(schema).parquet(f"{folder}/{BATCH}={int(batch_id)}")
