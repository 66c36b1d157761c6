"""Where jobs keep intermediate tables, checkpoints and stream state.

Every job writes under the shared folder the cluster names in
``spark.checkpoint.dir`` (falling back to the SparkContext's checkpoint
folder), never under a machine-local temporary folder.  Each run takes a
fresh sub-folder, so nothing that came from an argument is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints and stream state"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared folder for ``DataFrame.checkpoint``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root."""
    return f"{shared_root(spark)}/washrank-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in a fresh folder of
    the shared area and reading it back.

    Used where a table is read by several jobs (global ranks, bins, folds,
    the linked logs of the as-of join): the written table survives the loss
    of executors, fixes the values every later job sees, and is read back
    column-pruned with filters pushed into the scan.  Parquet is also much
    faster to write than an RDD checkpoint.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
