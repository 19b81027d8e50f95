"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a screening job relies on: UTC timestamps, adaptive execution
# (runtime broadcast, partition coalescing and skewed-join splitting), Arrow
# batches for the few Python steps.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # Batch jobs need no web interface; it would open a port on the driver.
    "spark.ui.enabled": "false",
    # Let Spark remove the checkpoint files of this application once nothing
    # references them (lineage cuts would otherwise pile up in the shared folder).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The driver lists the folders of a partitioned table itself; a job for that takes longer.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Bound the bytes of one Arrow batch handed to Python (workbook files are large rows).
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
}


def build_session(master: str | None = None, app_name: str = "labsieve",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the job settings; ``master`` is left to spark-submit when None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    for k, v in JOB_SETTINGS.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, staged tables and exported workbooks of a run go below it,
    so every executor can reach them and they survive a lost executor.  Only
    a local session without the setting gets a fresh folder of its own; on a
    cluster a missing setting is an error, since a machine-local folder would
    not be shared by the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="labsieve-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/labsieve/{purpose}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once below the shared folder and read back from it.

    Compressed columns take a fraction of the space of a checkpoint, and later
    steps read only those that they use.
    """
    path = run_dir(df.sparkSession, "materialized")
    df.write.mode("append").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
