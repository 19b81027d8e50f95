"""Unbroken runs of the same abnormal conclusion over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .screening import materialized

SERIES = ("pat_code", "an_code")
ORDER = ("time", "file_id", "source_row")


def current_results(decoded: DataFrame, intake_files: DataFrame) -> DataFrame:
    """Decoded results of the latest delivery of each workbook path, each sheet
    row once, with ``time``: when the path was first delivered."""
    paths = intake_files.groupBy("source_file").agg(
        F.max(F.struct("received_at", "file_id")).alias("latest"), F.min("received_at").alias("time"))
    return (decoded.join(paths.select(F.col("latest.file_id").alias("file_id"), "time"), "file_id")
            .dropDuplicates(["file_id", "source_row"]))


def abnormal_episodes(results: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per episode of ``results`` (pat_code, an_code, conclusion, time,
    file_id, source_row): neighbouring results of a patient and analysis with the
    same conclusion, ended by a normal result or another conclusion.

    No patient is gathered in one task.  Results are range-partitioned in the
    order of their series, and runs are found within each partition.  Only the
    first and last run of a series in a partition can go on in another one;
    these few are joined afterwards.
    """
    n = partitions or int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialized(results.select(*SERIES, *ORDER, "conclusion").repartitionByRange(n, *SERIES, *ORDER)
                          .withColumn("_part", F.spark_partition_id()))

    piece = Window.partitionBy("_part", *SERIES)
    in_time = piece.orderBy(*ORDER)
    begins = (F.row_number().over(in_time) == 1) | ~F.col("conclusion").eqNullSafe(F.lag("conclusion").over(in_time))
    runs = (placed.withColumn("_begins", begins.cast("int"))
            .withColumn("_run", F.sum("_begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("_part", *SERIES, "_run")
            .agg(F.first("conclusion").alias("conclusion"), F.count(F.lit(1)).alias("n_results"),
                 F.min(F.struct(*ORDER)).alias("first"), F.max("time").alias("last_at")))
    runs = materialized(runs.withColumns({
        "ended_at": F.lead("first.time").over(piece.orderBy("_run")),
        "_edge": (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(piece))}))

    series = Window.partitionBy(*SERIES).orderBy("_part", "_run")
    goes_on = ((F.lag("_part").over(series) != F.col("_part"))
               & F.col("conclusion").eqNullSafe(F.lag("conclusion").over(series)))
    edges = (runs.where("_edge")
             .withColumns({"_new": (~F.coalesce(goes_on, F.lit(False))).cast("int"),
                           "ended_at": F.coalesce("ended_at", F.lead("first.time").over(series))})
             .withColumn("_episode", F.sum("_new").over(series.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*SERIES, "_episode")
             .agg(F.first("conclusion").alias("conclusion"), F.sum("n_results").alias("n_results"),
                  F.min("first").alias("first"), F.max("last_at").alias("last_at"),
                  F.max(F.struct("_part", "_run", "ended_at")).alias("_last"))
             .withColumn("ended_at", F.col("_last.ended_at")))
    columns = [*SERIES, "first", "conclusion", "n_results", "last_at", "ended_at"]
    return (runs.where("NOT _edge").select(*columns).unionAll(edges.select(*columns))
            .where(F.col("conclusion").isNotNull())
            .select(*SERIES, F.col("first.file_id").alias("first_file_id"), F.col("first.source_row").alias("first_row"),
                    "conclusion", "n_results", F.col("first.time").alias("started_at"), "last_at", "ended_at"))
