"""Continuous intake: staging, quarantine, hourly counts and the live report.

Every stream reads a table folder with Spark's file source (new files are
new input) and keeps its progress in a checkpoint folder, so it can be
stopped at any point and restarted.  Sinks written from ``foreachBatch`` are
tables that remember the last micro-batch they hold: a batch replayed after a
restart is added only where it is missing, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..operators import normalize as nz
from ..operators import screening as sc
from ..operators.deliveries import site_of
from ..operators.report_updates import extend_report
from ..sources.tables import Table

STAGED_COLS = nz.STAGED_COLUMNS


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """A streaming read of a Parquet table; the schema is taken from the data
    present unless given (give it when the folder may still be empty).

    A table folder (or a glob) is streamed as is: each new file is new
    input.  A table that is a single file is streamed from its folder,
    filtered to its name.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?[{") or not fs.exists(hpath) or fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def commit_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Add the rows of a micro-batch; a replayed batch that is already there adds nothing."""
    table.append(df, mark=batch_id)


def read_batches(table: Table, schema: StructType) -> DataFrame:
    """All rows committed by a batch sink (empty when no batch ran yet)."""
    if not table.exists():
        return table.spark.createDataFrame([], schema)
    return table.read()


def stage_stream(rows: DataFrame, staged: Table, quarantine: Table, checkpoint: str):
    """Stage streamed sheet rows: readable 'hard' rows to ``staged``, unreadable
    ones to ``quarantine``.  Returns the stream writer."""
    from ..plans.jobs import QUARANTINE_SCHEMA, STAGED_SCHEMA

    def write(batch: DataFrame, batch_id: int) -> None:
        staged.create(STAGED_SCHEMA)
        quarantine.create(QUARANTINE_SCHEMA)
        norm = nz.normalize_cells(nz.sheet_rows_of(batch),
                                  keep=("file_id", "source_file", "source_row")).persist()
        commit_batch(staged, norm.where(F.col("error").isNull()).select(*STAGED_COLS), batch_id)
        commit_batch(quarantine, norm.where(F.col("error").isNotNull())
                     .select(*QUARANTINE_SCHEMA.names), batch_id)
        norm.unpersist()
    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def quarantine_stream(rows: DataFrame, sink: str, checkpoint: str):
    """Rows on 'hard' sheets whose patient code or value cannot be read, with
    their original cell text, to an exactly-once Parquet file sink."""
    norm = nz.normalize_cells(nz.sheet_rows_of(rows),
                              keep=("file_id", "source_file", "source_row", "patient_code",
                                    "analysis", "result_value"))
    bad = norm.where(F.col("error").isNotNull()).select(
        "file_id", "source_file", "source_row", F.col("patient_code").alias("patient_cell"),
        F.col("analysis").alias("analysis_cell"), F.col("result_value").alias("value_cell"), "error")
    return (bad.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append"))


HOURLY_SCHEMA = StructType([StructField("hour_start", TimestampType()), StructField("site", StringType()),
                            StructField("deliveries", LongType()), StructField("bytes", LongType())])


def hourly_counts_stream(files: DataFrame, sink: Table, checkpoint: str):
    """Deliveries and bytes per arrival hour (event time received_at) and site.

    Each micro-batch writes its own partial counts; ``read_hourly_counts``
    adds them up.  No streaming state is kept and no watermark drops input,
    so a listing is counted however late it arrives, and the work per batch
    is proportional to the batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sink.create(HOURLY_SCHEMA)
        counts = (batch.groupBy(F.window("received_at", "1 hour").start.alias("hour_start"),
                                site_of("source_file").alias("site"))
                  .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("size_bytes").alias("bytes")))
        commit_batch(sink, counts, batch_id)
    return files.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


QUALITY_SCHEMA = StructType([StructField(c, LongType()) for c in
                             ("file_id", "hard_rows", "bad_patient_code", "bad_value", "missing_value",
                              "unknown_analysis", "unknown_patient")])


def quality_counts_stream(rows: DataFrame, analyses: DataFrame, patients: DataFrame, sink: Table,
                          checkpoint: str):
    """Per-delivery quality counts of streamed sheet rows.

    Each micro-batch writes the counts of its own rows per delivery;
    ``read_quality_report`` adds them up and attaches every listed delivery,
    so the report is current after each batch without streaming state.
    """
    from ..operators.deliveries import quality_counts_per_file

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.create(QUALITY_SCHEMA)
        commit_batch(sink, quality_counts_per_file(batch, analyses, patients), batch_id)
    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def read_quality_report(sink: Table, intake_files: DataFrame) -> DataFrame:
    from ..operators.deliveries import QUALITY_COUNTS, quality_report_from_counts
    parts = read_batches(sink, QUALITY_SCHEMA)
    totals = parts.groupBy("file_id").agg(*[F.sum(c).alias(c) for c in QUALITY_COUNTS])
    return quality_report_from_counts(totals, intake_files)


def read_hourly_counts(sink: Table) -> DataFrame:
    parts = read_batches(sink, HOURLY_SCHEMA)
    return parts.groupBy("hour_start", "site").agg(F.sum("deliveries").alias("deliveries"),
                                                   F.sum("bytes").alias("bytes"))


def report_stream(rows: DataFrame, analyses: DataFrame, patients: DataFrame, store: Table,
                  report: Table, checkpoint: str, min_abnormal: int = sc.DEFAULT_MIN_ABNORMAL):
    """Keep the abnormal report current as result rows stream in.

    A micro-batch counts as a delivery (see ``operators.report_updates``): its
    abnormal results go to ``store``, and the rows that enter the report because of them
    are added to ``report``.  Rows already in the report are not written again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        abnormal = sc.filter_abnormal(sc.decode_results(nz.staged_rows(batch), analyses))
        extend_report(abnormal.withColumn("delivery", F.lit(batch_id).cast("long")), patients, store, report, batch_id, min_abnormal)
    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
