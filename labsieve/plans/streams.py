"""Streaming jobs over an intake folder, run until all present input is consumed.

Each job starts its stream with an ``availableNow`` trigger: everything
present is processed in micro-batches, progress is checkpointed, and the
query stops.  Started again with the same checkpoint folder, a job resumes
where it stopped; in production the same queries run with a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.screening import REPORT_COLUMNS
from ..session import run_dir
from ..sources import lab_tables as lt
from ..sources.tables import Table
from ..streaming import intake
from .cells import with_normalized
from .jobs import STAGED_SCHEMA, UPSERT_RESENT_WORKBOOKS_SQL
from .reports import FILE_QUALITY_REPORT_SQL
from .screening import ABNORMAL_REPORT_SQL


def run_until_consumed(writer) -> None:
    """Start a stream writer with an availableNow trigger and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stage_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sheet rows as they stream in; the staged sink read back."""
    root = run_dir(spark, "stream_stage_results")
    staged, quarantine = Table(spark, f"{root}/staged"), Table(spark, f"{root}/quarantine")
    rows = intake.table_stream(spark, lt.table_path(data_dir, "sheet_rows"))
    run_until_consumed(intake.stage_stream(rows, staged, quarantine, f"{root}/checkpoint"))
    return intake.read_batches(staged, STAGED_SCHEMA)


def stream_quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divert unreadable result rows to a quarantine sink; the sink read back."""
    root = run_dir(spark, "stream_quarantine_bad_cells")
    rows = intake.table_stream(spark, lt.table_path(data_dir, "sheet_rows"))
    run_until_consumed(intake.quarantine_stream(rows, f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink")


def stream_intake_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and bytes per arrival hour and site from the streamed listing."""
    root = run_dir(spark, "stream_intake_hourly_counts")
    files = intake.table_stream(spark, lt.table_path(data_dir, "intake_files"))
    sink = Table(spark, f"{root}/sink")
    run_until_consumed(intake.hourly_counts_stream(files, sink, f"{root}/checkpoint"))
    return intake.read_hourly_counts(sink)


def stream_abnormal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abnormal report maintained while results stream in; the final report."""
    root = run_dir(spark, "stream_abnormal_report")
    report = Table(spark, f"{root}/report", "report")
    rows = intake.table_stream(spark, lt.table_path(data_dir, "sheet_rows"))
    run_until_consumed(intake.report_stream(rows, lt.analyses(spark, data_dir), lt.patients(spark, data_dir),
                                            Table(spark, f"{root}/abnormal"), report, f"{root}/checkpoint"))
    return report.read().select(*REPORT_COLUMNS)


def stream_upsert_resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery of each workbook path, maintained from the streamed
    listing and sheet rows; the target read back."""
    from ..streaming import upsert
    root = run_dir(spark, "stream_upsert_resent_workbooks")
    target, pending = Table(spark, f"{root}/target"), Table(spark, f"{root}/pending")
    events = upsert.tagged_union(intake.table_stream(spark, lt.table_path(data_dir, "intake_files")),
                                 intake.table_stream(spark, lt.table_path(data_dir, "sheet_rows")))
    run_until_consumed(upsert.upsert_stream(events, target, pending, Table(spark, f"{root}/deliveries"),
                                            f"{root}/checkpoint"))
    return target.read().select("source_file", "file_id", "source_row", "pat_code", "an_code", "val", "simpl")


def stream_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-delivery quality counts kept current as sheet rows stream in."""
    root = run_dir(spark, "stream_file_quality_report")
    rows = intake.table_stream(spark, lt.table_path(data_dir, "sheet_rows"))
    sink = Table(spark, f"{root}/sink")
    run_until_consumed(intake.quality_counts_stream(rows, lt.analyses(spark, data_dir),
                                                    lt.patients(spark, data_dir), sink, f"{root}/checkpoint"))
    return intake.read_quality_report(sink, lt.intake_files(spark, data_dir))


STREAM_STAGE_RESULTS_SQL = with_normalized("SELECT * FROM staged")
STREAM_QUARANTINE_BAD_CELLS_SQL = with_normalized(
    "SELECT file_id, source_file, source_row, patient_code, analysis, result_value, error "
    "FROM normalized WHERE error IS NOT NULL")
STREAM_INTAKE_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start,
  CASE WHEN regexp_matches(source_file, '^[^/]*/[^/]*/')
       THEN regexp_extract(source_file, '^[^/]*/([^/]*)/', 1) END AS site,
  count(*) AS deliveries, sum(size_bytes) AS bytes
FROM intake_files GROUP BY 1, 2"""
STREAM_ABNORMAL_REPORT_SQL = ABNORMAL_REPORT_SQL
STREAM_UPSERT_RESENT_WORKBOOKS_SQL = UPSERT_RESENT_WORKBOOKS_SQL
STREAM_FILE_QUALITY_REPORT_SQL = FILE_QUALITY_REPORT_SQL
