"""Reading the laboratory's intake tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a laboratory intake folder, one Parquet file or directory each.
LAB_TABLES = ("sheet_rows", "intake_files", "patients", "analyses")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``; filters and column selections on the result
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(table_path(data_dir, name))


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def intake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_files")


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "analyses")
