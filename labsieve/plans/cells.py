"""Cell-level jobs over the intake folder: reading, renaming and typing cells.

Each job takes the Spark session and the folder holding the intake tables
and returns a DataFrame.  The SQL constants state the same results in plain
SQL over views named after the tables; the tests run them in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cells
from ..operators import normalize as nz
from ..sources import lab_tables as lt


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


MISSING_SQL = _sql_list(cells.MISSING_TEXTS)
NEGATIVE_SQL = _sql_list(cells.NEGATIVE_TOKENS)
POSITIVE_SQL = _sql_list(cells.POSITIVE_TOKENS)
NUMBER_SQL = cells.NUMBER_PATTERN

# Normalised 'hard' rows in SQL: the CTE every reference statement starts from.
NORMALIZED_CTE = f"""
hard_rows AS (
  SELECT * FROM sheet_rows WHERE sheet = 'hard'
),
typed AS (
  SELECT file_id, source_file, source_row, patient_code, analysis, result_value,
    CASE WHEN patient_code IS NOT NULL AND patient_code NOT IN ({MISSING_SQL})
              AND regexp_full_match(patient_code, '{NUMBER_SQL}')
         THEN TRY_CAST(trunc(TRY_CAST(trim(patient_code) AS DECIMAL(38,18))) AS BIGINT) END AS pat_code,
    CASE WHEN analysis IN ({MISSING_SQL}) THEN NULL ELSE analysis END AS an_code,
    CASE WHEN result_value IN ({NEGATIVE_SQL}) THEN 'N'
         WHEN result_value IN ({POSITIVE_SQL}) THEN 'Y' END AS simpl,
    CASE WHEN result_value IS NULL OR result_value IN ({MISSING_SQL})
              OR result_value IN ({NEGATIVE_SQL}) OR result_value IN ({POSITIVE_SQL}) THEN 'skip'
         WHEN regexp_full_match(result_value, '{NUMBER_SQL}') THEN 'number'
         ELSE 'bad' END AS value_kind
  FROM hard_rows
),
normalized AS (
  SELECT file_id, source_file, source_row, patient_code, analysis, result_value, pat_code, an_code,
    CASE WHEN value_kind = 'number' THEN CAST(trim(result_value) AS DOUBLE) END AS val,
    simpl,
    CASE WHEN pat_code IS NULL THEN 'bad_patient_code'
         WHEN value_kind = 'bad' THEN 'bad_value' END AS error
  FROM typed
),
staged AS (
  SELECT file_id, source_row, pat_code, an_code, val, simpl FROM normalized WHERE error IS NULL
)"""


def with_normalized(select_sql: str) -> str:
    return f"WITH {NORMALIZED_CTE}\n{select_sql}"


def _mapped(cell: str) -> str:
    return f"CASE WHEN {cell} IN ({MISSING_SQL}) THEN NULL ELSE {cell} END"


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'hard' sheet of every workbook, missing-value texts as null."""
    return nz.read_workbooks(lt.sheet_rows(spark, data_dir))


READ_WORKBOOKS_SQL = f"""
SELECT file_id, source_file, source_row, {_mapped('patient_code')} AS patient_code,
  {_mapped('analysis')} AS analysis, {_mapped('result_value')} AS result_value,
  {_mapped('remark')} AS remark
FROM sheet_rows WHERE sheet = 'hard'"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook rows with the three headers renamed to short codes."""
    return nz.rename_columns(read_workbooks(spark, data_dir))


RENAME_COLUMNS_SQL = f"""
SELECT file_id, source_file, source_row, patient_code AS pat_code, analysis AS an_code,
  result_value AS val, remark FROM ({READ_WORKBOOKS_SQL})"""


def add_null_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The renamed rows plus an all-null text column for the flag."""
    return nz.add_null_column(rename_columns(spark, data_dir), "simpl", "string", after="val")


ADD_NULL_COLUMN_SQL = f"""
SELECT file_id, source_file, source_row, pat_code, an_code, val, CAST(NULL AS VARCHAR) AS simpl,
  remark FROM ({RENAME_COLUMNS_SQL})"""


def _value_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_workbooks(spark, data_dir).select(
        "file_id", "source_row", F.col("result_value").alias("value_cell"))


def match_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value cell tested against the negative and positive token sets."""
    return nz.token_flags(_value_cells(spark, data_dir), "value_cell")


MATCH_TOKENS_SQL = f"""
SELECT file_id, source_row, result_value AS value_cell,
  coalesce(result_value IN ({NEGATIVE_SQL}), false) AS is_negative,
  coalesce(result_value IN ({POSITIVE_SQL}), false) AS is_positive
FROM ({READ_WORKBOOKS_SQL})"""


def classify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value cell labelled 'N' or 'Y' by its token set, else null."""
    return _value_cells(spark, data_dir).withColumn(
        "simpl", cells.classify_tokens("value_cell"))


CLASSIFY_TOKENS_SQL = f"""
SELECT file_id, source_row, value_cell,
  CASE WHEN is_negative THEN 'N' WHEN is_positive THEN 'Y' END AS simpl
FROM ({MATCH_TOKENS_SQL})"""


def mask_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recognised tokens blanked out; every other value passed through."""
    return classify_tokens(spark, data_dir).withColumn(
        "masked", cells.mask_tokens("value_cell", "simpl"))


MASK_TOKENS_SQL = f"""
SELECT file_id, source_row, value_cell, simpl,
  CASE WHEN simpl IS NULL THEN value_cell END AS masked
FROM ({CLASSIFY_TOKENS_SQL})"""


def cast_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked value text as a double, with a flag for text that is not a number."""
    val, bad = cells.cast_measure("masked")
    return mask_tokens(spark, data_dir).select(
        "file_id", "source_row", "masked", val.alias("val"), bad.alias("bad"))


CAST_MEASURE_SQL = f"""
SELECT file_id, source_row, masked,
  CASE WHEN regexp_full_match(masked, '{NUMBER_SQL}') THEN CAST(trim(masked) AS DOUBLE) END AS val,
  coalesce(masked IS NOT NULL AND NOT regexp_full_match(masked, '{NUMBER_SQL}'), false) AS bad
FROM ({MASK_TOKENS_SQL})"""


def cast_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient code text as a 64-bit integer, with a flag for unreadable codes."""
    code, bad = cells.cast_key("patient_cell")
    return read_workbooks(spark, data_dir).select(
        "file_id", "source_row", F.col("patient_code").alias("patient_cell")
    ).select("file_id", "source_row", "patient_cell", code.alias("pat_code"), bad.alias("bad"))


CAST_KEY_SQL = f"""
SELECT file_id, source_row, patient_cell, pat_code, pat_code IS NULL AS bad FROM (
  SELECT file_id, source_row, patient_code AS patient_cell,
    CASE WHEN regexp_full_match(patient_code, '{NUMBER_SQL}')
         THEN TRY_CAST(trunc(TRY_CAST(trim(patient_code) AS DECIMAL(38,18))) AS BIGINT) END AS pat_code
  FROM ({READ_WORKBOOKS_SQL}))"""


def normalize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed patient code, analysis code, number and flag for every 'hard' row."""
    return nz.normalize_results(lt.sheet_rows(spark, data_dir))


NORMALIZE_RESULTS_SQL = with_normalized(
    "SELECT file_id, source_row, pat_code, an_code, val, simpl, error FROM normalized")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five normalised rows by file and row."""
    return nz.preview_rows(normalize_results(spark, data_dir), 5)


PREVIEW_ROWS_SQL = NORMALIZE_RESULTS_SQL + "\nORDER BY file_id, source_row LIMIT 5"
