"""Screening jobs: decoded results, abnormal patients and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import normalize as nz
from ..operators import screening as sc
from ..sources import lab_tables as lt
from .cells import with_normalized


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable 'hard' rows in the staged layout."""
    return nz.staged_rows(lt.sheet_rows(spark, data_dir))


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.decode_results(staged(spark, data_dir), lt.analyses(spark, data_dir))


def abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.filter_abnormal(decoded(spark, data_dir))


# Shared SQL: staged rows joined to the catalogue with a conclusion.
DECODED_CTE = """,
ranged AS (
  SELECT s.*, a.an_name, a.min_value, a.max_value
  FROM staged s JOIN analyses a ON s.an_code = a.an_code
),
decoded AS (
  SELECT file_id, source_row, pat_code, an_code, val, simpl, an_name,
    CASE WHEN simpl = 'Y' THEN 'Положительный'
         WHEN val > max_value THEN 'Повышен'
         WHEN val < min_value THEN 'Понижен' END AS conclusion
  FROM ranged
),
abnormal AS (SELECT * FROM decoded WHERE conclusion IS NOT NULL)"""


def with_decoded(select_sql: str) -> str:
    return with_normalized(DECODED_CTE + "\n" + select_sql)


def attach_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged results with analysis name and normal range."""
    return sc.attach_ranges(staged(spark, data_dir), lt.analyses(spark, data_dir))


ATTACH_RANGES_SQL = with_decoded(
    "SELECT file_id, source_row, pat_code, an_code, val, simpl, an_name, min_value, max_value "
    "FROM ranged")


def classify_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ranged result with its conclusion."""
    return attach_ranges(spark, data_dir).select(
        "file_id", "source_row", "an_code", "val", "simpl", "min_value", "max_value",
        sc.classify_result().alias("conclusion"))


CLASSIFY_RESULT_SQL = with_decoded("""
SELECT file_id, source_row, an_code, val, simpl, min_value, max_value,
  CASE WHEN simpl = 'Y' THEN 'Положительный'
       WHEN val > max_value THEN 'Повышен'
       WHEN val < min_value THEN 'Понижен' END AS conclusion
FROM ranged""")


def decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged result with analysis name and conclusion."""
    return decoded(spark, data_dir)


DECODE_RESULTS_SQL = with_decoded("SELECT * FROM decoded")


def filter_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded results outside the norm."""
    return abnormal(spark, data_dir)


FILTER_ABNORMAL_SQL = with_decoded("SELECT * FROM abnormal")


def flag_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with at least two distinct abnormal analyses."""
    return sc.flag_patients(abnormal(spark, data_dir), 2, "distinct")


FLAG_PATIENTS_SQL = with_decoded("""
SELECT pat_code, count(DISTINCT an_code) AS n_abnormal FROM abnormal
GROUP BY pat_code HAVING count(DISTINCT an_code) >= 2""")


def flag_patients_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with at least two abnormal result rows."""
    return sc.flag_patients(abnormal(spark, data_dir), 2, "rows")


FLAG_PATIENTS_BY_ROWS_SQL = with_decoded("""
SELECT pat_code, count(*) AS n_abnormal FROM abnormal
GROUP BY pat_code HAVING count(*) >= 2""")


def keep_flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abnormal rows of flagged patients (the input is scanned once; see
    ``operators.screening.materialized``)."""
    ab = sc.materialized(abnormal(spark, data_dir))
    return sc.keep_flagged_rows(ab, sc.flag_patients(ab, 2, "distinct"))


KEEP_FLAGGED_ROWS_SQL = with_decoded("""
SELECT * FROM abnormal WHERE pat_code IN (
  SELECT pat_code FROM abnormal GROUP BY pat_code HAVING count(DISTINCT an_code) >= 2)""")


def attach_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal results with the patient's name and phone."""
    return sc.attach_patients(abnormal(spark, data_dir), lt.patients(spark, data_dir))


ATTACH_PATIENTS_SQL = with_decoded("""
SELECT a.*, p.patient_name, p.phone FROM abnormal a JOIN patients p ON a.pat_code = p.pat_code""")


def abnormal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal results of registered patients with two or more distinct
    abnormal analyses: phone, name, analysis name and conclusion."""
    return sc.abnormal_report(decoded(spark, data_dir), lt.patients(spark, data_dir), 2, "distinct",
                              reuse_abnormal=True)


def _report_sql(having: str) -> str:
    return with_decoded(f"""
SELECT p.phone, p.patient_name, a.an_name, a.conclusion
FROM abnormal a JOIN patients p ON a.pat_code = p.pat_code
WHERE a.pat_code IN (SELECT pat_code FROM abnormal GROUP BY pat_code HAVING {having})""")


ABNORMAL_REPORT_SQL = _report_sql("count(DISTINCT an_code) >= 2")


def abnormal_report_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report when two abnormal rows, not two distinct analyses, flag a patient."""
    return sc.abnormal_report(decoded(spark, data_dir), lt.patients(spark, data_dir), 2, "rows",
                              reuse_abnormal=True)


ABNORMAL_REPORT_BY_ROWS_SQL = _report_sql("count(*) >= 2")


def patient_abnormal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: decoded results, abnormal rows, distinct abnormal analyses."""
    return sc.patient_abnormal_counts(decoded(spark, data_dir))


PATIENT_ABNORMAL_COUNTS_SQL = with_decoded("""
SELECT pat_code, count(*) AS results, count(conclusion) AS abnormal_rows,
  count(DISTINCT CASE WHEN conclusion IS NOT NULL THEN an_code END) AS abnormal_analyses
FROM decoded GROUP BY pat_code""")


def top_abnormal_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred registered patients with the most distinct abnormal analyses."""
    return sc.top_abnormal_patients(patient_abnormal_counts(spark, data_dir),
                                    lt.patients(spark, data_dir), 100)


TOP_ABNORMAL_PATIENTS_SQL = with_decoded("""
, counts AS (
  SELECT pat_code, count(*) AS results, count(conclusion) AS abnormal_rows,
    count(DISTINCT CASE WHEN conclusion IS NOT NULL THEN an_code END) AS abnormal_analyses
  FROM decoded GROUP BY pat_code)
SELECT CAST(row_number() OVER (ORDER BY abnormal_analyses DESC, abnormal_rows DESC, c.pat_code)
            AS INTEGER) AS rank,
  c.pat_code, p.patient_name, abnormal_analyses, abnormal_rows
FROM counts c JOIN patients p ON c.pat_code = p.pat_code
WHERE abnormal_analyses >= 1
ORDER BY rank LIMIT 100""")


def flagged_patient_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A call list of flagged registered patients and their abnormal analyses."""
    return sc.flagged_patient_contacts(abnormal(spark, data_dir), lt.patients(spark, data_dir), 2)


FLAGGED_PATIENT_CONTACTS_SQL = with_decoded("""
SELECT f.pat_code, p.patient_name, p.phone, f.n_abnormal, f.analyses FROM (
  SELECT pat_code, count(DISTINCT an_code) AS n_abnormal,
    list_sort(list_distinct(list(an_name))) AS analyses
  FROM abnormal GROUP BY pat_code HAVING count(DISTINCT an_code) >= 2) f
JOIN patients p ON f.pat_code = p.pat_code""")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and report rows selected by each threshold from one to five."""
    return sc.threshold_sweep(decoded(spark, data_dir), lt.patients(spark, data_dir))


THRESHOLD_SWEEP_SQL = with_decoded("""
, per_patient AS (
  SELECT pat_code, count(DISTINCT an_code) AS n_codes, count(*) AS n_rows
  FROM abnormal WHERE pat_code IN (SELECT pat_code FROM patients) GROUP BY pat_code),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(1, 6) t(k))
SELECT ks.k, count(pp.pat_code) AS patients, coalesce(sum(pp.n_rows), 0) AS report_rows
FROM ks LEFT JOIN per_patient pp ON pp.n_codes >= ks.k
GROUP BY ks.k ORDER BY ks.k""")


def co_abnormal_analysis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of analyses, the patients abnormal in both."""
    return sc.co_abnormal_pairs(abnormal(spark, data_dir))


CO_ABNORMAL_ANALYSIS_PAIRS_SQL = with_decoded("""
, codes AS (SELECT DISTINCT pat_code, an_code FROM abnormal)
SELECT a.an_code AS an_code_a, b.an_code AS an_code_b, count(*) AS patients
FROM codes a JOIN codes b ON a.pat_code = b.pat_code AND a.an_code < b.an_code
GROUP BY 1, 2""")


def newly_flagged_patients(spark: SparkSession, data_dir: str,
                           cutoff: str = "2026-07-01 00:00:00") -> DataFrame:
    """Patients flagged over all deliveries but not over those received before the cutoff."""
    files = lt.intake_files(spark, data_dir)
    return sc.newly_flagged_patients(abnormal(spark, data_dir), files, cutoff)


NEWLY_FLAGGED_PATIENTS_SQL = with_decoded("""
, early AS (
  SELECT a.pat_code, count(DISTINCT a.an_code) AS n FROM abnormal a
  JOIN intake_files f ON a.file_id = f.file_id
  WHERE f.received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY a.pat_code),
late AS (SELECT pat_code, count(DISTINCT an_code) AS n FROM abnormal GROUP BY pat_code)
SELECT l.pat_code, coalesce(e.n, 0) AS n_before, l.n AS n_after
FROM late l LEFT JOIN early e ON l.pat_code = e.pat_code
WHERE l.n >= 2 AND coalesce(e.n, 0) < 2""")
