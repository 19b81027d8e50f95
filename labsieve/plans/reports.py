"""Reporting jobs over deliveries, data quality, statistics and the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import deliveries as dv
from ..operators import episodes as ep
from ..operators import normalize as nz
from ..operators import registry as rg
from ..operators import revision as rv
from ..operators import screening as sc
from ..operators import statistics as st
from ..sources import lab_tables as lt
from .cells import with_normalized
from .screening import DECODED_CTE, decoded, staged, with_decoded


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries listed after files that arrived later, and by how much."""
    return dv.late_deliveries(lt.intake_files(spark, data_dir))


LATE_DELIVERIES_SQL = """
SELECT file_id, source_file, timezone('UTC', received_at) AS received_at, lateness_seconds FROM (
  SELECT file_id, source_file, received_at,
    (epoch_us(max(received_at) OVER (ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
     - epoch_us(received_at)) / 1000000.0 AS lateness_seconds
  FROM intake_files)
WHERE lateness_seconds > 0"""


def deliveries_without_results_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered workbooks with no sheet named exactly 'hard'."""
    return dv.deliveries_without_results_sheet(lt.intake_files(spark, data_dir))


DELIVERIES_WITHOUT_RESULTS_SHEET_SQL = """
SELECT file_id, source_file, timezone('UTC', received_at) AS received_at, sheets FROM intake_files
WHERE NOT list_contains(sheets, 'hard')"""


def repeated_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows that occur more than once."""
    return dv.repeated_sheet_rows(lt.sheet_rows(spark, data_dir))


REPEATED_SHEET_ROWS_SQL = """
SELECT file_id, sheet, source_row, count(*) AS copies FROM sheet_rows
GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def latest_result_per_patient_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-arriving staged result of each patient for each analysis."""
    return dv.latest_result_per_patient_analysis(staged(spark, data_dir), lt.intake_files(spark, data_dir))


LATEST_RESULT_PER_PATIENT_ANALYSIS_SQL = with_normalized("""
SELECT pat_code, an_code, val, simpl, file_id, source_row, timezone('UTC', received_at) AS received_at FROM (
  SELECT s.*, f.received_at, row_number() OVER (PARTITION BY s.pat_code, s.an_code
      ORDER BY f.received_at DESC, s.file_id DESC, s.source_row DESC) AS rn
  FROM staged s JOIN intake_files f ON s.file_id = f.file_id WHERE s.an_code IS NOT NULL)
WHERE rn = 1""")


def repeated_analyses_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same patient and analysis recorded more than once in one delivery."""
    return dv.repeated_analyses_per_patient(staged(spark, data_dir))


REPEATED_ANALYSES_PER_PATIENT_SQL = with_normalized("""
SELECT file_id, pat_code, an_code, count(*) AS n_rows, min(val) AS min_val, max(val) AS max_val
FROM (SELECT DISTINCT * FROM staged WHERE an_code IS NOT NULL)
GROUP BY 1, 2, 3 HAVING count(*) >= 2""")


def resent_workbook_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows changed, added or removed between consecutive deliveries of a path."""
    return dv.resent_workbook_changes(lt.sheet_rows(spark, data_dir), lt.intake_files(spark, data_dir))


RESENT_WORKBOOK_CHANGES_SQL = """
WITH pairs AS (
  SELECT source_file, file_id AS old_file_id,
    lead(file_id) OVER (PARTITION BY source_file ORDER BY received_at, file_id) AS new_file_id
  FROM intake_files),
p AS (SELECT * FROM pairs WHERE new_file_id IS NOT NULL),
c AS (SELECT DISTINCT file_id, source_row, result_value FROM sheet_rows WHERE sheet = 'hard'),
o AS (SELECT p.*, c.source_row, c.result_value AS old_value FROM p JOIN c ON c.file_id = p.old_file_id),
n AS (SELECT p.*, c.source_row, c.result_value AS new_value FROM p JOIN c ON c.file_id = p.new_file_id)
SELECT coalesce(o.source_file, n.source_file) AS source_file,
  coalesce(o.source_row, n.source_row) AS source_row,
  coalesce(o.old_file_id, n.old_file_id) AS old_file_id,
  coalesce(o.new_file_id, n.new_file_id) AS new_file_id, o.old_value, n.new_value
FROM o FULL OUTER JOIN n ON o.old_file_id = n.old_file_id AND o.new_file_id = n.new_file_id
  AND o.source_row = n.source_row
WHERE o.old_value IS DISTINCT FROM n.new_value OR o.source_row IS NULL OR n.source_row IS NULL"""


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered workbook: result rows, unreadable cells, missing values and unknown codes."""
    return dv.file_quality_report(lt.sheet_rows(spark, data_dir), lt.intake_files(spark, data_dir),
                                  lt.analyses(spark, data_dir), lt.patients(spark, data_dir))


FILE_QUALITY_REPORT_SQL = with_normalized("""
, per_file AS (
  SELECT file_id, count(*) AS hard_rows,
    count(*) FILTER (WHERE error = 'bad_patient_code') AS bad_patient_code,
    count(*) FILTER (WHERE error = 'bad_value') AS bad_value,
    count(*) FILTER (WHERE error IS NULL AND val IS NULL AND simpl IS NULL) AS missing_value,
    count(*) FILTER (WHERE error IS NULL AND (an_code IS NULL OR an_code NOT IN (SELECT an_code FROM analyses)))
      AS unknown_analysis,
    count(*) FILTER (WHERE error IS NULL AND pat_code NOT IN (SELECT pat_code FROM patients))
      AS unknown_patient
  FROM normalized GROUP BY file_id)
SELECT f.file_id, f.source_file, list_contains(f.sheets, 'hard') AS has_results_sheet,
  coalesce(hard_rows, 0) AS hard_rows, coalesce(bad_patient_code, 0) AS bad_patient_code,
  coalesce(bad_value, 0) AS bad_value, coalesce(missing_value, 0) AS missing_value,
  coalesce(unknown_analysis, 0) AS unknown_analysis, coalesce(unknown_patient, 0) AS unknown_patient
FROM intake_files f LEFT JOIN per_file p ON f.file_id = p.file_id""")


def unparsed_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unreadable value text with its row and delivery counts."""
    return dv.unparsed_value_frequencies(lt.sheet_rows(spark, data_dir))


UNPARSED_VALUE_FREQUENCIES_SQL = with_normalized("""
SELECT result_value AS value_cell, count(*) AS rows, count(DISTINCT file_id) AS deliveries
FROM normalized WHERE error = 'bad_value' GROUP BY result_value""")


def unknown_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis and patient codes of staged results missing from the reference tables."""
    return dv.unknown_codes_report(staged(spark, data_dir), lt.analyses(spark, data_dir),
                                   lt.patients(spark, data_dir), lt.sheet_rows(spark, data_dir).count())


UNKNOWN_CODES_REPORT_SQL = with_normalized("""
SELECT 'analysis' AS kind, an_code AS code, count(*) AS rows, count(DISTINCT file_id) AS deliveries
FROM staged WHERE an_code IS NOT NULL AND an_code NOT IN (SELECT an_code FROM analyses) GROUP BY an_code
UNION ALL
SELECT 'patient', CAST(pat_code AS VARCHAR), count(*), count(DISTINCT file_id)
FROM staged WHERE pat_code NOT IN (SELECT pat_code FROM patients) GROUP BY pat_code""")


def qc_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of the quality-control sample per analysis."""
    return st.qc_daily_stats(staged(spark, data_dir), lt.intake_files(spark, data_dir))


_CONTROL_SQL = """
, control AS (SELECT DISTINCT * FROM staged
  WHERE pat_code = 1000 AND an_code IS NOT NULL AND val IS NOT NULL)"""

QC_DAILY_STATS_SQL = with_normalized(_CONTROL_SQL + """
SELECT c.an_code, CAST(timezone('UTC', f.received_at) AS DATE) AS day, count(*) AS n, avg(val) AS mean,
  stddev_samp(val) AS sd, min(val) AS min_val, max(val) AS max_val
FROM control c JOIN intake_files f ON c.file_id = f.file_id GROUP BY 1, 2""")


def qc_out_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control results more than three standard deviations from their mean."""
    return st.qc_out_of_control(staged(spark, data_dir))


QC_OUT_OF_CONTROL_SQL = with_normalized(_CONTROL_SQL + """
, limits AS (SELECT an_code, avg(val) AS mean, stddev_samp(val) AS sd FROM control GROUP BY an_code)
SELECT c.file_id, c.source_row, c.an_code, c.val, l.mean, l.sd
FROM control c JOIN limits l ON c.an_code = l.an_code
WHERE l.sd IS NOT NULL AND abs(c.val - l.mean) > 3 * l.sd""")


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of numeric values per analysis."""
    return st.value_quantiles(decoded(spark, data_dir))


def approx_distinct_patients_per_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result count and estimated distinct patients per analysis."""
    return st.distinct_patients_per_analysis(decoded(spark, data_dir))


def reference_interval_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed central 95% of patient values per analysis, beside the catalogue range."""
    return st.reference_interval_estimate(decoded(spark, data_dir), lt.analyses(spark, data_dir))


def abnormal_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of abnormal results per collection site and analysis."""
    rows = lt.sheet_rows(spark, data_dir)
    norm = nz.normalize_cells(nz.sheet_rows_of(rows), keep=("file_id", "source_file", "source_row"))
    dec = sc.decode_results(norm.where(norm.error.isNull()).drop("error"), lt.analyses(spark, data_dir))
    return st.abnormal_rate_by_site(dec).select("site", "an_code", "results", "abnormal", "abnormal_rate")


ABNORMAL_RATE_BY_SITE_SQL = with_normalized(DECODED_CTE + """
, sited AS (
  SELECT d.*, CASE WHEN regexp_matches(f.source_file, '^[^/]*/[^/]*/')
                   THEN regexp_extract(f.source_file, '^[^/]*/([^/]*)/', 1) END AS site
  FROM decoded d JOIN intake_files f ON d.file_id = f.file_id)
SELECT site, an_code, count(*) AS results, count(conclusion) AS abnormal,
  count(conclusion) / count(*) AS abnormal_rate
FROM sited GROUP BY site, an_code""")


def screening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per analysis: staged results by kind and by conclusion."""
    return st.screening_summary(decoded(spark, data_dir), lt.analyses(spark, data_dir))


SCREENING_SUMMARY_SQL = with_decoded("""
, agg AS (
  SELECT an_code, count(*) AS results, count(val) AS numeric,
    count(*) FILTER (WHERE simpl = 'N') AS negative, count(*) FILTER (WHERE simpl = 'Y') AS positive,
    count(*) FILTER (WHERE val IS NULL AND simpl IS NULL) AS missing,
    count(*) FILTER (WHERE conclusion = 'Повышен') AS high,
    count(*) FILTER (WHERE conclusion = 'Понижен') AS low,
    count(DISTINCT pat_code) AS patients
  FROM decoded GROUP BY an_code)
SELECT a.an_code, a.an_name, coalesce(results, 0), coalesce(numeric, 0), coalesce(negative, 0),
  coalesce(positive, 0), coalesce(missing, 0), coalesce(high, 0), coalesce(low, 0),
  coalesce(patients, 0)
FROM analyses a LEFT JOIN agg ON a.an_code = agg.an_code""")


def patients_sharing_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered patients whose phone numbers match once formatting is ignored."""
    return rg.patients_sharing_phone(lt.patients(spark, data_dir))


PATIENTS_SHARING_PHONE_SQL = """
WITH d AS (SELECT pat_code, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits FROM patients),
n AS (SELECT pat_code, CASE WHEN length(digits) = 11 AND left(digits, 1) IN ('7', '8')
                            THEN substr(digits, 2) ELSE digits END AS nd FROM d),
p AS (SELECT pat_code, nd AS phone_digits FROM n WHERE length(nd) = 10)
SELECT pat_code, phone_digits, count(*) OVER (PARTITION BY phone_digits) AS group_size FROM p
QUALIFY count(*) OVER (PARTITION BY phone_digits) >= 2"""


def quarantine_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable rows per collection site and error kind."""
    rows = nz.sheet_rows_of(lt.sheet_rows(spark, data_dir))
    norm = nz.normalize_cells(rows, keep=("file_id", "source_file", "source_row"))
    return st.quarantine_by_site(norm)


QUARANTINE_BY_SITE_SQL = with_normalized("""
SELECT CASE WHEN regexp_matches(source_file, '^[^/]*/[^/]*/')
            THEN regexp_extract(source_file, '^[^/]*/([^/]*)/', 1) END AS site,
  error, count(*) AS rows, count(DISTINCT file_id) AS deliveries
FROM normalized WHERE error IS NOT NULL GROUP BY 1, 2""")


def daily_abnormal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of abnormal results per day of arrival and analysis."""
    return st.daily_abnormal_rates(decoded(spark, data_dir), lt.intake_files(spark, data_dir))


DAILY_ABNORMAL_RATES_SQL = with_decoded("""
SELECT CAST(timezone('UTC', f.received_at) AS DATE) AS day, d.an_code, count(*) AS results,
  count(d.conclusion) AS abnormal, count(d.conclusion) / count(*) AS abnormal_rate
FROM decoded d JOIN intake_files f ON d.file_id = f.file_id GROUP BY 1, 2""")


def flagged_without_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged registered patients the call list cannot reach."""
    flagged = sc.flag_patients(sc.filter_abnormal(decoded(spark, data_dir)))
    return rg.flagged_without_phone(flagged, lt.patients(spark, data_dir))


FLAGGED_WITHOUT_PHONE_SQL = with_decoded("""
, flagged AS (SELECT pat_code, count(DISTINCT an_code) AS n_abnormal FROM abnormal
              GROUP BY pat_code HAVING count(DISTINCT an_code) >= 2),
d AS (SELECT pat_code, patient_name, phone,
        regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits FROM patients),
n AS (SELECT *, CASE WHEN length(digits) = 11 AND left(digits, 1) IN ('7', '8')
                     THEN substr(digits, 2) ELSE digits END AS nd FROM d)
SELECT n.pat_code, n.patient_name, n.phone, f.n_abnormal
FROM flagged f JOIN n ON f.pat_code = n.pat_code WHERE length(n.nd) <> 10""")


def delta_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient results that changed by more than half from the previous result of the analysis."""
    return dv.delta_check(staged(spark, data_dir), lt.intake_files(spark, data_dir))


DELTA_CHECK_SQL = with_normalized("""
, s AS (SELECT DISTINCT st.*, f.received_at FROM staged st JOIN intake_files f ON st.file_id = f.file_id
        WHERE st.an_code IS NOT NULL AND st.val IS NOT NULL AND st.pat_code <> 1000),
l AS (SELECT *, lag(val) OVER (PARTITION BY pat_code, an_code
                               ORDER BY received_at, file_id, source_row) AS prev_val FROM s)
SELECT pat_code, an_code, file_id, source_row, timezone('UTC', received_at) AS received_at, prev_val, val,
  (val - prev_val) / abs(prev_val) AS rel_change
FROM l WHERE prev_val IS NOT NULL AND prev_val <> 0 AND abs((val - prev_val) / abs(prev_val)) > 0.5""")


def quarantine_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable result rows and the later delivery that corrected each, if any."""
    return dv.quarantine_followup(lt.sheet_rows(spark, data_dir), lt.intake_files(spark, data_dir))


QUARANTINE_FOLLOWUP_SQL = with_normalized("""
, s AS (SELECT DISTINCT n.file_id, n.source_row, n.error, f.source_file, f.received_at
        FROM normalized n JOIN intake_files f ON n.file_id = f.file_id)
SELECT b.file_id, b.source_row, b.source_file, b.error, first(g.file_id ORDER BY g.received_at, g.file_id) AS fixed_by
FROM s b LEFT JOIN s g ON g.source_file = b.source_file AND g.source_row = b.source_row AND g.error IS NULL
  AND (g.received_at > b.received_at OR (g.received_at = b.received_at AND g.file_id > b.file_id))
WHERE b.error IS NOT NULL GROUP BY 1, 2, 3, 4""")


def range_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients who would join or leave the flagged list under ranges observed in the results."""
    return rv.range_revision_impact(staged(spark, data_dir), lt.analyses(spark, data_dir))


RANGE_REVISION_IMPACT_SQL = with_decoded("""
, v AS (SELECT DISTINCT file_id, source_row, an_code, val FROM decoded WHERE val IS NOT NULL AND pat_code <> 1000),
p AS (SELECT an_code, val, row_number() OVER (PARTITION BY an_code ORDER BY val) AS i,
        count(*) OVER (PARTITION BY an_code) AS n FROM v),
b AS (SELECT an_code, max(val) FILTER (WHERE i = (n + 39) // 40) AS low,
        max(val) FILTER (WHERE i = (39 * n + 39) // 40) AS high FROM p GROUP BY an_code),
c AS (SELECT r.pat_code,
    count(DISTINCT CASE WHEN simpl = 'Y' OR val > max_value OR val < min_value THEN r.an_code END) AS n_current,
    count(DISTINCT CASE WHEN simpl = 'Y' OR (max_value IS NOT NULL AND val > coalesce(high, max_value))
      OR (min_value IS NOT NULL AND val < coalesce(low, min_value)) THEN r.an_code END) AS n_revised
  FROM ranged r LEFT JOIN b ON r.an_code = b.an_code GROUP BY r.pat_code)
SELECT *, CASE WHEN n_revised >= 2 THEN 'joins' ELSE 'leaves' END AS change
FROM c WHERE (n_current >= 2) <> (n_revised >= 2)""")


def abnormal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of the same abnormal conclusion of each patient and analysis."""
    results = decoded(spark, data_dir).where("val IS NOT NULL OR simpl IS NOT NULL")
    return ep.abnormal_episodes(ep.current_results(results, lt.intake_files(spark, data_dir)))


ABNORMAL_EPISODES_SQL = with_decoded("""
, f AS (SELECT file_id, min(received_at) OVER (PARTITION BY source_file) AS time,
          row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, file_id DESC) AS rn FROM intake_files),
r AS (SELECT DISTINCT d.file_id, source_row, pat_code, an_code, conclusion, time
      FROM decoded d JOIN f ON d.file_id = f.file_id WHERE rn = 1 AND (val IS NOT NULL OR simpl IS NOT NULL)),
s AS (SELECT *, lead(time) OVER w AS next_time,
        CASE WHEN row_number() OVER w = 1 OR conclusion IS DISTINCT FROM lag(conclusion) OVER w THEN 1 ELSE 0 END AS begins
      FROM r WINDOW w AS (PARTITION BY pat_code, an_code ORDER BY time, file_id, source_row)),
e AS (SELECT *, sum(begins) OVER (PARTITION BY pat_code, an_code ORDER BY time, file_id, source_row
                                  ROWS UNBOUNDED PRECEDING) AS run FROM s)
SELECT pat_code, an_code, first(file_id ORDER BY time, file_id, source_row) AS first_file_id,
  first(source_row ORDER BY time, file_id, source_row) AS first_row, min(conclusion) AS conclusion, count(*) AS n_results,
  timezone('UTC', min(time)) AS started_at, timezone('UTC', max(time)) AS last_at,
  timezone('UTC', last(next_time ORDER BY time, file_id, source_row)) AS ended_at
FROM e WHERE conclusion IS NOT NULL GROUP BY pat_code, an_code, run""")
