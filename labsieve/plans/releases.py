"""Jobs that keep the decoded table up to date by day and release results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators import deliveries as dv
from ..operators import doubts as db
from ..operators import normalize as nz
from ..operators import release as rl
from ..operators import screening as sc
from ..session import run_dir
from ..sources import lab_tables as lt
from ..sources.tables import Table, replace_split
from .jobs import export_report, simple_schema
from .reviews import RESULTS_BESIDE_FAILED_CONTROLS_SQL, WRONG_UNIT_RESULTS_SQL
from .reports import LATE_DELIVERIES_SQL
from .screening import decoded, staged, with_decoded

_DECODED = "file_id bigint, source_row bigint, pat_code bigint, an_code string, val double, simpl string, an_name string, conclusion string"
DAILY_SCHEMA = simple_schema(_DECODED)
DECISIONS_SCHEMA = simple_schema(f"{_DECODED}, held_for string")
# Spark setting with the key of research pseudonyms; Spark leaves settings named so out of its logs.
SECRET_SETTING = "spark.labsieve.research.secret"


def refresh_days(target: Table, results: DataFrame, intake_files: DataFrame) -> DataFrame:
    """Bring decoded ``results`` of some deliveries into ``target``, which is divided by UTC day of arrival.

    Only the days of these results are written again.  Rows that the table has of the same
    deliveries are replaced, so a repeated run changes nothing.  Returns the rows of
    each such day before and after.
    """
    target.create(DAILY_SCHEMA)
    number = F.unix_date("day").alias("day_number")
    days = intake_files.select("file_id", utc_date("received_at").alias("day"))
    new = sc.materialized(results.join(days, "file_id").select(*DAILY_SCHEMA.names, number))
    touched = [r[0] for r in new.select("day_number").distinct().collect()]  # one number for each day
    before = target.read(keys=touched).join(days, "file_id").select(*DAILY_SCHEMA.names, number)
    kept = before.join(new.select("file_id").distinct(), "file_id", "left_anti")
    target.overwrite(kept.unionByName(new), "day_number", touched)
    after = target.read(keys=touched).join(days, "file_id").select(number)
    counted = before.select("day_number", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionAll(after.select("day_number", F.lit(0), F.lit(1)))
    return counted.groupBy("day_number").agg(F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after")).select(
        F.date_from_unix_date("day_number").alias("day"), "rows_before", "rows_after")


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late-listed deliveries change in the decoded table: the days they belong to, with their rows before and after."""
    target = Table(spark, f"{run_dir(spark, 'backfill_late_days')}/lab_decoded_daily")
    files = lt.intake_files(spark, data_dir)
    late = sc.materialized(dv.late_deliveries(files).select("file_id"))
    refresh_days(target, decoded(spark, data_dir).join(late, "file_id", "left_anti"), files)
    # Late rows are few.  Set apart first, they are the only ones whose cells are read again.
    rows = sc.materialized(lt.sheet_rows(spark, data_dir).join(late, "file_id", "left_semi"))
    return refresh_days(target, sc.decode_results(nz.staged_rows(rows), lt.analyses(spark, data_dir)), files)


BACKFILL_LATE_DAYS_SQL = with_decoded(f"""
, late AS (SELECT file_id FROM ({LATE_DELIVERIES_SQL})),
d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, f.file_id IN (SELECT file_id FROM late) AS is_late
      FROM decoded d JOIN intake_files f ON d.file_id = f.file_id)
SELECT day, count(*) FILTER (WHERE NOT is_late) AS rows_before, count(*) AS rows_after FROM d GROUP BY day HAVING bool_or(is_late)""")


def release(staged_rows: DataFrame, intake_files: DataFrame, analyses: DataFrame, patients: DataFrame,
            released: Table, worklist: Table, report: Table) -> DataFrame:
    """Decide for every current result whether it can go out.

    Results that can go to ``released``, the others with their reason to ``worklist``, and the report of
    abnormal patients, from released results only, to the workbooks of ``report``.  Returns all decisions;
    ``reported`` marks the rows that the report is made of.
    """
    rows = sc.materialized(staged_rows)  # the checks below read all of them, too
    decisions = rl.release_decisions(rl.current_patient_results(rows, intake_files), analyses, patients,
                                     db.wrong_unit_results(rows, analyses), db.results_beside_failed_controls(rows, intake_files))
    released.create(DECISIONS_SCHEMA)
    worklist.create(DECISIONS_SCHEMA)
    kind = F.when(F.col("held_for").isNull(), "released").otherwise("held")
    replace_split(decisions.withColumn("kind", kind), "kind", {"released": released, "held": worklist}, f"{released.path}_writes")
    abnormal = sc.filter_abnormal(released.read())
    export_report(sc.abnormal_report(abnormal, patients, reuse_abnormal=False), report)
    flagged = sc.materialized(sc.flag_patients(abnormal).select("pat_code", F.lit(True).alias("_flagged")))
    reported = F.coalesce(F.col("_flagged") & F.col("held_for").isNull() & F.col("conclusion").isNotNull(), F.lit(False))
    return (released.read().unionByName(worklist.read()).join(flagged, "pat_code", "left")
            .select(*rl.ROW, "pat_code", "an_code", "val", "simpl", "conclusion", "held_for", reported.alias("reported")))


def release_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily release: each current result with its reason to be held, if any."""
    root = run_dir(spark, "release_results")
    return release(staged(spark, data_dir), lt.intake_files(spark, data_dir), lt.analyses(spark, data_dir), lt.patients(spark, data_dir),
                   *[Table(spark, f"{root}/{name}") for name in ("released", "worklist", "report")])


RELEASE_RESULTS_SQL = with_decoded(f"""
, unit AS ({WRONG_UNIT_RESULTS_SQL}), control AS ({RESULTS_BESIDE_FAILED_CONTROLS_SQL}),
cur AS (SELECT last(file_id ORDER BY received_at, file_id) AS file_id FROM intake_files GROUP BY source_file),
r AS (SELECT DISTINCT s.*, a.an_code IS NOT NULL AS known,
        CASE WHEN simpl = 'Y' THEN 'Положительный' WHEN val > max_value THEN 'Повышен' WHEN val < min_value THEN 'Понижен' END AS reading
      FROM staged s LEFT JOIN analyses a ON s.an_code = a.an_code WHERE pat_code <> 1000 AND file_id IN (SELECT file_id FROM cur)),
h AS (SELECT r.file_id, r.source_row, r.pat_code, r.an_code, r.val, r.simpl, CASE WHEN known THEN reading END AS conclusion,
        CASE WHEN r.val IS NULL AND r.simpl IS NULL THEN 'no_result' WHEN NOT known THEN 'unknown_analysis'
             WHEN r.pat_code NOT IN (SELECT pat_code FROM patients) THEN 'unknown_patient'
             WHEN unit.file_id IS NOT NULL THEN 'wrong_unit' WHEN control.file_id IS NOT NULL THEN 'failed_control' END AS held_for
      FROM r LEFT JOIN unit ON r.file_id = unit.file_id AND r.source_row = unit.source_row
      LEFT JOIN control ON r.file_id = control.file_id AND r.source_row = control.source_row),
p AS (SELECT pat_code FROM h WHERE held_for IS NULL AND conclusion IS NOT NULL GROUP BY pat_code HAVING count(DISTINCT an_code) >= 2)
SELECT *, held_for IS NULL AND conclusion IS NOT NULL AND pat_code IN (SELECT pat_code FROM p) AS reported FROM h""")


def research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results for research, read back from the written extract.  The key of
    the pseudonyms comes from the setting ``SECRET_SETTING``; without it the job stops."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        raise ValueError(f"set {SECRET_SETTING} to the secret key of research pseudonyms")
    results = rl.current_patient_results(staged(spark, data_dir), lt.intake_files(spark, data_dir))
    extract = Table(spark, f"{run_dir(spark, 'research_extract')}/research_extract")
    extract.replace(rl.research_extract(results, lt.analyses(spark, data_dir), secret))
    return extract.read()


# The extract with patient codes in place of pseudonyms.
RESEARCH_EXTRACT_SQL = with_decoded("""
, cur AS (SELECT last(file_id ORDER BY received_at, file_id) AS file_id FROM intake_files GROUP BY source_file),
r AS (SELECT DISTINCT d.file_id, source_row, pat_code, an_code, val, simpl, conclusion, strftime(timezone('UTC', received_at), '%Y-%m') AS month,
        CASE WHEN regexp_matches(source_file, '^[^/]*/[^/]*/') THEN regexp_extract(source_file, '^[^/]*/([^/]*)/', 1) END AS site
      FROM decoded d JOIN intake_files f ON d.file_id = f.file_id
      WHERE d.file_id IN (SELECT file_id FROM cur) AND pat_code <> 1000 AND (val IS NOT NULL OR simpl IS NOT NULL))
SELECT pat_code, r.site, r.month, r.an_code, val, simpl, conclusion FROM r
JOIN (SELECT site, month, an_code FROM r GROUP BY ALL HAVING count(DISTINCT pat_code) >= 5) g
  ON r.site IS NOT DISTINCT FROM g.site AND r.month = g.month AND r.an_code = g.an_code""")
