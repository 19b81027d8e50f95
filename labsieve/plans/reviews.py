"""Jobs that look back over deliveries and question results before use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import deliveries as dv
from ..operators import doubts as db
from ..operators import history as hs
from ..operators import recovery as rc
from ..operators.lookup import bucket_of
from ..session import run_dir
from ..sources import lab_tables as lt
from ..sources.tables import Table
from .cells import MISSING_SQL, NEGATIVE_SQL, NUMBER_SQL, POSITIVE_SQL, with_normalized
from .jobs import PATH_BUCKETS, simple_schema
from .reports import QC_OUT_OF_CONTROL_SQL
from .screening import abnormal, staged, with_decoded

VERSIONS_SCHEMA = simple_schema("source_file string, source_row bigint, valid_from timestamp, valid_to timestamp, "
                                "first_file_id bigint, pat_code bigint, an_code string, val double, simpl string")
DELIVERIES_SCHEMA = simple_schema("file_id bigint, source_file string, received_at timestamp")


def update_versions(versions: Table, known: Table, staged: DataFrame, deliveries: DataFrame, n: int = 0) -> None:
    """Fit the results of ``deliveries`` that aren't in ``known`` yet into the kept versions.

    A late-listed delivery may divide versions that lasted over its arrival.  Only the
    partitions of paths with new deliveries are written again, and only the versions of these
    paths are worked out again.  ``known`` is written last; a run that stops before is
    repeated by the next one with the same result.  ``staged`` has at most ``n`` rows, if that is known.
    """
    versions.create(VERSIONS_SCHEMA)
    known.create(DELIVERIES_SCHEMA)
    before, bucket = known.read(), bucket_of("source_file", PATH_BUCKETS)
    new = deliveries.select(*DELIVERIES_SCHEMA.names).join(before, "file_id", "left_anti")
    # At most ``PATH_BUCKETS`` values.
    touched = [r[0] for r in new.select(bucket).distinct().collect()]
    paths, kept = new.select("source_file").distinct(), versions.read(keys=touched)
    old = before.join(paths, "source_file", "left_semi")
    fresh = staged.select("file_id", "source_row", *hs.CONTENT).join(new, "file_id", "left_semi")
    rows = hs.rows_behind(kept, old).unionByName(fresh)
    changed = hs.result_versions(rows, old.unionByName(new), n, PATH_BUCKETS)
    others = kept.join(paths, "source_file", "left_anti").withColumn("bucket", bucket)
    versions.overwrite(changed.unionByName(others), "bucket", touched, gathered=True)
    known.append(new)


def result_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each workbook row with its period of validity, read back from
    the kept table.  Deliveries listed in time are taken first, the late ones fitted in afterwards."""
    root = run_dir(spark, "result_versions")
    versions, known = Table(spark, f"{root}/result_versions"), Table(spark, f"{root}/versioned_deliveries")
    files, n = lt.intake_files(spark, data_dir), lt.sheet_rows(spark, data_dir).count()
    for listed in (files.join(dv.late_deliveries(files), "file_id", "left_anti"), files):
        update_versions(versions, known, staged(spark, data_dir), listed, n)
    return versions.read()


_TURNS = """
, t AS (SELECT source_file, received_at, max(file_id) AS file_id, row_number() OVER w AS turn, lead(received_at) OVER w AS until
        FROM intake_files GROUP BY source_file, received_at WINDOW w AS (PARTITION BY source_file ORDER BY received_at))"""

RESULT_VERSIONS_SQL = with_normalized(_TURNS + """
, s AS (SELECT DISTINCT t.*, source_row, pat_code, an_code, val, simpl FROM staged JOIN t ON staged.file_id = t.file_id),
r AS (SELECT *, turn - row_number() OVER (PARTITION BY source_file, source_row, pat_code, an_code, val, simpl ORDER BY turn) AS run FROM s)
SELECT source_file, source_row, timezone('UTC', min(received_at)) AS valid_from, timezone('UTC', last(until ORDER BY turn)) AS valid_to,
  first(file_id ORDER BY turn) AS first_file_id, pat_code, an_code, val, simpl
FROM r GROUP BY source_file, source_row, run, pat_code, an_code, val, simpl""")


def flagged_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a patient was on the flagged list."""
    return hs.flagged_periods(abnormal(spark, data_dir), lt.intake_files(spark, data_dir))


# Looks at every patient at every moment at which a delivery arrived.
FLAGGED_PERIODS_SQL = with_decoded(_TURNS + """
, h AS (SELECT DISTINCT pat_code, an_code, received_at, until FROM abnormal JOIN t ON abnormal.file_id = t.file_id),
m AS (SELECT received_at AS moment, row_number() OVER (ORDER BY received_at) AS i FROM (SELECT DISTINCT received_at FROM intake_files)),
c AS (SELECT pat_code, i FROM h JOIN m ON moment >= received_at AND (until IS NULL OR moment < until)
      GROUP BY pat_code, i HAVING count(DISTINCT an_code) >= 2),
r AS (SELECT pat_code, min(i) AS a, max(i) + 1 AS b FROM (SELECT *, i - row_number() OVER (PARTITION BY pat_code ORDER BY i) AS run FROM c)
      GROUP BY pat_code, run)
SELECT pat_code, timezone('UTC', f.moment) AS flagged_from, timezone('UTC', u.moment) AS flagged_to
FROM r JOIN m f ON f.i = a LEFT JOIN m u ON u.i = b""")


def wrong_unit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that are probably a thousandfold off, and whether only they flag the patient."""
    return db.wrong_unit_results(staged(spark, data_dir), lt.analyses(spark, data_dir))


WRONG_UNIT_RESULTS_SQL = with_decoded("""
, v AS (SELECT DISTINCT file_id, source_row, an_code, val FROM decoded WHERE val IS NOT NULL AND pat_code <> 1000),
p AS (SELECT an_code, val, row_number() OVER (PARTITION BY an_code ORDER BY val) AS i, count(*) OVER (PARTITION BY an_code) AS n FROM v),
b AS (SELECT an_code, max(val) FILTER (WHERE i = (n + 39) // 40) AS low, max(val) FILTER (WHERE i = (39 * n + 39) // 40) AS high
      FROM p GROUP BY an_code),
s AS (SELECT r.*, CASE WHEN val BETWEEN low AND high THEN NULL WHEN val / 1000 BETWEEN low AND high THEN val / 1000
                       WHEN val * 1000 BETWEEN low AND high THEN val * 1000 END AS likely_val
      FROM ranged r LEFT JOIN b ON r.an_code = b.an_code),
c AS (SELECT *, CASE WHEN simpl = 'Y' THEN 'Положительный' WHEN val > max_value THEN 'Повышен' WHEN val < min_value THEN 'Понижен' END AS conclusion,
        CASE WHEN simpl = 'Y' THEN 'Положительный' WHEN coalesce(likely_val, val) > max_value THEN 'Повышен'
             WHEN coalesce(likely_val, val) < min_value THEN 'Понижен' END AS likely_conclusion FROM s),
q AS (SELECT pat_code, count(DISTINCT an_code) FILTER (WHERE conclusion IS NOT NULL) >= 2
        AND count(DISTINCT an_code) FILTER (WHERE likely_conclusion IS NOT NULL) < 2 AS only_reason FROM c GROUP BY pat_code)
SELECT DISTINCT file_id, source_row, c.pat_code, an_code, val, likely_val, conclusion, likely_conclusion, only_reason
FROM c JOIN q ON c.pat_code = q.pat_code WHERE likely_val IS NOT NULL""")


def results_beside_failed_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient results measured next to a failed control of the same site and analysis."""
    return db.results_beside_failed_controls(staged(spark, data_dir), lt.intake_files(spark, data_dir))


RESULTS_BESIDE_FAILED_CONTROLS_SQL = with_normalized(f"""
, bad AS ({QC_OUT_OF_CONTROL_SQL}),
s AS (SELECT DISTINCT r.file_id, r.source_row, pat_code, r.an_code, r.val, received_at,
        CASE WHEN regexp_matches(source_file, '^[^/]*/[^/]*/') THEN regexp_extract(source_file, '^[^/]*/([^/]*)/', 1) END AS site,
        CASE WHEN pat_code = 1000 THEN bad.file_id IS NOT NULL END AS failed
      FROM staged r JOIN intake_files f ON r.file_id = f.file_id LEFT JOIN bad ON bad.file_id = r.file_id AND bad.source_row = r.source_row
      WHERE r.an_code IS NOT NULL AND r.val IS NOT NULL),
n AS (SELECT *, coalesce(last_value(failed IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS failed_before,
        coalesce(first_value(failed IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS failed_after
      FROM s WINDOW w AS (PARTITION BY site, an_code ORDER BY received_at, file_id, source_row))
SELECT file_id, source_row, site, pat_code, an_code, val, failed_before, failed_after FROM n
WHERE pat_code <> 1000 AND (failed_before OR failed_after)""")


def recover_dropped_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results dropped for their spelling alone, and the patients missed because of them."""
    return rc.recover_dropped_results(lt.sheet_rows(spark, data_dir), lt.analyses(spark, data_dir))


def _plain_sql(cell: str) -> str:
    return f"lower(regexp_replace({cell}, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g'))"


RECOVER_DROPPED_RESULTS_SQL = with_decoded(f"""
, d AS (SELECT DISTINCT file_id, source_row, analysis, replace({_plain_sql('patient_code')}, ',', '.') AS p, {_plain_sql('analysis')} AS a,
          {_plain_sql('result_value')} AS v
        FROM normalized n WHERE error IS NOT NULL OR an_code IS NULL OR an_code NOT IN (SELECT an_code FROM analyses)),
names AS (SELECT {_plain_sql('an_code')} AS name, an_code FROM analyses UNION SELECT {_plain_sql('an_name')}, an_code FROM analyses),
one AS (SELECT name, min(an_code) AS an_code FROM names GROUP BY name HAVING count(*) = 1),
w AS (SELECT file_id, source_row, coalesce(e.an_code, one.an_code) AS an_code,
        CASE WHEN regexp_full_match(p, '{NUMBER_SQL}') THEN TRY_CAST(trunc(TRY_CAST(p AS DECIMAL(38,18))) AS BIGINT) END AS pat_code,
        CASE WHEN v IN (SELECT lower(unnest([{NEGATIVE_SQL}]))) THEN 'N'
             WHEN v IN (SELECT lower(unnest([{POSITIVE_SQL}, 'Положительный']))) THEN 'Y' END AS simpl,
        CASE WHEN regexp_full_match(replace(v, ',', '.'), '{NUMBER_SQL}') THEN CAST(replace(v, ',', '.') AS DOUBLE) END AS val
      FROM d LEFT JOIN analyses e ON d.analysis = e.an_code LEFT JOIN one ON d.a = one.name AND d.a NOT IN (SELECT lower(unnest([{MISSING_SQL}])))),
f AS (SELECT w.*, CASE WHEN simpl = 'Y' THEN 'Положительный' WHEN val > max_value THEN 'Повышен' WHEN val < min_value THEN 'Понижен' END AS conclusion
      FROM w JOIN analyses USING (an_code) WHERE pat_code IS NOT NULL AND (val IS NOT NULL OR simpl IS NOT NULL)),
both_ AS (SELECT pat_code, an_code, true AS strict FROM abnormal UNION ALL SELECT pat_code, an_code, false FROM f WHERE conclusion IS NOT NULL),
m AS (SELECT pat_code FROM both_ GROUP BY pat_code HAVING count(DISTINCT an_code) >= 2 AND count(DISTINCT an_code) FILTER (WHERE strict) < 2)
SELECT file_id, source_row, pat_code, an_code, val, simpl, conclusion, pat_code IN (SELECT pat_code FROM m) AS missed_patient FROM f""")
