"""Laws of the cell rules and the report on generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labsieve.operators import normalize as nz
from labsieve.operators import screening as sc

PATIENT_CELLS = ["1", "2", "3", "2.0", " 3 ", "4.9", "abc", "", None, "N/A", "9007199254740993"]
ANALYSIS_CELLS = ["GLU", "HGB", "CRP", "AB", "glu", "GLU ", None, "NA"]
VALUE_CELLS = ["1", "4.5", "6", "200", "-3", "+", "-", "Отр", "Положит.", "NaN", "", None, "5,5",
               "1e3", " 7 ", "inf", "отр"]
SHEETS = ["hard", "hard", "hard", "Hard", "easy"]

rows_strategy = st.lists(st.tuples(st.sampled_from(SHEETS), st.sampled_from(PATIENT_CELLS),
                                   st.sampled_from(ANALYSIS_CELLS), st.sampled_from(VALUE_CELLS)),
                         min_size=1, max_size=40)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(1 + i // 10, "inbox/s/x.xlsx", sh, i + 1, p, a, v, None) for i, (sh, p, a, v) in enumerate(rows)]
    return spark.createDataFrame(data, "file_id long, source_file string, sheet string, source_row long, "
                                       "patient_code string, analysis string, result_value string, remark string")


def _catalogue(spark):
    return spark.createDataFrame([("GLU", "Glucose", 3.5, 5.5), ("HGB", "Haemoglobin", 120.0, 160.0),
                                  ("CRP", "CRP", None, 5.0), ("AB", "Antibodies", None, None)],
                                 "an_code string, an_name string, min_value double, max_value double")


@SETTINGS
@given(rows=rows_strategy)
def test_staging_laws(spark, rows):
    df = _frame(spark, rows)
    norm = nz.normalize_results(df).collect()
    hard = sum(1 for r in rows if r[0] == "hard")
    assert len(norm) == hard
    assert all(not (r.val is not None and r.simpl is not None) for r in norm)
    staged = nz.staged_rows(df).count()
    quarantined = nz.quarantined_rows(df).count()
    assert staged + quarantined == hard


@SETTINGS
@given(rows=rows_strategy)
def test_report_laws(spark, rows):
    df = _frame(spark, rows)
    decoded = sc.decode_results(nz.staged_rows(df), _catalogue(spark))
    patients = spark.createDataFrame([(i, f"P{i}", f"+7{i:010d}") for i in (1, 2, 3, 4)],
                                     "pat_code long, patient_name string, phone string")
    reports = [Counter(map(tuple, sc.abnormal_report(decoded, patients, k).collect())) for k in (1, 2, 3)]
    assert not (reports[1] - reports[0]) and not (reports[2] - reports[1])
    by_rows = Counter(map(tuple, sc.abnormal_report(decoded, patients, 2, "rows").collect()))
    assert not (reports[1] - by_rows)
    flagged = {r.pat_code: r.n_abnormal for r in sc.flag_patients(sc.filter_abnormal(decoded)).collect()}
    counts = {r.pat_code: r for r in sc.patient_abnormal_counts(decoded).collect()}
    for code, c in counts.items():
        assert c.abnormal_analyses <= c.abnormal_rows <= c.results
        assert (c.abnormal_analyses >= 2) == (code in flagged)


@SETTINGS
@given(rows=rows_strategy)
def test_semi_join_and_window_forms_agree(spark, rows):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window
    decoded = sc.decode_results(nz.staged_rows(_frame(spark, rows)), _catalogue(spark))
    abnormal = sc.filter_abnormal(decoded)
    semi = Counter(map(tuple, sc.keep_flagged_rows(abnormal, sc.flag_patients(abnormal)).collect()))
    per_patient = Window.partitionBy("pat_code")
    window = (abnormal.withColumn("n", F.size(F.collect_set("an_code").over(per_patient)))
              .where(F.col("n") >= 2).drop("n"))
    assert semi == Counter(map(tuple, window.collect()))
