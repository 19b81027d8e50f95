"""The screening report on a small hand-made case, and its laws on real tables."""

import os
from collections import Counter

import pytest

from labsieve.operators import normalize as nz
from labsieve.operators import screening as sc
from labsieve.plans import screening as ps
from labsieve.session import shared_dir
from labsieve.sources import lab_tables as lt

HIGH, LOW, POS = sc.HIGH, sc.LOW, sc.POSITIVE

# Made-up catalogue, patients and results for the test.
ANALYSES = [("GLU", "Glucose", 3.5, 5.5), ("HGB", "Haemoglobin", 120.0, 160.0),
            ("CRP", "C-reactive protein", None, 5.0), ("AB", "Antibody screen", None, None)]
PATIENTS = [(i, f"Patient {i}", f"555-010{i}") for i in range(1, 7)]
RAW = [("1", "GLU", "6.1"), ("1", "HGB", "110"), ("1", "AB", "Отр"), ("2", "AB", "+"),
       ("2", "CRP", "9"), ("2", "GLU", "4.0"), ("3", "GLU", "5.5"), ("3", "HGB", "120"),
       ("3", "AB", "Положит."), ("4", "GLU", "7"), ("4", "GLU", "8"), ("4", "AB", "Отриц."),
       ("5", "GLU", None), ("5", "AB", "-"), ("5", "CRP", "-3"), ("6", "XXX", "99"),
       ("6", "AB", "Положительно"), ("7", "GLU", "9"), ("7", "HGB", "200")]


@pytest.fixture(scope="module")
def golden(spark):
    rows = spark.createDataFrame(
        [(1, "inbox/s1/d/a.xlsx", "hard", i + 1, p, a, v, None) for i, (p, a, v) in enumerate(RAW)],
        "file_id long, source_file string, sheet string, source_row long, patient_code string, "
        "analysis string, result_value string, remark string")
    analyses = spark.createDataFrame(ANALYSES, "an_code string, an_name string, min_value double, max_value double")
    patients = spark.createDataFrame(PATIENTS, "pat_code long, patient_name string, phone string")
    decoded = sc.decode_results(nz.staged_rows(rows), analyses)
    return decoded, patients


def test_golden_report(golden):
    decoded, patients = golden
    got = Counter(map(tuple, sc.abnormal_report(decoded, patients).collect()))
    assert got == Counter([("555-0101", "Patient 1", "Glucose", HIGH),
                           ("555-0101", "Patient 1", "Haemoglobin", LOW),
                           ("555-0102", "Patient 2", "Antibody screen", POS),
                           ("555-0102", "Patient 2", "C-reactive protein", HIGH)])


def test_golden_report_by_rows(golden):
    decoded, patients = golden
    got = Counter(map(tuple, sc.abnormal_report(decoded, patients, 2, "rows").collect()))
    distinct = Counter(map(tuple, sc.abnormal_report(decoded, patients).collect()))
    extra = got - distinct
    assert extra == Counter({("555-0104", "Patient 4", "Glucose", HIGH): 2})


def test_golden_flags(golden):
    decoded, _ = golden
    ab = sc.filter_abnormal(decoded)
    assert {r.pat_code: r.n_abnormal for r in sc.flag_patients(ab).collect()} == {1: 2, 2: 2, 7: 2}
    assert {r.pat_code: r.n_abnormal for r in sc.flag_patients(ab, 2, "rows").collect()} == \
        {1: 2, 2: 2, 4: 2, 7: 2}


def test_threshold_law_and_sweep(spark, tiny_dir):
    decoded = ps.decoded(spark, tiny_dir)
    patients = lt.patients(spark, tiny_dir)
    sizes = [sc.abnormal_report(decoded, patients, k).count() for k in (1, 2, 3)]
    assert sizes == sorted(sizes, reverse=True)
    sweep = {r.k: (r.patients, r.report_rows) for r in sc.threshold_sweep(decoded, patients).collect()}
    assert sweep[2][1] == sizes[1] and sweep[1][1] == sizes[0] and sweep[3][1] == sizes[2]
    assert [sweep[k][0] for k in range(1, 6)] == sorted([sweep[k][0] for k in range(1, 6)], reverse=True)


def test_report_by_rows_contains_report(spark, tiny_dir):
    a = Counter(map(tuple, ps.abnormal_report(spark, tiny_dir).collect()))
    b = Counter(map(tuple, ps.abnormal_report_by_rows(spark, tiny_dir).collect()))
    assert not (a - b)


def test_report_plan_has_no_python_and_broadcasts_catalogue(spark, tiny_dir):
    plan = ps.abnormal_report(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    decode_plan = ps.decode_results(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in decode_plan


def test_unknown_patients_and_codes_drop(golden):
    decoded, patients = golden
    names = {r.patient_name for r in sc.abnormal_report(decoded, patients, 1).collect()}
    assert "Patient 7" not in names
    assert "XXX" not in {r.an_code for r in decoded.collect()}


def test_abnormal_rows_take_little_space_between_steps(spark):
    def kept() -> int:
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(shared_dir(spark)) for f in files)
    rows, before = 100_000, kept()
    decoded = spark.range(rows).selectExpr("id AS pat_code", "'GLU' AS an_code", "'Glucose' AS an_name", f"'{sc.HIGH}' AS conclusion")
    assert sc.materialized_abnormal(decoded).count() == rows
    assert kept() - before < 10 * rows
