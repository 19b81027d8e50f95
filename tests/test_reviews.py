"""Versions, flagged periods and doubtful results on small made-up deliveries."""

import datetime as dt

from labsieve.operators import history
from labsieve.operators.recovery import recover_dropped_results
from labsieve.plans.reviews import update_versions
from labsieve.sources.tables import Table

DAY = [dt.datetime(2026, 1, d) for d in range(1, 10)]
STAGED = "file_id long, source_row long, pat_code long, an_code string, val double, simpl string"
FILES = "file_id long, source_file string, received_at timestamp"


def deliveries(spark):
    # Made up: one path sent four times, the third twice at the same moment, and another path.
    return spark.createDataFrame([(1, "a", DAY[1]), (2, "a", DAY[2]), (3, "a", DAY[3]), (4, "a", DAY[3]), (5, "a", DAY[5]), (6, "b", DAY[4])], FILES)


def staged(spark):
    return spark.createDataFrame([
        (1, 1, 7, "GLU", 1.0, None), (2, 1, 7, "GLU", 1.0, None), (3, 1, 7, "GLU", 9.0, None), (4, 1, 7, "GLU", 2.0, None),
        (5, 1, 7, "GLU", 1.0, None), (5, 1, 7, "GLU", 1.0, None), (1, 2, 8, None, None, "Y"), (4, 2, 8, None, None, "Y"), (6, 1, 9, "HIV", None, "N")], STAGED)


VERSIONS = {("a", 1, DAY[1], DAY[3], 1, 1.0), ("a", 1, DAY[3], DAY[5], 4, 2.0), ("a", 1, DAY[5], None, 5, 1.0),
            ("a", 2, DAY[1], DAY[2], 1, None), ("a", 2, DAY[3], DAY[5], 4, None), ("b", 1, DAY[4], None, 6, None)}


def as_versions(df):
    rows = df.select("source_file", "source_row", "valid_from", "valid_to", "first_file_id", "val").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


def test_versions_follow_resent_rows(spark):
    assert as_versions(history.result_versions(staged(spark), deliveries(spark))) == VERSIONS


def test_versions_dont_depend_on_runs(spark, tmp_path):
    for i, runs in enumerate([[(1, 2, 3, 4, 5, 6)], [(5, 6), (3,), (1,), (4, 2)], [(1, 4), (1, 4), (2, 3, 5, 6)]]):
        versions, known = Table(spark, f"{tmp_path}/{i}/versions"), Table(spark, f"{tmp_path}/{i}/known")
        for ids in runs:
            update_versions(versions, known, staged(spark), deliveries(spark).where(f"file_id IN ({', '.join(map(str, ids))})"))
        assert as_versions(versions.read()) == VERSIONS


def test_run_stopped_before_deliveries_are_noted(spark, tmp_path):
    versions, lost, known = (Table(spark, f"{tmp_path}/{n}") for n in ("versions", "lost", "known"))
    update_versions(versions, known, staged(spark), deliveries(spark).where("file_id IN (1, 5)"))
    lost.create(known.schema())
    lost.append(known.read())
    update_versions(versions, lost, staged(spark), deliveries(spark))
    update_versions(versions, known, staged(spark), deliveries(spark))  # doesn't know that the versions are complete
    assert as_versions(versions.read()) == VERSIONS


def test_corrections_end_flagged_periods(spark):
    abnormal = spark.createDataFrame([(1, 7, "GLU"), (1, 7, "CRP"), (2, 7, "GLU"), (2, 7, "ALT"), (3, 7, "GLU"), (5, 7, "GLU"), (6, 7, "HIV")],
                                     "file_id long, pat_code long, an_code string")
    rows = history.flagged_periods(abnormal, deliveries(spark)).collect()
    # One analysis takes another's place on the third day, which ends nothing.
    assert sorted(map(tuple, rows), key=str) == [(7, DAY[1], DAY[3]), (7, DAY[5], None)]
    assert history.flagged_periods(abnormal.limit(0), deliveries(spark)).count() == 0


def test_rereading_allows_spelling_only(spark):
    analyses = spark.createDataFrame([("GLU", "Глюкоза", 3.9, 6.1), ("glu", "Other", None, 1.0), ("CRP", "Белок", None, 5.0)],
                                     "an_code string, an_name string, min_value double, max_value double")
    # Made-up cells: those that spelling alone spoils, and those that stay unread.
    cells = [("5", "CRP", "7,5"), ("5", " глюкоза ", "9"), (" 6,0 ", "crp", "положительный"), ("5", "Glu", "9"), ("5", "GLU", "отр "),
             ("5", "CRP", "<0.1"), ("5", "CRP", " NaN "), ("x", "CRP", "1"), ("7", "CRP", "9"), ("5", None, "9")]
    rows = spark.createDataFrame([(1, "hard", i, *c) for i, c in enumerate(cells)] * 2,
                                 "file_id long, sheet string, source_row long, patient_code string, analysis string, result_value string")
    got = {r.source_row: (r.pat_code, r.an_code, r.val, r.simpl, r.conclusion, r.missed_patient) for r in recover_dropped_results(rows, analyses).collect()}
    assert got == {0: (5, "CRP", 7.5, None, "Повышен", True), 1: (5, "GLU", 9.0, None, "Повышен", True),
                   2: (6, "CRP", None, "Y", "Положительный", False), 4: (5, "GLU", None, "N", None, True)}
