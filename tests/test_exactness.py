"""Cells, comparisons and commits that must be exact, on rows made up for the tests."""

import json
import zipfile

import pytest
from pyspark.sql import functions as F

from labsieve.functions import cells
from labsieve.operators.deliveries import delta_check, resent_workbook_changes
from labsieve.operators.screening import abnormal_report, keep_flagged_rows
from labsieve.session import run_dir
from labsieve.sources.tables import Table


def test_no_value_turns_silently_into_null(spark):
    df = spark.createDataFrame([("5.5",), ("5.5\u0085",), ("5.5 ",), ("5.5\n",), (None,)], "c string")
    val, bad = cells.cast_measure("c")
    got = [tuple(r) for r in df.select(val.alias("val"), bad.alias("bad")).collect()]
    assert got[:3] == [(5.5, False), (None, True), (None, True)] and got[4] == (None, False)
    assert got[3] in ((5.5, False), (None, True))


@pytest.mark.parametrize("text, code", [
    ("7.9999999999999999999", 7), ("-7.99999999999999999999", -7), (" 12345678901234567.0 ", 12345678901234567), (".9", 0), ("-.9", 0),
    ("+5", 5), ("1.99999999999999999999999e1", 19), ("12e-1", 1), ("1e3", 1000), ("-1.25E2", -125), ("9e-99999999999", 0), ("0e99999999999", 0),
    ("1e30", None), ("99999999999999999999", None), ("abc", None), ("5\u0085", None)])
def test_patient_codes_truncate(spark, text, code):
    got, bad = cells.cast_key("c")
    assert tuple(spark.createDataFrame([(text,)], "c string").select(got, bad).first()) == (code, code is None)


def test_resent_rows_with_null_cells(spark):
    rows = spark.createDataFrame([(1, "hard", 1, "5"), (1, "hard", 2, None), (2, "hard", 1, "5"), (2, "hard", 3, None), (9, "hard", 1, "7")],
                                 "file_id long, sheet string, source_row long, result_value string")
    files = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (9, "b", 1)], "file_id long, source_file string, received_at int")
    assert sorted(r.source_row for r in resent_workbook_changes(rows, files).collect()) == [2, 3]


def test_delta_check_keeps_neighbouring_long_codes_apart(spark):
    rows = spark.createDataFrame([(1, 1, 9007199254740992, "GLU", 1.0), (1, 2, 9007199254740993, "GLU", 10.0)],
                                 "file_id long, source_row long, pat_code long, an_code string, val double")
    files = spark.createDataFrame([(1, 1)], "file_id long, received_at int")
    assert delta_check(rows, files).count() == 0


def test_very_frequent_patient_is_split(spark, tmp_path):
    """With broadcasts off, adaptive execution must be able to split patient 1's rows."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    rows = spark.range(0, 200_000, 1, 16).select(F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 5000).cast("long").alias("pat_code"),
                                                 F.concat(F.lit("A"), F.col("id") % 7).alias("an_code"), F.sha2(F.col("id").cast("string"), 256).alias("an_name"), F.lit("x").alias("conclusion"))
    rows.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    patients = spark.range(5000).select(F.col("id").alias("pat_code"), F.lit("n").alias("patient_name"), F.lit("p").alias("phone"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for df in (abnormal_report(rows, patients), keep_flagged_rows(rows, patients)):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_crash_while_committing_leaves_old_rows(spark, monkeypatch):
    table = Table(spark, run_dir(spark, "crash") + "/t")
    table.replace(spark.range(3))
    with monkeypatch.context() as m:
        m.setattr(json, "dumps", lambda *a, **b: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            table.replace(spark.range(5))
    table._fs.create_exclusive(table._manifest_path(7) + ".0.draft", "{")  # what a crash may leave
    assert Table(spark, table.path).read().count() == 3
    with pytest.raises(Exception):
        table._fs.create_exclusive(table._manifest_path(table._versions()[-1]), "{}")
