"""Cell typing: tokens, numbers, patient codes, NaN and phone numbers."""

import math

import pytest
from pyspark.sql import functions as F

from labsieve.functions import cells
from labsieve.functions.phones import phone_digits
from labsieve.operators import normalize as nz


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


VALUE_CASES = [
    (" 5.5 ", 5.5, None, None), ("1e3", 1000.0, None, None), ("+3", 3.0, None, None),
    ("+", None, "Y", None), ("-", None, "N", None), ("Отриц.", None, "N", None),
    ("Отр", None, "N", None), ("Положительно", None, "Y", None), ("Положит.", None, "Y", None),
    ("NaN", None, None, None), ("NA", None, None, None), ("", None, None, None), (None, None, None, None),
    ("-3", -3.0, None, None), (".5", 0.5, None, None), ("7.", 7.0, None, None),
    ("отр", None, None, "bad_value"), ("Отр ", None, None, "bad_value"),
    ("Положительный", None, None, "bad_value"), ("5,5", None, None, "bad_value"),
    ("<0.1", None, None, "bad_value"), ("1d", None, None, "bad_value"),
    ("0x1p3", None, None, "bad_value"), ("inf", None, None, "bad_value"),
    ("1_000", None, None, "bad_value"), ("5.5 ммоль/л", None, None, "bad_value"),
]


def test_value_cells(spark):
    rows = [("7", "GLU", v) for v, *_ in VALUE_CASES]
    df = spark.createDataFrame(rows, "patient_code string, analysis string, result_value string")
    out = nz.normalize_cells(df, keep=("result_value",)).collect()
    got = {r.result_value: (r.val, r.simpl, r.error) for r in out}
    for v, val, simpl, err in VALUE_CASES:
        assert got[v] == (val, simpl, err), v


KEY_CASES = [("7", 7), ("7.0", 7), ("7.9", 7), ("-7.9", -7), (" 7 ", 7),
             ("9007199254740993", 9007199254740993), ("9223372036854775807", 9223372036854775807),
             ("9223372036854775808", None), ("abc", None), ("б/н", None), ("№123", None),
             ("N/A", None), ("", None), (None, None), ("1e3", 1000)]


def test_patient_codes(spark):
    df = spark.createDataFrame([(k, "GLU", "1") for k, _ in KEY_CASES],
                               "patient_code string, analysis string, result_value string")
    out = nz.normalize_cells(df, keep=("patient_code",)).collect()
    got = {r.patient_code: (r.pat_code, r.error) for r in out}
    for cell, code in KEY_CASES:
        assert got[cell] == (code, None if code is not None else "bad_patient_code"), cell


def test_bad_patient_code_wins_over_bad_value(spark):
    df = spark.createDataFrame([("abc", "GLU", "5,5")], "patient_code string, analysis string, result_value string")
    assert nz.normalize_cells(df, keep=()).first().error == "bad_patient_code"


def test_token_matching_is_exact_and_never_null(spark):
    df = _one_col(spark, ["Отр", "отр", "Отр ", "+3", "+", None, "Положительный"])
    out = df.select("c", cells.match_tokens("c", cells.NEGATIVE_TOKENS).alias("neg"),
                    cells.match_tokens("c", cells.POSITIVE_TOKENS).alias("pos")).collect()
    got = {r.c: (r.neg, r.pos) for r in out}
    assert got == {"Отр": (True, False), "отр": (False, False), "Отр ": (False, False),
                   "+3": (False, False), "+": (False, True), None: (False, False),
                   "Положительный": (False, False)}


def test_analysis_code_missing_texts_become_null(spark):
    df = spark.createDataFrame([("1", a, "1") for a in ["GLU", "glu", "GLU ", "NULL", "#N/A", None]],
                               "patient_code string, analysis string, result_value string")
    got = [r.an_code for r in nz.normalize_cells(df, keep=()).collect()]
    assert got == ["GLU", "glu", "GLU ", None, None, None]


def test_nan_to_null(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (2, 1.5, "b"), (3, None, "c")],
                               "k int, x double, s string")
    out = {r.k: r.x for r in nz.nan_to_null(df).collect()}
    assert out[1] is None and out[2] == 1.5 and out[3] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in out.values())


@pytest.mark.parametrize("phone,digits", [
    ("+7 (000) 123-45-67", "0001234567"), ("80001234567", "0001234567"),
    ("+70001234567", "0001234567"), ("000 123 45 67", "0001234567"), ("", None), (None, None),
    ("12345", None), ("90001234567", None), ("+7 000 123 45 6７", "7000123456"),
])
def test_phone_digits(spark, phone, digits):
    df = spark.createDataFrame([(phone,)], "p string")
    assert df.select(phone_digits("p").alias("d")).first().d == digits


def test_classify_tokens_takes_first_matching_set(spark):
    vocab = (("A", ("x",)), ("B", ("x", "y")))
    out = _one_col(spark, ["x", "y", "z"]).select(cells.classify_tokens("c", vocab).alias("l")).collect()
    assert [r.l for r in out] == ["A", "B", None]


def test_add_null_column_and_rename(spark):
    df = spark.createDataFrame([("1", "GLU", "5", "note")],
                               "patient_code string, analysis string, result_value string, remark string")
    renamed = nz.rename_columns(df, {"patient_code": "pat_code", "analysis": "an_code",
                                     "result_value": "val", "absent": "x"})
    assert renamed.columns == ["pat_code", "an_code", "val", "remark"]
    assert nz.rename_columns(renamed).columns == renamed.columns
    with_flag = nz.add_null_column(renamed)
    assert with_flag.columns == ["pat_code", "an_code", "val", "simpl", "remark"]
    assert with_flag.first().simpl is None
    assert dict(with_flag.dtypes)["simpl"] == "string"
    assert F is not None


def test_site_of_paths(spark):
    from labsieve.operators.deliveries import site_of
    paths = ["inbox/site04/2026-01-23/a.xlsx", "inbox/Сайт 7/x.xlsx", "a.xlsx", "inbox/only", None]
    out = [r.s for r in _one_col(spark, paths).select(site_of("c").alias("s")).collect()]
    assert out == ["site04", "Сайт 7", None, None, None]
