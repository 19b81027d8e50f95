"""Research extracts and daily refreshes."""

import pytest

from conftest import duck_over
from labsieve.operators import deliveries as dv
from labsieve.plans import releases, screening
from labsieve.sources import lab_tables as lt
from labsieve.sources.tables import Table
from rowcompare import as_multiset


def extract_of(spark, data_dir, secret):
    spark.conf.set(releases.SECRET_SETTING, secret)
    try:
        return [tuple(r) for r in releases.research_extract(spark, data_dir).collect()]
    finally:
        spark.conf.unset(releases.SECRET_SETTING)


def test_research_extract_stops_without_key(spark, tiny_dir):
    with pytest.raises(ValueError, match="secret"):
        releases.research_extract(spark, tiny_dir)


def test_research_extract_hides_patients_only(spark, odd_dir):
    got = extract_of(spark, odd_dir, "made up for the test")
    want = duck_over(odd_dir).execute(releases.RESEARCH_EXTRACT_SQL).fetchall()
    assert got and as_multiset(r[1:] for r in got) == as_multiset(r[1:] for r in want)
    # Pseudonyms stand for patients one to one.
    by_subject, by_patient = ({}, {})
    for rows, groups in ((got, by_subject), (want, by_patient)):
        for r in rows:
            groups.setdefault(r[0], []).append(r[1:])
    assert len(by_subject) == len(by_patient)
    freeze = lambda groups: sorted(sorted(map(repr, as_multiset(g).items())) for g in groups.values())
    assert freeze(by_subject) == freeze(by_patient)
    assert {r[0] for r in extract_of(spark, odd_dir, "another made-up key")}.isdisjoint(by_subject)
    assert {r[0] for r in extract_of(spark, odd_dir, "made up for the test")} == set(by_subject)


def test_repeated_backfill_changes_nothing(spark, tiny_dir, tmp_path):
    target = Table(spark, str(tmp_path / "daily"))
    files, results = lt.intake_files(spark, tiny_dir), screening.decoded(spark, tiny_dir)
    late = dv.late_deliveries(files).select("file_id")
    releases.refresh_days(target, results.join(late, "file_id", "left_anti"), files)
    for _ in range(2):
        changed = releases.refresh_days(target, results.join(late, "file_id", "left_semi"), files).collect()
        assert as_multiset(target.read().collect()) == as_multiset(results.collect())
    assert all(r.rows_before == r.rows_after for r in changed)


def test_late_rows_alone_are_read_again(spark, tmp_path, monkeypatch):
    # Made up: four deliveries of ten rows, the third listed after one that arrived later.
    days = spark.createDataFrame([(1, 1), (2, 5), (3, 2), (4, 6)], "file_id long, d int").selectExpr(
        "file_id", "concat('in/a/', file_id) AS source_file", "make_timestamp(2026, 1, d, 12, 0, 0) AS received_at")
    rows = days.selectExpr("file_id", "source_file", "'hard' AS sheet", "explode(sequence(1L, 10L)) AS source_row").selectExpr(
        "*", "'7' AS patient_code", "'GLU' AS analysis", "'9' AS result_value")
    analyses = spark.createDataFrame([("GLU", "Glucose", 1.0, 2.0)], "an_code string, an_name string, min_value double, max_value double")
    for name, table in (("intake_files", days), ("sheet_rows", rows), ("analyses", analyses)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    read, decode = [], releases.sc.decode_results
    monkeypatch.setattr(releases.sc, "decode_results", lambda staged, known: read.append(staged.count()) or decode(staged, known))
    changed = releases.backfill_late_days(spark, str(tmp_path)).collect()
    assert [(r.day.day, r.rows_before or 0, r.rows_after) for r in changed] == [(2, 0, 10)]
    assert read == [40, 10]
