"""Table refreshes: atomic replace, append by name, clear, strict staging, ledgers."""

import pytest
from pyspark.sql import functions as F

from labsieve.plans import jobs
from labsieve.session import run_dir
from labsieve.sources.tables import Table


@pytest.fixture
def table(spark):
    return Table(spark, f"{run_dir(spark, 'test_tables')}/t", "t")


def _rows(spark, n, start=0):
    return spark.createDataFrame([(i, f"r{i}", None if i % 2 else float(i)) for i in range(start, start + n)],
                                 "id long, name string, x double")


def test_replace_is_idempotent_and_counts(spark, table):
    r1 = table.replace(_rows(spark, 5))
    r2 = table.replace(_rows(spark, 7))
    r3 = table.replace(_rows(spark, 7))
    assert (r1.rows_deleted, r1.rows_inserted) == (0, 5)
    assert (r2.rows_deleted, r2.rows_inserted) == (5, 7)
    assert (r3.rows_deleted, r3.rows_inserted) == (7, 7)
    assert sorted(r.id for r in table.read().collect()) == list(range(7))


def test_failed_replace_keeps_old_rows(spark, table):
    table.replace(_rows(spark, 5))
    bad = _rows(spark, 100, 10).withColumn(
        "name", F.when(F.col("id") == 77, F.raise_error(F.lit("boom"))).otherwise(F.col("name")))
    with pytest.raises(Exception):
        table.replace(bad)
    assert sorted(r.id for r in table.read().collect()) == list(range(5))
    assert table.row_count() == 5


def test_append_binds_by_name_and_keeps_nulls(spark, table):
    table.replace(_rows(spark, 3))
    extra = _rows(spark, 3, 3).select("x", "name", "id")
    r = table.append(extra)
    assert (r.rows_deleted, r.rows_inserted) == (0, 3)
    got = {row.id: (row.name, row.x) for row in table.read().collect()}
    assert got[3] == ("r3", None) and got[4] == ("r4", 4.0)
    with pytest.raises(ValueError):
        table.append(_rows(spark, 1).drop("x"))


def test_clear_keeps_definition(spark, table):
    table.replace(_rows(spark, 4))
    r = table.clear()
    assert (r.rows_deleted, r.rows_inserted) == (4, 0)
    assert table.read().count() == 0
    assert table.read().columns == ["id", "name", "x"]
    table.clear()
    table.append(_rows(spark, 2))
    assert table.read().count() == 2


def test_strict_staging_fails_naming_a_cell_and_keeps_rows(spark):
    wh = jobs.Warehouse(spark, run_dir(spark, "test_strict"))
    good = spark.createDataFrame(
        [(1, "f.xlsx", "hard", 1, "7", "GLU", "5.5", None)],
        "file_id long, source_file string, sheet string, source_row long, patient_code string, "
        "analysis string, result_value string, remark string")
    jobs.stage_results(good, wh, strict=True)
    # A made-up unreadable value cell.
    bad = good.union(spark.createDataFrame(
        [(2, "g.xlsx", "hard", 3, "8", "GLU", "5,5", None)], good.schema))
    with pytest.raises(jobs.StagingError) as e:
        jobs.stage_results(bad, wh, strict=True)
    assert "g.xlsx" in str(e.value) and "row 3" in str(e.value) and "5,5" in str(e.value)
    assert [tuple(r) for r in wh.staged.read().collect()] == [(1, 1, 7, "GLU", 5.5, None)]


def test_incremental_runs_stage_each_delivery_once(spark):
    root = run_dir(spark, "test_incremental")
    staged, quarantine = Table(spark, f"{root}/s"), Table(spark, f"{root}/q")
    schema = ("file_id long, source_file string, sheet string, source_row long, patient_code string, "
              "analysis string, result_value string, remark string")
    rows = spark.createDataFrame(
        [(1, "a", "hard", 1, "7", "GLU", "1", None), (1, "a", "hard", 1, "7", "GLU", "1", None),
         (2, "b", "hard", 1, "8", "GLU", "x", None), (2, "b", "hard", 2, "8", "HGB", "2", None),
         (3, "c", "Hard", 1, "9", "GLU", "3", None)], schema)
    files = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "file_id long, wave int")
    jobs.stage_new_deliveries(rows, files, staged, quarantine, available=F.col("wave") == 1)
    with pytest.raises(jobs.StopRequested):
        jobs.stage_new_deliveries(rows, files, staged, quarantine, stop_before_commit=True)
    jobs.stage_new_deliveries(rows, files, staged, quarantine)
    jobs.stage_new_deliveries(rows, files, staged, quarantine)
    assert sorted((r.file_id, r.source_row) for r in staged.read().collect()) == [(1, 1), (2, 2)]
    assert [(r.file_id, r.error) for r in quarantine.read().collect()] == [(2, "bad_value")]


def test_upsert_is_independent_of_merge_order(spark, tiny_dir):
    from labsieve.sources import lab_tables as lt
    rows, files = lt.sheet_rows(spark, tiny_dir), lt.intake_files(spark, tiny_dir)
    ids = [r.file_id for r in files.select("file_id").orderBy("file_id").collect()]

    def merged(order):
        t = Table(spark, f"{run_dir(spark, 'test_upsert_order')}/t")
        for i in range(len(order)):
            known = files.where(F.col("file_id").isin(order[:i + 1]))
            jobs.upsert_deliveries(t, rows.where(F.col("file_id") == order[i]), known)
        return sorted(tuple(r) for r in t.read().select("file_id", "source_row", "pat_code").collect())

    at_once = Table(spark, f"{run_dir(spark, 'test_upsert_order')}/all")
    jobs.upsert_deliveries(at_once, rows, files)
    want = sorted(tuple(r) for r in at_once.read().select("file_id", "source_row", "pat_code").collect())
    assert merged(ids) == want
    assert merged(list(reversed(ids))) == want


def test_a_late_delivery_rewrites_one_partition(spark, tiny_dir):
    from labsieve.sources import lab_tables as lt
    rows, files = lt.sheet_rows(spark, tiny_dir), lt.intake_files(spark, tiny_dir)
    late = rows.agg(F.max("file_id")).first()[0]
    target = Table(spark, f"{run_dir(spark, 'test_upsert_late')}/t")
    jobs.upsert_deliveries(target, rows.where(F.col("file_id") != late), files.where(F.col("file_id") != late))
    before = {p["key"]: p["data"] for p in target._manifest()["parts"]}
    jobs.upsert_deliveries(target, rows.where(F.col("file_id") == late), files)
    after = {p["key"]: p["data"] for p in target._manifest()["parts"]}
    assert sum(after.get(k) != before.get(k) for k in {*before, *after}) == 1


def test_kept_report_goes_on_after_a_stop(spark, tiny_dir, monkeypatch):
    from labsieve.sources import lab_tables as lt
    rows, analyses, patients = (f(spark, tiny_dir) for f in (lt.sheet_rows, lt.analyses, lt.patients))
    ids = sorted(r[0] for r in rows.select("file_id").distinct().collect())

    def changes(cuts, stop=None):
        wh = jobs.Warehouse(spark, run_dir(spark, "test_kept_report"))
        for cut in cuts:
            arrived = rows.where(F.col("file_id") <= cut)
            if cut == stop:  # once after the results are stored, once after the report is extended
                for table in ("kept_report", "report_changes"):
                    with monkeypatch.context() as m, pytest.raises(RuntimeError):
                        def fail(*args, **kw):
                            raise RuntimeError("stopped")
                        m.setattr(getattr(wh, table), "append", fail)
                        jobs.update_report(arrived, analyses, patients, wh)
                stop = None
            jobs.update_report(arrived, analyses, patients, wh)
        return sorted(map(tuple, wh.report_changes.read().collect())), wh

    at_once, wh = changes([ids[-1]])
    assert len(at_once) == len(ids) and at_once[-1][3] == wh.kept_report.row_count()
    assert changes([ids[1], ids[4], ids[4], ids[-1]], stop=ids[4])[0] == at_once
    with pytest.raises(ValueError):
        jobs.update_report(rows.withColumn("file_id", F.lit(-5).cast("long")), analyses, patients, wh)


def test_overwrite_changes_only_its_partitions(spark, table):
    keyed = lambda n, start: _rows(spark, n, start).withColumn("k", (F.col("id") % 4).cast("int"))
    table.create(_rows(spark, 0).schema)
    table.overwrite(keyed(20, 0), "k", range(4))
    untouched = {p["data"] for p in table._manifest()["parts"] if p["key"] != 2}
    r = table.overwrite(keyed(10, 100), "k", [2, 7])
    assert (r.rows_deleted, r.rows_inserted) == (5, 2)
    assert untouched < {p["data"] for p in table._manifest()["parts"]}
    assert sorted(x.id for x in table.read(keys=[2]).collect()) == [102, 106]
    assert sorted(x.id for x in table.read().collect()) == sorted([i for i in range(20) if i % 4 != 2] + [102, 106])
    broken = keyed(10, 200).withColumn("name", F.when(F.col("id") == 206, F.raise_error(F.lit("boom"))).otherwise(F.col("name")))
    with pytest.raises(Exception):
        table.overwrite(broken, "k", [2])
    assert sorted(x.id for x in table.read(keys=[2]).collect()) == [102, 106]


def test_a_marked_append_counts_once(spark, table):
    for mark, start in ((0, 0), (1, 2), (1, 2), (0, 0), (2, 4)):
        table.append(_rows(spark, 2, start), mark=mark)
    assert sorted(x.id for x in table.read().collect()) == list(range(6)) and table.mark() == 2
    table.replace(table.read())  # merges small parts
    table.append(_rows(spark, 2, 4), mark=2)
    assert table.row_count() == 6 and len(table._manifest()["parts"]) == 1


def test_concurrent_commits_of_one_version_fail(spark, table):
    table.replace(_rows(spark, 2))
    base = table._manifest()
    table._commit(base, [], table.schema())
    with pytest.raises(Exception):
        # A second writer that also started from version 0 cannot claim version 1.
        table._commit(base, [], table.schema())
    assert table._manifest()["version"] == 1
