"""Streams resume from their checkpoint without losing or doubling rows."""

import os
from collections import Counter

from conftest import duck_over
from labsieve.operators import normalize as nz
from labsieve.plans.cells import with_normalized
from labsieve.plans.streams import STAGED_SCHEMA, run_until_consumed
from labsieve.session import run_dir
from labsieve.sources import lab_tables as lt
from labsieve.sources.tables import Table
from labsieve.streaming import intake
from rowcompare import as_multiset


def _split_table(spark, tiny_dir, parts=4):
    """The sheet rows written as several files, so a stream sees several batches."""
    folder = f"{run_dir(spark, 'test_streams')}/sheet_rows"
    lt.sheet_rows(spark, tiny_dir).repartition(parts).write.parquet(folder)
    return folder


def test_stage_stream_restarts_without_loss_or_doubles(spark, tiny_dir):
    src = _split_table(spark, tiny_dir)
    root = run_dir(spark, "test_stage_stream")
    ckpt = f"{root}/ckpt"
    staged, quarantine = Table(spark, f"{root}/staged"), Table(spark, f"{root}/quarantine")
    first = intake.stage_stream(intake.table_stream(spark, src, 1), staged, quarantine, ckpt)
    q = first.trigger(once=True).start()
    q.awaitTermination()
    assert 0 < staged.read().count() < lt.sheet_rows(spark, tiny_dir).count()
    # Lose the last commit, as if the query stopped after writing but before
    # committing: the batch is replayed and overwrites its own output.
    commits = f"{ckpt}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_until_consumed(intake.stage_stream(intake.table_stream(spark, src, 1), staged, quarantine, ckpt))
    got = as_multiset(intake.read_batches(staged, STAGED_SCHEMA).collect())
    want = as_multiset(duck_over(tiny_dir).execute(with_normalized("SELECT * FROM staged")).fetchall())
    assert got == want


def test_report_stream_matches_batch_report_after_each_batch(spark, tiny_dir):
    from labsieve.operators import screening as sc
    src = _split_table(spark, tiny_dir, 3)
    root = run_dir(spark, "test_report_stream")
    report = Table(spark, f"{root}/report")
    analyses, patients = lt.analyses(spark, tiny_dir), lt.patients(spark, tiny_dir)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    for _ in files:
        q = intake.report_stream(intake.table_stream(spark, src, 1), analyses, patients,
                                 Table(spark, f"{root}/ab"), report, f"{root}/ckpt").trigger(once=True).start()
        q.awaitTermination()
        consumed = spark.read.parquet(*[f"{src}/{f}" for f in _consumed(spark, f"{root}/ckpt")])
        want = sc.abnormal_report(sc.decode_results(nz.staged_rows(consumed), analyses), patients)
        assert Counter(map(tuple, report.read().select(*sc.REPORT_COLUMNS).collect())) == Counter(map(tuple, want.collect()))


def _consumed(spark, ckpt):
    """File names the stream's checkpoint lists as consumed."""
    names = []
    folder = f"{ckpt}/sources/0"
    for n in sorted(os.listdir(folder)):
        if n.isdigit():
            for line in open(os.path.join(folder, n)).read().splitlines()[1:]:
                names.append(line.split('"path":"')[1].split('"')[0].rsplit("/", 1)[-1])
    return names


def test_hourly_counts_count_late_listings(spark, tiny_dir):
    files = lt.intake_files(spark, tiny_dir)
    folder = f"{run_dir(spark, 'test_hourly')}/intake"
    files.repartition(3).write.parquet(folder)
    root = run_dir(spark, "test_hourly_sink")
    sink = Table(spark, f"{root}/sink")
    run_until_consumed(intake.hourly_counts_stream(intake.table_stream(spark, folder, 1), sink, f"{root}/ckpt"))
    got = {(r.hour_start, r.site): (r.deliveries, r.bytes) for r in intake.read_hourly_counts(sink).collect()}
    assert sum(v[0] for v in got.values()) == files.count()
    assert sum(v[1] for v in got.values()) == files.agg({"size_bytes": "sum"}).first()[0]


def test_upsert_stream_handles_late_listings_and_pending_rows(spark):
    import datetime as dt
    import time

    from labsieve.plans import jobs
    from labsieve.sources.tables import Table
    from labsieve.streaming import upsert

    root = run_dir(spark, "test_upsert_stream")
    t = dt.datetime(2026, 3, 1)
    # Made-up deliveries: path P sent as 1 (day 1), 2 (day 2) and 4 (day 0, listed last);
    # path Q sent once (3); path R sent as 5 (with rows) and 6 (newer, no results sheet).
    listing = [[(2, "inbox/a/P.xlsx", t + dt.timedelta(days=2)), (3, "inbox/a/Q.xlsx", t),
                (5, "inbox/b/R.xlsx", t)],
               [(1, "inbox/a/P.xlsx", t + dt.timedelta(days=1)), (4, "inbox/a/P.xlsx", t),
                (6, "inbox/b/R.xlsx", t + dt.timedelta(days=3))]]
    cells = {1: [("10", "GLU", "5")], 2: [("10", "GLU", "6"), ("11", "HGB", "+")],
             3: [("12", "GLU", "7")], 4: [("13", "GLU", "8")], 5: [("14", "GLU", "9")]}
    paths = {1: "P", 2: "P", 3: "Q", 4: "P", 5: "R"}
    rows_files = [[1, 4, 5], [2, 3]]
    intake_dir, rows_dir = f"{root}/intake", f"{root}/rows"
    for i, (lst, fids) in enumerate(zip(listing, rows_files)):
        spark.createDataFrame(lst, "file_id long, source_file string, received_at timestamp") \
            .coalesce(1).write.parquet(f"{intake_dir}/{i}")
        data = [(f, f"inbox/{'a' if paths[f] != 'R' else 'b'}/{paths[f]}.xlsx", "hard", j + 1, p, a, v, None)
                for f in fids for j, (p, a, v) in enumerate(cells[f])]
        spark.createDataFrame(data, "file_id long, source_file string, sheet string, source_row long, "
                                    "patient_code string, analysis string, result_value string, remark string") \
            .coalesce(1).write.parquet(f"{rows_dir}/{i}")
        time.sleep(1.1)
    target, pending = Table(spark, f"{root}/target"), Table(spark, f"{root}/pending")
    events = upsert.tagged_union(
        intake.table_stream(spark, f"{intake_dir}/*", 1), intake.table_stream(spark, f"{rows_dir}/*", 1))
    run_until_consumed(upsert.upsert_stream(events, target, pending, Table(spark, f"{root}/deliveries"),
                                            f"{root}/ckpt", 4))
    got = sorted((r.source_file, r.file_id, r.source_row, r.pat_code, r.val, r.simpl)
                 for r in target.read().collect())
    assert got == [("inbox/a/P.xlsx", 2, 1, 10, 6.0, None), ("inbox/a/P.xlsx", 2, 2, 11, None, "Y"),
                   ("inbox/a/Q.xlsx", 3, 1, 12, 7.0, None)]
    assert pending.read().count() == 0
    assert jobs.UPSERT_SCHEMA.names[0] == "source_file"


def test_quarantine_stream_restarts_without_loss_or_doubles(spark, tiny_dir):
    src = _split_table(spark, tiny_dir, 3)
    root = run_dir(spark, "test_quarantine_stream")
    sink, ckpt = f"{root}/sink", f"{root}/ckpt"
    q = intake.quarantine_stream(intake.table_stream(spark, src, 1), sink, ckpt).trigger(once=True).start()
    q.awaitTermination()
    run_until_consumed(intake.quarantine_stream(intake.table_stream(spark, src, 1), sink, ckpt))
    got = as_multiset(spark.read.parquet(sink).collect())
    want = as_multiset(duck_over(tiny_dir).execute(with_normalized(
        "SELECT file_id, source_file, source_row, patient_code, analysis, result_value, error "
        "FROM normalized WHERE error IS NOT NULL")).fetchall())
    assert got == want


def test_stream_starts_on_an_empty_folder(spark, tiny_dir):
    root = run_dir(spark, "test_empty_stream")
    os.makedirs(f"{root}/rows")
    schema = lt.sheet_rows(spark, tiny_dir).schema
    staged, quarantine = Table(spark, f"{root}/s"), Table(spark, f"{root}/q")

    def run():
        rows = intake.table_stream(spark, f"{root}/rows", 1, schema=schema)
        run_until_consumed(intake.stage_stream(rows, staged, quarantine, f"{root}/ckpt"))

    run()
    assert not staged.exists()
    lt.sheet_rows(spark, tiny_dir).write.mode("append").parquet(f"{root}/rows")
    run()
    hard = lt.sheet_rows(spark, tiny_dir).where("sheet = 'hard'").count()
    assert staged.read().count() + quarantine.read().count() == hard
