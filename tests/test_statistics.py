"""Approximate statistics checked against exact brute-force answers."""

import math

import numpy as np

from labsieve.operators import deliveries as dv
from labsieve.operators import screening as sc
from labsieve.plans import screening as ps


def _rank_ok(sorted_vals, value, q, tol):
    n = len(sorted_vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(r - target) <= tol * n for r in ranks)


def test_co_abnormal_pairs_brute_force(spark, tiny_dir):
    ab = ps.abnormal(spark, tiny_dir)
    sets = {}
    for r in ab.select("pat_code", "an_code").collect():
        sets.setdefault(r.pat_code, set()).add(r.an_code)
    want = {}
    for codes in sets.values():
        cs = sorted(codes, key=lambda c: c.encode("utf-8"))
        for i in range(len(cs)):
            for j in range(i + 1, len(cs)):
                want[(cs[i], cs[j])] = want.get((cs[i], cs[j]), 0) + 1
    got = {(r.an_code_a, r.an_code_b): r.patients for r in sc.co_abnormal_pairs(ab).collect()}
    assert got == want


def test_late_deliveries_brute_force(spark):
    import datetime as d
    t0 = d.datetime(2026, 1, 1)
    # Made-up listing: ids rise with listing order; some arrive earlier than listed before them.
    arrivals = [0, 5, 3, 9, 9, 1, 12, 11, 2, 20, 7]
    rows = [(i + 1, f"inbox/s{i % 3}/x{i}.xlsx", t0 + d.timedelta(hours=h, microseconds=i))
            for i, h in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "file_id long, source_file string, received_at timestamp")
    got = {r.file_id: r.lateness_seconds for r in dv.late_deliveries(df).collect()}
    want = {}
    for i, (fid, _, ts) in enumerate(rows):
        before = [r[2] for r in rows[:i]]
        if before and max(before) > ts:
            want[fid] = (max(before) - ts).total_seconds()
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], [want[k] for k in want])


def test_previous_value_across_partitions_and_batches(spark):
    import random
    rng = random.Random(7)
    # Made-up series: one hot key with most rows, several small keys.
    rows = [(1, "A", i, rng.random()) for i in range(900)]
    rows += [(k, "B", i, rng.random()) for k in range(2, 12) for i in range(rng.randint(1, 15))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "p long, a string, t long, v double")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = {(r.p, r.a, r.t): r.prev for r in
               dv.previous_value(df, ["p", "a"], ["t"], "v", "prev", partitions=7).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = {}
    by_key = {}
    for p, a, t, v in sorted(rows):
        want[(p, a, t)] = by_key.get((p, a))
        by_key[(p, a)] = v
    assert got == want
