"""The command-line entry runs jobs by name and the whole screening run."""

from collections import Counter

from labsieve.__main__ import main
from labsieve.plans import screening
from labsieve.session import run_dir


def test_query_by_name_writes_the_job_result(spark, tiny_dir):
    out = f"{run_dir(spark, 'test_cli')}/flags"
    assert main(["query", "--intake", tiny_dir, "--name", "flag_patients", "--out", out]) == 0
    got = Counter(map(tuple, spark.read.parquet(out).collect()))
    assert got == Counter(map(tuple, screening.flag_patients(spark, tiny_dir).collect()))


def test_screen_prints_counts_per_target(spark, tiny_dir, capsys):
    wh = f"{run_dir(spark, 'test_cli')}/wh"
    assert main(["screen", "--intake", tiny_dir, "--warehouse", wh]) == 0
    targets = [line.split("\t")[0] for line in capsys.readouterr().out.strip().splitlines()]
    assert targets == ["lab_staged", "lab_quarantine", "report", "lab_decoded"]
