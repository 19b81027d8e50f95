"""Command-line entry: ``python -m labsieve <command> ...``, or
``spark-submit --py-files labsieve.zip labsieve/__main__.py <command> ...``.

Commands:
  screen   --intake DIR --warehouse DIR   the whole screening run; prints row counts per target
  screen   ... --landing DIR              the same from the .xlsx files below a landing folder
  report   --intake DIR --out DIR [--workbooks]  the abnormal report as Parquet or workbooks
  stage    --intake DIR --warehouse DIR [--strict]  staging only
  query    --intake DIR --name NAME --out DIR  any job of labsieve.plans by name, written as Parquet
"""

from __future__ import annotations

import argparse
import sys

from labsieve.plans import cells, jobs, releases, reports, reviews, screening, streams
from labsieve.session import build_session
from labsieve.sources import lab_tables as lt
from labsieve.sources.workbooks import write_workbooks

JOB_MODULES = (cells, screening, reports, reviews, releases, jobs, streams)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="labsieve", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command", choices=["screen", "report", "stage", "query"])
    p.add_argument("--intake", required=True, help="folder holding the intake tables")
    p.add_argument("--warehouse", help="folder of the staged, quarantine, decoded and report targets")
    p.add_argument("--landing", help="folder of undecoded .xlsx workbooks to screen instead of the intake's sheet rows")
    p.add_argument("--out", help="output folder")
    p.add_argument("--name", help="job name for the query command")
    p.add_argument("--strict", action="store_true", help="fail on the first unreadable cell")
    p.add_argument("--workbooks", action="store_true", help="write the report as workbooks")
    p.add_argument("--master", help="Spark master; normally given by spark-submit")
    a = p.parse_args(argv)
    spark = build_session(a.master)
    if a.command == "screen":
        warehouse = jobs.Warehouse(spark, a.warehouse)
        if a.landing:
            counts = jobs.screen_workbooks(jobs.landing_files(spark, a.landing), lt.analyses(spark, a.intake), lt.patients(spark, a.intake), warehouse)
        else:
            counts = jobs.run_screening(spark, a.intake, warehouse)
        for r in counts:
            print(f"{r.target}\tdeleted={r.rows_deleted}\tinserted={r.rows_inserted}")
    elif a.command == "stage":
        for r in jobs.stage_results(lt.sheet_rows(spark, a.intake), jobs.Warehouse(spark, a.warehouse),
                                    strict=a.strict):
            print(f"{r.target}\tdeleted={r.rows_deleted}\tinserted={r.rows_inserted}")
    elif a.command == "report":
        report = screening.abnormal_report(spark, a.intake)
        if a.workbooks:
            write_workbooks(report, a.out, jobs.REPORT_SHEET).count()
        else:
            report.write.mode("errorifexists").parquet(a.out)
    else:
        _job(a.name)(spark, a.intake).write.mode("errorifexists").parquet(a.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
