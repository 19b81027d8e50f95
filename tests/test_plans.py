"""Physical plans: filters and columns reach the scan, no Python in the hot path."""

from labsieve.functions.cells import NUMBER_PATTERN
from labsieve.operators import history, lookup
from labsieve.operators import normalize as nz
from labsieve.operators import screening as sc
from labsieve.operators.deliveries import quality_counts_per_file, quarantine_followup
from labsieve.plans import cells, reports, screening
from labsieve.plans.jobs import UPSERT_SCHEMA, merge_latest_deliveries
from labsieve.sources import lab_tables as lt


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sheet_filter_and_columns_reach_the_scan(spark, tiny_dir):
    plan = _plan(cells.normalize_results(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(sheet), EqualTo(sheet,hard)]" in plan
    assert "remark" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_typing_and_decoding_stay_on_the_jvm(spark, tiny_dir):
    for df in (cells.normalize_results(spark, tiny_dir), screening.decode_results(spark, tiny_dir),
               screening.abnormal_report(spark, tiny_dir), screening.flag_patients(spark, tiny_dir)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_patient_flags_aggregate_before_the_shuffle(spark, tiny_dir):
    plan = _plan(screening.flag_patients(spark, tiny_dir))
    # A partial aggregate runs before the exchange on the patient code.
    assert plan.count("ObjectHashAggregate") + plan.count("HashAggregate") >= 2


def _below_the_register_join(df) -> str:
    lines = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    return next(below for line, below in zip(lines, lines[1:]) if "Join" in line and "(pat_code" in line)


def test_quality_counts_are_grouped_before_the_register_join(spark, tiny_dir):
    assert "Aggregate [file_id" in _below_the_register_join(reports.file_quality_report(spark, tiny_dir))


def test_unknown_codes_are_grouped_before_the_register_join(spark, tiny_dir):
    assert "Aggregate [file_id" in _below_the_register_join(reports.unknown_codes_report(spark, tiny_dir))


def test_quality_counts_of_a_micro_batch_are_grouped_before_the_register_join(spark, tiny_dir):
    counts = quality_counts_per_file(*[read(spark, tiny_dir) for read in (lt.sheet_rows, lt.analyses, lt.patients)])
    assert "Aggregate [file_id" in _below_the_register_join(counts)


def _few_rows(spark):
    return spark.createDataFrame(
        [(1, "a/s/x.xlsx", "hard", 1, "7", "GLU", "9.5"), (1, "a/s/x.xlsx", "hard", 2, "7", "HGB", "5 units"), (1, "a/s/x.xlsx", "hard", 3, "7", "WBC", "9")],
        "file_id long, source_file string, sheet string, source_row long, patient_code string, analysis string, result_value string")


def test_each_cell_is_matched_once(spark):
    plan = nz.normalize_results(_few_rows(spark).repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(NUMBER_PATTERN) == 2  # patient code and value


def test_unreadable_rows_are_looked_up_without_sorting_all_rows(spark):
    files = spark.sql("SELECT 1L AS file_id, 'a/s/x.xlsx' AS source_file, timestamp'2026-01-01' AS received_at")
    plan = _plan(quarantine_followup(_few_rows(spark), files))
    assert any("ShuffledHashJoin" in line and "LeftSemi" in line for line in plan.split("\n"))


def test_the_report_reads_its_input_once(spark, tmp_path):
    _few_rows(spark).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    analyses = spark.createDataFrame([("GLU", "Glucose", 3.9, 6.1), ("WBC", "Leukocytes", 4.0, 8.0)], "an_code string, an_name string, min_value double, max_value double")
    patients = spark.createDataFrame([(7, "made up for the test", None)], "pat_code long, patient_name string, phone string")
    report = sc.abnormal_report(sc.decode_results(nz.staged_rows(lt.sheet_rows(spark, str(tmp_path))), analyses), patients)
    assert report.count() == 2
    assert not [f for f in report.inputFiles() if "sheet_rows" in f]


def test_current_rows_are_merged_in_one_shuffle(spark):
    rows = spark.createDataFrame([("a/s/x.xlsx", None, 1, 1, 7, "GLU", 9.5, None)], UPSERT_SCHEMA)
    plan = _plan(merge_latest_deliveries(rows, rows, rows.select("file_id", "source_file", "received_at"), 2, 64))
    assert plan.count("hashpartitioning(bucket") == 1
    assert not [line for line in plan.split("\n") if "hashpartitioning(" in line and "source_row" in line]


def test_versions_need_one_shuffle_of_the_rows(spark):
    rows = spark.createDataFrame([("a/s/x.xlsx", None, 1, 1, 7, "GLU", 9.5, None)], UPSERT_SCHEMA)
    plan = _plan(history.result_versions(rows.drop("source_file", "received_at"), rows.select("file_id", "source_file", "received_at")))
    assert plan.count("hashpartitioning(bucket") == 1
    assert not [line for line in plan.split("\n") if "hashpartitioning(" in line and "source_row" in line]


def test_quality_counts_of_many_rows_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_A_TASK", 1)
    rows = _few_rows(spark).crossJoin(spark.range(4)).drop("id")  # 12 rows, and 8 shuffle partitions in the session
    analyses, patients = spark.createDataFrame([("GLU",)], "an_code string"), spark.createDataFrame([(7,)], "pat_code long")
    counts = quality_counts_per_file(rows, analyses, patients)
    assert _plan(counts).count(", 12), REPARTITION_BY_NUM") == 2
    assert counts.first().hard_rows == 12
