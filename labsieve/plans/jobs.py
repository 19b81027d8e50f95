"""Table-producing jobs: staging, refreshes, exports and the screening run.

Targets live below a warehouse folder.  Every refresh writes new files and
then commits them in one step (see ``sources.tables``), so a failed run
leaves every target as it was and a rerun on the same input gives the same
tables.  Row counts deleted and inserted are recorded per target.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ..operators import normalize as nz
from ..operators import screening as sc
from ..operators.deliveries import current_deliveries, distinct_sheet_rows
from ..operators.lookup import bucket_of, gathered, require_unique
from ..operators.report_updates import extend_report, record_changes
from ..session import run_dir
from ..sources import lab_tables as lt
from ..sources import sql_scripts
from ..sources.tables import Refresh, Table, refreshes_frame, replace_split
from ..sources.workbooks import decode_workbooks, read_workbook_folder, workbook_files, write_workbooks
from .cells import with_normalized
from .screening import ABNORMAL_REPORT_SQL, DECODE_RESULTS_SQL, with_decoded

_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
          "timestamp": TimestampType()}


def simple_schema(ddl: str) -> StructType:
    """A StructType from 'name type, ...' with simple types (no session needed)."""
    return StructType([StructField(n, _TYPES[t]) for n, t in (f.split() for f in ddl.split(","))])


STAGED_SCHEMA = simple_schema(
    "file_id bigint, source_row bigint, pat_code bigint, an_code string, val double, simpl string")
QUARANTINE_SCHEMA = simple_schema(
    "file_id bigint, source_file string, source_row bigint, pat_code bigint, an_code string, "
    "val double, simpl string, error string")
UNREADABLE_SCHEMA = simple_schema("file_id bigint, source_file string, problem string")
REPORT_SHEET = "report"

# A stored statement computing the abnormal report over the views
# lab_staged, analyses and patients (Spark SQL, cp1251-encoded).
STORED_REPORT_SCRIPT = resources.files(__package__) / "stored" / "abnormal_report.sql"


class StagingError(ValueError):
    """Raised when strict staging finds a cell it cannot read."""


class Warehouse:
    """The targets of a screening run, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staged = Table(spark, f"{self.root}/lab_staged", "lab_staged")
        self.quarantine = Table(spark, f"{self.root}/lab_quarantine", "lab_quarantine")
        self.decoded = Table(spark, f"{self.root}/lab_decoded", "lab_decoded")
        self.report = Table(spark, f"{self.root}/report", "report")
        self.unreadable = Table(spark, f"{self.root}/unreadable_files", "unreadable_files")
        # The report kept delivery by delivery, the results behind it, and what each delivery added.
        self.kept_report = Table(spark, f"{self.root}/kept_report", "kept_report")
        self.abnormal = Table(spark, f"{self.root}/abnormal_results", "abnormal_results")
        self.report_changes = Table(spark, f"{self.root}/report_changes", "report_changes")


def _bad_cell_message() -> F.Column:
    return F.concat(
        F.lit("unreadable cell ("), F.col("error"), F.lit(") in "), F.col("source_file"),
        F.lit(" row "), F.col("source_row").cast("string"), F.lit(": patient "),
        F.coalesce(F.col("patient_code"), F.lit("<null>")), F.lit(", value "),
        F.coalesce(F.col("result_value"), F.lit("<null>")))


def stage_results(rows: DataFrame, warehouse: Warehouse, strict: bool = False) -> list[Refresh]:
    """Normalise the 'hard' rows and replace the staged table.

    Readable rows go to ``lab_staged``; rows with an unreadable patient code
    or value go to ``lab_quarantine`` with all their normalised columns and
    the source file.  With ``strict``, one unreadable cell fails the job
    with a message naming the file, row and cell text; all cells are checked
    before anything is written.
    """
    hard = nz.sheet_rows_of(rows)
    norm = nz.normalize_cells(hard, keep=("file_id", "source_file", "source_row", "patient_code",
                                          "result_value"))
    warehouse.staged.create(STAGED_SCHEMA)
    if strict:
        bad = norm.where(F.col("error").isNotNull()).select(_bad_cell_message()).limit(1).collect()
        if bad:
            raise StagingError(bad[0][0])
        return [warehouse.staged.replace(norm.select(*STAGED_SCHEMA.names))]
    warehouse.quarantine.create(QUARANTINE_SCHEMA)
    ok = F.col("error").isNull()
    # One scan feeds both tables: rows are written once, split by kind; the
    # staged rows carry no source file (the staged table does not read it).
    split = norm.select(
        *[F.when(~ok, F.col(c)).alias(c) if c == "source_file" else F.col(c)
          for c in QUARANTINE_SCHEMA.names],
        F.when(ok, F.lit("staged")).otherwise(F.lit("quarantine")).alias("kind"))
    return replace_split(split, "kind", {"staged": warehouse.staged, "quarantine": warehouse.quarantine},
                         f"{warehouse.root}/_writes")


def refresh_decoded(warehouse: Warehouse, analyses: DataFrame) -> Refresh:
    """Replace the decoded table with every staged result, its analysis name and conclusion."""
    return warehouse.decoded.replace(sc.decode_results(warehouse.staged.read(), analyses))


def export_report(report: DataFrame, target: Table, sheet: str = REPORT_SHEET) -> Refresh:
    """Replace the report export: workbooks with a header row and no index column."""
    return target.replace(report, writer=lambda df, folder: write_workbooks(df, folder, sheet))


def read_report(target: Table, sheet: str = REPORT_SHEET) -> DataFrame:
    """All data rows of the current report export."""
    return target.read(reader=lambda folder, names: read_workbook_folder(
        target.spark, folder, sheet, names, "_file", "_row").select(*names))


def run_screening(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> list[Refresh]:
    """The whole screening run over an intake folder.

    Stage the 'hard' rows of every workbook (bad cells to quarantine),
    export the abnormal report from the staged table, refill the decoded
    table, and return the rows deleted and inserted per target.  The
    catalogue and register keys are checked to be unique first, since a
    repeated key would multiply joined rows.
    """
    return screen_rows(lt.sheet_rows(spark, data_dir), lt.analyses(spark, data_dir), lt.patients(spark, data_dir), warehouse)


def screen_rows(rows: DataFrame, analyses: DataFrame, patients: DataFrame, warehouse: Warehouse) -> list[Refresh]:
    """The steps of ``run_screening`` over given sheet rows."""
    require_unique(analyses, "an_code", "analyses")
    require_unique(patients, "pat_code", "patients")
    counts = stage_results(rows, warehouse)
    decoded = sc.decode_results(warehouse.staged.read(), analyses)
    report = sc.abnormal_report(decoded, patients, reuse_abnormal=True)
    counts.append(export_report(report, warehouse.report))
    counts.append(refresh_decoded(warehouse, analyses))
    return counts


def screen_workbooks(files: DataFrame, analyses: DataFrame, patients: DataFrame, warehouse: Warehouse) -> list[Refresh]:
    """The whole screening run from workbook files (file_id, source_file, content).

    Every file is decoded once.  Files that can't be read go to the table of
    unreadable files and the run goes on with the others.
    """
    decoded = sc.materialized(decode_workbooks(files, nz.SITE_HEADERS, nz.RESULTS_SHEET))
    warehouse.unreadable.create(UNREADABLE_SCHEMA)
    unreadable = warehouse.unreadable.replace(decoded.where("problem IS NOT NULL").select(*UNREADABLE_SCHEMA.names))
    return [unreadable, *screen_rows(decoded.where("problem IS NULL").drop("problem"), analyses, patients, warehouse)]


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The workbooks below a landing folder; a file's id is a hash of its path."""
    return workbook_files(spark, folder).select(F.xxhash64("path").alias("file_id"), F.col("path").alias("source_file"), "content")


# -- jobs over an intake folder ---------------------------------------------------
def stage_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every readable 'hard' row, quarantine the rest; the staged table read back."""
    wh = Warehouse(spark, run_dir(spark, "stage_lab_results"))
    stage_results(lt.sheet_rows(spark, data_dir), wh)
    return wh.staged.read()


def stage_lab_results_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict staging into an empty staged table: a bad cell fails the load and
    the table keeps its previous (here: no) rows.  The table read back."""
    wh = Warehouse(spark, run_dir(spark, "stage_lab_results_strict"))
    wh.staged.create(STAGED_SCHEMA)
    try:
        stage_results(lt.sheet_rows(spark, data_dir), wh, strict=True)
    except StagingError:
        pass
    return wh.staged.read()


def refresh_decoded_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, then refill the decoded table; the decoded table read back."""
    wh = Warehouse(spark, run_dir(spark, "refresh_decoded_results"))
    stage_results(lt.sheet_rows(spark, data_dir), wh)
    refresh_decoded(wh, lt.analyses(spark, data_dir))
    return wh.decoded.read()


def export_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the abnormal report to workbooks; all data rows read back from them."""
    from .screening import abnormal_report
    target = Table(spark, f"{run_dir(spark, 'export_report_workbooks')}/report", "report")
    export_report(abnormal_report(spark, data_dir), target)
    return read_report(target)


def write_decoded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded results exported per analysis code, 100,000 data rows per
    workbook; one row per workbook with its analysis code and data rows."""
    from .screening import decoded
    folder = f"{run_dir(spark, 'write_workbooks')}/decoded"
    summary = write_workbooks(decoded(spark, data_dir), folder, "hard", ["an_code"], 100_000)
    return summary.select("an_code", "data_rows")


def screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screening run repeated on the same input: every target already
    holds the earlier run's result, so each count deleted equals the count
    inserted.  Returns the second run's counts per target."""
    wh = Warehouse(spark, run_dir(spark, "screening_job"))
    run_screening(spark, data_dir, wh)
    return refreshes_frame(spark, run_screening(spark, data_dir, wh))


def screen_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abnormal report screened from undecoded workbooks (table
    ``workbook_files``), read back from the exported report."""
    wh = Warehouse(spark, run_dir(spark, "screen_workbook_files"))
    screen_workbooks(lt.read_table(spark, data_dir, "workbook_files"), lt.analyses(spark, data_dir), lt.patients(spark, data_dir), wh)
    return read_report(wh.report)


def run_stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The abnormal report from a stored, cp1251-encoded SQL statement run
    over the staged results, the catalogue and the register.  The views are
    registered in a new session, so they cannot replace the caller's views."""
    scoped = spark.newSession()
    return sql_scripts.run_stored_query(
        scoped, STORED_REPORT_SCRIPT,
        {"lab_staged": nz.staged_rows(lt.sheet_rows(scoped, data_dir)),
         "analyses": lt.analyses(scoped, data_dir), "patients": lt.patients(scoped, data_dir)},
        encoding="cp1251")


# -- merging re-sent workbooks ---------------------------------------------------------
UPSERT_SCHEMA = simple_schema(
    "source_file string, received_at timestamp, file_id bigint, source_row bigint, pat_code bigint, "
    "an_code string, val double, simpl string")


def merge_latest_deliveries(current: DataFrame, incoming: DataFrame, deliveries: DataFrame, n: int, buckets: int) -> DataFrame:
    """Merge staged rows of new deliveries into a table of current deliveries.

    ``deliveries`` are all deliveries known so far (file_id, source_file,
    received_at).  Of the rows of both sides, only those of the current
    delivery of their path survive (latest received_at, then highest
    file_id), each (file_id, source_row) once.  A delivery without a 'hard'
    sheet still supersedes the rows of earlier deliveries of its path.
    Because the rule is a maximum over the known deliveries, merging in any
    order, one delivery at a time or all at once, gives the same table, and a
    delivery listed late never replaces a newer one.

    The result is gathered by the ``bucket`` of the path, ready to be written; ``n`` is
    about the number of rows of both sides.
    """
    winners = current_deliveries(deliveries).select("file_id")
    rows = current.unionByName(incoming).join(winners, "file_id", "left_semi")
    return gathered(rows, n, buckets).dropDuplicates(["bucket", "share", "file_id", "source_row"])


def staged_with_delivery(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Staged 'hard' rows with their delivery's path and arrival time."""
    norm = nz.normalize_cells(nz.sheet_rows_of(rows), keep=("file_id", "source_row"))
    staged = norm.where(F.col("error").isNull()).drop("error")
    return staged.join(deliveries.select("file_id", "source_file", "received_at"), "file_id", "inner") \
        .select(*UPSERT_SCHEMA.names)


# Partitions of a table of current deliveries, by a hash of the workbook path.
PATH_BUCKETS = 64


def upsert_deliveries(target: Table, rows: DataFrame, deliveries: DataFrame) -> Refresh:
    """Merge the staged rows of ``rows`` into ``target`` and commit.

    Only partitions with paths that ``rows`` bring, or with rows that a delivery
    has superseded since, are read and written again.
    """
    target.create(UPSERT_SCHEMA)
    bucket = bucket_of("source_file", PATH_BUCKETS)
    brought = deliveries.join(rows.select("file_id").distinct(), "file_id", "left_semi").select("source_file")
    superseded = target.read().join(current_deliveries(deliveries), "file_id", "left_anti").select("source_file")
    # At most ``PATH_BUCKETS`` values.
    touched = [r[0] for r in brought.unionAll(superseded).select(bucket).distinct().collect()]
    merged = merge_latest_deliveries(target.read(keys=touched), staged_with_delivery(rows, deliveries), deliveries,
                                     target.row_count() + rows.count(), PATH_BUCKETS)
    return target.overwrite(merged, "bucket", touched, gathered=True)


def upsert_resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of the latest delivery of each workbook path."""
    target = Table(spark, f"{run_dir(spark, 'upsert_resent_workbooks')}/lab_staged_latest")
    upsert_deliveries(target, lt.sheet_rows(spark, data_dir), lt.intake_files(spark, data_dir))
    return target.read().select("source_file", "file_id", "source_row", "pat_code", "an_code", "val", "simpl")


# -- the report kept delivery by delivery ------------------------------------------------
def update_report(rows: DataFrame, analyses: DataFrame, patients: DataFrame, warehouse: Warehouse) -> None:
    """Bring the kept report up to date with all deliveries in ``rows``.

    Deliveries count in ascending order of ``file_id``.  Those of earlier runs are not
    read again; a new one that is numbered below them is an error, as it would change what they brought in.
    """
    taken = warehouse.report_changes.mark()
    deliveries = rows.select("file_id").distinct()
    if taken is not None:
        missed = deliveries.where(F.col("file_id") <= taken).join(warehouse.report_changes.read(), "file_id", "left_anti").first()
        if missed:
            raise ValueError(f"delivery {missed[0]} comes after delivery {taken}, which the report holds already")
        rows, deliveries = (df.where(F.col("file_id") > taken) for df in (rows, deliveries))
    last = deliveries.agg(F.max("file_id")).first()[0]
    if last is None:
        return
    abnormal = sc.filter_abnormal(sc.decode_results(nz.staged_rows(rows), analyses)).withColumnRenamed("file_id", "delivery")
    extend_report(abnormal, patients, warehouse.abnormal, warehouse.kept_report, last)
    record_changes(deliveries, warehouse.kept_report, warehouse.report_changes, last)


def abnormal_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each delivery added to the abnormal report.  The first half of the
    deliveries is taken in one run, the rest in a later one that goes on from the kept report."""
    wh = Warehouse(spark, run_dir(spark, "abnormal_report_incremental"))
    rows = lt.sheet_rows(spark, data_dir)
    middle = rows.agg(((F.min("file_id") + F.max("file_id")) / 2).cast("long")).first()[0]
    for arrived in (rows.where(F.col("file_id") <= middle), rows):
        update_report(arrived, lt.analyses(spark, data_dir), lt.patients(spark, data_dir), wh)
    return wh.report_changes.read()


# -- incremental staging ----------------------------------------------------------------
class StopRequested(RuntimeError):
    """Raised to stop an incremental run before it commits."""


def stage_new_deliveries(rows: DataFrame, intake_files: DataFrame, staged: Table, quarantine: Table,
                         available: F.Column | None = None, stop_before_commit: bool = False) -> Refresh:
    """Stage the rows of deliveries that no earlier run committed, and append them.

    Which deliveries are staged is recorded in a ledger committed together
    with the appended rows, so a run stopped at any point leaves either all
    of its deliveries staged or none, and the next run picks up exactly the
    remainder.  Copies of a decoded row (same file_id, sheet and source_row)
    are staged once.  ``available`` restricts which intake rows this run may
    see, for runs that happen while deliveries are still arriving.
    """
    staged.create(STAGED_SCHEMA)
    quarantine.create(QUARANTINE_SCHEMA)
    files = intake_files if available is None else intake_files.where(available)

    def pending(target: Table) -> DataFrame:
        # Deliveries this target has not committed yet, fixed for this run.
        done = target.ledger()
        ids = files.select("file_id")
        return (ids if done is None else ids.join(done, "file_id", "left_anti")).checkpoint(eager=True)

    def normalized(new_files: DataFrame) -> DataFrame:
        new_rows = distinct_sheet_rows(nz.sheet_rows_of(rows).join(new_files, "file_id", "left_semi"))
        return nz.normalize_cells(new_rows, keep=("file_id", "source_file", "source_row"))

    for_quarantine, for_staged = pending(quarantine), pending(staged)
    # Each target records its own ledger, so a stop between the two commits
    # is repaired by the next run without doubling either table.
    quarantine.append(normalized(for_quarantine).where(F.col("error").isNotNull())
                      .select(*QUARANTINE_SCHEMA.names), ledger=for_quarantine)
    if stop_before_commit:
        raise StopRequested("stopped before the staged rows were committed")
    return staged.append(normalized(for_staged).where(F.col("error").isNull())
                         .select(*nz.STAGED_COLUMNS), ledger=for_staged)



# -- reference SQL of the jobs' results ---------------------------------------------
STAGE_LAB_RESULTS_SQL = with_normalized("SELECT * FROM staged")
STAGE_LAB_RESULTS_STRICT_SQL = with_normalized("SELECT * FROM staged WHERE false")
REFRESH_DECODED_RESULTS_SQL = DECODE_RESULTS_SQL
EXPORT_REPORT_WORKBOOKS_SQL = ABNORMAL_REPORT_SQL
RUN_STORED_REPORT_SQL = ABNORMAL_REPORT_SQL

WRITE_WORKBOOKS_SQL = with_decoded("""
, c AS (SELECT an_code, count(*) AS n FROM decoded GROUP BY an_code),
s AS (SELECT an_code, n, unnest(range(0, CAST(ceil(n / 100000.0) AS BIGINT))) AS i FROM c)
SELECT an_code, CASE WHEN i < n // 100000 THEN 100000 ELSE n % 100000 END AS data_rows FROM s""")

SCREENING_JOB_SQL = with_decoded("""
, flagged AS (SELECT pat_code FROM abnormal GROUP BY pat_code HAVING count(DISTINCT an_code) >= 2),
counts AS (
  SELECT 'lab_staged' AS target, (SELECT count(*) FROM staged) AS n
  UNION ALL SELECT 'lab_quarantine', (SELECT count(*) FROM normalized WHERE error IS NOT NULL)
  UNION ALL SELECT 'report', (SELECT count(*) FROM abnormal a JOIN patients p ON a.pat_code = p.pat_code
                              WHERE a.pat_code IN (SELECT pat_code FROM flagged))
  UNION ALL SELECT 'lab_decoded', (SELECT count(*) FROM decoded))
SELECT target, n AS rows_deleted, n AS rows_inserted FROM counts""")

UPSERT_RESENT_WORKBOOKS_SQL = with_normalized("""
, cur AS (SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, file_id DESC) AS rn
    FROM intake_files) WHERE rn = 1)
SELECT DISTINCT source_file, file_id, source_row, pat_code, an_code, val, simpl
FROM normalized WHERE error IS NULL AND file_id IN (SELECT file_id FROM cur)""")

ABNORMAL_REPORT_INCREMENTAL_SQL = with_decoded("""
, known AS (SELECT a.* FROM abnormal a JOIN patients p ON a.pat_code = p.pat_code),
firsts AS (SELECT pat_code, an_code, min(file_id) AS f FROM known GROUP BY ALL),
flagged AS (SELECT pat_code, list_sort(list(f))[2] AS flagged_by FROM firsts GROUP BY pat_code HAVING count(*) >= 2),
entries AS (SELECT greatest(k.file_id, g.flagged_by) AS file_id, count(*) AS n FROM known k JOIN flagged g ON k.pat_code = g.pat_code GROUP BY 1),
added AS (
  SELECT d.file_id, coalesce(e.n, 0) AS rows_added, coalesce(g.n, 0) AS patients_added
  FROM (SELECT DISTINCT file_id FROM sheet_rows) d LEFT JOIN entries e ON d.file_id = e.file_id
  LEFT JOIN (SELECT flagged_by, count(*) AS n FROM flagged GROUP BY flagged_by) g ON d.file_id = g.flagged_by)
SELECT file_id, rows_added, patients_added, CAST(sum(rows_added) OVER (ORDER BY file_id) AS BIGINT) AS report_rows,
  CAST(sum(patients_added) OVER (ORDER BY file_id) AS BIGINT) AS report_patients FROM added""")
