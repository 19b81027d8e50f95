"""Operators over workbook deliveries: lateness, re-sends and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.window import Window

from ..functions import cells
from . import normalize as nz
from .lookup import bounded_broadcast, dealt_out, many

RESULTS_SHEET = nz.RESULTS_SHEET


def site_of(source_file) -> F.Column:
    """The text between the first and second '/' of a delivery path, as written."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.when(c.rlike("^[^/]*/[^/]*/"), F.regexp_extract(c, "^[^/]*/([^/]*)/", 1))


def current_deliveries(intake_files: DataFrame) -> DataFrame:
    """The current delivery of each path: latest received_at, then highest file_id."""
    latest = F.max(F.struct("received_at", "file_id"))
    return (intake_files.groupBy("source_file").agg(latest.alias("m"))
            .select("source_file", F.col("m.file_id").alias("file_id"),
                    F.col("m.received_at").alias("received_at")))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` over rows with a smaller ``order_col``.

    A distributed prefix scan: rows are range-partitioned on the order column
    and checkpointed (so the partition a row lands in is fixed); each partition
    computes its own running maximum with a window local to it, and the
    maximum of all earlier partitions comes from a summary holding one row per
    partition.  No task ever holds more than one range of rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    within = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value_col).over(within))
    summary = ranged.groupBy("_part").agg(F.max(value_col).alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # The summary has one row per partition, so ordering it in one task is cheap.
    carried = summary.select("_part", F.max("_part_max").over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carried), "_part", "left")
    return joined.withColumn(out_col, F.greatest("_local", "_carry")).drop("_part", "_local", "_carry")


def late_deliveries(intake_files: DataFrame) -> DataFrame:
    """Deliveries listed after a file that arrived later, with the lateness in seconds."""
    cols = intake_files.select("file_id", "source_file", "received_at")
    scanned = prefix_max_before(cols, "file_id", "received_at", "latest_before")
    lateness = (F.unix_micros("latest_before") - F.unix_micros("received_at")) / F.lit(1_000_000.0)
    return (scanned.select("file_id", "source_file", "received_at", lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > 0))


def deliveries_without_results_sheet(intake_files: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """Deliveries whose sheet list has no sheet named exactly ``sheet``."""
    return intake_files.where(~F.coalesce(F.array_contains("sheets", sheet), F.lit(False))).select(
        "file_id", "source_file", "received_at", "sheets")


def repeated_sheet_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows decoded more than once, with the number of copies."""
    return (rows.groupBy("file_id", "sheet", "source_row").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def distinct_sheet_rows(rows: DataFrame) -> DataFrame:
    """One copy of each (file_id, source_row); copies of a row are identical."""
    return rows.dropDuplicates(["file_id", "source_row"])


def latest_result_per_patient_analysis(staged: DataFrame, intake_files: DataFrame) -> DataFrame:
    """Per (patient, analysis) the result whose workbook arrived last.

    A max over a struct ordered (received_at, file_id, source_row) picks the
    row, with partial aggregation before the shuffle, so a patient with many
    results adds no skew.
    """
    rows = (staged.where(F.col("an_code").isNotNull())
            .join(intake_files.select("file_id", "received_at"), "file_id", "inner"))
    best = F.max(F.struct("received_at", "file_id", "source_row", "val", "simpl")).alias("b")
    return rows.groupBy("pat_code", "an_code").agg(best).select(
        "pat_code", "an_code", "b.val", "b.simpl", "b.file_id", "b.source_row", "b.received_at")


def repeated_analyses_per_patient(staged: DataFrame) -> DataFrame:
    """Same patient and analysis more than once in one delivery, with the value spread.

    Copies of one sheet row count once: they share (file_id, source_row).
    """
    rows = staged.where(F.col("an_code").isNotNull())
    return (rows.groupBy("file_id", "pat_code", "an_code")
            .agg(F.count_distinct("source_row").alias("n_rows"),
                 F.min("val").alias("min_val"), F.max("val").alias("max_val"))
            .where(F.col("n_rows") >= 2))


def resent_workbook_changes(rows: DataFrame, intake_files: DataFrame,
                            sheet: str = RESULTS_SHEET) -> DataFrame:
    """Result rows that changed, appeared or vanished between consecutive
    deliveries of the same path.

    Deliveries of a path are ordered by (received_at, file_id); a window per
    path pairs each with the next one (a path has a handful of deliveries).
    Only rows of re-sent deliveries are read further; a full outer join
    compares their raw value cells.  A row that only one delivery has counts as
    changed even if its value cell is null.
    """
    order = Window.partitionBy("source_file").orderBy("received_at", "file_id")
    pairs = (intake_files.select("source_file", "file_id", "received_at")
             .withColumn("new_file_id", F.lead("file_id").over(order))
             .where(F.col("new_file_id").isNotNull())
             .select("source_file", F.col("file_id").alias("old_file_id"), "new_file_id"))
    resent = pairs.select(F.explode(F.array("old_file_id", "new_file_id")).alias("file_id"))
    cells_ = distinct_sheet_rows(nz.sheet_rows_of(rows, sheet).select("file_id", "source_row", "result_value")
                                 .join(resent.distinct(), "file_id", "left_semi"))
    old = cells_.join(pairs, cells_.file_id == pairs.old_file_id, "inner").select(
        "source_file", "old_file_id", "new_file_id", "source_row", F.col("result_value").alias("old_value"), F.lit(True).alias("in_old"))
    new = cells_.join(pairs, cells_.file_id == pairs.new_file_id, "inner").select(
        "source_file", "old_file_id", "new_file_id", "source_row", F.col("result_value").alias("new_value"), F.lit(True).alias("in_new"))
    both = old.join(new, ["source_file", "old_file_id", "new_file_id", "source_row"], "full_outer")
    changed = F.col("in_old").isNull() | F.col("in_new").isNull() | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return both.where(changed).select(
        "source_file", "source_row", "old_file_id", "new_file_id", "old_value", "new_value")


def quarantine_followup(rows: DataFrame, intake_files: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """Every unreadable result row, with the first later delivery of the same
    path in which that row can be read (``fixed_by``), or null while it is open.

    Only sheet rows that were unreadable in some delivery of their path are
    compared; each has at most one row per delivery of the path.
    """
    files = intake_files.select("file_id", "source_file", "received_at")
    norm = nz.normalize_cells(nz.sheet_rows_of(rows, sheet)).select("file_id", "source_row", "error")
    listed = norm.join(files, "file_id")
    broken = listed.where(F.col("error").isNotNull()).select("source_file", "source_row").distinct()
    # The few broken ones are hashed, so that no task sorts its share of all rows in memory.
    states = distinct_sheet_rows(listed.join(broken.hint("shuffle_hash"), ["source_file", "source_row"], "left_semi"))
    # From the last delivery backwards, the readable one seen last is the next one in time.
    later = (Window.partitionBy("source_file", "source_row").orderBy(F.desc("received_at"), F.desc("file_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    readable = F.when(F.col("error").isNull(), F.col("file_id"))
    return (states.withColumn("fixed_by", F.last(readable, ignorenulls=True).over(later))
            .where(F.col("error").isNotNull()).select("file_id", "source_row", "source_file", "error", "fixed_by"))


QUALITY_COUNTS = ("hard_rows", "bad_patient_code", "bad_value", "missing_value", "unknown_analysis",
                  "unknown_patient")


def per_delivery_and_patient(rows: DataFrame, n: int) -> GroupedData:
    """``rows``, at most ``n``, grouped by delivery and patient, before a join to the patient register.

    The control sample holds a large share of all rows, which such a join would
    gather in one task; grouped, it has one row for each delivery.  Rows are dealt out
    first, so that no task keeps the groups of its whole input in memory.
    """
    keys = ["file_id", "pat_code"]
    return dealt_out(rows, n, *keys).groupBy(*keys)


def with_register(counted: DataFrame, known: DataFrame, n: int) -> DataFrame:
    """Groups of at most ``n`` rows joined to the patient register, in as many tasks as they need."""
    return (dealt_out(counted, n, "pat_code") if many(counted, n) else counted).join(known, "pat_code", "left")


def quality_counts_per_file(rows: DataFrame, analyses: DataFrame, patients: DataFrame,
                            sheet: str = RESULTS_SHEET) -> DataFrame:
    """Per file_id with rows on the results sheet: the counts of the quality report.

    Counts are sums, so counts of separate slices of the rows (for example
    micro-batches) add up to the counts of all rows.
    """
    norm, total = nz.normalize_cells(nz.sheet_rows_of(rows, sheet)), rows.count()
    known_an = bounded_broadcast(analyses.select("an_code", F.lit(True).alias("_known_an")))
    known_pat = patients.select("pat_code", F.lit(True).alias("_known_pat"))
    ok = F.col("error").isNull()

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    counted = per_delivery_and_patient(norm.join(known_an, "an_code", "left"), total).agg(
        F.count(F.lit(1)).alias("hard_rows"),
        n(F.col("error") == cells.BAD_PATIENT_CODE).alias("bad_patient_code"),
        n(F.col("error") == cells.BAD_VALUE).alias("bad_value"),
        n(ok & F.col("val").isNull() & F.col("simpl").isNull()).alias("missing_value"),
        n(ok & F.col("_known_an").isNull()).alias("unknown_analysis"),
        n(ok).alias("_readable"),
    )
    unknown = F.when(F.col("_known_pat").isNull(), F.col("_readable")).otherwise(0)
    return with_register(counted, known_pat, total).withColumn("unknown_patient", unknown).groupBy("file_id").agg(
        *[F.sum(c).alias(c) for c in QUALITY_COUNTS])


def quality_report_from_counts(per_file: DataFrame, intake_files: DataFrame,
                               sheet: str = RESULTS_SHEET) -> DataFrame:
    """One row per delivery with its counts (zero where it has no rows)."""
    return intake_files.select(
        "file_id", "source_file",
        F.coalesce(F.array_contains("sheets", sheet), F.lit(False)).alias("has_results_sheet"),
    ).join(per_file, "file_id", "left").select(
        "file_id", "source_file", "has_results_sheet",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in QUALITY_COUNTS])


def file_quality_report(rows: DataFrame, intake_files: DataFrame, analyses: DataFrame,
                        patients: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """Per delivery: result rows, unreadable cells, missing values, unknown codes.

    Every delivery gets a row, zeros where nothing applies.  The counts come
    from one pass over the normalised rows: they are counted for each patient of
    a delivery, then joined to the patient register and added up.
    """
    return quality_report_from_counts(quality_counts_per_file(rows, analyses, patients, sheet),
                                      intake_files, sheet)


def unparsed_value_frequencies(rows: DataFrame, sheet: str = RESULTS_SHEET) -> DataFrame:
    """Every value text that is neither a number nor a token, with its row and
    delivery counts (rows with an unreadable patient code are left out)."""
    norm = nz.normalize_cells(nz.sheet_rows_of(rows, sheet), keep=("file_id", "result_value"))
    bad = norm.where(F.col("error") == cells.BAD_VALUE)
    return bad.groupBy(F.col("result_value").alias("value_cell")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("deliveries"))


def unknown_codes_report(staged: DataFrame, analyses: DataFrame, patients: DataFrame, n: int = 0) -> DataFrame:
    """Analysis and patient codes of staged results, at most ``n`` if that is known, missing from the reference tables."""
    codes = bounded_broadcast(analyses.select("an_code"))
    an = (staged.where(F.col("an_code").isNotNull()).join(codes, "an_code", "left_anti")
          .groupBy(F.lit("analysis").alias("kind"), F.col("an_code").alias("code"))
          .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("deliveries")))
    known = patients.select("pat_code", F.lit(True).alias("_known"))
    # Not an anti-join, which Spark would move below the grouping.
    counted = per_delivery_and_patient(staged.select("file_id", "pat_code"), n).agg(F.count(F.lit(1)).alias("_n"))
    pat = (with_register(counted, known, n).where(F.col("_known").isNull())
           .groupBy(F.lit("patient").alias("kind"), F.col("pat_code").cast("string").alias("code"))
           .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("deliveries")))
    return an.unionByName(pat)


def _previous_within_partition(keys: list[str], value: str, out: str):
    """Adds ``out``: ``value`` of the previous row of the same key, within a
    partition already sorted by key and order.  Carries the last row across
    Arrow batches of the partition."""
    def run(batches):
        import numpy as np
        import pandas as pd
        last_key, last_val = None, None
        for pdf in batches:
            if len(pdf) == 0:
                yield pdf.assign(**{out: pd.Series(dtype="float64")})
                continue
            same = np.ones(len(pdf), bool)
            same[0] = False
            for k in keys:  # compared as they are: shifting would turn long codes into floats
                column = pdf[k].to_numpy()
                same[1:] &= column[1:] == column[:-1]
            prev = pdf[value].shift().where(same)
            first_key = tuple(pdf[k].iloc[0] for k in keys)
            if last_key is not None and first_key == last_key:
                prev.iloc[0] = last_val
            last_key = tuple(pdf[k].iloc[-1] for k in keys)
            last_val = pdf[value].iloc[-1]
            pdf[out] = prev.astype("float64")
            yield pdf
    return run


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the ``value`` of the previous row with the same ``keys`` in ``order``.

    Works like a lag over a window partitioned by ``keys``, but no key is
    gathered in one task: rows are range-partitioned on keys and order
    together (a key holding a third of all rows spans many partitions),
    sorted within partitions and checkpointed; each partition looks back
    within itself, and the first row of a partition takes the last row of the
    earlier partitions from a summary holding one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(keys) + list(order)
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    local = ranged.mapInPandas(_previous_within_partition(list(keys), value, "_local"),
                               StructType(ranged.schema.fields + [StructField("_local", DoubleType())]))
    last = ranged.groupBy("_part").agg(F.max(F.struct(*cols, value)).alias("_last"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the greatest earlier row is the last row before it.
    carried = last.select("_part", F.max("_last").over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carried), "_part", "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(k) == F.col(f"_carry.{k}"))
    prev = F.coalesce(F.col("_local"), F.when(same_key, F.col(f"_carry.{value}")))
    return joined.withColumn(out, prev).drop("_part", "_local", "_carry")


def delta_check(staged: DataFrame, intake_files: DataFrame, limit: float = 0.5,
                control_code: int = 1000) -> DataFrame:
    """Results that differ from the same patient's previous result of the same
    analysis (by arrival, then file and row) by more than ``limit`` as a
    fraction of the previous value.  The control sample is left out, and
    each sheet row counts once."""
    rows = distinct_sheet_rows(staged.where(F.col("an_code").isNotNull() & F.col("val").isNotNull()
                                            & (F.col("pat_code") != F.lit(control_code))))
    rows = rows.join(intake_files.select("file_id", "received_at"), "file_id", "inner")
    with_prev = previous_value(rows, ["pat_code", "an_code"], ["received_at", "file_id", "source_row"],
                               "val", "prev_val")
    change = (F.col("val") - F.col("prev_val")) / F.abs(F.col("prev_val"))
    return (with_prev.where(F.col("prev_val").isNotNull() & (F.col("prev_val") != 0))
            .select("pat_code", "an_code", "file_id", "source_row", "received_at", "prev_val", "val",
                    change.alias("rel_change"))
            .where(F.abs(F.col("rel_change")) > F.lit(limit)))
