"""The abnormal report kept as a table, and what each delivery adds to it.

A patient enters the report with the delivery that brings the second distinct
abnormal analysis.  Results only ever add to a patient's analyses, so nothing
leaves the report: each run adds the rows that its deliveries bring in, among them
earlier results of patients flagged now, and leaves all others alone.

Deliveries are numbered, and each table remembers the last one it holds.  A run
that stops at any point is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from ..sources.tables import Table
from .lookup import bucket_of
from .screening import DEFAULT_MIN_ABNORMAL, REPORT_COLUMNS, materialized

RESULT_COLUMNS = ("pat_code", "an_code", "an_name", "conclusion")
_long = lambda name: StructField(name, LongType())
_text = lambda name: StructField(name, StringType())
STORE_SCHEMA = StructType([_long("delivery"), _long("pat_code"), *map(_text, RESULT_COLUMNS[1:]), _long("bucket")])
REPORT_SCHEMA = StructType([_long("delivery"), _long("pat_code"), *map(_text, REPORT_COLUMNS)])
CHANGES = ("rows_added", "patients_added")
CHANGES_SCHEMA = StructType(list(map(_long, ("file_id", *CHANGES, "report_rows", "report_patients"))))
# Stored results are sorted by a hash of the patient code, so a small delivery reads few of them.
BUCKETS = 1024


def extend_report(abnormal: DataFrame, patients: DataFrame, store: Table, report: Table, last: int,
                  min_abnormal: int = DEFAULT_MIN_ABNORMAL) -> None:
    """Add to ``report`` what the deliveries up to ``last`` bring in.

    ``abnormal`` holds the abnormal results of all deliveries after those in ``report``
    (``delivery``, ``RESULT_COLUMNS``).  Each report row carries the delivery that
    brought it in.  Only patients in ``patients`` enter, with the contacts of that moment.
    """
    store.create(STORE_SCHEMA)
    report.create(REPORT_SCHEMA)
    kept, stored = report.mark(), store.mark()
    # A run that stopped between the two tables has stored some of these results already.
    fresh = abnormal if stored is None else abnormal.where(F.col("delivery") > stored)
    store.append(fresh.withColumn("bucket", bucket_of("pat_code", BUCKETS)).repartitionByRange("bucket", "pat_code").sortWithinPartitions("bucket"), mark=last)
    kept = -1 if kept is None else kept
    results = store.read().where(F.col("delivery") <= last)
    new = results.where(F.col("delivery") > kept)
    # At most ``BUCKETS`` values.
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    old = results.where((F.col("delivery") <= kept) & F.col("bucket").isin(touched))
    old = old.join(new.select("pat_code").distinct(), "pat_code", "left_semi")

    # When each abnormal analysis of a patient first came; the catalogue bounds their number.
    first = old.select("pat_code", "an_code", "delivery").unionByName(new.select("pat_code", "an_code", "delivery")) \
        .groupBy("pat_code", "an_code").agg(F.min("delivery").alias("first"))
    flagged = first.groupBy("pat_code").agg(F.get(F.array_sort(F.collect_list("first")), F.lit(min_abnormal - 1)).alias("flagged_by"))
    contacts = flagged.where("flagged_by IS NOT NULL").join(patients.select("pat_code", "patient_name", "phone"), "pat_code")
    # Written first, so that the rows of a very frequent patient can be split.
    contacts = materialized(contacts)
    entering = new.join(contacts, "pat_code").unionByName(old.join(contacts.where(F.col("flagged_by") > kept), "pat_code"))
    report.append(entering.withColumn("delivery", F.greatest("delivery", "flagged_by")), mark=last)


def running_totals(df: DataFrame, order: str, columns: dict[str, str]) -> DataFrame:
    """Adds the sum of each column of ``columns`` over all rows up to each one, under the given name.

    Rows are range-partitioned by ``order``; each partition sums its own, and one
    summary row for each partition carries the sums before it.
    """
    placed = materialized(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()))
    within = Window.partitionBy("_part").orderBy(order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("_part").agg(*[F.sum(c).alias(c) for c in columns])
               .select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns]))
    return (placed.join(F.broadcast(carried), "_part")
            .withColumns({name: F.sum(c).over(within) + F.col(f"_{c}") for c, name in columns.items()})
            .drop("_part", *[f"_{c}" for c in columns]))


def record_changes(deliveries: DataFrame, report: Table, changes: Table, last: int) -> None:
    """Add a row to ``changes`` for each of ``deliveries`` (``file_id``): what it brought into the report, and the totals after it."""
    changes.create(CHANGES_SCHEMA)
    kept = changes.mark()
    before = changes.read().agg(*[F.coalesce(F.max(c), F.lit(0)) for c in ("report_rows", "report_patients")]).first()
    kept_rows, since = report.read(), F.lit(-1 if kept is None else kept)
    rows = kept_rows.where(F.col("delivery") > since).groupBy(F.col("delivery").alias("_of")).agg(F.count(F.lit(1)).alias("rows_added"))
    # A patient enters with the first of their rows.
    entered = kept_rows.groupBy("pat_code").agg(F.min("delivery").alias("_by")).where(F.col("_by") > since)
    patients = entered.groupBy("_by").agg(F.count(F.lit(1)).alias("patients_added"))
    counted = (deliveries.join(rows, F.col("file_id") == F.col("_of"), "left").join(patients, F.col("file_id") == F.col("_by"), "left")
               .select("file_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in CHANGES]))
    totals = running_totals(counted, "file_id", {"rows_added": "report_rows", "patients_added": "report_patients"})
    changes.append(totals.withColumns({c: F.col(c) + n for c, n in zip(("report_rows", "report_patients"), before)}), mark=last)
