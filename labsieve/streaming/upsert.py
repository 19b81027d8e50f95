"""Latest delivery of each workbook path, maintained from two streams.

The delivery listing and the decoded sheet rows arrive as two streams; they
are read as one (a union tagged by kind) so each micro-batch sees listings
and rows together.  Per batch, the batch's listings are added to a store of
known deliveries, rows are staged, rows whose delivery is known are merged
into the target by the latest-delivery rule, and rows whose delivery is
not listed yet wait in a pending table.  Every step is idempotent for a
replayed batch: the listing store remembers the last batch it holds, and the
merge and the pending table keep each (file_id, source_row) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import normalize as nz
from ..operators.deliveries import distinct_sheet_rows
from ..operators.screening import materialized
from ..plans.jobs import PATH_BUCKETS, UPSERT_SCHEMA, merge_latest_deliveries, simple_schema
from ..sources.tables import Table
from ..operators.lookup import bucket_of
from .intake import commit_batch

DELIVERY_SCHEMA = simple_schema("file_id bigint, source_file string, received_at timestamp")
DELIVERY_STORE_SCHEMA = simple_schema("file_id bigint, source_file string, received_at timestamp, bucket int")
PENDING_SCHEMA = simple_schema(
    "source_file string, file_id bigint, source_row bigint, pat_code bigint, an_code string, val double, simpl string")


def tagged_union(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Both streams as one, with a ``kind`` column ('delivery' or 'row')."""
    d = files.select("file_id", "source_file", "received_at", F.lit("delivery").alias("kind"))
    r = nz.sheet_rows_of(rows).select("file_id", "source_file", "source_row", "patient_code",
                                      "analysis", "result_value", F.lit("row").alias("kind"))
    return d.unionByName(r, allowMissingColumns=True)


def upsert_stream(events: DataFrame, target: Table, pending: Table, deliveries: Table,
                  checkpoint: str, buckets: int = PATH_BUCKETS):
    """Merge streamed deliveries and rows into ``target`` (see module docstring).

    Target, pending rows and the delivery store are partitioned by a hash
    bucket of the workbook path; a batch reads and rewrites only the buckets
    of the paths among its listings and rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        target.create(UPSERT_SCHEMA)
        pending.create(PENDING_SCHEMA)
        deliveries.create(DELIVERY_STORE_SCHEMA)
        batch = batch.withColumn("bucket", bucket_of("source_file", buckets))
        commit_batch(deliveries, batch.where(F.col("kind") == "delivery")
                     .select(*DELIVERY_SCHEMA.names, "bucket").sortWithinPartitions("bucket"), batch_id)
        # At most ``buckets`` values.
        touched = sorted({r.bucket for r in batch.select("bucket").distinct().collect()})
        if not touched:
            return
        known = deliveries.read().where(F.col("bucket").isin(touched)).drop("bucket")
        norm = nz.normalize_cells(batch.where(F.col("kind") == "row"), keep=("source_file", "file_id", "source_row"))
        fresh = norm.where(F.col("error").isNull()).select(*PENDING_SCHEMA.names)
        # Written first, since both tables below are made from them.
        candidates = materialized(fresh.unionByName(pending.read(keys=touched)))
        matched = candidates.drop("source_file").join(known, "file_id", "inner").select(*UPSERT_SCHEMA.names)
        waiting = distinct_sheet_rows(candidates.join(known.select("file_id"), "file_id", "left_anti"))
        merged = merge_latest_deliveries(target.read(keys=touched), matched, known, target.row_count() + candidates.count(), buckets)
        target.overwrite(merged, "bucket", touched, gathered=True)
        pending.overwrite(waiting.withColumn("bucket", bucket_of("source_file", buckets)), "bucket", touched)
    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
