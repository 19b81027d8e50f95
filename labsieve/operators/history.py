"""What the staged results were at any past moment.

A workbook may be sent again under the same path.  From then on its rows count
instead of the earlier ones, so results, and with them the list of flagged patients,
change with every delivery.  Deliveries of a path that arrive at the same moment
take effect together; the one with the highest id counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.times import utc_instant
from .lookup import gathered
from .report_updates import running_totals
from .screening import DEFAULT_MIN_ABNORMAL

CONTENT = ("pat_code", "an_code", "val", "simpl")
VERSION_COLUMNS = ("source_file", "source_row", "valid_from", "valid_to", "first_file_id", *CONTENT)
# Stands for the end of what still lasts.
LASTING = "9999-01-01 00:00:00"


def delivery_turns(deliveries: DataFrame) -> DataFrame:
    """The deliveries that are or were current: their ``turn`` among those of the
    path, and ``until`` when (null for the last)."""
    path = Window.partitionBy("source_file").orderBy("received_at")
    return (deliveries.groupBy("source_file", "received_at").agg(F.max("file_id").alias("file_id"))
            .withColumns({"turn": F.row_number().over(path), "until": F.lead("received_at").over(path)}))


def result_versions(staged: DataFrame, deliveries: DataFrame, n: int = 0, buckets: int = 1) -> DataFrame:
    """Every version of each workbook row: how long the path's current deliveries held the same result there.

    ``staged`` holds the readable rows of ``deliveries``, at most ``n`` if that is known.  A row that a
    delivery lacks, or has with an unreadable cell, ends its version.  The result is
    gathered by the ``bucket`` of the path, ready to be written.
    """
    sent = (staged.select("file_id", "source_row", *CONTENT).join(delivery_turns(deliveries), "file_id")
            .withColumn("_content", F.struct(*CONTENT)).drop(*CONTENT))
    # One shuffle and one sort serve all of these windows.
    row = Window.partitionBy("bucket", "share", "source_file", "source_row").orderBy("turn")
    whole = row.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.lag(F.struct("turn", "until", "_content")).over(row)
    # A copy of a row has its turn; a version goes on with the next turn.
    goes_on = (F.col("_before.turn") >= F.col("turn") - 1) & (
        (F.col("_before.turn") == F.col("turn")) | F.col("_before._content").eqNullSafe(F.col("_content")))
    begun = (gathered(sent, n, buckets).withColumns({"_before": before, "_end": F.last("until").over(whole)})
             .where(~F.coalesce(goes_on, F.lit(False))))
    # A version ends with the row before the next one's first.
    following = F.lead(F.struct("_before.until")).over(row)
    return (begun.withColumn("valid_to", F.when(following.isNull(), F.col("_end")).otherwise(following["until"]))
            .select("source_file", "source_row", F.col("received_at").alias("valid_from"), "valid_to",
                    F.col("file_id").alias("first_file_id"), "_content.*", "bucket"))


def rows_behind(versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The staged rows that ``versions`` were made from: those of each delivery while it was current."""
    turns = delivery_turns(deliveries).select("source_file", "received_at", "file_id")
    valid = (F.col("received_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to")))
    return versions.join(turns, "source_file").where(valid).select("file_id", "source_row", *CONTENT)


def _crossings(changes: DataFrame, keys: list[str], least: int) -> DataFrame:
    """When the sum of each key's ``change`` reaches ``least`` (``change`` 1) or falls below it (-1).

    The changes of every key add up to zero in the end.  Hence the running sum over all
    keys in order equals that of the key alone, and no key is gathered in one task.
    """
    net = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).where("change <> 0")
    summed = running_totals(net.withColumn("_order", F.struct(*keys, "at")), "_order", {"change": "_now"})
    now, before = F.col("_now") >= least, F.col("_now") - F.col("change") >= least
    return summed.where(now != before).select(*keys, "at", F.when(now, 1).otherwise(-1).alias("change"))


def flagged_periods(abnormal: DataFrame, deliveries: DataFrame, min_abnormal: int = DEFAULT_MIN_ABNORMAL) -> DataFrame:
    """Every unbroken period in which a patient had at least ``min_abnormal`` abnormal analyses among the results of that time."""
    turns = delivery_turns(deliveries).select("file_id", "received_at", F.coalesce("until", utc_instant(LASTING)).alias("until"))
    held = abnormal.select("file_id", "pat_code", "an_code").distinct().join(turns, "file_id")
    ends = F.array(F.struct(F.col("received_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    analyses = _crossings(held.select("pat_code", "an_code", F.inline(ends)), ["pat_code", "an_code"], 1)
    flags = _crossings(analyses.drop("an_code"), ["pat_code"], min_abnormal)
    # A beginning and the end after it get the same number.
    numbered = running_totals(flags.withColumns({"_order": F.struct("pat_code", "at"), "_begins": F.greatest("change", F.lit(0))}), "_order", {"_begins": "_period"})
    return (numbered.groupBy("pat_code", "_period").agg(F.min("at").alias("flagged_from"), F.max("at").alias("_to"))
            .select("pat_code", "flagged_from", F.nullif("_to", utc_instant(LASTING)).alias("flagged_to")))
