"""Joins against lookup tables whose size is checked before broadcasting, and how rows are dealt out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast to every task.  A catalogue of
# analyses has a few dozen rows; the bound keeps a mis-sized input from being
# shipped to every executor.
BROADCAST_MAX_ROWS = 100_000
# Rows that one task sorts or groups.
ROWS_A_TASK = 2_000_000
# Shares of a bucket that tasks can work on side by side.
SHARES = 4


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` with a broadcast hint if it has at most ``max_rows`` rows.

    Counting a lookup table is one cheap action.  Beyond the bound the hint is
    left off and the planner falls back to a shuffled join (adaptive execution
    may still broadcast at run time if the side turns out small).
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when a lookup key occurs twice, since joined rows would multiply."""
    dup = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {key}={dup[0][key]!r} occurs {dup[0]['count']} times")


def bucket_of(column: str, buckets: int) -> F.Column:
    """A number below ``buckets`` that spreads the column's values evenly."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def many(rows: DataFrame, n: int) -> int:
    """How many tasks ``n`` rows need, if the session's shuffle partitions are too few, else 0."""
    parts = -(-n // ROWS_A_TASK)
    return parts if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else 0


def dealt_out(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """``rows``, at most ``n``, shuffled by ``keys`` to as many tasks as they need.

    The session's number of shuffle partitions stays the same however much
    arrives; beyond ``ROWS_A_TASK`` rows in each, there are more of them.
    """
    parts = many(rows, n)
    return rows.repartition(parts, *keys) if parts else rows.repartition(*keys)


def gathered(rows: DataFrame, n: int, buckets: int) -> DataFrame:
    """``rows`` with the ``bucket`` of their workbook path and their ``share`` of it, shuffled by both.

    What groups by these two and further columns, or writes by bucket, needs no other shuffle.
    """
    placed = rows.withColumns({"bucket": bucket_of("source_file", buckets), "share": F.pmod("source_row", F.lit(SHARES)).cast("int")})
    return dealt_out(placed, n, "bucket", "share")
