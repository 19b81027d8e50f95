"""Steps that several corpus operators share: saved intermediate tables, row
numbers in a global order, and connected components."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsieve.session import run_dir


# Partitions of a narrow table that may share a file, and files that each core writes at least.
PARTS_A_FILE, FILES_A_CORE = 8, 4


def saved(df: DataFrame, purpose: str, narrow: bool = False) -> DataFrame:
    """``df`` written to a new folder below the shared one and read back: later
    steps neither repeat its work nor depend on the executors that did it.

    Rows of ``narrow`` tables are a few numbers.  To create a file takes longer than to
    write those of one partition, so a task writes several partitions, one after the other.
    """
    path = run_dir(df.sparkSession, purpose)
    if narrow:
        df = df.coalesce(max(shuffle_parts(df.sparkSession) // PARTS_A_FILE, FILES_A_CORE * df.sparkSession.sparkContext.defaultParallelism))
    df.write.mode("append").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def row_batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 10_000) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of at most ``most``."""
    rows = iter(rows)
    while part := list(itertools.islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns that would clash with ``names``."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ranked(df: DataFrame, order: list[str], name: str, purpose: str) -> DataFrame:
    """``df`` with each row's number (from 0) in the order of the columns ``order``.

    Rows are range-partitioned and sorted; only one count per partition
    reaches the driver, so no task or driver holds all rows.
    """
    parts = shuffle_parts(df.sparkSession)
    placed = saved(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("_at", 33)
    before, total = {}, 0
    for p, n in sorted(map(tuple, placed.groupBy(part).count().collect())):
        before[p], total = total, total + n
    if not before:
        return placed.select(*df.columns, F.lit(0).cast("long").alias(name))
    first = F.array(*[F.lit(before.get(p, 0)).cast("long") for p in range(max(before) + 1)])
    row = F.get(first, part.cast("int")) + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(name, row).drop("_at")


def components(links: DataFrame, purpose: str) -> DataFrame:
    """Rows ``node, component`` for every end of the links ``a, b``: the
    component is the smallest node that links reach.

    Every round each node takes the smallest component among its neighbours
    and then that component's own component, so long chains shorten quickly.
    Each round's result is saved, which keeps both join sides plain tables
    whose hot keys adaptive execution can split.
    """
    # A node with several smaller neighbours keeps the smallest, which takes over
    # the others; so groups that many links hold together shrink to few.
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = saved(ends.groupBy("a").agg(F.min("b").alias("_least")), purpose, narrow=True)
    links = ends.join(least, "a").select(F.when(F.col("b") == F.col("_least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("_least").alias("b")).distinct()
    both = saved(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), purpose, narrow=True)
    state = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), purpose, narrow=True)
    while True:
        heard = both.join(state, F.col("b") == F.col("node")).groupBy(F.col("a").alias("_to")).agg(F.min("component").alias("heard"))
        hop = state.select(F.col("node").alias("via"), F.col("component").alias("next"))
        new = (state.join(heard, F.col("node") == F.col("_to")).join(hop, F.col("component") == F.col("via"))
               .select("node", F.least("component", "heard", "next").alias("component"),
                       (F.least("heard", "next") < F.col("component")).alias("moved")))
        new = saved(new, purpose, narrow=True)
        state = new.drop("moved")
        if not new.where("moved").limit(1).count():
            return state
