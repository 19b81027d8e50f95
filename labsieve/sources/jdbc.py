"""Relational databases through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .tables import Refresh


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` in the database; column names come from the result metadata.

    Without a partition column one task reads the result.  With one, the
    query is wrapped as a derived table and read by ``num_partitions`` tasks,
    each over a range of that column, so large results are fetched in
    parallel.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions))
            .load())


def publish_to_jdbc(df: DataFrame, url: str, table: str, columns: list[str],
                    properties: dict | None = None, batch_size: int = 10_000,
                    max_connections: int = 8) -> Refresh:
    """Clear an existing database table and batch-insert every row of ``df``.

    Columns are bound by name.  The table keeps its definition (truncate, not
    drop).  At most ``max_connections`` tasks insert at once; each sends
    ``batch_size`` rows per round trip.  Like any JDBC load this commits per
    task, so stage and validate the rows before calling it.
    """
    props = dict(properties or {})
    spark = df.sparkSession
    before = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT COUNT(*) AS n FROM {table}").options(**props).load()
              .collect()[0][0])
    obs = Observation("jdbc_rows")
    rows = df.select(*columns).observe(obs, F.count(F.lit(1)).alias("rows"))
    (rows.coalesce(max_connections).write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table).option("truncate", "true")
     .option("batchsize", str(batch_size)).options(**props).save())
    return Refresh(table, int(before), int(obs.get["rows"]))
