"""Parquet tables that are replaced, appended to and cleared as one unit.

A table is a folder.  Every change is one Spark write into a new folder below
it, perhaps partitioned by a key.  A table version is a small JSON manifest
that lists the folders making up the table, with their row counts.  A change
becomes visible only when its manifest is created, after every task of the write
has succeeded, so a failed refresh leaves the previous rows in full and a
reader never sees a half-written table.  Manifests are created with the Hadoop
file system of the path (local, HDFS or an object store), and a version is claimed with an
exclusive create, so two writers cannot both commit the same version.

Row counts of a write are taken with an observation on the write itself, or
from the written files if it is partitioned, so recording deleted and inserted
rows never computes them again.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_DIR = "_manifests"


@dataclass(frozen=True)
class Refresh:
    """Row counts of one change to a table."""
    target: str
    rows_deleted: int
    rows_inserted: int


class _FileSystem:
    """The few Hadoop file-system calls the manifests need."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def list_names(self, folder: str) -> list[str]:
        p = self.path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self.path(p))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_exclusive(self, p: str, text: str) -> None:
        """Create a new file as one unit; fails if it already exists.

        The text is written under another name first and then renamed without
        overwriting, so a crash leaves either the whole file or none.
        """
        draft = self.path(f"{p}.{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        options = self._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        try:
            context.rename(self._fs.makeQualified(draft), self._fs.makeQualified(self.path(p)), options)
        except Exception:
            self._fs.delete(draft, False)
            raise

    def delete(self, p: str) -> None:
        self._fs.delete(self.path(p), True)


class Table:
    """A Parquet table at ``path`` whose changes commit atomically."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or self.path.rsplit("/", 1)[-1]
        self._fs = _FileSystem(spark, self.path)

    # -- versions ---------------------------------------------------------
    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/{MANIFEST_DIR}/{version:010d}.json"

    def _manifest(self) -> dict | None:
        names = self._fs.list_names(f"{self.path}/{MANIFEST_DIR}")
        versions = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        return json.loads(self._fs.read_text(self._manifest_path(max(versions)))) if versions else None

    def _existing(self) -> dict:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"table {self.name} at {self.path} does not exist")
        return manifest

    def _commit(self, previous: dict | None, parts: list[dict], schema: StructType, mark: int | None = None) -> None:
        manifest = {"version": 0 if previous is None else previous["version"] + 1, "schema": schema.json(),
                    "mark": mark if mark is not None else (previous or {}).get("mark"),
                    "parts": [p for p in parts if p["rows"] or p.get("ledger")]}
        self._fs.create_exclusive(self._manifest_path(manifest["version"]), json.dumps(manifest))

    def exists(self) -> bool:
        return self._manifest() is not None

    def schema(self) -> StructType:
        return _schema(self._existing())

    def row_count(self) -> int:
        """Rows in the current version, from its manifest (no scan)."""
        return _rows((self._manifest() or {}).get("parts", []))

    def mark(self) -> int | None:
        """The number that the last marked change left (see ``append``)."""
        return (self._manifest() or {}).get("mark")

    # -- reading ----------------------------------------------------------
    def read(self, reader=None, keys: Iterable[int] | None = None) -> DataFrame:
        """The current rows; with ``keys``, only those of these partitions (see
        ``overwrite``).  ``reader(folder, column_names)`` reads folders written
        by a custom writer (see ``replace``)."""
        manifest = self._existing()
        schema, wanted = _schema(manifest), None if keys is None else set(keys)
        folders = [p["data"] for p in manifest["parts"] if p["rows"] and (wanted is None or p.get("key") in wanted)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        if reader is None:
            return self.spark.read.schema(schema).parquet(*folders)
        rows = functools.reduce(DataFrame.unionByName, [reader(d, schema.names) for d in folders])
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])

    def ledger(self) -> DataFrame | None:
        """Union of the ledgers committed with the parts (see ``append``)."""
        folders = [p["ledger"] for p in (self._manifest() or {}).get("parts", []) if p.get("ledger")]
        return self.spark.read.parquet(*folders) if folders else None

    # -- writing ----------------------------------------------------------
    def _conform(self, df: DataFrame, schema: StructType, *extra: str) -> DataFrame:
        """Select the table's columns by name, cast to the table's types."""
        missing = [f.name for f in schema if f.name not in df.columns]
        if missing:
            raise ValueError(f"{self.name}: input lacks columns {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema], *extra)

    def _write(self, df: DataFrame, ledger: DataFrame | None = None, writer=None) -> dict:
        folder = f"{self.path}/part-{uuid.uuid4().hex}"
        obs = Observation(f"rows-{uuid.uuid4().hex}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        try:
            if writer is None:
                observed.write.mode("errorifexists").parquet(f"{folder}/data")
            else:
                writer(observed, f"{folder}/data")
            if ledger is not None:
                ledger.write.mode("errorifexists").parquet(f"{folder}/ledger")
        except Exception:
            # The folder was made by this call and never committed.
            self._fs.delete(folder)
            raise
        return {"data": f"{folder}/data", "rows": int(obs.get["rows"]), "ledger": ledger is not None and f"{folder}/ledger"}

    def create(self, schema: StructType) -> None:
        """Create the table empty, if it does not exist yet."""
        if not self.exists():
            self._commit(None, [], schema)

    def _add(self, df: DataFrame, keep: bool, ledger: DataFrame | None, writer=None, mark: int | None = None) -> Refresh:
        before = self._manifest()
        schema = df.schema if before is None else _schema(before)
        old = (before or {}).get("parts", [])
        part = self._write(df if before is None else self._conform(df, schema), ledger, writer)
        self._commit(before, [*(old if keep else []), part], schema, mark)
        return Refresh(self.name, 0 if keep else _rows(old), part["rows"])

    def replace(self, df: DataFrame, ledger: DataFrame | None = None, writer=None) -> Refresh:
        """Replace all rows with ``df``; the old rows stay if the write fails.

        ``writer(df, folder)`` writes the rows in another format (for example
        workbooks) instead of Parquet; it must run the write action on ``df``.
        A table of many small appends is merged by replacing it with its own rows.
        """
        return self._add(df, False, ledger, writer)

    def append(self, df: DataFrame, ledger: DataFrame | None = None, mark: int | None = None) -> Refresh:
        """Add rows, matched to the table's columns by name; nulls stay null.

        A ``ledger`` (for example the ids of the deliveries the rows came
        from) is committed in the same version as the rows.  So is a ``mark``, a
        number that rises from append to append, such as a stream's batch id: at a mark the table already
        has, nothing is added, so a repeated append doubles no row.
        """
        last = None if mark is None else self.mark()
        if last is not None and mark <= last:
            return Refresh(self.name, 0, 0)
        return self._add(df, True, ledger, mark=mark)

    def overwrite(self, df: DataFrame, key_col: str, keys: Iterable[int], gathered: bool = False) -> Refresh:
        """Replace the rows of the partitions ``keys`` with the rows of ``df``.

        ``df`` carries ``key_col``, an integer such as a hash bucket.  Spark
        writes one folder for each key; the new version lists these and
        every other partition as it was.  With ``gathered``, few tasks hold rows of
        the same key already, and the rows are written where they are.
        """
        before = self._existing()
        schema, keys = _schema(before), sorted(set(keys))
        if not keys:
            return Refresh(self.name, 0, 0)
        rows = self._conform(df, schema, key_col)
        if not gathered:
            # Gathers each key's rows in few files, of which a large key gets several.
            rows = rows.hint("rebalance", key_col)
        parts = write_partitioned(rows, key_col, keys, f"{self.path}/part-{uuid.uuid4().hex}")
        gone = [p for p in before["parts"] if p.get("key") in keys]
        self._commit(before, [p for p in before["parts"] if p.get("key") not in keys] + list(parts.values()), schema)
        return Refresh(self.name, _rows(gone), _rows(parts.values()))

    def clear(self) -> Refresh:
        """Remove every row, keeping the table and its columns."""
        before = self._existing()
        self._commit(before, [], _schema(before))
        return Refresh(self.name, _rows(before["parts"]), 0)


def _schema(manifest: dict) -> StructType:
    return StructType.fromJson(json.loads(manifest["schema"]))


def _rows(parts: Iterable[dict]) -> int:
    return sum(p["rows"] for p in parts)


def write_partitioned(df: DataFrame, key_col: str, keys: list, folder: str) -> dict:
    """Write the rows of ``keys`` once, partitioned by ``key_col``: key -> folder and row count.

    The rows are counted in the written files, which takes no column but the key.  Counting
    each key on the way would compare every row with all keys.
    """
    df.where(F.col(key_col).isin(keys)).write.partitionBy(key_col).mode("errorifexists").parquet(folder)
    written = df.sparkSession.read.schema(df.schema).parquet(folder).groupBy(key_col).count()
    counts = dict(map(tuple, written.collect()))  # one row for each key
    return {k: {"data": f"{folder}/{key_col}={k}", "rows": counts.get(k, 0), "key": k} for k in keys}


def replace_split(df: DataFrame, split_col: str, targets: dict[str, Table], folder: str) -> list[Refresh]:
    """Write ``df`` once, partitioned by ``split_col``, and replace each target
    table with the rows of its value.

    One scan of the input feeds every target; each target's version is
    committed after the single write has succeeded, so a failure leaves every
    target as it was.
    """
    before = {value: table._existing() for value, table in targets.items()}
    parts = write_partitioned(df, split_col, list(targets), f"{folder.rstrip('/')}/write-{uuid.uuid4().hex}")
    for value, table in targets.items():
        table._commit(before[value], [parts[value]], _schema(before[value]))
    return [Refresh(table.name, _rows(before[value]["parts"]), parts[value]["rows"]) for value, table in targets.items()]


def refreshes_frame(spark: SparkSession, refreshes: list[Refresh]) -> DataFrame:
    """Row counts of table changes as a DataFrame (target, rows_deleted, rows_inserted)."""
    return spark.createDataFrame([(r.target, r.rows_deleted, r.rows_inserted) for r in refreshes],
                                 "target string, rows_deleted bigint, rows_inserted bigint")


def audit_row_counts(spark: SparkSession, refreshes: list[Refresh]) -> DataFrame:
    """The rows each refresh deleted and inserted, one row per target."""
    return refreshes_frame(spark, refreshes)


def materialize_query(spark: SparkSession, query: str | DataFrame, target: Table) -> Refresh:
    """Clear ``target`` and fill it from ``query`` (Spark SQL text or a DataFrame)
    in one commit; rows go from the executors to the table, never through the
    driver."""
    df = spark.sql(query) if isinstance(query, str) else query
    return target.replace(df)
