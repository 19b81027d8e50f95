"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least ``s`` lie within ``sqrt(2 - 2 s)`` of each
other.  They are sorted by the cells, that wide, of a grid over their leading
principal dimensions; intervals of this order are joined recursively, and a
pair of intervals whose boxes lie further apart is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsieve.llm.tables import components, ranked, saved
from labsieve.llm.vectors import matrix, unit, usable_vectors

GRID_DIMS = 8
# Vectors in one interval of the order that tasks exchange, and in one that is compared outright.
INTERVAL, LEAF = 4096, 512


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """``(components, dims)`` leading eigenvectors of the second moments of all unit vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = unit(matrix(batch.column("x"))) if batch.num_rows else np.zeros((0, 0))
            total = total + x.T @ x if x.size else total
        flat = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.record_batch({"at": pa.array(np.arange(len(flat))), "value": pa.array(flat)})
    sums = vectors.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toArrow()
    size = int(round(sums.num_rows ** 0.5))
    return np.linalg.eigh(sums["value"].to_numpy().reshape(size, size))[1][:, ::-1][:, :dims]


def _join(x: np.ndarray, y: np.ndarray, a: tuple, b: tuple, s: float, links: np.ndarray, edges: list) -> None:
    """Counts the links between the intervals ``a`` and ``b`` and notes edges that connect what they connect."""
    p, q = y[slice(*a)], y[slice(*b)]
    gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
    if gap @ gap > 2 - 2 * s + 1e-9:
        return
    longer = max(a, b, key=lambda i: i[1] - i[0])
    if longer[1] - longer[0] > LEAF:
        half = sum(longer) // 2
        if a == b:
            pairs = [((a[0], half), (a[0], half)), ((a[0], half), (half, a[1])), ((half, a[1]), (half, a[1]))]
        elif longer == a:
            pairs = [((a[0], half), b), ((half, a[1]), b)]
        else:
            pairs = [(a, (b[0], half)), (a, (half, b[1]))]
        for one, other in pairs:
            _join(x, y, one, other, s, links, edges)
        return
    near = x[slice(*a)] @ x[slice(*b)].T >= s
    if a == b:
        np.fill_diagonal(near, False)
    if not near.any():
        return
    links[slice(*a)] += near.sum(axis=1)
    if a != b:
        links[slice(*b)] += near.sum(axis=0)
    i, j = np.nonzero(near)
    i, j = i + a[0], j + b[0]
    label = np.arange(len(x))
    while (label[i] != label[j]).any():
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
    moved = np.flatnonzero(label != np.arange(len(x)))
    edges.append((moved, label[moved]))


def _compare(s: float, axes: np.ndarray):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("n")
        ids, group = table["id"].to_numpy(), table["group"].to_numpy()
        x = unit(matrix(table["x"]))
        y, links, edges = x @ axes, np.zeros(len(x), np.int64), []
        low, high = key[0].as_py(), key[1].as_py()
        split = int((group == low).sum())
        a, b = (0, split), (0, split) if low == high else (split, len(x))
        if a[1] > a[0] and b[1] > b[0]:
            _join(x, y, a, b, s, links, edges)
        some = np.flatnonzero(links)
        one, other = (np.concatenate([np.zeros(0, int), *(e[k] for e in edges)]) for k in (0, 1))
        return pa.table({"a": np.concatenate((ids[some], ids[one])), "b": np.concatenate((ids[some], ids[other])),
                         "n": np.concatenate((links[some], np.zeros(len(one), int)))})
    return run


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.9) -> DataFrame:
    """Rows ``vec_id, n_links, component_id`` for every distinct id that isn't null:
    how many other vectors have a cosine of at least ``similarity`` with it, and
    the smallest id that such links reach.

    Vectors that are null, zero, or hold null or non-finite components link with
    nothing; all others must have the same length.  Of repeated ids the smallest vector counts.
    """
    ids = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("vec_id")).distinct()
    usable = saved(usable_vectors(vectors, id_col, vector_col), "vectors")
    alone = ids.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")})
    if not usable.limit(1).count():
        return alone
    axes, width = principal_axes(usable, GRID_DIMS), (2 - 2 * similarity) ** 0.5

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = unit(matrix(batch.column("x"))) @ axes if batch.num_rows else np.zeros((0, axes.shape[1]))
            yield pa.record_batch({"id": batch.column("id"), "x": batch.column("x"), "y": pa.array(list(y), pa.list_(pa.float64())),
                                   "cells": pa.array(list(np.floor(y / width).astype(int)), pa.list_(pa.int64()))})
    placed = usable.mapInArrow(place, "id long, x binary, y array<double>, cells array<long>")
    order = ranked(placed, ["cells", "id"], "n", "vector-order").withColumn("group", (F.col("n") / INTERVAL).cast("long"))
    # Boxes of intervals meet in the cells of the first dimension that they or their neighbours reach.
    dims = range(axes.shape[1])
    box = order.groupBy("group").agg(*[f(F.col("y")[d]).alias(f"{side}{d}") for d in dims for side, f in (("lo", F.min), ("hi", F.max))])
    cell = lambda column, more: (F.floor(F.col(column) / width) + more).cast("long")
    box = saved(box.withColumn("cell", F.explode(F.sequence(cell("lo0", 0), cell("hi0", 1)))), "vector-boxes")
    mine, theirs = box.alias("p"), box.alias("q")
    gap = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"p.lo{d}") - F.col(f"q.hi{d}"), F.col(f"q.lo{d}") - F.col(f"p.hi{d}")), 2) for d in dims)
    pairs = (mine.join(theirs, F.col("p.cell") == F.col("q.cell")).where((F.col("p.group") <= F.col("q.group")) & (gap <= width ** 2 + 1e-9))
             .select(F.col("p.group").alias("low"), F.col("q.group").alias("high")).distinct())
    pairs = saved(pairs, "vector-pairs")
    sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("_group"))
    found = saved(order.select("id", "x", "n", "group").join(sides, F.col("group") == F.col("_group")).drop("_group")
                  .groupBy("low", "high").applyInArrow(_compare(similarity, axes), "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("_a")).agg(F.sum("n").alias("_n"))
    groups = components(found.where("a != b"), "vector-groups")
    return (ids.join(counts, F.col("vec_id") == F.col("_a"), "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("_n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
