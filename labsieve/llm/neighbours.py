"""Nearest neighbours by inner product, from shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert
curve, several times over.  Each query is compared with the intervals of each
curve around its own place, and its best finds merge.  The worst of them then
bounds what can still be missing: only intervals whose vectors can exceed it
are compared as well, so the result is exact.  The less the vectors cluster,
the fewer intervals that bound rules out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsieve.llm.tables import ranked, saved
from labsieve.llm.vectors import matrix, usable_vectors

CURVES = 2
CURVE_DIMS, CURVE_BITS = 6, 8
# Vectors in an interval of a curve, and intervals summarised for all tasks at most.
INTERVAL, SUMMARIES = 4096, 1024
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of integer points (one in each row), by
    undoing the curve's reflections and swaps bit by bit."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        for i in range(len(x)):
            set_ = (x[i] & q) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(set_, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = matrix(batch.column("x")) if batch.num_rows else np.zeros((0, 1))
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        columns = {"id": batch.column("id"), "x": batch.column("x")}
        for curve in range(CURVES):
            rng = np.random.default_rng(curve)
            axes = np.linalg.qr(rng.normal(size=(x.shape[1], min(CURVE_DIMS, x.shape[1]))))[0]
            places = 0.5 + 0.4 * (x @ axes) + rng.uniform(-0.1, 0.1, axes.shape[1])
            columns[f"key{curve}"] = pa.array(hilbert_keys((places.clip(0, 0.999) * (1 << CURVE_BITS)).astype(int), CURVE_BITS))
        yield pa.record_batch(columns)


def _nearest(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best of each query, which are at most ``k`` and ties of the last."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        row, col = np.nonzero(scores >= least[:, None])
    else:
        row, col = np.nonzero(np.isfinite(scores))
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    keep = (nth < k) & np.isfinite(scores[row, col])
    row, col = row[keep], col[keep]
    return pa.table({"query_id": queries[row], "vec_id": ids[col], "score": scores[row, col]})


def _compare(k: int):
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, x = table["id"].to_numpy(), matrix(table["x"])
        found = [_nearest(np.zeros(0, int), np.zeros(0, int), np.zeros((0, 0)), k)]
        ours, theirs = np.flatnonzero(asks), np.flatnonzero(~asks)
        for at in range(0, len(ours) if len(theirs) else 0, 256):
            q = ours[at:at + 256]
            scores = x[q] @ x[theirs].T
            scores[ids[q][:, None] == ids[theirs]] = -np.inf
            found.append(_nearest(ids[q], ids[theirs], scores, k))
        return pa.concat_tables(found)
    return run


def _search(vectors: DataFrame, asked: DataFrame, k: int, purpose: str) -> DataFrame:
    """The best of every query within each interval it was sent to.  Queries of an
    interval are dealt to several tasks where they are many."""
    sizes = saved(asked.groupBy("interval").agg(F.ceil(F.count("*") / INTERVAL).cast("int").alias("parts")), purpose + "-sizes")
    data = vectors.join(sizes, "interval").select("interval", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "x", F.lit(False).alias("asks"))
    queries = asked.join(sizes, "interval").select("interval", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "x", F.lit(True).alias("asks"))
    return saved(data.unionAll(queries).groupBy("interval", "part").applyInArrow(_compare(k), FOUND), purpose)


def _best(found: DataFrame, k: int) -> DataFrame:
    """A row for each query with its ``k`` best different finds, best first."""
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    listed = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score")))
    return pairs.groupBy("query_id").agg(F.slice(listed, 1, k).alias("best"))


def nearest_vectors(vectors: DataFrame, asks: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each vector whose ``id`` meets the SQL condition ``asks``, the ``k`` others
    with the largest inner product: rows ``query_id, rank, vec_id, score``, with ties to the smaller id.

    Vectors that are null, zero, or hold null or non-finite components take no
    part; all others must have the same length.  Of repeated ids the smallest vector counts.
    """
    keyed = saved(usable_vectors(vectors, id_col, vector_col).mapInArrow(_keys, "id long, x binary, " + ", ".join(f"key{c} long" for c in range(CURVES))), "curve-keys")
    found, curves = None, []
    for curve in range(CURVES):
        placed = ranked(keyed.select("id", "x", f"key{curve}"), [f"key{curve}", "id"], "n", f"curve-{curve}").withColumn("interval", (F.col("n") / INTERVAL).cast("long"))
        curves.append(placed)
        # The half of an interval in which a query lies decides which neighbour it also sees.
        other = F.col("interval") + F.when(F.col("n") % INTERVAL < INTERVAL // 2, -1).otherwise(1)
        asked = placed.where(asks).select("id", "x", F.explode(F.array("interval", other)).alias("interval"))
        finds = _search(placed.select("interval", "id", "x"), asked, k, f"curve-finds-{curve}")
        found = finds if found is None else found.unionAll(finds)
    best = saved(_best(found, k), "curve-best")

    # Intervals of the first curve, joined to at most SUMMARIES stretches, each in a ball around its mean.
    first = curves[0]
    span = first.agg(F.coalesce(F.max("interval"), F.lit(0))).first()[0] // SUMMARIES + 1
    stretch = (F.col("interval") / span).cast("long")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, own = matrix(batch.column("x")) if batch.num_rows else np.zeros((0, 1)), batch.column("stretch").to_numpy()
            for s in np.unique(own):
                yield pa.record_batch({"stretch": pa.array([s] * x.shape[1]), "at": pa.array(np.arange(x.shape[1])), "sum": pa.array(x[own == s].sum(axis=0))})
    means = (first.select("x", stretch.alias("stretch")).mapInArrow(total, "stretch long, at long, sum double").groupBy("stretch", "at").agg(F.sum("sum").alias("sum"))
             .join(F.broadcast(first.groupBy(stretch.alias("stretch")).agg(F.count("*").alias("size"))), "stretch")
             .select("stretch", "at", F.col("sum") / F.col("size")).orderBy("stretch", "at").toArrow())
    if not means.num_rows:
        return first.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    centres = means.column(2).to_numpy().reshape(len(set(means["stretch"].to_pylist())), -1)

    def distance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("stretch").to_numpy()
            far = np.linalg.norm(matrix(batch.column("x")) - centres[own], axis=1) if batch.num_rows else np.zeros(0)
            yield pa.record_batch({"stretch": batch.column("stretch"), "far": pa.array(far)})
    radii = dict(map(tuple, first.select("x", stretch.alias("stretch")).mapInArrow(distance, "stretch long, far double").groupBy("stretch").agg(F.max("far")).collect()))
    reach = np.array([radii[s] for s in range(len(centres))])

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x")) if batch.num_rows else np.zeros((0, centres.shape[1]))
            most = x @ centres.T + np.linalg.norm(x, axis=1)[:, None] * reach + 1e-9
            row, s = np.nonzero(most >= batch.column("least").to_numpy()[:, None])
            yield pa.record_batch({"id": batch.column("id").take(pa.array(row)), "x": batch.column("x").take(pa.array(row)), "stretch": pa.array(s)})
    least = best.select("query_id", F.when(F.size("best") < k, float("-inf")).otherwise(F.col("best")[k - 1]["score"]).alias("least"))
    asked = (first.where(asks).join(least, F.col("id") == F.col("query_id"), "left").select("id", "x", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
             .mapInArrow(missing, "id long, x binary, stretch long")
             .select("id", "x", F.explode(F.sequence(F.col("stretch") * span, F.col("stretch") * span + span - 1)).alias("interval")))
    rest = _search(first.select("interval", "id", "x"), asked, k, "curve-rest")
    return (_best(found.unionAll(rest), k).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score")))
