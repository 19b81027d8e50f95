"""Embedding vectors as the operators on them read them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``id, x``, the components as 64-bit floats; one for each id.

    Vectors that are null, zero, or hold null or non-finite components are
    left out, as are rows with a null id.  If an id repeats, its smallest vector counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, out = [], []
            for i, x in enumerate(batch.column(1).to_pylist()):
                if x and None not in x:
                    x = np.array(x, float)
                    if np.isfinite(x).all() and x.any():
                        keep.append(i)
                        out.append(x.tobytes())
            yield pa.record_batch({"id": batch.column(0).take(pa.array(keep, pa.int64())), "x": pa.array(out, pa.binary())})
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).alias("_vector"))
    return rows.mapInArrow(run, "id long, x binary").groupBy("id").agg(F.min("x").alias("x"))


def matrix(column) -> np.ndarray:
    """The vectors of an Arrow column of ``usable_vectors``, one in each row."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), float).reshape(len(rows), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # very large or small components neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)
