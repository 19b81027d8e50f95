"""Removing passages that earlier documents already hold.

Every window of ``WINDOW`` consecutive words that also starts in a document
with a smaller id is removed; the first document keeps its copy.

Every window is hashed, and equal 64-bit hashes of all its words alone decide
which repeat.  Recompression chooses where Spark gathers them, so that
neighbouring windows travel together.  Each round gives runs of equal
symbols, then pairs of adjacent symbols, a name that depends only on their
content, so equal passages get equal symbols except near their ends.  How many
words around a symbol decide its name is tracked exactly; a window is filed
under a symbol that its own words decide, hence under the same one wherever
it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from labsieve.llm.tables import saved, shuffle_parts, without
from labsieve.llm.words import NOT_SPACE, mix, range_hashes, split_words, text_slices, word_hashes

WINDOW = 13
# Rounds of pair naming; a window seldom decides symbols of later rounds.
PAIR_ROUNDS = 3
# Bytes of text whose windows a task files at once: each takes many times that in hashes and symbols.
FILED_TOGETHER = 1 << 20
FILED = "bucket int, hashes binary, docs binary, at binary, counts binary"


def _named(names: np.ndarray, low: np.ndarray, high: np.ndarray, same: np.ndarray, turn: int):
    """One round: names runs of equal symbols (turn 0) or pairs of adjacent symbols.

    ``low:high`` are the words that decide each symbol; ``same[i]`` says that
    symbols ``i`` and ``i + 1`` are of one document.  At a document's edge the
    deciding range reaches one word beyond it, which no window covers.
    """
    n = len(names)
    before = np.concatenate(([-1], low[:-1]))
    before[1:] = np.where(same, before[1:], low[1:] - (turn == 0))
    after = np.concatenate((high[1:], [high[-1] + (turn == 0)]))
    after[:-1] = np.where(same, after[:-1], high[:-1] + (turn == 0))
    if turn == 0:
        first = np.concatenate(([True], (names[1:] != names[:-1]) | ~same))
        begin = np.flatnonzero(first)
        end = np.concatenate((begin[1:], [n]))
        length = end - begin
        new = np.where(length > 1, mix(names[begin] + length.astype(np.uint64)), names[begin])
        return new, before[begin], after[end - 1], same[end[:-1] - 1]
    # A bit of each name puts it left or right; a left symbol joins a right one after it.
    right = (mix(names + np.uint64(turn)) >> np.uint64(63)).astype(bool)
    joins = ~right[:-1] & right[1:] & same
    begin = np.flatnonzero(np.concatenate(([True], ~joins)))
    end = np.concatenate((begin[1:], [n]))
    pair = end - begin == 2
    last = end - 1
    new = np.where(pair, mix(names[begin] * np.uint64(3) + names[last]), names[begin])
    low2 = np.where(pair | ~right[begin], low[begin], before[begin])
    high2 = np.where(pair | right[begin], high[last], after[last])
    return new, low2, high2, same[end[:-1] - 1]


def _symbol_of_windows(codes: np.ndarray, offsets: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
    """For each window start, the hash of the words that decide its symbol."""
    n = len(codes)
    same = np.ones(n - 1, bool)
    edges = offsets[1:-1]
    same[edges[(edges > 0) & (edges < n)] - 1] = False
    place = np.arange(n)
    levels = [(codes, place, place + 1)]
    names, low, high, same = _named(codes, place, place + 1, same, turn=0)
    for turn in range(1, PAIR_ROUNDS + 1):
        names, low, high, same = _named(names, low, high, same, turn)
        levels.append((names, low, high))
    out = np.zeros(len(windows), np.uint64)
    left = np.arange(len(windows))
    for names, low, high in reversed(levels):
        at = windows[left]
        first = np.cumsum(np.bincount(low + 1, minlength=n + 2))[at]
        stop = np.cumsum(np.bincount(high, minlength=n + 2))[at + size]
        best, which = np.full(len(at), 2**64 - 1, np.uint64), np.full(len(at), -1)
        rank = mix(names)
        alive = np.flatnonzero(first < stop)
        step = 0
        while len(alive):
            k = first[alive] + step
            better = (rank[k] < best[alive]) | (which[alive] < 0)
            best[alive[better]], which[alive[better]] = rank[k[better]], k[better]
            step += 1
            alive = alive[first[alive] + step < stop[alive]]
        found = which >= 0
        out[left[found]] = range_hashes(codes, np.maximum(low, 0), high.clip(max=n))[which[found]]
        left = left[~found]
        if not len(left):
            break
    return out


def _flag_later(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows also occur in a smaller document; which are of the smallest one."""
    order = np.argsort(hashes)
    first = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0)))
    smallest = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(order))))
    later = np.empty(len(order), bool)
    later[order] = docs[order] > smallest
    return later


def _file_windows(size: int, buckets: int):
    """Files the windows of documents ``_id, _text`` under buckets of symbols.

    Windows that repeat within the same slice are settled at once; so however
    many documents share a passage, each slice sends it once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text", FILED_TOGETHER):
            words = split_words(batch.column("_text"), NOT_SPACE)
            counts = np.diff(words.offsets)
            per_doc = np.maximum(counts - size + 1, 0)
            if not per_doc.sum():
                continue
            doc = np.repeat(np.arange(len(counts)), per_doc)
            at = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            place = words.offsets[doc] + at
            codes = word_hashes(words)
            hashes = range_hashes(codes, place, place + size)
            ids = batch.column("_id").to_numpy(zero_copy_only=False)[doc]
            later = _flag_later(hashes, ids)
            bucket = (_symbol_of_windows(codes, words.offsets, place, size) % np.uint64(buckets)).astype(np.int64)
            bucket[later] = buckets + ids[later] % buckets  # settled: on their way back to their document
            order = np.argsort(bucket, kind="stable")
            yield _packed(bucket[order], hashes[order], ids[order], at[order], buckets)
    return run


def _packed(bucket, hashes, ids, at, buckets) -> pa.RecordBatch:
    """One row for each bucket; consecutive windows of a document share an entry."""
    new = np.flatnonzero(np.concatenate(([True], (np.diff(bucket) != 0) | (np.diff(ids) != 0) | (np.diff(at) != 1))))
    run = np.diff(np.append(new, len(at)))
    rows = np.flatnonzero(np.concatenate(([True], np.diff(bucket) != 0)))
    ends = np.append(rows[1:], len(bucket))
    runs = np.searchsorted(new, np.append(rows, len(bucket)))
    ids, at, run = ids[new].astype("<i8"), at[new].astype("<i4"), run.astype("<i4")
    settled = bucket[rows] >= buckets
    return pa.record_batch({
        "bucket": pa.array(bucket[rows], pa.int32()),
        "hashes": pa.array([b"" if s else hashes[a:b].tobytes() for a, b, s in zip(rows, ends, settled)], pa.binary()),
        "docs": pa.array([ids[a:b].tobytes() for a, b in zip(runs, runs[1:])], pa.binary()),
        "at": pa.array([at[a:b].tobytes() for a, b in zip(runs, runs[1:])], pa.binary()),
        "counts": pa.array([run[a:b].tobytes() for a, b in zip(runs, runs[1:])], pa.binary())})


def _judge_bucket(table: pa.Table) -> pa.Table:
    """The repeated windows of one bucket: a row for each document, with the
    first and the number of each stretch of them."""
    joined = {c: b"".join(table.column(c).to_pylist()) for c in ("hashes", "docs", "at", "counts")}
    docs, at, counts = (np.frombuffer(joined[c], k) for c, k in (("docs", "<i8"), ("at", "<i4"), ("counts", "<i4")))
    if joined["hashes"]:
        ids = np.repeat(docs, counts)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(at, counts)
        later = _flag_later(np.frombuffer(joined["hashes"], "<u8"), ids)
        docs, at, counts = ids[later], place[later], np.ones(later.sum(), "<i4")
    order = np.lexsort((at, docs))
    docs, spans = docs[order], np.stack((at[order], counts[order]), 1).astype("<i4")
    first = np.flatnonzero(np.concatenate(([True], np.diff(docs) != 0))) if len(docs) else np.zeros(0, int)
    return pa.table({"doc": pa.array(docs[first], pa.int64()),
                     "spans": pa.array([spans[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(docs)))], pa.binary())})


def _cut(size: int, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            words = split_words(batch.column(text), NOT_SPACE)
            counts = np.diff(words.offsets)
            depth = np.zeros(words.offsets[-1] + 1, np.int64)
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                for part in spans or ():
                    at, n = np.frombuffer(part, "<i4").reshape(-1, 2).T.astype(np.int64) + [[words.offsets[i]], [size - 1]]
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + n, -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.offsets[:-1]) * (counts > 0)
            # A removed word goes with the white space up to the next word.
            until = np.append(words.starts[1:], len(words.data))
            last = words.offsets[1:][counts > 0] - 1
            until[last] = words.texts[1:][counts > 0]
            keep = np.zeros(len(words.data) + 1, np.int64)
            np.add.at(keep, words.starts[gone], 1)
            np.add.at(keep, until[gone], -1)
            keep = np.cumsum(keep[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(keep)))[words.texts]
            data = words.data[keep].tobytes()
            nulls = batch.column(text).is_null().to_pylist()
            texts = pa.array([None if x else data[a:b] for a, b, x in zip(left, left[1:], nulls)], pa.binary()).cast(pa.string())
            cols = {c: batch.column(c) for c in batch.schema.names if c != "_spans"}
            yield pa.record_batch(cols | {text: texts, "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``docs`` without words covered by a window of ``size`` words that also
    starts in a document with a smaller id.

    Adds ``n_words`` and ``n_removed``, replacing columns of those names.
    Layout between kept words stays.  A null text stays null with no words; a
    text shorter than a window stays whole; rows with a null id stay whole
    and remove nothing from others; rows that repeat an id count as one document.
    """
    docs = without(docs, ["n_words", "n_removed", "_spans", "_doc"])
    buckets = 4 * shuffle_parts(docs.sparkSession)
    filed = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
             .mapInArrow(_file_windows(size, buckets), FILED))
    spans = saved(filed.groupBy("bucket").applyInArrow(_judge_bucket, "doc long, spans binary"), "repeated-passages")
    spans = spans.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("spans").alias("_spans"))
    marked = docs.join(spans, F.col(id_col) == F.col("_doc"), "left").drop("_doc")
    added = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return marked.mapInArrow(_cut(size, text_col), StructType(docs.schema.fields + added))
