"""Groups of near-copies among documents, by order MinHash and banded alignment.

A document's shingles (five consecutive words, numbered where one occurs more
than once) are hashed in several ways; of each way the ``ORDERED`` smallest are
kept in the order in which they stand in the text.  Two texts share such an
entry only if they hold the same shingles in the same order, which follows
their edit similarity rather than their common words.

Documents that share an entry are compared with two documents of that entry,
never with all of them: a banded alignment of their words counts the edits.
Where that leaves an entry with documents of several groups, say because all
of them hold one long passage, its documents are filed again by more of their
smallest shingles, until every entry is settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsieve.llm.tables import components, saved
from labsieve.llm.words import ALNUM, mix, range_hashes, split_words, text_slices, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
ENTRIES = 20
ORDERED = 2
# An unsettled entry is filed again by every number of shingles up to so many times as many.
FINER = 4
# Documents that one task compares with the same document in one go.
SHARE = 64
# Cells of an alignment step: pairs times band.
CELLS = 1 << 16
USED = np.uint64(2**64 - 1)
# Bytes of text that a task works on at once.
SLICE = 1 << 20


def _shingles(codes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-numbered shingle hashes and where those of each text start.
    A text with fewer words than a shingle has one shingle of all its words."""
    counts = np.diff(offsets)
    per_doc = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.cumsum(per_doc) - per_doc
    doc = np.repeat(np.arange(len(counts)), per_doc)
    start = offsets[doc] + np.arange(len(doc)) - begins[doc]
    hashes = range_hashes(codes, start, np.minimum(start + size, offsets[doc + 1]))
    own = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = np.concatenate(([False], own[order][1:] == own[order][:-1]))
    at = np.arange(len(order))
    nth = np.zeros(len(order), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return mix(hashes + nth), begins


def _sketches(hashes: np.ndarray, begins: np.ndarray, least: int = ORDERED, most: int = ORDERED, entries: int = ENTRIES) -> np.ndarray:
    """``(texts, entries, most - least + 1)`` hashes of the ``least`` to ``most`` smallest shingles in text order."""
    place_bits = np.uint64(24)
    mask = np.uint64((1 << 24) - 1)
    lengths = np.diff(np.append(begins, len(hashes)))
    place = (np.arange(len(hashes)) - np.repeat(begins, lengths)).astype(np.uint64) & mask
    rng = np.random.default_rng(5)
    out = np.empty((len(begins), entries, most - least + 1), np.uint64)
    for k in range(entries):
        values = hashes * (rng.integers(0, 2**63, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values = (values & ~mask) | place
        picked = []
        for ordered in range(1, most + 1):
            smallest = np.minimum.reduceat(values, begins)
            picked.append(smallest)
            at = np.where(smallest == USED, 0, smallest & mask).astype(np.int64)  # a short text runs out of shingles
            values[begins + at] = USED
            if ordered < least:
                continue
            inorder = np.stack(picked, 1)
            inorder = np.take_along_axis(inorder, np.argsort(inorder & mask, axis=1), 1) >> place_bits
            entry = np.full(len(begins), k + 1, np.uint64)
            for column in inorder.T:
                entry = mix(entry * np.uint64(31) + column)
            out[:, k, ordered - least] = entry
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "_text", SLICE):
        words = split_words(batch.column("_text"), ALNUM, lower=True)
        codes = word_hashes(words)
        some = np.flatnonzero(np.diff(words.offsets))
        if not len(some):
            continue
        hashes, begins = _shingles(codes, words.offsets, SHINGLE)
        sketches = _sketches(hashes, begins[some])[:, :, 0].view(np.int64)
        content = range_hashes(codes, words.offsets[some], words.offsets[some + 1])
        # Each entry alone, and together with the next: where unrelated texts
        # share an entry, say through a common passage, the pair still tells them apart.
        both = mix(sketches.view(np.uint64) * np.uint64(3) + np.roll(sketches, 1, axis=1).view(np.uint64)).view(np.int64)
        keys = np.concatenate((sketches, both), 1)
        yield pa.record_batch({
            "doc": batch.column("_id").take(pa.array(some)), "content": pa.array(content.view(np.int64)),
            "keys": pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))})


def _sketch_again(least: int, most: int):
    """Keys of the unsettled ``_entries`` of each text by ``least`` to ``most`` shingles.
    Texts with no more than ``least`` shingles, which the last keys held completely, are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text", SLICE):
            words = split_words(batch.column("_text"), ALNUM, lower=True)
            hashes, begins = _shingles(word_hashes(words), words.offsets, SHINGLE)
            more = np.diff(np.append(begins, len(hashes))) > least
            entries = batch.column("_entries").to_pylist()
            doc = np.repeat(np.arange(len(entries)), [len(e) if m else 0 for e, m in zip(entries, more)])
            if not len(doc):
                continue
            entry = np.concatenate([e for e, m in zip(entries, more) if m]).astype(np.int64)
            some = np.flatnonzero(np.diff(words.offsets))
            keys = _sketches(hashes, begins[some], least, most, 2 * ENTRIES)[np.searchsorted(some, doc), entry].view(np.int64)
            yield pa.record_batch({
                "doc": batch.column("_id").take(pa.array(doc)), "entry": pa.array(entry, pa.int32()),
                "keys": pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))})
    return run


def edits(ours: list[np.ndarray], theirs: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """The edit distance of each pair of word sequences, or more than ``most``
    where it exceeds that.  The band around the diagonal doubles until the
    distance found fits inside it, which proves it."""
    out = np.empty(len(ours), np.int64)
    pairs = []
    for i, (a, b) in enumerate(zip(ours, theirs)):
        n = min(len(a), len(b))
        off = np.flatnonzero(a[:n] != b[:n])
        head = off[0] if len(off) else n
        a, b = a[head:], b[head:]
        n = min(len(a), len(b))
        off = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
        tail = off[0] if len(off) else n
        a, b = a[:len(a) - tail], b[:len(b) - tail]
        out[i] = max(len(a), len(b))
        if len(a) and len(b) and out[i] > 1:
            # Words without a partner each take an edit.
            left, n_left = np.unique(a, return_counts=True)
            right, n_right = np.unique(b, return_counts=True)
            _, x, y = np.intersect1d(left, right, True, return_indices=True)
            least = out[i] - np.minimum(n_left[x], n_right[y]).sum()
            if least > most[i]:
                out[i] = least
            else:
                pairs.append((i, a, b) if len(a) <= len(b) else (i, b, a))
    band = 8
    while pairs:
        pairs.sort(key=lambda p: len(p[1]))
        again, step = [], max(1, CELLS // (2 * band + 1))
        for at in range(0, len(pairs), step):
            group = pairs[at:at + step]
            for pair, distance in zip(group, _banded([p[1] for p in group], [p[2] for p in group], band)):
                i = pair[0]
                if distance <= band:
                    out[i] = distance
                elif band >= most[i]:
                    out[i] = max(most[i] + 1, band + 1)
                else:
                    again.append(pair)
        pairs, band = again, band * 2
    return out


def _banded(ours: list[np.ndarray], theirs: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distances along the band ``|j - i| <= band``; larger ones come out too large."""
    n, m = np.array([len(a) for a in ours]), np.array([len(b) for b in theirs])
    width = 2 * band + 1
    a = np.zeros((len(n), n.max()), np.uint64)
    b = np.zeros((len(n), max(n.max(), m.max()) + 2 * width), np.uint64)
    for i, (x, y) in enumerate(zip(ours, theirs)):
        a[i, :len(x)], b[i, band:band + len(y)] = x, y
    shift = np.arange(width, dtype=np.int32)
    row = np.where(shift >= band, shift - band, 1 << 20).astype(np.int32) * np.ones((len(n), 1), np.int32)
    out = np.full(len(n), 1 << 20, np.int64)
    for i in range(1, n.max() + 1):
        # Cell k of row i stands for the first i words against the first i - band + k words.
        new = row + (a[:, i - 1:i] != b[:, i - 1:i - 1 + width])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        if i <= band:
            new[:, :band - i] = 1 << 20
            new[:, band - i] = i
        row = np.minimum.accumulate(new - shift, axis=1) + shift
        done = np.flatnonzero(n == i)
        if len(done):
            k = m[done] - i + band
            inside = k < width
            out[done[inside]] = row[done[inside], k[inside]]
    return out


def _compare(similarity: float):
    """Compares every text with the one that leads its group; the leader comes first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, leader_words = None, None
        for batch in text_slices(batches, "_text", SLICE):
            words = split_words(batch.column("_text"), ALNUM, lower=True)
            codes = word_hashes(words)
            docs, leaders = batch.column("doc").to_pylist(), batch.column("leader").to_pylist()
            pairs, ours, theirs = [], [], []
            for i, (doc, its) in enumerate(zip(docs, leaders)):
                own = codes[words.offsets[i]:words.offsets[i + 1]]
                if doc == its:
                    leader, leader_words = doc, own.copy()
                elif leader == its:
                    pairs.append((doc, its))
                    ours.append(own)
                    theirs.append(leader_words)
            longest = np.array([max(len(a), len(b)) for a, b in zip(ours, theirs)], np.int64)
            most = np.floor(longest * (1 - similarity) + 1e-9).astype(np.int64)
            linked = [p for p, near in zip(pairs, edits(ours, theirs, most) <= most) if near]
            yield pa.record_batch({"a": pa.array([p[0] for p in linked], pa.int64()), "b": pa.array([p[1] for p in linked], pa.int64())})
    return run


def _compared(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The links ``a, b`` among ``pairs`` of a document and its leader."""
    shares = pairs.withColumn("share", F.pmod(F.xxhash64("doc"), F.lit(1 << 20)).cast("int"))
    sizes = saved(pairs.groupBy("leader").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("parts")), "near-copies-leaders", narrow=True)
    rows = (shares.join(sizes, "leader").select("doc", "leader", F.pmod("share", "parts").alias("part"))
            .unionAll(sizes.select(F.col("leader").alias("doc"), "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))))
    compared = (texts.join(saved(rows, "near-copies-rows", narrow=True), F.col("_id") == F.col("doc"))
                .select("doc", "leader", "part", "_text", (F.col("doc") != F.col("leader")).alias("_later"))
                .repartition("leader", "part").sortWithinPartitions("leader", "part", "_later"))
    return saved(compared.mapInArrow(_compare(similarity), "a long, b long"), "near-copies-links", narrow=True)


def _grouped(filed: DataFrame, groups: DataFrame) -> DataFrame:
    """``filed`` with the group that each document is in so far."""
    return filed.join(groups, F.col("doc") == F.col("node"), "left").withColumn("group", F.coalesce("component", "doc")).drop("node", "component")


def _unsettled(filed: DataFrame, groups: DataFrame) -> DataFrame | None:
    """``_doc, _entries``: where documents share a key with others of another
    group and were not all compared with each other, as up to three are; None if nowhere."""
    filed = saved(_grouped(filed, groups), "near-copies-grouped", narrow=True)
    mixed = filed.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("n > 3 AND low < high")
    mixed = saved(mixed.select("key"), "near-copies-mixed", narrow=True)
    if mixed.isEmpty():
        return None
    return saved(filed.join(mixed, "key").groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("entry").alias("_entries")), "near-copies-unsettled", narrow=True)


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Rows ``doc_id, group_id`` for every distinct id of ``docs``: documents
    connected by texts whose word edits are at most ``1 - similarity`` of the
    longer one share the smallest id among them.

    Words are compared without case (A-Z) and punctuation.  Texts that are null
    or have no word are in a group of their own, as are rows with a null id, which are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    sketches = saved(texts.where(F.col("_text").isNotNull()).mapInArrow(_sketch, "doc long, content long, keys array<long>"), "near-copies-sketches")
    # Equal contents stand for each other; only one of them is compared with others.
    contents = saved(sketches.groupBy("content").agg(F.min("doc").alias("first")), "near-copies-contents", narrow=True)
    members = saved(sketches.select("doc", "content").join(contents, "content").select("doc", "first"), "near-copies-members", narrow=True)
    firsts = members.where("doc = first").select(F.col("doc").alias("_first")).distinct()
    filed = sketches.join(firsts, F.col("doc") == F.col("_first"), "left_semi").select("doc", F.posexplode("keys").alias("entry", "key"))
    # Most keys belong to a single document and lead nowhere.
    shared = saved(filed.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("key"), "near-copies-shared", narrow=True)
    filed = saved(filed.join(shared, "key", "left_semi").withColumn("group", F.col("doc")), "near-copies-keys", narrow=True)
    last, ordered = filed.where(F.col("entry") < ENTRIES).drop("group"), ORDERED
    pairs = links = None
    while True:
        # Each key is led by a document of its smallest and by one of its largest group.
        member = F.struct("group", "doc")
        leads = saved(filed.groupBy("key").agg(F.min(member).alias("low"), F.max(member).alias("high")).where("low.group < high.group"), "near-copies-leads", narrow=True)
        led = filed.join(leads, "key").select("doc", "group", F.explode(F.array("low", "high")).alias("lead")).where("group != lead.group")
        led = led.select(F.greatest("doc", "lead.doc").alias("doc"), F.least("doc", "lead.doc").alias("leader")).distinct()
        led = saved(led if pairs is None else led.join(pairs, ["doc", "leader"], "left_anti"), "near-copies-pairs", narrow=True)
        pairs = led if pairs is None else pairs.unionAll(led)
        found = _compared(texts, led, similarity)
        links = found if links is None else links.unionAll(found)
        groups = components(links, "near-copies-groups")
        unsettled = _unsettled(last, groups)
        if unsettled is None:
            break
        if ordered == ORDERED:
            # Finer keys part some near-copies, too; a second hashing for each entry makes up for it.
            unsettled = unsettled.withColumn("_entries", F.concat("_entries", F.transform("_entries", lambda e: e + ENTRIES)))
        again = texts.join(unsettled, F.col("_id") == F.col("_doc")).select("_id", "_text", "_entries")
        again = saved(again.mapInArrow(_sketch_again(ordered, FINER * ordered), "doc long, entry int, keys array<long>").distinct(), "near-copies-finer", narrow=True)
        ordered *= FINER
        last = again.select("doc", "entry", F.element_at("keys", -1).alias("key"))
        filed = saved(_grouped(again.select("doc", F.explode("keys").alias("key")), groups), "near-copies-keys", narrow=True)
    found = members.join(groups, F.col("first") == F.col("node"), "left").groupBy("doc").agg(F.min(F.coalesce("component", "first")).alias("_group"))
    return (texts.select("_id").distinct().join(found, F.col("_id") == F.col("doc"), "left")
            .select(F.col("_id").alias("doc_id"), F.coalesce("_group", "_id").alias("group_id")))
