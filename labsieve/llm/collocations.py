"""Phrases whose words stand together more often than alone.

Words are numbered by frequency, and texts become sequences of these numbers.
A phrase of two words is a pair of numbers: a cell in a table of all pairs.  The
tile of the most frequent words is counted in place, by its address; the other
tiles are nearly empty, so their cells are sorted and counted as coordinates.
Pairs that are frequent enough are numbered in turn.  Two that overlap in all but
their first and last word form the next longer phrase, again as a pair of
numbers, so every length is counted alike.  A phrase can't be frequent unless its parts are,
which loses nothing and keeps each table small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from labsieve.llm.tables import ranked, saved
from labsieve.llm.words import mix, split_words, text_slices

MOST_WORDS = 4
LEAST_COUNT = 30
# A phrase is dropped if a longer one that holds it has at least this percentage of its occurrences.
COVERED = 80
SCORE_SCALE = 2_000_000
UNKNOWN = "und"
# Texts of so many bytes are numbered together.
PART_BYTES = 4 << 20
# The side of the tile that is counted by address.
TILE = 1024
# Bits of the filter that tells tasks which pairs may be frequent: 8 MB, however many pairs there are.
FILTER_BITS = 1 << 26
# Groups that a language's phrases are first ranked in.
RANK_GROUPS = 256

# Marks that end a piece; phrases don't go across them.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True
WORD = ~PIECE_ENDS
WORD[list(b" \t")] = False


def _numbered_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The texts' words as numbers, with -1 between pieces; the distinct words; and how often each occurs."""
    words = split_words(texts, WORD, lower=True)
    if not len(words.starts):
        return np.zeros(0, np.int32), pa.array([], pa.large_string()), np.zeros(0, np.int64)
    letters = words.data[WORD[words.data]]
    offsets = np.append(0, np.cumsum(words.ends - words.starts))
    coded = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int32)
    piece = np.cumsum(PIECE_ENDS[words.data])[words.starts] + np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    return np.insert(numbers, np.flatnonzero(np.diff(piece)) + 1, -1), coded.dictionary, np.bincount(numbers)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", PART_BYTES):
        for lang in batch.column("lang").unique().to_pylist():
            numbers, words, counts = _numbered_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
            if len(counts):
                yield pa.record_batch({"lang": pa.array([lang]), "numbers": pa.array([numbers.tobytes()]), "words": pa.array([words.to_pylist()]),
                                       "counts": pa.array([counts.tolist()]), "n_words": pa.array([int(counts.sum())])})


def _codes(sequence: pa.BinaryScalar, size: int) -> np.ndarray:
    """The cell of each number and the next in a table of ``size`` rows; -1 where either is missing."""
    numbers = np.frombuffer(sequence.as_buffer(), np.int32).astype(np.int64)
    left, right = numbers[:-1], numbers[1:]
    return np.where((left >= 0) & (right >= 0), left * size + right, -1)


def _places(codes: np.ndarray) -> np.ndarray:
    return (mix(codes.astype(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _filter_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = _places(batch.column("code").to_numpy())
        yield pa.record_batch({"at": pa.array(places >> 6), "bits": pa.array((np.uint64(1) << (places & 63).astype(np.uint64)).view(np.int64))})


def _frequent_filter(counted: DataFrame) -> np.ndarray:
    """A bit for each place that a frequent pair's hash falls on.  Other pairs may share a
    place, so the filter only spares work; it never decides.  Its size is fixed."""
    words = counted.select("code").mapInArrow(_filter_bytes, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(FILTER_BITS >> 6, np.int64)
    filled[words.column("at").to_numpy()] = words.column("bits").to_numpy()
    return filled.view(np.uint8)


def _maybe_frequent(size: int, shared: Broadcast):
    """``part, code`` for the distinct pairs of every sequence that the filter lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = shared.value
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("numbers")):
                codes = _codes(data, size)
                places = _places(codes)
                found = np.unique(codes[(codes >= 0) & (filled[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1)])
                for at in range(0, len(found), 100_000):
                    some = found[at:at + 100_000]
                    yield pa.record_batch({"part": pa.array(np.full(len(some), part)), "code": pa.array(some)})
    return run


def _count_pairs(size: int):
    """``code, n`` for the distinct pairs of every sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("numbers"):
                codes = _codes(data, size)
                codes = codes[codes >= 0]
                left, right = np.divmod(codes, size)
                dense = (left < TILE) & (right < TILE)
                tile = np.bincount(left[dense] * TILE + right[dense], minlength=0)
                cells = np.flatnonzero(tile)
                sparse, n = np.unique(codes[~dense], return_counts=True)
                found = np.concatenate((cells // TILE * size + cells % TILE, sparse))
                counts = np.concatenate((tile[cells], n))
                for at in range(0, len(found), 100_000):
                    some = slice(at, at + 100_000)
                    yield pa.record_batch({"code": pa.array(found[some]), "n": pa.array(counts[some])})
    return run


def _renumbered(size: int | None):
    """Puts the new numbers of frequent words or pairs in the places of the old ones."""
    def run(parts: pa.Table, frequent: pa.Table) -> pa.Table:
        if not parts.num_rows or not frequent.num_rows:
            return SEQUENCE.empty_table()
        data = parts.column("numbers")[0]
        old = np.frombuffer(data.as_buffer(), np.int32) if size is None else _codes(data, size)
        codes, ids = frequent.column("code").to_numpy(), frequent.column("id").to_numpy()
        order = np.argsort(codes)
        codes, ids = codes[order], ids[order]
        at = np.minimum(np.searchsorted(codes, old), len(codes) - 1)
        return pa.table([parts.column("part"), [np.where(codes[at] == old, ids[at], -1).astype(np.int32).tobytes()]], schema=SEQUENCE)
    return run


SEQUENCE = pa.schema([("part", pa.int64()), ("numbers", pa.binary())])


def _follow(sequences: DataFrame, frequent: DataFrame, size: int | None) -> DataFrame:
    frequent = frequent.withColumnRenamed("part", "_of")
    numbered = sequences.select("part", "numbers").groupBy("part").cogroup(frequent.groupBy("_of"))
    return saved(numbered.applyInArrow(_renumbered(size), "part long, numbers binary"), "phrase-sequences")


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT,
                      covered: int = COVERED) -> DataFrame:
    """Rows ``lang, phrase, a, l, r, n, score`` for phrases of 2 to ``most_words`` words in ``docs``.

    Words are runs without space or tab, lower-cased (A-Z); phrases stay within
    pieces of text that ``.,;:!?`` and line ends bound.  ``a`` counts a phrase's
    occurrences, at least ``least_count``.  Of its cuts in two, the one with the lowest
    ``score``, ``2,000,000 a / (l + r)`` without its fraction, is given, with the
    counts ``l`` and ``r`` of both parts.  A phrase is left out if a longer one
    around it has ``covered`` percent of its occurrences.  ``n`` counts the words of the language;
    texts without one are ``und``.  Null texts count as empty.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = saved(texts.mapInArrow(_parts, "lang string, numbers binary, words array<string>, counts array<long>, n_words long")
                  .withColumn("part", F.monotonically_increasing_id()), "phrase-texts")
    sizes = parts.groupBy("lang").agg(F.sum("n_words").alias("n"))

    words = parts.select("part", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "_w")).select("part", "lang", F.col("code").cast("long"), "_w.words", "_w.counts")
    frequent = words.groupBy("lang", F.col("words").alias("phrase")).agg(F.sum("counts").alias("a")).where(F.col("a") >= least_count)
    frequent = _by_frequency(frequent, ["lang", "phrase"])
    found = words.join(frequent.select("lang", F.col("phrase").alias("words"), "id"), ["lang", "words"]).select("part", "code", "id")
    sequences, size = _follow(parts, found, None), frequent.count()
    phrases = frequent.withColumns({"last": F.col("phrase"), "heads": F.array("a"), "tails": F.array("a")})

    results = []
    for length in range(2, most_words + 1):
        if size >= 1 << 31:
            raise ValueError(f"{size} frequent phrases of {length - 1} words are too many to pair; raise least_count")
        pairs = sequences.select("numbers").mapInArrow(_count_pairs(size), "code long, n long")
        counted = _by_frequency(pairs.groupBy("code").agg(F.sum("n").alias("a")).where(F.col("a") >= least_count), ["code"])
        longer = _joined(counted, phrases, size)
        if length > 2:
            results.append(_uncovered(phrases, counted, size, covered))
        if length < most_words:
            shared = sequences.sparkSession.sparkContext.broadcast(_frequent_filter(counted))
            asked = sequences.mapInArrow(_maybe_frequent(size, shared), "part long, code long")
            sequences = _follow(sequences, asked.join(counted.select("code", "id"), "code").select("part", "code", "id"), size)
        phrases, size = saved(longer, "phrases"), counted.count()
    results.append(phrases)
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return _scored(out).join(sizes, "lang").select("lang", "phrase", "a", "l", "r", "n", "score")


def _by_frequency(counted: DataFrame, ties: list[str]) -> DataFrame:
    """``counted`` with an ``id`` that numbers its rows from the most frequent on."""
    return ranked(counted.withColumn("_less", -F.col("a")), ["_less", *ties], "id", "phrase-numbers").drop("_less")


def _joined(pairs: DataFrame, phrases: DataFrame, size: int) -> DataFrame:
    """Each pair as a phrase, with how often its first and its last 1, 2, ... words occur."""
    left = phrases.select(F.col("id").alias("_left"), "lang", F.col("phrase").alias("_phrase"), "heads")
    right = phrases.select(F.col("id").alias("_right"), "last", "tails")
    return (pairs.join(left, F.expr(f"code div {size}L") == F.col("_left")).join(right, F.col("code") % size == F.col("_right"))
            .select("id", "a", "lang", F.concat_ws(" ", "_phrase", "last").alias("phrase"), "last",
                    F.array_append("heads", F.col("a")).alias("heads"), F.array_append("tails", F.col("a")).alias("tails")))


def _uncovered(phrases: DataFrame, longer: DataFrame, size: int, covered: int) -> DataFrame:
    """Phrases that no phrase with one word more covers; those with more words still are no more frequent."""
    around = longer.select(F.explode(F.array(F.expr(f"code div {size}L"), F.col("code") % size)).alias("_inner"), F.col("a").alias("_a"))
    hidden = phrases.join(around.groupBy("_inner").agg(F.max("_a").alias("_a")), F.col("id") == F.col("_inner")).where(F.col("_a") * 100 >= F.col("a") * covered)
    return phrases.join(hidden.select(F.col("id").alias("_hidden")), F.col("id") == F.col("_hidden"), "left_anti")


def _scored(phrases: DataFrame) -> DataFrame:
    wide = lambda c: c.cast("decimal(19,0)")
    cuts = F.transform(F.sequence(F.lit(1), F.size("heads") - 1), lambda k: F.struct(
        k.alias("k"), F.get("heads", k - 1).alias("l"), F.get("tails", F.size("tails") - k - 1).alias("r")))
    rows = phrases.select("lang", "phrase", "a", F.explode(cuts).alias("cut"))
    score = F.call_function("div", wide(F.col("a")) * F.lit(SCORE_SCALE).cast("decimal(19,0)"), wide(F.col("cut.l")) + wide(F.col("cut.r")))
    least = rows.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "cut")).alias("_least"))
    return least.select("lang", "phrase", "a", "_least.score", "_least.cut.l", "_least.cut.r")


def best_collocations(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, occurrences and text, with their ``rank``.

    Every language is first cut down in groups, so that no task ranks all its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = found.withColumn("_group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)))
    some = group.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_group").orderBy(*order))).where(F.col("rank") <= most)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most).drop("_group")
