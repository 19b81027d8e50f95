"""Token ids of a corpus in compressed, randomly readable shards.

The ids of all documents, each closed by an end id, form one long sequence in
ascending order of document ids.  It is stored as a Parquet table of blocks,
each holding whole documents, next to one table of id frequencies that all
blocks share.  A block is cut into segments; each segment's ids run through
``LANES`` interleaved range asymmetric numeral coders.  The coders' states at
the start of every segment are its checkpoint, and a CRC-32 guards its ids, so
any segment is decoded by itself and many are decoded at once.

Coding steps work on numpy arrays over the lanes of many segments.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labsieve.llm.tables import saved, shuffle_parts
from labsieve.llm.words import encode_pieces, text_slices

LANES = 32
SEGMENT = LANES * 256
# Frequencies of a table sum to 2 ** SCALE; a coder's state stays in [2 ** 31, 2 ** 63).
SCALE = 20
LOW = 31
# Ids of the documents that one block holds, unless a single document has more.
BLOCK = 1 << 18
END_ID = 1
# Pieces of text whose ids a worker keeps before it starts afresh.
MOST_KEPT = 600_000
# Pieces that are encoded together, and the mark between them: a control character between spaces.
TOGETHER, MARK = 1000, " \x01 "

BLOCKS = ("part int, before long, n long, doc_ids binary, lengths binary, "
          "words binary, word_counts binary, states binary, checks binary")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2 ** SCALE``, at least 1 for every id, so that a
    table also codes ids it has not counted."""
    room = (1 << SCALE) - len(counts)
    if room < 0:
        raise ValueError(f"at most {1 << SCALE} different ids can be coded")
    total = max(int(counts.sum()), 1)
    freqs = 1 + np.floor(counts.astype(np.float64) * (room / total)).astype(np.int64)
    freqs[np.argmax(freqs)] += (1 << SCALE) - freqs.sum()
    return freqs.astype(np.uint64)


def encode_segments(ids: np.ndarray, lengths: np.ndarray, freqs: np.ndarray):
    """``ids`` holds segments of the given lengths, one after another.

    Returns all output words (32 bits), their number for each segment, and
    the ``(segments, LANES)`` states from which decoding starts.
    """
    starts = np.concatenate(([0], np.cumsum(freqs)[:-1])).astype(np.uint64)
    n = len(lengths)
    begins = np.cumsum(lengths) - lengths
    states = np.full((n, LANES), 1 << LOW, np.uint64)
    lane = np.arange(LANES)
    steps = -(-int(lengths.max(initial=0)) // LANES)
    words, owners = [], []
    for step in range(steps - 1, -1, -1):
        at = step * LANES + lane
        live = at < lengths[:, None]
        symbol = ids[np.where(live, begins[:, None] + at, 0)]
        freq = freqs[symbol]
        full = live & (states >= (freq << np.uint64(63 - SCALE)))
        # The decoder reads lanes upwards, so they are written downwards.
        row, col = np.nonzero(full[:, ::-1])
        words.append((states[row, LANES - 1 - col] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        owners.append(row)
        states[full] >>= np.uint64(32)
        whole, rest = np.divmod(states, freq)
        states = np.where(live, (whole << np.uint64(SCALE)) + starts[symbol] + rest, states)
    owner = np.concatenate([*owners, np.zeros(0, int)])
    words = np.concatenate([*words, np.zeros(0, "<u4")])
    # Last written, first read.
    order = np.argsort(owner[::-1], kind="stable")
    return words[::-1][order], np.bincount(owner, minlength=n), states


def decode_segments(words: np.ndarray, counts: np.ndarray, states: np.ndarray, lengths: np.ndarray, freqs: np.ndarray,
                    symbols: np.ndarray) -> np.ndarray:
    """The ids that ``encode_segments`` was given; ``symbols`` names the id of each slot."""
    starts = np.concatenate(([0], np.cumsum(freqs)[:-1])).astype(np.uint64)
    begins, at = np.cumsum(lengths) - lengths, np.cumsum(counts) - counts
    states, out = states.copy(), np.zeros(lengths.sum(), np.uint32)
    words = np.append(words, np.zeros(LANES, "<u4")).astype(np.uint64)
    lane = np.arange(LANES)
    for step in range(-(-int(lengths.max(initial=0)) // LANES)):
        place = step * LANES + lane
        live = place < lengths[:, None]
        slot = states & np.uint64((1 << SCALE) - 1)
        symbol = symbols[slot]
        out[(begins[:, None] + place)[live]] = symbol[live]
        states = np.where(live, freqs[symbol] * (states >> np.uint64(SCALE)) + slot - starts[symbol], states)
        short = live & (states < np.uint64(1 << LOW))
        nth = np.cumsum(short, axis=1)
        source = (at[:, None] + nth - 1)[short]
        states[short] = (states[short] << np.uint64(32)) | words[source]
        at = at + nth[:, -1]
    return out


def _cut(total: int) -> np.ndarray:
    """The segment lengths of a block of ``total`` ids."""
    return np.diff(np.append(np.arange(0, total, SEGMENT), total))


@functools.lru_cache(1)
def _worker_state(tokenizer_json: str) -> tuple[Tokenizer, dict[str, bytes]]:
    # Spark keeps all cores busy already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer, {}


def _encode_together(tokenizer: Tokenizer, texts: list[str], kind: str) -> Iterator[bytes]:
    """The ids of each text.  Many short texts are encoded as one, with a mark
    after each, which is much faster; if texts hold the mark themselves, each
    is encoded alone."""
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    for at in range(0, len(texts), TOGETHER):
        part = texts[at:at + TOGETHER]
        ids = np.array(tokenizer.encode_batch_fast([MARK.join([*part, ""])], add_special_tokens=False)[0].ids, kind)
        ends = np.flatnonzero(ids == mark[0])
        if len(mark) == 1 and len(ends) == len(part):
            data, width = ids.tobytes(), ids.itemsize
            begins = np.append(0, ends[:-1] + 1)
            yield from [data[a:b] for a, b in zip((begins * width).tolist(), (ends * width).tolist())]
        else:
            yield from [np.array(e.ids, kind).tobytes() for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]


def token_ids(docs: DataFrame, id_col: str, text_col: str, tokenizer_file: str | None = None) -> DataFrame:
    """Rows ``doc_id, ids``: each text's ids and the end id, little-endian, 16-bit
    where the vocabulary allows.  Null counts as empty text.  The tokenizer must
    drop white space, as word tokenizers do."""
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as f:
        tokenizer_json = f.read()
    kind = _id_type(Tokenizer.from_str(tokenizer_json).get_vocab_size())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _worker_state(tokenizer_json)
        encode = lambda texts: _encode_together(tokenizer, texts, kind)
        for batch in text_slices(batches, "_text"):
            ids, at = encode_pieces(batch.column("_text"), known, encode, kind, MOST_KEPT)
            closed = np.insert(ids, at[1:], END_ID)
            at = at + np.arange(len(at))
            rows = [closed[a:b].tobytes() for a, b in zip(at, at[1:])]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(rows, pa.binary())})
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("_text")).mapInArrow(run, "doc_id long, ids binary")


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None) -> None:
    """Encodes ``docs`` into a new folder ``path`` with the tables ``blocks`` and ``frequencies``.

    Ties of ids are kept, in any order; rows with a null id come first.
    """
    spark = docs.sparkSession
    size = Tokenizer.from_file(tokenizer_file or default_tokenizer_file()).get_vocab_size()
    kind = _id_type(size)
    staged = saved(token_ids(docs, id_col, text_col, tokenizer_file), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=size)
        yield pa.record_batch({"id": pa.array(np.flatnonzero(total), pa.int32()), "n": pa.array(total[total > 0], pa.int64())})

    # One row for each id of the vocabulary at most.
    counted = staged.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[counted["id"].to_numpy()] = counted["n"].to_numpy()
    freqs = shared_frequencies(counts)
    spark.createDataFrame([(freqs.astype("<u4").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{path}/frequencies")

    # Every range of documents is one partition; its first position follows from the sizes of those before it.
    width = 2 if kind == "<u2" else 4
    placed = (staged.repartitionByRange(shuffle_parts(spark), F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, rows, held, before = [], [], 0, 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                docs.append(doc)
                rows.append(ids)
                held += len(ids) // width
                if held >= BLOCK:
                    yield _block(part, before, docs, rows, kind, freqs)
                    docs, rows, held, before = [], [], 0, before + held
        if docs:
            yield _block(part, before, docs, rows, kind, freqs)
    placed.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")


def _block(part: int, before: int, docs: list, rows: list[bytes], kind: str, freqs: np.ndarray) -> pa.RecordBatch:
    data = [np.frombuffer(r, kind) for r in rows]
    ids, lengths = np.concatenate(data).astype(np.uint32), np.array([len(d) for d in data], "<i8")
    segments = _cut(len(ids))
    words, counts, states = encode_segments(ids, segments, freqs)
    ends = np.cumsum(segments)
    checks = np.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, segments)], "<u4")
    numbers = np.array([-1 if d is None else d for d in docs], "<i8")
    blob = lambda x: pa.array([x.tobytes()], pa.binary())
    return pa.record_batch({
        "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()), "n": pa.array([len(ids)], pa.int64()), "doc_ids": blob(np.append(numbers, [d is None for d in docs]).astype("<i8")),
        "lengths": blob(lengths), "words": blob(words), "word_counts": blob(counts.astype("<i8")),
        "states": blob(states.astype("<u8")), "checks": blob(checks)})


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``doc_id, start, ids`` of the shards at ``path``: the ids of each
    document as little-endian unsigned 32-bit integers, and how many ids all
    documents before it have.  A segment whose ids don't match its checksum is an error."""
    freqs = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first()[0], "<u4").astype(np.uint64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = np.repeat(np.arange(len(freqs), dtype=np.uint32), freqs.astype(np.int64))
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], "<i8")
                segments = _cut(int(lengths.sum()))
                states = np.frombuffer(row["states"], "<u8").reshape(-1, LANES)
                ids = decode_segments(np.frombuffer(row["words"], "<u4"), np.frombuffer(row["word_counts"], "<i8"), states, segments, freqs, symbols)
                ends = np.cumsum(segments)
                if [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, segments)] != np.frombuffer(row["checks"], "<u4").tolist():
                    raise ValueError(f"block at id {row['start']}: ids don't match their checksum")
                docs, null = np.frombuffer(row["doc_ids"], "<i8").reshape(2, -1)
                ends = np.cumsum(lengths)
                yield pa.record_batch({
                    "doc_id": pa.array(docs, pa.int64(), mask=null.astype(bool)),
                    "start": pa.array(row["start"] + ends - lengths, pa.int64()),
                    "ids": pa.array([ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, lengths)], pa.binary())})

    blocks = spark.read.parquet(f"{path}/blocks")
    firsts, total = {}, 0
    for part, n in sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n")).collect())):
        firsts[part], total = total, total + n
    offsets = F.array(*[F.lit(firsts.get(p, 0)).cast("long") for p in range(max(firsts, default=0) + 1)])
    return blocks.withColumn("start", F.get(offsets, "part") + F.col("before")).drop("part", "before", "n").mapInArrow(decode, "doc_id long, start long, ids binary")
