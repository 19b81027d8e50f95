"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Splitting and hashing work on the bytes of a whole Arrow column, so a task
needs no Python object per word.  A word is a run of bytes of a given class;
the classes used here hold every byte of a multi-byte character, so a byte
class and the character class it stands for cut the same words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text that one step of a task works on; a longer text is one step.
SLICE_BYTES = 4 << 20
# Words that are hashed in one go.
HASHED_TOGETHER = 1 << 15

# Everything but space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Digits, ASCII letters and all characters beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

LETTER = np.zeros(256, bool)
LETTER[0x41:0x5B] = LETTER[0x61:0x7B] = True
# Marks that end words; an apostrophe may belong to one.
STOP = np.zeros(256, bool)
STOP[list(b'.,;:!?")')] = True

# A-Z to a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words ``offsets[i]:offsets[i + 1]`` are those of text ``i``; word ``w``
    is ``data[starts[w]:ends[w]]``; text ``i`` is ``data[texts[i]:texts[i + 1]]``."""

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each slice take about ``most`` bytes."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            begin = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, begin + most, "right")))
            yield batch.slice(at, end - at)
            at = end
    release_memory()


def release_memory() -> None:
    """Gives freed memory back to the system.  Spark keeps a worker after its
    task, and other tasks of the machine need what it no longer uses."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # in the GNU C library
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts; null counts as empty."""
    flat = texts.cast(pa.large_string())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    data = np.frombuffer(flat.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``codes[start:end]``, equal for equal sequences
    wherever they stand: differences of a running polynomial sum."""
    n = len(codes)
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * len(_powers[0]))
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            _powers[k] = np.full(size, base, np.uint64)
            _powers[k][0] = 1
            np.multiply.accumulate(_powers[k], out=_powers[k])
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * _powers[0][:n], out=sums[1:])
    out = (sums[ends] - sums[starts]) * _powers[1][starts]
    return mix(out + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """A hash of each word.  Only some words are hashed at a time, since that
    takes many times the memory of their bytes."""
    out = np.empty(len(words.starts), np.uint64)
    for at in range(0, len(out), HASHED_TOGETHER):
        starts, ends = words.starts[at:at + HASHED_TOGETHER], words.ends[at:at + HASHED_TOGETHER]
        codes = _BYTE_CODES[words.data[starts[0]:ends[-1]]]
        out[at:at + len(starts)] = range_hashes(codes, starts - starts[0], ends - starts[0])
    return out


def encode_pieces(texts: pa.Array, known: dict[str, bytes], encode: Callable[[list[str]], Iterable[bytes]], kind: str,
                  most: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, and where those of each text start.

    For encoders that never join text across the start of ASCII white space,
    nor a letter A-Z or a-z with a punctuation mark of ``STOP`` after it: texts
    are cut there, ``encode`` sees each distinct piece that isn't ``known``,
    and its ids, bytes of numbers of type ``kind``, are copied.
    At ``most`` pieces, ``known`` starts afresh.
    """
    words = split_words(texts, NOT_SPACE)
    cut = np.zeros(len(words.data) + 1, bool)
    cut[1:-1] = LETTER[words.data[:-1]] & STOP[words.data[1:]]
    cut[words.ends] = cut[words.texts] = True
    cuts = np.flatnonzero(cut)
    if len(cuts) < 2:
        return np.zeros(0, kind), np.zeros(len(texts) + 1, np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(words.data)])
    coded = pieces.dictionary_encode()
    distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    if len(known) > most:
        known.clear()
    new = [p for p in distinct if p not in known]
    known.update(zip(new, encode(new)))
    ids = [known[p] for p in distinct]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(kind).itemsize
    begins, per_piece = np.cumsum(sizes) - sizes, sizes[which]
    ends = np.cumsum(per_piece)
    out = np.frombuffer(b"".join(ids), kind)[np.arange(ends[-1]) + np.repeat(begins[which] - ends + per_piece, per_piece)]
    return out, np.append(0, ends)[np.searchsorted(cuts, words.texts)]
