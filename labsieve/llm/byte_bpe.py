"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

The merges are compiled into a finite-state transducer that reads a piece of
text byte by byte.  A token sequence is the encoding of its bytes exactly if
merging any two neighbours' bytes gives these two tokens back; so the
transducer follows every way to cut the bytes read so far whose neighbours
pass that test, and writes their tokens once a single way is left.  A way
survives only while its open part begins a token, which bounds how far the
transducer looks ahead.  States are made when a text first reaches them.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from labsieve.llm.tables import without
from labsieve.llm.words import encode_pieces, text_slices

# Each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Transitions, encoded matches and encoded words that a worker keeps before it starts afresh.
MOST_TRANSITIONS = 400_000
MOST_MATCHES = 50_000
MOST_PIECES = 400_000
# The rank of neighbours that are never joined.
NEVER = 1 << 62
NONE = -1
# A way's open part is a node of the tree of token beginnings, in this many bits.
NODE_BITS = 24
NODE = (1 << NODE_BITS) - 1
# Token ids that are decoded at a time.
DECODE_STEP = 1 << 16


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as f:
        return f.read()


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.texts = {i: t for t, i in ranks.items()}
        # A tree of all beginnings of tokens: node and byte lead to the next node.
        self.next: dict[int, int] = {}
        self.token_at = [NONE]
        for text, rank in ranks.items():
            node = 0
            for byte in text:
                key = node << 8 | byte
                node = self.next.get(key, 0)
                if not node:
                    node = self.next[key] = len(self.token_at)
                    self.token_at.append(NONE)
            self.token_at[node] = rank
        self.longer = bytearray(len(self.token_at))
        for key in self.next:
            self.longer[key >> 8] = 1
        self.edges: dict[bytes, tuple[list, list]] = {b"": ([(b"", NEVER)], [(b"", NEVER)])}
        self.restart()

    def restart(self) -> None:
        """Forgets all states made so far."""
        # A way to cut what was read is a number: its last token plus 1, then the tree's node of its open part.
        # A state is a set of ways.  States count in steps of 256, so that a state plus a byte names a transition.
        self.states: dict[tuple[int, ...], int] = {}
        self.ways: list[tuple[int, ...]] = []
        self.then: dict[int, tuple[int, int, bool]] = {}
        self.followers: dict[int, bool] = {}
        self._state((0,))

    def _state(self, ways: tuple[int, ...]) -> int:
        state = self.states.get(ways)
        if state is None:
            state = self.states[ways] = len(self.ways) << 8
            self.ways.append(ways)
        return state

    def merge(self, data: bytes) -> tuple[list, list]:
        """The definition of the encoding: of all neighbours, join those of lowest rank until none can be joined.

        Returns the parts that stood first and last over time, each with the
        rank at which it was joined; those of a token end with itself.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        first, last = [], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            if i == 0:
                first.append((parts[0], rank))
            if i == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (parts[0], NEVER)], [*last, (parts[-1], NEVER)]

    def fits(self, last: bytes, token: bytes) -> bool:
        """Whether ``token`` may follow ``last``: no part at the end of one is ever
        joined with a part at the start of the other.

        Ranks only rise while merging, so a rank serves as the time of a join;
        of equal joins, the left one comes first.
        """
        for text in (last, token):
            if text not in self.edges:
                self.edges[text] = self.merge(text) if text else ([(b"", NEVER)], [(b"", NEVER)])
        ours, theirs = self.edges[last][1], self.edges[token][0]
        if theirs[-1][0] != token:  # no merges lead to this token
            return False
        i = j = 0
        while last:
            (left, left_ends), (right, right_ends) = ours[i], theirs[j]
            rank = self.ranks.get(left + right, NEVER)
            if rank < left_ends and rank <= right_ends and rank != NEVER:
                return False
            if left_ends == right_ends == NEVER:
                break
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1
        return True

    def step(self, state: int, byte: int) -> tuple[int, int, bool]:
        """The next state, the token with which the encoding of all bytes read so
        far ends (at most one way can end here), and whether no other way is left."""
        ways, ends, followers = [], NONE, self.followers
        for way in self.ways[state >> 8]:
            node = self.next.get((way & NODE) << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if token != NONE and ends == NONE:
                pair = way & ~NODE | token
                fits = followers.get(pair)
                if fits is None:
                    last = way >> NODE_BITS
                    fits = followers[pair] = self.fits(self.texts[last - 1] if last else b"", self.texts[token])
                if fits:
                    ends = token
            if self.longer[node]:
                ways.append(way & ~NODE | node)
        settled = not ways
        if ends != NONE:
            ways.append(ends + 1 << NODE_BITS)
        to = self.then[state | byte] = self._state(tuple(ways)), ends, settled
        return to

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:  # a piece that is a token stays whole, however it would merge
            return [self.ranks[piece]]
        if len(self.then) > MOST_TRANSITIONS:
            self.restart()
        state, out, ends, then = 0, [], [], self.then
        for byte in piece:
            state, token, settled = then.get(state | byte) or self.step(state, byte)
            ends.append(token)
            if settled:
                out += self._settle(ends)
                ends = []
        return out + self._settle(ends)

    def _settle(self, ends: list[int]) -> list[int]:
        """The tokens of the way that ends last, given the token that ends at each byte."""
        out, at = [], len(ends)
        while at:
            token = ends[at - 1]
            out.append(token)
            at -= len(self.texts[token])
        return out[::-1]


class Pieces(dict):
    """Encoded pieces of text, as bytes of little-endian 32-bit ids."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) > MOST_MATCHES:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids


@functools.lru_cache(2)
def vocabulary(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks_file.splitlines()) if t}


@functools.lru_cache(1)
def _transducer(ranks_file: bytes) -> Transducer:
    return Transducer(vocabulary(ranks_file))


class Utf8Stream:
    """Text from bytes that arrive in parts.  Its state is an unfinished
    character's bytes; invalid bytes become U+FFFD."""

    def __init__(self):
        self.open = b""

    def feed(self, data: bytes) -> str:
        data = self.open + data
        end = len(data)
        for back in range(1, min(3, end) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # begins a character of 2, 3 or 4 bytes
                if back < 2 + (byte >= 0xE0) + (byte >= 0xF0):
                    end -= back
                break
            if byte < 0x80:
                break
        self.open = data[end:]
        return data[:end].decode(errors="replace")

    def close(self) -> str:
        rest, self.open = self.open, b""
        return rest.decode(errors="replace")


def encode_column(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", ranks_file: str | None = None,
                  pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with a binary column of token ids, little-endian unsigned 32-bit.

    The encoding equals that of the library the rank file belongs to, without
    special tokens.  Null and empty texts have no ids.  A column named
    ``ids_col`` is replaced.  The vocabulary travels with the job, so
    executors need no file.
    """
    docs, ranks = without(docs, [ids_col]), read_ranks(ranks_file or default_ranks_file())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, split = _transducer(ranks), regex.compile(pattern).findall
        pieces, known = Pieces(transducer), {}
        encode = lambda texts: [b"".join(map(pieces.__getitem__, split(t))) for t in texts]
        try:
            for batch in text_slices(batches, text_col):
                ids, at = encode_pieces(batch.column(text_col), known, encode, "<u4", MOST_PIECES)
                rows = [ids[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield batch.append_column(ids_col, pa.array(rows, pa.binary()))
        finally:
            # Spark keeps the worker for other tasks, which need the memory.
            transducer.restart()

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(ids_col, BinaryType())]))


def decode_column(docs: DataFrame, ids_col: str = "ids", text_col: str = "decoded", ranks_file: str | None = None) -> DataFrame:
    """``docs`` with the text of the ids that ``encode_column`` gave; null stays null.

    An id that the vocabulary lacks is an error.  A column named ``text_col`` is replaced.
    """
    docs, ranks = without(docs, [text_col]), read_ranks(ranks_file or default_ranks_file())

    def text(ids: bytes | None, tokens: list[bytes | None]) -> str | None:
        if ids is None:
            return None
        stream, numbers = Utf8Stream(), np.frombuffer(ids, "<u4")
        parts = [stream.feed(b"".join(map(tokens.__getitem__, numbers[i:i + DECODE_STEP].tolist()))) for i in range(0, len(numbers), DECODE_STEP)]
        return "".join([*parts, stream.close()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks)
        tokens: list[bytes | None] = [None] * (max(known.values()) + 1)
        for t, i in known.items():
            tokens[i] = t
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield part.append_column(text_col, pa.array([text(x, tokens) for x in part.column(ids_col).to_pylist()], pa.string()))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(text_col, StringType())]))
