"""Language of a text from its bytes, by a bidirectional gated recurrent network.

The network reads a text in windows of ``WINDOW`` bytes, forwards and
backwards, and gives every byte of a letter a probability for each language; a
document's probabilities pool those of all its bytes.  It is trained in numpy
by backpropagation through time on a bounded sample of labelled windows, and
applied to many windows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from labsieve.llm.tables import saved, without
from labsieve.llm.words import text_bytes, text_slices

WINDOW = 64
HIDDEN = 8
UNKNOWN = "und"
# Labelled texts of each language that training looks at, about, and windows it takes from each.
TRAIN_TEXTS = 3000
TEXT_WINDOWS = 4
STEPS = 500
BATCH = 256
# Windows that the network reads at once when it is applied.
AT_ONCE = 4096


def _gates(x: np.ndarray, h: np.ndarray, u: np.ndarray, hidden: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Update gate, candidate and new state of one step; ``x`` holds the input's share of both."""
    both = h @ u
    both += x
    z = 0.5 * np.tanh(0.5 * both[:, :hidden]) + 0.5
    c = np.tanh(both[:, hidden:])
    return z, c, h + z * (c - h)


class Network:
    """``table`` and ``u`` hold each direction's input and state weights, ``v`` and ``b`` the output layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {f"{name}{way}": value.astype(np.float32) for way in "fb" for name, value in (
            ("table", rng.normal(0, 0.5, (256, 2 * HIDDEN))), ("u", rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 2 * HIDDEN))))}
        self.weights |= {"v": rng.normal(0, 0.1, (2 * HIDDEN, len(languages))).astype(np.float32), "b": np.zeros(len(languages), np.float32)}

    def states(self, windows: np.ndarray, way: str) -> np.ndarray:
        """``(bytes, windows, HIDDEN)`` states after each byte; windows are ``(windows, bytes)``."""
        table, u = self.weights["table" + way], self.weights["u" + way]
        order = range(windows.shape[1]) if way == "f" else range(windows.shape[1] - 1, -1, -1)
        h = np.zeros((len(windows), HIDDEN), np.float32)
        out = np.empty((windows.shape[1], len(windows), HIDDEN), np.float32)
        for t in order:
            out[t] = h = _gates(table[windows[:, t]], h, u, HIDDEN)[2]
        return out

    def label(self, windows: np.ndarray) -> np.ndarray:
        """``(bytes, windows, languages)`` probabilities for every byte."""
        v = self.weights["v"]
        scores = self.states(windows, "f") @ v[:HIDDEN]
        scores += self.states(windows, "b") @ v[HIDDEN:]
        scores += self.weights["b"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=2, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, targets: np.ndarray, letters: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all letter bytes, through time."""
        w, (n, length) = self.weights, windows.shape
        runs = {}
        for way in "fb":
            h, steps = np.zeros((n, HIDDEN), np.float32), []
            for t in range(length) if way == "f" else range(length - 1, -1, -1):
                z, c, new = _gates(w["table" + way][windows[:, t]], h, w["u" + way], HIDDEN)
                steps.append((t, h, z, c, new))
                h = new
            runs[way] = steps
        states = np.empty((length, n, 2 * HIDDEN), np.float32)
        for i, way in enumerate("fb"):
            for t, *_, new in runs[way]:
                states[t, :, i * HIDDEN:(i + 1) * HIDDEN] = new
        scores = states @ w["v"] + w["b"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(n), targets] -= 1
        error *= letters.T[:, :, None] / max(letters.sum(), 1)
        grads = {"v": np.tensordot(states, error, ((0, 1), (0, 1))), "b": error.sum(axis=(0, 1))}
        back = error @ w["v"].T
        for i, way in enumerate("fb"):
            u, du, dtable = w["u" + way], np.zeros_like(w["u" + way]), np.zeros_like(w["table" + way])
            dh = np.zeros((n, HIDDEN), np.float32)
            for t, h, z, c, _ in reversed(runs[way]):
                dh = dh + back[t, :, i * HIDDEN:(i + 1) * HIDDEN]
                d = np.concatenate((dh * (c - h) * z * (1 - z), dh * z * (1 - c * c)), 1)
                du += h.T @ d
                np.add.at(dtable, windows[:, t], d)
                dh = dh * (1 - z) + d @ u.T
            grads["u" + way], grads["table" + way] = du, dtable
        return grads

    def train(self, windows: np.ndarray, targets: np.ndarray, steps: int = STEPS, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over batches that hold each language as often as any other."""
        rng = np.random.default_rng(seed)
        of = [np.flatnonzero(targets == k) for k in range(len(self.languages))]
        mean, square = ({k: np.zeros_like(x) for k, x in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            picked = np.array([rng.choice(of[k]) for k in rng.integers(0, len(of), BATCH)])
            grads = self.gradients(windows[picked], targets[picked], is_letter(windows[picked]))
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                slow = rate * (1 - step / (steps + 1))
                self.weights[k] -= slow * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Bytes of ASCII letters and of characters beyond ASCII."""
    return (((data | 32) >= 0x61) & ((data | 32) <= 0x7A)) | (data >= 0x80)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into windows, filled up with zeros, and the text of each window."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[owner] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < offsets[owner + 1][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8), owner


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TRAIN_TEXTS, steps: int = STEPS) -> Network:
    """A network for all languages of ``labelled``, trained on about ``texts``
    different texts of each, or all if it has fewer; rows without text or language are left out.

    Texts are drawn by their hash, so reruns learn the same and copies count
    once.  Of each text, up to ``TEXT_WINDOWS`` windows spread over its whole length are used.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    length = F.length("_text")
    parts = F.transform(F.sequence(F.lit(0), F.lit(TEXT_WINDOWS - 1)), lambda i: F.substring(
        "_text", (F.greatest(length - WINDOW, F.lit(0)) * i / (TEXT_WINDOWS - 1) + 1).cast("int"), F.lit(WINDOW)))
    drawn = usable.withColumn("_draw", F.xxhash64("_text"))
    # Hashes spread evenly, so those below a language's share of them are about as many as wanted.
    shares = saved(drawn.select("_lang", "_draw").distinct().groupBy("_lang").agg((F.lit(texts) / F.count("*")).alias("_share")), "language-shares")
    chosen = drawn.join(F.broadcast(shares), "_lang").where(F.shiftrightunsigned("_draw", 11) / float(1 << 53) < F.col("_share"))
    rows = chosen.select("_lang", "_draw", parts.alias("parts")).distinct().orderBy("_draw", "_lang").toArrow()
    languages = sorted(r["_lang"] for r in shares.select("_lang").collect())
    network = Network(languages)
    if len(languages) > 1:
        cut = [(p.encode()[:WINDOW], languages.index(lang)) for lang, parts in zip(rows["_lang"].to_pylist(), rows["parts"].to_pylist()) for p in dict.fromkeys(parts)]
        windows = np.frombuffer(b"".join(p.ljust(WINDOW, b"\0") for p, _ in cut), np.uint8).reshape(-1, WINDOW)
        network.train(windows, np.array([k for _, k in cut]), steps)
    return network


def identify_language(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, that language's mean
    probability over the text's letters; columns of these names are replaced.

    Every byte of every text is labelled.  Texts that are null or without a
    letter are ``und`` with score 0; so is every text if the network knows no language.
    """
    docs = without(docs, ["lang_pred", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            data, offsets = text_bytes(batch.column(text_col))
            pooled, letters = np.zeros((batch.num_rows, len(network.languages))), np.zeros(batch.num_rows)
            if len(data) and network.languages:
                windows, owner = _windows(data, offsets)
                for at in range(0, len(windows), AT_ONCE):
                    part, own = windows[at:at + AT_ONCE], owner[at:at + AT_ONCE]
                    counted = is_letter(part)
                    sums = np.einsum("twk,wt->wk", network.label(part), counted.astype(np.float32))
                    np.add.at(pooled, own, sums)
                    np.add.at(letters, own, counted.sum(axis=1))
            some = _has_letter(batch.column(text_col)) & (letters > 0)
            best = pooled.argmax(axis=1) if network.languages else letters.astype(int)
            names = [network.languages[k] if s else UNKNOWN for k, s in zip(best, some)]
            score = np.where(some, pooled.max(axis=1, initial=0) / np.maximum(letters, 1), 0).clip(0, 1)
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(score, pa.float64()))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([t is not None and (t.isalpha() or any(map(str.isalpha, t))) for t in texts.to_pylist()], bool)
