"""Licence notices in texts, found through the rarest word of their key phrase.

Document frequencies over the whole corpus rank the words of all notices.  An
index lists where each notice has the rarest word of its key phrase; a text's
words are looked up in it, each hit lines the notice up with the text, and the
words at all its other places are compared.  A notice counts if most of them
agree and its key phrase stands there word for word; so the word looked up is
in every text that has the notice, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from labsieve.llm.tables import without
from labsieve.llm.words import ALNUM, split_words, text_slices, word_hashes

# Short phrases that count wherever they stand word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices: label, words, key phrase.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
AGREE = 0.7


def _codes(text: str) -> np.ndarray:
    return word_hashes(split_words(pa.array([text]), ALNUM, lower=True))


def rare_word_index(frequencies: dict[int, int], phrases: dict[str, str], notices: tuple) -> list[tuple]:
    """Postings ``(word, place, label, words, key start, key end, phrase)``."""
    entries = [(label, words, 0, len(words), True) for text, label in phrases.items() for words in [_codes(text)]]
    for label, text, key in notices:
        words, key = _codes(text), _codes(key)
        start = next(i for i in range(len(words)) if (words[i:i + len(key)] == key).all())
        entries.append((label, words, start, start + len(key), False))
    places = [min(range(start, end), key=lambda i: (frequencies.get(int(words[i]), 0), i)) for _, words, start, end, _ in entries]
    return [(entry[1][place], place, *entry) for place, entry in zip(places, entries)]


def word_frequencies(docs: DataFrame, text_col: str, words: np.ndarray) -> dict[int, int]:
    """In how many texts each of the given words stands."""
    words = np.unique(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in text_slices(batches, text_col):
            cut = split_words(batch.column(text_col), ALNUM, lower=True)
            codes = word_hashes(cut)
            at = np.minimum(np.searchsorted(words, codes), len(words) - 1)
            hit = np.flatnonzero(words[at] == codes)
            doc = np.searchsorted(cut.offsets, hit, "right") - 1
            total += np.bincount(np.unique(doc * len(words) + at[hit]) % len(words), minlength=len(words))
        yield pa.record_batch({"word": pa.array(np.arange(len(words))), "n": pa.array(total)})
    counts = docs.select(text_col).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    return {int(words[w]): n for w, n in counts}


def scan_licences(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None, notices: tuple = NOTICES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start in words, else null),
    ``base_labels`` and ``labels`` (sorted, with those of notices), and
    ``score``, the largest share of a notice's or phrase's words that agree.

    Columns of these names are replaced.  Null and empty texts have no labels and score 0.
    """
    phrases = PHRASES if phrases is None else phrases
    added = [StructField("n_words", LongType()), StructField("n_base", LongType()), StructField("first_word", LongType()), StructField("last_word", LongType()),
             StructField("base_labels", ArrayType(StringType())), StructField("labels", ArrayType(StringType())), StructField("score", DoubleType())]
    docs = without(docs, [f.name for f in added])
    words = np.concatenate([_codes(t) for t in [*phrases, *(n[1] for n in notices)]])
    index = rare_word_index(word_frequencies(docs, text_col, words), phrases, notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            cut = split_words(batch.column(text_col), ALNUM, lower=True)
            codes, n = word_hashes(cut), batch.num_rows
            keys = np.unique(np.array([p[0] for p in index], np.uint64))
            rare = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, codes), len(keys) - 1)] == codes)
            count, score = np.zeros(n, np.int64), np.zeros(n)
            first, last = np.full(n, 2**62), np.full(n, -1)
            base, all_labels = [set() for _ in range(n)], [set() for _ in range(n)]
            for word, place, label, want, key, key_end, phrase in index:
                start = rare[codes[rare] == word] - place
                doc = np.searchsorted(cut.offsets, start + place, "right") - 1
                at = start[:, None] + np.arange(len(want))
                inside = (at >= cut.offsets[doc][:, None]) & (at < cut.offsets[doc + 1][:, None])
                agree = inside & (codes[np.clip(at, 0, max(len(codes) - 1, 0))] == want) if len(start) else inside
                share = agree.mean(axis=1)
                good = share == 1 if phrase else (share >= AGREE) & agree[:, key:key_end].all(axis=1)
                doc, start = doc[good], start[good]
                np.maximum.at(score, doc, share[good])
                if phrase:
                    np.add.at(count, doc, 1)
                    np.minimum.at(first, doc, start - cut.offsets[doc])
                    np.maximum.at(last, doc, start - cut.offsets[doc])
                for d in np.unique(doc):
                    all_labels[d].add(label)
                    if phrase:
                        base[d].add(label)
            none = count == 0
            new = [pa.array(np.diff(cut.offsets), pa.int64()), pa.array(count, pa.int64()), pa.array(first, pa.int64(), mask=none), pa.array(last, pa.int64(), mask=none),
                   pa.array(map(sorted, base), pa.list_(pa.string())), pa.array(map(sorted, all_labels), pa.list_(pa.string())), pa.array(score)]
            yield pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | {f.name: x for f, x in zip(added, new)})

    return docs.mapInArrow(run, StructType(docs.schema.fields + added))
