"""Hashes of words."""

import tracemalloc

import pyarrow as pa

from labsieve.llm.words import NOT_SPACE, split_words, word_hashes


def test_word_hashes_need_little_memory_and_ignore_the_place():
    words = split_words(pa.array(["left right ünder " * 250_000, "right"]), NOT_SPACE)
    tracemalloc.start()
    hashes = word_hashes(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(words.data)
    assert len(set(hashes.tolist())) == 3
    assert (hashes[1::3] == hashes[-1]).sum() == 250_000
