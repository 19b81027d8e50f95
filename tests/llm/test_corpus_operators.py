"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from labsieve.llm import repeated_passages, tables, token_shards
from labsieve.llm.byte_bpe import SPLIT_PATTERN, Utf8Stream, decode_column, default_ranks_file, encode_column, read_ranks, vocabulary
from labsieve.llm.language import identify_language, learn_languages
from labsieve.llm.licences import scan_licences
from labsieve.llm.near_copies import edits, near_copy_groups
from labsieve.llm.neighbours import nearest_vectors
from labsieve.llm.perspectives import rotate_perspectives
from labsieve.llm.repeated_passages import remove_repeated_passages
from labsieve.llm.source_mixing import mix_sources, repeat_documents
from labsieve.llm.tables import components
from labsieve.llm.token_shards import LANES, SEGMENT, decode_segments, default_tokenizer_file, encode_segments, read_shards, shared_frequencies, write_shards
from labsieve.llm.vector_links import link_vectors
from labsieve.llm.words import encode_pieces

DOCS = "doc_id long, text string, source string"
WORDS = "ka lo mi nu ra se ti vo wa xe zi do".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with exact and near copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    shared, rows = prose(rng, 40), []
    for i in range(30):
        rows.append((i, prose(rng, rng.randrange(5, 120)) + (f"\n{shared}  " if i % 3 == 0 else ""), f"s{i % 4}"))
    words = rows[1][1].split() + prose(rng, 60).split()
    rows[1] = (1, " ".join(words), "s1")
    words[20], words[50] = "changed", "other"
    rows += [(40, " ".join(words), "s0"), (41, rows[2][1], None), (42, None, "s1"), (43, "", None), (44, " \t\n", "s2"),
             (45, "naïve é中文 😀 \x1c!", "s2"), (46, "ab" * 400, "s3"), (47, "ka " * 60, "s3"), (48, "ka " * 45, "s3")]
    return rows


def test_repeated_passages(spark, texts):
    clash = spark.createDataFrame([(*r, 7) for r in texts], DOCS + ", n_words int")
    got = {r.doc_id: r for r in remove_repeated_passages(clash).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in texts}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p:p + 13]), i)
    removed = 0
    for i, w in words.items():
        gone = {q for p in range(len(w) - 12) if first[tuple(w[p:p + 13])] < i for q in range(p, p + 13)}
        removed += len(gone)
        assert (got[i].text or "").split() == " ".join(x for q, x in enumerate(w) if q not in gone).split()
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
    assert removed > 300 and got[42].text is None


def test_edit_distances():
    rng = random.Random(1)
    for _ in range(200):
        a = [rng.randrange(5) for _ in range(rng.randrange(40))]
        b = [x for x in a if rng.random() > 0.1] + [rng.randrange(5) for _ in range(rng.randrange(4))]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        found = edits([np.array(a, np.uint64)], [np.array(b, np.uint64)], np.array([12]))[0]
        assert found == row[-1] if row[-1] <= 12 else found > 12


def test_near_copies(spark, texts):
    groups = {r.doc_id: r.group_id for r in near_copy_groups(spark.createDataFrame(texts, DOCS)).collect()}
    assert groups[40] == groups[1] == 1 and groups[41] == groups[2] == 2
    assert all(groups[i] == i for i in range(30)) and groups[42] == 42 and groups[43] == 43


def test_near_copies_that_share_a_passage_with_thousands(spark):
    """Three quarters of every made-up text are the same; the rest is shared with one copy only, but for scattered words."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou") for _ in range(3))
    passage, rows = [word() for _ in range(150)], []
    for i in range(1500):
        own = [word() for _ in range(50)]
        copy = [word() if p % 10 == i % 10 else w for p, w in enumerate(own)]
        rows += [(i, " ".join(passage + own)), (1500 + i, " ".join(passage + copy))]
    groups = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert [r for r in groups if r.group_id != r.doc_id % 1500] == []


@pytest.mark.parametrize("links", [[(9, b) for b in range(1, 9)], [(3, 2), (2, 1), (5, 4), (6, 4), (6, 5)], [(i, i + 1) for i in range(20)]])
def test_components(spark, links):
    reach = {n: n for link in links for n in link}
    for _ in reach:
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    found = components(spark.createDataFrame(links, "a long, b long"), "test-components")
    assert {r.node: r.component for r in found.collect()} == reach


def test_components_collect_no_neighbours(spark, monkeypatch):
    """A node that very many links share must not become one row."""
    plans, save = [], tables.saved
    monkeypatch.setattr(tables, "saved", lambda df, purpose, **how: plans.append(df._jdf.queryExecution().toString()) or save(df, purpose, **how))
    components(spark.createDataFrame([(9, 1), (9, 2)], "a long, b long"), "test-components")
    assert plans and not any("collect_" in plan for plan in plans)


def test_byte_bpe_equals_library(spark, texts):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary(read_ranks(default_ranks_file())), special_tokens={})
    out = decode_column(encode_column(spark.createDataFrame(texts, DOCS))).collect()
    assert len(out) == len(texts)
    for r in out:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "")


def test_utf8_stream_in_single_bytes():
    text, stream = "aé中😀b", Utf8Stream()
    assert "".join(stream.feed(bytes([b])) for b in text.encode()) + stream.close() == text
    assert stream.feed(b"\xe4\xb8") == "" and stream.close() == "�"


@pytest.mark.parametrize("n", [0, 1, LANES, SEGMENT - 1, SEGMENT + 5])
def test_numeral_coder_round_trip(n):
    rng = np.random.default_rng(n)
    ids = rng.zipf(1.3, n).clip(0, 999).astype(np.uint32)
    freqs = shared_frequencies(np.bincount(ids[: n // 2], minlength=1000))  # codes ids it has not counted, too
    lengths = np.array([x for x in (min(n, SEGMENT), n - SEGMENT) if x > 0], np.int64)
    words, counts, states = encode_segments(ids, lengths, freqs)
    symbols = np.repeat(np.arange(1000, dtype=np.uint32), freqs.astype(int))
    assert decode_segments(words, counts, states, lengths, freqs, symbols).tolist() == ids.tolist()


def test_token_shards(spark, texts, tmp_path):
    write_shards(spark.createDataFrame(texts, DOCS), str(tmp_path / "shards"))
    got = {r.doc_id: (r.start, zlib.crc32(r.ids)) for r in read_shards(spark, str(tmp_path / "shards")).collect()}
    tokenizer, start = Tokenizer.from_file(default_tokenizer_file()), 0
    tokenizer.encode_special_tokens = True
    for i, t, _ in sorted(texts, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_source_mix(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    mix = mix_sources(docs).collect()
    sizes = {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    weights = dict(zip(["s0", "s1", "s2", "s3", None], (1, 2, 3, 1, 2)))
    low, high = 0.0, 1e9
    for _ in range(200):  # the level at which the capped targets use up all words
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * sizes[s], level * w) for s, w in weights.items()) < sum(sizes.values()) else (low, level)
    for r in mix:
        assert r.source_size == sizes[r.source] and 0 <= r.repeats <= 3
        assert r.target == pytest.approx(min(3 * sizes[r.source], level * weights[r.source]))
    largest = max(r.size for r in mix)
    for s in weights:
        assert abs(sum(r.size * r.repeats for r in mix if r.source == s) - level * weights[s]) <= largest or 3 * sizes[s] <= level * weights[s]
    assert repeat_documents(docs).count() == sum(r.repeats for r in mix)
    assert sorted(map(str, mix_sources(docs).collect())) == sorted(map(str, mix))


def vectors():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 12))
    x[20:26] = x[3] + 0.1 * rng.normal(size=(6, 12))
    x[30] = 5 * x[4]
    odd = [(90, None), (91, [0.0] * 12), (92, [None] + [1.0] * 11), (93, [float("nan")] * 12)]
    return x, [(i, v.tolist()) for i, v in enumerate(x)] + odd


def test_vector_links(spark):
    x, rows = vectors()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    reach = np.arange(len(x))
    for _ in x:
        reach = np.minimum(reach, np.where(near, reach, len(x)).min(axis=1))
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert near.sum() > 20 and {i: (n, c) for i, (n, c) in enumerate(zip(near.sum(axis=1), reach))} | {i: (0, i) for i in range(90, 94)} == got


def test_nearest_vectors(spark):
    x, rows = vectors()
    out = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 20 = 0", k=5).collect()
    got = {(r.query_id, r["rank"]): r.vec_id for r in out}
    for q in range(0, 60, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        assert [got[q, k + 1] for k in range(5)] == np.lexsort((np.arange(60), -scores))[:5].tolist()
    assert len(got) == 15


def test_languages_of_made_up_tongues(spark):
    """Two invented languages: one ends its words in vowels, one in consonants."""
    rng = random.Random(3)
    say = lambda end: " ".join(rng.choice(["ba", "ko", "du", "gi"]) + rng.choice(end) for _ in range(30))
    rows = [(say(["na", "le", "so"]), "xa") if i % 2 else (say(["rk", "nt", "sh"]), "xb") for i in range(200)]
    network = learn_languages(spark.createDataFrame(rows[:150] + [(None, "xa"), ("ba", None)], "text string, lang string"), steps=60)
    found = identify_language(spark.createDataFrame([*rows[150:], (None, "-"), ("12 ..", "-"), ("", "-")], "text string, lang string"), network).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 48
    assert [r.lang_pred for r in found if r.lang == "-"] == ["und"] * 3


def test_rare_language_is_learned(spark):
    """Invented languages: one has four texts among thousands, and copies of one text outnumber all others."""
    rng = random.Random(5)
    say = lambda end: " ".join(rng.choice(["ba", "ko", "du", "gi"]) + rng.choice(end) for _ in range(12))
    rows = [(say(["na", "le", "so"]), "xa") for _ in range(4000)] + [("mu mi my mo", "xb")] * 4000 + [(say(["rk", "nt", "sh"]), "xc") for _ in range(4)]
    network = learn_languages(spark.createDataFrame(rows, "text string, lang string"), texts=200, steps=200)
    assert network.languages == ["xa", "xb", "xc"]
    found = identify_language(spark.createDataFrame([(say(["rk", "nt", "sh"]),) for _ in range(20)], "text string"), network).collect()
    assert sum(r.lang_pred == "xc" for r in found) >= 18


def test_reworded_notice_is_found_by_its_key_phrase(spark):
    rows = [(1, "Distribution and use in source and binary forms with or without changes are allowed"), (2, "source and binary forms")]
    got = {r.doc_id: r.labels for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["bsd"], 2: []}


def test_licences(spark):
    rows = [(1, "x All Rights\nreserved. y"), (2, "Licensed under CC BY-NC 4.0"), (3, "work licensed under the GNU General Public Licence version 3"),
            (4, "Released under the MIT License."), (5, None), (6, ""), (7, "all rights are reserved"), (8, "cc by cc by"),
            (9, "This work is licensed under GNU General Public License, version 3")]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: (r.n_base, r.first_word, r.last_word, r.labels) for i, r in got.items() if i not in (9,)} == {
        1: (1, 1, 1, ["reserved"]), 2: (1, 2, 2, ["cc-by", "cc-by-nc"]), 3: (0, None, None, []), 4: (0, None, None, ["mit"]),
        5: (0, None, None, []), 6: (0, None, None, []), 7: (0, None, None, []), 8: (2, 0, 2, ["cc-by"])}
    assert got[9].base_labels == ["gpl"] and got[9].score == 1


def test_perspectives(spark):
    """A made-up talk of three people."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, None, None, "?"), (2, 0, "system", "alone")]
    out = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(out) == {"ann", "bob"}
    ann = out["ann"]
    assert [ann.text[m.start:m.end] for m in ann.masks] == ["Hi < |im_end|>", "Bye"]
    assert "<|im_start|>user name=bob\n<|im_end|>" in ann.text and out["bob"].text.count("assistant") == 1


def test_empty_tables(spark):
    docs, vecs = spark.createDataFrame([], DOCS), spark.createDataFrame([], "vec_id long, embedding array<double>")
    for out in (remove_repeated_passages(docs), near_copy_groups(docs), mix_sources(docs), encode_column(docs), scan_licences(docs),
                link_vectors(vecs), nearest_vectors(vecs, "id % 2 = 0"), identify_language(docs, learn_languages(docs.withColumnRenamed("source", "lang"))),
                rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))):
        assert out.count() == 0


def test_pieces_encoded_together_equal_texts_encoded_alone():
    # Made-up texts: punctuation of all kinds, white space, and the mark that separates pieces.
    texts = ["", "Don't stop.", "a.b,c;d».", "é́.x", "one \x01 two", "\x01", "(ok)!?\"", "  lead\n\ttail  ", "x<|endoftext|>", "1.5,Ab.cd"]
    tokenizer, _ = token_shards._worker_state(open(token_shards.default_tokenizer_file(), encoding="utf-8").read())
    for part in (texts, [t for t in texts if "\x01" not in t]):
        ids, at = encode_pieces(pa.array(part), {}, lambda new: token_shards._encode_together(tokenizer, new, "<u2"), "<u2", 100)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in part]


def test_windows_of_long_texts_are_filed_in_parts():
    texts = pa.record_batch({"_id": pa.array([1, 2, 3]), "_text": pa.array(["word " * 200_000] * 3)})
    filed = [b for b in repeated_passages._file_windows(13, 8)(iter([texts]))]
    assert len(filed) == 3
