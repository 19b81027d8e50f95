"""Phrase mining against a count of all phrases, on small texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from labsieve.llm import collocations
from labsieve.llm.collocations import best_collocations, mine_collocations

DOCS = "text string, lang string, phrase int"


def brute_force(rows, least, most):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        frequent = {p for p, a in f.items() if a >= least and len(p) > 1}
        for p in frequent:
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * f[q] >= 80 * f[p] and inside(q) for q in frequent):
                continue
            score, _, l, r = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [4, 1024])
def test_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(collocations, "PART_BYTES", 3000)
    monkeypatch.setattr(collocations, "TILE", tile)
    rng = random.Random(6)
    words = ["ka", "Lo", "mi", "é", "Ä", "so", "ta.", "vu,", "x-y", "\x1c", "\n", "  ", "\t", "ni!?", "日本", "red", "wine", "glass"]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(["red wine glass", "new york city hall", *words * 2]) for _ in range(rng.choice([0, 1, 5, 40])))
        rows.append((text, rng.choice(["fr", "de", None, "und"])))
    rows += [(None, "fr"), ("", None), ("ka lo " * 3000, "xx"), ("alone", "yy"), rows[5], rows[5]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], DOCS).repartition(3)
    got = best_collocations(mine_collocations(docs, least_count=5), 40)
    assert sorted(tuple(r) for r in got.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()) == brute_force(rows, 5, 40)


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).collect() == []
