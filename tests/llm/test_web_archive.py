"""Web archives read back, and their index against a search through all records."""

import base64
import gzip
import hashlib
import os

import pytest

from labsieve.llm import web_archive
from labsieve.llm.web_archive import address_key, find_captures, write_archives

# Pages made up for the test: repeated payloads, ids and addresses, a page without an id, odd addresses.
PAGES = [(1, "http://a.example/x", "<p>same"), (2, "https://A.example/x", "<p>same"), (3, None, None), (4, "", ""), (5, "http://b.example/é ü\n\t", "ü" * 70_000),
         (6, "c.example:8080", "\r\n\r\nWARC/1.1\r\n"), (6, "c.example:8080", "\r\n\r\nWARC/1.1\r\n"), (None, "http://a.example/x", "<p>alone"),
         *[(n, "http://hot.example/", f"<p>{n % 20}") for n in range(10, 60)]]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 4)
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 2000)


def expected(pages, least=0):
    latest = {}
    for i, _, text in pages:
        if i is not None:
            latest[text or ""] = max(i, latest.get(text or "", i))
    out = []
    for i, _, text in pages:
        data = (text or "").encode()
        first = latest.get(text or "") if len(data) >= least and i is not None else i
        out.append((i, "response" if first == i else "revisit", None if first == i else first, base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    len(data), (text or "") if first == i else None))
    return sorted(out, key=str)


def found(captures):
    return sorted([(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload) for r in captures.collect()], key=str)


@pytest.mark.parametrize("least", [0, 6])
def test_round_trip(spark, tmp_path, small_blocks, least):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, key int").repartition(3)
    write_archives(pages, f"{tmp_path}/web", least_bytes=least)
    assert found(find_captures(spark, f"{tmp_path}/web", pages.select("url"))) == expected(PAGES, least)
    for url in ("http://hot.example/", "https://a.example/x", None, "http://b.example/é ü\n\t", "nowhere"):
        same = [(*r[:3], *r[3:]) for r in expected(PAGES, least) if r[0] in {i for i, u, _ in PAGES if address_key(u) == address_key(url)} or r[5] == "<p>alone" and "a.example" in str(url)]
        assert found(find_captures(spark, f"{tmp_path}/web", spark.createDataFrame([(url,)], "url string"))) == same
    # Any reader of gzip sees plain records one after another.
    folder = f"{tmp_path}/web/archives"
    text = b"".join(gzip.open(f"{folder}/{name}").read() for name in os.listdir(folder))
    assert text.count(b"WARC-Type: ") == len(PAGES)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/web")
    assert find_captures(spark, f"{tmp_path}/web", pages.select("url")).collect() == []


def test_address_keys():
    assert address_key("https://www.Example.com:80/a?b#c") == "com,example,www:80)/a?b#c"
    assert address_key(None) == "" and "\t" not in address_key("http://a/\t")
