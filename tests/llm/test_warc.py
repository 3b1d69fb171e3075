"""Archives read back through the index; the file is also read as one gzip stream."""

from __future__ import annotations

import glob
import gzip
import hashlib

from tradeflow.llm import warc
from tradeflow.llm.warc import archive_pages, build_index, find_captures, read_records, url_key, write_archives

PAGES = [
    (1, "http://www.b.example.com/x y?q=1", "é" * 600),
    (2, "https://a.example.com:8080/", "é" * 600),
    (3, "http://b.example.com/x%20y?q=1", "short"),
    (4, None, None),
    (5, "http://c.example.com/\r\n", "é" * 600 + "!"),
    (6, "no scheme.example.com", "short"),
    (7, "http://a.example.com:8080/", "é" * 600),
    (8, "", "page without an address"),
]


def test_keys_reverse_the_host():
    assert url_key("https://user@www.News.example.com:80/a/b?c=d") == "com,example,news)/a/b?c=d"
    assert url_key("http://example.com") == "com,example)/"


def test_pages_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r for r in archive_pages(spark, scratch).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8]
    for page, _, html in PAGES:
        body = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {1: 7, 2: 7}


def test_look_up_finds_all_captures_of_a_url_over_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    monkeypatch.setattr(warc, "SHARD_CAPTURES", 8)
    rows = [(i, "http://hot.example.com/" if i % 2 else f"http://h{i}.example.com/", f"<p>{i}</p>") for i in range(40)]
    write_archives(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    archives = spark.read.format("binaryFile").load(f"{scratch}/warc")
    index = build_index(spark, archives)
    urls = spark.createDataFrame([("http://www.hot.example.com",), ("http://h4.example.com/",), ("http://none.example.com/",), (None,)], "url string")
    found = read_records(archives, find_captures(index, urls)).collect()
    assert sorted(int(r.record_id) for r in found) == sorted([4, *range(1, 40, 2)])
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/part-*"))
    assert text.count(b"WARC/1.1\r\n") == 40


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert archive_pages(spark, scratch).count() == 0
