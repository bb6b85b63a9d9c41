"""Web archives: what is written, read back and resolved, against the pages themselves."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from pathlib import Path

from riskledger.llm.web_archive import RECORD_ID, read_archives, resolve, write_archives

SCHEMA = "page_id long, url string, html string, digest string, refers_to long"

# Made-up pages; some hold text that looks like archive records.
MARKUP = ["<p>é</p>\r\n\r\n", "", None, "\r\n\r\nWARC/1.1\r\n" + RECORD_ID + "x:1>\r\n\r\n", "WARC/1.1\r\n", "\n", "x" * 3_000_000, "a\x00b"]


def _pages():
    pages = [(i, f"http://example.org/{i}", MARKUP[i % len(MARKUP)], "d", -1) for i in range(-8, 40)]
    return pages + [(100, None, "only once", None, None), (101, "http://example.org/a b\r\nWARC-Type: x", "too", None, None)]


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, tmp_dir):
    pages, path = _pages(), os.path.join(tmp_dir, "archives")
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(4), path)
    got = {r["page_id"]: r for r in resolve(read_archives(spark, path)).collect()}
    assert len(got) == len(pages)
    first = {}
    for page, url, html, *_ in sorted(pages):
        payload = (html or "").encode()
        first.setdefault(payload, page)
        row = got[page]
        assert row["payload"].encode() == payload and row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers = None if first[payload] == page else first[payload]
        assert (row["record_type"], row["refers_to"]) == ("response" if refers is None else "revisit", refers)
        assert row["url"] == (url and url.replace(" ", "%20").replace("\r\n", "%20%20"))


def test_archives_follow_the_format(spark, tmp_dir):
    path = os.path.join(tmp_dir, "archives")
    write_archives(spark.createDataFrame(_pages(), SCHEMA).repartition(2), path)
    n = 0
    for file in Path(path).glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            lines = head.split(b"\r\n")
            fields = dict(line.split(b": ", 1) for line in lines[1:])
            length = int(fields[b"Content-Length"])
            assert lines[0] == b"WARC/1.1" and rest[length : length + 4] == b"\r\n\r\n"
            data, n = rest[length + 4 :], n + 1
    assert n == len(_pages())


def test_rows_without_or_with_repeated_ids_and_no_rows(spark, tmp_dir):
    rows = [(None, "u", "a", None, None), (None, "u", "a", None, None), (1, "u", "a", None, None), (1, "u", "a", None, None), (1, "u", "b", None, None), (2, "u", "a", None, None)]
    write_archives(spark.createDataFrame(rows, SCHEMA), os.path.join(tmp_dir, "odd"))
    got = resolve(read_archives(spark, os.path.join(tmp_dir, "odd"))).collect()
    assert sorted((r["page_id"] or 0, r["payload"], r["refers_to"] or 0) for r in got) == [
        (0, "a", 0), (0, "a", 0), (1, "a", 0), (1, "a", 0), (1, "b", 0), (2, "a", 1)]
    write_archives(spark.createDataFrame([], SCHEMA), os.path.join(tmp_dir, "none"))
    assert resolve(read_archives(spark, os.path.join(tmp_dir, "none"))).count() == 0
