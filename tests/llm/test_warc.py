"""Pages come back from their bundles; other readers can unpack them. All pages here are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import zstandard

from lakegrid.llm import warc

PAGE = "<html>" + "x" * 200 + "</html>"
ROWS = [(5, "http://a.example/1", PAGE), (3, "http://a.example/2", PAGE), (9, None, PAGE), (None, "u", PAGE), (1, "u", None),
        (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "a\r\nb: c", "é\r\n\r\nWARC/1.1\r\n" * 200_000), (8, "u", "é" * 50),
        (10, "u", "é" * 50)]


def expected():
    groups = defaultdict(list)
    for page_id, _, html in ROWS:
        groups[html or ""].append(page_id)
    out = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        first = min((i for i in groups[html or ""] if i is not None), default=None)
        again = len(payload) >= 100 and first != page_id
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
                    first if again else None))
    return sorted(out, key=str)


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*r, 0) for r in ROWS], "page_id long, url string, html string, digest int")
    index = warc.write_bundles(warc.classify_payloads(pages), f"file://{tmp_path}")
    records = warc.read_records(index)
    got = records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got), key=str) == expected()
    payloads = {r.page_id: r.payload for r in records.filter("record_type = 'response'").collect()}
    assert payloads[7] == bytearray(ROWS[8][2].encode())
    assert [r.page_id for r in warc.read_records(index.filter("page_id = 4")).collect()] == [4]
    unpacked = b"".join(zstandard.ZstdDecompressor().stream_reader(f.open("rb"), read_across_frames=True).read()
                        for f in tmp_path.glob("*.warc.zst"))
    assert unpacked.count(b"WARC-Record-ID: ") == len(ROWS)
    assert warc.read_records(warc.write_bundles(warc.classify_payloads(pages.limit(0)), f"file://{tmp_path}")).count() == 0
