"""Web archives: round trips, revisits and joined records. All pages are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shoptrail.llm.queries import page_captures
from shoptrail.llm.warc import assemble_captures, parse_records, read_archives, write_archives

LONG = "<p>été ünï</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nabc" * 9


def expected(pages):
    """``page_id -> bytes, digest, type, refers_to`` by the plain rule."""
    first, out = {}, {}
    for page, html in sorted(pages, key=lambda p: p[0]):
        data = (html or "").encode()
        known = first.setdefault(data, page) if len(data) >= 100 else page
        out[page] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if known != page else "response", known if known != page else None)
    return out


def test_pages_survive_the_round_trip(spark, tmp_path):
    html = [None, "", "x" * 99, "x" * 100, "\r", "\r\n\r\n", LONG, LONG, " \n", "x" * 99, "x" * 100, "é" * 50, "é" * 50, "y" * 3_000_000, LONG]
    pages = [(i * 7 % 31, h) for i, h in enumerate(html)]
    urls = ["http://a.test/x y?q=1\r\nHost: b", None, "", "no address", "https://ü.test"]
    frame = spark.createDataFrame([(i, urls[n % 5], h, "x") for n, (i, h) in enumerate(pages)], "page_id long, url string, html string, type string")
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    got = page_captures(spark, str(tmp_path)).collect()
    assert len(got) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected(pages)
    assert {r.url for r in got} == {"http://a.test/x%20y?q=1%0D%0AHost:%20b", None, "", "no%20address", "https://ü.test"}


def test_stored_pages(spark, odd):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in page_captures(spark, odd).collect()}
    assert got == expected(pages)


def test_payloads_are_kept_byte_by_byte(spark, tmp_path):
    data = [bytes(range(256)), b"", None, bytes(range(256))]
    rows = [(str(i) + " <ü>", "http://a.test/", d, {"seen": "a\r\nb"}) for i, d in enumerate(data)]
    write_archives(spark.createDataFrame(rows, "id string, url string, payload binary, details map<string, string>"), f"{tmp_path}/a")
    records = read_archives(spark, f"{tmp_path}/a").where("type = 'response'").collect()
    assert sorted(bytes(r.payload) for r in records) == [b"", b"", bytes(range(256))]
    captures = assemble_captures(read_archives(spark, f"{tmp_path}/a")).collect()
    assert len(captures) == 4 and all(c.metadata[0].fields == {"seen": "a b"} and len(c.requests) == 1 for c in captures)
    write_archives(spark.createDataFrame([], "id string, url string, payload binary, details map<string, string>"), f"{tmp_path}/b")
    assert assemble_captures(read_archives(spark, f"{tmp_path}/b")).count() == 0


def record(kind, name, *fields, block=b"ab"):
    head = [b"WARC/1.0", b"warc-type: " + kind, b"WARC-Record-ID: <" + name + b">", *fields, b"Content-Length: %d" % len(block), b"", block]
    return b"\r\n".join(head) + b"\r\n\r\n"


def test_records_may_name_each_other_either_way(spark):
    stream = record(b"warcinfo", b"i") + record(b"request", b"q") + record(b"response", b"r", b"WARC-Concurrent-To: <q>", b"WARC-Concurrent-To: <m>")
    stream += record(b"metadata", b"m", b"WARC-Concurrent-To: <r>") + record(b"request", b"alone") + record(b"resource", b"s")
    for size in (1, 7, 10_000):
        parsed = list(parse_records(stream[i : i + size] for i in range(0, len(stream), size)))
        assert [p["record_id"] for p in parsed] == ["<i>", "<q>", "<r>", "<m>", "<alone>", "<s>"]
    rows = [(p["record_id"], p["type"], p["url"], p["date"], p["concurrent_to"], dict(p["fields"])) for p in parsed]
    frame = spark.createDataFrame(rows, "record_id string, type string, url string, date string, concurrent_to array<string>, fields map<string, string>")
    found = {c.response.record_id: c for c in assemble_captures(frame.withColumn("capture", F.lit(1))).collect()}
    assert set(found) == {"<r>", "<s>"} and found["<s>"].requests is None
    assert [r.record_id for r in found["<r>"].requests] == ["<q>"] and [r.record_id for r in found["<r>"].metadata] == ["<m>"]


@pytest.mark.parametrize("broken", [b"<html>\r\n\r\n", record(b"response", b"r")[:-6], b"WARC/1.0\r\nWARC-Type: response\r\n\r\n"])
def test_broken_archives_are_errors(broken):
    with pytest.raises(ValueError):
        list(parse_records([record(b"response", b"a"), broken]))
