"""Archives written and read back, with segments, copies and damaged records."""

import hashlib
import os
import uuid

from tablewright.llm import warc


def test_round_trip(spark, scratch):
    line = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [
        (1, "http://a/1\r\nX: y", "x" * 150), (2, None, "x" * 150), (0, "u", "x" * 150), (3, "u", None), (4, "u", ""),
        (5, "u", "short"), (6, "u", "short"), (7, "u", f"a{line}b{line}" * 30 + "WARC/1.1\r\n"), (8, "u", "é日\U0001f600" * 20_000),
        (9, "u", "WARC/1.1\r\n"), (12, "u", "\r\n\r\nWARC/1.0 is old"), (None, "u", "y"), (10, "u", "\r\n" * 9000), (11, "u", "twice"), (11, "u", "twice"),
    ]
    path = os.path.join(scratch, uuid.uuid4().hex)
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=1000)
    got = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
    assert len(got) == 14 and all(r.complete for r in got.values())
    for key, _, text in pages:
        data = (text or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        r = got[f"urn:page:{key}" if key is not None else f"urn:page::{digest}"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), digest)
        if key in (1, 2):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:0", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)


def test_damaged_records_are_reported(spark, scratch):
    # Records damaged on purpose: a lost segment, a short block, a broken chunk and a wrong digest.
    whole = warc.page_records("long", "u", b"z" * 5000, None, "2000-01-01T00:00:00Z", 1000)
    cut = warc.page_records("cut", "u", b"z" * 50, None, "2000-01-01T00:00:00Z", 1000)[0][:-5]
    chunk = warc.page_records("chunk", "u", b"z" * 50, None, "2000-01-01T00:00:00Z", 1000)[0].replace(b"\r\n32\r\n", b"\r\n31\r\n")
    digest = warc.page_records("digest", "u", b"z" * 50, None, "2000-01-01T00:00:00Z", 1000)[0].replace(b"zz", b"zy")
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.mkdir(path)
    with open(os.path.join(path, "a.warc"), "wb") as out:
        out.write(b"".join(r + b"\r\n\r\n" for r in [*whole[:2], *whole[3:], cut, chunk, digest]))
    got = warc.read_archive(spark, path).collect()
    assert {(r.record_id, r.complete, r.payload) for r in got} == {(n, False, None) for n in ("long", "cut", "chunk", "digest")}


def test_archives_of_version_1_0(spark, scratch):
    # Written by hand: a record of each kind, with header names in any letter case.
    body = "HTTP/1.0 200 OK\r\n\r\nhello"
    records = [
        f"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <a>\r\nWARC-TARGET-URI: http://a/\r\ncontent-length: {len(body)}\r\n\r\n{body}",
        "WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <b>\r\nContent-Length: 0\r\n\r\n",
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <c>\r\nContent-Length: {len(body)}\r\n\r\n{body}",
    ]
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.mkdir(path)
    with open(os.path.join(path, "a.warc"), "w", encoding="utf-8", newline="") as out:
        out.write("".join(r + "\r\n\r\n" for r in records))
    got = {r.record_id: (r.record_type, r.uri, bytes(r.payload), r.complete) for r in warc.read_archive(spark, path).collect()}
    assert got == {"a": ("response", "http://a/", b"hello", True), "b": ("warcinfo", None, b"", True), "c": ("resource", None, b"hello", True)}


def test_no_pages(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archive(spark, path).collect() == []
