"""Write pages to WARC archives and read archives back.

Long records are written in segments: the first holds the record's headers,
the continuations name its identifier and their number, and the last one the
total length.  Reading groups the segments of a record from wherever they lie,
orders them, verifies the length and undoes the chunked transfer framing.

Archives are plain WARC files of version 1.0 or 1.1, read in splits at the line
that begins a record.  The writer cuts a chunk wherever a page itself contains
such a line, so it never stands inside a record.  An archive from elsewhere may
have one there behind an empty line; that record comes back as incomplete.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import fresh_dir
from tablewright.sources.tables import read_table

VERSION = b"WARC/1.1\r\n"
# How the first line of a record begins in every version.
MARK = "WARC/1."
BREAK = "\r\n\r\n"
CHUNK_BYTES = 4096
SEGMENT_BYTES = 16_384
# Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A parsed record and a decoded one, for Spark and for Arrow.
RECORD_DDL = "struct<type: string, id: string, number: int, total: bigint, uri: string, refers_to: string, digest: string, block: binary>"
RECORD = pa.struct(
    [
        ("type", pa.string()),
        ("id", pa.string()),
        ("number", pa.int32()),
        ("total", pa.int64()),
        ("uri", pa.string()),
        ("refers_to", pa.string()),
        ("digest", pa.string()),
        ("block", pa.binary()),
    ]
)
CONTENT_DDL = "struct<payload: binary, payload_bytes: bigint, complete: boolean>"
CONTENT = pa.struct([("payload", pa.binary()), ("payload_bytes", pa.int64()), ("complete", pa.bool_())])


def pieces(data: bytes, size: int) -> list[bytes]:
    """Cut UTF-8 text into pieces of at most ``size`` bytes between characters."""
    found, start = [], 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        found.append(data[start:end])
        start = end
    return found


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunks, none of which holds the first line of a record."""
    safe = re.split(rb"(?<=WAR)(?=C/1\.)", payload)
    chunks = [chunk for part in safe for chunk in pieces(part, CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def unchunked(body: bytes) -> bytes | None:
    """Undo chunked framing; None if it breaks off or is malformed."""
    found, at = [], 0
    while match := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size, start = int(match[1], 16), match.end()
        if size == 0:
            return b"".join(found)
        if body[start + size : start + size + 2] != b"\r\n":
            return None
        found.append(body[start : start + size])
        at = start + size + 2
    return None


def page_records(name: str, uri: str | None, payload: bytes, refers_to: str | None, date: str, segment: int) -> list[bytes]:
    """The WARC records of one page, each without the line breaks that end it."""
    shared = [f"WARC-Date: {date}", *([f"WARC-Target-URI: {re.sub(r'[\s\x00-\x1f]', '%20', uri)}"] if uri else [])]
    shared.append(f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}")

    def record(headers: list[str], block: bytes) -> bytes:
        lines = [*headers, *shared, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
        return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block

    if refers_to is not None:
        head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        return [record(["WARC-Type: revisit", f"WARC-Record-ID: <{name}>", f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"], head)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = pieces(block, segment)
    if len(parts) == 1:
        return [record(["WARC-Type: response", f"WARC-Record-ID: <{name}>"], block)]
    records = [record(["WARC-Type: response", f"WARC-Record-ID: <{name}>", "WARC-Segment-Number: 1"], parts[0])]
    for number, part in enumerate(parts[1:], 2):
        own = ["WARC-Type: continuation", f"WARC-Record-ID: <{name}:{number}>", f"WARC-Segment-Origin-ID: <{name}>", f"WARC-Segment-Number: {number}"]
        total = [f"WARC-Segment-Total-Length: {len(block)}"] if number == len(parts) else []
        records.append(record([*own, *total], part))
    return records


def parsed_record(data: bytes) -> dict:
    """The fields of one record; a block that is not as long as declared is left out."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
    ident = lambda k: fields[k].strip("<>") if k in fields else None
    number = lambda k: int(fields[k]) if fields.get(k, "").isdigit() else None
    size = number("content-length")
    return {
        "type": fields.get("warc-type"),
        "id": ident("warc-segment-origin-id") or ident("warc-record-id"),
        "number": number("warc-segment-number") or 1,
        "total": number("warc-segment-total-length"),
        "uri": fields.get("warc-target-uri"),
        "refers_to": ident("warc-refers-to"),
        "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "block": block[:size] if size is not None and len(block) >= size else None,
    }


def content(segments: list[dict], digest: str | None, revisit: bool) -> dict:
    """The payload of a record from its ordered segments, if everything about it is right."""
    total = segments[-1]["total"]
    whole = [s["number"] for s in segments] == list(range(1, len(segments) + 1)) and all(s["block"] is not None for s in segments)
    block = b"".join(s["block"] for s in segments) if whole else b""
    head, _, body = block.partition(b"\r\n\r\n")
    if not whole or total not in (None, len(block)) or (total is None and len(segments) > 1):
        return {"payload": None, "payload_bytes": None, "complete": False}
    if revisit:
        size = re.search(rb"(?i)content-length: *(\d+)", head)
        return {"payload": None, "payload_bytes": int(size[1]) if size else None, "complete": size is not None}
    payload = unchunked(body) if re.search(rb"(?i)transfer-encoding: *chunked", head) else body
    right = payload is not None and digest in (None, hashlib.sha256(payload).hexdigest())
    return {"payload": payload if right else None, "payload_bytes": len(payload) if right else None, "complete": right}


def write_archive(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    uri: str = "url",
    payload: str = "html",
    date: str = "2000-01-01T00:00:00Z",
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write one record per page below a new folder ``path``.

    The payload is the text in UTF-8; null is empty.  Of equal payloads of at
    least REVISIT_BYTES, the page with the smallest key is written in full and
    the others are revisit records that refer to it.  A record is called
    ``urn:page:KEY``; a page without a key is ``urn:page:`` with its digest.
    """

    @F.arrow_udf("array<binary>")
    def records(names: pa.Array, uris: pa.Array, texts: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = zip(names.to_pylist(), uris.to_pylist(), texts, firsts.to_pylist(), strict=True)
        return pa.array([page_records(n, u, t.as_py().encode(), f, date, segment_bytes) for n, u, t, f in rows], pa.list_(pa.binary()))

    text = F.coalesce(F.col(payload), F.lit(""))
    digest = F.sha2(text.cast("binary"), 256)
    sized = pages.select(F.col(key).alias("key"), digest.alias("digest"), F.octet_length(text).alias("size"))
    copied = sized.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    # Stored first, so that Spark knows its size and need not move all pages for a small table.
    table = fresh_dir(pages.sparkSession, "copied-pages")
    copied.where("n > 1").select("digest", "first").write.parquet(table)
    named = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"), text.alias("text"), digest.alias("digest"))
    joined = named.join(pages.sparkSession.read.parquet(table), "digest", "left")
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("key").cast("string"), F.concat(F.lit(":"), "digest")))
    first = F.when(F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first")), F.concat(F.lit("urn:page:"), F.col("first").cast("string")))
    rows = joined.select(F.explode(records(name, F.col("uri"), F.col("text"), first)).alias("record"))
    rows.select(F.col("record").cast("string").alias("value")).write.option("lineSep", BREAK).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, put together from its segments.

    Columns: ``record_id``, ``record_type``, ``uri``, ``refers_to``,
    ``payload_digest``, ``payload`` (null for revisits), ``payload_bytes`` and
    ``complete``: false, with neither payload nor size, if a segment is
    missing, a length differs, the framing is broken or the digest does not
    match.  Records that repeat come back each time, but once if they have segments.
    """

    @F.arrow_udf(RECORD_DDL)
    def parse(rows: pa.Array) -> pa.Array:
        return pa.array([parsed_record(r.as_py()) for r in rows], RECORD)

    @F.arrow_udf(CONTENT_DDL)
    def assemble(segments: pa.Array, digests: pa.Array, kinds: pa.Array) -> pa.Array:
        rows = zip(segments, digests.to_pylist(), kinds.to_pylist(), strict=True)
        return pa.array([content(s.as_py(), d, k == "revisit") for s, d, k in rows], CONTENT)

    lines = spark.read.option("lineSep", BREAK + MARK).text(path)
    record = F.regexp_replace(F.col("value"), "^(WARC/1\\.)?[0-9]+\r\n", "")
    in_segments = F.contains(F.lower(F.substring_index(record, BREAK, 1)), F.lit("\nwarc-segment-number:"))

    def parsed(rows: DataFrame) -> DataFrame:
        return rows.select(parse.asNondeterministic()(record.cast("binary")).alias("r")).select("r.*").where("id is not null")

    segment, named = F.struct("number", "total", "block"), ("type", "uri", "refers_to", "digest")
    # Most records have no segments and need not meet any other.
    alone = parsed(lines.where(~in_segments)).select("id", F.array(segment).alias("segments"), *named)
    joined = parsed(lines.where(in_segments)).groupBy("id").agg(
        F.sort_array(F.collect_set(segment)).alias("segments"),
        *[F.max(F.when(F.col("type") != "continuation", F.col(c))).alias(c) for c in named],
    )
    whole = alone.unionByName(joined)
    read = whole.withColumn("content", assemble.asNondeterministic()("segments", "digest", "type"))
    return read.select(
        F.col("id").alias("record_id"),
        F.col("type").alias("record_type"),
        "uri",
        "refers_to",
        F.col("digest").alias("payload_digest"),
        "content.*",
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    path = fresh_dir(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, "^urn:page:(\\d+)$", 1).try_cast("bigint")
    return read_archive(spark, path).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "complete",
    )
