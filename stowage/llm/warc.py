"""Web archives: write pages as WARC records, read records back, join their segments.

A record whose block is long is written as segments, as the WARC format provides: the
first carries the record's headers, the others name it as their origin and are numbered,
and the last states the total length.  Reading groups the segments by origin, orders
them by number, compares the total length and only then decodes the payload from its
chunked transfer framing.

Pages with equal payloads are stored once; the others are short ``revisit`` records that
refer to it.  Archives are written and read by Spark's own file formats, so they can lie
wherever Spark reads and writes.  One file holds a bounded number of bounded records and
one page must fit in a task's memory.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import work_dir

BREAK = b"\r\n"
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
FILE_RECORDS = 500
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A header of our own: rows that share an id, or have none, keep their segments apart by it.
SEGMENT_SET = "Segment-Set"
RECORD = "record_id string, record_type string, refers_to string, target_uri string"
SEGMENT = "origin string, set string, segment int, total_length long, block binary"
READ = f"{RECORD}, payload_bytes long, payload_digest string, complete boolean"


def pieces(data: bytes, size: int) -> Iterator[bytes]:
    """Cut UTF-8 bytes into pieces of at most ``size``, never inside a character."""
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[start:end]
        start = end


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing: each chunk's length in hex, the chunk, and a last length of 0."""
    framed = [b"%x\r\n%b\r\n" % (len(piece), piece) for piece in pieces(payload, CHUNK_BYTES)]
    return b"".join([*framed, b"0\r\n\r\n"])


def unchunked(framed: bytes) -> bytes | None:
    """Undo ``chunked``; None if the framing is cut short or broken."""
    found, at = [], 0
    while (line := framed.find(BREAK, at)) >= 0:
        try:
            size = int(framed[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(found)
        at = line + 2 + size + 2
        if framed[at - 2:at] != BREAK:
            return None
        found.append(framed[line + 2:at - 2])
    return None


def headers(fields: dict[str, object]) -> bytes:
    """A WARC header; fields that are None are left out."""
    clean = {k: str(v).replace("\r", "%0D").replace("\n", "%0A") for k, v in fields.items() if v is not None}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in clean.items()), "", ""]).encode()


def page_records(record_id: str, url: str | None, html: str | None, digest: str, refers_to: str | None,
                 captured: str) -> list[str]:
    """The records of one page: a revisit, or a response in one or more segments."""
    payload = (html or "").encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        blocks = [http + b"Content-Length: %d\r\n\r\n" % len(payload)]
    else:
        blocks = list(pieces(http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload), SEGMENT_BYTES))
    found, row = [], uuid4().hex
    for k, block in enumerate(blocks, 1):
        fields = {"WARC-Type": "continuation" if k > 1 else "revisit" if refers_to else "response",
                  "WARC-Record-ID": f"<{record_id}>" if k == 1 else f"<{record_id}:{k}>",
                  "WARC-Date": captured, "Content-Length": len(block)}
        if k == 1:
            fields |= {"WARC-Target-URI": url, "Content-Type": "application/http; msgtype=response",
                       "WARC-Payload-Digest": f"sha1:{digest}"}
        if refers_to:
            fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
        if len(blocks) > 1:
            fields |= {"WARC-Segment-Number": k, SEGMENT_SET: row}
            if k > 1:
                fields |= {"WARC-Segment-Origin-ID": f"<{record_id}>"}
            if k == len(blocks):
                fields |= {"WARC-Segment-Total-Length": sum(map(len, blocks))}
        found.append((headers(fields) + block).decode())
    return found


def page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def write_archives(pages: DataFrame, path: str, captured: str = "2025-01-15T00:00:00Z") -> None:
    """Write one record per row of ``page_id``, ``url``, ``html`` (null: empty) as ``.warc`` text, gzipped.

    Among payloads of at least ``REVISIT_BYTES`` that are equal, the page with the largest
    id is stored and the others revisit it.  Only ids and digests are grouped.  Pages without an
    id are always stored, and so is each row of a repeated id that isn't a revisit.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    long = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", "digest")
    stored = long.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
    revisits = (long.join(stored.where("copies > 1").drop("copies"), "digest")
                .where(F.col("page_id") < F.col("stored")).select("page_id", "stored").distinct())

    @F.pandas_udf("array<string>")
    def records(ids: pd.Series, urls: pd.Series, htmls: pd.Series, digests: pd.Series,
                stored_ids: pd.Series) -> pd.Series:
        rows = zip(ids, urls, htmls, digests, stored_ids, strict=True)
        return pd.Series([page_records(*row, captured) for row in rows], dtype=object)

    rows = pages.join(revisits, "page_id", "left")
    name = F.coalesce(page_urn(F.col("page_id")), F.lit("urn:page:unknown"))
    (rows.select(F.explode(records(name, "url", "html", "digest",
                                   page_urn(F.col("stored")))).alias("record"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of each record of an archive file, gzipped or not."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:60]!r}")
            continue
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def describe(fields: dict[str, str]) -> tuple:
    """Record id, type, the record referred to and the address, as in ``RECORD``."""
    name = {k: fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-refers-to")}
    return name["warc-record-id"], fields.get("warc-type"), name["warc-refers-to"], fields.get("warc-target-uri")


def read_payload(fields: tuple, block: bytes, expected: int | None = None) -> tuple:
    """A row of ``READ``.  A revisit's payload length and digest are those that it states."""
    from hashlib import sha1

    head, _, body = block.partition(b"\r\n\r\n")
    http = dict(line.lower().split(b": ", 1) for line in head.split(BREAK)[1:] if b": " in line)
    whole = expected is None or expected == len(block)
    if fields[1] == "revisit":
        return *fields, int(http.get(b"content-length", 0)), None, whole
    payload = unchunked(body) if http.get(b"transfer-encoding") == b"chunked" else body
    if payload is None or not whole:
        return *fields, None, None, False
    return *fields, len(payload), sha1(payload).hexdigest(), True


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``READ``.

    ``complete`` is false, and length and digest are null, where segments are missing or
    the framing is broken.  Only records in segments are shuffled.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    names = [c.split()[0] for c in READ.split(", ")]

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_records(content):
                    if "warc-segment-number" not in fields:
                        row = read_payload(describe(fields), block)
                        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        rows.append((*row[:5], row[5] or (stated if row[1] == "revisit" else None), row[6]))
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in f"{RECORD}, {SEGMENT}".split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_records(content):
                    if "warc-segment-number" in fields:
                        about = describe(fields)
                        origin = fields.get("warc-segment-origin-id", f"<{about[0]}>").strip("<>")
                        total = fields.get("warc-segment-total-length")
                        rows.append((*about, origin, fields.get(SEGMENT_SET.lower(), ""), int(fields["warc-segment-number"]),
                                     int(total) if total else None, block))
                yield pd.DataFrame(rows, columns=columns).astype({"total_length": "Int64"})

    def reassemble(segments: pd.DataFrame) -> pd.DataFrame:
        ordered = segments.drop_duplicates("segment").sort_values("segment")
        first = ordered.iloc[0]
        about = (first["origin"], *first[["record_type", "refers_to", "target_uri"]])
        total = ordered["total_length"].max()
        row = read_payload(about, b"".join(ordered["block"]), -1 if pd.isna(total) else int(total))
        return pd.DataFrame([row], columns=names).astype({"payload_bytes": "Int64"})

    joined = (files.mapInPandas(parts, f"{RECORD}, {SEGMENT}").groupBy("origin", "set")
              .applyInPandas(reassemble, READ))
    return files.mapInPandas(single, READ).unionByName(joined)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each page's record holds."""
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)

    def page_id(name: str) -> Column:
        return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return read_archives(spark, path).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"), "complete")
