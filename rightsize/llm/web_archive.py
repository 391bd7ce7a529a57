"""Web archives (WARC): writing with payload de-duplication, and salvage reading.

Records are written as gzip members of their own.  The reader takes compressed
and plain records.  When one fails a check, it looks for the next gzip member
or version line that starts a valid record, goes on there, and reports the
bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rightsize.llm.common import new_folder, read_files, stored, write_files

SHORT = 100  # bytes; shorter payloads are never replaced by a revisit record
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PIECE = 1 << 14


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the payload's size and digest but not its bytes."""
    body = HTTP + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def _intact(payload: bytes, label: str) -> bool:
    """Whether a payload has the digest of a label like ``sha1:3I42H3S6``, in base 32 or hexadecimal; unknown kinds pass."""
    kind, _, digest = label.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind, payload)
    return digest.lower() == found.hexdigest() or digest.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def _parse(data: bytes) -> dict:
    """Fields and payload of a whole record; ValueError names the check that failed."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("no record header")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("wrong length")
    body = rest[:-4]
    http = fields.get("content-type", "").startswith("application/http")
    payload = body.partition(b"\r\n\r\n")[2] if http else body
    if fields.get("warc-type") != "revisit" and not _intact(payload, fields.get("warc-payload-digest", "")):
        raise ValueError("wrong digest")
    return {"fields": fields, "payload": payload}


def salvage(stream: BinaryIO) -> Iterator[dict]:
    """Every valid record (``offset, length, fields, payload``) and every gap (``offset, length, reason``)."""
    held, base, at, gap, reason = bytearray(), 0, 0, None, ""

    def more() -> bool:
        held.extend(part := stream.read(1 << 20))
        return bool(part)

    def member() -> tuple[int, bytes]:
        """End and content of the gzip member at ``at``."""
        unzip, out, i = zlib.decompressobj(31), [], at
        while not unzip.eof:
            if i >= len(held) and not more():
                raise ValueError("cut short")
            piece = bytes(held[i : i + _PIECE])
            out.append(unzip.decompress(piece))
            i += len(piece)
        return i - len(unzip.unused_data), b"".join(out)

    def plain() -> tuple[int, bytes]:
        """End and content of the plain record at ``at``."""
        while (head := held.find(b"\r\n\r\n", at)) < 0:
            if not more():
                raise ValueError("cut short")
        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", held[at : head + 2])
        if not length:
            raise ValueError("no length")
        end = head + 8 + int(length[1])
        if len(held) < end:  # look at the end before reading up to it, as the length may be damaged
            stream.seek(base + end - 4)
            closing = stream.read(4)
            stream.seek(base + len(held))
            if closing != b"\r\n\r\n":
                raise ValueError("wrong length")
        while len(held) < end:
            if not more():
                raise ValueError("cut short")
        return end, bytes(held[at:end])

    while True:
        if at >= 1 << 20:
            del held[:at]
            base, at = base + at, 0
        while len(held) - at < 16 and more():
            pass
        if at == len(held):
            break
        found = None
        if _START.match(held, at):
            try:
                end, data = (member if held[at] == 0x1F else plain)()
                found = _parse(data)
            except (ValueError, zlib.error) as error:
                why = str(error)
        else:
            why = "no record start"
        if found:
            if gap is not None:
                yield {"offset": gap, "length": base + at - gap, "reason": reason}
                gap = None
            yield {"offset": base + at, "length": end - at} | found
            at = end
            continue
        if gap is None:
            gap, reason = base + at, why
        at += 1
        while not (start := _START.search(held, at)):
            at = max(at, len(held) - 10)
            if at >= 1 << 20:
                del held[:at]
                base, at = base + at, 0
            if not more():
                at = len(held)
                break
        else:
            at = start.start()
    if gap is not None:
        yield {"offset": gap, "length": base + at - gap, "reason": reason}


def write_archives(pages: DataFrame) -> list[tuple[str, int]]:
    """Archive ``page_id, url, html`` rows; ``(path, records)`` of each file.

    Of equal payloads of at least ``SHORT`` bytes, the one with the smallest
    page id is a response and the others revisit it.  A null html is an empty
    payload; a page without an id is always a response.  Repeated rows each get
    a record.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    long = F.octet_length("html") >= SHORT
    repeated = page.filter(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stored(repeated.filter("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    rows = page.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("first"))

    def write(out: BinaryIO, batches: Iterator[pa.RecordBatch]) -> int:
        n = 0
        for batch in batches:
            for page_id, url, html, digest, first in zip(*batch.columns):
                out.write(record(page_id.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(), first.as_py(), date))
                n += 1
        return n

    return write_files(rows, new_folder(pages.sparkSession, "archives"), ".warc.gz", write)


def read_archives(spark: SparkSession, paths: list[str], with_payload: bool = True) -> DataFrame:
    """One row per record, and one of type ``quarantined`` per byte gap with the reason.

    Payloads are checked in any case; ``with_payload=False`` leaves them out of the rows.
    """
    names = ["path", "offset", "length", "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "reason"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    if with_payload:
        names.append("payload")
        types.append(pa.binary())

    def number(text: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", text or "")
        return int(found[1]) if found else None

    def rows(stream: BinaryIO, path: str) -> Iterator[tuple]:
        for x in salvage(stream):
            f = x.get("fields", {})
            size = f.get("x-payload-length", "")
            yield (
                path, x["offset"], x["length"], number(f.get("warc-record-id")), f.get("warc-target-uri"),
                int(size) if size.isdigit() else len(x["payload"]) if f else None,
                f.get("warc-payload-digest", "").rpartition(":")[2] or None,
                f.get("warc-type") if f else "quarantined", number(f.get("warc-refers-to")), x.get("reason"),
                *([x.get("payload")] if with_payload else []),
            )

    def read(stream: BinaryIO, path: str, _: int) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for row in rows(stream, path):
            part.append(row)
            size += row[2]
            if size > 1 << 23:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
                part, size = [], 0
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    schema = ", ".join(f"{n} {kinds[t]}" for n, t in zip(names, types))
    return read_files(spark, [(p, 0) for p in paths], schema, read)
