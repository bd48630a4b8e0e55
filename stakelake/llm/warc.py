"""WARC archives: a writer with one gzip member per record, and a reader that salvages damaged files.

The reader checks each record as it goes: that its member unpacks, its header is whole, its length
fits and its digest is right. After a failed check it searches for the next valid gzip member or
version line, goes on from there, and reports the bytes in between as a gap. Members with several
records are searched in the same way once unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.llm.common import map_arrow

VERSION = b"WARC/1.1"
GZIP = b"\x1f\x8b\x08"
PIECE = 1 << 16
#: An empty gzip member. Spark's text writer puts it between records, where unpackers pass over it.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|" + _LINE.pattern)
_RECORDS = (
    "kind string, path string, offset long, length long, record_type string, record_id string, "
    "refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary, reason string"
)
_TYPES = [pa.int64() if " long" in c else pa.binary() if " binary" in c else pa.string() for c in _RECORDS.split(", ")]
_NAMES = [c.split()[0] for c in _RECORDS.split(", ")]


def record(record_id: str, uri: str, payload: bytes, digest: str, date: str, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri),
        f"WARC-Payload-Digest: sha256:{digest}",
        "WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{refers_to}>",
        ]
    return VERSION + b"\r\n" + "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write `pages` to a new folder of gzipped WARC files, one record per row.

    Columns: record_id, uri (null: empty), payload (binary; null: empty), payload_digest (SHA-256 in
    hex) and refers_to (the record id that a revisit repeats, or null); others are ignored.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        members = [
            gzip.compress(record(i, uri or "", payload or b"", digest, date, of), 6, mtime=0)
            for i, uri, payload, digest, of in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        ]
        return pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    rows = pages.select("record_id", "uri", "payload", "payload_digest", "refers_to")
    # The text writer puts out the bytes as they are; only the separator passes through an encoding.
    map_arrow(rows, step, "member binary").select(F.col("member").cast("string")).write.option(
        "encoding", "ISO-8859-1"
    ).option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path)


def _unpack(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at a position, and where the member ends."""
    member, out, view = zlib.decompressobj(31), [], memoryview(data)
    while not member.eof:
        if at >= len(data):
            raise ValueError("gzip member ends too early")
        piece = view[at : at + PIECE]
        out.append(member.decompress(piece))
        at += len(piece) - len(member.unused_data)
    return b"".join(out), at


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record at a position, and where it ends; ValueError if a check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if not _LINE.match(data, at) or head_end < 0:
        raise ValueError("no complete record header")
    lines = re.sub(rb"\r\n[ \t]+", b" ", data[at:head_end]).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = head_end + 4
    stop = start + int(fields["content-length"])
    block = data[start:stop]
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("content length does not fit")
    if fields.get("warc-block-digest", "").startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(block).digest()).decode() != fields["warc-block-digest"][5:].upper():
            raise ValueError("block digest differs")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        size = int(told[1]) if told else len(payload)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    digest = fields.get("warc-payload-digest", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": bare("warc-record-id"),
        "refers_to": bare("warc-refers-to"),
        "target_uri": bare("warc-target-uri"),
        "payload_digest": digest.partition(":")[2] or None,
        "payload_bytes": size,
        "payload": None if fields.get("warc-type") == "revisit" else payload,
    }, stop + 4


def _salvage_member(data: bytes, at: int) -> tuple[list[dict], int]:
    """The records and gaps in the gzip member at a position, and where it ends; ValueError if it
    holds no valid record. The reason of a gap tells its place in the unpacked bytes."""
    inside, end = _unpack(data, at)
    found = list(salvage(inside, packed=False))
    gaps = [row for row in found if row["kind"] == "gap"]
    if gaps and len(gaps) == len(found):
        raise ValueError(gaps[0]["reason"])
    for gap in gaps:
        gap["reason"] += f", in unpacked bytes {gap['offset']} to {gap['offset'] + gap['length']}"
    return found, end


def salvage(data: bytes, packed: bool = True) -> Iterator[dict]:
    """The records of an archive file, and a row for each gap of bytes that hold no valid record.

    Offset and length are those in the file: in gzip members, those of the member. Without `packed`,
    no gzip members are looked for.
    """
    at, bad, reason = 0, None, None
    while at < len(data):
        try:
            if packed and data.startswith(GZIP, at):
                found, end = _salvage_member(data, at)
            else:
                row, end = _parse(data, at)
                found = [{"kind": "record", **row}]
        except (ValueError, zlib.error) as error:
            if bad is None:
                bad, reason = at, str(error)
            following = (_START if packed else _LINE).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad is not None:
            yield {"kind": "gap", "offset": bad, "length": at - bad, "reason": reason}
            bad = None
        for row in found:
            yield row | {"offset": at, "length": end - at}
        at = end
    if bad is not None:
        yield {"kind": "gap", "offset": bad, "length": len(data) - bad, "reason": reason}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records (kind `record`) and quarantined gaps (kind `gap`) of all archives in a folder.

    Files may be gzipped by record or plain. Each is read by one task, so keep files well under a
    task's memory. An empty folder or file gives no rows.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append(row | {"path": name.as_py()})
                    size += len(row.get("payload") or b"") + 500
                    if size > PIECE << 7:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(zip(_NAMES, _TYPES, strict=True)))
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(zip(_NAMES, _TYPES, strict=True)))

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(path)
    return files.select("path", "content").mapInArrow(step, _RECORDS)


def with_revisits(pages: DataFrame, repeats: DataFrame) -> DataFrame:
    """Pages with `refers_to` set where an earlier page has the same payload digest.

    `repeats` holds payload_digest and first_id, the smallest record id among equal payloads.
    """
    return pages.join(repeats, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    )
