"""Write pages to WARC archives and put the archived payloads together again.

A page becomes an HTTP response whose body has chunked transfer framing. A
block longer than ``SEGMENT`` bytes is divided: the response holds the first
segment, and continuation records name its identifier as their origin. A payload
that another page has too is stored once; the other pages only revisit it.

Reading parses the archives in parallel. Whole records are decoded where they
are read. Segments are grouped by the origin's identifier, ordered by number,
joined, checked against the total length, and then decoded.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.llm.storage import file_system

#: Bytes of a record's block before it is continued in another record.
SEGMENT = 64 << 10
#: Bytes of a chunk of the HTTP transfer framing.
CHUNK = 16 << 10
#: Shorter payloads are always stored, even if they are equal.
SHARED_BYTES = 1000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, "
            "origin string, number int, total long, body binary")
_NAMES = [x.split()[0] for x in _RECORDS.split(", ")]
_ID = re.compile(r"<urn:x-page:(-?\d+):")


def page_urn(page_id: int, digest: str) -> str:
    """A record's identifier: a page and its payload."""
    return f"<urn:x-page:{page_id}:{digest}>"


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files, and the table ``archives`` that lists them.

    Of pages with equal payloads of at least ``SHARED_BYTES`` the one with the
    largest ``page_id`` is a response and the others revisit it. A null html is
    an empty payload and a null url an empty one. Rows repeated whole are one
    capture. Other columns are ignored; an empty table gives no archives.
    """
    known = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (known.where(F.length("payload") >= SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored_at"), F.min("page_id").alias("least")).where("least < stored_at").drop("least"))
    marked = known.join(shared, "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        path, sink, n = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if sink is None:
                    files.create_dir(root, recursive=True)
                    sink = files.open_output_stream(path, compression=None)
                for record in page_records(**row):
                    packed = zlib.compressobj(1, wbits=31)
                    sink.write(packed.compress(record) + packed.flush())
                n += 1
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "pages": n}])

    marked.mapInArrow(write, "path string, pages long").write.parquet(f"{folder}/archives")


def page_records(page_id: int, url: str, payload: bytes, digest: str, stored_at: int | None) -> Iterator[bytes]:
    """The WARC records of one page."""
    own = page_urn(page_id, digest)
    common = {"WARC-Target-URI": url.replace("\r", "").replace("\n", ""), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if stored_at is not None and stored_at != page_id:
        http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        yield _record("revisit", own, http, common | {"WARC-Profile": _PROFILE, "WARC-Refers-To": page_urn(stored_at, digest)})
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    if len(block) <= SEGMENT:
        yield _record("response", own, block, common)
        return
    yield _record("response", own, block[:SEGMENT], common | {"WARC-Segment-Number": "1"})
    for number, at in enumerate(range(SEGMENT, len(block), SEGMENT), 2):
        fields = {"WARC-Segment-Origin-ID": own, "WARC-Segment-Number": str(number)}
        if at + SEGMENT >= len(block):
            fields["WARC-Segment-Total-Length"] = str(len(block))
        yield _record("continuation", f"{own[:-1]}:{number}>", block[at:at + SEGMENT], fields)


def _record(kind: str, record_id: str, block: bytes, fields: dict[str, str]) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": "1970-01-01T00:00:00Z", **fields,
            "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def to_chunks(payload: bytes) -> bytes:
    """Chunked transfer framing: each chunk's length in hexadecimal digits, then its bytes; length 0 ends it."""
    parts = (payload[at:at + CHUNK] for at in range(0, len(payload), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk ends before its length")
        parts.append(part)
        at = end + 4 + size


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of an HTTP response and its decoded body."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = _fields(head)
    return fields, from_chunks(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def archive_records(source: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and block of each record of a gzipped archive, one gzip member at a time."""
    data, member, parts = b"", zlib.decompressobj(wbits=31), []
    while data or (data := source.read(1 << 20)):
        parts.append(member.decompress(data))
        data = member.unused_data
        if member.eof:
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            fields = _fields(head)
            yield fields, rest[:int(fields["content-length"])]
            member, parts = zlib.decompressobj(wbits=31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def _parsed(fields: dict[str, str], block: bytes) -> tuple:
    number = fields.get("warc-segment-number")
    row = (fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
           fields.get("warc-payload-digest", "").removeprefix("sha1:"))
    if number is not None:
        total = fields.get("warc-segment-total-length")
        return (*row, None, fields.get("warc-segment-origin-id", row[0]), int(number), total and int(total), block)
    http, payload = http_payload(block)
    if row[1] == "revisit":
        return (*row, int(http["content-length"]), None, None, None, None)
    _check_digest(row[0], payload, row[3])
    return (*row, len(payload), None, None, None, payload)


def _check_digest(record_id: str, payload: bytes, digest: str) -> None:
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{record_id}: the payload doesn't have its digest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived page: ``page_id``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes``, ``payload``.

    A revisit has no payload of its own, but the digest and length of the one
    it refers to. Raises an error if a segment is missing, or if a payload doesn't
    have its digest.
    """
    archives = spark.read.parquet(f"{folder}/archives")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, path = file_system(path)
                with files.open_input_stream(path, compression=None) as source:
                    rows, size = [], 0
                    for fields, block in archive_records(source):
                        rows.append(dict(zip(_NAMES, _parsed(fields, block))))
                        size += len(block)
                        if size > 4 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    records = archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, _RECORDS)
    segments = records.where("number is not null").groupBy("origin").agg(
        F.max("payload_digest").alias("payload_digest"), F.max("total").alias("total"),
        F.sort_array(F.collect_set(F.struct("number", "body"))).alias("segments"))
    joined = segments.mapInArrow(_reassemble, _RECORDS)
    return records.where("number is null").unionByName(joined).select(
        _page("record_id").alias("page_id"), "record_type", _page("refers_to").alias("refers_to"),
        "payload_digest", "payload_bytes", F.col("body").alias("payload"))


def _page(column: str):
    return F.regexp_extract(column, _ID.pattern, 1).try_cast("long")


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            numbers = [x["number"] for x in row["segments"]]
            block = b"".join(x["body"] for x in row["segments"])
            if numbers != [*range(1, len(numbers) + 1)] or len(block) != row["total"]:
                raise ValueError(f"{row['origin']}: segments {numbers} of {len(block)} bytes, not {row['total']}")
            payload = http_payload(block)[1]
            _check_digest(row["origin"], payload, row["payload_digest"])
            rows.append(dict(zip(_NAMES, (row["origin"], "response", None, row["payload_digest"], len(payload), None, None, None, payload))))
        yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, kinds[k]) for n, k in (x.split() for x in _RECORDS.split(", "))]))
