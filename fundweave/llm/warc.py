"""Web archives (WARC 1.1) of pages: writing them, and reading segmented records back.

Records are written by Spark's text writer with the record terminator as its line ending,
so archives can lie in any file system that Spark knows.  A response larger than a segment
continues in ``continuation`` records, which may end up in other files.  Equal payloads are
stored once; later pages become ``revisit`` records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_BYTES = 32 * 1024
RECORDS_PER_FILE = 4096
CHUNK_BYTES = 8 * 1024
#: Archive times are fixed so that a task that is run again writes the same bytes.
CAPTURED = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_DDL = ("record_id string, record_type string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary")
RECORD_NAMES = [field.split()[0] for field in RECORD_DDL.split(", ")]
SEGMENT_DDL = "origin string, number long, total long, payload_digest string, block binary"
SEGMENT_NAMES = [field.split()[0] for field in SEGMENT_DDL.split(", ")]


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int, digest: str) -> str:
    return f"<urn:page:{page}:{digest}>"


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """Undo chunked framing; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2
        if len(body) < at + size + 2:
            raise ValueError("a chunk ends early")
        parts.append(body[at:at + size])
        at += size + 2


def page_records(page: int, url: str | None, payload: bytes, original: int) -> Iterator[bytes]:
    """The records of one page, without their terminators.

    ``original`` is the page that stores this payload: the page itself, or the one to refer to.
    """
    digest = payload_digest(payload)
    own = record_id(page, digest)
    common = {"WARC-Target-URI": "".join((url or f"urn:page:{page}").split()), "WARC-Date": CAPTURED,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if page != original:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record("revisit", own, common | {"WARC-Refers-To": record_id(original, digest),
                                                "WARC-Profile": REVISIT_PROFILE}, block)
        return
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n"
             + chunked(payload))
    if len(block) <= SEGMENT_BYTES:
        yield _record("response", own, common, block)
        return
    last = (len(block) - 1) // SEGMENT_BYTES
    for i in range(last + 1):
        part = block[i * SEGMENT_BYTES:(i + 1) * SEGMENT_BYTES]
        more = {"WARC-Segment-Number": i + 1}
        if i:
            more["WARC-Segment-Origin-ID"] = own
        if i == last:
            more["WARC-Segment-Total-Length"] = len(block)
        yield _record("continuation" if i else "response",
                      f"{own[:-1]}:{i + 1}>" if i else own, common | more, part)


def _record(kind: str, own: str, fields: dict, block: bytes) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": own, **fields, "Content-Length": len(block)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + block


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write every page as WARC records into gzip files under the new folder ``path``.

    A NULL page text is an empty payload, a NULL address becomes one made from the id.  Of
    pages with equal payloads the one with the smallest id is stored.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"),
                         html.alias("html"), F.unhex(F.sha1(html)).alias("same"))
    originals = pages.groupBy("same").agg(F.min("page").alias("original"))

    def write(batches):
        for batch in batches:
            held, size = [], 0
            pages, urls, texts, originals = batch.columns
            for at, (page, original) in enumerate(zip(pages.to_pylist(), originals.to_pylist())):
                for record in page_records(page, urls[at].as_py(), texts[at].as_py(), original):
                    held.append(record)
                    size += len(record)
                if size > 1 << 23:
                    yield pa.record_batch([pa.array(held, pa.binary())], names=["record"])
                    held, size = [], 0
            yield pa.record_batch([pa.array(held, pa.binary())], names=["record"])

    records = (pages.join(originals, "same").select("page", "url", F.encode("html", "UTF-8"), "original")
               .mapInArrow(write, "record binary"))
    (records.select(F.col("record").cast("string")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_archive(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of each record; blocks are taken by their stated length."""
    while line := file.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} ends early")
        yield fields, block


def decode_response(own: str, digest: str, block: bytes) -> tuple:
    """A response record's row, its payload checked against the stated digest."""
    head, _, body = block.partition(b"\r\n\r\n")
    payload = unchunked(body) if b"\r\ntransfer-encoding: chunked" in head.lower() else body
    if payload_digest(payload) != digest:
        raise ValueError(f"the payload of {own} doesn't match its digest")
    return own, "response", None, digest, len(payload), payload


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per response or revisit of ``archives``, files read as ``binaryFile``.

    Segments are grouped by their origin, ordered by number and joined; a missing segment,
    a wrong total length or a wrong digest is an error.  A record stored several times is
    returned as often.  Revisits have no payload; their size is the one in their HTTP header.
    """
    contents = archives.select("content")

    def whole(batches):
        yield from _rows((row for fields, block in _records(batches)
                          if (row := _whole_row(fields, block))), RECORD_DDL)

    def segments(batches):
        yield from _rows(((fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                           int(fields["warc-segment-number"]),
                           int(fields.get("warc-segment-total-length", 0)), _digest(fields), block)
                          for fields, block in _records(batches) if "warc-segment-number" in fields),
                         SEGMENT_DDL)

    def join_segments(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[name].to_pylist() for name in SEGMENT_NAMES)), key=lambda r: r[1])
        copies = sum(number == 1 for _, number, *_ in rows)
        rows = rows[::max(1, copies)]
        block = b"".join(row[4] for row in rows)
        if [row[1] for row in rows] != list(range(1, len(rows) + 1)) or rows[-1][2] != len(block):
            raise ValueError(f"segments of {rows[0][0]} are missing")
        row = decode_response(rows[0][0], rows[0][3], block)
        return pa.Table.from_batches(_rows([row] * copies, RECORD_DDL))

    joined = (contents.mapInArrow(segments, SEGMENT_DDL).groupBy("origin")
              .applyInArrow(join_segments, RECORD_DDL))
    return contents.mapInArrow(whole, RECORD_DDL).unionByName(joined)


def _records(batches) -> Iterator[tuple[dict[str, str], bytes]]:
    for batch in batches:
        for content in batch.column(0):
            with gzip.open(pa.BufferReader(content.as_buffer())) as file:
                yield from parse_archive(file)


def _digest(fields: dict[str, str]) -> str:
    return fields["warc-payload-digest"].removeprefix("sha1:")


def _whole_row(fields: dict[str, str], block: bytes) -> tuple | None:
    """The row of a record that lies in one piece; None for segments and other kinds."""
    kind, own = fields["warc-type"], fields["warc-record-id"]
    if kind == "revisit":
        sizes = [line.split(b":")[1] for line in block.split(b"\r\n")
                 if line.lower().startswith(b"content-length:")]
        return own, kind, fields["warc-refers-to"], _digest(fields), int(sizes[0]) if sizes else None, None
    if kind == "response" and "warc-segment-number" not in fields:
        return decode_response(own, _digest(fields), block)
    return None


def _rows(rows, ddl: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size; the last column holds the large values."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in ddl.split(", ")]
    held, size = [], 0

    def batch():
        columns = list(zip(*held)) or [()] * len(fields)
        return pa.record_batch([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)],
                               names=[name for name, _ in fields])

    for row in rows:
        held.append(row)
        size += 200 + len(row[-1] or b"")
        if size > most_bytes:
            yield batch()
            held, size = [], 0
    yield batch()
