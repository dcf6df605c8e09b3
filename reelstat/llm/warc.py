"""Write pages as WARC archives and read archives back, segments reassembled.

Archives are gzip files with one member per record. A page is an HTTP response
with chunked transfer framing. A payload that another page has too is stored
once; the other pages become revisit records that name it. A block longer than
the segment size continues in further records, which may lie in any archive:
readers bring them together by the identifier of their first record, order them
by segment number, check the total length and then decode the framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.arrow import arrow_schema
from reelstat.llm.storage import fresh_folder, sized_broadcast, written
from reelstat.sources.raw_files import filesystem, put

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 16 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"

RECORD = ("record_id string, page_id long, record_type string, target_uri string, refers_to long, "
          "payload_digest string, payload_bytes long, payload binary, intact boolean")
PARSED = RECORD + ", segment long, total_length long, block binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{payload_digest}>"


def page_of(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").partition(":")[0]
    return int(number) if number.lstrip("-").isdigit() else None


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        at = line + 2 + size
        if size == 0:
            return b"".join(parts)
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[at - size:at])
        at += 2


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response block, its transfer framing removed."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member; fields without a value are left out."""
    lines = [f"{k}: {v}" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def page_records(page_id: int | None, url: str | None, payload: bytes, payload_digest: str, winner: int | None,
                 revisit: bool, segment_bytes: int) -> Iterator[bytes]:
    """The record of a page, or its segments."""
    own = record_id(page_id, payload_digest)
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": own,
              "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha1:{payload_digest}", "Content-Type": "application/http;msgtype=response"}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(winner, payload_digest)}
        yield record(fields, HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"{own[:-1]}:{number}>",
                      "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Origin-ID": own,
                      "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None},
                     block[at:at + segment_bytes])


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to one archive per partition; returns (uri, records).

    Null html is an empty payload. Of pages with equal payloads the one with the
    largest id is a response and the others revisit it; rows that repeat that id
    are responses too. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("html")))
    shared = (pages.groupBy("sha1").agg(F.max("page_id").alias("winner"), F.count("*").alias("pages"))
              .where("pages > 1").select("sha1", "winner"))
    pages = pages.join(sized_broadcast(written(shared, "shared-payloads"), 200_000), "sha1", "left")
    revisit = F.col("winner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("winner"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, count = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0

        def parts():
            nonlocal count
            for batch in batches:
                for page_id, url, html, sha1, winner, again in zip(*(c.to_pylist() for c in batch.columns)):
                    count += 1
                    yield from page_records(page_id, url, html.encode(), base64.b32encode(sha1).decode(), winner,
                                            again, segment_bytes)

        put(uri, parts())
        yield pa.RecordBatch.from_pydict({"uri": [uri], "records": [count]})

    return written(pages.select("page_id", "url", "html", "sha1", "winner", revisit)
                   .mapInArrow(run, "uri string, records long"), "archives")


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _finished(fields: dict[str, object], block: bytes) -> dict[str, object]:
    """The columns of a whole record: payload, and whether it is what the headers promise."""
    if fields["record_type"] == "revisit":
        lines = block.lower().split(b"\r\n")
        size = next((int(x.partition(b":")[2]) for x in lines if x.startswith(b"content-length:")), None)
        return fields | {"payload_bytes": size, "intact": True}
    try:
        payload = payload_of(block)
    except ValueError:
        return fields | {"intact": False}
    found = digest(payload)
    return fields | {"payload": payload, "payload_bytes": len(payload), "payload_digest": found,
                     "intact": fields["payload_digest"] in (None, found)}


def _reassembled(segments: pd.DataFrame) -> pd.DataFrame:
    """The record of one identifier from its segments.

    A record that was written several times comes back as often. Where a segment
    is missing or the total length differs, the record is not intact.
    """
    first = segments[segments.segment == 1]
    once = segments.drop_duplicates("segment").sort_values("segment")
    block = b"".join(once.block)
    names = [c.split()[0] for c in RECORD.split(", ")]
    head = first.iloc[0] if len(first) else once.iloc[0]
    fields = {k: None if pd.isna(head[k]) else head[k] for k in names if k not in ("payload", "payload_bytes", "intact")}
    whole = list(once.segment) == list(range(1, len(once) + 1)) and once.total_length.max() == len(block)
    row = _finished(fields, block) if whole else fields | {"intact": False}
    out = pd.DataFrame([{k: row.get(k) for k in names}] * max(1, len(first)))
    return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def read_archives(archives: DataFrame) -> DataFrame:
    """Every response and revisit of the archives named in the column ``uri``.

    Columns: record_id, page_id, record_type, target_uri, refers_to (the page a
    revisit repeats), payload_digest and payload_bytes (of the full payload, also
    for revisits), payload (null for revisits), and intact: false where segments
    are missing, lengths differ, or framing or digest are broken.
    """

    schema = arrow_schema(PARSED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                system, path = filesystem(uri)
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                    for fields, block in records(stream):
                        if fields["warc-type"] not in ("response", "revisit", "continuation"):
                            continue
                        row = {"record_id": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                               "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
                               "page_id": page_of(fields["warc-record-id"]),
                               "refers_to": page_of(fields.get("warc-refers-to")),
                               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
                        if "warc-segment-number" in fields:
                            total = fields.get("warc-segment-total-length")
                            row |= {"segment": int(fields["warc-segment-number"]), "block": block,
                                    "total_length": int(total) if total else None}
                        else:
                            row = _finished(row, block)
                        rows.append(row)
                        size += len(block)
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    parts = max(1, archives.count())
    parsed = written(archives.select("uri").repartitionByRange(parts, "uri").mapInArrow(run, PARSED), "warc-records")
    whole = parsed.where("segment is null").drop("segment", "total_length", "block")
    return whole.unionByName(parsed.where("segment is not null").groupBy("record_id")
                             .applyInPandas(_reassembled, RECORD))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read the archives back: one row per page with its payload's size and digest."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    found = read_archives(write_archives(pages, fresh_folder(spark, "warc")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
