"""Web archives (WARC) of pages: written with an index, read back by byte ranges.

Every record is a gzip member of its own, so it can be read alone. Writing
returns the index: archive, offset, length, URL and payload digest of each
record. Reading takes any selection of index rows, sorts them by place and
joins neighbouring records into one request each.

Pages with equal payloads are stored once: one record is the response,
the others are revisits that refer to it and keep only the HTTP headers.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from irisvec.llm.common import staged
from irisvec.session import ensure_worker_imports, new_work_dir
from irisvec.sources.storage import open_storage
from irisvec.sources.tables import read_table

# Payloads from this size on are stored once.
SMALLEST_REVISIT = 1000
ARCHIVE_BYTES = 256 * 1024 * 1024
# Records this close are read with one request, up to this many bytes.
GAP_BYTES, READ_BYTES = 64 * 1024, 8 * 1024 * 1024
# Record bytes that one task reads back.
TASK_BYTES = 64 * 1024 * 1024

INDEX_SCHEMA = "archive string, offset long, length long, url string, payload_digest string, page_id long, record_type string"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed. ``digest`` is the payload's SHA-1 in hex."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def read_record(data: bytes) -> tuple:
    """Columns of ``RECORD_SCHEMA`` from one compressed record; a payload that does not match its digest is an error."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:") : -1]) else None
    url = fields.get("WARC-Target-URI")
    url = url and re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url)
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']}: payload does not match its digest")
    size = int(_fields(http)["Content-Length"])
    return number("WARC-Record-ID"), url, kind, number("WARC-Refers-To"), size, digest, payload if kind == "response" else None


def mark_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """page_id, url, payload, digest and refers_to (null: a response) of each row of ``pages`` (page_id, url, html).

    Of equal payloads of ``smallest`` bytes or more, the one with the
    largest page_id is the response. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    sizes = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    shared = sizes.where(F.col("size") >= smallest).groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    marked = rows.join(shared.where("n > 1").drop("n"), "digest", "left")
    return marked.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))).drop("response")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``mark_revisits`` as archives under ``folder`` and return their index.

    Each attempt of a task writes files of its own, and the index names
    only files whose task ended well; it is stored before it is returned.
    """
    ensure_worker_imports(records.sparkSession)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(folder)
        storage.create_dir(base, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for row in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (c[row].as_py() for c in batch.columns)
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = storage.open_output_stream(f"{base}/{name}", compression=None)
                data = write_record(page_id, url, payload, digest, refers_to, date)
                out.write(data)
                index.append((name, at, len(data), url, digest, page_id, "response" if refers_to is None else "revisit"))
                at += len(data)
            if index:
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*index), kinds)], names=[f.split()[0] for f in INDEX_SCHEMA.split(", ")]
                )
        if out is not None:
            out.close()

    source = records.select(F.col("page_id").cast("long").alias("page_id"), "url", "payload", "digest", F.col("refers_to").cast("long").alias("refers_to"))
    return staged(source.mapInArrow(run, INDEX_SCHEMA), "warc-index")


def joined_ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Cut sorted (archive, offset, length) places into ranges of rows that one request each can read."""
    first = 0
    for k in range(1, len(places) + 1):
        if k < len(places):
            archive, offset, length = places[k]
            before = places[k - 1]
            near = archive == before[0] and offset - (before[1] + before[2]) <= GAP_BYTES
            if near and offset + length - places[first][1] <= READ_BYTES:
                continue
        yield first, k
        first = k


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that the given index rows name, with their payloads (null for revisits)."""
    ensure_worker_imports(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(folder)
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        name, archive = None, None
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns)))
            for first, end in joined_ranges(places):
                if places[first][0] != name:
                    if archive is not None:
                        archive.close()
                    name = places[first][0]
                    archive = storage.open_input_file(f"{base}/{name}")
                start = places[first][1]
                data = archive.read_at(places[end - 1][1] + places[end - 1][2] - start, start)
                records = [read_record(data[offset - start : offset - start + length]) for _, offset, length in places[first:end]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names=names)
        if archive is not None:
            archive.close()

    places = index.select("archive", "offset", "length")
    # index rows are small, so Spark itself would leave all archives to few tasks
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(run, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every row of ``pages`` to archives in the shared checkpoint folder and read them back."""
    folder = new_work_dir(spark, "warc")
    index = write_archives(mark_revisits(read_table(spark, tables_dir, "pages")), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
