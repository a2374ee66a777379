"""Write pages as WARC archives with an index, and read records back by the index.

The index is made first: file, offset, length, URL and digest of every record.
Readers sort the records they want and fetch neighbouring ones in one byte range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinionlens.llm import shared_files
from opinionlens.llm.tables import saved, with_group_value

#: Payloads below this many bytes are stored every time.
REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
#: Records nearer than this are fetched together, up to the size of one read.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: About what one task reads at most; small archives are spread over all cores.
TASK_BYTES = 128 << 20
INDEX_SCHEMA = "path string, offset long, length long, url string, digest string, id long"
RECORD_SCHEMA = ("id long, url string, payload binary, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    coded = base64.b32encode(bytes.fromhex(digest)).decode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{coded}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f%]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    part, path, stream, offset = TaskContext.get().partitionId(), None, None, 0
    for batch in batches:
        rows = []
        for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            if stream is None or offset > FILE_BYTES:
                if stream is not None:
                    stream.close()
                path, stream = shared_files.create(folder, f"pages-{part:06d}", ".warc.gz")
                offset = 0
            record = _record(page_id, url, html or b"", digest, refers_to, date)
            stream.write(record)
            rows.append((path, offset, len(record), url, digest, page_id))
            offset += len(record)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string(),
                                                             pa.string(), pa.int64()))],
                names=["path", "offset", "length", "url", "digest", "id"])
    if stream is not None:
        stream.close()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row and return the index.

    Of rows with equal payloads of at least ``REVISIT_BYTES``, the one with the
    largest id is stored; the others become revisit records that refer to it. Null
    payloads are empty ones; a null URL leaves its header out. Rows repeated with
    the same id are stored each time. Other columns are ignored.
    """
    html = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    key = F.when(F.octet_length("html") >= REVISIT_BYTES, F.col("digest"))
    kept = with_group_value(rows.withColumn("key", key), "key", "id", F.coalesce("id", F.lit(0)))
    refers_to = F.when(~F.col("of_group").eqNullSafe(F.col("id")), F.col("of_group"))
    ready = kept.select("id", "url", "html", "digest", refers_to.alias("refers_to"))
    return saved(ready.mapInArrow(lambda b: _write(b, folder, date), INDEX_SCHEMA), "web_archive_index")


def _parse(record: bytes) -> tuple:
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda value: int(m[1]) if (m := re.search(r"page:(-?\d+)>", value)) else None
    url = fields.get("WARC-Target-URI")
    url = url and re.sub(r"%([01][0-9A-F]|25)", lambda m: chr(int(m[1], 16)), url)
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return number(fields["WARC-Record-ID"]), url, None, size, digest, "revisit", number(fields["WARC-Refers-To"])
    return (number(fields["WARC-Record-ID"]), url, payload, len(payload), hashlib.sha1(payload).hexdigest(),
            "response", None)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list[tuple[int, int]]]]:
    """Join sorted neighbouring records into reads: path, first offset, and records."""
    path, records = None, []
    for batch in batches:
        for p, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            near = p == path and offset - sum(records[-1]) <= GAP_BYTES and offset + length - records[0][0] <= READ_BYTES
            if not near:
                if records:
                    yield path, records
                path, records = p, []
            records.append((offset, length))
    if records:
        yield path, records


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    opened, stream = None, None
    for path, records in _ranges(batches):
        if path != opened:
            opened, stream = path, shared_files.open_read(path)
        first = records[0][0]
        body = stream.read_at(sum(records[-1]) - first, first)
        rows = [_parse(body[o - first : o - first + n]) for o, n in records]
        columns = list(zip(*rows))
        if not payloads:
            columns[2] = [None] * len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Fetch the records of the given index rows; select from the index to read less.

    Size and digest of a response come from its stored payload, those of a revisit
    from its headers. With ``payloads`` off, payloads are checked but not returned.
    """
    wanted = index.select("path", "offset", "length")
    # The index is small next to the archives, so its own size says nothing about the work.
    size = wanted.agg(F.sum("length")).first()[0] or 0
    parts = max(size // TASK_BYTES + 1, index.sparkSession.sparkContext.defaultParallelism)
    wanted = wanted.repartitionByRange(parts, "path", "offset")
    return wanted.sortWithinPartitions("path", "offset").mapInArrow(lambda b: _read(b, payloads), RECORD_SCHEMA)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all crawled pages, then read every record back and describe it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = read_records(write_archives(pages, shared_files.new_folder(spark, "web_archive")), payloads=False)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          "refers_to", "url")
