"""Web archives (WARC) written and read by Spark, with recovery from damaged files.

Each page becomes one record in a gzip member of its own. Pages with the same payload are stored
once: the one with the smallest id is the ``response``, later ones are ``revisit`` records that
refer to it. The reader checks every record. After a failed check it searches for the next gzip
member or version line that starts a valid record, goes on from there, and reports the bytes in
between as a quarantined gap.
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
from pyspark.sql import types as T

from memberlens.llm.common import prepare_workers, read_table, text_bytes
from memberlens.session import work_dir

#: Bytes that may start a record: a gzip member or a version line.
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
#: Records in one archive file at most; a file is read whole by one task.
RECORDS_PER_FILE = 20_000
READ_BYTES = 1 << 14
RECORD_ID = "urn:x-page:"

ROWS = ("offset long, length long, gap string, record_type string, page_id string, refers_to string, "
        "url string, payload_bytes long, payload_digest string, payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """An uncompressed record; a revisit (``refers_to`` given) leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest(payload)}",
              f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "replace") + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def parse_record(data: bytes, at: int = 0) -> tuple[int, dict]:
    """End and fields of the record that starts at ``at``; ValueError if any check fails."""
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, at):
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", at) + 4
    if body < 4:
        raise ValueError("headers without end")
    headers = _headers(data[at:body - 4])
    length = int(headers.get("content-length", "-"))
    end = body + length
    if length < 0 or data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[body:end]
    if headers.get("warc-block-digest", "sha1:" + digest(block)) != "sha1:" + digest(block):
        raise ValueError("wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, declared = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and declared and declared != digest(payload):
        raise ValueError("wrong payload digest")

    def page(name: str) -> str | None:
        return headers.get(name, "").strip("<>").removeprefix(RECORD_ID) or None

    size = len(payload) if kind != "revisit" else int(_headers(http).get("content-length", "0"))
    return end + 4, {"record_type": kind, "page_id": page("warc-record-id"), "refers_to": page("warc-refers-to"),
                     "url": headers.get("warc-target-uri"), "payload_bytes": size,
                     "payload_digest": declared or digest(payload), "payload": payload}


def _inflate(data: memoryview, at: int) -> tuple[int, bytes]:
    """End and content of the gzip member at ``at``; its checksum is verified."""
    stream, parts = zlib.decompressobj(31), []
    while not stream.eof:
        if at >= len(data):
            raise ValueError("cut gzip member")
        parts.append(stream.decompress(data[at:at + READ_BYTES]))
        at += READ_BYTES
    return min(at, len(data)) - len(stream.unused_data), b"".join(parts)


def read_records(data: bytes) -> Iterator[dict]:
    """Records of an archive file in order, with a ``gap`` row for each stretch that fails."""
    view, at, bad, why = memoryview(data), 0, None, ""
    while at < len(data):
        found = []
        try:
            if data.startswith(b"\x1f\x8b", at):
                end, content = _inflate(view, at)
                inner = 0
                while inner < len(content):
                    inner, fields = parse_record(content, inner)
                    found.append(fields)
            else:
                end, fields = parse_record(data, at)
                found.append(fields)
        except (ValueError, zlib.error) as error:
            bad, why = (at, str(error)) if bad is None else (bad, why)
            start = RECORD_START.search(data, at + 1)
            at = start.start() if start else len(data)
            continue
        if bad is not None:
            yield {"offset": bad, "length": at - bad, "gap": why}
            bad = None
        for fields in found:
            yield {"offset": at, "length": end - at, **fields}
        at = end
    if bad is not None:
        yield {"offset": bad, "length": at - bad, "gap": why}


def _archive_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                        for name, kind in (field.split() for field in ROWS.split(", "))])
    for batch in batches:
        for content in batch.column("content"):
            rows: list[dict] = []
            size = 0
            for row in read_records(content.as_py()):
                rows.append(row)
                size += row["length"]
                if len(rows) >= 2000 or size > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` as archive files under ``path``, a new folder.

    Payloads of at least ``min_revisit_bytes`` bytes are stored once. NULL html is an empty
    payload. Rows that repeat an id and payload are all responses; rows without an id are revisits
    of an equal payload that has one, else responses.
    """
    prepare_workers(pages.sparkSession)
    payload = text_bytes("html")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("_digest"))
    shared = (keyed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("_digest")
              .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1").drop("_n"))

    def members(ids: pa.Array, urls: pa.Array, payloads: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (ids, urls, payloads, firsts)), strict=True)
        return pa.array([gzip.compress(build_record(*row, date), mtime=0) for row in rows], pa.binary())

    refers_to = F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first"))
    records = keyed.join(shared.hint("shuffle_hash"), "_digest", "left").select(
        F.arrow_udf(members, T.BinaryType())("page_id", "url", "payload", refers_to).cast("string"))
    # The text writer puts a separator after each row; an empty gzip member is a valid one.
    (records.write.option("lineSep", gzip.compress(b"", mtime=0).decode("latin-1"))
     .option("encoding", "ISO-8859-1").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path``, and every quarantined stretch as a row with a ``gap`` reason."""
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(_archive_rows, ROWS)


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table and list what the archives hold, one row per page."""
    path = work_dir(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    records = read_archives(spark, path).where("gap IS NULL")
    return records.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))
