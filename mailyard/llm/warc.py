"""Web archives: writing captures as WARC records and assembling them again.

A capture is three records: the request, the response (or a revisit, where an
earlier capture had the same payload) and metadata.  Request and metadata name
the response in ``WARC-Concurrent-To``; assembly joins them by it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.exact_dedup import elect
from mailyard.llm.frames import cut, table, whole
from mailyard.session import scratch_path

LINE = "\r\n"
RECORD_END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES_PER_FILE = 2_000
BATCH_BYTES = 8 << 20


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, five hex digits at a time."""
    digits = F.sha1(text)
    parts = [
        F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)
    ]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def record_id(kind: str, *parts: Column) -> Column:
    """A record's name, made from what identifies the capture."""
    digits = F.md5(F.concat_ws("/", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("-")) for p in parts]))
    return F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def record(fields: dict[str, Column | str], block: Column) -> Column:
    """A WARC record without the blank lines that end it; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines, length), F.lit(RECORD_END), block)


def mark_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add digest, copy (a number among equal rows) and first_id, the capture a payload is first in.

    The join and the numbering share one partitioning, so pages are shuffled once.
    """
    key = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    rows = cut(
        pages.select(
            F.col("page_id").alias("doc_id"),
            sha1_base32(F.col("html")).alias("digest"),
            F.octet_length("html").alias("n_bytes"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    firsts = (
        elect(rows, "smallest")
        .withColumnRenamed("doc_id", "page_id")
        .groupBy(key.alias("key"), "digest")
        .agg(F.first("best.doc_id").alias("first_id"))
    )
    equal = Window.partitionBy("key", "digest").orderBy("url")
    is_first = F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("copy") == 1)
    return (
        pages.withColumn("key", key)
        .withColumn("digest", sha1_base32(F.col("html")))
        .join(firsts, ["key", "digest"])
        .withColumn("copy", F.row_number().over(equal))
        .withColumn("revisit", ~is_first & (F.octet_length("html") >= least_bytes))
        .drop("key")
    )


def write_archives(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write a capture for every page under ``path``, as gzip files of WARC records.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest id is a
    response and the others are revisits without the payload; null ids come
    last, and of rows that tie one is the response.  Null pages have an empty
    payload, null addresses are empty.  Other columns are ignored; an empty table
    gives an archive without records.
    """
    address = F.regexp_replace(whole(F.col(url_col)), r"[\x00-\x20\x7f]", "%20")
    source = pages.select(
        F.col(id_col).alias("page_id"), address.alias("url"), whole(F.col(html_col)).alias("html")
    )
    marked = mark_revisits(source, least_bytes)
    this = record_id("response", F.col("page_id"), F.col("digest"), F.col("copy"))
    earlier = record_id("response", F.col("first_id"), F.col("digest"), F.lit(1))
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    request = record(
        {
            "WARC-Type": "request",
            "WARC-Record-ID": record_id("request", F.col("page_id"), F.col("digest"), F.col("copy")),
            "WARC-Concurrent-To": this,
            **common,
            "Content-Type": "application/http;msgtype=request",
        },
        F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + RECORD_END)),
    )
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(RECORD_END),
    )
    response = record(
        {
            "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
            "WARC-Record-ID": this,
            **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Profile": F.when(F.col("revisit"), REVISIT_PROFILE),
            "WARC-Refers-To": F.when(F.col("revisit"), earlier),
            "Content-Type": "application/http;msgtype=response",
        },
        F.when(F.col("revisit"), head).otherwise(F.concat(head, F.col("html"))),
    )
    notes = F.concat_ws(
        LINE,
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string")),
        F.when(F.col("revisit"), F.concat(F.lit("refers-to-page: "), F.col("first_id").cast("string"))),
    )
    metadata = record(
        {
            "WARC-Type": "metadata",
            "WARC-Record-ID": record_id("metadata", F.col("page_id"), F.col("digest"), F.col("copy")),
            "WARC-Concurrent-To": this,
            **common,
            "Content-Type": "application/warc-fields",
        },
        notes,
    )
    captures = marked.select(F.concat_ws(RECORD_END, request, response, metadata).alias("value"))
    captures.write.options(lineSep=RECORD_END, compression="gzip", maxRecordsPerFile=CAPTURES_PER_FILE).text(path)


def parse_fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in lines.split(b"\r\n") if b":" in line)
    return {k.strip().lower().decode(): v.strip().decode("utf-8", "replace") for k, v in pairs}


def records_in(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, plain or in gzip members."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = []
        while (line := stream.readline()).strip():
            head.append(line)
        fields = parse_fields(b"".join(head))
        yield fields, stream.read(int(fields.get("content-length", 0)))


RECORD_FIELDS = pa.schema(
    [
        ("record_id", pa.string()),
        ("type", pa.string()),
        ("concurrent_to", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("notes", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def describe(fields: dict[str, str], block: bytes) -> dict:
    """One record's row.  A response's digest and length are taken from its payload, a revisit's from its headers."""
    kind = fields.get("warc-type")
    payload, digest, size, notes = None, None, None, {}
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        else:
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            size = int(parse_fields(head).get("content-length", 0))
    elif kind == "metadata":
        notes = parse_fields(block)
    return {
        "record_id": fields.get("warc-record-id"),
        "type": kind,
        "concurrent_to": fields.get("warc-concurrent-to"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest,
        "payload_bytes": size,
        "notes": list(notes.items()),
        "payload": payload,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives under ``path``; without ``payloads`` that column is null."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for batch in batches:
            for content in batch.column("content"):
                for fields, block in records_in(content.as_py()):
                    rows.append(describe(fields, block) | ({} if payloads else {"payload": None}))
                    size += 500 + len(block) * payloads
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        parse,
        "record_id string, type string, concurrent_to string, refers_to string, url string, date string, "
        "payload_digest string, payload_bytes long, notes map<string,string>, payload binary",
    )


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit with the records concurrent to it.

    ``records`` is read three times, so store it first where parsing is dear.
    Captures without a request or metadata record have null there; records that
    name no known response are left out.

    Returns record_id and the structs response, request and metadata.
    """

    def concurrent(kind: str) -> DataFrame:
        rows = records.where(F.col("type") == kind)
        return rows.select(F.col("concurrent_to").alias("record_id"), F.struct("*").alias(kind))

    captures = records.where(F.col("type").isin("response", "revisit"))
    return (
        captures.select("record_id", F.struct("*").alias("response"))
        .join(concurrent("request"), "record_id", "left")
        .join(concurrent("metadata"), "record_id", "left")
    )


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder, read them back and report each capture."""
    pages = table(spark, tables_dir, "pages")
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    records = cut(read_archives(spark, path, payloads=False).drop("payload"))
    kind = pages.schema["page_id"].dataType
    return assemble(records).select(
        F.col("metadata.notes")["page-id"].cast(kind).alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("metadata.notes")["refers-to-page"].cast(kind).alias("refers_to"),
    )
