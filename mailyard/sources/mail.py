"""Mailbox scans and the MIME walk.

The mailbox is a table of raw RFC 822 messages (``message_id``,
``received_at``, ``content``), either stored as a table or landed as
``.eml`` files.  ``parse_messages`` is the one place where Python touches
message bytes: an Arrow-batched ``mapInArrow`` job that reads headers and
walks the MIME tree with the standard ``email`` package, emitting one row
per message with its leaf parts as an array.  Everything downstream is
Spark expressions over that row.

Repeated deliveries of one message carry the same ``message_id`` and the
same bytes; they are removed by a keyed de-duplication whose partial phase
runs map-side, before any message content is shuffled more than once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from mailyard.functions.mail import mail_timestamp
from mailyard.sources.tables import read_input

PART = StructType(
    [
        StructField("part_no", IntegerType()),
        StructField("content_type", StringType()),
        StructField("disposition", StringType()),
        StructField("file_name", StringType()),
        StructField("payload", BinaryType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

PARSED = StructType(
    [
        StructField("message_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("from_header", StringType()),
        StructField("from_address", StringType()),
        StructField("subject", StringType()),
        StructField("date_header", StringType()),
        StructField("parts", ArrayType(PART)),
    ]
)

# Parsed messages per output Arrow batch, and their bytes after which it leaves
# the worker earlier.  Input batches are already bounded in bytes by
# spark.sql.execution.arrow.maxBytesPerBatch.
PARSE_BATCH_ROWS = 64
PARSE_BATCH_BYTES = 4 * 1024 * 1024


# ----------------------------------------------------------- raw messages


def read_mailbox(spark: SparkSession, base: str) -> DataFrame:
    """The stored mailbox table, one row per delivery."""
    return read_input(spark, base, "mail_messages")


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per ``message_id``; repeated deliveries are identical copies."""
    return raw.dropDuplicates(["message_id"])


# ------------------------------------------------------------ MIME parsing

_ENCODED_WORD = re.compile(r"=\?([^?\s]+)\?([bBqQ])\?([^?\s]*)\?=")
_BETWEEN_WORDS = re.compile(r"(=\?[^?\s]+\?[bBqQ]\?[^?\s]*\?=)\s+(?==\?[^?\s]+\?[bBqQ]\?[^?\s]*\?=)")


def decode_words(value: str | None) -> str | None:
    """Decode RFC 2047 encoded words; other text is left as it is.

    White space between two adjacent encoded words is dropped, as the RFC
    requires; a word in an unknown charset is kept verbatim.
    """
    if value is None:
        return None
    import base64
    import quopri

    value = _BETWEEN_WORDS.sub(r"\1", value)

    def one(m: re.Match) -> str:
        charset, enc, text = m.group(1), m.group(2).upper(), m.group(3)
        charset = charset.split("*", 1)[0]
        try:
            if enc == "B":
                raw = base64.b64decode(text + "=" * (-len(text) % 4))
            else:
                raw = quopri.decodestring(text.replace("_", " ").encode("ascii"), header=True)
            return raw.decode(charset, errors="replace")
        except (LookupError, ValueError):
            return m.group(0)

    return _ENCODED_WORD.sub(one, value)


def _unfold(value: str | None) -> str | None:
    if value is None:
        return None
    return re.sub(r"\r?\n(?=[ \t])", "", value)


def _address(from_value: str | None) -> str | None:
    if from_value is None:
        return None
    m = re.search(r"<([^>]*)>", from_value)
    return (m.group(1) if m else from_value.strip()).lower()


def _leaf_parts(msg) -> list[dict]:
    out = []
    leaves = [p for p in msg.walk() if not p.is_multipart()]
    for no, part in enumerate(leaves, start=1):
        ctype = part.get_content_type()
        disposition = part.get_content_disposition()
        if disposition not in ("attachment", "inline"):
            disposition = None
        name = part.get_filename()
        name = decode_words(_unfold(str(name))) if name is not None else None
        payload = body = error = None
        try:
            before = len(part.defects)
            payload = part.get_payload(decode=True)
            if payload is None:
                payload = b""
            bad = [d for d in part.defects[before:] if "Base64" in type(d).__name__]
            if bad:
                raise ValueError(f"transfer encoding: {type(bad[0]).__name__}")
            if part.get_content_maintype() == "text":
                charset = part.get_content_charset() or "utf-8"
                body = payload.decode(charset)
        except (ValueError, LookupError, UnicodeDecodeError, AssertionError) as exc:
            payload = body = None
            error = f"{type(exc).__name__}: {exc}"
        out.append(
            {
                "part_no": no,
                "content_type": ctype.lower(),
                "disposition": disposition,
                "file_name": name,
                "payload": payload,
                "body": body,
                "error": error,
            }
        )
    return out


_HEADER_END = re.compile(rb"\r?\n\r?\n")


def header_values(content: bytes) -> dict[str, str]:
    """First value of each top-level header, unfolded, as UTF-8 text.

    Header bytes are read directly: a header carrying raw 8-bit text (not
    RFC 2047 encoded) keeps its characters instead of becoming an opaque
    object.
    """
    m = _HEADER_END.search(content)
    head = content[: m.start()] if m else content
    text = _unfold(head.decode("utf-8", errors="replace"))
    out: dict[str, str] = {}
    for line in re.split(r"\r?\n", text):
        name, sep, value = line.partition(":")
        if not sep or not name or name != name.strip():
            continue
        out.setdefault(name.lower(), value.lstrip(" \t"))
    return out


def parse_one(content: bytes) -> dict:
    """Headers and leaf parts of one raw message."""
    import email
    import email.policy

    msg = email.message_from_bytes(content, policy=email.policy.compat32)
    headers = header_values(content)
    from_header = headers.get("from")
    subject = headers.get("subject")
    date = headers.get("date")
    return {
        "from_header": decode_words(from_header),
        "from_address": _address(from_header),
        "subject": decode_words(subject),
        "date_header": date.strip() if date is not None else None,
        "parts": _leaf_parts(msg),
    }


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema()
    for batch in batches:
        rows = []
        size = 0
        for mid, received, content in zip(*[batch.column(c) for c in ("message_id", "received_at", "content")]):
            content = content.as_py()
            try:
                parsed = parse_one(content)
            except Exception as exc:  # a message the parser cannot read at all
                parsed = {
                    "from_header": None,
                    "from_address": None,
                    "subject": None,
                    "date_header": None,
                    "parts": [
                        {"part_no": 1, "content_type": None, "disposition": None, "file_name": None,
                         "payload": None, "body": None, "error": f"message: {type(exc).__name__}: {exc}"}
                    ],
                }
            parsed["message_id"] = mid.as_py()
            parsed["received_at"] = received.as_py()
            rows.append(parsed)
            size += len(content or b"")
            if len(rows) >= PARSE_BATCH_ROWS or size >= PARSE_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        del batch


def _arrow_schema() -> pa.Schema:
    part = pa.struct(
        [
            ("part_no", pa.int32()),
            ("content_type", pa.string()),
            ("disposition", pa.string()),
            ("file_name", pa.string()),
            ("payload", pa.binary()),
            ("body", pa.string()),
            ("error", pa.string()),
        ]
    )
    return pa.schema(
        [
            ("message_id", pa.string()),
            ("received_at", pa.timestamp("us", tz="UTC")),
            ("from_header", pa.string()),
            ("from_address", pa.string()),
            ("subject", pa.string()),
            ("date_header", pa.string()),
            ("parts", pa.list_(part)),
        ]
    )


def parse_messages(raw: DataFrame) -> DataFrame:
    """Parse distinct raw messages into headers plus an array of leaf parts."""
    msgs = distinct_messages(raw.select("message_id", "received_at", "content"))
    return msgs.mapInArrow(_parse_batches, PARSED)


def with_sent_at(parsed: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    return parsed.withColumn("sent_at", mail_timestamp(F.col("date_header"), zone))


def explode_parts(parsed: DataFrame) -> DataFrame:
    """One row per leaf part: message, part number, type, disposition, name, payload, body, error."""
    return parsed.select("message_id", "received_at", F.inline("parts"))


def message_rows(parsed: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    """One row per distinct message with decoded headers, send time and leaf-part count."""
    return parsed.select(
        "message_id",
        "received_at",
        "from_address",
        "subject",
        "date_header",
        mail_timestamp(F.col("date_header"), zone).alias("sent_at"),
        F.size("parts").cast(IntegerType()).alias("n_parts"),
    )


def part_field(parts: Column, name: str) -> Column:
    return parts.getField(name)
