"""Column expressions over mail headers, bodies and links.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation next to the scans and joins that use them.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations of RFC 2822 dates, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Optional weekday and comma, day, month, four-digit year, HH:mm:ss, an
# optional +hhmm/-hhmm offset and an optional trailing comment.
_DATE = (
    r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})"
    r"(?:\s+([+-]\d{4}))?\s*(?:\([^)]*\))?\s*$"
)


def _date_part(c: Column, i: int) -> Column:
    return F.regexp_extract(c, _DATE, i)


def date_fields(date_header: Column, zone: str = "Asia/Kolkata") -> Column:
    """Struct of a Date header's pieces: the wall time as written and its zone.

    ``zone`` is the header's offset as ``+hh:mm``, or ``zone`` itself when
    the header has none or says ``-0000`` (offset unknown).
    """
    ok = date_header.rlike(_DATE)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.initcap(_date_part(date_header, 2)))
    offset = _date_part(date_header, 7)
    tz = F.when((offset == "") | (offset == "-0000"), F.lit(zone)).otherwise(
        F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, 4, 2))
    )
    return F.when(
        ok & (month > 0),
        F.struct(
            _date_part(date_header, 3).cast("int").alias("year"),
            month.cast("int").alias("month"),
            _date_part(date_header, 1).cast("int").alias("day"),
            _date_part(date_header, 4).cast("int").alias("hour"),
            _date_part(date_header, 5).cast("int").alias("minute"),
            _date_part(date_header, 6).cast("int").alias("second"),
            tz.alias("tz"),
            F.when((offset == "") | (offset == "-0000"), F.lit(None)).otherwise(
                F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, 4, 2))
            ).alias("offset"),
        ),
    )


def mail_timestamp(date_header: Column, zone: str = "Asia/Kolkata") -> Column:
    """The instant an RFC 2822 Date header denotes; NULL for any other form.

    No offset, or ``-0000``, means local time in ``zone``.
    """
    d = date_fields(date_header, zone)
    return F.try_make_timestamp(
        d.getField("year"),
        d.getField("month"),
        d.getField("day"),
        d.getField("hour"),
        d.getField("minute"),
        d.getField("second"),
        d.getField("tz"),
    )


def sent_time_text(date_header: Column, default_offset: str = "+05:30") -> Column:
    """The send time as ``yyyy-MM-dd HH:mm:ss+hh:mm`` in the header's own offset.

    The wall time is the one written in the header; a header without an
    offset (or with ``-0000``) gets ``default_offset``.  NULL when the
    header cannot be read.
    """
    d = date_fields(date_header)
    ts = mail_timestamp(date_header)
    wall = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        d.getField("year"),
        d.getField("month"),
        d.getField("day"),
        d.getField("hour"),
        d.getField("minute"),
        d.getField("second"),
    )
    return F.when(ts.isNotNull(), F.concat(wall, F.coalesce(d.getField("offset"), F.lit(default_offset))))


def instant(local_time: str, zone: str) -> Column:
    """The instant of a local ``yyyy-MM-dd HH:mm`` time, whatever the session's zone."""
    return F.lit(datetime.fromisoformat(local_time).replace(tzinfo=ZoneInfo(zone)))


def local_wall_time(ts: Column, zone: str, session_zone: str) -> Column:
    """An instant as wall-clock time (``TIMESTAMP_NTZ``) in ``zone``."""
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), ts.cast("timestamp_ntz"))


def local_date(ts: Column, zone: str, session_zone: str) -> Column:
    return F.to_date(local_wall_time(ts, zone, session_zone))


def first_url(body: Column) -> Column:
    """First white-space separated token containing ``http:`` or ``https:``,
    without leading ``<`` and trailing ``>``; NULL when there is none."""
    token = F.regexp_extract(body, r"(?:^|\s)(\S*https?:\S*)", 1)
    return F.nullif(F.regexp_replace(F.regexp_replace(token, r"^<+", ""), r">+$", ""), F.lit(""))


def html_link(body: Column, pattern: Column) -> Column:
    """In an HTML body, the first white-space token holding ``http:``/``https:``
    and the trimmed pattern (case-sensitive); the text between its first and
    second double quote.  NULL when no token qualifies or it has no quotes."""
    tokens = F.split(body, r"\s+")
    p = F.trim(pattern)
    hit = F.get(F.filter(tokens, lambda t: t.rlike("https?:") & F.contains(t, p)), 0)
    quoted = F.regexp_extract(hit, r'^[^"]*"([^"]*)"', 1)
    return F.when(hit.contains('"') & F.regexp_like(hit, F.lit(r'^[^"]*"[^"]*"')), quoted)


def bundle_link(body: Column) -> Column:
    """Export link of a bundle notice: after removing soft line breaks
    (``=`` CR LF) and ``<br>``, the first single-space separated token that
    contains ``file``; NULL when none."""
    text = F.replace(F.replace(body, F.lit("=\r\n"), F.lit("")), F.lit("<br>"), F.lit(""))
    return F.get(F.filter(F.split(text, " "), lambda t: t.contains("file")), 0)


def shared_link(body: Column) -> Column:
    """First maximal run starting ``http://``/``https://`` up to white space, ``"``, ``<`` or ``>``."""
    return F.nullif(F.regexp_extract(body, r'https?://[^\s"<>]*', 0), F.lit(""))


def url_file_name(url: Column) -> Column:
    """The URL's last ``/`` segment with any query removed, not URL-decoded."""
    return F.substring_index(F.substring_index(url, "/", -1), "?", 1)


def file_key(name: Column) -> Column:
    """Ledger key of a file name: lower-case hex SHA-256 of its UTF-8 bytes."""
    return F.sha2(name, 256)


def member_table_name(path: Column) -> Column:
    """Table name of a bundle member: delete every ``-_``, take the base name
    up to its first ``.``, drop the last ``_`` token.  NULL when empty."""
    stem = F.substring_index(F.substring_index(F.replace(path, F.lit("-_"), F.lit("")), "/", -1), ".", 1)
    return F.nullif(F.regexp_extract(stem, r"^(.*)_[^_]*$", 1), F.lit(""))
