"""Feed scheduling and mail-to-feed routing.

Feeds form a small configuration table; the mailbox is large.  Spark sends the
feeds to the messages as long as their table is small, so a message and its
parts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.functions.mail import local_date
from mailyard.sources.feeds import ATTACHMENT_TYPES, BUNDLE_TYPE, DRIVE_TYPE, LINK_TYPES

def as_of_parts(as_of: str) -> tuple[Column, Column]:
    """Date and hour of a local ``yyyy-MM-dd HH:mm`` time."""
    ts = F.to_timestamp_ntz(F.lit(as_of))
    return F.to_date(ts), F.hour(ts)


def due_condition(as_of: str) -> Column:
    """Whether a feed is due at local time ``as_of``.

    Daily: cursor date + gap days <= today and run hour <= hour.  Hourly: a
    cursor before today, or today with cursor hour + gap <= hour.  Other
    run types are never due; an empty cursor means never run.  A missing
    gap or run hour counts as 0 (no wait), and a missing cursor hour on
    today's date as due.
    """
    day, hour = as_of_parts(as_of)
    cursor = F.col("cursor_date")
    daily = cursor.isNull() | (
        (F.date_add(cursor, F.coalesce(F.col("run_gap"), F.lit(0))) <= day)
        & (F.coalesce(F.col("run_hour"), F.lit(0)) <= hour)
    )
    hourly = (
        cursor.isNull()
        | (cursor < day)
        | (
            (cursor == day)
            & (F.col("last_run_hour").isNull() | (F.col("last_run_hour") + F.coalesce(F.col("run_gap"), F.lit(0)) <= hour))
        )
    )
    return (
        F.when(F.col("run_type") == "Daily", daily)
        .when(F.col("run_type") == "Hourly", hourly)
        .otherwise(F.lit(False))
    )


def due_feeds(feeds: DataFrame, as_of: str) -> DataFrame:
    return feeds.select("feed_id", F.coalesce(due_condition(as_of), F.lit(False)).alias("due"))


def feed_kind(file_type: Column) -> Column:
    """How a feed finds its file: attachment, link, bundle or drive."""
    return (
        F.when(file_type.isin(*LINK_TYPES), F.lit("link"))
        .when(file_type == BUNDLE_TYPE, F.lit("bundle"))
        .when(file_type == DRIVE_TYPE, F.lit("drive"))
        .otherwise(F.lit("attachment"))
    )


def decoder_for(file_type: Column) -> Column:
    """Decoder of a feed's files; NULL for a type no decoder reads."""
    return (
        F.when(file_type.isin("csv", "url_csv"), F.lit("csv"))
        .when(file_type.isin("excel", "url_excel"), F.lit("excel"))
        .when(file_type.isin("zip", "url_zip"), F.lit("zip"))
        .when(file_type == DRIVE_TYPE, F.lit("sniff_zip"))
        .when(file_type == BUNDLE_TYPE, F.lit("sniff"))
    )


def match_feeds(
    messages: DataFrame,
    feeds: DataFrame,
    zone: str,
    session_zone: str,
    apply_cursor: bool = True,
) -> DataFrame:
    """Every (message, feed) pair whose From and Subject contain the feed's texts.

    Case is ignored.  With ``apply_cursor`` a pair also needs the local
    date of ``received_at`` on or after the feed's cursor date.  The
    result keeps all message and feed columns.
    """
    f = feeds.select([F.col(c).alias(f"f_{c}") if c in ("subject",) else F.col(c) for c in feeds.columns])
    cond = F.contains(F.lower(F.col("from_header")), F.lower(F.col("sender"))) & F.contains(
        F.lower(F.col("subject")), F.lower(F.col("f_subject"))
    )
    if apply_cursor:
        cond = cond & (
            F.col("cursor_date").isNull()
            | (local_date(F.col("received_at"), zone, session_zone) >= F.col("cursor_date"))
        )
    return messages.join(f, cond, "inner")


def since_condition(as_of: str | None, lookback_days: int | None, zone: str, session_zone: str) -> Column:
    received = local_date(F.col("received_at"), zone, session_zone)
    if lookback_days is not None:
        day, _ = as_of_parts(as_of)
        return received >= F.date_sub(day, lookback_days)
    return F.col("cursor_date").isNull() | (received >= F.col("cursor_date"))


def kept_part(file_type: Column, part: Column) -> Column:
    """Whether a feed of ``file_type`` reads a MIME part."""
    ctype = part.getField("content_type")
    return (
        F.when(file_type.isin(*LINK_TYPES, DRIVE_TYPE), ctype.isin("text/plain", "text/html"))
        .when(file_type == BUNDLE_TYPE, ctype == "text/html")
        .otherwise(part.getField("disposition").isNotNull())
    )


ATTACHMENT_FEED_TYPES = ATTACHMENT_TYPES
