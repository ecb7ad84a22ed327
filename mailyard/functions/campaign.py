"""Column expressions for campaign statistics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType


def _count_char(c: Column, ch: str) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def campaign_parts(name: Column) -> Column:
    """Split a cohort campaign name ``<type>:<week>&<day>``.

    Returns a struct ``(Week, Day, reason)``.  A name is well formed when it
    holds exactly one ``:`` and exactly one ``&`` after that colon.  ``Week``
    is the text between them, untrimmed; ``Day`` the text after ``&`` with
    every space removed; the type before ``:`` is ignored.  ``reason`` is
    NULL for a well-formed name, else ``null_name``, ``colon`` or
    ``ampersand``; ``Week`` and ``Day`` are then NULL.
    """
    after = F.substring_index(name, ":", -1)
    reason = (
        F.when(name.isNull(), F.lit("null_name"))
        .when(_count_char(name, ":") != 1, F.lit("colon"))
        .when(_count_char(after, "&") != 1, F.lit("ampersand"))
    )
    ok = reason.isNull()
    week = F.when(ok, F.substring_index(after, "&", 1))
    day = F.when(ok, F.replace(F.substring_index(after, "&", -1), F.lit(" "), F.lit("")))
    return F.struct(week.alias("Week"), day.alias("Day"), reason.alias("reason"))


def daily_spend(total_sent: Column, rate: str) -> Column:
    """``total_sent × rate``, in exact decimal arithmetic, truncated toward zero.

    ``rate`` is a decimal literal such as ``"0.02"``; floating point would
    turn 50 × 0.02 into 0.99999… for some totals.
    """
    scale = max(0, -Decimal(rate).as_tuple().exponent)
    exact = total_sent.cast(DecimalType(38 - scale, 0)) * F.lit(Decimal(rate)).cast(
        DecimalType(scale + 1, scale)
    )
    return exact.cast(LongType())


def report_date(c: Column) -> Column:
    """A report date as export text, ``yyyy-MM-dd`` with a four-digit year."""
    return F.date_format(c, "yyyy-MM-dd")


def clean_report_header(c: Column) -> Column:
    """Cell column name: ``': '``, ``':'``, ``'-'``, ``' '`` become ``_``, in that order."""
    out = c
    for old in (": ", ":", "-", " "):
        out = F.replace(out, F.lit(old), F.lit("_"))
    return out
