"""From landed campaign exports, still text, to typed campaign statistics.

Exports land with every cell as text.  A row becomes statistics only if all of
its cells can be read; otherwise it keeps its text and the reason, so that nothing is
guessed and nothing gets lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("sent", "opened", "clicked", "converted")

# Measure: column of the export, column of the statistics table.
COUNTERS = {
    "email": {
        "sent": ("Total_Sent", "Total_Sent"),
        "opened": ("Total_Open", "Total_Open"),
        "clicked": ("Total_clicks", "Total_clicks"),
        "converted": ("Goal_one_Click_Through_Converted_Users", "Goal_1_Click_Through_Converted_Users"),
    },
    "push": {
        "sent": ("All_Platform_Impressions", "All_Platform_Impressions"),
        "clicked": ("All_Platform_Clicks", "All_Platform_Clicks"),
        "converted": (
            "Goal_one_Click_Through_Converted_Users_All_Platform",
            "Goal_1_Click_Through_Converted_Users_All_Platform",
        ),
    },
    "sms": {
        "sent": ("Sent", "Sent"),
        "converted": ("Goal_one_Conversions", "Goal_1_Conversions"),
    },
}

FALLBACK_DATE = r"[0-9]{4}_[0-9]{2}_[0-9]{2}\z"


def cell(name: str) -> Column:
    """A text cell; blank ones and ``nan`` are null."""
    text = F.col(name)
    return F.when((F.trim(text) != "") & (text != "nan"), text)


def read_counter(text: Column) -> Column:
    """Digits, with or without ``.0``, as a number; null for any other text."""
    return F.when(text.rlike(r"\A[0-9]+(\.0)?\z"), F.substring_index(text, ".", 1).try_cast("bigint"))


def read_day(text: Column) -> Column:
    """The date before the first space; null unless it is a real one."""
    day = F.substring_index(text, " ", 1)
    return F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))


def with_flow(landed: DataFrame, flow_tables: DataFrame) -> DataFrame:
    """Add ``flow``: that of the landed table, or of the table a dated fallback stands for."""
    exact = flow_tables.select(F.col("landed_table").alias("listed"), F.col("flow").alias("own_flow"))
    base = flow_tables.select(F.col("landed_table").alias("base"), F.col("flow").alias("base_flow"))
    return (
        landed.join(exact, F.col("landed_table") == F.col("listed"), "left")
        .join(base, F.regexp_replace("landed_table", FALLBACK_DATE, "") == F.col("base"), "left")
        .select(*landed.columns, F.coalesce("own_flow", "base_flow").alias("flow"))
    )


def prepare(landed: DataFrame, flow_tables: DataFrame, channel: str) -> DataFrame:
    """Typed rows of one channel's exports, one for each landed row.

    ``problem`` is null for a good row, ``table`` for one whose table reports on no
    flow, else ``date`` or ``counter`` for the first cell that can't be read.  Repeated rows all stay.

    Returns channel, flow, Date, Campaign_Name, the measures (null where the channel
    has no such counter), problem and the landed row as a struct.
    """
    counters = COUNTERS[channel]
    read = {m: read_counter(cell(counters[m][0])) if m in counters else F.lit(None) for m in MEASURES}
    unread = [cell(source).isNotNull() & read[m].isNull() for m, (source, _) in counters.items()]
    day = read_day(cell("Date"))
    problem = (
        F.when(F.col("flow").isNull(), F.lit("table"))
        .when(cell("Date").isNotNull() & day.isNull(), F.lit("date"))
        .when(reduce(Column.__or__, unread), F.lit("counter"))
    )
    return with_flow(landed, flow_tables).select(
        F.lit(channel).alias("channel"),
        "flow",
        day.alias("Date"),
        cell("Campaign_Name").alias("Campaign_Name"),
        *[read[m].cast("bigint").alias(m) for m in MEASURES],
        problem.alias("problem"),
        F.struct(*landed.columns).alias("landed"),
    )


def as_statistics(prepared: DataFrame, channel: str) -> DataFrame:
    """Good rows under the column names of the channel's statistics table."""
    return prepared.where(F.col("problem").isNull()).select(
        "flow", "Date", "Campaign_Name", *[F.col(m).alias(name) for m, (_, name) in COUNTERS[channel].items()]
    )


def from_statistics(statistics: DataFrame, channel: str) -> DataFrame:
    """Statistics of one channel under the measures' common names."""
    counters = COUNTERS[channel]
    return statistics.select(
        F.lit(channel).alias("channel"),
        "flow",
        "Date",
        "Campaign_Name",
        *[(F.col(counters[m][1]) if m in counters else F.lit(None)).cast("bigint").alias(m) for m in MEASURES],
    )


def campaign_totals(rows: DataFrame) -> DataFrame:
    """Sums by channel, flow, day and exact campaign name; a counter of nulls only sums to 0."""

    def total(measure: str) -> Column:
        counted = [channel for channel, counters in COUNTERS.items() if measure in counters]
        return F.when(F.col("channel").isin(counted), F.coalesce(F.sum(measure), F.lit(0))).alias(measure)

    return rows.groupBy("channel", "flow", "Date", "Campaign_Name").agg(*[total(m) for m in MEASURES])
