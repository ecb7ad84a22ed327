"""Declared schemas and readers for the input tables.

Every input is read with its schema stated up front, so a drifting file
fails loudly instead of being re-inferred, and Catalyst can prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


REPORT_FEEDS = _schema(
    ("feed_id", LongType()),
    ("report_name", StringType()),
    ("sender", StringType()),
    ("subject", StringType()),
    ("file_type", StringType()),
    ("file_pattern", StringType()),
    ("use_name_map", BooleanType()),
    ("report_names", StringType()),
    ("ledger_name", StringType()),
    ("input_columns", StringType()),
    ("output_columns", StringType()),
    ("destination", StringType()),
    ("if_exists", StringType()),
    ("run_type", StringType()),
    ("run_gap", IntegerType()),
    ("run_hour", IntegerType()),
    ("last_run_date", StringType()),
    ("last_run_hour", IntegerType()),
    ("notify", StringType()),
)

MAIL_MESSAGES = _schema(
    ("message_id", StringType()),
    ("received_at", TimestampType()),
    ("content", BinaryType()),
)

REMOTE_FILES = _schema(
    ("url", StringType()),
    ("status", IntegerType()),
    ("content_type", StringType()),
    ("content", BinaryType()),
)

LEDGER_LINES = _schema(("ledger_name", StringType()), ("line", StringType()))

BUNDLE_NAME_MAP = _schema(("derived_name", StringType()), ("table_name", StringType()))

EMAIL_STATS = _schema(
    ("flow", StringType()),
    ("Date", DateType()),
    ("Campaign_Name", StringType()),
    ("Total_Sent", LongType()),
    ("Total_Open", LongType()),
    ("Total_clicks", LongType()),
    ("Goal_1_Click_Through_Converted_Users", LongType()),
)

PUSH_STATS = _schema(
    ("flow", StringType()),
    ("Date", DateType()),
    ("Campaign_Name", StringType()),
    ("All_Platform_Impressions", LongType()),
    ("All_Platform_Clicks", LongType()),
    ("Goal_1_Click_Through_Converted_Users_All_Platform", LongType()),
)

SMS_STATS = _schema(
    ("flow", StringType()),
    ("Date", DateType()),
    ("Campaign_Name", StringType()),
    ("Sent", LongType()),
    ("Goal_1_Conversions", LongType()),
)

FLOW_TABLES = _schema(("landed_table", StringType()), ("flow", StringType()))


def _landed(*counters: str) -> StructType:
    """Campaign export rows as they land: text cells, and when their mail was sent."""
    cells = ("landed_table", "Campaign_ID", "Campaign_Name", "Date", *counters)
    return _schema(*[(c, StringType()) for c in cells], ("updated_datetime", TimestampType()))


LANDED_EMAIL = _landed("Total_Sent", "Total_Open", "Total_clicks", "Goal_one_Click_Through_Converted_Users")
LANDED_PUSH = _landed(
    "All_Platform_Impressions", "All_Platform_Clicks", "Goal_one_Click_Through_Converted_Users_All_Platform"
)
LANDED_SMS = _landed("Sent", "Goal_one_Conversions")

SCHEMAS: dict[str, StructType] = {
    "report_feeds": REPORT_FEEDS,
    "mail_messages": MAIL_MESSAGES,
    "remote_files": REMOTE_FILES,
    "ledger_lines": LEDGER_LINES,
    "bundle_name_map": BUNDLE_NAME_MAP,
    "email_stats": EMAIL_STATS,
    "push_stats": PUSH_STATS,
    "sms_stats": SMS_STATS,
    "flow_tables": FLOW_TABLES,
    "landed_email": LANDED_EMAIL,
    "landed_push": LANDED_PUSH,
    "landed_sms": LANDED_SMS,
}

# Statistics table of each channel.
CHANNEL_TABLES = {"email": "email_stats", "push": "push_stats", "sms": "sms_stats"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stats(spark: SparkSession, base: str, channel: str) -> DataFrame:
    """Read one channel's campaign statistics."""
    return read_input(spark, base, CHANNEL_TABLES[channel])


def read_table(spark: SparkSession, base: str, channel: str, flow: str) -> DataFrame:
    """One channel's statistics for one flow, every column but ``flow``, as stored.

    The ``flow`` predicate reaches the Parquet scan as a pushed filter, so
    row groups of other flows are skipped by their statistics.
    """
    df = read_stats(spark, base, channel)
    return df.where(F.col("flow") == F.lit(flow)).drop("flow")
