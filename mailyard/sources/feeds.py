"""Feed configuration and ledgers.

The feed table is a small configuration table (one row per feed); it is
typed and validated here once, and every job joins against it by
broadcast.  Ledgers list the file names a feed has already loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.mail import file_key
from mailyard.sources.tables import read_input

# Declared file types: attachments, plain or HTML links, linked bundles
# of many tables, and shared-drive notices.
ATTACHMENT_TYPES = ("csv", "excel", "zip")
LINK_TYPES = ("url_csv", "url_excel", "url_zip")
BUNDLE_TYPE = "url_zip_files"
DRIVE_TYPE = "url_drive"
FILE_TYPES = ATTACHMENT_TYPES + LINK_TYPES + (BUNDLE_TYPE, DRIVE_TYPE)
RUN_TYPES = ("Daily", "Hourly")


def split_list(c: Column) -> Column:
    """A comma-separated cell as an array, untrimmed; NULL stays NULL, '' is empty."""
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, ",", -1))


def typed_feeds(raw: DataFrame) -> DataFrame:
    """Feeds with list cells split, the cursor parsed and a ``problem`` flag.

    ``problem`` is NULL for a runnable feed, else the first of
    ``file_type`` (unknown type), ``run_type`` (not exactly Daily or
    Hourly) and ``column_lists`` (a non-bundle feed whose column lists are
    missing or differ in length).
    """
    inputs = split_list(F.col("input_columns"))
    outputs = split_list(F.col("output_columns"))
    problem = (
        F.when(~F.col("file_type").isin(*FILE_TYPES) | F.col("file_type").isNull(), F.lit("file_type"))
        .when(~F.col("run_type").isin(*RUN_TYPES) | F.col("run_type").isNull(), F.lit("run_type"))
        .when(
            (F.col("file_type") != F.lit(BUNDLE_TYPE))
            & (inputs.isNull() | outputs.isNull() | (F.size(inputs) != F.size(outputs))),
            F.lit("column_lists"),
        )
    )
    return raw.select(
        "*",
        inputs.alias("input_list"),
        outputs.alias("output_list"),
        split_list(F.col("report_names")).alias("report_list"),
        F.try_to_date(F.col("last_run_date"), "yyyy-MM-dd").alias("cursor_date"),
        problem.alias("problem"),
    )


def load_feeds(spark: SparkSession, base: str) -> DataFrame:
    return typed_feeds(read_input(spark, base, "report_feeds"))


def read_feeds(feeds: DataFrame) -> DataFrame:
    """The feed table as the jobs see it: typed cursor, split lists, problem flag."""
    return feeds.select(
        "feed_id",
        "file_type",
        F.col("input_list").alias("input_columns"),
        F.col("output_list").alias("output_columns"),
        F.col("report_list").alias("report_names"),
        F.col("cursor_date").alias("last_run_date"),
        "last_run_hour",
        "problem",
    )


def ledger_entries(lines: DataFrame) -> DataFrame:
    """Already-loaded file names per ledger, from raw ledger lines.

    One trailing carriage return is removed; NULL and empty lines are
    skipped; case and other white space matter.
    """
    line = F.col("line")
    name = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return (
        lines.select("ledger_name", name.alias("file_name"))
        .where(F.col("file_name").isNotNull() & (F.col("file_name") != ""))
        .groupBy("ledger_name", "file_name")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("ledger_name", "file_name", file_key(F.col("file_name")).alias("file_key"), "n_lines")
    )


def load_ledger(spark: SparkSession, base: str) -> DataFrame:
    return ledger_entries(read_input(spark, base, "ledger_lines"))
