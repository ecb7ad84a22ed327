"""Jobs between ingestion and reporting: typed statistics, and totals kept up to date."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mailyard.operators import prepare as P
from mailyard.session import scratch_path, stage
from mailyard.sources.tables import CHANNEL_TABLES, read_input, read_stats, table_path

COUNTS = "channel STRING, landed BIGINT, prepared BIGINT, quarantined BIGINT, left_out BIGINT"
DAY = ["channel", "flow", "Date"]
TOTALS = "channel STRING, flow STRING, Campaign_Name STRING, " + "".join(f"{m} BIGINT, " for m in P.MEASURES) + "Date DATE"
DEFAULT_SINCE = datetime(2024, 6, 24, tzinfo=timezone.utc)


def prepared_rows(spark: SparkSession, base: str, channel: str) -> DataFrame:
    landed = read_input(spark, base, f"landed_{channel}")
    return P.prepare(landed, read_input(spark, base, "flow_tables"), channel)


def write_prepared(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Write each channel's statistics and quarantined rows into the new ``folder``.

    ``email_stats``, ``push_stats`` and ``sms_stats`` have the columns and names that the
    report jobs read, so these can run on ``folder``.  ``quarantined_<channel>`` holds
    rows as they landed, with the reason.  Returns how many rows went where; the counts
    come with the write, without another scan.
    """
    counts = []
    for channel, name in CHANNEL_TABLES.items():
        rows, seen = prepared_rows(spark, base, channel), Observation(f"prepared {channel}")
        unread = F.coalesce(F.col("problem") != "table", F.lit(False))
        rows.observe(
            seen,
            F.count(F.lit(1)).alias("landed"),
            F.count_if(F.col("problem").isNull()).alias("prepared"),
            F.count_if(unread).alias("quarantined"),
            F.count_if(F.coalesce(F.col("problem") == "table", F.lit(False))).alias("left_out"),
        ).transform(P.as_statistics, channel).write.parquet(table_path(folder, name))
        rows.where(unread).select("landed.*", "problem").write.parquet(
            table_path(folder, f"quarantined_{channel}")
        )
        found = seen.get
        counts.append((channel, *[found[c] for c in ("landed", "prepared", "quarantined", "left_out")]))
    return spark.createDataFrame(counts, COUNTS)


def landed_to_prepared(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of all channels, read back from the tables that the reports use."""
    folder = scratch_path(spark, "prepared")
    write_prepared(spark, base, folder)
    return reduce(DataFrame.unionByName, [P.from_statistics(read_stats(spark, folder, c), c) for c in CHANNEL_TABLES])


# ------------------------------------------------------- stored totals


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOTALS).parquet(path).select(*DAY, "Campaign_Name", *P.MEASURES)


def store_totals(rows: DataFrame, path: str) -> None:
    """Write the campaign totals of ``rows`` as a new table with a partition for each day."""
    P.campaign_totals(rows).repartition("Date").write.partitionBy("Date").parquet(path)


def refresh_totals(rows: DataFrame, path: str, since: datetime) -> DataFrame:
    """Bring stored totals up to date with rows stamped from ``since`` on.

    A channel, flow and day with such a row is stale: its totals are summed again
    from all of its rows, old ones too, so a refresh can be repeated.  Only
    partitions of stale days are rewritten; flows without new rows keep their stored
    totals there.  Returns the stale keys.
    """
    spark = rows.sparkSession
    stale = stage(rows.where(F.col("updated_datetime") >= F.lit(since)).select(*DAY).distinct(), "stale-days")
    anew = P.campaign_totals(rows.join(stale, DAY, "left_semi"))
    beside = read_totals(spark, path).join(stale, "Date", "left_semi").join(stale, DAY, "left_anti")
    # Stored first: a table can't be read while its partitions are replaced.
    changed = stage(anew.unionByName(beside), "refreshed-days")
    (
        changed.repartition("Date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("Date")
        .parquet(path)
    )
    return stale


def stamped_rows(spark: SparkSession, base: str) -> DataFrame:
    """Good rows of all channels with a day and a campaign, and when their mail was sent."""
    return reduce(
        DataFrame.unionByName,
        [
            prepared_rows(spark, base, channel)
            .where("problem IS NULL AND Date IS NOT NULL AND Campaign_Name IS NOT NULL")
            .select(*DAY, "Campaign_Name", *P.MEASURES, F.col("landed.updated_datetime").alias("updated_datetime"))
            for channel in CHANNEL_TABLES
        ],
    )


def refresh_report_days(spark: SparkSession, base: str, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Store totals as they stood at ``since``, refresh them, and return those of the stale days."""
    rows, path = stamped_rows(spark, base), scratch_path(spark, "campaign-totals")
    store_totals(rows.where(F.col("updated_datetime") < F.lit(since)), path)
    stale = refresh_totals(rows, path, since)
    return read_totals(spark, path).join(stale, DAY, "left_semi")
