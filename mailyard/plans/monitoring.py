"""Jobs that watch feeds and campaigns: silent feeds, odd volumes, channels side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.functions.campaign import daily_spend
from mailyard.functions.mail import instant
from mailyard.operators import routing
from mailyard.operators.prepare import from_statistics
from mailyard.operators.reports import CHANNELS, COHORT_FLOW
from mailyard.plans.ingest import DEFAULT_AS_OF, DEFAULT_ZONE
from mailyard.session import session_zone
from mailyard.sources import mail as M
from mailyard.sources.feeds import RUN_TYPES, load_feeds
from mailyard.sources.tables import CHANNEL_TABLES, read_stats

BASELINE_DAYS = 28
LEAST_DAYS = 7
FACTOR = 2


# ---------------------------------------------------------------- feeds


def silent_stretches(arrivals: DataFrame, feeds: DataFrame, until: Column) -> DataFrame:
    """Stretches without mail longer than a feed's run gap.

    ``arrivals`` has feed_id and received_at.  Neighbouring arrivals are found within
    each day; a day's last one takes the first of the feed's next day with mail.
    So a busy feed is spread over its days.
    """
    day = F.to_date("received_at").alias("day")
    times = arrivals.where(F.col("received_at") <= until).select("feed_id", "received_at", day).distinct()
    by_feed = Window.partitionBy("feed_id").orderBy("day")
    days = (
        times.groupBy("feed_id", "day")
        .agg(F.min("received_at").alias("first"))
        .select("feed_id", "day", F.lead("first").over(by_feed).alias("next_day_first"))
    )
    within = Window.partitionBy("feed_id", "day").orderBy("received_at")
    followed = (
        times.withColumn("next", F.lead("received_at").over(within))
        .join(days, ["feed_id", "day"])
        .select("feed_id", F.col("received_at").alias("last_received"), F.coalesce("next", "next_day_first").alias("next_received"))
    )
    end = F.coalesce("next_received", until)
    silent = F.unix_micros(end) - F.unix_micros("last_received")
    hour = 3_600_000_000
    allowed = F.col("run_gap") * F.when(F.col("run_type") == "Daily", 24).otherwise(1) * F.lit(hour)
    watched = feeds.where(F.col("run_type").isin(*RUN_TYPES) & F.col("run_gap").isNotNull())
    return (
        watched.select("feed_id", "run_type", "run_gap")
        .join(followed, "feed_id", "left")
        .where(F.col("last_received").isNull() | (silent > allowed))
        .select("feed_id", "last_received", "next_received", F.floor(silent / hour).cast("bigint").alias("silent_hours"))
    )


def feed_gaps(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stretches in which a feed's mail stopped for longer than its run gap, up to local ``as_of``.

    A feed that is still silent has no ``next_received``; one without any mail has a
    single row of nulls.
    """
    feeds = load_feeds(spark, base)
    headers = M.parse_messages(M.read_mailbox(spark, base)).select("received_at", "from_header", "subject")
    pairs = routing.match_feeds(headers, feeds, DEFAULT_ZONE, session_zone(spark), apply_cursor=False)
    return silent_stretches(pairs.select("feed_id", "received_at"), feeds, instant(as_of, DEFAULT_ZONE))


# ------------------------------------------------------------ campaigns


def measured(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of all channels with a day and a campaign, under common names."""
    rows = reduce(DataFrame.unionByName, [from_statistics(read_stats(spark, base, c), c) for c in CHANNEL_TABLES])
    return rows.where(F.col("Date").isNotNull() & F.col("Campaign_Name").isNotNull())


def flow_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Reach, conversions and spend of all channels by flow and day.

    A channel without a row on that day is null, one whose counters add up to
    nothing is 0.  All channels are summed in one pass, so no joins are needed.
    """

    def total(channel: str, measure: str) -> Column:
        return F.sum(F.when(F.col("channel") == channel, F.coalesce(measure, F.lit(0))))

    def spend(sent: str, channel: str) -> Column:
        return F.coalesce(daily_spend(F.col(sent), CHANNELS[channel].spend_rate), F.lit(0))

    names = {"email": "email_sent", "push": "push_impressions", "sms": "sms_sent"}
    converted = sum((F.coalesce(f"{c}_converted", F.lit(0)) for c in names), F.lit(0))
    return (
        measured(spark, base)
        .where(F.col("flow") != COHORT_FLOW)
        .groupBy("flow", "Date")
        .agg(
            *[total(c, "sent").alias(name) for c, name in names.items()],
            *[total(c, "converted").alias(f"{c}_converted") for c in names],
        )
        .withColumn("spend", spend("email_sent", "email") + spend("sms_sent", "sms"))
        .withColumn("spend_per_conversion", F.try_divide(F.col("spend").cast("double"), converted))
    )


def volume_anomalies(
    spark: SparkSession, base: str, days: int = BASELINE_DAYS, least: int = LEAST_DAYS, factor: float = FACTOR
) -> DataFrame:
    """Days on which a flow's volume is missing, or far from the median of the days before.

    The median is over those of the ``days`` before that have rows; with fewer than
    ``least`` of them a day is not judged.
    """
    key = ["channel", "flow"]
    volumes = measured(spark, base).groupBy(*key, "Date").agg(F.coalesce(F.sum("sent"), F.lit(0)).alias("volume"))
    spans = volumes.groupBy(*key).agg(F.sequence(F.min("Date"), F.max("Date")).alias("span"))
    calendar = spans.select(*key, F.explode("span").alias("Date"))
    # Each day's volume counts for the days after it.
    baselines = (
        volumes.select(*key, F.explode(F.sequence(F.date_add("Date", 1), F.date_add("Date", days))).alias("Date"), "volume")
        .groupBy(*key, "Date")
        .agg(F.median("volume").alias("baseline"), F.count("volume").alias("n"))
        .where(F.col("n") >= least)
        .drop("n")
    )
    problem = (
        F.when(F.col("volume").isNull(), "missing")
        .when(F.col("volume") * factor < F.col("baseline"), "low")
        .when(F.col("volume") > F.col("baseline") * factor, "high")
    )
    return (
        calendar.join(volumes, [*key, "Date"], "left")
        .join(baselines, [*key, "Date"])
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(*key, "Date", "problem", "volume", "baseline")
    )
