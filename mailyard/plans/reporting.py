"""Campaign reporting jobs over the statistics tables in a folder.

Each function reads ``<base>/<table>.parquet`` with a declared schema and
returns a DataFrame; nothing is collected except report label lists, which
are bounded by the report width.  Wide reports are returned in long form
(one row per key and report column, with its position) so a result has a
fixed schema whatever the labels are; ``mailyard.operators.reports`` has
the wide forms used for exports and tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from mailyard.functions.campaign import campaign_parts, daily_spend as spend_expr, report_date as date_text
from mailyard.operators import reports as R
from mailyard.sources.tables import read_stats
from mailyard.sources.tables import read_table as _read_table


def _stats(spark: SparkSession, base: str, channel: str) -> DataFrame:
    return read_stats(spark, base, channel)


def _all_channels(spark: SparkSession, base: str, build) -> DataFrame:
    return reduce(DataFrame.unionByName, [build(c, _stats(spark, base, c)) for c in ("email", "push", "sms")])


# ------------------------------------------------------------- segment


def segment_email_report(spark: SparkSession, base: str, flow: str = "cart_to_payment") -> DataFrame:
    """Daily e-mail report of one flow: sends, opens, clicks and converted
    users per campaign, their totals and spend, in long form."""
    return R.segment_report_long(_stats(spark, base, "email"), "email", flow)


def segment_push_report(spark: SparkSession, base: str, flow: str = "install_to_browse") -> DataFrame:
    """Daily push report of one flow: impressions, clicks and converted users per campaign with totals."""
    return R.segment_report_long(_stats(spark, base, "push"), "push", flow)


def segment_sms_report(spark: SparkSession, base: str, flow: str = "payment_drop") -> DataFrame:
    """Daily SMS report of one flow: sends and conversions per campaign, totals and spend."""
    return R.segment_report_long(_stats(spark, base, "sms"), "sms", flow)


def merge_metrics(spark: SparkSession, base: str, flow: str = "install_to_browse") -> DataFrame:
    """Push report of one flow assembled from one pivot per metric, inner-joined on Date.

    Each per-metric pivot is built from the same cells, so the join keeps
    every Date; the result equals ``segment_push_report``.  The joins are
    on the small cell-level pivots, never on raw rows.
    """
    stats = _stats(spark, base, "push")
    cells = R._persisted(R.segment_cells(stats.where(F.col("flow") == F.lit(flow)), "push", [flow]))
    labels = R.collect_labels(cells).get((), [])
    layout = R.build_layout("segment", "push", labels)
    if not labels:
        return R.long_form(R.empty_report(cells, layout), layout)
    sources = layout.channel.sources
    frames = [R.pivot_cells(cells, ["Date"], layout.labels, [s], sources) for s in sources]
    joined = reduce(lambda a, b: a.join(b, "Date", "inner"), frames)
    wide = R.finish_report(joined, layout)
    return R.long_form(wide, layout).orderBy("Date", "position")


# -------------------------------------------------------------- cohort


def cohort_email_report(spark: SparkSession, base: str) -> DataFrame:
    """E-mail cohort report: per Date and Week, counters across day labels with totals."""
    return R.cohort_report_long(_stats(spark, base, "email"), "email")


def cohort_push_report(spark: SparkSession, base: str) -> DataFrame:
    """Push cohort report: per Date and Week, counters across day labels with totals."""
    return R.cohort_report_long(_stats(spark, base, "push"), "push")


def cohort_sms_report(spark: SparkSession, base: str) -> DataFrame:
    """SMS cohort report: per Date and Week, sends and conversions across day labels with totals."""
    return R.cohort_report_long(_stats(spark, base, "sms"), "sms")


def sort_report(spark: SparkSession, base: str) -> DataFrame:
    """Export order of the SMS cohort report's rows: Date, then Week as text."""
    cells = R.cohort_cells(_stats(spark, base, "sms").where(F.col("flow") == F.lit(R.COHORT_FLOW)), "sms")
    keys = cells.select("Date", "Week").distinct()
    return with_position(keys, ["Date", "Week"])


def with_position(df: DataFrame, order: list[str]) -> DataFrame:
    """Number rows from 1 in ascending ``order`` without a single-task window.

    A range-partitioned sort followed by ``zipWithIndex``: one small job
    counts each sorted partition, then every partition numbers its own rows
    from its offset, so no partition ever holds more than its share.
    """
    ordered = df.orderBy(*order)
    indexed = ordered.rdd.zipWithIndex().map(lambda ri: (ri[1] + 1, *ri[0]))
    schema = "position BIGINT, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered.schema.fields)
    return df.sparkSession.createDataFrame(indexed, schema)


def fill_zero(spark: SparkSession, base: str) -> DataFrame:
    """Complete cohort SMS grid: every (Date, Week) row gets every Day label, absent cells 0."""
    wide, layout = R.cohort_report(_stats(spark, base, "sms"), "sms")
    present_cells = R.cohort_cells(
        _stats(spark, base, "sms").where(F.col("flow") == F.lit(R.COHORT_FLOW)), "sms"
    ).select("Date", "Week", F.col("label").alias("Day"), F.lit(True).alias("present"))
    sent, conv = layout.channel.metrics
    entries = F.array(
        *[
            F.struct(
                F.lit(lab).alias("Day"),
                F.col(f"`{_cell_name(layout, sent, lab)}`").alias("Sent"),
                F.col(f"`{_cell_name(layout, conv, lab)}`").alias("Goal_1_Conversions"),
            )
            for lab in layout.labels
        ]
    )
    grid = wide.select("Date", "Week", F.inline(entries))
    return grid.join(present_cells, ["Date", "Week", "Day"], "left").select(
        "Date", "Week", "Day", "Sent", "Goal_1_Conversions", F.coalesce("present", F.lit(False)).alias("present")
    )


def _cell_name(layout: R.Layout, metric: R.Metric, label: str) -> str:
    return next(c.name for c in layout.columns if c.metric is metric and c.label == label and not c.is_total)


# ------------------------------------------------------- long-form parts


def pivot_by_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Segment report cells of every e-mail flow, in long form."""
    cells = R.segment_cells(_stats(spark, base, "email"), "email")
    return cells.select(
        "flow",
        "Date",
        F.col("label").alias("Campaign_Name"),
        "Total_Sent",
        "Total_Open",
        "Total_clicks",
        F.col("Goal_1_Click_Through_Converted_Users").alias("CTCR"),
    )


def pivot_by_week_day(spark: SparkSession, base: str) -> DataFrame:
    """Cohort e-mail cells per Date, Week and Day label, in long form."""
    cells = R.cohort_cells(_stats(spark, base, "email").where(F.col("flow") == F.lit(R.COHORT_FLOW)), "email")
    return cells.select(
        "Date",
        "Week",
        F.col("label").alias("Day"),
        "Total_Sent",
        "Total_Open",
        "Total_clicks",
        F.col("Goal_1_Click_Through_Converted_Users").alias("CTCR"),
    )


def row_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per flow and Date, each e-mail counter summed over all campaigns."""
    stats = _stats(spark, base, "email").where(
        (F.col("flow") != F.lit(R.COHORT_FLOW)) & F.col("Date").isNotNull() & F.col("Campaign_Name").isNotNull()
    )
    z = F.lit(0).cast(LongType())
    return stats.groupBy("flow", "Date").agg(
        F.sum(F.coalesce("Total_Sent", z)).alias("Sent_Total"),
        F.sum(F.coalesce("Total_Open", z)).alias("Open_Total"),
        F.sum(F.coalesce("Total_clicks", z)).alias("Clicks_Total"),
        F.sum(F.coalesce("Goal_1_Click_Through_Converted_Users", z)).alias("CTR_Total"),
    )


def daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Daily spend of e-mail and SMS sends per non-cohort flow."""
    out = []
    for channel, col in (("email", "Total_Sent"), ("sms", "Sent")):
        rate = R.CHANNELS[channel].spend_rate
        stats = _stats(spark, base, channel).where(
            (F.col("flow") != F.lit(R.COHORT_FLOW)) & F.col("Date").isNotNull() & F.col("Campaign_Name").isNotNull()
        )
        day = stats.groupBy("flow", "Date").agg(F.sum(F.coalesce(col, F.lit(0).cast(LongType()))).alias("total_sent"))
        out.append(
            day.select(F.lit(channel).alias("channel"), "flow", "Date", "total_sent", spend_expr(F.col("total_sent"), rate).alias("spend"))
        )
    return out[0].unionByName(out[1])


def channel_metrics(spark: SparkSession, base: str, channel: str = "email") -> DataFrame:
    """Every row of a channel's statistics with its report columns and short conversions name."""
    return R.channel_metrics(_stats(spark, base, channel), channel)


def read_table(spark: SparkSession, base: str, channel: str = "email", flow: str = "cart_to_payment") -> DataFrame:
    """One channel's statistics for one flow, as stored, without the flow column."""
    return _read_table(spark, base, channel, flow)


def order_pivot_columns(spark: SparkSession, base: str, flow: str = "cart_to_payment") -> DataFrame:
    """The e-mail segment report's columns, in order, with their block and raw label."""
    stats = _stats(spark, base, "email").where(F.col("flow") == F.lit(flow))
    labels = R.collect_labels(R.segment_cells(stats, "email", [flow])).get((), [])
    return R.layout_frame(spark, R.build_layout("segment", "email", labels))


def clean_report_headers(spark: SparkSession, base: str) -> DataFrame:
    """Every segment report's cell columns: raw ``<prefix>_<label>`` and final name."""
    rows = []
    for channel in ("email", "push", "sms"):
        stats = _stats(spark, base, channel).where(
            (F.col("flow") != F.lit(R.COHORT_FLOW)) & F.col("Date").isNotNull() & F.col("Campaign_Name").isNotNull()
        )
        labels = R.collect_labels(
            stats.select("flow", F.col("Campaign_Name").alias("label")), ["flow"]
        )
        for (flow,), labs in labels.items():
            layout = R.build_layout("segment", channel, labs)
            rows += [(channel, flow, c.raw, c.name) for c in layout.columns if c.raw is not None]
    return spark.createDataFrame(rows, "channel STRING, flow STRING, raw_name STRING, column STRING")


def campaign_labels(spark: SparkSession, base: str) -> DataFrame:
    """Distinct campaign labels per channel and flow, with row counts and date range."""

    def build(channel, df):
        return (
            df.where(F.col("Campaign_Name").isNotNull())
            .groupBy("flow", "Campaign_Name")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
            .select(F.lit(channel).alias("channel"), "flow", "Campaign_Name", "n_rows", "first_date", "last_date")
        )

    return _all_channels(spark, base, build)


def approx_distinct_labels(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct labels and dates per channel and flow.

    ``rsd`` 0.02 keeps the 95% error band (about two standard deviations)
    inside 5%; the sketch is merged map-side, so the shuffle carries one
    small register array per flow and task.
    """

    def build(channel, df):
        return df.groupBy("flow").agg(
            F.approx_count_distinct("Campaign_Name", rsd).cast(LongType()).alias("labels"),
            F.approx_count_distinct("Date", rsd).cast(LongType()).alias("dates"),
            F.count(F.lit(1)).alias("n_rows"),
        ).select(F.lit(channel).alias("channel"), "flow", "labels", "dates", "n_rows")

    return _all_channels(spark, base, build)


def malformed_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined cohort rows: campaign names that cannot be split, with the reason."""
    return _all_channels(spark, base, lambda c, df: R.quarantine(df, c))


def split_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Week and Day of every distinct cohort campaign name, or malformed."""
    names = reduce(
        DataFrame.union,
        [
            _stats(spark, base, c).where((F.col("flow") == F.lit(R.COHORT_FLOW)) & F.col("Campaign_Name").isNotNull()).select("Campaign_Name")
            for c in ("email", "push", "sms")
        ],
    ).distinct()
    p = campaign_parts(F.col("Campaign_Name"))
    return names.select(
        "Campaign_Name",
        p.getField("Week").alias("Week"),
        p.getField("Day").alias("Day"),
        p.getField("reason").isNotNull().alias("malformed"),
    )


def report_date(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct statistics date with its export text."""
    dates = reduce(
        DataFrame.union,
        [_stats(spark, base, c).where(F.col("Date").isNotNull()).select("Date") for c in ("email", "push", "sms")],
    ).distinct()
    return dates.select("Date", date_text(F.col("Date")).alias("text"))


def stringify(spark: SparkSession, base: str, flow: str = "payment_drop") -> DataFrame:
    """The SMS segment report of one flow as sheet text: plain integers, missing cells 'nan'."""
    wide, layout = R.segment_report(_stats(spark, base, "sms"), "sms", flow)
    text = R.stringify(wide, layout)
    entries = F.array(
        *[
            F.struct(F.lit(c.name).alias("column"), F.lit(c.position).alias("position"), F.col(f"`{c.name}`").alias("value"))
            for c in layout.columns
        ]
    )
    return text.select("Date", F.inline(entries)).orderBy("Date", "position")


# --------------------------------------------------------------- exports


def write_export(wide: DataFrame, layout: R.Layout, path: str) -> None:
    """A report as one header-led CSV, rows sorted by its keys, Date as text.

    A report has one row per day (and cohort week): a few thousand rows at
    most, so it is written as a single file, sorted by a range-partitioned
    sort and coalesced only after sorting.
    """
    keys = list(layout.keys)
    out = wide.select(
        date_text(F.col("Date")).alias("Date"),
        *[F.col(k) for k in keys[1:]],
        *[F.col(f"`{c.name}`").cast("string").alias(c.name) for c in layout.columns],
    )
    out.orderBy(*keys).coalesce(1).write.mode("overwrite").option("header", True).option(
        "emptyValue", ""
    ).csv(path)


def read_export(spark: SparkSession, path: str, layout: R.Layout) -> DataFrame:
    """An export read back as text: one row per data line and field after the keys."""
    text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    keys = list(layout.keys)
    names = text.columns
    entries = F.array(
        *[
            F.struct(
                F.lit(n).alias("column"),
                F.lit(i + 1).alias("position"),
                F.coalesce(F.col(f"`{n}`"), F.lit("")).alias("value"),
            )
            for i, n in enumerate(names[len(keys):])
        ]
    )
    return text.select(*keys, F.inline(entries))


def export_report(spark: SparkSession, base: str, flow: str = "cart_to_payment", path: str | None = None) -> DataFrame:
    """Export the e-mail segment report of one flow as CSV, replacing the previous export,
    and return the export read back field by field."""
    from mailyard.session import scratch_path

    wide, layout = R.segment_report(_stats(spark, base, "email"), "email", flow)
    path = path or scratch_path(spark, f"export-{flow}")
    write_export(wide, layout, path)
    return read_export(spark, path, layout)


def publish_reports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rebuild every campaign report, export each as CSV, replace segment report tables.

    One aggregate per channel builds the cells of every flow at once; each
    report is then a pivot of its flow's cells.  All exports are written
    before any table.  Returns one manifest row per report.
    """
    from mailyard.session import scratch_path

    out = (out or scratch_path(spark, "reports")).rstrip("/")
    built = []
    shared = []
    for channel in ("email", "push", "sms"):
        stats = _stats(spark, base, channel)
        cells = R._persisted(R.segment_cells(stats, channel))
        shared.append(cells)
        labels = R.collect_labels(cells, ["flow"])
        for (flow,), labs in sorted(labels.items()):
            layout = R.build_layout("segment", channel, labs)
            wide = R.wide_report(cells.where(F.col("flow") == F.lit(flow)).drop("flow"), layout)
            built.append((f"{flow}_{channel}", flow, channel, "segment", wide, layout))
        wide, layout = R.cohort_report(stats, channel)
        built.append((f"{R.COHORT_FLOW}_{channel}", R.COHORT_FLOW, channel, "cohort", wide, layout))
    manifest = []
    for report, flow, channel, kind, wide, layout in built:
        wide = wide.persist()
        write_export(wide, layout, f"{out}/exports/{report}")
        manifest.append((report, flow, channel, kind, wide.count(), len(layout.names)))
    for report, flow, channel, kind, wide, layout in built:
        if kind == "segment":
            wide.orderBy(*layout.keys).write.mode("overwrite").parquet(f"{out}/tables/reports.{report}")
        wide.unpersist()
    for cells in shared:
        cells.unpersist()
    return spark.createDataFrame(
        manifest, "report STRING, flow STRING, channel STRING, kind STRING, n_rows BIGINT, n_columns INT"
    )
