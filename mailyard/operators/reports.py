"""Wide daily campaign reports.

A report turns long campaign statistics (one row per send batch) into one
row per day, or per day and cohort week, with one column per metric and
campaign label, each metric's total before its cells and, for paid
channels, the day's spend.

Plan shape, whatever the input size:

1. one scan of the channel table, with the flow predicate pushed into it;
2. one hash aggregate to *cells* -- one row per key and label -- whose
   partial (map-side) phase collapses hot labels before the only shuffle of
   the raw rows;
3. the label list, a distinct over the cells, goes to the driver behind a
   hard cap because it becomes the report's schema;
4. a pivot over the cells (by label index, so arbitrary label text never
   has to be a column identifier) and column arithmetic for totals and
   spend.

The cell table is tiny next to the input (keys × labels), so steps 3 and 4
cost nothing at scale; they run on the persisted cells and never rescan
the raw table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from mailyard.functions.campaign import campaign_parts, daily_spend

@dataclass(frozen=True)
class Metric:
    source: str  # input counter column
    prefix: str  # cell name prefix, '<prefix>_<label>'
    total: str  # segment report total column
    block: str  # short metric name
    cohort_total: str | None = None  # cohort report total column, when it differs

    def total_for(self, kind: str) -> str:
        if kind == "cohort" and self.cohort_total:
            return self.cohort_total
        return self.total


@dataclass(frozen=True)
class Channel:
    name: str
    metrics: tuple[Metric, ...]
    spend_rate: str | None = None  # decimal text, per unit sent
    conversion_alias: tuple[str, str] | None = None  # (input, short name)

    @property
    def sources(self) -> list[str]:
        return [m.source for m in self.metrics]


# Report metrics per channel, in report order: input counter, cell prefix,
# segment total column, block name (and the cohort total where it differs).
EMAIL = Channel(
    "email",
    (
        Metric("Total_Sent", "Total_Sent", "Sent_Total", "Sent"),
        Metric("Total_Open", "Total_Open", "Open_Total", "Open"),
        Metric("Total_clicks", "Total_clicks", "Clicks_Total", "Clicks"),
        Metric("Goal_1_Click_Through_Converted_Users", "CTCR", "CTR_Total", "CTR"),
    ),
    spend_rate="0.02",
    conversion_alias=("Goal_1_Click_Through_Converted_Users", "CTCR"),
)
PUSH = Channel(
    "push",
    (
        Metric("All_Platform_Impressions", "All_Platform_Impressions", "Total_Impressions", "Impressions"),
        Metric("All_Platform_Clicks", "All_Platform_Clicks", "Total_Clicks", "Clicks"),
        Metric("Goal_1_Click_Through_Converted_Users_All_Platform", "CTR", "Total_CTR", "CTR"),
    ),
    conversion_alias=("Goal_1_Click_Through_Converted_Users_All_Platform", "CTR"),
)
SMS = Channel(
    "sms",
    (
        Metric("Sent", "Sent", "Total_Sent", "Sent"),
        Metric(
            "Goal_1_Conversions",
            "Goal_1_Conversions",
            "Total_Conversions",
            "Conversions",
            cohort_total="Total_Goal_1_Conversions",
        ),
    ),
    spend_rate="0.14",
)
CHANNELS = {c.name: c for c in (EMAIL, PUSH, SMS)}

COHORT_FLOW = "base_cohorts"
SPEND_COLUMN = "Daily_Spent"


def channel_metrics(stats: DataFrame, channel: str) -> DataFrame:
    """A channel's report columns, with the conversions counter given its short name."""
    ch = CHANNELS[channel]
    cols = [F.col("flow"), F.col("Date"), F.col("Campaign_Name")]
    for src in ch.sources:
        alias = ch.conversion_alias[1] if ch.conversion_alias and src == ch.conversion_alias[0] else src
        cols.append(F.col(src).alias(alias))
    return stats.select(*cols)


def _sums(channel: Channel) -> list[Column]:
    # NULL counters are skipped; a group of only NULLs sums to 0.
    return [F.sum(F.coalesce(F.col(s), F.lit(0).cast(LongType()))).alias(s) for s in channel.sources]


def segment_cells(stats: DataFrame, channel: str, flows: list[str] | None = None) -> DataFrame:
    """Segment report cells in long form: one row per flow, Date and exact label.

    Cohort rows are excluded; rows with a NULL Date or label are ignored.
    """
    ch = CHANNELS[channel]
    rows = stats.where(F.col("Date").isNotNull() & F.col("Campaign_Name").isNotNull())
    if flows is not None:
        rows = rows.where(F.col("flow").isin(flows))
    else:
        rows = rows.where(F.col("flow") != F.lit(COHORT_FLOW))
    return rows.groupBy("flow", "Date", F.col("Campaign_Name").alias("label")).agg(*_sums(ch))


def split_cohorts(stats: DataFrame) -> DataFrame:
    """Cohort rows with ``Week``, ``Day`` and the quarantine ``reason`` (NULL when well formed)."""
    parts = campaign_parts(F.col("Campaign_Name"))
    return stats.where(F.col("flow") == F.lit(COHORT_FLOW)).withColumn("_p", parts).select(
        "*", F.col("_p.Week").alias("Week"), F.col("_p.Day").alias("Day"), F.col("_p.reason").alias("reason")
    ).drop("_p")


def cohort_cells(stats: DataFrame, channel: str) -> DataFrame:
    """Cohort report cells in long form: one row per Date, Week and Day label."""
    ch = CHANNELS[channel]
    rows = split_cohorts(stats).where(F.col("reason").isNull() & F.col("Date").isNotNull())
    return rows.groupBy("Date", "Week", F.col("Day").alias("label")).agg(*_sums(ch))


def quarantine(stats: DataFrame, channel: str) -> DataFrame:
    """Cohort rows whose campaign name cannot be split, counted per name and reason."""
    return (
        split_cohorts(stats)
        .where(F.col("reason").isNotNull())
        .groupBy("Campaign_Name", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(channel).alias("channel"), "Campaign_Name", "reason", "n_rows")
    )


# ---------------------------------------------------------------- layout


@dataclass(frozen=True)
class Column_:
    position: int  # 1 = first column after the keys
    name: str  # final column name
    raw: str | None  # name before cleaning (cells only)
    block: str | None  # metric block; None for spend
    label: str | None  # raw label (cells only)
    metric: Metric | None
    is_total: bool = False


@dataclass
class Layout:
    kind: str  # 'segment' or 'cohort'
    channel: Channel
    keys: tuple[str, ...]
    labels: list[str]
    columns: list[Column_] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return list(self.keys) + [c.name for c in self.columns]


def _clean(raw: str) -> str:
    out = raw
    for old in (": ", ":", "-", " "):
        out = out.replace(old, "_")
    return out


def dedupe_names(names: list[str]) -> list[str]:
    """Add ``_2``, ``_3`` and so on to a name that was given out before, ignoring case."""
    given: set[str] = set()
    again: dict[str, int] = {}
    out = []
    for name in names:
        free = name
        while free.lower() in given:
            again[name.lower()] = again.get(name.lower(), 1) + 1
            free = f"{name}_{again[name.lower()]}"
        given.add(free.lower())
        out.append(free)
    return out


def build_layout(kind: str, channel: str, labels: list[str]) -> Layout:
    """Column order of a report: per metric its total, then its cells sorted
    by raw ``<prefix>_<label>`` in code-point order, cleaned and de-duplicated;
    spend last for paid channels in segment reports."""
    ch = CHANNELS[channel]
    keys = ("Date",) if kind == "segment" else ("Date", "Week")
    cols: list[tuple] = []
    for m in ch.metrics:
        cols.append((m.total_for(kind), None, m.block, None, m, True))
        cells = sorted(((f"{m.prefix}_{lab}", lab) for lab in labels), key=lambda t: t[0])
        for raw, lab in cells:
            cols.append((_clean(raw), raw, m.block, lab, m, False))
    if kind == "segment" and ch.spend_rate:
        cols.append((SPEND_COLUMN, None, None, None, None, False))
    final = dedupe_names(list(keys) + [c[0] for c in cols])[len(keys):]
    layout = Layout(kind, ch, keys, sorted(labels))
    for i, (c, name) in enumerate(zip(cols, final)):
        layout.columns.append(Column_(i + 1, name, c[1], c[2], c[3], c[4], c[5]))
    return layout


def collect_labels(cells: DataFrame, group_cols: list[str] | None = None):
    """Distinct labels of a cell table, per group: what names a wide report's columns."""
    group_cols = group_cols or []
    distinct = cells.select(*group_cols, "label").distinct()
    out: dict[tuple, list[str]] = {}
    for r in distinct.collect():
        out.setdefault(tuple(r[c] for c in group_cols), []).append(r["label"])
    return out


# ------------------------------------------------------------ wide report


def pivot_cells(cells: DataFrame, keys: list[str], labels: list[str], sources: list[str], all_sources: list[str] | None = None) -> DataFrame:
    """Pivot cells to one row per key, with column ``_c<label index>_<metric index>``.

    The pivot runs on each label's index in the sorted label list, looked
    up in a literal map, so no label text is ever parsed as a column name;
    metric indexes refer to ``all_sources`` (default: ``sources``).
    """
    all_sources = all_sources or sources
    index_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    indexed = cells.withColumn("_idx", F.element_at(index_map, F.col("label")))
    aggs = [F.first(F.col(s)).alias(f"m{j}") for j, s in enumerate(sources)]
    pivoted = indexed.groupBy(*keys).pivot("_idx", list(range(len(labels)))).agg(*aggs)
    names = list(keys) + [f"_c{i}_{all_sources.index(s)}" for i in range(len(labels)) for s in sources]
    return pivoted.toDF(*names)


def finish_report(pivoted: DataFrame, layout: Layout, fill: int | None = None) -> DataFrame:
    """Name the pivoted cells, add each metric's total and, when paid, the spend."""
    ch = layout.channel
    keys = list(layout.keys)
    label_idx = {lab: i for i, lab in enumerate(layout.labels)}
    src_idx = {s: j for j, s in enumerate(ch.sources)}
    zero = F.lit(0).cast(LongType())

    def cell(c: Column_) -> Column:
        v = F.col(f"_c{label_idx[c.label]}_{src_idx[c.metric.source]}")
        return F.coalesce(v, F.lit(fill).cast(LongType())) if fill is not None else v

    exprs: dict[int, Column] = {}
    for m in ch.metrics:
        cells_m = [c for c in layout.columns if c.metric is m and not c.is_total]
        for c in cells_m:
            exprs[c.position] = cell(c)
        # A flat array fold, not a chain of '+': thousands of cells stay one expression.
        total = F.aggregate(F.array(*[cell(c) for c in cells_m]), zero, lambda acc, x: acc + F.coalesce(x, zero))
        exprs[next(c.position for c in layout.columns if c.metric is m and c.is_total)] = total
    out = pivoted.select(*keys, *[exprs[c.position].alias(c.name) for c in layout.columns if c.position in exprs])
    if any(c.name == SPEND_COLUMN and c.metric is None for c in layout.columns):
        first_total = next(c for c in layout.columns if c.is_total)
        out = out.withColumn(SPEND_COLUMN, daily_spend(F.col(first_total.name), ch.spend_rate))
    return out


def empty_report(cells: DataFrame, layout: Layout) -> DataFrame:
    keys = list(layout.keys)
    empty = cells.sparkSession.createDataFrame([], cells.select(*keys).schema)
    return empty.select(*keys, *[F.lit(None).cast(LongType()).alias(c.name) for c in layout.columns])


def wide_report(cells: DataFrame, layout: Layout, fill: int | None = None) -> DataFrame:
    """Pivot cells into the wide report described by ``layout``.

    ``fill`` replaces absent cells (cohort reports use 0).
    """
    if not layout.labels:
        return empty_report(cells, layout)
    pivoted = pivot_cells(cells, list(layout.keys), layout.labels, layout.channel.sources)
    return finish_report(pivoted, layout, fill)


def long_form(wide: DataFrame, layout: Layout) -> DataFrame:
    """One row per key and report column: ``column``, ``position``, ``value``.

    A single generator over the wide row; the wide row already holds every
    cell, absent ones as NULL, so no grid join is needed.
    """
    keys = list(layout.keys)
    entries = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("column"),
                F.lit(c.position).cast(IntegerType()).alias("position"),
                F.col(f"`{c.name}`").cast(LongType()).alias("value"),
            )
            for c in layout.columns
        ]
    )
    return wide.select(*keys, F.inline(entries))


# ---------------------------------------------------------------- reports


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def segment_report(stats: DataFrame, channel: str, flow: str):
    """Wide segment report of one flow; returns ``(wide, layout)``."""
    cells = _persisted(segment_cells(stats.where(F.col("flow") == F.lit(flow)), channel, [flow]))
    labels = collect_labels(cells).get((), [])
    layout = build_layout("segment", channel, labels)
    return wide_report(cells.drop("flow"), layout), layout


def cohort_report(stats: DataFrame, channel: str):
    """Wide cohort report (flow ``base_cohorts``); returns ``(wide, layout)``."""
    cells = _persisted(cohort_cells(stats.where(F.col("flow") == F.lit(COHORT_FLOW)), channel))
    labels = collect_labels(cells).get((), [])
    layout = build_layout("cohort", channel, labels)
    return wide_report(cells, layout, fill=0), layout


def segment_report_long(stats: DataFrame, channel: str, flow: str) -> DataFrame:
    wide, layout = segment_report(stats, channel, flow)
    return long_form(wide, layout).orderBy("Date", "position")


def cohort_report_long(stats: DataFrame, channel: str) -> DataFrame:
    wide, layout = cohort_report(stats, channel)
    return long_form(wide, layout).orderBy("Date", "Week", "position")


def sort_report(wide: DataFrame, layout: Layout) -> DataFrame:
    """Rows in export order: by the report keys ascending (``Week`` as text)."""
    return wide.orderBy(*layout.keys)


def stringify(wide: DataFrame, layout: Layout, missing: str = "nan") -> DataFrame:
    """Cells as plain decimal text, NULL as ``missing``; key columns unchanged."""
    return wide.select(
        *layout.keys,
        *[
            F.coalesce(F.col(f"`{c.name}`").cast("string"), F.lit(missing)).alias(c.name)
            for c in layout.columns
        ],
    )


def layout_frame(spark, layout: Layout) -> DataFrame:
    """A report's columns in order: position, final name, metric block and raw label."""
    rows = [(1, "Date", None, None)] + [
        (c.position + 1, c.name, c.block if c.metric is not None else None, c.label) for c in layout.columns
    ]
    return spark.createDataFrame(rows, "position INT, column STRING, metric STRING, label STRING")
