"""Ingest jobs: load feeds' files into tables, with ledger, dead letters and state.

``run_batch`` is the unit of work: one ``IngestRun`` written as one batch
into a warehouse folder -- data tables first, then the ledger, then dead
letters and feed state, each keyed by ``batch_id`` so that replaying the
batch after a crash rewrites its own partitions instead of adding rows.
The same function serves scheduled batch runs and each micro-batch of
``ingest_stream``.

The job functions at the end read the tables in a folder, run against a
fresh warehouse folder under the session's checkpoint folder, and return
what the run landed or decided.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from mailyard.functions.mail import instant
from mailyard.operators import routing
from mailyard.plans.ingest import DEFAULT_AS_OF, FILE, IngestInputs, IngestRun, file_order, keep_by_mode
from mailyard.session import scratch_path, stage
from mailyard.sinks import tables as T
from mailyard.sources.feeds import ATTACHMENT_TYPES, BUNDLE_TYPE, DRIVE_TYPE, LINK_TYPES, load_feeds

RUN_TIMES = ("2024-04-01 10:00", "2024-07-01 10:00")
LANDED_COLUMNS = ["destination", "feed_id", "message_id", "file_name", "row_no", "record", "updated_datetime"]


class StopRun(Exception):
    """Raised to stop a batch between its writes (used to rehearse recovery)."""


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse: tables, ledger, state, dead letters, alerts, run log."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def tables(self) -> str:
        return self.path("tables")

    @property
    def ledger(self) -> str:
        return self.path("ledger")

    @property
    def state(self) -> str:
        return self.path("feed_state")

    @property
    def dead_letters(self) -> str:
        return self.path("dead_letters")

    @property
    def alerts(self) -> str:
        return self.path("alerts")

    @property
    def run_log(self) -> str:
        return self.path("run_log")

    @property
    def staged(self) -> str:
        return self.path("_staged")

    def stage(self, batch_id: int) -> str:
        return f"{self.staged}/batch_id={batch_id}"


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(scratch_path(spark, name))


# ------------------------------------------------------------ inputs


def prior_ledger(spark: SparkSession, wh: Warehouse, before_batch: int | None) -> DataFrame | None:
    led = T.read_ledger_table(spark, wh.ledger)
    if led is None:
        return None
    full = spark.read.parquet(wh.ledger)
    if before_batch is not None:
        full = full.where(F.col("batch_id") < before_batch)
    return full.select("ledger_name", "file_name")


def prior_state(spark: SparkSession, wh: Warehouse, before_batch: int | None) -> DataFrame | None:
    if not T._exists(spark, wh.state):
        return None
    s = spark.read.parquet(wh.state)
    if before_batch is not None:
        s = s.where(F.col("batch_id") < before_batch)
    return s.groupBy("feed_id").agg(
        F.max_by(F.struct("last_run_date", "last_run_hour"), F.col("batch_id")).alias("c")
    ).select("feed_id", F.col("c.last_run_date").alias("s_date"), F.col("c.last_run_hour").alias("s_hour"))


def prior_tables(spark: SparkSession, wh: Warehouse, before_batch: int) -> DataFrame | None:
    """Tables written before ``before_batch``: their first columns and the newest file they took."""
    log = T.read_write_log(spark, wh.tables, before_batch)
    if log is None:
        return None
    return log.groupBy(F.col("table").alias("destination")).agg(
        F.min_by("columns", "batch_id").alias("columns"), F.max("newest").alias("newest")
    )


def inputs_for_batch(spark: SparkSession, base: str, wh: Warehouse, batch_id: int, **kw) -> IngestInputs:
    """Inputs of batch ``batch_id``: the old ledgers plus entries written by earlier batches,
    feed cursors advanced by earlier batches, and the columns of tables they wrote."""
    inputs = IngestInputs.from_tables(spark, base, **kw)
    known = prior_tables(spark, wh, batch_id)
    inputs.known_columns = None if known is None else known.select(F.col("destination").alias("table"), "columns")
    led = prior_ledger(spark, wh, batch_id)
    if led is not None:
        inputs.ledger = inputs.ledger.select("ledger_name", "file_name").unionByName(led)
    st = prior_state(spark, wh, batch_id)
    if st is not None:
        f = inputs.feeds.join(st, "feed_id", "left")
        inputs.feeds = f.withColumn("cursor_date", F.coalesce("s_date", "cursor_date")).withColumn(
            "last_run_hour", F.coalesce("s_hour", "last_run_hour")
        ).drop("s_date", "s_hour")
    return inputs


def runnable(feeds: DataFrame) -> DataFrame:
    return feeds.where(F.col("problem").isNull())


# ------------------------------------------------------------- tables


def table_writes(files: DataFrame) -> DataFrame:
    """What a batch writes to each destination: table, mode, columns, newest file and number of files.

    Members with different headers can share a fallback table, which has the columns of all.
    """
    order = file_order()
    headers = files.groupBy("destination", "columns").agg(
        F.min(order).alias("at"), F.max(order).alias("newest"), F.count("*").alias("n"), F.min("if_exists").alias("mode")
    )
    return headers.groupBy(F.col("destination").alias("table")).agg(
        F.min("mode").alias("mode"),
        F.array_distinct(F.flatten(F.array_sort(F.collect_list(F.struct("at", "columns")))["columns"])).alias("columns"),
        F.max("newest").alias("newest"),
        F.sum("n").alias("n_files"),
    )


def with_refused(outcomes: DataFrame, placed: DataFrame, taken: DataFrame) -> DataFrame:
    """Outcomes in which files that a 'fail' table did not take are dead letters.

    An archive counts as refused when a table refused any of its members; it may be
    tried again, as its other tables then refuse theirs.
    """
    refused = (
        placed.where(F.col("if_exists") == "fail")
        .join(taken, FILE, "left_anti")
        .groupBy("feed_id", "message_id", "part_no").agg(F.min("destination").alias("_table"))
    )
    hit = F.col("_table").isNotNull() & (F.col("outcome") == "loaded")
    changed = {
        "outcome": F.lit("dead_letter"),
        "stage": F.lit("write"),
        "failed_stage": F.lit("write"),
        "error": F.concat(F.lit("table exists: "), F.col("_table")),
        "rows": F.lit(0).cast(LongType()),
    }
    joined = outcomes.join(refused, ["feed_id", "message_id", "part_no"], "left")
    return joined.select(
        *[F.when(hit, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in outcomes.columns]
    )


def failures(outcomes: DataFrame) -> DataFrame:
    """Dead letters: files and messages that failed, with the feed's contact."""
    return outcomes.where(F.col("outcome") == "dead_letter").select(
        "feed_id", "message_id", "file_name", "destination", "stage",
        F.coalesce("error", "stage").alias("error"), "notify",
    )


def alerts(dead: DataFrame, members: DataFrame) -> DataFrame:
    """One alert per problem of a run: refused and other failed files, and diverted archive members.

    Alerts of kind ``drift`` also have the table, the member, its columns and those the table has.
    """
    failed = dead.select(
        F.when(F.col("stage") == "write", "refused").otherwise("failed").alias("kind"),
        "feed_id", "message_id", "file_name", "destination", "notify", "error",
    )
    diverted = members.where("drift").select(
        F.lit("drift").alias("kind"), "feed_id", "message_id",
        F.concat("file_name", F.lit("/"), "member").alias("file_name"), F.col("target").alias("destination"), "notify",
        F.concat(F.lit("columns differ from those of "), F.col("_table")).alias("error"),
        F.col("_table").alias("table"), "member", F.col("cleaned").alias("columns"), "expected",
    )
    return diverted.unionByName(failed, allowMissingColumns=True)


def new_state(run: IngestRun, outcomes: DataFrame, as_of: str) -> DataFrame:
    """Cursor of each feed that loaded at least one file: the run's local date and hour."""
    day, hour = routing.as_of_parts(as_of)
    loaded = outcomes.where(F.col("outcome") == "loaded").select("feed_id").distinct()
    return loaded.select("feed_id", day.alias("last_run_date"), hour.cast("int").alias("last_run_hour"))


# -------------------------------------------------------------- batch


def run_batch(
    run: IngestRun,
    wh: Warehouse,
    batch_id: int,
    jobs: tuple[str, ...] | None = None,
    stop_after: str | None = None,
) -> dict:
    """Write one ingest batch: data, then ledger, then dead letters, alerts and state.

    ``stop_after`` ('data' or 'ledger') interrupts the batch after that
    write, as a crash would; running the same ``batch_id`` again repairs it.
    """
    spark = run.spark
    outcomes, placed = run.outcomes, run.placed
    if jobs is not None:
        outcomes, placed = [df.where(F.col("job").isin(*jobs)) for df in (outcomes, placed)]
    taken = stage(keep_by_mode(placed, prior_tables(spark, wh, batch_id)), "taken")
    staged = T.stage_rows(run.rows_of(taken), wh.stage(batch_id))
    writes = stage(table_writes(taken), "writes")
    specs = [T.TableSpec(r.table, T.distinct_names(r.columns)) for r in writes.select("table", "columns").collect()]
    T.write_tables(staged, specs, wh.tables, batch_id)
    T.append_batch(writes, T.write_log(wh.tables), batch_id)
    if stop_after == "data":
        raise StopRun("stopped after the data write")
    outcomes = stage(with_refused(outcomes, placed, taken), "outcomes")
    loaded = outcomes.where(F.col("outcome") == "loaded")
    T.append_ledger(loaded.select("ledger_name", "file_name", "feed_id"), wh.ledger, batch_id)
    if stop_after == "ledger":
        raise StopRun("stopped after the ledger write")
    dead = failures(outcomes)
    T.append_batch(dead, wh.dead_letters, batch_id)
    members = run.member_tables if jobs is None else run.member_tables.where(F.col("job").isin(*jobs))
    T.append_batch(alerts(dead, members), wh.alerts, batch_id)
    T.append_batch(new_state(run, outcomes, run.inputs.as_of), wh.state, batch_id)
    return {"batch_id": batch_id, "writes": writes, "outcomes": outcomes, "staged": staged}


def _landed_frame(spark: SparkSession, wh: Warehouse, batch_id: int) -> DataFrame:
    return spark.read.parquet(wh.stage(batch_id)).select(*LANDED_COLUMNS)


# File types that can hold the files of each kind of ingestion.
JOB_TYPES = {
    "attachments": ATTACHMENT_TYPES,
    "text_links": LINK_TYPES,
    "html_links": (*LINK_TYPES, DRIVE_TYPE),
    "bundles": (BUNDLE_TYPE,),
}


def _batch(
    spark: SparkSession, base: str, jobs: tuple[str, ...] | None, name: str, **kw
) -> tuple[Warehouse, dict]:
    """Run the feeds that can have files for ``jobs``, by default all, as the first batch of a new warehouse."""
    wh = fresh_warehouse(spark, name)
    inputs = inputs_for_batch(spark, base, wh, 1, **kw)
    feeds = runnable(inputs.feeds)
    if jobs is not None:
        feeds = feeds.where(F.col("file_type").isin(*{t for job in jobs for t in JOB_TYPES[job]}))
    return wh, run_batch(IngestRun(inputs, feeds=feeds), wh, 1, jobs)


def _ingest(spark: SparkSession, base: str, jobs: tuple[str, ...], name: str) -> DataFrame:
    wh, _ = _batch(spark, base, jobs, name)
    return _landed_frame(spark, wh, 1)


# --------------------------------------------------------------- jobs


def ingest_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Load new CSV, workbook and ZIP attachments of every runnable feed."""
    return _ingest(spark, base, ("attachments",), "ingest-attachments")


def ingest_text_links(spark: SparkSession, base: str) -> DataFrame:
    """Load reports linked from plain-text mails, fetching each new link once."""
    return _ingest(spark, base, ("text_links",), "ingest-text-links")


def ingest_html_links(spark: SparkSession, base: str) -> DataFrame:
    """Load reports linked from HTML mails and shared-drive notices, one link per mail."""
    return _ingest(spark, base, ("html_links",), "ingest-html-links")


def ingest_bundles(spark: SparkSession, base: str) -> DataFrame:
    """Load linked export archives, one table per member, with a dated table on drift."""
    return _ingest(spark, base, ("bundles",), "ingest-bundles")


def _all_feeds_run(spark: SparkSession, base: str, stage_parsed: bool = True) -> IngestRun:
    return IngestRun(IngestInputs.from_tables(spark, base, stage_parsed=stage_parsed))


def _runnable_run(spark: SparkSession, base: str) -> IngestRun:
    inputs = IngestInputs.from_tables(spark, base)
    return IngestRun(inputs, feeds=runnable(inputs.feeds))


def file_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Exactly one outcome per candidate file of every feed: loaded, in_ledger, repeat or dead_letter."""
    o = _all_feeds_run(spark, base).outcomes
    return o.select(
        "feed_id", "message_id", "file_name", "outcome",
        F.col("failed_stage").alias("stage"), "rows",
    )


def dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Every failed file or message with its stage, error and the feed's contact, from the stored table."""
    wh = fresh_warehouse(spark, "dead-letters")
    T.append_batch(failures(_all_feeds_run(spark, base).outcomes), wh.dead_letters, 1)
    return spark.read.parquet(wh.dead_letters).drop("batch_id")


def contact_notices(spark: SparkSession, base: str, run_date: str = DEFAULT_AS_OF[:10]) -> DataFrame:
    """What went wrong in one run of all feeds, for each feed's contact, from the stored alerts.

    Kinds: ``refused`` for a good file whose 'fail' table already had one, ``failed`` for
    any other dead letter, ``drift`` for an archive member sent to a dated fallback table.
    """
    wh = fresh_warehouse(spark, "contact-notices")
    inputs = inputs_for_batch(spark, base, wh, 1, as_of=f"{run_date} 00:00")
    run_batch(IngestRun(inputs), wh, 1)
    return spark.read.parquet(wh.alerts).select(
        "kind", "feed_id", "message_id", "file_name", "destination", "notify", "error"
    )


def ingest_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rows of replace-mode destinations: the latest good file of each."""
    inputs = IngestInputs.from_tables(spark, base)
    feeds = runnable(inputs.feeds).where(
        (F.col("if_exists") == "replace") & (routing.feed_kind(F.col("file_type")) != "bundle")
    )
    run = IngestRun(inputs, feeds=feeds)
    wh = fresh_warehouse(spark, "latest-snapshot")
    run_batch(run, wh, 1)
    return _landed_frame(spark, wh, 1)


def latest_file(spark: SparkSession, base: str) -> DataFrame:
    """For each replace-mode destination, the last file that loaded."""
    o = _all_feeds_run(spark, base).outcomes.where(
        (F.col("outcome") == "loaded") & (F.col("if_exists") == "replace")
    )
    best = o.groupBy("destination").agg(
        F.max_by(F.struct("feed_id", "message_id", "file_name", "received_at"), F.struct("received_at", "message_id")).alias("f")
    )
    return best.select("destination", "f.feed_id", "f.message_id", "f.file_name", "f.received_at")


def union_files(spark: SparkSession, base: str) -> DataFrame:
    """All loaded files of each append destination stacked by column name, with repeat counts."""
    run = _runnable_run(spark, base)
    rows = run.landed().join(
        run.feeds.where(F.col("if_exists") == "append").select("feed_id"), "feed_id", "left_semi"
    )
    keyed = rows.select("destination", F.array_sort(F.map_entries("record")).alias("_k"))
    return keyed.groupBy("destination", "_k").agg(F.count(F.lit(1)).alias("n")).select(
        "destination", F.map_from_entries("_k").alias("record"), "n"
    )


def load_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows each kept file put into each destination (0 for a header-only file)."""
    return keep_by_mode(_runnable_run(spark, base).placed).select("feed_id", "destination", "file_name", "n_rows")


def append_ledger(spark: SparkSession, base: str) -> DataFrame:
    """New ledger entries of a run: one per feed ledger and loaded file name."""
    wh, _ = _batch(spark, base, None, "append-ledger")
    return spark.read.parquet(wh.ledger).select("ledger_name", "file_name", "file_key", "feed_id")


def written_tables(spark: SparkSession, wh: Warehouse) -> list[tuple]:
    """(table, mode, columns, rows, files) of every table of the warehouse, each read back."""
    log = T.read_write_log(spark, wh.tables)
    live = log.join(T.live_batches(log), ["table", "batch_id"])
    found = live.groupBy("table").agg(F.min("mode").alias("mode"), F.sum("n_files").alias("n_files")).collect()
    tables = []
    for r in found:
        rows = T.read_landed_table(spark, wh.tables, r.table)
        columns = [c for c in rows.columns if c != "updated_datetime"]
        tables.append((r.table, r.mode, columns, rows.count(), r.n_files))
    return tables


def write_table(spark: SparkSession, base: str) -> DataFrame:
    """Write every single-table destination by its mode and report what each holds."""
    wh, _ = _batch(spark, base, ("attachments", "text_links", "html_links"), "write-table")
    rows = [(table, mode, n_rows, n_files) for table, mode, _, n_rows, n_files in written_tables(spark, wh)]
    return spark.createDataFrame(rows, "destination STRING, mode STRING, n_rows BIGINT, n_files BIGINT")


def write_routed(spark: SparkSession, base: str) -> DataFrame:
    """Write each bundle member table under its feed's dataset, with its own columns."""
    wh, _ = _batch(spark, base, ("bundles",), "write-routed")
    rows = [(table, columns, n_rows) for table, _, columns, n_rows, _ in written_tables(spark, wh)]
    return spark.createDataFrame(rows, "table STRING, columns ARRAY<STRING>, n_rows BIGINT")


def write_with_fallback(spark: SparkSession, base: str, run_date: str = DEFAULT_AS_OF[:10]) -> DataFrame:
    """Write bundles, members with other columns to dated fallback tables, and return the stored alerts of these."""
    wh, _ = _batch(spark, base, ("bundles",), "write-with-fallback", as_of=f"{run_date} 00:00")
    return spark.read.parquet(wh.alerts).where("kind = 'drift'").select(
        "table", F.col("destination").alias("fallback"), "member", "columns", "expected"
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Per feed: files loaded and their rows, files skipped (ledger or repeat), dead letters."""
    return outcomes.groupBy("feed_id").agg(
        F.count_if(F.col("outcome") == "loaded").alias("files_loaded"),
        F.sum(F.when(F.col("outcome") == "loaded", F.col("rows")).otherwise(0)).cast(LongType()).alias("rows_loaded"),
        F.count_if(F.col("outcome").isin("in_ledger", "repeat")).alias("files_skipped"),
        F.count_if(F.col("outcome") == "dead_letter").alias("dead_letters"),
    )


def rerun_ingest(spark: SparkSession, base: str) -> DataFrame:
    """A second run straight after a first one over the same mailbox and feeds.

    The first batch loads every runnable feed's new files and writes the
    ledger; the second, reading that ledger, must find nothing new.  Per
    feed, what the second run loaded, skipped and failed -- the cost and
    the result of the no-news path every frequent schedule mostly takes.
    """
    wh = fresh_warehouse(spark, "rerun")
    for batch_id in (1, 2):
        inputs = inputs_for_batch(spark, base, wh, batch_id, apply_cursor=False)
        out = run_batch(IngestRun(inputs, feeds=runnable(inputs.feeds)), wh, batch_id)
    return stage(outcome_counts(out["outcomes"]), "rerun-counts")


def run_log_rows(run: IngestRun, due: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What a run did for each due feed: messages matched, and files found, loaded, skipped and failed."""
    matched = run.pairs.groupBy("feed_id").agg(F.count("*").alias("messages_matched"))
    counts = outcome_counts(outcomes).withColumnRenamed("dead_letters", "files_failed").withColumn(
        "files_found", F.col("files_loaded") + F.col("files_skipped") + F.col("files_failed")
    )
    names = ["messages_matched", "files_found", "files_loaded", "files_skipped", "files_failed", "rows_loaded"]
    return due.select("feed_id").join(matched, "feed_id", "left").join(counts, "feed_id", "left").select(
        instant(run.inputs.as_of, run.inputs.zone).alias("run_at"),
        "feed_id",
        *[F.coalesce(name, F.lit(0)).cast(LongType()).alias(name) for name in names],
    )


def scheduled_run(spark: SparkSession, base: str, wh: Warehouse, batch_id: int, as_of: str,
                  stop_after: str | None = None, only_received: bool = False) -> DataFrame:
    """One scheduled run into ``wh``: due feeds at local ``as_of``, every kind of feed.

    With ``only_received``, mail that arrived after ``as_of`` is left for later runs.
    """
    inputs = inputs_for_batch(spark, base, wh, batch_id, as_of=as_of)
    if only_received:
        inputs.mailbox = inputs.mailbox.where(F.col("received_at") <= instant(as_of, inputs.zone))
    due = inputs.feeds.where(routing.due_condition(as_of))
    # Feeds with faulty column lists load nothing but are still reported.
    run = IngestRun(inputs, feeds=due.where(F.col("problem").isNull() | (F.col("problem") == "file_type")))
    out = run_batch(run, wh, batch_id, stop_after=stop_after)
    T.append_batch(run_log_rows(run, due, out["outcomes"]), wh.run_log, batch_id)
    per_feed = outcome_counts(out["outcomes"])
    day, hour = routing.as_of_parts(as_of)
    loaded = F.coalesce(F.col("files_loaded"), F.lit(0)) > 0
    return due.select("feed_id", "cursor_date", "last_run_hour").join(per_feed, "feed_id", "left").select(
        "feed_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(LongType()).alias(c) for c in ("files_loaded", "rows_loaded", "files_skipped", "dead_letters")],
        F.when(loaded, day).otherwise(F.col("cursor_date")).alias("last_run_date"),
        F.when(loaded, hour.cast("int")).otherwise(F.col("last_run_hour")).alias("last_run_hour"),
    )


def run_in_turn(spark: SparkSession, base: str, wh: Warehouse, run_times: Sequence[str]) -> None:
    """Scheduled runs at local times, each from the tables, ledger and cursors that earlier ones left.

    A run's time gives its batch id, so a run that is repeated rewrites what it wrote.
    """
    for as_of in run_times:
        minutes = datetime.fromisoformat(as_of) - datetime(1970, 1, 1)
        scheduled_run(spark, base, wh, minutes // timedelta(minutes=1), as_of, only_received=True)


def feed_run_log(spark: SparkSession, base: str, run_times: Sequence[str] = RUN_TIMES) -> DataFrame:
    """The stored log of scheduled runs in turn: one row per run and feed due in it."""
    wh = fresh_warehouse(spark, "run-log")
    run_in_turn(spark, base, wh, run_times)
    return spark.read.parquet(wh.run_log).drop("batch_id")


def scheduled_ingest_run(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One scheduled run at local ``as_of``: due feeds ingested, ledger, dead letters and cursors written."""
    wh = fresh_warehouse(spark, "scheduled-run")
    return stage(scheduled_run(spark, base, wh, 1, as_of))


def advance_state(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each feed's cursor after a scheduled run at ``as_of``, and whether it moved."""
    wh = fresh_warehouse(spark, "advance-state")
    scheduled_run(spark, base, wh, 1, as_of)
    feeds = load_feeds(spark, base).select("feed_id", "cursor_date", "last_run_hour")
    moved = T.latest_state(spark, wh.state)
    if moved is None:
        return feeds.select("feed_id", F.col("cursor_date").alias("last_run_date"), "last_run_hour", F.lit(False).alias("changed"))
    moved = moved.select("feed_id", F.col("last_run_date").alias("m_date"), F.col("last_run_hour").alias("m_hour"))
    j = feeds.join(moved, "feed_id", "left")
    return j.select(
        "feed_id",
        F.coalesce("m_date", "cursor_date").alias("last_run_date"),
        F.coalesce("m_hour", "last_run_hour").alias("last_run_hour"),
        F.col("m_date").isNotNull().alias("changed"),
    )


def replay_ingest_batch(spark: SparkSession, base: str, batch_id: int = 1, stop: str | None = "data",
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rerun a batch stopped after ``stop`` ('data', 'ledger' or None) under its own batch id."""
    wh = fresh_warehouse(spark, "replay")
    if stop is not None:
        try:
            scheduled_run(spark, base, wh, batch_id, as_of, stop_after=stop)
        except StopRun:
            pass
    scheduled_run(spark, base, wh, batch_id, as_of)
    return warehouse_summary(spark, base, wh)


def warehouse_summary(spark: SparkSession, base: str, wh: Warehouse) -> DataFrame:
    """Row count of every destination table and ledger entries of its feed."""
    counts = [(table, n_rows) for table, _, _, n_rows, _ in written_tables(spark, wh)]
    sizes = spark.createDataFrame(counts, "destination STRING, n_rows BIGINT")
    # Tables of a bundle feed are named after its dataset.
    feeds = load_feeds(spark, base).select(
        "ledger_name", F.when(F.col("file_type") == BUNDLE_TYPE, F.concat("destination", F.lit("."))).otherwise(F.col("destination")).alias("_to"),
        (F.col("file_type") == BUNDLE_TYPE).alias("_many"),
    )
    old = IngestInputs.from_tables(spark, base).ledger.select("ledger_name", "file_name")
    new = spark.read.parquet(wh.ledger).select("ledger_name", "file_name") if T._exists(spark, wh.ledger) else old.limit(0)
    entries = old.unionByName(new).distinct().groupBy("ledger_name").agg(F.count(F.lit(1)).alias("ledger_entries"))
    of_feed = (F.col("destination") == F.col("_to")) | (F.col("_many") & F.startswith("destination", "_to"))
    return sizes.join(feeds, of_feed, "left").join(entries, "ledger_name", "left").select(
        "destination", "n_rows", F.coalesce("ledger_entries", F.lit(0)).cast(LongType()).alias("ledger_entries")
    ).distinct()
