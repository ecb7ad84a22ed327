"""Mail-driven report ingestion as one Spark plan per run.

A run takes the feed table, a mailbox, the feeds' ledgers, a way to fetch
links and the bundle name map, and produces:

* ``candidates``: every file a feed would load from a message -- an
  attachment, a linked file (plain-text, HTML or shared-drive link) or a
  linked archive of many tables -- named as its ledger names it;
* ``outcomes``: exactly one outcome per candidate: ``loaded``,
  ``in_ledger``, ``repeat`` (an earlier file of that name loaded in this
  run) or ``dead_letter`` with the failing stage;
* ``landed``: the rows each destination table holds after the run, by the
  feed's write mode.

Plan shape.  Messages are parsed once on the executors and staged in the
shared checkpoint folder; the small feed table meets them there, as a
containment match has no equality key.  A message's parts travel inside its
row, so finding a file never shuffles message bodies.  The ledger check and the
search for repeated names run on narrow rows, before any fetch or decode;
only files that will be decoded are joined to their bytes, by a key that no two
files share.  Links are fetched once per distinct URL.  Decoding is a per-row
``mapInArrow`` pass that needs no shuffle.  Every per-destination choice
(replace keeps the last file, fail the first) is made on one row per file,
header-only files included, never on data rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from mailyard.functions.headers import (
    clean_headers,
    containing,
    drop_containing,
    drop_index_column,
    index_column_dropped,
    rename_record,
)
from mailyard.functions.mail import (
    bundle_link,
    file_key,
    first_url,
    html_link,
    local_wall_time,
    mail_timestamp,
    member_table_name,
    sent_time_text,
    shared_link,
    url_file_name,
)
from mailyard.operators import routing
from mailyard.session import session_zone, stage
from mailyard.sources import decode as D
from mailyard.sources import mail as M
from mailyard.sources.feeds import BUNDLE_TYPE, DRIVE_TYPE, LINK_TYPES, load_feeds, load_ledger
from mailyard.sources.fetch import fetch_from_table
from mailyard.sources.tables import read_input

DEFAULT_ZONE = "Asia/Kolkata"
DEFAULT_AS_OF = "2024-07-01 10:00"

# Mailbox order of candidate files.
MAILBOX_ORDER = ["received_at", "message_id", "part_no"]

CANDIDATE_COLUMNS = [
    "feed_id",
    "message_id",
    "received_at",
    "part_no",
    "kind",
    "file_name",
    "url",
    "payload",
    "date_header",
    "sent_at",
    "stage",
    "error",
]


@dataclass
class IngestInputs:
    """Everything one ingest run reads."""

    feeds: DataFrame  # typed feeds (``sources.feeds.typed_feeds``)
    mailbox: DataFrame  # raw messages: message_id, received_at, content
    ledger: DataFrame  # ledger_name, file_name (names already loaded)
    remote: DataFrame  # url, status, content_type, content: what each link returns
    name_map: DataFrame  # derived_name, table_name
    zone: str = DEFAULT_ZONE
    as_of: str = DEFAULT_AS_OF  # local time of the run
    apply_cursor: bool = True
    stage_parsed: bool = True  # materialise reused intermediate results
    # table, columns: the column list each already written table holds; bundle
    # members are checked for drift against it, else against the run's first member
    known_columns: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    @classmethod
    def from_tables(cls, spark: SparkSession, base: str, **kw) -> "IngestInputs":
        return cls(
            feeds=load_feeds(spark, base),
            mailbox=M.read_mailbox(spark, base),
            ledger=load_ledger(spark, base),
            remote=read_input(spark, base, "remote_files"),
            name_map=read_input(spark, base, "bundle_name_map"),
            **kw,
        )

    @property
    def run_date_suffix(self) -> str:
        return self.as_of[:10].replace("-", "_")


def _first_part(parts: Column, pred) -> Column:
    return F.get(F.filter(parts, pred), 0)


# One file, or one member of an archive, on its way to a table.
FILE = ["destination", "feed_id", "message_id", "kind", "part_no", "member_no"]


def file_order() -> Column:
    """Mailbox order of files, then their order in the archive."""
    return F.struct("received_at", "message_id", "part_no", "member_no", "feed_id")


def keep_by_mode(files: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Files a destination keeps by write mode, from one row per file.

    append keeps every file, replace the last in mailbox order, fail the
    first.  ``tables`` has the destinations that exist already, with the ``newest``
    file they took: replace needs a later one, fail takes none.  The first and last
    file of each destination come from one aggregate (combined map-side), so a
    destination holding most files still costs one row per partition in the shuffle.
    """
    ends = files.where(F.col("if_exists").isin("replace", "fail")).groupBy(F.col("destination").alias("_to")).agg(
        F.max(file_order()).alias("_last"), F.min(file_order()).alias("_first")
    )
    placed = files.join(ends, F.col("destination") == F.col("_to"), "left")
    new = later = F.lit(True)
    if tables is not None:
        known = tables.select(F.col("destination").alias("_table"), F.col("newest").alias("_newest"))
        placed = placed.join(known, F.col("destination") == F.col("_table"), "left")
        new, later = F.col("_table").isNull(), F.col("_table").isNull() | (file_order() > F.col("_newest"))
    keep = (
        F.when(F.col("if_exists") == "replace", (file_order() == F.col("_last")) & later)
        .when(F.col("if_exists") == "fail", (file_order() == F.col("_first")) & new)
        .otherwise(F.lit(True))
    )
    return placed.where(keep).select(*files.columns)


class IngestRun:
    """Lazily built plan of one ingest run over ``IngestInputs``."""

    def __init__(self, inputs: IngestInputs, feeds: DataFrame | None = None):
        """``feeds`` narrows the run to some feeds (by default every feed)."""
        self.inputs = inputs
        self.spark = inputs.feeds.sparkSession
        self.session_zone = session_zone(self.spark)
        self._feeds = feeds

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise a result that several later steps read, once per run."""
        return stage(df, name) if self.inputs.stage_parsed else df

    # ---------------------------------------------------------- messages

    @cached_property
    def parsed(self) -> DataFrame:
        parsed = M.parse_messages(self.inputs.mailbox)
        parsed = parsed.withColumn("sent_at", mail_timestamp(F.col("date_header"), self.inputs.zone))
        return self._keep(parsed, "parsed")

    @cached_property
    def feeds(self) -> DataFrame:
        return self._feeds if self._feeds is not None else self.inputs.feeds

    @cached_property
    def pairs(self) -> DataFrame:
        """(message, feed) pairs with message and feed columns, cursor bound applied."""
        return routing.match_feeds(
            self.parsed, self.feeds, self.inputs.zone, self.session_zone, apply_cursor=self.inputs.apply_cursor
        )

    # -------------------------------------------------------- candidates

    def _candidate(self, df: DataFrame, job: Column, kind: Column, part_no: Column, name: Column, url: Column,
                   payload: Column, stage_col: Column) -> DataFrame:
        return df.select(
            job.alias("job"),
            "feed_id",
            "message_id",
            "received_at",
            part_no.cast("int").alias("part_no"),
            kind.alias("kind"),
            name.alias("file_name"),
            url.alias("url"),
            payload.alias("payload"),
            "date_header",
            "sent_at",
            stage_col.alias("stage"),
            F.lit(None).cast("string").alias("error"),
        )

    @cached_property
    def attachment_candidates(self) -> DataFrame:
        kind = routing.feed_kind(F.col("file_type"))
        supported = routing.decoder_for(F.col("file_type")).isNotNull()
        rows = self.pairs.where((kind == "attachment") & supported).select("*", F.explode("parts").alias("p"))
        pattern = F.lower(F.coalesce(F.col("file_pattern"), F.lit("")))
        rows = rows.where(
            F.col("p.disposition").isNotNull()
            & F.col("p.file_name").isNotNull()
            & F.contains(F.lower(F.col("p.file_name")), pattern)
        )
        stage_col = F.when(F.col("p.error").isNotNull(), F.lit("decode"))
        return self._candidate(
            rows, F.lit("attachments"), F.lit("attachment"), F.col("p.part_no"), F.col("p.file_name"), F.lit(None).cast("string"),
            F.col("p.payload"), stage_col,
        )

    @cached_property
    def unsupported_candidates(self) -> DataFrame:
        """One row per message of a feed whose file type no decoder reads, named by its first attachment."""
        rows = self.pairs.where(routing.decoder_for(F.col("file_type")).isNull())
        pattern = F.lower(F.coalesce(F.col("file_pattern"), F.lit("")))
        attached = _first_part(
            F.col("parts"),
            lambda p: p.getField("disposition").isNotNull()
            & p.getField("file_name").isNotNull()
            & F.contains(F.lower(p.getField("file_name")), pattern),
        )
        return self._candidate(
            rows, F.lit("attachments"), F.lit("attachment"), attached.getField("part_no"), attached.getField("file_name"),
            F.lit(None).cast("string"), F.lit(None).cast("binary"), F.lit("type"),
        )

    def _text_link(self) -> tuple[Column, Column, Column, Column]:
        plain = _first_part(F.col("parts"), lambda p: p.getField("content_type") == "text/plain")
        url = first_url(plain.getField("body"))
        name = url_file_name(url)
        ok = url.isNotNull() & F.contains(F.lower(name), F.lower(F.coalesce(F.col("file_pattern"), F.lit(""))))
        return plain, url, name, ok

    @cached_property
    def link_candidates(self) -> DataFrame:
        rows = self.pairs.where(F.col("file_type").isin(*LINK_TYPES))
        plain, url, name, ok = self._text_link()
        html = _first_part(F.col("parts"), lambda p: p.getField("content_type") == "text/html")
        has_html = html.isNotNull()
        h_url = html_link(html.getField("body"), F.coalesce(F.col("file_pattern"), F.lit("")))
        h_name = F.concat(F.trim(F.col("file_pattern")), sent_time_text(F.col("date_header")))
        rows = rows.select(
            "*",
            F.when(ok, F.lit("text_link")).when(has_html, F.lit("html_link")).otherwise(F.lit("text_link")).alias("_kind"),
            F.when(ok, plain.getField("part_no")).when(has_html, html.getField("part_no")).otherwise(
                plain.getField("part_no")
            ).alias("_part"),
            F.when(ok, url).when(has_html, h_url).alias("_url"),
            F.when(ok, name).when(has_html & h_url.isNotNull(), h_name).alias("_name"),
            # A plain-text link whose name misses the pattern is not this feed's file.
            (~ok & ~has_html & url.isNotNull()).alias("_skip"),
        ).where(~F.col("_skip"))
        stage_col = F.when(F.col("_url").isNull(), F.lit("link")).when(F.col("_name").isNull(), F.lit("timestamp"))
        return self._candidate(
            rows, F.when(has_html, F.lit("html_links")).otherwise(F.lit("text_links")), F.col("_kind"), F.col("_part"), F.col("_name"), F.col("_url"), F.lit(None).cast("binary"), stage_col
        )

    @cached_property
    def drive_candidates(self) -> DataFrame:
        rows = self.pairs.where(F.col("file_type") == DRIVE_TYPE)
        last = F.element_at(F.col("parts"), -1)
        body = F.coalesce(last.getField("body"), last.getField("payload").cast("string"))
        url = shared_link(body)
        name = F.concat(F.lower(F.trim(F.col("file_pattern"))), sent_time_text(F.col("date_header")))
        stage_col = F.when(url.isNull(), F.lit("link")).when(name.isNull(), F.lit("timestamp"))
        return self._candidate(
            rows, F.lit("html_links"), F.lit("drive"), last.getField("part_no"), F.when(url.isNotNull(), name), url,
            F.lit(None).cast("binary"), stage_col,
        )

    @cached_property
    def bundle_parts(self) -> DataFrame:
        """Bundle notices: text/html parts of bundle feeds with the report names they mention."""
        rows = self.pairs.where(F.col("file_type") == BUNDLE_TYPE).select("*", F.explode("parts").alias("p"))
        rows = rows.where(F.col("p.content_type") == "text/html")
        body = F.replace(F.coalesce(F.col("p.body"), F.lit("")), F.lit("<br>"), F.lit(""))
        names = F.filter(F.coalesce(F.col("report_list"), F.array().cast("array<string>")), lambda n: F.contains(body, n))
        return rows.select("*", names.alias("names"), bundle_link(F.col("p.body")).alias("link"))

    @cached_property
    def bundle_candidates(self) -> DataFrame:
        w = Window.partitionBy("feed_id", "message_id").orderBy(F.col("p.part_no"))
        rows = (
            self.bundle_parts.where(F.size("names") > 0)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
        )
        url = F.col("link")
        stage_col = F.when(url.isNull(), F.lit("link"))
        return self._candidate(
            rows, F.lit("bundles"), F.lit("bundle"), F.col("p.part_no"), url_file_name(url), url, F.lit(None).cast("binary"), stage_col
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Every candidate file of every matched (message, feed) pair, before the ledger check."""
        frames = [
            self.attachment_candidates, self.unsupported_candidates, self.link_candidates,
            self.drive_candidates, self.bundle_candidates,
        ]
        return reduce(DataFrame.unionByName, frames)

    # ---------------------------------------------------------- ledger

    @cached_property
    def with_feed(self) -> DataFrame:
        """Candidates with the feed columns the later steps need."""
        f = self.feeds.select(
            "feed_id", "file_type", "ledger_name", "destination", "if_exists", "input_list", "output_list",
            "use_name_map", "notify", "problem",
        )
        return self._keep(self.candidates.join(f, "feed_id"), "candidates")

    @cached_property
    def marked(self) -> DataFrame:
        """Candidates without their bytes, with ``in_ledger`` and ``first`` (earliest new file of its name)."""
        known = self.inputs.ledger.select("ledger_name", "file_name").distinct().withColumn("in_ledger", F.lit(True))
        c = self.with_feed.drop("payload").join(known, ["ledger_name", "file_name"], "left").withColumn(
            "in_ledger", F.coalesce("in_ledger", F.lit(False))
        )
        # Earliest new file per (feed, name) as an aggregate: its partial phase runs
        # map-side, so a name resent a million times never lands whole in one task.
        order = F.struct(*MAILBOX_ORDER)
        name = F.coalesce(F.col("file_name"), F.lit("\u0000")).alias("_name")
        firsts = c.where(~F.col("in_ledger")).groupBy("feed_id", name).agg(F.min(order).alias("_first_at"))
        c = c.withColumn("_name", name).join(firsts, ["feed_id", "_name"], "left")
        first = ~F.col("in_ledger") & F.coalesce(order == F.col("_first_at"), F.lit(False))
        return c.withColumn("first", first).drop("_name", "_first_at")

    @cached_property
    def new(self) -> DataFrame:
        """Candidates not in the ledger and not already failed before decoding."""
        return self.marked.where(~F.col("in_ledger"))

    # ---------------------------------------------------------- fetch

    @staticmethod
    def link_counts(cands: DataFrame) -> DataFrame:
        """Distinct links to open, with the number of messages carrying each."""
        return (
            cands.where(F.col("url").isNotNull() & F.col("stage").isNull())
            .groupBy("url")
            .agg(F.countDistinct("message_id").alias("n_messages"))
        )

    @cached_property
    def links(self) -> DataFrame:
        return self.link_counts(self.new)

    @cached_property
    def fetched(self) -> DataFrame:
        return fetch_from_table(self.links, self.inputs.remote)

    def attach_bytes(self, cands: DataFrame, fetched: DataFrame) -> DataFrame:
        """Candidates with their file bytes (attachment payload or fetched body), or the fetch failure."""
        f = fetched.select(F.col("url").alias("_link"), F.col("content").alias("_content"), F.col("error").alias("_fetch_error"))
        # Attachments have no link: their message's id, which no link equals, spreads them over the tasks.
        c = cands.join(f, F.coalesce("url", F.concat(F.lit("\u0000"), "message_id")) == F.col("_link"), "left")
        failed = F.col("url").isNotNull() & F.col("_fetch_error").isNotNull() & F.col("stage").isNull()
        return c.select(
            *[x for x in c.columns if x not in ("payload", "_link", "_content", "_fetch_error", "stage", "error")],
            F.coalesce(F.col("payload"), F.col("_content")).alias("content"),
            F.when(failed, F.lit("fetch")).otherwise(F.col("stage")).alias("stage"),
            F.when(failed, F.col("_fetch_error")).otherwise(F.col("error")).alias("error"),
        )

    @cached_property
    def with_bytes(self) -> DataFrame:
        """New candidates with their bytes: links are fetched only for files not yet loaded.

        Materialised, so no later action fetches a link a second time.
        """
        payloads = self.with_feed.where(F.col("payload").isNotNull()).select(*self.KEY, "payload")
        return self._keep(self.attach_bytes(self.new.join(payloads, self.KEY, "left"), self.fetched), "fetched")

    @cached_property
    def all_fetched(self) -> DataFrame:
        """Every link found, fetched once, before the ledger check."""
        return fetch_from_table(self.link_counts(self.with_feed), self.inputs.remote)

    # --------------------------------------------------------- decode

    KEY = ["feed_id", "message_id", "kind", "part_no"]

    @cached_property
    def decoded(self) -> DataFrame:
        """Status and record rows of single-table files (every kind but bundles)."""
        todo = self.with_bytes.where((F.col("kind") != "bundle") & F.col("stage").isNull())
        files = todo.select(*self.KEY, routing.decoder_for(F.col("file_type")).alias("_as"), F.col("content").alias("_bytes"))
        out = D.decode_files(files, "_as", "_bytes")
        # Status and records both come from this one decode; staging it keeps
        # every later step from decoding the same files again.
        return self._keep(out, "decoded")

    @cached_property
    def file_status(self) -> DataFrame:
        """One row per new candidate: header, row count and the failing stage, if any."""
        status = self.decoded.where(F.col("row_no") == 0).select(
            *self.KEY, "columns", F.col("error").alias("_decode_error")
        )
        counts = self.decoded.where(F.col("row_no") > 0).groupBy(*self.KEY).agg(F.count(F.lit(1)).alias("n_rows"))
        c = self.with_bytes.where(F.col("kind") != "bundle").join(status, self.KEY, "left").join(counts, self.KEY, "left")
        inputs = F.col("input_list")
        missing = F.filter(inputs, lambda x: ~F.array_contains(F.coalesce(F.col("columns"), F.array().cast("array<string>")), x))
        col_error = (
            F.when(inputs.isNull() | F.col("output_list").isNull(), F.lit("list_lengths"))
            .when(F.size(inputs) != F.size(F.col("output_list")), F.lit("list_lengths"))
            .when(F.size(F.array_distinct("output_list")) < F.size("output_list"), F.lit("repeated_columns"))
            .when(F.size(missing) > 0, F.lit("missing_columns"))
        )
        stage_col = (
            F.when(F.col("stage").isNotNull(), F.col("stage"))
            .when(F.col("_decode_error").isNotNull(), F.lit("decode"))
            .when(col_error.isNotNull(), F.lit("columns"))
            .when(F.col("sent_at").isNull(), F.lit("timestamp"))
        )
        error = (
            F.when(F.col("stage").isNotNull(), F.coalesce(F.col("error"), F.col("stage")))
            .when(F.col("_decode_error").isNotNull(), F.col("_decode_error"))
            .when(col_error.isNotNull(), F.concat(col_error, F.lit(": "), F.array_join(missing, ", ")))
            .when(F.col("sent_at").isNull(), F.concat(F.lit("unreadable Date header: "), F.coalesce(F.col("date_header"), F.lit("absent"))))
        )
        return c.select(
            *[x for x in c.columns if x not in ("stage", "error", "_decode_error", "content", "n_rows")],
            missing.alias("missing"),
            col_error.alias("column_error"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast(LongType()).alias("n_rows"),
            stage_col.alias("stage"),
            error.alias("error"),
        )

    # --------------------------------------------------------- bundles

    @cached_property
    def bundle_archives(self) -> DataFrame:
        return self.with_bytes.where(F.col("kind") == "bundle")

    @cached_property
    def bundle_members(self) -> DataFrame:
        ok = self.bundle_archives.where(F.col("stage").isNull()).select(
            *self.KEY, "file_name", "received_at", "sent_at", "destination", "use_name_map", "content"
        )
        return self._keep(D.unzip_members(ok, "content"), "members")

    @cached_property
    def member_decoded(self) -> DataFrame:
        members = self.bundle_members.where(
            (F.col("member_no") > 0) & ~F.col("member").endswith("/")
        ).select(*self.KEY, "member_no", "member", F.lit("sniff").alias("_as"), F.col("member_bytes").alias("_bytes"))
        out = D.decode_files(members, "_as", "_bytes")
        return self._keep(out, "decoded")

    @cached_property
    def member_headers(self) -> DataFrame:
        """Each decodable bundle member with its cleaned header and the name of its table."""
        status = self.member_decoded.where((F.col("row_no") == 0) & F.col("error").isNull() & (F.col("decoded_as") != "skipped"))
        arch = self.bundle_archives.select(*self.KEY, "file_name", "received_at", "sent_at", "destination", "use_name_map")
        s = status.join(arch, self.KEY)
        kept = drop_containing(drop_index_column(F.col("columns")), "Message")
        s = s.select(
            "*",
            kept.alias("kept"),
            clean_headers(kept).alias("cleaned"),
            member_table_name(F.col("member")).alias("derived"),
        ).where(F.col("derived").isNotNull())
        nm = self.inputs.name_map.groupBy("derived_name").agg(F.min("table_name").alias("mapped_name"))
        s = s.join(nm, s["derived"] == nm["derived_name"], "left")
        use_map = F.coalesce(F.col("use_name_map"), F.lit(False)) & F.col("mapped_name").isNotNull()
        s = s.select(
            *[c for c in s.columns if c not in ("derived_name", "mapped_name")],
            F.when(use_map, F.col("mapped_name")).otherwise(F.col("derived")).alias("table_name"),
            use_map.alias("mapped"),
        )
        return s.withColumn("_table", F.concat(F.col("destination"), F.lit("."), F.col("table_name")))

    @cached_property
    def member_tables(self) -> DataFrame:
        """Members of loaded archives with the table each goes to: a dated fallback if its columns differ."""
        loaded = self.loaded_files.where(F.col("kind") == "bundle").select(*self.KEY, "job", "if_exists", "notify")
        s = self.member_headers.join(loaded, self.KEY)
        # The expected header of a table: what it already holds, else its first member in
        # mailbox order.  One row per table, aggregated map-side, so a hot table costs no more.
        first = s.groupBy("_table").agg(
            F.min_by("cleaned", F.struct("received_at", "message_id", "member_no")).alias("_first")
        )
        known = self.inputs.known_columns
        if known is not None:
            first = first.join(
                known.select(F.col("table").alias("_table"), F.col("columns").alias("_known")), "_table", "left"
            ).select("_table", F.coalesce("_known", "_first").alias("_first"))
        s = s.join(first, "_table").withColumnRenamed("_first", "expected")
        drift = F.col("cleaned") != F.col("expected")
        return s.select(
            "*",
            drift.alias("drift"),
            F.when(drift, F.concat(F.col("_table"), F.lit(self.inputs.run_date_suffix))).otherwise(F.col("_table")).alias("target"),
        )

    @cached_property
    def bundle_status(self) -> DataFrame:
        """One row per new bundle archive with its failing stage, if any."""
        corrupt = self.bundle_members.where(F.col("member_no") == 0).select(*self.KEY, F.lit(True).alias("_corrupt"))
        rows = (
            self.member_decoded.where(F.col("row_no") > 0)
            .join(self.member_headers.select(*self.KEY, "member_no"), self.KEY + ["member_no"], "left_semi")
            .groupBy(*self.KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        c = self.bundle_archives.join(corrupt, self.KEY, "left").join(rows, self.KEY, "left")
        stage_col = (
            F.when(F.col("stage").isNotNull(), F.col("stage"))
            .when(F.col("_corrupt"), F.lit("decode"))
            .when(F.col("sent_at").isNull(), F.lit("timestamp"))
        )
        error = (
            F.when(F.col("stage").isNotNull(), F.coalesce(F.col("error"), F.col("stage")))
            .when(F.col("_corrupt"), F.lit("corrupt archive"))
            .when(F.col("sent_at").isNull(), F.lit("unreadable Date header"))
        )
        return c.select(
            *[x for x in c.columns if x not in ("stage", "error", "_corrupt", "content", "n_rows")],
            F.array().cast("array<string>").alias("missing"),
            F.lit(None).cast("string").alias("column_error"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast(LongType()).alias("n_rows"),
            stage_col.alias("stage"),
            error.alias("error"),
        )

    # -------------------------------------------------------- outcomes

    @cached_property
    def outcomes(self) -> DataFrame:
        """Exactly one outcome per candidate file."""
        done = self.file_status.unionByName(self.bundle_status, allowMissingColumns=True)
        known = self.marked.where(F.col("in_ledger")).select(
            *[c for c in self.marked.columns if c not in ("payload",)]
        )
        known = known.select(
            "*",
            F.array().cast("array<string>").alias("missing"),
            F.lit(None).cast("string").alias("column_error"),
            F.lit(0).cast(LongType()).alias("n_rows"),
        )
        drop = [c for c in ("url", "first", "columns") if c in done.columns]
        allc = done.drop(*drop).unionByName(known.drop("url", "first"), allowMissingColumns=True)
        ok = F.col("stage").isNull() & ~F.col("in_ledger")
        # A file repeats an earlier good file of the same feed and name: compare with the
        # earliest good one, found by a map-side-combined aggregate rather than a window.
        order = F.struct(*MAILBOX_ORDER)
        good = allc.where(ok & F.col("file_name").isNotNull()).groupBy("feed_id", "file_name").agg(
            F.min(order).alias("_first_ok")
        )
        allc = allc.join(good, ["feed_id", "file_name"], "left")
        prior = F.coalesce(F.col("_first_ok") < order, F.lit(False))
        outcome = (
            F.when(F.col("in_ledger"), F.lit("in_ledger"))
            .when(prior, F.lit("repeat"))
            .when(ok, F.lit("loaded"))
            .otherwise(F.lit("dead_letter"))
        )
        out = allc.withColumn("outcome", outcome).drop("_first_ok")
        return self._keep(out.select(
            "*",
            F.when(F.col("outcome") == "dead_letter", F.col("stage")).alias("failed_stage"),
            F.when(F.col("outcome") == "loaded", F.col("n_rows")).otherwise(F.lit(0)).cast(LongType()).alias("rows"),
        ), "outcomes")

    @cached_property
    def loaded_files(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == "loaded")

    # ---------------------------------------------------------- landing

    @cached_property
    def placed(self) -> DataFrame:
        """Every loaded file and bundle member with its table, columns and number of rows, 0 included."""
        single = self.loaded_files.where(F.col("kind") != "bundle").withColumn("member_no", F.lit(0))
        counts = (
            self.member_decoded.where(F.col("row_no") > 0)
            .groupBy(*self.KEY, "member_no")
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        members = self.member_tables.join(counts, [*self.KEY, "member_no"], "left")
        columns = [*FILE[1:], "job", "file_name", "received_at", "if_exists"]
        files = single.select("destination", *columns, F.col("output_list").alias("columns"), "n_rows").unionByName(
            members.withColumn("file_name", F.concat("file_name", F.lit("/"), "member")).select(
                F.col("target").alias("destination"), *columns, F.col("cleaned").alias("columns"),
                F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            )
        )
        return self._keep(files, "placed")

    @cached_property
    def data_rows(self) -> DataFrame:
        """Data rows of every loaded file under the column names of its table."""
        files = self.loaded_files.where(F.col("kind") != "bundle").select(
            *self.KEY, "destination", "file_name", "sent_at", F.col("input_list").alias("_from"), F.col("output_list").alias("_to")
        )
        single = self.decoded.where(F.col("row_no") > 0).select(*self.KEY, F.lit(0).alias("member_no"), "row_no", "record")
        members = self.member_tables.select(
            *self.KEY, "member_no", F.col("target").alias("destination"),
            F.concat("file_name", F.lit("/"), "member").alias("file_name"), "sent_at",
            F.col("kept").alias("_from"), F.col("cleaned").alias("_to"),
        )
        routed = self.member_decoded.where(F.col("row_no") > 0).select(*self.KEY, "member_no", "row_no", "record")
        rows = single.join(files, self.KEY).unionByName(routed.join(members, [*self.KEY, "member_no"]))
        return rows.select(
            *FILE, "file_name", "row_no",
            rename_record(F.col("record"), F.col("_from"), F.col("_to")).alias("record"),
            F.col("sent_at").alias("updated_datetime"),
        )

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Data rows of some of the placed files."""
        rows = self.data_rows.join(files.select(*FILE), FILE, "left_semi")
        return rows.select("destination", "feed_id", "message_id", "file_name", "row_no", "record", "updated_datetime")

    def landed(self) -> DataFrame:
        """Rows each destination holds after the run, if it was new."""
        return self.rows_of(keep_by_mode(self.placed))
