"""Mailbox, routing, link and decoder jobs over the tables in a folder.

Each function reads ``<base>/<table>.parquet`` and returns a DataFrame of
one step of ingestion, over the whole mailbox, for inspection and audit:
what each message holds, which feed it belongs to, which file or link it
carries, and what that file decodes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions import headers as H
from mailyard.functions.mail import (
    bundle_link as bundle_link_expr,
    file_key,
    first_url as first_url_expr,
    html_link as html_link_expr,
    local_wall_time,
    mail_timestamp as mail_timestamp_expr,
    member_table_name as member_table_name_expr,
    shared_link as shared_link_expr,
)
from mailyard.operators import routing
from mailyard.plans.ingest import DEFAULT_AS_OF, DEFAULT_ZONE, IngestInputs, IngestRun
from mailyard.session import session_zone
from mailyard.sources import decode as D
from mailyard.sources import mail as M
from mailyard.sources.feeds import BUNDLE_TYPE, DRIVE_TYPE, LINK_TYPES, load_feeds, load_ledger
from mailyard.sources.feeds import read_feeds as _read_feeds
from mailyard.sources.fetch import fetch_from_table
from mailyard.sources.tables import read_input


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return M.parse_messages(M.read_mailbox(spark, base))


def _run(spark: SparkSession, base: str, **kw) -> IngestRun:
    return IngestRun(IngestInputs.from_tables(spark, base, **kw))


# ------------------------------------------------------------- messages


def read_messages(spark: SparkSession, base: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per distinct message: decoded From address and Subject, Date, send time, leaf-part count."""
    return M.message_rows(_parsed(spark, base), zone)


def explode_parts(spark: SparkSession, base: str) -> DataFrame:
    """One row per leaf MIME part of every distinct message, in depth-first order."""
    return M.explode_parts(_parsed(spark, base)).select(
        "message_id", "part_no", "content_type", "disposition", "file_name", "payload", "body", "error"
    )


def mail_timestamp(spark: SparkSession, base: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every distinct Date header with the instant it denotes."""
    dates = _parsed(spark, base).where(F.col("date_header").isNotNull()).select("date_header").distinct()
    return dates.select("date_header", mail_timestamp_expr(F.col("date_header"), zone).alias("sent_at"))


def first_url(spark: SparkSession, base: str) -> DataFrame:
    """First link of every plain-text part."""
    parts = M.explode_parts(_parsed(spark, base)).where(F.col("content_type") == "text/plain")
    return parts.select("message_id", "part_no", first_url_expr(F.col("body")).alias("url"))


# --------------------------------------------------------------- feeds


def read_feeds(spark: SparkSession, base: str) -> DataFrame:
    """The feed table with typed cursors, split lists and a problem flag."""
    return _read_feeds(load_feeds(spark, base))


def read_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Already-loaded file names per ledger, with their key and line count."""
    return load_ledger(spark, base)


def due_feeds(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each feed is due at local time ``as_of``."""
    return routing.due_feeds(load_feeds(spark, base), as_of)


def match_feeds(spark: SparkSession, base: str) -> DataFrame:
    """(feed, message) pairs by sender and subject containment, from each feed's cursor on."""
    return _run(spark, base, stage_parsed=False).pairs.select("feed_id", "message_id", "received_at")


def since_filter(
    spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, lookback_days: int | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Matched pairs within the date bound: the feed's cursor, or a fixed lookback from ``as_of``."""
    run = _run(spark, base, stage_parsed=False, apply_cursor=False)
    cond = routing.since_condition(as_of, lookback_days, zone, session_zone(spark))
    return run.pairs.where(cond).select("feed_id", "message_id")


def stamp_rows(spark: SparkSession, base: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each matched pair with the mail's send instant and its local wall time."""
    pairs = _run(spark, base, stage_parsed=False).pairs
    return pairs.select(
        "feed_id",
        "message_id",
        F.col("sent_at").alias("updated_datetime"),
        local_wall_time(F.col("sent_at"), zone, session_zone(spark)).alias("local_datetime"),
    )


def _pair_parts(spark: SparkSession, base: str) -> DataFrame:
    pairs = _run(spark, base, stage_parsed=False).pairs
    return pairs.select("*", F.explode("parts").alias("p")).where(routing.kept_part(F.col("file_type"), F.col("p")))


def select_parts(spark: SparkSession, base: str) -> DataFrame:
    """The MIME parts each matched feed reads, by its file type."""
    return _pair_parts(spark, base).select(
        "feed_id", "message_id", F.col("p.part_no").alias("part_no"), F.col("p.content_type").alias("content_type")
    )


def match_file_name(spark: SparkSession, base: str) -> DataFrame:
    """Whether each attachment's name contains its feed's pattern, ignoring case."""
    rows = _pair_parts(spark, base).where(routing.feed_kind(F.col("file_type")) == "attachment")
    name = F.col("p.file_name")
    pattern = F.lower(F.coalesce(F.col("file_pattern"), F.lit("")))
    matched = F.coalesce(name.isNotNull() & F.contains(F.lower(name), pattern), F.lit(False))
    return rows.select(
        "feed_id", "message_id", F.col("p.part_no").alias("part_no"), name.alias("file_name"), matched.alias("matched")
    )


def match_report_names(spark: SparkSession, base: str) -> DataFrame:
    """Report names each bundle notice mentions, in the feed's order."""
    run = _run(spark, base, stage_parsed=False)
    return run.bundle_parts.select("feed_id", "message_id", F.col("p.part_no").alias("part_no"), "names")


def html_link(spark: SparkSession, base: str) -> DataFrame:
    """The pattern-bearing link of each HTML part of a link feed."""
    rows = _pair_parts(spark, base).where(
        F.col("file_type").isin(*LINK_TYPES) & (F.col("p.content_type") == "text/html")
    )
    url = html_link_expr(F.col("p.body"), F.coalesce(F.col("file_pattern"), F.lit("")))
    return rows.select("feed_id", "message_id", F.col("p.part_no").alias("part_no"), url.alias("url"))


def bundle_link(spark: SparkSession, base: str) -> DataFrame:
    """The export link of each bundle notice part."""
    rows = _pair_parts(spark, base).where(F.col("file_type") == BUNDLE_TYPE)
    return rows.select(
        "feed_id", "message_id", F.col("p.part_no").alias("part_no"), bundle_link_expr(F.col("p.body")).alias("link")
    )


def shared_link(spark: SparkSession, base: str) -> DataFrame:
    """The shared-file link of each shared-drive notice, from its last part."""
    pairs = _run(spark, base, stage_parsed=False).pairs.where(F.col("file_type") == DRIVE_TYPE)
    last = F.element_at(F.col("parts"), -1)
    body = F.coalesce(last.getField("body"), last.getField("payload").cast("string"))
    return pairs.select("feed_id", "message_id", shared_link_expr(body).alias("url"))


# ------------------------------------------------------------ identity


def file_identity(spark: SparkSession, base: str) -> DataFrame:
    """Each candidate file's name and ledger key."""
    c = _run(spark, base, stage_parsed=False).candidates.where(F.col("file_name").isNotNull())
    return c.select("feed_id", "message_id", "kind", "file_name", file_key(F.col("file_name")).alias("file_key"))


def new_files(spark: SparkSession, base: str) -> DataFrame:
    """Candidates not in their feed's ledger, with the earliest of each name flagged."""
    run = _run(spark, base, stage_parsed=False)
    m = run.marked.where(~F.col("in_ledger") & F.col("file_name").isNotNull())
    return m.select("feed_id", "message_id", "file_name", file_key(F.col("file_name")).alias("file_key"), "first")


def fetch_links(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct link the link and bundle jobs would open, fetched once."""
    feeds = load_feeds(spark, base).where(F.col("problem").isNull())
    run = IngestRun(IngestInputs.from_tables(spark, base, stage_parsed=False), feeds=feeds)
    links = run.link_counts(run.candidates)
    return fetch_from_table(links, run.inputs.remote).select("url", "status", "content", "error", "n_messages")


# ------------------------------------------------------------ decoders


def _attachments(spark: SparkSession, base: str, suffix: str) -> DataFrame:
    parts = M.explode_parts(_parsed(spark, base))
    return parts.where(
        (F.col("disposition") == "attachment") & F.lower(F.col("file_name")).endswith(suffix) & F.col("payload").isNotNull()
    )


def decode_csv(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every CSV attachment, keyed by the file's own header."""
    files = _attachments(spark, base, ".csv").select(
        "message_id", "part_no", "file_name", F.lit("csv").alias("_as"), F.col("payload").alias("_bytes")
    )
    out = D.decode_files(files, "_as", "_bytes")
    return out.where(F.col("row_no") > 0).select("message_id", "part_no", "file_name", "row_no", "record")


def decode_excel(spark: SparkSession, base: str) -> DataFrame:
    """Rows of every ``.xlsx`` attachment's first worksheet, keyed by its first-row header."""
    files = _attachments(spark, base, ".xlsx").select(
        "message_id", "part_no", "file_name", F.lit("excel").alias("_as"), F.col("payload").alias("_bytes")
    )
    out = D.decode_files(files, "_as", "_bytes")
    return out.where(F.col("row_no") > 0).select("message_id", "part_no", "file_name", "row_no", "record")


def unzip_first(spark: SparkSession, base: str) -> DataFrame:
    """The first member of every ZIP attachment."""
    files = _attachments(spark, base, ".zip").select("message_id", "part_no", "file_name", "payload")
    out = D.unzip_members(files, "payload", first_only=True)
    return out.select(
        "message_id", "part_no", "file_name",
        F.when(F.col("error").isNull(), F.col("member")).alias("member"),
        F.when(F.col("error").isNull(), F.col("member_bytes")).alias("member_bytes"),
        "error",
    )


def _remote_archives(spark: SparkSession, base: str) -> DataFrame:
    remote = read_input(spark, base, "remote_files")
    return remote.where(
        (F.col("status") == 200) & (F.substring(F.col("content"), 1, 4) == F.lit(D.ZIP_MAGIC))
    ).select("url", "content")


def unzip_all(spark: SparkSession, base: str) -> DataFrame:
    """Every member of every fetched archive, folder entries included."""
    return D.unzip_members(_remote_archives(spark, base), "content").select(
        "url", "member_no", "member", "member_bytes", "error"
    )


def member_table_name(spark: SparkSession, base: str) -> DataFrame:
    """Table name derived from each archive member's path."""
    m = unzip_all(spark, base).where(F.col("member").isNotNull())
    return m.select("url", "member", member_table_name_expr(F.col("member")).alias("table_name"))


def _bundle_urls(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base, stage_parsed=False)
    return run.candidates.where((F.col("kind") == "bundle") & F.col("url").isNotNull()).select("feed_id", "url").distinct()


def decode_sniffed(spark: SparkSession, base: str) -> DataFrame:
    """Each bundle member decoded by its content: CSV, else workbook, else skipped, as are unreadable ones."""
    urls = _bundle_urls(spark, base).select("url").distinct()
    archives = _remote_archives(spark, base).join(urls, "url", "left_semi")
    members = D.unzip_members(archives, "content").where(
        (F.col("member_no") > 0) & ~F.col("member").endswith("/")
    )
    files = members.select("url", "member", F.lit("sniff").alias("_as"), F.col("member_bytes").alias("_bytes"))
    out = D.decode_files(files, "_as", "_bytes")
    return out.select(
        "url", "member", "row_no", "record",
        F.when(F.col("row_no") == 0, F.col("columns")).alias("columns"),
        F.coalesce("decoded_as", F.lit("skipped")).alias("kind"),
    )


def drop_index_column(spark: SparkSession, base: str) -> DataFrame:
    """Each decoded bundle member's header without its blank leading index column."""
    s = decode_sniffed(spark, base).where((F.col("row_no") == 0) & F.col("kind").isin("csv", "excel"))
    return s.select(
        "url", "member",
        H.drop_index_column(F.col("columns")).alias("columns_out"),
        H.index_column_dropped(F.col("columns")).alias("dropped"),
    )


def drop_columns_containing(spark: SparkSession, base: str, text: str = "Message") -> DataFrame:
    """Each bundle member's header without the columns whose name contains ``text``."""
    d = drop_index_column(spark, base)
    return d.select(
        "url", "member",
        H.drop_containing(F.col("columns_out"), text).alias("kept"),
        H.containing(F.col("columns_out"), text).alias("removed"),
    )


def clean_headers(spark: SparkSession, base: str) -> DataFrame:
    """Each kept bundle member header name with its cleaned form."""
    d = drop_columns_containing(spark, base)
    d = d.select("url", "member", "kept", H.clean_headers(F.col("kept")).alias("cleaned"))
    return d.select(
        "url", "member",
        F.posexplode(F.arrays_zip(F.col("kept").alias("original"), F.col("cleaned").alias("cleaned"))).alias("i", "z"),
    ).select("url", "member", (F.col("i") + 1).cast("int").alias("position"), "z.original", "z.cleaned")


def map_table_names(spark: SparkSession, base: str) -> DataFrame:
    """The table each bundle member loads into, through the name map where the feed opts in."""
    names = member_table_name(spark, base).where(F.col("table_name").isNotNull())
    feeds = load_feeds(spark, base).select("feed_id", "use_name_map")
    links = _bundle_urls(spark, base).join(feeds, "feed_id")
    nm = read_input(spark, base, "bundle_name_map").groupBy("derived_name").agg(F.min("table_name").alias("mapped_name"))
    j = names.join(links, "url").join(nm, F.col("table_name") == F.col("derived_name"), "left")
    use = F.coalesce(F.col("use_name_map"), F.lit(False)) & F.col("mapped_name").isNotNull()
    return j.select(
        "feed_id", "url", "member",
        F.col("table_name").alias("derived"),
        F.when(use, F.col("mapped_name")).otherwise(F.col("table_name")).alias("table_name"),
        use.alias("mapped"),
    )


def decode_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Candidate files of single-table feeds decoded by their declared type, with status rows."""
    run = _run(spark, base)
    cands = run.with_feed.where(
        ~F.col("kind").isin("bundle", "drive") & F.col("file_name").isNotNull()
    )
    files = run.attach_bytes(cands, run.all_fetched).where(
        F.col("stage").isNull() | F.col("stage").isin("type", "decode")
    )
    todo = files.where(F.col("stage").isNull()).select(
        "feed_id", "message_id", "file_name", routing.decoder_for(F.col("file_type")).alias("_as"),
        F.col("content").alias("_bytes"),
    )
    decoded = D.decode_files(todo, "_as", "_bytes").select(
        "feed_id", "message_id", "file_name", "row_no", "record", "columns",
        F.when(F.col("error").isNotNull(), F.lit("decode")).alias("error"),
    )
    failed = files.where(F.col("stage").isNotNull()).select(
        "feed_id", "message_id", "file_name", F.lit(0).cast("long").alias("row_no"),
        F.lit(None).cast("map<string,string>").alias("record"), F.lit(None).cast("array<string>").alias("columns"),
        F.col("stage").alias("error"),
    )
    return decoded.unionByName(failed)


def project_rename(spark: SparkSession, base: str) -> DataFrame:
    """Each decoded file checked against its feed's column lists."""
    run = _run(spark, base, stage_parsed=False)
    status = decode_by_type(spark, base).where((F.col("row_no") == 0) & F.col("error").isNull())
    feeds = run.inputs.feeds.where(F.col("input_columns").isNotNull()).select("feed_id", "input_list", "output_list")
    j = status.join(feeds, "feed_id")
    missing = F.filter(F.col("input_list"), lambda c: ~F.array_contains(F.col("columns"), c))
    error = (
        F.when(F.col("output_list").isNull() | (F.size("input_list") != F.size("output_list")), F.lit("list_lengths"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
    )
    return j.select("feed_id", "message_id", "file_name", missing.alias("missing"), error.alias("error"))
