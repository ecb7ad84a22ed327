"""Mailbox and routing jobs against brute-force Python over the same tables.

Each check walks the raw messages or feed rows one by one with the standard
library, the slow obvious way, and compares the whole result with the job.
"""

import datetime as dt
import email
import email.policy
import re
from collections import Counter
from email.header import decode_header, make_header
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from mailyard.plans import mailbox

ZONE = ZoneInfo("Asia/Kolkata")
AS_OF = dt.datetime(2024, 7, 1, 10, 0)


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def decoded(value):
    if value is None:
        return None
    return str(make_header(decode_header(value)))


def header(msg, name):
    value = msg.get(name)
    return None if value is None else str(value)


def distinct_messages(base):
    seen = {}
    for r in table(base, "mail_messages"):
        seen.setdefault(r["message_id"], r)
    return list(seen.values())


def local_date(ts):
    return ts.replace(tzinfo=dt.timezone.utc).astimezone(ZONE).date()


def cursor(feed):
    text = feed["last_run_date"]
    return dt.date.fromisoformat(text) if text else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_read_messages_headers(spark, base):
    got = {r["message_id"]: r for r in mailbox.read_messages(spark, base).collect()}
    want = {}
    for r in distinct_messages(base):
        msg = email.message_from_bytes(r["content"], policy=email.policy.compat32)
        sender = " ".join((header(msg, "From") or "").split())
        m = re.search(r"<([^>]*)>", sender)
        subject = header(msg, "Subject")
        leaves = sum(1 for p in msg.walk() if not p.is_multipart())
        want[r["message_id"]] = ((m.group(1) if m else sender).lower(), subject, leaves)
    assert set(got) == set(want)
    for mid, (address, subject, leaves) in want.items():
        row = got[mid]
        assert row["from_address"] == address, mid
        assert row["n_parts"] == leaves, mid
        if subject is not None and "\ufffd" in subject:
            # Raw 8-bit header bytes: only the plain ASCII lead is comparable.
            lead = subject.split("\ufffd")[0]
            assert row["subject"].startswith(lead.rstrip()), mid
        elif subject is not None and "=?" not in subject:
            assert row["subject"] == " ".join(subject.split()) or row["subject"] == subject, mid
        elif subject is not None:
            assert " ".join(row["subject"].split()) == " ".join(decoded(subject).split()), mid


def test_match_feeds_brute_force(spark, base):
    feeds = table(base, "report_feeds")
    want = set()
    for r in distinct_messages(base):
        msg = email.message_from_bytes(r["content"], policy=email.policy.compat32)
        sender = decoded(header(msg, "From")) or ""
        subject = decoded(header(msg, "Subject")) or ""
        for f in feeds:
            if f["sender"].lower() not in sender.lower():
                continue
            if f["subject"].lower() not in subject.lower():
                continue
            since = cursor(f)
            if since is not None and local_date(r["received_at"]) < since:
                continue
            want.add((f["feed_id"], r["message_id"]))
    got = Counter((r.feed_id, r.message_id) for r in mailbox.match_feeds(spark, base).collect())
    assert max(got.values(), default=1) == 1
    assert set(got) == want


def test_since_filter_lookback(spark, base):
    pairs = {(r.feed_id, r.message_id) for r in mailbox.since_filter(spark, base, lookback_days=40).collect()}
    recv = {r["message_id"]: r["received_at"] for r in distinct_messages(base)}
    everything = {(r.feed_id, r.message_id) for r in mailbox.since_filter(spark, base, lookback_days=10_000).collect()}
    bound = AS_OF.date() - dt.timedelta(days=40)
    assert pairs == {p for p in everything if local_date(recv[p[1]]) >= bound}


def is_due(f, now):
    """The run rule, with a missing gap or run hour read as 0 and a missing cursor hour as due."""
    last = cursor(f)
    gap = f["run_gap"] or 0
    if f["run_type"] == "Daily":
        if last is None:
            return True
        return last + dt.timedelta(days=gap) <= now.date() and (f["run_hour"] or 0) <= now.hour
    if f["run_type"] == "Hourly":
        if last is None or last < now.date():
            return True
        if f["last_run_hour"] is None:
            return last == now.date()
        return last == now.date() and f["last_run_hour"] + gap <= now.hour
    return False


@pytest.mark.parametrize("as_of", ["2024-07-01 10:00", "2024-01-10 09:00", "2024-03-15 23:00", "2024-06-30 00:00"])
def test_due_feeds_brute_force(spark, base, as_of):
    now = dt.datetime.fromisoformat(as_of)
    want = {f["feed_id"]: is_due(f, now) for f in table(base, "report_feeds")}
    got = {r.feed_id: r.due for r in mailbox.due_feeds(spark, base, as_of).collect()}
    assert got == want


def test_new_files_against_ledger(spark, base):
    ids = mailbox.file_identity(spark, base).collect()
    ledger = {(r.ledger_name, r.file_name) for r in mailbox.read_ledger(spark, base).collect()}
    feeds = {f["feed_id"]: f["ledger_name"] for f in table(base, "report_feeds")}
    got = {(r.feed_id, r.message_id, r.file_name): r.first for r in mailbox.new_files(spark, base).collect()}
    fresh = [r for r in ids if (feeds[r.feed_id], r.file_name) not in ledger]
    assert set(got) == {(r.feed_id, r.message_id, r.file_name) for r in fresh}
    firsts = Counter((k[0], k[2]) for k, first in got.items() if first)
    assert set(firsts) == {(k[0], k[2]) for k in got}
    assert max(firsts.values(), default=1) == 1


def test_first_url_brute_force(spark, base):
    got = {(r.message_id, r.part_no): r.url for r in mailbox.first_url(spark, base).collect()}
    for r in mailbox.explode_parts(spark, base).where("content_type = 'text/plain'").collect():
        tokens = [t for t in (r.body or "").split() if "http:" in t or "https:" in t]
        want = tokens[0].lstrip("<").rstrip(">") if tokens else None
        assert got[(r.message_id, r.part_no)] == want, (r.message_id, r.part_no)
