"""Write modes, alerts and the run log over a small mailbox; all mails and feeds are made up for the tests."""

import os
from collections import Counter
from datetime import datetime, timezone
from email.message import EmailMessage

import pytest
from pyspark.sql import functions as F

from mailyard.plans import ingest_jobs as jobs
from mailyard.plans.ingest import IngestRun
from mailyard.sinks import tables as T
from mailyard.sources.tables import SCHEMAS

from .helpers import spark_rows

# feed_id: (subject, write mode, output columns, file type)
FEEDS = {
    1: ("orders", "append", "x,y", "csv"),
    2: ("catalogue", "replace", "x,y", "csv"),
    3: ("returns", "fail", "x,y", "csv"),
    4: ("broken", "append", "x,x", "csv"),
    5: ("paper", "append", "x,y", "pdf"),
}
# (day of April, subject, file name, lines below the header); None: no attachment
FIRST = [
    (1, "orders", "o1.csv", ["1,2", "3,"]),
    (2, "orders", "o2.csv", []),
    (2, "catalogue", "c1.csv", ["a,b", "c,d"]),
    (5, "catalogue", "c2.csv", []),
    (3, "returns", "r1.csv", ["r,1"]),
    (4, "returns", "r2.csv", ["r,2", "r,3"]),
    (4, "broken", "b1.csv", ["1,2"]),
    (4, "paper", "p1.pdf", ["1,2"]),
    (5, "paper", None, []),
]
SECOND = [
    (12, "orders", "o3.csv", ["5,6"]),
    (12, "orders", "o1.csv", ["9,9"]),
    (13, "catalogue", "c3.csv", ["e,f"]),
    (12, "returns", "r3.csv", ["r,4"]),
]


def mail(day, subject, name, lines):
    found = EmailMessage()
    found["From"], found["Subject"] = "reports@example.org", f"Your {subject}"
    found["Date"] = f"{day} Apr 2024 06:00:00 +0000"
    found.set_content("see attachment")
    if name:
        found.add_attachment("\n".join(["p,q", *lines]).encode(), maintype="text", subtype="csv", filename=name)
    received = datetime(2024, 4, day, 6, tzinfo=timezone.utc)
    return f"<{day}-{subject}-{name}@example.org>", received, bytearray(found.as_bytes())


def feed(feed_id, subject, mode, outputs, file_type):
    return (
        feed_id, subject, "reports@", subject, file_type, "", False, None, f"l{feed_id}", "p,q", outputs,
        f"t.{subject}", mode, "Daily", 1, 0, "", None, f"{subject}@example.org" if feed_id != 4 else None,
    )


@pytest.fixture()
def base(spark, scratch_dir):
    def write(mails):
        rows = {
            "report_feeds": [feed(i, *f) for i, f in FEEDS.items()],
            "mail_messages": [mail(*m) for m in mails],
            "remote_files": [], "ledger_lines": [], "bundle_name_map": [],
        }
        folder = f"{scratch_dir}/{len(mails)}"
        for name, found in rows.items():
            spark.createDataFrame(found, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def run(spark, base, wh, batch_id):
    inputs = jobs.inputs_for_batch(spark, base, wh, batch_id, apply_cursor=False)
    return jobs.run_batch(IngestRun(inputs), wh, batch_id)


def held(spark, wh):
    """Rows of every table, in its own columns."""
    found = {}
    for name in ("orders", "catalogue", "returns", "broken"):
        rows = T.read_landed_table(spark, wh.tables, f"t.{name}")
        if rows is not None:
            assert rows.columns == ["x", "y", "updated_datetime"]
            found[name] = Counter((r.x, r.y) for r in rows.collect())
    return found


def test_tables_after_two_batches(spark, base, scratch_dir):
    wh = jobs.Warehouse(f"{scratch_dir}/wh")
    first = base(FIRST)
    run(spark, first, wh, 1)
    want = {"orders": {("1", "2"): 1, ("3", None): 1}, "catalogue": {}, "returns": {("r", "1"): 1}}
    assert held(spark, wh) == want
    assert {(r.ledger_name, r.file_name) for r in spark.read.parquet(wh.ledger).collect()} == {
        ("l1", "o1.csv"), ("l1", "o2.csv"), ("l2", "c1.csv"), ("l2", "c2.csv"), ("l3", "r1.csv"),
    }
    alerts = spark.read.parquet(wh.alerts).collect()
    assert Counter((r.kind, r.feed_id, r.file_name, r.notify) for r in alerts) == {
        ("refused", 3, "r2.csv", "returns@example.org"): 1,
        ("failed", 4, "b1.csv", None): 1,
        ("failed", 5, "p1.pdf", "paper@example.org"): 1,
        ("failed", 5, None, "paper@example.org"): 1,
    }

    # A second batch that died while it wrote: files without a finished table.
    for name in ("orders", "catalogue", "returns"):
        folder = f"{wh.tables}/t.{name}/batch_id=2"
        os.makedirs(folder)
        with open(f"{folder}/part-0.parquet", "wb") as half:
            half.write(b"PAR1 made up")
    assert held(spark, wh) == want
    # Late mail: the catalogue of day 4 comes after that of day 5 and replaces nothing.
    late = base([*FIRST, *SECOND[:2], SECOND[3], (4, "catalogue", "c0.csv", ["old,old"])])
    for _ in range(2):
        run(spark, late, wh, 2)
        want = want | {"orders": {("1", "2"): 1, ("3", None): 1, ("5", "6"): 1}}
        assert held(spark, wh) == want
    last = base([*FIRST, *SECOND, (14, "orders", "o4.csv", [])])
    run(spark, last, wh, 3)
    assert held(spark, wh) == want | {"catalogue": {("e", "f"): 1}}
    counts = {(r.table, r.mode, r.n_rows, r.n_files) for r in spark.createDataFrame(
        jobs.written_tables(spark, wh), "table string, mode string, columns array<string>, n_rows long, n_files long"
    ).collect()}
    assert counts == {("t.orders", "append", 3, 4), ("t.catalogue", "replace", 1, 1), ("t.returns", "fail", 1, 1)}


def test_run_log(spark, base, scratch_dir):
    folder, wh = base([*FIRST, *SECOND]), jobs.Warehouse(f"{scratch_dir}/wh")
    times = ["2024-04-10 10:00", "2024-04-20 10:00"]
    jobs.run_in_turn(spark, folder, wh, times)
    jobs.run_in_turn(spark, folder, wh, times[1:])
    log = spark.read.parquet(wh.run_log)
    names = ["messages_matched", "files_found", "files_loaded", "files_skipped", "files_failed", "rows_loaded"]
    day = F.date_format("run_at", "dd HH:mm").cast("string").alias("day")
    got = {tuple(r[:2]): tuple(r[2:]) for r in log.select(day, "feed_id", *names).collect()}
    assert got == {
        ("10 04:30", 1): (2, 2, 2, 0, 0, 2),
        ("10 04:30", 2): (2, 2, 2, 0, 0, 2),
        ("10 04:30", 3): (2, 2, 1, 0, 1, 1),
        ("10 04:30", 4): (1, 1, 0, 0, 1, 0),
        ("10 04:30", 5): (2, 2, 0, 0, 2, 0),
        # Cursors moved to day 10 where files were loaded; o1.csv is in the ledger by then.
        ("20 04:30", 1): (2, 2, 1, 1, 0, 1),
        ("20 04:30", 2): (1, 1, 1, 0, 0, 1),
        ("20 04:30", 3): (1, 1, 0, 0, 1, 0),
        ("20 04:30", 4): (1, 1, 0, 0, 1, 0),
        ("20 04:30", 5): (2, 2, 0, 0, 2, 0),
    }
    assert log.count() == len(got)


def test_one_notice_for_each_problem(spark, data_dir):
    folder = f"{data_dir}/odd"
    notices = jobs.contact_notices(spark, folder).collect()
    keys = Counter((r.kind, r.feed_id, r.message_id, r.file_name) for r in notices)
    assert max(keys.values()) == 1 and all(r.error for r in notices)
    dead = Counter(r[:3] for r in spark_rows(jobs.dead_letters(spark, folder)).elements())
    assert Counter(k[1:] for k in keys if k[0] == "failed") == dead
    diverted = jobs.write_with_fallback(spark, folder).collect()
    drift = Counter((r.destination, r.file_name.split("/", 1)[1]) for r in notices if r.kind == "drift")
    assert drift == Counter((r.fallback, r.member) for r in diverted)
    assert all(r.fallback == f"{r.table}2024_07_01" and r.columns != r.expected for r in diverted)
