"""Typed statistics from landed exports, and stored totals; all rows are made up for the tests."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from mailyard.operators import prepare
from mailyard.plans import prepared, reporting
from mailyard.plans import sql as statements
from mailyard.sources.tables import LANDED_SMS, read_input

from .helpers import assert_same, duck, duck_rows, spark_rows

STAMP = datetime(2024, 6, 1, tzinfo=timezone.utc)


def sms(spark, *rows):
    return spark.createDataFrame([(t, "C1", name, day, sent, goals, STAMP) for t, name, day, sent, goals in rows], LANDED_SMS)


def test_cells_are_read_strictly(spark):
    flows = spark.createDataFrame([("a.x", "f"), ("a.y2024_01_02", "own"), ("a.y", "other")], "landed_table string, flow string")
    good = [
        (("a.x", " Name ", "2024-02-29", "12", "3.0"), ("f", "2024-02-29", " Name ", 12, 3)),
        (("a.x2024_06_03", "nan", "2024-01-02 10:00:00", "nan", " "), ("f", "2024-01-02", None, None, None)),
        (("a.y2024_01_02", "", None, "007", "9223372036854775807"), ("own", None, None, 7, 2**63 - 1)),
        (("a.y2024_01_03", "n", "nan", None, "0"), ("other", None, "n", None, 0)),
    ]
    bad = [
        (("a.x", "n", "2024-02-30", "1", "1"), "date"),
        (("a.x", "n", "2024-2-03", "1", "1"), "date"),
        (("a.x", "n", "2024-02-03\n", "1", "1"), "date"),
        (("a.x", "n", "2024-02-03", "1.5", "1"), "counter"),
        (("a.x", "n", "2024-02-03", "-1", "1"), "counter"),
        (("a.x", "n", "2024-02-03", "1", "9223372036854775808"), "counter"),
        (("a.x", "n", "2024-02-03", "1\n", "1"), "counter"),
        (("a.x", "n", "2024-02-03", "١", "1"), "counter"),
        (("a.z", "n", "never", "1", "1"), "table"),
        (("a.X", "n", "2024-02-03", "1", "1"), "table"),
        (("a.x_2024_06_03", "n", "2024-02-03", "1", "1"), "table"),
    ]
    rows = sms(spark, *[r for r, _ in good], *[r for r, _ in bad])
    got = prepare.prepare(rows, flows, "sms").collect()
    assert Counter((tuple(r.landed)[0], tuple(r.landed)[3:6], r.problem) for r in got if r.problem) == Counter(
        (r[0], r[2:], problem) for r, problem in bad
    )
    assert Counter((r.flow, r.Date and str(r.Date), r.Campaign_Name, r.sent, r.converted) for r in got if not r.problem) == Counter(
        want for _, want in good
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_landed_row_is_accounted_for(spark, data_dir, folder, scratch_dir):
    base = f"{data_dir}/{folder}"
    out = f"{scratch_dir}/prepared"
    counts = {r.channel: r for r in prepared.write_prepared(spark, base, out).collect()}
    for channel, n in counts.items():
        assert n.landed == read_input(spark, base, f"landed_{channel}").count()
        assert n.landed == n.prepared + n.quarantined + n.left_out
        assert n.prepared == read_input(spark, out, f"{channel}_stats").count()
        assert n.quarantined == spark.read.parquet(f"{out}/quarantined_{channel}.parquet").count()
    assert reporting.segment_email_report(spark, out).count() > 0
    assert_same(
        spark_rows(prepared.landed_to_prepared(spark, base)), duck_rows(duck(base), statements.statement("landed_to_prepared"))
    )


def plain_totals(rows):
    """Totals of all rows, summed one by one."""
    counted = {"email": (0, 1, 2, 3), "push": (0, 2, 3), "sms": (0, 3)}
    sums = {}
    for r in rows:
        total = sums.setdefault((r.channel, r.flow, r.Date, r.Campaign_Name), [None] * 4)
        for i in counted[r.channel]:
            total[i] = (total[i] or 0) + (r[4 + i] or 0)
    return {(*key, *total) for key, total in sums.items()}


def test_refreshed_totals_equal_a_full_rebuild(spark, data_dir, scratch_dir):
    rows, path, since = prepared.stamped_rows(spark, f"{data_dir}/odd"), f"{scratch_dir}/totals", prepared.DEFAULT_SINCE
    every = rows.collect()
    old = [r for r in every if r.updated_datetime.replace(tzinfo=timezone.utc) < since]
    prepared.store_totals(rows.where(F.col("updated_datetime") < F.lit(since)), path)
    assert {tuple(r) for r in prepared.read_totals(spark, path).collect()} == plain_totals(old)
    for _ in range(2):
        stale = {tuple(r) for r in prepared.refresh_totals(rows, path, since).collect()}
        assert {tuple(r) for r in prepared.read_totals(spark, path).collect()} == plain_totals(every)
    assert stale == {(r.channel, r.flow, r.Date) for r in every if r not in old}
    got = {tuple(r) for r in prepared.refresh_report_days(spark, f"{data_dir}/odd").collect()}
    assert got == {t for t in plain_totals(every) if t[:3] in stale}
