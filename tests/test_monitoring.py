"""Watching jobs against SQL and plain loops."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from mailyard.plans import mailbox, monitoring
from mailyard.plans import sql as statements
from mailyard.plans.ingest import IngestInputs, IngestRun

from .helpers import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["flow_scorecard", "volume_anomalies"])
def test_campaign_job_matches_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    got = spark_rows(getattr(monitoring, name)(spark, base))
    assert got
    assert_same(got, duck_rows(duck(base), statements.statement(name)))


def plain_gaps(arrivals, feeds, until):
    for feed, run_type, gap in feeds:
        if run_type not in ("Daily", "Hourly") or gap is None:
            continue
        times = sorted({t for f, t in arrivals if f == feed and t <= until})
        if not times:
            yield feed, None, None, None
        for start, end in zip(times, [*times[1:], None]):
            silent = (end or until) - start
            if silent > timedelta(hours=gap * (24 if run_type == "Daily" else 1)):
                yield feed, start, end, silent // timedelta(hours=1)


def test_gaps_between_mails(spark):
    at = lambda *a: datetime(2024, 3, *a, tzinfo=timezone.utc)
    feeds = [(1, "Daily", 1), (2, "Hourly", 2), (3, "Daily", 5), (4, "daily", 1), (5, "Daily", None), (6, "Hourly", 0)]
    arrivals = [(1, at(1, 10)), (1, at(2, 10)), (1, at(3, 10, 0, 1)), (1, at(3, 10, 0, 1)), (1, at(9)), (2, at(9, 22))]
    arrivals += [(2, at(9, 23, 59)), (2, at(10, 2)), (2, at(10, 1)), (2, at(12)), (4, at(1)), (5, at(1)), (6, at(10, 3))]
    until = at(10, 3)
    got = monitoring.silent_stretches(
        spark.createDataFrame(arrivals, "feed_id long, received_at timestamp"),
        spark.createDataFrame(feeds, "feed_id long, run_type string, run_gap int"),
        F.lit(until),
    )
    utc = lambda t: t and t.replace(tzinfo=timezone.utc)
    assert {(r.feed_id, utc(r.last_received), utc(r.next_received), r.silent_hours) for r in got.collect()} == set(
        plain_gaps(arrivals, feeds, until)
    )


def test_gaps_of_a_mailbox(spark, data_dir):
    base = f"{data_dir}/odd"
    feeds = [(r.feed_id, r.run_type, r.run_gap) for r in monitoring.load_feeds(spark, base).collect()]
    run = IngestRun(IngestInputs.from_tables(spark, base, stage_parsed=False, apply_cursor=False))
    arrivals = [(r.feed_id, r.received_at) for r in run.pairs.select("feed_id", "received_at").collect()]
    got = [tuple(r) for r in monitoring.feed_gaps(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == set(plain_gaps(arrivals, feeds, datetime(2024, 7, 1, 4, 30)))
