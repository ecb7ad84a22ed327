"""Ingest runs checked by round trips: reruns, replays after a stop, and streams.

A rerun over the same mailbox must load nothing new; a batch stopped after
any write and run again under its own id must leave what one clean run
leaves; a stream fed the mailbox in several files, with a restart or a
crash in the middle, must land exactly what one batch over the whole
mailbox lands.
"""

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailyard.plans.ingest import IngestRun
from mailyard.plans.ingest_jobs import (
    Warehouse,
    inputs_for_batch,
    replay_ingest_batch,
    run_batch,
    runnable,
    scheduled_run,
)
from mailyard.sinks.tables import read_write_log

from .helpers import spark_rows


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/odd"


def landed(df):
    return Counter(
        (r.destination, r.feed_id, r.message_id, r.file_name, r.row_no, tuple(sorted((r.record or {}).items())))
        for r in df.collect()
    )


def one_batch(spark, base, wh, batch_id=1):
    inputs = inputs_for_batch(spark, base, wh, batch_id, apply_cursor=False)
    return run_batch(IngestRun(inputs, feeds=runnable(inputs.feeds)), wh, batch_id)


def test_rerun_loads_nothing(spark, base, scratch_dir):
    wh = Warehouse(f"{scratch_dir}/wh")
    first = one_batch(spark, base, wh, 1)["outcomes"]
    assert first.where(F.col("outcome") == "loaded").count() > 0
    second = one_batch(spark, base, wh, 2)["outcomes"]
    assert second.where(F.col("outcome") == "loaded").count() == 0
    skipped = second.where(F.col("outcome") == "in_ledger").count()
    assert skipped >= first.where(F.col("outcome") == "loaded").count()


def test_scheduled_rerun_same_hour_moves_nothing(spark, base, scratch_dir):
    wh = Warehouse(f"{scratch_dir}/wh")
    as_of = "2024-07-01 10:00"
    first = {r.feed_id: r for r in scheduled_run(spark, base, wh, 1, as_of).collect()}
    again = {r.feed_id: r for r in scheduled_run(spark, base, wh, 2, as_of).collect()}
    assert all(r.files_loaded == 0 for r in again.values())
    # A feed that loaded in the first run has its cursor at the run's date.
    for fid, r in first.items():
        if r.files_loaded:
            assert r.last_run_date.isoformat() == "2024-07-01"
            assert fid not in again or again[fid].last_run_date.isoformat() == "2024-07-01"


@pytest.mark.parametrize("stop", ["data", "ledger"])
def test_replay_after_stop_equals_clean_run(spark, base, stop):
    clean = spark_rows(replay_ingest_batch(spark, base, stop=None))
    replayed = spark_rows(replay_ingest_batch(spark, base, stop=stop))
    assert replayed == clean
    assert sum(clean.values()) > 0


def split_mailbox(base, folder, pieces):
    """Write the mailbox as ``pieces`` Parquet files in arrival order, oldest first."""
    table = pq.read_table(f"{base}/mail_messages.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending"), ("message_id", "ascending")]))
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = f"{folder}/messages-{i:02d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        paths.append(path)
    return paths
