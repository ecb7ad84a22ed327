"""Work on a large mailbox stays spread over the tasks and small in each worker."""

import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from mailyard.plans import mailbox
from mailyard.plans.ingest import IngestRun
from mailyard.sources import decode, mail


@pytest.fixture()
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_attachments_are_spread_when_links_join_their_bytes(spark, fixed_partitions):
    files = spark.range(400).select(
        F.concat(F.lit("m"), "id").alias("message_id"),
        F.when(F.col("id") == 0, "https://reports.example.com/a.csv").alias("url"),
        F.when(F.col("id") > 0, F.lit(b"a\n1\n")).alias("payload"),
        F.lit(None).cast("string").alias("stage"), F.lit(None).cast("string").alias("error"),
    )
    fetched = spark.createDataFrame(
        [("https://reports.example.com/a.csv", b"b\n2\n", None)], "url STRING, content BINARY, error STRING"
    )
    out = IngestRun.attach_bytes(None, files, fetched.hint("merge")).withColumn("task", F.spark_partition_id())
    rows = out.collect()
    assert {r.message_id: bytes(r.content) for r in rows} == {f"m{i}": b"a\n1\n" if i else b"b\n2\n" for i in range(400)}
    tasks = [r.task for r in rows]
    assert max(tasks.count(t) for t in set(tasks)) < 200


def test_parsed_mails_leave_a_worker_by_size():
    # Mails made up for this test: 3 MB of text each.
    content = b"From: a@example.com\r\nSubject: s\r\n\r\n" + b"x" * 3_000_000
    batch = pa.RecordBatch.from_pydict(
        {"message_id": [str(i) for i in range(8)], "received_at": pa.nulls(8, pa.timestamp("us", "UTC")), "content": [content] * 8}
    )
    assert [b.num_rows for b in mail._parse_batches(iter([batch]))] == [2, 2, 2, 2]


class Archives:
    """Stands in for a table of archives and hands out the function that its workers would run."""

    schema = StructType([StructField("url", StringType()), StructField("content", BinaryType())])

    def mapInArrow(self, function, schema):
        return function


def test_archive_members_leave_a_worker_by_size():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", b"x" * 3_000_000)
    batch = pa.RecordBatch.from_pydict({"url": list("abcd"), "content": [packed.getvalue()] * 4})
    run = decode.unzip_members(Archives(), "content")
    assert [b.num_rows for b in run(iter([batch]))] == [2, 2]


@pytest.mark.parametrize("job", [mailbox.decode_by_type, mailbox.project_rename])
def test_mails_are_parsed_before_their_files_are_decoded(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/odd")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1  # the decoder
