"""Writers for landed report rows, ledgers, feed state and dead letters.

Landed rows carry each file's record as ``MAP<STRING,STRING>``; a
destination table gets real text columns in its declared order plus
``updated_datetime``.  Rows are staged once, partitioned by destination,
so each table write is a partition-pruned read of the stage -- the
per-destination loop on the driver handles table names only, never rows.

Every batch writes into folders of its own, named by ``batch_id``, so replaying
it after a failure rewrites them instead of adding rows a second time.  What a
table holds is said by the log of writes beside it: all of its batches, or the
latest one where files replace each other.  A batch enters the log once all of its
tables are written; until then readers see the tables as they were.  Writes go in
the order data, ledger, state, so a crash between them leaves a state that the
replay repairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.mail import file_key


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def table_location(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def write_log(warehouse: str) -> str:
    return table_location(warehouse, "_writes")


def read_write_log(spark: SparkSession, warehouse: str, before_batch: int | None = None) -> DataFrame | None:
    """Tables written by each batch, of batches before ``before_batch``: table, mode, columns, newest, n_files."""
    if not _exists(spark, write_log(warehouse)):
        return None
    log = spark.read.parquet(write_log(warehouse))
    return log if before_batch is None else log.where(F.col("batch_id") < before_batch)


def live_batches(log: DataFrame) -> DataFrame:
    """(table, batch_id) of the batches whose rows a table holds."""
    latest = log.groupBy(F.col("table").alias("_of")).agg(F.max("batch_id").alias("_latest"))
    held = (F.col("mode") != "replace") | (F.col("batch_id") == F.col("_latest"))
    return log.join(latest, F.col("table") == F.col("_of")).where(held).select("table", "batch_id")


def read_landed_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """What a table holds now, in its own columns; nothing if it was never written."""
    log = read_write_log(spark, warehouse)
    if log is None:
        return None
    batches = sorted(r.batch_id for r in live_batches(log.where(F.col("table") == table)).collect())
    folders = [f"{table_location(warehouse, table)}/batch_id={b}" for b in batches]
    return spark.read.option("mergeSchema", True).parquet(*folders) if folders else None


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id=<id>`` partition folder of the table at ``path``.

    Overwriting exactly that folder makes a replayed batch replace its own
    rows.  Writing the folder directly (not through ``partitionBy``) keeps a
    schema-bearing file even for a batch with no rows, so the table stays
    readable after a run that found nothing new.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


@dataclass
class TableSpec:
    table: str
    columns: list[str]


def stage_rows(landed: DataFrame, stage_path: str) -> DataFrame:
    """Stage landed rows once, partitioned by destination, and read them back."""
    landed.write.mode("overwrite").partitionBy("destination").parquet(stage_path)
    # An empty batch leaves no partition folders; the known schema keeps it readable.
    return landed.sparkSession.read.schema(landed.schema).parquet(stage_path).select(*landed.columns)


def distinct_names(columns: list[str]) -> list[str]:
    """Column names in order, of those that differ only in case the first."""
    return list({c.lower(): c for c in reversed(columns)}[k] for k in dict.fromkeys(c.lower() for c in columns))


def as_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Records as text columns in ``columns`` order, ignoring case, then ``updated_datetime``."""
    record = F.transform_keys("record", lambda k, _: F.lower(k))
    return rows.select(record.alias("record"), "updated_datetime").select(
        *[F.element_at(F.col("record"), F.lit(c.lower())).alias(c) for c in columns], "updated_datetime"
    )


def write_tables(staged: DataFrame, specs: list[TableSpec], warehouse: str, batch_id: int) -> None:
    """Write the rows each destination takes from this batch, none for header-only files."""
    for spec in specs:
        rows = staged.where(F.col("destination") == F.lit(spec.table))
        append_batch(as_columns(rows, spec.columns), table_location(warehouse, spec.table), batch_id)


def ledger_rows(loaded_files: DataFrame, batch_id: int) -> DataFrame:
    """New ledger entries: one per feed ledger and loaded file name."""
    return (
        loaded_files.where(F.col("file_name").isNotNull())
        .select("ledger_name", "file_name", "feed_id")
        .dropDuplicates(["ledger_name", "file_name"])
        .select(
            "ledger_name",
            "file_name",
            file_key(F.col("file_name")).alias("file_key"),
            "feed_id",
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.current_timestamp().alias("loaded_at"),
        )
    )


def append_ledger(loaded_files: DataFrame, ledger_path: str, batch_id: int) -> None:
    append_batch(ledger_rows(loaded_files, batch_id).drop("batch_id"), ledger_path, batch_id)


def read_ledger_table(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    if not _exists(spark, ledger_path):
        return None
    return spark.read.parquet(ledger_path).select("ledger_name", "file_name")


def latest_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """Each feed's newest cursor: the row of its highest ``batch_id``."""
    if not _exists(spark, state_path):
        return None
    s = spark.read.parquet(state_path)
    return s.groupBy("feed_id").agg(
        F.max_by(F.struct("last_run_date", "last_run_hour"), F.col("batch_id")).alias("c")
    ).select("feed_id", "c.last_run_date", "c.last_run_hour")
