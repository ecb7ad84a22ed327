"""Exact duplicates by a tree merge of digest runs.

Every input partition forms one run: its distinct digests, each with the best
row and the number of rows.  Runs then merge in rounds, ``FAN_IN`` neighbours
at a time, until one run is left.  A digest therefore never brings more than
``FAN_IN`` rows (or, in the first round, one row per map task) to a merge,
however many rows share the text.  The way back is split alike: rows find
their group by digest and run, so the rows of one partition at most meet.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.frames import cut, drop_losers, largest, table, whole

FAN_IN = 32


def folded(text: str | Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null is empty."""
    return F.translate(whole(text), string.ascii_uppercase, string.ascii_lowercase)


def merge_runs(runs: DataFrame, keep: str) -> DataFrame:
    """Merge runs (digest, n_bytes, run, best, size) into one row per text."""
    best = F.max("best") if keep == "largest" else F.min("best")
    left = largest(runs, "run") + 1
    while left > 1:
        left = -(-left // FAN_IN)
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("digest", "n_bytes", "run")
            .agg(best.alias("best"), F.sum("size").alias("size"))
        )
    return runs.drop("run")


def elect(rows: DataFrame, keep: str) -> DataFrame:
    """Add to each row the best row of its digest and how many rows share it.

    ``rows`` is a stored table of digest, n_bytes, doc_id, row and run.  ``best`` is
    a struct with the doc_id and row of the row that stays.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    known = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    rank = F.struct(known.alias("known"), "doc_id", "row")
    key = ["digest", "n_bytes"]
    best = F.max(rank) if keep == "largest" else F.min(rank)
    runs = rows.groupBy(*key, "run").agg(best.alias("best"), F.count("*").alias("size"))
    here = runs.select(*key, "run").join(merge_runs(runs, keep), key)
    return rows.join(here, [*key, "run"])


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest"
) -> DataFrame:
    """One row per input row: which row of its text stays.

    Texts are equal when their folded forms have the same SHA-256 digest and
    the same length in bytes.  ``keep`` is ``largest`` or ``smallest``: the id
    that stays.  Null ids rank below all others when the largest stays and
    above when the smallest does; of rows that tie, one stays.  Null texts
    count as empty, empty texts are equal.  Other columns are ignored; an empty
    table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = folded(F.col(text_col))
    rows = cut(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    return elect(rows, keep).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest"
) -> DataFrame:
    """The rows of ``docs`` that :func:`find_copies` keeps, all columns as they are.

    Rows that repeat both id and text count as one row and are returned once.
    """
    found = find_copies(docs, id_col, text_col, keep).withColumnRenamed("text_sha256", "digest")
    return drop_losers(docs, found, F.col(id_col), F.sha2(folded(F.col(text_col)), 256))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over all documents; the largest doc_id of each stays."""
    return find_copies(table(spark, tables_dir, "documents"))
