"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.session import ensure_checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later reads take the stored rows, also after an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole(text: str | Column) -> Column:
    """A text with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def largest(df: DataFrame, column: str) -> int:
    """The largest value of an integer column, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long")).first()[0]


def unused(docs: DataFrame, *names: str) -> list[str]:
    """``names`` with as many underscores in front as it takes to clash with no column."""
    taken = {column.lower() for column in docs.columns}
    longest = max((len(column) - len(column.lstrip("_")) for column in taken), default=0)
    return ["_" * (longest + 1) + name for name in names]


def drop_losers(docs: DataFrame, decided: DataFrame, id_col: Column, digest: Column) -> DataFrame:
    """The rows of ``docs`` that stay, all columns as they are.

    ``decided`` has doc_id, digest and kept for every row.  Rows that repeat both id
    and digest count as one row and are returned once, if one of them stays.
    Only the rows to drop or merge are joined, usually far fewer than stay.
    """
    of, with_, stays, n = unused(docs, "of", "with", "stays", "n")
    marks = (
        decided.groupBy(F.col("doc_id").alias(of), F.col("digest").alias(with_))
        .agg(F.max("kept").alias(stays), F.count("*").alias(n))
        .where(~F.col(stays) | (F.col(n) > 1))
    )
    hit = id_col.eqNullSafe(F.col(of)) & (digest == F.col(with_))
    repeated = docs.join(marks.where(F.col(stays)), hit, "left_semi")
    once = repeated.groupBy(id_col.alias(of), digest.alias(with_)).agg(
        F.min_by(F.struct("*"), F.xxhash64(F.struct("*"))).alias("doc")
    )
    return docs.join(marks, hit, "left_anti").unionByName(once.select("doc.*"))
