"""Mixing sources to target weights.

Documents get a random key from a hash, which puts each source in a random
order.  Ranges of the key are the partitions of that order: words are summed
per range, the range sums are accumulated, and each range then accumulates its
own documents.  So every document knows how many words of its source come
before it, without a source ever being sorted in one task, and the source is
cut at the exact word its budget ends at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyard.llm.frames import cut, table, unused, whole

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2
RANGE_BITS = 12


def word_count(text: str | Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def source_targets(
    totals: DataFrame, weights: Sequence[int], share: float, most_epochs: int
) -> DataFrame:
    """Words to take from each source (source, source_size) of the mix.

    ``share`` of all words is dealt by weight; a source stops at
    ``most_epochs`` times its size and its excess is dealt to the others again.
    The words per unit of weight at which that settles follow from sorting the
    sources by the level that fills each: with the first k full, the others
    share what is left, and the level is highest at the right k.  The table has
    one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    filled = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most_epochs))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(all_rows) * float(share))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / F.sum("weight").over(after),
        )
        .select(
            "source",
            "source_size",
            F.least("most", F.max("level").over(all_rows) * F.col("weight")).alias("target"),
        )
    )


def random_key(seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def place(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    source_col: str,
    weights: Sequence[int],
    share: float,
    most_epochs: int,
    seed: int,
) -> DataFrame:
    """What :func:`mix` returns, with each row's random key."""
    sized = cut(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            random_key(seed, id_col, text_col).alias("key"),
        ).withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))
    )
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    totals = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(totals, weights, share, most_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start")
    )
    starts = starts.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).select(F.col("source").alias("of"), F.col("range").alias("in"), "start", "source_size", "target")
    here = (
        Window.partitionBy("source", "range")
        .orderBy("key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(here), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    )
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - epochs * F.col("source_size") - F.col("start") - F.col("within")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select(
        "doc_id", "key", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes from every row of ``docs``.

    Sources in order of code points, null last, take the weights in turn.  A
    source whose target is over its size repeats whole epochs and cuts the
    last one; the document at the cut gives the words up to it.  Texts without
    words have size 0 and give nothing; null texts count as empty.  Rows that
    tie in everything may swap places, which gives the same rows.  The order
    depends only on the seed, ids and texts, so reruns agree.  Other columns
    are ignored; an empty table gives an empty result.

    Returns doc_id, source, size, source_size, target, taken.
    """
    return place(docs, id_col, text_col, source_col, weights, share, most_epochs, seed).drop("key")


def repeat_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    most_epochs: int = MOST_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """The mix itself: whole rows of ``docs``, each as often as :func:`mix` takes its words.

    The document at a source's cut is taken whole if at least half of its
    words are; rows that repeat are taken equally often; texts without words
    are left out.  All columns stay as they are.
    """
    placed = place(docs, id_col, text_col, source_col, weights, share, most_epochs, seed)
    of, key, times, time = unused(docs, "of", "key", "times", "time")
    taken = (
        placed.where("taken > 0")
        .groupBy(F.col("doc_id").alias(of), F.col("key").alias(key))
        .agg(F.floor(F.sum("taken") / F.sum("size") + 0.5).cast("int").alias(times))
        .where(F.col(times) > 0)
    )
    same = F.col(id_col).eqNullSafe(F.col(of)) & (random_key(seed, id_col, text_col) == F.col(key))
    return (
        docs.join(taken, same)
        .withColumn(time, F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document by a mix of one and a half times the corpus."""
    return mix(table(spark, tables_dir, "documents")).drop("source")
