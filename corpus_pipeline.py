"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept: texts of low
quality go, then exact and near copies; what is left is mixed by source and
encoded.  A stage's result is written as Parquet in the shared checkpoint
folder and read again, so a lost executor never sends work back past a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality
from mailyard.llm.frames import table
from mailyard.session import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode(docs, byte_bpe.rank_file(), with_starts=False)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the mixed corpus, after all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
