import os

import pytest
from pyspark.sql import types as T

from mailyard.llm import byte_bpe

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        # Names that operators use for their own results.
        T.StructField("score", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("_of", T.IntegerType()),
        T.StructField("times", T.IntegerType()),
        T.StructField("_time", T.IntegerType()),
    ]
)


@pytest.fixture()
def documents(spark):
    """Makes a table of (doc_id, text, source) rows with extra columns whose names may clash."""

    def make(*rows):
        full = [(i, text, rest[0] if rest else None, "a", "b", 1, 7, 8, 9) for i, text, *rest in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def rank_path():
    return byte_bpe.rank_file(os.environ["TOKENIZER_DIR"])
