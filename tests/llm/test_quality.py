"""Quality scores on held-out rows; invented rows are made up for the test."""

from pyspark.sql import functions as F

from mailyard.llm import quality
from mailyard.llm.frames import table


def test_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    scored = quality.document_quality(spark, base).where("held_out")
    labels = table(spark, base, "labels").select("doc_id", "quality").where("quality is not null")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert scored.join(labels, "doc_id").agg(right).first()[0] > 0.97


def test_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0), (2, 7)], "doc_id long, quality int")
    docs = documents((1, "some words"), (2, None), (None, ""), (3, "x" * 100_000), (3, "x" * 100_000))
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id == 3}) == 1
    none = quality.score_quality(docs, labels.where("false")).collect()
    assert {r.score for r in none} == {0.5}
    assert quality.keep_good(docs, labels.where("false")).columns == docs.columns
    assert quality.score_quality(documents(), labels).count() == 0
