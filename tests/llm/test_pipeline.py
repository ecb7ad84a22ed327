"""The whole corpus pipeline on small tables."""

import corpus_pipeline
from mailyard.llm.frames import table
from mailyard.session import stage


def test_stages_shrink_and_keep_columns(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = table(spark, base, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, base), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    tokens = corpus_pipeline.encode_texts(spark, docs, base)
    assert tokens.count() == counts[-1]
