"""The stages of the corpus pipeline on the smallest sample."""

from __future__ import annotations

import corpus_pipeline
from railyard.llm.tables import read_corpus_table


def test_stages_keep_the_columns_and_store_all_that_is_left(spark, sf0001, tmp_path):
    docs = read_corpus_table(spark, sf0001, "documents")
    columns = docs.columns
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf0001)
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        counts.append(docs.count())
        assert name == "token_files" or docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert counts[5] == counts[4]
    assert docs.selectExpr("sum(n_tokens) = max(start + n_tokens)").first()[0]
