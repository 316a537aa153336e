"""All stages in a row, on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_dedup_by_similarity import groups_of_four


def test_stages_on_odd_and_empty_tables(spark, odd_docs, no_docs, tmp_path):
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 9)], "doc_id long, quality int")
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        folder = f"{tmp_path}/{name}"
        docs.selectExpr("*", "source as lang", "char_length(text) as n_chars").write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        packed = corpus_pipeline.run(spark, folder)
        assert {"doc_id", "text", "bucket", "batch", "place"} <= set(packed.columns)
        ids = [r["doc_id"] for r in packed.collect()]
        assert len(ids) <= docs.count() and set(ids) <= {r["doc_id"] for r in docs.collect()}
        # Of two texts with the same words, one stays at most.
        assert len({1, 2} & set(ids)) <= 1 and ids.count(2) <= 2


def test_one_text_of_each_group_stays(spark):
    docs = spark.createDataFrame(groups_of_four(), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == list(range(0, 200, 4))
