"""The whole pipeline over the smallest tables with odd rows among them."""

from __future__ import annotations

import corpus_pipeline
from ledgerlens.sources.tables import read_table

from .rows import prose


def test_stages_keep_the_columns_of_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "src0", 0)], docs.schema)
    docs, columns = docs.limit(200).union(odd), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test-stage")
        assert docs.columns == columns, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_near_copies_are_dropped_by_row(spark, sf001):
    texts = [prose(1, 80), prose(2, 80)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[0]), (1, texts[0]), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, texts[0]), (2, texts[1]), (3, None)], key=str)
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), sf001).count() == 0
