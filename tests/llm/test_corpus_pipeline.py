"""The stages one after another on small real tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = corpus_pipeline.table(spark, sf001, "documents")
    columns, total = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf001), name.replace(" ", "_"))
        assert docs.columns == columns
    assert 0.5 * total < docs.count() < total
    name, pack = corpus_pipeline.STAGES[-1]
    placed = pack(spark, docs, sf001)
    assert placed.select("doc_id").distinct().count() == docs.count()


def test_empty_documents(spark, sf001):
    docs = corpus_pipeline.table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
