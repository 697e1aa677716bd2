"""The stages in order: what each drops, and that clean documents reach the end whole."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect_in_order(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, corpus_pipeline.materialize(stage(spark, kept, sf01), "stage")
        assert set(before.columns) <= set(kept.columns)
        assert kept.join(before, "doc_id", "left_anti").count() == 0
        assert kept.count() > 0.6 * before.count(), name
        assert (kept.columns == docs.columns) == (name != "tokenization")
    assert kept.where("size(token_ids) = 0 and length(trim(text)) > 0").count() == 0


def test_odd_rows_and_clashing_columns_pass_every_stage(spark, sf001, odd_documents):
    for rows in (odd_documents, odd_documents.limit(0)):
        kept = rows
        for _, stage in corpus_pipeline.STAGES:
            kept = corpus_pipeline.materialize(stage(spark, kept, sf001), "stage")
        assert kept.columns == [*odd_documents.columns, "token_ids"]
