"""The whole pipeline on the smallest tables, and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from reelrank.llm import jobs


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    left = docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001).cache()
        assert after.columns == docs.columns and {r.doc_id for r in after.select("doc_id").collect()} <= set(texts)
        assert after.count() == left if name == "line dedup" else after.count() < left, name
        docs, left = after, after.count()
    done = corpus_pipeline.run(spark, sf0001)
    assert done.columns == [*docs.columns, "pieces"] and done.count() == left


def test_stages_take_odd_rows(spark, sf0001):
    docs = spark.createDataFrame([(None, None, None, None, None, 1), (1, "", "en", "a", 0, 2), (1, "", "en", "a", 0, 2), (2, "x " * 50, None, None, 100, 3)],
                                 "doc_id long, text string, lang string, source string, n_chars long, line int")
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert set(frame.columns) <= set(stage(spark, frame, sf0001).columns)
            stage(spark, frame, sf0001).collect()


def test_jobs_return_one_row_for_each_document(spark, sf0001):
    n = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
    for job in (jobs.near_duplicate_groups, jobs.document_languages, jobs.document_quality, jobs.domain_scores, jobs.benchmark_overlap,
                jobs.document_pieces, jobs.token_sequences, jobs.common_lines_removed):
        rows = job(spark, sf0001).collect()
        assert len(rows) == len({r.doc_id for r in rows}) == n, job.__name__
    assert sum(r.n_docs for r in jobs.token_totals(spark, sf0001).collect()) == n
    assert jobs.training_conversations(spark, sf0001).count() > 0
