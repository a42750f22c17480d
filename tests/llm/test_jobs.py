"""The ready-made jobs and the corpus pipeline over small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from creditflow.llm import jobs

JOBS = [
    jobs.near_duplicate_groups, jobs.document_languages, jobs.benchmark_passages, jobs.personal_data, jobs.word_piece_counts,
    jobs.piece_encoding, jobs.repeated_strings, jobs.repeated_passages, jobs.quality_verdicts, jobs.fingerprint_groups,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_one_row_for_each_document(spark, small_dir, job):
    found = [r.doc_id for r in job(spark, small_dir).select("doc_id").collect()]
    assert sorted(found) == sorted(r.doc_id for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id").collect())


def test_one_row_for_each_page(spark, small_dir):
    found = jobs.page_main_text(spark, small_dir).collect()
    assert len({r.page_id for r in found}) == len(found) and all(r.n_chars == len(r.text) > 0 for r in found)


def test_pipeline_keeps_columns_until_the_last_stage(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0), (-3, "12", "en", "s", 2)], docs.schema)
    source, count = docs, docs.count()
    docs = docs.union(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == source.columns, name
    kept = docs.collect()
    assert 0.5 * count < len(kept) <= count and all(r.doc_id >= 0 and r.n_chars == len(r.text) for r in kept)
    last = corpus_pipeline.run(spark, small_dir)
    assert last.columns == [*source.columns, "piece_ids"] and last.count() == len(kept)
