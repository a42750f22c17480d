"""Languages predicted for texts that were not learned from."""

from __future__ import annotations

import os

from creditflow.llm.langid import UNKNOWN, held_out, in_known_language, learn_profiles, predict_language


def test_held_out_accuracy(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    profiles = learn_profiles(docs.where(~held_out()))
    unseen = predict_language(docs.where(held_out()), profiles).select("row.lang", "lang_pred").collect()
    assert len(unseen) > 100 and sum(r.lang == r.lang_pred for r in unseen) >= 0.98 * len(unseen)


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "", None), (5, "12 !?", "de"), (6, "the dog", None), (7, "你好", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    profiles = learn_profiles(docs)
    found = {r.row.doc_id: (r.lang_pred, r.score) for r in predict_language(docs, profiles).collect()}
    assert {k: v[0] for k, v in found.items() if k != 7} == {1: "en", 2: "de", 3: UNKNOWN, 4: UNKNOWN, 5: UNKNOWN, 6: "en"}
    assert all(0 <= score <= 1 for _, score in found.values()) and found[7][1] == 0 == found[3][1]
    assert {r.lang_pred for r in predict_language(docs, {}).collect()} == {UNKNOWN}
    assert learn_profiles(docs.limit(0)) == {} and predict_language(docs.limit(0), profiles).count() == 0
    assert in_known_language(docs).columns == docs.columns


def test_languages_with_many_copies_of_one_text_are_learned(spark):
    copies = spark.range(120_000).selectExpr("element_at(array('en', 'de', 'fr'), cast(id % 3 + 1 as int)) as lang")
    docs = copies.selectExpr("lang", "concat('text in ', lang) as text")
    assert sorted(learn_profiles(docs)) == ["de", "en", "fr"]
