"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

from creditflow.llm.decontaminate import find_passages, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def found_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    text = found_words(text)
    hit, found = set(), set()
    for item, passage in items:
        passage = found_words(passage)
        n = min(10, len(passage))
        for k in range(len(passage) - n + 1) if n else ():
            for at in range(len(text) - n + 1):
                if text[at : at + n] == passage[k : k + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(text), len(hit), sorted(found)


def test_matches_plain_search(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("a b c the of Über x1".split())
    items = [(k, " ".join(word() for _ in range(rng.choice([0, 1, 3, 9, 10, 11, 30])))) for k in range(40)] + [(7, "The  of; THE"), (50, None)]
    items = [x for x in items if len(found_words(x[1])) not in (1,)] + [(60, "x1")]
    rows = []
    for k in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60)))]
        if k % 2:
            parts += ["\n" + (rng.choice(items)[1] or "").upper(), "tail unknownword a b"]
        rows.append((k, ". ".join(parts)))
    rows += [(100, None), (101, ""), (102, "..."), (102, items[3][1])]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.row.doc_id, r.row.text or "", r.n_words, r.n_hit, r["items"]) for r in find_passages(docs, benchmark).collect())
    assert found == sorted((k, t or "", *expected(t, items)) for k, t in rows)


def test_passages_are_cut_out(spark):
    docs = spark.createDataFrame([("Keep this. one two three, FOUR! And this.", 1), (None, 2)], "text string, hits int")
    benchmark = spark.createDataFrame([("q", "One two three four")], "item_id string, text string")
    assert [tuple(r) for r in without_passages(docs, benchmark).collect()] == [("Keep this. ! And this.", 1), (None, 2)]
    assert [tuple(r) for r in without_passages(docs, benchmark.limit(0)).collect()] == [tuple(r) for r in docs.collect()]
    assert without_passages(docs.limit(0), benchmark).count() == 0
