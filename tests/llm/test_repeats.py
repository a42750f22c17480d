"""Repeated strings and word passages against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from creditflow.llm.repeated_words import without_repeated_passages
from creditflow.llm.repeats import without_repeated_strings


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.choice([8, 12, 34, 35, 36, 60, 150]))) for _ in range(12)]
    rows = []
    for k in range(90):
        parts = []
        for _ in range(rng.randint(0, 4)):
            parts.append(" ".join(word() for _ in range(rng.randint(0, 30))))
            if rng.random() < 0.7:
                passage = rng.choice(passages).split(" ")
                a = rng.randint(0, len(passage) // 3)
                parts.append(" ".join(passage[a : len(passage) - rng.randint(0, 3)]))
        rows.append((rng.randint(0, 200), rng.choice([" ", "\n"]).join(parts)))
    rows += [(1, None), (2, ""), (3, "x"), (4, "a" * 400), (5, "a" * 70), (6, "ab " * 300), (7, "ab " * 50), rows[5], rows[5], (None, rows[9][1])]
    rng.shuffle(rows)
    return rows


def kept_bytes(rows):
    order = lambda i: -1 if i is None else i
    first = {}
    for i, t in rows:
        raw = (t or "").encode()
        for k in range(len(raw) - 49):
            first[raw[k : k + 50]] = min(order(i), first.get(raw[k : k + 50], 10**9))
    for i, t in rows:
        raw, gone = (t or "").encode(), set()
        for k in range(len(raw) - 49):
            if first[raw[k : k + 50]] < order(i):
                gone.update(range(k, k + 50))
        spans = sum(k - 1 not in gone for k in gone)
        yield str(i), t or "", len(raw), len(gone), spans, bytes(b for k, b in enumerate(raw) if k not in gone)


def kept_words(rows):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[k : k + 35]) for w in split for k in range(len(w) - 34))
    for (i, t), w in zip(rows, split):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        yield str(i), t or "", len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("seed", [1, 2])
def test_match_plain_search(spark, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, found int").repartition(5)
    found = [(str(r.row.doc_id), r.row.text or "", r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in without_repeated_strings(docs).collect()]
    assert sorted(found) == sorted(kept_bytes(rows))
    found = [(str(r.row.doc_id), r.row.text or "", r.n_words, r.n_removed, r.kept_text) for r in without_repeated_passages(docs).collect()]
    assert sorted(found) == sorted(kept_words(rows))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_strings(docs).count() == without_repeated_passages(docs).count() == 0
