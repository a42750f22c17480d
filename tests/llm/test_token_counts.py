"""Word-piece counts against a greedy split that tries every length."""

from __future__ import annotations

import random

from creditflow.llm.token_counts import LongestMatch, count_tokens


def greedy(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        count += 1 if size else len(word[0].encode())
        word = word[max(1, size) :]
    return count


def test_counts_match_greedy_split():
    rng = random.Random(4)
    for _ in range(300):
        word = lambda n: "".join(rng.choice("abé") for _ in range(rng.randint(1, n)))
        pieces = {word(6) for _ in range(rng.randint(1, 25))}
        automaton = LongestMatch(pieces)
        for _ in range(60):
            text = word(20) + rng.choice(["", "🙂", "x" + word(4)])
            assert automaton.count(text) == greedy(text, pieces), (text, pieces)


def test_table(spark):
    docs = spark.createDataFrame([("un able\n\tunable", 1), (None, 2), ("", 3), ("  ", 4), ("un" * 9000, 5)], "text string, n_tokens int")
    found = count_tokens(docs, ["▁un", "able", "un", "▁"])
    assert [(r.row.n_tokens, r.n_words, r.n_tokens) for r in found.collect()] == [(1, 3, 5), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 1, 9000)]
    assert count_tokens(docs.limit(0), ["a"]).count() == 0
