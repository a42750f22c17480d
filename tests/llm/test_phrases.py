"""Collocations against a plain version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from creditflow.llm.phrases import Trie, collocations, score_of


def plain_collocations(rows, min_count, top):
    counts, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(found)
            counts.update((lang, *found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    contained = Counter()
    for (lang, *longer), f in candidates.items():
        for k in range(2, len(longer)):
            for i in range(len(longer) - k + 1):
                key = (lang, *longer[i : i + k])
                contained[key] = max(contained[key], f)
    results = {}
    for p, a in candidates.items():
        if 100 * contained[p] < 80 * a:
            cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            results.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, n[lang], -score)
            for lang, found in results.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


def made_up_rows():
    """Invented texts over few words, with set phrases, odd spacing, nulls and one text of over two megabytes."""
    rng = random.Random(9)
    words = ["The", "cat", "sat", "on", "ünï", "mat", "x"]
    rows = [(None, "en"), ("", None), (" \t.,", "de"), ("New York City Hall " * 120_000, "fr")]
    for _ in range(150):
        parts = [rng.choice([*words, "new york", "New York City", "as well as", "of the same kind"]) for _ in range(60)]
        rows.append(("".join(p + rng.choice([" ", " ", "\t ", ", ", "\n", "."]) for p in parts), rng.choice(["en", "en", "de", None])))
    return rows


@pytest.mark.parametrize("trie_phrases", [2_000_000, 40])
def test_counts_scores_and_ranks(spark, trie_phrases):
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, "text string, lang string").repartition(3), min_count=12, top=40, trie_phrases=trie_phrases)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 12, 40)


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(2)
    phrases = np.unique(rng.integers(1, 400, (5000, 3)).astype(np.uint64) ** 2, axis=0)
    phrases = np.concatenate([phrases, np.stack([np.full(300, 1), np.arange(1, 301) ** 2, np.full(300, 4)], axis=1).astype(np.uint64)])
    tokens = np.concatenate([phrases.ravel(), rng.integers(0, 400, 20_000).astype(np.uint64) ** 2])
    wanted = {tuple(p) for p in phrases.tolist()}
    assert Trie(phrases).accepted(tokens, 3).tolist() == [tuple(t) in wanted for t in np.lib.stride_tricks.sliding_window_view(tokens, 3).tolist()]


def test_words_with_many_followers_need_little_room():
    """Forty words are each followed by two thousand others out of fifty thousand."""
    rng = np.random.default_rng(5)
    pairs = np.stack([np.repeat(np.arange(1, 41), 2000), rng.integers(1, 50_000, 80_000)], axis=1).astype(np.uint64)
    trie = Trie(pairs)
    assert trie.accepted(pairs.ravel(), 2)[::2].all() and len(trie.base) < 40 * len(pairs)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 4_611_686_018_427_387_904, 4_611_686_018_427_387_907, 4_611_686_018_427_387_905
    row = spark.range(1).selectExpr(f"{a}L as a", f"{l}L as l", f"{r}L as r").select(score_of("a", "l", "r")).first()
    assert row[0] == 2_000_000 * a // (l + r) == 999_999


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
