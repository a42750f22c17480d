"""Fingerprints and their groups against a plain version that compares all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from creditflow.llm.simhash import close_pairs, fingerprint_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    """Made-up word salad with copies that differ in single words."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "One two", "one two\x0bthree", "ünï cödé   x y", "a a a a a a a"]
    for _ in range(30):
        base = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(3, 300))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "Changed"
            texts.append(rng.choice([" ", "\n"]).join(copy))
    texts += texts[8:20]
    rows = list(enumerate(texts, 5))
    marks = {i: plain_fingerprint(t) for i, t in rows}
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in marks:
        for j in marks:
            if j < i and (marks[i] ^ marks[j]).bit_count() <= 3:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (marks[i], find(i)) for i in marks}


def test_every_pair_within_three_bits_is_found(spark):
    rng = random.Random(4)
    values = {0, -1, 1, -(2**63)}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            near = value
            for k in rng.sample(range(64), rng.randint(0, 4)):
                near ^= 1 << k
            values.add(near - 2**64 if near >= 2**63 else near)
    found = close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(sorted(p)) for p in found} == expected and len(expected) > 100


def test_a_very_long_text(spark):
    text = " ".join(f"so it{k % 7} goes on and" for k in range(25_000))
    found = fingerprint_groups(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")).collect()
    assert {(r.fingerprint % 2**64, r.component_id) for r in found} == {(plain_fingerprint(text), 1)}


def test_empty_table(spark):
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
