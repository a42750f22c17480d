"""Near-duplicate groups against every pair compared on its full shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from creditflow.llm.near_dups import BLOCK, CUTS, HUBS, _placed, _rare_shingles, near_duplicates, without_near_duplicates


def made_up_texts():
    """Invented word salad: originals, edited copies, a star of distant copies, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(1, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    hub = [word() for _ in range(150)]
    for _ in range(260):
        copy = list(hub)
        for k in rng.sample(range(150), 4):
            copy[k] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(hub), " ".join(hub).upper(), "", None, " \t\n", "one two", "ONE\ttwo", "one two three", "ünï cödé " * 3]
    rng.shuffle(texts)
    return texts


def expected(rows):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def test_groups_match_all_pairs(spark):
    rows = list(enumerate(made_up_texts(), 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == expected(rows)


def test_small_groups_on_one_template(spark):
    """Made-up pages: they share 70 words of 100, far below a link, and come in pairs of near copies or as many edited copies."""
    rng = random.Random(8)
    template = [f"t{k}" for k in range(70)]
    rows = []
    for group in range(1560):
        page = template + [f"g{group}w{k}" for k in range(30)]
        for copy in range(2 if group < 1500 else 40):
            words = list(page)
            for k in rng.sample(range(0, 100, 6), 2) if copy else []:
                words[k] = f"g{group}c{copy}k{k}"
            rows.append((len(rows), " ".join(words), group))
    first = {}
    for i, _, group in rows:
        first.setdefault(group, i)
    docs = spark.createDataFrame(rows, "doc_id long, text string, page long")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: first[group] for i, _, group in rows}


def rare_keys(sets, common):
    rows = {"node": range(len(sets)), "size": [len(x) for x in sets], "region": [7] * len(sets), "shingles": [np.array(sorted(x), np.uint64).tobytes() for x in sets], "common": [np.array(common, np.uint64).tobytes()] * len(sets)}
    found = next(_rare_shingles(iter([pa.RecordBatch.from_pydict(rows)]))).to_pylist()
    return [(set(r["rarest"]), set(r["rarest"]) | set(r["rare"])) for r in found]


def test_linked_sets_meet_over_a_rare_shingle():
    rng = random.Random(3)
    common = rng.sample(range(1000), 300)
    linked = 0
    for _ in range(2000):
        longer = set(rng.sample(range(1000), rng.randint(1, 90)))
        shorter = set(rng.sample(sorted(longer), rng.randint(3 * len(longer) // 4, len(longer)))) | set(rng.sample(range(1000), rng.randint(0, 9)))
        shorter, longer = sorted((shorter, longer), key=len)
        if shorter and 100 * len(shorter & longer) >= 75 * len(shorter | longer):
            linked += 1
            (rarest, _), (_, rare) = rare_keys([shorter, longer], common)
            assert rarest & rare
    assert linked > 500


def test_pages_of_one_template_do_not_meet():
    pages = [set(range(400)) | {1000 * k + i for i in range(100)} for k in range(1, 40)]
    keys = rare_keys(pages, list(range(400)))
    assert not any(keys[a][0] & keys[b][1] for a in range(39) for b in range(39) if a != b)


def test_texts_without_a_place_are_spread_over_blocks(spark):
    places = [f"cast(null as long) as place{k}" for k in range(CUTS)]
    members = spark.range(20 * BLOCK).selectExpr("id as node", "0L as component", "1L as votes", "true as large", f"{20 * BLOCK}L as texts", *places)
    sizes = [r["count"] for r in _placed(members).groupBy("block").count().collect()]
    assert sum(sizes) >= 20 * BLOCK and max(sizes) <= 2 * BLOCK + HUBS


def test_one_row_of_each_group_stays_with_its_columns(spark):
    text = "a b c d e f g h"
    rows = [(1, text, 5), (1, text, 5), (2, text, 6), (3, None, 7), (None, "x y", 8), (4, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_key int")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.where("doc_id is not null").collect()) == [(1, text, 5), (3, None, 7), (4, "", 9)]
    assert kept.where("doc_id is null").count() == 1


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
