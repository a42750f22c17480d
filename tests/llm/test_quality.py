"""Quality figures against plain Python over real and odd texts."""

from __future__ import annotations

import os
import re
from collections import defaultdict

from creditflow.llm.quality import judge


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = defaultdict(list)
    for k in range(len(words) - 4):
        windows[tuple(words[k : k + 5])].append(k)
    repeated = len({j for places in windows.values() if len(places) > 1 for k in places for j in range(k, k + 5)})
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed


def test_figures_match_plain_python(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, " \n\x0b\n"), (-4, "a b c d e " * 9), (-5, "a a a a a a a"), (-6, "x\ny\nx\r\nx\n\n\nx"), (-7, "ü🙂 #<>| " * 4), (-8, "w" * 20_000)]
    docs = docs.union(spark.createDataFrame(odd, "doc_id long, text string"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in judge(docs).collect():
        assert tuple(row[c] for c in columns) == expected(row.row.text), row.row.text
        assert not (row.kept and row.base_failed)


def test_no_python_on_executors_and_limits(spark):
    good = "the plan of the day is to walk in the park with a friend and talk"
    docs = spark.createDataFrame([(1, good), (2, good.replace(" ", " ### ")), (3, "xq zzk " + " ".join(f"w{k}x" for k in range(150)))], "n_words int, text string")
    found = judge(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert {r.row.n_words: r.kept for r in found.collect()} == {1: True, 2: False, 3: False}
    assert judge(docs.limit(0)).count() == 0
