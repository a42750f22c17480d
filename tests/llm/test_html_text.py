"""Main text of pages: held-out accuracy, given pages, and odd markup.  All pages built here are made up for the tests."""

from __future__ import annotations

import html
import os
import re

import pytest

from creditflow.llm.html_text import extract_main_text, main_text, read_blocks, train, training_pages


@pytest.fixture(scope="module")
def model():
    return train(training_pages())


def test_held_out_pages(model):
    pages = training_pages(200, seed=99)
    pairs = [(a, b) for blocks, labels in pages for a, b in zip(labels, model.decode(blocks))]
    assert sum(a == b for a, b in pairs) >= 0.98 * len(pairs)


def test_whole_articles_of_real_pages(spark, model, tables_dir):
    pages = spark.read.parquet(os.path.join(tables_dir, "pages.parquet"))
    source = {r.page_id: r.html for r in pages.collect()}
    for row in extract_main_text(pages, model).collect():
        article = re.search(r"<article>(.*?)</article>", source[row.row.page_id], re.DOTALL)[1]
        parts = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article.replace("<br>", " ")))
        assert row.text == "\n\n".join(" ".join(html.unescape(p).split()) for p in parts if p.strip())


def test_layouts(model):
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script><style>p{}</style></head><body>
        <header class="site-header"><a href="/">Home</a></header><div class="cookie-notice">We use cookies, accept all of them now please.</div>
        <div class="content"><h1>Head &amp; tail</h1><p>First <b>bold</b>
        line.<p>Second &eacute;.<!-- <p>no</p> --><div class="ad">Buy this great thing today, it is cheap.</div><p>Third.</p></div>
        <form class="newsletter">Sign up here.</form><section class="comments"><p>I liked reading this very much.</p></section><footer>&copy; X</footer>"""
    assert main_text(page, model) == "Head & tail\n\nFirst bold line.\n\nSecond é.\n\nThird."


def test_odd_pages(spark, model):
    pages = spark.createDataFrame([(None, 1), ("", 2), ("<", 3), ("<p", 4), ("<!-- ", 5), ("<a b='" * 20_000, 6), ("</p></p>", 7)], "html string, text int")
    found = extract_main_text(pages, model)
    assert [r.row.text for r in found.collect()] == [1, 2, 3, 4, 5, 6, 7]
    assert {r.text for r in found.where("row.text in (1, 2, 5, 7)").collect()} == {""}
    assert extract_main_text(pages.limit(0), model).count() == 0
    assert [b.text for b in read_blocks("a<p>b<p>c")] == ["a", "b", "c"]
