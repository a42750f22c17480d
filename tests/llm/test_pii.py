"""Personal data against plain regular expressions, and disguised spellings.  All identifiers are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from creditflow.llm.pii import all_spans, find_personal_data, plain_spans, without_personal_data


def expected(text):
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def test_plain_spans_match_the_patterns():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "x.org", ".", "-", " ", "12", "255", "256", "0007", "1.2.3.4", "+49", "4111 1111 1111 1111", "4111-1111-1111-1112", "(0)", "é", "\n", "_", "%"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert plain_spans(text) == expected(text), text


@pytest.mark.parametrize(("text", "kind", "source"), [
    ("write to jane [at] example [dot] org now", "email", "jane [at] example [dot] org"),
    ("write to jane.doe at mail dot example dot com.", "email", "jane.doe at mail dot example dot com"),
    ("write to jane.doe at example.com today", "email", "jane.doe at example.com"),
    ("write to jane at firma.ch today", "email", "jane at firma.ch"),
    ("it is jane_d at firma.ch today", "email", "jane_d at firma.ch"),
    ("escribe a juan at correo dot es, gracias", "email", "juan at correo dot es"),
    ("write to jane at startup dot ai", "email", "jane at startup dot ai"),
    ("write to jane@lab dot museum", "email", "jane@lab dot museum"),
    ("host 192 dot 168 dot 0 dot 12 is down", "ip", "192 dot 168 dot 0 dot 12"),
    ("write to jаne@exаmple.com, please", "email", "jаne@exаmple.com"),
    ("write to ja​ne@example.org, please", "email", "ja​ne@example.org"),
    ("call plus four nine three zero one two three four five today", "phone", "plus four nine three zero one two three four five"),
    ("host １０.0.0.７ is down", "ip", "１０.0.0.７"),
    ("card four one one one one one one one one one one one one one one one ok", "card", "four" + " one" * 15),
])
def test_disguised_spans_map_back(text, kind, source):
    plain, spans = all_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans if (k, a, b) not in plain and k == kind] == [(kind, source)]


@pytest.mark.parametrize("text", ["", "look at the dot on the map", "one two three", "Привет, мир: около дома", "meet at noon. A dot.", "look at example.com, version 3 dot 5",
    "Sign up at example.com", "Shop at amazon.com", "He works at booking.com", "We arrived at home.It was late", "The top 5 at example.com", "Contact us at example.com",
    "Sales, e.g. at example.com", "Visit us at example dot com", "x" * 50_000, "1 " * 20_000])
def test_clean_texts_stay(text):
    assert all_spans(text) == ([], [])


def test_masking_keeps_columns(spark):
    docs = spark.createDataFrame([(1, "mail a@b.org or a [at] b [dot] org", "x"), (2, None, "y"), (2, "", "z")], "id int, text string, spans string")
    assert [tuple(r) for r in without_personal_data(docs).collect()] == [(1, "mail [email] or [email]", "x"), (2, None, "y"), (2, "", "z")]
    assert find_personal_data(docs.limit(0)).count() == 0
