"""Main text of web pages, by a linear-chain conditional random field over their text blocks.

A page is read as a sequence of leaf blocks: the text between two block-level
tags.  Each block has features from its ancestors (tags, words of their class
and id) and from its text (length, links, closing punctuation).  The field scores
each block and each pair of neighbours, and Viterbi decoding picks the best
labelling of the page.  It is trained on labelled pages, see ``training_pages``.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^'\">])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_SELF = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())


@dataclass
class Block:
    """Text between two block-level tags, and the features that describe it."""

    text: str
    features: list[str]


def _described(parts: list[str], linked: int, ancestors: list[tuple[str, list[str]]]) -> Block | None:
    text = " ".join("".join(parts).split())
    if not text:
        return None
    size = len(text)
    features = {"any", f"tag:{ancestors[-1][0] if ancestors else ''}", f"size:{min(8, size.bit_length())}", f"links:{4 * min(linked, size) // size}"}
    features.add("closed" if text[-1] in ".!?…\"'”»" else "unclosed")
    for tag, names in ancestors:
        features.add(f"in:{tag}")
        features.update(names)
    return Block(text, sorted(features))


def read_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order; scripts, styles, markup and comments in it are left out."""
    blocks: list[Block] = []
    open_: list[tuple[str, list[str]]] = []
    parts: list[str] = []
    linked = in_link = last = 0

    def finish() -> None:
        nonlocal linked
        block = _described(parts, linked, open_)
        if block:
            blocks.append(block)
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        if m.start() > last:
            piece = html.unescape(page[last : m.start()])
            parts.append(piece)
            linked += len(piece) * (in_link > 0)
        last = m.end()
        if not m[3]:
            continue
        tag, closing = m[3].lower(), m[2]
        if tag == "a":
            in_link = 0 if closing else 1
        if tag == "br":
            parts.append(" ")
        if tag in _INLINE or tag == "br":
            continue
        finish()
        if closing:
            at = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == tag), None)
            if at is not None:
                del open_[at:]
                in_link = 0
        elif tag not in _VOID:
            if open_ and (open_[-1][0] == "p" or open_[-1][0] == tag and tag in _CLOSED_BY_SELF):
                open_.pop()
            names = [f"name:{w.lower()}" for n in _NAMES.findall(m[4] or "") for w in _WORDS.findall(" ".join(n))]
            open_.append((tag, names))
    parts.append(html.unescape(page[last:]))
    finish()
    return blocks


@dataclass
class TextField:
    """Weights of a two-label linear chain; label 1 is main text and label 0 scores nothing by itself."""

    weights: dict[str, float] = field(default_factory=dict)
    moves: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0, 0.0])

    def scores(self, blocks: list[Block]) -> list[float]:
        get = self.weights.get
        return [sum([get(f, 0.0) for f in b.features]) for b in blocks]

    def decode(self, blocks: list[Block]) -> list[int]:
        """The best labelling; ties go to main text."""
        if not blocks:
            return []
        m00, m01, m10, m11 = self.moves
        scores = self.scores(blocks)
        off, on, back = 0.0, scores[0], []
        for score in scores[1:]:
            back.append((int(on + m10 >= off + m00), int(on + m11 >= off + m01)))
            off, on = max(on + m10, off + m00), max(on + m11, off + m01) + score
        labels = [int(on >= off)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def _expected(self, scores: list[float]) -> tuple[list[float], list[float]]:
        """Chance of label 1 at each block, and expected number of each move."""
        moves = self.moves
        plus = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        ahead = [(0.0, scores[0])]
        for s in scores[1:]:
            a, b = ahead[-1]
            ahead.append((plus(a + moves[0], b + moves[2]), plus(a + moves[1], b + moves[3]) + s))
        after = [(0.0, 0.0)]
        for s in reversed(scores[1:]):
            a, b = after[-1]
            after.append((plus(moves[0] + a, moves[1] + s + b), plus(moves[2] + a, moves[3] + s + b)))
        after.reverse()
        total = plus(*ahead[-1])
        chances = [math.exp(a[1] + b[1] - total) for a, b in zip(ahead, after)]
        counts = [0.0] * 4
        for k, s in enumerate(scores[1:]):
            for i in (0, 1):
                for j in (0, 1):
                    counts[2 * i + j] += math.exp(ahead[k][i] + moves[2 * i + j] + s * j + after[k + 1][j] - total)
        return chances, counts


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 25, rate: float = 0.3, decay: float = 1e-4) -> TextField:
    """Fit a field to labelled pages by stochastic gradient steps on their likelihood."""
    model, seen = TextField(defaultdict(float)), defaultdict(float)
    rng = random.Random(0)
    pages = [p for p in pages if p[0]]
    for _ in range(rounds):
        rng.shuffle(pages)
        for blocks, labels in pages:
            chances, counts = model._expected(model.scores(blocks))
            step: dict = defaultdict(float)
            for block, label, chance in zip(blocks, labels, chances):
                for f in block.features:
                    step[f] += label - chance
            for a, b in zip(labels, labels[1:]):
                counts[2 * a + b] -= 1
            for k, c in enumerate(counts):
                seen[k] += c * c
                model.moves[k] -= rate * (c + decay * model.moves[k]) / math.sqrt(1 + seen[k])
            for f, g in step.items():
                seen[f] += g * g
                model.weights[f] += rate * (g - decay * model.weights[f]) / math.sqrt(1 + seen[f])
    model.weights = dict(model.weights)
    return model


# Containers of main text and of everything else, as they are common on news, blog and shop pages.
_MAIN = ["article", "main", 'div class="content"', 'div class="post-body"', 'div class="entry-content"', 'section class="story"', 'div id="article-text"', 'div role="main"']
_OTHER = [
    "nav", 'div class="menu"', 'ul class="navigation"', "header", 'div class="site-header"', "footer", 'div id="footer"', "aside", 'div class="sidebar"',
    'div class="ad"', 'div class="ads banner"', 'div class="advert sponsored"', 'div class="cookie-notice"', 'div class="notice consent"', "form", 'form class="newsletter signup"',
    'section class="comments"', 'div id="comments"', 'div class="comment reader"', 'div class="related"', 'div class="share social"', 'div class="promo"', 'div class="breadcrumb"',
]


def training_pages(count: int = 400, seed: int = 1) -> list[tuple[list[Block], list[int]]]:
    """Labelled pages composed from common layouts and made-up words.

    Boilerplate stands before, after and inside the main text, and any of them can
    be short or long, so that the model learns from layout first.
    """
    rng = random.Random(seed)
    aside = "\ue000"  # starts every sentence that is not main text
    word = lambda: "".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(1, 9)))
    sentence = lambda mark: mark + " ".join(word() for _ in range(int(rng.paretovariate(0.8)) % 80 + 1)) + rng.choice(["", ".", ".", ".", "!", "?"])
    plain = lambda mark: "".join(f"<{t}>{sentence(mark)}</{t}>" for t in rng.choices(["p", "p", "p", "h2", "li", "div", "blockquote", "td"], k=rng.randint(1, 6)))
    links = lambda mark: "".join(f'<li><a href="/">{sentence(mark)}</a></li>' for _ in range(rng.randint(1, 7)))

    def other() -> str:
        tag = rng.choice(_OTHER)
        return f"<{tag}>{rng.choice([links, plain, sentence])(aside)}</{tag.split()[0]}>"

    pages = []
    for _ in range(count):
        tag = rng.choice(_MAIN)
        inside = "".join(rng.choice([plain(""), plain(""), plain(""), other()]) for _ in range(rng.randint(0, 5)))
        main = f"<{tag}><h1>{sentence('')}</h1>{inside}</{tag.split()[0]}>"
        around = [[other() for _ in range(rng.randint(0, 4))] for _ in range(2)]
        page = "".join([f"<head><title>{sentence(aside)}</title></head><body>", *around[0], main, *around[1], "</body>"])
        blocks = read_blocks(page)
        pages.append((blocks, [int(aside not in b.text) for b in blocks]))
    return pages


def main_text(page: str | None, model: TextField) -> str:
    """The blocks of main text, joined by an empty line; empty for a null page or one without main text."""
    blocks = read_blocks(page or "")
    return "\n\n".join([b.text for b, label in zip(blocks, model.decode(blocks)) if label])


def extract_main_text(pages: DataFrame, model: TextField | None = None, page: str = "html") -> DataFrame:
    """``pages`` in a struct ``row``, with the main text of each page in ``text``."""
    model = model or train(training_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x, model) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != page]).alias("row"), F.col(page).alias("html"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")
