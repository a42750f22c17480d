"""Passages of 35 words or more that occur more than once, found by difference-cover anchors.

Within each document, anchors of 15 words are hashed only where the word's number
modulo 21 is in a difference cover.  Every distance between two numbers modulo 21
occurs in the cover, so any two equal windows of 35 words contain an equal anchor
at the same offset.  Only windows around anchors that occur elsewhere are then
compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.matches import among, compared, covered, elsewhere, found_in
from creditflow.llm.textblocks import BLOCK_BYTES, Hashes, apart, blocks, grams, kind_of, row_of, words

WINDOW = 35
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
ANCHOR = WINDOW - PERIOD + 1


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words as (starts, ends, hashes, first word of each text, text of each word, words left in its text)."""
    starts, ends, first = words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return starts, ends, Hashes(data).of(starts, ends), first, text, first[text + 1] - np.arange(len(starts))


def _anchors(hashes: np.ndarray, first: np.ndarray, text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every anchor."""
    at = np.flatnonzero(np.isin((np.arange(len(text)) - first[text]) % PERIOD, COVER) & (left >= ANCHOR))
    return at, grams(hashes, ANCHOR)[at]


def _anchor_entries(data, offsets, ids, _found):
    _, _, hashes, first, text, left = _split(data, offsets)
    at, anchors = _anchors(hashes, first, text, left)
    return anchors, anchors, ids[text[at]]


def _window_entries(data, offsets, ids, found):
    _, _, hashes, first, text, left = _split(data, offsets)
    at, anchors = _anchors(hashes, first, text, left)
    shared = np.zeros(len(at), bool)
    for doc in [k for k, x in enumerate(found) if len(x)]:
        a, b = np.searchsorted(at, [first[doc], first[doc + 1]])
        shared[a:b] = among(anchors[a:b], found[doc])
    near = covered(np.maximum(at[shared] - PERIOD + 1, first[text[at[shared]]]), PERIOD, len(text))
    start = np.flatnonzero(near & (left >= WINDOW))
    windows = grams(hashes, WINDOW)[start]
    return windows, windows, ids[text[start]]


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a window of 35 words whose sequence also starts
    anywhere else, the same document included; every occurrence goes.
    ``kept_text`` holds the other words, joined by one space.  Ids are integers; a
    null id is one like any other, rows may share ids, and a null text has no words.
    """
    number = F.coalesce(F.col("rest").getField(doc_id).cast("long"), F.lit(-(2**63)))
    plain = apart(docs, text).select(number.alias("id"), "text", "rest")
    anchors = compared(plain.select("id", "text"), _anchor_entries, elsewhere, BLOCK_BYTES)
    # Both joins read the same columns, so that Spark shuffles the texts once.
    windows = compared(plain.join(anchors, "id", "left"), _window_entries, elsewhere, BLOCK_BYTES)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                starts, ends, hashes, first, _, _ = _split(data, offsets)
                runs, raw = grams(hashes, WINDOW), data.tobytes()
                removed, kept = [], []
                for doc, found in enumerate(found_in(part.column("found"))):
                    a, b = first[doc], first[doc + 1]
                    gone = covered(np.flatnonzero(among(runs[a : max(a, b - WINDOW + 1)], found)), WINDOW, b - a)
                    stay = np.flatnonzero(~gone) + a
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([raw[x:y] for x, y in zip(starts[stay].tolist(), ends[stay].tolist())]).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("rest"), part.column("text"), pa.array(np.diff(first)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["rest", "text", "n_words", "n_removed", "kept_text"])

    joined = plain.join(windows, "id", "left")
    found = joined.mapInArrow(cut, f"{kind_of(plain, 'rest', 'text')}, n_words long, n_removed long, kept_text string")
    return found.select(row_of(docs, text), "n_words", "n_removed", "kept_text")
