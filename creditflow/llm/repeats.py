"""Strings of 50 bytes or more that an earlier document holds too, found by prefix-free parsing.

A rolling hash of 24 bytes picks a trigger in every window of 50 bytes: the smallest
one.  Neighbouring windows with the same trigger form a phrase, and phrases
overlap by 49 bytes.  Equal windows have equal triggers, so texts that repeat each
other are parsed into the same phrases wherever they agree.

* The dictionary of distinct phrases keeps the smallest document id of each.  Any
  later document with the same phrase loses all its windows at once.
* Only triggers with several phrases, such as those at the ends of a repeated
  passage, need their windows looked at.  The windows are sorted by their hash, so
  that equal ones are neighbours and the smallest id comes first.  No suffix array
  is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.matches import Entries, among, compared, covered, found_in, in_smaller, starts_of
from creditflow.llm.textblocks import Hashes, apart, blocks, kind_of, row_of

WINDOW = 50
TRIGGER = 24
_BLOCK = 2_000_000
_SEVERAL = np.uint64(0)


def phrases(data: np.ndarray, offsets: np.ndarray, hashes: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, end of windows, trigger, text) of each phrase; texts shorter than a window have none."""
    count = max(0, len(data) - WINDOW + 1)
    low = np.arange(count + WINDOW - TRIGGER)
    low = hashes.of(low, low + TRIGGER) if count else np.zeros(0, np.uint64)
    width, wanted = 1, WINDOW - TRIGGER + 1
    while width < wanted and count:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = np.arange(count) + WINDOW <= offsets[text + 1]
    new = starts_of(low, text, inside) if count else inside
    first = np.flatnonzero(new)
    end = np.append(first[1:], count)
    fine = inside[first]
    return first[fine], end[fine], low[first[fine]], text[first[fine]]


def _phrase_entries(data, offsets, ids, _found):
    hashes = Hashes(data)
    first, end, trigger, text = phrases(data, offsets, hashes)
    whole = hashes.of(first, end + WINDOW - 1) | np.uint64(1)
    return trigger, whole, ids[text]


def _dictionary(entries: Entries) -> tuple[Entries, Entries]:
    """Phrases to answers: the hash if an earlier document has the phrase, its complement if its windows must be compared.

    A trigger found with several phrases leaves one open entry, with the hash ``_SEVERAL``.
    """
    keys, hashes, ids = entries
    order = np.lexsort((ids, hashes, keys))
    keys, hashes, ids = keys[order], hashes[order], ids[order]
    new = starts_of(keys, hashes)
    later = ids > (ids[new][np.cumsum(new) - 1] if len(ids) else ids)
    later &= hashes != _SEVERAL
    gone = keys[later], hashes[later], ids[later]
    keys, hashes, ids = keys[new], hashes[new], ids[new]
    trigger = starts_of(keys)
    group = np.cumsum(trigger) - 1
    several = (np.bincount(group, minlength=1)[group] > 1) if len(keys) else trigger
    several |= hashes == _SEVERAL
    compare = several & (hashes != _SEVERAL)
    rest = keys[trigger], np.where(several, _SEVERAL, hashes)[trigger], ids[trigger]
    answers = tuple(np.concatenate(x) for x in zip(gone, (keys[compare], ~hashes[compare], ids[compare])))
    return answers, rest


def _window_entries(data, offsets, ids, found):
    """Windows of the phrases to compare, apart from phrases that are gone as a whole."""
    hashes = Hashes(data)
    first, end, _, text = phrases(data, offsets, hashes)
    whole = hashes.of(first, end + WINDOW - 1) | np.uint64(1)
    compare = np.zeros(len(first), bool)
    for doc in [k for k, x in enumerate(found) if len(x)]:
        a, b = np.searchsorted(text, [doc, doc + 1])
        compare[a:b] = among(~whole[a:b], found[doc]) & ~among(whole[a:b], found[doc])
    size = (end - first)[compare]
    start = np.repeat(first[compare] - np.cumsum(size) + size, size) + np.arange(size.sum())
    windows = hashes.of(start, start + WINDOW) & ~np.uint64(1)
    return windows, windows, ids[np.repeat(text[compare], size)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, offsets in blocks(batch, "text", _BLOCK):
            hashes = Hashes(data)
            first, end, _, text = phrases(data, offsets, hashes)
            whole = hashes.of(first, end + WINDOW - 1) | np.uint64(1)
            removed, spans, kept = [], [], []
            for doc, (in_phrases, in_windows) in enumerate(zip(found_in(part.column("found")), found_in(part.column("windows")))):
                a, b = int(offsets[doc]), int(offsets[doc + 1])
                gone = np.zeros(b - a, bool)
                if (len(in_phrases) or len(in_windows)) and b - a >= WINDOW:
                    p, q = np.searchsorted(text, [doc, doc + 1])
                    start = np.arange(a, b - WINDOW + 1)
                    hit = among(hashes.of(start, start + WINDOW) & ~np.uint64(1), in_windows)
                    hit |= np.repeat(among(whole[p:q], in_phrases), end[p:q] - first[p:q])
                    gone = covered(np.flatnonzero(hit), WINDOW, b - a)
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(data[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("rest"), part.column("text"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["rest", "text", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def without_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    Each text is taken as UTF-8.  A byte goes if it lies in a string of 50 bytes
    that also starts in a document with a smaller id, so the first document keeps
    it.  ``n_spans`` counts the stretches removed.  Cuts may split a character,
    which is why the rest is binary.  Ids are integers, null before all others;
    rows that share an id don't count as earlier than each other.  A null text is empty.
    """
    number = F.coalesce(F.col("rest").getField(doc_id).cast("long"), F.lit(-(2**63)))
    plain = apart(docs, text).select(number.alias("id"), "text", "rest")
    dictionary = compared(plain.select("id", "text"), _phrase_entries, _dictionary, _BLOCK, keyed=True)
    # Both steps below read the same columns, so that Spark shuffles the texts and the phrases found once.
    parsed = plain.join(dictionary, "id", "left")
    windows = compared(parsed, _window_entries, in_smaller, _BLOCK).withColumnRenamed("found", "windows")
    found = parsed.join(windows, "id", "left").mapInArrow(
        _cut, f"{kind_of(plain, 'rest', 'text')}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    return found.select(row_of(docs, text), "n_bytes", "n_removed", "n_spans", "kept_bytes")
