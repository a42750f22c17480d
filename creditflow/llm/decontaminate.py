"""Benchmark passages in training documents, found with an FM-index for each shard of text.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased.  The phrases looked for are all windows of ten consecutive words of
a benchmark item; a shorter item is one phrase.

A shard is about 2 MB of text.  Only stretches in which every word occurs in
some phrase, and which are long enough to hold one, can match; the shard's index
covers all of them.  Every phrase is searched backwards through the wavelet
ranks, its occurrences are located from sampled suffix positions, and
overlapping ones merge into spans.

The benchmark is read in blocks of ``PHRASE_BYTES`` of text.  Each block is sent to
the tasks and adds to the findings of the one before, in the same pass over
the documents, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.suffixes import FMIndex
from creditflow.llm.textblocks import BYTE_CODES, Hashes, apart, blocks, byte_set, kind_of, lower_ascii, row_of, utf8, words

WINDOW = 10
PHRASE_BYTES = 16_000_000
_LETTERS = byte_set([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_CODES = lower_ascii(BYTE_CODES)
_BREAK = 1


class Phrases:
    """The distinct phrases of some benchmark items, as rows of word numbers from 2 up."""

    def __init__(self, items: list[tuple[str, str]]):
        data, offsets = utf8(pa.array([text for _, text in items], pa.large_string()))
        starts, ends, first = words(data, offsets, _LETTERS)
        self.vocabulary, number = np.unique(Hashes(data, _CODES).of(starts, ends), return_inverse=True)
        rows: dict[tuple[int, ...], set[str]] = {}
        number = (number + 2).tolist()
        for (item, _), a, b in zip(items, first[:-1].tolist(), first[1:].tolist()):
            for k in range(a, max(b - WINDOW, a) + 1) if b > a else ():
                rows.setdefault(tuple(number[k : min(k + WINDOW, b)]), set()).add(item)
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.words = np.zeros((len(rows), WINDOW), np.int64)
        for k, row in enumerate(rows):
            self.words[k, : len(row)] = row
        self.items = [sorted(x) for x in rows.values()]

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of each occurrence in texts given as word hashes."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths) or not len(hashes):
            return none, none
        number = np.searchsorted(self.vocabulary, hashes)
        number[self.vocabulary[np.minimum(number, len(self.vocabulary) - 1)] != hashes] = -1
        cuts = np.unique(np.concatenate([[0], first, np.flatnonzero(number < 0), np.flatnonzero(number < 0) + 1, [len(number)]]))
        long = (np.diff(cuts) >= self.lengths.min()) & (number[cuts[:-1]] >= 0)
        starts, sizes = cuts[:-1][long], np.diff(cuts)[long]
        if not len(starts):
            return none, none
        begin = np.cumsum(sizes + 1) - sizes - 1
        symbols = np.full(int((sizes + 1).sum()), _BREAK, np.int64)
        target = np.repeat(np.arange(len(begin)), sizes) + np.arange(sizes.sum())
        source = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        symbols[target] = number[source] + 2
        phrase, at = FMIndex(symbols).find(self.words, self.lengths)
        run = np.searchsorted(begin, at, "right") - 1
        return phrase, starts[run] + at - begin[run]


def _phrase_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Phrases]:
    items, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text)).where(F.col(text).isNotNull())
    for item, passage in rows.toLocalIterator():
        items.append((item, passage))
        size += len(passage)
        if size >= PHRASE_BYTES:
            yield Phrases(items)
            items, size = [], 0
    if items:
        yield Phrases(items)


def _search(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                starts, ends, first = words(data, offsets, _LETTERS)
                phrase, at = phrases.find(Hashes(data, _CODES).of(starts, ends), first)
                cover = np.zeros(len(starts) + 1, np.int64)
                np.add.at(cover, at, 1)
                np.add.at(cover, at + phrases.lengths[phrase], -1)
                hit = np.cumsum(cover)[:-1] > 0
                document = np.searchsorted(first, at, "right") - 1
                hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                for doc in np.unique(document).tolist():
                    mine = np.flatnonzero(hit[first[doc] : first[doc + 1]])
                    if hits[doc]:
                        mine = np.union1d(mine, np.frombuffer(hits[doc], np.int64))
                    hits[doc] = mine.tobytes()
                    found = {item for k in np.unique(phrase[document == doc]).tolist() for item in phrases.items[k]}
                    items[doc] = sorted(found.union(items[doc] or ()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("rest"), part.column("text"), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))], ["rest", "text", "hits", "items"])

    return search


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word numbers to counts, and the text without its hit stretches."""
    for batch in batches:
        for part, data, offsets in blocks(batch, "text"):
            starts, ends, first = words(data, offsets, _LETTERS)
            count, cleaned = [], [None] * part.num_rows
            for doc, hits in enumerate(part.column("hits").to_pylist()):
                mine = np.frombuffer(hits or b"", np.int64)
                count.append(len(mine))
                if len(mine):
                    new = np.concatenate([[True], np.diff(mine) > 1])
                    a = starts[first[doc] + mine[new]]
                    b = ends[first[doc] + mine[np.concatenate([new[1:], [True]])]]
                    edges = [offsets[doc], *np.stack([a, b], axis=1).ravel().tolist(), offsets[doc + 1]]
                    cleaned[doc] = b"".join(data[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2])).decode("utf-8", "replace")
            yield pa.RecordBatch.from_arrays(
                [part.column("rest"), part.column("text"), pa.array(np.diff(first)), pa.array(count, pa.int64()), part.column("items"), pa.array(cleaned, pa.string())],
                ["rest", "text", "n_words", "n_hit", "items", "cleaned"])


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with what benchmark passages they hold.

    ``n_words`` and ``n_hit`` count all words and those inside a passage, ``items``
    lists the ids of the benchmark items found (as sorted strings, each once),
    and ``cleaned`` is the text without the passages.  A null text has no words
    and stays null; null or wordless items match nothing; a null item id counts
    as an empty string.
    """
    found = apart(docs, text).select("rest", "text", F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"))
    columns = kind_of(found, "rest", "text")
    for phrases in _phrase_blocks(benchmark, item_id, item_text):
        found = found.mapInArrow(_search(phrases), f"{columns}, hits binary, items array<string>")
    found = found.mapInArrow(_spans, f"{columns}, n_words long, n_hit long, items array<string>, cleaned string")
    return found.select(row_of(docs, text), "n_words", "n_hit", "items", F.coalesce("cleaned", "text").alias("cleaned"))


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` in the same columns, with benchmark passages cut out of the texts."""
    found = find_passages(docs, benchmark, text, item_id, item_text)
    return found.select(*[F.col("cleaned").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns])
