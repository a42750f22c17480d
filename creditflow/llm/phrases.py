"""Phrases whose words occur together more often than apart, per language.

1. Texts become blocks of word hashes, with a zero between pieces that punctuation
   separates, and the words of each language are counted.
2. For two, three and four words in turn, the frequent phrases of one word less are
   broadcast as double-array tries.  All positions of a block walk through the trie at
   once, one gather for each word.  A position can begin a frequent phrase only if it
   and the next position both end in an accepting state; those are counted, and Spark
   sums the counts of all tasks.
3. Spark joins the frequent phrases with their parts to score them.

A trie holds a bounded number of phrases.  If a language has more, they are dealt over
several tries, and the blocks are read once for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.llm.textblocks import BYTE_CODES, Hashes, blocks, byte_set, grams, lower_ascii, stored, words

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
TRIE_PHRASES = 2_000_000
NO_LANGUAGE = "und"
CONTAINED_PERCENT = 80
SCALE = 2_000_000
_PIECE_ENDS = byte_set([*b".,;:!?", *range(0x0A, 0x0E)])
_LETTERS = ~(_PIECE_ENDS | byte_set(b" \t"))
_CODES = lower_ascii(BYTE_CODES)
_WAITING = 500_000
_BLOCK_BYTES = 500_000
_BLOCKS_AT_ONCE = 16
_COUNTS_AT_ONCE = 50_000
_RADIX = 256
_LARGE_FAMILY = 16
_BLOCK = "lang string, n long, tokens binary, words array<string>, hashes array<long>, counts array<long>"


def _keys(hashes: np.ndarray) -> pa.Array:
    """Rows of word hashes as binary values, each hash with its highest byte first."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * hashes.shape[1]), len(hashes), [None, pa.py_buffer(hashes.astype(">u8"))]).cast(pa.binary())


def _tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each language of a block: its words as hashes, and how often each word occurs."""
    for batch in batches:
        for part, data, offsets in blocks(batch, "text", _BLOCK_BYTES):
            starts, ends, first = words(data, offsets, _LETTERS)
            hashes = Hashes(data, _CODES).of(starts, ends)
            hashes[hashes == 0] = 1
            piece = np.cumsum(_PIECE_ENDS[data], dtype=np.int32)[starts] if len(starts) else starts
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            languages, language = np.unique(np.array(part.column("lang").to_pylist(), object), return_inverse=True)
            for k, name in enumerate(languages):
                mine = np.flatnonzero(language[text] == k)
                if not len(mine):
                    continue
                new = np.flatnonzero((np.diff(piece[mine]) != 0) | (np.diff(text[mine]) != 0)) + 1
                tokens = np.insert(hashes[mine], new, 0)
                found, at, count = np.unique(hashes[mine], return_index=True, return_counts=True)
                spelled = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[mine[at]].tolist(), ends[mine[at]].tolist())]
                whole = pa.array([0, len(found)], pa.int32())
                lists = [pa.ListArray.from_arrays(whole, x) for x in (pa.array(spelled, pa.string()), pa.array(found.view(np.int64)), pa.array(count, pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([len(mine)]), pa.array([tokens.tobytes()], pa.binary()), *lists],
                    ["lang", "n", "tokens", "words", "hashes", "counts"])


class Trie:
    """A double-array trie over rows of word hashes: from state s, code c leads to base[s] + c if that place is checked for s.

    A word is its number in the trie's alphabet, spelled in digits of eight bits, so that
    a state has few possible children and a word with thousands of followers needs no
    more room than they do.
    """

    def __init__(self, phrases: np.ndarray):
        self.alphabet, ids = np.unique(phrases, return_inverse=True)
        self.shifts = [8 * k for k in reversed(range(max(1, (len(self.alphabet) - 1).bit_length() + 7 >> 3)))]
        codes = np.stack([ids.reshape(phrases.shape) >> k & 255 for k in self.shifts], axis=2).reshape(len(phrases), -1)
        self.base = np.zeros(_RADIX, np.int32)
        self.check = np.full(_RADIX, -1, np.int32)
        self.check[0] = 0
        state = np.zeros(len(phrases), np.int64)
        for column in codes.T:
            edges, which = np.unique(state * _RADIX + column, return_inverse=True)
            parents, ids = edges // _RADIX, edges % _RADIX
            self._place(parents, ids)
            state = (self.base[parents] + ids)[which]

    def _grow(self, more: int) -> int:
        """Add free places; returns where they begin."""
        size = len(self.base)
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])
        return size

    def _place(self, parents: np.ndarray, ids: np.ndarray) -> None:
        """Give each parent a base at which all its children find free places: large families new room, others gaps."""
        random = np.random.default_rng(len(parents))
        nodes, family, size = np.unique(parents, return_inverse=True, return_counts=True)
        base = np.zeros(len(nodes), np.int64)
        large = np.flatnonzero(size >= _LARGE_FAMILY)
        base[large] = self._grow(_RADIX * len(large)) + _RADIX * np.arange(len(large))
        child = np.flatnonzero(base[family])
        self.check[base[family[child]] + ids[child]] = parents[child]
        self.base[nodes[large]] = base[large]
        self._grow(max(0, 4 * int(size[size < _LARGE_FAMILY].sum()) - int((self.check < 0).sum())) + _RADIX)
        for magnitude in reversed(range((_LARGE_FAMILY - 1).bit_length())):
            open_, tries = np.flatnonzero(size >> magnitude == 1), 0
            while len(open_):
                tries += 1
                if tries % 8 == 0:
                    self._grow(len(self.base))
                base[:] = 0
                base[open_] = random.integers(1, len(self.base) - _RADIX + 1, len(open_))
                child = np.flatnonzero(base[family])
                place = base[family[child]] + ids[child]
                once = np.zeros(len(place), bool)
                once[np.unique(place, return_index=True)[1]] = True
                taken = np.zeros(len(nodes), bool)
                taken[family[child][~once | (self.check[place] >= 0)]] = True
                good = ~taken[family[child]]
                self.check[place[good]] = parents[child[good]]
                placed = open_[~taken[open_]]
                self.base[nodes[placed]] = base[placed]
                open_ = open_[taken[open_]]

    def accepted(self, tokens: np.ndarray, length: int) -> np.ndarray:
        """Which positions begin a phrase of the trie; all positions advance together."""
        ids = np.minimum(np.searchsorted(self.alphabet, tokens), len(self.alphabet) - 1)
        known = self.alphabet[ids] == tokens
        count = max(0, len(tokens) - length + 1)
        at = np.flatnonzero(known[:count])
        state = np.zeros(len(at), np.int64)
        for level in range(length):
            alive = known[at + level]
            at, state = at[alive], state[alive]
            for shift in self.shifts:
                following = self.base[state] + (ids[at + level] >> shift & 255)
                alive = self.check[following] == state
                at, state = at[alive], following[alive]
        found = np.zeros(count, bool)
        found[at] = True
        return found


def _counted(tries, length: int, whole: bool):
    """Counts of the phrases of ``length`` words that may be frequent, for each language of some blocks."""
    def merged(parts: list) -> tuple:
        codes, phrases, counts = (np.concatenate(x) for x in zip(*parts))
        _, at, number = np.unique(codes, return_index=True, return_inverse=True)
        return codes[at], phrases[at], np.bincount(number, counts, len(at)).astype(np.int64)

    def rows(language: str, parts: list) -> Iterator[pa.RecordBatch]:
        """In small batches: Spark holds each one whole."""
        _, phrases, counts = merged(parts)
        for k in range(0, len(counts), _COUNTS_AT_ONCE):
            some = counts[k : k + _COUNTS_AT_ONCE]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(some), pa.string()), _keys(phrases[k : k + len(some)]), pa.array(some)], ["lang", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}
        for batch in batches:
            for language, packed in zip(batch.column("lang").to_pylist(), batch.column("tokens")):
                trie = tries.value.get(language)
                tokens = np.frombuffer(packed.as_buffer(), np.uint64)
                if trie is None or len(tokens) < length:
                    continue
                begins = trie.accepted(tokens, length - 1)
                at = np.flatnonzero(begins[:-1] & (begins[1:] if whole else tokens[length - 1 :] != 0))
                phrases = tokens[at[:, None] + np.arange(length)]
                parts = waiting.setdefault(language, [])
                parts.append(merged([(grams(tokens, length)[at], phrases, np.ones(len(at), np.int64))]))
                if sum(len(p[0]) for p in parts) > _WAITING // len(waiting):
                    yield from rows(language, parts)
                    parts.clear()
        for language, parts in waiting.items():
            if parts:
                yield from rows(language, parts)

    return count


@contextmanager
def _few_rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run within it pass at most ``rows`` rows at once to Python: one row is a whole block of text."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _longer(text_blocks: DataFrame, shorter: DataFrame, length: int, min_count: int, trie_phrases: int) -> DataFrame:
    """Frequent phrases of ``length`` words, given those of one word less."""
    parts = 1 + shorter.count() // trie_phrases
    found = None
    for part in range(parts):
        mine = shorter.where(F.pmod(F.xxhash64("phrase"), F.lit(parts)) == part).select("lang", "phrase").toArrow()
        languages = np.array(mine.column("lang").to_pylist(), object)
        hashes = np.frombuffer(b"".join(mine.column("phrase").to_pylist()), ">u8").astype(np.uint64).reshape(-1, length - 1)
        tries = {name: Trie(hashes[languages == name]) for name in set(languages)}
        counted = text_blocks.select("lang", "tokens").mapInArrow(
            _counted(shorter.sparkSession.sparkContext.broadcast(tries), length, parts == 1), "lang string, phrase binary, f long")
        found = counted if found is None else found.union(counted)
    with _few_rows_at_once(shorter.sparkSession, _BLOCKS_AT_ONCE):
        return stored(found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count), "phrases")


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with their lowest-scoring cut: ``(lang, phrase, a, l, r, score)``."""
    long = phrases.where("length(phrase) > 8").withColumnRenamed("f", "a")
    cuts = long.select("*", F.explode(F.expr("sequence(1, length(phrase) div 8 - 1)")).alias("cut"))
    cuts = cuts.select("*", F.expr("substring(phrase, 1, 8 * cut)").alias("head"), F.expr("substring(phrase, 8 * cut + 1)").alias("tail"))
    heads, tails = phrases.toDF("lang", "head", "l"), phrases.toDF("lang", "tail", "r")
    score = score_of("a", "l", "r")
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def score_of(a: str, l: str, r: str):
    """How often both parts occur together, from 0 to a million: whole numbers of up to 38 digits, so nothing is rounded."""
    return F.expr(f"cast({a} as decimal(19,0)) * cast({SCALE} as decimal(10,0)) div (cast({l} as decimal(19,0)) + cast({r} as decimal(19,0)))")


def _independent(phrases: DataFrame, scored: DataFrame) -> DataFrame:
    """Without phrases that mostly occur inside one and the same longer phrase."""
    inner = "flatten(transform(sequence(2, length(phrase) div 8 - 1), n -> transform(sequence(0, length(phrase) div 8 - n), i -> substring(phrase, 8 * i + 1, 8 * n))))"
    parts = phrases.where("length(phrase) > 16").select("lang", F.explode(F.expr(inner)).alias("phrase"), "f")
    most = parts.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = f"longer is null or cast(100 as decimal(10,0)) * cast(longer as decimal(19,0)) < cast({CONTAINED_PERCENT} as decimal(10,0)) * cast(a as decimal(19,0))"
    return scored.join(most, ["lang", "phrase"], "left").where(kept).drop("longer")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, top: int = TOP,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Words are separated by spaces and tabs, A-Z count as a-z, and no phrase crosses
    punctuation or a line end.  A phrase with ``a`` occurrences, at least
    ``min_count``, is cut in two where its parts, with ``l`` and ``r`` occurrences, belong
    together least; it scores 2,000,000 * a / (l + r) there, rounded down.  A phrase
    that in 80 % of cases is part of one longer phrase is left out.  ``n`` is the
    number of words of the language.  A null text has no words and a null language is
    ``und``.  Repeated rows count as often as they occur.
    """
    rows = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(f"`{text}`").alias("text"))
    text_blocks = stored(rows.mapInArrow(_tokenised, _BLOCK), "phrase-blocks")
    spelled = text_blocks.select("lang", F.explode(F.arrays_zip("words", "hashes", "counts")).alias("w"))
    spelled = spelled.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f"), F.first("w.hashes").alias("hash"))
    spelled = stored(spelled.where(F.col("f") >= min_count).withColumn("phrase", F.unhex(F.lpad(F.hex("hash"), 16, "0"))), "phrases")
    levels = [spelled.select("lang", "phrase", "f")]
    for length in range(2, LONGEST + 1):
        levels.append(_longer(text_blocks, levels[-1], length, min_count, trie_phrases))
    phrases = levels[0].union(levels[1]).union(levels[2]).union(levels[3])

    chosen = stored(_independent(phrases, _scored(phrases)), "phrases")
    each = chosen.select("lang", "phrase", F.posexplode(F.expr("transform(sequence(0, length(phrase) div 8 - 1), i -> substring(phrase, 8 * i + 1, 8))")).alias("at", "key"))
    names = each.join(spelled.select("lang", F.col("phrase").alias("key"), "word"), ["lang", "key"]).groupBy("lang", "phrase").agg(
        F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = chosen.join(names, ["lang", "phrase"]).withColumn("phrase", F.expr("array_join(spelled.word, ' ')"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = text_blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
