"""SentencePiece encoding and decoding by suffix-array matching.

A SentencePiece BPE model merges characters into ever longer pieces, best score
first.  No piece holds a blank after another character, so words can be encoded on
their own.  For all words of a batch that were not seen before:

1. their text is joined and its suffixes are sorted;
2. a binary search for every piece gives the range of suffixes that start with
   it, that is all its occurrences;
3. these edges are sorted by where they end and relaxed from left to right.  A
   piece may follow another if merging would never have joined the two across
   their border, and exactly one piece can end the encoding of each prefix.

The result is that of the SentencePiece library, byte fallback included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.textblocks import apart, free_memory, kind_of, row_of

BLANK = "▁"
_KNOWN_BYTES = 16_000_000
_ENTRY_BYTES = 200
_WORDS_AT_ONCE = 50_000
_ROWS = 250
_NEVER = np.int64(1) << 40


def _joined_letters(texts: list[str]) -> set[str]:
    """The largest set of letters that no piece puts next to a letter outside it, single letters aside."""
    root: dict[str, str] = {}

    def find(c: str) -> str:
        while root.setdefault(c, c) != c:
            c = root[c]
        return c

    for text in texts:
        for a, b in zip(text, text[1:]):
            if a != BLANK:
                root[find(a)] = find(b)
    groups: dict[str, set[str]] = {}
    for c in root:
        groups.setdefault(find(c), set()).add(c)
    return max(groups.values(), key=len, default=set())


def _merged(text: str, rank: dict[str, int]) -> list[tuple[int, str, str, str]]:
    """Merges that turn a text into pieces, as (rank, whole, left, right), in order."""
    parts, steps = list(text), []
    while len(parts) > 1:
        best, k = min((rank.get(a + b, _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == _NEVER:
            break
        steps.append((best, parts[k] + parts[k + 1], parts[k], parts[k + 1]))
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return steps


@dataclass
class PieceModel:
    """The pieces of a BPE model with byte fallback; ``bytes_at`` is the id of the piece for byte 0."""

    texts: list[str]
    scores: list[float]
    normal: list[bool]
    bytes_at: int
    tables: dict = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        first = model.piece_to_id("<0x00>")
        normal = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        found = cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], normal, first)
        if not model.is_byte(first) or any(BLANK in t.lstrip(BLANK) for t in found.texts):
            raise ValueError("expected a model with byte fallback and no piece across words")
        found._prepare()
        return found

    def _prepare(self) -> None:
        """Merge tables over the pieces that encoding can produce, blanks apart."""
        ids = [i for i, t in enumerate(self.texts) if self.normal[i]]
        ids = [i for i in ids if not self.texts[i].startswith(2 * BLANK)]
        ids.sort(key=lambda i: (-self.scores[i], i))
        rank = {self.texts[i]: k for k, i in enumerate(ids) if len(self.texts[i]) > 1}
        split = {}
        for i in ids:
            text = self.texts[i]
            steps = _merged(text, rank) if len(text) > 1 else [(-1, text, "", "")]
            if steps and steps[-1][1] == text:
                split[text] = steps[-1]
        texts = sorted(split, key=lambda t: t.encode())
        at = {t: k for k, t in enumerate(texts)}
        pairs = {}
        for whole in rank:
            for k in range(1, len(whole)):
                if whole[:k] in at and whole[k:] in at:
                    pairs[at[whole[:k]] << 20 | at[whole[k:]]] = rank[whole]
        keys = np.array(sorted(pairs), np.int64)
        number = {self.texts[i]: i for i in ids}
        self.tables = {
            "texts": [t.encode() for t in texts],
            "ids": np.array([number[t] for t in texts], np.int32),
            "rank": np.array([split[t][0] for t in texts], np.int64),
            "left": np.array([at.get(split[t][2], -1) for t in texts]),
            "right": np.array([at.get(split[t][3], -1) for t in texts]),
            "pairs": keys,
            "pair_rank": np.array([pairs[k] for k in keys.tolist()], np.int64),
            "blanks": {len(t): i for i, t in enumerate(self.texts) if self.normal[i] and t.strip(BLANK) == ""},
            "letters": {t for t in texts if len(t) == 1 and t != BLANK},
            "joined": _joined_letters(texts),
        }


def _suffix_words(data: np.ndarray, left: np.ndarray, levels: int) -> np.ndarray:
    """The bytes from each position to the end of its word, as rows of big-endian 64-bit numbers."""
    padded = np.concatenate([data, np.zeros(8 * levels, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(data) + 8 * (levels - 1), np.uint64)
    for k in range(8):
        eight = eight << np.uint64(8) | padded[k : k + len(eight)]
    rows = np.empty((levels, len(data)), np.uint64)
    for level in range(levels):
        rest = np.clip(left - 8 * level, 0, 8)
        cut = (np.uint64(8) * (8 - rest).astype(np.uint64)) % np.uint64(64)
        part = eight[8 * level : 8 * level + len(data)]
        rows[level] = np.where(rest > 0, part >> cut << cut, 0)
    return rows


class Encoder:
    """Encodes words and keeps those seen lately, in a bounded number of bytes.

    No piece crosses a border between the joined letters and the others, so texts
    are cut there too: words repeat more often without the signs around them.
    """

    def __init__(self, model: PieceModel):
        t = self.tables = model.tables
        self.bytes_at = model.bytes_at
        kinds = [f"[{re.escape(''.join(sorted(x)))}]+" for x in (t["letters"] & t["joined"], t["letters"] - t["joined"]) if x]
        self.words = re.compile("|".join([*(f"{BLANK}*{k}" for k in kinds), f"{BLANK}+", "."]), re.DOTALL)
        self.lengths = np.array([len(x) for x in t["texts"]])
        self.levels = -(-(int(self.lengths.max()) + 1) // 8)
        data = np.frombuffer(b"".join(t["texts"]), np.uint8)
        begin = np.cumsum(self.lengths) - self.lengths
        left = np.repeat(self.lengths, self.lengths) - (np.arange(len(data)) - np.repeat(begin, self.lengths))
        self.low = _suffix_words(data, left, self.levels)[:, begin]
        last = self.lengths - 1
        self.high = self.low.copy()
        self.high[last // 8, np.arange(len(last))] += np.uint64(1) << (np.uint64(8) * (7 - last % 8).astype(np.uint64))
        self.seen: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.seen_bytes = 0

    def _blanks(self, count: int) -> list[int]:
        """The ids of a run of blanks: the longest pieces first."""
        ids, sizes = [], self.tables["blanks"]
        while count:
            size = max(k for k in sizes if k <= count)
            ids.append(sizes[size])
            count -= size
        return ids

    def _first_at_least(self, rows: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Binary search in sorted suffixes for all columns of ``wanted`` at once."""
        low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at = order[middle]
            less, same = np.zeros(len(open_), bool), np.ones(len(open_), bool)
            for level in range(len(rows)):
                a, b = rows[level][at], wanted[level][open_]
                less |= same & (a < b)
                same &= a == b
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        return low

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece b next to piece a: undoing their merges, latest first, shows no earlier one across."""
        t = self.tables
        fine, open_ = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), 2 * _NEVER)
        while len(open_):
            key = a << 20 | b
            at = np.minimum(np.searchsorted(t["pairs"], key), len(t["pairs"]) - 1)
            across = np.where(t["pairs"][at] == key, 2 * t["pair_rank"][at], 4 * _NEVER)
            fine[open_[across < limit]] = False
            ra, rb = t["rank"][a], t["rank"][b]
            go = (across >= limit) & ((ra >= 0) | (rb >= 0))
            a, b, ra, rb, open_ = a[go], b[go], ra[go], rb[go], open_[go]
            first = ra > rb
            limit = np.where(first, 2 * ra, 2 * rb + 1)
            a, b = np.where(first, t["right"][a], a), np.where(first, b, t["left"][b])
        return fine

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of words that start with one blank at most and hold only letters of the model."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(x) for x in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        begin = np.cumsum(sizes) - sizes
        inside = np.arange(len(data)) - np.repeat(begin, sizes)
        rows = _suffix_words(data, np.repeat(sizes, sizes) - inside, self.levels)
        used = [k for k in range(self.levels) if k == 0 or rows[k].any()]
        order = np.lexsort(rows[used[::-1]]) if len(used) > 1 else np.argsort(rows[0])
        low, high = self._first_at_least(rows, order, self.low), self._first_at_least(rows, order, self.high)
        count = high - low
        piece = np.repeat(np.arange(len(count)), count)
        start = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        depth = inside[start] + self.lengths[piece]
        by = np.argsort(depth, kind="stable")
        piece, start, depth = piece[by], start[by], depth[by]
        last = np.full(len(data) + 1, -1)
        edges = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            p, s = piece[a:b], start[a:b]
            fine = inside[s] == 0
            later = np.flatnonzero(~fine)
            before = last[s[later] - 1]
            later, before = later[before >= 0], before[before >= 0]
            fine[later] = self._stay_apart(before, p[later])
            last[s[fine] + self.lengths[p[fine]] - 1] = p[fine]
        at, word, found = begin + sizes, np.arange(len(words)), []
        while len(word):
            p = last[at - 1]
            found.append((word, self.tables["ids"][p]))
            at = at - self.lengths[p]
            more = at > begin[word]
            at, word = at[more], word[more]
        number = np.concatenate([w for w, _ in found])
        back = np.argsort(number[::-1], kind="stable")
        ids = np.concatenate([i for _, i in found])[::-1][back].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(number, minlength=len(words)))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, new: list[str]) -> None:
        """Add the ids of new words to those seen."""
        seen, letters = self.seen, self.tables["letters"]
        plain = [w for w in new if w[-1] in letters and w[:2] != 2 * BLANK]
        for k in range(0, len(plain), _WORDS_AT_ONCE):
            some = plain[k : k + _WORDS_AT_ONCE]
            seen.update(zip(some, self._encode(some)))
        rare = [w for w in new if w[-1] not in letters or w[:2] == 2 * BLANK]
        tails = list({BLANK + w.lstrip(BLANK) for w in rare if w[-1] in letters})
        ids = dict(zip(tails, self._encode(tails))) if tails else {}
        blank = np.array(self._blanks(1), np.int32).tobytes()
        for w in rare:
            rest = w.lstrip(BLANK)
            blanks = len(w) - len(rest)
            if not rest:
                seen[w] = np.array(self._blanks(blanks), np.int32).tobytes()
            elif w[-1] not in letters:
                seen[w] = np.array([self.bytes_at + b for b in w.encode("utf-8", "replace")], np.int32).tobytes()
            else:
                tail = ids[BLANK + rest]
                alone = tail.startswith(blank)
                seen[w] = np.array(self._blanks(blanks - 1 + alone), np.int32).tobytes() + tail[4 * alone :]
        self.seen_bytes += sum(_ENTRY_BYTES + 5 * len(w) for w in new)

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """32-bit ids of each text."""
        split = [self.words.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if self.seen_bytes > _KNOWN_BYTES:
            self.before, self.seen, self.seen_bytes = self.seen, {}, 0
        new = set().union(*split) - self.seen.keys()
        again = new & self.before.keys()
        self.seen.update((w, self.before[w]) for w in again)
        self.seen_bytes += sum(_ENTRY_BYTES + 5 * len(w) for w in again)
        self._learn(list(new - again))
        return [None if t is None else b"".join(map(self.seen.__getitem__, words)) for t, words in zip(texts, split)]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices that keep the memory of a task small."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def encode(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` plus the piece ids of each text, as an array in column ``ids`` (replaced if it exists); null for a null text."""
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != ids.lower()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        encoder = Encoder(model)
        for part in _parts(batches):
            found = encoder.encode(part.column("text").to_pylist())
            ends = np.cumsum([0, *(len(x or b"") // 4 for x in found)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(x or b"" for x in found), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, mask=np.array([*(x is None for x in found), False])), values)
            yield pa.RecordBatch.from_arrays([*part.columns, lists], ["rest", "text", "ids"])

    rows = apart(kept, text)
    found = rows.mapInArrow(run, f"{kind_of(rows, 'rest', 'text')}, ids array<int>")
    return found.select(row_of(kept, text), "ids").select("row.*", F.col("ids").alias(ids))


def decode(docs: DataFrame, model: PieceModel, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` plus the text that the piece ids stand for, in column ``text`` (replaced if it exists).

    Decoding undoes encoding exactly, except that a blank sign (U+2581) in the
    original comes back as a space.  Null ids give a null text.
    """
    kept = [c for c in docs.columns if c.lower() != text.lower()]
    pieces = [t.replace(BLANK, " ").encode() if ok else b"" for t, ok in zip(model.texts, model.normal)]
    pieces[model.bytes_at : model.bytes_at + 256] = [bytes([b]) for b in range(256)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            lists = part.column("ids")
            values = lists.flatten().to_numpy().tolist()
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]).tolist()
            texts = [b"".join([pieces[i] for i in values[a:b]])[1:].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string(), mask=np.array(lists.is_null()))], ["row", "decoded"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(ids).alias("ids"))
    found = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, decoded string")
    return found.select("row.*", F.col("decoded").alias(text))
