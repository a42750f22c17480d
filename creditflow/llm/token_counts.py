"""Number of word pieces in a text, without building the pieces.

A word is split greedily: the longest piece of the vocabulary that starts it,
then the longest that starts the rest, and so on.  The vocabulary is a trie whose
nodes carry a failure link and a count: how many pieces are certain once the text
leaves the trie there, and where the rest goes on.  Each character is read once,
so long words cost no more than short ones of the same total length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditflow.llm.textblocks import apart, kind_of, row_of

WORD_START = "▁"
_WORDS = re.compile(r"[^ \t-\r]+")
_KNOWN_WORDS = 300_000


def vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model; those that start a word begin with ``WORD_START``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.vocab_size()) if not any(f(i) for f in special)]


class LongestMatch:
    """Counts greedy pieces; a character outside the vocabulary counts as its UTF-8 bytes."""

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        letters = {c: 1 if c in pieces else len(c.encode()) for p in pieces for c in p}
        self.next: list[dict[str, int]] = [{}]
        whole = {0: 0}
        for piece in sorted(pieces | set(letters)):
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            whole[node] = letters.get(piece, 1)
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if node in whole:
                        self.popped[node] = whole[node]
                        continue
                    rest, count = self.fail[parent], self.popped[parent]
                    while c not in self.next[rest]:
                        rest, count = self.fail[rest], count + self.popped[rest]
                    self.fail[node], self.popped[node] = self.next[rest][c], count
            level = below

    def count(self, word: str) -> int:
        follow, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for c in word:
            while c not in follow[node]:
                if not node:
                    total += len(c.encode("utf-8", "replace"))
                    break
                total += popped[node]
                node = fail[node]
            else:
                node = follow[node][c]
        while node:
            total += popped[node]
            node = fail[node]
        return total


def count_tokens(docs: DataFrame, pieces: list[str], text: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with ``n_words`` and ``n_tokens`` of each text.

    Words are separated by ASCII white space, which costs no token.  A null or
    empty text has neither words nor tokens.
    """
    automaton = LongestMatch(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = {}
        for batch in batches:
            sizes = np.zeros((2, batch.num_rows), np.int64)
            for k, value in enumerate(batch.column("text").to_pylist()):
                words = _WORDS.findall(value or "")
                for word in words:
                    if word not in seen:
                        seen[word] = automaton.count(WORD_START + word)
                sizes[:, k] = len(words), sum([seen[word] for word in words])
                if len(seen) > _KNOWN_WORDS:
                    seen.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes[0]), pa.array(sizes[1])], ["rest", "text", "n_words", "n_tokens"])

    rows = apart(docs, text)
    found = rows.mapInArrow(run, f"{kind_of(rows, 'rest', 'text')}, n_words long, n_tokens long")
    return found.select(row_of(docs, text), "n_words", "n_tokens")
