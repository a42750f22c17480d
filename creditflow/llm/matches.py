"""Which strings of a document also occur elsewhere, told by comparing hashes across all tasks.

Every task packs its hashes into one row for each bucket, the buckets compare them,
and the answers return by document id, one row for each string found.  What a task can answer alone is settled
there: of equal strings it sends one entry at most, however many documents
share them, so no bucket grows with the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.textblocks import blocks, mixed

ENTRIES = 1_000_000
_SENT = "bucket int, answered boolean, keys binary, hashes binary, ids binary"
_SHARED = np.iinfo(np.int64).max

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Keys that decide the bucket, hashes of strings, and ids of documents."""


def _packed(ids: np.ndarray) -> bytes:
    """Ascending ids as the first one and the steps to the others, in as few bytes as these need."""
    steps = np.diff(ids.view(np.uint64), prepend=ids[:1].view(np.uint64))
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if steps.max() <= np.iinfo(t).max)
    return ids[:1].tobytes() + steps.astype(kind).tobytes()


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    """The ids again; without any, the entries stand for strings found twice already."""
    if not packed:
        return np.full(count, _SHARED)
    steps = np.frombuffer(packed[8:], f"u{(len(packed) - 8) // count}").astype(np.uint64)
    steps[0] = np.frombuffer(packed[:8], np.uint64)[0]
    return np.cumsum(steps, dtype=np.uint64).view(np.int64)


def _rows(entries: Entries, buckets: int, answered: bool, keyed: bool) -> Iterator[pa.RecordBatch]:
    """Entries packed into a row for each bucket; of keys, half the bits are enough there."""
    shared = entries[2] == _SHARED
    for wanted in (shared, ~shared):
        keys, hashes, ids = (x[wanted] for x in entries)
        bucket = (mixed(ids.view(np.uint64) if answered else keys) % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((ids, bucket))
        full, at = np.unique(bucket[order], return_index=True)
        cuts = np.append(at, len(order)).tolist()
        parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        columns = [
            [keys[p].astype(np.uint32).tobytes() if keyed and not answered else b"" for p in parts],
            [hashes[p].tobytes() for p in parts],
            [b"" if wanted is shared else _packed(ids[p]) for p in parts],
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(full), pa.array([answered] * len(full), pa.bool_()), *[pa.array(c, pa.binary()) for c in columns]],
            ["bucket", "answered", "keys", "hashes", "ids"])


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Where the values of any column change, in rows sorted by them."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def elsewhere(entries: Entries) -> tuple[Entries, Entries]:
    """(answers, open entries) for strings that occur more than once anywhere; keys equal hashes.

    An entry that stands for strings already found twice has the id ``_SHARED``.
    """
    order = np.argsort(entries[1], kind="stable")
    hashes, ids = entries[1][order], entries[2][order]
    new = starts_of(hashes)
    group = np.cumsum(new) - 1
    twice = (np.bincount(group, minlength=1)[group] > 1) | (ids == _SHARED)
    twice = np.logical_or.reduceat(twice, np.flatnonzero(new))[group] if len(hashes) else twice
    hit = twice & (ids != _SHARED)
    rest = np.where(twice, _SHARED, ids)[new]
    return (hashes[hit], hashes[hit], ids[hit]), (hashes[new], hashes[new], rest)


def in_smaller(entries: Entries) -> tuple[Entries, Entries]:
    """(answers, open entries) for strings that occur in a document with a smaller id; keys equal hashes."""
    order = np.lexsort((entries[2], entries[1]))
    hashes, ids = entries[1][order], entries[2][order]
    new = starts_of(hashes)
    first = ids[new][np.cumsum(new) - 1] if len(ids) else ids
    hit = ids > first
    return (hashes[hit], hashes[hit], ids[hit]), (hashes[new], hashes[new], ids[new])


def compared(docs: DataFrame, strings: Callable, rule: Callable[[Entries], tuple[Entries, Entries]], block: int, keyed: bool = False) -> DataFrame:
    """``(id, found)``: for each document the hashes that the rule answers; ``found_in`` reads them.

    ``docs`` has ``id``, ``text`` and maybe ``found`` from a step before.
    ``strings(data, offsets, ids, found)`` gives the entries of some texts.
    ``keyed`` says that keys differ from the hashes.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Entries] = []

        def settled() -> Iterator[pa.RecordBatch]:
            answers, rest = rule(tuple(np.concatenate(x) for x in zip(*waiting)))
            waiting.clear()
            yield from _rows(answers, buckets, True, keyed)
            yield from _rows(rest, buckets, False, keyed)

        for batch in batches:
            for part, data, offsets in blocks(batch, "text", block):
                found = found_in(part.column("found")) if "found" in part.schema.names else None
                waiting.append(strings(data, offsets, part.column("id").to_numpy(), found))
                if sum(len(x[0]) for x in waiting) >= ENTRIES:
                    yield from settled()
        if waiting:
            yield from settled()

    def answer(table: pa.Table) -> pa.Table:
        parts: dict[bool, list[Entries]] = {True: [], False: []}
        for answered, keys, hashes, ids in zip(*[table.column(n).to_pylist() for n in ("answered", "keys", "hashes", "ids")]):
            values = np.frombuffer(hashes, np.uint64)
            parts[answered].append((np.frombuffer(keys, np.uint32).astype(np.uint64) if keys else values, values, _unpacked(ids, len(values))))

        def entries(answered: bool) -> Entries:
            none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
            return tuple(np.concatenate(x) for x in zip(none, *parts[answered]))

        known, asked = entries(True), rule(entries(False))[0]
        hashes, ids = np.concatenate([known[1], asked[1]]), np.concatenate([known[2], asked[2]])
        return pa.table({"id": ids, "hash": hashes.view(np.int64)})

    answers = docs.mapInArrow(send, _SENT).groupBy("bucket").applyInArrow(answer, "id long, hash long")
    return answers.groupBy("id").agg(F.collect_list("hash").alias("found"))


def found_in(column: pa.ListArray) -> list[np.ndarray]:
    """The answers of each document, sorted; none where the list is null."""
    hashes = column.flatten().to_numpy().view(np.uint64)
    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
    return [np.unique(hashes[a:b]) for a, b in zip([0, *ends], ends)]


def among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` that begins at one of ``starts``."""
    edges = np.zeros(size + width + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges)[:size] > 0
