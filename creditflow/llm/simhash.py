"""Near-duplicate documents from 64-bit fingerprints, found by multi-index hashing.

A fingerprint bit is set if it is set in over half the hashes of the text's three-word
shingles, so similar texts differ in few bits.  Two fingerprints that differ in at most
three bits agree on one of their halves but for a single bit.  So each half is a table,
looked up with every value at most one bit away (a small Hamming ball), and only what
is found there is compared over all bits.

Equal fingerprints count as one throughout, so a group of copies costs no more than one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from creditflow.llm.components import components
from creditflow.llm.textblocks import apart, blocks, kind_of, row_of, stored

SHINGLE = 3
SEED = 42
DISTANCE = 3
_SLICE = 100_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
_BYTE = np.arange(8) * 256


def fingerprint(text: bytes) -> int:
    """The fingerprint of a UTF-8 text; A-Z count as a-z, and a text without words has 0.

    A text of fewer than three words is a single shingle.
    """
    words = b" ".join(text.lower().split())
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20).tolist()
    starts, ends = [0, *[s + 1 for s in spaces]], [*spaces, len(words)]
    ends = ends[SHINGLE - 1 :] or ends[-1:]
    counts = np.zeros(2048)
    for low in range(0, len(ends), _SLICE):
        shingles = (words[a:b] for a, b in zip(starts[low : low + _SLICE], ends[low : low + _SLICE]))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
    set_ = np.einsum("ij,ijk->ik", counts.reshape(8, 256), np.broadcast_to(_BITS, (8, 256, 8))).ravel()
    return int.from_bytes(np.packbits(2 * set_ > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(row, fingerprint)`` for each row of ``docs``; a null text counts as empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                texts = data.tobytes()
                found = [fingerprint(texts[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.int64())], ["rest", "text", "fingerprint"])

    taken = apart(docs, text)
    return taken.mapInArrow(rows, kind_of(taken, "rest", "text") + ", fingerprint long").select(row_of(docs, text), "fingerprint")


def close_pairs(values: DataFrame) -> DataFrame:
    """``(a, b)``: the distinct fingerprints in column ``fingerprint`` that differ in one to three bits, each pair at least once.

    Of two halves that differ in one bit, the one without it is looked up with the
    bit set, so every fingerprint asks for about 34 values and no more.
    """
    halves = F.array(F.expr("fingerprint & 4294967295L"), F.expr("shiftrightunsigned(fingerprint, 32) | 4294967296L"))
    table = values.select(F.explode(halves).alias("half"), F.col("fingerprint").alias("b"))
    ball = F.expr("concat(array(half), transform(filter(sequence(0, 31), i -> getbit(half, i) = 0), i -> half | shiftleft(1L, i)))")
    asked = values.select(F.explode(halves).alias("half"), F.col("fingerprint").alias("a")).select("a", F.explode(ball).alias("half"))
    return asked.join(table, "half").where(f"a <> b and bit_count(a ^ b) <= {DISTANCE}").select("a", "b")


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over links of at
    most three differing bits.  Texts without words all have fingerprint 0 and belong
    together.  Rows that repeat an id take part with their own texts; a null id is never
    the smallest unless the whole group has none.
    """
    ids = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = stored(fingerprints(ids).select("row.doc_id", "fingerprint"), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    groups = components(close_pairs(nodes)).select(F.col("node").alias("fingerprint"), "component")
    grouped = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    verdicts = stored(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprints")
    return rows.join(verdicts, "fingerprint").select("doc_id", "fingerprint", "component_id")
