"""Texts of an Arrow column as one byte array, with words and hashes computed for all of them at once.

Positions are byte positions in the joined array.  A null text counts as empty.
Hashes are 64 bits wide: equal strings always agree, different ones differ
except for about one pair in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.session import new_run_dir

BLOCK_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = np.ones((2, 1), np.uint64)


def byte_set(members) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_set(_SPACES)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """The same table with A-Z standing for a-z."""
    codes = codes.copy()
    codes[65:91] = codes[97:123]
    return codes


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base and of its inverse; those for texts longer than a block are not kept."""
    global _powers
    if _powers.shape[1] >= n:
        return _powers[:, :n]
    table = np.ones((2, n if n > BLOCK_BYTES + 1 else min(2 * n, BLOCK_BYTES + 1)), np.uint64)
    table[0, 1:], table[1, 1:] = _BASE, _INVERSE
    np.cumprod(table, axis=1, out=table)
    if n <= BLOCK_BYTES + 1:
        _powers = table
    return table[:, :n]


def free_memory() -> None:
    """Give back what earlier tasks of the same Python process keep for later ones."""
    global _powers
    _powers = np.ones((2, 1), np.uint64)
    pa.default_memory_pool().release_unused()


class Hashes:
    """Hashes of any slices of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mixed(total + (end - start).astype(np.uint64))


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as (bytes, offsets of length rows + 1)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch, text: str, size: int = BLOCK_BYTES) -> Iterator[tuple]:
    """Slices of a batch holding about ``size`` bytes of text, or one longer text: (slice, bytes, offsets)."""
    if not batch.num_rows:
        return
    data, offsets = utf8(batch.column(text))
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, rows)
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the bytes in ``letters`` within each text: (starts, ends, first word of each text, with a last entry)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edges = np.unique(offsets)
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive words; shorter by n - 1 than the input."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k : k + count]
    return mixed(total)


def binaries(parts: list[np.ndarray]) -> pa.Array:
    """One binary value for each array."""
    return pa.array([p.tobytes() for p in parts], pa.binary())


def apart(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` as ``text`` and a struct ``rest`` of its other columns, whatever they are called."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(0)]
    return docs.select(F.struct(*others).alias("rest"), F.col(f"`{text}`").alias("text"))


def row_of(docs: DataFrame, text: str) -> Column:
    """The struct ``row`` of the columns that ``apart`` took apart."""
    return F.struct(*[F.col("text").alias(c) if c == text else F.col("rest").getField(c).alias(c) for c in docs.columns]).alias("row")


def kind_of(df: DataFrame, *columns: str) -> str:
    """The given columns with their types, as part of a schema."""
    return ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder: later steps survive lost executors without recomputing them."""
    spark: SparkSession = df.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
