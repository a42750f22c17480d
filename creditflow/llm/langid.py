"""Language of a text from rank-order n-gram profiles.

A profile lists the most frequent n-grams of one to three letters, in order of
frequency.  A text gets the language whose profile is nearest: for each of the
text's own top n-grams the distance grows by how far out of place it is in the
profile, and by the full profile length if it is missing there.

Profiles are learned from a sample of labelled rows of at most
``TRAINING_ROWS`` a language; rows with few labels are all used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.textblocks import apart, blocks, kind_of, row_of

PROFILE = 300
TRAINING_ROWS = 2_000
UNKNOWN = "und"
_BITS = np.uint64(21)
_letters: np.ndarray | None = None


def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))), np.uint32)
    return _letters


def _counted(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one UTF-8 text and their counts; words are padded with one blank on either side."""
    codes = _letter_codes()[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]
    if len(codes) < 3:
        codes = np.concatenate([codes, [0, 0]]).astype(np.uint64)
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = pairs[:-1] << _BITS | codes[2:]
    inner = codes > 0
    found = np.concatenate([codes[inner], pairs[inner[:-1] | inner[1:]], triples[inner[1:-1]]])
    found.sort()
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
    return found[first], np.diff(np.append(first, len(found)))


def _top(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller code."""
    if len(keys) > PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        keys, counts = keys[counts >= least], counts[counts >= least]
    return keys[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The n-gram profile of each language in ``labelled``; rows without text or language are ignored.

    Each language is learned from the first ``TRAINING_ROWS`` of its distinct texts
    in the order of a hash, so copies of one text count once.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    place = F.xxhash64("text")
    sizes = rows.select("lang", place.alias("place")).distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    chosen = F.pmod(place, F.lit(1_000_000)) * F.col("texts") < 1_000_000 * 2 * TRAINING_ROWS
    sample = rows.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text").distinct()
    first = Window.partitionBy("lang").orderBy(F.xxhash64("text", F.lit(1)), "text")
    sample = sample.select("lang", "text", F.row_number().over(first).alias("place")).where(F.col("place") <= TRAINING_ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for batch in batches:
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counts = total[language]
                for key, n in zip(*(x.tolist() for x in _counted(text.encode("utf-8", "replace")))):
                    counts[key] += n
        for language, counts in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(counts), "gram": list(counts), "n": list(counts.values())})

    counts = sample.repartition(16, F.xxhash64("text")).mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PROFILE).collect()
    profiles: dict[str, list] = {language: [] for language in sorted({r["lang"] for r in top})}
    for row in sorted(top, key=lambda r: r["place"]):
        profiles[row["lang"]].append(row["gram"])
    return {language: np.array(grams, np.uint64) for language, grams in profiles.items() if grams}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with ``lang_pred`` and ``score``.

    ``score`` is 1 for a text whose n-grams stand exactly as in the profile and 0
    if none of them occurs there.  A text that is null or has no letter, and any
    text when there are no profiles, is ``und`` with score 0.  The same distance
    to two languages goes to the first in alphabetical order.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.zeros(0, np.uint64)
    places = np.full((len(names), len(known) + 1), -1, np.int32)
    for k, name in enumerate(names):
        places[k, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                found, scores, raw = [], [], data.tobytes()
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    top = _top(*_counted(raw[a:b])) if b > a else known[:0]
                    if not len(top) or not names:
                        found.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    at = np.searchsorted(known, top)
                    at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
                    place = places[:, at]
                    away = np.where(place < 0, PROFILE, np.abs(place - np.arange(len(top)))).sum(axis=1)
                    best = int(away.argmin())
                    found.append(names[best])
                    scores.append(1 - float(away[best]) / (PROFILE * len(top)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["rest", "text", "lang_pred", "score"])

    rows = apart(docs, text)
    found = rows.mapInArrow(predict, f"{kind_of(rows, 'rest', 'text')}, lang_pred string, score double")
    return found.select(row_of(docs, text), "lang_pred", "score")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of all ids, by their checksum; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def in_known_language(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without texts in no known language: those without letters, or sharing no n-gram with any profile."""
    profiles = learn_profiles(docs.where(~held_out(doc_id)), text, lang)
    return predict_language(docs, profiles, text).where("score > 0").select("row.*")
