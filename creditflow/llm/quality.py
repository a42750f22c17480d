"""Quality rules as a table of limits, compiled into one projection of built-in functions.

The figures of a text are expressions over its words and lines.  ``RULES`` gives the
range that each ratio of them must stay in; a document is kept if it breaks none.
No Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with on it as was by are be this from or an at "
    "der die und das den zu von mit ist im auf für nicht ein eine des dem sich "
    "le la les des et en un une du que est pour dans par sur pas au avec qui "
    "de el los las y se del con una su por lo como más o no a"
).split()

#: (name, figure, figure to divide by, least, most); see ``figures`` for the columns.
RULES = (
    ("mean word length", "word_chars", "n_words", 1.5, 25.0),
    ("symbols per character", "n_symbols", "word_chars", 0.0, 0.05),
    ("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.5),
    ("stop words", "n_stop_words + 1", "n_words", 0.01, 1.0),
)


def _repeated_words(words: Column, windows: Column) -> Column:
    """How many words lie in windows that occur twice or more; windows are hashes, equal ones side by side once sorted."""
    placed = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))

    def repeated(rows: Column) -> Column:
        same = lambda row, k: F.coalesce(F.get(rows, k)["hash"] == row["hash"], F.lit(False))
        marked = F.transform(rows, lambda row, k: F.when(same(row, k - 1) | same(row, k + 1), row["place"]))
        return F.sort_array(F.array_compact(marked))

    places = F.transform(F.array(placed), repeated)[0]
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-WINDOW).alias("last"))
    step = lambda so_far, place: F.struct((so_far["covered"] + F.least(F.lit(WINDOW), place - so_far["last"])).alias("covered"), place.alias("last"))
    covered = F.aggregate(places, start, step)["covered"]
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered)


def figures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with the figures that the rules use.

    Words are separated by ASCII white space; a null text has none.  ``n_dup_lines``
    counts lines that have a word and equal an earlier line, ``n_repeat_words``
    the words in five-word windows found twice or more in the text.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), value.alias("text"))
    rows = rows.select("row", "text", F.array_remove(F.split("text", r"[ \t-\r]+"), "").alias("words"))
    rows = rows.select("row", "text", "words", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    word = lambda k: F.get(F.col("words"), k)
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))), lambda first, k: F.xxhash64(first, *[word(k + j) for j in range(1, WINDOW)]))
    rows = rows.withColumn("windows", windows)
    return rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), F.col("windows")).alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
    )


def judge(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """The figures of each document, ``base_failed`` and ``kept``.

    ``base_failed`` is set for fewer than ten words, or with more than a fifth of
    them repeated; such documents are never kept.  A ratio without a
    denominator breaks no rule.
    """
    within = reduce(Column.__and__, [F.coalesce(F.try_divide(F.expr(part), F.expr(whole)).between(least, most), F.lit(True)) for _, part, whole, least, most in rules], F.lit(True))
    found = figures(docs, text).withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    return found.withColumn("kept", ~F.col("base_failed") & within)
