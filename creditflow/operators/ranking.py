"""Ranks, top-n lists and score evaluation without per-group or all-pairs work.

* ``rank_within`` ranks rows inside a group by first counting rows per
  (group, value); the window then runs over distinct values only, so a group
  holding a large share of all rows never lands in one task whole.
* ``top_n`` is a global ``ORDER BY ... LIMIT``, which Spark executes as a
  per-partition top-n followed by one small merge.
* ``roc_auc`` uses the rank-sum form of the area under the ROC curve over
  counts per distinct score, never forming good-bad pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, value: str, rank_col: str = "rank",
                group_count_col: str | None = None) -> DataFrame:
    """SQL ``RANK()`` of ``value`` descending within ``group`` (ties share a rank, the next skips).

    Also adds ``group_count_col`` (rows in the group) when given.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn(rank_col, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int"))
    if group_count_col:
        ranked = ranked.withColumn(group_count_col, F.sum("__n").over(Window.partitionBy(group)).cast("long"))
    return df.join(ranked.drop("__n"), [group, value])


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based position column; fewer if fewer rows."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def roc_auc(df: DataFrame, score: str, is_bad: Column) -> DataFrame:
    """Area under the ROC curve: P(good score > bad score) + half the tie probability.

    One row: ``auc`` (NULL without both classes), ``good_rows``, ``bad_rows``.
    Rows are first counted per distinct score; the running count of bad rows
    below each score comes from a window over those distinct scores, a set
    bounded by the scorecard's finite point combinations.
    """
    per_score = df.where(F.col(score).isNotNull()).groupBy(score).agg(
        F.count_if(~is_bad).alias("g"), F.count_if(is_bad).alias("b")
    )
    below = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    contrib = per_score.withColumn("bad_below", F.coalesce(F.sum("b").over(below), F.lit(0)))
    agg = contrib.agg(
        F.sum(F.col("g") * (F.col("bad_below") + F.col("b") * F.lit(0.5))).alias("wins"),
        F.sum("g").alias("good_rows"),
        F.sum("b").alias("bad_rows"),
    )
    good = F.coalesce(F.col("good_rows"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long")
    auc = F.when((good > 0) & (bad > 0), F.col("wins") / (good.cast("double") * bad.cast("double")))
    return agg.select(auc.alias("auc"), good.alias("good_rows"), bad.alias("bad_rows"))
