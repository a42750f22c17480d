"""Duplicate detection, quarantine and exclusion.

Duplicate keys are found with a grouped count, which Spark pre-aggregates on
the map side, so a key holding a large share of the rows costs one partial
row per task before the shuffle.  Exclusion is an anti join; the null-safe form
can run as a sort-merge join, so the quarantine list is never assumed small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, count_col: str = "rows") -> DataFrame:
    """Keys occurring in more than one row (identical rows count; NULL keys form one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def tagged_duplicates(datasets: Iterable[tuple[str, DataFrame]], key: str) -> DataFrame:
    """Duplicate-key reports of several datasets stacked with a ``dataset`` column.

    The keys of all datasets are tagged and stacked first, so a single grouped
    count (one shuffle) serves every report.
    """
    stacked = None
    for name, df in datasets:
        tagged = df.select(F.lit(name).alias("dataset"), key)
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    counts = stacked.groupBy("dataset", key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1)


def distinct_keys(reports: DataFrame, key: str) -> DataFrame:
    """One row per key present in any report."""
    return reports.select(key).distinct()


def exclude_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not among ``keys``, comparing NULL as an ordinary value."""
    k = keys.select(F.col(key).alias("__excluded_key"))
    return df.join(k, df[key].eqNullSafe(k["__excluded_key"]), "left_anti")


def exclude_keys_not_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """SQL ``key NOT IN (keys)`` semantics, without a broadcast nested-loop plan.

    A NULL among ``keys`` removes every row; a NULL key in ``df`` is removed
    whenever ``keys`` is not empty.  The two conditions are scalar subqueries
    over the key list; the exclusion itself is a shuffle-able anti join.
    """
    stats = keys.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(key).isNull()).alias("nulls")
    )
    n = stats.select("n").scalar()
    nulls = stats.select("nulls").scalar()
    k = keys.where(F.col(key).isNotNull()).select(F.col(key).alias("__excluded_key"))
    kept = df.join(k, df[key] == k["__excluded_key"], "left_anti")
    return kept.where((nulls == 0) & (F.col(key).isNotNull() | (n == 0)))


def exact_duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct_rows, repeated_rows and distinct_keys of one table (NULL equal to NULL)."""
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(key)).alias("_nonnull_keys"),
                    F.max(F.col(key).isNull().cast("int")).alias("_has_null_key"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return (
        totals.select(
            "rows",
            distinct_rows.scalar().alias("distinct_rows"),
            (F.col("_nonnull_keys") + F.coalesce(F.col("_has_null_key"), F.lit(0))).cast("long").alias("distinct_keys"),
        )
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .select("rows", "distinct_rows", "repeated_rows", "distinct_keys")
    )
