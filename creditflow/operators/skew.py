"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution can split a skewed sort-merge join only when both inputs
come straight from a shuffle, which is not the case once a dimension is itself
the result of joins on the same key.  ``salted_join`` therefore spreads hot
keys explicitly:

* hot keys are the keys holding at least ``share`` of the big side's rows, so
  there are at most ``1 / share`` of them, a proven bound on the key list that
  is broadcast to tag rows;
* rows of a hot key get a salt from a hash of their own values (deterministic,
  so a recomputed partition after an executor loss gets the same salts) and
  the dimension rows of hot keys are repeated once per salt;
* one shuffle join on (key, salt) then spreads a hot key over ``salts`` tasks,
  while every other key keeps salt 0 and joins as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.001
DEFAULT_SALTS = 64
REPEAT_BLOCK = 10_000


def key_rows(df: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Each key with the number of its rows, or the sum of their ``weight``, as ``_rows``; no NULL key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_rows"))


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_SHARE, weight: str | None = None) -> DataFrame:
    """Keys holding at least ``share`` of the rows, or of the sum of ``weight``; at most ``1 / share`` keys.

    Counting is a partially aggregated group-by over the key column only; the
    total is a scalar subquery over those counts, so nothing passes through the
    driver and the key column is read once.
    """
    counts = key_rows(df, key, weight)
    total = counts.agg(F.sum("_rows").alias("n")).scalar()
    return counts.where(F.col("_rows") >= total * F.lit(share)).select(key)


def salted_join(big: DataFrame, dimension: DataFrame, key: str, hot: DataFrame, how: str = "inner",
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """``big`` joined to ``dimension`` on ``key`` with hot keys spread over ``salts`` partitions.

    ``dimension`` must hold at most one row per key (a trusted member table,
    for instance), so repeating its hot rows adds at most ``salts`` rows per
    hot key.  ``how`` is ``inner`` or ``left`` (``big`` preserved).
    """
    tag = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = big.join(tag, key, "left").select(
        *big.columns,
        F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int").alias("_salt"),
    )
    all_salts = F.sequence(F.lit(0), F.lit(salts - 1))
    salted_dim = dimension.join(tag, key, "left").select(
        *dimension.columns,
        F.explode(F.when(F.col("_hot"), all_salts).otherwise(F.array(F.lit(0)))).alias("_salt"),
    )
    return salted_big.join(salted_dim, [key, "_salt"], how).drop("_salt")


def repeat_rows(df: DataFrame, times: str, block: int = REPEAT_BLOCK) -> DataFrame:
    """Each row of ``df`` as often as its column ``times`` says, without that column.

    The repeats are dealt over all tasks in blocks of at most ``block`` rows, so a row
    that is repeated very often keeps no single task busy.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(block).cast("long"))
    blocks = df.where(F.col(times) > 0).select("*", F.explode(starts).alias("_start")).repartition(tasks)
    size = F.least(F.col(times) - F.col("_start"), F.lit(block)).cast("int")
    repeats = blocks.select(*df.columns, F.explode(F.array_repeat(F.lit(True), size)).alias("_repeat"))
    return repeats.drop(times, "_repeat")
