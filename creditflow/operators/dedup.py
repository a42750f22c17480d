"""Latest-row upserts, version history and late-arrival detection.

``latest_by_key`` keeps, per key, the row with the greatest ordering tuple.  It
is a grouped ``max`` over a struct, which Spark aggregates partially on the
map side: a key with millions of deliveries shrinks to one candidate per task
before the shuffle, and the result does not depend on delivery order, so
applying a delivery twice or out of order changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest (NULL lowest in each position).

    Every column of ``df`` is appended to the tuple after ``order`` so ties
    resolve deterministically; exact repeats collapse.
    """
    cols = [c for c in df.columns if c != key]
    ordered = [(F.col(o) if isinstance(o, str) else o) for o in order]
    names = [f"__o{i}" for i in range(len(ordered))]
    packed = F.struct(*[o.alias(n) for o, n in zip(ordered, names)], *[F.col(c) for c in cols])
    best = df.groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in cols])


def upsert_latest(current: DataFrame | None, delivery: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """Merge a delivery into a current table keyed by ``key``; the greatest ordering tuple wins."""
    both = delivery if current is None else current.unionByName(delivery)
    return latest_by_key(both, key, order)


def versions(df: DataFrame, key: str, time_col: str, compare: Sequence[str],
             tiebreak: Sequence[str] | None = None, bucket_seconds: int = 86400) -> DataFrame:
    """Slowly changing history: one row per run of identical ``compare`` values per key.

    Exact repeats collapse first (a partially aggregated ``distinct``).  Rows
    are ordered by ``time_col`` then by ``tiebreak`` columns (the compared ones
    by default, NULL lowest); a row opens a new version when any compared value
    differs from the previous row.  Output adds ``valid_from``, ``valid_to``
    (next version's start, NULL for the last), ``is_current``, and for each
    compared column ``previous_<column>``: its value in the version before
    (``has_previous`` tells a first version from a change out of NULL).

    No key is ordered in a single task: windows run per (key, time bucket),
    and the row before each bucket's first row comes from a window over one
    summary row per (key, bucket), whose size is bounded by the time span, not
    by the number of rows.
    """
    order_cols = [time_col] + list(tiebreak or compare)
    order = [F.col(time_col).asc()] + [F.col(c).asc_nulls_first() for c in (tiebreak or compare)]
    bucket = F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    rows = df.distinct().withColumn("__b", bucket)
    packed_order = F.struct(*[F.col(c) for c in order_cols])
    packed_values = F.struct(*[F.col(c).alias(f"__v{i}") for i, c in enumerate(compare)])

    # Last row (by order) of each (key, bucket), and the last row of the key's previous bucket.
    last = rows.groupBy(key, "__b").agg(F.max_by(packed_values, packed_order).alias("__last"))
    wb = Window.partitionBy(key).orderBy("__b")
    before_bucket = last.select(key, "__b", F.lag("__last").over(wb).alias("__prev_bucket"))

    w = Window.partitionBy(key, "__b").orderBy(*order)
    prev_in_bucket = F.lag(packed_values).over(w)
    with_prev = rows.join(before_bucket, [key, "__b"]).withColumn(
        "__prev", F.coalesce(prev_in_bucket, F.col("__prev_bucket"))
    )
    changed = None
    for i, c in enumerate(compare):
        diff = ~F.coalesce(F.col(c).eqNullSafe(F.col(f"__prev.__v{i}")), F.lit(False))
        changed = diff if changed is None else (changed | diff)
    starts = with_prev.where(F.col("__prev").isNull() | changed).withColumns(
        {f"previous_{c}": F.col(f"__prev.__v{i}") for i, c in enumerate(compare)}
    ).withColumn("__has_previous", F.col("__prev").isNotNull()).drop("__prev", "__prev_bucket")

    # Next start: within the bucket, else the first start of the key's next bucket holding one.
    first_start = starts.groupBy(key, "__b").agg(F.min_by(F.col(time_col), packed_order).alias("__first"))
    next_bucket = first_start.select(key, "__b", F.lead("__first").over(wb).alias("__next_bucket"))
    ws = Window.partitionBy(key, "__b").orderBy(*order)
    return (
        starts.join(next_bucket, [key, "__b"])
        .withColumn("valid_from", F.col(time_col))
        .withColumn("valid_to", F.coalesce(F.lead(time_col).over(ws), F.col("__next_bucket")))
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumnRenamed("__has_previous", "has_previous")
        .drop("__b", "__next_bucket")
    )


def late_arrivals(df: DataFrame, key: str, version: str, landed: str) -> DataFrame:
    """Rows that landed after a row of the same key with a newer ``version`` had already landed.

    Adds ``newer_landed_at``: the earliest landing among rows with a greater
    ``version``.  A row is late when that is earlier than its own landing.
    The earliest landing per (key, version) is aggregated first, and the
    suffix minimum runs over those distinct versions only, so no key's rows
    are paired with each other.  NULL versions are never late nor newer.
    """
    per_version = (
        df.where(F.col(version).isNotNull())
        .groupBy(key, version)
        .agg(F.min(landed).alias("__first_landed"))
    )
    w = Window.partitionBy(key).orderBy(F.col(version).desc()).rowsBetween(Window.unboundedPreceding, -1)
    newer = per_version.withColumn("newer_landed_at", F.min("__first_landed").over(w)).select(
        key, version, "newer_landed_at"
    )
    return (
        df.where(F.col(version).isNotNull())
        .join(newer, [key, version])
        .where(F.col("newer_landed_at") < F.col(landed))
    )
