"""Cleaning steps: renames, stamps, required columns, repairs and imputation.

Each step is a plain function of a DataFrame and column names, meant to be
chained with ``DataFrame.transform``.  None of them runs an action: the
imputed mean is a scalar subquery that stays inside the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.parsing import digits_to_int, is_numeric_zero, term_years, truncate_to_int


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, keeping their positions."""
    return df.withColumnsRenamed(dict(mapping))


def stamp_ingest(df: DataFrame, run_ts: datetime, column: str = "ingest_date") -> DataFrame:
    """Append one processing timestamp, the same literal on every row of the run."""
    return df.withColumn(column, F.lit(run_ts).cast("timestamp"))


def require(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL; zero and empty values stay."""
    return df.where(F.col(column).isNotNull())


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop a row if any listed column is NULL (or NaN for floating columns)."""
    return df.dropna(how="any", subset=list(columns))


def keep_digits_as_int(df: DataFrame, column: str) -> DataFrame:
    """Delete every non-digit from ``column`` and read the rest as int; empty gives NULL."""
    return df.withColumn(column, digits_to_int(column))


def floor_mean(df: DataFrame, column: str):
    """Floor of the mean of the non-NULL values of ``column`` as a scalar-subquery ``Column``."""
    return df.agg(F.floor(F.avg(column)).alias(f"avg_{column}")).scalar()


def impute_floor_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill NULLs of ``column`` with the floor of its mean; if every value is NULL they stay NULL.

    The mean is computed from the same rows (repeats included) as a scalar
    subquery, so no value travels through the Python driver.
    """
    mean = floor_mean(df, column)
    return df.withColumn(column, F.coalesce(F.col(column), mean.try_cast("int")))


def replace_overlong(df: DataFrame, column: str, max_len: int = 2, marker: str = "NA") -> DataFrame:
    """Values longer than ``max_len`` characters become ``marker``; NULL and shorter values stay."""
    c = F.col(column)
    return df.withColumn(column, F.when(F.length(c) > max_len, F.lit(marker)).otherwise(c))


def term_to_years(df: DataFrame, column: str, new_name: str) -> DataFrame:
    """Turn a ' 36 months' term into whole years, renamed in place; unreadable text gives NULL."""
    return df.withColumn(column, term_years(column)).withColumnRenamed(column, new_name)


def restrict_vocabulary(df: DataFrame, column: str, allowed: Iterable[str], fallback: str) -> DataFrame:
    """Keep values in ``allowed`` (case-sensitive); anything else, NULL included, becomes ``fallback``."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isin(list(allowed)), c).otherwise(F.lit(fallback)))


def repair_total(df: DataFrame, total: str, principal: str, parts: Iterable[str]) -> DataFrame:
    """Where ``total`` is 0 and ``principal`` is not, rebuild ``total`` as the sum of ``parts``."""
    rebuilt = None
    for p in parts:
        rebuilt = F.col(p) if rebuilt is None else rebuilt + F.col(p)
    cond = (F.col(total) == 0) & (F.col(principal) != 0)
    return df.withColumn(total, F.when(cond, rebuilt.cast(df.schema[total].dataType)).otherwise(F.col(total)))


def drop_zero(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is 0 or NULL; negative values stay."""
    return df.where(F.col(column) != 0)


def null_numeric_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Text that reads as a number equal to zero ('0', '0.0') becomes NULL; other text stays."""
    return df.withColumns(
        {c: F.when(is_numeric_zero(c), F.lit(None).cast("string")).otherwise(F.col(c)) for c in columns}
    )


def truncate_counters(df: DataFrame, columns: Iterable[str], fill: int | None = None) -> DataFrame:
    """Truncate counters toward zero to int; with ``fill`` set, NULLs become that value."""
    out = {}
    for c in columns:
        v = truncate_to_int(c)
        out[c] = F.coalesce(v, F.lit(fill).cast("int")) if fill is not None else v
    return df.withColumns(out)
