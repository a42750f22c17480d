"""Members quarantined only because their rows repeat each other, released with one row for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.plans import lending as L

STAMPS = ("received_at", "ingest_date")
TABLES = ("members", "delinquencies", "public_records")


def _compared(df: DataFrame) -> DataFrame:
    """Per member: the lowest and highest row without landing stamps, and the earliest stamps."""
    values = F.struct(*[c for c in df.columns if c not in ("member_id", *STAMPS)])
    stamps = [F.min(c).alias(c) for c in STAMPS if c in df.columns]
    return df.groupBy("member_id").agg(F.min(values).alias("low"), F.max(values).alias("high"), *stamps)


def still_quarantined(t: L.Cleaned) -> DataFrame:
    """Members with rows that differ from each other in any of the three member-keyed tables."""
    differing = [_compared(getattr(t, name)).where("low != high").select("member_id") for name in TABLES]
    return differing[0].union(differing[1]).union(differing[2]).distinct()


def released_rows(t: L.Cleaned, staying: DataFrame) -> dict[str, DataFrame]:
    """For each table one row of every member who leaves quarantine, the one that landed first."""
    released = t.quarantine.where(F.col("member_id").isNotNull()).join(staying, "member_id", "left_anti")
    out = {}
    for name in TABLES:
        df = getattr(t, name)
        columns = [F.col(c) if c in ("member_id", *STAMPS) else F.col("low").getField(c).alias(c) for c in df.columns]
        out[name] = _compared(df).join(released, "member_id", "left_semi").select(*columns)
    return out


def released_scores(t: L.Cleaned, rows: dict[str, DataFrame]) -> DataFrame:
    """Loan scores of the released members, from their single rows."""
    return L.loan_scores(L.Cleaned(rows["members"], t.loans, t.repayments, rows["delinquencies"], rows["public_records"], run_ts=t.run_ts))
