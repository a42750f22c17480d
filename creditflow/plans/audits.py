"""Data-quality audits of the raw feeds and of each cleaning rule.

Every audit is one or two grouped aggregations over the feeds (partially
aggregated on the map side) plus, where a set of known keys is needed, an anti
join against *distinct* keys, so no audit broadcasts a table that grows with
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.rules import KeywordRule
from creditflow.operators.quality import exact_duplicate_counts
from creditflow.operators.scorecard import STANDARD_CARD, STANDARD_RULES, factor_points
from creditflow.operators.skew import hot_keys, salted_join
from creditflow.plans import lending as L
from creditflow.sources.feeds import typed_column
from creditflow.sources.schemas import FEEDS, TEXT, TIME, key_column


def feed_quality(raw: DataFrame, feed: str) -> DataFrame:
    """Per column (``received_at`` excluded): rows, NULL values and values failing their type."""
    cols = [(n, k) for n, k in FEEDS[feed] if k != TIME]
    paired = raw.select(
        *[F.col(n).alias(f"r_{i}") for i, (n, _) in enumerate(cols)],
        *[typed_column(n, k).alias(f"t_{i}") for i, (n, k) in enumerate(cols)],
    )
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (_, kind) in enumerate(cols):
        aggs.append(F.count_if(F.col(f"r_{i}").isNull()).alias(f"n_{i}"))
        bad = F.lit(0).cast("long") if kind == TEXT else F.count_if(
            F.col(f"r_{i}").isNotNull() & F.col(f"t_{i}").isNull()
        )
        aggs.append(bad.alias(f"b_{i}"))
    summary = paired.agg(*aggs)
    stack = ", ".join(f"'{n}', n_{i}, b_{i}" for i, (n, _) in enumerate(cols))
    return summary.selectExpr(
        f"'{feed}' AS feed", "rows", f"stack({len(cols)}, {stack}) AS (column_name, null_values, bad_values)"
    ).select("feed", "column_name", "rows", F.col("null_values").cast("long"), F.col("bad_values").cast("long"))


def exact_duplicates(raw: DataFrame, feed: str) -> DataFrame:
    return exact_duplicate_counts(raw, key_column(feed)).select(F.lit(feed).alias("feed"), "*")


def orphan_loans(loans_raw: DataFrame, members_raw: DataFrame) -> DataFrame:
    """(loan_id, member_id) pairs whose member is missing or unknown to the member feed."""
    known = members_raw.select("member_id").distinct().withColumn("_known", F.lit(True))
    loans = loans_raw.groupBy("loan_id", "member_id").agg(F.count(F.lit(1)).alias("rows"))
    checked = salted_join(loans, known, "member_id", hot_keys(loans_raw, "member_id"), "left")
    reason = F.when(F.col("member_id").isNull(), "no_member_id").otherwise("unknown_member")
    return checked.where(F.col("_known").isNull()).select("loan_id", "member_id", reason.alias("reason"), "rows")


def orphan_repayments(repayments_raw: DataFrame, loans_raw: DataFrame) -> DataFrame:
    known = loans_raw.select("loan_id").distinct()
    return (
        repayments_raw.groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(known, "loan_id", "left_anti")
    )


def credit_history_conflicts(credit_scan: DataFrame) -> DataFrame:
    """Members with at least two distinct credit-history rows (``received_at`` ignored)."""
    distinct_rows = credit_scan.drop("received_at").distinct()
    return (
        distinct_rows.groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("delinq_2yrs").alias("min_delinq_2yrs"),
            F.max("delinq_2yrs").alias("max_delinq_2yrs"),
        )
        .where(F.col("versions") >= 2)
    )


def duplicate_loan_ids(loans_raw: DataFrame) -> DataFrame:
    """Loan ids in more than one row, with the number of differing versions among them."""
    per_version = loans_raw.groupBy(*loans_raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("loan_id")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def quarantine_impact(t: L.Cleaned) -> DataFrame:
    """Rows kept and removed by quarantine in each member-keyed table."""
    q = t.quarantine.select(F.col("member_id").alias("_q"), F.lit(True).alias("_quarantined"))
    out = None
    for name, df in (("members", t.members), ("delinquencies", t.delinquencies), ("public_records", t.public_records)):
        flagged = df.select("member_id").join(q, F.col("member_id").eqNullSafe(F.col("_q")), "left")
        removed = F.coalesce(F.col("_quarantined"), F.lit(False))
        agg = flagged.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(~removed).alias("trusted_rows"),
            F.count_if(removed).alias("removed_rows"),
            (
                F.count_distinct(F.when(removed, F.col("member_id")))
                + F.coalesce(F.max(F.when(removed & F.col("member_id").isNull(), 1).otherwise(0)), F.lit(0))
            ).cast("long").alias("removed_members"),
        )
        rep = agg.select(F.lit(name).alias("dataset"), "*")
        out = rep if out is None else out.unionByName(rep)
    return out


def purpose_remap_report(loans_scan: DataFrame) -> DataFrame:
    """Delivered purposes that cleaning replaces with 'other', among the loans it keeps."""
    kept = L.loans_complete(loans_scan)
    return (
        kept.where(~F.col("loan_purpose").isin(list(L.ALLOWED_PURPOSES)))
        .groupBy(F.col("loan_purpose").alias("raw_purpose"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def repayment_repairs(repayments_scan: DataFrame) -> DataFrame:
    """Cleaned repayment rows whose delivered zero total was rebuilt from its parts."""
    complete = repayments_scan.transform(lambda d: d.dropna(subset=list(L.REPAYMENT_MONEY)))
    needs = complete.where((F.col("total_payment_received") == 0) & (F.col("total_principle_received") != 0))
    repaired = (
        F.col("total_principle_received") + F.col("total_interest_received") + F.col("total_late_fee_received")
    ).cast("decimal(18,2)")
    return needs.select(
        "loan_id", F.col("total_payment_received").alias("original_total"), repaired.alias("repaired_total")
    ).where(F.col("repaired_total") != 0)


def grade_mismatch_members(trusted_members: DataFrame) -> DataFrame:
    """Trusted members graded A-E whose sub-grade is not their letter followed by 1-5."""
    g, s = F.col("grade"), F.col("sub_grade")
    matches = F.coalesce(
        (F.length(s) == 2) & (F.substring(s, 1, 1) == g) & F.substring(s, 2, 1).isin("1", "2", "3", "4", "5"),
        F.lit(False),
    )
    return trusted_members.where(g.isin("A", "B", "C", "D", "E") & ~matches).select("member_id", "grade", "sub_grade")


def home_ownership_points_audit(trusted_members: DataFrame) -> DataFrame:
    """Points each delivered home type earns, and how many trusted members carry it."""
    rule: KeywordRule = STANDARD_RULES.factors["home_pts"]
    per_type = trusted_members.groupBy("home_ownership").agg(F.count(F.lit(1)).alias("members"))
    return per_type.withColumn("home_pts", factor_points(rule, STANDARD_CARD))


def with_delivered_row(raw: DataFrame, feed: str) -> DataFrame:
    """The typed scan of a raw feed plus ``row``: the row's delivered text values as JSON."""
    return raw.select(F.to_json(F.struct(*raw.columns)).alias("row"), *[typed_column(n, k) for n, k in FEEDS[feed]])


def _any_null(columns) -> Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return cond


def rejected(members_raw: DataFrame, loans_raw: DataFrame, repayments_raw: DataFrame) -> DataFrame:
    """Every raw row cleaning removes, with its feed and first reason, kept as delivered.

    Columns: ``feed``, ``reason`` and ``row`` (the delivered text values as JSON),
    so a rejected value such as ``n/a`` stays visible.
    """
    def tag(df: DataFrame, feed: str, reason: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), F.lit(reason).alias("reason"), "row")

    members = with_delivered_row(members_raw, "members").where(F.col("annual_inc").isNull())
    loans = with_delivered_row(loans_raw, "loans").where(_any_null(L.LOAN_REQUIRED))
    reps = with_delivered_row(repayments_raw, "repayments")
    rep_missing = reps.where(_any_null(L.REPAYMENT_MONEY))
    rep_zero = L.repaired_repayments(reps).where(F.col("total_payment_received") == 0)
    return (
        tag(members, "members", "no_income")
        .unionByName(tag(loans, "loans", "missing_required"))
        .unionByName(tag(rep_missing, "repayments", "missing_required"))
        .unionByName(tag(rep_zero, "repayments", "zero_total"))
    )


def rejected_counts(rejected_rows: DataFrame) -> DataFrame:
    return rejected_rows.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))
