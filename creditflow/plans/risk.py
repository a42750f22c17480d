"""Why loans have no score, and how well each scorecard factor tells good loans from bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.operators.scorecard import FACTORS
from creditflow.operators.skew import hot_keys, salted_join
from creditflow.plans import lending as L

OUTCOME_FACTOR = "loan_rated_pts"


def _rows_by_member(t: L.Cleaned) -> DataFrame:
    """Per member: rows in cleaned members, delinquencies and public records."""
    tables = {"members": t.members, "delinquencies": t.delinquencies, "public_records": t.public_records}
    stacked = None
    for name, df in tables.items():
        part = df.where(F.col("member_id").isNotNull()).select("member_id", F.lit(name).alias("_table"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("member_id").agg(*[F.count_if(F.col("_table") == name).alias(f"_{name}") for name in tables])


def unscored_loans(loans_scan: DataFrame, t: L.Cleaned) -> DataFrame:
    """(loan_id, member_id, reason) of every delivered loan without a total score: the first step that lost it."""
    pair = ["loan_id", "member_id"]
    complete = t.loans.select(*pair).distinct().select(F.col("loan_id").alias("_loan"), F.col("member_id").alias("_member"), F.lit(True).alias("_complete"))
    repaid = t.repayments.select("loan_id").distinct().withColumn("_repaid", F.lit(True))
    scored = L.loan_scores(t).where(F.col("total_loan_score").isNotNull()).select(*pair).distinct()
    loans = loans_scan.select(*pair).distinct()
    loans = loans.join(complete, (F.col("loan_id") == F.col("_loan")) & F.col("member_id").eqNullSafe(F.col("_member")), "left")
    loans = loans.select(*pair, "_complete").join(repaid, "loan_id", "left").join(scored, pair, "left_anti")
    known = salted_join(loans, _rows_by_member(t), "member_id", hot_keys(loans_scan, "member_id"), "left")
    rows = {name: F.coalesce(F.col(f"_{name}"), F.lit(0)) for name in ("members", "delinquencies", "public_records")}
    reason = (
        F.when(F.col("_complete").isNull(), "incomplete_loan")
        .when(F.col("_repaid").isNull(), "no_repayment")
        .when(rows["members"] == 0, "no_member")
        .when(F.greatest(*rows.values()) > 1, "quarantined")
        .when(rows["public_records"] == 0, "no_credit_history")
        .when(rows["delinquencies"] == 0, "never_delinquent")
        .otherwise("no_total")
    )
    return known.select(*pair, reason.alias("reason"))


def factor_information_value(t: L.Cleaned) -> DataFrame:
    """Per factor and points value: rows, bad rows, weight of evidence and the factor's information value.

    The factor that restates the loan's outcome is left out.
    """
    names = [f for f in FACTORS if f != OUTCOME_FACTOR]
    scored = L.scored_rows(t).select(L.is_bad_status().alias("_bad"), *[F.col(f).cast("decimal(10,2)").alias(f) for f in names])
    stack = ", ".join(f"'{f}', `{f}`" for f in names)
    values = (
        scored.selectExpr("_bad", f"stack({len(names)}, {stack}) AS (factor, points)")
        .groupBy("factor", "points")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_bad").alias("bad_rows"))
    )
    factor = Window.partitionBy("factor")  # over one row for each points value
    good = (F.col("rows") - F.col("bad_rows")) / F.sum(F.col("rows") - F.col("bad_rows")).over(factor)
    bad = F.col("bad_rows") / F.sum("bad_rows").over(factor)
    mixed = (F.col("bad_rows") > 0) & (F.col("rows") > F.col("bad_rows"))
    shares = values.select("*", F.when(mixed, good).alias("_good"), F.when(mixed, bad).alias("_bad"))
    evidence = shares.withColumn("weight_of_evidence", F.ln(F.col("_good") / F.col("_bad")))
    value = F.coalesce(F.sum((F.col("_good") - F.col("_bad")) * F.col("weight_of_evidence")).over(factor), F.lit(0.0))
    return evidence.select("factor", "points", "rows", "bad_rows", "weight_of_evidence", value.alias("information_value"))
