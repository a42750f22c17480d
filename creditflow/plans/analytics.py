"""Portfolio analytics over cleaned and trusted tables.

Aggregations group first and join afterwards wherever the grouping key allows:
a per-member aggregate is joined to the member table (unique per member), so
a member holding a large share of all loans costs one pre-aggregated row,
not a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.parsing import month_start, term_years
from creditflow.plans.lending import Cleaned, is_bad_status, join_members
from creditflow.operators.ranking import rank_within, top_n

AMOUNT = "decimal(38,2)"


def _sum_amount(col: str):
    """Sum as decimal(38,2); NULLs skipped, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(AMOUNT)


def loans_of_trusted_members(t: Cleaned, member_cols: tuple[str, ...]) -> DataFrame:
    """Cleaned loans inner-joined to trusted members on ``member_id`` (hot members salted)."""
    return join_members(t, t.loans, t.trusted_members.select("member_id", *member_cols))


def portfolio_by_state(t: Cleaned) -> DataFrame:
    rows = loans_of_trusted_members(t, ("address_state",))
    return rows.groupBy("address_state").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("member_id").alias("members"),
        F.sum("funded_amnt").cast(AMOUNT).alias("funded_amount"),
        F.avg(F.col("interest_rate").cast("double")).alias("avg_interest_rate"),
    )


def portfolio_by_purpose(t: Cleaned) -> DataFrame:
    everything = Window.partitionBy()  # over one row for each purpose
    return (
        t.loans.groupBy("loan_purpose")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("funded_amnt").cast(AMOUNT).alias("funded_amount"),
            F.avg(F.col("interest_rate").cast("double")).alias("avg_interest_rate"),
        )
        .withColumn("share", F.col("loans") / F.sum("loans").over(everything))
    )


def loans_by_issue_month(loans: DataFrame) -> DataFrame:
    return (
        loans.withColumn("issue_month", month_start("issue_date"))
        .groupBy("issue_month")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("funded_amnt").cast(AMOUNT).alias("funded_amount"))
    )


def running_funded_by_month(loans: DataFrame) -> DataFrame:
    """Monthly funded amount and its running total; the window spans distinct months only."""
    monthly = loans_by_issue_month(loans).where(F.col("issue_month").isNotNull())
    w = Window.orderBy("issue_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "issue_month", "funded_amount", F.sum("funded_amount").over(w).cast(AMOUNT).alias("cumulative_funded")
    )


def vintage_repayment(loans_latest: DataFrame, repayments_latest: DataFrame) -> DataFrame:
    """Share of funded principal repaid per issue-month cohort and term."""
    loans = loans_latest.where(F.col("funded_amnt").isNotNull()).select(
        "loan_id",
        "funded_amnt",
        month_start("issue_date").alias("issue_month"),
        term_years("loan_term_months").alias("loan_term_years"),
    )
    principal = repayments_latest.select("loan_id", F.col("total_principle_received").alias("_principal"))
    joined = loans.join(principal, "loan_id", "left")
    agg = joined.groupBy("issue_month", "loan_term_years").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amnt").cast(AMOUNT).alias("funded_amount"),
        _sum_amount("_principal").alias("principal_received"),
    )
    return agg.withColumn(
        "repaid_share",
        F.when(F.col("funded_amount") != 0, F.col("principal_received").cast("double") / F.col("funded_amount").cast("double")),
    )


def interest_rate_by_sub_grade(t: Cleaned) -> DataFrame:
    rows = loans_of_trusted_members(t, ("sub_grade",))
    return rows.groupBy("sub_grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.min("interest_rate").alias("min_rate"),
        F.max("interest_rate").alias("max_rate"),
        F.avg(F.col("interest_rate").cast("double")).alias("avg_rate"),
    )


def funded_gap_loans(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("funded_amnt") < F.col("loan_amount")).select(
        "loan_id",
        "member_id",
        "loan_amount",
        "funded_amnt",
        (F.col("loan_amount") - F.col("funded_amnt")).cast("decimal(18,2)").alias("gap"),
    )


def exposure_by_grade_and_term(t: Cleaned) -> DataFrame:
    """Funded amount per member grade, pivoted into 3-year, 5-year and other terms."""
    rows = loans_of_trusted_members(t, ("grade",))
    term = F.col("loan_term_years")
    zero = F.lit(0).cast("decimal(18,2)")
    agg = rows.groupBy("grade").agg(
        F.sum(F.when(term == 3, F.col("funded_amnt")).otherwise(zero)).cast(AMOUNT).alias("term_3_years"),
        F.sum(F.when(term == 5, F.col("funded_amnt")).otherwise(zero)).cast(AMOUNT).alias("term_5_years"),
        F.sum(F.when(term.isin(3, 5), zero).otherwise(F.col("funded_amnt"))).cast(AMOUNT).alias("term_other"),
    )
    return agg.withColumn(
        "total", (F.col("term_3_years") + F.col("term_5_years") + F.col("term_other")).cast(AMOUNT)
    )


def funded_rollup_state_purpose(t: Cleaned) -> DataFrame:
    """Funded amount by state and purpose with per-state subtotals and a grand total (ROLLUP)."""
    rows = loans_of_trusted_members(t, ("address_state",))
    agg = rows.rollup("address_state", "loan_purpose").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amnt").cast(AMOUNT).alias("funded_amount"),
    )
    level = F.when(F.col("_gid") == 0, 2).otherwise(1).cast("int")
    parts = agg.where(F.col("_gid") < 3).select(level.alias("level"), "address_state", "loan_purpose", "loans", "funded_amount")
    # A rollup over no rows has no grand total, so it is summed from the finest level.
    finest = parts.where(F.col("level") == 2)
    total = finest.agg(F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"), F.sum("funded_amount").cast(AMOUNT).alias("funded_amount"))
    none = [F.lit(None).cast("string").alias(c) for c in ("address_state", "loan_purpose")]
    return parts.unionByName(total.select(F.lit(0).alias("level"), *none, "loans", "funded_amount"))


def approx_distinct_members_by_state(members_scan: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct members per delivered state value."""
    return members_scan.groupBy("addr_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("member_id", rsd).alias("approx_members"),
    )


def top_states_by_bad_rate(t: Cleaned, n: int = 10, min_loans: int = 100) -> DataFrame:
    rows = loans_of_trusted_members(t, ("address_state",)).where(F.col("address_state").isNotNull())
    per_state = (
        rows.groupBy("address_state")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if(is_bad_status()).alias("bad_rows"))
        .where(F.col("loans") >= min_loans)
        .withColumn("bad_rate", F.col("bad_rows") / F.col("loans"))
    )
    ranked = top_n(per_state, n, [F.col("bad_rate").desc(), F.col("address_state").asc()])
    return ranked.select("rank", "address_state", "loans", "bad_rows", "bad_rate")


def top_members_by_exposure(loans: DataFrame, n: int = 100) -> DataFrame:
    per_member = (
        loans.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("funded_amnt").cast(AMOUNT).alias("funded_amount"))
    )
    ranked = top_n(per_member, n, [F.col("funded_amount").desc(), F.col("member_id").asc()])
    return ranked.select("rank", "member_id", "loans", "funded_amount")


def rank_loans_within_member(loans: DataFrame) -> DataFrame:
    rows = loans.where(F.col("member_id").isNotNull()).select("loan_id", "member_id", "funded_amnt")
    ranked = rank_within(rows, "member_id", "funded_amnt", "funded_rank", "loans_of_member")
    return ranked.select("loan_id", "member_id", "funded_amnt", "funded_rank", "loans_of_member")


def debt_burden(t: Cleaned) -> DataFrame:
    """Yearly installments of each trusted member's loans against the member's income."""
    per_member = t.loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"),
        (F.sum("monthly_installment") * F.lit(12)).cast(AMOUNT).alias("yearly_installments"),
    )
    joined = per_member.join(t.trusted_members.select("member_id", "annual_income"), "member_id")
    burden = F.when(
        F.col("annual_income") != 0,
        F.col("yearly_installments").cast("double") / F.col("annual_income").cast("double"),
    )
    return joined.select("member_id", "loans", "yearly_installments", "annual_income", burden.alias("burden"))


def members_without_history(t: Cleaned, credit_raw: DataFrame) -> DataFrame:
    per_member = t.loans.groupBy("member_id").agg(F.count(F.lit(1)).alias("loans"))
    history_keys = credit_raw.select("member_id").distinct()
    return (
        t.trusted_members.select("member_id")
        .join(history_keys, "member_id", "left_anti")
        .join(per_member, "member_id")
    )


def member_profile(t: Cleaned, loans_latest: DataFrame, repayments_latest: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per trusted member combining loans, repayments, credit history and best score."""
    latest_loans = loans_latest.select("loan_id", "member_id", "funded_amnt")
    loan_agg = latest_loans.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("funded_amnt").alias("_funded")
    )
    principal = (
        latest_loans.select("loan_id", "member_id")
        .join(repayments_latest.select("loan_id", "total_principle_received"), "loan_id")
        .groupBy("member_id")
        .agg(F.sum("total_principle_received").alias("_principal"))
    )
    best = scores.groupBy("member_id").agg(F.max("total_loan_score").alias("best_score"))
    members = t.trusted_members.select("member_id", "grade", "annual_income")
    out = (
        members.join(loan_agg, "member_id", "left")
        .join(principal, "member_id", "left")
        .join(t.trusted_delinquencies.select("member_id", "delinq_2yrs"), "member_id", "left")
        .join(t.trusted_public_records.select("member_id", "pub_rec"), "member_id", "left")
        .join(best, "member_id", "left")
    )
    return out.select(
        "member_id",
        "grade",
        "annual_income",
        F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
        F.coalesce(F.col("_funded"), F.lit(0)).cast(AMOUNT).alias("funded_amount"),
        F.coalesce(F.col("_principal"), F.lit(0)).cast(AMOUNT).alias("principal_received"),
        "delinq_2yrs",
        "pub_rec",
        "best_score",
    )
