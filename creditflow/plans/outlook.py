"""What to expect of open loans: survival without default, default probabilities and coming payments."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.parsing import month_start, term_years
from creditflow.plans import lending as L

OPEN_STATUS_WORDS = ("current", "in grace period", "late (16-30 days)", "late (31-120 days)")
GONE = 0.005
"""A balance this small, in the loan's currency, counts as repaid."""

GRANT_FACTORS = (
    "delinq_pts", "public_rec_pts", "public_record_bankruptcies_pts", "public_inq_last6_mths_pts",
    "home_pts", "credit_rated_pts", "grade_pts",
)
"""Factors known when a loan is granted; the others come from its repayments or outcome."""


def default_survival_by_term(loans_latest: DataFrame, repayments_latest: DataFrame) -> DataFrame:
    """Share of loans free of default at each age in months, per term, by the product-limit estimate.

    A loan that has not defaulted counts as at risk up to the age at which it was last seen.
    """
    seen = repayments_latest.where(F.col("snapshot_month").isNotNull()).select("loan_id", "snapshot_month")
    loans = loans_latest.where(F.col("loan_status").isNotNull()).select(
        "loan_id", month_start("issue_date").alias("issued"), term_years("loan_term_months").alias("loan_term_years"), L.is_bad_status().alias("bad"))
    months = (F.year("snapshot_month") - F.year("issued")) * 12 + F.month("snapshot_month") - F.month("issued")
    ages = (
        loans.join(seen, "loan_id")
        .groupBy("loan_term_years", months.cast("int").alias("age"))
        .agg(F.count(F.lit(1)).alias("loans"), F.count_if("bad").alias("defaults"))
        .where(F.col("age") >= 0)
    )
    term = Window.partitionBy("loan_term_years").orderBy("age")  # over one row for each age
    at_risk = F.sum("loans").over(term.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = ages.withColumn("at_risk", at_risk).where(F.col("defaults") > 0)
    share = F.product(1 - F.col("defaults") / F.col("at_risk")).over(term.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return table.select("loan_term_years", "age", "at_risk", "defaults", share.alias("surviving_share"))


def repayment_forecast(loans_latest: DataFrame, repayments_latest: DataFrame, first_month: str = "2019-07-01") -> DataFrame:
    """Interest and principal that all open loans will pay in each month from ``first_month`` on.

    The balance before each payment follows from the annuity formula, so a loan's
    months need no iteration.  Loans whose installment never lowers the balance are left out.
    """
    status = F.lower("loan_status")
    is_open = F.lit(False)
    for word in OPEN_STATUS_WORDS:
        is_open = is_open | status.contains(word)
    paid = repayments_latest.select("loan_id", "total_principle_received")
    start = (F.col("funded_amnt") - F.coalesce("total_principle_received", F.lit(0))).cast("double")
    loans = (
        loans_latest.where(is_open).join(paid, "loan_id", "left")
        .select(start.alias("start"), (F.col("interest_rate").cast("double") / 1200).alias("rate"), F.col("monthly_installment").cast("double").alias("installment"))
        .where((F.col("start") > GONE) & (F.col("installment") > F.col("start") * F.col("rate")))
    )
    start, rate, installment = F.col("start"), F.col("rate"), F.col("installment")
    growing = F.ln((installment - GONE * rate) / (installment - start * rate)) / F.log1p(rate)
    payments = F.ceil(F.when(rate == 0, (start - GONE) / installment).otherwise(growing)).cast("int")
    rows = loans.select("*", F.explode(F.sequence(F.lit(0), payments - 1)).alias("k"))
    growth = F.expm1(F.col("k") * F.log1p(rate))
    balance = F.when(rate == 0, start - F.col("k") * installment).otherwise(start + growth * (start - installment / rate))
    rows = rows.withColumn("balance", balance).withColumn("interest", F.col("balance") * rate)
    rows = rows.withColumn("payment", F.least(installment, F.col("balance") + F.col("interest")))
    months = rows.groupBy("k").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("interest").alias("interest"),
        F.sum(F.col("payment") - F.col("interest")).alias("principal"), F.sum("payment").alias("payment"))
    return months.select(F.add_months(F.lit(first_month).cast("date"), F.col("k")).alias("month"), "loans", "interest", "principal", "payment")


def with_outcome(t: L.Cleaned) -> DataFrame:
    """Scored rows with ``outcome``: 'bad', 'good' for loans fully paid, else 'open'."""
    good = F.coalesce(F.lower("loan_status").contains("fully paid"), F.lit(False))
    outcome = F.when(L.is_bad_status(), "bad").when(good, "good").otherwise("open")
    return L.scored_rows(t).select("loan_id", "member_id", outcome.alias("outcome"), *[F.col(f).cast("double").alias(f) for f in GRANT_FACTORS])


def finished_counts(scored: DataFrame) -> DataFrame:
    """Rows with a known outcome, counted for each combination of points; the rules bound how many there are."""
    known = scored.where(F.col("outcome") != "open").dropna(subset=list(GRANT_FACTORS))
    return known.groupBy(*GRANT_FACTORS, (F.col("outcome") == "bad").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("rows"))


def default_log_odds(counts: DataFrame) -> Column:
    """Log-odds of default as an expression over the factors, fitted to ``finished_counts`` without penalty.

    NULL without any finished loan; infinite if all had the same outcome.
    """
    if counts.isEmpty():
        return F.lit(None).cast("double")
    rows = VectorAssembler(inputCols=list(GRANT_FACTORS), outputCol="features").transform(counts)
    model = LogisticRegression(weightCol="rows", regParam=0.0, maxIter=1000, tol=1e-12).fit(rows)
    odds = F.lit(float(model.intercept))
    for factor, weight in zip(GRANT_FACTORS, model.coefficients.toArray()):
        odds = odds + F.col(factor) * F.lit(float(weight))
    return odds


def default_probability(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """How likely each scored loan is to default; NULL where a factor has no points."""
    chance = 1 / (1 + F.exp(-default_log_odds(counts)))
    return scored.select("loan_id", "member_id", "outcome", chance.alias("default_probability"))
