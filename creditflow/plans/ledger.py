"""Checks and results of the loan books: contradictions, losses to come, and what lending earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.parsing import month_start
from creditflow.plans import lending as L

CENT = 0.01
"""How far a total may be from the sum of its parts."""

BISECTIONS = 100


def _months_between(later: str, earlier: str):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def ledger_breaks(loans_latest: DataFrame, repayments_latest: DataFrame, repayments: DataFrame) -> DataFrame:
    """``(loan_id, fault, expected, found)`` for each contradiction in a loan's newest repayment totals.

    ``parts``: the total is not the sum of principal, interest and late fees.
    ``over_repaid`` and ``under_repaid``: more principal came back than was lent, or less
    although the loan counts as fully paid.  ``fell``: cumulative principal is lower than in
    an earlier month.  A missing value contradicts nothing.
    """
    months = repayments.groupBy("loan_id", month_start("last_payment_date").alias("month")).agg(F.max("total_principle_received").alias("most"))
    newest = L.with_rebuilt_totals(repayments_latest)
    before = (
        months.join(newest.select("loan_id", "snapshot_month"), "loan_id").where("month < snapshot_month")
        .groupBy("loan_id").agg(F.max("most").alias("most"))
    )
    lent = loans_latest.select("loan_id", "funded_amnt", F.lower("loan_status").contains("fully paid").alias("settled"))
    rows = newest.join(lent, "loan_id", "left").join(before, "loan_id", "left")
    principal, total, funded = F.col("total_principle_received"), F.col("total_payment_received"), F.col("funded_amnt")
    parts = principal + F.col("total_interest_received") + F.col("total_late_fee_received")
    checks = [
        ("parts", F.abs(total - parts) > F.lit(CENT).cast("decimal(3,2)"), parts, total),
        ("over_repaid", principal > funded, funded, principal),
        ("under_repaid", F.col("settled") & (principal < funded), funded, principal),
        ("fell", principal < F.col("most"), F.col("most"), principal),
    ]
    faults = [
        F.when(broken, F.struct(F.lit(name).alias("fault"), expected.cast("decimal(18,2)").alias("expected"), found.cast("decimal(18,2)").alias("found")))
        for name, broken, expected, found in checks
    ]
    return rows.select("loan_id", F.explode(F.array_compact(F.array(*faults))).alias("f")).select("loan_id", "f.*")


def vintage_loss_forecast(loans_latest: DataFrame, repayments_latest: DataFrame, last_year: int = 2018) -> DataFrame:
    """Principal that each issue year has lost by ``last_year`` and will finally have lost, by the chain ladder.

    Losses of a year grow from one age to the next as those of all older years did.
    After the join, all steps work on one row for each issue year and age.
    """
    seen = repayments_latest.select("loan_id", "snapshot_month", F.coalesce("total_principle_received", F.lit(0)).alias("principal"))
    loans = loans_latest.select("loan_id", "funded_amnt", month_start("issue_date").alias("issued"), L.is_bad_status().alias("bad")).join(seen, "loan_id")
    loans = loans.where((F.col("snapshot_month") >= F.col("issued")) & F.col("funded_amnt").isNotNull() & (F.year("issued") <= last_year))
    lost = F.when(F.col("bad"), F.greatest(F.col("funded_amnt") - F.col("principal"), F.lit(0))).otherwise(0)
    by_age = loans.groupBy(F.year("issued").alias("issue_year"), (F.year("snapshot_month") - F.year("issued")).alias("age")).agg(
        F.sum("funded_amnt").alias("funded"), F.sum(lost).cast("decimal(38,2)").alias("lost"))
    years = by_age.groupBy("issue_year").agg(
        F.sum("funded").cast("decimal(38,2)").alias("funded_amount"), F.map_from_entries(F.collect_list(F.struct("age", "lost"))).alias("losses"))

    so_far = Window.partitionBy("issue_year").orderBy("age")
    ages = years.select("issue_year", "funded_amount", "losses", F.explode(F.sequence(F.lit(0), F.lit(last_year) - F.col("issue_year"))).alias("age"))
    ages = ages.withColumn("loss", F.sum(F.coalesce(F.try_element_at("losses", "age"), F.lit(0))).over(so_far).cast("decimal(38,2)"))
    ages = ages.withColumn("next", F.lead("loss").over(so_far))
    growth = F.sum("next").cast("double") / F.nullif(F.sum("loss").cast("double"), F.lit(0.0))
    steps = ages.where("next is not null").groupBy("age").agg(F.coalesce(growth, F.lit(1.0)).alias("growth"))
    to_come = F.product("growth").over(Window.orderBy(F.desc("age")))  # over one row for each age in years
    newest = ages.where(F.col("age") == F.lit(last_year) - F.col("issue_year")).join(steps.select("age", to_come.alias("growth")), "age", "left")
    newest = newest.withColumn("forecast_loss", F.col("loss").cast("double") * F.coalesce("growth", F.lit(1.0)))
    share = F.col("forecast_loss") / F.nullif(F.col("funded_amount").cast("double"), F.lit(0.0))
    return newest.select("issue_year", "funded_amount", F.col("loss").alias("loss_so_far"), "forecast_loss", share.alias("loss_share"))


def finished_payments(loans_latest: DataFrame, repayments_latest: DataFrame) -> DataFrame:
    """``(loan_id, member_id, funded, months, paid, last)`` of loans that ended, with how many months they ran."""
    status = F.lower("loan_status")
    ended = loans_latest.where((status.contains("fully paid") | L.is_bad_status()) & (F.col("funded_amnt") > 0))
    amounts = ["total_principle_received", "total_interest_received", "total_late_fee_received", "total_payment_received", "last_payment_amount"]
    seen = L.with_rebuilt_totals(repayments_latest.dropna(subset=amounts)).select("loan_id", "snapshot_month", F.col("total_payment_received").alias("paid"), "last_payment_amount")
    rows = ended.select("loan_id", "member_id", F.col("funded_amnt").alias("funded"), month_start("issue_date").alias("issued")).join(seen, "loan_id")
    rows = rows.withColumn("months", _months_between("snapshot_month", "issued")).where("months >= 1 and paid >= 0")
    last = F.when(F.col("months") == 1, F.col("paid")).otherwise(F.least("paid", F.greatest("last_payment_amount", F.lit(0))))
    return rows.select("loan_id", "member_id", "funded", "months", "paid", last.alias("last"))


def realised_return_by_grade(payments: DataFrame, members_latest: DataFrame) -> DataFrame:
    """Yearly internal rate of return of finished loans for each grade that members were assigned.

    The last payment falls in a loan's last month, the rest evenly on those before.  Loans are first
    summed by grade and duration, so the rate is sought over one amount for each month.
    """
    graded = payments.join(members_latest.select("member_id", "grade"), "member_id", "left")
    rest = F.sum((F.col("paid") - F.col("last")).cast("double"))
    sums = graded.groupBy("grade", "months").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("funded").alias("funded"), F.sum("paid").alias("paid"), F.sum("last").cast("double").alias("last"), rest.alias("rest"))
    amount = F.when(F.col("month") == F.col("months"), F.col("last")).otherwise(F.col("rest") / (F.col("months") - 1))
    flows = sums.select("*", F.explode(F.sequence(F.lit(1), F.col("months"))).alias("month")).groupBy("grade", "month").agg(F.sum(amount).alias("amount"))
    flows = flows.groupBy("grade").agg(F.collect_list(F.struct("month", "amount")).alias("flows"))
    totals = sums.groupBy("grade").agg(
        F.sum("loans").alias("loans"), F.sum("funded").cast("decimal(38,2)").alias("funded_amount"), F.sum("paid").cast("decimal(38,2)").alias("paid_amount"))
    rows = totals.join(flows.withColumnRenamed("grade", "of"), F.col("grade").eqNullSafe(F.col("of")))

    # What a payment one month later is worth now lies between 1 and funded / paid.
    ratio = F.col("funded_amount").cast("double") / F.col("paid_amount").cast("double")

    def halved(bounds, _):
        middle = (bounds["low"] + bounds["high"]) / 2
        worth = F.aggregate("flows", F.lit(0.0), lambda total, flow: total + flow["amount"] * F.pow(middle, flow["month"]))
        above = worth > F.col("funded_amount").cast("double")
        return F.struct(F.when(above, bounds["low"]).otherwise(middle).alias("low"), F.when(above, middle).otherwise(bounds["high"]).alias("high"))

    bounds = F.struct(F.least(F.lit(1.0), ratio).alias("low"), F.greatest(F.lit(1.0), ratio).alias("high"))
    discount = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), bounds, halved, lambda b: (b["low"] + b["high"]) / 2)
    earned = F.when(F.col("paid_amount") == 0, -1.0).otherwise(F.pow(discount, F.lit(-12.0)) - 1)
    return rows.select("grade", "loans", "funded_amount", "paid_amount", earned.alias("annual_return"))
