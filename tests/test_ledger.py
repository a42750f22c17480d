"""Returns of finished loans against payments discounted one by one, and edge rows of the loan book checks."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from creditflow.plans import jobs, ledger

LOANS = "loan_id string, funded_amnt decimal(18,2), loan_status string, issue_date string"
REPAYMENTS = (
    "loan_id string, total_principle_received decimal(18,2), total_interest_received decimal(18,2), total_late_fee_received decimal(18,2), "
    "total_payment_received decimal(18,2), last_payment_date string, snapshot_month date")


def test_payments_discounted_at_the_return_equal_the_amount_lent(spark, tables_dir):
    loans, repayments = jobs.current_loans(spark, tables_dir), jobs.current_repayments(spark, tables_dir)
    grades = {r.member_id: r.grade for r in jobs.members_latest(spark, tables_dir).select("member_id", "grade").collect()}
    payments = defaultdict(list)
    for r in ledger.finished_payments(loans, repayments).collect():
        payments[grades.get(r.member_id)].append(r)
    found = {r.grade: r for r in jobs.realised_return_by_grade(spark, tables_dir).collect()}
    assert found.keys() == payments.keys() and len(found) > 3
    for grade, rows in payments.items():
        monthly = (1 + found[grade].annual_return) ** (1 / 12)
        worth = 0.0
        for r in rows:
            each = float(r.paid - r.last) / max(1, r.months - 1)
            worth += sum(each / monthly**m for m in range(1, r.months)) + float(r.last) / monthly**r.months
        assert worth == pytest.approx(float(sum(r.funded for r in rows)), rel=1e-6)
        assert (found[grade].annual_return > 0) == (found[grade].paid_amount > found[grade].funded_amount)
        assert found[grade].loans == len(rows)


def test_returns_of_single_loans(spark):
    rows = [("a", "double", 100, 1, 200, 200), ("b", "nothing", 100, 5, 0, 0), ("c", "even", 100, 3, 100, 20), ("d", None, 100, 12, 200, 200)]
    payments = spark.createDataFrame(
        [(i, m, Decimal(f), n, Decimal(p), Decimal(x)) for i, m, f, n, p, x in rows],
        "loan_id string, member_id string, funded decimal(18,2), months int, paid decimal(18,2), last decimal(18,2)")
    members = spark.createDataFrame([("double", "A"), ("nothing", "B"), ("even", "C")], "member_id string, grade string")
    found = {r.grade: r.annual_return for r in ledger.realised_return_by_grade(payments, members).collect()}
    assert found == {"A": pytest.approx(2**12 - 1), "B": -1.0, "C": pytest.approx(0, abs=1e-9), None: pytest.approx(1.0)}


def test_each_fault_of_a_loan_is_reported_once(spark):
    def repaid(loan, principal, total, month):
        amounts = [None if x is None else Decimal(x) for x in (principal, 10, 0, total)]
        return (loan, *amounts, month.strftime("%b-%Y"), month)

    loans = spark.createDataFrame(
        [("over", Decimal(100), "Current", None), ("under", Decimal(100), "Fully Paid", None), ("rebuilt", Decimal(100), "Current", None), ("empty", None, None, None)], LOANS)
    newest = [
        repaid("over", 150, 160, date(2018, 3, 1)), repaid("under", 50, 70, date(2018, 3, 1)), repaid("rebuilt", 90, 0, date(2018, 3, 1)),
        repaid("empty", None, 5, date(2018, 3, 1)), repaid("unknown", 5, 15, date(2018, 3, 1))]
    earlier = [repaid("under", 60, 70, date(2018, 2, 1)), repaid("over", 150, 160, date(2018, 1, 1))]
    rows = spark.createDataFrame(newest, REPAYMENTS)
    found = ledger.ledger_breaks(loans, rows, spark.createDataFrame(newest + earlier + earlier, REPAYMENTS))
    assert sorted((r.loan_id, r.fault, int(r.expected), int(r.found)) for r in found.collect()) == [
        ("over", "over_repaid", 100, 150), ("under", "fell", 60, 50), ("under", "parts", 60, 70), ("under", "under_repaid", 100, 50)]
