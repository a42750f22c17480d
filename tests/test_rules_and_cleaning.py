"""Hand-written cases for every cleaning rule, band edge, NULL path and wiring quirk."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditflow.functions.parsing import digits_to_int, is_numeric_zero, month_start, parse_money, term_years
from creditflow.operators import cleaning as C
from creditflow.operators.scorecard import STANDARD_CARD, STANDARD_RULES, factor_points
from creditflow.plans import lending as L
from creditflow.sources.feeds import scan
from tests.feeds import history, loan, member, raw, repayment


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df, col="v"):
    return [r[col] for r in df.collect()]


def test_money_parsing_keeps_rows_and_rounds_half_up(spark):
    df = one_col(spark, [" 93.865 ", "65,000", "n/a", "", None, "13.56%", "-1.005", "1e5", "7"])
    got = values(df.select(parse_money("v").alias("v")))
    assert got == [Decimal("93.87"), None, None, None, None, None, Decimal("-1.01"), None, Decimal("7.00")]


def test_employment_length_digits(spark):
    df = one_col(spark, ["10+ years", "< 1 year", "1.5 years", "n/a", None, ""])
    assert values(df.select(digits_to_int("v").alias("v"))) == [10, 1, 15, None, None, None]


def test_floor_mean_imputation(spark):
    df = spark.createDataFrame([(1,), (2,), (8,), (None,)], "v int")
    assert values(C.impute_floor_mean(df, "v")) == [1, 2, 8, 3]


def test_imputation_without_any_value_keeps_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "v int")
    assert values(C.impute_floor_mean(df, "v")) == [None, None]


def test_overlong_state(spark):
    df = one_col(spark, ["TX", "T", "Texas", None])
    assert values(C.replace_overlong(df, "v")) == ["TX", "T", "NA", None]


def test_term_to_years(spark):
    df = one_col(spark, ["36 months", "18 months", "6 months", "unknown", " 60 months"])
    assert values(df.select(term_years("v").alias("v"))) == [3, 1, 0, None, 5]


def test_purpose_vocabulary_is_case_sensitive(spark):
    df = one_col(spark, ["car", "Car", "boat", None])
    assert values(C.restrict_vocabulary(df, "v", L.ALLOWED_PURPOSES, "other")) == ["car", "other", "other", "other"]


def test_repair_comes_before_zero_filter(spark):
    rows = [
        repayment("1", total_principle_received="100", total_interest_received="10", total_late_fee_received="1",
                  total_payment_received="0"),
        repayment("2", total_principle_received="0", total_interest_received="10", total_late_fee_received="0",
                  total_payment_received="0"),
        repayment("3", total_principle_received="100", total_interest_received="10", total_late_fee_received="1",
                  total_payment_received="50"),
    ]
    out = L.clean_repayments_rows(scan(raw(spark, "repayments", rows), "repayments"))
    got = {r["loan_id"]: r["total_payment_received"] for r in out.collect()}
    assert got == {"1": Decimal("111.00"), "3": Decimal("50.00")}


def test_zero_dates(spark):
    df = one_col(spark, ["0", "0.0", "Jan-2002", "junk", " 0 ", None])
    out = C.null_numeric_zero(df, ["v"])
    assert values(out) == [None, None, "Jan-2002", "junk", None, None]
    assert values(df.select(is_numeric_zero("v").alias("v"))) == [True, True, False, False, True, False]


def test_month_parsing_is_case_exact(spark):
    df = one_col(spark, ["Aug-2015", "aug-2015", "AUG-2015", "Xyz-2015", None])
    got = values(df.select(month_start("v").cast("string").alias("v")))
    assert got == ["2015-08-01", None, None, None, None]


def test_counters_truncate_and_delinquency_filter(spark):
    rows = [
        history("a", delinq_2yrs="0", mths_since_last_delinq=None),
        history("b", delinq_2yrs="0.9", mths_since_last_delinq=None),
        history("c", delinq_2yrs="0", mths_since_last_delinq="0.5"),
        history("d", delinq_2yrs=None, mths_since_last_delinq="4"),
        history("e", delinq_2yrs="2.7", mths_since_last_delinq=None),
        history("f", delinq_2yrs="-1.0", mths_since_last_delinq=None),
    ]
    d = L.delinquencies(scan(raw(spark, "credit_history", rows), "credit_history"))
    got = {r["member_id"]: (r["delinq_2yrs"], r["mths_since_last_delinq"]) for r in d.collect()}
    assert got == {"c": (0, 0), "d": (None, 4), "e": (2, None)}


def _cleaned(spark, members, loans=(), repayments=(), credit=(), preset=L.DEFAULT):
    return L.Cleaned.from_scans(
        scan(raw(spark, "members", list(members)), "members"),
        scan(raw(spark, "loans", list(loans)), "loans"),
        scan(raw(spark, "repayments", list(repayments)), "repayments"),
        scan(raw(spark, "credit_history", list(credit)), "credit_history"),
        preset=preset,
    )


def _ids(df):
    return sorted((r["member_id"] for r in df.collect()), key=lambda x: (x is None, x))


def test_quarantine_null_safe_against_not_in(spark):
    members = [member("a"), member("a"), member("b")]
    credit = [history(None), history("b")]
    d = _cleaned(spark, members, credit=credit)
    assert _ids(d.trusted_public_records) == ["b", None]
    w = _cleaned(spark, members, credit=credit, preset=L.AS_WRITTEN)
    assert _ids(w.trusted_public_records) == ["b"]
    assert _ids(w.trusted_members) == ["b"]


def test_null_in_quarantine_empties_trusted_tables_as_written(spark):
    members = [member("b")]
    credit = [history("b"), history(None, delinq_2yrs="1.0"), history(None, delinq_2yrs="2.0")]
    d = _cleaned(spark, members, credit=credit)
    assert _ids(d.trusted_members) == ["b"]
    w = _cleaned(spark, members, credit=credit, preset=L.AS_WRITTEN)
    assert _ids(w.trusted_members) == [] and _ids(w.trusted_delinquencies) == []


def test_history_disagreement_quarantines_only_with_real_public_records(spark):
    credit = [history("m", delinq_2yrs="1.0"), history("m", delinq_2yrs="0.0", mths_since_last_delinq=None)]
    d = _cleaned(spark, [member("m")], credit=credit)
    assert _ids(d.quarantine) == ["m"]
    w = _cleaned(spark, [member("m")], credit=credit, preset=L.AS_WRITTEN)
    assert _ids(w.quarantine) == []


def _points(spark, factor, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r["p"] for r in df.select(factor_points(STANDARD_RULES.factors[factor], STANDARD_CARD).alias("p")).collect()]


def test_last_payment_bands(spark):
    pay = ["50", "50.01", "100", "100.01", "150", "150.01", None]
    rows = [(Decimal(p) if p else None, Decimal("100")) for p in pay]
    got = _points(spark, "last_payment_pts", rows, "last_payment_amount decimal(18,2), monthly_installment decimal(18,2)")
    assert got == [100, 250, 0, 650, 650, 800, 0]


def test_total_payment_bands(spark):
    tot = ["0", "499.99", "500", "500.01", None]
    rows = [(Decimal(t) if t else None, Decimal("1000")) for t in tot]
    got = _points(spark, "total_payments_pts", rows, "total_payment_received decimal(18,2), funded_amnt decimal(18,2)")
    assert got == [500, 500, None, 650, 0]


@pytest.mark.parametrize(
    "factor,expected",
    [
        ("delinq_pts", [None, 800, 250, 250, 100, 100, 0, 0]),
        ("public_rec_pts", [None, 800, 250, 250, 100, 100, 100, 100]),
        ("public_record_bankruptcies_pts", [None, 800, 250, 250, 100, 100, 100, 100]),
        ("public_inq_last6_mths_pts", [None, 800, 250, 250, 100, 100, 100, 100]),
    ],
)
def test_counter_bands(spark, factor, expected):
    col = STANDARD_RULES.factors[factor].value
    rows = [(v,) for v in (-1, 0, 1, 2, 3, 5, 6, None)]
    assert _points(spark, factor, rows, f"{col} int") == expected


def test_status_keywords(spark):
    rows = [(v,) for v in ("FULLY PAID", "Current", "In Grace Period", "Late (31-120 days)", "Default", None,
                           "Does not meet the credit policy. Status:Fully Paid")]
    assert _points(spark, "loan_rated_pts", rows, "loan_status string") == [800, 500, 250, 100, 0, 0, 800]


def test_home_keywords_match_substrings(spark):
    rows = [(v,) for v in ("OWN", "UNKNOWN", "RENT", "MORTGAGE", "ANY", None, "OTHER", "NONE", "Own ")]
    assert _points(spark, "home_pts", rows, "home_ownership string") == [800, 800, 500, 250, 100, 100, None, None, 800]


def test_credit_use_bands(spark):
    rows = [(Decimal(f), Decimal("1000")) for f in ("100", "200", "300", "500", "700", "700.01")]
    rows += [(Decimal("100"), Decimal("0")), (Decimal("100"), None)]
    got = _points(spark, "credit_rated_pts", rows, "funded_amnt decimal(18,2), total_high_credit_limit decimal(18,2)")
    assert got == [800, 650, 500, 250, 100, 0, 0, 0]


def test_sub_grade_lookup(spark):
    rows = [("A", "A1"), ("B", "B2"), ("E", "E5"), ("F", "F1"), ("A", "B1"), ("B", "b3"), ("C", None), (None, "C1")]
    got = _points(spark, "grade_pts", rows, "grade string, sub_grade string")
    assert [float(g) for g in got] == [800, 617.5, 80, 0, 0, 0, 0, 0]


def test_grade_cutoffs(spark):
    totals = ["750", "750.01", "1000", "1500", "2000", "2500", "2500.01", None]
    df = spark.createDataFrame([(Decimal(t) if t else None,) for t in totals], "t decimal(10,2)")
    got = [r["g"] for r in df.select(STANDARD_CARD.grade(F.col("t")).alias("g")).collect()]
    assert got == ["F", "E", "E", "D", "C", "B", "A", None]


def _best_case(spark, preset=L.DEFAULT, extra_loans=(), extra_repayments=(), credit=None):
    members = [member("m", home_ownership="OWN", grade="A", sub_grade="A1", tot_hi_cred_lim="100000")]
    loans = [loan("l1", "m", funded_amnt="1000", monthly_installment="100", loan_status="Fully Paid")] + list(extra_loans)
    reps = [repayment("l1", total_payment_received="900", last_payment_amount="200")] + list(extra_repayments)
    credit = credit if credit is not None else [history("m", delinq_2yrs="0", mths_since_last_delinq="30")]
    return _cleaned(spark, members, loans, reps, credit, preset)


def test_best_inputs_score_full_marks(spark):
    row = L.loan_scores(_best_case(spark)).collect()
    assert [(r["total_loan_score"], r["loan_final_grade"]) for r in row] == [(2850.0, "A")]


def test_best_inputs_as_written_cap_at_c(spark):
    row = L.loan_scores_as_written(_best_case(spark, L.AS_WRITTEN)).collect()
    assert [(r["total_loan_score"], r["loan_final_grade"]) for r in row] == [(1905.0, "C")]


def test_rejoined_loans_multiply_as_written(spark):
    extra_loans = [loan("l2", "m"), loan("l3", "m")]
    extra_reps = [repayment("l2")]
    assert L.loan_scores(_best_case(spark, extra_loans=extra_loans, extra_repayments=extra_reps)).count() == 2
    w = _best_case(spark, L.AS_WRITTEN, extra_loans=extra_loans, extra_repayments=extra_reps)
    assert L.loan_scores_as_written(w).count() == 6


def test_rejoined_loans_of_one_member_are_made_by_many_tasks(spark):
    """300 loans with a repayment each, joined again, give 90,000 rows."""
    ids = [f"l{i}" for i in range(2, 301)]
    t = _best_case(spark, L.AS_WRITTEN, [loan(i, "m") for i in ids], [repayment(i) for i in ids])
    tasks = L.loan_scores_as_written(t).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 90_000
    assert max(r["count"] for r in tasks) < 45_000


def test_two_repayment_rows_give_two_scores(spark):
    extra = [repayment("l1", total_payment_received="100")]
    assert L.loan_scores(_best_case(spark, extra_repayments=extra)).count() == 2
    assert L.loan_scores_as_written(_best_case(spark, L.AS_WRITTEN, extra_repayments=extra)).count() == 2


def test_never_delinquent_member_needs_clean_history(spark):
    credit = [history("m", delinq_2yrs="0", mths_since_last_delinq=None)]
    t = _best_case(spark, credit=credit)
    assert L.loan_scores(t).count() == 0
    assert L.loan_scores(t, include_clean_history=True).count() == 1
