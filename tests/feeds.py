"""Builders of small raw feed tables for hand-written cases.

Every value is made up for the tests.  Rows are dictionaries of raw text
values; columns left out are NULL, except ids and landing times which get
defaults.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from creditflow.sources.schemas import columns, raw_schema

BASE_TIME = datetime(2019, 2, 1, tzinfo=timezone.utc)


def raw(spark, feed: str, rows: list[dict]):
    names = columns(feed)
    out = []
    for i, r in enumerate(rows):
        values = dict(r)
        values.setdefault("received_at", BASE_TIME + timedelta(hours=i))
        out.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(out, raw_schema(feed))


def member(member_id: str, **kw) -> dict:
    base = {
        "member_id": member_id,
        "emp_length": "3 years",
        "home_ownership": "OWN",
        "annual_inc": "50000.0",
        "addr_state": "CA",
        "grade": "A",
        "sub_grade": "A1",
        "tot_hi_cred_lim": "100000.0",
    }
    base.update(kw)
    return base


def loan(loan_id: str, member_id: str | None, **kw) -> dict:
    base = {
        "loan_id": loan_id,
        "member_id": member_id,
        "loan_amount": "1000.0",
        "funded_amnt": "1000.0",
        "loan_term_months": " 36 months",
        "interest_rate": "10.0",
        "monthly_installment": "100.0",
        "issue_date": "Aug-2015",
        "loan_status": "Fully Paid",
        "loan_purpose": "car",
    }
    base.update(kw)
    return base


def repayment(loan_id: str, **kw) -> dict:
    base = {
        "loan_id": loan_id,
        "total_principle_received": "800.0",
        "total_interest_received": "100.0",
        "total_late_fee_received": "0.0",
        "total_payment_received": "900.0",
        "last_payment_amount": "200.0",
        "last_payment_date": "Jan-2019",
        "next_payment_date": "Feb-2019",
    }
    base.update(kw)
    return base


def history(member_id: str | None, **kw) -> dict:
    base = {
        "member_id": member_id,
        "delinq_2yrs": "0.0",
        "delinq_amnt": "0.0",
        "pub_rec": "0.0",
        "pub_rec_bankruptcies": "0.0",
        "inq_last_6mths": "0.0",
        "total_rec_late_fee": "0.0",
        "mths_since_last_delinq": "30.0",
    }
    base.update(kw)
    return base
