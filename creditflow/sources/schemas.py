"""Fixed layouts of the four raw feeds.

Each feed lands with every value as text except ``received_at``.  A column's
*kind* says how a scan types it: ``text`` stays as delivered, ``money`` becomes
``decimal(18,2)`` and ``counter`` becomes ``double``.  Column order is the feed
order, which CSV files bind to by position.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

TEXT, MONEY, COUNTER, TIME = "text", "money", "counter", "timestamp"

FEEDS: dict[str, list[tuple[str, str]]] = {
    "members": [
        ("member_id", TEXT),
        ("emp_title", TEXT),
        ("emp_length", TEXT),
        ("home_ownership", TEXT),
        ("annual_inc", MONEY),
        ("addr_state", TEXT),
        ("zip_code", TEXT),
        ("country", TEXT),
        ("grade", TEXT),
        ("sub_grade", TEXT),
        ("verification_status", TEXT),
        ("tot_hi_cred_lim", MONEY),
        ("application_type", TEXT),
        ("annual_inc_joint", MONEY),
        ("verification_status_joint", TEXT),
        ("received_at", TIME),
    ],
    "loans": [
        ("loan_id", TEXT),
        ("member_id", TEXT),
        ("loan_amount", MONEY),
        ("funded_amnt", MONEY),
        ("loan_term_months", TEXT),
        ("interest_rate", MONEY),
        ("monthly_installment", MONEY),
        ("issue_date", TEXT),
        ("loan_status", TEXT),
        ("loan_purpose", TEXT),
        ("loan_title", TEXT),
        ("received_at", TIME),
    ],
    "repayments": [
        ("loan_id", TEXT),
        ("total_principle_received", MONEY),
        ("total_interest_received", MONEY),
        ("total_late_fee_received", MONEY),
        ("total_payment_received", MONEY),
        ("last_payment_amount", MONEY),
        ("last_payment_date", TEXT),
        ("next_payment_date", TEXT),
        ("received_at", TIME),
    ],
    "credit_history": [
        ("member_id", TEXT),
        ("delinq_2yrs", COUNTER),
        ("delinq_amnt", MONEY),
        ("pub_rec", COUNTER),
        ("pub_rec_bankruptcies", COUNTER),
        ("inq_last_6mths", COUNTER),
        ("total_rec_late_fee", MONEY),
        ("mths_since_last_delinq", COUNTER),
        ("mths_since_last_record", COUNTER),
        ("received_at", TIME),
    ],
}

FEED_NAMES = tuple(FEEDS)


def columns(feed: str) -> list[str]:
    return [name for name, _ in FEEDS[feed]]


def key_column(feed: str) -> str:
    """The feed's first column, the key it is delivered by."""
    return FEEDS[feed][0][0]


def raw_schema(feed: str) -> StructType:
    """Schema of a feed as delivered: text everywhere except the landing time."""
    return StructType(
        [
            StructField(name, TimestampType() if kind == TIME else StringType(), True)
            for name, kind in FEEDS[feed]
        ]
    )
