"""The lending recipes: cleaning, quarantine, the wide table and loan scoring.

Every function takes DataFrames and returns a DataFrame; nothing here runs an
action.  Join plans are written with the skewed ``member_id`` in mind (one
member can hold a large share of all loans):

* member-grain tables are joined with each other first, so the loan-grain side
  is shuffled by ``member_id`` once, in a single inner join that adaptive
  execution can split when a key is hot;
* outer joins that would put the hot key on the non-preserved side are
  rewritten as an inner join plus an anti join against the distinct keys.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.operators import cleaning as C
from creditflow.operators.quality import distinct_keys, exclude_keys, exclude_keys_not_in, tagged_duplicates
from creditflow.operators.skew import hot_keys, key_rows, repeat_rows, salted_join
from creditflow.sources.catalog import query
from creditflow.operators.scorecard import (
    SCORE_COLUMNS,
    STANDARD_CARD,
    STANDARD_RULES,
    Scorecard,
    add_component,
    add_factor_points,
    as_double,
    score,
    weighted,
)
from creditflow.functions.rules import RuleSet

MEMBER_RENAMES = {
    "annual_inc": "annual_income",
    "addr_state": "address_state",
    "zip_code": "address_zip_code",
    "country": "address_country",
    "tot_hi_cred_lim": "total_high_credit_limit",
    "annual_inc_joint": "joint_annual_income",
}

LOAN_REQUIRED = (
    "loan_amount",
    "funded_amnt",
    "loan_term_months",
    "interest_rate",
    "monthly_installment",
    "issue_date",
    "loan_status",
    "loan_purpose",
)

# The fourteen loan purposes the lending policy recognises (case-sensitive).
ALLOWED_PURPOSES = (
    "car",
    "credit_card",
    "debt_consolidation",
    "educational",
    "home_improvement",
    "house",
    "major_purchase",
    "medical",
    "moving",
    "other",
    "renewable_energy",
    "small_business",
    "vacation",
    "wedding",
)

REPAYMENT_MONEY = (
    "total_principle_received",
    "total_interest_received",
    "total_late_fee_received",
    "total_payment_received",
    "last_payment_amount",
)

COUNTERS = ("delinq_2yrs", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths")

# Statuses whose loans count as bad in back-tests.
BAD_STATUS_WORDS = ("charged off", "default")

DEFAULT, AS_WRITTEN = "default", "as_written"


def run_timestamp() -> datetime:
    """One processing timestamp for a whole run."""
    return datetime.now(timezone.utc)


# --- cleaning -----------------------------------------------------------------------------


def members_with_income(members_scan: DataFrame) -> DataFrame:
    """Renamed member rows that carry an income, employment length parsed but not imputed."""
    return (
        members_scan.transform(C.rename_columns, MEMBER_RENAMES)
        .transform(C.require, "annual_income")
        .transform(C.keep_digits_as_int, "emp_length")
    )


def clean_members_rows(members_scan: DataFrame, run_ts: datetime) -> DataFrame:
    """The per-row part of member cleaning (everything but imputing the employment length)."""
    return (
        members_with_income(members_scan)
        .transform(C.replace_overlong, "address_state", 2, "NA")
        .transform(C.stamp_ingest, run_ts)
    )


def clean_members(members_scan: DataFrame, run_ts: datetime) -> DataFrame:
    """Rename, require income, parse and impute employment length, mark overlong states, stamp."""
    return clean_members_rows(members_scan, run_ts).transform(C.impute_floor_mean, "emp_length")


def floor_mean_emp_length(members_scan: DataFrame) -> DataFrame:
    """One row: the employment length used to impute missing values (NULL when there is none)."""
    return query(
        members_scan.sparkSession,
        "SELECT CAST(floor(avg(emp_length)) AS BIGINT) AS avg_emp_length FROM {members}",
        members=members_with_income(members_scan),
    )


def loans_complete(loans_scan: DataFrame) -> DataFrame:
    return loans_scan.transform(C.drop_incomplete, LOAN_REQUIRED)


def clean_loans(loans_scan: DataFrame, run_ts: datetime) -> DataFrame:
    """Drop incomplete loans, turn the term into years, restrict purposes, stamp."""
    return (
        loans_complete(loans_scan)
        .transform(C.term_to_years, "loan_term_months", "loan_term_years")
        .transform(C.restrict_vocabulary, "loan_purpose", ALLOWED_PURPOSES, "other")
        .transform(C.stamp_ingest, run_ts)
    )


def with_rebuilt_totals(repayments_scan: DataFrame) -> DataFrame:
    """Repayment rows with missing totals rebuilt from principal, interest and late fee."""
    return C.repair_total(
        repayments_scan,
        "total_payment_received",
        "total_principle_received",
        ("total_principle_received", "total_interest_received", "total_late_fee_received"),
    )


def repaired_repayments(repayments_scan: DataFrame) -> DataFrame:
    """Complete repayment rows with missing totals rebuilt."""
    return with_rebuilt_totals(C.drop_incomplete(repayments_scan, REPAYMENT_MONEY))


def clean_repayments_rows(repayments_scan: DataFrame) -> DataFrame:
    """The per-row part of repayment cleaning (everything but the stamp)."""
    return (
        repaired_repayments(repayments_scan)
        .transform(C.drop_zero, "total_payment_received")
        .transform(C.null_numeric_zero, ("last_payment_date", "next_payment_date"))
    )


def clean_repayments(repayments_scan: DataFrame, run_ts: datetime) -> DataFrame:
    """Drop incomplete rows, repair missing totals, drop zero totals, blank zero dates, stamp."""
    return clean_repayments_rows(repayments_scan).transform(C.stamp_ingest, run_ts)


def delinquencies(credit_scan: DataFrame, *extra: str) -> DataFrame:
    """Credit-history rows showing a delinquency, counters truncated to int (expressed in Spark SQL), plus ``extra`` columns."""
    return query(
        credit_scan.sparkSession,
        f"""SELECT {", ".join(["member_id", *extra])}, try_cast(delinq_2yrs AS INT) AS delinq_2yrs, delinq_amnt,
                  try_cast(mths_since_last_delinq AS INT) AS mths_since_last_delinq
           FROM {{history}}
           WHERE try_cast(delinq_2yrs AS INT) > 0 OR mths_since_last_delinq > 0""",
        history=credit_scan,
    )


def public_records(credit_scan: DataFrame, fill: int | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every credit-history row projected to its four counters, truncated (optionally NULL-filled), plus ``extra`` columns."""
    return credit_scan.select("member_id", *extra, *COUNTERS).transform(C.truncate_counters, COUNTERS, fill)


def public_records_as_written(delinq: DataFrame) -> DataFrame:
    """The legacy wiring: delinquency rows standing in for public records, three counters NULL."""
    return delinq.select(
        "member_id",
        "delinq_2yrs",
        *[F.lit(None).cast("int").alias(c) for c in COUNTERS[1:]],
    )


# --- quarantine ---------------------------------------------------------------------------


def duplicate_member_reports(members: DataFrame, delinq: DataFrame, pub: DataFrame) -> DataFrame:
    """(dataset, member_id, rows) for ids occurring more than once in each member-keyed table.

    The three tables' keys are stacked and counted in one grouped aggregation.
    """
    return tagged_duplicates(
        [("members", members), ("delinquencies", delinq), ("public_records", pub)], "member_id"
    )


def quarantine_list(reports: DataFrame) -> DataFrame:
    """One row per member id reported in any dataset."""
    return distinct_keys(reports, "member_id")


def quarantine_reasons(reports: DataFrame) -> DataFrame:
    """Per quarantined member: rows in each member-keyed dataset that flagged it (0 where it did not)."""
    rows = {
        name: F.coalesce(F.sum(F.when(F.col("dataset") == name, F.col("rows"))), F.lit(0)).cast("long")
        for name in ("members", "delinquencies", "public_records")
    }
    flagged = [F.when(rows[n] > 0, F.lit(n)) for n in rows]
    return reports.groupBy("member_id").agg(
        *[v.alias(f"{n}_rows") for n, v in rows.items()],
        F.count(F.lit(1)).cast("int").alias("datasets"),
        F.concat_ws(",", *flagged).alias("flagged_in"),
    )


def trusted(df: DataFrame, quarantine: DataFrame, preset: str = DEFAULT) -> DataFrame:
    """Remove quarantined members: null-safe by default, SQL ``NOT IN`` in the legacy wiring."""
    if preset == AS_WRITTEN:
        return exclude_keys_not_in(df, quarantine, "member_id")
    return exclude_keys(df, quarantine, "member_id")


class Cleaned:
    """The cleaned and trusted tables of one run.

    Build it from the four scans with ``from_scans``, or from already
    published cleaned tables with the constructor.  The duplicate reports, the
    quarantine list and the trusted tables are derived on first use, so a job
    only plans the tables it reads.
    """

    def __init__(self, members: DataFrame, loans: DataFrame, repayments: DataFrame, delinquencies: DataFrame,
                 public_records: DataFrame, preset: str = DEFAULT, run_ts: datetime | None = None):
        self.run_ts = run_ts
        self.preset = preset
        self.members = members
        self.loans = loans
        self.repayments = repayments
        self.delinquencies = delinquencies
        self.public_records = public_records

    @cached_property
    def reports(self) -> DataFrame:
        return duplicate_member_reports(self.members, self.delinquencies, self.public_records)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_list(self.reports)

    @cached_property
    def trusted_members(self) -> DataFrame:
        return trusted(self.members, self.quarantine, self.preset)

    @cached_property
    def trusted_delinquencies(self) -> DataFrame:
        return trusted(self.delinquencies, self.quarantine, self.preset)

    @cached_property
    def trusted_public_records(self) -> DataFrame:
        return trusted(self.public_records, self.quarantine, self.preset)

    @classmethod
    def from_scans(cls, members_scan: DataFrame, loans_scan: DataFrame, repayments_scan: DataFrame,
                   credit_scan: DataFrame, run_ts: datetime | None = None, preset: str = DEFAULT) -> Cleaned:
        ts = run_ts or run_timestamp()
        delinq = delinquencies(credit_scan)
        pub = public_records_as_written(delinq) if preset == AS_WRITTEN else public_records(credit_scan)
        members = clean_members(members_scan, ts)
        if preset == AS_WRITTEN:
            # The legacy table declared a column name the rename never produced, so the value was lost.
            members = members.withColumn("joint_annual_income", F.lit(None).cast("decimal(18,2)"))
        return cls(
            members,
            clean_loans(loans_scan, ts),
            clean_repayments(repayments_scan, ts),
            delinq,
            pub,
            preset,
            ts,
        )


# --- wide table -----------------------------------------------------------------------------

MEMBER_WIDE_COLUMNS = (
    "member_id", "emp_title", "emp_length", "home_ownership", "annual_income", "address_state",
    "address_zip_code", "address_country", "grade", "sub_grade", "verification_status",
    "total_high_credit_limit", "application_type", "joint_annual_income", "verification_status_joint",
)
LOAN_WIDE_COLUMNS = (
    "loan_amount", "funded_amnt", "loan_term_years", "interest_rate", "monthly_installment",
    "issue_date", "loan_status", "loan_purpose",
)
REPAYMENT_WIDE_COLUMNS = (
    "total_principal_received", "total_interest_received", "total_late_fee_received",
    "last_payment_date", "next_payment_date",
)
WIDE_COLUMNS = (
    ("loan_id",) + MEMBER_WIDE_COLUMNS + LOAN_WIDE_COLUMNS + REPAYMENT_WIDE_COLUMNS
    + ("delinq_2yrs", "delinq_amnt", "mths_since_last_delinq", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths")
)


def member_loans_wide(members: DataFrame, loans: DataFrame, repayments: DataFrame,
                      delinq: DataFrame, pub: DataFrame) -> DataFrame:
    """Members left-joined to loans, repayments, delinquencies and public records (35 columns).

    Left joins keyed on ``member_id`` commute, so the member-grain side
    (members x delinquencies x public records) is built first and the loan
    side (loans left-joined to repayments) is attached with one inner join
    that salts hot members.  Members without any loan are added back through
    an anti join against the distinct loan keys.
    """
    member_side = (
        members.select(*MEMBER_WIDE_COLUMNS)
        .join(delinq.select("member_id", "delinq_2yrs", "delinq_amnt", "mths_since_last_delinq"), "member_id", "left")
        .join(pub.select("member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"), "member_id", "left")
    )
    loan_side = loans.select("loan_id", "member_id", *LOAN_WIDE_COLUMNS).join(
        repayments.select(
            "loan_id",
            F.col("total_principle_received").alias("total_principal_received"),
            *REPAYMENT_WIDE_COLUMNS[1:],
        ),
        "loan_id",
        "left",
    )
    # Hot members are spread by salting; their few member-side rows are repeated once per salt.
    weighed = weighed_members(loans, repayments)
    matched = salted_join(loan_side, member_side, "member_id", hot_keys(weighed, "member_id", weight="_pairs"))
    # The inner join drops NULL members before it deals out the member side. Doing the same here, and taking
    # the loans' members from the counts behind the hot ones, lets Spark deal out each of them only once.
    loan_keys = key_rows(weighed, "member_id", weight="_pairs").where(F.col("_rows") > 0).select("member_id")
    unmatched = member_side.where(F.col("member_id").isNotNull()).join(loan_keys, "member_id", "left_anti")
    nobody = members.select(*MEMBER_WIDE_COLUMNS).where(F.col("member_id").isNull())
    wide = matched.select(*WIDE_COLUMNS)
    return wide.unionByName(unmatched, allowMissingColumns=True).unionByName(nobody, allowMissingColumns=True)


def weighed_members(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """The member of each loan, and in ``_pairs`` how many rows the loan has once left-joined to repayments."""
    rows = repayments.groupBy("loan_id").agg(F.count(F.lit(1)).alias("_pairs"))
    weighed = loans.select("loan_id", "member_id").join(rows, "loan_id", "left")
    return weighed.select("member_id", F.coalesce("_pairs", F.lit(1)).alias("_pairs"))


def hot_members(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Members with a large share of the rows of loans left-joined to repayments, without running that join."""
    return hot_keys(weighed_members(loans, repayments), "member_id", weight="_pairs")


# --- scoring --------------------------------------------------------------------------------

PAYMENT_INPUTS = ("loan_id", "member_id", "funded_amnt", "monthly_installment", "loan_status")
REPAYMENT_INPUTS = ("loan_id", "total_payment_received", "last_payment_amount")
MEMBER_INPUTS = ("member_id", "home_ownership", "total_high_credit_limit", "grade", "sub_grade")


def _with_inputs(base: tuple[str, ...], df: DataFrame, rules: RuleSet, taken: tuple[str, ...] = ()) -> list[str]:
    """The columns of ``df`` that scoring needs: the usual ones and those that only ``rules`` read."""
    return [*base, *sorted(c for c in rules.inputs() if c in df.columns and c not in base and c not in taken)]


def loans_with_repayments(loans: DataFrame, repayments: DataFrame, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Inner join of cleaned loans and repayments on ``loan_id``; repeats on either side multiply."""
    of_loans = _with_inputs(PAYMENT_INPUTS, loans, rules)
    return loans.select(*of_loans).join(repayments.select(*_with_inputs(REPAYMENT_INPUTS, repayments, rules, tuple(of_loans))), "loan_id")


def only_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of members that occur exactly once in ``df``."""
    others = [c for c in columns if c != "member_id"]
    once = df.groupBy("member_id").agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in others])
    return once.where(F.col("_rows") == 1).select("member_id", *others)


def member_dimension(t: Cleaned, include_clean_history: bool = False, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Member-grain inputs of scoring: trusted members joined to their credit history.

    A member is scorable if each of the tables joined here holds exactly one row
    of theirs; anyone with more is quarantined.  So one grouping of each table
    replaces the duplicate report and its anti joins.  With
    ``include_clean_history`` the delinquency count comes from public records and
    members never delinquent are kept.
    """
    members = only_rows(t.members, _with_inputs(MEMBER_INPUTS, t.members, rules, PAYMENT_INPUTS[:1] + PAYMENT_INPUTS[2:]))
    records = ["pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"]
    if include_clean_history:
        return only_rows(t.public_records, ["delinq_2yrs", *records]).join(members, "member_id")
    history = only_rows(t.delinquencies, ["delinq_2yrs"]).join(only_rows(t.public_records, records), "member_id")
    return history.join(members, "member_id")


def join_members(t: Cleaned, loan_rows: DataFrame, members: DataFrame, with_repayments: bool = False) -> DataFrame:
    """Loan-grain rows inner-joined to a member-grain table, hot members spread by salting.

    Hot members are found from the loans, weighed by their repayment rows if ``loan_rows`` has those.

    ``members`` holds at most one row per member (the trusted tables do), so
    the rows of members holding a large share of all loans are spread over
    many tasks by repeating those few members' rows once per salt.
    """
    hot = hot_members(t.loans, t.repayments) if with_repayments else hot_keys(t.loans, "member_id")
    return salted_join(loan_rows, members, "member_id", hot)


def scored_rows(t: Cleaned, rules: RuleSet = STANDARD_RULES, card: Scorecard = STANDARD_CARD,
                include_clean_history: bool = False) -> DataFrame:
    """Every scorable loan-repayment pair of a trusted member with all factors, components and grade."""
    pairs = loans_with_repayments(t.loans, t.repayments, rules)
    rows = join_members(t, pairs, member_dimension(t, include_clean_history, rules), with_repayments=True)
    return score(rows, rules, card)


def loan_scores(t: Cleaned, rules: RuleSet = STANDARD_RULES, card: Scorecard = STANDARD_CARD,
                include_clean_history: bool = False) -> DataFrame:
    """Total score and grade per scorable loan row (loan_id, member_id, components, total, grade)."""
    s = scored_rows(t, rules, card, include_clean_history)
    return as_double(s.select("loan_id", "member_id", *SCORE_COLUMNS, "loan_final_grade"), SCORE_COLUMNS)


def loan_scores_as_written(t: Cleaned, card: Scorecard = STANDARD_CARD) -> DataFrame:
    """Scores with the legacy wiring: payment points per pair, loans re-joined by member.

    ``t`` must be built with ``preset=AS_WRITTEN`` so that public records are
    the delinquency rows and exclusion has ``NOT IN`` semantics.  A member
    with n loans and m repayment matches yields m x n rows.  Each distinct score of a
    member is worked out once and repeated as often as it occurs.
    """
    return repeat_rows(as_written_score_counts(t, card), "rows")


def as_written_score_counts(t: Cleaned, card: Scorecard = STANDARD_CARD) -> DataFrame:
    """How many rows of each score the legacy wiring gives a member, without making those rows.

    A member's payment points and the points of the loans joined again combine freely, so
    both are counted on their own and the counts multiplied.  Points have few
    levels, so a member has few distinct scores however many loans there are.
    """
    payment, history, health = STANDARD_RULES.components
    pairs = add_component(score_payment_only(loans_with_repayments(t.loans, t.repayments), STANDARD_RULES, card), payment)
    paid = pairs.groupBy("member_id", payment.name).agg(F.count(F.lit(1)).alias("_pairs"))
    records = t.trusted_public_records.select("member_id", *COUNTERS[1:])
    members = t.trusted_delinquencies.select("member_id", "delinq_2yrs").join(records, "member_id")
    members = members.join(t.trusted_members.select(*MEMBER_INPUTS), "member_id")
    loans = join_members(t, t.loans.select("member_id", "funded_amnt", "loan_status"), members)
    loans = add_factor_points(loans, STANDARD_RULES, card, (*history.factors, *health.factors))
    loans = add_component(add_component(loans, history), health)
    owed = loans.groupBy("member_id", history.name, health.name).agg(F.count(F.lit(1)).alias("_loans"))
    total = F.col(payment.name) + F.col(history.name) + F.col(health.name)
    scores = paid.join(owed, "member_id").select(
        "member_id", payment.name, history.name, health.name, total.alias("total_loan_score"), card.grade(total).alias("loan_final_grade"),
        (F.col("_pairs") * F.col("_loans")).alias("rows"))
    return as_double(scores, SCORE_COLUMNS)


def score_payment_only(pairs: DataFrame, rules: RuleSet = STANDARD_RULES, card: Scorecard = STANDARD_CARD) -> DataFrame:
    """Loan-repayment pairs with their last-payment and total-payment points."""
    return add_factor_points(pairs, rules, card, ("last_payment_pts", "total_payments_pts"))


def is_bad_status(status_col: str = "loan_status"):
    s = F.lower(F.col(status_col))
    cond = None
    for w in BAD_STATUS_WORDS:
        c = s.contains(w)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))
