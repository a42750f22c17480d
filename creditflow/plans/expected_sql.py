"""Hand-written DuckDB SQL stating what each job returns.

Written by hand from the cleaning and scoring rules, independently of the
DataFrame code, over views named after the feeds (``members``, ``loans``,
``repayments``, ``credit_history``, ``scorecards``).  Tests compare every job
with its statement.  Shared pieces are common table expressions; each
``*_SQL`` constant is a complete query.
"""

from __future__ import annotations

_NUM = r"'[+-]?[0-9]+([.][0-9]+)?'"
_MON = r"'(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}'"


def _money(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END AS {c}"


def _counter(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), {_NUM}) THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}"


def _trunc(expr: str) -> str:
    return f"TRY_CAST(trunc({expr}) AS INTEGER)"


def _month(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_MON}) THEN CAST(try_strptime({c}, '%b-%Y') AS DATE) END"


SCAN_MEMBERS_SQL = f"""SELECT member_id, emp_title, emp_length, home_ownership, {_money('annual_inc')},
  addr_state, zip_code, country, grade, sub_grade, verification_status, {_money('tot_hi_cred_lim')},
  application_type, {_money('annual_inc_joint')}, verification_status_joint, received_at
FROM members"""

SCAN_LOANS_SQL = f"""SELECT loan_id, member_id, {_money('loan_amount')}, {_money('funded_amnt')}, loan_term_months,
  {_money('interest_rate')}, {_money('monthly_installment')}, issue_date, loan_status, loan_purpose,
  loan_title, received_at
FROM loans"""

SCAN_REPAYMENTS_SQL = f"""SELECT loan_id, {_money('total_principle_received')}, {_money('total_interest_received')},
  {_money('total_late_fee_received')}, {_money('total_payment_received')}, {_money('last_payment_amount')},
  last_payment_date, next_payment_date, received_at
FROM repayments"""

SCAN_CREDIT_HISTORY_SQL = f"""SELECT member_id, {_counter('delinq_2yrs')}, {_money('delinq_amnt')}, {_counter('pub_rec')},
  {_counter('pub_rec_bankruptcies')}, {_counter('inq_last_6mths')}, {_money('total_rec_late_fee')},
  {_counter('mths_since_last_delinq')}, {_counter('mths_since_last_record')}, received_at
FROM credit_history"""

_PURPOSES = (
    "'car', 'credit_card', 'debt_consolidation', 'educational', 'home_improvement', 'house', "
    "'major_purchase', 'medical', 'moving', 'other', 'renewable_energy', 'small_business', 'vacation', 'wedding'"
)

# Cleaned tables without the run stamp, as common table expressions.
CLEAN_CTES = f"""
ms AS ({SCAN_MEMBERS_SQL}),
mi AS (
  SELECT member_id, emp_title,
    TRY_CAST(regexp_replace(emp_length, '[^0-9]', '', 'g') AS INTEGER) AS emp_length,
    home_ownership, annual_inc AS annual_income, addr_state AS address_state, zip_code AS address_zip_code,
    country AS address_country, grade, sub_grade, verification_status,
    tot_hi_cred_lim AS total_high_credit_limit, application_type, annual_inc_joint AS joint_annual_income,
    verification_status_joint, received_at
  FROM ms WHERE annual_inc IS NOT NULL),
avg_len AS (SELECT CAST(floor(avg(emp_length)) AS BIGINT) AS avg_emp_length FROM mi),
clean_members AS (
  SELECT member_id, emp_title, coalesce(emp_length, CAST((SELECT avg_emp_length FROM avg_len) AS INTEGER)) AS emp_length,
    home_ownership, annual_income,
    CASE WHEN length(address_state) > 2 THEN 'NA' ELSE address_state END AS address_state,
    address_zip_code, address_country, grade, sub_grade, verification_status, total_high_credit_limit,
    application_type, joint_annual_income, verification_status_joint, received_at
  FROM mi),
ls AS ({SCAN_LOANS_SQL}),
clean_loans AS (
  SELECT loan_id, member_id, loan_amount, funded_amnt,
    {_trunc("CASE WHEN regexp_full_match(trim(replace(loan_term_months, ' months', '')), " + _NUM + ") THEN TRY_CAST(trim(replace(loan_term_months, ' months', '')) AS DOUBLE) END / 12")} AS loan_term_years,
    interest_rate, monthly_installment, issue_date, loan_status,
    CASE WHEN loan_purpose IN ({_PURPOSES}) THEN loan_purpose ELSE 'other' END AS loan_purpose,
    loan_title, received_at
  FROM ls
  WHERE loan_amount IS NOT NULL AND funded_amnt IS NOT NULL AND loan_term_months IS NOT NULL
    AND interest_rate IS NOT NULL AND monthly_installment IS NOT NULL AND issue_date IS NOT NULL
    AND loan_status IS NOT NULL AND loan_purpose IS NOT NULL),
rs AS ({SCAN_REPAYMENTS_SQL}),
rr AS (
  SELECT loan_id, total_principle_received, total_interest_received, total_late_fee_received,
    CASE WHEN total_payment_received = 0 AND total_principle_received <> 0
      THEN total_principle_received + total_interest_received + total_late_fee_received
      ELSE total_payment_received END AS total_payment_received,
    total_payment_received AS original_total,
    last_payment_amount, last_payment_date, next_payment_date, received_at
  FROM rs
  WHERE total_principle_received IS NOT NULL AND total_interest_received IS NOT NULL
    AND total_late_fee_received IS NOT NULL AND total_payment_received IS NOT NULL
    AND last_payment_amount IS NOT NULL),
clean_repayments AS (
  SELECT loan_id, total_principle_received, total_interest_received, total_late_fee_received,
    total_payment_received, last_payment_amount,
    CASE WHEN TRY_CAST(trim(last_payment_date) AS DOUBLE) = 0 THEN NULL ELSE last_payment_date END AS last_payment_date,
    CASE WHEN TRY_CAST(trim(next_payment_date) AS DOUBLE) = 0 THEN NULL ELSE next_payment_date END AS next_payment_date,
    received_at, original_total
  FROM rr WHERE total_payment_received <> 0),
cs AS ({SCAN_CREDIT_HISTORY_SQL}),
delinquencies AS (
  SELECT member_id, {_trunc('delinq_2yrs')} AS delinq_2yrs, delinq_amnt,
    {_trunc('mths_since_last_delinq')} AS mths_since_last_delinq
  FROM cs WHERE {_trunc('delinq_2yrs')} > 0 OR mths_since_last_delinq > 0),
public_records AS (
  SELECT member_id, {_trunc('delinq_2yrs')} AS delinq_2yrs, {_trunc('pub_rec')} AS pub_rec,
    {_trunc('pub_rec_bankruptcies')} AS pub_rec_bankruptcies, {_trunc('inq_last_6mths')} AS inq_last_6mths
  FROM cs),
reports AS (
  SELECT 'members' AS dataset, member_id, count(*) AS rows FROM clean_members GROUP BY member_id HAVING count(*) > 1
  UNION ALL
  SELECT 'delinquencies', member_id, count(*) FROM delinquencies GROUP BY member_id HAVING count(*) > 1
  UNION ALL
  SELECT 'public_records', member_id, count(*) FROM public_records GROUP BY member_id HAVING count(*) > 1),
quarantine AS (SELECT DISTINCT member_id FROM reports),
trusted_members AS (
  SELECT * FROM clean_members c WHERE NOT EXISTS (SELECT 1 FROM quarantine q WHERE q.member_id IS NOT DISTINCT FROM c.member_id)),
trusted_delinquencies AS (
  SELECT * FROM delinquencies c WHERE NOT EXISTS (SELECT 1 FROM quarantine q WHERE q.member_id IS NOT DISTINCT FROM c.member_id)),
trusted_public_records AS (
  SELECT * FROM public_records c WHERE NOT EXISTS (SELECT 1 FROM quarantine q WHERE q.member_id IS NOT DISTINCT FROM c.member_id))
"""

# Factor rules over a row set providing the scoring inputs.
_PAYMENT_POINTS = """
  CASE WHEN last_payment_amount IS NULL THEN 0
       WHEN last_payment_amount <= 0.5 * monthly_installment THEN 100
       WHEN last_payment_amount < monthly_installment THEN 250
       WHEN last_payment_amount > monthly_installment AND last_payment_amount <= 1.5 * monthly_installment THEN 650
       WHEN last_payment_amount > 1.5 * monthly_installment THEN 800
       ELSE 0 END AS last_payment_pts,
  CASE WHEN total_payment_received IS NULL THEN 0
       WHEN total_payment_received > 0.5 * funded_amnt THEN 650
       WHEN total_payment_received < 0.5 * funded_amnt THEN 500
       WHEN total_payment_received = 0 THEN 0
       ELSE NULL END AS total_payments_pts"""


def _count_points(c: str, alias: str, high_or_null: int, over5: int | None) -> str:
    if over5 is None:
        return (
            f"CASE WHEN {c} IS NULL THEN {high_or_null} WHEN {c} = 0 THEN 800 WHEN {c} BETWEEN 1 AND 2 THEN 250 "
            f"WHEN {c} >= 3 THEN 100 ELSE NULL END AS {alias}"
        )
    return (
        f"CASE WHEN {c} IS NULL THEN 0 WHEN {c} = 0 THEN 800 WHEN {c} BETWEEN 1 AND 2 THEN 250 "
        f"WHEN {c} BETWEEN 3 AND 5 THEN 100 WHEN {c} > 5 THEN 0 ELSE NULL END AS {alias}"
    )


_DEFAULT_POINTS = ",\n  ".join(
    [
        _count_points("delinq_2yrs", "delinq_pts", 0, 0),
        _count_points("pub_rec", "public_rec_pts", 100, None),
        _count_points("pub_rec_bankruptcies", "public_record_bankruptcies_pts", 100, None),
        _count_points("inq_last_6mths", "public_inq_last6_mths_pts", 100, None),
    ]
)

_HEALTH_POINTS = """
  CASE WHEN lower(loan_status) LIKE '%fully paid%' THEN 800
       WHEN lower(loan_status) LIKE '%current%' THEN 500
       WHEN lower(loan_status) LIKE '%in grace period%' THEN 250
       WHEN lower(loan_status) LIKE '%late (16-30 days)%' OR lower(loan_status) LIKE '%late (31-120 days)%' THEN 100
       ELSE 0 END AS loan_rated_pts,
  CASE WHEN home_ownership IS NULL THEN 100
       WHEN lower(home_ownership) LIKE '%own%' THEN 800
       WHEN lower(home_ownership) LIKE '%rent%' THEN 500
       WHEN lower(home_ownership) LIKE '%mortgage%' THEN 250
       WHEN lower(home_ownership) LIKE '%any%' THEN 100
       ELSE NULL END AS home_pts,
  CASE WHEN funded_amnt <= 0.1 * total_high_credit_limit THEN 800
       WHEN funded_amnt <= 0.2 * total_high_credit_limit THEN 650
       WHEN funded_amnt <= 0.3 * total_high_credit_limit THEN 500
       WHEN funded_amnt <= 0.5 * total_high_credit_limit THEN 250
       WHEN funded_amnt <= 0.7 * total_high_credit_limit THEN 100
       ELSE 0 END AS credit_rated_pts,
  CASE WHEN grade IN ('A', 'B', 'C', 'D', 'E') AND sub_grade IN (
         grade || '1', grade || '2', grade || '3', grade || '4', grade || '5')
       THEN (CASE grade WHEN 'A' THEN 800 WHEN 'B' THEN 650 WHEN 'C' THEN 500 WHEN 'D' THEN 250 ELSE 100 END)
          * (CASE right(sub_grade, 1) WHEN '1' THEN 1.00 WHEN '2' THEN 0.95 WHEN '3' THEN 0.90 WHEN '4' THEN 0.85
             ELSE 0.80 END)
       ELSE 0 END AS grade_pts"""

_GRADE = """CASE WHEN t > 2500 THEN 'A' WHEN t > 2000 THEN 'B' WHEN t > 1500 THEN 'C' WHEN t > 1000 THEN 'D'
       WHEN t > 750 THEN 'E' WHEN t IS NOT NULL THEN 'F' END"""

SCORE_CTES = CLEAN_CTES + f""",
pairs AS (
  SELECT l.loan_id, l.member_id, l.funded_amnt, l.monthly_installment, l.loan_status,
    r.total_payment_received, r.last_payment_amount
  FROM clean_loans l JOIN clean_repayments r ON l.loan_id = r.loan_id),
rows_ AS (
  SELECT p.*, d.delinq_2yrs, pr.pub_rec, pr.pub_rec_bankruptcies, pr.inq_last_6mths,
    m.home_ownership, m.total_high_credit_limit, m.grade, m.sub_grade
  FROM pairs p
  JOIN trusted_delinquencies d ON p.member_id = d.member_id
  JOIN trusted_public_records pr ON p.member_id = pr.member_id
  JOIN trusted_members m ON p.member_id = m.member_id),
factors AS (
  SELECT *, {_PAYMENT_POINTS},
  {_DEFAULT_POINTS},
  {_HEALTH_POINTS}
  FROM rows_),
comps AS (
  SELECT *, 0.20 * (last_payment_pts + total_payments_pts) AS ph,
    0.45 * (delinq_pts + public_rec_pts + public_record_bankruptcies_pts + public_inq_last6_mths_pts) AS dh,
    0.35 * (loan_rated_pts + home_pts + credit_rated_pts + grade_pts) AS fh
  FROM factors),
scored AS (SELECT *, ph + dh + fh AS t FROM comps),
loan_scores AS (
  SELECT loan_id, member_id, CAST(ph AS DOUBLE) AS payment_history_pts, CAST(dh AS DOUBLE) AS defaulter_history_pts,
    CAST(fh AS DOUBLE) AS financial_health_pts, CAST(t AS DOUBLE) AS total_loan_score,
    {_GRADE} AS loan_final_grade, loan_status
  FROM scored)
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


SCAN_CREDIT_HISTORY_TYPED_SQL = SCAN_CREDIT_HISTORY_SQL

FLOOR_MEAN_EMP_LENGTH_SQL = _with(CLEAN_CTES, "SELECT avg_emp_length FROM avg_len")

DELINQUENCIES_SQL = _with(CLEAN_CTES, "SELECT * FROM delinquencies")

PUBLIC_RECORDS_SQL = _with(CLEAN_CTES, "SELECT * FROM public_records")

PUBLIC_RECORDS_ZERO_FILLED_SQL = _with(
    CLEAN_CTES,
    "SELECT member_id, coalesce(delinq_2yrs, 0) AS delinq_2yrs, coalesce(pub_rec, 0) AS pub_rec, "
    "coalesce(pub_rec_bankruptcies, 0) AS pub_rec_bankruptcies, coalesce(inq_last_6mths, 0) AS inq_last_6mths "
    "FROM public_records",
)

DUPLICATE_MEMBER_REPORTS_SQL = _with(CLEAN_CTES, "SELECT * FROM reports")

QUARANTINE_MEMBERS_SQL = _with(CLEAN_CTES, "SELECT * FROM quarantine")

TRUSTED_DELINQUENCIES_SQL = _with(CLEAN_CTES, "SELECT * FROM trusted_delinquencies")

TRUSTED_PUBLIC_RECORDS_SQL = _with(CLEAN_CTES, "SELECT * FROM trusted_public_records")

# Cleaned tables carry a run stamp; these state every other column.
CLEAN_MEMBERS_SQL = _with(CLEAN_CTES, "SELECT * FROM clean_members")
CLEAN_LOANS_SQL = _with(CLEAN_CTES, "SELECT * FROM clean_loans")
CLEAN_REPAYMENTS_SQL = _with(CLEAN_CTES, "SELECT * EXCLUDE (original_total) FROM clean_repayments")
TRUSTED_MEMBERS_SQL = _with(CLEAN_CTES, "SELECT * FROM trusted_members")

LOAN_SCORES_SQL = _with(SCORE_CTES, "SELECT * EXCLUDE (loan_status) FROM loan_scores")

PAYMENT_HISTORY_POINTS_SQL = _with(
    CLEAN_CTES,
    f"""SELECT loan_id, member_id, last_payment_pts, total_payments_pts,
  CAST(0.20 * (last_payment_pts + total_payments_pts) AS DOUBLE) AS payment_history_pts
FROM (SELECT l.loan_id, l.member_id, {_PAYMENT_POINTS}
      FROM clean_loans l JOIN clean_repayments r ON l.loan_id = r.loan_id)""",
)

DEFAULT_HISTORY_POINTS_SQL = _with(
    CLEAN_CTES,
    f"""SELECT member_id, delinq_pts, public_rec_pts, public_record_bankruptcies_pts, public_inq_last6_mths_pts,
  CAST(0.45 * (delinq_pts + public_rec_pts + public_record_bankruptcies_pts + public_inq_last6_mths_pts) AS DOUBLE)
    AS defaulter_history_pts
FROM (SELECT member_id, {_DEFAULT_POINTS}
      FROM (SELECT d.member_id, d.delinq_2yrs, p.pub_rec, p.pub_rec_bankruptcies, p.inq_last_6mths
            FROM trusted_delinquencies d JOIN trusted_public_records p ON d.member_id = p.member_id))""",
)

FINANCIAL_HEALTH_POINTS_SQL = _with(
    CLEAN_CTES,
    f"""SELECT loan_id, member_id, loan_rated_pts, home_pts, credit_rated_pts, CAST(grade_pts AS DOUBLE) AS grade_pts,
  CAST(0.35 * (loan_rated_pts + home_pts + credit_rated_pts + grade_pts) AS DOUBLE) AS financial_health_pts
FROM (SELECT loan_id, member_id, {_HEALTH_POINTS}
      FROM (SELECT l.loan_id, l.member_id, l.loan_status, l.funded_amnt, m.home_ownership,
              m.total_high_credit_limit, m.grade, m.sub_grade
            FROM clean_loans l JOIN trusted_members m ON l.member_id = m.member_id))""",
)


# --- scoring variants -------------------------------------------------------------------------

LOAN_SCORES_WITH_CLEAN_HISTORY_SQL = _with(
    CLEAN_CTES,
    f""", rows_ AS (
  SELECT l.loan_id, l.member_id, l.funded_amnt, l.monthly_installment, l.loan_status,
    r.total_payment_received, r.last_payment_amount,
    pr.delinq_2yrs, pr.pub_rec, pr.pub_rec_bankruptcies, pr.inq_last_6mths,
    m.home_ownership, m.total_high_credit_limit, m.grade, m.sub_grade
  FROM clean_loans l JOIN clean_repayments r ON l.loan_id = r.loan_id
  JOIN trusted_public_records pr ON l.member_id = pr.member_id
  JOIN trusted_members m ON l.member_id = m.member_id),
factors AS (SELECT *, {_PAYMENT_POINTS}, {_DEFAULT_POINTS}, {_HEALTH_POINTS} FROM rows_),
comps AS (
  SELECT *, 0.20 * (last_payment_pts + total_payments_pts) AS ph,
    0.45 * (delinq_pts + public_rec_pts + public_record_bankruptcies_pts + public_inq_last6_mths_pts) AS dh,
    0.35 * (loan_rated_pts + home_pts + credit_rated_pts + grade_pts) AS fh
  FROM factors),
scored AS (SELECT *, ph + dh + fh AS t FROM comps)
SELECT loan_id, member_id, CAST(ph AS DOUBLE) AS payment_history_pts, CAST(dh AS DOUBLE) AS defaulter_history_pts,
  CAST(fh AS DOUBLE) AS financial_health_pts, CAST(t AS DOUBLE) AS total_loan_score, {_GRADE} AS loan_final_grade
FROM scored""",
)

# The legacy wiring: public records are the delinquency rows with three NULL counters, exclusion is
# NOT IN, and loans are joined again by member after payment points are taken per pair.
LOAN_SCORES_AS_WRITTEN_SQL = _with(
    CLEAN_CTES,
    f""", pr_w AS (
  SELECT member_id, delinq_2yrs, CAST(NULL AS INTEGER) AS pub_rec, CAST(NULL AS INTEGER) AS pub_rec_bankruptcies,
    CAST(NULL AS INTEGER) AS inq_last_6mths FROM delinquencies),
reports_w AS (
  SELECT member_id FROM clean_members GROUP BY member_id HAVING count(*) > 1
  UNION ALL SELECT member_id FROM delinquencies GROUP BY member_id HAVING count(*) > 1
  UNION ALL SELECT member_id FROM pr_w GROUP BY member_id HAVING count(*) > 1),
q_w AS (SELECT DISTINCT member_id FROM reports_w),
tm_w AS (SELECT * FROM clean_members WHERE member_id NOT IN (SELECT member_id FROM q_w)),
td_w AS (SELECT * FROM delinquencies WHERE member_id NOT IN (SELECT member_id FROM q_w)),
tp_w AS (SELECT * FROM pr_w WHERE member_id NOT IN (SELECT member_id FROM q_w)),
pay AS (
  SELECT l.member_id, {_PAYMENT_POINTS}
  FROM clean_loans l JOIN clean_repayments r ON l.loan_id = r.loan_id),
rows_ AS (
  SELECT p.last_payment_pts, p.total_payments_pts, p.member_id, d.delinq_2yrs, pr.pub_rec, pr.pub_rec_bankruptcies,
    pr.inq_last_6mths, l2.loan_status, l2.funded_amnt, m.home_ownership, m.total_high_credit_limit, m.grade, m.sub_grade
  FROM pay p JOIN td_w d ON p.member_id = d.member_id
  JOIN tp_w pr ON p.member_id = pr.member_id
  JOIN clean_loans l2 ON p.member_id = l2.member_id
  JOIN tm_w m ON p.member_id = m.member_id),
factors AS (SELECT *, {_DEFAULT_POINTS}, {_HEALTH_POINTS} FROM rows_),
comps AS (
  SELECT *, 0.20 * (last_payment_pts + total_payments_pts) AS ph,
    0.45 * (delinq_pts + public_rec_pts + public_record_bankruptcies_pts + public_inq_last6_mths_pts) AS dh,
    0.35 * (loan_rated_pts + home_pts + credit_rated_pts + grade_pts) AS fh
  FROM factors),
scored AS (SELECT *, ph + dh + fh AS t FROM comps)
SELECT member_id, CAST(ph AS DOUBLE) AS payment_history_pts, CAST(dh AS DOUBLE) AS defaulter_history_pts,
  CAST(fh AS DOUBLE) AS financial_health_pts, CAST(t AS DOUBLE) AS total_loan_score, {_GRADE} AS loan_final_grade
FROM scored""",
)

AS_WRITTEN_SCORE_COUNTS_SQL = f"SELECT *, count(*) AS rows FROM ({LOAN_SCORES_AS_WRITTEN_SQL}) GROUP BY ALL"

MEMBER_LOANS_WIDE_SQL = _with(
    CLEAN_CTES,
    """SELECT l.loan_id, m.member_id, m.emp_title, m.emp_length, m.home_ownership, m.annual_income, m.address_state,
  m.address_zip_code, m.address_country, m.grade, m.sub_grade, m.verification_status, m.total_high_credit_limit,
  m.application_type, m.joint_annual_income, m.verification_status_joint,
  l.loan_amount, l.funded_amnt, l.loan_term_years, l.interest_rate, l.monthly_installment, l.issue_date,
  l.loan_status, l.loan_purpose,
  r.total_principle_received AS total_principal_received, r.total_interest_received, r.total_late_fee_received,
  r.last_payment_date, r.next_payment_date,
  d.delinq_2yrs, d.delinq_amnt, d.mths_since_last_delinq, p.pub_rec, p.pub_rec_bankruptcies, p.inq_last_6mths
FROM clean_members m
LEFT JOIN clean_loans l ON m.member_id = l.member_id
LEFT JOIN clean_repayments r ON l.loan_id = r.loan_id
LEFT JOIN delinquencies d ON m.member_id = d.member_id
LEFT JOIN public_records p ON m.member_id = p.member_id""",
)


# Card 2 of the scorecards table, priced from its own row.
SCORE_CUSTOM_CARD_SQL = _with(
    SCORE_CTES,
    """, card AS (SELECT * FROM scorecards WHERE card_id = 2),
lv AS (
  SELECT s.loan_id, s.member_id, c.*,
    CASE s.last_payment_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l1,
    CASE s.total_payments_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l2,
    CASE s.delinq_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l3,
    CASE s.public_rec_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l4,
    CASE s.public_record_bankruptcies_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l5,
    CASE s.public_inq_last6_mths_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l6,
    CASE s.loan_rated_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l7,
    CASE s.home_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l8,
    CASE s.credit_rated_pts WHEN 0 THEN 0 WHEN 100 THEN 1 WHEN 250 THEN 2 WHEN 500 THEN 3 WHEN 650 THEN 4 WHEN 800 THEN 5 END AS l9,
    CASE WHEN s.grade IN ('A', 'B', 'C', 'D', 'E') AND s.sub_grade IN (s.grade || '1', s.grade || '2', s.grade || '3', s.grade || '4', s.grade || '5')
      THEN CASE s.grade WHEN 'A' THEN 5 WHEN 'B' THEN 4 WHEN 'C' THEN 3 WHEN 'D' THEN 2 ELSE 1 END ELSE 0 END AS l10,
    CASE WHEN s.grade IN ('A', 'B', 'C', 'D', 'E') AND s.sub_grade IN (s.grade || '1', s.grade || '2', s.grade || '3', s.grade || '4', s.grade || '5')
      THEN CASE right(s.sub_grade, 1) WHEN '1' THEN 1.00 WHEN '2' THEN 0.95 WHEN '3' THEN 0.90 WHEN '4' THEN 0.85 ELSE 0.80 END
      ELSE 1.00 END AS f10
  FROM scored s, card c),
pts AS (
  SELECT *, list_value(unaccepted_pts, very_bad_pts, bad_pts, good_pts, very_good_pts, excellent_pts) AS lv_
  FROM lv),
comps2 AS (
  SELECT card_id, loan_id, member_id, cut_a, cut_b, cut_c, cut_d, cut_e,
    0.20 * (lv_[l1 + 1] + lv_[l2 + 1]) AS ph,
    0.45 * (lv_[l3 + 1] + lv_[l4 + 1] + lv_[l5 + 1] + lv_[l6 + 1]) AS dh,
    0.35 * (lv_[l7 + 1] + lv_[l8 + 1] + lv_[l9 + 1] + lv_[l10 + 1] * f10) AS fh
  FROM pts),
t2 AS (SELECT *, ph + dh + fh AS t FROM comps2)
SELECT card_id, loan_id, member_id, CAST(ph AS DOUBLE) AS payment_history_pts, CAST(dh AS DOUBLE) AS defaulter_history_pts,
  CAST(fh AS DOUBLE) AS financial_health_pts, CAST(t AS DOUBLE) AS total_loan_score,
  CASE WHEN t > cut_a THEN 'A' WHEN t > cut_b THEN 'B' WHEN t > cut_c THEN 'C' WHEN t > cut_d THEN 'D'
       WHEN t > cut_e THEN 'E' WHEN t IS NOT NULL THEN 'F' END AS loan_final_grade
FROM t2""",
)

SCORE_ALL_CARDS_SQL = SCORE_CUSTOM_CARD_SQL.replace(
    "card AS (SELECT * FROM scorecards WHERE card_id = 2)", "card AS (SELECT * FROM scorecards)"
).replace(
    """SELECT card_id, loan_id, member_id, CAST(ph AS DOUBLE) AS payment_history_pts""",
    """, graded AS (SELECT card_id, loan_id, member_id, CAST(ph AS DOUBLE) AS payment_history_pts""",
).replace(
    "FROM t2", """FROM t2)
SELECT g.card_id, c.card_name, g.loan_final_grade, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY g.card_id) AS share
FROM graded g JOIN scorecards c ON g.card_id = c.card_id
GROUP BY g.card_id, c.card_name, g.loan_final_grade""",
)

_FACTOR_NAMES = (
    "last_payment_pts", "total_payments_pts", "delinq_pts", "public_rec_pts", "public_record_bankruptcies_pts",
    "public_inq_last6_mths_pts", "loan_rated_pts", "home_pts", "credit_rated_pts", "grade_pts", "t",
)

NULL_SCORE_REASONS_SQL = _with(
    SCORE_CTES,
    "\n UNION ALL ".join(
        f"SELECT '{'total_loan_score' if f == 't' else f}' AS factor, count(*) FILTER (WHERE {f} IS NULL) AS null_rows FROM scored"
        for f in _FACTOR_NAMES
    ),
)

GRADE_DISTRIBUTION_SQL = _with(
    SCORE_CTES,
    """SELECT loan_final_grade, count(*) AS rows, count(*) / (SELECT count(*) FROM loan_scores) AS share,
  avg(total_loan_score) AS avg_score
FROM loan_scores GROUP BY loan_final_grade""",
)

MEMBER_SCORE_SUMMARY_SQL = _with(
    SCORE_CTES,
    """SELECT member_id, count(*) AS rows, min(total_loan_score) AS min_score, max(total_loan_score) AS max_score,
  avg(total_loan_score) AS avg_score, max(loan_final_grade) AS worst_grade,
  count(*) FILTER (WHERE total_loan_score IS NULL) AS null_scores
FROM loan_scores GROUP BY member_id""",
)

GRADE_VS_ASSIGNED_GRADE_SQL = _with(
    SCORE_CTES,
    "SELECT grade AS assigned_grade, CASE WHEN t > 2500 THEN 'A' WHEN t > 2000 THEN 'B' WHEN t > 1500 THEN 'C' "
    "WHEN t > 1000 THEN 'D' WHEN t > 750 THEN 'E' WHEN t IS NOT NULL THEN 'F' END AS loan_final_grade, "
    "count(*) AS rows FROM scored GROUP BY ALL",
)

BAD_RATE_BY_GRADE_SQL = _with(
    SCORE_CTES,
    """SELECT loan_final_grade, count(*) AS rows,
  count(*) FILTER (WHERE lower(loan_status) LIKE '%charged off%' OR lower(loan_status) LIKE '%default%') AS bad_rows,
  bad_rows / rows AS bad_rate
FROM loan_scores GROUP BY loan_final_grade""",
)

SCORE_AUC_SQL = _with(
    SCORE_CTES,
    """, lab AS (
  SELECT total_loan_score AS s,
    coalesce(lower(loan_status) LIKE '%charged off%' OR lower(loan_status) LIKE '%default%', false) AS bad
  FROM loan_scores WHERE total_loan_score IS NOT NULL),
per AS (SELECT s, count(*) FILTER (WHERE NOT bad) AS g, count(*) FILTER (WHERE bad) AS b FROM lab GROUP BY s),
cum AS (SELECT *, coalesce(sum(b) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per),
tot AS (SELECT coalesce(sum(g), 0) AS G, coalesce(sum(b), 0) AS B, sum(g * (below + 0.5 * b)) AS w FROM cum)
SELECT CASE WHEN G > 0 AND B > 0 THEN CAST(w AS DOUBLE) / (G * B) END AS auc, CAST(G AS BIGINT) AS good_rows,
  CAST(B AS BIGINT) AS bad_rows FROM tot""",
)

# --- current tables and history -------------------------------------------------------------

_MEMBER_COLS = (
    "member_id, emp_title, emp_length, home_ownership, annual_inc, addr_state, zip_code, country, grade, sub_grade, "
    "verification_status, tot_hi_cred_lim, application_type, annual_inc_joint, verification_status_joint"
)
_LOAN_COLS = (
    "loan_id, member_id, loan_amount, funded_amnt, loan_term_months, interest_rate, monthly_installment, issue_date, "
    "loan_status, loan_purpose, loan_title"
)
_REPAYMENT_COLS = (
    "loan_id, total_principle_received, total_interest_received, total_late_fee_received, total_payment_received, "
    "last_payment_amount, last_payment_date, next_payment_date"
)


def _desc(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


MEMBERS_LATEST_SQL = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY received_at DESC, {_desc(_MEMBER_COLS)}) AS rn
  FROM members)
SELECT * FROM ({SCAN_MEMBERS_SQL.replace('FROM members', 'FROM ranked WHERE rn = 1')})"""

LOANS_LATEST_SQL = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC, {_desc(_LOAN_COLS)}) AS rn
  FROM loans)
SELECT * FROM ({SCAN_LOANS_SQL.replace('FROM loans', 'FROM ranked WHERE rn = 1')})"""

_REPAYMENT_TEXT_ORDER = _desc(_REPAYMENT_COLS.split(", ", 1)[1])

REPAYMENTS_LATEST_SQL = f"""WITH ranked AS (
  SELECT *, {_month('last_payment_date')} AS snapshot_month,
    row_number() OVER (PARTITION BY loan_id ORDER BY {_month('last_payment_date')} DESC NULLS LAST, received_at DESC,
      CASE WHEN regexp_full_match(trim(total_payment_received), {_NUM})
        THEN TRY_CAST(trim(total_payment_received) AS DECIMAL(18,2)) END DESC NULLS LAST,
      {_REPAYMENT_TEXT_ORDER}) AS rn
  FROM repayments)
SELECT * FROM ({SCAN_REPAYMENTS_SQL.replace('received_at', 'received_at, snapshot_month').replace('FROM repayments', 'FROM ranked WHERE rn = 1')})"""

_MEMBER_VALUES = [c.strip() for c in _MEMBER_COLS.split(",")][1:]
_MEMBER_ORDER = "received_at, " + ", ".join(f"{c} NULLS FIRST" for c in _MEMBER_VALUES)
_TYPED_MEMBER_VALUES = ", ".join(f"t_{c}" for c in _MEMBER_VALUES)

_MONEY_MEMBER_COLS = ("annual_inc", "tot_hi_cred_lim", "annual_inc_joint")


def _typed_member(c: str) -> str:
    if c in _MONEY_MEMBER_COLS:
        return _money(c).replace(f" AS {c}", f" AS t_{c}")
    return f"{c} AS t_{c}"


MEMBER_HISTORY_SQL = f"""WITH raw AS (SELECT DISTINCT * FROM members),
typed AS (SELECT *, {", ".join(_typed_member(c) for c in _MEMBER_VALUES)} FROM raw),
ordered AS (
  SELECT *, lag(received_at) OVER w AS prev_t,
    {", ".join(f"lag(t_{c}) OVER w AS p_{c}" for c in _MEMBER_VALUES)}
  FROM typed WINDOW w AS (PARTITION BY member_id ORDER BY {_MEMBER_ORDER})),
starts AS (
  SELECT * FROM ordered
  WHERE prev_t IS NULL OR {" OR ".join(f"t_{c} IS DISTINCT FROM p_{c}" for c in _MEMBER_VALUES)})
SELECT member_id, received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY member_id ORDER BY {_MEMBER_ORDER}) AS valid_to,
  valid_to IS NULL AS is_current,
  {", ".join(f"t_{c} AS {c}" for c in _MEMBER_VALUES)}
FROM starts"""

LATE_REPAYMENT_SNAPSHOTS_SQL = f"""WITH r AS (
  SELECT loan_id, last_payment_date, received_at, {_month('last_payment_date')} AS m FROM repayments),
late AS (
  SELECT a.loan_id, a.last_payment_date, a.received_at, min(b.received_at) AS newer_landed_at
  FROM r a JOIN r b ON a.loan_id = b.loan_id AND b.m > a.m AND b.received_at < a.received_at
  WHERE a.m IS NOT NULL
  GROUP BY a.loan_id, a.last_payment_date, a.received_at, a.m)
SELECT DISTINCT loan_id, last_payment_date, received_at, newer_landed_at,
  CAST(floor((epoch_us(received_at) - epoch_us(newer_landed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM late"""


# --- portfolio analytics ----------------------------------------------------------------------

_LOANS_OF_TRUSTED = "clean_loans l JOIN trusted_members m ON l.member_id = m.member_id"
_BAD = "(lower(loan_status) LIKE '%charged off%' OR lower(loan_status) LIKE '%default%')"

PORTFOLIO_BY_STATE_SQL = _with(
    CLEAN_CTES,
    f"""SELECT m.address_state, count(*) AS loans, count(DISTINCT l.member_id) AS members,
  CAST(sum(l.funded_amnt) AS DECIMAL(38,2)) AS funded_amount, CAST(avg(l.interest_rate) AS DOUBLE) AS avg_interest_rate
FROM {_LOANS_OF_TRUSTED} GROUP BY m.address_state""",
)

PORTFOLIO_BY_PURPOSE_SQL = _with(
    CLEAN_CTES,
    """SELECT loan_purpose, count(*) AS loans, CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS funded_amount,
  CAST(avg(interest_rate) AS DOUBLE) AS avg_interest_rate, count(*) / (SELECT count(*) FROM clean_loans) AS share
FROM clean_loans GROUP BY loan_purpose""",
)

LOANS_BY_ISSUE_MONTH_SQL = _with(
    CLEAN_CTES,
    f"""SELECT {_month('issue_date')} AS issue_month, count(*) AS loans,
  CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS funded_amount
FROM clean_loans GROUP BY issue_month""",
)

RUNNING_FUNDED_BY_MONTH_SQL = _with(
    CLEAN_CTES,
    f""", monthly AS (
  SELECT {_month('issue_date')} AS issue_month, CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS funded_amount
  FROM clean_loans GROUP BY issue_month)
SELECT issue_month, funded_amount,
  CAST(sum(funded_amount) OVER (ORDER BY issue_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
    AS cumulative_funded
FROM monthly WHERE issue_month IS NOT NULL""",
)

VINTAGE_REPAYMENT_SQL = f"""WITH ll AS ({LOANS_LATEST_SQL}),
rl AS ({REPAYMENTS_LATEST_SQL}),
v AS (
  SELECT {_month('ll.issue_date')} AS issue_month,
    {_trunc("CASE WHEN regexp_full_match(trim(replace(ll.loan_term_months, ' months', '')), " + _NUM + ") THEN TRY_CAST(trim(replace(ll.loan_term_months, ' months', '')) AS DOUBLE) END / 12")} AS loan_term_years,
    ll.funded_amnt, coalesce(rl.total_principle_received, 0) AS principal
  FROM ll LEFT JOIN rl ON ll.loan_id = rl.loan_id
  WHERE ll.funded_amnt IS NOT NULL)
SELECT issue_month, loan_term_years, count(*) AS loans, CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS funded_amount,
  CAST(sum(principal) AS DECIMAL(38,2)) AS principal_received,
  CASE WHEN sum(funded_amnt) <> 0 THEN CAST(sum(principal) AS DOUBLE) / CAST(sum(funded_amnt) AS DOUBLE) END AS repaid_share
FROM v GROUP BY issue_month, loan_term_years"""

INTEREST_RATE_BY_SUB_GRADE_SQL = _with(
    CLEAN_CTES,
    f"""SELECT m.sub_grade, count(*) AS loans, min(l.interest_rate) AS min_rate, max(l.interest_rate) AS max_rate,
  CAST(avg(l.interest_rate) AS DOUBLE) AS avg_rate
FROM {_LOANS_OF_TRUSTED} GROUP BY m.sub_grade""",
)

FUNDED_GAP_LOANS_SQL = _with(
    CLEAN_CTES,
    """SELECT loan_id, member_id, loan_amount, funded_amnt, CAST(loan_amount - funded_amnt AS DECIMAL(18,2)) AS gap
FROM clean_loans WHERE funded_amnt < loan_amount""",
)

EXPOSURE_BY_GRADE_AND_TERM_SQL = _with(
    CLEAN_CTES,
    f"""SELECT m.grade,
  CAST(coalesce(sum(l.funded_amnt) FILTER (WHERE l.loan_term_years = 3), 0) AS DECIMAL(38,2)) AS term_3_years,
  CAST(coalesce(sum(l.funded_amnt) FILTER (WHERE l.loan_term_years = 5), 0) AS DECIMAL(38,2)) AS term_5_years,
  CAST(coalesce(sum(l.funded_amnt) FILTER (WHERE l.loan_term_years IS NULL OR l.loan_term_years NOT IN (3, 5)), 0)
    AS DECIMAL(38,2)) AS term_other,
  CAST(sum(l.funded_amnt) AS DECIMAL(38,2)) AS total
FROM {_LOANS_OF_TRUSTED} GROUP BY m.grade""",
)

FUNDED_ROLLUP_STATE_PURPOSE_SQL = _with(
    CLEAN_CTES,
    f"""SELECT 2 - grouping(m.address_state) - grouping(l.loan_purpose) AS level, m.address_state, l.loan_purpose,
  count(*) AS loans, CAST(sum(l.funded_amnt) AS DECIMAL(38,2)) AS funded_amount
FROM {_LOANS_OF_TRUSTED} GROUP BY ROLLUP (m.address_state, l.loan_purpose)""",
)

TOP_STATES_BY_BAD_RATE_SQL = _with(
    CLEAN_CTES,
    f""", per AS (
  SELECT m.address_state, count(*) AS loans, count(*) FILTER (WHERE {_BAD}) AS bad_rows
  FROM {_LOANS_OF_TRUSTED} WHERE m.address_state IS NOT NULL GROUP BY m.address_state HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY bad_rows / loans DESC, address_state) AS INTEGER) AS rank,
  address_state, loans, bad_rows, bad_rows / loans AS bad_rate
FROM per QUALIFY rank <= 10""",
)

TOP_MEMBERS_BY_EXPOSURE_SQL = _with(
    CLEAN_CTES,
    """, per AS (
  SELECT member_id, count(*) AS loans, CAST(sum(funded_amnt) AS DECIMAL(38,2)) AS funded_amount
  FROM clean_loans WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT CAST(row_number() OVER (ORDER BY funded_amount DESC, member_id) AS INTEGER) AS rank, member_id, loans, funded_amount
FROM per QUALIFY rank <= 100""",
)

RANK_LOANS_WITHIN_MEMBER_SQL = _with(
    CLEAN_CTES,
    """SELECT loan_id, member_id, funded_amnt,
  CAST(rank() OVER (PARTITION BY member_id ORDER BY funded_amnt DESC) AS INTEGER) AS funded_rank,
  count(*) OVER (PARTITION BY member_id) AS loans_of_member
FROM clean_loans WHERE member_id IS NOT NULL""",
)

DEBT_BURDEN_SQL = _with(
    CLEAN_CTES,
    f"""SELECT l.member_id, count(*) AS loans, CAST(12 * sum(l.monthly_installment) AS DECIMAL(38,2)) AS yearly_installments,
  any_value(m.annual_income) AS annual_income,
  CASE WHEN any_value(m.annual_income) <> 0
    THEN CAST(12 * sum(l.monthly_installment) AS DOUBLE) / CAST(any_value(m.annual_income) AS DOUBLE) END AS burden
FROM {_LOANS_OF_TRUSTED} GROUP BY l.member_id""",
)

MEMBERS_WITHOUT_HISTORY_SQL = _with(
    CLEAN_CTES,
    """SELECT m.member_id, count(*) AS loans
FROM trusted_members m JOIN clean_loans l ON m.member_id = l.member_id
WHERE m.member_id NOT IN (SELECT member_id FROM credit_history WHERE member_id IS NOT NULL)
GROUP BY m.member_id""",
)

MEMBER_PROFILE_SQL = _with(
    SCORE_CTES,
    f""", ll AS (SELECT * FROM ({LOANS_LATEST_SQL})),
rl AS (SELECT * FROM ({REPAYMENTS_LATEST_SQL})),
la AS (SELECT member_id, count(*) AS loans, sum(funded_amnt) AS funded FROM ll GROUP BY member_id),
pa AS (SELECT ll.member_id, sum(rl.total_principle_received) AS principal FROM ll JOIN rl ON ll.loan_id = rl.loan_id
       GROUP BY ll.member_id),
best AS (SELECT member_id, max(total_loan_score) AS best_score FROM loan_scores GROUP BY member_id)
SELECT m.member_id, m.grade, m.annual_income, coalesce(la.loans, 0) AS loans,
  CAST(coalesce(la.funded, 0) AS DECIMAL(38,2)) AS funded_amount,
  CAST(coalesce(pa.principal, 0) AS DECIMAL(38,2)) AS principal_received,
  d.delinq_2yrs, p.pub_rec, best.best_score
FROM trusted_members m
LEFT JOIN la ON m.member_id = la.member_id
LEFT JOIN pa ON m.member_id = pa.member_id
LEFT JOIN trusted_delinquencies d ON m.member_id = d.member_id
LEFT JOIN trusted_public_records p ON m.member_id = p.member_id
LEFT JOIN best ON m.member_id = best.member_id""",
)

# --- audits -------------------------------------------------------------------------------------

_FEED_KINDS = {
    "members": (
        ("member_id", "t"), ("emp_title", "t"), ("emp_length", "t"), ("home_ownership", "t"), ("annual_inc", "m"),
        ("addr_state", "t"), ("zip_code", "t"), ("country", "t"), ("grade", "t"), ("sub_grade", "t"),
        ("verification_status", "t"), ("tot_hi_cred_lim", "m"), ("application_type", "t"),
        ("annual_inc_joint", "m"), ("verification_status_joint", "t"),
    ),
    "loans": (
        ("loan_id", "t"), ("member_id", "t"), ("loan_amount", "m"), ("funded_amnt", "m"), ("loan_term_months", "t"),
        ("interest_rate", "m"), ("monthly_installment", "m"), ("issue_date", "t"), ("loan_status", "t"),
        ("loan_purpose", "t"), ("loan_title", "t"),
    ),
    "repayments": (
        ("loan_id", "t"), ("total_principle_received", "m"), ("total_interest_received", "m"),
        ("total_late_fee_received", "m"), ("total_payment_received", "m"), ("last_payment_amount", "m"),
        ("last_payment_date", "t"), ("next_payment_date", "t"),
    ),
    "credit_history": (
        ("member_id", "t"), ("delinq_2yrs", "c"), ("delinq_amnt", "m"), ("pub_rec", "c"),
        ("pub_rec_bankruptcies", "c"), ("inq_last_6mths", "c"), ("total_rec_late_fee", "m"),
        ("mths_since_last_delinq", "c"), ("mths_since_last_record", "c"),
    ),
}


def _bad_value(c: str, kind: str) -> str:
    if kind == "t":
        return "0"
    cast = "DECIMAL(18,2)" if kind == "m" else "DOUBLE"
    return (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce(regexp_full_match(trim({c}), {_NUM})"
        f" AND TRY_CAST(trim({c}) AS {cast}) IS NOT NULL, false))"
    )


FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"CAST({_bad_value(c, k)} AS BIGINT) AS bad_values FROM {feed}"
    for feed, cols in _FEED_KINDS.items()
    for c, k in cols
)

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT feed, rows, distinct_rows, rows - distinct_rows AS repeated_rows, distinct_keys FROM ("
    f"SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS distinct_rows, "
    f"(SELECT count(DISTINCT {key}) FROM {feed}) AS distinct_keys)"
    for feed, key in (("members", "member_id"), ("loans", "loan_id"), ("repayments", "loan_id"), ("credit_history", "member_id"))
)

ORPHAN_LOANS_SQL = """SELECT loan_id, member_id,
  CASE WHEN member_id IS NULL THEN 'no_member_id' ELSE 'unknown_member' END AS reason, count(*) AS rows
FROM loans
WHERE member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
GROUP BY ALL"""

ORPHAN_REPAYMENTS_SQL = """SELECT loan_id, count(*) AS rows FROM repayments
WHERE loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL) GROUP BY loan_id"""

CREDIT_HISTORY_CONFLICTS_SQL = _with(
    CLEAN_CTES,
    """, d AS (SELECT DISTINCT * EXCLUDE (received_at) FROM cs)
SELECT member_id, count(*) AS versions, min(delinq_2yrs) AS min_delinq_2yrs, max(delinq_2yrs) AS max_delinq_2yrs
FROM d GROUP BY member_id HAVING count(*) >= 2""",
)

DUPLICATE_LOAN_IDS_SQL = """SELECT loan_id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM loans l2 WHERE l2.loan_id = l.loan_id)) AS versions
FROM loans l GROUP BY loan_id HAVING count(*) > 1"""

QUARANTINE_IMPACT_SQL = _with(
    CLEAN_CTES,
    "\nUNION ALL\n".join(
        f"""SELECT dataset, input_rows, trusted_rows, input_rows - trusted_rows AS removed_rows, removed_members FROM (
  SELECT '{name}' AS dataset, (SELECT count(*) FROM {src}) AS input_rows, (SELECT count(*) FROM {trusted}) AS trusted_rows,
  (SELECT count(DISTINCT member_id) FROM {src} WHERE member_id IN (SELECT member_id FROM quarantine)) AS removed_members)"""
        for name, src, trusted in (
            ("members", "clean_members", "trusted_members"),
            ("delinquencies", "delinquencies", "trusted_delinquencies"),
            ("public_records", "public_records", "trusted_public_records"),
        )
    ),
)

PURPOSE_REMAP_REPORT_SQL = _with(
    CLEAN_CTES,
    f"""SELECT loan_purpose AS raw_purpose, count(*) AS rows FROM ls
WHERE loan_amount IS NOT NULL AND funded_amnt IS NOT NULL AND loan_term_months IS NOT NULL
  AND interest_rate IS NOT NULL AND monthly_installment IS NOT NULL AND issue_date IS NOT NULL
  AND loan_status IS NOT NULL AND loan_purpose IS NOT NULL AND loan_purpose NOT IN ({_PURPOSES})
GROUP BY loan_purpose""",
)

REPAYMENT_REPAIRS_SQL = _with(
    CLEAN_CTES,
    """SELECT loan_id, original_total, total_payment_received AS repaired_total FROM clean_repayments
WHERE original_total = 0 AND total_principle_received <> 0""",
)

GRADE_MISMATCH_MEMBERS_SQL = _with(
    CLEAN_CTES,
    """SELECT member_id, grade, sub_grade FROM trusted_members
WHERE grade IN ('A', 'B', 'C', 'D', 'E')
  AND NOT coalesce(sub_grade IN (grade || '1', grade || '2', grade || '3', grade || '4', grade || '5'), false)""",
)

HOME_OWNERSHIP_POINTS_AUDIT_SQL = _with(
    CLEAN_CTES,
    """SELECT home_ownership, count(*) AS members,
  CASE WHEN home_ownership IS NULL THEN 100
       WHEN lower(home_ownership) LIKE '%own%' THEN 800
       WHEN lower(home_ownership) LIKE '%rent%' THEN 500
       WHEN lower(home_ownership) LIKE '%mortgage%' THEN 250
       WHEN lower(home_ownership) LIKE '%any%' THEN 100 END AS home_pts
FROM trusted_members GROUP BY home_ownership""",
)


# --- publication counts ---------------------------------------------------------------------

_PUBLISHED_COUNTS = """
SELECT 'members' AS dataset, (SELECT count(*) FROM clean_members) AS rows
UNION ALL SELECT 'loans', (SELECT count(*) FROM clean_loans)
UNION ALL SELECT 'repayments', (SELECT count(*) FROM clean_repayments)
UNION ALL SELECT 'delinquencies', (SELECT count(*) FROM delinquencies)
UNION ALL SELECT 'public_records', (SELECT count(*) FROM public_records)
UNION ALL SELECT 'member_loans', (SELECT count(*) FROM clean_members m LEFT JOIN clean_loans l ON m.member_id = l.member_id
  LEFT JOIN clean_repayments r ON l.loan_id = r.loan_id LEFT JOIN delinquencies d ON m.member_id = d.member_id
  LEFT JOIN public_records p ON m.member_id = p.member_id)
UNION ALL SELECT 'members_duplicates', (SELECT count(*) FROM reports WHERE dataset = 'members')
UNION ALL SELECT 'delinquencies_duplicates', (SELECT count(*) FROM reports WHERE dataset = 'delinquencies')
UNION ALL SELECT 'public_records_duplicates', (SELECT count(*) FROM reports WHERE dataset = 'public_records')
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM quarantine)
UNION ALL SELECT 'trusted_members', (SELECT count(*) FROM trusted_members)
UNION ALL SELECT 'trusted_delinquencies', (SELECT count(*) FROM trusted_delinquencies)
UNION ALL SELECT 'trusted_public_records', (SELECT count(*) FROM trusted_public_records)
UNION ALL SELECT 'loan_scores', (SELECT count(*) FROM loan_scores)"""

PUBLISH_ALL_SQL = _with(SCORE_CTES, _PUBLISHED_COUNTS)
PUBLISH_RESUME_SQL = PUBLISH_ALL_SQL
INCREMENTAL_PUBLISH_SQL = PUBLISH_ALL_SQL

REGISTER_CATALOG_TABLES_SQL = _with(
    SCORE_CTES,
    f"""SELECT CASE dataset WHEN 'member_loans' THEN 'member_loans' ELSE dataset END AS table_name, rows
FROM ({_PUBLISHED_COUNTS})
WHERE dataset IN ('members', 'loans', 'repayments', 'delinquencies', 'public_records', 'trusted_members',
  'trusted_delinquencies', 'trusted_public_records', 'member_loans')""",
)

EXPORT_SINGLE_FILE_SQL = _with(
    CLEAN_CTES,
    """SELECT d.dataset, f.format, 1 AS files, d.rows
FROM (SELECT 'trusted_members' AS dataset, (SELECT count(*) FROM trusted_members) AS rows
      UNION ALL SELECT 'trusted_delinquencies', (SELECT count(*) FROM trusted_delinquencies)
      UNION ALL SELECT 'trusted_public_records', (SELECT count(*) FROM trusted_public_records)) d,
     (SELECT 'parquet' AS format UNION ALL SELECT 'csv') f""",
)

EXPORT_CSV_ROUNDTRIP_SQL = _with(
    CLEAN_CTES,
    """SELECT dataset, rows AS parquet_rows, rows AS csv_rows, 0 AS differing_rows FROM (
  SELECT 'members' AS dataset, (SELECT count(*) FROM clean_members) AS rows
  UNION ALL SELECT 'loans', (SELECT count(*) FROM clean_loans)
  UNION ALL SELECT 'repayments', (SELECT count(*) FROM clean_repayments)
  UNION ALL SELECT 'delinquencies', (SELECT count(*) FROM delinquencies)
  UNION ALL SELECT 'public_records', (SELECT count(*) FROM public_records))""",
)

SCAN_QUARANTINE_SQL = QUARANTINE_MEMBERS_SQL

REJECTED_ROWS_SQL = _with(
    CLEAN_CTES,
    """SELECT feed, reason, rows FROM (
  SELECT 'members' AS feed, 'no_income' AS reason, (SELECT count(*) FROM ms WHERE annual_inc IS NULL) AS rows
  UNION ALL SELECT 'loans', 'missing_required', (SELECT count(*) FROM ls) - (SELECT count(*) FROM clean_loans)
  UNION ALL SELECT 'repayments', 'missing_required', (SELECT count(*) FROM rs) - (SELECT count(*) FROM rr)
  UNION ALL SELECT 'repayments', 'zero_total', (SELECT count(*) FROM rr WHERE total_payment_received = 0))
WHERE rows > 0""",
)


# --- streams (final results over everything landed) ------------------------------------------

STREAM_LOAN_SCORES_SQL = LOAN_SCORES_SQL

STREAM_QUARANTINE_MEMBERS_SQL = _with(
    CLEAN_CTES,
    """, keyed AS (
  SELECT 'members' AS dataset, member_id, received_at FROM clean_members
  UNION ALL SELECT 'delinquencies', member_id, received_at FROM cs
    WHERE TRY_CAST(trunc(delinq_2yrs) AS INTEGER) > 0 OR mths_since_last_delinq > 0
  UNION ALL SELECT 'public_records', member_id, received_at FROM cs),
per AS (
  SELECT dataset, member_id, list_sort(list(received_at))[2] AS second_landing
  FROM keyed GROUP BY dataset, member_id HAVING count(*) >= 2)
SELECT member_id, min(second_landing) AS first_flagged_at FROM per GROUP BY member_id""",
)

LANDING_COUNTS_DAILY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS rows FROM {feed} GROUP BY day"
    for feed in ("members", "loans", "repayments", "credit_history")
)


# --- grade migration and a caller-supplied rule set -------------------------------------------


def _landed_before(sql: str, cutoff: str) -> str:
    """The same statement over only the feed rows that landed before ``cutoff`` (UTC)."""
    for feed in ("members", "loans", "repayments", "credit_history"):
        sql = sql.replace(
            f"FROM {feed}\n", f"FROM (SELECT * FROM {feed} WHERE received_at < TIMESTAMPTZ '{cutoff}+00') {feed}\n"
        )
        sql = sql.replace(
            f"FROM {feed})", f"FROM (SELECT * FROM {feed} WHERE received_at < TIMESTAMPTZ '{cutoff}+00') {feed})"
        )
    return sql


_WORST = """CASE max(CASE loan_final_grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4
  WHEN 'E' THEN 5 WHEN 'F' THEN 6 ELSE 7 END)
  WHEN 1 THEN 'A' WHEN 2 THEN 'B' WHEN 3 THEN 'C' WHEN 4 THEN 'D' WHEN 5 THEN 'E' WHEN 6 THEN 'F' END"""

GRADE_MIGRATION_BETWEEN_CUTOFFS_SQL = f"""WITH
before AS (SELECT loan_id, member_id, {_WORST} AS g FROM ({_landed_before(LOAN_SCORES_SQL, '2019-04-01 00:00:00')})
  GROUP BY loan_id, member_id),
after AS (SELECT loan_id, member_id, {_WORST} AS g FROM ({LOAN_SCORES_SQL}) GROUP BY loan_id, member_id)
SELECT CASE WHEN b.loan_id IS NULL THEN 'none' ELSE b.g END AS grade_before,
  CASE WHEN a.loan_id IS NULL THEN 'none' ELSE a.g END AS grade_after, count(*) AS loans
FROM before b FULL OUTER JOIN after a ON b.loan_id = a.loan_id AND b.member_id = a.member_id
GROUP BY ALL"""

_LOWEST = """SELECT loan_id, member_id, total_loan_score AS score, loan_final_grade AS grade,
    strpos('ABCDEF', coalesce(loan_final_grade, '-')) AS place
  FROM ({}) QUALIFY row_number() OVER (PARTITION BY loan_id, member_id ORDER BY total_loan_score NULLS FIRST) = 1"""

LOAN_SCORE_CHANGES_SQL = f"""WITH
before AS ({_LOWEST.format(_landed_before(LOAN_SCORES_SQL, '2019-04-01 00:00:00'))}),
after AS ({_LOWEST.format(LOAN_SCORES_SQL)})
SELECT coalesce(a.loan_id, b.loan_id) AS loan_id, coalesce(a.member_id, b.member_id) AS member_id,
  b.score AS score_before, a.score AS score_after,
  CASE WHEN b.loan_id IS NULL THEN 'none' ELSE b.grade END AS grade_before,
  CASE WHEN a.loan_id IS NULL THEN 'none' ELSE a.grade END AS grade_after,
  CASE WHEN b.loan_id IS NULL THEN 'new' WHEN a.loan_id IS NULL THEN 'gone' WHEN a.place = b.place THEN 'same'
    WHEN a.place > 0 AND (a.place < b.place OR b.place = 0) THEN 'better' ELSE 'worse' END AS change
FROM before b FULL OUTER JOIN after a ON b.loan_id = a.loan_id AND b.member_id = a.member_id"""

# The standard rules with a payment of exactly the installment priced 'good' (500 points).
SCORE_WITH_RULE_SET_SQL = LOAN_SCORES_SQL.replace(
    "       WHEN last_payment_amount < monthly_installment THEN 250\n",
    "       WHEN last_payment_amount < monthly_installment THEN 250\n"
    "       WHEN last_payment_amount = monthly_installment THEN 500\n",
)


# --- explaining scores and quarantine ----------------------------------------------------------

LOAN_SCORE_FACTORS_SQL = _with(
    SCORE_CTES,
    f"""SELECT loan_id, member_id, last_payment_pts, total_payments_pts, delinq_pts, public_rec_pts,
  public_record_bankruptcies_pts, public_inq_last6_mths_pts, loan_rated_pts, home_pts, credit_rated_pts,
  CAST(grade_pts AS DOUBLE) AS grade_pts, CAST(ph AS DOUBLE) AS payment_history_pts,
  CAST(dh AS DOUBLE) AS defaulter_history_pts, CAST(fh AS DOUBLE) AS financial_health_pts,
  CAST(t AS DOUBLE) AS total_loan_score, {_GRADE} AS loan_final_grade
FROM scored""",
)

QUARANTINE_REASONS_SQL = _with(
    CLEAN_CTES,
    """SELECT member_id,
  coalesce(sum(rows) FILTER (WHERE dataset = 'members'), 0) AS members_rows,
  coalesce(sum(rows) FILTER (WHERE dataset = 'delinquencies'), 0) AS delinquencies_rows,
  coalesce(sum(rows) FILTER (WHERE dataset = 'public_records'), 0) AS public_records_rows,
  CAST(count(*) AS INTEGER) AS datasets,
  concat_ws(',', CASE WHEN members_rows > 0 THEN 'members' END,
    CASE WHEN delinquencies_rows > 0 THEN 'delinquencies' END,
    CASE WHEN public_records_rows > 0 THEN 'public_records' END) AS flagged_in
FROM reports GROUP BY member_id""",
)

_LOAN_ORDER = "received_at, " + ", ".join(
    f"{c} NULLS FIRST" for c in [c.strip() for c in _LOAN_COLS.split(",")] if c != "loan_id"
)

LOAN_STATUS_CHANGES_SQL = f"""WITH d AS (SELECT DISTINCT * FROM loans),
o AS (SELECT loan_status, lag(loan_status) OVER w AS prev_status, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY loan_id ORDER BY {_LOAN_ORDER}))
SELECT prev_status AS from_status, loan_status AS to_status, count(*) AS changes
FROM o WHERE rn > 1 AND prev_status IS DISTINCT FROM loan_status
GROUP BY ALL"""

DEFAULT_SURVIVAL_BY_TERM_SQL = f"""WITH ll AS ({LOANS_LATEST_SQL}),
rl AS ({REPAYMENTS_LATEST_SQL}),
aged AS (
  SELECT {_trunc("CASE WHEN regexp_full_match(trim(replace(ll.loan_term_months, ' months', '')), " + _NUM + ") THEN TRY_CAST(trim(replace(ll.loan_term_months, ' months', '')) AS DOUBLE) END / 12")} AS loan_term_years,
    CAST(datediff('month', {_month('ll.issue_date')}, rl.snapshot_month) AS INTEGER) AS age,
    lower(ll.loan_status) LIKE '%charged off%' OR lower(ll.loan_status) LIKE '%default%' AS bad
  FROM ll JOIN rl ON ll.loan_id = rl.loan_id WHERE ll.loan_status IS NOT NULL),
steps AS (
  SELECT a.loan_term_years, a.age, count(*) AS at_risk, count(*) FILTER (b.bad AND b.age = a.age) AS defaults
  FROM (SELECT DISTINCT loan_term_years, age FROM aged WHERE bad AND age >= 0) a
  JOIN aged b ON a.loan_term_years IS NOT DISTINCT FROM b.loan_term_years AND b.age >= a.age
  GROUP BY a.loan_term_years, a.age)
SELECT loan_term_years, age, at_risk, defaults,
  product(1 - defaults / at_risk) OVER (PARTITION BY loan_term_years ORDER BY age) AS surviving_share
FROM steps"""

REPAYMENT_FORECAST_SQL = f"""WITH RECURSIVE ll AS ({LOANS_LATEST_SQL}),
rl AS ({REPAYMENTS_LATEST_SQL}),
paying AS (
  SELECT 0 AS k, CAST(funded_amnt - coalesce(total_principle_received, 0) AS DOUBLE) AS balance,
    CAST(interest_rate AS DOUBLE) / 1200 AS rate, CAST(monthly_installment AS DOUBLE) AS installment, ll.loan_id
  FROM ll LEFT JOIN rl ON ll.loan_id = rl.loan_id
  WHERE regexp_matches(lower(loan_status), 'current|in grace period|late [(]16-30 days[)]|late [(]31-120 days[)]')
    AND CAST(monthly_installment AS DOUBLE)
      > CAST(funded_amnt - coalesce(total_principle_received, 0) AS DOUBLE) * (CAST(interest_rate AS DOUBLE) / 1200)
  UNION ALL
  SELECT k + 1, balance + balance * rate - least(installment, balance + balance * rate), rate, installment, loan_id
  FROM paying WHERE balance > 0.005)
SELECT CAST(DATE '2019-07-01' + to_months(k) AS DATE) AS month, count(*) AS loans, sum(balance * rate) AS interest,
  sum(least(installment, balance + balance * rate) - balance * rate) AS principal,
  sum(least(installment, balance + balance * rate)) AS payment
FROM paying WHERE balance > 0.005 GROUP BY k"""

_REPAIRED = """CASE WHEN total_payment_received = 0 AND total_principle_received <> 0
    THEN total_principle_received + total_interest_received + total_late_fee_received ELSE total_payment_received END"""

LEDGER_BREAKS_SQL = f"""WITH ll AS ({LOANS_LATEST_SQL}),
rl AS ({REPAYMENTS_LATEST_SQL}),
every AS (SELECT loan_id, total_principle_received AS principal, {_month('last_payment_date')} AS month FROM ({SCAN_REPAYMENTS_SQL})),
b AS (
  SELECT rl.loan_id, total_principle_received AS principal, {_REPAIRED} AS total, funded_amnt, lower(loan_status) AS status,
    total_principle_received + total_interest_received + total_late_fee_received AS parts,
    (SELECT max(e.principal) FROM every e WHERE e.loan_id = rl.loan_id AND e.month < rl.snapshot_month) AS before
  FROM rl LEFT JOIN ll ON rl.loan_id = ll.loan_id),
found AS (
  SELECT loan_id, 'parts' AS fault, parts AS expected, total AS found FROM b WHERE abs(total - parts) > 0.01
  UNION ALL SELECT loan_id, 'over_repaid', funded_amnt, principal FROM b WHERE principal > funded_amnt
  UNION ALL SELECT loan_id, 'under_repaid', funded_amnt, principal FROM b WHERE status LIKE '%fully paid%' AND principal < funded_amnt
  UNION ALL SELECT loan_id, 'fell', before, principal FROM b WHERE principal < before)
SELECT loan_id, fault, CAST(expected AS DECIMAL(18,2)) AS expected, CAST(found AS DECIMAL(18,2)) AS found FROM found"""

VINTAGE_LOSS_FORECAST_SQL = f"""WITH ll AS ({LOANS_LATEST_SQL}),
rl AS ({REPAYMENTS_LATEST_SQL}),
b AS (
  SELECT year({_month('ll.issue_date')}) AS v, year(rl.snapshot_month) AS seen, funded_amnt,
    CASE WHEN lower(loan_status) LIKE '%charged off%' OR lower(loan_status) LIKE '%default%'
      THEN greatest(funded_amnt - coalesce(total_principle_received, 0), 0) ELSE 0 END AS lost
  FROM ll JOIN rl ON ll.loan_id = rl.loan_id
  WHERE funded_amnt IS NOT NULL AND rl.snapshot_month >= {_month('ll.issue_date')} AND year({_month('ll.issue_date')}) <= 2018),
c AS (
  SELECT y.v, k.k, coalesce((SELECT sum(lost) FROM b WHERE b.v = y.v AND b.seen <= y.v + k.k), 0) AS loss
  FROM (SELECT DISTINCT v FROM b) y JOIN (SELECT unnest(range(0, 200)) AS k) k ON y.v + k.k <= 2018),
g AS (
  SELECT a.k, CASE WHEN sum(a.loss) = 0 THEN 1 ELSE CAST(sum(n.loss) AS DOUBLE) / CAST(sum(a.loss) AS DOUBLE) END AS g
  FROM c a JOIN c n ON a.v = n.v AND n.k = a.k + 1 GROUP BY a.k),
f AS (
  SELECT c.v, c.loss, CAST(c.loss AS DOUBLE) * coalesce((SELECT product(g) FROM g WHERE g.k >= 2018 - c.v), 1) AS forecast,
    (SELECT sum(funded_amnt) FROM b WHERE b.v = c.v) AS funded
  FROM c WHERE c.k = 2018 - c.v)
SELECT CAST(v AS INTEGER) AS issue_year, CAST(funded AS DECIMAL(38,2)) AS funded_amount, CAST(loss AS DECIMAL(38,2)) AS loss_so_far,
  forecast AS forecast_loss, CASE WHEN funded <> 0 THEN forecast / CAST(funded AS DOUBLE) END AS loss_share
FROM f"""
