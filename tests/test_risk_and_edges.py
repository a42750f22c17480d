"""Laws of the risk reports, and edge rows of parsers, audits, rule sets, state and publication."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from creditflow.functions import parsing
from creditflow.plans import analytics, audits, jobs, lending
from creditflow.sources import catalog
from creditflow.sources.feeds import scan
from creditflow.streaming import state
from tests import feeds


def test_every_loan_is_scored_or_explained(spark, tables_dir):
    pairs = jobs.scan_loans(spark, tables_dir).select("loan_id", "member_id").distinct()
    scored = jobs.loan_scores(spark, tables_dir).where("total_loan_score is not null").select("loan_id", "member_id").distinct()
    lost = jobs.unscored_loans(spark, tables_dir)
    assert lost.count() + scored.count() == pairs.count()
    assert lost.select("loan_id", "member_id").distinct().count() == lost.count()
    assert lost.join(scored, ["loan_id", "member_id"]).count() == 0


def test_factor_rows_add_up(spark, tables_dir):
    total = jobs.loan_scores(spark, tables_dir).count()
    found = jobs.factor_information_value(spark, tables_dir).groupBy("factor").agg(F.sum("rows").alias("rows"), F.min("information_value").alias("value")).collect()
    assert len(found) == 9 and all(r.rows == total and r.value >= 0 for r in found)


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), (" 12 ",), ("12\n",), ("0d",), ("0.0",), ("Aug-2015\n",)], "v string")
    found = rows.select(parsing.parse_money("v"), parsing.is_numeric_zero("v"), parsing.month_start("v")).collect()
    assert [str(r[0]) if r[0] is not None else None for r in found] == ["12.00", "12.00", None, None, "0.00", None]
    assert [r[1] for r in found] == [False, False, False, False, True, False]
    assert all(r[2] is None for r in found)


def test_reports_over_empty_tables(spark, tables_dir):
    t = jobs.cleaned(spark, tables_dir)
    none = lending.Cleaned(*[getattr(t, n).limit(0) for n in ("members", "loans", "repayments", "delinquencies", "public_records")])
    assert [tuple(r)[1:] for r in audits.quarantine_impact(none).collect()] == [(0, 0, 0, 0)] * 3
    assert [tuple(r) for r in analytics.funded_rollup_state_purpose(none).collect()] == [(0, None, None, 0, None)]


def test_rules_may_read_any_column(spark, tables_dir):
    t = jobs.cleaned(spark, tables_dir)
    assert "annual_income" in lending._with_inputs(lending.MEMBER_INPUTS, t.members, _Reads("annual_income"))
    assert lending.member_dimension(t, rules=_Reads("annual_income")).select("annual_income").count() > 0


class _Reads:
    def __init__(self, *columns):
        self.columns = columns

    def inputs(self):
        return set(self.columns)


def test_a_version_without_rows_replaces_the_one_before(spark, scratch):
    root = f"{scratch}/state-test"
    schema = "id long"
    assert state.current(spark, root, schema).count() == 0
    state.write_version(spark.range(3), root, 0)
    assert state.current(spark, root, schema).count() == 3
    state.write_version(spark.range(0), root, 1)
    assert state.current(spark, root, schema).count() == 0
    assert state.previous(spark, root, 1, schema).count() == 3


def test_wide_table_keeps_members_without_loans_or_id(spark):
    t = lending.Cleaned.from_scans(*[scan(feeds.raw(spark, name, rows), name) for name, rows in {
        "members": [feeds.member(None), feeds.member(None), feeds.member("a"), feeds.member("b"), feeds.member("b")],
        "loans": [feeds.loan("1", "a"), feeds.loan("2", None), feeds.loan("3", "gone")],
        "repayments": [feeds.repayment("1"), feeds.repayment("1")],
        "credit_history": [feeds.history(None), feeds.history("b")],
    }.items()])
    wide = lending.member_loans_wide(t.members, t.loans, t.repayments, t.delinquencies, t.public_records)
    found = sorted((r.member_id or "", r.loan_id or "", r.pub_rec is None) for r in wide.collect())
    assert found == [("", "", True)] * 2 + [("a", "1", True)] * 2 + [("b", "", False)] * 2
    assert wide.columns == list(lending.WIDE_COLUMNS)
