"""Plan checks: built-in expressions only, no all-pairs joins, pruned scans, no action while planning."""

from __future__ import annotations

import inspect

import pytest

from creditflow.plans import jobs
from creditflow.sources.feeds import read_raw

# Jobs that write while they run (publication, exports, streams) are checked elsewhere.
WRITING = {
    "publish_all", "publish_resume", "loan_score_changes", "release_quarantine", "default_probability",
    "register_catalog_tables", "export_single_file", "export_csv_roundtrip",
    "scan_quarantine", "rejected_rows", "stream_clean_repayments", "landing_counts_daily",
    "stream_quarantine_members", "stream_loan_scores",
}

PLANNED = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITING | {"cleaned"}
    and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_uses_builtins_and_no_all_pairs_join(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_scoring_reads_only_the_member_columns_it_needs(spark, small_dir):
    text = jobs.loan_scores(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "emp_title" not in text and "zip_code" not in text


def test_filters_on_delivered_columns_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.top_members_by_exposure(spark, small_dir))
    assert "PushedFilters: [IsNotNull(member_id)" in text


def test_building_a_job_runs_no_spark_job(spark, small_dir):
    sc = spark.sparkContext
    sc.setJobGroup("plan-only", "building plans must not run jobs")
    try:
        for name in ("loan_scores", "member_loans_wide", "quarantine_members", "current_loans", "current_repayments", "score_auc"):
            getattr(jobs, name)(spark, small_dir)
        # The job itself merges its deliveries into a stored table; what it computes is planned lazily.
        jobs.member_versions(read_raw(spark, small_dir, "members"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert list(sc.statusTracker().getJobIdsForGroup("plan-only")) == []


def test_wide_table_deals_out_members_and_loans_once(spark, small_dir):
    """Members with and without loans come from one shuffle of the member table, and loan keys need none of their own."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = plan_text(jobs.member_loans_wide(spark, small_dir)).splitlines()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert [x for x in plan if "ReusedExchange" in x and "emp_title" in x]
    assert len([x for x in plan if "FileScan" in x and "loan_amount" in x]) == 2
