"""Every job with an expected SQL statement returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

import os

from creditflow.plans import jobs
from creditflow.plans import expected_sql as R
from tests.compare import assert_same
from tests.conftest import data_root, duck_over

# Jobs whose run stamp column is left out of the comparison.
STAMPED = {"clean_members", "clean_loans", "clean_repayments", "trusted_members", "stream_clean_repayments"}
# sf0.01 holds the regular feeds; "odd" holds nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")
_DUCKS = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_over(os.path.join(data_root(), folder))
    return _DUCKS[folder]

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(R)
    if n.endswith("_SQL") and hasattr(jobs, n[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), folder))
    drop = ("ingest_date",) if name in STAMPED else ()
    assert_same(df, _duck(folder), getattr(R, f"{name.upper()}_SQL"), drop)


@pytest.mark.parametrize(
    "name", ["landing_counts_daily", "late_repayment_snapshots", "grade_migration_between_cutoffs", "loan_scores"]
)
def test_results_do_not_depend_on_session_time_zone_or_ansi(spark, name):
    folder = "odd"
    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        df = getattr(jobs, name)(spark, os.path.join(data_root(), folder))
        assert_same(df, _duck(folder), getattr(R, f"{name.upper()}_SQL"))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
