"""Streams fed in several landings with a restart, resumable publication, and approximate results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditflow.functions.parsing import utc_day
from creditflow.plans import jobs
from creditflow.plans.lending import run_timestamp
from creditflow.sources.feeds import read_raw, scan
from creditflow.streaming import jobs as SJ
from tests.compare import rows_of_spark, same_bags

FEEDS = ("members", "loans", "repayments", "credit_history")


def _bag(df, drop=()):
    return rows_of_spark(df, drop)[1]


def land_in_parts(spark, tables_dir, folder, parts=3):
    """Split each feed by landing month into ``parts`` groups of files, returned per feed in landing order."""
    groups = {}
    for feed in FEEDS:
        df = read_raw(spark, tables_dir, feed).withColumn("_m", F.month(utc_day("received_at")) % parts)
        paths = []
        for p in range(parts):
            path = f"{folder}/staging/{feed}/part{p}"
            df.where(F.col("_m") == p).drop("_m").coalesce(1).write.parquet(path)
            paths.append(path)
        groups[feed] = paths
    return groups


def move_into_landing(spark, staged_path, landing):
    """Copy one staged delivery into the landing folder a stream watches."""
    spark.read.parquet(staged_path).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    return folder, land_in_parts(spark, small_dir, folder)


def _run_in_two_sessions(spark, folder, staged, start_query):
    """Land the first parts, run the stream, land the rest, run it again from the same checkpoint."""
    landing = {f: f"{folder}/landing/{f}" for f in FEEDS}
    for f in FEEDS:
        os.makedirs(landing[f], exist_ok=True)
    for f in FEEDS:
        move_into_landing(spark, staged[f][0], landing[f])
    start_query(landing).awaitTermination()
    for f in FEEDS:
        for path in staged[f][1:]:
            move_into_landing(spark, path, landing[f])
    start_query(landing).awaitTermination()


def test_first_batch_of_scores_takes_the_landed_rows_without_joins(spark, small_dir):
    feeds = {f: read_raw(spark, small_dir, f) for f in FEEDS}
    members, rows = SJ.touched_rows(feeds, feeds, first=True)
    later_members, later_rows = SJ.touched_rows(feeds, feeds, first=False)
    assert sorted(members.collect()) == sorted(later_members.collect())
    for df in (members, *rows.values()):
        assert "Join" not in df._jdf.queryExecution().executedPlan().toString()
    scores = [jobs.L.loan_scores(jobs.L.Cleaned.from_scans(*[scan(r[f], f) for f in FEEDS])) for r in (rows, later_rows)]
    ok, why = same_bags(*map(_bag, scores))
    assert ok, why


def test_clean_repayments_stream_survives_restart(spark, small_dir, landed):
    folder, staged = landed
    run = tempfile.mkdtemp(prefix="stream-rep-")
    _run_in_two_sessions(
        spark, run, staged,
        lambda landing: SJ.clean_repayments_stream(
            spark, landing["repayments"], f"{run}/out", f"{run}/ck"),
    )
    got = spark.read.parquet(f"{run}/out")
    ok, why = same_bags(_bag(got, ("ingest_date",)), _bag(jobs.clean_repayments(spark, small_dir), ("ingest_date",)))
    assert ok, why


def test_quarantine_stream_matches_batch(spark, small_dir, landed):
    folder, staged = landed
    run = tempfile.mkdtemp(prefix="stream-q-")
    _run_in_two_sessions(
        spark, run, staged,
        lambda landing: SJ.quarantine_stream(
            spark, landing["members"], landing["credit_history"], f"{run}/state", f"{run}/flagged", f"{run}/ck",
            ),
    )
    current = SJ.quarantine_current(spark, f"{run}/state")
    batch = jobs.stream_quarantine_members(spark, small_dir)
    ok, why = same_bags(_bag(current), _bag(batch))
    assert ok, why
    flagged = spark.read.parquet(f"{run}/flagged").select("member_id")
    assert flagged.count() == flagged.distinct().count() == current.count()


def test_score_stream_matches_batch(spark, small_dir, landed):
    folder, staged = landed
    run = tempfile.mkdtemp(prefix="stream-s-")
    _run_in_two_sessions(
        spark, run, staged,
        lambda landing: SJ.scores_stream(spark, landing, f"{run}/landed", f"{run}/scores", f"{run}/ck"),
    )
    ok, why = same_bags(_bag(SJ.scores_current(spark, f"{run}/scores")), _bag(jobs.loan_scores(spark, small_dir)))
    assert ok, why


def test_landing_counts_stream_counts_late_rows_in_their_day(spark, small_dir, landed):
    folder, staged = landed
    run = tempfile.mkdtemp(prefix="stream-l-")
    _run_in_two_sessions(
        spark, run, staged,
        lambda landing: SJ.landing_counts_stream(spark, landing, f"{run}/out", f"{run}/ck"),
    )
    expected = None
    for f in FEEDS:
        e = read_raw(spark, small_dir, f).groupBy(utc_day("received_at").alias("day")).count()
        e = e.select(F.lit(f).alias("feed"), "day", F.col("count").alias("rows"))
        expected = e if expected is None else expected.unionByName(e)
    ok, why = same_bags(_bag(SJ.landing_counts(spark, f"{run}/out")), _bag(expected))
    assert ok, why


def test_score_quantiles_lie_within_rank_tolerance(spark, tables_dir):
    scores = jobs.loan_scores(spark, tables_dir).where(F.col("loan_final_grade").isNotNull())
    by_grade = {}
    for r in scores.select("loan_final_grade", "total_loan_score").collect():
        by_grade.setdefault(r[0], []).append(r[1])
    for r in jobs.score_quantiles_by_grade(spark, tables_dir).collect():
        vals = sorted(by_grade[r["loan_final_grade"]])
        assert r["rows"] == len(vals)
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            lo = vals[max(0, int((q - 0.01) * len(vals)) - 1)]
            hi = vals[min(len(vals) - 1, int((q + 0.01) * len(vals)) + 1)]
            assert got in vals and lo <= got <= hi


def test_approx_distinct_members_within_five_percent(spark, tables_dir):
    exact = {
        r[0]: r[1]
        for r in read_raw(spark, tables_dir, "members").groupBy("addr_state")
        .agg(F.count_distinct("member_id")).collect()
    }
    for r in jobs.approx_distinct_members_by_state(spark, tables_dir).collect():
        assert abs(r["approx_members"] - exact[r["addr_state"]]) <= 0.05 * exact[r["addr_state"]]


def test_standard_card_reproduces_loan_scores(spark, tables_dir):
    standard = jobs.score_custom_card(spark, tables_dir, card_id=1).drop("card_id")
    ok, why = same_bags(_bag(standard), _bag(jobs.loan_scores(spark, tables_dir)))
    assert ok, why


def test_card_shares_sum_to_one(spark, tables_dir):
    for r in jobs.score_all_cards(spark, tables_dir).groupBy("card_id").agg(F.sum("share").alias("s")).collect():
        assert abs(r["s"] - 1.0) < 1e-9


def test_clean_history_law(spark, tables_dir):
    """Rows of loan_scores whose two delinquency counts agree appear unchanged with clean history."""
    t = jobs.cleaned(spark, tables_dir)
    agree = t.trusted_delinquencies.alias("d").join(t.trusted_public_records.alias("p"), "member_id").where(
        F.col("d.delinq_2yrs").eqNullSafe(F.col("p.delinq_2yrs"))
    ).select("member_id")
    base = jobs.loan_scores(spark, tables_dir).join(agree, "member_id", "left_semi")
    wide = jobs.loan_scores_with_clean_history(spark, tables_dir)
    assert base.select(wide.columns).exceptAll(wide).count() == 0
