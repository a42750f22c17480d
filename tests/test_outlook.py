"""Laws of the default model and the quarantine release, and edge rows of both."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditflow.plans import jobs, outlook, release
from creditflow.plans.lending import Cleaned


def test_probabilities_of_finished_loans_add_up_to_the_bad_ones(spark, tables_dir):
    rows = jobs.default_probability(spark, tables_dir).where("outcome != 'open' and default_probability is not null")
    found = rows.agg(F.sum("default_probability").alias("expected"), F.count_if(F.col("outcome") == "bad").alias("bad")).first()
    assert found.bad > 0 and found.expected == pytest.approx(found.bad, rel=0.001)


@pytest.mark.parametrize("labels, chance", [([], None), ([0.0], 0.0), ([1.0], 1.0)])
def test_probability_without_two_outcomes(spark, labels, chance):
    names = ", ".join(f"{f} double" for f in outlook.GRANT_FACTORS)
    counts = spark.createDataFrame([(*[100.0] * 6, x, label, 1.0) for label in labels for x in (250.0, 500.0)], f"{names}, label double, rows double")
    scored = spark.createDataFrame([("1", "m", "open", *[100.0] * 7), ("2", "m", "open", *[100.0] * 6, None)], f"loan_id string, member_id string, outcome string, {names}")
    assert [r.default_probability for r in outlook.default_probability(scored, counts).orderBy("loan_id").collect()] == [chance, None]


def test_released_members_had_no_score_before(spark, tables_dir):
    released = jobs.release_quarantine(spark, tables_dir)
    assert released.columns == jobs.loan_scores(spark, tables_dir).columns
    assert released.count() > 0
    assert released.join(jobs.loan_scores(spark, tables_dir), "member_id", "left_semi").count() == 0


def test_only_members_with_equal_rows_are_released(spark):
    members = spark.createDataFrame(
        [("same", None, 2), ("same", None, 1), ("differs", "RENT", 1), ("differs", None, 1), ("elsewhere", "OWN", 1), ("once", "OWN", 1)],
        "member_id string, home_ownership string, received_at int")
    history = spark.createDataFrame([("elsewhere", 1), ("elsewhere", 2)], "member_id string, delinq_2yrs int")
    t = Cleaned(members, None, None, history, history)
    staying = release.still_quarantined(t)
    assert {r.member_id for r in staying.collect()} == {"differs", "elsewhere"}
    rows = release.released_rows(t, staying)
    assert [tuple(r) for r in rows["members"].collect()] == [("same", None, 1)]
    assert rows["delinquencies"].count() == 0
