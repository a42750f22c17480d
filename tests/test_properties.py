"""Properties of quarantine and scoring that hold for any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditflow.plans import jobs
from tests.compare import rows_of_spark, same_bags


def test_trusted_and_removed_rows_partition_the_cleaned_rows(spark, tables_dir):
    t = jobs.cleaned(spark, tables_dir)
    q = t.quarantine.select(F.col("member_id").alias("_q"))
    for cleaned, kept in ((t.members, t.trusted_members), (t.delinquencies, t.trusted_delinquencies),
                          (t.public_records, t.trusted_public_records)):
        removed = cleaned.join(q, cleaned["member_id"].eqNullSafe(q["_q"]), "left_semi")
        assert kept.count() + removed.count() == cleaned.count()
        assert kept.join(q, kept["member_id"].eqNullSafe(q["_q"]), "left_semi").count() == 0


def test_trusted_keys_are_unique(spark, tables_dir):
    t = jobs.cleaned(spark, tables_dir)
    for df in (t.trusted_members, t.trusted_delinquencies, t.trusted_public_records):
        assert df.count() == df.select("member_id").distinct().count()


def test_scores_do_not_depend_on_partitioning(spark, tables_dir):
    before = rows_of_spark(jobs.loan_scores(spark, tables_dir))[1]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = rows_of_spark(jobs.loan_scores(spark, tables_dir))[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ok, why = same_bags(before, after)
    assert ok, why


def test_latest_tables_are_order_independent_and_idempotent(spark, tables_dir):
    from creditflow.operators.dedup import upsert_latest
    from creditflow.sources.feeds import read_raw

    raw = read_raw(spark, tables_dir, "loans")
    early = raw.where(F.col("received_at") < "2019-04-01")
    late = raw.where(F.col("received_at") >= "2019-04-01")
    forward = upsert_latest(upsert_latest(None, early, "loan_id", ["received_at"]), late, "loan_id", ["received_at"])
    backward = upsert_latest(upsert_latest(None, late, "loan_id", ["received_at"]), early, "loan_id", ["received_at"])
    twice = upsert_latest(forward, late, "loan_id", ["received_at"])
    a, b, c = (rows_of_spark(x)[1] for x in (forward, backward, twice))
    assert same_bags(a, b)[0] and same_bags(a, c)[0]


def test_salted_join_equals_plain_join(spark, tables_dir):
    from creditflow.operators.skew import hot_keys, salted_join

    t = jobs.cleaned(spark, tables_dir)
    members = t.trusted_members.select("member_id", "grade")
    hot = hot_keys(t.loans, "member_id", share=0.0001)
    assert hot.count() > 0
    salted = salted_join(t.loans.select("loan_id", "member_id"), members, "member_id", hot, salts=7)
    plain = t.loans.select("loan_id", "member_id").join(members, "member_id")
    ok, why = same_bags(rows_of_spark(salted.select(plain.columns))[1], rows_of_spark(plain)[1])
    assert ok, why
    left = salted_join(t.loans.select("loan_id", "member_id"), members, "member_id", hot, how="left", salts=7)
    assert left.count() == t.loans.count()


def test_history_versions_do_not_depend_on_bucket_size(spark):
    from datetime import datetime, timedelta, timezone

    from creditflow.operators.dedup import versions

    # Made-up deliveries: values change within an hour, across hours, back and forth, and at equal times.
    t0 = datetime(2019, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i, v in enumerate(["a", "a", "b", "b", "a", None, None, "c", "c", "c"]):
        rows.append(("m1", t0 + timedelta(minutes=37 * i), v))
    rows += [("m1", t0 + timedelta(minutes=37 * 9), "d"), ("m2", t0, "x"), ("m2", t0, "x"), ("m2", t0, "y")]
    df = spark.createDataFrame(rows, "member_id string, received_at timestamp, v string")
    fine = versions(df, "member_id", "received_at", ["v"], bucket_seconds=600)
    coarse = versions(df, "member_id", "received_at", ["v"], bucket_seconds=10**9)
    cols = ["member_id", "valid_from", "valid_to", "is_current", "v"]
    ok, why = same_bags(rows_of_spark(fine.select(cols))[1], rows_of_spark(coarse.select(cols))[1])
    assert ok, why
    assert fine.where("member_id = 'm1'").count() == 6  # a, b, a, NULL, c, d


def test_hot_key_list_is_bounded_by_share(spark):
    from creditflow.operators.skew import hot_keys

    # Made-up keys: one key with a third of the rows, 2000 keys with one row each.
    rows = spark.range(3000).selectExpr("CASE WHEN id < 1000 THEN 'hot' ELSE cast(id AS string) END AS k")
    assert [r[0] for r in hot_keys(rows, "k", share=0.01).collect()] == ["hot"]
    uniform = spark.range(5000).selectExpr("cast(id % 500 AS string) AS k")
    assert hot_keys(uniform, "k", share=0.01).count() <= 100
