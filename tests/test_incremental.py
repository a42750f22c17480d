"""The publication kept day by day against full runs over the rows landed by then."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest

from creditflow.functions.parsing import utc_day
from creditflow.operators import dedup as D
from creditflow.plans import incremental, jobs
from creditflow.plans import lending as L
from creditflow.plans.evaluation import landed_before
from creditflow.sources.feeds import read_raw
from creditflow.streaming.merge import MergeTable, finished, merge_history, merge_latest
from tests.compare import rows_of_spark, same_bags

RUN = datetime(2019, 7, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def followed(spark, small_dir, scratch):
    """A publication that took in deliveries in three runs, the second of them stopped and repeated."""
    publication = incremental.Publication(spark, f"{scratch}/incremental")
    publication.apply_landed(small_dir, RUN, date(2019, 2, 10))
    finish = incremental.finish

    def stop(*args):
        raise RuntimeError("stopped before the run was recorded")

    incremental.finish = stop
    try:
        with pytest.raises(RuntimeError):
            publication.apply_landed(small_dir, RUN, date(2019, 4, 30))
    finally:
        incremental.finish = finish
    assert publication.last_day == date(2019, 2, 10)
    publication.apply_landed(small_dir, RUN, date(2019, 2, 11))
    publication.apply_landed(small_dir, RUN)
    publication.apply_landed(small_dir, RUN)
    return publication


def test_each_finished_run_is_recorded_once(spark, followed):
    assert [v for v, _ in finished(spark, followed.root)] == [1, 2, 3]


def test_datasets_share_one_list_of_touched_members(spark, followed):
    members = spark.read.parquet(f"{followed.root}/touched/rows")
    assert members.groupBy("member_id", "version").count().where("count > 1").isEmpty()
    assert not [name for name in os.listdir(followed.root) if os.path.exists(f"{followed.root}/{name}/keys")]


def test_current_members_by_merging_deliveries(spark, small_dir, scratch):
    """Deliveries come out of order, and one comes twice."""
    raw = read_raw(spark, small_dir, "members")
    root = f"{scratch}/members-latest"
    table = MergeTable(spark, root, raw.schema, "member_id")
    month = utc_day("received_at")
    for low, high in (("2019-03-01", "2019-12-31"), ("2019-01-01", "2019-02-28"), ("2019-03-01", "2019-12-31")):
        merge_latest(table, root, raw.where(month.between(low, high)), ["received_at"])
    expected = D.latest_by_key(raw, "member_id", ["received_at"]).select(*raw.columns)
    ok, why = same_bags(rows_of_spark(table.read([1, 2, 3]))[1], rows_of_spark(expected)[1])
    assert ok, why


def test_member_history_by_merging_deliveries(spark, small_dir, scratch):
    """Late deliveries fall into versions that are already there."""
    raw = read_raw(spark, small_dir, "members")
    root = f"{scratch}/member-history"
    rows = MergeTable(spark, f"{root}/delivered", raw.schema, "member_id")
    history = MergeTable(spark, f"{root}/history", jobs.member_versions(raw).schema, "member_id")
    for part in (2, 0, 1, 0):
        merge_history(rows, history, root, raw.where(f"datediff(date'2019-01-01', date(received_at)) % 3 = -{part}"), jobs.member_versions)
    ok, why = same_bags(rows_of_spark(history.read([1, 2, 3, 4]))[1], rows_of_spark(jobs.member_versions(raw))[1])
    assert ok, why
