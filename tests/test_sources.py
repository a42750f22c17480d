"""Writers, readers and catalog helpers on small hand-made frames."""

from __future__ import annotations

import os
import tempfile

import pytest

from creditflow.sources import catalog
from creditflow.sources.feeds import read_csv_feed


def test_sql_over_named_frames_and_views(spark):
    df = spark.range(5)
    out = catalog.query(spark, "SELECT count(*) AS n FROM {t} WHERE id >= :lo", args={"lo": 2}, t=df)
    assert out.collect()[0]["n"] == 3
    catalog.register_view(df, "five_ids")
    assert spark.sql("SELECT max(id) AS m FROM five_ids").collect()[0]["m"] == 4


def test_csv_feed_binds_by_position_and_keeps_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="csvfeed-")
    path = os.path.join(folder, "credit.csv")
    # Made-up delivery: a fractional counter, a bad money value, and a row missing its trailing fields.
    with open(path, "w") as f:
        f.write("member_id,delinq_2yrs,delinq_amnt,pub_rec,pub_rec_bankruptcies,inq_last_6mths,"
                "total_rec_late_fee,mths_since_last_delinq,mths_since_last_record,received_at\n")
        f.write("m1,2.7,n/a,0.0,0.0,1.0,0.0,12.0,,2019-02-01T00:00:00.000000Z\n")
        f.write("m2,-1.0,15.5\n")
    rows = {r["member_id"]: r for r in read_csv_feed(spark, path, "credit_history").collect()}
    assert rows["m1"]["delinq_2yrs"] == 2.7 and rows["m1"]["delinq_amnt"] is None
    assert rows["m2"]["delinq_2yrs"] == -1.0 and float(rows["m2"]["delinq_amnt"]) == 15.5
    assert rows["m2"]["received_at"] is None


def test_managed_table_follows_its_query(spark):
    """Columns come in another order, are added, change type and go away; readers of the old rows are not disturbed."""
    catalog.ensure_namespace(spark, "managed_test")
    saved = lambda text: catalog.save_managed_table(spark.sql(text), "managed_test", "t")
    rows = lambda: [r.asDict() for r in spark.table("managed_test.t").collect()]
    saved("select 1 as a, 2 as b")
    before = spark.table("managed_test.t")
    saved("select 4 as b, 3 as a")
    assert rows() == [{"a": 3, "b": 4}] and before.inputFiles() and before.collect() == [(1, 2)]
    saved("select 5 as a, 'x' as c, 6 as b")
    assert rows() == [{"a": 5, "b": 6, "c": "x"}]
    saved("select 'y' as a, 7 as b")
    assert rows() == [{"a": "y", "b": 7}]
    assert spark.catalog.getTable("managed_test.t").tableType == "MANAGED"


def test_managed_table_keeps_its_rows_if_a_write_fails(spark):
    catalog.ensure_namespace(spark, "managed_test")
    catalog.save_managed_table(spark.range(3), "managed_test", "kept")
    with pytest.raises(Exception, match="made up"):
        catalog.save_managed_table(spark.range(5).selectExpr("if(id < 9, raise_error('made up failure'), id) as id").selectExpr("cast(id as long) as id"), "managed_test", "kept")
    assert spark.table("managed_test.kept").count() == 3
    catalog.save_managed_table(spark.range(5), "managed_test", "kept")
    assert spark.table("managed_test.kept").count() == 5
