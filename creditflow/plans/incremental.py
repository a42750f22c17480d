"""The publication kept up to date day by day, as deliveries land.

``apply_landed`` takes in the landing days that were not applied yet, and ``published``
gives any dataset of the publication as it stood after any applied day.  Both give what a
full run over the rows landed by then would give.

* Cleaned rows are only ever added, each with the day it landed.
* A row of a derived dataset is valid from the day its last part landed until the day
  something ends it: its member is quarantined, or a missing part of a left join arrives.
  So all waiting days are applied in one pass, however many there are.
* Derived rows are computed for the members that the new rows touch.  Those of all other
  members, and their files, stay as they are.
* Missing employment lengths are stored as missing.  Their mean is kept as one sum and
  count for each day and filled in when a dataset is read, so that a new mean rewrites nothing.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.functions.parsing import utc_day
from creditflow.operators.scorecard import SCORE_COLUMNS, as_double, score
from creditflow.operators.skew import hot_keys, salted_join
from creditflow.plans import lending as L
from creditflow.plans.publish import CLEANED, DATASETS, REPORTS, TRUSTED
from creditflow.sources.feeds import scan_feed
from creditflow.streaming.merge import MergeTable, finish, finished

FEEDS = ("members", "loans", "repayments", "credit_history")
FROM, UNTIL = "from_day", "until_day"
MEANS = "emp_length_by_day"


def _valid(rows: DataFrame) -> DataFrame:
    """Without rows that ended on the day they would have begun."""
    return rows.where(F.col(UNTIL).isNull() | (F.col(FROM) < F.col(UNTIL)))


def _cleaned(scans: dict[str, DataFrame], run_ts: datetime) -> dict[str, DataFrame]:
    """Newly landed rows of the five cleaned datasets, each with its landing day."""
    credit = scans["credit_history"].withColumn(FROM, utc_day("received_at"))
    rows = {
        "members": L.clean_members_rows(scans["members"], run_ts),
        "loans": L.clean_loans(scans["loans"], run_ts),
        "repayments": L.clean_repayments(scans["repayments"], run_ts),
    }
    return {n: df.withColumn(FROM, utc_day("received_at")) for n, df in rows.items()} | {
        "delinquencies": L.delinquencies(credit, FROM), "public_records": L.public_records(credit, extra=(FROM,))}


def duplicate_spans(members: DataFrame, delinquencies: DataFrame, public_records: DataFrame) -> DataFrame:
    """``(dataset, member_id, rows)`` and the days for which each count of more than one row held."""
    keyed = {"members": members, "delinquencies": delinquencies, "public_records": public_records}
    tagged = [df.select(F.lit(n).alias("dataset"), "member_id", FROM) for n, df in keyed.items()]
    daily = reduce(DataFrame.unionByName, tagged).groupBy("dataset", "member_id", FROM).count()
    days = Window.partitionBy("dataset", "member_id").orderBy(FROM)
    return daily.select("dataset", "member_id", F.sum("count").over(days).alias("rows"), FROM, F.lead(FROM).over(days).alias(UNTIL)).where("rows > 1")


def trusted_span(rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Member-keyed rows with the days before their member was quarantined."""
    return _valid(rows.join(quarantine.select("member_id", F.col(FROM).alias(UNTIL)), "member_id", "left"))


def score_spans(loans: DataFrame, repayments: DataFrame, trusted: dict[str, DataFrame]) -> DataFrame:
    """Loan scores with the days for which they held.

    A member has at most one valid row in each trusted dataset, since a second one quarantines them.
    """
    def part(df: DataFrame, columns: tuple[str, ...], k: int) -> DataFrame:
        return df.select(*columns, F.col(FROM).alias(f"_from{k}"))

    pairs = part(loans, L.PAYMENT_INPUTS, 0).join(part(repayments, L.REPAYMENT_INPUTS, 1), "loan_id")
    members = part(trusted["members"], (*L.MEMBER_INPUTS, UNTIL), 2)
    members = members.join(part(trusted["delinquencies"], ("member_id", "delinq_2yrs"), 3), "member_id")
    members = members.join(part(trusted["public_records"], ("member_id", *L.COUNTERS[1:]), 4), "member_id")
    rows = salted_join(pairs, members, "member_id", hot_keys(loans, "member_id")).withColumn(FROM, F.greatest(*[f"_from{k}" for k in range(5)]))
    scored = score(_valid(rows)).select("loan_id", "member_id", *SCORE_COLUMNS, "loan_final_grade", FROM, UNTIL)
    return as_double(scored, SCORE_COLUMNS)


def _or_missing(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Rows to be left-joined by ``key``, and for each key an empty row that holds until its first one lands."""
    rows = rows.withColumnRenamed(FROM, f"_from_{name}").withColumn(f"_until_{name}", F.lit(None).cast("date"))
    first = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(f"_from_{name}").alias(f"_until_{name}"))
    return rows.unionByName(first, allowMissingColumns=True)


def wide_spans(members: DataFrame, loans: DataFrame, repayments: DataFrame, delinquencies: DataFrame, public_records: DataFrame) -> DataFrame:
    """The wide member-by-loan rows with the days for which they held."""
    history = delinquencies.select("member_id", "delinq_2yrs", "delinq_amnt", "mths_since_last_delinq", FROM)
    records = public_records.select("member_id", *L.COUNTERS[1:], FROM)
    member_side = members.select(*L.MEMBER_WIDE_COLUMNS, F.col(FROM).alias("_from_member"))
    member_side = member_side.join(_or_missing(history, "member_id", "history"), "member_id", "left")
    member_side = member_side.join(_or_missing(records, "member_id", "records"), "member_id", "left")
    paid = repayments.withColumnRenamed("total_principle_received", "total_principal_received").select("loan_id", *L.REPAYMENT_WIDE_COLUMNS, FROM)
    owed = _or_missing(loans.select("loan_id", "member_id", *L.LOAN_WIDE_COLUMNS, FROM), "member_id", "loan")
    loan_side = owed.join(_or_missing(paid, "loan_id", "repayment"), "loan_id", "left")
    matched = salted_join(loan_side, member_side, "member_id", hot_keys(loans, "member_id"))
    without = member_side.join(loans.select("member_id").distinct(), "member_id", "left_anti")
    rows = matched.unionByName(without, allowMissingColumns=True)
    parts = ("history", "records", "loan", "repayment")
    return _valid(rows.select(
        *L.WIDE_COLUMNS, F.greatest("_from_member", *[f"_from_{p}" for p in parts]).alias(FROM), F.least(*[f"_until_{p}" for p in parts]).alias(UNTIL)))


class Publication:
    """The datasets below one root folder and the landing days applied to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _done(self) -> list[tuple[int, str]]:
        return finished(self.spark, self.root)

    @property
    def last_day(self) -> date | None:
        """The last landing day applied so far."""
        done = self._done()
        return date.fromisoformat(done[-1][1]) if done else None

    def _table(self, name: str, schema: StructType | None = None) -> MergeTable:
        """A table of the publication; its schema is that of its files unless given."""
        path = f"{self.root}/{name}"
        kind = schema or self.spark.read.parquet(f"{path}/rows/version=1").schema
        if name in (*CLEANED, MEANS):
            return MergeTable(self.spark, path, kind)
        return MergeTable(self.spark, path, kind, "member_id", keys_of=f"{self.root}/touched")

    def apply_landed(self, tables_dir: str, run_ts: datetime, until: date | None = None) -> None:
        """Apply all landing days after the last applied one, up to ``until``.

        A run that was stopped is repeated from the first day not yet applied.
        """
        done, last = self._done(), self.last_day
        version, versions = len(done) + 1, [v for v, _ in done]
        landed = utc_day("received_at")
        scans = {f: scan_feed(self.spark, tables_dir, f) for f in FEEDS}
        if last:
            scans = {f: df.where(landed > F.lit(last)) for f, df in scans.items()}
        if until:
            scans = {f: df.where(landed <= F.lit(until)) for f, df in scans.items()}
        days = reduce(DataFrame.union, [df.select(landed.alias("day")) for df in scans.values()])
        newest = days.agg(F.max("day")).first()[0]
        if newest is None:
            return

        logs = {}
        for name, rows in _cleaned(scans, run_ts).items():
            table = self._table(name, rows.schema)
            table.write(version, rows)
            logs[name] = table
        new = {n: t.read([version]) for n, t in logs.items()}
        means = new["members"].groupBy(FROM).agg(F.sum("emp_length").alias("total"), F.count("emp_length").alias("filled"))
        self._table(MEANS, means.schema).write(version, means)

        t = {n: table.read([*versions, version]) for n, table in logs.items()}
        touched = [new[n].select("member_id") for n in CLEANED if n != "repayments"]
        if versions:  # else all loans are new themselves
            touched.append(t["loans"].join(new["repayments"].select("loan_id").distinct(), "loan_id", "left_semi").select("member_id"))
        keys = MergeTable(self.spark, f"{self.root}/touched", touched[0].schema)
        keys.write(version, reduce(DataFrame.union, touched).where("member_id is not null").distinct())
        members = keys.read([version])
        if versions:
            t = {n: df if n == "repayments" else df.join(members, "member_id", "left_semi") for n, df in t.items()}

        def derive(name: str, rows: DataFrame) -> DataFrame:
            table = self._table(name, rows.schema)
            table.write(version, rows)
            return table.read([version])

        reports = derive("duplicates", duplicate_spans(*[t[n] for n in REPORTS.values()]))
        quarantine = derive("quarantine", reports.groupBy("member_id").agg(F.min(FROM).alias(FROM)).withColumn(UNTIL, F.lit(None).cast("date")))
        trusted = {n.removeprefix("trusted_"): derive(n, trusted_span(t[n.removeprefix("trusted_")], quarantine)) for n in TRUSTED}
        derive("loan_scores", score_spans(t["loans"], t["repayments"], trusted))
        derive("member_loans", wide_spans(*[t[n] for n in CLEANED]))
        finish(self.spark, self.root, version, newest.isoformat())

    def published(self, name: str, day: date | None = None) -> DataFrame:
        """A dataset of the publication as it stood at the end of ``day`` (the last applied one by default)."""
        versions = [v for v, _ in self._done()]
        day = F.lit(day or self.last_day)
        rows = self._table("duplicates" if name in REPORTS else name).read(versions).where(F.col(FROM) <= day)
        if UNTIL in rows.columns:
            rows = rows.where(F.col(UNTIL).isNull() | (F.col(UNTIL) > day)).drop(UNTIL)
        if name in REPORTS:
            rows = rows.where(F.col("dataset") == REPORTS[name]).drop("dataset")
        if "emp_length" in rows.columns:
            means = self._table(MEANS).read(versions).where(F.col(FROM) <= day)
            mean = means.agg(F.floor(F.sum("total") / F.sum("filled")).cast("int")).scalar()
            rows = rows.withColumn("emp_length", F.coalesce("emp_length", mean))
        return rows.drop(FROM)

    def counts(self, day: date | None = None) -> DataFrame:
        """``(dataset, rows)`` of every dataset at the end of ``day``."""
        each = [self.published(n, day).agg(F.lit(n).alias("dataset"), F.count(F.lit(1)).alias("rows")) for n in DATASETS]
        return reduce(DataFrame.union, each)
