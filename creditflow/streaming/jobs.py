"""Streaming jobs: cleaning, landing counts, quarantine and scores kept current as feeds land.

Each job starts a query with ``trigger(availableNow=True)`` by default, which
processes everything landed so far in micro-batches and stops; the same call
with a processing-time trigger runs continuously.  Progress lives in the
checkpoint folder, so a restarted query resumes after its last committed batch.

Quarantine and scores are kept by ``foreachBatch`` merges (see
``creditflow.streaming.merge``): every batch computes and writes only the members it
brings rows for, because a member's quarantine status and scores depend on
that member's rows alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditflow.functions.parsing import utc_day
from creditflow.operators.scorecard import SCORE_COLUMNS
from creditflow.plans import lending as L
from creditflow.sources.feeds import scan
from creditflow.sources.schemas import raw_schema
from creditflow.streaming import state
from creditflow.streaming.merge import MergeTable, finish, finished
from creditflow.streaming.sources import feed_stream, tagged_union, untag

FEED_ORDER = ("members", "loans", "repayments", "credit_history")


def _start(writer, checkpoint: str, continuous_interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous_interval:
        writer = writer.trigger(processingTime=continuous_interval)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- cleaning ------------------------------------------------------------------------------------


def clean_repayments_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            continuous_interval: str | None = None) -> StreamingQuery:
    """Clean repayment rows as they land and append them to a Parquet folder (exactly once).

    Every cleaning rule of repayments is per row, so the stream applies them
    directly; ``ingest_date`` is the time of the micro-batch that wrote the row.
    """
    rows = scan(feed_stream(spark, source, "repayments"), "repayments")
    cleaned = L.clean_repayments_rows(rows).withColumn("ingest_date", F.current_timestamp())
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", output)
    return _start(writer, checkpoint, continuous_interval)


# --- landing counts -----------------------------------------------------------------------------


def landing_counts_stream(spark: SparkSession, sources: dict[str, str], output: str, checkpoint: str,
                          continuous_interval: str | None = None) -> StreamingQuery:
    """Rows landed per feed and UTC day, kept as a streaming aggregation without a watermark.

    Late rows still count in their own day however late they land; the state
    holds one counter per (feed, day).  Each batch writes the complete table as
    a new version of ``output``.
    """
    union = None
    for feed, src in sources.items():
        s = feed_stream(spark, src, feed).select(F.lit(feed).alias("feed"), utc_day("received_at").alias("day"))
        union = s if union is None else union.unionByName(s)
    counts = union.groupBy("feed", "day").agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        state.write_version(batch, output, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, continuous_interval)


def landing_counts(spark: SparkSession, output: str) -> DataFrame:
    return state.current(spark, output, "feed string, day date, rows long")


# --- quarantine ---------------------------------------------------------------------------------

KEY_STATE = StructType().add("dataset", "string").add("member_id", "string").add("n", "long").add("t1", "timestamp").add("t2", "timestamp")


def _merged(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The rows of a member-keyed merge table after all finished batches, or those before a batch."""
    return MergeTable(spark, root, schema, "member_id").read([v for v, _ in finished(spark, root, before)])


def member_keyed_rows(members_raw: DataFrame, credit_raw: DataFrame) -> DataFrame:
    """(dataset, member_id, received_at) of every row of cleaned members, delinquencies and public records."""
    members = scan(members_raw, "members").where(F.col("annual_inc").isNotNull()).select(
        F.lit("members").alias("dataset"), "member_id", "received_at"
    )
    credit = scan(credit_raw, "credit_history")
    d = credit.select("member_id", "delinq_2yrs", "mths_since_last_delinq", "received_at")
    delinquent = (F.col("delinq_2yrs").try_cast("int") > 0) | (F.col("mths_since_last_delinq") > 0)
    delinq = d.where(delinquent).select(F.lit("delinquencies").alias("dataset"), "member_id", "received_at")
    pub = credit.select(F.lit("public_records").alias("dataset"), "member_id", "received_at")
    return members.unionByName(delinq).unionByName(pub)


def two_earliest(rows: DataFrame, keys: list[str], t: str) -> DataFrame:
    """Per key: row count ``n``, earliest ``t1`` and second-earliest ``t2`` (equal times count twice).

    Two aggregations and a join on the aggregated keys, all partially
    aggregated, so a key with very many rows costs no more than others.
    """
    first = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("t1"))
    second = (
        rows.join(first, keys)
        .groupBy(*keys)
        .agg(
            F.first("n").alias("n"),
            F.first("t1").alias("t1"),
            F.count_if(F.col(t) == F.col("t1")).alias("_at_first"),
            F.min(F.when(F.col(t) > F.col("t1"), F.col(t))).alias("_next"),
        )
    )
    return second.select(
        *keys, "n", "t1", F.when(F.col("_at_first") >= 2, F.col("t1")).otherwise(F.col("_next")).alias("t2")
    )


def merge_two_earliest(prev: DataFrame, part: DataFrame, keys: list[str]) -> DataFrame:
    """Combine two (n, t1, t2) summaries per key; each key has at most one row on each side."""
    both = prev.unionByName(part)
    times = F.array_sort(F.filter(F.flatten(F.collect_list(F.array("t1", "t2"))), lambda x: x.isNotNull()))
    return both.groupBy(*keys).agg(F.sum("n").alias("n"), times.alias("_ts")).select(
        *keys, "n", F.get(F.col("_ts"), 0).alias("t1"), F.get(F.col("_ts"), 1).alias("t2")
    )


def quarantine_from_state(key_state: DataFrame) -> DataFrame:
    """Members duplicated in any dataset, flagged at the earliest second landing among those datasets."""
    return (
        key_state.where(F.col("n") >= 2)
        .groupBy("member_id")
        .agg(F.min("t2").alias("first_flagged_at"))
    )


def quarantine_stream(spark: SparkSession, members_source: str, credit_source: str, state_root: str,
                      flagged_root: str, checkpoint: str, continuous_interval: str | None = None) -> StreamingQuery:
    """Keep per-member counts across batches and emit each newly quarantined member once.

    ``state_root`` holds the (dataset, member) counts; ``flagged_root`` receives,
    per batch, the members that became quarantined in it.
    """
    tagged = tagged_union(
        {
            "members": feed_stream(spark, members_source, "members"),
            "credit_history": feed_stream(spark, credit_source, "credit_history"),
        }
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = member_keyed_rows(untag(batch, "members"), untag(batch, "credit_history"))
        keys = ["dataset", "member_id"]
        counts = MergeTable(session, state_root, KEY_STATE, "member_id")
        new = two_earliest(rows, keys, "received_at")
        known = _merged(session, state_root, KEY_STATE, batch_id).join(new.select("member_id").distinct(), "member_id", "left_semi")
        counts.write(batch_id, merge_two_earliest(known, new, keys), new)
        now, before = quarantine_from_state(counts.read([batch_id])), quarantine_from_state(known).select("member_id")
        state.write_version(now.join(before, "member_id", "left_anti"), flagged_root, batch_id)
        finish(session, state_root, batch_id)

    writer = tagged.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, continuous_interval)


def quarantine_current(spark: SparkSession, state_root: str) -> DataFrame:
    return quarantine_from_state(_merged(spark, state_root, KEY_STATE))


# --- scores -------------------------------------------------------------------------------------

SCORES_SCHEMA = StructType().add("loan_id", "string").add("member_id", "string")
for _points in SCORE_COLUMNS:
    SCORES_SCHEMA.add(_points, "double")
SCORES_SCHEMA.add("loan_final_grade", "string")


def _landed(spark: SparkSession, root: str, feed: str, upto: int) -> DataFrame:
    """Raw rows of ``feed`` appended by batches up to ``upto``."""
    try:
        df = spark.read.schema(raw_schema(feed).add(state.VERSION, "long")).parquet(f"{root}/{feed}")
    except AnalysisException as error:
        if state.nothing_written(error):
            return state.empty(spark, raw_schema(feed))
        raise
    return df.where(F.col(state.VERSION) <= upto).drop(state.VERSION)


def touched_rows(landed: dict[str, DataFrame], new_rows: dict[str, DataFrame], first: bool) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The members that a batch brings rows for, and all their landed rows by feed.

    A repayment touches the member of its loan.  The first batch touches every member that
    has landed, so its rows are taken as they are.
    """
    touched = [new_rows[f].select("member_id") for f in ("members", "credit_history", "loans")]
    if not first:
        paid = new_rows["repayments"].select("loan_id").distinct()
        touched.append(landed["loans"].join(paid, "loan_id", "left_semi").select("member_id"))
    members = reduce(DataFrame.union, touched).where(F.col("member_id").isNotNull()).distinct()
    if first:
        return members, landed
    rows = {f: landed[f].join(members, "member_id", "left_semi") for f in ("members", "loans", "credit_history")}
    loans = rows["loans"].select("loan_id").distinct()
    return members, rows | {"repayments": landed["repayments"].join(loans, "loan_id", "left_semi")}


def scores_stream(spark: SparkSession, sources: dict[str, str], landed_root: str, scores_root: str,
                  checkpoint: str, continuous_interval: str | None = None) -> StreamingQuery:
    """Keep the scores table equal to ``loan_scores`` over every row landed so far.

    Each batch appends its raw rows to ``landed_root`` (one version folder per
    batch and feed), finds the members it touches (directly, or through a
    repayment's landed loan), rescores only those members from their landed
    rows, and merges the result into the scores table: their old rows no longer
    count, so members newly quarantined lose their scores.
    """
    tagged = tagged_union({f: feed_stream(spark, sources[f], f) for f in FEED_ORDER})

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new_rows = {f: untag(batch, f) for f in FEED_ORDER}
        for f, df in new_rows.items():
            df.write.mode("overwrite").parquet(f"{landed_root}/{f}/{state.VERSION}={batch_id}")
        landed = {f: _landed(session, landed_root, f, batch_id) for f in FEED_ORDER}
        touched, rows = touched_rows(landed, new_rows, first=not finished(session, scores_root, batch_id))
        cleaned = L.Cleaned.from_scans(*[scan(rows[f], f) for f in ("members", "loans", "repayments", "credit_history")])
        MergeTable(session, scores_root, SCORES_SCHEMA, "member_id").write(batch_id, L.loan_scores(cleaned), touched)
        finish(session, scores_root, batch_id)

    writer = tagged.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, continuous_interval)


def scores_current(spark: SparkSession, scores_root: str) -> DataFrame:
    return _merged(spark, scores_root, SCORES_SCHEMA)
