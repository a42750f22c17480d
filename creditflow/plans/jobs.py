"""Named jobs over a folder of feed tables.

Each job takes ``(spark, tables_dir)``, reads the feeds it needs from
``<tables_dir>/<feed>.parquet`` and returns a lazy DataFrame.  Jobs that must
write (publication, exports, streams) write below the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.parsing import month_start, parse_money
from creditflow.operators import dedup as D
from creditflow.operators.scorecard import STANDARD_RULES, add_component
from creditflow.plans import analytics as A
from creditflow.plans import audits as Q
from creditflow.plans import evaluation as E
from creditflow.plans import incremental as I
from creditflow.plans import ledger as B
from creditflow.plans import lending as L
from creditflow.plans import outlook as O
from creditflow.plans import publish as P
from creditflow.plans import release as RL
from creditflow.plans import risk as K
from creditflow.session import new_run_dir
from creditflow.sources import roundtrip as RT
from creditflow.sources import sinks
from creditflow.sources.feeds import read_raw, read_text_csv, scan, scan_feed, typed_column
from creditflow.sources.schemas import FEEDS
from creditflow.streaming import jobs as SJ
from creditflow.streaming import merge as M
from creditflow.streaming import sources as S


def _scans(spark: SparkSession, tables_dir: str):
    return tuple(scan_feed(spark, tables_dir, f) for f in ("members", "loans", "repayments", "credit_history"))


def cleaned(spark: SparkSession, tables_dir: str, preset: str = L.DEFAULT, run_ts=None) -> L.Cleaned:
    """The cleaned and trusted tables of the feeds in ``tables_dir``."""
    return L.Cleaned.from_scans(*_scans(spark, tables_dir), run_ts=run_ts, preset=preset)


# --- scans ----------------------------------------------------------------------------------


def scan_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_feed(spark, tables_dir, "members")


def scan_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_feed(spark, tables_dir, "loans")


def scan_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_feed(spark, tables_dir, "repayments")


def scan_credit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_feed(spark, tables_dir, "credit_history")


# --- cleaning -------------------------------------------------------------------------------


def clean_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.clean_members(scan_members(spark, tables_dir), L.run_timestamp())


def clean_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.clean_loans(scan_loans(spark, tables_dir), L.run_timestamp())


def clean_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.clean_repayments(scan_repayments(spark, tables_dir), L.run_timestamp())


def delinquencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.delinquencies(scan_credit_history(spark, tables_dir))


def public_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.public_records(scan_credit_history(spark, tables_dir))


def public_records_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.public_records(scan_credit_history(spark, tables_dir), fill=0)


def floor_mean_emp_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.floor_mean_emp_length(scan_members(spark, tables_dir))


# --- quarantine -----------------------------------------------------------------------------


def _member_keyed(spark: SparkSession, tables_dir: str, preset: str = L.DEFAULT) -> L.Cleaned:
    return cleaned(spark, tables_dir, preset)


def duplicate_member_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_keyed(spark, tables_dir).reports


def quarantine_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_keyed(spark, tables_dir).quarantine


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarantined member, how many rows of each member-keyed dataset flagged it."""
    return L.quarantine_reasons(_member_keyed(spark, tables_dir).reports)


def trusted_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_keyed(spark, tables_dir).trusted_members


def trusted_delinquencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_keyed(spark, tables_dir).trusted_delinquencies


def trusted_public_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _member_keyed(spark, tables_dir).trusted_public_records


def member_loans_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = cleaned(spark, tables_dir)
    return L.member_loans_wide(t.members, t.loans, t.repayments, t.delinquencies, t.public_records)


# --- scoring --------------------------------------------------------------------------------


def loan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: total credit score and grade A-F for every scorable loan of a trusted member."""
    return L.loan_scores(cleaned(spark, tables_dir))


def loan_scores_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loan_scores_as_written(cleaned(spark, tables_dir, L.AS_WRITTEN))


def as_written_score_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``loan_scores_as_written`` counted per member and score, at any size of a member."""
    return L.as_written_score_counts(cleaned(spark, tables_dir, L.AS_WRITTEN))


def loan_scores_with_clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loan_scores(cleaned(spark, tables_dir), include_clean_history=True)


def payment_history_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = cleaned(spark, tables_dir)
    pairs = L.score_payment_only(L.loans_with_repayments(t.loans, t.repayments))
    comp = STANDARD_RULES.components[0]
    return add_component(pairs, comp).select(
        "loan_id", "member_id", "last_payment_pts", "total_payments_pts",
        F.col("payment_history_pts").cast("double").alias("payment_history_pts"),
    )


# --- point breakdowns and scoring variants ---------------------------------------------------


def default_history_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.default_history_points(cleaned(spark, tables_dir))


def financial_health_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.financial_health_points(cleaned(spark, tables_dir))


def scorecards_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/scorecards.parquet"


def score_custom_card(spark: SparkSession, tables_dir: str, card_id: int = 2) -> DataFrame:
    """Loan scores priced with one scorecard's levels and cut-offs (card 2 unless told otherwise)."""
    card = E.read_scorecard(spark, scorecards_path(tables_dir), card_id)
    return E.score_custom_card(cleaned(spark, tables_dir), card)


def score_all_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = E.read_scorecards(spark, scorecards_path(tables_dir))
    return E.score_all_cards(cleaned(spark, tables_dir), cards)


def score_with_rule_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan scores under a caller-supplied rule set; here the standard one with exact payments priced."""
    return E.score_with_rule_set(cleaned(spark, tables_dir), E.exact_payment_rules())


def loan_score_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten factor points behind each loan score, to explain a grade."""
    return E.loan_score_factors(cleaned(spark, tables_dir))


def null_score_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.null_score_reasons(cleaned(spark, tables_dir))


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.grade_distribution(loan_scores(spark, tables_dir))


def member_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.member_score_summary(loan_scores(spark, tables_dir))


def grade_vs_assigned_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.grade_vs_assigned_grade(cleaned(spark, tables_dir))


def bad_rate_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.bad_rate_by_grade(cleaned(spark, tables_dir))


def score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.score_auc(cleaned(spark, tables_dir))


def score_quantiles_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.score_quantiles_by_grade(loan_scores(spark, tables_dir))


def grade_migration_between_cutoffs(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    scans = _scans(spark, tables_dir)
    run_ts = L.run_timestamp()
    before = L.loan_scores(L.Cleaned.from_scans(*E.landed_before(scans, cutoff), run_ts=run_ts))
    after = L.loan_scores(L.Cleaned.from_scans(*scans, run_ts=run_ts))
    return E.grade_migration(before, after)


# --- current tables and history --------------------------------------------------------------


def _merged_latest(spark: SparkSession, tables_dir: str, feed: str, key: str, order: list, extra: dict) -> DataFrame:
    """The raw feed merged into a table with one current row for each key."""
    root = new_run_dir(spark, f"current-{feed}")
    raw = read_raw(spark, tables_dir, feed).withColumns(extra)
    table = M.MergeTable(spark, root, raw.schema, key)
    M.merge_latest(table, root, raw, order)
    return table.read([v for v, _ in M.finished(spark, root)])


def members_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of each member, kept by merging deliveries."""
    return scan(_merged_latest(spark, tables_dir, "members", "member_id", ["received_at"], {}), "members")


def loans_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of each loan, kept by merging deliveries."""
    return scan(_merged_latest(spark, tables_dir, "loans", "loan_id", ["received_at"], {}), "loans")


def repayments_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest repayment snapshot of each loan, kept by merging deliveries."""
    rows = _merged_latest(spark, tables_dir, "repayments", "loan_id", _snapshot_order(), {"snapshot_month": month_start("last_payment_date")})
    return rows.select(*[typed_column(n, k) for n, k in FEEDS["repayments"]], "snapshot_month")


def _snapshot_order() -> list:
    """Newest cumulative snapshot: greatest payment month, then landing, then total."""
    return ["snapshot_month", "received_at", parse_money("total_payment_received")]


def current_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``loans_latest`` holds, computed from the feed where another job needs it."""
    return scan(D.latest_by_key(read_raw(spark, tables_dir, "loans"), "loan_id", ["received_at"]), "loans")


def current_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ``repayments_latest`` holds, computed from the feed where another job needs it."""
    with_month = read_raw(spark, tables_dir, "repayments").withColumn("snapshot_month", month_start("last_payment_date"))
    latest = D.latest_by_key(with_month, "loan_id", _snapshot_order())
    return latest.select(*[typed_column(n, k) for n, k in FEEDS["repayments"]], "snapshot_month")


def member_versions(raw: DataFrame) -> DataFrame:
    """Versioned history of raw member rows; versions change when a typed value changes."""
    names = [n for n, _ in FEEDS["members"]]
    value_cols = [n for n in names if n not in ("member_id", "received_at")]
    typed = raw.select(*names, *[typed_column(n, k).alias(f"_t_{n}") for n, k in FEEDS["members"] if n in value_cols])
    hist = D.versions(
        typed, "member_id", "received_at",
        compare=[f"_t_{n}" for n in value_cols],
        tiebreak=[n for n in names if n != "received_at"],
    )
    return hist.select(
        "member_id", "valid_from", "valid_to", "is_current", *[F.col(f"_t_{n}").alias(n) for n in value_cols]
    )


def member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versioned history of each member, kept by merging deliveries."""
    root = new_run_dir(spark, "member-history")
    raw = read_raw(spark, tables_dir, "members")
    rows = M.MergeTable(spark, f"{root}/delivered", raw.schema, "member_id")
    history = M.MergeTable(spark, f"{root}/history", member_versions(raw).schema, "member_id")
    M.merge_history(rows, history, root, raw, member_versions)
    return history.read([v for v, _ in M.finished(spark, root)])


def loan_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loan statuses move between consecutive deliveries of the same loan (from, to, changes)."""
    raw = read_raw(spark, tables_dir, "loans")
    names = [n for n, _ in FEEDS["loans"]]
    hist = D.versions(
        raw, "loan_id", "received_at", compare=["loan_status"], tiebreak=[n for n in names if n != "received_at"]
    )
    return (
        hist.where("has_previous")
        .groupBy(F.col("previous_loan_status").alias("from_status"), F.col("loan_status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def late_repayment_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw(spark, tables_dir, "repayments").withColumn("snapshot_month", month_start("last_payment_date"))
    late = D.late_arrivals(raw, "loan_id", "snapshot_month", "received_at")
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("newer_landed_at")) / F.lit(1_000_000)).cast("long")
    return late.select(
        "loan_id", "last_payment_date", "received_at", "newer_landed_at", delay.alias("delay_seconds")
    ).distinct()


# --- portfolio analytics ---------------------------------------------------------------------


def portfolio_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.portfolio_by_state(cleaned(spark, tables_dir))


def portfolio_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.portfolio_by_purpose(cleaned(spark, tables_dir))


def loans_by_issue_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.loans_by_issue_month(clean_loans(spark, tables_dir))


def running_funded_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.running_funded_by_month(clean_loans(spark, tables_dir))


def vintage_repayment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.vintage_repayment(current_loans(spark, tables_dir), current_repayments(spark, tables_dir))


def interest_rate_by_sub_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.interest_rate_by_sub_grade(cleaned(spark, tables_dir))


def funded_gap_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.funded_gap_loans(clean_loans(spark, tables_dir))


def exposure_by_grade_and_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.exposure_by_grade_and_term(cleaned(spark, tables_dir))


def funded_rollup_state_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.funded_rollup_state_purpose(cleaned(spark, tables_dir))


def approx_distinct_members_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_members_by_state(scan_members(spark, tables_dir))


def top_states_by_bad_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_states_by_bad_rate(cleaned(spark, tables_dir))


def top_members_by_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_members_by_exposure(clean_loans(spark, tables_dir))


def rank_loans_within_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rank_loans_within_member(clean_loans(spark, tables_dir))


def debt_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.debt_burden(cleaned(spark, tables_dir))


def members_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.members_without_history(cleaned(spark, tables_dir), read_raw(spark, tables_dir, "credit_history"))


def member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = cleaned(spark, tables_dir)
    return A.member_profile(
        t, current_loans(spark, tables_dir), current_repayments(spark, tables_dir), L.loan_scores(t)
    )


# --- outlook ---------------------------------------------------------------------------------


def default_survival_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loans still free of default at each age, per term."""
    return O.default_survival_by_term(current_loans(spark, tables_dir), current_repayments(spark, tables_dir))


def repayment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What all open loans will pay in each coming month."""
    return O.repayment_forecast(current_loans(spark, tables_dir), current_repayments(spark, tables_dir))


def ledger_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose repayment totals contradict their parts, the amount lent, the status or earlier totals."""
    return B.ledger_breaks(current_loans(spark, tables_dir), current_repayments(spark, tables_dir), scan_feed(spark, tables_dir, "repayments"))


def vintage_loss_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the principal lent in each issue year will finally be lost."""
    return B.vintage_loss_forecast(current_loans(spark, tables_dir), current_repayments(spark, tables_dir))


def realised_return_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What finished loans earned a year, per assigned member grade."""
    members = D.latest_by_key(read_raw(spark, tables_dir, "members"), "member_id", ["received_at"])
    return B.realised_return_by_grade(B.finished_payments(current_loans(spark, tables_dir), current_repayments(spark, tables_dir)), members)


def default_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each scored loan is to default, learned from finished loans."""
    scored = O.with_outcome(cleaned(spark, tables_dir))
    path = f"{new_run_dir(spark, 'default-probability')}/finished_counts"
    sinks.write_parquet(O.finished_counts(scored), path)
    return O.default_probability(scored, spark.read.parquet(path))


def release_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan scores of quarantined members whose duplicates only repeat each other.

    Writes their single rows and the list of members that stay quarantined.
    """
    t = cleaned(spark, tables_dir)
    out = new_run_dir(spark, "release-quarantine")
    sinks.write_parquet(RL.still_quarantined(t), f"{out}/still_quarantined")
    rows = RL.released_rows(t, spark.read.parquet(f"{out}/still_quarantined"))
    for name, df in rows.items():
        sinks.write_parquet(df, f"{out}/released_{name}")
    return RL.released_scores(t, {name: spark.read.parquet(f"{out}/released_{name}") for name in rows})


# --- audits ------------------------------------------------------------------------------------


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for feed in FEEDS:
        rep = Q.feed_quality(read_raw(spark, tables_dir, feed), feed)
        out = rep if out is None else out.unionByName(rep)
    return out


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for feed in FEEDS:
        rep = Q.exact_duplicates(read_raw(spark, tables_dir, feed), feed)
        out = rep if out is None else out.unionByName(rep)
    return out


def orphan_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.orphan_loans(read_raw(spark, tables_dir, "loans"), read_raw(spark, tables_dir, "members"))


def orphan_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.orphan_repayments(read_raw(spark, tables_dir, "repayments"), read_raw(spark, tables_dir, "loans"))


def credit_history_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.credit_history_conflicts(scan_credit_history(spark, tables_dir))


def duplicate_loan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_loan_ids(read_raw(spark, tables_dir, "loans"))


def quarantine_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quarantine_impact(cleaned(spark, tables_dir))


def purpose_remap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.purpose_remap_report(scan_loans(spark, tables_dir))


def repayment_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repayment_repairs(scan_repayments(spark, tables_dir))


def grade_mismatch_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.grade_mismatch_members(trusted_members(spark, tables_dir))


def home_ownership_points_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.home_ownership_points_audit(trusted_members(spark, tables_dir))


# --- publication, exports and catalog ----------------------------------------------------------


def _namespace(run_dir: str) -> str:
    return "creditflow_" + run_dir.rsplit("-", 1)[-1]


def publish_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run into a fresh folder of the shared checkpoint area; (dataset, rows) per output."""
    root = new_run_dir(spark, "publish")
    return P.publish_all(spark, tables_dir, root, L.run_timestamp(), _namespace(root))


def incremental_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all landing days to a publication that follows them; (dataset, rows) after the last one."""
    publication = I.Publication(spark, new_run_dir(spark, "incremental"))
    publication.apply_landed(tables_dir, L.run_timestamp())
    return publication.counts()


def loan_score_changes(spark: SparkSession, tables_dir: str, cutoff=E.DEFAULT_CUTOFF) -> DataFrame:
    """How each loan's published score moved from a run over the rows landed before ``cutoff`` to one over all."""
    published = []
    for name, until in (("earlier", cutoff), ("later", None)):
        root = new_run_dir(spark, f"publish-{name}")
        P.publish_all(spark, tables_dir, root, L.run_timestamp(), _namespace(root), cutoff=until)
        published.append(spark.read.parquet(P.Layout(root).dataset("loan_scores")))
    return E.loan_score_changes(*published)


def publish_resume(spark: SparkSession, tables_dir: str, stop_after: int = 9) -> DataFrame:
    """A run stopped after ``stop_after`` steps and started again with the same run timestamp."""
    root = new_run_dir(spark, "publish-resume")
    return P.publish_with_restart(spark, tables_dir, root, L.run_timestamp(), stop_after, _namespace(root))


def register_catalog_tables(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Publish, register the tables in ``namespace`` and count their rows through the catalog."""
    root = new_run_dir(spark, "catalog")
    ns = namespace or _namespace(root)
    P.publish_all(spark, tables_dir, root, L.run_timestamp(), ns)
    return P.catalog_counts(spark, ns)


def export_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trusted table written as exactly one Parquet file and one CSV file, then counted back."""
    root = new_run_dir(spark, "single-file")
    t = cleaned(spark, tables_dir)
    out = []
    for name in P.TRUSTED:
        sinks.write_single_files(getattr(t, name), f"{root}/{name}")
        rows = {"parquet": spark.read.parquet(f"{root}/{name}/parquet").count(), "csv": sinks.csv_rows(spark, f"{root}/{name}/csv")}
        out += [(name, fmt, sinks.data_files(spark, f"{root}/{name}/{fmt}", fmt), n) for fmt, n in rows.items()]
    return spark.createDataFrame(out, "dataset string, format string, files int, rows long")


def export_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five cleaned datasets written as Parquet and CSV and compared after reading both back."""
    root = new_run_dir(spark, "csv-roundtrip")
    t = cleaned(spark, tables_dir)
    parts = []
    for name in P.CLEANED:
        pq, csv = f"{root}/{name}/parquet", f"{root}/{name}/csv"
        sinks.write_parquet(getattr(t, name), pq)
        parquet_back = spark.read.parquet(pq)
        sinks.write_csv(parquet_back, csv)
        csv_back = sinks.read_back(spark, csv, "csv", parquet_back.schema)
        diff = RT.differing_rows(parquet_back, csv_back)
        parts.append(
            diff.select(
                F.lit(name).alias("dataset"),
                parquet_back.agg(F.count(F.lit(1))).scalar().alias("parquet_rows"),
                csv_back.agg(F.count(F.lit(1))).scalar().alias("csv_rows"),
                F.col("differing_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine list written as one CSV file with header, read back with every value as text."""
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine/csv"
    sinks.write_csv(cleaned(spark, tables_dir).quarantine, path, single_file=True)
    return read_text_csv(spark, path)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by cleaning, written to one folder per feed, counted by feed and reason."""
    root = new_run_dir(spark, "rejected")
    rejected = Q.rejected(*[read_raw(spark, tables_dir, f) for f in ("members", "loans", "repayments")])
    rejected.write.mode("overwrite").partitionBy("feed").parquet(root)
    return Q.rejected_counts(spark.read.parquet(root))


# --- streams -----------------------------------------------------------------------------------


def _feed_source(tables_dir: str, feed: str) -> str:
    return S.exact_file(f"{tables_dir.rstrip('/')}/{feed}.parquet")


def stream_clean_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repayments cleaned by a stream into a Parquet folder; returns the folder's rows."""
    root = new_run_dir(spark, "stream-repayments")
    q = SJ.clean_repayments_stream(spark, _feed_source(tables_dir, "repayments"), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


def landing_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-landing")
    sources = {f: _feed_source(tables_dir, f) for f in SJ.FEED_ORDER}
    SJ.landing_counts_stream(spark, sources, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return SJ.landing_counts(spark, f"{root}/out")


def stream_quarantine_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-quarantine")
    SJ.quarantine_stream(
        spark, _feed_source(tables_dir, "members"), _feed_source(tables_dir, "credit_history"),
        f"{root}/state", f"{root}/flagged", f"{root}/checkpoint",
    ).awaitTermination()
    return SJ.quarantine_current(spark, f"{root}/state")


def stream_loan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-scores")
    sources = {f: _feed_source(tables_dir, f) for f in SJ.FEED_ORDER}
    SJ.scores_stream(spark, sources, f"{root}/landed", f"{root}/scores", f"{root}/checkpoint").awaitTermination()
    return SJ.scores_current(spark, f"{root}/scores")


# --- risk -----------------------------------------------------------------------------------


def unscored_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.unscored_loans(scan_loans(spark, tables_dir), cleaned(spark, tables_dir))


def factor_information_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.factor_information_value(cleaned(spark, tables_dir))
