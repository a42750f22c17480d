"""Scoring variants and back-tests of the scorecard.

Per-card scoring reads the chosen ``scorecards`` row as parameters (the table
holds a handful of cards, unique by ``card_id``).  Comparing every card does
not rescore every loan once per card: loans are first counted per signature
of factor levels, a set bounded by the rules' finite outcomes, and only those
counts are priced by each card.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditflow.functions.rules import GOOD, Band, RuleSet, SubGradeRule
from creditflow.operators.ranking import roc_auc
from creditflow.operators.scorecard import (
    FACTORS,
    STANDARD_CARD,
    STANDARD_RULES,
    Scorecard,
    add_component,
    add_factor_points,
    as_double,
    weighted,
)
from creditflow.plans import lending as L

GRADE_ORDER = ("A", "B", "C", "D", "E", "F")


def read_scorecards(spark: SparkSession, path: str) -> list[Scorecard]:
    """All cards of a ``scorecards`` table, ordered by ``card_id`` (a small parameter table)."""
    return [Scorecard.from_row(r) for r in spark.read.parquet(path).orderBy("card_id").collect()]


def read_scorecard(spark: SparkSession, path: str, card_id: int) -> Scorecard:
    rows = spark.read.parquet(path).where(F.col("card_id") == card_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"card_id {card_id} must name exactly one scorecard, found {len(rows)}")
    return Scorecard.from_row(rows[0])


def default_history_points(t: L.Cleaned) -> DataFrame:
    rows = t.trusted_delinquencies.select("member_id", "delinq_2yrs").join(
        t.trusted_public_records.select("member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"),
        "member_id",
    )
    comp = STANDARD_RULES.components[1]
    pts = add_component(add_factor_points(rows, factors=comp.factors), comp)
    return pts.select("member_id", *comp.factors, F.col(comp.name).cast("double").alias(comp.name))


def financial_health_points(t: L.Cleaned) -> DataFrame:
    rows = L.join_members(
        t, t.loans.select("loan_id", "member_id", "loan_status", "funded_amnt"), t.trusted_members.select(*L.MEMBER_INPUTS)
    )
    comp = STANDARD_RULES.components[2]
    pts = add_component(add_factor_points(rows, factors=comp.factors), comp)
    return pts.select(
        "loan_id", "member_id", "loan_rated_pts", "home_pts", "credit_rated_pts",
        F.col("grade_pts").cast("double").alias("grade_pts"),
        F.col(comp.name).cast("double").alias(comp.name),
    )


def score_custom_card(t: L.Cleaned, card: Scorecard) -> DataFrame:
    """``loan_scores`` priced with a card's own point levels and cut-offs."""
    scores = L.loan_scores(t, STANDARD_RULES, card)
    return scores.select(F.lit(card.card_id).cast("long").alias("card_id"), "*")


def level_signatures(t: L.Cleaned, rules: RuleSet = STANDARD_RULES) -> DataFrame:
    """Scored rows counted per combination of factor levels (and sub-grade factor)."""
    pairs = L.loans_with_repayments(t.loans, t.repayments)
    rows = L.join_members(t, pairs, L.member_dimension(t), with_repayments=True)
    sig = {f"lvl_{n}": r.level() for n, r in rules.factors.items()}
    extra = {f"mul_{n}": r.factor() for n, r in rules.factors.items() if isinstance(r, SubGradeRule)}
    return rows.select(*[v.alias(k) for k, v in {**sig, **extra}.items()]).groupBy(*sig, *extra).agg(
        F.count(F.lit(1)).alias("n")
    )


def card_grade(card: Scorecard, rules: RuleSet = STANDARD_RULES) -> Column:
    """The grade ``card`` gives a row of level signatures (``lvl_*`` and ``mul_*`` columns)."""
    pts = {}
    for n, r in rules.factors.items():
        p = card.points(F.col(f"lvl_{n}"))
        pts[n] = p * F.col(f"mul_{n}") if isinstance(r, SubGradeRule) else p
    total = None
    for c in rules.components:
        w = weighted(c, pts)
        total = w if total is None else total + w
    return card.grade(total, rules.grades, rules.lowest_grade)


def score_all_cards(t: L.Cleaned, cards: list[Scorecard]) -> DataFrame:
    """Grade mix of the scored loans under every card: rows and share per (card, grade).

    Each signature row carries one (card, grade) entry per card and is
    exploded once, so every card is priced in a single pass over the
    signatures.
    """
    sigs = level_signatures(t)
    per_card = F.array(
        *[
            F.struct(
                F.lit(c.card_id).cast("long").alias("card_id"),
                F.lit(c.name).alias("card_name"),
                card_grade(c).alias("loan_final_grade"),
            )
            for c in cards
        ]
    )
    graded = sigs.select(F.explode(per_card).alias("c"), "n").select("c.*", "n")
    per_grade = graded.groupBy("card_id", "card_name", "loan_final_grade").agg(F.sum("n").cast("long").alias("rows"))
    card_total = F.sum("rows").over(Window.partitionBy("card_id"))
    return per_grade.withColumn("share", F.col("rows") / card_total).select(
        "card_id", "card_name", "loan_final_grade", "rows", "share"
    )


def loan_score_factors(t: L.Cleaned) -> DataFrame:
    """The ten factor points behind every loan score, with its components, total and grade."""
    s = L.scored_rows(t)
    comps = [c.name for c in STANDARD_RULES.components]
    return as_double(
        s.select("loan_id", "member_id", *FACTORS, *comps, "total_loan_score", "loan_final_grade"),
        ["grade_pts", *comps, "total_loan_score"],
    )


def null_score_reasons(t: L.Cleaned) -> DataFrame:
    """How many scored rows have each factor NULL, plus rows with a NULL total."""
    s = L.scored_rows(t)
    names = list(FACTORS) + ["total_loan_score"]
    counts = s.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n in names])
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) AS (factor, null_rows)").select(
        "factor", F.col("null_rows").cast("long")
    )


def grade_distribution(scores: DataFrame) -> DataFrame:
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy())  # over one row for each grade
    return scores.groupBy("loan_final_grade").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("total_loan_score").alias("avg_score")
    ).select("loan_final_grade", "rows", share.alias("share"), "avg_score")


def member_score_summary(scores: DataFrame) -> DataFrame:
    return scores.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("total_loan_score").alias("min_score"),
        F.max("total_loan_score").alias("max_score"),
        F.avg("total_loan_score").alias("avg_score"),
        F.max("loan_final_grade").alias("worst_grade"),
        F.count_if(F.col("total_loan_score").isNull()).alias("null_scores"),
    )


def grade_vs_assigned_grade(t: L.Cleaned) -> DataFrame:
    s = L.scored_rows(t)
    return s.groupBy(F.col("grade").alias("assigned_grade"), "loan_final_grade").agg(
        F.count(F.lit(1)).alias("rows")
    )


def bad_rate_by_grade(t: L.Cleaned) -> DataFrame:
    s = L.scored_rows(t)
    return (
        s.groupBy("loan_final_grade")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(L.is_bad_status()).alias("bad_rows"))
        .withColumn("bad_rate", F.col("bad_rows") / F.col("rows"))
    )


def score_auc(t: L.Cleaned) -> DataFrame:
    s = L.scored_rows(t).withColumn("total_loan_score", F.col("total_loan_score").cast("double"))
    return roc_auc(s, "total_loan_score", L.is_bad_status())


def score_quantiles_by_grade(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the total per grade (rank error 1/accuracy)."""
    q = F.percentile_approx("total_loan_score", [0.1, 0.5, 0.9], accuracy)
    return (
        scores.where(F.col("loan_final_grade").isNotNull())
        .groupBy("loan_final_grade")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "loan_final_grade", "rows",
            F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
        )
    )


DEFAULT_CUTOFF = datetime(2019, 4, 1, tzinfo=timezone.utc)


def _worst_grade_per_key(scores: DataFrame, side: str) -> DataFrame:
    """Worst grade per (loan_id, member_id): F worst among letters, a NULL grade worse still."""
    rank = F.coalesce(F.array_position(F.array(*[F.lit(g) for g in GRADE_ORDER]), F.col("loan_final_grade")), F.lit(7))
    return scores.groupBy("loan_id", "member_id").agg(F.max(rank).alias(f"{side}_rank"))


def grade_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Grade movement per scored key between two score tables ('none' where a side has no row)."""
    b = _worst_grade_per_key(before, "before")
    a = _worst_grade_per_key(after, "after")
    joined = b.join(a, ["loan_id", "member_id"], "full_outer")
    letters = F.array(*[F.lit(g) for g in GRADE_ORDER])

    def label(c):
        return F.when(F.col(c).isNull(), F.lit("none")).when(F.col(c) <= 6, F.element_at(letters, F.col(c).cast("int")))

    return joined.groupBy(label("before_rank").alias("grade_before"), label("after_rank").alias("grade_after")).agg(
        F.count(F.lit(1)).alias("loans")
    )


def loan_score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per (loan_id, member_id) scored in either table: both scores and grades, and how the grade moved.

    Of several rows for a pair the lowest score counts, and no score is lower than any.
    """

    def lowest(scores: DataFrame, side: str) -> DataFrame:
        row = F.struct(F.col("total_loan_score").alias("score"), F.col("loan_final_grade").alias("grade"))
        return scores.groupBy("loan_id", "member_id").agg(F.min(row).alias(side))

    def grade(side: str):
        return F.when(F.col(side).isNull(), F.lit("none")).otherwise(F.col(f"{side}.grade"))

    def rank(side: str):
        return F.coalesce(F.array_position(F.array(*[F.lit(g) for g in GRADE_ORDER]), F.col(f"{side}.grade")), F.lit(len(GRADE_ORDER) + 1))

    change = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("after").isNull(), "gone")
        .when(rank("before") == rank("after"), "same")
        .when(rank("after") < rank("before"), "better")
        .otherwise("worse")
    )
    return lowest(before, "before").join(lowest(after, "after"), ["loan_id", "member_id"], "full_outer").select(
        "loan_id", "member_id", F.col("before.score").alias("score_before"), F.col("after.score").alias("score_after"),
        grade("before").alias("grade_before"), grade("after").alias("grade_after"), change.alias("change"))


def landed_before(scans: tuple[DataFrame, ...], cutoff: datetime) -> tuple[DataFrame, ...]:
    ts = F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))
    return tuple(s.where(F.col("received_at") < ts) for s in scans)


def score_with_rule_set(t: L.Cleaned, rules: RuleSet, card: Scorecard = STANDARD_CARD) -> DataFrame:
    """``loan_scores`` with caller-supplied rules: bands, keywords, fallbacks, weights and grade letters."""
    s = L.scored_rows(t, rules, card)
    comps = [c.name for c in rules.components]
    return as_double(s.select("loan_id", "member_id", *comps, "total_loan_score", "loan_final_grade"),
                     comps + ["total_loan_score"])



def exact_payment_rules() -> RuleSet:
    """The standard rules with the last-payment gap closed: paying exactly the installment earns 'good'.

    In the standard rules a payment equal to the installment falls through
    every band and earns the unaccepted level; this rule set is an example of
    a caller-supplied policy that prices it instead.
    """
    last = STANDARD_RULES.factors["last_payment_pts"]
    bands = last.bands[:2] + (Band(GOOD, lower=1, lower_closed=True, upper=1, upper_closed=True),) + last.bands[2:]
    factors = dict(STANDARD_RULES.factors)
    factors["last_payment_pts"] = replace(last, bands=bands)
    return replace(STANDARD_RULES, factors=factors)
