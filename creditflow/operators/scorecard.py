"""Scorecards: point levels and grade cut-offs applied to a rule set.

``Scorecard`` holds the six point levels and five cut-offs of one card;
``score`` adds the ten factor points, the weighted components, the total and
the letter grade to a DataFrame in one projection.  Points, weights and totals
stay exact decimals until the grade is assigned; output columns are cast to
double only at the end.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.rules import (
    BAD,
    EXCELLENT,
    GOOD,
    UNACCEPTED,
    VERY_BAD,
    VERY_GOOD,
    Band,
    BandRule,
    Component,
    KeywordRule,
    RuleSet,
    SubGradeRule,
    above,
    at_least,
    between,
    equal_to,
)


@dataclass(frozen=True)
class Scorecard:
    """Six point levels (unaccepted .. excellent) and grade cut-offs (A, B, C, D, E)."""

    name: str
    levels: tuple[int, int, int, int, int, int]
    cutoffs: tuple[int, int, int, int, int]
    card_id: int | None = None

    @classmethod
    def from_row(cls, row) -> Scorecard:
        """Build a card from a ``scorecards`` row (a ``Row`` or a mapping)."""
        r = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            name=r["card_name"],
            levels=(
                r["unaccepted_pts"],
                r["very_bad_pts"],
                r["bad_pts"],
                r["good_pts"],
                r["very_good_pts"],
                r["excellent_pts"],
            ),
            cutoffs=(r["cut_a"], r["cut_b"], r["cut_c"], r["cut_d"], r["cut_e"]),
            card_id=r["card_id"],
        )

    def points_sql(self, level_sql: str) -> str:
        """Point value of a level code as SQL (an array lookup); NULL level gives NULL points."""
        return f"CAST(get(array({', '.join(str(int(v)) for v in self.levels)}), {level_sql}) AS INT)"

    def points(self, level: Column | str) -> Column:
        """Point value of a level code column or SQL expression."""
        if isinstance(level, str):
            return F.expr(self.points_sql(level))
        return F.get(F.array(*[F.lit(v) for v in self.levels]), level).cast("int")

    def grade(self, total: Column, letters: Iterable[str] = ("A", "B", "C", "D", "E"), lowest: str = "F") -> Column:
        """Letter for an exact total: above a cut-off earns its letter; NULL stays NULL, never the lowest."""
        chain = None
        for letter, cut in zip(letters, self.cutoffs):
            cond = total > F.lit(cut)
            chain = F.when(cond, F.lit(letter)) if chain is None else chain.when(cond, F.lit(letter))
        return chain.when(total.isNotNull(), F.lit(lowest))


# The standard card: point levels 0/100/250/500/650/800, cut-offs 2500/2000/1500/1000/750.
STANDARD_CARD = Scorecard(name="standard", levels=(0, 100, 250, 500, 650, 800), cutoffs=(2500, 2000, 1500, 1000, 750))


def _counter_rule(column: str) -> BandRule:
    """Public records, bankruptcies and inquiries: 0 best, 1-2 bad, 3+ or missing very bad, negative undefined."""
    return BandRule(
        column,
        bands=(equal_to(EXCELLENT, 0), between(BAD, 1, 2), at_least(VERY_BAD, 3)),
        null_level=VERY_BAD,
        fallback=None,
    )


# The lending policy's ten factors, three weighted components and grade letters.
STANDARD_RULES = RuleSet(
    factors={
        # Last payment p against the installment i.
        "last_payment_pts": BandRule(
            "last_payment_amount",
            base="monthly_installment",
            bands=(
                Band(VERY_BAD, upper=0.5, upper_closed=True),
                Band(BAD, upper=1, upper_closed=False),
                Band(VERY_GOOD, lower=1, lower_closed=False, upper=1.5, upper_closed=True),
                Band(EXCELLENT, lower=1.5, lower_closed=False),
            ),
            null_level=UNACCEPTED,
            fallback=UNACCEPTED,
        ),
        # Total repaid t against the funded amount f.
        "total_payments_pts": BandRule(
            "total_payment_received",
            base="funded_amnt",
            bands=(
                Band(VERY_GOOD, lower=0.5, lower_closed=False),
                Band(GOOD, upper=0.5, upper_closed=False),
                equal_to(UNACCEPTED, 0),
            ),
            null_level=UNACCEPTED,
            fallback=None,
        ),
        "delinq_pts": BandRule(
            "delinq_2yrs",
            bands=(equal_to(EXCELLENT, 0), between(BAD, 1, 2), between(VERY_BAD, 3, 5), above(UNACCEPTED, 5)),
            null_level=UNACCEPTED,
            fallback=None,
        ),
        "public_rec_pts": _counter_rule("pub_rec"),
        "public_record_bankruptcies_pts": _counter_rule("pub_rec_bankruptcies"),
        "public_inq_last6_mths_pts": _counter_rule("inq_last_6mths"),
        "loan_rated_pts": KeywordRule(
            "loan_status",
            cases=(
                (("fully paid",), EXCELLENT),
                (("current",), GOOD),
                (("in grace period",), BAD),
                (("late (16-30 days)", "late (31-120 days)"), VERY_BAD),
            ),
            null_level=UNACCEPTED,
            fallback=UNACCEPTED,
        ),
        "home_pts": KeywordRule(
            "home_ownership",
            cases=((("own",), EXCELLENT), (("rent",), GOOD), (("mortgage",), BAD), (("any",), VERY_BAD)),
            null_level=VERY_BAD,
            fallback=None,
        ),
        # Funded amount f against the total high credit limit L (multiplied, so L = 0 is safe).
        "credit_rated_pts": BandRule(
            "funded_amnt",
            base="total_high_credit_limit",
            bands=(
                Band(EXCELLENT, upper=0.1),
                Band(VERY_GOOD, upper=0.2),
                Band(GOOD, upper=0.3),
                Band(BAD, upper=0.5),
                Band(VERY_BAD, upper=0.7),
            ),
            null_level=UNACCEPTED,
            fallback=UNACCEPTED,
        ),
        # Sub-grade bases A..E and factors for sub-grades 1..5.
        "grade_pts": SubGradeRule(
            "grade",
            "sub_grade",
            bases=(("A", EXCELLENT), ("B", VERY_GOOD), ("C", GOOD), ("D", BAD), ("E", VERY_BAD)),
            factors=("1", "0.95", "0.90", "0.85", "0.80"),
        ),
    },
    components=(
        Component("payment_history_pts", "0.20", ("last_payment_pts", "total_payments_pts")),
        Component(
            "defaulter_history_pts",
            "0.45",
            ("delinq_pts", "public_rec_pts", "public_record_bankruptcies_pts", "public_inq_last6_mths_pts"),
        ),
        Component(
            "financial_health_pts", "0.35", ("loan_rated_pts", "home_pts", "credit_rated_pts", "grade_pts")
        ),
    ),
)

FACTORS = tuple(STANDARD_RULES.factors)
COMPONENTS = tuple(c.name for c in STANDARD_RULES.components)


def factor_points(rule, card: Scorecard) -> Column:
    """Points of one factor under ``card``: int, or decimal for a sub-grade rule (one SQL expression)."""
    pts = card.points_sql(rule.level_sql())
    if isinstance(rule, SubGradeRule):
        return F.expr(f"{pts} * {rule.factor_sql()}")
    return F.expr(pts)


def weighted(component: Component, points: dict[str, Column]) -> Column:
    total = None
    for f in component.factors:
        total = points[f] if total is None else total + points[f]
    return F.lit(Decimal(component.weight)) * total


def add_factor_points(df: DataFrame, rules: RuleSet = STANDARD_RULES, card: Scorecard = STANDARD_CARD,
                      factors: Iterable[str] | None = None) -> DataFrame:
    """Add the points of the chosen factors (all by default) as columns named after them."""
    names = list(factors) if factors is not None else list(rules.factors)
    return df.withColumns({n: factor_points(rules.factors[n], card) for n in names})


def add_component(df: DataFrame, component: Component) -> DataFrame:
    return df.withColumn(component.name, weighted(component, {f: F.col(f) for f in component.factors}))


def score(df: DataFrame, rules: RuleSet = STANDARD_RULES, card: Scorecard = STANDARD_CARD) -> DataFrame:
    """Add factor points, weighted components, ``total_loan_score`` and ``loan_final_grade``.

    Built as two projections (points, then weighted sums), so the plan is
    analysed once.  Totals are exact decimals when graded; NULL in any factor
    makes its component, the total and the grade NULL.
    """
    with_points = df.select("*", *[factor_points(r, card).alias(n) for n, r in rules.factors.items()])
    comps = [weighted(c, {f: F.col(f) for f in c.factors}).alias(c.name) for c in rules.components]
    total = None
    for c in rules.components:
        w = weighted(c, {f: F.col(f) for f in c.factors})
        total = w if total is None else total + w
    return with_points.select(
        "*", *comps, total.alias("total_loan_score"),
        card.grade(total, rules.grades, rules.lowest_grade).alias("loan_final_grade"),
    )


SCORE_COLUMNS = ("payment_history_pts", "defaulter_history_pts", "financial_health_pts", "total_loan_score")


def as_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in columns})
