"""Scorecard rules expressed as data and evaluated as Spark columns.

A rule maps one or two input columns to a *level*: an index into the six point
levels of a scorecard (unaccepted, very bad, bad, good, very good, excellent)
or NULL when no case applies.  Keeping rules separate from point values lets
one rule set be priced by any card, and lets callers supply their own rules.

Three rule shapes cover every factor:

* ``BandRule``     a value compared with edges, optionally scaled by a base column
                   (payment against installment, funded against credit limit, counters)
* ``KeywordRule``  the lower-cased value containing one of a list of keywords
* ``SubGradeRule`` a grade letter and a sub-grade ``<letter><1-5>`` looked up in a table

Cases are tried in order and the first match wins, exactly like a SQL
``CASE WHEN`` chain, so rules with gaps keep their gaps (a gap yields the
fallback, which may be NULL).  All comparisons stay in exact decimals.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UNACCEPTED, VERY_BAD, BAD, GOOD, VERY_GOOD, EXCELLENT = range(6)
LEVEL_NAMES = ("unaccepted", "very_bad", "bad", "good", "very_good", "excellent")


def _num(x) -> str:
    """A number as an exact SQL literal (a decimal when it has a fraction)."""
    return str(Decimal(str(x)))


def _level(x: int | None) -> str:
    return "CAST(NULL AS INT)" if x is None else str(int(x))


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Band:
    """``lower (<|<=) value (<|<=) upper``; edges are multiplied by the base column when ``scaled``."""

    level: int | None
    lower: float | None = None
    lower_closed: bool = False
    upper: float | None = None
    upper_closed: bool = True
    scaled: bool = True

    def condition_sql(self, value: str, base: str | None) -> str:
        """The band as a SQL predicate over ``value`` (and ``base`` for scaled edges)."""
        parts = []
        if self.lower is not None:
            edge = f"{_num(self.lower)} * {base}" if (self.scaled and base) else _num(self.lower)
            parts.append(f"{value} {'>=' if self.lower_closed else '>'} {edge}")
        if self.upper is not None:
            edge = f"{_num(self.upper)} * {base}" if (self.scaled and base) else _num(self.upper)
            parts.append(f"{value} {'<=' if self.upper_closed else '<'} {edge}")
        return "(" + " AND ".join(parts) + ")"


def equal_to(level: int | None, x: float) -> Band:
    return Band(level, lower=x, lower_closed=True, upper=x, upper_closed=True, scaled=False)


def between(level: int | None, lo: float, hi: float) -> Band:
    return Band(level, lower=lo, lower_closed=True, upper=hi, upper_closed=True, scaled=False)


def at_least(level: int | None, lo: float) -> Band:
    return Band(level, lower=lo, lower_closed=True, scaled=False)


def above(level: int | None, lo: float) -> Band:
    return Band(level, lower=lo, lower_closed=False, scaled=False)


@dataclass(frozen=True)
class BandRule:
    """Bands over ``value`` (scaled by ``base`` where a band says so); NULL value gives ``null_level``."""

    value: str
    bands: tuple[Band, ...]
    base: str | None = None
    null_level: int | None = None
    fallback: int | None = None

    def inputs(self) -> tuple[str, ...]:
        return (self.value,) + ((self.base,) if self.base else ())

    def level_sql(self) -> str:
        v = _ident(self.value)
        b = _ident(self.base) if self.base else None
        cases = [f"WHEN {v} IS NULL THEN {_level(self.null_level)}"]
        cases += [f"WHEN {band.condition_sql(v, b)} THEN {_level(band.level)}" for band in self.bands]
        return f"CASE {' '.join(cases)} ELSE {_level(self.fallback)} END"

    def level(self) -> Column:
        return F.expr(self.level_sql())


@dataclass(frozen=True)
class KeywordRule:
    """First case whose keyword the lower-cased value contains; NULL value gives ``null_level``."""

    value: str
    cases: tuple[tuple[tuple[str, ...], int | None], ...]
    null_level: int | None = None
    fallback: int | None = None

    def inputs(self) -> tuple[str, ...]:
        return (self.value,)

    def level_sql(self) -> str:
        v = f"lower({_ident(self.value)})"
        cases = [f"WHEN {v} IS NULL THEN {_level(self.null_level)}"]
        for words, lvl in self.cases:
            cond = " OR ".join(f"contains({v}, {_text(w)})" for w in words)
            cases.append(f"WHEN {cond} THEN {_level(lvl)}")
        return f"CASE {' '.join(cases)} ELSE {_level(self.fallback)} END"

    def level(self) -> Column:
        return F.expr(self.level_sql())


@dataclass(frozen=True)
class SubGradeRule:
    """Base level of the grade letter times a factor for the sub-grade digit.

    Applies only when ``sub_grade`` is the grade's own letter followed by a
    digit with a factor (case-sensitive); anything else earns ``fallback``
    with factor 1.
    """

    grade: str
    sub_grade: str
    bases: tuple[tuple[str, int], ...]
    factors: tuple[str, ...]
    fallback: int = UNACCEPTED

    def inputs(self) -> tuple[str, ...]:
        return (self.grade, self.sub_grade)

    def _match_sql(self) -> str:
        g, sg = _ident(self.grade), _ident(self.sub_grade)
        letters = ", ".join(_text(letter) for letter, _ in self.bases)
        digits = ", ".join(_text(str(i + 1)) for i in range(len(self.factors)))
        return (
            f"coalesce({g} IN ({letters}) AND length({sg}) = 2 AND substring({sg}, 1, 1) = {g}"
            f" AND substring({sg}, 2, 1) IN ({digits}), false)"
        )

    def level_sql(self) -> str:
        """Base level of the grade letter (a map lookup), or ``fallback`` when the pair does not match."""
        bases = ", ".join(f"{_text(letter)}, {int(lvl)}" for letter, lvl in self.bases)
        return (
            f"CAST(CASE WHEN {self._match_sql()} THEN try_element_at(map({bases}), {_ident(self.grade)})"
            f" ELSE {_level(self.fallback)} END AS INT)"
        )

    def factor_sql(self) -> str:
        """Factor of the sub-grade digit (an array lookup), or 1 when the pair does not match."""
        factors = ", ".join(f"CAST({_num(f)} AS DECIMAL(5,4))" for f in self.factors)
        digit = f"try_cast(substring({_ident(self.sub_grade)}, 2, 1) AS INT)"
        return (
            f"CASE WHEN {self._match_sql()} THEN try_element_at(array({factors}), {digit})"
            f" ELSE CAST(1 AS DECIMAL(5,4)) END"
        )

    def level(self) -> Column:
        return F.expr(self.level_sql())

    def factor(self) -> Column:
        return F.expr(self.factor_sql())


Rule = BandRule | KeywordRule | SubGradeRule


@dataclass(frozen=True)
class Component:
    """A weighted sum of factor points; NULL if any factor is NULL."""

    name: str
    weight: str
    factors: tuple[str, ...]


@dataclass(frozen=True)
class RuleSet:
    """Factor rules, the components that weight them, and the grade letters, given as data.

    ``grades`` lists the letters from best to worst, one per cut-off of the
    card: a total above a cut-off earns its letter, a total at or below the
    last one earns ``lowest_grade``.  Cut-off values themselves live on the card.
    """

    factors: dict[str, Rule] = field(default_factory=dict)
    components: tuple[Component, ...] = ()
    grades: tuple[str, ...] = ("A", "B", "C", "D", "E")
    lowest_grade: str = "F"

    def inputs(self) -> set[str]:
        out: set[str] = set()
        for r in self.factors.values():
            out.update(r.inputs())
        return out
