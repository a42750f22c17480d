"""Parsers that turn delivered text into typed values.

All parsers are built from Spark built-ins and never raise: a value that does
not fit becomes NULL, so a bad field never fails a job or drops a row.  They
behave the same with ANSI mode on or off because every cast is a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, and nothing after it, not even a line end.
PLAIN_DECIMAL = r"(?s)^[+-]?[0-9]+([.][0-9]+)?(?!.)"

# English three-letter month and four-digit year, exact case, as in 'Aug-2015'.
MONTH_YEAR = r"(?s)^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}(?!.)"

MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def plain_number_sql(column: str, cast: str) -> str:
    """SQL: the trimmed text of ``column`` cast to ``cast`` when it is a plain decimal, else NULL."""
    t = f"trim({_ident(column)})"
    return f"CASE WHEN {t} RLIKE '{PLAIN_DECIMAL}' THEN try_cast({t} AS {cast}) END"


def plain_number_text(c: str | Column) -> Column:
    """The value with surrounding spaces removed, or NULL unless it is a plain decimal."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t)


def parse_money(c: str | Column) -> Column:
    """Money text to cents, rounded half up; anything else ('n/a', '13.56%', '') gives NULL."""
    if isinstance(c, str):
        return F.expr(plain_number_sql(c, MONEY_TYPE))
    return plain_number_text(c).try_cast(MONEY_TYPE)


def parse_counter(c: str | Column) -> Column:
    """Counter text such as '2.0', '2.7' or '-1.0' to double; anything else gives NULL."""
    if isinstance(c, str):
        return F.expr(plain_number_sql(c, "double"))
    return plain_number_text(c).try_cast("double")


def truncate_to_int(c: str | Column) -> Column:
    """Truncate toward zero to int (2.7 -> 2, -1.5 -> -1); NULL or out of range gives NULL."""
    return _col(c).try_cast("int")


def digits_to_int(c: str | Column) -> Column:
    """Delete every non-digit and read the rest as int: '10+ years' 10, '1.5 years' 15, 'n/a' NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def month_start(c: str | Column) -> Column:
    """'Aug-2015' to the date 2015-08-01; other text (any other case included) gives NULL."""
    col = _col(c)
    return F.when(col.rlike(MONTH_YEAR), F.try_to_date(col, "MMM-yyyy"))


def is_numeric_zero(c: str | Column) -> Column:
    """True when the text, without surrounding spaces, reads as a number equal to zero ('0', '0.0')."""
    return F.coalesce(plain_number_text(c).try_cast("double") == F.lit(0.0), F.lit(False))


def term_years(c: str | Column) -> Column:
    """' 36 months' -> 3: drop ' months', read the number, divide by 12, truncate; else NULL."""
    number = plain_number_text(F.regexp_replace(_col(c), " months", "")).try_cast("double")
    return truncate_to_int(number / F.lit(12.0))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
