"""Column expressions shared by the jobs and reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(value: str | Column) -> Column:
    """The sum of a double column, the same for any order and partitioning.

    Values are added as decimals, to ten places.  Those of 10^18 or more and
    those that aren't finite are added as they are.
    """
    number = _col(value)
    fits = F.abs(number) < F.lit(1e18)
    exact = F.sum(F.when(fits, number).cast("decimal(28,10)")).cast("double")
    rest = F.sum(F.when(~fits, number))
    return F.when(rest.isNull(), exact).otherwise(rest + F.coalesce(exact, F.lit(0.0)))


def timestamp_literal(text: str) -> Column:
    """A timestamp constant from a date or ISO-8601 string ('2025-01-01',
    '2025-01-01T00:00:00.000Z'), read in the session time zone unless the
    text carries its own offset."""
    return F.lit(text).cast("timestamp")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since the epoch (fractions dropped), as a long."""
    return F.unix_timestamp(_col(ts))


def rounded_minutes(start: str | Column, end: str | Column) -> Column:
    """Duration in minutes between two timestamps: whole epoch seconds of
    ``end`` minus those of ``start``, divided by 60 and rounded half away
    from zero, as a double (so 150 s -> 3.0 and -150 s -> -3.0)."""
    return F.round((epoch_seconds(end) - epoch_seconds(start)) / F.lit(60))


def date_parts(ts: str | Column, prefix: str) -> dict[str, Column]:
    """Year, month and day-of-month columns named ``<prefix>Year`` etc."""
    c = _col(ts)
    return {
        f"{prefix}Year": F.year(c),
        f"{prefix}Month": F.month(c),
        f"{prefix}Day": F.dayofmonth(c),
    }


def coded_label(code: str | Column, value, match: str, otherwise: str) -> Column:
    """``match`` when ``code`` equals ``value``; ``otherwise`` for any other
    value and for NULL (a NULL comparison is not a match)."""
    return F.when(_col(code) == F.lit(value), F.lit(match)).otherwise(F.lit(otherwise))


def normalized_code(c: str | Column) -> Column:
    """Identifier text with surrounding white space removed and upper-cased, so
    that ' ab12 ' and 'AB12' name the same thing."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def all_null(columns: Iterable[str]) -> Column:
    """TRUE when every listed column is NULL."""
    cond = None
    for name in columns:
        term = F.col(name).isNull()
        cond = term if cond is None else cond & term
    return cond if cond is not None else F.lit(True)


def rule_holds(rule: str | Column) -> Column:
    """TRUE only where the rule evaluates to TRUE; NULL counts as a failure."""
    expr = F.expr(rule) if isinstance(rule, str) else rule
    return F.coalesce(expr, F.lit(False))
