"""Column expressions shared by the operators. All are built-in Spark expressions (codegen, JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; the landed feeds use both for a missing value."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def usable(c: str | Column) -> Column:
    """The value when it is a real price: not NULL, not NaN and not 0; otherwise NULL."""
    c = col(c)
    return F.when(~F.isnan(c) & (c != 0), c)


def is_missing(c: str | Column) -> Column:
    """True for NULL or NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def round_half_up(c: str | Column, scale: int) -> Column:
    """Decimal rounding with ties away from zero (Spark's ``round``), e.g. 2.675 -> 2.68."""
    return F.round(col(c), scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no ANSI division error)."""
    return F.try_divide(num, den)


def first_by(value: Column, *order: Column) -> Column:
    """Aggregate: the value of the row that is smallest on ``order`` (lexicographic, nulls first)."""
    return F.min_by(value, F.struct(*order))
