"""Report formatting as column expressions (``format_string`` / ``format_number``, no Python)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed(c: str | Column, decimals: int = 2) -> Column:
    """Fixed decimals; ``-0.0`` prints as ``0.00`` and NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c + F.lit(0.0)))


def signed_percent(c: str | Column, decimals: int = 2) -> Column:
    """``+12.30%`` for positive values, ``-4.05%`` for negative ones and ``0.00%`` for zero.

    The sign is added only when the value is above zero (a plain ``%+f`` would also sign zero).
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.when(c > 0, F.lit("+")).otherwise(F.lit("")), fixed(c, decimals), F.lit("%"))


def percent(c: str | Column, decimals: int = 2) -> Column:
    return F.concat(fixed(c, decimals), F.lit("%"))


def thousands(c: str | Column) -> Column:
    """An integer with comma thousands separators."""
    return F.format_number(F.col(c) if isinstance(c, str) else c, 0)


def money(c: str | Column, currency: str | Column | None = None) -> Column:
    """``$1,234.50``, or ``1,234.50 EUR`` with a currency suffix column."""
    c = F.col(c) if isinstance(c, str) else c
    if currency is None:
        return F.concat(F.lit("$"), F.format_number(c, 2))
    cur = F.col(currency) if isinstance(currency, str) else currency
    return F.concat_ws(" ", F.format_number(c, 2), cur)


def report_columns(stats: DataFrame) -> DataFrame:
    """Instrument statistics as report text: signed return, risk, Sharpe ratio and point count."""
    return stats.select(
        "name",
        signed_percent("ann_return").alias("return_txt"),
        percent("ann_risk").alias("risk_txt"),
        fixed("sharpe").alias("sharpe_txt"),
        thousands("data_points").alias("points_txt"))
