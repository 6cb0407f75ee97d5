"""Derived tables shared by the jobs: stored prices, dollar closes and returns, all lazy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketfold.operators import prices as P
from marketfold.operators import returns as R
from marketfold.session import materialize
from marketfold.sources.tables import Tables


def stored(t: Tables) -> DataFrame:
    """Prices a first-write-wins load of all landed bars stores, whatever their dates."""
    return P.stored_prices(t.bars, t.instruments)


def backfilled(t: Tables) -> DataFrame:
    """Prices that a history load of the default date range stores."""
    return P.stored_prices(t.bars, t.instruments, P.DEFAULT_START, P.DEFAULT_END)


def usd(t: Tables) -> DataFrame:
    return R.usd_closes(stored(t), t.instruments, t.fx_rates)


def returns(t: Tables) -> DataFrame:
    """Daily returns per instrument from stored prices in US dollars, materialised once per call
    because the panel, statistics and portfolio jobs read them several times."""
    return materialize(R.daily_returns(usd(t)))


def statistics(t: Tables, rets: DataFrame | None = None) -> DataFrame:
    return R.stock_statistics(returns(t) if rets is None else rets, t.instruments)
