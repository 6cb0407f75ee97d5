"""Out-of-sample back-test: each month's weights come from earlier returns only.

The panel of a month holds the earlier dates that enough instruments share. More instruments list over time and
the bar rises with them, so a date enters the panel the month after it and leaves it once, for good. Counts and
sums per month are therefore running totals of what enters and leaves: the history is read once, not once a month.

A floor of 1% rules out every universe above 100 instruments. Only smaller ones need a model, and a task
holds one of those; larger universes are held in equal parts, whose risk comes from sums by date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.operators import solver
from marketfold.operators.panel import ASSET_COVERAGE, DATE_COVERAGE
from marketfold.operators.returns import PERIODS_PER_YEAR, RISK_FREE
from marketfold.session import LOOKUP_ROWS, broadcast_bounded, materialize, require_bounded, to_pandas

MIN_WEIGHT = 0.01
MIN_DATES = 252

WEIGHTS = "month int, max_weight double, status string, past_sharpe double, name string, weight double"


@dataclass
class PanelCalendar:
    """Months with returns, as first days; and the dates with the numbers of the months in whose panel they
    are, ``enter <= month < leave``."""

    months: list[dt.date]
    dates: pd.DataFrame

    def in_panel(self, month: int) -> pd.Series:
        return (self.dates["enter"] <= month) & (month < self.dates["leave"])


def panel_calendar(returns: DataFrame) -> PanelCalendar:
    """Which dates are in the panel of which month. Works on one row per trading day."""
    by_date = returns.groupBy("date").agg(F.count(F.lit(1)).alias("stocks"))
    require_bounded(by_date, LOOKUP_ROWS, "list of trading days")
    dates = to_pandas(by_date).sort_values("date", ignore_index=True)
    listed = to_pandas(returns.groupBy("name").agg(F.min("date").alias("date")).groupBy("date").agg(F.count(F.lit(1)).alias("n")))
    month = lambda d: pd.to_datetime(d).dt.to_period("M")
    own = month(dates["date"])
    months = own.drop_duplicates().to_list()
    known = np.array([listed["n"][month(listed["date"]) < m].sum() for m in months])
    needed = np.floor(DATE_COVERAGE * known)  # never falls
    dates["enter"] = own.map({m: i + 1 for i, m in enumerate(months)}).astype("int32") if months else []
    dates["leave"] = np.maximum(np.searchsorted(needed, dates["stocks"], side="right"), dates["enter"]).astype("int32")
    return PanelCalendar([m.start_time.date() for m in months], dates)


def running(changes: DataFrame, key: str, change: Column, months: int) -> DataFrame:
    """``key``, ``month`` and ``value`` for every month, from changes ``(key, month)`` that last until the next."""
    by_month = Window.partitionBy(key).orderBy("month")
    steps = (changes.groupBy(key, "month").agg(F.sum(change).alias("change"))
             .select(key, "month", F.sum("change").over(by_month).alias("value"), F.lead("month", 1, months).over(by_month).alias("until")))
    return steps.where("until > month").select(key, F.explode(F.sequence("month", F.col("until") - 1)).alias("month"), "value")


def enter_and_leave(enter: Column | str, leave: Column | str, value: Column) -> Column:
    """Two changes for each row: its value from one month on, and its opposite from another."""
    change = lambda month, v: F.struct((F.col(month) if isinstance(month, str) else month).alias("month"), v.alias("value"))
    return F.inline(F.array(change(enter, value), change(leave, -value)))


def _solve(calendar: PanelCalendar, floor: float, risk_free: float):
    """Weights of one month and cap, from the histories of its assets."""
    def solve(key: tuple, assets: pd.DataFrame) -> pd.DataFrame:
        month, cap = int(key[0]), float(key[1])
        days = calendar.dates["date"][calendar.in_panel(month)]
        place = {d: i for i, d in enumerate(days)}
        assets = assets.sort_values("name", ignore_index=True)
        panel = np.zeros((len(days), len(assets)))
        for i, history in enumerate(assets["history"]):
            for point in history:
                if (at := place.get(point["date"])) is not None:
                    panel[at, i] = point["daily_return"]
        mu, sigma = panel.mean(axis=0), np.atleast_2d(np.cov(panel, rowvar=False))
        best = solver.max_sharpe(mu, sigma, floor, cap, risk_free, PERIODS_PER_YEAR)
        status, weights = ("ok", best.weights) if best.status == "ok" else ("equal_weight", np.full(len(assets), 1 / len(assets)))
        ratio = solver.sharpe(weights, mu, sigma, risk_free, PERIODS_PER_YEAR)
        return pd.DataFrame({"month": month, "max_weight": cap, "status": status, "past_sharpe": ratio if np.isfinite(ratio) else None,
                             "name": assets["name"], "weight": weights})
    return solve


def _equal_parts(returns: DataFrame, assets: DataFrame, dates: DataFrame, sizes: DataFrame, months: int, risk_free: float) -> DataFrame:
    """``month`` and ``past_sharpe`` of holding all assets of a month in equal parts."""
    # Months in a row in which a name is an asset.
    run = F.col("month") - F.row_number().over(Window.partitionBy("name").orderBy("month"))
    runs = assets.withColumn("run", run).groupBy("name", "run").agg(F.min("month").alias("first"), (F.max("month") + 1).alias("end"))
    held = (returns.join(broadcast_bounded(dates), "date").join(runs, "name")
            .withColumns({"first": F.greatest("first", "enter"), "end": F.least("end", "leave")}).where("first < end"))
    sums = running(held.select("date", enter_and_leave("first", "end", F.col("daily_return"))), "date", F.col("value"), months)
    part, t, year = F.col("value") / F.col("n"), F.col("t"), float(PERIODS_PER_YEAR)
    figures = sums.join(F.broadcast(sizes), "month").groupBy("month", "t").agg(F.sum(part).alias("s"), F.sum(part * part).alias("ss"))
    variance = (F.col("ss") - F.col("s") * F.col("s") / t) / (t - 1)
    return figures.select("month", F.when(variance > 0, (year * F.col("s") / t - risk_free) / F.sqrt(year * variance)).alias("past_sharpe"))


def walk_forward_weights(returns: DataFrame, caps: list[float], floor: float = MIN_WEIGHT, risk_free: float = RISK_FREE,
                         min_dates: int = MIN_DATES) -> tuple[DataFrame, PanelCalendar]:
    """Weights for every cap and every month that has at least ``min_dates`` panel dates before it.

    They have the best Sharpe ratio on the earlier returns of the month's assets (``status`` ok), or are
    equal where no weights keep the floor and the cap. ``month`` counts in the calendar, which is returned too.
    """
    spark, calendar = returns.sparkSession, panel_calendar(returns)
    last = len(calendar.months)
    dates = spark.createDataFrame([(d.date, int(d.enter), int(d.leave)) for d in calendar.dates.itertuples() if d.enter < min(d.leave, last)],
                                  "date date, enter int, leave int")
    days = [int(calendar.in_panel(m).sum()) for m in range(last)]
    months = spark.createDataFrame([(m, t, int(np.floor(ASSET_COVERAGE * t))) for m, t in enumerate(days) if t >= min_dates],
                                   "month int, t int, needed int")
    present = returns.join(F.broadcast(dates), "date").select("name", enter_and_leave("enter", "leave", F.lit(1)))
    assets = materialize(running(present, "name", F.col("value"), last).join(F.broadcast(months), "month")
                         .where("value > 0 and value >= needed").select("month", "name"), "walk-forward-assets")
    sizes = materialize(assets.groupBy("month").agg(F.count(F.lit(1)).alias("n")).join(months, "month"), "walk-forward-sizes")
    fits = F.col("n") * floor <= 1 + solver.FEAS_TOL
    limits = F.explode(F.array(*(F.lit(float(c)) for c in caps)).cast("array<double>")).alias("max_weight")

    small = assets.join(F.broadcast(sizes.where(fits).select("month")), "month")
    histories = (returns.join(small.select("name").distinct(), "name", "left_semi").groupBy("name")
                 .agg(F.collect_list(F.struct("date", "daily_return")).alias("history")))
    solved = small.join(histories, "name").select("*", limits).groupBy("month", "max_weight").applyInPandas(_solve(calendar, floor, risk_free), WEIGHTS)

    large = assets.join(F.broadcast(sizes.where(~fits).select("month", "n")), "month")
    ratios = _equal_parts(returns, large.select("month", "name"), dates, sizes, last, risk_free)
    equal = large.join(F.broadcast(ratios), "month").select("month", limits, F.lit("equal_weight").alias("status"), "past_sharpe", "name",
                                                            (1 / F.col("n")).alias("weight"))
    return materialize(solved.unionByName(equal), "walk-forward-weights"), calendar


def held_through_month(weights: DataFrame, returns: DataFrame, calendar: PanelCalendar) -> DataFrame:
    """One row per cap and month: ``month`` as its first day, ``status``, ``past_sharpe`` and ``month_return``, the
    compounded return of the weights over the month's dates. A missing return counts as 0."""
    months = returns.sparkSession.createDataFrame(list(enumerate(calendar.months)), "month int, first_day date")
    dated = returns.select("name", "date", "daily_return", F.trunc("date", "month").alias("first_day")).join(F.broadcast(months), "first_day")
    daily = (weights.join(dated, ["name", "month"]).groupBy("month", "max_weight", "date")
             .agg(F.sum(F.col("weight") * F.col("daily_return")).alias("r")))
    grown = daily.groupBy("month", "max_weight").agg((F.product(1 + F.col("r")) - 1).alias("month_return"))
    return (weights.groupBy("month", "max_weight").agg(F.first("status").alias("status"), F.first("past_sharpe").alias("past_sharpe"))
            .join(grown, ["month", "max_weight"], "left").join(F.broadcast(months), "month")
            .select(F.col("first_day").alias("month"), "max_weight", "status", "past_sharpe", F.coalesce("month_return", F.lit(0.0)).alias("month_return")))
