"""Jobs over saved portfolios (the ``holdings`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators import panel as M
from marketfold.operators import portfolio as PF
from marketfold.operators import walk_forward as WF
from marketfold.plans import common
from marketfold.plans.risk import build_panel
from marketfold.session import LOOKUP_ROWS, new_run_dir, require_bounded
from marketfold.sources.tables import Tables


def allocation_others(spark: SparkSession, base: str) -> DataFrame:
    return PF.allocation_others(Tables(spark, base).holdings)


def allocation_table(spark: SparkSession, base: str, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    return PF.allocation_table(Tables(spark, base).holdings, threshold, inclusive)


def position_amounts(spark: SparkSession, base: str, investment: float = PF.INVESTMENT) -> DataFrame:
    return PF.position_amounts(Tables(spark, base).holdings, investment)


def top_holdings(spark: SparkSession, base: str) -> DataFrame:
    return PF.top_holdings(Tables(spark, base).holdings, 5)


def exposure_by_group(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return PF.exposure(t.holdings, t.instruments)


def holding_contributions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return PF.holding_contributions(t.holdings, common.statistics(t))


def portfolio_overview(spark: SparkSession, base: str, investment: float = PF.INVESTMENT) -> DataFrame:
    t = Tables(spark, base)
    return PF.portfolio_overview(PF.holding_contributions(t.holdings, common.statistics(t)), investment)


def portfolio_metrics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    p = build_panel(t)
    return PF.panel_metrics(t.holdings, p.panel, p.dates, p.assets)


def portfolio_backtest(spark: SparkSession, base: str, whole: bool = False) -> DataFrame:
    """Daily in-sample return of every saved portfolio on every panel date."""
    t = Tables(spark, base)
    p = build_panel(t)
    daily = PF.backtest_blocked(PF.backtest_weights(t.holdings, p.panel), p.panel, whole=whole)
    return daily.withColumnRenamed("value", "port_return")


def portfolio_drawdowns(spark: SparkSession, base: str) -> DataFrame:
    """Largest loss from a peak of every back-tested portfolio, with the dates of peak, trough and recovery."""
    return PF.drawdowns(portfolio_backtest(spark, base, whole=True))


def cumulative_returns(spark: SparkSession, base: str) -> DataFrame:
    """Compounded return in percent of every back-tested portfolio and of the equal-weight benchmark."""
    t = Tables(spark, base)
    p = build_panel(t)
    bench = M.equal_weight_benchmark(p.panel).withColumn("series", F.lit("benchmark"))
    held = PF.backtest_blocked(PF.backtest_weights(t.holdings, p.panel), p.panel, whole=True)
    held = PF.cumulative(held, "portfolio_id", "value").withColumn("series", F.col("portfolio_id").cast("string"))
    return held.select("series", "date", "cum_return_pct").unionByName(PF.cumulative(bench, "series", "bench_return"))


def walk_forward_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every risk profile through time: each month holds weights optimised on earlier returns only. The weights are
    written as a table, by profile."""
    t = Tables(spark, base)
    profiles = t.risk_profiles.select("profile", "max_weight")
    require_bounded(profiles, LOOKUP_ROWS, "risk profiles")
    caps = sorted(r.max_weight for r in profiles.select("max_weight").distinct().collect())
    returns = common.returns(t)
    weights, calendar = WF.walk_forward_weights(returns, caps)
    held = WF.held_through_month(weights, returns, calendar)
    first_days = spark.createDataFrame(list(enumerate(calendar.months)), "number int, month date")
    (weights.withColumnRenamed("month", "number").join(F.broadcast(first_days), "number").join(F.broadcast(profiles), "max_weight")
     .select("profile", "month", "name", "weight").write.partitionBy("profile").parquet(new_run_dir(spark, "walk_forward") + "/weights"))
    return held.join(F.broadcast(profiles), "max_weight").select("profile", "month", "status", "past_sharpe", "month_return")
