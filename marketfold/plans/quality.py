"""Refresh checks and summaries, and the dashboard views served per saved scenario."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators import optimize as O
from marketfold.operators import portfolio as PF
from marketfold.operators import prices as P
from marketfold.operators import quotes as Q
from marketfold.operators import sentiment as S
from marketfold.plans import common
from marketfold.plans.optimisation import (DEFAULT_CAP, DEFAULT_FLOOR, DEFAULT_RF, filled_universe,
                                           pairwise_universe)
from marketfold.plans.risk import build_panel
from marketfold.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _rule(df_value: DataFrame, rule: str, threshold: int, at_least: bool) -> DataFrame:
    passed = F.col("value") >= threshold if at_least else F.col("value") <= threshold
    return df_value.select(F.lit(rule).alias("rule"), F.col("value").cast("long").alias("value"),
                           F.lit(threshold).cast("long").alias("threshold"), passed.alias("passed"))


def health_checks(spark: SparkSession, base: str) -> DataFrame:
    """One row per data-quality rule of a refresh, with its measured value and whether it passed:
    quotes landed, at most five resolved quotes without a price, stored prices present, and at
    least ten instruments in the optimiser's panel. The caller decides whether a failure stops."""
    t = Tables(spark, base)
    quotes = t.quotes.agg(F.count(F.lit(1)).alias("value"))
    missing = Q.quote_log(t.quotes, t.instruments).agg(F.count_if(F.col("price").isNull()).alias("value"))
    stored = common.backfilled(t).agg(F.count(F.lit(1)).alias("value"))
    panel = build_panel(t).assets.agg(F.count(F.lit(1)).alias("value"))
    return (_rule(quotes, "quotes_present", 1, True)
            .unionByName(_rule(missing, "missing_prices", 5, False))
            .unionByName(_rule(stored, "prices_present", 1, True))
            .unionByName(_rule(panel, "panel_stocks", 10, True)))


def refresh_run_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """One row per refresh: quotes landed, bars in the run's look-back window, and the default
    max-Sharpe portfolio's return and risk (percent, 2 dp) and Sharpe ratio (4 dp)."""
    t = Tables(spark, base)
    problem = O.single_problem(spark, [(0, DEFAULT_FLOOR, DEFAULT_CAP, DEFAULT_RF)])
    sol, model = O.solve_sized(problem, filled_universe(spark, t), ("max_sharpe",))
    sol = sol.where(F.col("status") == "ok")
    metrics = O.weight_metrics(sol.select("objective", "name", "weight"), model, ["objective"], DEFAULT_RF)
    quotes = t.quotes.select(F.count(F.lit(1))).scalar()
    bars = P.bars_in_window(t.bars, as_of=as_of, days=days).select(F.count(F.lit(1))).scalar()
    one = spark.range(1).select(F.lit(as_of).alias("run_date"), quotes.alias("quotes_fetched"),
                                bars.alias("bars_fetched"))
    m = metrics.select(F.round(100 * F.col("ret"), 2).alias("ret_pct"), F.round(100 * F.col("risk"), 2).alias("risk_pct"),
                       F.round("sharpe", 4).alias("sharpe"))
    return one.select("*", m.select("ret_pct").scalar().alias("ret_pct"),
                      m.select("risk_pct").scalar().alias("risk_pct"), m.select("sharpe").scalar().alias("sharpe"))


def _in_markets(market: F.Column, markets: F.Column) -> F.Column:
    return markets.isNull() | F.array_contains(markets, market)


def dashboard_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Every dashboard view for each saved scenario, one row per scenario.

    - overview: the latest saved portfolio of the scenario's profile, scored with statistics of the
      selected markets only (other holdings add no return and take the default risk);
    - optimiser: the max-Sharpe portfolio of the selected markets on pairwise moments, with the
      scenario's cap and rate;
    - back-test: that saved portfolio's compounded return over the panel, and the benchmark's;
    - quotes: instruments quoted, rising and falling in the selected markets;
    - sentiment: the overall market mood score.
    """
    t = Tables(spark, base)
    scen = t.scenarios.select("scenario_id", "investment", F.initcap("profile").alias("profile_key"),
                              "max_weight", "risk_free", "markets", "min_weight")
    saved = (t.holdings.where(F.col("profile").isNotNull())
             .select(F.initcap("profile").alias("profile_key"), "portfolio_id", "saved_at")
             .groupBy("profile_key").agg(F.max_by("portfolio_id", F.struct("saved_at", "portfolio_id")).alias("portfolio_id")))
    chosen = scen.join(saved, "profile_key", "left")

    rets = common.returns(t)
    stats = common.statistics(t, rets)
    holdings = PF.summed_weights(t.holdings)
    rows = chosen.select("scenario_id", "portfolio_id", "markets", "investment").join(holdings, "portfolio_id")
    contrib = (rows.join(stats.select("name", "market", "ann_return", "ann_risk"), "name", "left")
               .select("scenario_id", "investment", "name", "weight_pct",
                       F.when(_in_markets(F.col("market"), F.col("markets")), F.col("ann_return")).alias("ann_return"),
                       F.when(_in_markets(F.col("market"), F.col("markets")), F.col("ann_risk")).alias("ann_risk"))
               .withColumn("contrib", F.col("weight_pct") / 100.0 * F.col("ann_return"))
               .withColumnRenamed("scenario_id", "portfolio_id"))
    overview = PF.portfolio_overview(contrib, 1.0).withColumnRenamed("portfolio_id", "scenario_id")
    invest = chosen.select("scenario_id", "investment")
    overview = overview.join(invest, "scenario_id").select(
        "scenario_id", "top_holding", "exp_return", (F.col("exp_return") * F.col("investment") / 100.0).alias("gain"),
        "risk_proxy", "sharpe_proxy")

    p = build_panel(t)
    sol, model = O.solve_sized(scen, pairwise_universe(spark, t, p), ("max_sharpe",), fix_psd=True)
    sol = sol.where(F.col("status") == "ok")
    rf = scen.select("scenario_id", "risk_free")
    opt = O.weight_metrics(sol.select("scenario_id", "name", "weight"), model, ["scenario_id"], 0.0).join(rf, "scenario_id")
    opt = opt.select("scenario_id", F.round(100 * F.col("ret"), 2).alias("opt_ret_pct"),
                     F.round(100 * F.col("risk"), 2).alias("opt_risk_pct"),
                     F.when(F.col("risk") > 0, F.round((F.col("ret") - F.col("risk_free")) / F.col("risk"), 4)).alias("opt_sharpe"))

    picked = chosen.select("portfolio_id").where(F.col("portfolio_id").isNotNull()).distinct()
    weights = PF.backtest_weights(t.holdings.join(picked, "portfolio_id", "left_semi"), p.panel)
    bt = PF.portfolio_backtest(weights, p.panel, p.dates)
    growth = bt.groupBy("portfolio_id").agg((100.0 * (F.product(1.0 + F.col("port_return")) - 1.0)).alias("backtest_pct"))
    bench = p.panel.groupBy("date").agg(F.sum("daily_return").alias("s"))
    n = p.panel.select(F.countDistinct("name")).scalar()
    bench_pct = bench.agg((100.0 * (F.product(1.0 + F.col("s") / n) - 1.0)).alias("b")).scalar()

    board = Q.quote_board(Q.quote_log(t.quotes, t.instruments))
    per_market = board.groupBy("market").agg(
        F.count(F.lit(1)).alias("stocks"), F.count_if(F.col("change_pct") > 0).alias("gainers"),
        F.count_if(F.col("change_pct") < 0).alias("losers"))
    picked_markets = scen.select("scenario_id", F.explode_outer(F.array_distinct("markets")).alias("market"),
                                 F.col("markets").isNull().alias("all_markets"))
    all_totals = per_market.agg(*[F.sum(c).alias(c) for c in ("stocks", "gainers", "losers")])
    some = picked_markets.where(~F.col("all_markets")).join(per_market, "market").groupBy("scenario_id").agg(
        *[F.sum(c).alias(c) for c in ("stocks", "gainers", "losers")])
    every = picked_markets.where(F.col("all_markets")).select(
        "scenario_id", *[all_totals.select(c).scalar().alias(c) for c in ("stocks", "gainers", "losers")])
    quotes = some.unionByName(every)

    recent = S.recent_articles(t.articles, t.instruments)
    from marketfold.plans.sentiment import recent_scores

    mood = S.market_mood(S.stock_sentiment(t.instruments, recent, recent_scores(t, recent)))

    out = (scen.select("scenario_id", "investment", "profile_key", "max_weight", "risk_free", "markets")
           .join(chosen.select("scenario_id", "portfolio_id"), "scenario_id", "left")
           .join(overview, "scenario_id", "left")
           .join(opt, "scenario_id", "left")
           .join(growth, "portfolio_id", "left")
           .join(quotes, "scenario_id", "left"))
    return out.select(
        "scenario_id", "investment", F.col("profile_key").alias("profile"), "max_weight", "risk_free", "markets",
        "portfolio_id", "top_holding", "exp_return", "gain", "risk_proxy", "sharpe_proxy",
        "opt_ret_pct", "opt_risk_pct", "opt_sharpe", "backtest_pct", bench_pct.alias("benchmark_pct"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(f"quoted_{c}") for c in ("stocks", "gainers", "losers")],
        mood.select("mean_score").scalar().alias("mood_score"), mood.select("mood").scalar().alias("mood"))
