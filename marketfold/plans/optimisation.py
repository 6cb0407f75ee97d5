"""Optimisation jobs: scenario solves, default weights, risk profiles, what-if grid and the random
candidate cloud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators import optimize as O
from marketfold.operators import panel as M
from marketfold.operators import portfolio as PF
from marketfold.plans.risk import Panel, build_panel
from marketfold.session import DIMENSION_ROWS, broadcast_bounded, materialize, new_run_dir
from marketfold.sources.csv_io import write_csv
from marketfold.sources.tables import Tables

DEFAULT_FLOOR, DEFAULT_CAP, DEFAULT_RF = 0.01, 0.20, 0.05


def filled_model(spark: SparkSession, t: Tables, p: Panel | None = None) -> O.MomentModel:
    """Batch moments: panel assets, zero-filled mean and covariance."""
    p = build_panel(t) if p is None else p
    names, mu, sigma = M.filled_moments(p.panel, p.dates, p.assets)
    return O.with_markets(spark, names, mu, sigma, t.instruments)


def pairwise_model(spark: SparkSession, t: Tables, p: Panel | None = None) -> O.MomentModel:
    """Dashboard moments: every instrument with a panel return, mean of present returns, pairwise
    covariance with undefined cells as 0."""
    p = build_panel(t) if p is None else p
    names, mu, sigma = M.pairwise_moments(p.panel)
    return O.with_markets(spark, names, mu, sigma, t.instruments)


def _members(names: DataFrame, t: Tables) -> DataFrame:
    """``(name, market)`` for a list of instrument names; a name without instrument row has no market."""
    meta = broadcast_bounded(t.instruments.select("name", "market"), DIMENSION_ROWS)
    return names.join(meta, "name", "left")


def filled_universe(spark: SparkSession, t: Tables, p: Panel | None = None) -> O.Universe:
    """Panel assets with their markets; models of any subset use zero-filled moments (a subset's
    entries equal those of the full model)."""
    p = build_panel(t) if p is None else p

    def build(names: DataFrame | None) -> O.MomentModel:
        assets = p.assets if names is None else p.assets.join(broadcast_bounded(names, DIMENSION_ROWS), "name", "left_semi")
        ns, mu, sigma = M.filled_moments(p.panel, p.dates, assets)
        return O.with_markets(spark, ns, mu, sigma, t.instruments)

    return O.Universe(_members(p.assets.select("name"), t), build)


def pairwise_universe(spark: SparkSession, t: Tables, p: Panel | None = None) -> O.Universe:
    """Instruments with a panel return and their markets; models of any subset use pairwise moments."""
    p = build_panel(t) if p is None else p

    def build(names: DataFrame | None) -> O.MomentModel:
        panel = p.panel if names is None else p.panel.join(broadcast_bounded(names, DIMENSION_ROWS), "name", "left_semi")
        ns, mu, sigma = M.pairwise_moments(panel)
        return O.with_markets(spark, ns, mu, sigma, t.instruments)

    return O.Universe(_members(p.panel.select("name").distinct(), t), build)


def _scenario_solutions(spark: SparkSession, base: str, objective: str) -> DataFrame:
    t = Tables(spark, base)
    sol, _ = O.solve_sized(t.scenarios, filled_universe(spark, t), (objective,))
    return sol.select("scenario_id", "status", "name", "weight")


def max_sharpe_portfolios(spark: SparkSession, base: str) -> DataFrame:
    return _scenario_solutions(spark, base, "max_sharpe")


def min_variance_portfolios(spark: SparkSession, base: str) -> DataFrame:
    return _scenario_solutions(spark, base, "min_variance")


def default_solutions(spark: SparkSession, universe: O.Universe) -> DataFrame:
    """Both objectives over the whole universe at the default floor, cap and rate."""
    problem = O.single_problem(spark, [(0, DEFAULT_FLOOR, DEFAULT_CAP, DEFAULT_RF)])
    sol, _ = O.solve_sized(problem, universe, ("max_sharpe", "min_variance"))
    return sol


def optimal_weights_from(spark: SparkSession, universe: O.Universe) -> DataFrame:
    """Max-Sharpe and minimum-variance weights in percent (2 dp) side by side; an infeasible problem
    gives every instrument ``100 / N`` (without building a model)."""
    names = universe.members.select("name")
    n = names.count()
    sol = default_solutions(spark, universe)
    status = sol.groupBy("objective").agg(F.first("status").alias("status"))
    pct = sol.where(F.col("name").isNotNull()).select("objective", "name", F.round(100 * F.col("weight"), 2).alias("pct"))
    equal = round(100.0 / n, 2) if n else None
    cols = []
    for obj, out in (("max_sharpe", "max_sharpe_wt"), ("min_variance", "min_var_wt")):
        ok = status.where((F.col("objective") == obj) & (F.col("status") == "ok")).count() > 0
        if ok:
            part = pct.where(F.col("objective") == obj).select("name", F.col("pct").alias(out))
        else:
            part = names.select("name", F.lit(equal).cast("double").alias(out))
        cols.append(part)
    return names.join(cols[0], "name", "left").join(cols[1], "name", "left")


def optimal_weights(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return optimal_weights_from(spark, filled_universe(spark, t))


def profile_portfolios(spark: SparkSession, universe: O.Universe,
                       profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Max-Sharpe portfolio per risk profile cap: summary rows and allocation rows (percent). Profiles
    are sized first, and a model is built only if one of them is feasible."""
    probs = profiles.select(F.xxhash64("profile").alias("scenario_id"), "profile",
                            F.lit(None).cast("array<string>").alias("markets"),
                            F.lit(DEFAULT_FLOOR).alias("min_weight"), "max_weight",
                            F.lit(DEFAULT_RF).alias("risk_free"))
    sol, model = O.solve_sized(probs, universe, ("max_sharpe",))
    sol = sol.where(F.col("status") == "ok")
    sol = sol.join(probs.select("scenario_id", "profile"), "scenario_id")
    metrics = O.weight_metrics(sol.select("profile", "name", "weight"), model, ["profile"], DEFAULT_RF)
    holdings = (sol.groupBy("profile")
                .agg(F.count_if(F.round(100 * F.col("weight"), 2) > 0.5).alias("holdings")))
    summary = metrics.join(holdings, "profile").select(
        "profile", F.round(100 * F.col("ret"), 2).alias("ret_pct"), F.round(100 * F.col("risk"), 2).alias("risk_pct"),
        F.round("sharpe", 4).alias("sharpe"), "holdings")
    allocation = sol.select("profile", "name", F.round(100 * F.col("weight"), 2).alias("weight"))
    return summary, allocation


def risk_profile_portfolios(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    summary, _ = profile_portfolios(spark, filled_universe(spark, t), t.risk_profiles)
    return summary


def what_if_grid(spark: SparkSession, base: str) -> DataFrame:
    """Both objectives for every scenario on pairwise dashboard moments, with each universe's
    covariance made positive semi-definite first (``psd_fixed`` tells when that changed it)."""
    t = Tables(spark, base)
    sol, _ = O.solve_sized(t.scenarios, pairwise_universe(spark, t), ("max_sharpe", "min_variance"), fix_psd=True)
    return sol


def candidate_portfolios(spark: SparkSession, base: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Random long-only portfolios over the panel assets, scored on the return panel (no covariance
    matrix, so the number of assets is not capped)."""
    p = build_panel(Tables(spark, base))
    return O.panel_candidates(p.panel, p.dates, p.assets, n, seed)


def frontier_summary(spark: SparkSession, base: str) -> DataFrame:
    return O.frontier_summary(candidate_portfolios(spark, base))


def frontier_extremes(spark: SparkSession, base: str) -> DataFrame:
    return O.frontier_extremes(candidate_portfolios(spark, base))


def market_scoped_optimisation(spark: SparkSession, base: str, markets: list[str] | None = None,
                               cap: float = DEFAULT_CAP, risk_free: float = DEFAULT_RF) -> DataFrame:
    """The dashboard optimiser for one market selection (by default that of the latest saved scenario
    with a selection): instruments, returns and moments restricted to those markets, both objectives
    solved, each with its return, risk and Sharpe ratio. Rows ``(objective, name, weight_pct, ret_pct,
    risk_pct, sharpe)``."""
    t = Tables(spark, base)
    if markets is None:
        latest = (t.scenarios.where(F.col("markets").isNotNull())
                  .orderBy(F.desc("created_at"), F.desc("scenario_id")).select("markets").first())
        markets = list(latest["markets"]) if latest else None
    problem = O.single_problem(spark, [(0, DEFAULT_FLOOR, cap, risk_free)], markets)
    sol, model = O.solve_sized(problem, pairwise_universe(spark, t), ("max_sharpe", "min_variance"), fix_psd=True)
    ok = sol.where(F.col("status") == "ok")
    metrics = O.weight_metrics(ok.select("objective", "name", "weight"), model, ["objective"], risk_free)
    return (sol.join(metrics, "objective", "left")
            .select("objective", "status", "name", F.round(100 * F.col("weight"), 2).alias("weight_pct"),
                    F.round(100 * F.col("ret"), 2).alias("ret_pct"), F.round(100 * F.col("risk"), 2).alias("risk_pct"),
                    F.round("sharpe", 4).alias("sharpe")))


def portfolio_optimization_run(spark: SparkSession, base: str, candidates: int = 10_000) -> DataFrame:
    """The batch optimisation run. Writes the default weights, the allocation of each risk profile
    (``portfolios/profile=<name>``) and the candidate cloud; returns one summary row per portfolio built (kind, return and risk in
    percent, Sharpe ratio, holdings above 0.5%)."""
    t = Tables(spark, base)
    p = build_panel(t)
    universe = filled_universe(spark, t, p)
    run = new_run_dir(spark, "optimisation")
    weights = optimal_weights_from(spark, universe).persist()
    write_csv(weights, f"{run}/optimal_weights.csv")
    summary, allocation = profile_portfolios(spark, universe, t.risk_profiles)
    allocation = allocation.persist()
    # One allocation file per risk profile, largest weight first, in a single partitioned write.
    (allocation.select("profile", F.col("name").alias("stock"), "weight")
     .repartition("profile").sortWithinPartitions("profile", F.desc("weight"), "stock")
     .write.mode("overwrite").partitionBy("profile").option("header", True).option("escape", '"')
     .csv(f"{run}/portfolios"))
    cands = O.panel_candidates(p.panel, p.dates, p.assets, candidates)
    write_csv(cands, f"{run}/efficient_frontier.csv")
    long_w = weights.select("name", F.col("max_sharpe_wt").alias("max_sharpe"), F.col("min_var_wt").alias("min_variance"))
    default = long_w.unpivot("name", ["max_sharpe", "min_variance"], "portfolio", "pct").select(
        "portfolio", "name", (F.col("pct") / 100.0).alias("weight"))
    ids = default.select("portfolio").distinct().select("portfolio", F.xxhash64("portfolio").alias("portfolio_id"))
    dm = (PF.weight_set_metrics(default.join(ids, "portfolio").select("portfolio_id", "name", F.col("weight").alias("w")),
                                p.panel, p.dates, p.assets, risk_free=DEFAULT_RF)
          .join(ids, "portfolio_id").drop("portfolio_id"))
    dh = default.groupBy("portfolio").agg(F.count_if(F.col("weight") * 100 > 0.5).alias("holdings"))
    default_summary = dm.join(dh, "portfolio").select(
        "portfolio", F.round(100 * F.col("ret"), 2).alias("ret_pct"), F.round(100 * F.col("risk"), 2).alias("risk_pct"),
        F.round("sharpe", 4).alias("sharpe"), "holdings")
    out = default_summary.unionByName(summary.withColumnRenamed("profile", "portfolio"))
    result = materialize(out, "optimisation_summary")
    weights.unpersist()
    allocation.unpersist()
    return result
