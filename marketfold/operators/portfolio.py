"""Saved portfolios: allocation reports, exposures, overview cards, risk metrics and back-tests.

Portfolios are long tables ``(portfolio_id, name, weight_pct)``. Per-portfolio work is keyed on
``portfolio_id`` (bounded by the number of holdings of one portfolio), and anything that needs the
covariance matrix uses a dense, size-checked moments model broadcast to the tasks, so scoring P
portfolios costs one pass over the holdings instead of a P x N x N join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.operators.panel import dense_returns, name_index, packed_returns
from marketfold.session import DIMENSION_ROWS, broadcast_bounded, materialize

OTHERS = "Others"
INVESTMENT = 100_000
RISK_FREE = 0.05
PERIODS_PER_YEAR = 252
# Risk assumed for a holding with no statistics in the overview's risk proxy, in percent.
MISSING_RISK_PCT = 15.0


def distinct_holdings(holdings: DataFrame) -> DataFrame:
    """Holdings with exact repeated rows counted once."""
    return holdings.distinct()


def summed_weights(holdings: DataFrame) -> DataFrame:
    """One row per (portfolio, name): distinct holdings with the weights of a repeated name added."""
    return (distinct_holdings(holdings).groupBy("portfolio_id", "name")
            .agg(F.sum("weight_pct").alias("weight_pct")))


def allocation_others(holdings: DataFrame, min_pct: float = 2.0) -> DataFrame:
    """Chart rows: each holding of at least ``min_pct`` percent by name, the rest folded into one
    ``Others`` row (rounded to 2 dp) that appears only when its sum is above 0."""
    w = summed_weights(holdings)
    big = w.where(F.col("weight_pct") >= min_pct).select(
        "portfolio_id", F.col("name").alias("label"), F.col("weight_pct").alias("weight"))
    rest = (w.where(F.col("weight_pct") < min_pct).groupBy("portfolio_id")
            .agg(F.sum("weight_pct").alias("weight"))
            .where(F.col("weight") > 0)
            .select("portfolio_id", F.lit(OTHERS).alias("label"), F.round("weight", 2).alias("weight")))
    return big.unionByName(rest)


def _ranked(df: DataFrame, limit: int | None = None) -> DataFrame:
    w = Window.partitionBy("portfolio_id").orderBy(F.desc("weight_pct"), F.asc("name"))
    out = df.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        out = out.where(F.col("rank") <= limit)
    return out.select("portfolio_id", "rank", "name", "weight_pct")


def allocation_table(holdings: DataFrame, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Holdings above ``threshold`` percent (at or above when ``inclusive``), ranked largest first
    within each portfolio, ties by name."""
    h = distinct_holdings(holdings)
    keep = F.col("weight_pct") >= threshold if inclusive else F.col("weight_pct") > threshold
    return _ranked(h.where(keep))


def top_holdings(holdings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest holdings of each portfolio (a ``WindowGroupLimit``: each task keeps ``k`` rows
    per portfolio before the shuffle)."""
    return _ranked(distinct_holdings(holdings), k)


def position_amounts(holdings: DataFrame, investment: float = INVESTMENT, min_pct: float = 1.0) -> DataFrame:
    """Money per holding of at least ``min_pct`` percent: ``round(weight_pct / 100 * investment, 2)``."""
    h = distinct_holdings(holdings).where(F.col("weight_pct") >= min_pct)
    return h.select("portfolio_id", "name", "weight_pct",
                    F.round(F.col("weight_pct") / 100.0 * F.lit(float(investment)), 2).alias("amount"))


def exposure(holdings: DataFrame, instruments: DataFrame) -> DataFrame:
    """Weight summed by market and by sector per portfolio, in one scan and one aggregate.

    Holdings with no exactly matching instrument are left out, and for sectors also NULL sectors.
    """
    meta = broadcast_bounded(instruments.select("name", "market", "sector"), DIMENSION_ROWS)
    h = distinct_holdings(holdings).join(meta, "name", "inner")
    groups = F.explode(F.array(
        F.struct(F.lit("market").alias("dimension"), F.col("market").alias("value")),
        F.struct(F.lit("sector").alias("dimension"), F.col("sector").alias("value"))))
    return (h.select("portfolio_id", "weight_pct", groups.alias("g"))
            .where(F.col("g.value").isNotNull())
            .groupBy("portfolio_id", F.col("g.dimension").alias("dimension"), F.col("g.value").alias("value"))
            .agg(F.sum("weight_pct").alias("weight")))


def holding_contributions(holdings: DataFrame, stats: DataFrame) -> DataFrame:
    """Each distinct holding with its instrument's annual return and risk (percent) and its
    contribution ``weight_pct / 100 * ann_return`` to the portfolio's expected return."""
    s = broadcast_bounded(stats.select("name", "ann_return", "ann_risk"), DIMENSION_ROWS)
    return (distinct_holdings(holdings).select("portfolio_id", "name", "weight_pct")
            .join(s, "name", "left")
            .select("portfolio_id", "name", "weight_pct", "ann_return", "ann_risk",
                    (F.col("weight_pct") / 100.0 * F.col("ann_return")).alias("contrib")))


def portfolio_overview(contrib: DataFrame, investment: float = INVESTMENT) -> DataFrame:
    """Overview card per portfolio from its holding contributions.

    ``risk_proxy = Σ (w/100)² · ann_risk`` (a missing risk counts 15) and
    ``sharpe_proxy = (exp_return - 5) / risk_proxy``: the dashboard's quick figures, kept as they are
    and named as proxies because they are not a portfolio standard deviation or Sharpe ratio.
    """
    w = F.col("weight_pct")
    agg = contrib.groupBy("portfolio_id").agg(
        F.sum(w).alias("total_weight"),
        F.min_by("name", F.struct((-w).alias("w"), F.col("name").alias("n"))).alias("top_holding"),
        F.count_if(w >= 2).alias("holdings_2pct"),
        F.coalesce(F.sum("contrib"), F.lit(0.0)).alias("exp_return"),
        F.sum((w / 100.0) * (w / 100.0) * F.coalesce("ann_risk", F.lit(MISSING_RISK_PCT))).alias("risk_proxy"))
    return agg.select(
        "portfolio_id", "total_weight", "top_holding", "holdings_2pct", "exp_return",
        (F.lit(float(investment)) * F.col("exp_return") / 100.0).alias("gain"),
        "risk_proxy",
        F.when(F.col("risk_proxy") > 0, (F.col("exp_return") - 5.0) / F.col("risk_proxy"))
        .otherwise(F.lit(0.0)).alias("sharpe_proxy"))


# ---------------------------------------------------------------------------------------------
# Metrics from a dense moments model


METRICS_SCHEMA = T.StructType([
    T.StructField("portfolio_id", T.LongType()), T.StructField("ret", T.DoubleType()),
    T.StructField("risk", T.DoubleType()), T.StructField("sharpe", T.DoubleType()),
])


def _metrics_fn(mu: np.ndarray, sigma: np.ndarray, periods: int, risk_free: float):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            rows = np.repeat(np.arange(len(pdf)), pdf["idx"].map(len).to_numpy())
            cols = np.concatenate(pdf["idx"].to_numpy()).astype(np.int64)
            vals = np.concatenate(pdf["w"].to_numpy()).astype(float)
            wmat = np.zeros((len(pdf), len(mu)))
            np.add.at(wmat, (rows, cols), vals)
            ret = periods * (wmat @ mu)
            var = np.einsum("ij,ij->i", wmat @ sigma, wmat)
            risk = np.sqrt(np.maximum(periods * var, 0.0))
            with np.errstate(divide="ignore", invalid="ignore"):
                sharpe = np.where(risk > 0, (ret - risk_free) / risk, 0.0)
            yield pd.DataFrame({"portfolio_id": pdf["portfolio_id"].to_numpy(), "ret": ret,
                                "risk": risk, "sharpe": sharpe})
    return score


def portfolio_metrics(holdings: DataFrame, names: list[str], mu: np.ndarray, sigma: np.ndarray,
                      periods: int = PERIODS_PER_YEAR, risk_free: float = RISK_FREE) -> DataFrame:
    """Annualised return, risk and Sharpe ratio of every portfolio: ``ret = periods · wᵀμ``,
    ``risk = sqrt(periods · wᵀΣw)``, ``sharpe = (ret - rf) / risk`` (0 unless risk > 0).

    Weights are fractions of the summed distinct holdings; holdings outside ``names`` are dropped,
    without renormalising. Each portfolio's weights travel as one array row (bounded by the
    universe), and tasks score Arrow batches of portfolios against the broadcast ``μ`` and ``Σ``.
    """
    spark = holdings.sparkSession
    index = spark.createDataFrame(list(enumerate(names)), "idx int, name string")
    w = (summed_weights(holdings).join(F.broadcast(index), "name", "inner")
         .groupBy("portfolio_id").agg(
             F.collect_list("idx").alias("idx"),
             F.collect_list(F.col("weight_pct") / 100.0).alias("w")))
    return w.mapInPandas(_metrics_fn(np.asarray(mu, float), np.asarray(sigma, float), periods, risk_free),
                         METRICS_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Back-test


def backtest_weights(holdings: DataFrame, panel: DataFrame) -> DataFrame:
    """Summed distinct holdings restricted to instruments with a panel return, rescaled to sum to 1
    per portfolio. Portfolios left with nothing drop out."""
    in_panel = broadcast_bounded(panel.select("name").distinct(), DIMENSION_ROWS)
    w = summed_weights(holdings).join(in_panel, "name", "left_semi")
    total = F.sum("weight_pct").over(Window.partitionBy("portfolio_id"))
    return (w.select("portfolio_id", "name", F.try_divide(F.col("weight_pct"), total).alias("w"))
            .where(F.col("w").isNotNull()))


def portfolio_backtest(weights: DataFrame, panel: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily return of each portfolio on every panel date, ``Σ w · r`` with a missing return as 0.

    In-sample, rebalanced daily at no cost. Holdings join the panel on name (AQE splits a hot
    instrument's partition). Each portfolio's row set is completed to every panel date by exploding
    the sorted date list, a scalar subquery over one row per trading day.
    """
    contrib = (weights.join(panel.select("name", "date", "daily_return"), "name")
               .groupBy("portfolio_id", "date").agg(F.sum(F.col("w") * F.col("daily_return")).alias("r")))
    day_list = dates.agg(F.sort_array(F.collect_list("date"))).scalar()
    all_days = weights.select("portfolio_id").distinct().select("portfolio_id", F.explode(day_list).alias("date"))
    return (all_days.join(contrib, ["portfolio_id", "date"], "left")
            .select("portfolio_id", "date", F.coalesce("r", F.lit(0.0)).alias("port_return")))


def drawdowns(series: DataFrame) -> DataFrame:
    """The largest loss from a peak of each portfolio's ``port_return`` series, with its dates.

    A portfolio starts at value 1, which counts as its first peak and has no date. Ties go to the
    earliest trough. The windows share one partitioning by portfolio, whose rows are its trading days.
    """
    days = Window.partitionBy("portfolio_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("portfolio_id")
    valued = series.select("portfolio_id", "date", F.product(1.0 + F.col("port_return")).over(days).alias("value"))
    peaked = valued.withColumn("peak", F.greatest(F.lit(1.0), F.max("value").over(days)))
    low = F.struct((1 - F.col("value") / F.col("peak")).alias("loss"), (-F.unix_date("date")).alias("back"), "date", "peak")
    rows = peaked.withColumn("low", F.max(low).over(whole))
    fell, before = F.col("low.loss") > 0, F.col("date") <= F.col("low.date")
    at_peak = F.col("value") >= F.col("low.peak")
    return rows.groupBy("portfolio_id").agg(
        (100.0 * F.max("low.loss")).alias("max_drawdown_pct"),
        F.min(F.when(fell & before & at_peak & (F.col("low.peak") > 1), F.col("date"))).alias("peak_date"),
        F.min(F.when(fell, F.col("low.date"))).alias("trough_date"),
        F.min(F.when(fell & ~before & at_peak, F.col("date"))).alias("recovery_date"))


def cumulative(series: DataFrame, key: str, value: str) -> DataFrame:
    """Running compounded return in percent, ``100 · (Π(1 + r) - 1)`` over each series' dates.

    ``product`` over a running frame survives a -100% day (a log-sum would not).
    """
    w = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return series.select(key, "date", (100.0 * (F.product(1.0 + F.col(value)).over(w) - 1.0)).alias("cum_return_pct"))


BACKTEST_SCHEMA = "portfolio_id long, day array<int>, value array<double>"
TOTALS_SCHEMA = "portfolio_id long, s1 double, s2 double"


# Products of a weight and a return that one task of the back-test adds up, and those that it holds at a
# time; panel cells (dates x instruments) that it holds.
TASK_PRODUCTS = 200_000_000
BATCH_PRODUCTS = 1_000_000
TASK_PANEL_CELLS = 4_000_000
# Daily returns that one task sorts where a portfolio's history is needed as a whole.
TASK_SERIES_ROWS = 2_000_000


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Daily returns of one batch of portfolios on one chunk of dates, a few portfolios at a time: their ids, the
    days, and ``Σ w · r`` with a line for each portfolio, holes as 0. Rows with ``days`` are an instrument's returns,
    the others a portfolio's holdings, which gather the returns of their instruments."""
    rows = pa.Table.from_batches(batches)
    is_held = rows.column("days").is_null()
    held, priced = rows.filter(is_held).combine_chunks(), rows.filter(pc.invert(is_held))
    if not len(held) or not len(priced):
        return
    days, returns = dense_returns(priced)
    returns = np.vstack([np.nan_to_num(returns, nan=0.0, posinf=np.inf, neginf=-np.inf), np.zeros((1, len(days)))])
    instruments, holding = priced.column("instrument").to_numpy(), pc.list_flatten(held.column("instruments")).to_numpy()
    line = np.full(max(instruments.max(), holding.max()) + 2, len(priced))  # the last place is that of unknown instruments, -1
    line[instruments] = np.arange(len(priced))
    w = pc.list_flatten(held.column("weights")).to_numpy()
    ends = np.cumsum(pc.list_value_length(held.column("instruments")).to_numpy())
    starts = np.concatenate([[0], ends[:-1]])
    part = starts * len(days) // BATCH_PRODUCTS
    for at in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(part)) + 1):
        begin, end = starts[at[0]], ends[at[-1]]
        sums = np.add.reduceat(returns[line[holding[begin:end]]] * w[begin:end, None], starts[at] - begin, axis=0)
        yield held.column("portfolio_id").combine_chunks().slice(at[0], len(at)), days, sums


def _block_returns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The daily returns of ``_products``, with a row for each portfolio."""
    for portfolios, days, sums in _products(batches):
        ends = pa.array(np.arange(len(sums) + 1, dtype=np.int32) * len(days))
        yield pa.RecordBatch.from_arrays([portfolios, pa.ListArray.from_arrays(ends, pa.array(np.tile(days, len(sums)).astype(np.int32))),
                                          pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))], ["portfolio_id", "day", "value"])


def _block_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each portfolio's daily returns of ``_products``, and that of their squares."""
    for portfolios, _, sums in _products(batches):
        yield pa.RecordBatch.from_arrays([portfolios, pa.array(sums.sum(axis=1)), pa.array((sums * sums).sum(axis=1))], ["portfolio_id", "s1", "s2"])


def blocked_layout(weight_rows: int, panel_rows: int, n_dates: int, n_names: int, task_products: int = TASK_PRODUCTS,
                   chunk_cells: int = TASK_PANEL_CELLS) -> tuple[int, int]:
    """``(batches, chunks)`` of the back-test: portfolios and dates are split so that a task stays within
    its bounds. Each weight is copied once per chunk and each return once per batch; of the splits with
    enough tasks, this one copies the fewest rows."""
    tasks = max(1, math.ceil(weight_rows * n_dates / task_products))
    balanced = math.sqrt(tasks * panel_rows / max(weight_rows, 1))
    chunks = max(1, min(n_dates, max(round(balanced), math.ceil(n_dates * n_names / chunk_cells))))
    return math.ceil(tasks / chunks), chunks


def packed_weights(weights: DataFrame, instruments: DataFrame) -> DataFrame:
    """A row for each portfolio, with the numbers of its ``instruments`` (-1 for one without a number) and their ``weights``."""
    numbered = weights.join(broadcast_bounded(instruments, DIMENSION_ROWS), "name", "left")
    held = F.collect_list(F.struct(F.coalesce("idx", F.lit(-1)).cast("int").alias("i"), F.col("w").cast("double").alias("w")))
    return (numbered.groupBy(F.col("portfolio_id").cast("long").alias("portfolio_id")).agg(held.alias("held"))
            .select("portfolio_id", F.col("held.i").alias("instruments"), F.col("held.w").alias("weights")))


def _dealt(weights: DataFrame, panel: DataFrame, task_products: int, chunk_cells: int) -> tuple[GroupedData, int]:
    """The groups of the blocked back-test, and how many daily returns come out of them."""
    seen = panel.agg(F.count("*").alias("rows"), F.approx_count_distinct("date").alias("dates")).first()
    instruments = materialize(name_index(panel), "instrument-numbers")
    packed = materialize(packed_weights(weights, instruments), "packed-weights")
    held = packed.agg(F.coalesce(F.sum(F.size("weights")), F.lit(0)).alias("rows"), F.count("*").alias("portfolios")).first()
    batches, chunks = blocked_layout(held["rows"], seen["rows"], seen["dates"], instruments.count(), task_products, chunk_cells)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    w = packed.select("*", F.pmod(F.xxhash64("portfolio_id"), F.lit(batches)).alias("batch"), every(chunks).alias("chunk"))
    r = (packed_returns(panel, F.pmod(F.xxhash64("date"), F.lit(chunks)).alias("chunk"))
         .join(broadcast_bounded(instruments, DIMENSION_ROWS), "name")
         .select(F.col("idx").cast("int").alias("instrument"), "chunk", "days", "returns", every(batches).alias("batch")))
    # Few bytes go into a group and many rows come out, so groups must not be put together by their size.
    dealt = w.unionByName(r, allowMissingColumns=True).repartition(max(1, 2 * batches * chunks), "batch", "chunk")
    return dealt.groupBy("batch", "chunk"), held["portfolios"] * seen["dates"]


def backtest_blocked(weights: DataFrame, panel: DataFrame, task_products: int = TASK_PRODUCTS,
                     chunk_cells: int = TASK_PANEL_CELLS, whole: bool = False) -> DataFrame:
    """The back-test ``W · Rᵀ`` as a blocked product.

    Portfolios are hashed into batches and panel dates into chunks (``blocked_layout``); each batch's
    weights meet each chunk's returns in one task. A portfolio's weights travel as one row, and so do an
    instrument's returns in a chunk, with numbers for names.
    Shuffle volume is holdings x chunks plus panel rows x batches, instead of holdings x dates for a join
    on the instrument; as a task adds up many products piece by piece, both are few. Output rows
    ``(portfolio_id, date, value)`` cover every date of the panel.

    With ``whole``, all rows of a portfolio are in one partition, as windows over its history need. Its returns
    in a chunk travel there as one row, not day by day.
    """
    groups, rows = _dealt(weights, panel, task_products, chunk_cells)
    out = groups.applyInArrow(_block_returns, BACKTEST_SCHEMA)
    if whole:
        out = out.repartition(math.ceil(rows / TASK_SERIES_ROWS) or 1, "portfolio_id")
    daily = out.select("portfolio_id", F.inline(F.arrays_zip("day", "value")))
    return daily.select("portfolio_id", F.date_from_unix_date("day").alias("date"), "value")


def backtest_totals(weights: DataFrame, panel: DataFrame, task_products: int = TASK_PRODUCTS,
                    chunk_cells: int = TASK_PANEL_CELLS) -> DataFrame:
    """Per portfolio, the sum ``s1`` of the daily returns of ``backtest_blocked`` and the sum ``s2`` of their squares.
    They are added up where they arise."""
    groups, _ = _dealt(weights, panel, task_products, chunk_cells)
    return groups.applyInArrow(_block_totals, TOTALS_SCHEMA).groupBy("portfolio_id").agg(F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))


def panel_metrics(holdings: DataFrame, panel: DataFrame, dates: DataFrame, assets: DataFrame,
                  periods: int = PERIODS_PER_YEAR, risk_free: float = RISK_FREE) -> DataFrame:
    """The numbers of ``portfolio_metrics`` on zero-filled panel moments, without forming ``Σ``.

    With holes as 0, ``wᵀμ`` is the mean and ``wᵀΣw`` the sample variance (divisor ``T - 1``) of the
    portfolio's daily returns ``p_d = Σ w·r`` over the ``T`` panel dates:
    ``ret = periods · Σp / T`` and ``risk = sqrt(periods · (Σp² - (Σp)² / T) / (T - 1))``. The daily
    returns come from the back-test, whose tasks add them up for each portfolio, so the universe has no size cap and no N x N matrix is built. Weights are fractions of the summed distinct holdings
    of panel assets, not renormalised.
    """
    weights = summed_weights(holdings).select("portfolio_id", "name", (F.col("weight_pct") / 100.0).alias("w"))
    return weight_set_metrics(weights, panel, dates, assets, periods, risk_free)


def weight_set_metrics(weights: DataFrame, panel: DataFrame, dates: DataFrame, assets: DataFrame,
                       periods: int = PERIODS_PER_YEAR, risk_free: float = RISK_FREE) -> DataFrame:
    """Return, risk and Sharpe ratio of weight sets ``(portfolio_id, name, w)`` on zero-filled panel
    moments, as in ``panel_metrics``; names outside ``assets`` and NULL weights are dropped."""
    keep = broadcast_bounded(assets.select("name"), DIMENSION_ROWS)
    weights = weights.where(F.col("w").isNotNull()).join(keep, "name", "left_semi")
    kept = panel.join(keep, "name", "left_semi")
    sums = backtest_totals(weights, kept)
    t = dates.count()
    ret = F.lit(float(periods)) * F.col("s1") / F.lit(float(max(t, 1)))
    var = ((F.col("s2") - F.col("s1") * F.col("s1") / F.lit(float(max(t, 1)))) / F.lit(float(t - 1))
           if t >= 2 else F.lit(float("nan")))
    risk = F.sqrt(F.greatest(F.lit(float(periods)) * var, F.lit(0.0)))
    out = sums.select("portfolio_id", ret.alias("ret"), risk.alias("risk"))
    return out.withColumn("sharpe", F.when(F.col("risk") > 0, (F.col("ret") - F.lit(risk_free)) / F.col("risk"))
                          .otherwise(F.lit(0.0)))
