"""Scenario optimisation and random candidate portfolios as Spark jobs.

The moments (mean vector, covariance matrix) of a bounded universe are computed in Spark, packed
once, and broadcast; scenarios stay a distributed table. Distinct problem settings (markets, floor,
cap, rate) are solved once each, spread over tasks with ``mapInPandas``, and joined back to every
scenario that shares them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.operators import solver
from marketfold.session import DIMENSION_ROWS, broadcast_bounded, materialize, to_pandas

PERIODS_PER_YEAR = 252


@dataclass
class MomentModel:
    """A dense model of one universe: names (sorted), their markets, mean vector and covariance."""
    names: list[str]
    markets: list[str | None]
    mu: np.ndarray
    sigma: np.ndarray

    def subset(self, idx: np.ndarray) -> "MomentModel":
        return MomentModel([self.names[i] for i in idx], [self.markets[i] for i in idx],
                           self.mu[idx], self.sigma[np.ix_(idx, idx)])

    def to_plain(self) -> dict:
        """Plain containers for a broadcast variable (pickled without this class)."""
        return {"names": self.names, "markets": self.markets, "mu": self.mu, "sigma": self.sigma}

    @staticmethod
    def from_plain(d: dict) -> "MomentModel":
        return MomentModel(d["names"], d["markets"], d["mu"], d["sigma"])


def with_markets(spark: SparkSession, names: list[str], mu, sigma, instruments: DataFrame) -> MomentModel:
    """Attach each name's market (from ``instruments``) to a dense model. The model's names are a
    bounded list, so they go to the scan as an IN filter."""
    found = {r["name"]: r["market"] for r in
             instruments.where(F.col("name").isin(list(names))).select("name", "market").collect()} if names else {}
    markets = [found.get(nm) for nm in names]
    return MomentModel(list(names), markets, np.asarray(mu, float), np.asarray(sigma, float))


SOLUTION_SCHEMA = T.StructType([
    T.StructField("problem_id", T.LongType()), T.StructField("objective", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("psd_fixed", T.BooleanType()),
    T.StructField("name", T.StringType()), T.StructField("weight", T.DoubleType()),
])


def problem_key() -> F.Column:
    """Hash of the settings that define a problem: sorted distinct markets (NULL = all), floor, cap
    and risk-free rate."""
    markets = F.coalesce(F.array_join(F.array_sort(F.array_distinct("markets")), "\u0001"), F.lit("\u0002"))
    return F.xxhash64(F.isnull("markets"), markets, "min_weight", "max_weight", "risk_free")


def _solve_fn(model_bc, objectives: tuple[str, ...], fix_psd: bool, periods: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = MomentModel.from_plain(model_bc.value)
        all_markets = np.array([m if m is not None else "" for m in model.markets], dtype=object)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if row.markets is None:
                    idx = np.arange(len(model.names))
                else:
                    wanted = set(row.markets)
                    idx = np.flatnonzero([m in wanted for m in all_markets])
                sub = model.subset(idx)
                sigma, fixed = (solver.psd_clip(sub.sigma) if fix_psd and len(idx) else (sub.sigma, False))
                for objective in objectives:
                    if objective == "max_sharpe":
                        sol = solver.max_sharpe(sub.mu, sigma, row.min_weight, row.max_weight, row.risk_free, periods)
                    else:
                        sol = solver.min_variance(sigma, row.min_weight, row.max_weight, periods)
                    if sol.status != "ok":
                        out.append((row.problem_id, objective, sol.status, fixed, None, None))
                    else:
                        out.extend((row.problem_id, objective, "ok", fixed, nm, float(wt))
                                   for nm, wt in zip(sub.names, sol.weights))
            yield pd.DataFrame(out, columns=[f.name for f in SOLUTION_SCHEMA.fields])
    return run


def solve_scenarios(scenarios: DataFrame, model: MomentModel, objectives=("max_sharpe",),
                    fix_psd: bool = False, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Solve every scenario ``(scenario_id, markets, min_weight, max_weight, risk_free)``.

    Output ``(scenario_id, objective, status, psd_fixed, name, weight)``: one row per universe
    instrument when solved, one row with NULL name and weight when infeasible (an empty universe,
    ``N · cap < 1`` or ``N · floor > 1``). ``fix_psd`` clips negative eigenvalues of each universe's
    covariance first (for pairwise moments).
    """
    spark = scenarios.sparkSession
    keyed = scenarios.select("scenario_id", "markets", "min_weight", "max_weight", "risk_free",
                             problem_key().alias("problem_id"))
    problems = (keyed.groupBy("problem_id")
                .agg(F.first("markets").alias("markets"), F.first("min_weight").alias("min_weight"),
                     F.first("max_weight").alias("max_weight"), F.first("risk_free").alias("risk_free")))
    slots = max(spark.sparkContext.defaultParallelism, 1)
    model_bc = spark.sparkContext.broadcast(model.to_plain())
    solved = problems.repartition(slots, "problem_id").mapInPandas(
        _solve_fn(model_bc, tuple(objectives), fix_psd, periods), SOLUTION_SCHEMA)
    return (keyed.select("scenario_id", "problem_id").join(solved, "problem_id")
            .select("scenario_id", "objective", "status", "psd_fixed", "name", "weight"))


@dataclass
class Universe:
    """The instruments a scenario may draw from, ``members`` ``(name, market)``, and ``build``, which
    makes the dense model of any subset of them (a one-column ``name`` table, or None for all)."""
    members: DataFrame
    build: Callable[[DataFrame | None], MomentModel]


def universe_sizes(scenarios: DataFrame, members: DataFrame) -> DataFrame:
    """``scenarios`` with ``n``, the size of each scenario's universe (members whose market is in its
    ``markets``; NULL markets = all members), and ``feasible`` by the solver's rule (``n > 0``,
    ``n · cap >= 1``, ``n · floor <= 1``, ``floor <= cap``).

    Sizes are sums of per-market member counts, so a problem is ruled out without any model: with a
    1% floor, for instance, every universe of more than 100 instruments is infeasible.
    """
    spark = scenarios.sparkSession
    counts = members.groupBy("market").agg(F.count(F.lit(1)).alias("_n"))
    # One row per market: read once (behind a size check) and joined as a local table.
    rows = counts.limit(DIMENSION_ROWS + 1).collect()
    if len(rows) <= DIMENSION_ROWS:
        per_market = F.broadcast(spark.createDataFrame(rows, "market string, _n long"))
        total = F.lit(sum(r["_n"] for r in rows))
    else:
        per_market = materialize(counts, "market_sizes")
        total = per_market.select(F.sum("_n")).scalar()
    listed = (scenarios.where(F.col("markets").isNotNull())
              .select("scenario_id", F.explode(F.array_distinct("markets")).alias("market"))
              .join(per_market, "market")
              .groupBy("scenario_id").agg(F.sum("_n").alias("_listed")))
    n = F.when(F.col("markets").isNull(), F.coalesce(total, F.lit(0))).otherwise(F.coalesce("_listed", F.lit(0)))
    lo, hi, tol = F.col("min_weight"), F.col("max_weight"), F.lit(solver.FEAS_TOL)
    feasible = ((F.col("n") > 0) & (F.col("n") * hi >= 1 - tol) & (F.col("n") * lo <= 1 + tol) & (lo <= hi))
    return (scenarios.join(listed, "scenario_id", "left").withColumn("n", n.cast("long")).drop("_listed")
            .withColumn("feasible", F.coalesce(feasible, F.lit(False))))


def solve_sized(scenarios: DataFrame, universe: Universe, objectives=("max_sharpe",), fix_psd: bool = False,
                periods: int = PERIODS_PER_YEAR) -> tuple[DataFrame, MomentModel]:
    """``solve_scenarios`` for scenarios whose universes are sized first: infeasible ones get their
    status rows (``psd_fixed`` false, as no covariance is formed) without a model, and the dense model
    covers only the markets of feasible ones. A large instrument universe therefore needs a dense
    model only when some feasible scenario really spans it. Returns the solutions and that model.
    """
    sized = materialize(universe_sizes(scenarios, universe.members), "scenario_sizes")
    ok = sized.where("feasible").drop("n", "feasible")
    counts = sized.agg(F.count_if("feasible").alias("ok"),
                       F.count_if(F.col("feasible") & F.col("markets").isNull()).alias("all_markets")).first()
    if counts["ok"] == 0:
        needed = universe.members.limit(0)
    elif counts["all_markets"] == 0:
        markets = ok.select(F.explode("markets").alias("market")).distinct()
        needed = universe.members.join(broadcast_bounded(markets, DIMENSION_ROWS), "market", "left_semi")
    else:
        needed = None
    model = universe.build(None if needed is None else needed.select("name"))
    solved = solve_scenarios(ok, model, objectives, fix_psd, periods)
    objective = F.explode(F.array(*[F.lit(o) for o in objectives]))
    ruled_out = sized.where(~F.col("feasible")).select(
        "scenario_id", objective.alias("objective"), F.lit("infeasible").alias("status"),
        F.lit(False).alias("psd_fixed"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("double").alias("weight"))
    return solved.unionByName(ruled_out), model


def single_problem(spark: SparkSession, rows: list[tuple], markets=None) -> DataFrame:
    """A scenario table from ``(scenario_id, min_weight, max_weight, risk_free)`` tuples."""
    return spark.createDataFrame(
        [(sid, markets, lo, hi, rf) for sid, lo, hi, rf in rows],
        "scenario_id long, markets array<string>, min_weight double, max_weight double, risk_free double")


def weight_metrics(weights: DataFrame, model: MomentModel, keys: list[str], rf: F.Column | float = 0.05,
                   periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Return, risk and Sharpe ratio of weight sets ``(keys..., name, weight)`` under ``model``.

    Uses the same broadcast dense scoring as portfolio metrics; ``rf`` may be a column of the keys.
    """
    from marketfold.operators.portfolio import METRICS_SCHEMA, _metrics_fn

    spark = weights.sparkSession
    index = spark.createDataFrame(list(enumerate(model.names)), "idx int, name string")
    packed = (weights.where(F.col("weight").isNotNull()).join(F.broadcast(index), "name")
              .groupBy(*keys).agg(F.collect_list("idx").alias("idx"), F.collect_list("weight").alias("w"))
              .withColumn("portfolio_id", F.xxhash64(*keys)))
    scored = packed.select("portfolio_id", "idx", "w").mapInPandas(
        _metrics_fn(model.mu, model.sigma, periods, 0.0), METRICS_SCHEMA)
    out = packed.select(*keys, "portfolio_id").join(scored, "portfolio_id").drop("portfolio_id", "sharpe")
    rf_col = rf if isinstance(rf, F.Column) else F.lit(float(rf))
    return out.withColumn("sharpe", F.when(F.col("risk") > 0, (F.col("ret") - rf_col) / F.col("risk"))
                          .otherwise(F.lit(0.0)))


# ---------------------------------------------------------------------------------------------
# Random candidates


CANDIDATE_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.LongType()), T.StructField("ret", T.DoubleType()),
    T.StructField("risk", T.DoubleType()), T.StructField("sharpe", T.DoubleType()),
])

_M64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _splitmix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays: a counter-based, repeatable uniform hash."""
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def uniform_draws(seed: int, ids: np.ndarray, n: int) -> np.ndarray:
    """``U(0,1)`` draws for candidate ``ids`` x asset positions ``0..n-1``, a pure function of
    ``(seed, id, position)``; the same candidate always gets the same weights."""
    with np.errstate(over="ignore"):
        base = _splitmix64(np.uint64(seed) ^ _splitmix64(ids.astype(np.uint64)))
        keys = base[:, None] + np.arange(n, dtype=np.uint64)[None, :] * np.uint64(0xD1B54A32D192ED03)
        bits = _splitmix64(keys) >> np.uint64(11)
    return (bits.astype(np.float64) + 0.5) * (1.0 / (1 << 53))


def _candidate_fn(model_bc, seed: int, rf: float, periods: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = MomentModel.from_plain(model_bc.value)
        for pdf in batches:
            ids = pdf["id"].to_numpy()
            u = uniform_draws(seed, ids, len(model.names))
            w = u / u.sum(axis=1, keepdims=True)
            ret = periods * (w @ model.mu)
            risk = np.sqrt(np.maximum(periods * np.einsum("ij,ij->i", w @ model.sigma, w), 0.0))
            with np.errstate(divide="ignore", invalid="ignore"):
                shp = np.where(risk > 0, (ret - rf) / risk, 0.0)
            yield pd.DataFrame({"candidate_id": ids, "ret": ret, "risk": risk, "sharpe": shp})
    return run


def candidate_portfolios(spark: SparkSession, model: MomentModel, n: int = 10_000, seed: int = 42,
                         rf: float = 0.05, periods: int = PERIODS_PER_YEAR,
                         partitions: int | None = None) -> DataFrame:
    """Score ``n`` random long-only portfolios ``w = u / Σu`` with ``u ~ U(0,1)`` per asset.

    Candidates are generated where they are scored: ``spark.range`` spreads the ids over tasks and
    each task hashes its own draws, so nothing but the moments is shipped.
    """
    parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    model_bc = spark.sparkContext.broadcast(model.to_plain())
    return spark.range(0, n, numPartitions=parts).mapInPandas(
        _candidate_fn(model_bc, seed, rf, periods), CANDIDATE_SCHEMA)


def frontier_summary(candidates: DataFrame) -> DataFrame:
    """Best Sharpe ratio and the range of return and risk over the candidates."""
    return candidates.agg(
        F.count(F.lit(1)).alias("candidates"), F.max("sharpe").alias("best_sharpe"),
        F.min("ret").alias("min_return"), F.max("ret").alias("max_return"),
        F.min("risk").alias("min_risk"), F.max("risk").alias("max_risk"))


def frontier_extremes(candidates: DataFrame) -> DataFrame:
    """The candidate with the highest Sharpe ratio and the one with the lowest risk (first id wins)."""
    row = F.struct("candidate_id", "ret", "risk", "sharpe")
    best = candidates.agg(
        F.min_by(row, F.struct(-F.col("sharpe"), F.col("candidate_id"))).alias("max_sharpe"),
        F.min_by(row, F.struct(F.col("risk"), F.col("candidate_id"))).alias("min_risk"))
    pairs = F.explode(F.array(
        F.struct(F.lit("max_sharpe").alias("kind"), F.col("max_sharpe").alias("c")),
        F.struct(F.lit("min_risk").alias("kind"), F.col("min_risk").alias("c"))))
    return best.select(pairs.alias("p")).select(
        F.col("p.kind").alias("kind"), F.col("p.c.candidate_id").alias("candidate_id"),
        F.col("p.c.ret").alias("ret"), F.col("p.c.risk").alias("risk"), F.col("p.c.sharpe").alias("sharpe"))


# Candidates per task batch, and panel cells per date chunk, when candidates are scored against a
# return panel too large to broadcast.
CANDIDATE_BATCH = 500
CANDIDATE_CHUNK_CELLS = 4_000_000
# Largest return panel (dates x instruments) broadcast whole for candidate scoring.
CANDIDATE_PANEL_CELLS = 20_000_000

_SUMS_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.LongType()), T.StructField("s1", T.DoubleType()),
    T.StructField("s2", T.DoubleType()),
])


def _draw_weights(seed: int, ids: np.ndarray, n_names: int) -> np.ndarray:
    u = uniform_draws(seed, ids, n_names)
    return u / u.sum(axis=1, keepdims=True)


def _panel_sums_fn(panel_bc, seed: int):
    """Sum and sum of squares of each candidate's daily returns against the broadcast panel."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        returns = panel_bc.value
        for pdf in batches:
            ids = pdf["id"].to_numpy()
            for lo in range(0, len(ids), CANDIDATE_BATCH):
                part = ids[lo:lo + CANDIDATE_BATCH]
                daily = _draw_weights(seed, part, returns.shape[1]) @ returns.T
                yield pd.DataFrame({"candidate_id": part, "s1": daily.sum(axis=1),
                                    "s2": np.einsum("ij,ij->i", daily, daily)})
    return run


def _chunk_sums_fn(seed: int, n: int, batch: int, n_names: int):
    """Partial sums of one (date chunk, candidate batch) group: the batch's weights, drawn in the
    task, against the chunk's returns as a dense dates x instruments block."""
    def run(key, pdf):
        b = int(key[1])
        ids = np.arange(b * batch, min(n, (b + 1) * batch), dtype=np.int64)
        days, day_pos = np.unique(pdf["day"].to_numpy(), return_inverse=True)
        block = np.zeros((len(days), n_names))
        block[day_pos, pdf["idx"].to_numpy(dtype=np.int64)] = pdf["r"].to_numpy(dtype=float)
        daily = _draw_weights(seed, ids, n_names) @ block.T
        return pd.DataFrame({"candidate_id": ids, "s1": daily.sum(axis=1), "s2": np.einsum("ij,ij->i", daily, daily)})
    return run


def panel_candidates(panel: DataFrame, dates: DataFrame, assets: DataFrame, n: int = 10_000, seed: int = 42,
                     rf: float = 0.05, periods: int = PERIODS_PER_YEAR, partitions: int | None = None,
                     max_cells: int = CANDIDATE_PANEL_CELLS, batch: int = CANDIDATE_BATCH,
                     chunk_cells: int = CANDIDATE_CHUNK_CELLS) -> DataFrame:
    """The candidates of ``candidate_portfolios`` scored on the zero-filled panel, without ``Σ``.

    Candidate ``id`` draws ``u`` for the panel assets in ascending name order, as before. Its daily
    returns ``p = w·r`` (holes as 0) give ``ret = periods · Σp / T`` and ``risk² = periods · (Σp² -
    (Σp)² / T) / (T - 1)``, which equal ``periods · wᵀμ`` and ``periods · wᵀΣw`` on filled moments.
    A panel within ``max_cells`` is broadcast and each task scores its own ids; a larger one is split
    into date chunks of at most ``chunk_cells`` cells, each met by every batch of ``batch``
    candidates in one grouped task, and the partial sums are added per candidate.
    """
    from marketfold.operators.panel import name_index

    spark = panel.sparkSession
    index = name_index(assets)
    n_names = index.count()
    t = dates.count()
    parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    cells = (panel.join(broadcast_bounded(index, DIMENSION_ROWS), "name")
             .select(F.unix_date("date").alias("day"), "idx", F.col("daily_return").alias("r")))
    if n_names == 0 or t == 0:
        sums = spark.createDataFrame([], _SUMS_SCHEMA)
    elif t * n_names <= max_cells:
        day_list = [r[0] for r in dates.select(F.unix_date("date")).orderBy(1).collect()]
        pos_day = {d: i for i, d in enumerate(day_list)}
        pdf = to_pandas(cells)
        matrix = np.zeros((len(day_list), n_names))
        matrix[pdf["day"].map(pos_day).to_numpy(), pdf["idx"].to_numpy(dtype=np.int64)] = pdf["r"].to_numpy(dtype=float)
        panel_bc = spark.sparkContext.broadcast(matrix)
        sums = spark.range(0, n, numPartitions=parts).mapInPandas(_panel_sums_fn(panel_bc, seed), _SUMS_SCHEMA)
    else:
        chunks = max(1, min(t, -(-t * n_names // chunk_cells)))
        # A batch's drawn weights (batch x instruments) stay within the same cell bound as a chunk.
        batch = max(1, min(batch, chunk_cells // n_names))
        batches = max(1, -(-n // batch))
        spread = cells.select(F.pmod(F.xxhash64("day"), F.lit(chunks)).alias("chunk"),
                              F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"), "day", "idx", "r")
        partial = spread.groupBy("chunk", "batch").applyInPandas(_chunk_sums_fn(seed, n, batch, n_names), _SUMS_SCHEMA)
        sums = partial.groupBy("candidate_id").agg(F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))
    ret = F.lit(float(periods)) * F.col("s1") / F.lit(float(max(t, 1)))
    var = ((F.col("s2") - F.col("s1") * F.col("s1") / F.lit(float(max(t, 1)))) / F.lit(float(t - 1))
           if t >= 2 else F.lit(float("nan")))
    risk = F.sqrt(F.greatest(F.lit(float(periods)) * var, F.lit(0.0)))
    scored = sums.select("candidate_id", ret.alias("ret"), risk.alias("risk"))
    return scored.withColumn("sharpe", F.when(F.col("risk") > 0, (F.col("ret") - F.lit(float(rf))) / F.col("risk"))
                             .otherwise(F.lit(0.0)))
