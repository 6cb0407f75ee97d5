"""Scenario jobs that size universes before building a model: same answers as solving every scenario
on the full model, and no model at all when no scenario is feasible."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketfold.operators import optimize as O
from marketfold.plans import optimisation as OP
from marketfold.sources.tables import Tables


def _rows(df, with_flag):
    cols = ["scenario_id", "objective", "status", "name", "weight"] + (["psd_fixed"] if with_flag else [])
    return {tuple(r[c] for c in cols[:4]): (r["weight"], r["psd_fixed"] if with_flag else None)
            for r in df.select(*cols).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("pairwise", [False, True], ids=["filled", "pairwise"])
def test_sized_solve_matches_full_model(spark, data_root, folder, pairwise):
    t = Tables(spark, f"{data_root}/{folder}")
    objectives = ("max_sharpe", "min_variance")
    if pairwise:
        full = O.solve_scenarios(t.scenarios, OP.pairwise_model(spark, t), objectives, fix_psd=True)
        sized, _ = O.solve_sized(t.scenarios, OP.pairwise_universe(spark, t), objectives, fix_psd=True)
    else:
        full = O.solve_scenarios(t.scenarios, OP.filled_model(spark, t), objectives)
        sized, _ = O.solve_sized(t.scenarios, OP.filled_universe(spark, t), objectives)
    want, got = _rows(full, True), _rows(sized, True)
    assert set(want) == set(got)
    assert {k[2] for k in want} >= {"ok"}
    for key, (w, flag) in want.items():
        assert got[key][0] == pytest.approx(w, abs=1e-6) if w is not None else got[key][0] is None
        if key[2] == "ok":
            assert got[key][1] == flag


def test_large_universe_is_ruled_out_without_a_model(spark):
    # Made-up universe of 250 US and 40 Japanese names; the model builder refuses more than 50 names.
    members = spark.createDataFrame([(f"u{i}", "US") for i in range(250)] + [(f"j{i}", "Japan") for i in range(40)],
                                    "name string, market string")
    asked = []

    def build(names):
        ns = sorted(r["name"] for r in names.collect())
        asked.append(len(ns))
        assert len(ns) <= 50
        rng = np.random.default_rng(len(ns))
        x = rng.normal(0, 0.01, (60, len(ns)))
        return O.MomentModel(ns, ["Japan"] * len(ns), rng.normal(0.0005, 0.0002, len(ns)), np.cov(x, rowvar=False))

    sc = spark.createDataFrame(
        [(1, None, 0.01, 0.2, 0.05), (2, ["US"], 0.01, 0.2, 0.05), (3, ["Japan"], 0.01, 0.2, 0.0),
         (4, ["Japan", "Japan", "Mars"], 0.03, 0.2, 0.0), (5, ["Mars"], 0.0, 1.0, 0.0)],
        "scenario_id long, markets array<string>, min_weight double, max_weight double, risk_free double")
    sizes = {r["scenario_id"]: (r["n"], r["feasible"]) for r in O.universe_sizes(sc, members).collect()}
    assert sizes == {1: (290, False), 2: (250, False), 3: (40, True), 4: (40, False), 5: (0, False)}
    sol, model = O.solve_sized(sc, O.Universe(members, build), ("max_sharpe", "min_variance"))
    out = sol.collect()
    assert asked == [40] and len(model.names) == 40
    status = {(r["scenario_id"], r["objective"]): r["status"] for r in out}
    assert status == {(s, o): ("ok" if s == 3 else "infeasible") for s in range(1, 6)
                      for o in ("max_sharpe", "min_variance")}
    for o in ("max_sharpe", "min_variance"):
        w = [r["weight"] for r in out if r["scenario_id"] == 3 and r["objective"] == o]
        assert len(w) == 40 and sum(w) == pytest.approx(1.0) and min(w) >= 0.01 - 1e-9


def test_no_feasible_scenario_builds_an_empty_model(spark):
    members = spark.createDataFrame([(f"u{i}", "US") for i in range(150)], "name string, market string")

    def build(names):
        assert names.count() == 0
        return O.MomentModel([], [], np.zeros(0), np.zeros((0, 0)))

    sc = spark.createDataFrame([(7, None, 0.01, 0.2, 0.05)],
                               "scenario_id long, markets array<string>, min_weight double, max_weight double, "
                               "risk_free double")
    sol, _ = O.solve_sized(sc, O.Universe(members, build), ("max_sharpe",))
    rows = sol.collect()
    assert [(r["scenario_id"], r["status"], r["name"]) for r in rows] == [(7, "infeasible", None)]
    assert sol.where(F.col("psd_fixed")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("max_cells,batch,chunk_cells", [(10**9, 500, 10**6), (0, 70, 500)], ids=["broadcast", "blocked"])
def test_panel_candidates_match_moment_scores(spark, data_root, folder, max_cells, batch, chunk_cells):
    """Candidates scored on the return panel equal the same draws scored with the filled mean and
    covariance."""
    t = Tables(spark, f"{data_root}/{folder}")
    p = OP.build_panel(t)
    want = {r["candidate_id"]: r for r in O.candidate_portfolios(spark, OP.filled_model(spark, t, p), 300, seed=9).collect()}
    got = {r["candidate_id"]: r for r in O.panel_candidates(p.panel, p.dates, p.assets, 300, seed=9, max_cells=max_cells,
                                                            batch=batch, chunk_cells=chunk_cells).collect()}
    assert set(want) == set(got) == set(range(300))
    for cid, w in want.items():
        for c in ("ret", "risk", "sharpe"):
            assert got[cid][c] == pytest.approx(w[c], rel=1e-9, abs=1e-12)


def test_sizes_agree_with_the_solver_on_missing_markets(spark):
    """An instrument without a market belongs only to the all-markets universe, and a NULL inside a
    scenario's market list matches nothing, in the sizes as in the solver."""
    names = ["a", "b", "c", "d"]
    markets = ["US", "US", None, "Japan"]
    model = O.MomentModel(names, markets, np.array([0.001, 0.0008, 0.0005, 0.0009]), np.diag([1e-4, 2e-4, 3e-4, 1.5e-4]))
    members = spark.createDataFrame(list(zip(names, markets)), "name string, market string")
    sc = spark.createDataFrame(
        [(1, None, 0.0, 0.3, 0.0), (2, [None, "US"], 0.0, 0.5, 0.0), (3, [None], 0.0, 1.0, 0.0), (4, ["US", "Japan"], 0.0, 0.3, 0.0)],
        "scenario_id long, markets array<string>, min_weight double, max_weight double, risk_free double")
    sizes = {r["scenario_id"]: r["n"] for r in O.universe_sizes(sc, members).collect()}
    assert sizes == {1: 4, 2: 2, 3: 0, 4: 3}
    sol, _ = O.solve_sized(sc, O.Universe(members, lambda n: model), ("min_variance",))
    full = O.solve_scenarios(sc, model, ("min_variance",))

    def picked(df):
        return {(r["scenario_id"], r["status"], r["name"]): round(r["weight"], 9) if r["weight"] is not None else None
                for r in df.collect()}

    assert picked(sol) == picked(full)
