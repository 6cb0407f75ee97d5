"""The walk-forward back-test against a recomputation month by month, on invented returns."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from marketfold.operators import solver
from marketfold.operators.walk_forward import held_through_month, walk_forward_weights

CAPS = [0.3, 0.9]


def invented(names, seed):
    """Names that list late, stop early and have gaps."""
    draw, rows = np.random.default_rng(seed), []
    for i in range(names):
        first, last = (0, 300) if i < names - 8 else sorted(draw.integers(0, 300, 2))
        for day in range(first, last):
            if draw.random() > 0.1 * (i % 3):
                rows.append((f"n{i}", dt.date(2023, 1, 1) + dt.timedelta(days=day), float(draw.normal(0.002, 0.02))))
    return rows


def plain(rows, floor, min_dates):
    table = pd.DataFrame(rows, columns=["name", "date", "r"])
    month = pd.to_datetime(table["date"]).dt.to_period("M")
    out = {}
    for m in sorted(month.unique()):
        before = table[month < m].pivot(index="date", columns="name", values="r")
        days = before[before.notna().sum(axis=1) >= np.floor(0.7 * before.shape[1])]
        if len(days) < min_dates:
            continue
        panel = days.loc[:, days.notna().sum() >= np.floor(0.8 * len(days))].fillna(0.0)
        mu, sigma = panel.mean().to_numpy(), np.atleast_2d(np.cov(panel.to_numpy(), rowvar=False))
        now = table[month == m].pivot(index="date", columns="name", values="r").reindex(columns=panel.columns).fillna(0.0)
        for cap in CAPS:
            best = solver.max_sharpe(mu, sigma, floor, cap, 0.05)
            w = best.weights if best.status == "ok" else np.full(len(mu), 1 / len(mu))
            out[m.start_time.date(), cap] = ("ok" if best.status == "ok" else "equal_weight", solver.sharpe(w, mu, sigma, 0.05),
                                             float(np.prod(1 + now.to_numpy() @ w) - 1))
    return out


# With a floor of a tenth some months hold too many names for it.
@pytest.mark.parametrize("names, floor", [(12, 0.01), (40, 0.1)])
def test_months_match_a_recomputation(spark, names, floor):
    rows = invented(names, names)
    returns = spark.createDataFrame(rows, "name string, date date, daily_return double")
    weights, calendar = walk_forward_weights(returns, CAPS, floor, min_dates=40)
    found = {(r.month, r.max_weight): (r.status, r.past_sharpe, r.month_return) for r in held_through_month(weights, returns, calendar).collect()}
    expected = plain(rows, floor, 40)
    assert found.keys() == expected.keys() and {v[0] for v in expected.values()} >= ({"ok"} if floor < 0.1 else {"equal_weight"})
    for key, (status, ratio, grown) in expected.items():
        assert found[key] == (status, pytest.approx(ratio, rel=1e-6), pytest.approx(grown, abs=1e-6))
    if floor < 0.1:  # later returns never change earlier weights
        cut = returns.where("date < '2023-07-01'").union(returns.where("date >= '2023-07-01'").selectExpr("name", "date", "-daily_return"))
        again = walk_forward_weights(cut, CAPS, floor, min_dates=40)[0]
        early = lambda w: sorted(map(tuple, w.where(f"month <= {calendar.months.index(dt.date(2023, 7, 1))}").select("month", "max_weight", "name", "weight").collect()))
        assert early(again) == early(weights)


def test_no_returns_give_no_months(spark):
    returns = spark.createDataFrame([], "name string, date date, daily_return double")
    weights, calendar = walk_forward_weights(returns, CAPS)
    assert held_through_month(weights, returns, calendar).count() == 0
