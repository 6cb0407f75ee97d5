"""Hand-built edge cases. All rows here are made up for the tests."""

import datetime as dt
import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketfold.operators import optimize as O
from marketfold.operators import panel as M
from marketfold.operators import portfolio as PF
from marketfold.operators import prices as P
from marketfold.operators import quotes as Q
from marketfold.operators import returns as R
from marketfold.operators import sentiment as S
from marketfold.operators import solver

D = dt.date
TS = dt.datetime

BAR_SCHEMA = ("name string, symbol string, date date, open double, high double, low double, close double, "
              "volume bigint, fetched_at timestamp_ntz")
INSTR_SCHEMA = ("name string, symbol string, market string, sector string, currency string, search_alias string, "
                "listed_at timestamp_ntz")


def bars_df(spark, rows):
    full = [(n, "S", d, c, c, c, c, 1, f) for n, d, c, f in rows]
    return spark.createDataFrame(full, BAR_SCHEMA)


def instruments_df(spark, names, currency="USD"):
    return spark.createDataFrame(
        [(n, "S" + n, "US", "Tech", currency, None, TS(2020, 1, 1)) for n in names], INSTR_SCHEMA)


def fx_df(spark):
    return spark.createDataFrame([("USD", 1.0), ("EUR", 1.08)], "currency string, fx_rate double")


def returns_of(spark, rows, names=("A",)):
    stored = P.stored_prices(bars_df(spark, rows), instruments_df(spark, names))
    usd = R.usd_closes(stored, instruments_df(spark, names), fx_df(spark))
    return {(r["name"], r["date"]): r["daily_return"] for r in R.daily_returns(usd).collect()}


def test_returns_simple(spark):
    f = TS(2024, 1, 10)
    out = returns_of(spark, [("A", D(2024, 1, 1), 100.0, f), ("A", D(2024, 1, 2), 110.0, f), ("A", D(2024, 1, 3), 99.0, f)])
    assert out[("A", D(2024, 1, 2))] == pytest.approx(0.10)
    assert out[("A", D(2024, 1, 3))] == pytest.approx(-0.10)


def test_returns_skip_rejected_bars(spark):
    f = TS(2024, 1, 10)
    rows = [("A", D(2024, 1, 1), 10.0, f), ("A", D(2024, 1, 2), None, f), ("A", D(2024, 1, 3), 11.0, f),
            ("A", D(2024, 1, 4), 0.0, f), ("A", D(2024, 1, 5), 5.0, f), ("A", D(2024, 1, 6), float("nan"), f)]
    out = returns_of(spark, rows)
    assert sorted(out) == [("A", D(2024, 1, 3)), ("A", D(2024, 1, 5))]
    assert out[("A", D(2024, 1, 3))] == pytest.approx(0.10)
    assert out[("A", D(2024, 1, 5))] == pytest.approx(5 / 11 - 1)


def test_statistics_single_and_constant(spark):
    rets = spark.createDataFrame(
        [("one", D(2024, 1, 2), 0.01)] + [("flat", D(2024, 1, d), 0.0) for d in range(2, 6)],
        "name string, date date, daily_return double")
    stats = {r["name"]: r for r in R.stock_statistics(rets, instruments_df(spark, ["one", "flat"])).collect()}
    assert stats["one"]["ann_risk"] is None and stats["one"]["sharpe"] == 0.0
    assert stats["flat"]["ann_risk"] == 0.0 and stats["flat"]["sharpe"] == 0.0


def test_constant_series_has_no_correlation(spark):
    rows = [("flat", D(2024, 1, d), 0.01) for d in range(1, 6)] + [("moving", D(2024, 1, d), 0.01 * d) for d in range(1, 6)]
    panel = spark.createDataFrame(rows, "name string, date date, daily_return double")
    corr = {(r["name_a"], r["name_b"]): r["corr"] for r in M.correlation(panel, panel.select("name")).collect()}
    assert corr[("flat", "moving")] is None and corr[("flat", "flat")] is None
    assert corr[("moving", "moving")] == 1.0


def test_pair_sums_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    for d in range(60):
        for k in range(5):
            if rng.random() > 0.25:
                rows.append((f"n{k}", D(2024, 1, 1) + dt.timedelta(days=d), float(rng.normal(0, 0.01))))
    panel = spark.createDataFrame(rows, "name string, date date, daily_return double").repartition(7)
    got = {(r["name_a"], r["name_b"]): r["cov"] for r in M.covariance_pairwise(panel).collect()}
    by = {}
    for n, d, r in rows:
        by.setdefault(n, {})[d] = r
    for a in by:
        for b in by:
            shared = sorted(set(by[a]) & set(by[b]))
            x = np.array([by[a][d] for d in shared])
            y = np.array([by[b][d] for d in shared])
            assert got[(a, b)] == pytest.approx(np.cov(x, y)[0, 1], rel=1e-9, abs=1e-15)


@pytest.mark.parametrize("block_names,task_cells", [(2, 40), (3, 1_000_000), (1, 7)])
def test_blocked_pair_sums_match_brute_force(spark, block_names, task_cells):
    # Made-up returns: seven names with holes, one name on a single date, one pair with no shared date.
    rng = np.random.default_rng(11)
    rows = []
    for d in range(40):
        day = D(2024, 3, 1) + dt.timedelta(days=d)
        for k in range(5):
            if rng.random() > 0.3:
                rows.append((f"n{k}", day, float(rng.normal(0, 0.02))))
        rows.append(("early" if d < 20 else "late", day, float(rng.normal(0, 0.01))))
    rows.append(("single", D(2024, 3, 5), 0.5))
    panel = spark.createDataFrame(rows, "name string, date date, daily_return double").repartition(5)
    got = {(r["name_a"], r["name_b"]): r for r in
           M.pair_sums(panel, block_names=block_names, task_cells=task_cells).collect()}
    by = {}
    for n, d, r in rows:
        by.setdefault(n, {})[d] = r
    expected = 0
    for a in by:
        for b in by:
            shared = set(by[a]) & set(by[b])
            if not shared:
                assert (a, b) not in got
                continue
            expected += 1
            row = got[(a, b)]
            x = np.array([by[a][d] for d in sorted(shared)])
            y = np.array([by[b][d] for d in sorted(shared)])
            assert row["n"] == len(shared)
            for col, want in (("sa", x.sum()), ("sb", y.sum()), ("saa", (x * x).sum()),
                              ("sbb", (y * y).sum()), ("sab", (x * y).sum())):
                assert row[col] == pytest.approx(want, rel=1e-9, abs=1e-15)
    assert len(got) == expected


def test_pairs_leave_a_block_in_bounded_batches():
    # Made-up returns of 700 names on two dates.
    rows = pa.record_batch({"name": [f"n{i}" for i in range(700)], "days": [[1, 2]] * 700, "returns": [[0.1, i / 700] for i in range(700)],
                            "block": [0] * 700})
    sizes = [batch.num_rows for batch in M._pair_block((pa.scalar(0), pa.scalar(0)), iter([rows]))]
    assert sum(sizes) == 700 * 700 and max(sizes) <= M.BATCH_PAIRS


@pytest.mark.parametrize("driver_rows", [1000, 10])
def test_name_index_is_consecutive_and_sorted(spark, driver_rows):
    # Made-up names, with a repeat, a NULL and non-ASCII names that must sort like Spark sorts.
    raw = [f"x{i:03d}" for i in range(57)] + ["x001", None, "\u00e9t\u00e9", "\u4e2d\u6587", "Zed"]
    names = spark.createDataFrame([(n,) for n in raw], "name string")
    idx = [(r["idx"], r["name"]) for r in
           M.name_index(names.repartition(6), driver_rows=driver_rows).orderBy("idx").collect()]
    spark_order = [r["name"] for r in names.where(F.col("name").isNotNull()).distinct().orderBy("name").collect()]
    assert idx == list(enumerate(spark_order))
    names = spark.createDataFrame([(f"x{i:03d}",) for i in range(57)], "name string")
    grid = M.pair_grid(M.name_index(names))
    assert grid.count() == 57 * 57 and grid.distinct().count() == 57 * 57


def test_first_write_wins_and_last_write_wins(spark, scratch):
    instruments = instruments_df(spark, ["A"])
    early, late = TS(2024, 1, 2), TS(2024, 1, 5)
    first = bars_df(spark, [("A", D(2024, 1, 1), 10.0, early)])
    second = bars_df(spark, [("A", D(2024, 1, 1), 11.0, late), ("A", D(2024, 1, 2), 123456789.0, late)])
    store, quarantine = f"{scratch}/prices", f"{scratch}/quarantine"
    P.load_prices(spark, first, instruments, store, quarantine, load_id="one")
    res = P.load_prices(spark, second, instruments, store, quarantine, load_id="two")
    closes = [float(r["close"]) for r in P.read_store(spark, store).collect()]
    assert closes == [10.0]
    audit = res.audit.first()
    assert (audit["inserted"], audit["duplicate"], audit["invalid"]) == (0, 1, 1)
    reasons = [r["reason"] for r in spark.read.parquet(quarantine).collect()]
    assert reasons == ["out_of_range"]
    merged = P.last_landed(first.unionByName(second).where(F.col("date") == D(2024, 1, 1))).first()
    assert merged["close"] == 11.0


def test_backfill_is_idempotent(spark, scratch):
    instruments = instruments_df(spark, ["A", "B"])
    f = TS(2024, 1, 3)
    batch = bars_df(spark, [("A", D(2024, 1, 1), 10.0, f), ("A", D(2024, 1, 1), 10.5, TS(2024, 1, 4)),
                            ("B", D(2024, 1, 1), 5.0, f), ("C", D(2024, 1, 1), 5.0, f)])
    store, q = f"{scratch}/prices", f"{scratch}/q"
    a1 = P.load_prices(spark, batch, instruments, store, q).audit.first()
    a2 = P.load_prices(spark, batch, instruments, store, q).audit.first()
    assert (a1["inserted"], a1["duplicate"], a1["unknown"]) == (2, 1, 1)
    assert a2["inserted"] == 0
    assert P.read_store(spark, store).count() == 2


def test_master_load_keeps_ids(spark, scratch):
    path = f"{scratch}/stocks"
    P.load_master(spark, instruments_df(spark, ["b", "a"]), path, TS(2025, 1, 1))
    P.load_master(spark, instruments_df(spark, ["c", "a"]), path, TS(2025, 2, 1))
    rows = {r["name"]: (r["stock_id"], r["created_at"]) for r in spark.read.parquet(path).collect()}
    assert rows == {"a": (1, TS(2025, 1, 1)), "b": (2, TS(2025, 1, 1)), "c": (3, TS(2025, 2, 1))}


QUOTE_SCHEMA = ("name string, symbol string, quoted_at timestamp_ntz, fetched_at timestamp_ntz, "
                "fast_last_price double, fast_regular_price double, fast_prev_close double, "
                "info_current_price double, info_regular_price double, info_nav_price double, "
                "info_prev_close double, hist_last_close double, hist_prev_close double")


def test_quote_resolution(spark):
    t = TS(2024, 12, 1, 10)
    rows = [
        ("A", "A", t, t, 0.0, None, 9.0, 10.0, None, None, None, 11.0, 8.0),
        ("B", "B", t, t, 50.0, None, 50.0, None, None, None, 51.0, None, None),
        ("C", "C", t, t, None, None, 3.0, None, None, None, 51.0, None, 7.0),
        ("D", "D", t, t, None, float("nan"), None, None, None, None, None, 12.345, 12.0),
    ]
    out = {r["name"]: r for r in Q.resolve_quotes(spark.createDataFrame(rows, QUOTE_SCHEMA)).collect()}
    assert (out["A"]["price"], out["A"]["prev_close"]) == (10.0, None)
    assert (out["B"]["change"], out["B"]["change_pct"]) == (0.0, None)
    assert (out["C"]["price"], out["C"]["prev_close"]) == (None, 51.0)
    assert (out["D"]["price"], out["D"]["prev_close"], out["D"]["change"]) == (12.35, 12.0, 0.35)


def test_board_keeps_newest_even_when_late(spark):
    late_landing = TS(2024, 12, 3)
    rows = [("A", "US", 10.0, 9.0, 1.0, 11.1, TS(2024, 12, 2), TS(2024, 12, 2)),
            ("A", "US", 20.0, 19.0, 1.0, 5.2, TS(2024, 12, 1), late_landing)]
    log = spark.createDataFrame(rows, "name string, market string, price double, prev_close double, change double, "
                                      "change_pct double, quoted_at timestamp_ntz, fetched_at timestamp_ntz")
    assert Q.quote_board(log).first()["price"] == 10.0


def test_latest_quote_flat_price(spark):
    prices = spark.createDataFrame([("A", D(2024, 1, 1), 50.0), ("A", D(2024, 1, 2), 50.0), ("B", D(2024, 1, 2), 7.0)],
                                   "name string, date date, close double")
    out = {r["name"]: r for r in R.latest_quote_from_prices(prices).collect()}
    assert (out["A"]["change"], out["A"]["change_pct"]) == (0.0, 0.0)
    assert out["B"]["prev_close"] == 7.0


HOLD_SCHEMA = "portfolio_id bigint, profile string, name string, weight_pct double, saved_at timestamp_ntz"


def test_others_bucket_and_overview(spark):
    t = TS(2024, 1, 1)
    h = spark.createDataFrame([(1, "Moderate", n, w, t) for n, w in [("a", 95.5), ("b", 2.0), ("c", 1.5), ("d", 1.0)]],
                              HOLD_SCHEMA)
    rows = {r["label"]: r["weight"] for r in PF.allocation_others(h).collect()}
    assert rows == {"a": 95.5, "b": 2.0, "Others": 2.5}
    h2 = spark.createDataFrame([(2, "Moderate", "x", 50.0, t), (2, "Moderate", "y", 50.0, t)], HOLD_SCHEMA)
    stats = spark.createDataFrame([("x", 10.0, 20.0)], "name string, ann_return double, ann_risk double")
    card = PF.portfolio_overview(PF.holding_contributions(h2, stats)).first()
    assert card["risk_proxy"] == pytest.approx(8.75)
    assert card["exp_return"] == pytest.approx(5.0)


def test_cumulative_survives_total_loss(spark):
    s = spark.createDataFrame([("p", D(2024, 1, d), r) for d, r in [(1, 0.1), (2, -1.0), (3, 0.2)]],
                              "series string, date date, r double")
    out = [r["cum_return_pct"] for r in PF.cumulative(s, "series", "r").orderBy("date").collect()]
    assert out == pytest.approx([10.0, -100.0, -100.0])


def test_solver_closed_forms():
    w = solver.min_variance(np.diag([1.0, 4.0]), 0.0, 1.0).weights
    assert w == pytest.approx([0.8, 0.2])
    assert solver.max_sharpe(np.full(4, 0.001), np.eye(4), 0.01, 0.20, 0.05).status == "infeasible"
    # Two uncorrelated assets with equal risk: the tangency weights are proportional to excess return.
    mu = np.array([0.0004, 0.0008])
    sig = np.diag([1e-4, 1e-4])
    w = solver.max_sharpe(mu, sig, 0.0, 1.0, 0.0).weights
    assert w == pytest.approx([1 / 3, 2 / 3], abs=1e-6)


def test_solver_beats_feasible_samples():
    rng = np.random.default_rng(11)
    a = rng.normal(size=(400, 12)) * 0.01
    sigma, mu = np.cov(a, rowvar=False), rng.normal(0.0006, 0.001, 12)
    best = solver.max_sharpe(mu, sigma, 0.01, 0.3, 0.02)
    mv = solver.min_variance(sigma, 0.01, 0.3)
    for _ in range(2000):
        w = solver.project(rng.dirichlet(np.ones(12)), 0.01, 0.3)
        assert solver.sharpe(w, mu, sigma, 0.02) <= best.objective + 1e-12
        assert 252 * w @ sigma @ w >= mv.objective - 1e-15
    loose = solver.max_sharpe(mu, sigma, 0.01, 0.5, 0.02)
    assert loose.objective >= best.objective - 1e-12


@pytest.mark.parametrize("lo,hi", [(0.0, 1.0), (0.02, 0.3), (0.0, 0.45)])
def test_best_sharpe_where_nothing_beats_the_rate(lo, hi):
    """Every corner is tried: some assets at the cap, one in between, the others at the floor."""
    for seed in range(12):
        rng = np.random.default_rng(seed)
        sigma, mu = np.cov(rng.normal(size=(60, 8)) * rng.uniform(0.005, 0.03, 8), rowvar=False), rng.uniform(-0.001, 0.0001, 8)
        full = int((1 - 8 * lo) / (hi - lo) + 1e-9)
        best = -np.inf
        for capped in itertools.combinations(range(8), full):
            for between in set(range(8)) - set(capped):
                w = np.full(8, lo)
                w[list(capped)] = hi
                w[between] += 1 - w.sum()
                best = max(best, solver.sharpe(w, mu, sigma, 0.05))
        assert solver.max_sharpe(mu, sigma, lo, hi, 0.05).objective == pytest.approx(best, rel=1e-9)


def test_backtest_layout_copies_few_rows():
    weights, returns, days = 10**9, 10**7, 2500
    batches, chunks = PF.blocked_layout(weights, returns, days, n_names=4000)
    tasks = weights * days / PF.TASK_PRODUCTS
    assert batches * chunks >= tasks
    least = min(tasks / c * returns + c * weights for c in range(1, days + 1))
    assert batches * returns + chunks * weights <= 1.01 * least < 0.1 * weights * days


def test_backtest_copies_stay_below_its_result():
    # 1.2 million portfolios of 15 holdings, 24,000 instruments, 1,305 dates.
    weights, returns = 18_000_000, 24_000 * 1305
    batches, chunks = PF.blocked_layout(weights, returns, 1305, n_names=24_000)
    assert batches * returns + chunks * weights < 1_200_000 * 1305


def test_scenarios_report_infeasible(spark):
    model = O.MomentModel(["a", "b"], ["US", "Japan"], np.array([0.001, 0.0005]), np.diag([1e-4, 2e-4]))
    sc = spark.createDataFrame([(1, ["US"], 0.01, 0.2, 0.05), (2, None, 0.01, 0.8, 0.05), (3, ["Mars"], 0.01, 0.5, 0.0)],
                               "scenario_id long, markets array<string>, min_weight double, max_weight double, "
                               "risk_free double")
    out = O.solve_scenarios(sc, model, ("max_sharpe", "min_variance")).collect()
    status = {(r["scenario_id"], r["objective"]): r["status"] for r in out}
    assert status[(1, "max_sharpe")] == "infeasible" and status[(3, "min_variance")] == "infeasible"
    weights = [r["weight"] for r in out if r["scenario_id"] == 2 and r["objective"] == "min_variance"]
    assert sum(weights) == pytest.approx(1.0)


def test_candidates_are_repeatable(spark):
    model = O.MomentModel(["a", "b", "c"], ["US"] * 3, np.array([0.001, 0.0, 0.0005]), np.eye(3) * 1e-4)
    one = sorted(O.candidate_portfolios(spark, model, 500, seed=5).collect())
    two = sorted(O.candidate_portfolios(spark, model, 500, seed=5, partitions=3).collect())
    assert one == two
    u = O.uniform_draws(5, np.arange(1000), 4)
    assert u.min() > 0 and u.max() < 1 and abs(u.mean() - 0.5) < 0.02


def test_psd_clip():
    s = np.array([[1.0, 2.0], [2.0, 1.0]])
    fixed, flag = solver.psd_clip(s)
    assert flag and np.linalg.eigvalsh(fixed).min() >= -1e-12
    assert solver.psd_clip(np.eye(2))[1] is False


def test_sentiment_labels_and_empty_text(spark):
    arts = spark.createDataFrame([(1, None, None, 1, TS(2024, 1, 1)), (2, "Strong gains", "rally", 1, TS(2024, 1, 1))],
                                 "article_id long, title string, description string, relevance_rank int, "
                                 "fetched_at timestamp_ntz")
    lex = spark.createDataFrame([("strong", 1.5), ("rally", 1.1)], "token string, valence double")
    rows = {r["article_id"]: r for r in S.lexicon_sentiment(arts, lex).collect()}
    assert (rows[1]["compound"], rows[1]["neu"]) == (0.0, 1.0)
    s = 2.6
    assert rows[2]["compound"] == pytest.approx(s / math.sqrt(s * s + 15))
    assert rows[2]["pos"] == pytest.approx(2.6 / 3.6)
    c = spark.createDataFrame([(0.15,), (0.15004,), (-0.2,)], "v double")
    labels = [r[0] for r in c.select(S.band_label(F.col("v"))).collect()]
    assert labels == ["neutral", "positive", "negative"]
    mood = spark.createDataFrame([(0.12,)], "score double")
    assert S.market_mood(mood, 0.10).first()["mood"] == "BULLISH"
    assert S.market_mood(mood, 0.15).first()["mood"] == "NEUTRAL"


def test_classifier_compound_rules(spark):
    df = spark.createDataFrame([("Positive", 0.9, "long enough text"), ("negative", 0.7, "long enough text"),
                                ("neutral", 0.8, "long enough text"), ("positive", 0.9, "   short   ")],
                               "label string, score double, text string")
    vals = [r[0] for r in df.select(S.classifier_compound(F.col("label"), F.col("score"), F.col("text"))).collect()]
    assert vals == [0.9, -0.7, 0.0, 0.0]


def test_payload_flattening(spark):
    # Made-up news responses: valid, escaped text, error object, missing key, truncated, null body.
    bodies = [
        (1, '{"status":"ok","articles":[{"source":{"id":null,"name":"Wire"},"title":"B\\u00f6rse up",'
            '"description":null,"url":"u1","publishedAt":"2024-12-01T10:00:00Z"},{"title":"Second"}]}'),
        (2, '{"status":"error","code":"rateLimited"}'),
        (3, '{"status":"ok","totalResults":0}'),
        (4, '{"status":"ok","articles":[{"title":"cut'),
        (5, None),
    ]
    df = spark.createDataFrame([(i, "q", TS(2024, 12, 1), 200, b) for i, b in bodies],
                               "payload_id long, query string, requested_at timestamp_ntz, http_status int, body string")
    out = S.flatten_news_payloads(df).orderBy("payload_id", "position").collect()
    assert [(r["payload_id"], r["position"]) for r in out] == [(1, 1), (1, 2)]
    assert out[0]["title"] == "Börse up" and out[0]["source_name"] == "Wire"
    assert out[0]["published_at"] == TS(2024, 12, 1, 10)


def test_match_articles_case_folding(spark):
    inst = spark.createDataFrame([("Gross AG", "S", "Europe", None, "EUR", "Straße Gross", TS(2020, 1, 1))], INSTR_SCHEMA)
    arts = spark.createDataFrame([(1, "STRASSE news", "gross profit", 1, TS(2024, 1, 1)),
                                  (2, "Strasse only", None, 1, TS(2024, 1, 1))],
                                 "article_id long, title string, description string, relevance_rank int, "
                                 "fetched_at timestamp_ntz")
    assert [r["article_id"] for r in S.match_articles(arts, inst).collect()] == [1]


def test_clean_text_laws(spark, data_root):
    import os

    from marketfold.plans.sentiment import clean_text
    out = clean_text(spark, os.path.join(data_root, "odd"))
    bad = out.where(F.col("clean").rlike(r"[\p{Lu}\p{Nd}\p{P}]|  |^ | $")).count()
    assert bad == 0
    assert out.count() == out.select("article_id").distinct().count()


def test_consecutive_ids_across_partitions(spark):
    from marketfold.functions.ids import consecutive_ids
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(9)
    rows = consecutive_ids(df, "k", 10, "rid").collect()
    assert sorted((r["k"], r["rid"]) for r in rows) == [(k, k + 11) for k in range(1000)]


@pytest.mark.parametrize("task_products,chunk_cells", [(60, 5), (300, 40), (10_000_000, 10_000_000)])
def test_blocked_backtest_matches_brute_force(spark, task_products, chunk_cells):
    # Made-up panel with holes, and portfolios including one whose only name has few returns.
    rng = np.random.default_rng(5)
    days = [D(2024, 5, 1) + dt.timedelta(days=d) for d in range(30)]
    panel_rows = [(f"n{k}", day, float(rng.normal(0, 0.02))) for day in days for k in range(6)
                  if rng.random() > 0.2 or k == 0]
    panel_rows += [("sparse", days[3], 0.1), ("sparse", days[17], -0.05)]
    weight_rows = [(pid, f"n{k}", float(rng.random())) for pid in range(1, 8) for k in range(6) if rng.random() > 0.4]
    weight_rows += [(20, "sparse", 1.0), (21, "n0", 0.25), (21, "sparse", 0.75)]
    panel = spark.createDataFrame(panel_rows, "name string, date date, daily_return double").repartition(4)
    weights = spark.createDataFrame(weight_rows, "portfolio_id bigint, name string, w double")
    got = {(r["portfolio_id"], r["date"]): r["value"] for r in
           PF.backtest_blocked(weights, panel, task_products=task_products, chunk_cells=chunk_cells).collect()}
    ret = {(n, d): r for n, d, r in panel_rows}
    expected = {}
    for pid in {p for p, _, _ in weight_rows}:
        for day in days:
            expected[(pid, day)] = sum(w * ret.get((n, day), 0.0) for p, n, w in weight_rows if p == pid)
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-12, abs=1e-15)
    dates = panel.select("date").distinct()
    joined = {(r["portfolio_id"], r["date"]): r["port_return"] for r in PF.portfolio_backtest(weights, panel, dates).collect()}
    assert set(joined) == set(got)


def test_a_portfolio_travels_to_its_backtest_as_one_row(spark):
    # Made-up returns of three names on four days, and two portfolios, one of them with a name that has no returns.
    panel = spark.range(12).selectExpr("concat('n', id % 3) name", "date_add(date'2024-01-01', cast(id / 3 as int)) date", "id / 100D daily_return")
    weights = spark.createDataFrame([(1, "n0", 0.5), (1, "n2", 0.5), (1, "gone", 9.0), (2, "gone", 1.0)], "portfolio_id long, name string, w double")
    numbers = spark.createDataFrame([(0, "n0"), (1, "n1"), (2, "n2")], "idx long, name string")
    packed = {r.portfolio_id: sorted(zip(r.instruments, r.weights)) for r in PF.packed_weights(weights, numbers).collect()}
    assert packed == {1: [(-1, 9.0), (0, 0.5), (2, 0.5)], 2: [(-1, 1.0)]}
    totals = {r.portfolio_id: (r.s1, r.s2) for r in PF.backtest_totals(weights, panel, task_products=4, chunk_cells=3).collect()}
    daily = [(3 * day + 1) / 100 for day in range(4)]
    assert totals == {1: pytest.approx((sum(daily), sum(x * x for x in daily))), 2: (0.0, 0.0)}


def test_histories_travel_whole_to_the_windows_over_them(spark, monkeypatch):
    monkeypatch.setattr(PF, "TASK_SERIES_ROWS", 200)
    # Made-up returns of five names on 40 days, and 30 portfolios; small tasks cut the history into many chunks.
    panel = spark.range(200).selectExpr("concat('n', id % 5) name", "date_add(date'2024-01-01', cast(id / 5 as int)) date", "sin(id) / 20 daily_return")
    weights = spark.range(60).selectExpr("id % 30 portfolio_id", "concat('n', id % 4) name", "0.5D w")
    bounds = {"task_products": 100, "chunk_cells": 50}
    whole = PF.backtest_blocked(weights, panel, **bounds, whole=True)
    placed = whole.withColumn("place", F.spark_partition_id())
    places = placed.groupBy("portfolio_id").agg(F.countDistinct("place").alias("places"), F.count("*").alias("days"))
    assert {(r.places, r.days) for r in places.collect()} == {(1, 40)}
    falls = PF.drawdowns(whole.withColumnRenamed("value", "port_return"))
    plan = falls._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(portfolio_id") == 1  # of packed returns; the windows need no other
    apart = PF.drawdowns(PF.backtest_blocked(weights, panel, **bounds).withColumnRenamed("value", "port_return"))
    assert sorted(falls.collect()) == sorted(apart.collect())
