"""The lasting store: finished refreshes count once, stopped ones not at all, however the days are split."""

import datetime as dt

import pytest

from marketfold.operators import store as S

DAY = [dt.date(2024, 1, d) for d in range(1, 10)]


@pytest.fixture(scope="module")
def landed(spark):
    """Invented bars and quotes: a late bar, a bar before the first one, a correction, rejects."""
    at = lambda day, hour=8: dt.datetime(2024, 1, day, hour)
    bar = lambda name, date, close, fetched: (name, "S", DAY[date - 1], close, close, close, close, 1, fetched)
    bars = [bar("A", 2, 100.0, at(3)), bar("A", 4, 110.0, at(5)), bar("A", 3, 90.0, at(6)), bar("A", 4, 500.0, at(6)),
            bar("A", 1, 50.0, at(7)), bar("A", 5, 121.0, at(6, 9)), bar("B", 3, 10.0, at(4)), bar("B", 2, 8.0, at(4, 9)),
            bar("C", 2, 1.0, at(3)), bar("B", 4, -1.0, at(5)), bar("A", 2, 100.0, at(3))]
    quotes = [("A", at(3), at(3), 5.0), ("A", at(3), at(3), 5.0), ("C", at(3), at(3), 5.0), ("B", at(8), at(8), None)]
    sources = ["fast_regular_price", "fast_prev_close", "info_current_price", "info_regular_price", "info_nav_price", "info_prev_close",
               "hist_last_close", "hist_prev_close"]
    quotes = spark.createDataFrame(quotes, "name string, quoted_at timestamp_ntz, fetched_at timestamp_ntz, fast_last_price double")
    return dict(
        instruments=spark.createDataFrame([(n, n, "US", None, "USD", None, at(1)) for n in "AB"],
                                          "name string, symbol string, market string, sector string, currency string, search_alias string, listed_at timestamp_ntz"),
        bars=spark.createDataFrame(bars, "name string, symbol string, date date, open double, high double, low double, close double, volume long, fetched_at timestamp_ntz"),
        quotes=quotes.selectExpr("*", *(f"cast(null as double) as {c}" for c in sources)),
        fx_rates=spark.createDataFrame([("USD", 1.0)], "currency string, fx_rate double"))


def contents(spark, store):
    drop = {"stocks": ["created_at"]}
    rows = {t: sorted(map(str, S.read_stored(spark, store, t).drop(*drop.get(t, [])).collect())) for t in (*S.TABLES, "quarantine")}
    return rows, sorted(map(tuple, S.run_report(spark, store).collect()))


def test_days_may_be_split_or_stopped(spark, landed, scratch, monkeypatch):
    whole, split, stopped = (f"{scratch}/{n}" for n in ("whole", "split", "stopped"))
    assert S.refresh(spark, whole, **landed) == DAY[2:8]
    for day in (DAY[4], DAY[5], None):
        S.refresh(spark, split, through=day, **landed)
    S.refresh(spark, stopped, through=DAY[3], **landed)
    before = contents(spark, stopped)
    with monkeypatch.context() as stop:  # the last table is not written, nor the ledger
        stop.setattr(S, "new_returns", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            S.refresh(spark, stopped, **landed)
    assert contents(spark, stopped) == before
    S.refresh(spark, stopped, **landed)
    assert contents(spark, whole) == contents(spark, split) == contents(spark, stopped)
    assert S.refresh(spark, whole, **landed) == []  # nothing new


def test_returns_keep_the_price_they_were_made_with(spark, landed, scratch):
    S.refresh(spark, scratch + "/s", **landed)
    found = {(r.name, r.date.day): (round(r.daily_return, 6), r.run_date.day) for r in S.read_stored(spark, scratch + "/s", "returns").collect()}
    # The bar of the 4th landed before that of the 3rd, so it was compared with the 2nd, and the correction is ignored.
    assert found == {("A", 4): (0.1, 5), ("A", 3): (-0.1, 6), ("A", 5): (0.1, 6), ("A", 2): (1.0, 7), ("B", 3): (0.25, 4)}
    rejected = S.read_stored(spark, scratch + "/s", "quarantine").select("name", "reason").collect()
    assert sorted(map(tuple, rejected)) == [("B", "non_positive_close"), ("C", "unknown_name")]


def test_an_empty_landing_leaves_an_empty_store(spark, landed, scratch):
    empty = landed | {"bars": landed["bars"].limit(0), "quotes": landed["quotes"].limit(0)}
    assert S.refresh(spark, scratch + "/s", **empty) == [] and S.run_report(spark, scratch + "/s").count() == 0
