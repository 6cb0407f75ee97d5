"""Edges of the landed data: dates outside the usual years, repeated loads, odd JSON and missing values.

All rows are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from marketfold.functions.formatting import signed_percent
from marketfold.operators import portfolio, prices, sentiment
from marketfold.plans import common
from marketfold.sources import tables


class Landed:
    """Two bars in each of 2019 and 2025 for one instrument."""

    def __init__(self, spark):
        at = dt.datetime(2025, 2, 1)
        dates = [dt.date(2019, 5, 6), dt.date(2019, 5, 7), dt.date(2025, 1, 6), dt.date(2025, 1, 7)]
        self.bars = spark.createDataFrame([("A", "A", d, 10.0 + i, 11.0 + i, 9.0 + i, 10.0 + i, 5, at) for i, d in enumerate(dates)], tables.BARS)
        self.instruments = spark.createDataFrame([("A", "A", "US", "Tech", "USD", "A", at)], tables.INSTRUMENTS)
        self.fx_rates = spark.createDataFrame([("USD", 1.0)], "currency string, fx_rate double")


def test_returns_cover_all_years(spark):
    found = {r.date for r in common.returns(Landed(spark)).collect()}
    assert {dt.date(2019, 5, 7), dt.date(2025, 1, 7)} <= found


def test_a_repeated_load_reports_a_rejected_bar_once(spark, scratch):
    landed = Landed(spark)
    bars = landed.bars.withColumn("close", F.lit(None).cast("double")).where("date > '2020-01-01'")
    for _ in range(2):
        prices.load_prices(spark, bars, landed.instruments, f"{scratch}/store", f"{scratch}/rejected", dt.date(2025, 1, 1), dt.date(2026, 1, 1))
    assert spark.read.parquet(f"{scratch}/rejected").count() == 2


def test_news_payloads_must_be_whole_json(spark):
    good = '{"articles":[{"title":"t","publishedAt":"%s"}]}'
    bodies = [good % "2024-08-05T10:00:00Z", good % "yesterday", good % "2024-08-05T10:00:00Z" + " trailing", '{"articles":[{"tit', None]
    rows = spark.createDataFrame([(i, "q", b) for i, b in enumerate(bodies)], "payload_id long, query string, body string")
    found = {r.payload_id: r.published_at for r in sentiment.flatten_news_payloads(rows).collect()}
    assert found == {0: dt.datetime(2024, 8, 5, 10), 1: None}


def test_small_remainders_and_missing_values(spark):
    held = spark.createDataFrame([(1, "A", 99.996), (1, "B", 0.004)], "portfolio_id long, name string, weight_pct double")
    held = held.withColumn("profile", F.lit("Moderate")).withColumn("saved_at", F.lit(dt.datetime(2024, 1, 1)))
    assert {(r.label, r.weight) for r in portfolio.allocation_others(held).collect()} == {("A", 99.996), ("Others", 0.0)}
    assert spark.range(1).select(signed_percent(F.lit(None).cast("double")).alias("p")).first().p is None
