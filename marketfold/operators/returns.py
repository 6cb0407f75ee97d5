"""US-dollar closes, daily returns and per-instrument statistics.

Returns are a ``lag`` over ``partitionBy(name).orderBy(date)``. That window runs on stored prices,
which hold at most one row per (name, date), so one window partition is one instrument's calendar
(a few thousand rows), however many times its bars were landed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.session import DIMENSION_ROWS, LOOKUP_ROWS, broadcast_bounded, materialize

PERIODS_PER_YEAR = 252
RISK_FREE = 0.05


def usd_closes(prices: DataFrame, instruments: DataFrame, fx_rates: DataFrame, *more: str) -> DataFrame:
    """Stored closes in US dollars. A NULL or unlisted currency uses rate 1 and sets ``fx_missing``.
    ``more`` names columns of ``prices`` to keep."""
    cur = broadcast_bounded(instruments.select("name", "currency"), DIMENSION_ROWS)
    fx = broadcast_bounded(fx_rates.select("currency", "fx_rate"), LOOKUP_ROWS)
    return (prices.select("name", "date", F.col("close").cast("double").alias("close"), *more)
            .join(cur, "name", "left")
            .join(fx, "currency", "left")
            .select("name", "date", "currency", "close",
                    F.coalesce("fx_rate", F.lit(1.0)).alias("fx_rate"),
                    (F.col("close") * F.coalesce("fx_rate", F.lit(1.0))).alias("close_usd"),
                    F.col("fx_rate").isNull().alias("fx_missing"), *more))


def currency_counts(usd: DataFrame) -> DataFrame:
    """Converted rows per listed currency with the rate used; currencies with no rows are omitted."""
    return (usd.where(~F.col("fx_missing"))
            .groupBy("currency").agg(F.count(F.lit(1)).alias("rows"), F.first("fx_rate").alias("fx_rate")))


def daily_returns(usd: DataFrame) -> DataFrame:
    """``close_usd / previous stored close_usd - 1`` per instrument, however old the previous row.

    ``gap_days`` is the number of days since that row. An instrument's first row has no return.
    """
    w = Window.partitionBy("name").orderBy("date")
    prev_close = F.lag("close_usd").over(w)
    prev_date = F.lag("date").over(w)
    return (usd.select("name", "date", "close_usd",
                       prev_close.alias("_prev"), prev_date.alias("_prev_date"))
            .where(F.col("_prev").isNotNull())
            .select("name", "date",
                    (F.try_divide(F.col("close_usd"), F.col("_prev")) - 1).alias("daily_return"),
                    F.datediff("date", "_prev_date").alias("gap_days")))


def stock_statistics(returns: DataFrame, instruments: DataFrame, periods: int = PERIODS_PER_YEAR,
                     risk_free: float = RISK_FREE) -> DataFrame:
    """Annualised return and risk (percent, 2 dp) and Sharpe ratio (4 dp) per instrument.

    ``ann_return = 100 * periods * mean``, ``ann_risk = 100 * sqrt(periods) * sample std`` and
    ``sharpe = (periods * mean - risk_free) / (sqrt(periods) * std)``, or 0 when the std is NULL
    (a single return) or not positive. One partial + final aggregate keyed on name.
    """
    agg = returns.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("daily_return").alias("m"),
        F.stddev_samp("daily_return").alias("s"))
    meta = broadcast_bounded(instruments.select("name", "market", "sector"), DIMENSION_ROWS)
    root = math.sqrt(periods)
    sharpe = F.when(F.col("s") > 0,
                    F.round((F.lit(float(periods)) * F.col("m") - F.lit(risk_free)) / (F.lit(root) * F.col("s")), 4)
                    ).otherwise(F.lit(0.0))
    return agg.join(meta, "name", "left").select(
        "name", "market", "sector",
        F.round(F.lit(100.0 * periods) * F.col("m"), 2).alias("ann_return"),
        F.round(F.lit(100.0 * root) * F.col("s"), 2).alias("ann_risk"),
        sharpe.alias("sharpe"),
        F.col("n").alias("data_points"))


def ranked_ends(df: DataFrame, score: str, k: int = 5, ascending: bool = False,
                out_cols: tuple[str, ...] = ()) -> DataFrame:
    """The first and last ``k`` rows of ``df`` ordered by ``score`` (then name), labelled ``top`` and
    ``bottom``, with ``rank`` = position in the full order.

    Both ends are top-k reductions (``TakeOrderedAndProject``); the full order is never materialised.
    The bottom rank is ``n - position_from_the_end + 1``, with ``n`` a scalar count.
    """
    order = F.asc(score) if ascending else F.desc(score)
    reverse = F.desc(score) if ascending else F.asc(score)
    n = df.select(F.count(F.lit(1))).scalar()
    cols = ("name", score) + tuple(out_cols)
    top = (df.orderBy(order, F.asc("name")).limit(k)
           .withColumn("_pos", F.row_number().over(Window.orderBy(order, F.asc("name")))))
    bottom = (df.orderBy(reverse, F.desc("name")).limit(k)
              .withColumn("_pos", F.row_number().over(Window.orderBy(reverse, F.desc("name")))))
    return (top.select(F.lit("top").alias("side"), F.col("_pos").cast("long").alias("rank"), *cols)
            .unionByName(bottom.select(F.lit("bottom").alias("side"),
                                       (n - F.col("_pos") + 1).cast("long").alias("rank"), *cols)))


def latest_quote_from_prices(prices: DataFrame) -> DataFrame:
    """Price, previous close and change per instrument from its last two stored bars.

    ``row_number() <= 2`` over date descending becomes a ``WindowGroupLimit``: each task keeps two
    rows per instrument before the shuffle, so a long history never reaches the window whole.
    """
    w = Window.partitionBy("name").orderBy(F.desc("date"))
    last2 = (prices.select("name", "date", F.col("close").cast("double").alias("close"))
             .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2))
    agg = last2.groupBy("name").agg(
        F.min_by("close", "_rn").alias("last"), F.max_by("close", "_rn").alias("prev"),
        F.max("date").alias("date"), F.count(F.lit(1)).alias("bars"))
    price = F.round("last", 2)
    prev = F.when(F.col("bars") >= 2, F.round("prev", 2)).otherwise(price)
    out = agg.select("name", price.alias("price"), prev.alias("prev_close"), "date")
    change = F.round(F.col("price") - F.col("prev_close"), 2)
    return out.select(
        "name", "price", "prev_close", change.alias("change"),
        F.when(F.col("prev_close") == 0, F.lit(0.0))
        .otherwise(F.round(F.try_divide(F.lit(100.0) * change, F.col("prev_close")), 2)).alias("change_pct"),
        "date")


def newest_prices(prices: DataFrame, instruments: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` stored bars with the latest date, ties by name, with market and currency."""
    top = prices.select("name", "date", F.col("close").cast("double").alias("close")) \
        .orderBy(F.desc("date"), F.asc("name")).limit(k)
    meta = broadcast_bounded(instruments.select("name", "market", "currency"), DIMENSION_ROWS)
    return (top.join(meta, "name", "left")
            .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("date"), F.asc("name"))))
            .select("rank", "name", "date", "close", "market", "currency"))


def dataset_profile(prices: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows, distinct instruments and markets, and the first and last date of the stored history."""
    meta = broadcast_bounded(instruments.select("name", "market"), DIMENSION_ROWS)
    return prices.select("name", "date").join(meta, "name", "left").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("name").alias("stocks"),
        F.countDistinct("market").alias("markets"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


RETURN_DECIMAL = "decimal(10,6)"


def store_returns(spark, rets: DataFrame, path: str) -> int:
    """Insert returns rounded to 6 dp into the returns table, first write wins per (name, date).

    One append job of the keys not stored yet; re-running inserts nothing. Returns rows inserted.
    """
    from marketfold.operators.prices import read_if_exists

    rows = rets.select("name", "date", F.round("daily_return", 6).try_cast(RETURN_DECIMAL).alias("daily_return"))
    stored = read_if_exists(spark, path)
    if stored is not None:
        rows = rows.join(stored.select("name", "date"), ["name", "date"], "left_anti")
    rows = materialize(rows.withColumn("year", F.year("date")))
    n = rows.count()
    rows.write.mode("append").partitionBy("year").parquet(path)
    return n
