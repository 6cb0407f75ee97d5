"""Quote snapshots: resolving a price from three sources, the quote log, the quote board and its
summaries. Everything is per-row column logic plus keyed aggregates; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.columns import usable
from marketfold.functions.ids import consecutive_ids
from marketfold.operators.prices import DEFAULT_CURRENCY, UNKNOWN_SECTOR
from marketfold.session import DIMENSION_ROWS, broadcast_bounded

LOG_COLS = ("name", "market", "sector", "currency", "price", "prev_close", "change", "change_pct",
            "quoted_at", "fetched_at")
MARKETS = ("US", "India", "Europe", "Japan", "Korea", "Hong Kong", "Switzerland")


def resolve_quotes(quotes: DataFrame) -> DataFrame:
    """Price, previous close and change of each snapshot.

    A value is usable when it is not NULL, NaN or 0. The price is the first usable of the fast source
    (last, regular), else of the info source (current, regular, nav), else the history close at 2 dp;
    the previous close comes from the same source. With no usable price the previous close is the
    info source's. ``change = round(price - prev, 4)``; ``change_pct = round(100 * change / prev, 2)``,
    NULL when the change is 0; price and previous close are reported at 2 dp. Rounding is half up.
    """
    fast = F.coalesce(usable("fast_last_price"), usable("fast_regular_price"))
    info = F.coalesce(usable("info_current_price"), usable("info_regular_price"), usable("info_nav_price"))
    hist = F.round(usable("hist_last_close"), 2)
    price = F.coalesce(fast, info, hist)
    prev = (F.when(fast.isNotNull(), usable("fast_prev_close"))
            .when(info.isNotNull(), usable("info_prev_close"))
            .when(hist.isNotNull(), usable("hist_prev_close"))
            .otherwise(usable("info_prev_close")))
    resolved = quotes.select("name", "quoted_at", "fetched_at", price.alias("_p"), prev.alias("_prev"))
    change = F.round(F.col("_p") - F.col("_prev"), 4)
    change_pct = F.when(change != 0, F.round(F.try_divide(change * 100.0, F.col("_prev")), 2))
    return resolved.select(
        "name", "quoted_at", "fetched_at",
        F.round("_p", 2).alias("price"), F.round("_prev", 2).alias("prev_close"),
        change.alias("change"), change_pct.alias("change_pct"))


def enrich(resolved: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep snapshots of known instruments (exact name) and attach market, sector and currency."""
    meta = broadcast_bounded(instruments.select("name", "market", "sector", "currency"), DIMENSION_ROWS)
    return resolved.join(meta, "name", "inner").select(
        "name", "market",
        F.coalesce("sector", F.lit(UNKNOWN_SECTOR)).alias("sector"),
        F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
        "price", "prev_close", "change", "change_pct", "quoted_at", "fetched_at")


def quote_log(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """The quote log rows for a batch of snapshots: resolved, known names only, repeats kept."""
    return enrich(resolve_quotes(quotes), instruments)


def newest_struct() -> F.Column:
    """Ordering of snapshots for the board: latest quoted_at, then fetched_at, then largest price and
    previous close with NULLs lowest. ``max`` of this struct picks the newest snapshot."""
    return F.struct("quoted_at", "fetched_at", "price", "prev_close", "change", "change_pct", "market")


def quote_board(log: DataFrame) -> DataFrame:
    """Newest snapshot per instrument. A partial ``max(struct)`` aggregate: each task reduces its rows
    to one per instrument before the shuffle, so a hot instrument costs one row per task."""
    return (log.groupBy("name").agg(F.max(newest_struct()).alias("q"))
            .select("name", "q.market", "q.price", "q.prev_close", "q.change", "q.change_pct", "q.quoted_at"))


def market_breadth(board: DataFrame, markets=MARKETS) -> DataFrame:
    """Per listed market: quoted instruments, gainers and losers; markets without quotes show zeros."""
    spark = board.sparkSession
    wanted = spark.createDataFrame([(m,) for m in markets], "market string")
    counts = board.groupBy("market").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count_if(F.col("change_pct") > 0).alias("gainers"),
        F.count_if(F.col("change_pct") < 0).alias("losers"))
    return (wanted.join(counts, "market", "left")
            .select("market", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("stocks", "gainers", "losers")]))


def movers(board: DataFrame) -> DataFrame:
    """The board by percentage change ascending (NULLs last, ties by name), marking fallers.

    Ranks come from a range-partitioned sort with per-partition offsets, not a one-task window.
    """
    order = [F.asc_nulls_last("change_pct"), F.asc("name")]
    ranked = consecutive_ids(board.select("name", "change_pct"), order, 0, "rank")
    return ranked.select(
        F.col("rank").cast("long").alias("rank"), "name", "change_pct",
        F.coalesce(F.col("change_pct") < 0, F.lit(False)).alias("is_down"))
