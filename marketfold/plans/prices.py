"""Jobs over landed bars and stored prices. Each takes ``(spark, base)`` where ``base`` is the folder
holding the landed tables, and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions.formatting import report_columns as format_report
from marketfold.operators import prices as P
from marketfold.operators import quotes as Q
from marketfold.operators import returns as R
from marketfold.operators import store as S
from marketfold.plans import common
from marketfold.session import DIMENSION_ROWS, broadcast_bounded, new_run_dir
from marketfold.sources.csv_io import write_csv
from marketfold.sources.tables import Tables

# The landed bar history runs through 2024; the default run date is the day after.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
MASTER_RUN_TS = dt.datetime(2025, 1, 1, 6, 0, 0)


def instrument_master_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the instrument universe into a fresh master table, then load the same batch again
    (a no-op), and return the stored master."""
    t = Tables(spark, base)
    path = new_run_dir(spark, "instrument_master") + "/stocks"
    P.load_master(spark, t.instruments, path, MASTER_RUN_TS)
    P.load_master(spark, t.instruments, path, MASTER_RUN_TS)
    return spark.read.parquet(path).select(*P.MASTER_COLS)


def history_backfill(spark: SparkSession, base: str, start=P.DEFAULT_START, end=P.DEFAULT_END) -> DataFrame:
    """Backfill landed bars of ``[start, end)`` into a price store (first write wins), quarantining
    rejected bars with their reason and recording the load's counts; returns the stored table.

    Running the same load again, or resuming it after a stop, inserts only keys still missing."""
    t = Tables(spark, base)
    run = new_run_dir(spark, "history_backfill")
    result = P.load_prices(spark, t.bars, t.instruments, f"{run}/prices", f"{run}/quarantine", start, end,
                           "backfill")
    result.audit.write.mode("append").parquet(f"{run}/load_audit")
    return P.read_store(spark, f"{run}/prices")


def load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of inserted, duplicate, unknown-name and invalid rows for loading all landed bars into an
    empty price store."""
    t = Tables(spark, base)
    return P.load_classes(t.bars, t.instruments)


def incremental_bar_refresh(spark: SparkSession, base: str, as_of_dates=None) -> DataFrame:
    """Merge weekly seven-day look-back batches into a bar history where the last landing wins.

    The first run absorbs the history before the first look-back; each later run merges the bars of
    ``[as_of - 7, as_of)``. By default the runs step weekly across the landed date range.
    """
    t = Tables(spark, base)
    bars = t.bars
    if as_of_dates is None:
        span = bars.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        if span["lo"] is None:
            return P.clean_bars(bars).limit(0)
        as_of_dates = _weekly_runs(span["lo"], span["hi"])
    path = new_run_dir(spark, "bar_history") + "/history"
    first = as_of_dates[0]
    P.merge_bar_batch(spark, path, P.bars_in_window(bars, start=None, end=first - dt.timedelta(days=7)), 0)
    for i, as_of in enumerate(as_of_dates, start=1):
        P.merge_bar_batch(spark, path, P.bars_in_window(bars, as_of=as_of, days=7), i)
    return P.read_history(spark, path)


def _weekly_runs(lo: dt.date, hi: dt.date, weeks: int = 13) -> list[dt.date]:
    """Run dates every seven days whose look-backs cover the last ``weeks`` weeks through ``hi``."""
    last = hi + dt.timedelta(days=1)
    runs = [last - dt.timedelta(days=7 * k) for k in range(weeks)]
    return sorted(r for r in runs if r > lo)


def scheduled_store_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh one lasting store month by month until every landing day is in, and report what each day added
    to each table. A last refresh finds nothing new."""
    t = Tables(spark, base)
    store = new_run_dir(spark, "store")
    refresh = lambda through=None: S.refresh(spark, store, t.instruments, t.bars, t.quotes, t.fx_rates, through)
    for day in month_ends(S.landing_days(t.bars, t.quotes, None, None)):
        refresh(day)
    refresh()
    return S.run_report(spark, store)


def month_ends(days: list[dt.date]) -> list[dt.date]:
    """The last of the sorted ``days`` in each month."""
    return sorted({(d.year, d.month): d for d in days}.values())


def normalized_bars(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.normalized_bars(t.bars, t.instruments)


def bars_in_window(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return P.bars_in_window(Tables(spark, base).bars, as_of=as_of, days=days)


def unknown_name_rows(spark: SparkSession, base: str) -> DataFrame:
    """Landed bar and quote rows whose name matches no instrument exactly, counted per source and name."""
    t = Tables(spark, base)
    known = broadcast_bounded(t.instruments.select("name").distinct(), DIMENSION_ROWS)

    def unknown(df: DataFrame, source: str) -> DataFrame:
        return (df.select("name").join(known, "name", "left_anti")
                .groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), "name", "rows"))

    return unknown(t.bars, "bars").unionByName(unknown(t.quotes, "quotes"))


def usd_closes(spark: SparkSession, base: str) -> DataFrame:
    return common.usd(Tables(spark, base))


def currency_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.currency_counts(common.usd(Tables(spark, base)))


def returns_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Daily returns from stored dollar closes; the stored copy (6 dp, first write wins) is written to
    the returns table and the unrounded returns are returned."""
    t = Tables(spark, base)
    rets = common.returns(t)
    path = new_run_dir(spark, "returns") + "/returns"
    R.store_returns(spark, rets, path)
    return rets


def stock_statistics_run(spark: SparkSession, base: str) -> DataFrame:
    """Per-instrument annual return, risk and Sharpe ratio, also written as a CSV file with a header."""
    stats = common.statistics(Tables(spark, base))
    write_csv(stats, new_run_dir(spark, "stock_stats") + "/stock_stats.csv")
    return stats


def sharpe_ranking(spark: SparkSession, base: str) -> DataFrame:
    return R.ranked_ends(common.statistics(Tables(spark, base)), "sharpe", 5)


def report_columns(spark: SparkSession, base: str) -> DataFrame:
    return format_report(common.statistics(Tables(spark, base)))


def latest_quote_from_bars(spark: SparkSession, base: str) -> DataFrame:
    return R.latest_quote_from_prices(common.stored(Tables(spark, base)))


def newest_bars(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.newest_prices(common.backfilled(t), t.instruments, 8)


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.dataset_profile(common.stored(t), t.instruments)


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the four stored tables after a full load into empty stores."""
    t = Tables(spark, base)
    counts = [
        ("stocks", P.master_candidates(t.instruments)),
        ("prices", common.backfilled(t)),
        ("live_prices", Q.quote_log(t.quotes, t.instruments)),
        ("returns", common.returns(t)),
    ]
    out = None
    for label, df in counts:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("table_name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out
