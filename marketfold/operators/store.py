"""One lasting store for the scheduled refresh: four tables that every run continues, and a ledger.

A refresh takes in all landing days since the last finished one, whether that is one day or a backlog, and
notes for every row the day that added it. Its rows go to folders of their own, which count only once the
ledger names them. The ledger entry is one file, written last: a refresh counts wholly or not at all. What
a stopped one left behind is never read, and the next one takes in the same days again.

    <store>/<table>/commit=<id>/...    stocks, prices, live_prices, returns, quarantine
    <store>/ledger/commit=<id>/        run_date, table_name, inserted

Splitting the days over more or fewer refreshes gives the same tables. One refresh at a time may write.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.operators import prices as P
from marketfold.operators import quotes as Q
from marketfold.operators import returns as R
from marketfold.session import broadcast_bounded

# Stands for the day of every row that earlier refreshes stored.
STORED_BEFORE = dt.date(1900, 1, 1)
TABLES = ("stocks", "prices", "live_prices", "returns")


def read_ledger(spark: SparkSession, store: str) -> DataFrame | None:
    """``run_date``, ``table_name``, ``inserted`` and ``commit`` of all finished days; None for a new store."""
    return P.read_if_exists(spark, f"{store}/ledger")


def read_stored(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """A table of the store as its finished refreshes left it, with ``run_date``; None where it has no rows.

    ``quarantine`` holds the rejected bars and their reasons.
    """
    ledger = read_ledger(spark, store)
    rows = None if ledger is None else P.read_if_exists(spark, f"{store}/{table}")
    if rows is None:
        return None
    # One id per refresh, so the list stays short and Spark reads only the folders it names.
    finished = [r.commit for r in ledger.select("commit").distinct().collect()]
    return rows.where(F.col("commit").isin(finished)).drop("commit")


def landing_days(bars: DataFrame, quotes: DataFrame, after: dt.date | None, through: dt.date | None) -> list[dt.date]:
    """The days on which bars or quotes landed, after one day and up to another."""
    day = F.to_date("fetched_at").alias("day")
    days = bars.select(day).distinct().union(quotes.select(day).distinct()).distinct().where("day is not null")
    if after is not None:
        days = days.where(F.col("day") > F.lit(after))
    if through is not None:
        days = days.where(F.col("day") <= F.lit(through))
    return sorted(r.day for r in days.collect())


def landed_in(rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows that landed from the first to the last of ``days``. The filter reaches the file scan."""
    end = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time())
    return rows.where((F.col("fetched_at") >= F.lit(dt.datetime.combine(days[0], dt.time()))) & (F.col("fetched_at") < F.lit(end)))


def new_returns(new: DataFrame, stored: DataFrame | None, instruments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Returns that the new prices make possible, with the day that first had both prices.

    A price has a return as soon as the store holds an earlier price of its name, and the return is against the
    newest such price of that day; it never changes. So only new prices get one, and the price that was the
    first of its name until an earlier one landed.
    """
    rows = new.select("name", "date", "close", "run_date")
    start = None if stored is None else new.agg(F.min("date")).first()[0]
    if start is not None:
        old = stored.select("name", "date", "close", F.lit(STORED_BEFORE).alias("run_date"))
        # Of the prices before all new ones, each name needs its last.
        last = old.where(F.col("date") < F.lit(start)).groupBy("name").agg(F.max(F.struct("date", "close", "run_date")).alias("p")).select("name", "p.*")
        rows = rows.unionByName(last).unionByName(old.where(F.col("date") >= F.lit(start)))
    rows = R.usd_closes(rows, instruments, fx_rates, "run_date").select("name", "date", "close_usd", "run_date")
    by_date = Window.partitionBy("name").orderBy("date")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    timed = (rows.withColumn("first_earlier", F.min("run_date").over(earlier))
             .withColumn("known", F.greatest("run_date", "first_earlier"))
             .withColumn("previous", F.lag(F.struct("run_date", "close_usd")).over(by_date))
             .where("first_earlier is not null").where(F.col("known") > F.lit(STORED_BEFORE)))
    ready = timed.where("previous.run_date <= known").select("name", "date", F.col("known").alias("run_date"), "close_usd",
                                                            F.col("previous.close_usd").alias("before"))
    # The price just before landed later than this return's day: look for the newest one that was there.
    there = rows.select("name", F.col("date").alias("old_date"), F.col("run_date").alias("old_run"), F.col("close_usd").alias("old_close"))
    late = (timed.where("previous.run_date > known").select("name", "date", "known", "close_usd").join(there, "name")
            .where("old_date < date and old_run <= known")
            .groupBy("name", "date", F.col("known").alias("run_date"), "close_usd").agg(F.max_by("old_close", "old_date").alias("before")))
    return ready.unionByName(late).select("name", "date", (F.try_divide("close_usd", "before") - 1).alias("daily_return"), "run_date")


def refresh(spark: SparkSession, store: str, instruments: DataFrame, bars: DataFrame, quotes: DataFrame,
            fx_rates: DataFrame, through: dt.date | None = None) -> list[dt.date]:
    """Take in the landing days after the last finished one, up to ``through``; returns those days.

    In this order: new instruments; bars by the rules of a first-write-wins load, with rejected ones in
    ``quarantine``; resolved quotes; daily returns. Stored rows never change. Without new days nothing is written.
    """
    ledger = read_ledger(spark, store)
    last = None if ledger is None else ledger.agg(F.max("run_date")).first()[0]
    days = landing_days(bars, quotes, last, through)
    if not days:
        return days
    commit = f"{days[-1]:%Y%m%d}-{uuid.uuid4().hex[:8]}"

    def write(rows: DataFrame, table: str) -> DataFrame:
        path = f"{store}/{table}/commit={commit}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    master = read_stored(spark, store, "stocks")
    started = dt.datetime.combine(days[0], dt.time())
    written = {"stocks": write(P.new_master_rows(instruments, master, started).withColumn("run_date", F.lit(days[0])), "stocks")}
    day = F.to_date("fetched_at").alias("run_date")

    landed = P.classify_bars(landed_in(bars, days), instruments)
    write(landed.where("reason is not null").select("*", day), "quarantine")
    firsts = P.first_landed(landed.where("reason is null")).select("*", day)
    fresh = P.to_stored(firsts, "run_date")
    prices = read_stored(spark, store, "prices")
    if prices is not None:
        fresh = fresh.join(prices.select("name", "date"), ["name", "date"], "left_anti")
    written["prices"] = write(fresh, "prices")
    written["live_prices"] = write(Q.quote_log(landed_in(quotes, days), instruments).select("*", day), "live_prices")
    written["returns"] = write(new_returns(written["prices"], prices, instruments, fx_rates), "returns")

    counts = None
    for table, rows in written.items():
        some = rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(table))
        counts = some if counts is None else counts.unionByName(some)
    every = spark.createDataFrame([(d, t) for d in days for t in TABLES], "run_date date, table_name string")
    (every.join(broadcast_bounded(counts), ["run_date", "table_name"], "left")
     .select("run_date", "table_name", F.coalesce("n", F.lit(0)).cast("long").alias("inserted"))
     .coalesce(1).write.parquet(f"{store}/ledger/commit={commit}"))
    return days


def run_report(spark: SparkSession, store: str) -> DataFrame:
    """What every landing day added to every table (``inserted``), and the rows after it (``total``)."""
    ledger = read_ledger(spark, store)
    if ledger is None:
        return spark.createDataFrame([], "run_date date, table_name string, inserted long, total long")
    return ledger.select("run_date", "table_name", "inserted",
                         F.sum("inserted").over(Window.partitionBy("table_name").orderBy("run_date")).alias("total"))
