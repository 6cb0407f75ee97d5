"""Daily bar ingest: enrichment, look-back windows, validation, first-write-wins loads and
last-write-wins merges.

Scale notes. Every keyed step groups on ``(name, date)``, so a heavily traded instrument spreads over
its dates instead of landing in one task, and the winner is picked with a partial (map-side)
``min(struct)`` aggregate rather than a sort. The stored price table is partitioned by ``year`` so a
ranged load only reads the stored partitions it can collide with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marketfold.functions.columns import is_missing, nan_to_null
from marketfold.session import DIMENSION_ROWS, broadcast_bounded, materialize

PRICE_COLS = ("open", "high", "low", "close")
BAR_COLS = ("name", "symbol", "date", "open", "high", "low", "close", "volume", "fetched_at")
PRICE_DECIMAL = T.DecimalType(12, 4)

# Defaults for instruments that are unknown or have no value, in the order market, sector, currency.
UNKNOWN_MARKET, UNKNOWN_SECTOR, DEFAULT_CURRENCY = "Unknown", "Unknown", "USD"

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2025, 1, 1)


def clean_bars(bars: DataFrame) -> DataFrame:
    """Landed bars with NaN prices as NULL, columns in their landed order."""
    return bars.select(
        "name", "symbol", "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLS],
        "volume", "fetched_at",
    )


def normalized_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every landed bar with market, sector and currency of the instrument whose name matches exactly.

    Unknown names, and NULL values, take Unknown, Unknown and USD. Repeated rows are kept.
    """
    meta = broadcast_bounded(instruments.select("name", "market", "sector", "currency"), DIMENSION_ROWS)
    return clean_bars(bars).join(meta, "name", "left").select(
        *BAR_COLS[:-1],
        F.coalesce("market", F.lit(UNKNOWN_MARKET)).alias("market"),
        F.coalesce("sector", F.lit(UNKNOWN_SECTOR)).alias("sector"),
        F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
    )


def in_date_range(df: DataFrame, start=None, end=None, column: str = "date") -> DataFrame:
    """Rows with ``start <= date < end``; either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    return df.where(cond)


def bars_in_window(bars: DataFrame, as_of=None, days: int = 7, start=None, end=None) -> DataFrame:
    """Bars a run reads: ``as_of - days <= date < as_of``, or a fixed ``[start, end)``.

    Repeats are kept and values are as landed, with NaN as NULL. The date filter reaches the Parquet scan.
    """
    if as_of is not None:
        as_of = _as_date(as_of)
        start, end = as_of - dt.timedelta(days=days), as_of
    return in_date_range(clean_bars(bars), start, end)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def classify_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Landed bars with a ``reason`` column: NULL for a loadable bar, else why it is rejected.

    Checked in order: ``unknown_name`` (no instrument with exactly this name), ``missing_price``
    (open, high, low or close NULL or NaN), ``non_positive_close``, ``high_below_low`` and
    ``out_of_range`` (a price that does not fit the stored DECIMAL(12,4)).
    """
    known = broadcast_bounded(instruments.select("name").distinct().withColumn("_known", F.lit(True)),
                              DIMENSION_ROWS)
    b = bars.select(*BAR_COLS).join(known, "name", "left")
    fits = F.lit(True)
    for c in PRICE_COLS:
        fits = fits & F.round(F.col(c), 4).try_cast(PRICE_DECIMAL).isNotNull()
    reason = (
        F.when(F.col("_known").isNull(), "unknown_name")
        .when(is_missing("open") | is_missing("high") | is_missing("low") | is_missing("close"),
              "missing_price")
        .when(F.col("close") <= 0, "non_positive_close")
        .when(F.col("high") < F.col("low"), "high_below_low")
        .when(~fits, "out_of_range")
    )
    return b.select(*BAR_COLS, reason.alias("reason"))


def first_landed(valid: DataFrame) -> DataFrame:
    """One bar per (name, date): the earliest ``fetched_at``, ties to the smallest close."""
    best = F.min(F.struct("fetched_at", "close", "open", "high", "low", "volume", "symbol"))
    return (valid.groupBy("name", "date").agg(best.alias("b"))
            .select("name", F.col("b.symbol").alias("symbol"), "date",
                    *[F.col(f"b.{c}").alias(c) for c in PRICE_COLS],
                    F.col("b.volume").alias("volume"), F.col("b.fetched_at").alias("fetched_at")))


def to_stored(bars: DataFrame, *more: str) -> DataFrame:
    """Stored price layout: prices rounded half-up to DECIMAL(12,4), volume and ``more`` as landed."""
    return bars.select("name", "date",
                       *[F.round(F.col(c), 4).cast(PRICE_DECIMAL).alias(c) for c in PRICE_COLS],
                       "volume", *more)


def stored_prices(bars: DataFrame, instruments: DataFrame, start=None, end=None) -> DataFrame:
    """The price table a first-write-wins load of ``[start, end)`` produces in an empty store."""
    classified = classify_bars(in_date_range(bars, start, end), instruments)
    return to_stored(first_landed(classified.where(F.col("reason").isNull())))


def load_classes(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row with the counts of inserted, duplicate, unknown and invalid bars for a load into an
    empty store. The four counts add up to the number of landed rows."""
    classified = classify_bars(bars, instruments)
    valid = classified.where(F.col("reason").isNull())
    inserted = valid.select("name", "date").distinct().select(F.count(F.lit(1)).alias("inserted"))
    counts = classified.agg(
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason") == "unknown_name").alias("unknown"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "unknown_name")).alias("invalid"),
    )
    ins = inserted.scalar()
    return counts.select(ins.alias("inserted"), (F.col("valid") - ins).alias("duplicate"),
                         "unknown", "invalid")


@dataclass
class LoadResult:
    store_path: str
    quarantine_path: str
    audit: DataFrame


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None where nothing has been written to its path yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        # A folder without any data file cannot tell its schema: a first write was stopped there.
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def load_prices(spark: SparkSession, bars: DataFrame, instruments: DataFrame, store_path: str,
                quarantine_path: str, start=DEFAULT_START, end=DEFAULT_END,
                load_id: str = "load") -> LoadResult:
    """Load landed bars of ``[start, end)`` into the stored price table, first write wins.

    Rejected bars go to the quarantine table with their reason. Among loadable bars the first landed
    one per (name, date) is inserted unless that key is already stored; a stored row never changes.
    The insert is one append job, so a stopped load leaves the store as it was, and running the load
    again inserts exactly the keys that are still missing.
    """
    batch = classify_bars(in_date_range(bars, start, end), instruments).persist()
    try:
        rejected = batch.where(F.col("reason").isNotNull()).withColumn("load_id", F.lit(load_id))
        reported = read_if_exists(spark, quarantine_path)
        if reported is not None:  # a load that runs again reports only what is not there yet
            rejected = materialize(rejected.exceptAll(reported.where(F.col("load_id") == load_id).select(rejected.columns)))
        rejected.write.mode("append").parquet(quarantine_path)

        winners = to_stored(first_landed(batch.where(F.col("reason").isNull())))
        stored = read_if_exists(spark, store_path)
        if stored is not None:
            existing = in_date_range(stored, start, end).select("name", "date")
            winners = winners.join(existing, ["name", "date"], "left_anti")
        # Written out first rather than cached: a cached plan that reads the store would be re-evaluated
        # against the grown store after the append.
        new_rows = materialize(winners.withColumn("year", F.year("date")))
        inserted = new_rows.count()
        new_rows.write.mode("append").partitionBy("year").parquet(store_path)

        counts = batch.agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason") == "unknown_name").alias("unknown"),
            F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "unknown_name")).alias("invalid"),
        )
        audit = counts.select(F.lit(load_id).alias("load_id"), F.lit(inserted).cast("long").alias("inserted"),
                              (F.col("valid") - F.lit(inserted)).alias("duplicate"), "unknown", "invalid")
        audit = spark.createDataFrame(audit.collect(), audit.schema)
    finally:
        batch.unpersist()
    return LoadResult(store_path, quarantine_path, audit)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored price table without its partition column."""
    return spark.read.parquet(store_path).select("name", "date", *PRICE_COLS, "volume")


# ---------------------------------------------------------------------------------------------
# Last-write-wins bar history


def last_landed(bars: DataFrame) -> DataFrame:
    """One bar per (name, date): the latest ``fetched_at``, ties to the largest close (NULLs last)."""
    # max over a struct orders NULL below every value, so a NULL close loses a tie.
    best = F.max(F.struct("fetched_at", "close", "open", "high", "low", "volume", "symbol"))
    return (bars.groupBy("name", "date").agg(best.alias("b"))
            .select("name", F.col("b.symbol").alias("symbol"), "date",
                    *[F.col(f"b.{c}").alias(c) for c in PRICE_COLS],
                    F.col("b.volume").alias("volume"), F.col("b.fetched_at").alias("fetched_at")))


def merge_bar_batch(spark: SparkSession, history_path: str, batch: DataFrame, version: int) -> int:
    """Merge one look-back batch into the bar history; later landings replace earlier ones.

    The history is kept as versions of months, ``version=V/month=M``. A merge rewrites only the months
    the batch touches, as version ``version``; every other month stays in the version that last wrote
    it. Re-running the same batch with the same ``version`` (after a stop, say) overwrites that version
    folder and gives the same history. Returns the number of months written.
    """
    batch = clean_bars(batch).withColumn("month", F.date_format("date", "yyyy-MM"))
    months = batch.select("month").distinct()
    current = read_history(spark, history_path, with_month=True, before_version=version)
    merged_input = batch
    if current is not None:
        merged_input = current.join(F.broadcast(months), "month", "left_semi").unionByName(batch)
    merged = last_landed(merged_input).withColumn("month", F.date_format("date", "yyyy-MM")).persist()
    touched = merged.select("month").distinct().count()
    merged.write.mode("overwrite").partitionBy("month").parquet(f"{history_path}/version={version}")
    merged.unpersist()
    return touched


def read_history(spark: SparkSession, history_path: str, with_month: bool = False,
                 before_version: int | None = None) -> DataFrame | None:
    """The current bar history: every month from the newest version that wrote it."""
    raw = read_if_exists(spark, history_path)
    if raw is None:
        return None
    if before_version is not None:
        raw = raw.where(F.col("version") < before_version)
    latest = raw.groupBy("month").agg(F.max("version").alias("version"))
    out = raw.join(F.broadcast(latest), ["month", "version"], "left_semi")
    cols = list(BAR_COLS) + (["month"] if with_month else [])
    return out.select(*cols)


# ---------------------------------------------------------------------------------------------
# Instrument master


MASTER_COLS = ("stock_id", "name", "symbol", "market", "sector", "currency", "created_at")


def master_candidates(instruments: DataFrame) -> DataFrame:
    """One row per name in a batch: the first by ``listed_at``, ties to the smallest symbol."""
    best = F.min(F.struct("listed_at", "symbol", "market", "sector", "currency"))
    return (instruments.groupBy("name").agg(best.alias("b"))
            .select("name", "b.symbol", "b.market", "b.sector", "b.currency"))


def new_master_rows(batch: DataFrame, master: DataFrame | None, run_ts) -> DataFrame:
    """Rows to append to the instrument master: names not stored yet, with consecutive ids after the
    largest stored id in ascending (binary) name order, stamped ``created_at = run_ts``."""
    from marketfold.functions.ids import consecutive_ids

    cand = master_candidates(batch)
    base = F.lit(0)
    if master is not None:
        cand = cand.join(master.select("name"), "name", "left_anti")
        base = master.agg(F.coalesce(F.max("stock_id"), F.lit(0))).scalar()
    return consecutive_ids(cand, "name", base, "stock_id").select(
        F.col("stock_id").cast("int").alias("stock_id"), "name", "symbol", "market", "sector",
        "currency", F.lit(run_ts).cast("timestamp_ntz").alias("created_at"))


def load_master(spark: SparkSession, batch: DataFrame, master_path: str, run_ts) -> int:
    """Append the batch's new names to the instrument master; stored entries never change.

    Loading the same batch again appends nothing. Returns the number of rows appended.
    """
    master = read_if_exists(spark, master_path)
    rows = materialize(new_master_rows(batch, master, run_ts))
    n = rows.count()
    if n or master is None:
        rows.write.mode("append").parquet(master_path)
    return n
