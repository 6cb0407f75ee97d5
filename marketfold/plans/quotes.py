"""Jobs over quote snapshots: the quote log, the board and its summaries, and refresh health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators import quotes as Q
from marketfold.session import new_run_dir
from marketfold.sources.tables import Tables


def quote_collection_run(spark: SparkSession, base: str) -> DataFrame:
    """Resolve every landed snapshot, enrich it and append it to a quote log table; returns the log."""
    t = Tables(spark, base)
    path = new_run_dir(spark, "quote_log") + "/live_prices"
    Q.quote_log(t.quotes, t.instruments).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*Q.LOG_COLS)


def board(t: Tables) -> DataFrame:
    return Q.quote_board(Q.quote_log(t.quotes, t.instruments))


def market_breadth(spark: SparkSession, base: str) -> DataFrame:
    return Q.market_breadth(board(Tables(spark, base)))


def movers(spark: SparkSession, base: str) -> DataFrame:
    return Q.movers(board(Tables(spark, base)))
